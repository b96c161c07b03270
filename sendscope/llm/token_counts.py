"""Compute unigram tokenizer token counts without materializing the tokens.

The Viterbi search tracks only the best score and piece count at each node, so it needs no
backpointers or backtracking. It follows SentencePiece's rules: ties go to the path with the longest
last piece, and an out-of-vocabulary character scores 10 below the lowest-scoring piece. Scores are
accumulated in double precision.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sendscope.llm.arrays import split_text_batches
from sendscope.llm.corpus import read_table, sanitized_text
from sendscope.llm.pieces import (
    SPACE_MARK,
    MAX_BATCH_TEXT_BYTES,
    Lattice,
    PieceMatcher,
    PieceVocabulary,
    WordBags,
)

_UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def count_tokens(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, excluding special tokens (0 for null or empty text).

    Text is normalized using the model's rules. With byte fallback, an unknown character counts as
    one token per byte; otherwise consecutive unknown characters count as a single token. Requires
    no shuffle.
    """
    word_pattern = _build_pretokenizer_pattern(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        matcher = PieceMatcher(vocabulary)
        scores = np.array(
            [*vocabulary.scores, min(vocabulary.scores) - _UNKNOWN_PENALTY]
        )
        for batch in split_text_batches(batches, MAX_BATCH_TEXT_BYTES):
            bags = WordBags.of(
                word_pattern.findall(normalize(text.as_py())) for text in batch["text"]
            )
            counts = np.zeros(len(bags.words), np.int64)
            for word_indices, lattice in matcher.lattices(bags.words):
                counts[word_indices] = _viterbi_token_counts(
                    lattice, scores, vocabulary
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": bags.totals(counts)}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(count_partition, "doc_id long, n_tokens long")


def _build_pretokenizer_pattern(vocabulary: PieceVocabulary) -> re.Pattern:
    """Build a regex for words with leading spaces, or the whole text if tokens can span words."""
    has_multiword_pieces = any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocabulary.pieces
    )
    if has_multiword_pieces or SPACE_MARK not in vocabulary.pieces:
        return re.compile(".+", re.DOTALL)
    return re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")


def _viterbi_token_counts(
    lattice: Lattice, scores: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    n_nodes = len(lattice.matches)
    best_scores = np.zeros(n_nodes)
    counts = np.zeros(n_nodes, np.int64)
    ends_in_unknown = np.zeros(n_nodes, bool)
    for level in lattice.levels():
        candidate_scores = best_scores[level.starts] + scores[level.pieces]
        best_scores[level.ends] = max_scores = np.maximum.reduceat(
            candidate_scores, level.firsts
        )
        tied_edges = np.flatnonzero(candidate_scores == max_scores[level.rows])
        best_edges = tied_edges[np.searchsorted(tied_edges, level.firsts)]
        starts = level.starts[best_edges]
        is_unknown = level.pieces[best_edges] == vocabulary.unknown
        if vocabulary.byte_fallback:
            unknown_counts = 1 + np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, lattice.code_points[level.ends], "right"
            )
        else:
            unknown_counts = ~ends_in_unknown[starts]
        counts[level.ends] = counts[starts] + np.where(is_unknown, unknown_counts, 1)
        ends_in_unknown[level.ends] = is_unknown
    return lattice.totals(counts)


def run_token_counts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a SentencePiece model's pieces and scores."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), PieceVocabulary.load(model)
    )
