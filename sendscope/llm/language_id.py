"""Language identification with one unigram model of word pieces per language.

A word's probability is the sum over all its segmentations into pieces of a fixed vocabulary,
computed by the forward algorithm. Piece probabilities are learned by expectation-maximisation, as
in Kudo, "Subword regularization" (2018); the vocabulary itself is never changed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.arrays import split_text_batches
from sendscope.llm.corpus import in_fold, read_table, stored, sanitized_text
from sendscope.llm.pieces import (
    SPACE_MARK,
    MAX_BATCH_TEXT_BYTES,
    Lattice,
    PieceMatcher,
    PieceVocabulary,
    WordBags,
)
from sendscope.operators.expand import repartition_for_fan_out
from sendscope.operators.ranking import top_per_group

UNDETERMINED = "und"
# Every task holds a piece-by-language probability matrix, so the number of labels is capped.
MAX_LANGUAGES = 512
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# The fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguageModels:
    """Fitted unigram models, one per language.

    ``log_probs`` has a row per piece, an extra row for unknown characters and a column per language.
    """

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its most likely ``lang_pred`` and posterior ``score``.

        The full text is scored. Texts that are null or contain no letters are undetermined with
        score 0, as are all texts if no language was fitted. Ties go to the language that sorts first.
        """
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        if not self.languages:
            return texts.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        return texts.mapInArrow(
            self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = PieceMatcher(self.vocabulary)
        divisor = max(1, len(self.languages) // 8)
        for batch in split_text_batches(batches, MAX_BATCH_TEXT_BYTES // divisor):
            bags = WordBags.of(_words(text.as_py()) for text in batch["text"])
            word_scores = np.zeros((len(self.languages), len(bags.words)))
            for indices, lattice in matcher.lattices(
                _add_space_prefix(bags.words), 2**17 // divisor
            ):
                word_scores[:, indices] = lattice.totals(
                    forward(lattice, self.log_probs)
                ).T
            log_joint = (
                np.stack([bags.totals(row) for row in word_scores], axis=1)
                + self.log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_words = np.diff(bags.bounds) > 0
            predicted_ids = np.where(
                has_words, log_joint.argmax(axis=1), len(self.languages)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                        predicted_ids
                    ),
                    "score": np.where(has_words, posterior, 0.0),
                }
            )


def fit_language_models(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    documents_per_language: int = 1000,
    iterations: int = 3,
    seed: int = 42,
) -> LanguageModels:
    """Fit models on the full text of up to ``documents_per_language`` documents per ``lang``.

    Documents with a null ``lang`` or no letters are ignored, and duplicate rows count once. The
    priors are the language frequencies among all remaining documents, before sampling.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    valid_docs = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = valid_docs.select("lang", sample_key, sanitized_text().alias("text"))
    doc_keys = stored(labelled.drop("text").distinct(), "language_draws")
    doc_counts = dict(
        doc_keys.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(doc_counts)
    vocab_size = vocabulary.unknown + 1
    log_probs = np.full((vocab_size, len(languages)), -np.log(vocab_size))
    if languages:
        sampled_keys = _sample_per_language(
            doc_keys, doc_counts, documents_per_language
        )
        examples = labelled.join(F.broadcast(sampled_keys), ["lang", "draw"])
        word_counts = _count_words(examples.dropDuplicates(["lang", "draw"]), languages)
        word_counts = repartition_for_fan_out(
            stored(word_counts, "language_words"), "word"
        )
        for _ in range(iterations):
            piece_counts = _run_expectation_step(word_counts, vocabulary, log_probs)
            probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
            log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / vocab_size)
    return LanguageModels(
        vocabulary, languages, np.log(list(doc_counts.values())), log_probs
    )


def forward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return forward log probabilities per node and model, summing paths in the node's segment."""
    log_alpha = np.zeros((len(lattice.matches), *log_probs.shape[1:]))
    for level in lattice.levels():
        path_scores = log_alpha[level.starts] + log_probs[level.pieces]
        max_scores = np.maximum.reduceat(path_scores, level.firsts)
        sum_exp = np.add.reduceat(
            np.exp(path_scores - max_scores[level.rows]), level.firsts
        )
        log_alpha[level.ends] = max_scores + np.log(sum_exp)
    return log_alpha


def expected_piece_counts(
    lattice: Lattice, counts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count under one model, weighting the words by ``counts``."""
    log_alpha = forward(lattice, log_probs)
    node_counts = np.zeros(len(log_alpha))
    piece_counts = np.zeros(len(log_probs))
    node_counts[lattice.last_nodes] = counts[lattice.words]
    for level in lattice.levels(backwards=True):
        ends = level.ends[level.rows]
        path_scores = log_alpha[level.starts] + log_probs[level.pieces]
        edge_counts = node_counts[ends] * np.exp(path_scores - log_alpha[ends])
        node_counts[level.starts] += edge_counts
        np.add.at(piece_counts, level.pieces, edge_counts)
    return piece_counts


def _sample_per_language(
    doc_keys: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``draw`` hash for each language.

    The hashes are uniformly distributed, so most rows can be filtered out before ranking.
    """
    num_docs = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * num_docs
    candidates = doc_keys.filter(expected_rank <= 2 * limit + 50)
    return top_per_group(candidates, ["lang"], ["draw"], limit).drop("place")


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _add_space_prefix(words: list[str]) -> list[str]:
    return [SPACE_MARK + word for word in words]


def _count_words(examples: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2**20):
            words = pa.array(
                map(_words, batch["text"].to_pylist()), pa.list_(pa.string())
            )
            yield pa.record_batch({"language": batch["language"], "words": words})

    lang_id = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    texts = examples.select(lang_id.alias("language"), "text")
    tokenized = texts.mapInArrow(tokenize, "language long, words array<string>")
    words = tokenized.select("language", F.explode("words").alias("word"))
    return words.groupBy("language", "word").count()


def _run_expectation_step(
    word_counts: DataFrame, vocabulary: PieceVocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step and return the expected piece counts, with the same shape as ``log_probs``."""

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = PieceMatcher(vocabulary)
        piece_counts = np.zeros(log_probs.shape)
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                rows = batch.filter(lang_ids == lang_id)
                counts = rows["count"].to_numpy()
                for indices, lattice in matcher.lattices(
                    _add_space_prefix(rows["word"].to_pylist())
                ):
                    piece_counts[:, lang_id] += expected_piece_counts(
                        lattice, counts[indices], log_probs[:, lang_id]
                    )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": cells, "uses": piece_counts.flat[cells]})

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(log_probs.shape)
    # Floating-point sums depend on task order, so round them to keep reruns reproducible.
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy().round(3)
    return piece_counts


def run_language_id(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    models = fit_language_models(
        documents.filter(~held_out), PieceVocabulary.load(model)
    )
    predictions = models.predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
