"""Tests for language ID: marginal likelihoods against brute force, and held-out accuracy."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pytest

from sendscope.llm.corpus import read_table
from sendscope.llm.language_id import (
    fit_language_models,
    forward,
    expected_piece_counts,
    run_language_id,
)
from sendscope.llm.pieces import PieceMatcher, PieceVocabulary
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.llm.vocabularies import write_vocabulary


def enumerate_segmentations(word: str, pieces: tuple[str, ...]) -> Iterator[list[int]]:
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces or size == 1:
            piece_id = (
                pieces.index(word[:size]) if word[:size] in pieces else len(pieces)
            )
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[size:], pieces)
            )


def test_likelihoods_and_expected_piece_counts_match_brute_force(tmp_path):
    vocabulary = write_vocabulary(
        tmp_path, dict.fromkeys(["a", "b", "ab", "ba", "aba", "a?"], -1)
    )
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(7))
    words = ["ababa", "b", "ba?ab", "??"]
    word_counts = np.array([2, 1, 5, 1])
    likelihoods, piece_counts = [], np.zeros(7)
    for word, count in zip(words, word_counts):
        paths = list(enumerate_segmentations(word, vocabulary.pieces))
        likelihoods.append(sum(math.prod(piece_probs[path]) for path in paths))
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                count * math.prod(piece_probs[path]) / likelihoods[-1],
            )
    [(_, lattice)] = PieceMatcher(vocabulary).lattices(words)
    assert np.exp(
        lattice.totals(forward(lattice, np.log(piece_probs)))
    ) == pytest.approx(likelihoods)
    assert expected_piece_counts(
        lattice, word_counts, np.log(piece_probs)
    ) == pytest.approx(piece_counts)


def test_identifies_language_of_held_out_documents(spark, sample):
    data_dir = sample("sf0.01").folder
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = run_language_id(spark, data_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark):
    models = fit_language_models(
        documents(spark, EDGE_CASE_ROWS), PieceVocabulary.load(), iterations=1
    )
    extra_rows = [(20, "12 ² 😀 _"), (21, "go " * 2000 + "ünï 日本語 éé " * 9000)]
    rows = models.predict(documents(spark, EDGE_CASE_ROWS + extra_rows)).collect()
    assert models.languages == ("de", "en") and len(rows) == len(
        EDGE_CASE_ROWS + extra_rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (1, 2, 3, None, 20)}
    assert {row.doc_id for row in rows if row.lang_pred == "de"} >= {21, 2**63 - 1}


def test_predict_breaks_ties_alphabetically(spark):
    input_df = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    models = fit_language_models(input_df, PieceVocabulary.load(), iterations=1)
    assert_rows(models.predict(input_df), [(1, "x", 0.5), (2, "x", 0.5)])
    assert models.predict(documents(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    models = fit_language_models(documents(spark, []), PieceVocabulary.load())
    assert_rows(models.predict(documents(spark, [(1, "words")])), [(1, "und", 0.0)])
