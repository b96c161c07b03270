"""Tests for the rule ensemble: rule extraction, scoring expressions and held-out accuracy."""

import math

import pytest

from sendscope.llm.corpus import read_table
from sendscope.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    run_quality_scores,
    parse_tree_paths,
)
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 9.5)
   If (feature 0 <= 2.5)
    Predict: 0.0
   Else (feature 0 > 2.5)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0
"""


def test_parses_each_tree_path_into_rule():
    rules = [
        " and ".join(map(str, rule)) for rule in parse_tree_paths(TREE_DEBUG_STRING)
    ]
    assert rules == [
        "words <= 9.5",
        "words <= 2.5",
        "words <= 9.5 and words > 2.5",
        "words > 9.5",
    ]


def test_rules_compile_to_native_spark_expression(spark):
    high_word_count = Condition("words", True, 2)
    low_symbol_ratio = Condition("symbols_per_word", False, 0.5)
    model = RuleEnsemble(
        0.0,
        {
            (high_word_count,): -math.log(3),
            (high_word_count, low_symbol_ratio): math.log(12),
        },
    )
    scores_df = model.score(
        documents(spark, [(1, None), (2, "a# b# c"), (3, "a b c#")])
    )
    assert_rows(scores_df, [(1, 0.5), (2, 0.25), (3, 0.8)])
    assert "Python" not in get_physical_plan(scores_df)
    assert (
        str(model).splitlines()[1] == "+2.485 if words > 2 and symbols_per_word <= 0.5"
    )


def test_predicts_held_out_labels(spark, sample):
    data_dir = sample("sf0.01").folder
    scores_df = run_quality_scores(spark, data_dir)
    rows = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.85 * len(is_correct) > 0


def test_fits_sparse_model_and_scores_edge_case_rows(spark):
    # Simulate spam by uppercasing every other document.
    texts = [generate_text(40 + i, i) for i in range(40)]
    rows = [
        (doc_id, text.upper() if doc_id % 2 else text)
        for doc_id, text in enumerate(texts, start=100)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows[:30]] + [
        (1, None),
        (None, 1),
        (4, 1),
    ]
    input_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_rule_ensemble(
        input_df, table(spark, LABELS_SCHEMA, labels), penalty=0.02
    )
    scores = model.score(input_df).collect()
    assert 0 < len(model.weights) <= 12
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    held_out_rows = [row for row in scores if row.doc_id in range(130, 140)]
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in held_out_rows)


@pytest.mark.parametrize(
    "rows, labels, most, odds",
    [
        ([], [], 10, 1),
        (
            [(1, "a"), (2, "b"), (3, "c")],
            [(1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (9, 0)],
            10,
            2,
        ),
        (
            [(doc_id, "a") for doc_id in range(9)],
            [(doc_id, 1) for doc_id in range(9)],
            4,
            5,
        ),
    ],
)
def test_falls_back_to_smoothed_prior_when_class_is_missing(
    spark, rows, labels, most, odds
):
    model = fit_rule_ensemble(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels), most
    )
    assert model == RuleEnsemble(math.log(odds), {})
    assert model.score(documents(spark, rows)).count() == len(rows)
