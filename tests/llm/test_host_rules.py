"""Tests for document quality rules and host-level filtering."""

import random

import pytest
from pyspark.sql import functions as F

from sendscope.llm.host_rules import (
    fit_beta_prior,
    drop_low_quality,
    extract_host,
    evaluate_document_quality,
)
from sendscope.llm.text_statistics import with_text_counts
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import documents, generate_text


def test_text_counts_match_expected_values(spark):
    rows = [
        (1, "a b c x a b c"),
        (2, "a a a a"),
        (3, "<é> 😀\n\n \n<é> 😀\n \nend\n<é> 😀 "),
        (4, "a b"),
        (5, None),
    ]
    counts_df = with_text_counts(documents(spark, rows), "doc_id")
    assert_rows(
        counts_df,
        [
            (1, 7, 7, 0, 1, 0, 6),
            (2, 4, 4, 0, 1, 0, 4),
            (3, 7, 15, 6, 4, 1, 0),
            (4, 1, 3, 0, 1, 0, 0),
            (5, 0, 0, 0, 0, 0, 0),
        ],
    )
    plan = get_physical_plan(counts_df.filter("n_words > 1 AND n_repeat_words > 1"))
    assert plan.count("flatten") == 1 and "Python" not in plan


def test_quality_rules_at_threshold_boundaries(spark):
    def generate_text_with_repeat(repeated_words: int, filler_words: int) -> str:
        return f"{generate_text(repeated_words, 'r')} {generate_text(filler_words, 'o')} {generate_text(repeated_words, 'r')}"

    cases = [
        (generate_text(49, 1), True, False),
        (generate_text(50, 1), False, True),
        (generate_text_with_repeat(25, 50), False, True),
        (generate_text_with_repeat(25, 49), True, False),
        (generate_text(100, 2) + "#" * 25, False, True),
        (generate_text(100, 2) + "#" * 26, False, False),
        (generate_text(100, 3) + "\nmenu" * 3, False, True),
        (generate_text(100, 3) + "\nmenu" * 4, False, False),
    ]
    quality_df = evaluate_document_quality(
        documents(spark, [(i, row[0]) for i, row in enumerate(cases)])
    )
    expected = [(i, *row[1:], None) for i, row in enumerate(cases)]
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept", "host_failure_rate"),
        expected,
    )


def test_drops_entire_low_quality_host_but_not_small_host(spark):
    counts_by_host = {"spam": (45, 5), "unlucky": (2, 1), None: (20, 1)}
    counts_by_host |= {f"fine{i}": (2, 18) for i in range(25)}
    texts = [
        (text, host)
        for host, (n_failing, n_passing) in counts_by_host.items()
        for text in ["too short"] * n_failing + [generate_text(50, host)] * n_passing
    ]
    input_df = documents(spark, [(7, text, None, host) for text, host in texts])
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.schema == input_df.schema
    expected = [
        (host, n_passing)
        for host, (_, n_passing) in counts_by_host.items()
        if host != "spam"
    ]
    assert_rows(filtered_df.groupBy("source").agg(F.count("*")), expected)


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(2, 60) for _ in range(5000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    mean, concentration = fit_beta_prior(
        table(spark, "documents long, failures long", host_counts)
    )
    assert mean == pytest.approx(0.2, abs=0.01) and concentration == pytest.approx(
        10, rel=0.15
    )


def test_extracts_normalized_host_from_url(spark):
    urls = [
        ("https://WWW.Example.org:8/a?b",),
        ("http://m.example.org",),
        ("no url",),
        (None,),
    ]
    hosts_df = table(spark, "url string", urls).select(extract_host(F.col("url")))
    assert_rows(hosts_df, [("example.org",), ("m.example.org",), (None,), (None,)])
