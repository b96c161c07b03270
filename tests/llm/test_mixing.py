"""Tests for source mixing: target sizes, quota allocation and block packing."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sendscope.llm.mixing import (
    allocate_quotas,
    cyclic_weights,
    mix_sources,
    run_source_mix,
)
from tests.building import table
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def test_quotas_match_sainte_lague_apportionment(spark, everything_is_heavy):
    source_rows = [
        ("a", 53.0, 99),
        ("b", 24.0, 99),
        ("c", 23.0, 4),
        ("d", 24.0, 99),
        ("e", 1.0, 99),
    ]
    allocated, assignments = Counter(), []
    for block in range(40):
        eligible_rows = (row for row in source_rows if allocated[row[0]] < row[2])
        source = max(
            eligible_rows,
            key=lambda row: Fraction(row[1]) / (2 * allocated[row[0]] + 1),
        )[0]
        allocated[source] += 1
        assignments.append((source, block // 7))
    input_df = table(spark, "source string, target double, available long", source_rows)
    quotas_df = allocate_quotas(input_df, 40, 7).drop("first_block")
    assert_rows(
        quotas_df, [(*key, count) for key, count in Counter(assignments).items()]
    )


def test_redistributes_excess_from_capped_sources_and_fills_blocks(spark):
    sizes_by_source = {
        "tiny": [10],
        "small": [50, 40],
        None: [300, 0, 200],
        "large": [390],
        "idle": [10],
    }
    texts = [
        (generate_text(size, size), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    input_df = documents(
        spark, [(i, text, None, source) for i, (text, source) in enumerate(texts)]
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("tiny", 4.0), ("small", 2.0), (None, 1.0), ("large", 3.0)],
    )
    mix = mix_sources(input_df, weights_df, block_words=5, shard_blocks=50)
    totals_df = (
        mix.summary().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert_rows(
        totals_df,
        [
            ("tiny", 10, 30.0, 30),
            ("small", 90, 270.0, 270),
            (None, 500, 175.0, 175),
            ("large", 390, 525.0, 525),
            ("idle", 10, 0.0, 0),
        ],
    )
    block_sizes = Counter()
    shard_sizes = Counter()
    word_usage = Counter()
    for piece in mix.pieces().collect():
        block_sizes[piece.source, piece.block] += piece.words
        shard_sizes[piece.shard] += piece.words
        end = piece.first_word + piece.words
        assert end <= len(texts[piece.doc_id][0].split())
        word_usage.update(
            (piece.doc_id, piece.epoch, offset)
            for offset in range(piece.first_word, end)
        )
    assert set(block_sizes.values()) == {5} and set(word_usage.values()) == {1}
    assert shard_sizes == dict.fromkeys(range(4), 250)


def test_mix_approximates_targets_regardless_of_partition_count(
    spark, sample, configure
):
    rows = run_source_mix(spark, sample("sf0.001").folder).collect()
    sampled_words = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01)
    configure({"spark.sql.shuffle.partitions": 7})
    assert_rows(run_source_mix(spark, sample("sf0.001").folder), rows)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["é", None, "a", "Z", "", "a"]
    weights_df = cyclic_weights(
        documents(spark, [(1, "", None, source) for source in sources])
    )
    assert_rows(weights_df, [("", 1), ("Z", 2), ("a", 3), ("é", 1), (None, 2)])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_summary_has_one_row_per_edge_case_document(spark, rows):
    input_df = documents(spark, rows)
    summary = mix_sources(input_df, cyclic_weights(input_df)).summary().toArrow()
    assert_rows(
        summary.select([0, 1]), [(row[0], len(split_words(row[1]))) for row in rows]
    )
    sizes_and_taken = collect_sorted_rows(summary.select(["size", "taken"]))
    assert all(taken <= 3 * size for size, taken in sizes_and_taken)
    assert sum(size - taken for size, taken in sizes_and_taken) == 0
