"""Tests for the general-purpose operators, checked against plain Python reference results."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from sendscope.operators import expand, joins
from sendscope.operators.components import connected_components
from sendscope.operators.pairs import LARGE_GROUP_THRESHOLD_SETTING, count_shared_groups
from sendscope.operators.running import (
    HEAVY_ROWS_SETTING,
    Groups,
    running_last,
    running_max,
    running_sum,
)
from sendscope.schemas import CAMPAIGNS
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("heavy_rows, heavy_groups", [(10_000, 0), (40, 2)])
def test_running_aggregates(spark, configure, backwards, heavy_rows, heavy_groups):
    rng = Random(3)
    rows = [
        (key, step, rng.choice([None] * 8 + [rng.randrange(-9, 9)]))
        for key, length in (("large", 200), (None, 60), ("small", 5))
        for step in [None, *range(length)]
    ]
    expected, seen_values = [], defaultdict(list)
    for key, step, value in rows[::-1] if backwards else rows:
        previous = seen_values[key][-1] if seen_values[key] else None
        seen_values[key] += [] if value is None else [value]
        peak = max(seen_values[key], default=None)
        expected.append((key, step, value, sum(seen_values[key]), peak, previous))

    configure({HEAVY_ROWS_SETTING: heavy_rows})
    df = table(spark, "key string, step int, value int", rng.sample(rows, len(rows)))
    groups = Groups.of(df, "key")
    result = groups.running(
        df,
        ["step"],
        backwards,
        total=running_sum(F.zeroifnull("value")),
        peak=running_max(F.col("value")),
        previous=running_last(F.col("value"), include_current=False),
    )
    assert len(groups.heavy) == heavy_groups
    assert_rows(result, expected)


def test_duplicate_rows_in_skewed_group_are_numbered_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    zero = F.floor(F.col("id") / 200_000)
    df = spark.range(0, 200_000, 1, 10).select(zero.alias("key"), zero.alias("at"))
    numbered = Groups.of(df, "key").running(df, ["at"], number=running_sum(F.lit(1)))
    result = numbered.select("number", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(result.number) == list(range(1, 200_001))
    assert result.task.nunique() > 1


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    joined = joins.lookup_join(skewed, skewed.groupBy("key").count(), "key")
    result = joined.groupBy("key").agg(F.max("id"), F.max("count"))
    result.collect()
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    "count, length, expected", [(5, 4, True), (6, 4, False), (1, 99, False)]
)
def test_only_small_tables_are_broadcast(
    spark, configure, monkeypatch, count, length, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 100)
    keys = spark.range(count).select(F.lpad("id", length, "0").alias("key"))
    joined = keys.join(joins.broadcast_if_small(keys), "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == expected


def test_fan_out(spark):
    counts = [None, -1, 0, 1, expand.BLOCK_SIZE, 2 * expand.BLOCK_SIZE + 1]
    parents = table(spark, "key int, wanted bigint", enumerate(counts))
    expected = [
        (key, n, index) for key, n in enumerate(counts) for index in range(n or 0)
    ]
    assert_rows(expand.fan_out(parents, "key", "wanted", "index"), expected)


def test_explode_days(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    date_ranges = [(start, end), (end, end), (end, start), (None, end)]
    days = expand.explode_days(
        table(spark, "start_date date, end_date date", date_ranges), "day"
    )
    assert_rows(days.select("day"), [(start,), (date(2024, 2, 29),), (end,), (end,)])


def test_mailing_lists_round_trip_through_explode_and_rebuild(spark):
    long_list = Random(1).choices([None, *range(900)], k=3 * expand.BLOCK_SIZE + 7)
    mailing_lists = {1: long_list, 2: [30, 10, 20], 3: [], 4: None}
    rows = [
        {"campaign_id": key, "mailing_list": members}
        for key, members in mailing_lists.items()
    ]
    campaigns = table(spark, CAMPAIGNS, rows)
    rebuilt = expand.with_mailing_lists(campaigns, expand.explode_recipients(campaigns))
    assert_rows(
        rebuilt.select("campaign_id", "mailing_list"), {**mailing_lists, 4: []}.items()
    )


def test_explode_through_first_flagged_handles_block_boundaries(spark):
    size = expand.BLOCK_SIZE
    campaigns = table(
        spark, CAMPAIGNS, [{"campaign_id": 1, "mailing_list": list(range(3 * size))}]
    )
    days = table(spark, "campaign_id bigint, day int", [(1, day) for day in range(4)])
    flagged_rows = [(1, 0, 0), (1, 1, size - 1), (1, 2, size), (1, 2, 2 * size)]
    flagged = table(
        spark, "campaign_id bigint, day int, list_position int", flagged_rows
    )
    exploded = expand.explode_through_first_flagged(campaigns, days, flagged)
    summary = exploded.groupBy("day").agg(F.count("*"), F.count_if("is_stop"))
    assert_rows(summary, [(0, 1, 1), (1, size, 1), (2, size + 1, 1), (3, 3 * size, 0)])


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(5).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(300, 340)),
        (7, 7),
        (-1, 0),
    ]
    expected = [
        *((node, 100) for node in range(101, 200)),
        *((node, 300) for node in [*range(301, 340), 900]),
        (0, -1),
    ]
    assert_rows(
        connected_components(table(spark, "a bigint, b bigint", edges * 2)), expected
    )


@pytest.mark.parametrize("crowd, at_least", [(256, 2), (4, 1), (8, 3)])
def test_shared_group_counts_are_exact_for_any_size_threshold(
    spark, configure, crowd, at_least
):
    rng = Random(2)
    sizes = [30, 30, 20, 12, *rng.choices(range(1, 7), k=25)]
    groups = [sorted(rng.sample(range(30), size)) for size in sizes]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    rows = [(key, item) for key, items in enumerate(groups) for item in items]
    configure({LARGE_GROUP_THRESHOLD_SETTING: crowd})
    result = count_shared_groups(
        table(spark, "key int, item int", rows), "key", "item", at_least
    )
    assert_rows(
        result, [(*pair, n) for pair, n in pair_counts.items() if n >= at_least]
    )
