"""Tests for column expression helpers."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sendscope.functions import lists, numbers, strict_json, texts, times
from tests.building import table


def evaluate(spark, data_type, values, function):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def sample_column(spark, column, num_partitions=4):
    return (
        spark.range(0, 20_000, 1, num_partitions)
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    micros = [round(ts.replace(tzinfo=UTC).timestamp() * 1e6) for ts in timestamps]

    def convert(func):
        return evaluate(
            spark, "timestamp_ntz", timestamps, lambda t: func(times.utc_instant(t))
        )

    assert convert(F.unix_micros) == micros
    assert convert(times.utc_time) == timestamps


def test_time_bucket_start_and_week_start(spark):
    sunday = [datetime(2024, 3, 10, 2, 59, 59)]
    bucket = evaluate(
        spark, "timestamp_ntz", sunday, lambda t: times.time_bucket_start(t, 30)
    )
    assert bucket == [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(spark, "timestamp_ntz", sunday, times.week_start) == [
        date(2024, 3, 4)
    ]


def test_scaled_measure(spark):
    def to_contacts(employees):
        return numbers.scaled_measure(employees, 10, 0, log=True)

    assert evaluate(spark, "bigint", [100, 1_000, 100_000, 0], to_contacts) == [
        46,
        69,
        115,
        None,
    ]
    rounded_ties = evaluate(
        spark, "double", [0.5, 0.7], lambda x: numbers.scaled_measure(x, 5, 0)
    )
    assert rounded_ties == [2, 4]


@pytest.mark.parametrize("parent, index", [(1, 1000), (2**62, 0)])
def test_derive_child_id_raises_on_collision_or_overflow(spark, parent, index):
    child_ids = evaluate(
        spark, "bigint", [3234], lambda p: numbers.derive_child_id(p, F.lit(10))
    )
    assert child_ids == [3234010]
    with pytest.raises(PySparkException, match="a parent"):
        evaluate(
            spark,
            "bigint",
            [parent],
            lambda p: numbers.derive_child_id(p, F.lit(index)),
        )


def test_text_functions(spark):
    tokens = evaluate(spark, "string", ["Très BIEN, it's 4½ 👍", None], texts.words)
    assert tokens == [["très", "bien", "it", "s", "4"], None]
    labels = evaluate(spark, "string", [" Web ", " ", None], texts.category)
    assert labels == ["web", "unknown", "unknown"]
    assert evaluate(spark, "string", ["A#b?c", "a?b#c", "?x"], texts.page_of) == [
        "A",
        "a",
        None,
    ]


def test_list_functions(spark):
    members = [[3, None, 3, 1], [], None]
    assert evaluate(spark, "array<bigint>", members, lists.list_length) == [4, 0, 0]
    assert evaluate(spark, "array<bigint>", members, lists.audience) == [[3, 1], [], []]
    assert evaluate(spark, "array<bigint>", members, lists.list_as_text) == [
        "3,null,3,1",
        "",
        None,
    ]


def test_strict_json_parsing(spark):
    def parse_integer(text):
        return strict_json.as_integer(strict_json.parse_object(text, ["n"])["n"])

    # Synthetic payloads that are deliberately malformed or of the wrong type.
    invalid = [
        '{"n":"7"}',
        '{"n":7.0}',
        '{"n":7}]',
        '{"n":7},{}]',
        "{'n':7}",
        '[{"n":7}]',
        None,
    ]
    valid = [' {"n" :\n7} ', '{"n":1,"n":7}', '{"x":{"y":1,"y":2},"n":7,"_marker":[]}']
    assert (
        evaluate(spark, "string", invalid + valid, parse_integer)
        == [None] * 7 + [7] * 3
    )
