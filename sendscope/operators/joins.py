"""Joins and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_VALUE = 16


def broadcast_if_small(table: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a table of scalar columns if it is within the size threshold.

    Runs a job to estimate the size, unless there are no string columns and an upper bound on the
    row ``count`` is given. Spark itself only learns the size of an intermediate result after it
    has started shuffling both sides of the join.
    """
    row_bytes = _BYTES_PER_VALUE * len(table.columns)
    string_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    if count is None or string_lengths:
        estimated_bytes = (
            table.agg(F.sum(sum(string_lengths, F.lit(row_bytes)))).first()[0] or 0
        )
    else:
        estimated_bytes = count * row_bytes
    return F.broadcast(table) if estimated_bytes <= MOST_BROADCAST_BYTES else table


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    AQE splits a skewed join partition only if both sides are shuffled for the join and no
    downstream step relies on its output partitioning. A plain join adjacent to an aggregation on
    the same key does not qualify, leaving the hot key in a single task. A null-safe join partitions
    by different expressions, so it can always be split. It also matches null keys to each other.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery usable in any DataFrame."""
    return df.agg(agg_expr).scalar()
