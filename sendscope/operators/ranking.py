"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies a small constant limit on ``row_number`` before the shuffle, so each task
    contributes at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("place")
