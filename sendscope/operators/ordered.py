"""Trailing window sums and exact medians, both built on running sums to handle skewed groups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendscope.operators.joins import lookup_join
from sendscope.operators.running import Groups, running_sum


def with_trailing_sum(
    df: DataFrame,
    groups: Groups,
    value_col: str,
    duration: timedelta,
    include_start: bool,
) -> DataFrame:
    """Add ``trailing_sum``, the sum of ``value_col`` over the ``duration`` ending at each row.

    ``df`` must have one row per group and ``event_date``. ``include_start`` controls whether the
    window includes a row exactly ``duration`` earlier. A range frame would recompute the sum for
    every row; here each value is added once and subtracted once when it expires.
    """
    is_expiry = F.col("_expires")
    changes = df.withColumn("_expires", F.explode(F.lit([False, True]))).withColumns(
        {
            "_at": F.when(is_expiry, F.col("event_date") + duration).otherwise(
                F.col("event_date")
            ),
            "_goes_last": is_expiry if include_start else ~is_expiry,
        }
    )
    delta = F.when(is_expiry, -F.col(value_col)).otherwise(F.col(value_col))
    running_totals = groups.running(
        changes, ["_at", "_goes_last"], trailing_sum=running_sum(delta)
    )
    return running_totals.filter(~is_expiry).select(*df.columns, "trailing_sum")


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col`` from the ``count`` per distinct value.

    Null values are ignored. For an even count the median is the mean of the two middle values.
    """
    non_null = histogram.dropna(subset=[value_col])
    totals = non_null.groupBy(*keys).agg(F.sum("count").alias("_total"))
    cumulative = Groups.of(non_null, *keys).running(
        non_null, [value_col], _up_to=running_sum(F.col("count"))
    )
    midpoint_offset = 2 * F.col("_up_to") - F.col("_total")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    return (
        lookup_join(cumulative, totals, keys)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias(output_col))
    )
