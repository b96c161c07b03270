"""Health metrics for the mail relay feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.numbers import sum_columns
from sendscope.functions.times import event_day
from sendscope.operators.joins import union_all
from sendscope.plans.loading.event_lines import ERROR_STATUSES, OK, parse_event_lines
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def compute_relay_feed_health(lines: DataFrame) -> DataFrame:
    """Count lines by status per arrival date, plus valid lines that were late or ``resent``.

    A line counts as resent if a valid line with the same event id arrived earlier.
    """
    is_ok = F.col("status") == OK
    arrival_date = event_day("received_at").alias("date")
    parsed = materialize(
        parse_event_lines(lines).select(arrival_date, "status", "late", "event_id")
    )
    daily_counts = parsed.groupBy("date").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in (OK, *ERROR_STATUSES)
        ),
        F.count_if(is_ok & F.col("late")).alias("late"),
        F.count_if(is_ok).alias("resent"),
    )
    valid_by_event_id = parsed.filter(is_ok).groupBy("event_id")
    resent_adjustments = valid_by_event_id.agg(
        F.min("date").alias("date"), F.lit(-1).alias("resent")
    )
    return (
        union_all(daily_counts, resent_adjustments)
        .groupBy("date")
        .agg(*sum_columns(*daily_counts.columns[1:]))
    )


def run_relay_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of valid, invalid, late and resent lines from the relay."""
    return compute_relay_feed_health(Dataset(spark, data_dir).event_lines)
