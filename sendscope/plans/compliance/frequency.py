"""Detect contacts who are sent more emails than the frequency cap allows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import SENT
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.ordered import with_trailing_sum
from sendscope.operators.running import Groups
from sendscope.sources.dataset import Dataset


def frequency_cap_breaches(
    events: DataFrame, cap: int = 3, period: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Summarize breaches for each contact with more than ``cap`` sends in a rolling ``period``."""
    send_key = ["contact_id", "event_date"]
    sends = filter_events(events, SENT, having=send_key)
    contact_groups = Groups.of(sends, "contact_id")
    send_counts = (
        deduplicate_events(contact_groups.colocate(sends), *send_key)
        .groupBy(*send_key)
        .count()
    )
    rolling_sends = F.col("trailing_sum")
    return (
        with_trailing_sum(
            send_counts, contact_groups, "count", period, include_start=False
        )
        .groupBy("contact_id")
        .agg(
            F.sum("count").alias("sends"),
            F.sum(F.when(rolling_sends > cap, F.col("count"))).alias("breaches"),
            F.min(F.when(rolling_sends > cap, F.col("event_date"))).alias(
                "first_breach_at"
            ),
            F.max(rolling_sends).alias("peak_load"),
            F.min_by("event_date", F.struct(-rolling_sends, "event_date")).alias(
                "peak_at"
            ),
        )
        .filter(F.col("peak_load") > cap)
    )


def run_frequency_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who were sent more than three emails within seven days."""
    return frequency_cap_breaches(Dataset(spark, data_dir).events)
