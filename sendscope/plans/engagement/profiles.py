"""Engagement frequency and recency per contact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    ENGAGEMENT_EVENT_TYPES,
    OPEN,
    SENT,
    is_event_type,
    event_time_if_type,
    event_type_counts,
)
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import lookup_join, global_aggregate
from sendscope.operators.running import Groups, running_sum
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def contact_engagement_profile(
    contacts: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Compute each contact's event counts, idle days, and rank and decile by clicks, then opens.

    Ranking runs over the distinct (clicks, opens) pairs rather than over individual contacts.
    """
    unique_events = deduplicate_events(
        filter_events(events, SENT, *ENGAGEMENT_EVENT_TYPES, having=["contact_id"]),
        "contact_id",
        "event_type",
        F.when(is_event_type(CLICK), F.col("campaign_id")).alias("clicked_campaign"),
        event_time_if_type(*ENGAGEMENT_EVENT_TYPES).alias("engaged_at"),
    )
    activity = unique_events.groupBy("contact_id").agg(
        *event_type_counts(sent=SENT, opens=OPEN, click_count=CLICK),
        F.count_distinct("clicked_campaign").alias("campaigns_clicked"),
        F.max("engaged_at").alias("last_engaged_at"),
    )
    profiles = contacts.select("contact_id").join(activity, "contact_id", "left")
    profiles = materialize(profiles.fillna(0))

    rank_key = ["click_count", "opens"]
    histogram = profiles.groupBy(*rank_key).count()
    cumulative_count = running_sum(F.col("count"))
    ranked = Groups.of(histogram).running(
        histogram, rank_key, backwards=True, up_to=cumulative_count
    )
    higher_ranked_count = F.col("up_to") - F.col("count")
    decile = 1 + F.floor(
        10 * higher_ranked_count / global_aggregate(histogram, F.sum("count"))
    )
    return lookup_join(profiles, ranked, rank_key).select(
        *profiles.columns,
        F.datediff(F.lit(as_of), event_day("last_engaged_at")).alias("idle_days"),
        (higher_ranked_count + 1).alias("engagement_rank"),
        decile.cast("int").alias("decile"),
    )


def unengaged_contacts(events: DataFrame, min_ignored: int = 5) -> DataFrame:
    """Return contacts with at least ``min_ignored`` sends since last engaging, and the reason."""
    dated_events = filter_events(events, having=["contact_id", "event_date"])
    latest_activity = (
        filter_events(dated_events, DELIVERED, *ENGAGEMENT_EVENT_TYPES)
        .groupBy("contact_id")
        .agg(
            F.max(event_time_if_type(*ENGAGEMENT_EVENT_TYPES)).alias("last_engaged_at"),
            F.max(event_time_if_type(DELIVERED)).alias("last_delivered_at"),
        )
    )
    last_engaged_at = F.col("last_engaged_at")
    sends = deduplicate_events(
        filter_events(dated_events, SENT), "contact_id", "event_date"
    )
    is_deliverable = F.max("last_delivered_at") >= F.min("event_date")
    return (
        lookup_join(sends, latest_activity, "contact_id")
        .filter(last_engaged_at.isNull() | (F.col("event_date") > last_engaged_at))
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("ignored_sends"),
            F.min("event_date").alias("first_ignored_at"),
            F.max("event_date").alias("last_ignored_at"),
            F.max(last_engaged_at).alias("last_engaged_at"),
            F.when(is_deliverable, "silent").otherwise("undeliverable").alias("reason"),
        )
        .filter(F.col("ignored_sends") >= min_ignored)
    )


def run_contact_engagement_profile(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Profile and rank every contact by engagement."""
    data = Dataset(spark, data_dir)
    return contact_engagement_profile(data.contacts, data.events, as_of)


def run_unengaged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who ignored, or never received, their last five or more emails."""
    return unengaged_contacts(Dataset(spark, data_dir).events)
