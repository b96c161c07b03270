"""Completeness checks that compare expected events with logged events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    DELIVERED,
    OPEN,
    OPTOUT,
    RECIPIENT_KEY,
    SENT,
    SPAM,
    has_event_type,
)
from sendscope.operators.events import filter_events
from sendscope.operators.expand import explode_recipients
from sendscope.operators.joins import union_all
from sendscope.sources.dataset import Dataset

# Maps each violation to (logged event type, prerequisite event type).
FUNNEL_VIOLATIONS = {
    "delivered_unsent": (DELIVERED, SENT),
    "spam_undelivered": (SPAM, DELIVERED),
    "opened_undelivered": (OPEN, DELIVERED),
    "clicked_unopened": (CLICK, OPEN),
    "optout_unopened": (OPTOUT, OPEN),
}


def check_funnel_consistency(events: DataFrame) -> DataFrame:
    """Count recipients per campaign with each funnel violation and with none, ignoring timestamps."""
    violation_flags = [
        (has_event_type(logged_type) & ~has_event_type(required_type)).alias(violation)
        for violation, (logged_type, required_type) in FUNNEL_VIOLATIONS.items()
    ]
    return (
        filter_events(events, having=RECIPIENT_KEY)
        .groupBy(*RECIPIENT_KEY)
        .agg(*violation_flags)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("contact_count"),
            *(
                F.count_if(violation).alias(violation)
                for violation in FUNNEL_VIOLATIONS
            ),
            F.count_if(~F.greatest(*FUNNEL_VIOLATIONS)).alias("consistent"),
        )
    )


def reconcile_lists_with_sends(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Count contacts per campaign that were listed, mailed, both, or only one of the two.

    Includes campaign ids that appear in send events but not in ``campaigns``.
    """
    is_listed = F.col("is_listed")
    is_mailed = F.col("is_mailed")
    recipient_records = union_all(
        explode_recipients(campaigns).select(
            *RECIPIENT_KEY, F.lit(True).alias("on_list")
        ),
        filter_events(events, SENT).select(
            *RECIPIENT_KEY, F.lit(False).alias("on_list")
        ),
    )
    counts = (
        recipient_records.dropna()
        .groupBy(*RECIPIENT_KEY)
        .agg(
            F.bool_or("on_list").alias("is_listed"),
            (~F.bool_and("on_list")).alias("is_mailed"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count_if(is_listed).alias("listed"),
            F.count_if(is_mailed).alias("mailed"),
            F.count_if(is_listed & is_mailed).alias("listed_and_mailed"),
            F.count_if(~is_mailed).alias("listed_only"),
            F.count_if(~is_listed).alias("mailed_only"),
        )
    )
    return (
        campaigns.select("campaign_id", F.lit(True).alias("known_campaign"))
        .join(counts, "campaign_id", "full")
        .fillna(False)
        .fillna(0)
        .withColumn("coverage", F.try_divide("listed_and_mailed", "listed"))
    )


def run_funnel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipients whose events are missing a funnel step."""
    return check_funnel_consistency(Dataset(spark, data_dir).events)


def run_list_send_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mailing lists with send events."""
    dataset = Dataset(spark, data_dir)
    return reconcile_lists_with_sends(dataset.campaigns, dataset.events)
