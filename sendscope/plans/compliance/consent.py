"""Consent audits for sent emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import OPTOUT, RECIPIENT_KEY, SENT
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.running import Groups, running_last
from sendscope.sources.dataset import Dataset

CONSENT_CLASSES = ("allowed", "opted_out", "unclear", "deleted", "no_record")


def sends_after_optout(events: DataFrame) -> DataFrame:
    """Return the emails sent after the contact's first opt-out from any campaign."""
    valid_events = filter_events(events, having=["contact_id", "event_date"])
    optouts = filter_events(valid_events, OPTOUT)
    first_optouts = optouts.groupBy("contact_id").agg(
        F.min("event_date").alias("opted_out_at")
    )
    campaign_optouts = (
        optouts.dropna(subset=["campaign_id"])
        .groupBy(*RECIPIENT_KEY)
        .agg(F.min("event_date").alias("left_campaign_at"))
    )
    sent_at = F.col("event_date")
    sends = deduplicate_events(
        filter_events(valid_events, SENT), *RECIPIENT_KEY, sent_at
    )
    violations = lookup_join(sends, first_optouts, "contact_id", "inner").filter(
        sent_at > F.col("opted_out_at")
    )
    return lookup_join(violations, campaign_optouts, RECIPIENT_KEY).select(
        "event_id",
        *RECIPIENT_KEY,
        sent_at.alias("sent_at"),
        "opted_out_at",
        F.datediff(event_day(), event_day("opted_out_at")).alias("days_after"),
        (sent_at > F.col("left_campaign_at")).eqNullSafe(True).alias("same_campaign"),
    )


def consent_at_send_time(
    events: DataFrame, contacts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count each campaign's sends by the contact's consent status as of the send time.

    Contact records and sends are unioned into one timeline per contact, and the status is
    forward-filled. The initial record has a null timestamp, so it sorts before all updates.
    """
    status = (
        F.when(F.col("deleted"), "deleted")
        .when(F.col("opted_out"), "opted_out")
        .when(F.col("opted_out").isNull(), "unclear")
        .otherwise("allowed")
    )
    status_history = union_all(contacts, updates).select(
        "contact_id",
        F.col("changed_at").alias("event_date"),
        "update_id",
        status.alias("status"),
    )
    required_cols = [*RECIPIENT_KEY, "event_date"]
    sends = filter_events(events, SENT, having=required_cols).select(
        "event_id", *required_cols
    )
    timeline = union_all(status_history, sends).withColumn(
        "is_send", F.col("status").isNull()
    )
    contact_groups = Groups.of(timeline, "contact_id")
    filled = contact_groups.running(
        contact_groups.colocate(timeline).distinct(),
        ["event_date", "is_send", "update_id"],
        in_force=running_last(F.col("status")),
    )
    effective_status = F.coalesce("in_force", F.lit("no_record"))
    status_counts = [
        F.count_if(effective_status == name).alias(name) for name in CONSENT_CLASSES
    ]
    return (
        filled.filter("is_send")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("sends"), *status_counts)
    )


def run_sends_after_optout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emails sent to contacts who had already opted out."""
    return sends_after_optout(Dataset(spark, data_dir).events)


def run_consent_at_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every send against the contact's consent status at send time."""
    data = Dataset(spark, data_dir)
    return consent_at_send_time(data.events, data.contacts, data.contact_updates)
