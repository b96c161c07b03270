"""Apply suppression rules to mailing lists before sending."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    NEGATIVE_EVENT_TYPES,
    OPTOUT,
    RECIPIENT_KEY,
    is_event_type,
)
from sendscope.operators.events import filter_events
from sendscope.operators.expand import explode_recipients, with_mailing_lists
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.running import Groups, running_sum
from sendscope.schemas import CAMPAIGNS
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

CLEANED_CAMPAIGNS = replace(
    CAMPAIGNS,
    name="cleaned_campaigns",
    comment="Campaigns whose lists hold only contacts who may be mailed, each once",
)


def _classify_contacts(
    contacts: DataFrame, events: DataFrame, issues: DataFrame
) -> DataFrame:
    negative_signals = union_all(
        filter_events(events, *NEGATIVE_EVENT_TYPES).select(
            "contact_id", is_event_type(OPTOUT).alias("unsubscribed")
        ),
        issues.select("contact_id", F.lit(False).alias("unsubscribed")),
    )
    flagged_contacts = negative_signals.groupBy("contact_id").agg(
        F.max("unsubscribed").alias("unsubscribed")
    )
    verdict = (
        F.when(F.col("opted_out") | F.col("unsubscribed"), "opted_out")
        .when(F.col("unsubscribed").isNotNull(), "complained")
        .otherwise("keep")
    )
    contacts_with_flags = contacts.join(flagged_contacts, "contact_id", "left")
    return contacts_with_flags.select("contact_id", verdict.alias("verdict"))


def suppress_mailing_lists(
    campaigns: DataFrame, contacts: DataFrame, events: DataFrame, issues: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` to every mailing list entry and a ``new_position`` to retained entries.

    The first matching verdict is used, in this order: unknown, repeat, opted_out, complained, keep.
    """
    entries = explode_recipients(campaigns)
    first_positions = entries.groupBy(*RECIPIENT_KEY).agg(
        F.min("list_position").alias("first_position")
    )
    verdict = (
        F.when(F.col("verdict").isNull(), "unknown")
        .when(F.col("list_position") > F.col("first_position"), "repeat")
        .otherwise(F.col("verdict"))
    )
    enriched = lookup_join(
        entries, _classify_contacts(contacts, events, issues), "contact_id"
    )
    classified = lookup_join(enriched, first_positions, RECIPIENT_KEY).select(
        *entries.columns, verdict.alias("verdict")
    )
    is_retained = F.col("verdict") == "keep"
    numbered = Groups.of(entries, "campaign_id").running(
        classified, ["list_position"], kept=running_sum(is_retained.cast("int"))
    )
    new_position = F.when(is_retained, F.col("kept") - 1).cast("int")
    return numbered.select(*classified.columns, new_position.alias("new_position"))


def cleaned_campaigns(campaigns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all campaigns with suppressed entries removed, preserving mailing list order."""
    return with_mailing_lists(campaigns, verdicts.filter(F.col("verdict") == "keep"))


def run_suppress_mailing_lists(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the campaigns with cleaned mailing lists and return the verdict for every entry."""
    data = Dataset(spark, data_dir)
    verdicts = suppress_mailing_lists(
        data.campaigns, data.contacts, data.events, data.issues
    )
    verdicts = materialize(verdicts)
    target = Namespace.named_or_new(spark, namespace)
    target.publish_table(cleaned_campaigns(data.campaigns, verdicts), CLEANED_CAMPAIGNS)
    return verdicts
