"""Sync the contact table and its history with the change feed and opt-out events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import OPTOUT
from sendscope.operators.events import filter_events
from sendscope.operators.joins import union_all
from sendscope.operators.ranking import first_per_group
from sendscope.operators.running import Groups, running_last, running_sum
from sendscope.schemas import CONTACT_ATTRIBUTES, CONTACTS, UTC_TIME, column
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

TIMESTAMPED_CONTACTS = CONTACTS.with_columns(
    column(
        "changed_at",
        UTC_TIME,
        "When the feed last changed the record, in UTC; else null",
    )
)


def apply_updates(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each contact's latest record with its ``changed_at``, excluding deleted contacts.

    Updates older than a contact's existing ``changed_at`` are ignored.
    """
    records = union_all(contacts, updates)
    latest_records = first_per_group(
        records, ["contact_id"], [F.desc("changed_at"), F.desc("update_id")]
    )
    return latest_records.filter(~F.col("deleted").eqNullSafe(True)).select(
        TIMESTAMPED_CONTACTS.column_names
    )


def upsert_contacts(namespace: Namespace, updates: DataFrame) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored table and return the result."""
    return namespace.rewrite_table(
        TIMESTAMPED_CONTACTS, lambda existing: apply_updates(existing, updates)
    )


def sync_optout_flags(namespace: Namespace, events: DataFrame) -> DataFrame:
    """Set ``opted_out`` for every stored contact with an opt-out event. Flags are never cleared.

    Returns those contacts, with their ``first_optout_at`` and whether the flag ``changed``.
    """
    namespace.complete_swap(CONTACTS.name)
    contacts = namespace.read_table(CONTACTS.name)
    optouts = materialize(
        filter_events(events, OPTOUT)
        .groupBy("contact_id")
        .agg(F.min("event_date").alias("first_optout_at"))
        .join(contacts, "contact_id")
        .withColumn("changed", ~F.col("opted_out").eqNullSafe(True))
        .select("contact_id", "first_optout_at", "changed")
    )
    optout_flag = F.when(F.col("changed"), True).otherwise(F.col("opted_out"))
    updated_contacts = contacts.join(optouts, "contact_id", "left").withColumn(
        "opted_out", optout_flag
    )
    namespace.publish_table(updated_contacts, namespace.stored_spec(CONTACTS.name))
    return optouts


def contact_history(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 contact history: one row per version, with its validity interval.

    No-op updates do not create a version, and only deletes leave gaps between intervals.
    """
    record = F.when(~F.col("deleted").eqNullSafe(True), F.struct(*CONTACT_ATTRIBUTES))
    timeline = union_all(contacts, updates).select(
        "contact_id",
        F.col("changed_at").alias("valid_from"),
        "update_id",
        record.alias("record"),
    )
    contact_groups = Groups.of(timeline, "contact_id")
    sort_order = ["valid_from"]
    deduplicated = first_per_group(
        contact_groups.colocate(timeline),
        ["contact_id", "valid_from"],
        [F.desc("update_id")],
    )
    with_previous = contact_groups.running(
        deduplicated,
        sort_order,
        before=running_last(F.struct("record"), include_current=False),
    )
    changes = with_previous.filter(
        ~F.col("record").eqNullSafe(F.col("before.record"))
    ).drop("before")
    has_record = F.col("record").isNotNull()
    versioned = contact_groups.running(
        changes, sort_order, version_number=running_sum(has_record.cast("int"))
    )
    with_valid_to = contact_groups.running(
        versioned,
        sort_order,
        backwards=True,
        valid_to=running_last(F.col("valid_from"), include_current=False),
    )
    return with_valid_to.filter(has_record).select(
        "contact_id",
        F.col("version_number").cast("int"),
        "valid_from",
        "valid_to",
        "record.*",
    )


def run_upsert_contacts(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Apply the change feed to the contact table, publishing the table first if it is missing."""
    data = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    target.publish_if_missing(data.contacts, CONTACTS)
    return upsert_contacts(target, data.contact_updates)


def run_sync_optout_flags(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Apply opt-out events to the contact table, publishing the table first if it is missing."""
    data = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    target.publish_if_missing(data.contacts, CONTACTS)
    optouts = sync_optout_flags(target, data.events)
    contacts = target.read_table(CONTACTS.name).select(CONTACTS.column_names)
    return contacts.join(optouts, "contact_id", "left").fillna({"changed": False})


def run_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full history of every contact's attributes."""
    data = Dataset(spark, data_dir)
    return contact_history(data.contacts, data.contact_updates)
