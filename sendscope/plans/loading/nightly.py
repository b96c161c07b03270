"""Nightly load that applies both feeds, opt-outs and GDPR erasure to a published namespace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope import schemas
from sendscope.functions.events import CLICK, is_event_type
from sendscope.operators.conform import conform_schema
from sendscope.operators.expand import explode_recipients
from sendscope.operators.joins import lookup_join, union_all
from sendscope.plans.compliance.erasure import erase_gdpr_contacts, gdpr_subjects
from sendscope.plans.loading.contacts import sync_optout_flags, upsert_contacts
from sendscope.plans.loading.event_lines import ingest_event_lines
from sendscope.plans.loading.event_merge import (
    MONTHLY_EVENTS,
    merge_event_lines,
    once_by_month,
)
from sendscope.plans.publishing.metrics_view import publish_metrics_view
from sendscope.plans.publishing.tables import read_marketing_tables, publish_tables
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset

ERASED_CONTACTS = schemas.TableSpec(
    "erased_contacts",
    "Bare ids of erased people, kept so that no feed can bring their data back",
    schemas.CONTACTS.columns[:1],
)


def load_nightly_batch(
    namespace: Namespace,
    tables: Mapping[str, DataFrame],
    lines: DataFrame,
    updates: DataFrame,
) -> None:
    """Merge event ``lines``, upsert contact ``updates``, sync opt-outs and erase GDPR subjects.

    Each of the six initial ``tables`` is published only if missing from the namespace. Every step
    is idempotent, so the load is safe to rerun, including after an interruption.
    """
    namespace.publish_if_missing(
        once_by_month(tables[schemas.EVENTS.name]), MONTHLY_EVENTS
    )
    missing_tables = {
        name: df for name, df in tables.items() if not namespace.has_table(name)
    }
    publish_tables(namespace, missing_tables)
    publish_metrics_view(namespace)

    parsed_events = ingest_event_lines(namespace, lines, parse_all=True)
    merge_event_lines(namespace, parsed_events, report=False)
    upsert_contacts(namespace, updates)
    sync_optout_flags(namespace, _read_stored_events(namespace))

    subjects = gdpr_subjects(namespace.read_table(schemas.ISSUES.name))
    if namespace.has_table(ERASED_CONTACTS.name):
        subjects = subjects.union(namespace.read_table(ERASED_CONTACTS.name)).distinct()
    erase_gdpr_contacts(
        namespace, namespace.publish_table(subjects, ERASED_CONTACTS), report=False
    )


def summarize_contact_references(namespace: Namespace) -> DataFrame:
    """Return attributes and per-table row counts for each published contact id, including null."""
    sources = {
        "known": namespace.read_table(schemas.CONTACTS.name),
        "event_count": _read_stored_events(namespace),
        "feedback_count": namespace.read_table(schemas.FEEDBACKS.name),
        "issue_count": namespace.read_table(schemas.ISSUES.name),
        "list_entries": explode_recipients(
            namespace.read_table(schemas.CAMPAIGNS.name)
        ),
    }
    references = union_all(
        *(df.withColumn("place", F.lit(name)) for name, df in sources.items())
    )
    contact_count, event_count, *other_counts = (
        F.count_if(F.col("place") == name).alias(name) for name in sources
    )
    counts = references.groupBy("contact_id").agg(
        (contact_count > 0).alias("known"),
        event_count,
        F.count_if(is_event_type(CLICK)).alias("click_count"),
        F.max("event_date").alias("last_event_at"),
        *other_counts,
    )
    # Join the attributes afterwards: aggregating a string column above would sort every event.
    attribute_cols = ("job_title", "device", "opted_out")
    by_contact = sources["known"].groupBy("contact_id")
    contact_attributes = by_contact.agg(
        *(F.max(name).alias(name) for name in attribute_cols)
    )
    return lookup_join(counts, contact_attributes, "contact_id").select(
        *counts.columns[:2], *attribute_cols, *counts.columns[2:]
    )


def _read_stored_events(namespace: Namespace) -> DataFrame:
    return conform_schema(
        namespace.read_table(schemas.EVENTS.name), schemas.EVENT_LOG.schema
    )


def run_nightly_load(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Update the published dataset and summarize the data stored for each contact."""
    data = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    load_nightly_batch(
        target, read_marketing_tables(data), data.event_lines, data.contact_updates
    )
    return summarize_contact_references(target)
