"""Upsert new and corrected events from the relay's lines into the published event table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import click_target
from sendscope.functions.times import month_label
from sendscope.operators.conform import conform_schema
from sendscope.operators.joins import broadcast_if_small, union_all
from sendscope.operators.ranking import first_per_group
from sendscope.operators.repeats import colocate_duplicates
from sendscope.operators.screen import KeyScreen
from sendscope.plans.loading.event_lines import OK, parse_event_lines
from sendscope.schemas import EVENT_LOG, EVENT_SCALARS, EVENTS, STRING, column
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import collect_distinct_values
from sendscope.sources.workspace import materialize

MONTHLY_EVENTS = replace(EVENTS, partitioned_by="event_month").with_columns(
    column("event_month", STRING, "UTC month of the event as yyyy-MM, or undated")
)
_EVENTS_PER_TASK = 1_000_000


def to_monthly_events(events: DataFrame) -> DataFrame:
    """Conform events to the schema of the month-partitioned table."""
    with_month = conform_schema(events, EVENT_LOG.schema).withColumn(
        "event_month", month_label()
    )
    return conform_schema(with_month, MONTHLY_EVENTS.schema)


def once_by_month(events: DataFrame) -> DataFrame:
    """Deduplicate events by ID and conform them for the month-partitioned table's initial load.

    The log is shuffled only once, by ID, so each task writes one file per month in its partition.
    """
    event_log = conform_schema(events, EVENT_LOG.schema)
    colocated = colocate_duplicates(
        event_log, "event_id", event_log.count(), _EVENTS_PER_TASK
    )
    return to_monthly_events(
        first_per_group(colocated, ["event_id"], order=["event_id"])
    )


def merge_event_lines(
    namespace: Namespace, lines: DataFrame, report: bool = True
) -> DataFrame | None:
    """Upsert each event's most recently received valid line into the published event table.

    Only affected month partitions are rewritten, unless a full rewrite is cheaper. A table not yet
    partitioned by month is deduplicated and partitioned first. Existing events that cannot match
    an incoming line are copied without a shuffle. ``lines`` may be raw or already parsed. With
    ``report``, returns each merged ``event_id`` with its ``action``: inserted or replaced.
    """
    is_parsed = {"status", *EVENT_LOG.column_names} <= set(lines.columns)
    valid_lines = (lines if is_parsed else parse_event_lines(lines)).filter(
        F.col("status") == OK
    )
    latest_lines = first_per_group(
        valid_lines, ["event_id"], [F.desc("received_at"), F.desc("line_id")]
    )
    incoming = materialize(
        to_monthly_events(latest_lines).hint("rebalance", "event_month")
    )
    incoming_ids = broadcast_if_small(incoming.select("event_id"))
    key_filter = KeyScreen.of(incoming, "event_id")

    namespace.complete_swap(EVENTS.name)
    existing = namespace.read_table(EVENTS.name)
    if "event_month" not in existing.columns:
        existing = namespace.rewrite_table(MONTHLY_EVENTS, once_by_month)
    candidates, unaffected = key_filter.split(existing)
    # Replaced partitions are written twice, so a full rewrite is cheaper if more than half change.
    max_incremental_months = len(namespace.partition_values(EVENTS.name)) // 2
    affected_months = collect_distinct_values(incoming, "event_month")
    # Finding the replaced events requires a table scan, which a full rewrite does not need.
    if report or len(affected_months) <= max_incremental_months:
        lookup_columns = ["event_id", "event_month"]
        replaced = materialize(
            candidates.select(lookup_columns).join(incoming_ids, "event_id").distinct()
        )
        affected_months |= collect_distinct_values(replaced, "event_month")

    merged = union_all(
        unaffected, candidates.join(incoming_ids, "event_id", "left_anti"), incoming
    )
    if len(affected_months) > max_incremental_months:
        namespace.publish_table(merged, MONTHLY_EVENTS)
    elif affected_months:
        partition_rows = merged.filter(F.col("event_month").isin(affected_months))
        namespace.replace_partitions(partition_rows, MONTHLY_EVENTS, affected_months)

    if not report:
        return None
    replaced_actions = replaced.select(
        "event_id", F.lit("replaced").alias("action")
    ).distinct()
    return (
        incoming.select("event_id")
        .join(replaced_actions, "event_id", "left")
        .fillna("inserted", "action")
    )


def run_merge_event_lines(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Merge the raw lines into the event table, publishing the table first if it is missing."""
    data = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    target.publish_if_missing(once_by_month(data.events), MONTHLY_EVENTS)
    actions = materialize(merge_event_lines(target, data.event_lines))
    merged = conform_schema(target.read_table(EVENTS.name), EVENT_LOG.schema)
    events = merged.select(*EVENT_SCALARS, click_target().alias("target"))
    candidates, unaffected = KeyScreen.of(actions, "event_id").split(events)
    with_actions = candidates.join(broadcast_if_small(actions), "event_id", "left")
    return union_all(with_actions, unaffected).fillna("kept", "action")
