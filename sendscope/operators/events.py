"""Event log filtering, deduplication and counting shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.functions.events import is_event_type, event_type_counts


def filter_events(
    events: DataFrame, *event_types: str, having: Sequence[str] = ()
) -> DataFrame:
    """Return events of the given types (all by default) whose ``having`` columns are non-null."""
    filtered = events.filter(is_event_type(*event_types)) if event_types else events
    # Unlike dropna, these predicates are pushed down to the Parquet reader.
    for column in having:
        filtered = filtered.filter(F.isnotnull(column))
    return filtered


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping duplicates caused by redelivery.

    Duplicates are identical, so a plain ``distinct`` on the projected columns is enough, and each
    task deduplicates locally before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def count_events_per_contact(events: DataFrame, **event_types: str) -> DataFrame:
    """Count distinct events by type per ``contact_id`` (including null); keywords name the counts."""
    deduplicated = deduplicate_events(
        filter_events(events, *event_types.values()), "contact_id", "event_type"
    )
    return deduplicated.groupBy("contact_id").agg(*event_type_counts(**event_types))
