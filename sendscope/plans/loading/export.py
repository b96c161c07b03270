"""Export a cleaned copy of the event log, partitioned by month."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    EVENT_TYPES,
    RECIPIENT_KEY,
    click_target,
    is_event_type,
)
from sendscope.functions.times import month_label
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.running import Groups
from sendscope.session import run_concurrently
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import (
    collect_distinct_values,
    truncate_partitions,
    overwrite_partitions,
)
from sendscope.sources.workspace import find_paths, materialize, make_unique_folder_path

_MONTH_COLUMN = "event_month"
_HIT_KEY = (*RECIPIENT_KEY, "event_type", "event_date", "target", _MONTH_COLUMN)


def split_valid_and_rejected_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into deduplicated valid events and rejected events with a ``reason``.

    Valid events that differ only by ID are merged into one tracking hit and counted in ``fired``.
    """
    rejection_reason = (
        F.when(F.col("campaign_id").isNull(), "no_campaign")
        .when(F.col("contact_id").isNull(), "no_contact")
        .when(F.col("event_date").isNull(), "no_time")
        .when(~is_event_type(*EVENT_TYPES).eqNullSafe(True), "unknown_type")
    )
    validated = events.withColumns(
        {
            "event_type": F.lower(F.trim("event_type")),
            "target": click_target(),
            _MONTH_COLUMN: month_label(),
        }
    ).withColumn("reason", rejection_reason)
    rejected = deduplicate_events(
        validated.dropna(subset=["reason"]), *_HIT_KEY, "reason"
    )
    return _deduplicate_hits(
        validated.filter(F.col("reason").isNull())
    ), _rebalance_by_month(rejected)


def _deduplicate_hits(events: DataFrame) -> DataFrame:
    """Return one row per tracking hit, partitioned so that each task writes to few months.

    Range partitioning by time lets both aggregations and the write share a single shuffle. If the
    log is heavily skewed toward one timestamp, duplicates must be reduced before the shuffle.
    """
    time_groups = Groups.of(events, "event_date", *RECIPIENT_KEY)
    partitioned = (
        events if time_groups.heavy else events.repartitionByRange(*time_groups.keys)
    )
    hits = (
        deduplicate_events(partitioned, *_HIT_KEY)
        .groupBy(*_HIT_KEY)
        .agg(F.min("event_id").alias("event_id"), F.count("*").alias("fired"))
        .select("event_id", *_HIT_KEY, "fired")
    )
    return _rebalance_by_month(hits) if time_groups.heavy else hits


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month, letting AQE coalesce small partitions and split large ones."""
    return df.hint("rebalance", _MONTH_COLUMN)


def export_clean_events(
    events: DataFrame, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write ``clean`` and ``quarantine`` under ``folder`` and return the stored clean events.

    Only the exported months (``months``, or by default all months in ``events``) are overwritten.
    This applies to both outputs, even if a partition ends up empty. Quarantined events that now
    have a timestamp are removed from the undated partition.
    """
    spark = events.sparkSession
    if months is not None:
        events = events.filter(month_label().isin(*months))
    valid, rejected = split_valid_and_rejected_events(events)

    def write_output(df: DataFrame, name: str) -> None:
        output_path = f"{folder}/{name}"
        if find_paths(spark, f"{output_path}/{_MONTH_COLUMN}=*"):
            df = materialize(df)
            exported_months = (
                collect_distinct_values(events, month_label())
                if months is None
                else set(months)
            )
            truncate_partitions(
                df,
                output_path,
                _MONTH_COLUMN,
                exported_months - collect_distinct_values(df, _MONTH_COLUMN),
            )
        overwrite_partitions(df, output_path, _MONTH_COLUMN)

    undated_paths = find_paths(spark, f"{folder}/quarantine/{_MONTH_COLUMN}=undated")
    run_concurrently(
        spark,
        [
            partial(write_output, valid, "clean"),
            partial(write_output, rejected, "quarantine"),
        ],
    )
    for path in undated_paths:
        quarantined = spark.read.schema(rejected.drop(_MONTH_COLUMN).schema).parquet(
            path
        )
        dated_ids = filter_events(events, having=["event_date"]).select("event_id")
        remaining = materialize(quarantined.join(dated_ids, "event_id", "left_anti"))
        if remaining.count() < quarantined.count():
            remaining.write.parquet(path, mode="overwrite")
    return (
        spark.read.schema(valid.schema).parquet(f"{folder}/clean").select(valid.columns)
    )


def run_export_clean_events(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Clean the event log and export it by month, quarantining invalid events."""
    events = Dataset(spark, data_dir).events
    months = [month] if month else None
    return export_clean_events(
        events, folder or make_unique_folder_path(spark, "export"), months
    )
