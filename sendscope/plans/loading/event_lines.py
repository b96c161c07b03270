"""Parse and ingest the mail relay's raw JSON lines, quarantining invalid ones."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import RECIPIENT_KEY, click_cta, click_target
from sendscope.functions.strict_json import (
    allow_duplicate_keys,
    as_integer,
    as_string,
    as_string_map,
    parse_object,
)
from sendscope.operators.joins import global_aggregate, union_all
from sendscope.schemas import (
    EVENT_LINES,
    EVENT_LOG,
    EVENT_SCALARS,
    STRING,
    TableSpec,
    column,
)
from sendscope.session import run_concurrently
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

LOADED_EVENTS = TableSpec(
    "loaded_events",
    "Events parsed from the relay's lines, one row per good line",
    (*EVENT_LINES.columns[:2], *EVENT_LOG.columns),
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    "Lines from the relay that could not be loaded",
    (
        *EVENT_LINES.columns,
        column("status", STRING, "The first check that the line failed"),
    ),
)

OK = "ok"
ERROR_STATUSES = ("malformed", "no_id", "bad_reference", "bad_time")
LATENESS_THRESHOLD = timedelta(hours=24)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into event columns and add a validation ``status`` and a ``late`` flag.

    The first matching status is used, in this order: malformed, no_id, bad_reference, bad_time, ok.
    """
    allow_duplicate_keys(lines.sparkSession)
    fields = F.col("_fields")
    timestamp_str = F.regexp_substr(
        as_string(fields["event_date"]), F.lit(_TIMESTAMP_PATTERN)
    )
    event = F.struct(
        fields.isNull().alias("_malformed"),
        as_string(fields["event_id"]).alias("event_id"),
        *(as_integer(fields[key]).alias(key) for key in RECIPIENT_KEY),
        as_string(fields["event_type"]).alias("event_type"),
        timestamp_str.try_cast("timestamp_ntz").alias("event_date"),
        as_string_map(fields["metadata"]).alias("metadata"),
    )
    error_conditions = (
        F.col("_malformed"),
        F.col("event_id").isNull() | (F.col("event_id") == ""),
        F.col("campaign_id").isNull() | F.col("contact_id").isNull(),
        F.col("event_date").isNull(),
    )
    status = F.coalesce(*map(F.when, error_conditions, ERROR_STATUSES), F.lit(OK))
    # Flatten with a generator (inline) so downstream filters do not re-parse each line.
    parsed = lines.withColumn(
        "_fields", parse_object(F.col("payload"), EVENT_LOG.column_names)
    )
    flattened = parsed.select(*lines.columns, F.inline(F.array(event)))
    is_late = F.col("received_at") > F.col("event_date") + LATENESS_THRESHOLD
    return flattened.withColumns({"status": status, "late": is_late}).drop("_malformed")


def ingest_event_lines(
    namespace: Namespace, lines: DataFrame, parse_all: bool = False
) -> DataFrame:
    """Append new lines to the loaded events table, or to the quarantine table if invalid.

    Returns the parsed new lines. With ``parse_all``, also returns input lines already ingested.
    """
    # This predicate is pushed down to the scan, which then skips files from earlier loads.
    may_overlap = F.col("line_id") >= global_aggregate(lines, F.min("line_id"))
    existing_ids = lines.select("line_id").limit(0)
    for spec in (LOADED_EVENTS, QUARANTINED_LINES):
        if namespace.has_table(spec.name):
            existing = namespace.read_table(spec.name).filter(may_overlap)
            existing_ids = existing_ids.union(existing.select("line_id"))
    flagged = lines.join(
        existing_ids.distinct().withColumn("_stored", F.lit(True)), "line_id", "left"
    )
    is_new = F.isnull("_stored")
    is_valid = F.col("status") == OK
    parsed = materialize(
        parse_event_lines(flagged if parse_all else flagged.filter(is_new))
    )
    append_tasks = (
        partial(namespace.append_rows, parsed.filter(is_new & is_valid), LOADED_EVENTS),
        partial(
            namespace.append_rows, parsed.filter(is_new & ~is_valid), QUARANTINED_LINES
        ),
    )
    run_concurrently(namespace.spark, append_tasks)
    return parsed.drop("_stored")


def run_ingest_event_lines(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Ingest the raw lines and return every stored line with its status."""
    target = Namespace.named_or_new(spark, namespace)
    ingest_event_lines(target, Dataset(spark, data_dir).event_lines)
    loaded = target.read_table(LOADED_EVENTS.name).select(
        "line_id",
        F.lit(OK).alias("status"),
        *EVENT_SCALARS,
        click_target().alias("target"),
        click_cta().alias("cta"),
    )
    return union_all(
        loaded, target.read_table(QUARANTINED_LINES.name).select("line_id", "status")
    )
