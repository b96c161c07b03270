"""Streaming ingestion of raw event lines from the relay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import click_target
from sendscope.functions.times import event_day
from sendscope.operators.joins import union_all
from sendscope.plans.loading.event_lines import OK, parse_event_lines
from sendscope.schemas import EVENT_LINES
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import TOMBSTONE_COLUMN
from sendscope.streaming.base import StreamJob


class EventIngest(StreamJob):
    """Deduplicate events, keeping the valid line with the lowest ID, and quarantine invalid lines."""

    source = EVENT_LINES
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.events = self.table(
            "events",
            "event_id string, line_id bigint, campaign_id bigint, contact_id bigint,"
            " event_type string, event_date timestamp_ntz, metadata map<string,string>,"
            " late boolean",
            self.partitioning.by_time("event_date"),
            "event_id",
        )
        self.quarantine = self.table(
            "quarantine",
            "line_id bigint, received_at timestamp_ntz, payload string, status string",
            self.partitioning.by_time("received_at"),
            "line_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Track each event's lowest-ID valid line and the distinct event days across its lines.

        Each invalid line forms its own group.
        """
        is_valid = F.col("status") == OK
        lines = parse_event_lines(stream).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        groups = lines.groupBy(
            F.when(is_valid, F.col("event_id")), F.when(~is_valid, F.col("line_id"))
        )
        first_line = F.min_by(F.struct("*"), "line_id").alias("line")
        return groups.agg(first_line, F.collect_set(event_day()).alias("days")).select(
            "line.*", "days"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == OK
        self.quarantine.upsert(batch.filter(~is_valid), batch_id)
        # A line with a lower ID can move an event to another partition, so delete the stale row.
        partition_of = self.partitioning.by_time
        event_days = batch.filter(is_valid).withColumn("day", F.explode("days"))
        tombstones = event_days.filter(
            partition_of("day") != partition_of("event_date")
        ).select(
            "event_id",
            F.col("day").cast("timestamp_ntz").alias("event_date"),
            F.lit(True).alias(TOMBSTONE_COLUMN),
        )
        self.events.upsert(union_all(batch.filter(is_valid), tombstones), batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


def run_stream_ingest_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream raw lines into a deduplicated event table."""
    events = EventIngest(spark, folder).backfill(Dataset(spark, data_dir))
    return events.withColumn("metadata", click_target()).withColumnRenamed(
        "metadata", "target"
    )
