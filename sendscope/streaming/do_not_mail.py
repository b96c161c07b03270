"""Streaming suppression (do-not-mail) list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import NEGATIVE_EVENT_TYPES
from sendscope.operators.events import filter_events
from sendscope.sources.dataset import Dataset
from sendscope.streaming.base import StreamJob
from sendscope.streaming.inputs import deduplicate_event_stream


class LiveSuppressionList(StreamJob):
    """Permanently suppress contacts who opt out or report spam, recording the first such event."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.suppressed = self.table(
            "suppressed",
            "contact_id bigint, reason string, campaign_id bigint, suppressed_at timestamp_ntz,"
            " signals bigint",
            self.partitioning.by_contact(),
            "contact_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        suppression_event = F.struct(
            F.col("event_date").isNull().alias("undated"),
            F.col("event_date").alias("suppressed_at"),
            "event_id",
            F.col("event_type").alias("reason"),
            "campaign_id",
        )
        return (
            deduplicate_event_stream(
                filter_events(stream, *NEGATIVE_EVENT_TYPES, having=["contact_id"])
            )
            .groupBy("contact_id")
            .agg(F.min(suppression_event).alias("first"), F.count("*").alias("signals"))
            .select("contact_id", "first.*", "signals")
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.suppressed.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.suppressed.read()


def run_stream_suppression_list(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a suppression list from streaming opt-outs and spam reports."""
    return LiveSuppressionList(spark, folder).backfill(Dataset(spark, data_dir))
