"""Streaming daily campaign metrics."""

from pyspark.sql import DataFrame, SparkSession

from sendscope.operators.events import filter_events
from sendscope.plans.loading.incremental_metrics import IncrementalDailyMetrics
from sendscope.sources.dataset import Dataset
from sendscope.streaming.base import StreamJob
from sendscope.streaming.inputs import deduplicate_event_stream


class LiveDailyMetrics(StreamJob):
    """Deduplicate events and apply each batch to the stored metrics as an incremental load."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.metrics = IncrementalDailyMetrics(spark, self.folder, self.partitioning)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_events(stream, having=["campaign_id", "event_date"])
        return deduplicate_event_stream(events).drop("event_id")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.metrics.apply_load(batch, batch_id)

    def result(self) -> DataFrame:
        return self.metrics.read().drop("last_changed_load")


def run_stream_daily_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update daily campaign metrics from the event stream."""
    return LiveDailyMetrics(spark, folder).backfill(Dataset(spark, data_dir))
