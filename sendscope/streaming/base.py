"""Base class for streaming jobs: checkpointing, state store settings and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sendscope.schemas import EVENT_LOG
from sendscope.session import get_parallelism
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import PartitionedTable, Partitioning
from sendscope.sources.workspace import (
    materialize,
    make_unique_folder_path,
    make_unique_name,
)
from sendscope.streaming.inputs import replay_as_stream

# Without a watermark, state is never evicted, so keep it on disk instead of the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and tables in one folder.

    Restarting with the same folder resumes from the checkpoint. Spark replays an incomplete batch
    with the same batch ID, and table writes are idempotent per ID. Each batch reads and writes
    only the affected partitions; subclasses may set a finer ``partitioning``.
    """

    source = EVENT_LOG
    output_mode = "append"
    partitioning = Partitioning()

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_folder_path(spark, "stream")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query with the given trigger, defaulting to ``availableNow``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._hand_over)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with _QUERY_START_LOCK, _use_default_settings(
            self.spark, {**_STATE_STORE_DEFAULTS, **shuffle_conf}
        ):
            return writer.start()

    def backfill(self, dataset: Dataset, batches: int = 3) -> DataFrame:
        """Replay the dataset's entire source table through the job and return the result."""
        self.start(
            replay_as_stream(dataset, self.source, self.folder, batches)
        ).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, partition: Column, *keys: str
    ) -> PartitionedTable:
        """Return a partitioned table stored under the job's folder."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition
        )

    def _hand_over(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch once and apply it in the job's own Spark session.

        Skewed joins need adaptive query execution, which is off in a stateful stream's session.
        """
        view_name = make_unique_name("batch")
        materialize(batch).createGlobalTempView(view_name)
        try:
            self.apply_batch(self.spark.table(f"global_temp.{view_name}"), batch_id)
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
