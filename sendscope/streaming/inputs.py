"""Streaming file sources, table replay and event deduplication."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.conform import conform_schema
from sendscope.schemas import STRING, TableSpec, column
from sendscope.session import get_parallelism
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import collect_distinct_values
from sendscope.sources.workspace import (
    find_completed_folders,
    find_paths,
    store,
    make_unique_name,
)

_MAX_FILES_PER_TASK = 4
_MAX_ROWS_PER_FILE = 5_000_000
_SOURCE_FILE_COLUMN = column(
    "landed_from", STRING, "Path and modification time of the file the row is from"
)


def read_stream(
    spark: SparkSession, spec: TableSpec, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the declared schema."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    dataset: Dataset, spec: TableSpec, folder: str, batches: int
) -> DataFrame:
    """Replay a stored table as a stream, adding new or modified files on each call.

    Micro-batches consist of whole files, so rows are first staged under ``folder`` in evenly sized
    files. They are read in ``batches`` batches, or more for large inputs. Interrupted staging can
    produce duplicates, which every job tolerates. Use ``read_stream`` to stream without copying.
    """
    spark = dataset.spark
    landing_glob = f"{folder}/landing/*"
    source_file = F.expr(
        "concat(_metadata.file_path, unix_millis(_metadata.file_modification_time))"
    )
    df = spark.read.parquet(dataset.path(spec)).withColumn(
        _SOURCE_FILE_COLUMN.name, source_file
    )
    if completed_folders := find_completed_folders(spark, landing_glob):
        staged_files = collect_distinct_values(
            spark.read.parquet(*completed_folders), _SOURCE_FILE_COLUMN.name
        )
        df = df.filter(~F.col(_SOURCE_FILE_COLUMN.name).isin(*staged_files))
    df = conform_schema(df, spec.with_columns(_SOURCE_FILE_COLUMN).schema)
    row_count = df.count()
    rows_per_file = min(
        max(1, math.ceil(row_count / (2 * batches))), _MAX_ROWS_PER_FILE
    )
    landing_folder = f"{folder}/landing/{make_unique_name('rows')}"
    if row_count or not completed_folders:
        store(df, landing_folder, maxRecordsPerFile=rows_per_file)
    files = find_paths(
        spark, f"{landing_folder if row_count else landing_glob}/*.parquet"
    )
    files_per_batch = min(
        math.ceil(len(files) / batches), _MAX_FILES_PER_TASK * get_parallelism(spark)
    )
    return read_stream(spark, spec, landing_glob, files_per_batch)


def deduplicate_event_stream(events: DataFrame) -> DataFrame:
    """Drop ``metadata`` and deduplicate the stream by event ID, keeping the first arrival.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of an event to one
    task. To limit skew, each task first deduplicates within its Arrow record batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    projected = events.drop("metadata")
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates(
        ["event_id"]
    )
