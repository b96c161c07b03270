"""Co-locating duplicates when most keys are unique."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MIN_KEYS_PER_TASK = 50_000


def colocate_duplicates(
    df: DataFrame, key: str, key_count: int, keys_per_task: int
) -> DataFrame:
    """Repartition by ``key`` for a downstream step that needs only one row per key.

    Before a shuffle, Spark would sort or hash a task's entire input, which is memory-intensive and
    saves little when most keys are unique. Instead, this deduplicates only within each Arrow batch,
    which is enough to keep a hot key from overloading one task. ``key_count`` may be an estimate:
    it only determines the number of partitions.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(codes.to_numpy(), return_index=True)[1])

    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, key_count // _MIN_KEYS_PER_TASK + 1)
    num_partitions = max(min_partitions, math.ceil(key_count / keys_per_task))
    return df.mapInArrow(deduplicate_batches, df.schema).repartition(
        num_partitions, key
    )
