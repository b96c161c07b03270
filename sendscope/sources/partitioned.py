"""Path-based partitioned Parquet tables, updated by rewriting individual partitions.

They need no catalog, so a stream can resume on them in a new session even without a metastore.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendscope.operators.joins import lookup_join, union_all
from sendscope.sources.workspace import (
    find_completed_folders,
    find_paths,
    store,
    make_unique_name,
)

PARTITION_COLUMN = "part"
# Optional boolean column in an upsert: true deletes the row's key from the table.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Partitioning:
    """Partition granularity settings. They must not change once a table has been written.

    ``period`` is a date pattern; use ``yyyy-MM-dd`` if monthly partitions are too large to rewrite.
    """

    period: str = "yyyy-MM"
    ids_per_range: int = 2**20
    campaigns_per_range: int = 256
    most_ranges: int = 4096

    def by_time(self, timestamp: Column | str) -> Column:
        return F.coalesce(
            F.date_format(F.to_date(timestamp), self.period), F.lit("undated")
        )

    def by_contact(self) -> Column:
        return self._by_range("contact_id", self.ids_per_range)

    def by_campaign(self) -> Column:
        return self._by_range("campaign_id", self.campaigns_per_range)

    def _by_range(self, key: str, range_size: int) -> Column:
        """Partition by id range, since ids issued together tend to be active at the same time."""
        range_index = F.call_function("div", F.zeroifnull(key), F.lit(range_size))
        return F.pmod(range_index, F.lit(self.most_ranges)).cast("string")


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a DDL ``schema``, unique on ``keys`` within each ``partition``."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition: Column

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition values of ``rows``, bounded by the number of periods or ranges."""
        return collect_distinct_values(rows, self.partition)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        paths = find_paths(self.spark, f"{self.folder}/{PARTITION_COLUMN}=*")
        if partitions is not None:
            paths = [path for path in paths if path.rpartition("=")[2] in partitions]
        if not paths:
            return _create_empty_df(self.spark, StructType.fromDDL(self.schema))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert, update or delete one row per key, rewriting only the affected partitions.

        Merged rows are first staged in a new folder next to the table. Replaying the latest
        ``batch_id``, e.g. after a failure, reapplies the staged rows and ignores ``changes``.
        Staging folders of earlier batches are not needed, so a retention policy may delete them.
        """
        staging_prefix = f"{self.folder}_staging/{batch_id}"
        if staged_paths := find_completed_folders(self.spark, f"{staging_prefix}_*"):
            staged_df = self.spark.read.parquet(staged_paths[0])
        elif affected_partitions := self.partitions_of(changes):
            staged_df = store(
                self._merged(changes, affected_partitions),
                make_unique_name(staging_prefix),
            )
        else:
            return
        live_df = (
            staged_df.filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
            .withColumn(PARTITION_COLUMN, self.partition)
        )
        overwrite_partitions(
            live_df.hint("rebalance", PARTITION_COLUMN), self.folder, PARTITION_COLUMN
        )
        if TOMBSTONE_COLUMN in changes.columns:
            partition_states = staged_df.groupBy(
                self.partition.alias(PARTITION_COLUMN)
            ).agg(F.min(TOMBSTONE_COLUMN).alias("gone"))
            truncate_partitions(
                live_df,
                self.folder,
                PARTITION_COLUMN,
                collect_distinct_values(partition_states.filter("gone")),
            )

    def _merged(self, changes: DataFrame, partitions: set[str]) -> DataFrame:
        existing_df = self.read(partitions)
        is_deleted = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False)
        )
        cast_cols = [
            F.col(field.name).cast(field.dataType) for field in existing_df.schema
        ]
        changes = changes.select(*cast_cols, is_deleted.alias(TOMBSTONE_COLUMN))
        changed_keys = changes.select(
            *self.keys, self.partition.alias(PARTITION_COLUMN)
        )
        target_df = existing_df.withColumns(
            {PARTITION_COLUMN: self.partition, TOMBSTONE_COLUMN: F.lit(False)}
        )
        unchanged_df = lookup_join(
            target_df, changed_keys, changed_keys.columns, "left_anti"
        ).drop(PARTITION_COLUMN)
        return union_all(changes, unchanged_df)


class PremergedTable(PartitionedTable):
    """A table whose upserts supply complete partitions, so existing rows are not read back."""

    def _merged(self, changes: DataFrame, partitions: set[str]) -> DataFrame:
        return super()._merged(changes, partitions=set())


def collect_distinct_values(
    rows: DataFrame, column: Column | str = PARTITION_COLUMN
) -> set:
    return {value for (value,) in rows.select(column).distinct().collect()}


def overwrite_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy=column)


def truncate_partitions(
    template_df: DataFrame, folder: str, column: str, partitions: Collection[str]
) -> None:
    """Empty the given partitions, which dynamic partition overwrite cannot do."""
    spark = template_df.sparkSession
    for path in find_paths(spark, f"{folder}/{column}=*"):
        if path.rpartition("=")[2] in partitions:
            _create_empty_df(spark, template_df.drop(column).schema).write.parquet(
                path, mode="overwrite"
            )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)
