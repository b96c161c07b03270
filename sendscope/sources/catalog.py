"""Documented tables and views in Spark's catalog.

Names and comments are bound as parameters, so they may contain any characters the catalog allows.
A table, or a set of its partitions, is replaced by writing the new rows to a staging table and
then swapping them in. An interrupted write leaves the old table intact, and the next run completes
an interrupted swap. Each table is expected to have one writer at a time.
"""

import time
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.conform import conform_schema
from sendscope.schemas import TableSpec
from sendscope.sources.workspace import (
    find_paths,
    make_unique_folder_path,
    make_unique_name,
)

_STAGING_MARKER = "__staged_"
_SWAP_STATEMENTS = {
    "whole": (
        "DROP TABLE IF EXISTS IDENTIFIER(:table) PURGE",
        "ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:bare)",
    ),
    "part": (
        "INSERT OVERWRITE IDENTIFIER(:table) WITH ('partitionOverwriteMode' = 'dynamic')"
        " SELECT * FROM IDENTIFIER(:staged)",
        "DROP TABLE IDENTIFIER(:staged) PURGE",
    ),
}


class Namespace:
    """A catalog namespace, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
        if location := location or _get_fallback_location(spark, name):
            self._sql(f"{statement} LOCATION :location", name=name, location=location)
        else:
            self._sql(statement, name=name)

    @classmethod
    def named_or_new(cls, spark: SparkSession, name: str | None = None) -> "Namespace":
        """Return the named namespace, or by default create a unique one in the shared workspace."""
        if name:
            return cls(spark, name)
        unique_name = (
            f"{spark.catalog.currentCatalog()}.{make_unique_name('sendscope')}"
        )
        return cls(spark, unique_name, make_unique_folder_path(spark, "tables"))

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def has_table(self, table: str) -> bool:
        """Complete any interrupted swap, then return whether the table exists."""
        self.complete_swap(table)
        return self._exists(table)

    def read_table(self, table: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def publish_table(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Replace a table's data, schema and comments, and return the published table."""
        self._stage(df, spec, "whole")
        self.complete_swap(spec.name)
        return self.read_table(spec.name)

    def replace_partitions(
        self, df: DataFrame, spec: TableSpec, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others untouched."""
        staged_partitions = self.partition_values(self._stage(df, spec, "part"))
        self.complete_swap(spec.name)
        drop_clause = f"DROP IF EXISTS PARTITION ({_quote_identifier(spec.partitioned_by)} = :value)"
        for value in set(partitions) - staged_partitions:
            table = self.qualified(spec.name)
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) {drop_clause}",
                table=table,
                value=value,
            )

    def partition_values(self, table: str) -> set[str]:
        """Return the partition values of a partitioned table."""
        partitions_df = self._sql(
            "SHOW PARTITIONS IDENTIFIER(:table)", table=self.qualified(table)
        )
        return {
            unquote(row.partition.partition("=")[2]) for row in partitions_df.collect()
        }

    def publish_if_missing(self, df: DataFrame, spec: TableSpec) -> None:
        """Create a table from ``df`` if it does not already exist."""
        if not self.has_table(spec.name):
            self.publish_table(df, spec)

    def append_rows(self, df: DataFrame, spec: TableSpec) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if self.has_table(spec.name):
            conform_schema(df, spec.schema).write.insertInto(self.qualified(spec.name))
        else:
            self.publish_table(df, spec)

    def rewrite_table(
        self, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite a table with ``transform`` applied to its rows, and return the new table."""
        self.complete_swap(spec.name)
        return self.publish_table(transform(self.read_table(spec.name)), spec)

    def complete_swap(self, table: str) -> None:
        """Swap in any pending staging tables for the table.

        The catalog lists a staging table only once all of its files are written.
        """
        staging_tables = self._sql(
            "SHOW TABLES IN IDENTIFIER(:name) LIKE :pattern",
            name=self.name,
            pattern=f"{table}{_STAGING_MARKER}*",
        )
        for staging_table in sorted(row.tableName for row in staging_tables.collect()):
            identifiers = {
                "table": self.qualified(table),
                "staged": self.qualified(staging_table),
            }
            for statement in _SWAP_STATEMENTS[staging_table.rpartition("_")[2]]:
                self._sql(statement, bare=table, **identifiers)
        # A catalog without a metastore loses a table's partition metadata on rename.
        if self._exists(table) and self._partition_column(table):
            self._sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS",
                name=self.qualified(table),
            )

    def comment_table(self, table: str, comment: str) -> None:
        self._sql(
            "COMMENT ON TABLE IDENTIFIER(:table) IS :comment",
            table=self.qualified(table),
            comment=comment,
        )

    def stored_spec(self, table: str) -> TableSpec:
        """Build a ``TableSpec`` from the table's catalog metadata."""
        comment = self.spark.catalog.getTable(self.qualified(table)).description
        columns = tuple(self.read_table(table).schema)
        return TableSpec(table, comment or "", columns, self._partition_column(table))

    def describe_table(self, table: str) -> DataFrame:
        """Return one row of ``col_name``, ``data_type`` and ``comment`` per column, in order."""
        columns = [
            F.struct(
                F.lit(field.name).alias("col_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.metadata.get("comment")).cast("string").alias("comment"),
            )
            for field in self.read_table(table).schema
        ]
        return self.spark.tvf.inline(F.array(*columns))

    def publish_view(
        self, view: str, query: str, comment: str, column_comments: Mapping[str, str]
    ) -> DataFrame:
        """Create or replace a persistent view with comments, and return it as a DataFrame."""
        markers = {name: f"comment_{i}" for i, name in enumerate(column_comments)}
        columns = ", ".join(
            f"{_quote_identifier(name)} COMMENT :{marker}"
            for name, marker in markers.items()
        )
        self._sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) ({columns}) COMMENT :comment AS {query}",
            view=self.qualified(view),
            comment=comment,
            **{markers[name]: text for name, text in column_comments.items()},
        )
        return self.read_table(view)

    def sql_name(self, table: str) -> str:
        """Return the fully qualified table name, quoted for use in a view definition."""
        metadata = self.spark.catalog.getTable(self.qualified(table))
        return ".".join(
            map(
                _quote_identifier,
                (metadata.catalog, *metadata.namespace, metadata.name),
            )
        )

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _partition_column(self, table: str) -> str | None:
        """Return the partition column, if any, which DESCRIBE TABLE repeats in its own section."""
        description = self._sql(
            "DESCRIBE TABLE IDENTIFIER(:table)", table=self.qualified(table)
        )
        col_names = [row.col_name for row in description.collect()]
        return col_names[-1] if "# Partition Information" in col_names else None

    def _stage(self, df: DataFrame, spec: TableSpec, swap_mode: str) -> str:
        staging_table = f"{spec.name}{_STAGING_MARKER}{time.time_ns()}_{swap_mode}"
        writer = conform_schema(df, spec.schema).write
        writer.saveAsTable(
            self.qualified(staging_table), partitionBy=spec.partitioned_by
        )
        self.comment_table(staging_table, spec.comment)
        return staging_table

    def _sql(self, statement: str, **parameters: str) -> DataFrame:
        return self.spark.sql(statement, args=parameters)


def _get_fallback_location(spark: SparkSession, namespace: str) -> str | None:
    """Return a unique location for the namespace if its default one is not empty, else None.

    Without a metastore, table metadata is lost when the session ends but the data files remain.
    """
    base_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace.rpartition('.')[2].lower()}"
    return (
        f"{make_unique_name(base_path)}.db"
        if find_paths(spark, f"{base_path}.db/*")
        else None
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
