"""Helpers for building DataFrames and Parquet datasets from test rows."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendscope.schemas import TableSpec
from sendscope.sources.dataset import Dataset


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame using a table spec or DDL schema, filling missing columns with null."""
    schema = (
        StructType.fromDDL(spec_or_ddl)
        if isinstance(spec_or_ddl, str)
        else spec_or_ddl.schema
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(
    path: Path, spec: TableSpec, rows: Iterable[tuple | dict]
) -> None:
    pq.write_table(_to_arrow_table(spec.schema, rows), path)


def write_dataset(
    spark: SparkSession, folder: Path, tables: Mapping[TableSpec, list]
) -> Dataset:
    for spec, rows in tables.items():
        write_parquet_file(folder / f"{spec.name}.parquet", spec, rows)
    return Dataset(spark, str(folder))
