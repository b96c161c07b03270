"""Publish the six marketing tables and profile the published data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField

from sendscope.functions.events import click_cta, click_target
from sendscope.operators.conform import conform_schema
from sendscope.operators.joins import global_aggregate, union_all
from sendscope.operators.repeats import colocate_duplicates
from sendscope.schemas import EVENT_SCALARS, EVENTS, MARKETING_TABLES
from sendscope.session import run_concurrently
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset

_SPECS_BY_NAME = {spec.name: spec for spec in MARKETING_TABLES}
_LOW_CARDINALITY_THRESHOLD = 50_000
_VALUES_PER_TASK = 250_000


def read_marketing_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Read a dataset's six marketing tables, keyed by published table name."""
    return {
        name: dataset.events if spec is EVENTS else dataset.read(spec)
        for name, spec in _SPECS_BY_NAME.items()
    }


def publish_tables(namespace: Namespace, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given marketing tables. If any input is missing a column, nothing is written."""
    conformed_tables = {
        name: conform_schema(df, _SPECS_BY_NAME[name].schema)
        for name, df in tables.items()
    }
    run_concurrently(
        namespace.spark,
        (
            partial(namespace.publish_table, df, _SPECS_BY_NAME[name])
            for name, df in conformed_tables.items()
        ),
    )


def summarize_table(namespace: Namespace, table_name: str) -> DataFrame:
    """Return one row with a table's columns and its counts of rows, nulls and array/map entries."""
    df = namespace.read_table(table_name)
    entry_counts = [
        F.sum(_count_entries(field.name)) for field in df.schema if _is_nested(field)
    ]
    commented_fields = [field for field in df.schema if field.metadata.get("comment")]
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.lit(len(commented_fields)).alias("commented_columns"),
        sum(F.count_if(F.isnull(name)) for name in df.columns).alias("null_cells"),
        F.zeroifnull(sum(entry_counts, F.lit(0))).cast("long").alias("nested_entries"),
    )


def build_data_dictionary(namespace: Namespace, table_name: str) -> DataFrame:
    """Return one row per table column with its type, comment, null count and exact distinct count."""
    df = namespace.read_table(table_name)
    distinct_counts = _build_distinct_count_exprs(df)

    def build_column_profile(ordinal: int, field: StructField) -> Column:
        distinct_count = distinct_counts.get(field.name, F.lit(None))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            distinct_count.cast("long").alias("distinct_count"),
        )

    profiles = [
        build_column_profile(ordinal, field)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("entries")).select(F.inline("entries"))


def _build_distinct_count_exprs(df: DataFrame) -> dict[str, Column]:
    """Build an exact distinct count expression for each scalar column, for use in ``df.agg``.

    Low-cardinality columns share one pass. Each high-cardinality column is counted separately,
    across enough tasks to bound the number of values per task. Approximate counts are only used
    to choose the execution strategy.
    """
    scalar_cols = [field.name for field in df.schema if not _is_nested(field)]
    estimates = df.agg(F.array(*map(F.approx_count_distinct, scalar_cols))).first()[0]

    def build_exact_count(name: str, estimate: int) -> Column:
        if estimate <= _LOW_CARDINALITY_THRESHOLD:
            return F.count_distinct(name)
        partitioned_values = colocate_duplicates(
            df.select(name), name, estimate, _VALUES_PER_TASK
        )
        return global_aggregate(partitioned_values, F.count_distinct(name))

    return {
        name: build_exact_count(name, estimate)
        for name, estimate in zip(scalar_cols, estimates)
    }


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType)


def _count_entries(col_name: str) -> Column:
    return F.when(F.col(col_name).isNotNull(), F.size(col_name))


def run_publish_all_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the six marketing tables and return a summary of each stored table."""
    target_namespace = Namespace.named_or_new(spark, namespace)
    publish_tables(target_namespace, read_marketing_tables(Dataset(spark, data_dir)))
    return union_all(
        *(
            summarize_table(target_namespace, table_name)
            for table_name in _SPECS_BY_NAME
        )
    )


def run_describe_published_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the six marketing tables and return their data dictionary."""
    target_namespace = Namespace.named_or_new(spark, namespace)
    publish_tables(target_namespace, read_marketing_tables(Dataset(spark, data_dir)))
    return union_all(
        *(
            build_data_dictionary(target_namespace, table_name)
            for table_name in _SPECS_BY_NAME
        )
    )


def run_publish_events(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the event log and read every row back, with its metadata flattened."""
    target_namespace = Namespace.named_or_new(spark, namespace)
    return target_namespace.publish_table(
        Dataset(spark, data_dir).events, EVENTS
    ).select(
        *EVENT_SCALARS,
        _count_entries("metadata").alias("metadata_size"),
        click_target().alias("target"),
        click_cta().alias("cta"),
    )
