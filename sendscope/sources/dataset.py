"""The input tables, read from a folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sendscope import schemas
from sendscope.operators.conform import conform_schema
from sendscope.schemas import TableSpec


def _make_table_property(spec: TableSpec) -> property:
    return property(lambda dataset: dataset.read(spec), doc=spec.comment)


@dataclass(frozen=True)
class Dataset:
    """A folder that holds each table as ``<name>.parquet``, a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table and conform it to its declared schema, raising if a column is missing."""
        return conform_schema(self.spark.read.parquet(self.path(spec)), spec.schema)

    def write(self, df: DataFrame, spec: TableSpec) -> None:
        """Write a new table, raising if it already exists."""
        conform_schema(df, spec.schema).write.parquet(self.path(spec))

    prospects = _make_table_property(schemas.PROSPECTS)
    contacts = _make_table_property(schemas.CONTACTS)
    campaigns = _make_table_property(schemas.CAMPAIGNS)
    events = _make_table_property(schemas.EVENT_LOG)
    feedbacks = _make_table_property(schemas.FEEDBACKS)
    issues = _make_table_property(schemas.ISSUES)
    event_lines = _make_table_property(schemas.EVENT_LINES)
    contact_updates = _make_table_property(schemas.CONTACT_UPDATES)
    model_replies = _make_table_property(schemas.MODEL_REPLIES)
    feedback_labels = _make_table_property(schemas.FEEDBACK_LABELS)
    vocabulary = _make_table_property(schemas.VOCABULARY)
    deals = _make_table_property(schemas.DEALS)
