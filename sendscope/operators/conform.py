"""Conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from sendscope.functions.times import utc_instant, utc_time

_TIME_CONVERSIONS = {
    (TimestampNTZType(), TimestampType()): utc_instant,
    (TimestampType(), TimestampNTZType()): utc_time,
}


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the schema's columns, order, types and comments to ``df``, matching columns by name.

    Timestamps without a time zone are interpreted as UTC. Raises ``ValueError`` if a declared
    column is missing, which Spark would otherwise fill with nulls.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in input_types]
    if missing:
        raise ValueError(f"the input lacks the declared columns {missing}")
    for field in schema:
        if convert := _TIME_CONVERSIONS.get((input_types[field.name], field.dataType)):
            df = df.withColumn(field.name, convert(df[field.name]))
    return df.to(schema)
