"""Strict JSON parsing without type coercion, built on Spark's variant type.

By default, ``from_json`` coerces numbers to strings and accepts single quotes and trailing
text. Feed validation must distinguish between ``"7"``, ``7`` and ``7.0``, and detect trailing
content after a valid record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested objects, keeping the last value as at the top level.

    This is only configurable per session. Without it, such nested objects silently parse as null.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of variants; null unless ``text`` is exactly one JSON object.

    The parser stops after the first value. Wrapping the input as ``[text, sentinel]`` forces it to
    continue. The sentinel, a hash of the text, is the second element only if the object has no
    trailing content.
    """
    sentinel = F.md5(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_marker":"'), sentinel, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"{name} variant" for name in fields)
    parsed = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _marker string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(objects: Column) -> Column:
        return F.when(F.get(objects, 1)["_marker"] == sentinel, F.get(objects, 0))

    # Bind the result to a lambda variable with ``transform`` so the JSON is parsed only once.
    return F.transform(F.array(parsed), extract_single_object)[0]


def get_variant_field(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def _extract_if_type(value: Column, sql_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return _extract_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _extract_if_type(value, "BIGINT")


def as_string_map(value: Column) -> Column:
    """Convert a JSON object to a map, replacing non-string values with null."""
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    return F.transform_values(entries, lambda _, entry: as_string(entry))
