"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to Arrow, normalizing timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key that tolerates floating-point rounding errors."""

    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [f"{value:.6e}" for value in row if isinstance(value, float)]
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in to_normalized_arrow(result).columns))
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_is_close, got, want))
        ), (got, want)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match the output of ``sql`` in DuckDB."""
    actual = to_normalized_arrow(result)
    expected = to_normalized_arrow(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert_rows(actual, collect_sorted_rows(expected))


def assert_share(successes: int, trials: int, probability: float) -> None:
    """Assert that the observed proportion is within five standard errors of ``probability``."""
    assert trials > 0
    std_error = math.sqrt(probability * (1 - probability) / trials)
    assert abs(successes / trials - probability) <= 5 * std_error, (
        successes / trials,
        probability,
    )


def assert_shares(values: Iterable, weights: Mapping) -> None:
    """Assert that only values in ``weights`` occur, roughly in proportion to their weights."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        assert_share(counts[value], counts.total(), weight / sum(weights.values()))


def assert_uniform(values: Iterable[float], low: float, high: float) -> None:
    """Assert that values are in range, with a mean within five standard errors of the midpoint."""
    values = list(values)
    assert low <= min(values) and max(values) <= high
    std_error = (high - low) / math.sqrt(12 * len(values))
    assert abs(sum(values) / len(values) - (low + high) / 2) <= 5 * std_error


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
