"""Synthetic documents for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, added to inputs to detect name collisions.
CLASHING_NAMES = (
    "text_key host kept size count words node root first bucket pack removed start label score"
    " offset block weight target draw content payload n_words _ a.b"
).split()


def words(n_words: int, seed: object) -> list[str]:
    """Generate reproducible random words. Different seeds produce no shared phrases in practice."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a 3-partition DataFrame from (doc_id, text, ...) rows, plus ``CLASHING_NAMES`` columns."""
    return with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


# Covers nulls in every column, blank and very long texts, duplicate rows and IDs, and non-ASCII text.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\v\f", "en", "a", 6),
    (4, generate_text(60, "repeated"), "en", "a", None),
    (4, generate_text(60, "repeated"), "en", "a", None),
    (4, generate_text(70, "same id"), "de", "b", 1),
    (None, generate_text(60, "repeated"), "en", None, 1),
    (None, generate_text(80, "no id"), None, "b", 1),
    (None, None, None, None, None),
    (-(2**63), "Ünï😀code 日本語 \x00 ÉÉ " * 9, "de", "", 1),
    (2**63 - 1, "Ünï😀code 日本語 \x00 éé " * 9, "de", "é", 1),
    (5, generate_text(20_000, "long"), "en", "b", 1),
    (6, "x" * 5_000, "en", "b", 1),
    (7, "go " * 3_000, "en", "a", 1),
]
