"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove whitespace and punctuation."""
    return F.regexp_replace(F.lower(name), f"[^{_WORD_CHARACTERS}]+", "")


def category(label: Column | str) -> Column:
    """Trim and lowercase a free-text label, defaulting to ``unknown`` if it is null or blank."""
    trimmed = F.trim(label)
    return F.when(trimmed != "", F.lower(trimmed)).otherwise(UNKNOWN)


def page_of(url: Column) -> Column:
    """Strip the query string and fragment from a URL, returning null if the result is empty."""
    return F.nullif(
        F.substring_index(F.substring_index(url, "?", 1), "#", 1), F.lit("")
    )
