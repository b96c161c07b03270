"""A small built-in vocabulary so the demo can run without input data. All phrases are synthetic."""

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sendscope.schemas import VOCABULARY

_STEMS = (
    "Ardo",
    "Belmi",
    "Corva",
    "Dunle",
    "Esko",
    "Farri",
    "Gilmo",
    "Holve",
    "Isto",
    "Jorna",
)
_PRODUCTS = (
    "billing",
    "booking",
    "hosting",
    "logistics",
    "recruiting",
    "security",
    "storage",
)
_FILLERS = (
    "offer",
    "update",
    "welcome",
    "season",
    "event",
    "for",
    "with",
    "our",
    "new",
    "members",
)

# Maps each kind to a format string and the candidate values for each placeholder.
_PHRASE_PATTERNS = {
    "company": (
        "{}{} {}",
        _STEMS,
        ("n", "ra", "tek", "via"),
        ("Group", "Ltd", "Works", "& Sons"),
    ),
    "country": ("X{}", "ABCDEFGHIJ"),
    "city": ("{}{}", _STEMS, ("bridge", "field", "haven", "mouth")),
    "postcode": ("{:05d}", range(1_013, 100_000, 1_999)),
    "job_title": (
        "{} {}",
        ("Assistant", "Chief", "Staff"),
        ("Buyer", "Engineer", "Officer"),
    ),
    "url": ("https://{}.example/{}", ("blog", "help", "shop", "www"), _PRODUCTS),
    "word": ("{}", _PRODUCTS + _FILLERS),
    "subject_line": (
        "{} {}",
        ("A fresh look at", "Spend less on", "What is new in"),
        _PRODUCTS,
    ),
    "feedback": (
        "The {} service {}.",
        _PRODUCTS,
        ("is a joy", "does its job", "keeps failing"),
    ),
}


def build_starter_vocabulary(spark: SparkSession) -> DataFrame:
    """Build a vocabulary table with a few dozen phrases of each kind."""
    entries = [
        (kind, pattern.format(*parts))
        for kind, (pattern, *choices) in _PHRASE_PATTERNS.items()
        for parts in product(*choices)
    ]
    columns = [list(range(len(entries))), *map(list, zip(*entries))]
    return spark.createDataFrame(pa.table(columns, names=VOCABULARY.column_names))
