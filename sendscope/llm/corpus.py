"""Helpers for reading a corpus, building document keys and persisting intermediate results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.joins import broadcast_if_small
from sendscope.sources.workspace import make_unique_folder_path, store

# Java regexes treat only the ASCII space and characters 9 to 13 as whitespace.
WORD_PATTERN = r"\S+"
# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_key")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds == fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array column equivalent to ``range(count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngram_hashes(words: Column, size: int) -> Column:
    """Hash each n-gram of ``size`` words. Each pass combines pairs, at most doubling the length."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = bind_once(hashes, partial(_combine_hashes, step))
        current_size = current_size + step
    return hashes


def _combine_hashes(step: int, hashes: Column) -> Column:
    shifted_hashes = F.slice(hashes, step + 1, F.size(hashes))
    return F.transform(
        shifted_hashes, lambda shifted_hash, i: F.xxhash64(hashes[i], shifted_hash)
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` once in the shared directory so the result survives executor loss."""
    return store(
        df, make_unique_folder_path(df.sparkSession, label), compression="zstd"
    )


def filter_documents_by_keys(
    docs_df: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join on all columns of ``keys_df``, matching ``text_key`` to the text's hash.

    Document text is shuffled only if the measured key set is too large to broadcast.
    """
    keys_df = broadcast_if_small(stored(keys_df, "document_keys"))
    join_conditions = [
        (
            F.xxhash64(docs_df["text"]) if name == "text_key" else docs_df[name]
        ).eqNullSafe(keys_df[name])
        for name in keys_df.columns
    ]
    return docs_df.join(keys_df, join_conditions, how)
