"""Benchmark contamination detection by winnowing, using built-in Spark expressions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The fingerprint of a span of words is its minimum k-gram hash, where k is half the span
length. Identical spans have identical fingerprints, so there are no false negatives. Adjacent spans
usually share a fingerprint, so each document has few. After joining on fingerprint, each candidate
match is expanded to its surrounding windows, which are verified word by word.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.corpus import (
    DOCUMENT_KEY,
    ngram_hashes,
    filter_documents_by_keys,
    index_range,
    read_table,
    text_key,
    sanitized_text,
)
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.sources.workspace import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Return ``n_words``, ``hit_words``, matched ``item_ids`` and ``contaminated`` per document.

    ``benchmark_df`` has ``item_id`` and ``text``. ``hit_words`` holds the 0-based positions of
    words within a match of ``window_size`` consecutive words of an item, or of an entire shorter
    item. Matching is case-insensitive for ASCII letters only. A document is contaminated if it has
    matches and they cover at least ``threshold_pct`` percent of its words. Items without words
    never match. ``item_ids`` is deduplicated; items with a null id can match but are not listed.
    """
    n_words = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    word_counts_df = docs_df.select("doc_id", text_key(), n_words.alias("n_words"))
    matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_size, threshold_pct
    )
    return lookup_join(word_counts_df, matches_df, DOCUMENT_KEY).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_size, threshold_pct
    ).filter("contaminated")
    return filter_documents_by_keys(
        docs_df, contaminated_df.select(*DOCUMENT_KEY), "left_anti"
    )


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int, threshold_pct: int
) -> DataFrame:
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window_size))
    span_lengths = sorted(
        row.stretch for row in windows_df.select("stretch").distinct().collect()
    )
    fingerprints_df = _winnow(docs_df, span_lengths or [window_size], window_size)
    lookup_df = broadcast_if_small(
        windows_df.select("fingerprint", "length").distinct()
    )
    candidates_df = lookup_join(
        fingerprints_df, lookup_df, "fingerprint", "inner"
    ).withColumn("step", F.explode(index_range(F.col("grams"))))
    candidate_phrases_df = candidates_df.select(
        *DOCUMENT_KEY,
        "n_words",
        (F.col("first") + F.col("step")).alias("start"),
        F.array_join(F.slice("passage", F.col("step") + 1, F.col("length")), " ").alias(
            "phrase"
        ),
    )
    benchmark_phrases_df = broadcast_if_small(
        windows_df.select("phrase", "length", "item_id")
    )
    matches_by_doc = lookup_join(
        candidate_phrases_df, benchmark_phrases_df, "phrase", "inner"
    ).groupBy(*DOCUMENT_KEY, "n_words")
    matched_positions = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    matches_df = matches_by_doc.agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    is_contaminated = 100 * F.size("hit_words").cast("long") >= threshold_pct * F.col(
        "n_words"
    )
    return matches_df.withColumn("contaminated", is_contaminated).drop("n_words")


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Build each item's sliding windows with their ``phrase``, ``length`` and ``fingerprint``.

    The fingerprint covers the first ``stretch`` words. For short items, this span length is rounded
    down to a power of two, so documents only need to be winnowed for a few distinct lengths.
    """
    items_df = benchmark_df.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(window_size))
    starts_df = items_df.withColumn(
        "start", F.explode(index_range(F.size("words") - length + 1))
    )
    windows_df = starts_df.select(
        "item_id", F.slice("words", F.col("start") + 1, length).alias("words")
    )
    fingerprint_exprs = [
        F.when(F.size("words") >= span_length, _first_fingerprint(span_length))
        for span_length in [
            window_size,
            *(2**power for power in reversed(range(window_size.bit_length()))),
        ]
    ]
    return windows_df.distinct().select(
        "item_id",
        F.array_join("words", " ").alias("phrase"),
        F.size("words").alias("length"),
        F.inline(F.array(F.coalesce(*fingerprint_exprs))),
    )


def _first_fingerprint(span_length: int) -> Column:
    hashes = ngram_hashes(F.slice("words", 1, span_length), _ngram_size(span_length))
    return F.struct(
        F.lit(span_length).alias("stretch"), F.array_min(hashes).alias("fingerprint")
    )


def _winnow(docs_df: DataFrame, span_lengths: list[int], window_size: int) -> DataFrame:
    """Emit a row each time a sliding span selects a new k-gram as its ``fingerprint``.

    A span contains ``grams`` k-grams, so the same k-gram stays the minimum for at most that many
    positions from ``first``. ``passage`` holds the words of all windows starting at those positions.
    """
    hash_structs = [
        F.struct(
            F.lit(span_length - _ngram_size(span_length) + 1).alias("grams"),
            ngram_hashes(F.col("words"), _ngram_size(span_length)).alias("hashes"),
        )
        for span_length in span_lengths
    ]
    tokenized_df = docs_df.select("doc_id", text_key(), _words().alias("words"))
    # A non-outer explode would add a filter that recomputes the hashes.
    hashed_df = tokenized_df.withColumn("tiers", F.array(*hash_structs)).select(
        "*", F.inline_outer("tiers")
    )
    start, gram_count = F.col("first"), F.col("grams")
    spans_df = hashed_df.withColumn(
        "first", F.explode(index_range(F.size("hashes") - gram_count + 1))
    )
    spans_df = spans_df.withColumn(
        "fingerprint", F.array_min(F.slice("hashes", start + 1, gram_count))
    )
    outgoing_hash = F.get("hashes", start - 1)
    incoming_hash = F.get("hashes", start + gram_count - 1)
    is_new = (start == 0) | (
        F.least(outgoing_hash, incoming_hash) <= F.col("fingerprint")
    )
    return spans_df.filter(is_new).select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        "fingerprint",
        "first",
        "grams",
        F.slice("words", start + 1, gram_count + window_size - 1).alias("passage"),
    )


def _ngram_size(span_length: int) -> int:
    return (span_length + 1) // 2


def _words() -> Column:
    lowercase_text = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and a hash of its matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
