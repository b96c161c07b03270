"""Hash-based deduplication of lines or paragraphs across the corpus.

A passage pasted into the middle of a line changes that line's digest. Texts are therefore also
hashed as overlapping word n-grams, called *parts*. Parts are selected by winnowing: an n-gram is
chosen when its hash is the minimum in a sliding window, so a passage yields the same parts
regardless of its position.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.llm.arrays import (
    sizes_to_offsets,
    join_hashes,
    run_start_mask,
    rolling_reduce,
    split_text_batches,
)
from sendscope.llm.corpus import read_table, stored, text_key, sanitized_text

LINE_BREAK = r"\n"
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n)+"

_DIGEST_COLUMNS = ("high", "low")
_DOCUMENT_COLUMNS = ("unnamed", "id", "text_key")
_RANK_COLUMNS = (*_DOCUMENT_COLUMNS, "turn")
_OCCURRENCE_SCHEMA = (
    "unnamed boolean, id long, text_key long, start int, end int, turn int, low int, high long,"
    " settled boolean"
)
_CLEANED_TEXT_SCHEMA = "text string, removed array<struct<start: int, end: int>>"
_MAX_BATCH_BYTES = 2**21
_MAX_BATCH_UNITS = 500_000


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into deduplication units.

    ``separator`` ends a unit. Units shorter than ``unit_chars`` normalised characters are kept,
    because they can repeat by chance.

    A part has ``part_words`` words, and one starts at least every ``part_step`` words. With the
    defaults, a duplicate passage of 28 words or more is removed except for at most 12 words at
    either end. If ``part_words`` is None, only whole units are compared.
    """

    separator: str = LINE_BREAK
    unit_chars: int = 30
    part_words: int | None = 16
    part_step: int = 13

    def wholes(self, texts: list[str]) -> np.ndarray:
        """Return the row index, start, end, sort key (``turn``) and digest of each whole unit.

        A unit's span includes its trailing separator.
        """
        positions, digests = [], []
        for row, text in enumerate(texts):
            breaks = [match.span() for match in re.finditer(self.separator, text)]
            for (_, start), (stop, end) in pairwise(
                [(0, 0), *breaks, (len(text), len(text))]
            ):
                unit = " ".join(normal_words(text[start:stop]))
                if len(unit) >= max(1, self.unit_chars):
                    positions += row, start, end, start
                    digests.append(xxhash.xxh3_128_digest(unit.encode()))
        return np.vstack(
            [np.array(positions, np.int64).reshape(-1, 4).T, _split_digests(digests)]
        )

    def parts(self, texts: list[str]) -> np.ndarray:
        """Return the same fields as ``wholes`` for each part.

        ``turn`` is always 0, so parts of the same text are not deduplicated against each other.
        """
        if not self.part_words:
            return np.empty((6, 0), np.int64)
        chars = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<U1")
        starts, ends = (
            np.flatnonzero(np.diff(np.strings.isspace(chars))).reshape(-1, 2).T
        )
        text_offsets = sizes_to_offsets(len(text) + 1 for text in texts)
        rows = np.searchsorted(text_offsets, starts, "right") - 1
        encoded_words = map(str.encode, chain.from_iterable(map(normal_words, texts)))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64
        )

        # N-grams that cross a text boundary get hash 0, so windows containing one select no part.
        hashes = rolling_reduce(word_hashes, self.part_words, join_hashes)
        hashes = hashes * (rows[: len(hashes)] == rows[self.part_words - 1 :])
        minima = rolling_reduce(
            np.pad(hashes, self.part_step - 1), self.part_step, np.minimum
        )
        is_selected = (hashes == rolling_reduce(minima, self.part_step, np.maximum)) & (
            hashes > 0
        )
        first = np.flatnonzero(is_selected)
        run_starts = run_start_mask(rows[first], hashes[first]) | (
            self.part_step > self.part_words
        )
        first, last = (
            first[run_starts],
            first[np.roll(run_starts, -1)] + self.part_words - 1,
        )
        digests = [
            xxhash.xxh3_128_digest(word_hashes[i : i + self.part_words]) for i in first
        ]
        offsets = text_offsets[rows[first]]
        positions = (
            rows[first],
            starts[first] - offsets,
            ends[last] - offsets,
            np.zeros_like(first),
        )
        return np.vstack([*positions, _split_digests(digests)])


def normal_words(text: str) -> list[str]:
    """Split the text into NFKC-normalised, case-folded words."""
    if unicodedata.is_normalized("NFKC", text):
        return text.casefold().split()
    return [unicodedata.normalize("NFKC", word).casefold() for word in text.split()]


def _split_digests(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def remove_duplicate_units(
    documents: DataFrame,
    config: UnitConfig = UnitConfig(),
    spans: str | None = "removed",
) -> DataFrame:
    """Remove duplicate units from ``text``, keeping the first occurrence of each.

    Occurrences are ordered by ``doc_id`` (nulls last), text hash and offset, so whole units are
    also deduplicated within a document. Duplicate rows count as one document. If ``spans`` is set,
    that column holds the merged removed ranges as end-exclusive code-point offsets into the
    original text. All rows and other columns are preserved, even if no text remains, and null text
    stays null.
    """
    duplicates = _find_duplicate_occurrences(documents, config).groupBy(
        *_DOCUMENT_COLUMNS
    )
    edits = duplicates.agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    doc_id = F.when(~F.col("unnamed"), F.col("id")).alias("doc_id")
    tmp_name = "_" * (max(map(len, [*documents.columns, spans or ""])) + 1)
    edits = stored(
        edits.select(F.struct(doc_id, "text_key", "ranges").alias(tmp_name)),
        "repeated_units",
    )
    edit = F.col(tmp_name)
    join_cond = [
        F.col("doc_id").eqNullSafe(edit["doc_id"]),
        F.xxhash64("text") == edit["text_key"],
    ]
    affected_text = F.when(edit.isNotNull(), sanitized_text())
    edited = documents.join(edits, join_cond, "left").withColumn(
        tmp_name,
        F.arrow_udf(_remove_spans, _CLEANED_TEXT_SCHEMA)(affected_text, edit["ranges"]),
    )
    span_cols = {spans: edit["removed"]} if spans else {}
    return edited.withColumns(
        {"text": F.coalesce(edit["text"], "text"), **span_cols}
    ).drop(tmp_name)


def _find_duplicate_occurrences(documents: DataFrame, config: UnitConfig) -> DataFrame:
    """Return all occurrences of each unit except the first.

    Each task marks its local duplicates and sends only its first occurrence of a digest to the
    global ranking. This avoids partition skew on very common lines.
    """

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_text_batches(batches, _MAX_BATCH_BYTES):
            pending.append(_hash_units(batch, config))
            if sum(map(len, pending)) >= _MAX_BATCH_UNITS:
                yield from _mark_local_duplicates(pending)
                pending = []
        if pending:
            yield from _mark_local_duplicates(pending)

    texts = documents.select(
        F.col("doc_id").isNull().alias("unnamed"),
        F.zeroifnull(F.col("doc_id").cast("long")).alias("id"),
        text_key(),
        sanitized_text().alias("text"),
    )
    salt = F.when(F.col("settled"), F.hash(*_RANK_COLUMNS))
    rank = F.rank().over(
        Window.partitionBy(*_DIGEST_COLUMNS, salt).orderBy(*_RANK_COLUMNS)
    )
    ranked = texts.mapInArrow(extract_occurrences, _OCCURRENCE_SCHEMA).withColumn(
        "place", rank
    )
    return ranked.filter(F.col("settled") | (F.col("place") > 1))


def _hash_units(batch: pa.RecordBatch, config: UnitConfig) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    rows, *positions, high, low = np.hstack([config.wholes(texts), config.parts(texts)])
    int32_columns = (column.astype(np.int32) for column in (*positions, low))
    columns = [
        *batch.select(_DOCUMENT_COLUMNS).take(rows).columns,
        *int32_columns,
        high,
    ]
    return pa.record_batch(
        columns, [*_DOCUMENT_COLUMNS, "start", "end", "turn", "low", "high"]
    )


def _mark_local_duplicates(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Flag duplicate occurrences within these batches as ``settled`` and merge identical rows."""
    sort_keys = [*_DIGEST_COLUMNS, *_RANK_COLUMNS, "start"]
    table = pa.Table.from_batches(batches).combine_chunks()
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    columns = [table[name].to_numpy() for name in sort_keys]
    ranks = np.cumsum(run_start_mask(*columns[:-1]))
    first_ranks = np.maximum.accumulate(
        ranks * run_start_mask(*columns[: len(_DIGEST_COLUMNS)])
    )
    table = table.append_column("settled", pa.array(ranks > first_ranks))
    return table.filter(run_start_mask(*columns)).to_batches(2**16)


def _remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts, ranges):
        removed = []
        for start, end in sorted(
            (span["start"], span["end"]) for span in spans.as_py() or ()
        ):
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
            else:
                removed.append((start, end))
        if text := text.as_py():
            gaps = pairwise([(0, 0), *removed, (len(text), len(text))])
            text = "".join(text[start:end] for (_, start), (end, _) in gaps)
        results.append((text, removed))
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span)})
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's cleaned text and removed spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, x: acc + x["end"] - x["start"]
    )
    return remove_duplicate_units(documents).withColumns(
        {
            "n_removed": removed_chars.cast("long"),
            "n_spans": F.size("removed").cast("long"),
        }
    )
