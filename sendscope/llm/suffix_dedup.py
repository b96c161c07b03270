"""Exact substring deduplication against earlier documents, using a sharded suffix array.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest
hash of its half-length n-grams. Equal windows have equal anchors, so the suffix array can be
sharded by anchor range. Consecutive windows with the same anchor are shuffled together as a
*segment*. Documents are hash-partitioned into *packs* of a few megabytes, and then:

1. packs emit their anchors, and shards identify those that occur in multiple documents;
2. packs emit the segments for those anchors, since no other suffix can share a bucket;
3. shards sort the segments' suffixes by bucket-pointer refinement and return duplicate windows;
4. packs remove those windows from their documents.

Hashes are used only for partitioning; matches are decided by comparing bytes. To limit shard skew,
a pack sends the content of identical segments for only one document, and the windows of a hot
anchor are redistributed by their own hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.arrays import sizes_to_offsets, run_start_mask, expand_counts
from sendscope.llm.bucket_pointers import pack_prefix_bytes, suffix_buckets
from sendscope.llm.corpus import read_table, text_bytes
from sendscope.session import get_parallelism

_ANCHOR_SCHEMA = "shard int, anchors array<int>, counts array<int>, pack int"
_ANCHOR_STATUS_SCHEMA = "pack int, shard int, verdicts array<byte>"
_SEGMENT_SCHEMA = (
    "shard int, starts array<int>, ends array<int>, doc_ids array<long>, lanes array<byte>,"
    " content binary, pack int"
)
_SPAN_SCHEMA = "pack int, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_HASH_BATCH_SIZE = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Enough bits to distinguish the few anchors in a shard. A collision only shuffles an extra segment.
_ANCHOR_BITS = 32
_ALONE, _IN_SEVERAL, _CROWDED = range(3)
# Shards are sorted one lane (sub-partition) at a time. Duplicates found within a pack skip sorting.
_LANES = 31
_RESOLVED = -1


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    pack_bytes: int = 4 * 2**20,
    crowd: int = 20_000,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive) and the
    ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the
    original input. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching and left intact. ``pack_bytes`` and ``crowd``, the occurrence
    count at which an anchor is treated as a hot key, bound task memory and never affect the result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + min_length)).first()[0] or 0
    num_partitions = max(
        get_parallelism(documents.sparkSession), total_bytes // pack_bytes + 1
    )
    steps = _DedupSteps(min_length, num_partitions, crowd)
    pack_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions)).cast("int")
    packs = texts.withColumn("pack", pack_id).repartition("pack").groupBy("pack")

    anchors = _apply_to_groups(packs, steps.report_anchors, _ANCHOR_SCHEMA)
    statuses = _apply_to_groups(
        anchors.groupBy("shard"), steps.find_shared, _ANCHOR_STATUS_SCHEMA
    )
    segments = _apply_to_cogroups(packs, statuses, steps.send_segments, _SEGMENT_SCHEMA)
    spans = _apply_to_groups(
        segments.groupBy("shard"), steps.find_repeats, _SPAN_SCHEMA
    )
    return _apply_to_cogroups(packs, spans, steps.cut, _RESULT_SCHEMA)


def _apply_to_groups(
    groups: GroupedData, step: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply a method to each group. The lambda stops Spark counting ``self`` as a key argument."""
    return groups.applyInArrow(lambda table: step(table), schema)


def _apply_to_cogroups(
    packs: GroupedData,
    shard_results: DataFrame,
    step: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = packs.cogroup(shard_results.groupBy("pack"))
    return cogrouped.applyInArrow(
        lambda documents, results: step(documents, results), schema
    )


class _DocumentPack:
    """Documents concatenated into one buffer in a deterministic order."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = documents["text"].to_pylist()
        self.number = documents["pack"][0]
        self.doc_ids = documents["doc_id"]
        self.content = b"".join(texts)
        self.bounds = sizes_to_offsets(map(len, texts))

    def owners(self, starts: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        return self.doc_ids.drop_null().to_numpy()[rows]

    def segments(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each segment in documents with a non-null id."""
        data = np.frombuffer(self.content, np.uint8)
        has_window = np.zeros(len(data), bool)
        for start, end in pairwise(self.bounds[: len(self.doc_ids.drop_null()) + 1]):
            has_window[start : max(start, end - min_length + 1)] = True
        chunks = [np.empty((3, 0), np.int64)]
        for pos in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
            anchors = _window_anchors(
                data[pos : pos + _HASH_BATCH_SIZE + min_length - 1], min_length
            )
            is_valid = has_window[pos : pos + len(anchors)]
            starts = np.flatnonzero(run_start_mask(anchors, is_valid))
            ends = np.append(starts[1:], len(anchors)) + min_length - 1
            chunks.append(
                np.stack([pos + starts, pos + ends, anchors[starts]])[
                    :, is_valid[starts]
                ]
            )
        return tuple(np.hstack(chunks))

    def repeats(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Flag the ranges that duplicate another given range in a document with a smaller id."""
        _, codes = _factorize_slices(self.content, starts, ends)
        return _has_earlier_document(codes, self.owners(starts))


@dataclass(frozen=True)
class _DedupSteps:
    """The per-pack and per-shard pipeline steps, for ``parts`` packs and ``parts`` shards."""

    length: int
    parts: int
    crowd: int

    def report_anchors(self, documents: pa.Table) -> pa.Table:
        """Count each anchor's occurrences in the pack, using 1 if all are in a single document."""
        pack = _DocumentPack(documents)
        starts, _, anchors = self._segments(pack)
        distinct, codes, counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        output_counts = np.ones(len(distinct), np.int32)
        shared_codes = codes[_has_earlier_document(codes, pack.owners(starts))]
        output_counts[shared_codes] = counts[shared_codes]
        shard_ids = distinct >> _ANCHOR_BITS
        local_anchors = distinct.astype(np.int32)
        anchor_rows = _encode_shuffle_rows(
            "shard", shard_ids, anchors=local_anchors, counts=output_counts
        )
        return anchor_rows.append_column(
            "pack", pa.repeat(pack.number, len(anchor_rows))
        )

    def find_shared(self, anchor_rows: pa.Table) -> pa.Table:
        """Return each anchor's status in input order, dropping rows with no shared anchors."""
        _, anchors, counts = _decode_shuffle_rows(anchor_rows, "anchors", "counts")
        codes = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(codes, counts)[codes]
        statuses = np.select(
            [totals == 1, totals < self.crowd], [_ALONE, _IN_SEVERAL], _CROWDED
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(anchor_rows["anchors"]).to_numpy()
        )
        status_lists = pa.ListArray.from_arrays(offsets, statuses.astype(np.int8))
        status_rows = anchor_rows.select(["pack", "shard"]).append_column(
            "verdicts", status_lists
        )
        return status_rows.filter(
            np.logical_or.reduceat(statuses != _ALONE, offsets[:-1])
        )

    def send_segments(self, documents: pa.Table, status_rows: pa.Table) -> pa.Table:
        pack = _DocumentPack(documents)
        starts, ends, shuffle_keys, is_resolved = self._shared_segments(
            pack, status_rows
        )
        segment_rows = _encode_shuffle_rows(
            "shard",
            np.where(is_resolved, pack.number.as_py(), shuffle_keys % self.parts),
            starts=starts.astype(np.int32),
            ends=ends.astype(np.int32),
            doc_ids=pack.owners(starts),
            lanes=np.where(
                is_resolved, _RESOLVED, shuffle_keys // self.parts % _LANES
            ).astype(np.int8),
        )
        compressor = zstandard.ZstdCompressor(1)
        payloads = []
        for row in zip(
            segment_rows["starts"], segment_rows["ends"], segment_rows["lanes"]
        ):
            starts, ends, lanes = (column.values.to_numpy() for column in row)
            unresolved = _extract_slices(
                pack.content, starts[lanes != _RESOLVED], ends[lanes != _RESOLVED]
            )
            payloads.append(compressor.compress(b"".join(unresolved)))
        segment_rows = segment_rows.append_column(
            "content", pa.array(payloads, pa.binary())
        )
        return segment_rows.append_column(
            "pack", pa.repeat(pack.number, len(segment_rows))
        )

    def _segments(
        self, pack: _DocumentPack
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pack's segments with anchors reduced to a shard id plus ``_ANCHOR_BITS``."""
        starts, ends, anchors = pack.segments(self.length)
        return starts, ends, anchors % (self.parts << _ANCHOR_BITS)

    def _shared_segments(
        self, pack: _DocumentPack, status_rows: pa.Table
    ) -> list[np.ndarray]:
        """Return the start, end, shuffle key and locally resolved flag of each segment to send."""
        starts, ends, anchors = self._segments(pack)
        statuses = _lookup_anchor_statuses(anchors, status_rows)
        is_shared = statuses != _ALONE
        starts, ends, anchors = starts[is_shared], ends[is_shared], anchors[is_shared]
        is_resolved = pack.repeats(starts, ends)
        skip_split = is_resolved | (statuses[is_shared] != _CROWDED)

        segment_ids, positions = expand_counts(
            (ends - starts - self.length + 1)[~skip_split]
        )
        window_starts = starts[~skip_split][segment_ids] + positions
        window_ends = window_starts + self.length
        hashes = map(
            xxhash.xxh3_64_intdigest,
            _extract_slices(pack.content, window_starts, window_ends),
        )
        shuffle_keys = np.fromiter(hashes, np.uint64).view(np.int64)
        windows = (
            window_starts,
            window_ends,
            shuffle_keys,
            pack.repeats(window_starts, window_ends),
        )
        return [
            np.concatenate([segment_values[skip_split], window_values])
            for segment_values, window_values in zip(
                (starts, ends, anchors, is_resolved), windows
            )
        ]

    def find_repeats(self, segment_rows: pa.Table) -> pa.Table:
        pack_ids, starts, ends, doc_ids, lanes = _decode_shuffle_rows(
            segment_rows, "starts", "ends", "doc_ids", "lanes"
        )
        decompress = zstandard.ZstdDecompressor().decompress
        content = b"".join(map(decompress, segment_rows["content"].to_pylist()))
        offsets = sizes_to_offsets(np.where(lanes == _RESOLVED, 0, ends - starts))
        spans = [np.stack([pack_ids, starts, ends])[:, lanes == _RESOLVED]]
        for lane in np.unique(lanes[lanes != _RESOLVED]):
            indices = np.flatnonzero(lanes == lane)
            distinct, codes = _factorize_slices(
                content, offsets[indices], offsets[indices + 1]
            )
            segment_ids, rel_starts, rel_ends = _find_duplicate_ranges(
                distinct, codes, doc_ids[indices], self.length
            )
            matched = indices[segment_ids]
            spans.append(
                np.stack(
                    [
                        pack_ids[matched],
                        starts[matched] + rel_starts,
                        starts[matched] + rel_ends,
                    ]
                )
            )
        pack_ids, starts, ends = np.hstack(spans).astype(np.int32)
        return _encode_shuffle_rows("pack", pack_ids, starts=starts, ends=ends)

    def cut(self, documents: pa.Table, spans: pa.Table) -> pa.Table:
        pack = _DocumentPack(documents)
        _, starts, ends = _decode_shuffle_rows(spans, "starts", "ends")
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        rows = np.searchsorted(pack.bounds, starts, "right") - 1
        is_run_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        starts, ends, rows = (
            starts[is_run_start],
            ends[np.roll(is_run_start, -1)],
            rows[is_run_start],
        )

        row_offsets = np.searchsorted(rows, np.arange(len(pack.bounds)))
        retained_ranges = (
            (np.append(doc_start, ends[lo:hi]), np.append(starts[lo:hi], doc_end))
            for (doc_start, doc_end), (lo, hi) in zip(
                pairwise(pack.bounds), pairwise(row_offsets)
            )
        )
        deduped_texts = [
            b"".join(_extract_slices(pack.content, *ranges))
            for ranges in retained_ranges
        ]
        rel_offsets = [starts - pack.bounds[rows], ends - pack.bounds[rows]]
        removed_ranges = pa.StructArray.from_arrays(rel_offsets, ["start", "end"])
        return pa.table(
            {
                "doc_id": pack.doc_ids,
                "n_bytes": np.diff(pack.bounds),
                "removed": pa.ListArray.from_arrays(row_offsets, removed_ranges),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _find_duplicate_ranges(
    distinct_segments: list[bytes],
    codes: np.ndarray,
    doc_ids: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of duplicate windows.

    A window is a duplicate if its suffix bucket also contains a smaller document id.
    """
    offsets = sizes_to_offsets(map(len, distinct_segments))
    buckets = suffix_buckets(
        np.frombuffer(b"".join(distinct_segments), np.uint8), min_length
    )
    segment_ids, positions = expand_counts(np.diff(offsets)[codes] - min_length + 1)
    is_duplicate = _has_earlier_document(
        buckets[offsets[codes][segment_ids] + positions], doc_ids[segment_ids]
    )
    segment_ids = segment_ids[is_duplicate]
    positions = positions[is_duplicate]
    is_run_start = run_start_mask(segment_ids, positions - np.arange(len(positions)))
    return (
        segment_ids[is_run_start],
        positions[is_run_start],
        positions[np.roll(is_run_start, -1)] + min_length,
    )


def _window_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    ngram_size = max(1, (min_length - 1) // 2)
    word_size = min(ngram_size, 8)
    words = pack_prefix_bytes(data, word_size)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in (
        *range(0, ngram_size - word_size, word_size),
        ngram_size - word_size,
    ):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    covered = 1
    num_ngrams = min_length - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes.view(np.int64)


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _lookup_anchor_statuses(anchors: np.ndarray, status_rows: pa.Table) -> np.ndarray:
    """Look up each anchor's status. Assumes the pack emitted its anchors in ascending order."""
    distinct, codes = np.unique(anchors, return_inverse=True)
    shard_starts = np.searchsorted(
        distinct >> _ANCHOR_BITS, status_rows["shard"].to_numpy()
    )
    rows, positions = expand_counts(
        pc.list_value_length(status_rows["verdicts"]).to_numpy()
    )
    statuses = np.full(len(distinct), _ALONE, np.int8)
    statuses[shard_starts[rows] + positions] = pc.list_flatten(
        status_rows["verdicts"]
    ).to_numpy()
    return statuses[codes]


def _extract_slices(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _factorize_slices(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the byte ranges, returning the distinct values and each range's code."""
    seen: dict[bytes, int] = {}
    codes = [
        seen.setdefault(value, len(seen))
        for value in _extract_slices(content, starts, ends)
    ]
    return list(seen), np.array(codes, np.int64)


def _encode_shuffle_rows(
    kind: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row of arrays per partition id, far cheaper to shuffle than one row per value."""
    order = np.argsort(partition_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    offsets = np.append(run_starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {kind: partition_ids[order[run_starts]].astype(np.int32), **list_columns}
    )


def _decode_shuffle_rows(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return each value's pack id, followed by the flattened values of the named array columns."""
    pack_ids = table["pack"].take(pc.list_parent_indices(table[names[0]]))
    return [
        pack_ids.to_numpy(),
        *(pc.list_flatten(table[name]).to_numpy() for name in names),
    ]


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings and return each document's removal counts and output hash."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
