"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendscope.llm import suffix_dedup
from sendscope.llm.bucket_pointers import suffix_buckets
from sendscope.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparing import assert_rows
from tests.llm.texts import documents, generate_text


def deduplicate_brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[i : i + min_length], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if doc_id is not None and first_doc_ids[text[i : i + min_length]] < doc_id:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduped_text))
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9]), max_size=40),
    st.integers(1, 60),
)
def test_suffix_buckets_are_ordered_by_prefix(pieces, depth):
    text = b"".join(pieces)
    buckets = suffix_buckets(np.frombuffer(text, np.uint8), depth).tolist()
    pairs = sorted(
        {(text[i : i + depth], buckets[i]) for i in range(len(text) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_matches_require_fifty_bytes_and_do_not_cross_document_boundaries(spark):
    source = generate_text(40, 1)[:200]
    rows = [
        (1, source[:100]),
        (2, source[100:]),
        (3, f"[{source[:49]}]"),
        (4, f"<{source[:50]}>"),
        (5, source[70:130]),
        (6, source[150:] + source[:50]),
        (7, generate_text(20, 2) * 2),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows)).filter(
        "size(removed) > 0"
    )
    assert_rows(
        result_df,
        [
            (4, 52, [{"start": 1, "end": 51}], b"<>"),
            (6, 100, [{"start": 0, "end": 100}], b""),
        ],
    )


@pytest.mark.parametrize(
    "length, pack_bytes, crowd", [(50, 2**22, 10**6), (50, 3000, 4), (7, 9000, 9)]
)
def test_substring_dedup_matches_brute_force_regardless_of_partitioning(
    spark, length, pack_bytes, crowd
):
    rng = random.Random(length)
    passages = [generate_text(rng.randint(1, 30), seed) for seed in range(25)] + [
        "é😀" * 20,
        "a" * 70,
    ]
    texts = ["".join(rng.choices(passages, k=rng.randint(0, 6))) for _ in range(120)]
    rows = [(rng.choice([*range(60), None]), text) for text in texts] + [
        (102, passages[0])
    ] * 9
    rows += [
        (100, generate_text(9000, "long")),
        (101, "_" + generate_text(9000, "long")),
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, pack_bytes, crowd
    )
    assert_rows(result_df, deduplicate_brute_force(rows, length))


@pytest.mark.parametrize("anchor_bits", [32, 2])
def test_finds_single_duplicate_despite_unmatched_shards_and_anchor_collisions(
    spark, monkeypatch, anchor_bits
):
    monkeypatch.setattr(suffix_dedup, "_ANCHOR_BITS", anchor_bits)
    rows = [(doc_id, generate_text(60, doc_id)) for doc_id in range(40)]
    rows.append((40, f"{generate_text(30, 'own')} {rows[7][1][100:160]}"))
    result_df = remove_duplicate_substrings(
        documents(spark, rows), pack_bytes=1000, crowd=15
    )
    assert_rows(result_df, deduplicate_brute_force(rows, 50))
