"""Tests that winnowing finds all n-grams shared with a benchmark, without false positives."""

import random
import re

import pytest

from sendscope.llm.decontamination import drop_contaminated, find_contamination
from sendscope.operators import joins
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_overlap_brute_force(
    doc_words: list[str], items: list[list[str]], window: int
) -> tuple[list, list]:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(window, len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for i in range(len(doc_words)):
            if doc_words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    return sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("window, broadcast_bytes", [(13, 2**20), (6, -1)])
def test_find_contamination_matches_brute_force(
    spark, configure, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(window)
    items = [
        rng.choices("aaabc", k=size) for size in (0, 3, 5, 7, 8, 12, 13, 14, 30, 30)
    ]
    items += [["d"], ["a"] * 20]
    fragments = [*items, *(item[1:] for item in items), *(item[:-1] for item in items)]
    tokenized_docs = [
        sum(rng.choices(fragments, k=rng.randint(0, 4)), []) for _ in range(80)
    ]
    contamination_df = find_contamination(
        documents(spark, enumerate(map(" ".join, tokenized_docs))),
        table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        window,
    )
    expected = [
        (i, len(doc), *find_overlap_brute_force(doc, items, window))
        for i, doc in enumerate(tokenized_docs)
    ]
    assert_rows(contamination_df.drop("contaminated"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(contamination_df)
    )


def test_drops_documents_at_five_percent_overlap_ignoring_case_and_punctuation(spark):
    item = words(20, "item")
    passage = ", ".join(item[3:16]).upper()
    clean_rows = [
        (21, f"{passage} {generate_text(248, 1)}"),
        (22, " ".join(item[:12])),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(
        spark,
        [*clean_rows, (20, f"{passage} {generate_text(247, 1)}"), (None, passage)],
    )
    benchmark_df = with_clashing_columns(
        table(spark, ITEMS_SCHEMA, [(1, " ".join(item))] * 2)
    )
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.schema == input_df.schema
    assert_rows(clean_df.select("doc_id", "text"), [row[:2] for row in clean_rows])
