"""Tests for deduplicating lines, paragraphs and passages within lines."""

import random

import pytest

from sendscope.llm.corpus import read_table
from sendscope.llm.line_dedup import (
    PARAGRAPH_BREAK,
    UnitConfig,
    remove_duplicate_units,
    run_line_dedup,
)
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, words

FOOTER = "All of this footer is made up for the test"


def span(start: int, end: int) -> dict:
    return {"start": start, "end": end}


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    rows = [
        (3, f"é😀\n{FOOTER}\n{FOOTER}\nend"),
        (1, f"{FOOTER}\nend\n{FOOTER}"),
        (2, f"  {FOOTER.upper().replace(' ', ' ')}\r\nend"),
        (None, FOOTER),
    ]
    result_df = remove_duplicate_units(documents(spark, rows)).select(
        "doc_id", "text", "removed"
    )
    assert_rows(
        result_df,
        [
            (1, f"{FOOTER}\nend\n", [span(47, 89)]),
            (2, "end", [span(0, 46)]),
            (3, "é😀\nend", [span(3, 89)]),
            (None, "", [span(0, 42)]),
        ],
    )


def test_removes_long_duplicate_passages_within_lines_and_preserves_surrounding_text(
    spark,
):
    rows, passage_bounds = [], {}
    for size in range(28, 90):
        passage = words(size, size)
        prefix = "é😀 " + generate_text(size % 20, -size)
        suffix = generate_text(size % 7, f"after {size}")
        rewrapped = " ".join(passage).upper().replace(" ", "\n", 3)
        rows += [(size, f"{generate_text(9, f'own {size}')} {' '.join(passage)}")]
        rows += [(100 + size, f"{prefix} {rewrapped} {suffix}")]
        passage_bounds[100 + size] = len(prefix) + 1, len(prefix) + 1 + len(rewrapped)
    texts = dict(rows)
    for row in remove_duplicate_units(documents(spark, rows)).collect():
        if row.doc_id not in passage_bounds:
            assert row.text == texts[row.doc_id]
            continue
        [(start, end)], (passage_start, passage_end) = (
            row.removed,
            passage_bounds[row.doc_id],
        )
        remainders = (
            texts[row.doc_id][passage_start:start],
            texts[row.doc_id][end:passage_end],
        )
        assert passage_start <= start < end <= passage_end and all(
            len(part.split()) <= 12 for part in remainders
        )


@pytest.mark.parametrize(
    "units, separator",
    [
        (UnitConfig(part_words=None), "\n"),
        (UnitConfig(PARAGRAPH_BREAK, part_words=None), "\n \n"),
    ],
)
def test_line_and_paragraph_dedup_matches_brute_force(spark, units, separator):
    rng = random.Random(5)
    inner_separator = " " if separator == "\n" else "\n"
    unit_pool = [
        f"{generate_text(rng.randint(1, 6), seed)}{inner_separator}tail"
        for seed in range(80)
    ] + [FOOTER] * 40
    units_by_doc = [rng.choices(unit_pool, k=rng.randint(0, 8)) for _ in range(100)]
    seen, expected = set(), []
    for doc_id, doc_units in enumerate(units_by_doc):
        deduped_text = ""
        for unit in doc_units:
            if len(unit) < 30 or unit not in seen:
                deduped_text += unit + separator
            seen.add(unit)
        expected.append((doc_id, deduped_text))
    rows = [
        (i, "".join(unit + separator for unit in doc_units))
        for i, doc_units in enumerate(units_by_doc)
    ]
    result_df = remove_duplicate_units(documents(spark, rows), units)
    assert_rows(result_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_preserves_edge_case_rows_and_extra_columns(spark, rows):
    input_df = documents(spark, rows)
    result_df = remove_duplicate_units(input_df, spans=None)
    assert result_df.dtypes == input_df.dtypes
    null_id_duplicate, case_variant_duplicate = 6, 10
    duplicate_indices = (null_id_duplicate, case_variant_duplicate)
    expected = [
        (row[0], "", *row[2:]) if i in duplicate_indices else row
        for i, row in enumerate(rows)
    ]
    assert_rows(result_df, [(*row, *input_df.columns[5:]) for row in expected])


def test_removing_reported_spans_reproduces_output_text(spark, sample):
    data_dir = sample("sf0.001").folder
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = run_line_dedup(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and 0 < sum(row.n_spans > 0 for row in rows) < len(rows) / 2
    )
    for row in rows:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert (row.text, row.n_removed) == (text, len(texts[row.doc_id]) - len(text))
