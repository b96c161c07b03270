"""Tests that queries with reference SQL match it on sample, edge-case and empty data."""

import pytest

from sendscope.jobs import load_reference_sql
from sendscope.llm.decontamination import run_benchmark_overlap
from sendscope.llm.host_rules import run_quality_rules
from sendscope.llm.near_dedup import run_near_duplicates
from sendscope.llm.suffix_dedup import run_suffix_dedup
from tests.building import table
from tests.comparing import assert_matches_sql
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

QUERIES = [
    run_quality_rules,
    run_suffix_dedup,
    run_near_duplicates,
    run_benchmark_overlap,
]
BENCHMARK_ITEMS = [
    (10, generate_text(20, "repeated")),
    (9, generate_text(14, "repeated")),
    (None, "GO go"),
    (3, None),
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, sample, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample("sf0.001").folder
    rows, items = (
        (EDGE_CASE_ROWS, BENCHMARK_ITEMS) if request.param == "odd" else ([], [])
    )
    path = tmp_path_factory.mktemp(request.param)
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    table(spark, "item_id long, text string", items).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), load_reference_sql(query), folder)
