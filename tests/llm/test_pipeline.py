"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from sendscope.llm.corpus import stored
from tests.building import table
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(60, "passage")
    items = [generate_text(20, "item"), generate_text(20, "other item")]
    extra_rows = [
        (10, generate_text(200, "original")),
        (11, generate_text(195, "original")),
        (12, f"{generate_text(100, 12)}\n{passage}"),
        (13, f"{passage}\n{generate_text(100, 13)}"),
        (14, f"{generate_text(100, 14)} {items[0]}"),
        (15, f"{generate_text(370, 15)} {items[1]}\n{passage}"),
    ]
    table(spark, ITEMS_SCHEMA, enumerate(items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = input_df = documents(
        spark, [*EDGE_CASE_ROWS, *((*row, "en", "c") for row in extra_rows)]
    )
    expected_ids_by_stage = [
        [4, None, None, 5, 10, 11, 12, 13, 14, 15],
        [4, None, None, 5, 10, 12, 13, 14, 15],
        [4, None, None, 5, 10, 12, 13, 14, 15],
        [4, None, None, 5, 10, 12, 13],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df.select("doc_id"), zip(expected_ids))
    deduped_text = generate_text(100, 13)
    assert_rows(
        docs_df.filter("doc_id = 13").select("text", "n_chars"),
        [(deduped_text, len(deduped_text))],
    )
    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    sizes_df = mix_df.filter("source = 'c'").select("doc_id", "size", "taken")
    assert_rows(sizes_df, [(10, 200, 600), (12, 160, 480), (13, 100, 300)])


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, ITEMS_SCHEMA, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
