"""Tests for the catalog, partitioned tables and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sendscope.operators.conform import conform_schema
from sendscope.plans.publishing import tables
from sendscope.schemas import (
    BIGINT,
    EVENT_LOG,
    ISSUES,
    MARKETING_TABLES,
    STRING,
    TableSpec,
    column,
)
from sendscope.sources import workspace
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import TOMBSTONE_COLUMN, PartitionedTable
from tests.building import table
from tests.comparing import assert_rows, collect_sorted_rows
from tests.stopping import InjectedFailure, inject_swap_failure

SPECIAL_CHARS_COMMENT = 'It\'s "quoted"; \\n -- ${env:HOME} :name `x` é'
NUMBERS = TableSpec("numbers", "Some numbers", (column("id", BIGINT, "A number"),))


@pytest.fixture
def namespace(spark):
    return Namespace.named_or_new(spark)


def test_conform_schema_matches_columns_by_name_and_widens_types(spark):
    schema = "extra int, contact_id int, complaint_type array<string>, campaign_id int"
    conformed = conform_schema(
        table(spark, schema, [(0, 1, ["GDPR"], 2)]), ISSUES.schema
    )
    assert conformed.schema == ISSUES.schema
    assert_rows(conformed, [(2, ["GDPR"], 1)])


def test_nothing_is_published_if_any_input_is_missing_a_column(namespace, awkward):
    inputs = {
        "prospects": awkward.prospects,
        "issues": awkward.issues.drop("contact_id"),
    }
    with pytest.raises(ValueError, match="contact_id"):
        tables.publish_tables(namespace, inputs)
    assert not namespace.has_table("prospects")


def test_files_with_missing_column_are_rejected(spark, awkward, tmp_path):
    awkward.events.drop("contact_id").write.parquet(
        Dataset(spark, str(tmp_path)).path(EVENT_LOG)
    )
    with pytest.raises(ValueError, match="contact_id"):
        tables.run_publish_events(spark, str(tmp_path))


def test_orphaned_warehouse_files_are_not_read_or_modified(spark):
    orphaned_path = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/forgotten.db/{NUMBERS.name}"
    )
    spark.range(9).write.parquet(orphaned_path)
    assert (
        Namespace(spark, "forgotten").publish_table(spark.range(2), NUMBERS).count()
        == 2
    )
    assert Namespace(spark, "forgotten").read_table(NUMBERS.name).count() == 2
    assert spark.read.parquet(orphaned_path).count() == 9


def test_republishing_replaces_rows_schema_and_comments(spark, namespace):
    namespace.publish_table(spark.range(5), NUMBERS)
    new_spec = TableSpec(
        NUMBERS.name,
        SPECIAL_CHARS_COMMENT,
        (column("word", STRING, SPECIAL_CHARS_COMMENT),),
    )
    assert_rows(
        namespace.publish_table(table(spark, "word string", [("a",)]), new_spec),
        [("a",)],
    )
    assert namespace.stored_spec(NUMBERS.name) == new_spec
    assert_rows(
        namespace.describe_table(NUMBERS.name),
        [("word", "string", SPECIAL_CHARS_COMMENT)],
    )


def test_failed_write_preserves_existing_table(spark, namespace):
    namespace.publish_table(spark.range(2), NUMBERS)
    failing_df = spark.range(9).select(
        F.when(F.col("id") > 7, F.raise_error("stop")).alias("id")
    )
    with pytest.raises(PySparkException):
        namespace.publish_table(
            failing_df.select(F.coalesce("id", F.lit(1)).alias("id")), NUMBERS
        )
    assert namespace.read_table(NUMBERS.name).count() == 2
    assert namespace.publish_table(spark.range(3), NUMBERS).count() == 3


@pytest.mark.parametrize("step", ["DROP", "ALTER"])
def test_next_run_completes_interrupted_table_swap(spark, namespace, step):
    namespace.publish_table(spark.range(2), NUMBERS)
    with inject_swap_failure(NUMBERS.name, step), pytest.raises(InjectedFailure):
        namespace.publish_table(spark.range(3), NUMBERS)
    assert namespace.rewrite_table(NUMBERS, lambda df: df.union(df)).count() == 6
    assert [entry.name for entry in spark.catalog.listTables(namespace.name)] == [
        NUMBERS.name
    ]


def test_publish_retry_writes_all_tables_with_correct_summary_and_data_dictionary(
    spark, awkward
):
    with inject_swap_failure("feedbacks"), pytest.raises(InjectedFailure):
        tables.run_publish_all_tables(spark, awkward.folder, "marketing")
    summary = tables.run_publish_all_tables(
        spark, awkward.folder, "marketing"
    ).toArrow()
    data_dictionary = tables.run_describe_published_tables(spark, awkward.folder)

    expected_summary, expected_dictionary = [], []
    for spec, source in zip(
        MARKETING_TABLES, tables.read_marketing_tables(awkward).values()
    ):
        rows = collect_sorted_rows(source)
        assert_rows(spark.table(f"marketing.{spec.name}"), rows)
        cells = [cell for row in rows for cell in row]
        element_count = sum(len(cell) for cell in cells if isinstance(cell, list))
        column_names = ",".join(spec.column_names)
        null_count = cells.count(None)
        expected_summary.append(
            (
                spec.name,
                len(rows),
                column_names,
                len(spec.columns),
                null_count,
                element_count,
            )
        )
        for position, (field, values) in enumerate(
            zip(spec.columns, zip(*rows)), start=1
        ):
            data_type = field.dataType.simpleString()
            comment = field.metadata["comment"]
            distinct_count = (
                None if "<" in data_type else len(set(map(repr, values)) - {"None"})
            )
            null_count = values.count(None)
            expected_dictionary.append(
                (
                    spec.name,
                    field.name,
                    position,
                    data_type,
                    comment,
                    null_count,
                    distinct_count,
                )
            )
    assert_rows(summary, expected_summary)
    assert_rows(data_dictionary, expected_dictionary)


def test_partitioned_table_upserts_deletes_and_skips_replayed_batches(spark, tmp_path):
    parity = F.zeroifnull(F.col("key") % 2).cast("string")
    target = PartitionedTable(
        spark, f"{tmp_path}/table", "key int, value string", ["key"], parity
    )
    batches = [
        [(1, "a", False), (None, "b", False), (2, "c", None)],
        [(1, None, True), (None, "d", False)],
        [(2, None, True), (3, "e", False), (9, None, True)],
    ]
    schema = f"key int, value string, {TOMBSTONE_COLUMN} boolean"
    expected = {}
    for batch_id, rows in enumerate(batches):
        target.upsert(table(spark, schema, rows), batch_id)
        target.upsert(table(spark, schema, [(7, "repeat", False)]), batch_id)
        expected.update((key, value) for key, value, _ in rows)
        expected = {key: value for key, value in expected.items() if value}
        assert_rows(spark.read.parquet(target.folder).drop("part"), expected.items())
    target.upsert(table(spark, schema, []), 3)
    assert_rows(target.read(), expected.items())
    assert_rows(target.read({"0"}), [(None, "d")])


def make_session_without_shared_folder(master):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_workspace_uses_configured_checkpoint_dir():
    session = make_session_without_shared_folder("yarn")
    session.conf[workspace.CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert workspace.make_unique_folder_path(session, "x").startswith(
        "hdfs:///shared/sendscope/x_"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert workspace.get_shared_folder(make_session_without_shared_folder("local[2]"))
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(make_session_without_shared_folder("yarn"))
