"""Tests for idempotency and failure recovery in jobs that modify stored tables."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sendscope.jobs import load_reference_sql
from sendscope.plans.compliance import access, erasure, suppression
from sendscope.plans.loading import contacts, event_lines, event_merge, export
from sendscope.plans.publishing.tables import read_marketing_tables, publish_tables
from sendscope.plans.text.generation import extract_reply_texts
from sendscope.schemas import EVENT_LINES, EVENT_LOG, EVENTS, MODEL_REPLIES
from sendscope.sources.catalog import Namespace
from tests.building import table
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.stopping import InjectedFailure, inject_swap_failure


@pytest.fixture
def namespace(spark):
    return Namespace.named_or_new(spark)


def test_ingest_rerun_adds_only_missing_lines(spark, namespace, awkward):
    job = event_lines.run_ingest_event_lines
    event_lines.ingest_event_lines(
        namespace, awkward.event_lines.filter("line_id < 400")
    )
    job(spark, awkward.folder, namespace.name)
    reloaded_df = job(spark, awkward.folder, namespace.name)
    assert_matches_sql(reloaded_df, load_reference_sql(job), awkward.folder)
    quarantined_df = namespace.read_table(event_lines.QUARANTINED_LINES.name).drop(
        "status"
    )
    assert quarantined_df.exceptAll(awkward.event_lines).isEmpty()


@pytest.mark.parametrize(
    "job, stored",
    [
        (event_merge.run_merge_event_lines, "events"),
        (contacts.run_upsert_contacts, "contacts"),
        (contacts.run_sync_optout_flags, "contacts"),
    ],
)
def test_merge_is_idempotent_after_failure(spark, namespace, awkward, job, stored):
    job(spark, awkward.folder, namespace.name)
    expected = collect_sorted_rows(namespace.read_table(stored))
    with inject_swap_failure(stored), pytest.raises(InjectedFailure):
        job(spark, awkward.folder, namespace.name)
    job(spark, awkward.folder, namespace.name)
    assert_rows(namespace.read_table(stored), expected)


@pytest.mark.parametrize("stopped_at", ["INSERT", "DROP", "ALTER"])
def test_small_merge_rewrites_only_affected_partitions(spark, namespace, stopped_at):
    events = [
        (f"e{month}", 1, 1, "sent", datetime(2024, month, 1), None)
        for month in range(1, 7)
    ]
    namespace.publish_table(table(spark, EVENT_LOG, events), EVENTS)
    event_merge.merge_event_lines(namespace, table(spark, EVENT_LINES, []))
    original_files = set(namespace.read_table("events").inputFiles())

    fields = {"event_id": "e1", "campaign_id": 1, "contact_id": 2}
    payload = json.dumps({**fields, "event_date": "2024-02-09 00:00:00"})
    lines_df = table(spark, EVENT_LINES, [(1, datetime(2024, 7, 1), payload)])
    with inject_swap_failure("events", stopped_at), pytest.raises(InjectedFailure):
        event_merge.merge_event_lines(namespace, lines_df)
    assert_rows(
        event_merge.merge_event_lines(namespace, lines_df), [("e1", "replaced")]
    )

    stored_df = namespace.read_table("events")
    updated_event = ("e1", 1, 2, None, datetime(2024, 2, 9), None)
    assert_rows(stored_df.drop("event_month"), [updated_event, *events[1:]])
    rewritten = {
        Path(file).parent.name for file in original_files - set(stored_df.inputFiles())
    }
    assert rewritten == {"event_month=2024-01", "event_month=2024-02"}


def test_stale_update_does_not_overwrite_newer_contact(awkward):
    updates_df = awkward.contact_updates.filter(~F.col("deleted"))
    current_df = contacts.apply_updates(awkward.contacts, updates_df)
    stale_df = updates_df.filter(F.year("changed_at") < 2024)
    assert_rows(
        contacts.apply_updates(current_df, stale_df), collect_sorted_rows(current_df)
    )


def test_reexport_overwrites_only_requested_month(awkward, tmp_path):
    all_rows = export.export_clean_events(awkward.events, str(tmp_path)).collect()
    sends_df = awkward.events.filter(F.lower("event_type") == "sent")
    expected = [
        row
        for row in all_rows
        if row.event_month != "2024-03" or row.event_type == "sent"
    ]
    assert len(expected) < len(all_rows)
    assert_rows(
        export.export_clean_events(sends_df, str(tmp_path), ["2024-03"]), expected
    )
    assert (tmp_path / "quarantine" / "event_month=undated").is_dir()


def test_reexport_removes_stale_rows_from_corrected_or_emptied_partitions(
    spark, tmp_path
):
    def export_and_read_ids(*events):
        clean_df = export.export_clean_events(
            table(spark, EVENT_LOG, events), str(tmp_path)
        )
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
        return [
            sorted(row.event_id for row in df.collect())
            for df in (clean_df, quarantined_df)
        ]

    march, april, may = (datetime(2024, month, 1) for month in (3, 4, 5))
    initial = [
        ("a", 1, None, "sent", march),
        ("b", 1, 1, "sent", april),
        ("c", 1, 1, "sent", may),
    ]
    assert export_and_read_ids(*initial, ("d", 1, 2, "sent"), ("e",)) == [
        ["b", "c"],
        ["a", "d", "e"],
    ]
    updated = [
        ("a", 1, 1, "sent", march),
        ("b", 1, 1, "bounce", april),
        ("d", 1, 2, "sent", march),
    ]
    assert export_and_read_ids(*updated) == [["a", "c", "d"], ["b", "e"]]


def test_nested_json_with_duplicate_keys_is_parsed(spark):
    # Synthetic relay line and model reply.
    line = '{"metadata": {"target": "x", "agent": "1", "agent": "2"}}'
    parsed_df = event_lines.parse_event_lines(
        table(spark, EVENT_LINES, [(1, None, line)])
    )
    assert parsed_df.first().metadata == {"target": "x", "agent": "2"}
    reply = '{"choices": [{"index": 0, "index": 1, "message": {"content": "Hi"}}]}'
    texts_df = extract_reply_texts(
        table(spark, MODEL_REPLIES, [(1, 1, "feedback", reply)])
    )
    assert texts_df.first().generated_text == "Hi"


def test_every_event_is_either_clean_or_quarantined(awkward):
    valid_df, rejected_df = export.split_valid_and_rejected_events(awkward.events)
    total_count = valid_df.agg(F.sum("fired")).first()[0] + rejected_df.count()
    assert total_count == awkward.events.select("event_id").distinct().count()


def test_cleaned_lists_are_stored_in_order(spark, namespace, awkward):
    verdicts_df = suppression.run_suppress_mailing_lists(
        spark, awkward.folder, namespace.name
    )
    expected = {row.campaign_id: [] for row in awkward.campaigns.collect()}
    for entry in (
        verdicts_df.filter("verdict = 'keep'").orderBy("new_position").collect()
    ):
        expected[entry.campaign_id].append(entry.contact_id)
    stored_df = namespace.read_table(suppression.CLEANED_CAMPAIGNS.name)
    assert_rows(stored_df.select("campaign_id", "mailing_list"), expected.items())


def read_ids_from_files(folder: Path) -> set:
    contact_ids = set()
    for file in folder.rglob("*.parquet"):
        for row in pq.read_table(file).to_pylist():
            contact_ids.update(
                [row.get("contact_id"), *(row.get("mailing_list") or ())]
            )
    return contact_ids


def test_erasure_retry_removes_subjects_from_all_files(spark, awkward, tmp_path):
    namespace = Namespace(spark, "erasure", str(tmp_path))
    publish_tables(namespace, read_marketing_tables(awkward))
    subjects = {
        row.contact_id for row in erasure.gdpr_subjects(awkward.issues).collect()
    }
    original_ids = read_ids_from_files(tmp_path)
    with inject_swap_failure("events"), pytest.raises(InjectedFailure):
        erasure.erase_gdpr_contacts(namespace)
    report_df = erasure.run_erase_gdpr_contacts(spark, awkward.folder, namespace.name)

    assert [row.subjects_left for row in report_df.collect()] == [0] * 5
    assert subjects and read_ids_from_files(tmp_path) == original_ids - subjects
    expected = [
        (
            row.campaign_id,
            row.mailing_list and [m for m in row.mailing_list if m not in subjects],
        )
        for row in awkward.campaigns.collect()
    ]
    assert_rows(
        namespace.read_table("campaigns").select("campaign_id", "mailing_list"),
        expected,
    )


def test_jobs_share_catalog_qualified_namespace(spark, awkward, tmp_path):
    namespace = Namespace(spark, "spark_catalog.shared_jobs", str(tmp_path))
    publish_tables(namespace, read_marketing_tables(awkward))
    subjects = {
        row.contact_id for row in erasure.gdpr_subjects(awkward.issues).collect()
    }
    # Synthetic line with a deliberately truncated JSON payload.
    truncated_df = table(
        spark, EVENT_LINES, [(-1, None, f'{{"contact_id": {min(subjects)}, "ev')]
    )
    event_lines.ingest_event_lines(namespace, awkward.event_lines.union(truncated_df))
    namespace.publish_table(awkward.campaigns, suppression.CLEANED_CAMPAIGNS)

    merge_job = event_merge.run_merge_event_lines
    merged_df = merge_job(spark, awkward.folder, namespace.name)
    assert_matches_sql(merged_df, load_reference_sql(merge_job), awkward.folder)
    column_names = [
        row.col_name for row in namespace.describe_table("events").collect()
    ]
    assert column_names == [*EVENTS.column_names, "event_month"]

    erasure.erase_gdpr_contacts(namespace)
    assert not read_ids_from_files(tmp_path) & subjects
    quarantined_ids = {
        row.line_id for row in namespace.read_table("quarantined_lines").collect()
    }
    assert quarantined_ids and -1 not in quarantined_ids


def test_access_export_writes_one_document_per_subject_and_overwrites(
    spark, awkward, tmp_path
):
    def read_documents():
        return [json.loads(file.read_bytes()) for file in tmp_path.rglob("part-*")]

    namespace = Namespace(spark, "access", str(tmp_path))
    access.run_export_access_requests(spark, awkward.folder, namespace.name)
    subjects_df = erasure.gdpr_subjects(awkward.issues)
    assert_rows(
        subjects_df, [(document[0]["contact_id"],) for document in read_documents()]
    )
    columns_by_source = {
        spec.name: spec.column_names for spec in access.PERSONAL_TABLES
    }
    columns_by_source["mailing_list"] = ["campaign_id", "list_position", "contact_id"]
    for subject, *entries in read_documents():
        assert all(
            list(entry["item"]) == columns_by_source[entry["place"]]
            for entry in entries
        )
        assert {entry["item"]["contact_id"] for entry in entries} == {
            subject["contact_id"]
        }
    access.export_access_requests(
        namespace, table(spark, "contact_id bigint", [(4321,)]), {}
    )
    assert read_documents() == [[{"contact_id": 4321}]]
