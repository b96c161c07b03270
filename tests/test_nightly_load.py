"""Tests that the nightly load avoids unnecessary scans, shuffles and sorts of the events."""

import json
import re
from datetime import datetime

from sendscope.jobs import load_reference_sql
from sendscope.operators import joins
from sendscope.plans.compliance import erasure
from sendscope.plans.loading import event_lines, event_merge, nightly
from sendscope.schemas import EVENT_LINES, EVENT_LOG, ISSUES
from sendscope.sources.catalog import Namespace
from sendscope.sources.workspace import materialize
from tests.awkward_data import generate_edge_case_tables
from tests.building import table, write_dataset
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.measuring import collect_operator_metrics, shuffled_by_writes


def line(line_id: int | None, event_id: str, month: int) -> tuple:
    # Build a synthetic relay line.
    fields = {
        "campaign_id": 1,
        "contact_id": 2,
        "event_date": f"2024-{month:02}-09 00:00:00",
    }
    return line_id, datetime(2024, 12, 1), json.dumps({"event_id": event_id, **fields})


def test_shuffles_events_once_and_counts_without_sorting(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # This limit allows broadcasting the few complainants, but not the IDs in the feed.
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 1000)
    events = [
        (f"n{n}", 1, n % 99, "sent", datetime(2024, n % 3 + 1, 1), None)
        for n in range(20_000)
    ]
    data = write_dataset(
        spark, tmp_path, generate_edge_case_tables() | {EVENT_LOG: events}
    )
    with shuffled_by_writes("events") as shuffle_counts:
        result_df = nightly.run_nightly_load(spark, data.folder)
    assert len(events) <= sum(shuffle_counts) < 1.25 * len(events)
    assert not re.search(r"SortAggregate.*count\(", get_physical_plan(result_df))
    assert_matches_sql(
        result_df, load_reference_sql(nightly.run_nightly_load), data.folder
    )


def test_parses_lines_once_and_skips_report_only_scans(spark, tmp_path, monkeypatch):
    events = [
        (f"n{n}", 1, n % 9 or None, "sent", datetime(2024, 1, 1), None)
        for n in range(20_000)
    ]
    tables = {
        EVENT_LOG: events,
        EVENT_LINES: [line(1, "n1", 2)],
        ISSUES: [(1, ["GDPR"], 5)] * 2,
    }
    data = write_dataset(spark, tmp_path, generate_edge_case_tables() | tables)
    namespace = Namespace.named_or_new(spark)
    plans = []
    scanned_row_counts = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        if any("/events/" in file for file in df.inputFiles()):
            scan_operator = f"Scan parquet {namespace.qualified('events')}"
            scanned_row_counts.extend(
                collect_operator_metrics(df, scan_operator, "numOutputRows")
            )
        return materialize(df)

    for module in (event_lines, event_merge, erasure):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    result_df = nightly.run_nightly_load(spark, data.folder, namespace.name)
    assert 0 < sum(scanned_row_counts) < len(events) / 2
    assert sum("from_json" in plan for plan in plans) == 1
    assert_matches_sql(
        result_df, load_reference_sql(nightly.run_nightly_load), data.folder
    )


def test_previously_ingested_line_id_is_merged_but_not_reloaded(spark):
    namespace = Namespace.named_or_new(spark)
    events = [
        (f"e{month}", 1, 1, "sent", datetime(2024, month, 1)) for month in range(1, 5)
    ]
    events_df = event_merge.to_monthly_events(table(spark, EVENT_LOG, events))
    namespace.publish_table(events_df, event_merge.MONTHLY_EVENTS)
    previous_batch = [line(1, "old", 2), line(1, "old", 2), (2, None, None)]
    event_lines.ingest_event_lines(namespace, table(spark, EVENT_LINES, previous_batch))

    lines_df = table(
        spark, EVENT_LINES, [line(1, "e1", 2), (2, None, None), line(None, "new", 2)]
    )
    parsed_df = event_lines.ingest_event_lines(namespace, lines_df, parse_all=True)
    event_merge.merge_event_lines(namespace, parsed_df, report=False)
    assert parsed_df.count() == 3
    assert_rows(
        namespace.read_table("loaded_events").select("line_id"), [(1,), (1,), (None,)]
    )
    assert_rows(namespace.read_table("quarantined_lines").select("line_id"), [(2,)])
    months = {
        "e1": "2024-02",
        "e2": "2024-02",
        "e3": "2024-03",
        "e4": "2024-04",
        "new": "2024-02",
    }
    assert_rows(
        namespace.read_table("events").select("event_id", "event_month"), months.items()
    )
