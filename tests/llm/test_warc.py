"""Tests for the WARC record format, data source and page archiving. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendscope.llm.warc.pages import archive_pages, index_pages, run_archive_round_trip
from sendscope.llm.warc.records import encode_record, scan_records
from sendscope.llm.warc.source import WarcDataSource, WarcReader, read_warc, write_warc
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# A payload that looks like the end of one record and the start of another.
NESTED_WARC_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
THIRD_PARTY_WARC_RECORD = b"WARC/1.0\r\nwarc-TYPE:resource\r\nNote: a\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def compute_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_warc_reader(path: object, **options: str) -> WarcReader:
    source = WarcDataSource({"path": str(path), **options})
    return source.reader(StructType.fromDDL(source.schema()))


@pytest.mark.parametrize(
    "archive",
    [
        THIRD_PARTY_WARC_RECORD * 2,
        gzip.compress(THIRD_PARTY_WARC_RECORD) * 2,
        gzip.compress(THIRD_PARTY_WARC_RECORD * 2),
    ],
    ids=["plain", "gzipped by record", "gzipped whole"],
)
def test_reads_third_party_archives(archive):
    records = [
        (headers, read_block())
        for headers, read_block in scan_records(io.BytesIO(archive))
    ]
    assert (
        records
        == [({"warc-type": "resource", "note": "a b", "content-length": "2"}, b"hi")]
        * 2
    )


def test_encodes_standard_gzip_and_rejects_malformed_records():
    headers = {"WARC-Type": "resource", "Long": generate_text(400, 1)}
    compressed, uncompressed = (
        encode_record(headers, NESTED_WARC_PAYLOAD.encode(), level)
        for level in (3, None)
    )
    assert gzip.decompress(compressed * 2) == uncompressed * 2
    for archive in (compressed, uncompressed):
        blocks = [
            read_block() for _, read_block in scan_records(io.BytesIO(archive * 2))
        ]
        assert blocks == [NESTED_WARC_PAYLOAD.encode()] * 2
        for corrupted in (archive[:-9], archive + b"rubbish"):
            with pytest.raises(ValueError):
                list(scan_records(io.BytesIO(corrupted)))
    with pytest.raises(ValueError, match="line break"):
        encode_record({"Note": "a\r\nWARC-Type: b"}, b"", None)


def test_filter_pushdown_skips_decompressing_excluded_payloads(spark, tmp_path):
    # The first record's checksum is corrupted on purpose, so decompressing its block must fail.
    corrupt_record = encode_record(
        {"WARC-Type": "request"}, generate_text(2000, 1).encode(), 3
    )[:-8] + bytes(8)
    valid_record = encode_record({"WARC-Type": "resource"}, b"hi", 3)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    filtered_df = (
        read_warc(spark, str(tmp_path))
        .filter("record_type = 'resource'")
        .select("payload")
    )
    assert_rows(filtered_df, [(b"hi",)])
    assert "EqualTo(record_type,resource)" in get_physical_plan(
        filtered_df, "formatted"
    )
    reader = create_warc_reader(tmp_path)
    with pytest.raises(Exception, match="a.warc.gz"):
        list(reader.read(reader.partitions()[0]))


def test_files_are_packed_into_partitions_by_size(spark, tmp_path):
    for name, size in {
        "a": 60,
        "b": 30,
        "c": 250,
        "d": 10,
        "_hidden": 1,
        ".crc": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = create_warc_reader(f"file://{tmp_path}", partitionBytes="100")
    partition_files = [
        "".join(path[-1] for path in partition.value)
        for partition in reader.partitions()
    ]
    assert partition_files == ["ab", "c", "d"]
    payload_filter = ds.IsNull(("payload",))
    assert list(reader.pushFilters([ds.IsNull(("date",)), payload_filter])) == [
        payload_filter
    ]


def test_pushed_filters_match_spark_null_semantics(spark, tmp_path):
    rows = list(product(("response", "revisit"), ("http://a", "ftp://é", None)))
    input_df = table(spark, "record_type string, target_uri string", rows)
    required_columns = {
        "record_id": F.lit("<urn:x>"),
        "date": F.lit("2024-01-01T00:00:00Z"),
    }
    write_warc(
        input_df.withColumns(required_columns),
        str(tmp_path),
        compression="none",
        fileBytes=1,
    )
    assert len(list(tmp_path.glob("[!_]*.warc"))) == len(rows)
    records_df = read_warc(spark, str(tmp_path))
    for condition in (
        "target_uri NOT IN ('http://a', 'x') AND record_type > 'response'",
        "NOT target_uri <=> 'http://a' AND record_type LIKE '%spon%'",
        "true",
    ):
        expected = input_df.filter(condition).collect()
        assert_rows(records_df.filter(condition).select(input_df.columns), expected)


def test_failed_write_commits_no_files(spark, tmp_path):
    rows = [("resource", "<urn:x>", "2024"), ("resource", None, "2024")]
    records_df = table(spark, "record_type string, record_id string, date string", rows)
    with pytest.raises(PySparkException, match="lacks"):
        write_warc(records_df, str(tmp_path))
    assert not list(tmp_path.glob("[!_]*"))


def test_edge_case_pages_round_trip_in_new_thread_and_session(spark, tmp_path):
    long_text = generate_text(200_000, 1)
    pages = [
        (5, "http://a/x y\r\nWARC-Type: z", NESTED_WARC_PAYLOAD, "revisit", 2),
        (2, None, NESTED_WARC_PAYLOAD, "response", None),
        (2, None, NESTED_WARC_PAYLOAD, "response", None),
        (None, "", NESTED_WARC_PAYLOAD, "revisit", 2),
        (None, "http://b", "only here", "response", None),
        (7, "http://c", None, "response", None),
        (8, "http://c", "", "revisit", 7),
        (8, "http://d", long_text, "response", None),
    ]
    input_df = with_clashing_columns(table(spark, PAGES_SCHEMA, pages))
    input_df.write.parquet(f"{tmp_path}/pages.parquet")
    with ThreadPoolExecutor(1) as pool:
        args = spark.newSession(), str(tmp_path), f"{tmp_path}/archives"
        index_df = pool.submit(run_archive_round_trip, *args).result()
    assert_rows(
        index_df,
        [(row[0], *compute_length_and_digest(row[2]), *row[3:]) for row in pages],
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/*")
    )
    assert (
        archive_bytes.count(NESTED_WARC_PAYLOAD.encode()) == 2
        and b"x%20y%0D%0A" in archive_bytes
    )


@pytest.mark.parametrize(
    "pages", [[(1, "ab", None), (2, "ab", None), (3, "abc", None), (4, "abc", 3)], []]
)
def test_revisit_records_require_minimum_payload_size(spark, tmp_path, pages):
    input_df = table(
        spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html, _ in pages]
    )
    archive_pages(input_df, f"{tmp_path}/archives", revisit_bytes=3)
    index_df = index_pages(spark, f"{tmp_path}/archives").select("page_id", "refers_to")
    assert_rows(index_df, [(page_id, original_id) for page_id, _, original_id in pages])
