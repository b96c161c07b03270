"""Archive web pages with payload deduplication, and index the resulting archives."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.corpus import bind_once, read_table, stored
from sendscope.llm.warc.source import read_warc, write_warc
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.sources.workspace import make_unique_folder_path

PAGE_FIELD = "Page-ID"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by Spark's conv and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as
    a response and the rest as revisits that refer to it. Rows tied on that id are all written as
    responses with the same record id. Null ids sort last, and null HTML is treated as empty.
    Whitespace in URLs is percent-encoded, and a null URL becomes ``about:blank``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    eligible_by_hash = pages.filter(F.length("payload") >= revisit_bytes).groupBy(
        "content"
    )
    payload_counts = eligible_by_hash.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = stored(
        payload_counts.filter(F.col("copies") > 1).drop("copies"), "copied_payloads"
    )

    first_id = F.col("first_id").cast("string")
    page_id = F.col("page_id").cast("string")
    is_revisit = first_id.isNotNull() & ~first_id.eqNullSafe(page_id)
    fields = {
        PAGE_FIELD: page_id,
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Truncated": F.when(is_revisit, "length"),
    }
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = lookup_join(pages, broadcast_if_small(duplicates), "content").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.coalesce(page_id, F.concat(F.lit("at "), _target_uri()))).alias(
            "record_id"
        ),
        F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        _target_uri().alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias(
            "payload_digest"
        ),
        F.when(is_revisit, _record_id(first_id)).alias("refers_to"),
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
            "fields"
        ),
        F.format_string(_HTTP_HEADERS, F.length("payload"))
        .cast("binary")
        .alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def index_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of the pages archived in ``folder``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Sizes and digests are recomputed from the stored payloads. A revisit inherits them from the
    response it refers to, or gets nulls if that response is missing from the folder.
    """

    def read_records(record_type: str, payloads: bool) -> DataFrame:
        records = read_warc(spark, folder, fields=PAGE_FIELD, payloads=payloads)
        filtered = records.filter(F.col("record_type") == record_type)
        return filtered.withColumn("page_id", F.col("page_id").cast("long"))

    index_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = read_records("response", payloads=True).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": payload_digest(F.col("payload")),
        }
    )
    responses = stored(responses.select(*index_cols, "record_id"), "archived_responses")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", payloads=False).select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    resolved = lookup_join(revisits, originals, "record_id").select(
        *index_cols, "refers_to"
    )
    return responses.select(*index_cols).unionByName(resolved, allowMissingColumns=True)


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, converting each 10 hex digits to 8 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            F.conv(F.substring(hex_digest, i + 1, 10), 16, 32) for i in range(0, 40, 10)
        ]
        padded = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        return F.translate(padded, _RADIX_DIGITS, _BASE32_DIGITS)

    return bind_once(F.sha1(payload), hex_to_base32)


def _record_id(page_key: Column) -> Column:
    hex_digest = F.md5(F.concat_ws(" ", page_key, "content"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def run_archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages with payload deduplication, then read back and index the archives."""
    folder = folder or make_unique_folder_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return index_pages(spark, folder)
