"""GDPR subject access requests: export all data held about a complainant as one document.

Each document is a JSON array with one item per line. It is written and read line by line, so it
never has to fit in memory, regardless of how many events the data subject has.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope import schemas
from sendscope.functions.events import click_target
from sendscope.operators.expand import explode_recipients
from sendscope.operators.joins import broadcast_if_small, lookup_join, union_all
from sendscope.plans.compliance.erasure import gdpr_subjects
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

ACCESS_DOCUMENTS = "access_documents"
PERSONAL_TABLES = (
    schemas.CONTACTS,
    schemas.CONTACT_UPDATES,
    schemas.EVENT_LOG,
    schemas.FEEDBACKS,
    schemas.ISSUES,
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_EXPORTED_ITEM_SCHEMA = (
    "place string, item struct<campaign_id bigint, event_date timestamp_ntz,"
    " changed_at timestamp_ntz, list_position int, metadata map<string,string>, job_title string,"
    " event_type string, feedbacks string, complaint_type array<string>>"
)


def export_access_requests(
    namespace: Namespace, subjects: DataFrame, sources: Mapping[str, DataFrame]
) -> None:
    """Write one document per data subject, containing their full rows from each of ``sources``.

    Overwrites the text table ``access_documents``, which has one file per ``contact_id`` partition.
    """
    subjects = materialize(subjects)
    subject_lookup = broadcast_if_small(subjects)

    def serialize_items(source_name: str, df: DataFrame) -> DataFrame:
        item = F.struct(
            F.lit(source_name).alias("place"), F.struct(*df.columns).alias("item")
        )
        line = F.concat(F.lit(","), F.to_json(item, _JSON_OPTIONS))
        subject_rows = lookup_join(df, subject_lookup, "contact_id", "left_semi")
        return subject_rows.select(
            "contact_id", F.lit(1).alias("section"), line.alias("line")
        )

    header = F.concat(F.lit("["), F.to_json(F.struct("contact_id")))
    lines = union_all(
        subjects.withColumns({"section": F.lit(0), "line": header}),
        *(serialize_items(source_name, df) for source_name, df in sources.items()),
        subjects.withColumns({"section": F.lit(2), "line": F.lit("]")}),
    )
    sorted_lines = lines.repartition("contact_id").sortWithinPartitions(
        "contact_id", "section", "line"
    )
    sorted_lines.select("line", "contact_id").write.option(
        "maxRecordsPerFile", 0
    ).saveAsTable(
        namespace.qualified(ACCESS_DOCUMENTS),
        "text",
        "overwrite",
        partitionBy="contact_id",
    )


def read_exported_items(namespace: Namespace) -> DataFrame:
    """Parse the exported documents into one row per item, with its source and summary fields."""
    lines = namespace.read_table(ACCESS_DOCUMENTS).filter(F.col("line").startswith(","))
    parsed = F.from_json(
        F.substr("line", F.lit(2)), _EXPORTED_ITEM_SCHEMA, _JSON_OPTIONS
    )
    items = lines.select("contact_id", F.inline(F.array(parsed))).select("*", "item.*")
    complaint_types = F.array_compact("complaint_type")
    complaint = F.when(F.size(complaint_types) > 0, F.array_join(complaint_types, ","))
    return items.select(
        "contact_id",
        "place",
        "campaign_id",
        F.coalesce("event_date", "changed_at").alias("happened_at"),
        "list_position",
        click_target().alias("target"),
        F.coalesce("job_title", "event_type", "feedbacks", complaint).alias("detail"),
    )


def run_export_access_requests(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write a document for every GDPR complainant and return the exported items."""
    data = Dataset(spark, data_dir)
    target = Namespace.named_or_new(spark, namespace)
    sources = {spec.name: data.read(spec) for spec in PERSONAL_TABLES}
    sources["mailing_list"] = explode_recipients(data.campaigns)
    export_access_requests(target, gdpr_subjects(data.issues), sources)
    return read_exported_items(target)
