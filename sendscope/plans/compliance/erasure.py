"""Erase contacts who filed a GDPR complaint from the published tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope import schemas
from sendscope.operators.expand import explode_recipients, with_mailing_lists
from sendscope.operators.joins import broadcast_if_small, lookup_join, union_all
from sendscope.plans.compliance.complaints import complaint_types
from sendscope.plans.compliance.suppression import CLEANED_CAMPAIGNS
from sendscope.plans.loading.event_lines import LOADED_EVENTS, QUARANTINED_LINES
from sendscope.plans.publishing.tables import read_marketing_tables, publish_tables
from sendscope.schemas import TableSpec
from sendscope.session import run_concurrently
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

# Maps each location of personal data (``place`` in the report) to its table.
ERASURE_TARGETS = {
    "contacts": schemas.CONTACTS,
    "email_events": schemas.EVENTS,
    "feedbacks": schemas.FEEDBACKS,
    "issues": schemas.ISSUES,
    "mailing_list": schemas.CAMPAIGNS,
}
# Additional tables that other jobs may have created in the same namespace.
SIDE_TABLES = (LOADED_EVENTS, QUARANTINED_LINES, CLEANED_CAMPAIGNS)
# Matches the contact ID in a raw line, even if the line is truncated or the ID is quoted or bracketed.
_CONTACT_ID_PATTERN = r"""contact_id["']?\s*[:=][\s"'\[]*(-?\d+)"""


def gdpr_subjects(issues: DataFrame) -> DataFrame:
    """Return the distinct ``contact_id`` values of contacts who filed a GDPR complaint."""
    gdpr_complaints = issues.filter(F.array_contains(complaint_types(), "GDPR"))
    return gdpr_complaints.select("contact_id").dropna().distinct()


def erase_gdpr_contacts(
    namespace: Namespace, subjects: DataFrame | None = None, report: bool = True
) -> DataFrame | None:
    """Delete data subjects from the stored tables and return before/after counts per target.

    Any existing ``SIDE_TABLES`` are also purged. Only tables that contain a subject are rewritten.
    ``subjects`` defaults to the contacts with a stored GDPR complaint. Complaints are deleted last,
    so an interrupted run can derive the subjects again without persisting a list of them. If
    ``report`` is false, the same rows are deleted, but counting is skipped and None is returned.
    """
    for spec in ERASURE_TARGETS.values():
        namespace.complete_swap(spec.name)
    if subjects is None:
        subjects = gdpr_subjects(namespace.read_table(schemas.ISSUES.name))
    subjects = broadcast_if_small(materialize(subjects))
    counts_before = materialize(
        _count_items_and_subjects(namespace, subjects, first_match_only=not report)
    )

    def erase_from_table(spec: TableSpec) -> None:
        retained = _remove_subjects(namespace.read_table(spec.name), subjects)
        namespace.publish_table(retained, namespace.stored_spec(spec.name))

    affected_specs = [
        ERASURE_TARGETS[row.place]
        for row in counts_before.filter(F.col("subjects") > 0).collect()
    ]
    non_issue_specs = [spec for spec in affected_specs if spec is not schemas.ISSUES]
    for spec in SIDE_TABLES:
        if namespace.has_table(spec.name):
            items = _extract_contact_items(namespace.read_table(spec.name))
            if not lookup_join(items, subjects, "contact_id", "left_semi").isEmpty():
                non_issue_specs.append(spec)
    run_concurrently(
        namespace.spark, (partial(erase_from_table, spec) for spec in non_issue_specs)
    )
    if schemas.ISSUES in affected_specs:
        erase_from_table(schemas.ISSUES)

    if not report:
        return None
    counts_after = _count_items_and_subjects(namespace, subjects).toDF(
        "place", "items_left", "subjects_left"
    )
    targets = namespace.spark.tvf.explode(F.lit(list(ERASURE_TARGETS))).toDF("place")
    counts = (
        targets.join(counts_before, "place", "left")
        .join(counts_after, "place", "left")
        .fillna(0)
    )
    return counts.select(
        "place",
        F.col("items").alias("items_before"),
        (F.col("items") - F.col("items_left")).alias("items_removed"),
        "items_left",
        F.col("subjects").alias("subjects_found"),
        "subjects_left",
    )


def _extract_contact_items(df: DataFrame) -> DataFrame:
    """Return a table's rows or mailing list entries, each with its associated ``contact_id``."""
    if "payload" in df.columns:
        extracted_id = F.regexp_extract("payload", _CONTACT_ID_PATTERN, 1)
        return df.withColumn("contact_id", extracted_id.try_cast("long"))
    return explode_recipients(df) if "mailing_list" in df.columns else df


def _remove_subjects(df: DataFrame, subjects: DataFrame) -> DataFrame:
    retained = lookup_join(
        _extract_contact_items(df), subjects, "contact_id", "left_anti"
    )
    if "mailing_list" not in df.columns:
        return retained
    has_list = F.col("mailing_list").isNotNull()
    return with_mailing_lists(df.filter(has_list), retained).unionByName(
        df.filter(~has_list)
    )


def _count_items_and_subjects(
    namespace: Namespace, subjects: DataFrame, first_match_only: bool = False
) -> DataFrame:
    """Count the ``items`` and distinct ``subjects`` in each non-empty erasure target.

    With ``first_match_only``, each target is scanned only until the first subject is found.
    """

    def read_items(spec: TableSpec) -> DataFrame:
        df = _extract_contact_items(namespace.read_table(spec.name))
        if first_match_only:
            return lookup_join(df, subjects, "contact_id", "left_semi").limit(1)
        return df

    item_dfs = (
        read_items(spec).select(F.lit(target_name).alias("place"), "contact_id")
        for target_name, spec in ERASURE_TARGETS.items()
    )
    return (
        lookup_join(
            union_all(*item_dfs),
            subjects.withColumn("subject", F.col("contact_id")),
            "contact_id",
        )
        .groupBy("place")
        .agg(F.count("*").alias("items"), F.count_distinct("subject").alias("subjects"))
    )


def run_erase_gdpr_contacts(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish any missing tables, then erase GDPR complainants from the published tables."""
    target = Namespace.named_or_new(spark, namespace)
    inputs = read_marketing_tables(Dataset(spark, data_dir))
    missing_tables = [
        spec.name
        for spec in ERASURE_TARGETS.values()
        if not target.has_table(spec.name)
    ]
    publish_tables(target, {name: inputs[name] for name in missing_tables})
    return erase_gdpr_contacts(target)
