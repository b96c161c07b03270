"""Tests that the data dictionary computes exact counts with bounded memory per task."""

from pyspark.sql import functions as F

from sendscope.plans.publishing.tables import build_data_dictionary
from sendscope.schemas import BIGINT, DOUBLE, STRING, TableSpec, column
from sendscope.sources.catalog import Namespace
from tests.comparing import assert_rows
from tests.measuring import collect_operator_metrics

ID_COLUMN = column("id", BIGINT, "A number")


def test_distinct_values_per_shuffle_partition_are_bounded(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    namespace = Namespace.named_or_new(spark)
    count = 1_500_000
    namespace.publish_table(
        spark.range(count), TableSpec("numbers", "Some numbers", (ID_COLUMN,))
    )
    counts_df = build_data_dictionary(namespace, "numbers").select("distinct_count")
    assert (
        count / max(collect_operator_metrics(counts_df, "Exchange", "numPartitions"))
        <= 300_000
    )
    assert_rows(counts_df, [(count,)])


def test_high_cardinality_counts_are_exact_with_nulls_nans_and_signed_zeros(spark):
    namespace = Namespace.named_or_new(spark)
    count = 80_000
    number = F.col("id") % count + 1
    is_regular = F.col("id") < 2 * count

    def with_edge_cases(value, *cases):
        edge_case = F.get(
            F.array(*map(F.lit, cases)), (F.col("id") % len(cases)).cast("int")
        )
        return F.when(is_regular, value).otherwise(edge_case)

    df = spark.range(3 * count).select(
        (F.col("id") % 7).alias("id"),
        with_edge_cases(number.cast("double"), None, float("nan"), 0.0, -0.0).alias(
            "amount"
        ),
        with_edge_cases(number.cast("string"), None, "", "a", "A", "a ").alias("word"),
    )
    columns = (
        ID_COLUMN,
        column("amount", DOUBLE, "An amount"),
        column("word", STRING, "A word"),
    )
    namespace.publish_table(df, TableSpec("mixed", "Some values", columns))
    assert_rows(
        build_data_dictionary(namespace, "mixed").select(
            "column_name", "null_count", "distinct_count"
        ),
        [
            ("id", 0, 7),
            ("amount", count // 4, count + 2),
            ("word", count // 5, count + 4),
        ],
    )
