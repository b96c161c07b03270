"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve the input columns, regardless of their names. The first stage drops null and empty
texts, the second drops duplicate rows, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.corpus import read_table, stored
from sendscope.llm.decontamination import drop_contaminated
from sendscope.llm.host_rules import drop_low_quality
from sendscope.llm.line_dedup import remove_duplicate_units
from sendscope.llm.mixing import cyclic_weights, mix_sources
from sendscope.llm.near_dedup import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages and recompute ``n_chars``. No rows are dropped."""
    deduped_df = remove_duplicate_units(docs, spans=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each document's word allocation using cyclic source weights (1, 2, 3, 1, ...)."""
    return mix_sources(docs, cyclic_weights(docs)).summary()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
