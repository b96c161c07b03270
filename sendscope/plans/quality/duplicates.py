"""Fuzzy matching of duplicate company records with slightly different names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.texts import normalize_name
from sendscope.operators.components import connected_components, with_root
from sendscope.operators.expand import fan_out
from sendscope.operators.joins import lookup_join, union_all
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def _hash_name(name: Column) -> Column:
    """Hash a name to a fixed-size digest so that long names do not increase shuffle size."""
    return F.unhex(F.md5(name)).alias("digest")


def _build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings that share a postcode and have edit distance 1.

    Generate every single-character deletion of each name. If a variant equals another name, the
    two differ by an insertion. Names with the same variant at the same position differ by a
    substitution; they all match one another, so an edge from each to the smallest id is enough.
    This avoids pairwise comparison.
    """
    with_length = spellings.withColumn("length", F.length("plain"))
    deletion_positions = fan_out(with_length, "spelling_id", "length", "cut")
    variant = F.overlay("plain", F.lit(""), F.col("cut") + 1, 1)
    variant_hashes = deletion_positions.select(
        F.col("spelling_id").alias("a"), "postcode", "cut", _hash_name(variant)
    )
    name_hashes = spellings.select(
        F.col("spelling_id").alias("b"), "postcode", _hash_name(F.col("plain"))
    )
    substitution_key = ["postcode", "cut", "digest"]
    representatives = variant_hashes.groupBy(*substitution_key).agg(
        F.min("a").alias("b"), F.count("*").alias("names")
    )
    return union_all(
        lookup_join(variant_hashes, name_hashes, ["postcode", "digest"], "inner"),
        lookup_join(
            variant_hashes,
            representatives.filter(F.col("names") > 1),
            substitution_key,
            "inner",
        ),
    )


def group_duplicate_prospects(prospects: DataFrame) -> DataFrame:
    """Set ``master_id`` to the smallest id in each prospect's connected component of name matches."""
    spelling_key = ["postcode", "plain"]
    normalized_prospects = prospects.select(
        "prospect_id", "postcode", normalize_name("name").alias("plain")
    )
    spellings = materialize(
        normalized_prospects.filter(
            F.col("postcode").isNotNull() & (F.col("plain") != "")
        )
        .groupBy(*spelling_key)
        .agg(F.min("prospect_id").alias("spelling_id"))
    )
    with_spelling_id = lookup_join(
        normalized_prospects, spellings, spelling_key
    ).select(
        "prospect_id", F.coalesce("spelling_id", "prospect_id").alias("spelling_id")
    )
    components = connected_components(_build_one_edit_edges(spellings))
    with_master_id = with_root(
        with_spelling_id, components, "spelling_id", "master_id"
    ).drop("spelling_id")
    group_sizes = with_master_id.groupBy("master_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(with_master_id, group_sizes, "master_id")


def run_prospect_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate company records and assign a master id to each group."""
    return group_duplicate_prospects(Dataset(spark, data_dir).prospects)
