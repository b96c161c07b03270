"""Find campaigns with near-duplicate mailing lists using MinHash and LSH banding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.audiences import DistinctAudiences
from sendscope.operators.pairs import generate_cooccurrences
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def _compute_lsh_band_keys(
    members: DataFrame, num_bands: int, band_size: int
) -> DataFrame:
    """Compute each audience's LSH ``band_keys``.

    Two audiences match on a given band with probability similarity ** ``band_size``.
    """

    def build_band_key_sql(band: int) -> str:
        minhash_exprs = (
            f"min(xxhash64({band}, {row}, contact_id))" for row in range(band_size)
        )
        return f"xxhash64({', '.join(minhash_exprs)})"

    band_keys = F.array(
        *(F.expr(build_band_key_sql(band)) for band in range(num_bands))
    )
    return members.groupBy("audience_id").agg(band_keys.alias("band_keys"))


def approx_similar_audiences(
    campaigns: DataFrame,
    min_similarity: float = 0.7,
    num_bands: int = 20,
    band_size: int = 3,
) -> DataFrame:
    """Return campaign pairs whose audiences have a Jaccard similarity of at least ``min_similarity``.

    Identical audiences are always found. Other pairs become candidates if they share a band key;
    with the defaults, the false negative rate at similarity 0.7 is about 1 in 4,000. Exact
    similarity is then computed for each candidate pair.
    """
    audiences = DistinctAudiences.of(campaigns)
    band_keys = materialize(
        _compute_lsh_band_keys(audiences.members(), num_bands, band_size)
    )
    exploded_keys = band_keys.select(
        "audience_id", F.explode("band_keys").alias("band_key")
    )
    candidates = (
        generate_cooccurrences(exploded_keys, ["band_key"], "audience_id")
        .select("a", "b")
        .distinct()
    )
    intersection_size = F.col("shared")
    similar_pairs = audiences.compare(candidates).filter(
        intersection_size / F.col("either") >= min_similarity
    )
    similarity = intersection_size / (
        F.col("size_a") + F.col("size_b") - intersection_size
    )
    campaign_pairs = audiences.campaign_pairs(similar_pairs)
    return campaign_pairs.withColumn("estimated_similarity", similarity).drop("shared")


def run_approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with near-duplicate mailing lists without comparing all pairs."""
    return approx_similar_audiences(Dataset(spark, data_dir).campaigns)
