"""TF-IDF keyword extraction from campaign feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.texts import words
from sendscope.operators.joins import lookup_join, global_aggregate
from sendscope.operators.ranking import top_per_group
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

# Weights are rounded for ranking so that floating-point error in the logarithm does not break ties.
_WEIGHT_DECIMALS = 9


def extract_feedback_keywords(
    feedbacks: DataFrame, top_n: int = 5, min_length: int = 3
) -> DataFrame:
    """Return each campaign's top TF-IDF words, treating its distinct comments as one document."""
    term_freqs = materialize(
        feedbacks.dropna(subset=["campaign_id"])
        .distinct()
        .select("campaign_id", F.explode(words("feedbacks")).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("campaign_id", "word")
        .agg(F.count("*").alias("uses"))
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("campaign_count"))
    idf = F.log(
        global_aggregate(term_freqs, F.count_distinct("campaign_id"))
        / F.col("campaign_count")
    )
    tf_idf = lookup_join(term_freqs, doc_freqs, "word").withColumn(
        "weight", F.col("uses") * idf
    )
    order_by = [F.round("weight", _WEIGHT_DECIMALS).desc(), "word"]
    return top_per_group(tf_idf, ["campaign_id"], order_by, top_n).select(
        "campaign_id", "place", "word", "uses", "campaign_count", "weight"
    )


def run_feedback_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF keywords in each campaign's feedback."""
    return extract_feedback_keywords(Dataset(spark, data_dir).feedbacks)
