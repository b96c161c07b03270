"""Imputation of missing company revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.numbers import finite_or_null
from sendscope.operators.learning import is_held_out, predict_amount, categorical_terms
from sendscope.sources.dataset import Dataset


def impute_prospect_revenue(prospects: DataFrame) -> DataFrame:
    """Predict ``estimated_revenue`` for every prospect from its size, industry and country.

    The effects are multiplicative, so the model is fitted on log revenue. This estimates typical
    revenue and keeps a few very large companies from dominating the fit.
    """
    revenue = F.col("annual_revenue")
    log_employees = F.log(F.greatest("employees", F.lit(1)))
    size_features = {
        "scale": log_employees,
        "log_scale": F.log1p(log_employees),
        "size_unknown": (log_employees == 0).cast("double"),
    }
    features = prospects.withColumns(
        {
            "known_revenue": F.when(revenue > 0, finite_or_null(revenue)),
            "held_out": is_held_out("prospect_id"),
            "terms": categorical_terms("industry", "country"),
            **size_features,
        }
    )
    training = features.filter(F.col("known_revenue").isNotNull() & ~F.col("held_out"))
    scored = predict_amount(
        training.withColumn("label", F.log("known_revenue")), features, size_features
    )
    estimate = F.exp("prediction").alias("estimated_revenue")
    return scored.select("prospect_id", "known_revenue", "held_out", estimate)


def run_impute_prospect_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate company revenue from size, industry and country."""
    return impute_prospect_revenue(Dataset(spark, data_dir).prospects)
