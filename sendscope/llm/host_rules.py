"""Quality filtering based on per-document rules and per-host failure rates.

Failure rates are noisy for hosts with few documents, so each rate is shrunk towards a beta prior
fitted across all hosts. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.corpus import (
    DOCUMENT_KEY,
    filter_documents_by_keys,
    read_table,
    stored,
    text_key,
)
from sendscope.llm.text_statistics import with_text_counts
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.sources.workspace import materialize

# Bounds on the prior's weight, expressed as an equivalent number of documents.
MIN_PRIOR_WEIGHT = 2.0
MAX_PRIOR_WEIGHT = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    fewest_words: int = 50
    most_repeat_percent: int = 50
    most_symbols_per_100_words: int = 25
    most_duplicate_line_percent: int = 50
    most_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether the document is too short or too repetitive."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.most_repeat_percent * n_words
        )
        return (n_words < self.fewest_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether the document fails the base, symbol or duplicate-line rules."""
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.most_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.most_duplicate_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_document_quality(
    docs_df: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's key, counts and quality flags, with the results for its ``host``.

    A document is ``kept`` if it passes all rules and its host is not rejected. Null and empty texts
    fail as too short. Documents without a host are evaluated on the document rules only and have a
    null host failure rate. Every duplicate row counts towards its host's rate.
    """
    counts_df = with_text_counts(
        docs_df, "doc_id", text_key(), F.col(host_col).alias("host")
    )
    failure_cols = {"base_failed": rules.base_failed(), "rules_failed": rules.failed()}
    evaluated_df = stored(counts_df.withColumns(failure_cols), "rule_failures")
    host_rates_df = broadcast_if_small(
        host_failure_rates(evaluated_df).select("host", "host_failure_rate")
    )
    is_host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.most_host_failure_rate, F.lit(False)
    )
    status_cols = {
        "host_rejected": is_host_rejected,
        "kept": ~F.col("rules_failed") & ~is_host_rejected,
    }
    return lookup_join(evaluated_df, host_rates_df, "host").withColumns(status_cols)


def host_failure_rates(evaluated_df: DataFrame) -> DataFrame:
    """Compute ``documents``, ``failures`` and the posterior ``host_failure_rate`` per ``host``."""
    by_host = evaluated_df.filter(F.col("host").isNotNull()).groupBy("host")
    host_counts_df = materialize(
        by_host.agg(
            F.count("*").alias("documents"),
            F.count_if("rules_failed").alias("failures"),
        )
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts_df)
    rate = (F.col("failures") + prior_mean * prior_weight) / (
        F.col("documents") + prior_weight
    )
    return host_counts_df.withColumn("host_failure_rate", rate)


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (alpha + beta) by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The variance is
    corrected for sampling noise from small hosts. Falls back to the minimum weight when the
    between-host variance cannot be estimated.
    """
    rate = F.col("failures") / F.col("documents")
    moments_df = host_counts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, sampling_noise = moments_df.first()
    if variance is None or mean in (0, 1) or sampling_noise == 1:
        return mean or 0.0, MIN_PRIOR_WEIGHT
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(
        MIN_PRIOR_WEIGHT, 1 / max(correlation, 1 / (MAX_PRIOR_WEIGHT + 1)) - 1
    )


def drop_low_quality(
    docs_df: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents rejected by ``evaluate_document_quality``, preserving all columns."""
    rejected_df = evaluate_document_quality(docs_df, host_col, rules).filter(
        ~F.col("kept")
    )
    rejected_keys_df = rejected_df.select(*DOCUMENT_KEY, F.col("host").alias(host_col))
    return filter_documents_by_keys(docs_df, rejected_keys_df, "left_anti")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and pass/fail flags per document, using its source as the host."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rules_failed",
        "host_failure_rate",
        "host_rejected",
    )
