"""Calibration of synthetic event logs against the funnel rates of a real log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.plans.performance.outcomes import build_email_outcomes
from sendscope.plans.synthetic.funnel import FunnelRates
from sendscope.sources.dataset import Dataset


def _build_step_rate_exprs() -> dict[str, Column]:
    """Build aggregate expressions for each funnel step's conversion rate among eligible emails."""
    opened = F.col("opens") > 0
    in_inbox = F.col("delivered") & ~F.col("spam")
    steps = {
        "delivered": (F.lit(True), F.col("delivered")),
        "spam": (F.col("delivered"), F.col("spam")),
        "opened": (in_inbox, opened),
        "opted_out": (in_inbox & opened, F.col("opted_out")),
        "clicked": (in_inbox & opened & ~F.col("opted_out"), F.col("click_count") > 0),
    }
    return {
        step: F.avg(F.when(eligible, converted.cast("int")))
        for step, (eligible, converted) in steps.items()
    }


def compute_observed_funnel_rates(events: DataFrame) -> DataFrame:
    """Compute email counts and step rates per campaign. A step no email reached has a null rate."""
    rate_exprs = [
        rate.alias(f"{step}_rate") for step, rate in _build_step_rate_exprs().items()
    ]
    return (
        build_email_outcomes(events)
        .groupBy("campaign_id")
        .agg(F.count("*").alias("emails"), *rate_exprs)
    )


def fit_funnel_rates(events: DataFrame) -> FunnelRates:
    """Fit overall funnel rates for ``gen_events``. A step no email reached keeps its default."""
    rate_exprs = _build_step_rate_exprs()
    observed = zip(
        rate_exprs, build_email_outcomes(events).agg(*rate_exprs.values()).first()
    )
    return FunnelRates(**{step: rate for step, rate in observed if rate is not None})


def run_observed_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel conversion rates from per-email outcomes."""
    return compute_observed_funnel_rates(Dataset(spark, data_dir).events)
