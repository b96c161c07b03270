"""Daily event volume forecasts for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, DELIVERED, OPEN, SENT
from sendscope.functions.lists import list_length
from sendscope.functions.times import event_day, midnight
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.expand import explode_days
from sendscope.operators.learning import PREDICTION_DECIMALS
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

FORECAST_TYPES = (SENT, DELIVERED, OPEN, CLICK)
BASELINE_WEEKS = 8


def forecast_daily_events(
    events: DataFrame,
    campaigns: DataFrame,
    start: date,
    horizon_days: int = 28,
    plan_weight: float = 0.5,
    half_life_weeks: float = 26,
) -> DataFrame:
    """Return ``forecast``, ``baseline`` and ``actual`` per event type and day from ``start``.

    The baseline is the same-weekday mean over the last eight weeks. The forecast blends it with a
    plan-based estimate: the day's planned sends times the historical events per planned send for
    that weekday. That rate is estimated from all days in the log before ``start``, with weights
    that decay exponentially with a half-life of ``half_life_weeks``.
    """
    end = start + timedelta(days=horizon_days)
    filtered_events = filter_events(events, *FORECAST_TYPES).filter(
        F.col("event_date") < midnight(end)
    )
    volumes = materialize(
        deduplicate_events(filtered_events, "event_type", event_day().alias("date"))
        .groupBy("event_type", "date")
        .agg(F.count("*").alias("actual"))
    )
    first_date = min(start, volumes.agg(F.min("date")).first()[0] or start)
    date_spine = events.sparkSession.range(
        (end - first_date).days, numPartitions=1
    ).select(
        F.date_add(F.lit(first_date), F.col("id").cast("int")).alias("date"),
        F.explode(F.lit(list(FORECAST_TYPES))).alias("event_type"),
    )
    daily = (
        date_spine.join(volumes, ["event_type", "date"], "left")
        .join(_compute_daily_planned_sends(campaigns, first_date, end), "date", "left")
        .fillna(0)
    )
    weeks_ago = F.datediff(F.lit(start), "date") / 7

    def sum_history(value: Column) -> Column:
        weekday_window = Window.partitionBy("event_type", F.weekday("date"))
        return F.zeroifnull(F.sum(F.when(weeks_ago > 0, value)).over(weekday_window))

    baseline = (
        sum_history(F.when(weeks_ago <= BASELINE_WEEKS, F.col("actual")))
        / BASELINE_WEEKS
    )
    weight = F.pow(0.5, weeks_ago / half_life_weeks)
    rate = F.try_divide(
        sum_history(weight * F.col("actual")), sum_history(weight * F.col("due"))
    )
    plan_estimate = F.coalesce(rate * F.col("due"), baseline)
    forecast = F.round(
        plan_weight * plan_estimate + (1 - plan_weight) * baseline, PREDICTION_DECIMALS
    )
    return daily.select(
        "event_type",
        "date",
        "actual",
        baseline.alias("baseline"),
        forecast.alias("forecast"),
    ).filter(F.col("date") >= start)


def _compute_daily_planned_sends(
    campaigns: DataFrame, start: date, end: date
) -> DataFrame:
    """Return planned sends (``due``) per ``date``, spreading recipients evenly over campaign days."""
    clipped_campaigns = campaigns.filter(
        F.col("start_date") <= F.col("end_date")
    ).select(
        F.greatest("start_date", F.lit(start)).alias("start_date"),
        F.least("end_date", F.lit(end)).alias("end_date"),
        (list_length() / (F.datediff("end_date", "start_date") + 1)).alias("due"),
    )
    return (
        explode_days(clipped_campaigns, "date")
        .groupBy("date")
        .agg(F.sum("due").alias("due"))
    )


def run_forecast_daily_events(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily sends, deliveries, opens and clicks."""
    data = Dataset(spark, data_dir)
    return forecast_daily_events(data.events, data.campaigns, start)
