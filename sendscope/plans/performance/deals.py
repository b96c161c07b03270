"""Campaign revenue attribution and account conversion, based on deals closed after clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY, SENT
from sendscope.functions.numbers import finite_or_null, sum_columns
from sendscope.functions.texts import category
from sendscope.functions.times import event_day
from sendscope.operators.events import filter_events
from sendscope.operators.joins import lookup_join, union_all
from sendscope.operators.ordered import exact_medians
from sendscope.operators.running import Groups, running_sum
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def compute_campaign_return_on_spend(
    deals: DataFrame, events: DataFrame, contacts: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute return on spend per campaign, with unattributed deals under a null campaign id.

    Each deal with a finite, non-negative amount is split equally among the campaigns that the
    company's contacts clicked before it closed. To avoid joining deals to campaigns, each company
    gets a forward running count of first clicks and a reverse running sum of deal shares.
    """
    clicks = filter_events(
        events, CLICK, having=[*RECIPIENT_KEY, "event_date"]
    ).groupBy(*RECIPIENT_KEY)
    touches = (
        _join_prospect_ids(clicks.agg(F.min("event_date").alias("at")), contacts)
        .groupBy("prospect_id", "campaign_id")
        .agg(F.min("at").alias("at"))
    )
    valid_deals = deals.filter(finite_or_null(F.col("amount")) >= 0).distinct()
    timeline = materialize(
        union_all(
            lookup_join(
                touches, campaigns.select("campaign_id"), "campaign_id", "left_semi"
            ),
            valid_deals.select("prospect_id", F.col("closed_at").alias("at"), "amount"),
        )
    )
    # Nulls sort first: deals precede clicks with the same timestamp, and undated deals precede all.
    company_groups = Groups.of(timeline, "prospect_id")
    order_by = ["at", "campaign_id"]
    is_touch = F.col("campaign_id").isNotNull()
    running_totals = company_groups.running(
        company_groups.running(
            timeline, order_by, touches=running_sum(is_touch.cast("long"))
        ),
        order_by,
        backwards=True,
        later_deals=running_sum((~is_touch).cast("long")),
        later_shares=running_sum(F.zeroifnull(F.try_divide("amount", "touches"))),
    )
    is_credited = F.when(is_touch, F.col("later_deals") > 0).otherwise(
        F.col("touches") == 0
    )
    amount = F.when(is_touch, F.col("later_shares")).otherwise(F.col("amount"))
    credits = running_totals.filter(is_credited).select(
        "campaign_id",
        "prospect_id",
        F.when(is_touch, F.col("later_deals")).otherwise(1).alias("deal_count"),
        amount.alias("attributed_amount"),
    )
    totals = credits.groupBy("campaign_id").agg(
        *sum_columns("deal_count"),
        F.count_distinct("prospect_id").alias("companies"),
        *sum_columns("attributed_amount"),
    )
    unattributed_row = deals.sparkSession.range(1).select()
    campaign_costs = union_all(
        campaigns.select("campaign_id", "cost"), unattributed_row
    )
    valid_cost = F.when(F.col("cost") > 0, finite_or_null(F.col("cost")))
    return (
        lookup_join(campaign_costs, totals, "campaign_id")
        .fillna(0, totals.columns[1:])
        .withColumn("return_on_spend", F.col("attributed_amount") / valid_cost)
    )


def compute_account_conversion_funnel(
    prospects: DataFrame, contacts: DataFrame, events: DataFrame, deals: DataFrame
) -> DataFrame:
    """Count mailed, engaged and won companies per industry, with win rate and median days to win.

    A click must occur at or after the first send, and a deal must close strictly after that click.
    """
    valid_events = filter_events(events, having=["contact_id", "event_date"])
    sends = (
        filter_events(valid_events, SENT)
        .groupBy("contact_id")
        .agg(F.min("event_date").alias("at"))
    )
    clicks = filter_events(valid_events, CLICK).select(
        "contact_id", F.col("event_date").alias("at")
    )
    mailed = (
        _join_prospect_ids(sends, contacts)
        .groupBy("prospect_id")
        .agg(F.min("at").alias("mailed"))
    )

    def add_stage(
        funnel: DataFrame, stage_events: DataFrame, name: str, condition: str
    ) -> DataFrame:
        funnel = materialize(funnel)
        eligible_events = lookup_join(
            stage_events, funnel, "prospect_id", "inner"
        ).filter(condition)
        stage_times = eligible_events.groupBy("prospect_id").agg(
            F.min("at").alias(name)
        )
        return funnel.join(stage_times, "prospect_id", "left")

    engaged = add_stage(
        mailed, _join_prospect_ids(clicks, contacts), "engaged", "at >= mailed"
    )
    won = add_stage(
        engaged, deals.withColumnRenamed("closed_at", "at"), "won", "at > engaged"
    )
    industries = prospects.select("prospect_id", category("industry").alias("industry"))
    companies = materialize(industries.join(won, "prospect_id", "left"))
    days_to_win = F.datediff(event_day("won"), event_day("mailed")).alias("days")
    histogram = companies.groupBy("industry", days_to_win).count()
    medians = exact_medians(histogram, ["industry"], "days", "median_days_to_win")
    stage_counts = [
        F.count(stage).alias(stage) for stage in ("mailed", "engaged", "won")
    ]
    return (
        companies.groupBy("industry")
        .agg(F.count("*").alias("companies"), *stage_counts)
        .withColumn("win_rate", F.try_divide("won", "mailed"))
        .join(medians, "industry", "left")
    )


def _join_prospect_ids(df: DataFrame, contacts: DataFrame) -> DataFrame:
    contact_keys = contacts.select("contact_id", "prospect_id").dropna()
    return lookup_join(df, contact_keys, "contact_id", "inner")


def run_campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute won deals to previously clicked campaigns and compute return on spend."""
    data = Dataset(spark, data_dir)
    return compute_campaign_return_on_spend(
        data.deals, data.events, data.contacts, data.campaigns
    )


def run_account_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account funnel from first email to click to won deal, by industry."""
    data = Dataset(spark, data_dir)
    return compute_account_conversion_funnel(
        data.prospects, data.contacts, data.events, data.deals
    )
