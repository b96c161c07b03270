"""Validation rules that the six marketing tables should pass before they are published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import EVENT_TYPES, RECIPIENT_KEY, is_event_type
from sendscope.functions.lists import list_length
from sendscope.functions.times import event_day
from sendscope.operators.expand import audience_members
from sendscope.operators.joins import lookup_join, union_all
from sendscope.plans.publishing.tables import read_marketing_tables
from sendscope.plans.synthetic.campaigns import COST_PER_MEMBER, DAYS_TO_END
from sendscope.plans.synthetic.companies import EMPLOYEES
from sendscope.sources.dataset import Dataset

COST_TOLERANCE = 0.005


def _evaluate_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Return checked and failed row counts per rule, treating a null result as a failure.

    Pre-aggregated rows are weighted by their ``count`` column.
    """
    weight = F.col("count") if "count" in df.columns else F.lit(1)
    results = [
        F.struct(
            F.lit(rule_name).alias("rule"),
            F.zeroifnull(F.sum(weight)).alias("rows_checked"),
            F.zeroifnull(F.sum(F.when(condition, 0).otherwise(weight))).alias(
                "rows_failed"
            ),
        )
        for rule_name, condition in rules.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _flag_known_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Add ``known_<key>``: true if the row's key exists in the parent table, otherwise null."""
    return lookup_join(
        df, parent_df.select(key, F.lit(True).alias(f"known_{key}")), key
    )


def validate_dataset(
    prospects: DataFrame,
    contacts: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    feedbacks: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Count checked and failed rows for each uniqueness, foreign key, date and value rule."""

    def check_foreign_keys(df: DataFrame, rule_name: str) -> DataFrame:
        recipient_counts = _flag_known_keys(
            df.groupBy(*RECIPIENT_KEY).count(), campaigns, "campaign_id"
        )
        both_keys_exist = F.col("known_campaign_id") & F.col("known_contact_id")
        return _evaluate_rules(
            _flag_known_keys(recipient_counts, contacts, "contact_id"),
            **{rule_name: both_keys_exist},
        )

    valid_member_counts = (
        lookup_join(audience_members(campaigns), contacts, "contact_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("valid_members"))
    )
    cost_error = F.abs(F.col("cost") - COST_PER_MEMBER * F.array_size("mailing_list"))
    daily_event_counts = events.groupBy(
        "campaign_id", event_day().alias("date"), "event_type"
    ).count()
    return union_all(
        _evaluate_rules(
            prospects, prospect_size=F.col("employees").between(*EMPLOYEES)
        ),
        _evaluate_rules(
            _flag_known_keys(
                contacts.groupBy("prospect_id").count(), prospects, "prospect_id"
            ),
            contact_prospect=F.col("known_prospect_id"),
        ),
        _evaluate_rules(
            campaigns.join(valid_member_counts, "campaign_id", "left"),
            campaign_dates=F.datediff("end_date", "start_date").between(*DAYS_TO_END),
            campaign_cost=cost_error <= COST_TOLERANCE,
            campaign_list=F.col("valid_members") == list_length(),
        ),
        _evaluate_rules(
            events.groupBy("event_id").count(), event_unique=F.col("count") == 1
        ),
        _evaluate_rules(
            lookup_join(daily_event_counts, campaigns, "campaign_id"),
            event_known_type=is_event_type(*EVENT_TYPES),
            event_in_campaign=F.col("date").between(
                F.col("start_date"), F.col("end_date")
            ),
        ),
        check_foreign_keys(events, "event_references"),
        check_foreign_keys(feedbacks, "feedback_references"),
        check_foreign_keys(issues, "issue_references"),
    )


def run_validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ids, foreign keys, dates and values across the six tables."""
    return validate_dataset(**read_marketing_tables(Dataset(spark, data_dir)))
