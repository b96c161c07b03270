"""Click propensity and opt-out risk models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import (
    CLICK,
    NEGATIVE_EVENT_TYPES,
    OPEN,
    RECIPIENT_KEY,
    SENT,
    has_event_type,
)
from sendscope.functions.texts import words
from sendscope.functions.times import midnight
from sendscope.operators.events import filter_events
from sendscope.operators.joins import lookup_join
from sendscope.operators.learning import is_held_out, predict_chance, categorical_terms
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

_PROFILE_COLUMNS = ("department", "source", "device", "industry")

# Number of campaigns at which a contact's history carries as much weight as their profile.
_HISTORY_SHRINKAGE = 3


def _build_contact_profiles(contacts: DataFrame, prospects: DataFrame) -> DataFrame:
    return lookup_join(
        contacts, prospects.select("prospect_id", "industry"), "prospect_id"
    )


def _build_recipient_features(
    events: DataFrame, campaigns: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return feature ``terms`` and open/click flags for known contacts mailed in ``campaigns``."""
    outcomes = (
        filter_events(events, SENT, OPEN, CLICK, having=RECIPIENT_KEY)
        .groupBy(*RECIPIENT_KEY)
        .agg(
            has_event_type(SENT).alias("mailed"),
            has_event_type(OPEN).alias("opened"),
            has_event_type(CLICK).alias("clicked"),
        )
    )
    recipients = lookup_join(
        outcomes.filter("mailed"), campaigns, "campaign_id", "inner"
    )
    return lookup_join(recipients, profiles, "contact_id", "inner").select(
        *RECIPIENT_KEY,
        "opened",
        "clicked",
        categorical_terms(*_PROFILE_COLUMNS, "template").alias("terms")
    )


def predict_click_propensity(
    events: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    prospects: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict click probability for recipients of campaigns starting on or after ``cutoff``.

    Features are the profile, the template and the contact's history in other campaigns. Training
    and history use only events before the cutoff. ``clicked`` holds the actual outcome.
    """
    profiles = _build_contact_profiles(contacts, prospects)
    is_past = F.col("start_date") < F.lit(cutoff)
    past_events = events.filter(F.col("event_date") < midnight(cutoff))
    past_recipients = materialize(
        _build_recipient_features(past_events, campaigns.filter(is_past), profiles)
    )
    upcoming_recipients = _build_recipient_features(
        events, campaigns.filter(~is_past), profiles
    )

    outcomes = {
        "mails": F.lit(True),
        "opens": F.col("opened"),
        "clicks": F.col("clicked"),
    }
    contact_history = past_recipients.groupBy("contact_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )

    def add_history_features(recipients: DataFrame, leave_one_out: bool) -> DataFrame:
        def count(name: str) -> Column:
            return F.zeroifnull(name) - (
                outcomes[name].cast("int") if leave_one_out else 0
            )

        rates = {
            name: count(name) / (count("mails") + _HISTORY_SHRINKAGE)
            for name in outcomes
        }
        return lookup_join(recipients, contact_history, "contact_id").withColumns(rates)

    training = add_history_features(past_recipients, True).withColumn(
        "label", F.col("clicked").cast("double")
    )
    scored = predict_chance(
        materialize(training),
        add_history_features(upcoming_recipients, False),
        list(outcomes),
    )
    return scored.select(*RECIPIENT_KEY, "clicked", F.col("prediction").alias("score"))


def predict_optout_risk(
    contacts: DataFrame, prospects: DataFrame, events: DataFrame
) -> DataFrame:
    """Predict each contact's ``risk`` of opting out or reporting spam from profile features only."""
    outcomes = (
        filter_events(events, SENT, *NEGATIVE_EVENT_TYPES)
        .groupBy("contact_id")
        .agg(
            has_event_type(SENT).alias("mailed"),
            has_event_type(*NEGATIVE_EVENT_TYPES).alias("objected"),
        )
    )
    terms = F.array_union(
        categorical_terms(*_PROFILE_COLUMNS), words(F.coalesce("job_title", F.lit("")))
    )
    features = materialize(
        _build_contact_profiles(contacts, prospects)
        .select(
            "contact_id",
            terms.alias("terms"),
            is_held_out("contact_id").alias("held_out"),
        )
        .join(outcomes, "contact_id", "left")
        .fillna(False)
    )
    training = features.filter(F.col("mailed") & ~F.col("held_out"))
    scored = predict_chance(
        training.withColumn("label", F.col("objected").cast("double")), features
    )
    risk = F.col("prediction").alias("risk")
    return scored.select("contact_id", "mailed", "objected", "held_out", risk)


def run_click_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict which recipients of upcoming campaigns will click."""
    data = Dataset(spark, data_dir)
    return predict_click_propensity(
        data.events, data.campaigns, data.contacts, data.prospects, cutoff
    )


def run_optout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each contact is to opt out or report spam."""
    data = Dataset(spark, data_dir)
    return predict_optout_risk(data.contacts, data.prospects, data.events)
