"""Event type constants and column expressions for the event log. Types are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENT = "sent"
DELIVERED = "delivered"
SPAM = "spam"
OPEN = "html_open"
OPTOUT = "optout_click"
CLICK = "click"

EVENT_TYPES = (SENT, DELIVERED, SPAM, OPEN, OPTOUT, CLICK)
ENGAGEMENT_EVENT_TYPES = (OPEN, CLICK)
NEGATIVE_EVENT_TYPES = (OPTOUT, SPAM)

# Composite key that identifies a contact within a campaign.
RECIPIENT_KEY = ("campaign_id", "contact_id")


def is_event_type(*types: str) -> Column:
    """Return whether the event type is in ``types``, or null if the event type is null."""
    return F.col("event_type").isin(*types)


def has_event_type(*types: str) -> Column:
    """Return a non-null aggregate that is true if any event in the group matches ``types``."""
    return F.count_if(is_event_type(*types)) > 0


def event_type_counts(**types: str) -> list[Column]:
    """Return one count aggregate per event type, aliased to its keyword argument name."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for name, event_type in types.items()
    ]


def event_time_if_type(*types: str) -> Column:
    """Return the event timestamp if the event type is in ``types``, otherwise null."""
    return F.when(is_event_type(*types), F.col("event_date"))


def click_target() -> Column:
    """Return the clicked URL."""
    return F.col("metadata")["target"]


def click_cta() -> Column:
    """Return the type of call to action (CTA) that was clicked."""
    return F.col("metadata")["cta"]


def click_metadata(target: Column, cta: Column) -> Column:
    """Build the event metadata map: target and CTA for clicks, empty for other events."""
    metadata = F.create_map(F.lit("target"), target, F.lit("cta"), cta)
    return F.when(is_event_type(CLICK), metadata).otherwise(
        F.create_map().cast("map<string,string>")
    )
