"""Schema definitions and documentation for every table."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def column(name: str, data_type: DataType, comment: str) -> StructField:
    """Create a nullable field whose comment is propagated to the catalog."""
    return StructField(name, data_type, nullable=True, metadata={"comment": comment})


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description and documented columns; the last may be a partition column."""

    name: str
    comment: str
    columns: tuple[StructField, ...]
    partitioned_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.columns))

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.columns]

    def with_columns(self, *fields: StructField) -> "TableSpec":
        """Return a copy with the given fields replacing columns of the same name, or appended."""
        fields_by_name = {field.name: field for field in (*self.columns, *fields)}
        return replace(self, columns=tuple(fields_by_name.values()))


PROSPECTS = TableSpec(
    "prospects",
    "Companies that marketing hopes to win, one row per company record",
    (
        column("prospect_id", BIGINT, "Key of the company record"),
        column("name", STRING, "Company name as it was entered"),
        column("annual_revenue", DOUBLE, "Yearly revenue in millions of US dollars"),
        column("employees", BIGINT, "Headcount"),
        column("industry", STRING, "Line of business"),
        column("country", STRING, "Country code of the company's address"),
        column("city", STRING, "City of the company's address"),
        column(
            "postcode", STRING, "Postcode of the company's address, leading zeros kept"
        ),
    ),
)

CONTACTS = TableSpec(
    "contacts",
    "People who can be mailed, one row per person at a company",
    (
        column("contact_id", BIGINT, "Key of the person"),
        column("prospect_id", BIGINT, "Their company in prospects"),
        column("department", STRING, "Part of the company they work in"),
        column("job_title", STRING, "Their role"),
        column(
            "source", STRING, "How they were acquired: web, market, event or referral"
        ),
        column("device", STRING, "What they mostly read email on"),
        column("opted_out", BOOLEAN, "True if they asked not to be mailed"),
    ),
)

CAMPAIGNS = TableSpec(
    "campaigns",
    "Email campaigns with their texts, budget, running days and audience",
    (
        column("campaign_id", BIGINT, "Key of the campaign"),
        column("campaign_name", STRING, "Short working title"),
        column("campaign_description", STRING, "What the campaign is about"),
        column("subject_line", STRING, "Subject that recipients see"),
        column("template", STRING, "Layout the emails are built from"),
        column("cost", DOUBLE, "Budget for the whole run"),
        column("start_date", DATE, "First day of sending"),
        column("end_date", DATE, "Last day of sending, included"),
        column(
            "mailing_list", ArrayType(BIGINT), "Keys of the contacts, in sending order"
        ),
    ),
)

EVENT_LOG = TableSpec(
    "email_events",
    "Tracked steps of every email, from sending to clicking or opting out",
    (
        column("event_id", STRING, "Key of the event; rows that share it are copies"),
        column("campaign_id", BIGINT, "Campaign the email belongs to"),
        column("contact_id", BIGINT, "Recipient of the email"),
        column(
            "event_type",
            STRING,
            "sent, delivered, spam, html_open, optout_click or click",
        ),
        column("event_date", UTC_TIME, "When it happened, in UTC"),
        column(
            "metadata",
            MapType(STRING, STRING),
            "Details such as a click's target and cta",
        ),
    ),
)

# The published event log uses a time-zone-aware timestamp so all readers get the correct instant.
EVENTS = replace(EVENT_LOG, name="events").with_columns(
    column("event_date", TimestampType(), "When it happened")
)

FEEDBACKS = TableSpec(
    "feedbacks",
    "Free-text comments that contacts left about campaigns",
    (
        column("campaign_id", BIGINT, "Campaign that was commented on"),
        column("feedbacks", STRING, "The comment as written"),
        column("contact_id", BIGINT, "Its author, who need not be on the mailing list"),
    ),
)

ISSUES = TableSpec(
    "issues",
    "Formal complaints about campaigns",
    (
        column("campaign_id", BIGINT, "Campaign that was complained about"),
        column(
            "complaint_type", ArrayType(STRING), "Grounds: CAN-SPAM Act, GDPR or Other"
        ),
        column(
            "contact_id", BIGINT, "The complainant, who need not be on the mailing list"
        ),
    ),
)

EVENT_LINES = TableSpec(
    "event_lines",
    "Raw lines from the mail relay, not yet loaded",
    (
        column("line_id", BIGINT, "Key of the line"),
        column("received_at", UTC_TIME, "When the line arrived, in UTC"),
        column(
            "payload",
            STRING,
            "The line as received; should be one event as a JSON object",
        ),
    ),
)

CONTACT_UPDATES = TableSpec(
    "contact_updates",
    "Change feed of the contacts; each row holds the whole record after the change",
    (
        column("update_id", BIGINT, "Key of the change; rows that share it are copies"),
        column("contact_id", BIGINT, "The person who changed"),
        column("changed_at", UTC_TIME, "When the change took effect, in UTC"),
        column("deleted", BOOLEAN, "True if the person was removed"),
        *CONTACTS.columns[1:],
    ),
)

MODEL_REPLIES = TableSpec(
    "model_replies",
    "Stored raw answers of the text model",
    (
        column("reply_id", BIGINT, "Key of the answer"),
        column("campaign_id", BIGINT, "Campaign the text was asked for"),
        column("preset", STRING, "What was asked for: subject_line or feedback"),
        column("reply_body", STRING, "The answer as received"),
    ),
)

FEEDBACK_LABELS = TableSpec(
    "feedback_labels",
    "Comments labelled by hand, for training",
    (
        column("label_id", BIGINT, "Key of the labelled comment"),
        column("feedbacks", STRING, "The comment as written"),
        column("sentiment", STRING, "good, neutral or bad"),
    ),
)

VOCABULARY = TableSpec(
    "vocabulary",
    "Phrases for filling invented rows",
    (
        column("entry_id", BIGINT, "Key of the phrase"),
        column(
            "kind", STRING, "What the phrase can stand for, such as company or city"
        ),
        column("phrase", STRING, "The text"),
    ),
)

DEALS = TableSpec(
    "deals",
    "Won deals; nothing ties one to a campaign or a contact",
    (
        column("deal_id", BIGINT, "Key of the deal; rows that share it are copies"),
        column("prospect_id", BIGINT, "The company that bought"),
        column("closed_at", UTC_TIME, "When the deal was won, in UTC"),
        column("amount", DOUBLE, "Its value, in the currency of the campaigns' costs"),
    ),
)

MARKETING_TABLES = (PROSPECTS, CONTACTS, CAMPAIGNS, EVENTS, FEEDBACKS, ISSUES)
CONTACT_ATTRIBUTES = CONTACTS.column_names[1:]
EVENT_SCALARS = EVENT_LOG.column_names[:-1]
