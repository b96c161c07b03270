"""Text generation with a hosted model, and text extraction from its stored replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.strict_json import (
    allow_duplicate_keys,
    as_string,
    elements,
    get_variant_field,
    parse_object,
)
from sendscope.operators.joins import union_all
from sendscope.operators.text_generation import (
    FEEDBACK,
    SUBJECT_LINE,
    TextBackend,
    generate_text,
)
from sendscope.sources.dataset import Dataset
from sendscope.sources.hosted_model import create_backend_from_config

PRESETS = {"subject_line": SUBJECT_LINE, "feedback": FEEDBACK}


def generate_campaign_texts(
    campaigns: DataFrame, backend: TextBackend, folder: str | None = None
) -> DataFrame:
    """Generate and store one text per campaign and preset; failures are empty with an ``error``."""

    def generate_for_preset(preset: str) -> DataFrame:
        inputs = campaigns.select("campaign_id", F.lit(preset).alias("preset"))
        request = PRESETS[preset]
        preset_folder = folder and f"{folder}/{preset}"
        return generate_text(
            inputs,
            "campaign_id",
            "generated_text",
            backend,
            request,
            folder=preset_folder,
        )

    return union_all(*map(generate_for_preset, PRESETS))


def extract_reply_texts(replies: DataFrame) -> DataFrame:
    """Extract the content of each reply's last choice, or an empty string with ``failed`` set.

    JSON null content is a valid response, not a failure, and yields a null text.
    """
    allow_duplicate_keys(replies.sparkSession)
    choices = elements(parse_object(F.col("reply_body"), ["choices"])["choices"])
    content = get_variant_field(
        F.try_element_at(choices, F.lit(-1)), "$.message.content"
    )
    text = as_string(F.col("content"))
    failed = text.isNull() & ~F.is_variant_null("content")
    return replies.withColumn("content", content).select(
        "reply_id",
        "campaign_id",
        "preset",
        F.when(failed, "").otherwise(text).alias("generated_text"),
        failed.alias("failed"),
    )


def run_generate_text_with_hosted_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Generate a subject line and a comment for every campaign with the configured hosted model."""
    campaigns = Dataset(spark, data_dir).campaigns
    return generate_campaign_texts(campaigns, create_backend_from_config(spark), folder)


def run_extract_reply_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the generated text from the model's stored raw replies."""
    return extract_reply_texts(Dataset(spark, data_dir).model_replies)
