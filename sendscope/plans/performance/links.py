"""Top clicked pages and co-occurrence of page clicks across contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY, click_target
from sendscope.functions.texts import page_of
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.joins import lookup_join, global_aggregate
from sendscope.operators.pairs import count_shared_groups
from sendscope.operators.ranking import top_per_group
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize


def _get_page_clicks(events: DataFrame, required_col: str) -> DataFrame:
    events_with_page = events.withColumn("page", page_of(click_target()))
    return filter_events(events_with_page, CLICK, having=[required_col, "page"])


def get_top_click_targets(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each campaign's ``top_n`` pages by clicks, with distinct clickers and click share."""
    clicks = deduplicate_events(
        _get_page_clicks(events, "campaign_id"), *RECIPIENT_KEY, "page"
    )
    counts = F.count("*").alias("click_count"), F.count_distinct("contact_id").alias(
        "clickers"
    )
    page_stats = materialize(clicks.groupBy("campaign_id", "page").agg(*counts))
    top_pages = top_per_group(
        page_stats, ["campaign_id"], [F.desc("click_count"), "page"], top_n
    )
    totals = page_stats.groupBy("campaign_id").agg(F.sum("click_count").alias("count"))
    return top_pages.join(totals, "campaign_id").select(
        "campaign_id",
        "place",
        "page",
        "click_count",
        "clickers",
        (F.col("click_count") / F.col("count")).alias("click_share"),
    )


def find_co_clicked_targets(events: DataFrame, min_clickers: int = 3) -> DataFrame:
    """Return page pairs co-clicked by at least ``min_clickers`` contacts, with their lift."""
    visits = materialize(
        _get_page_clicks(events, "contact_id").select("contact_id", "page").distinct()
    )
    frequent_pages = (
        visits.groupBy("page").count().filter(F.col("count") >= min_clickers)
    )
    frequent_page_visits = lookup_join(visits, frequent_pages, "page", "left_semi")
    pairs = count_shared_groups(
        frequent_page_visits, "contact_id", "page", at_least=min_clickers
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, frequent_pages.toDF(side, f"{side}_clickers"), side)
    total_clickers = global_aggregate(visits, F.count_distinct("contact_id")).cast(
        "double"
    )
    marginal_product = F.col("a_clickers").cast("double") * F.col("b_clickers")
    return pairs.select(
        F.col("a").alias("page_a"),
        F.col("b").alias("page_b"),
        F.col("shared").alias("both_clickers"),
        "a_clickers",
        "b_clickers",
        (F.col("shared") * total_clickers / marginal_product).alias("lift"),
    )


def run_top_click_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's three most clicked pages."""
    return get_top_click_targets(Dataset(spark, data_dir).events)


def run_co_clicked_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that the same contacts click."""
    return find_co_clicked_targets(Dataset(spark, data_dir).events)
