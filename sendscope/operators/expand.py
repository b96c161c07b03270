"""Explode and fan-out transformations that work in bounded blocks to avoid task skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.functions.lists import audience, empty_mailing_list, list_length
from sendscope.session import get_parallelism

BLOCK_SIZE = 512


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism ahead of a step that is expensive per row.

    Adaptive query execution (AQE) would coalesce the partitions while they are still small. An
    explicit partition count prevents that, and hashing the keys stops Spark from eliminating this
    shuffle as redundant with an earlier one.
    """
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(*keys))


def range_array(end: Column, start: Column | int = 0, step: int = 1) -> Column:
    """Return ``range(start, end, step)`` as an array column, or null if the range is empty."""
    start = F.lit(start)
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step)))


def fan_out(
    df: DataFrame,
    key: str,
    count_col: str,
    index_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Replicate each row ``count_col`` times with a 0-based ``index_col``; drop counts below 1."""
    starts = F.explode(range_array(F.col(count_col), step=block_size))
    blocks = repartition_for_fan_out(df.withColumn("_start", starts), key, "_start")
    end = F.least(F.col(count_col), F.col("_start") + block_size)
    return blocks.withColumn(
        index_col, F.explode(range_array(end, F.col("_start")))
    ).drop("_start")


def explode_days(
    df: DataFrame,
    output_col: str,
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Explode each inclusive date range into one row per day, dropping null or reversed ranges."""
    days = F.when(
        F.col(start_col) <= F.col(end_col),
        F.sequence(F.unix_date(start_col), F.unix_date(end_col)),
    )
    return df.withColumn(output_col, F.explode(days)).withColumn(
        output_col, F.date_from_unix_date(output_col)
    )


def split_mailing_lists(campaigns: DataFrame, *keep_cols: str) -> DataFrame:
    """Split mailing lists into rows of ``campaign_id``, ``keep_cols``, ``block_start``, ``block``."""
    starts = F.explode(range_array(list_length().cast("int"), step=BLOCK_SIZE))
    block = F.slice("mailing_list", F.col("block_start") + 1, BLOCK_SIZE)
    blocks = campaigns.withColumn("block_start", starts).select(
        "campaign_id", *keep_cols, "block_start", block.alias("block")
    )
    return repartition_for_fan_out(blocks, "campaign_id", "block_start")


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode list blocks into one row per entry, with its ``list_position`` and ``contact_id``."""
    entries = blocks.select(
        "*", F.posexplode("block").alias("list_position", "contact_id")
    )
    position = F.col("block_start") + F.col("list_position")
    return entries.withColumn("list_position", position).drop("block_start", "block")


def explode_blocks_through(blocks: DataFrame, stop_col: str) -> DataFrame:
    """Like ``explode_blocks``, but stop at the position in ``stop_col`` (inclusive) if non-null.

    Adds ``is_stop``. Blocks are truncated first, so entries past the stop are never generated.
    """
    slice_length = F.least(
        F.col(stop_col) - F.col("block_start") + 1, F.lit(BLOCK_SIZE)
    )
    truncated = blocks.withColumn(
        "block", F.slice("block", 1, F.greatest(slice_length, F.lit(0)).cast("int"))
    )
    is_stop = F.col("list_position").eqNullSafe(F.col(stop_col))
    return explode_blocks(truncated).withColumn("is_stop", is_stop).drop(stop_col)


def explode_through_first_flagged(
    campaigns: DataFrame, days: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Explode each campaign's list once per day, up to and including the day's first flagged entry.

    ``days`` has one row per ``campaign_id`` and date; ``flagged`` also has a ``list_position``. A
    day with no flagged entry yields the whole list. The number of days is bounded by the calendar,
    so they are attached to each block as an array and no list is shuffled more than once.
    """
    stop_positions = flagged.groupBy(*days.columns).agg(
        F.min("list_position").alias("_stop")
    )
    day_stop = F.struct(*days.drop("campaign_id").columns, "_stop")
    by_campaign = days.join(stop_positions, days.columns, "left").groupBy("campaign_id")
    with_stops = campaigns.join(
        by_campaign.agg(F.collect_list(day_stop).alias("_walks")), "campaign_id"
    )
    blocks = (
        split_mailing_lists(with_stops, "_walks")
        .select("*", F.inline("_walks"))
        .drop("_walks")
    )
    return explode_blocks_through(blocks, "_stop")


def explode_recipients(campaigns: DataFrame, *keep_cols: str) -> DataFrame:
    """Return a row per mailing list entry with its 0-based position; keep nulls and duplicates."""
    return explode_blocks(split_mailing_lists(campaigns, *keep_cols))


def audience_members(campaigns: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per campaign and distinct non-null list member, with the ``audience_size``."""
    audiences = campaigns.select(
        "campaign_id", *keep_cols, audience().alias("mailing_list")
    )
    with_sizes = audiences.withColumn("audience_size", list_length())
    return explode_recipients(with_sizes, *keep_cols, "audience_size").drop(
        "list_position"
    )


def with_mailing_lists(campaigns: DataFrame, entries: DataFrame) -> DataFrame:
    """Set each campaign's ``mailing_list`` to its ``entries`` in position order (empty if none).

    Entries are sorted and aggregated per block first, so the task that builds a campaign's row
    receives no more data than the final array. ``entries`` may also be pre-aggregated into blocks,
    with the schema returned by ``split_mailing_lists``.
    """

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]

    if "block" in entries.columns:
        blocks = entries
    else:
        block_start = F.floor(F.col("list_position") / BLOCK_SIZE) * BLOCK_SIZE
        blocks = entries.groupBy("campaign_id", block_start.alias("block_start")).agg(
            collect_sorted("list_position", "contact_id").alias("block")
        )
    lists = blocks.groupBy("campaign_id").agg(
        F.flatten(collect_sorted("block_start", "block")).alias("mailing_list")
    )
    joined = campaigns.drop("mailing_list").join(lists, "campaign_id", "left")
    return joined.withColumn(
        "mailing_list", F.coalesce("mailing_list", empty_mailing_list())
    )
