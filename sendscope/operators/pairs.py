"""Co-occurrence of items within groups, such as campaigns that share contacts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.operators.expand import range_array, repartition_for_fan_out
from sendscope.operators.joins import lookup_join
from sendscope.operators.ranking import top_per_group
from sendscope.sources.workspace import materialize

LARGE_GROUP_THRESHOLD_SETTING = "spark.sendscope.crowdedGroupItems"
DEFAULT_LARGE_GROUP_THRESHOLD = 256


def get_large_group_threshold(df: DataFrame) -> int:
    """Return the item count above which a group is split into blocks for pair generation."""
    return int(
        df.sparkSession.conf.get(
            LARGE_GROUP_THRESHOLD_SETTING, str(DEFAULT_LARGE_GROUP_THRESHOLD)
        )
    )


def find_large_groups(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the groups that exceed the large-group threshold, with their ``group_size``."""
    sizes = members.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    return sizes.filter(F.col("group_size") > get_large_group_threshold(members))


def generate_cooccurrences(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    leads: Column | None = None,
) -> DataFrame:
    """Generate item pairs ``a`` < ``b`` that share a group; sum ``groups`` for each pair's count.

    If ``leads`` is given, at least one item in each pair must satisfy it. Each pair is generated
    once per group. Large groups are split into tiles of bounded size and distributed across the
    cluster, so no task holds an entire one. Identical tiles are counted and exploded only once.
    """
    is_follower = F.lit(False) if leads is None else ~leads
    leaders_first = F.sort_array(
        F.collect_list(F.struct(is_follower.alias("follows"), item_col))
    )[item_col]
    block = F.struct(
        leaders_first.alias("items"),
        F.count_if(~is_follower).cast("int").alias("leaders"),
    )
    large_groups = find_large_groups(members, group_cols)
    if large_groups.isEmpty():
        unsplit_groups = (
            members.groupBy(*group_cols)
            .agg(block.alias("left"))
            .filter(F.size("left.items") > 1)
        )
        tiles = unsplit_groups.withColumn("right", F.when(F.lit(False), F.col("left")))
    else:
        tiles = _build_tiles(
            lookup_join(members, large_groups, group_cols), group_cols, item_col, block
        )
    tile_counts = tiles.groupBy("left", "right").agg(F.count("*").alias("groups"))

    is_leader = F.col("place") < F.col("left.leaders")
    same_block_partners = F.when(
        is_leader, F.slice("left.items", F.col("place") + 2, F.size("left.items"))
    )
    cross_block_partners = F.when(is_leader, F.col("right.items")).otherwise(
        F.slice("right.items", 1, F.col("right.leaders"))
    )
    partners = F.when(F.col("right").isNull(), same_block_partners).otherwise(
        cross_block_partners
    )
    return (
        repartition_for_fan_out(tile_counts, "left", "right")
        .select("*", F.posexplode("left.items").alias("place", "own"))
        .select("own", F.explode(partners).alias("other"), "groups")
        .select(
            F.least("own", "other").alias("a"),
            F.greatest("own", "other").alias("b"),
            "groups",
        )
    )


def _build_tiles(
    members: DataFrame, group_cols: Sequence[str], item_col: str, block: Column
) -> DataFrame:
    """Hash each group into blocks. A tile is a ``left`` block, alone or with a later ``right``."""
    block_count = F.coalesce(
        F.ceil(F.col("group_size") / get_large_group_threshold(members)), F.lit(1)
    )
    block_id = F.pmod(F.xxhash64(item_col), block_count).alias("own")
    blocks = members.groupBy(*group_cols, block_count.alias("parts"), block_id).agg(
        block.alias("part")
    )
    other_block_id = F.explode(range_array(F.col("parts")))
    replicated = repartition_for_fan_out(blocks, *group_cols, "own").withColumn(
        "other", other_block_id
    )
    tile_keys = F.least("own", "other").alias("low"), F.greatest("own", "other").alias(
        "high"
    )
    is_left = F.col("own") <= F.col("other")
    tiles = replicated.groupBy(*group_cols, *tile_keys).agg(
        F.first(F.when(is_left, F.col("part")), ignorenulls=True).alias("left"),
        F.first(F.when(~is_left, F.col("part")), ignorenulls=True).alias("right"),
    )
    # Hashing can leave a block empty, so drop incomplete tiles.
    return tiles.filter(
        F.isnotnull("left") & (F.isnotnull("right") | F.expr("low = high"))
    )


def count_shared_groups(
    members: DataFrame, group_col: str, item_col: str, at_least: int = 1
) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose exact ``shared`` group count is ``at_least`` or more.

    ``members`` has one row per group and item. A qualifying pair must also co-occur outside the
    ``at_least - 1`` largest groups of either item. For large groups, those memberships are excluded
    from pair generation and looked up afterwards, so a single huge group produces no pairs.
    """
    large_groups = find_large_groups(members, [group_col])
    if at_least == 1 or large_groups.isEmpty():
        return _count_cooccurrences(members, group_col, item_col).filter(
            F.col("shared") >= at_least
        )
    large_group_members = lookup_join(members, large_groups, group_col, "inner")
    largest = top_per_group(
        large_group_members, [item_col], [F.desc("group_size"), group_col], at_least - 1
    )
    excluded = materialize(largest.select(group_col, item_col))
    pairs = _count_cooccurrences(
        members.join(excluded, [group_col, item_col], "left_anti"), group_col, item_col
    )
    return _add_shared_groups(
        pairs, excluded, large_group_members.select(group_col, item_col)
    ).filter(F.col("shared") >= at_least)


def _count_cooccurrences(
    members: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    return (
        generate_cooccurrences(members, [group_col], item_col)
        .groupBy("a", "b")
        .agg(F.sum("groups").alias("shared"))
    )


def _add_shared_groups(
    pairs: DataFrame, excluded: DataFrame, members: DataFrame
) -> DataFrame:
    """Add to ``shared`` the groups that were ``excluded`` for either item but contain both."""
    group_col, item_col = members.columns
    for side in ("a", "b"):
        excluded_by_item = excluded.groupBy(F.col(item_col).alias(side)).agg(
            F.collect_list(group_col).alias(f"of_{side}")
        )
        pairs = lookup_join(pairs, excluded_by_item, side)
    excluded_groups = F.coalesce(F.array_union("of_a", "of_b"), "of_a", "of_b")
    candidates = pairs.select(
        "a", "b", "shared", F.explode_outer(excluded_groups).alias(group_col)
    )
    for side in ("a", "b"):
        memberships = members.select(
            group_col, F.col(item_col).alias(side), F.lit(True).alias(f"has_{side}")
        )
        candidates = lookup_join(candidates, memberships, [group_col, side])
    extra_shared = F.count_if(F.col("has_a") & F.col("has_b"))
    return candidates.groupBy("a", "b").agg(
        (F.max("shared") + extra_shared).alias("shared")
    )
