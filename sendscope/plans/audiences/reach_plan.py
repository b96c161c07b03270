"""Greedy maximum coverage: select the mailing lists that together reach the most contacts."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.operators.expand import audience_members
from sendscope.operators.joins import broadcast_if_small, lookup_join
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

_PICK_SCHEMA = pa.schema(
    {
        "pick_number": pa.int32(),
        "campaign_id": pa.int64(),
        "new_contacts": pa.int64(),
        "covered_contacts": pa.int64(),
    }
)


def greedy_reach_plan(
    campaigns: DataFrame, contacts: DataFrame, max_picks: int = 10
) -> DataFrame:
    """Select lists greedily, each time taking the one that adds the most mailable contacts.

    Counting is distributed; each iteration collects only the best campaign and its marginal gain.
    """
    mailable = contacts.filter(~F.col("opted_out").eqNullSafe(True)).select(
        "contact_id"
    )
    members = lookup_join(
        audience_members(campaigns), mailable, "contact_id", "left_semi"
    )
    members = materialize(members.select("campaign_id", "contact_id"))
    plan = []
    selected_ids = []
    covered_count = 0
    uncovered = members
    for pick_number in range(1, max_picks + 1):
        gains = uncovered.groupBy("campaign_id").agg(F.count("*").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "campaign_id").first()
        if best is None:
            break
        selected_ids.append(best.campaign_id)
        covered_count += best.gain
        plan.append(
            dict(
                zip(
                    _PICK_SCHEMA.names,
                    (pick_number, best.campaign_id, best.gain, covered_count),
                )
            )
        )
        covered = members.filter(F.col("campaign_id").isin(selected_ids)).select(
            "contact_id"
        )
        covered = broadcast_if_small(covered, count=pick_number * covered_count)
        uncovered = lookup_join(members, covered, "contact_id", "left_anti")

    selected_members = members.filter(F.col("campaign_id").isin(selected_ids))
    sizes = selected_members.groupBy("campaign_id").agg(
        F.count("*").alias("audience_size")
    )
    return (
        campaigns.sparkSession.createDataFrame(pa.Table.from_pylist(plan, _PICK_SCHEMA))
        .join(sizes, "campaign_id")
        .select(
            "pick_number",
            "campaign_id",
            "audience_size",
            "new_contacts",
            "covered_contacts",
        )
    )


def run_greedy_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick ten lists that together reach as many mailable contacts as possible."""
    data = Dataset(spark, data_dir)
    return greedy_reach_plan(data.campaigns, data.contacts)
