"""Growth and churn of the mailable subscriber base."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendscope.functions.times import month_start
from sendscope.plans.loading.contacts import contact_history
from sendscope.sources.dataset import Dataset


def subscriber_movements(history: DataFrame) -> DataFrame:
    """Return status transition counts and the closing mailable total for each month with changes.

    A contact is mailable while they have a record whose opt-out flag is false or null. ``joined``
    and ``deleted`` count inserts and deletes of mailable records; ``opted_in`` and ``opted_out``
    count flag changes.
    """
    is_mailable = ~F.col("opted_out").eqNullSafe(True)
    validity_bounds = F.posexplode(F.array("valid_from", "valid_to")).alias(
        "is_end", "at"
    )
    is_end = F.col("is_end") == 1
    mailable_before = F.col("before")
    mailable_after = F.col("after")
    transitions = {
        "joined": mailable_before.isNull() & mailable_after,
        "opted_in": ~mailable_before & mailable_after,
        "opted_out": mailable_before & ~mailable_after,
        "deleted": mailable_before & mailable_after.isNull(),
    }
    net_change = (
        F.col("joined") + F.col("opted_in") - F.col("opted_out") - F.col("deleted")
    )
    # Initial snapshot records have no timestamp, so they count as joined in a null month that sorts first.
    return (
        history.select("contact_id", is_mailable.alias("mailable"), validity_bounds)
        .filter(~is_end | F.col("at").isNotNull())
        .groupBy("contact_id", "at")
        .agg(
            F.max(F.when(is_end, F.col("mailable"))).alias("before"),
            F.max(F.when(~is_end, F.col("mailable"))).alias("after"),
        )
        .groupBy(month_start("at").alias("month"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in transitions.items()
            )
        )
        .withColumn("mailable", F.sum(net_change).over(Window.orderBy("month")))
        .filter(F.col("month").isNotNull() & (F.greatest(*transitions) > 0))
    )


def run_subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sign-ups, opt-ins, opt-outs and deletions in the mailable subscriber base."""
    data = Dataset(spark, data_dir)
    return subscriber_movements(contact_history(data.contacts, data.contact_updates))
