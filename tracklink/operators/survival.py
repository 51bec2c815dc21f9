"""How long items take to ship, with items still waiting counted for as long as they have waited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000)


def shipping_survival(assignments: DataFrame, backlog: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of a shop's items shipped by each day after placement.

    An assigned item ships when its manifest file arrives, after a number of
    days rounded up.  An item of the backlog has waited until the latest
    arrival, in whole days, and leaves the items at risk after that.  Items are
    counted per shop and day first, so the windows see one row per day.
    """
    shipped = assignments.where("placed_at is not null").join(arrivals, "file_name").select(
        "shop_key", F.greatest(F.ceil(_days(F.col("placed_at"), F.col("arrived_at"))), F.lit(0)).cast("int").alias("day"), F.lit(1).alias("ships")
    )
    latest = arrivals.agg(F.max("arrived_at")).scalar()
    waiting = backlog.where("placed_at is not null").select(
        "shop_key", F.floor(_days(F.col("placed_at"), latest)).cast("int").alias("day"), F.lit(0).alias("ships")
    ).where("day >= 0")
    daily = shipped.unionByName(waiting).groupBy("shop_key", "day").agg(
        F.count(F.lit(1)).alias("items"), F.sum("ships").alias("shipped")
    )
    shop = Window.partitionBy("shop_key")
    at_risk = daily.withColumn("at_risk", F.sum("items").over(shop.orderBy(F.desc("day")))).where("shipped > 0")
    left = F.product(1 - F.col("shipped") / F.col("at_risk")).over(shop.orderBy("day"))
    return at_risk.select("shop_key", "day", "shipped", "at_risk", (1 - left).alias("shipped_share"))
