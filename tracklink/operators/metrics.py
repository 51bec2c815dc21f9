"""Per-shop run metrics: match rates, request counts, batches, lags, top articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.functions.ordering import micros

_MICROS_PER_HOUR = 3_600_000_000.0


def _count_per_shop(df: DataFrame, name: str, distinct: str | None = None) -> DataFrame:
    value = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return df.groupBy("shop_key").agg(value.alias(name))


def _per_enabled_shop(shops: DataFrame, *counts: DataFrame) -> DataFrame:
    out = shops.select("shop_key")
    for c in counts:
        out = out.join(c, "shop_key", "left")
    names = [n for c in counts for n in c.columns if n != "shop_key"]
    return out.select("shop_key", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def shop_match_rates(shops: DataFrame, open_items: DataFrame, assignments: DataFrame) -> DataFrame:
    """Open, matched and unmatched items per enabled shop, and the match rate."""
    base = _per_enabled_shop(
        shops,
        _count_per_shop(open_items, "open_items", "item_id"),
        _count_per_shop(assignments, "matched"),
    )
    return base.select(
        "shop_key", "open_items", "matched",
        (F.col("open_items") - F.col("matched")).alias("unmatched"),
        F.when(F.col("open_items") > 0, F.col("matched") / F.col("open_items")).cast("double").alias("match_rate"),
    )


def zip_normalized_rematch(shops: DataFrame, assignments: DataFrame, normalized: DataFrame) -> DataFrame:
    """Exact matches against matches with white-space and case-free zips, per enabled shop."""
    base = _per_enabled_shop(
        shops,
        _count_per_shop(assignments, "matched_exact"),
        _count_per_shop(normalized, "matched_normalized"),
    )
    return base.withColumn("gained", F.col("matched_normalized") - F.col("matched_exact"))


def report_shops(shops: DataFrame, requests: DataFrame, poll_list: DataFrame, report: DataFrame) -> DataFrame:
    """Requests, polled ids and report rows per enabled shop."""
    return _per_enabled_shop(
        shops,
        _count_per_shop(requests, "requests"),
        _count_per_shop(poll_list, "polled"),
        _count_per_shop(report, "report_rows"),
    )


def daily_shipment_counts(requests: DataFrame) -> DataFrame:
    """Requests, distinct orders and batches per shop and placement date."""
    return requests.withColumn("placed_date", F.to_date("placed_at")).groupBy("shop_key", "placed_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("batch_no").alias("batches"),
    )


def batch_summary(requests: DataFrame) -> DataFrame:
    """Size, sequence range and distinct orders of each batch of requests."""
    return requests.groupBy("shop_key", "batch_no").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("request_seq").alias("first_seq"),
        F.max("request_seq").alias("last_seq"),
        F.count_distinct("order_id").alias("orders"),
    )


def lag_hours(placed_at: Column, arrived_at: Column) -> Column:
    """Hours from placement to the manifest's arrival, as a double (may be negative)."""
    return (micros(arrived_at) - micros(placed_at)) / _MICROS_PER_HOUR


def assignment_lags(assignments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Assignments with a placement time and the lag to their winning file's arrival."""
    return (
        assignments.where(F.col("placed_at").isNotNull())
        .join(arrivals, "file_name")
        .withColumn("lag", lag_hours(F.col("placed_at"), F.col("arrived_at")))
    )


def ship_lag_by_shop(assignments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per shop: shipments with a placement time, mean and maximum lag in hours."""
    lags = assignment_lags(assignments, arrivals)
    per_shop = lags.groupBy("shop_key").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("lag").alias("avg_hours"), F.max("lag").alias("max_hours")
    )
    return assignments.select("shop_key").distinct().join(per_shop, "shop_key", "left").select(
        "shop_key", F.coalesce(F.col("shipments"), F.lit(0)).cast("long").alias("shipments"),
        "avg_hours", "max_hours",
    )


def approx_ship_lag_quantiles(assignments: DataFrame, arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per shop: median, 90th and 99th percentile of the lag, from a streaming quantile sketch.

    ``percentile_approx`` returns values of the data whose rank error is at
    most ``n / accuracy``, aggregated partially on each executor.
    """
    lags = assignment_lags(assignments, arrivals)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("shop_key").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "shop_key", "shipments",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_counts(df: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest counts, ties to the smaller key.

    Counting aggregates partially; the top-k is a per-partition
    ``TakeOrderedAndProject`` merged into ``k`` rows, so only ``k`` rows per
    partition move.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)


def top_open_eans(open_items: DataFrame, k: int = 20) -> DataFrame:
    """The articles with the most open order lines, ranked 1 to at most ``k``."""
    top = top_counts(open_items, "ean", "open_rows", k)
    # At most k rows remain here, so a global window is a single small task.
    rank = F.row_number().over(Window.orderBy(F.col("open_rows").desc(), F.col("ean").asc()))
    return top.select(rank.cast("int").alias("top_rank"), "ean", "open_rows")


def top_unmatched_zips(unmatched: DataFrame, k: int = 20) -> DataFrame:
    """The heaviest recipient zips among items waiting for a parcel, with their counts.

    The counts are exact (partial aggregation keeps a hot zip cheap), which
    is within any error bound an approximate answer must meet.
    """
    return top_counts(unmatched, "zip", "approx_count", k)


def ack_latency_by_shop(assignments: DataFrame, arrivals: DataFrame, acks: DataFrame) -> DataFrame:
    """Per shop: hours from the winning manifest's arrival to the first confirmation sent.

    Every assigned (shop, item) counts as a shipment; its first
    acknowledgement is the earliest ``sent_at`` of that shop and item,
    whatever the answer.  ``early_acks`` counts confirmations sent before the
    manifest that carries their parcel arrived, which points at a tracking
    number taken from elsewhere.  The first send per (shop, item) is a
    partial ``min`` aggregation, so an item confirmed very often stays cheap.
    """
    first_ack = acks.where(F.col("item_id").isNotNull()).groupBy("shop_key", "item_id").agg(
        F.min("sent_at").alias("first_sent_at")
    )
    rows = (
        assignments.select("shop_key", "item_id", "file_name")
        .join(arrivals, "file_name")
        .join(first_ack, ["shop_key", "item_id"], "left")
        .withColumn("hours", lag_hours(F.col("arrived_at"), F.col("first_sent_at")))
    )
    return rows.groupBy("shop_key").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("first_sent_at").alias("acked"),
        F.count(F.when(F.col("hours") < 0, F.lit(1))).alias("early_acks"),
        F.avg("hours").alias("avg_hours"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    )
