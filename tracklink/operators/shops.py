"""Enabled shops of a run profile and the shop-name pattern match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enabled_shops(run_profiles: DataFrame, shop_settings: DataFrame, profile: str = "daily") -> DataFrame:
    """Clean shop keys of a profile with their order-name patterns.

    The raw comma-separated list is lower-cased, split on ``,`` and stripped
    of white space; empty and repeated names are dropped.  Every remaining name must be a
    configured ``shop_key``: an unknown name (or an unknown profile) fails
    here, before any job writes output.
    """
    names = (
        run_profiles.where(F.col("profile") == profile)
        .select(F.explode(F.split(F.lower(F.col("enabled_shops")), ",", -1)).alias("name"))
        .select(F.regexp_replace("name", r"^\s+|\s+$", "").alias("shop_key"))
        .where(F.col("shop_key") != "")
        .distinct()
    )
    settings = shop_settings.select("shop_key", "shop_pattern", "shop_letter")
    resolved = names.join(settings, "shop_key", "left")
    check = resolved.agg(
        F.count(F.lit(1)).alias("shops"),
        F.sum(F.col("shop_pattern").isNull().cast("int")).alias("unknown"),
        F.min(F.when(F.col("shop_pattern").isNull(), F.col("shop_key"))).alias("first_unknown"),
    ).collect()[0]
    if check["unknown"]:
        raise ValueError(f"profile {profile} enables an unknown shop: {check['first_unknown']}")
    if check["shops"] == 0 and run_profiles.where(F.col("profile") == profile).limit(1).count() == 0:
        raise ValueError(f"unknown run profile: {profile}")
    return resolved


def pattern_match(shop: Column, pattern: Column) -> Column:
    """Case-insensitive SQL LIKE: ``%`` any run, ``_`` one character, ``\\`` escapes.

    No trimming and no accent folding; a null shop matches nothing.
    """
    return F.coalesce(F.ilike(shop, pattern), F.lit(False))


def assign_shops(headers: DataFrame, shops: DataFrame) -> DataFrame:
    """Each header once per shop whose pattern its ``shop`` matches.

    ``shops`` is configuration with one row per shop and is broadcast; the
    pattern is a column, so this is a broadcast nested-loop join that never
    moves the headers.
    """
    return headers.join(
        F.broadcast(shops.select("shop_key", "shop_pattern")),
        pattern_match(headers["shop"], F.col("shop_pattern")),
    ).drop("shop_pattern")


def shop_pattern_coverage(shop_settings: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Raw shop names each configured pattern catches, with their order counts."""
    per_name = (
        order_headers.where(F.col("shop").isNotNull())
        .groupBy("shop")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return assign_shops(per_name, shop_settings).select(
        "shop_key", F.col("shop").alias("raw_shop"), "orders"
    )
