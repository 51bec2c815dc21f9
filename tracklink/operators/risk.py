"""Rejection risk of shipments not confirmed yet, learned from past acknowledgements.

Every past acknowledgement is labelled rejected or not (refused, unanswered
or without a process id).  The risk of an unsent shipment is the rejection
rate of acknowledgements with the same traits, shrunk towards the rate of
the broader group when few such acknowledgements exist (an empirical-Bayes
estimate): global, then per shop, then per shop and tracking-number trait.
The trait is whether a tracking number is present and well-formed.  All
rates are grouped counts; the global rate is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.operators.acks import with_rejection

# Pseudo-count of the shrinkage: a group with this many acks weighs as much as its parent rate.
PRIOR_WEIGHT = 20.0


def parcel_trait(parcel_number: Column) -> Column:
    return (
        F.when(parcel_number.isNull(), F.lit("missing"))
        .when(parcel_number.rlike(r"^[0-9]{14}$"), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def _smoothed(rejected: Column, total: Column, prior: Column) -> Column:
    return (rejected + F.lit(PRIOR_WEIGHT) * prior) / (total + F.lit(PRIOR_WEIGHT))


def rejection_risk_scores(acks: DataFrame, unsent: DataFrame) -> DataFrame:
    """Score ``unsent`` shipments (shop_key, item_id, parcel_number, request_seq) by rejection risk."""
    labelled = with_rejection(acks).select(
        "shop_key", "item_id",
        parcel_trait(F.col("parcel_number")).alias("parcel_trait"),
        F.col("reason").isNotNull().cast("double").alias("rejected"),
    )
    # A scalar subquery: the global rate is computed once by Spark and not collected.
    global_rate = labelled.agg(F.coalesce(F.avg("rejected"), F.lit(0.0))).scalar()
    # The rate tables have one row per shop key (and trait) seen in the acknowledgements; nothing
    # bounds those keys, so adaptive execution chooses a broadcast from their measured size.
    by_shop = labelled.groupBy("shop_key").agg(
        F.sum("rejected").alias("s_rej"), F.count(F.lit(1)).alias("s_n")
    )
    by_trait = labelled.groupBy("shop_key", "parcel_trait").agg(
        F.sum("rejected").alias("t_rej"), F.count(F.lit(1)).alias("t_n")
    )
    scored = (
        unsent.withColumn("parcel_trait", parcel_trait(F.col("parcel_number")))
        .join(by_shop, "shop_key", "left")
        .join(by_trait, ["shop_key", "parcel_trait"], "left")
    )
    shop_rate = _smoothed(F.coalesce("s_rej", F.lit(0.0)), F.coalesce("s_n", F.lit(0)), global_rate)
    trait_rate = _smoothed(F.coalesce("t_rej", F.lit(0.0)), F.coalesce("t_n", F.lit(0)), shop_rate)
    return scored.select(
        "shop_key", "item_id", "parcel_number", "request_seq", "parcel_trait",
        F.coalesce(F.col("t_n"), F.lit(0)).cast("long").alias("basis_acks"),
        trait_rate.alias("risk"),
    )
