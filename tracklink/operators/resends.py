"""Whether sending a refused confirmation again helps, by the reason of the refusal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.acks import with_rejection


def _written(body: Column, key: str) -> Column:
    """The top-level field ``key`` of a JSON object with its value and its JSON text."""
    return F.get(F.filter(J.object_fields(body), lambda f: f["key"] == key), F.lit(0))


def refusal_message(body: Column) -> Column:
    """Why an item was refused: the reason of the first violation listed, else the answer's detail or title."""
    listed = _written(body, "violations")["json"]
    violations = F.from_json(F.when(listed.startswith("["), listed), "array<string>")
    reason = _written(F.get(F.filter(violations, lambda v: v.startswith("{")), F.lit(0)), "reason")
    fields = J.fields_map(body)
    return F.coalesce(F.when(reason["json"].startswith('"'), reason["value"]), fields["detail"], fields["title"])


def resend_outcomes(sends: DataFrame) -> DataFrame:
    """Per shop, reason and message: items sent again after such a refusal, and those accepted later.

    The first refusal of an item for a message and the last (accepted) send
    of the item decide, so no two sends are compared with each other.
    Repeated rows and sends at the same moment change nothing.
    """
    item = ["shop_key", "item_id"]
    known = with_rejection(sends.where(F.col("item_id").isNotNull()))
    last = known.groupBy(*item).agg(
        F.max("sent_at").alias("last_sent"),
        F.max(F.when(F.col("reason").isNull(), F.col("sent_at"))).alias("last_accepted"),
    )
    refused = known.where(F.col("reason").isNotNull()).withColumn("message", refusal_message(F.col("body")))
    first = refused.groupBy(*item, "reason", "message").agg(F.min("sent_at").alias("refused_at"))
    again = first.join(last, item).where(F.col("last_sent") > F.col("refused_at"))
    return again.groupBy("shop_key", "reason", "message").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("last_accepted") > F.col("refused_at")).alias("accepted_later"),
    )
