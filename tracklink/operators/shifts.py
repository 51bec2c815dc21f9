"""Days on which a shop's share of refused confirmations changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.operators.acks import with_rejection

SCHEMA = "shop_key string, first_day date, last_day date, sends long, refused long, refusal_rate double"
SAME_COST = 1e-9


def _cost(sends: np.ndarray, refused: np.ndarray) -> np.ndarray:
    """How badly one rate describes each stretch: its negative log-likelihood at its own rate."""
    kept = sends - refused
    return -(refused * np.log(np.maximum(refused, 1) / sends) + kept * np.log(np.maximum(kept, 1) / sends))


def stretches(sends: np.ndarray, refused: np.ndarray, penalty: float) -> list[int]:
    """First positions of the stretches with the least total cost, each adding ``penalty``.

    Works from the last day back, so that among equal costs the fewest
    stretches and then the earliest cuts win.
    """
    days = len(sends)
    total, bad = np.append(0, np.cumsum(sends)), np.append(0, np.cumsum(refused))
    best, pieces, following = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for day in range(days - 1, -1, -1):
        ends = np.arange(day + 1, days + 1)
        cost = _cost(total[ends] - total[day], bad[ends] - bad[day]) + penalty + best[ends]
        equal = ends[cost <= cost.min() + SAME_COST * max(1.0, cost.min())]
        following[day] = equal[np.argmin(pieces[equal])]
        best[day], pieces[day] = cost[following[day] - day - 1], pieces[following[day]] + 1
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def rejection_shift_points(acks: DataFrame, penalty: float = 8.0) -> DataFrame:
    """Each shop's days with confirmations, cut into stretches of a steady refusal rate.

    Returns ``shop_key, first_day, last_day, sends, refused, refusal_rate``, one
    row per stretch; equal acknowledgements count once.  Every first day but a
    shop's earliest is a shift.  A higher ``penalty`` gives fewer shifts.
    Acknowledgements are counted per day first, so a shop's group holds one
    row per calendar day however much it sends.
    """
    daily = with_rejection(acks.distinct()).groupBy("shop_key", F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sends"), F.count("reason").alias("refused")
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = stretches(days["sends"].to_numpy(), days["refused"].to_numpy(), penalty)
        stretch = np.searchsorted(starts, days.index, side="right")
        rows = days.groupby(stretch).agg(
            shop_key=("shop_key", "first"), first_day=("day", "first"), last_day=("day", "last"),
            sends=("sends", "sum"), refused=("refused", "sum"),
        )
        return rows.assign(refusal_rate=rows["refused"] / rows["sends"])

    return daily.groupBy("shop_key").applyInPandas(cut, SCHEMA)
