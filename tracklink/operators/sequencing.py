"""Gapless numbering within groups without a single-task window.

A window partitioned only by shop puts a whole shop into one task.  Instead
the rows are range-partitioned on (group, order keys), which splits even a
hot group over many tasks, sorted within partitions, and numbered by their
position.  A small table of per-(partition, group) counts gives each
partition's first number.  The positioned rows are checkpointed to the
shared checkpoint folder before they are counted and numbered, so both
uses see the very same partitions even if adaptive execution coalesces
partitions differently or a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.session import checkpoint_root


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    seq_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``seq_col`` = 1, 2, ... within each group, in ``order_cols`` order.

    ``order_cols`` must make the order total within a group (end with a key),
    so that the numbering is deterministic when a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    runs = tagged.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part")
    runs = runs.withColumn("_offset", F.sum("_rows").over(earlier) - F.col("_rows"))
    # Rows are range-partitioned by group first, so each group covers a contiguous run of
    # partitions: at most partitions + groups - 1 rows, broadcast to the numbered rows.
    joined = tagged.join(F.broadcast(runs.drop("_rows")), ["_part", *group_cols])
    return joined.withColumn(
        seq_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_pos", "_first", "_offset")


def batch_of(seq: Column, size: int = 100) -> Column:
    """Batch number of a 1-based sequence number, starting at 0."""
    return F.floor((seq - 1) / size).cast("int")
