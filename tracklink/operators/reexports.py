"""Manifest files whose parcels another file already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reexported_files(manifest_rows: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Ordered pairs of files where ``in_file`` holds at least ``min_share`` of ``file_name``'s parcels.

    A parcel is a distinct ``(parcel_number, parcel_ref, recipient_zip)`` with a
    parcel number; null equals null.  Returns ``file_name, in_file, parcels,
    shared, share``; a file without parcels has no row.

    A file may lack only a known number of another's parcels.  So any larger
    selection of a file's parcels meets every file that holds enough of them,
    and the parcels listed in the fewest files are selected.  Most files have
    enough parcels of their own and are never compared.
    """
    held = (
        manifest_rows.where(F.col("parcel_number").isNotNull())
        .select("file_name", F.struct("parcel_number", "parcel_ref", "recipient_zip").alias("parcel"))
        .distinct()
    )
    sizes = held.groupBy("file_name").agg(F.count(F.lit(1)).alias("parcels"))
    listed = held.join(held.groupBy("parcel").agg(F.count(F.lit(1)).alias("files")), "parcel")

    # Counts per file and number of files stay few, however many parcels one file lists.
    rarer = Window.partitionBy("file_name").orderBy("files").rowsBetween(Window.unboundedPreceding, -1)
    may_lack = F.floor(F.col("parcels") * (1 - min_share) + 1e-6)
    selected = (
        listed.groupBy("file_name", "files").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(rarer), F.lit(0)))
        .join(sizes, "file_name")
        .where((F.col("before") <= may_lack) & (F.col("files") > 1))
        .select("file_name", "files", "parcels")
    )
    other = held.select(F.col("file_name").alias("in_file"), "parcel")
    pairs = (
        listed.join(selected, ["file_name", "files"]).join(other, "parcel")
        .where(F.col("file_name") != F.col("in_file"))
        .select("file_name", "in_file", "parcels")
        .distinct()
    )
    shared = (
        pairs.join(held, "file_name").join(other, ["in_file", "parcel"])
        .groupBy("file_name", "in_file", "parcels").agg(F.count(F.lit(1)).alias("shared"))
    )
    share = F.col("shared") / F.col("parcels")
    return shared.withColumn("share", share).where(F.col("share") >= min_share)
