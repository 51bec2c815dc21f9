"""Stored input tables, one Parquet dataset per relation in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "shop_settings",
    "run_profiles",
    "order_headers",
    "order_items",
    "manifest_lines",
    "submission_acks",
    "status_responses",
    "resend_acks",
)


class Tables:
    """Lazy access to ``<folder>/<name>.parquet``; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
