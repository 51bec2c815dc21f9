"""The shared inputs of one run: enabled shops, open items, parcels, shipments."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.operators import matching, orders, parcels, requests, shops
from tracklink.sources import manifests
from tracklink.sources.tables import Tables

DEFAULT_PROFILE = "daily"
DEFAULT_CARRIER = "DPD-NL"


class RunContext:
    """Lazily built DataFrames of one run over a folder of tables.

    ``lines`` defaults to the stored manifest lines; a run that reads a
    manifest folder passes the lines read from it instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        profile: str = DEFAULT_PROFILE,
        carrier: str = DEFAULT_CARRIER,
        lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.profile = profile
        self.carrier = carrier
        self._lines = lines

    @cached_property
    def lines(self) -> DataFrame:
        if self._lines is not None:
            return self._lines
        return self.tables.manifest_lines.select("file_name", "line_no", "line")

    @cached_property
    def arrivals(self) -> DataFrame:
        """Arrival time of each manifest file."""
        return self.tables.manifest_lines.groupBy("file_name").agg(
            F.min("arrived_at").alias("arrived_at")
        )

    @cached_property
    def shops(self) -> DataFrame:
        return shops.enabled_shops(self.tables.run_profiles, self.tables.shop_settings, self.profile)

    @cached_property
    def open_items(self) -> DataFrame:
        return orders.open_items(self.tables.order_headers, self.tables.order_items, self.shops)

    @cached_property
    def rows(self) -> DataFrame:
        return manifests.manifest_rows(self.lines)

    @cached_property
    def parcels(self) -> DataFrame:
        return parcels.load_parcels(self.rows)

    @cached_property
    def candidates(self) -> DataFrame:
        return matching.match_candidates(self.open_items, self.parcels)

    @cached_property
    def assignments(self) -> DataFrame:
        return matching.assign_tracking_numbers(self.open_items, self.parcels)

    @cached_property
    def requests(self) -> DataFrame:
        return requests.shipment_requests(self.assignments, self.carrier)
