"""Stored tables: one Parquet dataset per name inside a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolume.schema import FEED_COLUMNS, RAW_COLUMNS


class TableFolder:
    """The tables of one folder, each stored as ``<folder>/<name>.parquet``.

    ``raw()`` and ``feed()`` select their fixed column lists by name, so
    extra columns in storage are ignored and a missing one fails early.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw(self) -> DataFrame:
        """The raw statistics snapshot, 38 text columns."""
        return self.table("traffic_raw").select(*RAW_COLUMNS)

    def feed(self) -> DataFrame:
        """Every delivered feed file's rows, 40 columns."""
        return self.table("traffic_feed").select(*FEED_COLUMNS)

    def airports(self) -> DataFrame:
        """The airport directory."""
        return self.table("airports")


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames under names that later SQL can query."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
