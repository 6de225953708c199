"""Stored tables: whole replacement, month replacement, idempotent reruns."""

import glob
import os

from pyspark.sql import functions as F

from aerolume.plans import staging
from tests.support import  tables_dir
from aerolume.sources import TableFolder


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_storing_flights_replaces_every_year(spark, tmp_path):
    raw = TableFolder(spark, tables_dir("odd")).raw()
    flights = staging.stage_flights(raw)
    path = str(tmp_path / "flights")
    staging.store_flights(flights, path)
    staging.store_flights(flights.where(F.col("ano") == 2020), path)
    assert {r["ano"] for r in spark.read.parquet(path).select("ano").distinct().collect()} == {2020}
