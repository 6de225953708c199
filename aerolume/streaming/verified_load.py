"""A stream that lets only complete deliveries replace their months.

Each delivery comes with a declared row count (the manifest).  Rows are kept
as they arrive, but a month of the ``verified`` table holds the rows of the
latest delivery whose count is complete; the others are held back.

Stored beside the tables of ``feed_stream``:

``delivery_counts``  rows per delivery and month, by micro-batch
``verified``         typed rows of each month's latest complete delivery, by (ano, mes)
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolume.functions import parse_integer
from aerolume.plans.feed import DELIVERY, delivery_order
from aerolume.plans.incremental import replace_months, store_by_month, table_exists
from aerolume.plans.staging import valid_period
from aerolume.schema import FEED_SCHEMA, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aerolume.streaming.feed_stream import FeedTables, keep_typed_rows, kept_rows

COMPLETE, DIFFERENT, UNDECLARED = "completa", "divergente", "sem_contagem"

_DELIVERY_FIELDS = [f for f in FEED_SCHEMA.fields if f.name in DELIVERY]
_COUNTS = T.StructType([*_DELIVERY_FIELDS, *[T.StructField(c, T.LongType()) for c in ("ano", "mes", "n")]])
_VERIFIED = T.StructType([*_DELIVERY_FIELDS, *FLIGHT_SCHEMA.fields])


def declared_counts(manifest: DataFrame) -> DataFrame:
    """``arquivo, recebido_em, declaradas``: the sum over a delivery's manifest lines, NULL if any has no count."""
    lines = F.col("linhas_declaradas")
    return manifest.groupBy(*DELIVERY).agg(F.when(F.count(lines) == F.count(F.lit(1)), F.sum(lines)).alias("declaradas"))


def checked_deliveries(counts: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per delivery that arrived or was declared: ``linhas``, ``declaradas`` and ``situacao``."""
    arrived = counts.groupBy(*DELIVERY).agg(F.sum("n").alias("linhas"))
    both = arrived.join(declared_counts(manifest), list(DELIVERY), "full").withColumn("linhas", F.coalesce("linhas", F.lit(0).cast("bigint")))
    state = F.when(F.col("declaradas").isNull(), UNDECLARED).when(F.col("declaradas") == F.col("linhas"), COMPLETE).otherwise(DIFFERENT)
    return both.withColumn("situacao", state)


def _counts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    path = tables.path("delivery_counts")
    return spark.read.schema(_COUNTS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _COUNTS)


def read_verified(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The verified table; empty until a delivery is complete."""
    path = tables.path("verified")
    rows = spark.read.schema(_VERIFIED).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], _VERIFIED)
    return rows.select(*DELIVERY, *FLIGHT_COLUMNS)


def settle_months(spark: SparkSession, tables: FeedTables, manifest: DataFrame, deliveries: DataFrame | None = None) -> None:
    """Give every month of the ``deliveries`` (all, if none are named) the rows of its latest complete delivery.

    Run it without ``deliveries`` when manifest lines came later than their
    delivery.  Months are replaced one by one.  Only where a month has lost
    its last complete delivery, because more rows came than were declared, is
    the whole table written anew without it.
    """
    counts = _counts(spark, tables).where("ano IS NOT NULL")
    complete = checked_deliveries(_counts(spark, tables), manifest).where(F.col("situacao") == COMPLETE)
    standing = counts.join(complete, list(DELIVERY), "left_semi").groupBy("ano", "mes").agg(F.max(delivery_order()).alias("_w"))
    touched = counts if deliveries is None else counts.join(deliveries.select(*DELIVERY), list(DELIVERY), "left_semi")
    touched = touched.select("ano", "mes").distinct().join(standing, ["ano", "mes"], "left")
    # One row per month of the history.
    months = touched.select("ano", "mes", F.col("_w").isNotNull().alias("stands")).collect()
    stored = {tuple(r) for r in read_verified(spark, tables).select("ano", "mes").distinct().collect()}
    if any(not r["stands"] and (r["ano"], r["mes"]) in stored for r in months):
        write, kept = store_by_month, [tuple(r) for r in standing.select("ano", "mes").collect()]
    else:
        write, kept = replace_months, [(r["ano"], r["mes"]) for r in months if r["stands"]]
        if not kept:
            return
    rows = kept_rows(spark, tables, kept).join(standing, ["ano", "mes"]).where(delivery_order() == F.col("_w"))
    write(rows.select(*DELIVERY, *FLIGHT_COLUMNS), tables.path("verified"))


def load_verified(batch: DataFrame, batch_id: int, tables: FeedTables, manifest: DataFrame) -> None:
    """Apply one micro-batch: keep and count its rows, then settle the months of its deliveries.

    Everything is derived from what was kept, so the order of deliveries and
    their split over batches make no difference, and a replayed batch rewrites
    the same folders.
    """
    spark = batch.sparkSession
    keep_typed_rows(batch, batch_id, tables)
    own = os.path.join(tables.path("delivery_counts"), f"lote={batch_id}")
    period = [F.when(valid_period(), parse_integer(c)).alias(c) for c in ("ano", "mes")]
    batch.select(*DELIVERY, *period).groupBy(*DELIVERY, "ano", "mes").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(own)
    settle_months(spark, tables, manifest, spark.read.schema(_COUNTS).parquet(own).select(*DELIVERY).distinct())


def run_verified_load(stream: DataFrame, tables: FeedTables, manifest: DataFrame, available_now: bool = True):
    """Start the stream that keeps the verified table current."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: load_verified(df, bid, tables, manifest)).option(
        "checkpointLocation", tables.checkpoint("verified_load")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivery_report(spark: SparkSession, tables: FeedTables, manifest: DataFrame) -> DataFrame:
    """One row per delivery: its check, and ``linhas_vigentes``, how many of its rows stand in the verified table."""
    standing = read_verified(spark, tables).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("linhas_vigentes"))
    return checked_deliveries(_counts(spark, tables), manifest).join(standing, list(DELIVERY), "left").withColumn(
        "linhas_vigentes", F.coalesce("linhas_vigentes", F.lit(0).cast("bigint"))
    )
