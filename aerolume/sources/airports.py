"""The airport directory, read from a comma-delimited text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings of a missing value in the downloaded directory.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the directory as text, with a ``file_order`` column; the spellings in ``MISSING`` are NULL.

    File order exists only at the scan, so it is captured there as a
    comparable struct: the file name, the start of the split and a
    per-partition increasing id.  It orders the records as they appear in the
    file without gathering them in one task.
    """
    df = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select(*[F.when(~F.col(c).isin(*MISSING), F.col(c)).alias(c) for c in df.columns], order.alias("file_order"))
