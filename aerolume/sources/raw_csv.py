"""The raw statistics file: ';'-delimited UTF-8 text with one header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolume.schema import RAW_COLUMNS

# Rows per written file at most.
FILE_ROWS = 500_000
# Marks a quoted empty field ("") while parsing, so that it comes back as the
# empty string while an unquoted empty field is NULL; the two differ as
# group keys and in distinct counts.
_EMPTY_MARK = "\u0001<empty>\u0001"


def read_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...] = RAW_COLUMNS,
                 line_breaks: bool = True) -> DataFrame:
    """Read the statistics file with a fixed all-text schema, never inferred.

    Exactly one header line per file is skipped; later header lines are
    data and are dropped by staging because their year does not parse.
    ``columns`` gives the physical column order of the file.  An unquoted
    empty field is NULL, a quoted empty field the empty string.  A quoted value
    may hold line breaks, so each file is read by one task; set
    ``line_breaks=False`` for a very large file known to have none, which is then
    read in parallel splits.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("multiLine", str(line_breaks).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .csv(path)
    )
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in RAW_COLUMNS])


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write raw rows as ';'-delimited text with a header line per file.

    NULL is an unquoted empty field and the empty string a quoted one, and
    surrounding whitespace is kept, so ``read_raw_csv`` returns the same
    rows.  Files hold at most ``FILE_ROWS`` rows, so that they are read in parallel.
    """
    (
        df.select(*RAW_COLUMNS).write.mode("overwrite")
        .option("maxRecordsPerFile", str(FILE_ROWS))
        .option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Store a full-history snapshot, replacing the previous one whole.

    Each snapshot repeats all of history, so it is never appended: the write
    overwrites the whole table with a static overwrite.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


def load_raw_snapshot(raw: DataFrame, path: str) -> DataFrame:
    """Store the raw rows exactly as read and return the stored table.

    Nothing is parsed, trimmed, filtered or de-duplicated; loading the same
    input twice leaves the same table.
    """
    replace_snapshot(raw.select(*RAW_COLUMNS), path)
    return raw.sparkSession.read.parquet(path).select(*RAW_COLUMNS)
