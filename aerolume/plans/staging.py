"""Staging: raw text rows -> the typed 38-column flights fact table.

Staging is a single projection and filter, so it runs map-side with no
shuffle and Spark reads only the raw columns a later step uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.functions import blank_to_null, parse_decimal, parse_integer
from aerolume.schema import (
    DECIMAL_COLUMNS,
    FLIGHT_COLUMNS,
    INTEGER_COLUMNS,
    RAW_COLUMNS,
    TRIMMED_COLUMNS,
    typed_name,
)


def typed_columns(extra: tuple[str, ...] = ()) -> list:
    """The staging projection: rename, parse numbers, clean state and region."""
    cols = [F.col(c) for c in extra]
    for c in RAW_COLUMNS:
        if c in INTEGER_COLUMNS:
            expr = parse_integer(c)
        elif c in DECIMAL_COLUMNS:
            expr = parse_decimal(c)
        elif c in TRIMMED_COLUMNS:
            expr = blank_to_null(c)
        else:
            expr = F.col(c)
        cols.append(expr.alias(typed_name(c)))
    return cols


def valid_period() -> F.Column:
    """True when the raw year and month both parse as integers."""
    return parse_integer("ano").isNotNull() & parse_integer("mes").isNotNull()


def stage_flights(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Type and clean raw rows; drop rows whose year or month does not parse.

    Repeated rows stay repeated and there is no range check (month 13 stays).
    ``extra`` names raw columns carried through unchanged in front, such as
    a feed file's name and arrival time.
    """
    return raw.where(valid_period()).select(*typed_columns(extra))


def quarantine_invalid_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The raw rows that staging drops, each with the reason, all columns unchanged.

    ``motivo`` is 'cabecalho' for a stray header line (year 'ANO' and month
    'MES'), else 'ano_invalido' when the year does not parse, else
    'mes_invalido'.  ``extra`` names further columns that are kept, such as a
    feed file's name and arrival time.
    """
    ano_ok = parse_integer("ano").isNotNull()
    reason = (
        F.when((F.col("ano") == "ANO") & (F.col("mes") == "MES"), F.lit("cabecalho"))
        .when(~ano_ok, F.lit("ano_invalido"))
        .otherwise(F.lit("mes_invalido"))
    )
    return raw.where(~F.coalesce(valid_period(), F.lit(False))).select(
        reason.alias("motivo"), *extra, *RAW_COLUMNS
    )


def stage_flights_distinct(raw: DataFrame) -> DataFrame:
    """Typed flights with raw rows equal in all 38 columns collapsed to one.

    Equality is on the raw text, so rows that differ only in whitespace stay
    apart.  The filter runs first and copies are merged by partial
    aggregation before the shuffle, so a heavily repeated row costs little.
    """
    return raw.where(valid_period()).select(*RAW_COLUMNS).distinct().select(*typed_columns())


def store_flights(flights: DataFrame, path: str, by_month: bool = False) -> None:
    """Store the typed table partitioned by year, replacing every year.

    The overwrite is static, so years absent from this run do not survive
    from an earlier one.  ``by_month`` adds month sub-partitions, so that a
    reissued month can later be replaced alone.  Rows are first rebalanced
    on the partition columns: adaptive execution then cuts the shuffle into
    partitions of the advisory size, splitting a large month and merging
    small ones, so each partition folder gets a few well-sized files instead
    of one small file from every input task.
    """
    keys = ("ano", "mes") if by_month else ("ano",)
    (
        flights.select(*FLIGHT_COLUMNS)
        .hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


# --- Reference SQL (DuckDB) stating the same results over the raw table -----

def sql_parse_integer(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def sql_parse_decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match({c}, '(?i)(nan|[+-]?inf(inity)?)') THEN TRY_CAST({c} AS DOUBLE) END"
    )


def sql_blank_to_null(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^[\\s\\x0B\\x85\\pZ]+|[\\s\\x0B\\x85\\pZ]+$', '', 'g'), '')"


def sql_typed_column(c: str) -> str:
    if c in INTEGER_COLUMNS:
        expr = sql_parse_integer(c)
    elif c in DECIMAL_COLUMNS:
        expr = sql_parse_decimal(c)
    elif c in TRIMMED_COLUMNS:
        expr = sql_blank_to_null(c)
    else:
        expr = c
    return f"{expr} AS {typed_name(c)}"


SQL_VALID_PERIOD = f"{sql_parse_integer('ano')} IS NOT NULL AND {sql_parse_integer('mes')} IS NOT NULL"

# The typed flights table over ``traffic_raw``.
STAGE_FLIGHTS_SQL = (
    "SELECT " + ",\n  ".join(sql_typed_column(c) for c in RAW_COLUMNS)
    + f"\nFROM traffic_raw\nWHERE {SQL_VALID_PERIOD}"
)

# Raw rows that staging drops, with the reason.
QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT CASE WHEN ano = 'ANO' AND mes = 'MES' THEN 'cabecalho'
            WHEN {sql_parse_integer('ano')} IS NULL THEN 'ano_invalido'
            ELSE 'mes_invalido' END AS motivo,
       {', '.join(RAW_COLUMNS)}
FROM traffic_raw
WHERE NOT coalesce({SQL_VALID_PERIOD}, false)
"""

# Typed flights after collapsing raw rows equal in every column.
STAGE_FLIGHTS_DISTINCT_SQL = (
    "SELECT " + ",\n  ".join(sql_typed_column(c) for c in RAW_COLUMNS)
    + f"\nFROM (SELECT DISTINCT * FROM traffic_raw WHERE {SQL_VALID_PERIOD}) t"
)
