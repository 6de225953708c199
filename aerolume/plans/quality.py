"""Data-quality profiles of the raw and typed statistics.

Each profile is an aggregation; none collects rows to the driver.  Exact
copies and repeated keys are counted with partial aggregation before any
shuffle, so a key holding a large share of the rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import finite_or_null, period_number, value_class
from aerolume.plans.reports import AIRPORT_COORDS_SQL
from aerolume.plans.marts import ROUTE_MONTHLY_SQL, SQL_ROUTE_FILTER, route_flights
from aerolume.plans.staging import SQL_VALID_PERIOD, STAGE_FLIGHTS_SQL, sql_parse_decimal, sql_parse_integer, valid_period
from aerolume.schema import (
    DECIMAL_COLUMNS,
    DESTINATION,
    DESTINATION_CODE,
    FLIGHT_COLUMNS,
    INTEGER_COLUMNS,
    ORIGIN,
    ORIGIN_CODE,
    RAW_COLUMNS,
)

NUMERIC_RAW_COLUMNS = tuple(c for c in RAW_COLUMNS if c in INTEGER_COLUMNS or c in DECIMAL_COLUMNS)
CLASSES = ("validos", "vazios", "invalidos", "nao_finitos")
_CLASS_OF = {"valido": "validos", "vazio": "vazios", "invalido": "invalidos", "nao_finito": "nao_finitos"}


def cast_failure_report(raw: DataFrame) -> DataFrame:
    """Per numeric raw column: valid, blank, unparseable and non-finite counts.

    Over the rows staging keeps.  One global aggregation computes every
    count in a single pass; the result is then turned into one row per
    column.
    """
    kept = raw.where(valid_period())
    aggs = []
    for c in NUMERIC_RAW_COLUMNS:
        cls = value_class(c, decimal=c in DECIMAL_COLUMNS)
        for label, out in _CLASS_OF.items():
            aggs.append(F.count(F.when(cls == label, 1)).alias(f"{c}__{out}"))
    wide = kept.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("coluna"), *[F.col(f"{c}__{k}").cast("bigint").alias(k) for k in CLASSES])
        for c in NUMERIC_RAW_COLUMNS
    ])
    return wide.select(F.inline(rows))


def duplicate_row_summary(raw: DataFrame) -> DataFrame:
    """Exact repetition in the raw snapshot: rows, distinct rows, repeated rows, extra copies."""
    copies = raw.groupBy(*RAW_COLUMNS).count()
    return copies.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count(F.lit(1)).cast("bigint").alias("distintas"),
        F.count(F.when(F.col("count") > 1, 1)).cast("bigint").alias("repetidas"),
    ).withColumn("copias_extras", F.col("linhas") - F.col("distintas"))


NATURAL_KEY = ("empresa_sigla", "ano", "mes", ORIGIN_CODE, DESTINATION_CODE, "natureza", "grupo_voo")


def natural_key_conflicts(flights: DataFrame) -> DataFrame:
    """Grain values whose rows disagree in some other column.

    ``linhas`` counts the rows, ``versoes`` the distinct full rows; exact
    repeats alone are not a conflict.  Grouping treats NULL as equal to
    NULL and NaN as equal to NaN.
    """
    versions = flights.groupBy(*FLIGHT_COLUMNS).count()
    return (
        versions.groupBy(*NATURAL_KEY)
        .agg(F.sum("count").cast("bigint").alias("linhas"), F.count(F.lit(1)).cast("bigint").alias("versoes"))
        .where(F.col("versoes") >= 2)
    )


def carrier_name_changes(flights: DataFrame) -> DataFrame:
    """Carrier codes reported under more than one exact name, with each name's period."""
    period = period_number("ano", "mes")
    per_name = (
        flights.where(F.col("empresa_sigla").isNotNull())
        .groupBy("empresa_sigla", "empresa_nome")
        .agg(F.min(period).alias("primeiro_mes"), F.max(period).alias("ultimo_mes"),
             F.count(F.lit(1)).cast("bigint").alias("linhas"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("empresa_sigla"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def endpoint_occurrences(flights: DataFrame) -> DataFrame:
    """Both endpoints of each row as (sigla, nome, uf, regiao, pais) records.

    One pass over the rows: each row yields its origin and its destination.
    """
    fields = ("sigla", "nome", "uf", "regiao", "pais")
    ends = F.array(
        F.struct(*[F.col(c).alias(f) for c, f in zip(ORIGIN, fields)]),
        F.struct(*[F.col(c).alias(f) for c, f in zip(DESTINATION, fields)]),
    )
    return flights.select(F.inline(ends))


def airport_attribute_conflicts(flights: DataFrame) -> DataFrame:
    """Airport codes whose descriptive attributes vary across rows."""
    ends = endpoint_occurrences(flights).where(F.col("sigla") != "")
    variants = ends.groupBy("sigla", "nome", "uf", "regiao", "pais").count()
    return (
        variants.groupBy("sigla")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variantes"), F.sum("count").cast("bigint").alias("linhas"))
        .where(F.col("variantes") > 1)
    )


def unknown_airports(route_monthly: DataFrame, coords: DataFrame) -> DataFrame:
    """Route endpoint codes that the coordinate lookup cannot place, with traffic affected.

    Monthly rows are first summed per airport pair, so each pair is one row;
    a row whose ends are the same code counts once for it.
    """
    pairs = route_monthly.groupBy(ORIGIN_CODE, DESTINATION_CODE).agg(
        F.sum("total_passageiros_pagos").alias("_paid")
    )
    per_code = pairs.select(
        F.explode(F.array_distinct(F.array(ORIGIN_CODE, DESTINATION_CODE))).alias("sigla"), "_paid"
    )
    unknown = per_code.join(coords.select(F.col("ident").alias("sigla")), "sigla", "left_anti")
    return unknown.groupBy("sigla").agg(
        F.count(F.lit(1)).cast("bigint").alias("rotas"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("bigint").alias("passageiros_pagos"),
    )


_INTEGER_MEASURES = ("passageiros_pagos", "passageiros_gratis", "decolagens", "assentos")


def impossible_figures(flights: DataFrame) -> DataFrame:
    """Rows whose figures cannot all be true, with the first reason that applies."""
    pp, pg, seats = F.col("passageiros_pagos"), F.col("passageiros_gratis"), F.col("assentos")
    rpk, ask = finite_or_null("rpk"), finite_or_null("ask")
    negative = F.lit(False)
    for c in _INTEGER_MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    for c in DECIMAL_COLUMNS:
        negative = negative | F.coalesce(finite_or_null(c) < 0, F.lit(False))
    reason = (
        F.when(pp.isNotNull() & pg.isNotNull() & seats.isNotNull() & (pp + pg > seats), F.lit("passageiros_acima_assentos"))
        .when(rpk.isNotNull() & ask.isNotNull() & (rpk > ask), F.lit("rpk_acima_ask"))
        .when((F.col("decolagens") == 0) & (pp > 0), F.lit("passageiros_sem_voo"))
        .when(negative, F.lit("negativo"))
    )
    return flights.select(
        reason.alias("motivo"), "empresa_sigla", "ano", "mes", ORIGIN_CODE, DESTINATION_CODE,
        "passageiros_pagos", "assentos", "decolagens",
    ).where(F.col("motivo").isNotNull())


def route_year_carriers(flights: DataFrame) -> DataFrame:
    """Exact distinct carriers and served months per directed pair and year."""
    return route_flights(flights).groupBy("ano", ORIGIN_CODE, DESTINATION_CODE).agg(
        F.count_distinct("empresa_sigla").cast("bigint").alias("qtd_empresas"),
        F.count_distinct("mes").cast("bigint").alias("meses_com_servico"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------

_CLASS_SQL = {}
for _c in NUMERIC_RAW_COLUMNS:
    _parsed = sql_parse_decimal(_c) if _c in DECIMAL_COLUMNS else sql_parse_integer(_c)
    _blank = f"({_c} IS NULL OR regexp_replace({_c}, '^[\\s\\x0B\\x85\\pZ]+|[\\s\\x0B\\x85\\pZ]+$', '', 'g') = '')"
    _nf = f"(isnan({_parsed}) OR isinf({_parsed}))" if _c in DECIMAL_COLUMNS else "false"
    _CLASS_SQL[_c] = (
        f"CASE WHEN {_blank} THEN 'vazios' WHEN ({_parsed}) IS NULL THEN 'invalidos' "
        f"WHEN {_nf} THEN 'nao_finitos' ELSE 'validos' END"
    )

# Per numeric raw column: counts of each value class over rows with a valid period.
CAST_FAILURE_REPORT_SQL = "WITH kept AS (SELECT * FROM traffic_raw WHERE " + SQL_VALID_PERIOD + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coluna, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE ({_CLASS_SQL[c]}) = '{k}') AS BIGINT) AS {k}" for k in CLASSES)
    + " FROM kept"
    for c in NUMERIC_RAW_COLUMNS
)

# Exact repetition over all 38 raw columns.
DUPLICATE_ROW_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM traffic_raw GROUP BY ALL_COLUMNS)
SELECT CAST(sum(n) AS BIGINT) AS linhas, CAST(count(*) AS BIGINT) AS distintas,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repetidas, CAST(sum(n) - count(*) AS BIGINT) AS copias_extras
FROM g
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(RAW_COLUMNS))

_NK = ", ".join(NATURAL_KEY)

# Grain values with more than one distinct full row.
NATURAL_KEY_CONFLICTS_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
v AS (SELECT {', '.join(FLIGHT_COLUMNS)}, count(*) AS n FROM flights GROUP BY {', '.join(FLIGHT_COLUMNS)})
SELECT {_NK}, CAST(sum(n) AS BIGINT) AS linhas, CAST(count(*) AS BIGINT) AS versoes
FROM v GROUP BY {_NK} HAVING count(*) >= 2
"""

# Carrier codes with several names and the period of each.
CARRIER_NAME_CHANGES_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
p AS (
  SELECT empresa_sigla, empresa_nome, min(ano * 100 + mes) AS primeiro_mes, max(ano * 100 + mes) AS ultimo_mes,
         CAST(count(*) AS BIGINT) AS linhas
  FROM flights WHERE empresa_sigla IS NOT NULL GROUP BY empresa_sigla, empresa_nome
)
SELECT * FROM p WHERE empresa_sigla IN (SELECT empresa_sigla FROM p GROUP BY empresa_sigla HAVING count(*) >= 2)
"""

# Airport codes with more than one attribute combination.
AIRPORT_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
ends AS (
  SELECT aeroporto_origem_sigla AS sigla, aeroporto_origem_nome AS nome, aeroporto_origem_uf AS uf,
         aeroporto_origem_regiao AS regiao, aeroporto_origem_pais AS pais FROM flights
  UNION ALL
  SELECT aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
         aeroporto_destino_regiao, aeroporto_destino_pais FROM flights
), v AS (SELECT sigla, nome, uf, regiao, pais, count(*) AS n FROM ends WHERE sigla <> '' GROUP BY ALL)
SELECT sigla, CAST(count(*) AS BIGINT) AS variantes, CAST(sum(n) AS BIGINT) AS linhas
FROM v GROUP BY sigla HAVING count(*) > 1
"""

# Route endpoint codes missing from the coordinate lookup.
UNKNOWN_AIRPORTS_SQL = f"""
WITH rm AS ({ROUTE_MONTHLY_SQL}),
coords AS ({AIRPORT_COORDS_SQL}),
ends AS (
  SELECT aeroporto_origem_sigla AS sigla, aeroporto_origem_sigla AS o, aeroporto_destino_sigla AS d, total_passageiros_pagos AS p FROM rm
  UNION ALL
  SELECT aeroporto_destino_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, total_passageiros_pagos FROM rm
  WHERE aeroporto_destino_sigla <> aeroporto_origem_sigla
)
SELECT sigla, CAST(count(DISTINCT (o, d)) AS BIGINT) AS rotas, CAST(coalesce(sum(p), 0) AS BIGINT) AS passageiros_pagos
FROM ends WHERE sigla NOT IN (SELECT ident FROM coords) GROUP BY sigla
"""


def _neg_sql() -> str:
    parts = [f"coalesce({c} < 0, false)" for c in _INTEGER_MEASURES]
    parts += [f"coalesce(CASE WHEN isfinite({c}) THEN {c} END < 0, false)" for c in DECIMAL_COLUMNS]
    return " OR ".join(parts)


# Rows with figures that cannot all be true.
IMPOSSIBLE_FIGURES_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
r AS (
  SELECT CASE
    WHEN passageiros_pagos + passageiros_gratis > assentos THEN 'passageiros_acima_assentos'
    WHEN isfinite(rpk) AND isfinite(ask) AND rpk > ask THEN 'rpk_acima_ask'
    WHEN decolagens = 0 AND passageiros_pagos > 0 THEN 'passageiros_sem_voo'
    WHEN {_neg_sql()} THEN 'negativo' END AS motivo, *
  FROM flights
)
SELECT motivo, empresa_sigla, ano, mes, aeroporto_origem_sigla, aeroporto_destino_sigla,
       passageiros_pagos, assentos, decolagens
FROM r WHERE motivo IS NOT NULL
"""

# Distinct carriers and months per directed pair and year.
ROUTE_YEAR_CARRIERS_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL})
SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
  CAST(count(DISTINCT empresa_sigla) AS BIGINT) AS qtd_empresas,
  CAST(count(DISTINCT mes) AS BIGINT) AS meses_com_servico
FROM flights WHERE {SQL_ROUTE_FILTER} GROUP BY ALL
"""
