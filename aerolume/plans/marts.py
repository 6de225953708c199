"""The two marts taken straight from the flights fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.functions import safe_ratio
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import DESTINATION_CODE, MARKET_KEYS, ORIGIN_CODE, ROUTE_MONTH_KEYS


def has_route_endpoints() -> Column:
    """Both airport codes non-NULL and non-empty (a lone space is a code)."""
    return (F.col(ORIGIN_CODE) != "") & (F.col(DESTINATION_CODE) != "")


def route_flights(flights: DataFrame) -> DataFrame:
    """Flights that can be placed on a route: both codes present."""
    return flights.where(has_route_endpoints())


def route_monthly(flights: DataFrame) -> DataFrame:
    """Directed route x month x nature: carrier count, totals and load factor.

    Sums follow SQL rules: NULL when every input is NULL, NaN when any input
    is NaN.  ``total_passageiros`` is the sum of the two passenger sums, so it
    is NULL when either is.  A to B and B to A are separate rows.
    """
    paid = F.sum("passageiros_pagos")
    free = F.sum("passageiros_gratis")
    return route_flights(flights).groupBy(*ROUTE_MONTH_KEYS).agg(
        F.count_distinct("empresa_sigla").cast("bigint").alias("qtd_empresas"),
        F.sum("decolagens").alias("total_decolagens"),
        paid.alias("total_passageiros_pagos"),
        free.alias("total_passageiros_gratis"),
        (paid + free).alias("total_passageiros"),
        F.sum("carga_paga_kg").alias("total_carga_paga_kg"),
        F.sum("ask").alias("total_ask"),
        F.sum("rpk").alias("total_rpk"),
        safe_ratio(F.sum("rpk"), F.sum("ask")).alias("load_factor"),
    )


def market_monthly(flights: DataFrame) -> DataFrame:
    """Carrier x month x nature totals over every flight, placed or not.

    Names are compared exactly, so a code with two spellings gives two rows.
    """
    return flights.groupBy(*MARKET_KEYS).agg(
        F.sum("decolagens").alias("total_decolagens"),
        F.sum("passageiros_pagos").alias("total_passageiros_pagos"),
        F.sum("ask").alias("total_ask"),
        F.sum("rpk").alias("total_rpk"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------

SQL_ROUTE_FILTER = (
    "aeroporto_origem_sigla IS NOT NULL AND aeroporto_origem_sigla <> '' "
    "AND aeroporto_destino_sigla IS NOT NULL AND aeroporto_destino_sigla <> ''"
)
_ROUTE_KEYS_SQL = ", ".join(ROUTE_MONTH_KEYS)

# Monthly route mart over ``traffic_raw``.
ROUTE_MONTHLY_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL})
SELECT {_ROUTE_KEYS_SQL},
  CAST(count(DISTINCT empresa_sigla) AS BIGINT) AS qtd_empresas,
  CAST(sum(decolagens) AS BIGINT) AS total_decolagens,
  CAST(sum(passageiros_pagos) AS BIGINT) AS total_passageiros_pagos,
  CAST(sum(passageiros_gratis) AS BIGINT) AS total_passageiros_gratis,
  CAST(sum(passageiros_pagos) + sum(passageiros_gratis) AS BIGINT) AS total_passageiros,
  sum(carga_paga_kg) AS total_carga_paga_kg,
  sum(ask) AS total_ask,
  sum(rpk) AS total_rpk,
  sum(rpk) / nullif(sum(ask), 0) AS load_factor
FROM flights
WHERE {SQL_ROUTE_FILTER}
GROUP BY {_ROUTE_KEYS_SQL}
"""

# Monthly carrier mart over ``traffic_raw``.
MARKET_MONTHLY_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL})
SELECT {', '.join(MARKET_KEYS)},
  CAST(sum(decolagens) AS BIGINT) AS total_decolagens,
  CAST(sum(passageiros_pagos) AS BIGINT) AS total_passageiros_pagos,
  sum(ask) AS total_ask,
  sum(rpk) AS total_rpk
FROM flights
GROUP BY {', '.join(MARKET_KEYS)}
"""
