"""What each dashboard view leaves out, by month, asked in SQL from the published tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolume.plans import marts, reports, staging
from aerolume.plans.incremental import read_flights, read_route_monthly
from aerolume.sources.tables import publish_views

# Over the names that ``publish_tables`` gives: passengers of all flights, of the carrier market, of the
# routes (both airports known) and of the regions (the origin's state known as well).
MART_RECONCILIATION = """
WITH voos AS (
  SELECT ano, mes, count(*) AS linhas, coalesce(sum(passageiros_pagos), 0) AS pagos_voos FROM flights GROUP BY ano, mes
), mercado AS (
  SELECT ano, mes, sum(total_passageiros_pagos) AS pagos FROM market_monthly GROUP BY ano, mes
), rotas AS (
  SELECT ano, mes, sum(total_passageiros_pagos) AS pagos FROM route_monthly GROUP BY ano, mes
), regional AS (
  SELECT ano, mes, sum(total_passageiros_pagos) AS pagos FROM regional_monthly GROUP BY ano, mes
), junto AS (
  SELECT ano, mes, linhas, pagos_voos, coalesce(mercado.pagos, 0) AS pagos_mercado, coalesce(rotas.pagos, 0) AS pagos_rotas,
    coalesce(regional.pagos, 0) AS pagos_regional
  FROM voos LEFT JOIN mercado USING (ano, mes) LEFT JOIN rotas USING (ano, mes) LEFT JOIN regional USING (ano, mes)
)
SELECT *, pagos_voos - pagos_rotas AS fora_das_rotas, pagos_rotas - pagos_regional AS fora_do_regional FROM junto
"""


def publish_tables(spark: SparkSession, raw: DataFrame, out_dir: str) -> None:
    """Store the typed flights and the marts, and give them names for SQL.

    The names are ``flights``, ``route_monthly``, ``market_monthly`` and
    ``regional_monthly``; they read the stored tables for as long as the
    session lasts.
    """
    def path(name):
        return os.path.join(out_dir, name)

    staging.store_flights(staging.stage_flights(raw), path("flights"))
    flights = read_flights(spark, path("flights"))
    marts.route_monthly(flights).write.mode("overwrite").parquet(path("route_monthly"))
    marts.market_monthly(flights).write.mode("overwrite").parquet(path("market_monthly"))
    routes = read_route_monthly(spark, path("route_monthly"))
    reports.regional_monthly(routes).write.mode("overwrite").parquet(path("regional_monthly"))
    publish_views({"flights": flights, "route_monthly": routes} | {
        name: spark.read.parquet(path(name)) for name in ("market_monthly", "regional_monthly")
    })


def mart_reconciliation(spark: SparkSession) -> DataFrame:
    """Per month, the paying passengers of every published table and the differences between them."""
    return spark.sql(MART_RECONCILIATION)


# --- Reference SQL (DuckDB) ----------------------------------------------------

# The same question asked of the raw table.
MART_RECONCILIATION_SQL = f"""
WITH flights AS ({staging.STAGE_FLIGHTS_SQL}), s AS (
  SELECT ano, mes, count(*) AS linhas, CAST(coalesce(sum(passageiros_pagos), 0) AS BIGINT) AS pagos_voos,
    CAST(coalesce(sum(CASE WHEN {marts.SQL_ROUTE_FILTER} THEN passageiros_pagos END), 0) AS BIGINT) AS pagos_rotas,
    CAST(coalesce(sum(CASE WHEN {marts.SQL_ROUTE_FILTER} AND aeroporto_origem_uf IS NOT NULL THEN passageiros_pagos END), 0) AS BIGINT)
      AS pagos_regional
  FROM flights GROUP BY ano, mes
)
SELECT ano, mes, linhas, pagos_voos, pagos_voos AS pagos_mercado, pagos_rotas, pagos_regional,
  pagos_voos - pagos_rotas AS fora_das_rotas, pagos_rotas - pagos_regional AS fora_do_regional
FROM s
"""
