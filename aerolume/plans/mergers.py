"""What a merger of two carriers would do to competition on the routes that both serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.plans.marts import SQL_ROUTE_FILTER, route_flights
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import ROUTE_KEY


def carrier_merger_effects(flights: DataFrame) -> DataFrame:
    """Per year and pair of carriers with common routes: how many, how many would be left with one carrier,
    their passengers, and the rise in concentration (Herfindahl-Hirschman points, weighted by passengers).

    Flights are summed per route and carrier first, so a busy route is only as
    long as its list of carriers when these are matched.
    """
    named = route_flights(flights).where("empresa_sigla IS NOT NULL AND empresa_sigla <> ''")
    served = named.groupBy(*ROUTE_KEY, "empresa_sigla").agg(F.sum("passageiros_pagos").alias("paid")).where("paid > 0")
    route = Window.partitionBy(*ROUTE_KEY)
    served = served.select(*ROUTE_KEY, "empresa_sigla", "paid", F.sum("paid").over(route).alias("total"), F.count(F.lit(1)).over(route).alias("carriers"))
    one = served.where("carriers > 1").withColumnsRenamed({"empresa_sigla": "empresa_a", "paid": "a"})
    other = served.where("carriers > 1").select(*ROUTE_KEY, F.col("empresa_sigla").alias("empresa_b"), F.col("paid").alias("b"))
    pairs = one.join(other, list(ROUTE_KEY)).where("empresa_a < empresa_b")
    # Twice the product of both percentages, times the route's passengers.
    rise = 20_000 * F.col("a").cast("double") * F.col("b") / F.col("total")
    return pairs.groupBy("ano", "empresa_a", "empresa_b").agg(
        F.count(F.lit(1)).alias("rotas_comuns"), F.count(F.when(F.col("carriers") == 2, 1)).alias("rotas_monopolio"),
        F.sum("total").alias("passageiros_comuns"), (F.sum(rise) / F.sum("total")).alias("aumento_hhi"),
    )


# --- Reference SQL (DuckDB) stating the same results over the raw table -----

CARRIER_MERGER_EFFECTS_SQL = f"""
WITH s AS (
  SELECT ano, aeroporto_origem_sigla AS o, aeroporto_destino_sigla AS d, empresa_sigla AS c, sum(passageiros_pagos) AS p
  FROM ({STAGE_FLIGHTS_SQL}) WHERE {SQL_ROUTE_FILTER} AND empresa_sigla <> '' GROUP BY ALL HAVING sum(passageiros_pagos) > 0
),
t AS (SELECT ano, o, d, sum(p) AS total, count(*) AS n FROM s GROUP BY ALL)
SELECT x.ano, x.c AS empresa_a, y.c AS empresa_b, count(*) AS rotas_comuns, count(*) FILTER (n = 2) AS rotas_monopolio,
  CAST(sum(total) AS BIGINT) AS passageiros_comuns,
  sum(total * 2 * (100.0::DOUBLE * x.p / total) * (100.0::DOUBLE * y.p / total)) / sum(total) AS aumento_hhi
FROM s x JOIN s y ON x.ano = y.ano AND x.o = y.o AND x.d = y.d AND x.c < y.c JOIN t ON t.ano = x.ano AND t.o = x.o AND t.d = x.d
GROUP BY x.ano, x.c, y.c
"""
