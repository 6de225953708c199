"""The yearly airport network: density, connections, centrality and reach.

Edges come from placed flight rows; each year is its own graph and all
years are processed together by the graph operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.operators.graph import (
    bfs_hops,
    connected_components,
    cut_nodes,
    pagerank,
    triangle_count,
    two_leg_connections,
)
from aerolume.plans.marts import SQL_ROUTE_FILTER, route_flights
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import DESTINATION_CODE, ORIGIN_CODE

PAGERANK_DAMPING = 0.85


def flown_edges(flights: DataFrame) -> DataFrame:
    """Distinct (ano, origin, destination) with a departure on a placed route."""
    return (
        route_flights(flights).where(F.col("decolagens") > 0)
        .select("ano", ORIGIN_CODE, DESTINATION_CODE).distinct()
    )


def triangle_routes(flights: DataFrame) -> DataFrame:
    """Per year: linked airport pairs and triangles of pairwise-linked airports."""
    return triangle_count(flown_edges(flights), "ano", ORIGIN_CODE, DESTINATION_CODE)


def one_stop_connections(flights: DataFrame) -> DataFrame:
    """Pairs without a direct leg in a year but reachable with one connection."""
    return two_leg_connections(flown_edges(flights), "ano", ORIGIN_CODE, DESTINATION_CODE)


def airport_pagerank(flights: DataFrame, damping: float = PAGERANK_DAMPING, tol: float = 1e-10) -> DataFrame:
    """Yearly PageRank of airports on the directed network weighted by paying passengers.

    ``tol`` bounds the largest relative change between rounds at which the
    iteration stops; the remaining error is about ``tol * d / (1 - d)``.
    """
    f = route_flights(flights).where(F.col(ORIGIN_CODE) != F.col(DESTINATION_CODE))
    weights = f.groupBy("ano", ORIGIN_CODE, DESTINATION_CODE).agg(F.sum("passageiros_pagos").alias("w"))
    ranks = pagerank(weights.where(F.col("w") > 0), "ano", ORIGIN_CODE, DESTINATION_CODE, "w", damping, tol=tol)
    return ranks.select("ano", F.col("node").alias("sigla"), "pagerank")


def network_components(flights: DataFrame) -> DataFrame:
    """Connected components of each year's undirected network."""
    comps = connected_components(flown_edges(flights), "ano", ORIGIN_CODE, DESTINATION_CODE)
    return comps.select("ano", F.col("node").alias("sigla"), F.col("component").alias("componente"),
                        F.col("size").alias("tamanho"))


def airport_closure_impact(flights: DataFrame) -> DataFrame:
    """Airports whose closure would cut others off, per year.

    ``partes`` is the number of pieces into which the other airports fall,
    ``isolados`` how many of them lie outside the largest piece.
    """
    cuts = cut_nodes(flown_edges(flights), "ano", ORIGIN_CODE, DESTINATION_CODE)
    return cuts.select("ano", F.col("node").alias("sigla"), F.col("pieces").alias("partes"), F.col("cut_off").alias("isolados"))


def hops_from_airport(flights: DataFrame, start: str | DataFrame) -> DataFrame:
    """Fewest legs from ``start`` to each airport per year on the directed network.

    ``start`` is an airport code, or a one-column DataFrame ``sigla`` holding
    it (so the start can be chosen from the data without a driver round trip).
    """
    edges = flown_edges(flights)
    spark = flights.sparkSession
    if isinstance(start, str):
        start_df = spark.createDataFrame([(start,)], "node string")
    else:
        start_df = start.select(F.col("sigla").alias("node"))
    hops = bfs_hops(edges, "ano", ORIGIN_CODE, DESTINATION_CODE, start_df)
    return hops.select("ano", F.col("node").alias("sigla"), F.col("hops").cast("int").alias("saltos"))


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One-row ``sigla``: the origin with the most departures over all years, ties to the smallest code."""
    per_code = route_flights(flights).groupBy(F.col(ORIGIN_CODE).alias("sigla")).agg(
        F.coalesce(F.sum("decolagens"), F.lit(0)).alias("dep")
    )
    return per_code.orderBy(F.desc("dep"), F.asc("sigla")).limit(1).select("sigla")


# --- Reference SQL (DuckDB) ----------------------------------------------------

_EDGES = f"""WITH flights AS ({STAGE_FLIGHTS_SQL}),
e AS (SELECT DISTINCT ano, aeroporto_origem_sigla AS s, aeroporto_destino_sigla AS t FROM flights
      WHERE {SQL_ROUTE_FILTER} AND decolagens > 0)"""

TRIANGLE_ROUTES_SQL = f"""{_EDGES},
l AS (SELECT DISTINCT ano, least(s, t) AS a, greatest(s, t) AS b FROM e WHERE s <> t),
tri AS (
  SELECT x.ano, count(*) AS n FROM l x JOIN l y ON x.ano = y.ano AND x.b = y.a
  JOIN l z ON z.ano = x.ano AND z.a = x.a AND z.b = y.b GROUP BY x.ano
)
SELECT l.ano, CAST(count(*) AS BIGINT) AS ligacoes, CAST(coalesce(max(tri.n), 0) AS BIGINT) AS triangulos
FROM l LEFT JOIN tri ON tri.ano = l.ano GROUP BY l.ano
"""

ONE_STOP_CONNECTIONS_SQL = f"""{_EDGES},
d AS (SELECT * FROM e WHERE s <> t)
SELECT x.ano, x.s AS aeroporto_origem_sigla, y.t AS aeroporto_destino_sigla, CAST(count(*) AS BIGINT) AS escalas
FROM d x JOIN d y ON x.ano = y.ano AND x.t = y.s
WHERE x.s <> y.t AND NOT EXISTS (SELECT 1 FROM d z WHERE z.ano = x.ano AND z.s = x.s AND z.t = y.t)
GROUP BY x.ano, x.s, y.t
"""

NETWORK_COMPONENTS_SQL = f"""{_EDGES.replace("WITH ", "WITH RECURSIVE ", 1)},
adj AS (SELECT ano, s AS x, t AS y FROM e UNION SELECT ano, t, s FROM e),
nodes AS (SELECT DISTINCT ano, x AS n FROM adj),
reach(ano, n, m) AS (
  SELECT ano, n, n FROM nodes
  UNION
  SELECT r.ano, r.n, a.y FROM reach r JOIN adj a ON a.ano = r.ano AND a.x = r.m
),
comp AS (SELECT ano, n, min(m) AS c FROM reach GROUP BY ano, n)
SELECT ano, n AS sigla, c AS componente, CAST(count(*) OVER (PARTITION BY ano, c) AS BIGINT) AS tamanho FROM comp
"""

HOPS_FROM_BUSIEST_ORIGIN_SQL = f"""{_EDGES.replace("WITH ", "WITH RECURSIVE ", 1)},
hub AS (
  SELECT aeroporto_origem_sigla AS h FROM flights WHERE {SQL_ROUTE_FILTER}
  GROUP BY aeroporto_origem_sigla ORDER BY coalesce(sum(decolagens), 0) DESC, aeroporto_origem_sigla LIMIT 1
),
nodes AS (SELECT ano, s AS n FROM e UNION SELECT ano, t FROM e),
bfs(ano, n, k) AS (
  SELECT ano, n, 0 FROM nodes WHERE n = (SELECT h FROM hub)
  UNION
  SELECT b.ano, e.t, b.k + 1 FROM bfs b JOIN e ON e.ano = b.ano AND e.s = b.n WHERE b.k < 64
)
SELECT ano, n AS sigla, CAST(min(k) AS INTEGER) AS saltos FROM bfs GROUP BY ano, n
"""
