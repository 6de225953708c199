"""Traffic indicators by airport, state, country and nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import haversine_km, safe_ratio, sum_or_zero
from aerolume.operators import attach_lookup, top_k_per_group
from aerolume.plans.marts import SQL_ROUTE_FILTER, route_flights
from aerolume.plans.reports import AIRPORT_COORDS_SQL
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import DESTINATION_CODE, ORIGIN_CODE

TOP_AIRPORTS_PER_YEAR = 20



def _isum(c) -> F.Column:
    return sum_or_zero(c, integral=True)


def _dsum(c) -> F.Column:
    return sum_or_zero(c, skip_nan=True)


def airport_monthly_traffic(flights: DataFrame) -> DataFrame:
    """Per airport and month: passengers boarded and landed, departures and arrivals.

    Each row contributes to both of its ends in one pass (a row from a code
    to itself counts on both sides), then partial sums are combined per
    airport before the shuffle, so a hub does not overload one task.
    """
    ends = F.array(
        F.struct(F.col(ORIGIN_CODE).alias("sigla"), F.lit(True).alias("_out")),
        F.struct(F.col(DESTINATION_CODE).alias("sigla"), F.lit(False).alias("_out")),
    )
    legs = route_flights(flights).select("ano", "mes", "passageiros_pagos", "decolagens", F.inline(ends))
    out = F.col("_out")
    return legs.groupBy("sigla", "ano", "mes").agg(
        _isum(F.when(out, F.col("passageiros_pagos"))).alias("embarcados"),
        _isum(F.when(~out, F.col("passageiros_pagos"))).alias("desembarcados"),
        _isum(F.when(out, F.col("decolagens"))).alias("decolagens"),
        _isum(F.when(~out, F.col("decolagens"))).alias("pousos"),
    )


def busiest_month_per_airport(airport_monthly: DataFrame) -> DataFrame:
    """Per airport and year, the month with the most passengers boarded plus landed.

    Ties go to the earliest month.  A single aggregation: the peak is the
    maximum of (movement, -month), so no sort is needed.
    """
    mov = F.col("embarcados") + F.col("desembarcados")
    peak = F.max(F.struct(mov.alias("m"), (-F.col("mes")).alias("neg_mes"), F.col("mes").alias("mes")))
    out = airport_monthly.groupBy("sigla", "ano").agg(peak.alias("_peak"), F.sum(mov).alias("movimento_ano"))
    return out.select(
        "sigla", "ano",
        F.col("_peak.mes").alias("mes_pico"),
        F.col("_peak.m").alias("movimento_pico"),
        F.col("movimento_ano").cast("bigint").alias("movimento_ano"),
        safe_ratio("_peak.m", "movimento_ano").alias("pico_share"),
    )


def top_airports_per_year(airport_monthly: DataFrame, n: int = TOP_AIRPORTS_PER_YEAR) -> DataFrame:
    """Each year's ``n`` busiest airports by passengers boarded plus landed."""
    per_year = airport_monthly.groupBy("sigla", "ano").agg(
        F.sum(F.col("embarcados") + F.col("desembarcados")).cast("bigint").alias("movimento")
    )
    top = top_k_per_group(per_year, ["ano"], [F.desc("movimento"), F.asc("sigla")], n, rank_col="posicao")
    return top.select("ano", F.col("posicao").cast("int"), "sigla", "movimento")


def state_flow_matrix(flights: DataFrame) -> DataFrame:
    """Yearly origin-state to destination-state paying passengers and departures."""
    f = route_flights(flights).where(
        F.col("aeroporto_origem_uf").isNotNull() & F.col("aeroporto_destino_uf").isNotNull()
    )
    return f.groupBy("ano", "aeroporto_origem_uf", "aeroporto_destino_uf").agg(
        _isum("passageiros_pagos").alias("passageiros_pagos"), _isum("decolagens").alias("decolagens")
    )


HOME_COUNTRY = "BRASIL"


def international_by_country(flights: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Yearly international paying passengers to (saindo) and from (chegando) each foreign country."""
    o, d = F.col("aeroporto_origem_pais"), F.col("aeroporto_destino_pais")
    leaving = (o == home) & (d != home)
    arriving = (d == home) & (o != home)
    f = route_flights(flights).where(F.col("natureza") == "INTERNACIONAL").select(
        "ano", "passageiros_pagos",
        F.when(leaving, d).when(arriving, o).alias("pais"),
        F.coalesce(leaving, F.lit(False)).alias("_out"),
        F.coalesce(leaving | arriving, F.lit(False)).alias("_counted"),
    ).where("_counted")
    return f.groupBy("ano", "pais").agg(
        _isum(F.when(F.col("_out"), F.col("passageiros_pagos"))).alias("saindo"),
        _isum(F.when(~F.col("_out"), F.col("passageiros_pagos"))).alias("chegando"),
    )


CUBE_DIMS = ("ano", "natureza", "aeroporto_origem_regiao", "empresa_nacionalidade")


def traffic_cube(flights: DataFrame) -> DataFrame:
    """Paying passengers and departures with every subtotal over four dimensions.

    ``nivel`` has a bit set for each rolled-up dimension: 8 year, 4 nature,
    2 origin region, 1 carrier nationality; 15 is the grand total.
    """
    return flights.cube(*CUBE_DIMS).agg(
        F.grouping_id().cast("int").alias("nivel"),
        _isum("passageiros_pagos").alias("passageiros_pagos"),
        _isum("decolagens").alias("decolagens"),
    ).select("nivel", *CUBE_DIMS, "passageiros_pagos", "decolagens")


def national_monthly_series(flights: DataFrame) -> DataFrame:
    """National monthly series per nature: departures, passengers, ASK, RPK, load factor."""
    return flights.groupBy("ano", "mes", "natureza").agg(
        _isum("decolagens").alias("total_decolagens"),
        _isum("passageiros_pagos").alias("total_passageiros_pagos"),
        _isum("passageiros_gratis").alias("total_passageiros_gratis"),
        _dsum("ask").alias("total_ask"),
        _dsum("rpk").alias("total_rpk"),
    ).withColumn("load_factor", safe_ratio("total_rpk", "total_ask"))


def cargo_monthly_by_airport(flights: DataFrame) -> DataFrame:
    """Monthly freight and mail loaded at each origin airport."""
    return route_flights(flights).groupBy(ORIGIN_CODE, "ano", "mes").agg(
        *[_dsum(c).alias(c) for c in ("carga_paga_kg", "carga_gratis_kg", "correio_kg", "carga_paga_km")]
    )


def undirected_airport_pairs(flights: DataFrame) -> DataFrame:
    """Yearly traffic per unordered airport pair, each direction and the imbalance."""
    o, d = F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)
    f = route_flights(flights).where(o != d).select(
        "ano", F.least(o, d).alias("sigla_a"), F.greatest(o, d).alias("sigla_b"),
        (o < d).alias("_ida"), "passageiros_pagos",
    )
    out = f.groupBy("ano", "sigla_a", "sigla_b").agg(
        _isum(F.when(F.col("_ida"), F.col("passageiros_pagos"))).alias("ida"),
        _isum(F.when(~F.col("_ida"), F.col("passageiros_pagos"))).alias("volta"),
    )
    total = F.col("ida") + F.col("volta")
    return out.withColumn("total", total).withColumn(
        "desequilibrio", safe_ratio(F.abs(F.col("ida") - F.col("volta")), "total")
    )


def airport_pair_competition(flights: DataFrame, least_share: int = 5) -> DataFrame:
    """Every pair's yearly place by passengers, and how many carriers hold at least ``least_share`` percent of them.

    Places are given over all pairs of a year, whose number the airports bound.
    """
    o, d = F.col(ORIGIN_CODE), F.col(DESTINATION_CODE)
    pair = ("ano", "sigla_a", "sigla_b")
    carriers = route_flights(flights).where(o != d).groupBy(
        "ano", F.least(o, d).alias("sigla_a"), F.greatest(o, d).alias("sigla_b"), "empresa_sigla"
    ).agg(_isum("passageiros_pagos").alias("own"))
    shared = carriers.withColumn("total", F.sum("own").over(Window.partitionBy(*pair)))
    competes = F.col("empresa_sigla").isNotNull() & (F.col("total") != 0) & (100 * F.col("own") >= least_share * F.col("total"))
    pairs = shared.groupBy(*pair).agg(F.max("total").alias("passageiros_pagos"), F.count(F.when(competes, 1)).alias("concorrentes"))
    place = F.row_number().over(Window.partitionBy("ano").orderBy(F.desc("passageiros_pagos"), "sigla_a", "sigla_b"))
    return pairs.select(*pair, place.alias("posicao"), "passageiros_pagos", "concorrentes")


def route_distance_check(flights: DataFrame, coords: DataFrame) -> DataFrame:
    """Reported distance per departure against the great-circle distance of the pair."""
    per_pair = route_flights(flights).groupBy("ano", ORIGIN_CODE, DESTINATION_CODE).agg(
        F.sum(F.when(~F.isnan("distancia_voada_km"), F.col("distancia_voada_km"))).alias("_km"),
        F.sum("decolagens").alias("_dep"),
    )
    placed = attach_lookup(per_pair, coords, ORIGIN_CODE, "ident", {"latitude_deg": "_olat", "longitude_deg": "_olon"})
    placed = attach_lookup(placed, coords, DESTINATION_CODE, "ident", {"latitude_deg": "_dlat", "longitude_deg": "_dlon"})
    placed = placed.where(F.col("_olat").isNotNull() & F.col("_dlat").isNotNull())
    dist = haversine_km(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    return placed.select(
        "ano", ORIGIN_CODE, DESTINATION_CODE,
        dist.alias("distancia_km"),
        safe_ratio("_km", "_dep").alias("km_por_decolagem"),
    ).withColumn("razao", safe_ratio("km_por_decolagem", "distancia_km"))


def recovery_vs_2019(flights: DataFrame, base_year: int = 2019, since: int = 2020) -> DataFrame:
    """Each month's paying passengers from ``since`` on, relative to the same month of ``base_year``."""
    monthly = flights.where(F.col("mes").between(1, 12)).groupBy("ano", "mes").agg(
        _isum("passageiros_pagos").alias("passageiros_pagos")
    )
    base = monthly.where(F.col("ano") == base_year).select("mes", F.col("passageiros_pagos").alias("base_2019"))
    return (
        monthly.where(F.col("ano") >= since)
        .join(F.broadcast(base), "mes", "left")
        .select("ano", "mes", "passageiros_pagos", "base_2019",
                safe_ratio("passageiros_pagos", "base_2019").alias("indice"))
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------

_WITH = f"WITH flights AS ({STAGE_FLIGHTS_SQL}), rf AS (SELECT * FROM flights WHERE {SQL_ROUTE_FILTER})"


def _z(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def _zd(c: str) -> str:
    return f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0)"


# Per airport and month, both ends of every placed row.
AIRPORT_MONTHLY_TRAFFIC_SQL = f"""{_WITH},
legs AS (
  SELECT aeroporto_origem_sigla AS sigla, ano, mes, passageiros_pagos AS p, decolagens AS dep, true AS out FROM rf
  UNION ALL
  SELECT aeroporto_destino_sigla, ano, mes, passageiros_pagos, decolagens, false FROM rf
)
SELECT sigla, ano, mes, {_z('CASE WHEN out THEN p END')} AS embarcados, {_z('CASE WHEN NOT out THEN p END')} AS desembarcados,
  {_z('CASE WHEN out THEN dep END')} AS decolagens, {_z('CASE WHEN NOT out THEN dep END')} AS pousos
FROM legs GROUP BY ALL
"""

BUSIEST_MONTH_PER_AIRPORT_SQL = f"""
WITH amt AS ({AIRPORT_MONTHLY_TRAFFIC_SQL}),
m AS (SELECT sigla, ano, mes, embarcados + desembarcados AS mov FROM amt),
r AS (SELECT *, row_number() OVER (PARTITION BY sigla, ano ORDER BY mov DESC, mes ASC) AS rn,
             sum(mov) OVER (PARTITION BY sigla, ano) AS tot FROM m)
SELECT sigla, ano, mes AS mes_pico, CAST(mov AS BIGINT) AS movimento_pico, CAST(tot AS BIGINT) AS movimento_ano,
  CAST(mov AS DOUBLE) / nullif(tot, 0) AS pico_share
FROM r WHERE rn = 1
"""

TOP_AIRPORTS_PER_YEAR_SQL = f"""
WITH amt AS ({AIRPORT_MONTHLY_TRAFFIC_SQL}),
y AS (SELECT sigla, ano, CAST(sum(embarcados + desembarcados) AS BIGINT) AS movimento FROM amt GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY movimento DESC, sigla ASC) AS posicao FROM y)
SELECT ano, CAST(posicao AS INTEGER) AS posicao, sigla, movimento FROM r WHERE posicao <= {TOP_AIRPORTS_PER_YEAR}
"""

STATE_FLOW_MATRIX_SQL = f"""{_WITH}
SELECT ano, aeroporto_origem_uf, aeroporto_destino_uf, {_z('passageiros_pagos')} AS passageiros_pagos,
  {_z('decolagens')} AS decolagens
FROM rf WHERE aeroporto_origem_uf IS NOT NULL AND aeroporto_destino_uf IS NOT NULL GROUP BY ALL
"""

INTERNATIONAL_BY_COUNTRY_SQL = f"""{_WITH},
t AS (
  SELECT ano, passageiros_pagos AS p,
    CASE WHEN aeroporto_origem_pais = 'BRASIL' AND aeroporto_destino_pais <> 'BRASIL' THEN aeroporto_destino_pais
         WHEN aeroporto_destino_pais = 'BRASIL' AND aeroporto_origem_pais <> 'BRASIL' THEN aeroporto_origem_pais END AS pais,
    coalesce(aeroporto_origem_pais = 'BRASIL' AND aeroporto_destino_pais <> 'BRASIL', false) AS out,
    coalesce((aeroporto_origem_pais = 'BRASIL' AND aeroporto_destino_pais <> 'BRASIL')
          OR (aeroporto_destino_pais = 'BRASIL' AND aeroporto_origem_pais <> 'BRASIL'), false) AS counted
  FROM rf WHERE natureza = 'INTERNACIONAL'
)
SELECT ano, pais, {_z('CASE WHEN out THEN p END')} AS saindo, {_z('CASE WHEN NOT out THEN p END')} AS chegando
FROM t WHERE counted GROUP BY ALL
"""

TRAFFIC_CUBE_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL})
SELECT CAST(grouping(ano, natureza, aeroporto_origem_regiao, empresa_nacionalidade) AS INTEGER) AS nivel,
  ano, natureza, aeroporto_origem_regiao, empresa_nacionalidade,
  {_z('passageiros_pagos')} AS passageiros_pagos, {_z('decolagens')} AS decolagens
FROM flights GROUP BY CUBE (ano, natureza, aeroporto_origem_regiao, empresa_nacionalidade)
"""

NATIONAL_MONTHLY_SERIES_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL})
SELECT ano, mes, natureza, {_z('decolagens')} AS total_decolagens, {_z('passageiros_pagos')} AS total_passageiros_pagos,
  {_z('passageiros_gratis')} AS total_passageiros_gratis, {_zd('ask')} AS total_ask, {_zd('rpk')} AS total_rpk,
  {_zd('rpk')} / nullif({_zd('ask')}, 0) AS load_factor
FROM flights GROUP BY ALL
"""

CARGO_MONTHLY_BY_AIRPORT_SQL = f"""{_WITH}
SELECT aeroporto_origem_sigla, ano, mes, {_zd('carga_paga_kg')} AS carga_paga_kg, {_zd('carga_gratis_kg')} AS carga_gratis_kg,
  {_zd('correio_kg')} AS correio_kg, {_zd('carga_paga_km')} AS carga_paga_km
FROM rf GROUP BY ALL
"""

UNDIRECTED_AIRPORT_PAIRS_SQL = f"""{_WITH},
t AS (
  SELECT ano, least(aeroporto_origem_sigla, aeroporto_destino_sigla) AS sigla_a,
    greatest(aeroporto_origem_sigla, aeroporto_destino_sigla) AS sigla_b,
    aeroporto_origem_sigla < aeroporto_destino_sigla AS ida, passageiros_pagos AS p
  FROM rf WHERE aeroporto_origem_sigla <> aeroporto_destino_sigla
), g AS (
  SELECT ano, sigla_a, sigla_b, {_z('CASE WHEN ida THEN p END')} AS ida, {_z('CASE WHEN NOT ida THEN p END')} AS volta
  FROM t GROUP BY ALL
)
SELECT *, ida + volta AS total, CAST(abs(ida - volta) AS DOUBLE) / nullif(ida + volta, 0) AS desequilibrio FROM g
"""

ROUTE_DISTANCE_CHECK_SQL = f"""{_WITH},
coords AS ({AIRPORT_COORDS_SQL}),
p AS (
  SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    sum(CASE WHEN isnan(distancia_voada_km) THEN NULL ELSE distancia_voada_km END) AS km, sum(decolagens) AS dep
  FROM rf GROUP BY ALL
), j AS (
  SELECT p.*, o.latitude_deg AS olat, o.longitude_deg AS olon, d.latitude_deg AS dlat, d.longitude_deg AS dlon
  FROM p JOIN coords o ON o.ident = p.aeroporto_origem_sigla JOIN coords d ON d.ident = p.aeroporto_destino_sigla
), c AS (
  SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(dlat - olat) / 2), 2)
      + cos(radians(olat)) * cos(radians(dlat)) * pow(sin(radians(dlon - olon) / 2), 2)))) AS distancia_km,
    km / nullif(CAST(dep AS DOUBLE), 0) AS km_por_decolagem
  FROM j
)
SELECT *, km_por_decolagem / nullif(distancia_km, 0) AS razao FROM c
"""

RECOVERY_VS_2019_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
m AS (SELECT ano, mes, {_z('passageiros_pagos')} AS p FROM flights WHERE mes BETWEEN 1 AND 12 GROUP BY ALL)
SELECT a.ano, a.mes, a.p AS passageiros_pagos, b.p AS base_2019, CAST(a.p AS DOUBLE) / nullif(b.p, 0) AS indice
FROM m a LEFT JOIN m b ON b.ano = 2019 AND b.mes = a.mes
WHERE a.ano >= 2020
"""

AIRPORT_PAIR_COMPETITION_SQL = f"""{_WITH},
t AS (
  SELECT ano, least(aeroporto_origem_sigla, aeroporto_destino_sigla) AS sigla_a,
    greatest(aeroporto_origem_sigla, aeroporto_destino_sigla) AS sigla_b, empresa_sigla, passageiros_pagos AS p
  FROM rf WHERE aeroporto_origem_sigla <> aeroporto_destino_sigla
), g AS (SELECT ano, sigla_a, sigla_b, {_z('p')} AS passageiros_pagos FROM t GROUP BY ALL),
c AS (SELECT ano, sigla_a, sigla_b, empresa_sigla, {_z('p')} AS own FROM t WHERE empresa_sigla IS NOT NULL GROUP BY ALL)
SELECT ano, sigla_a, sigla_b,
  row_number() OVER (PARTITION BY ano ORDER BY passageiros_pagos DESC, sigla_a, sigla_b) AS posicao, passageiros_pagos,
  (SELECT count(*) FROM c WHERE c.ano = g.ano AND c.sigla_a = g.sigla_a AND c.sigla_b = g.sigla_b
     AND g.passageiros_pagos <> 0 AND 20 * c.own >= g.passageiros_pagos) AS concorrentes
FROM g
"""
