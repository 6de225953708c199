"""Carrier indicators: networks, market shares, concentration and efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import safe_ratio, sum_or_zero
from aerolume.operators import top_k_per_group
from aerolume.plans.marts import SQL_ROUTE_FILTER, route_flights
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import DESTINATION_CODE, ORIGIN_CODE

TOP_ROUTES_PER_CARRIER = 10
TOP_CARGO_CARRIERS = 10


def _isum(c) -> F.Column:
    return sum_or_zero(c, integral=True)


def _dsum(c) -> F.Column:
    return sum_or_zero(c, skip_nan=True)


def _carrier_flights(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("empresa_sigla").isNotNull())


def flown_legs(flights: DataFrame) -> DataFrame:
    """Rows of a known carrier on a placed route with at least one departure."""
    return route_flights(_carrier_flights(flights)).where(F.col("decolagens") > 0)


def carrier_network_size(flights: DataFrame) -> DataFrame:
    """Exact distinct airports and directed routes flown per carrier and year.

    Pairs are de-duplicated first (partial aggregation merges the many
    monthly rows of a pair), then counted, and the airports are counted
    from the pairs' two ends.
    """
    pairs = flown_legs(flights).select("empresa_sigla", "ano", ORIGIN_CODE, DESTINATION_CODE).distinct()
    routes = pairs.groupBy("empresa_sigla", "ano").agg(F.count(F.lit(1)).cast("bigint").alias("rotas"))
    airports = (
        pairs.select("empresa_sigla", "ano", F.explode(F.array(ORIGIN_CODE, DESTINATION_CODE)).alias("sigla"))
        .distinct()
        .groupBy("empresa_sigla", "ano")
        .agg(F.count(F.lit(1)).cast("bigint").alias("aeroportos"))
    )
    return airports.join(routes, ["empresa_sigla", "ano"]).select("empresa_sigla", "ano", "aeroportos", "rotas")


def approx_routes_per_carrier(flights: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct directed routes per carrier and year.

    One sketch of at most 2^``log_buckets`` registers per group, merged across
    tasks.  It lists small sets exactly and only estimates large ones.
    """
    pair = F.xxhash64(ORIGIN_CODE, DESTINATION_CODE)
    return flown_legs(flights).groupBy("empresa_sigla", "ano").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, F.lit(log_buckets))).cast("double").alias("rotas_aprox")
    )


def top_routes_by_carrier(flights: DataFrame, n: int = TOP_ROUTES_PER_CARRIER) -> DataFrame:
    """Each carrier's ``n`` busiest directed routes per year by paying passengers."""
    per_route = route_flights(_carrier_flights(flights)).groupBy(
        "empresa_sigla", "ano", ORIGIN_CODE, DESTINATION_CODE
    ).agg(_isum("passageiros_pagos").alias("passageiros_pagos"))
    order = [F.desc("passageiros_pagos"), F.asc(ORIGIN_CODE), F.asc(DESTINATION_CODE)]
    top = top_k_per_group(per_route, ["empresa_sigla", "ano"], order, n, rank_col="posicao")
    return top.select("empresa_sigla", "ano", F.col("posicao").cast("int"), ORIGIN_CODE, DESTINATION_CODE,
                      "passageiros_pagos")


def carrier_market_share(flights: DataFrame) -> DataFrame:
    """Monthly share of each carrier code in paying passengers and RPK, within each nature."""
    per_code = flights.groupBy("ano", "mes", "natureza", "empresa_sigla").agg(
        _isum("passageiros_pagos").alias("passageiros_pagos"), _dsum("rpk").alias("rpk")
    )
    market = Window.partitionBy("ano", "mes", "natureza")
    return per_code.select(
        "*",
        safe_ratio("passageiros_pagos", F.sum("passageiros_pagos").over(market)).alias("share_passageiros"),
        safe_ratio("rpk", F.sum("rpk").over(market)).alias("share_rpk"),
    )


def _leader(value: str, code: str = "empresa_sigla") -> F.Column:
    # Largest value first, NULL last, ties to the smallest code.
    v = F.col(value)
    return F.min_by(F.col(code), F.struct(v.isNull(), -v, F.col(code)))


def market_concentration(flights: DataFrame) -> DataFrame:
    """Yearly Herfindahl-Hirschman index of carrier RPK per nature, with the leader.

    hhi = 10000 * sum(rpk_i^2) / (sum rpk_i)^2, the same as summing squared
    percentage shares, in one aggregation over the per-carrier sums.
    """
    per_code = _carrier_flights(flights).groupBy("ano", "natureza", "empresa_sigla").agg(
        _dsum("rpk").alias("_rpk")
    )
    out = per_code.groupBy("ano", "natureza").agg(
        F.sum("_rpk").alias("_total"),
        F.sum(F.col("_rpk") * F.col("_rpk")).alias("_sq"),
        F.count(F.when(F.col("_rpk") > 0, 1)).cast("bigint").alias("empresas"),
        _leader("_rpk").alias("lider"),
    )
    hhi = F.when(F.col("_total") != 0, F.lit(10000.0) * F.col("_sq") / (F.col("_total") * F.col("_total")))
    return out.select("ano", "natureza", hhi.alias("hhi"), "empresas", "lider")


def route_concentration(flights: DataFrame) -> DataFrame:
    """Per directed route and year: carrier concentration of paying passengers and the leader."""
    per_code = (
        route_flights(_carrier_flights(flights))
        .groupBy("ano", ORIGIN_CODE, DESTINATION_CODE, "empresa_sigla")
        .agg(F.sum("passageiros_pagos").alias("_paid"))
    )
    out = per_code.groupBy("ano", ORIGIN_CODE, DESTINATION_CODE).agg(
        F.coalesce(F.sum("_paid"), F.lit(0)).alias("_total"),
        F.sum(F.col("_paid").cast("double") * F.col("_paid")).alias("_sq"),
        F.min_by(F.struct(F.col("empresa_sigla").alias("code"), F.col("_paid").alias("paid")),
                 F.struct(F.col("_paid").isNull(), -F.col("_paid"), F.col("empresa_sigla"))).alias("_lead"),
    )
    total = F.col("_total")
    hhi = F.when(total != 0, F.lit(10000.0) * F.coalesce(F.col("_sq"), F.lit(0.0)) / (total.cast("double") * total))
    return out.select(
        "ano", ORIGIN_CODE, DESTINATION_CODE, hhi.alias("hhi"),
        F.col("_lead.code").alias("lider"), safe_ratio("_lead.paid", "_total").alias("lider_pct"),
    )


def carrier_efficiency(flights: DataFrame) -> DataFrame:
    """Yearly operating ratios per carrier; each sum skips NULL and NaN on its own."""
    def s(c):
        return F.sum(F.when(~F.isnan(c), F.col(c))) if c not in ("assentos", "decolagens") else F.sum(c)

    out = _carrier_flights(flights).groupBy("empresa_sigla", "ano").agg(
        *[s(c).alias(f"_{c}") for c in ("combustivel_litros", "rpk", "assentos", "decolagens",
                                        "distancia_voada_km", "ask")]
    )
    return out.select(
        "empresa_sigla", "ano",
        safe_ratio("_combustivel_litros", "_rpk").alias("litros_por_rpk"),
        safe_ratio("_assentos", "_decolagens").alias("assentos_por_decolagem"),
        safe_ratio("_distancia_voada_km", "_decolagens").alias("etapa_media_km"),
        safe_ratio("_rpk", "_ask").alias("load_factor"),
    )


def top_cargo_carriers(flights: DataFrame, n: int = TOP_CARGO_CARRIERS) -> DataFrame:
    """Each year's ``n`` largest carriers by paid cargo plus mail weight."""
    per_code = _carrier_flights(flights).groupBy("ano", "empresa_sigla").agg(
        (_dsum("carga_paga_kg") + _dsum("correio_kg")).alias("kg")
    )
    top = top_k_per_group(per_code, ["ano"], [F.desc("kg"), F.asc("empresa_sigla")], n, rank_col="posicao")
    return top.select("ano", F.col("posicao").cast("int"), "empresa_sigla", "kg")


def carrier_yoy_growth(flights: DataFrame) -> DataFrame:
    """Year-over-year change of each carrier's RPK, with its paying passengers.

    The previous year is read with ``lag`` over the carrier's own years and
    kept only when it is exactly the year before.
    """
    per_year = _carrier_flights(flights).groupBy("empresa_sigla", "ano").agg(
        _dsum("rpk").alias("rpk"), F.sum("passageiros_pagos").alias("passageiros_pagos")
    )
    w = Window.partitionBy("empresa_sigla").orderBy("ano")
    prev = F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag("rpk").over(w))
    return per_year.withColumn("rpk_anterior", prev).withColumn(
        "variacao_rpk", safe_ratio(F.col("rpk") - F.col("rpk_anterior"), "rpk_anterior")
    )


def regional_monthly_by_carrier(flights: DataFrame) -> DataFrame:
    """Regional indicators split by carrier code."""
    f = route_flights(flights).where(F.col("aeroporto_origem_uf").isNotNull())
    return f.groupBy("ano", "mes", "aeroporto_origem_uf", "aeroporto_origem_regiao", "empresa_sigla").agg(
        _isum("decolagens").alias("total_decolagens"),
        _isum("passageiros_pagos").alias("total_passageiros_pagos"),
        _isum("passageiros_gratis").alias("total_passageiros_gratis"),
        _dsum("ask").alias("total_ask"),
        _dsum("rpk").alias("total_rpk"),
    ).withColumn("load_factor", safe_ratio("total_rpk", "total_ask"))


# --- Reference SQL (DuckDB) ----------------------------------------------------

_WITH = f"WITH flights AS ({STAGE_FLIGHTS_SQL}), rf AS (SELECT * FROM flights WHERE {SQL_ROUTE_FILTER})"
_LEGS = "rf WHERE empresa_sigla IS NOT NULL AND decolagens > 0"


def _z(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def _zd(c: str) -> str:
    return f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0)"


def _nn(c: str) -> str:
    return f"sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


CARRIER_NETWORK_SIZE_SQL = f"""{_WITH},
legs AS (SELECT empresa_sigla, ano, aeroporto_origem_sigla AS o, aeroporto_destino_sigla AS d FROM {_LEGS}),
ends AS (SELECT empresa_sigla, ano, o AS s FROM legs UNION ALL SELECT empresa_sigla, ano, d FROM legs)
SELECT r.empresa_sigla, r.ano, a.aeroportos, r.rotas FROM
  (SELECT empresa_sigla, ano, CAST(count(DISTINCT (o, d)) AS BIGINT) AS rotas FROM legs GROUP BY ALL) r
  JOIN (SELECT empresa_sigla, ano, CAST(count(DISTINCT s) AS BIGINT) AS aeroportos FROM ends GROUP BY ALL) a
  USING (empresa_sigla, ano)
"""

TOP_ROUTES_BY_CARRIER_SQL = f"""{_WITH},
p AS (SELECT empresa_sigla, ano, aeroporto_origem_sigla, aeroporto_destino_sigla, {_z('passageiros_pagos')} AS passageiros_pagos
      FROM rf WHERE empresa_sigla IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY empresa_sigla, ano
        ORDER BY passageiros_pagos DESC, aeroporto_origem_sigla, aeroporto_destino_sigla) AS posicao FROM p)
SELECT empresa_sigla, ano, CAST(posicao AS INTEGER) AS posicao, aeroporto_origem_sigla, aeroporto_destino_sigla, passageiros_pagos
FROM r WHERE posicao <= {TOP_ROUTES_PER_CARRIER}
"""

CARRIER_MARKET_SHARE_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
p AS (SELECT ano, mes, natureza, empresa_sigla, {_z('passageiros_pagos')} AS passageiros_pagos, {_zd('rpk')} AS rpk
      FROM flights GROUP BY ALL)
SELECT *, CAST(passageiros_pagos AS DOUBLE) / nullif(sum(passageiros_pagos) OVER (PARTITION BY ano, mes, natureza), 0) AS share_passageiros,
  rpk / nullif(sum(rpk) OVER (PARTITION BY ano, mes, natureza), 0) AS share_rpk
FROM p
"""

MARKET_CONCENTRATION_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
p AS (SELECT ano, natureza, empresa_sigla, {_zd('rpk')} AS rpk FROM flights WHERE empresa_sigla IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(rpk) OVER (PARTITION BY ano, natureza) AS tot,
        row_number() OVER (PARTITION BY ano, natureza ORDER BY rpk DESC, empresa_sigla ASC) AS rn FROM p)
SELECT ano, natureza, CASE WHEN max(tot) <> 0 THEN sum(pow(100 * rpk / tot, 2)) END AS hhi,
  CAST(count(*) FILTER (WHERE rpk > 0) AS BIGINT) AS empresas,
  max(CASE WHEN rn = 1 THEN empresa_sigla END) AS lider
FROM t GROUP BY ano, natureza
"""

ROUTE_CONCENTRATION_SQL = f"""{_WITH},
p AS (SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla, empresa_sigla, sum(passageiros_pagos) AS paid
      FROM rf WHERE empresa_sigla IS NOT NULL GROUP BY ALL),
t AS (SELECT *, coalesce(sum(paid) OVER w, 0) AS tot,
        row_number() OVER (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla
                           ORDER BY paid DESC NULLS LAST, empresa_sigla ASC) AS rn
      FROM p WINDOW w AS (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla))
SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
  CASE WHEN max(tot) <> 0 THEN coalesce(sum(pow(100.0 * paid / tot, 2)), 0.0) END AS hhi,
  max(CASE WHEN rn = 1 THEN empresa_sigla END) AS lider,
  max(CASE WHEN rn = 1 THEN CAST(paid AS DOUBLE) / nullif(tot, 0) END) AS lider_pct
FROM t GROUP BY ALL
"""

CARRIER_EFFICIENCY_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
s AS (SELECT empresa_sigla, ano, {_nn('combustivel_litros')} AS fuel, {_nn('rpk')} AS rpk, sum(assentos) AS seats,
        sum(decolagens) AS dep, {_nn('distancia_voada_km')} AS km, {_nn('ask')} AS ask
      FROM flights WHERE empresa_sigla IS NOT NULL GROUP BY ALL)
SELECT empresa_sigla, ano, fuel / nullif(rpk, 0) AS litros_por_rpk, CAST(seats AS DOUBLE) / nullif(dep, 0) AS assentos_por_decolagem,
  km / nullif(CAST(dep AS DOUBLE), 0) AS etapa_media_km, rpk / nullif(ask, 0) AS load_factor
FROM s
"""

TOP_CARGO_CARRIERS_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
p AS (SELECT ano, empresa_sigla, {_zd('carga_paga_kg')} + {_zd('correio_kg')} AS kg FROM flights WHERE empresa_sigla IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY kg DESC, empresa_sigla ASC) AS posicao FROM p)
SELECT ano, CAST(posicao AS INTEGER) AS posicao, empresa_sigla, kg FROM r WHERE posicao <= {TOP_CARGO_CARRIERS}
"""

CARRIER_YOY_GROWTH_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
p AS (SELECT empresa_sigla, ano, {_zd('rpk')} AS rpk, CAST(sum(passageiros_pagos) AS BIGINT) AS passageiros_pagos
      FROM flights WHERE empresa_sigla IS NOT NULL GROUP BY ALL)
SELECT a.*, b.rpk AS rpk_anterior, (a.rpk - b.rpk) / nullif(b.rpk, 0) AS variacao_rpk
FROM p a LEFT JOIN p b ON b.empresa_sigla = a.empresa_sigla AND b.ano = a.ano - 1
"""

REGIONAL_MONTHLY_BY_CARRIER_SQL = f"""{_WITH}
SELECT ano, mes, aeroporto_origem_uf, aeroporto_origem_regiao, empresa_sigla,
  {_z('decolagens')} AS total_decolagens, {_z('passageiros_pagos')} AS total_passageiros_pagos,
  {_z('passageiros_gratis')} AS total_passageiros_gratis, {_zd('ask')} AS total_ask, {_zd('rpk')} AS total_rpk,
  {_zd('rpk')} / nullif({_zd('ask')}, 0) AS load_factor
FROM rf WHERE aeroporto_origem_uf IS NOT NULL GROUP BY ALL
"""
