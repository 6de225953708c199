"""The dashboard reports built on the marts.

Roll-ups are taken from the monthly route mart, not the fact table, because
the published figures are sums of monthly figures: a month whose passenger
total is NULL adds nothing to the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import carrier_record, parse_decimal, route_key, safe_ratio, zero_if_null
from aerolume.operators import (
    attach_lookup,
    keep_first,
    nest_ordered,
    restrict_to_keys,
    top_k_per_group,
    zero_filled_rollup,
)
from aerolume.plans.marts import MARKET_MONTHLY_SQL, ROUTE_MONTHLY_SQL, route_flights
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import (
    DESTINATION_CODE,
    ENDPOINTS,
    INTEGER_TOTALS,
    ORIGIN_CODE,
    REGION_KEYS,
    ROUTE_DIMS,
    ROUTE_KEY,
    TOTALS,
)

TOP_ROUTES_PER_YEAR = 150
CARRIERS_PER_ROUTE = 5


def airport_coords(airports: DataFrame, order: str = "line_no") -> DataFrame:
    """Airport code -> coordinates: the first complete directory record per code.

    Coordinates are parsed as decimals; text that is not a number (empty,
    'NA', 'N/A', NaN) is missing.  Records without a code or a coordinate are
    dropped, then the record first in file order (smallest ``order``) wins,
    even if later records differ.  Codes are compared exactly.
    """
    lat = parse_decimal("latitude_deg")
    lon = parse_decimal("longitude_deg")
    complete = airports.select(
        "ident",
        F.col(order).alias("_order"),
        F.when(~F.isnan(lat), lat).alias("latitude_deg"),
        F.when(~F.isnan(lon), lon).alias("longitude_deg"),
    ).where(F.col("ident").isNotNull() & F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
    return keep_first(complete, "ident", "_order", ["latitude_deg", "longitude_deg"])


def annual_routes(route_monthly: DataFrame) -> DataFrame:
    """Monthly routes rolled up to route x year, zero-filled, load factor recomputed.

    The carrier count is not carried: distinct counts do not add up.
    """
    return zero_filled_rollup(
        route_monthly, ROUTE_DIMS, TOTALS, integral=INTEGER_TOTALS,
        ratio=("load_factor", "total_rpk", "total_ask"),
    )


def route_rank_order() -> list[Column]:
    """Busiest first; ties broken by nature and the ten endpoint columns, NULL last."""
    return [F.desc_nulls_last("total_passageiros")] + [
        F.asc_nulls_last(c) for c in ("natureza",) + ENDPOINTS
    ]


def top_routes(annual: DataFrame, coords: DataFrame, n: int = TOP_ROUTES_PER_YEAR) -> DataFrame:
    """Each year's ``n`` busiest routes with both endpoints' coordinates.

    All natures compete together.  The cut happens before the lookups, so
    the joins see at most ``n`` rows per year.  A code without coordinates
    keeps its row with NULLs.
    """
    top = top_k_per_group(annual, ["ano"], route_rank_order(), n)
    with_origin = attach_lookup(top, coords, ORIGIN_CODE, "ident",
                                {"latitude_deg": "origem_lat", "longitude_deg": "origem_lon"})
    return attach_lookup(with_origin, coords, DESTINATION_CODE, "ident",
                         {"latitude_deg": "destino_lat", "longitude_deg": "destino_lon"})


def route_carrier_mix(flights: DataFrame, top: DataFrame, k: int = CARRIERS_PER_ROUTE) -> DataFrame:
    """The ``k`` largest carriers of each top route's year and airport pair.

    A pair holding several top slots (different natures or names) is one
    key, and all of its traffic counts, including variants that missed the
    cut.  Carriers are (code, name) pairs ranked by paying passengers, NULL
    last, then code and name.  The share's denominator is the whole route,
    taken before the cut, so kept shares may total below 1.
    """
    # At most n keys per year: the cut bounds this side, so it is broadcast and
    # the flights are filtered where they are read, without a shuffle.
    keys = F.broadcast(top.select(*ROUTE_KEY).distinct())
    per_carrier = (
        restrict_to_keys(route_flights(flights), keys, ROUTE_KEY)
        .groupBy(*ROUTE_KEY, "empresa_sigla", "empresa_nome")
        .agg(F.sum("passageiros_pagos").alias("_paid"))
    )
    route = Window.partitionBy(*ROUTE_KEY)
    ranked = per_carrier.withColumn("_total", F.coalesce(F.sum("_paid").over(route), F.lit(0)))
    order = [F.desc_nulls_last("_paid"), F.asc_nulls_last("empresa_sigla"), F.asc_nulls_last("empresa_nome")]
    kept = top_k_per_group(ranked, ROUTE_KEY, order, k, rank_col="posicao")
    return kept.select(
        route_key("ano", ORIGIN_CODE, DESTINATION_CODE).alias("chave"),
        *ROUTE_KEY,
        F.col("posicao").cast("int").alias("posicao"),
        F.col("empresa_sigla").alias("sigla"),
        F.col("empresa_nome").alias("nome"),
        zero_if_null("_paid").alias("passageiros_pagos"),
        safe_ratio("_paid", "_total").alias("pct"),
    )


def nested_carrier_mix(mix: DataFrame) -> DataFrame:
    """One row per route key: ``chave`` and its ordered list of carrier records."""
    return nest_ordered(
        mix, ["chave"], "posicao",
        carrier_record("sigla", "nome", "passageiros_pagos", "pct"), "empresas",
    )


def regional_monthly(route_monthly: DataFrame) -> DataFrame:
    """Monthly routes rolled up to origin state, region and month.

    Only the origin is credited, routes without an origin state are left
    out, and a NULL region is an ordinary group value.
    """
    return zero_filled_rollup(
        route_monthly.where(F.col("aeroporto_origem_uf").isNotNull()),
        REGION_KEYS, TOTALS, integral=INTEGER_TOTALS,
        ratio=("load_factor", "total_rpk", "total_ask"),
    )


def passengers_by_region(regional: DataFrame, by: tuple[str, ...] = ("ano",)) -> DataFrame:
    """Total passengers per origin region and the ``by`` columns, the empty region left out.

    The chart groups by year; ``by=("ano", "mes")`` gives the monthly series.
    """
    return (
        regional.where(F.col("aeroporto_origem_regiao").isNotNull())
        .groupBy(*by, "aeroporto_origem_regiao")
        .agg(F.coalesce(F.sum("total_passageiros"), F.lit(0).cast("bigint")).alias("total_passageiros"))
    )


def routes_for_carrier(top: DataFrame, mix: DataFrame, carrier: str | Column) -> DataFrame:
    """Top routes whose year and airport pair lists ``carrier`` among its carriers.

    Every top row of a matching pair is returned, whatever its nature or
    names.  The code is matched exactly.
    """
    c = F.lit(carrier) if isinstance(carrier, str) else carrier
    keys = F.broadcast(mix.where(F.col("sigla") == c).select(*ROUTE_KEY))
    return restrict_to_keys(top, keys, ROUTE_KEY)


def most_listed_carrier(mix: DataFrame) -> DataFrame:
    """One-row table ``sigla``: the code listed on the most route keys, ties to the smallest."""
    counts = mix.where(F.col("sigla").isNotNull()).groupBy("sigla").agg(F.count_distinct("chave").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("sigla")).limit(1).select("sigla")


def routes_for_leading_carrier(top: DataFrame, mix: DataFrame) -> DataFrame:
    """The map filter applied to the carrier listed on the most routes."""
    carrier = most_listed_carrier(mix)
    keys = F.broadcast(mix.join(F.broadcast(carrier), "sigla", "left_semi").select(*ROUTE_KEY))
    return restrict_to_keys(top, keys, ROUTE_KEY)


# --- Reference SQL (DuckDB) ----------------------------------------------------

_DIMS = ", ".join(ROUTE_DIMS)
_SUMS = ",\n  ".join(
    f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" if c in INTEGER_TOTALS
    else f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0) AS {c}"
    for c in TOTALS
)

# First complete directory record per airport code.
AIRPORT_COORDS_SQL = f"""
WITH parsed AS (
  SELECT ident, line_no,
    CASE WHEN regexp_full_match(latitude_deg, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         OR regexp_full_match(latitude_deg, '(?i)(nan|[+-]?inf(inity)?)') THEN TRY_CAST(latitude_deg AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude_deg, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         OR regexp_full_match(longitude_deg, '(?i)(nan|[+-]?inf(inity)?)') THEN TRY_CAST(longitude_deg AS DOUBLE) END AS lon
  FROM airports
), complete AS (
  SELECT * FROM parsed
  WHERE ident IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
)
SELECT ident, arg_min(lat, line_no) AS latitude_deg, arg_min(lon, line_no) AS longitude_deg
FROM complete GROUP BY ident
"""

# Route x year roll-up of the monthly route mart.
ANNUAL_ROUTES_SQL = f"""
WITH rm AS ({ROUTE_MONTHLY_SQL})
SELECT {_DIMS},
  {_SUMS},
  coalesce(sum(CASE WHEN isnan(total_rpk) THEN NULL ELSE total_rpk END), 0.0)
    / nullif(coalesce(sum(CASE WHEN isnan(total_ask) THEN NULL ELSE total_ask END), 0.0), 0) AS load_factor
FROM rm GROUP BY {_DIMS}
"""

_ORDER = "total_passageiros DESC, " + ", ".join(f"{c} ASC NULLS LAST" for c in ("natureza",) + ENDPOINTS)

# Each year's 150 busiest routes with coordinates.
TOP_ROUTES_SQL = f"""
WITH annual AS ({ANNUAL_ROUTES_SQL}),
coords AS ({AIRPORT_COORDS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ano ORDER BY {_ORDER}) AS rn FROM annual
)
SELECT r.* EXCLUDE (rn),
  o.latitude_deg AS origem_lat, o.longitude_deg AS origem_lon,
  d.latitude_deg AS destino_lat, d.longitude_deg AS destino_lon
FROM ranked r
LEFT JOIN coords o ON o.ident = r.aeroporto_origem_sigla
LEFT JOIN coords d ON d.ident = r.aeroporto_destino_sigla
WHERE rn <= {TOP_ROUTES_PER_YEAR}
"""

# The five largest carriers of each top route key.
ROUTE_CARRIER_MIX_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
top AS ({TOP_ROUTES_SQL}),
keys AS (SELECT DISTINCT ano, aeroporto_origem_sigla, aeroporto_destino_sigla FROM top),
per_carrier AS (
  SELECT f.ano, f.aeroporto_origem_sigla, f.aeroporto_destino_sigla, empresa_sigla, empresa_nome,
         CAST(sum(passageiros_pagos) AS BIGINT) AS paid
  FROM flights f
  JOIN keys k ON f.ano = k.ano AND f.aeroporto_origem_sigla = k.aeroporto_origem_sigla
             AND f.aeroporto_destino_sigla = k.aeroporto_destino_sigla
  GROUP BY ALL
), ranked AS (
  SELECT *,
    coalesce(sum(paid) OVER (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla), 0) AS total,
    row_number() OVER (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla
                       ORDER BY paid DESC NULLS LAST, empresa_sigla ASC NULLS LAST, empresa_nome ASC NULLS LAST) AS posicao
  FROM per_carrier
)
SELECT concat_ws('|', CAST(ano AS VARCHAR), aeroporto_origem_sigla, aeroporto_destino_sigla) AS chave,
  ano, aeroporto_origem_sigla, aeroporto_destino_sigla, CAST(posicao AS INTEGER) AS posicao,
  empresa_sigla AS sigla, empresa_nome AS nome, CAST(coalesce(paid, 0) AS BIGINT) AS passageiros_pagos,
  CAST(paid AS DOUBLE) / nullif(total, 0) AS pct
FROM ranked WHERE posicao <= {CARRIERS_PER_ROUTE}
"""

_REGION = ", ".join(REGION_KEYS)

# Origin state x region x month roll-up of the monthly route mart.
REGIONAL_MONTHLY_SQL = f"""
WITH rm AS ({ROUTE_MONTHLY_SQL})
SELECT {_REGION},
  {_SUMS},
  coalesce(sum(CASE WHEN isnan(total_rpk) THEN NULL ELSE total_rpk END), 0.0)
    / nullif(coalesce(sum(CASE WHEN isnan(total_ask) THEN NULL ELSE total_ask END), 0.0), 0) AS load_factor
FROM rm WHERE aeroporto_origem_uf IS NOT NULL GROUP BY {_REGION}
"""

# Passengers per year and origin region.
PASSENGERS_BY_REGION_SQL = f"""
WITH reg AS ({REGIONAL_MONTHLY_SQL})
SELECT ano, aeroporto_origem_regiao, CAST(coalesce(sum(total_passageiros), 0) AS BIGINT) AS total_passageiros
FROM reg WHERE aeroporto_origem_regiao IS NOT NULL GROUP BY ALL
"""

# Top routes of the carrier listed on the most route keys.
ROUTES_FOR_LEADING_CARRIER_SQL = f"""
WITH mix AS ({ROUTE_CARRIER_MIX_SQL}),
top AS ({TOP_ROUTES_SQL}),
carrier AS (
  SELECT sigla FROM mix WHERE sigla IS NOT NULL GROUP BY sigla
  ORDER BY count(DISTINCT chave) DESC, sigla ASC LIMIT 1
),
keys AS (SELECT DISTINCT ano, aeroporto_origem_sigla, aeroporto_destino_sigla FROM mix WHERE sigla IN (SELECT sigla FROM carrier))
SELECT t.* FROM top t
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.ano = t.ano AND k.aeroporto_origem_sigla = t.aeroporto_origem_sigla
              AND k.aeroporto_destino_sigla = t.aeroporto_destino_sigla)
"""


def regional_annual(route_monthly: DataFrame) -> DataFrame:
    """Monthly routes rolled up to origin state, region and year (the annual regional view).

    Same rules as the monthly regional roll-up: origin credited, routes
    without an origin state left out, totals zero-filled, load factor
    recomputed.
    """
    return zero_filled_rollup(
        route_monthly.where(F.col("aeroporto_origem_uf").isNotNull()),
        ("ano", "aeroporto_origem_uf", "aeroporto_origem_regiao"), TOTALS, integral=INTEGER_TOTALS,
        ratio=("load_factor", "total_rpk", "total_ask"),
    )


def carrier_monthly_load_factor(market: DataFrame) -> DataFrame:
    """Each carrier's monthly load factor and its change from the same month a year before.

    ``load_factor_anterior`` is the same carrier (code, name, nationality),
    nature and calendar month in the previous year; ``variacao_pontos`` the
    difference in load factor.  NULL when either year has no usable ratio.
    """
    keys = ("empresa_sigla", "empresa_nome", "empresa_nacionalidade", "natureza", "mes")
    lf = market.withColumn("load_factor", safe_ratio("total_rpk", "total_ask"))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("ano")
    prev = F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag("load_factor").over(w))
    return lf.withColumn("load_factor_anterior", prev).withColumn(
        "variacao_pontos", F.col("load_factor") - F.col("load_factor_anterior")
    )


# Origin state x region x year roll-up of the monthly route mart.
REGIONAL_ANNUAL_SQL = f"""
WITH rm AS ({ROUTE_MONTHLY_SQL})
SELECT ano, aeroporto_origem_uf, aeroporto_origem_regiao,
  {_SUMS},
  coalesce(sum(CASE WHEN isnan(total_rpk) THEN NULL ELSE total_rpk END), 0.0)
    / nullif(coalesce(sum(CASE WHEN isnan(total_ask) THEN NULL ELSE total_ask END), 0.0), 0) AS load_factor
FROM rm WHERE aeroporto_origem_uf IS NOT NULL GROUP BY ano, aeroporto_origem_uf, aeroporto_origem_regiao
"""


def _carrier_lf_sql() -> str:
    same = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in
                        ("empresa_sigla", "empresa_nome", "empresa_nacionalidade", "natureza", "mes"))
    return f"""
WITH m AS ({MARKET_MONTHLY_SQL}),
l AS (SELECT *, total_rpk / nullif(total_ask, 0) AS load_factor FROM m)
SELECT a.*, b.load_factor AS load_factor_anterior, a.load_factor - b.load_factor AS variacao_pontos
FROM l a LEFT JOIN l b ON b.ano = a.ano - 1 AND {same}
"""


# Carrier monthly load factor with the same month of the previous year.
CARRIER_MONTHLY_LOAD_FACTOR_SQL = _carrier_lf_sql()
