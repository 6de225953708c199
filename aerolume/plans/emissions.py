"""Carbon dioxide from the fuel that flights burn, with gaps in the reported fuel filled by estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolume.functions import finite_or_null, safe_ratio, sum_or_zero
from aerolume.plans.staging import STAGE_FLIGHTS_SQL

KG_PER_LITRE = 0.8
CO2_PER_KG = 3.16


def _usable(c: str) -> Column:
    """The value where it is finite and above 0, else NULL."""
    value = finite_or_null(c)
    return F.when(value > 0, value)


def emissions_inventory(flights: DataFrame) -> DataFrame:
    """Litres of fuel and tonnes of CO2 per year, nature and origin state.

    A row without usable fuel is estimated by its distance, at the litres per
    km of its carrier in that year, or else of all carriers.  A row that cannot
    be estimated counts in ``linhas_sem_estimativa``.  An estimate is a rate
    times a distance, so distances are summed per carrier first and the rates
    meet those sums, not the single rows.
    """
    fuel, km = _usable("combustivel_litros"), _usable("distancia_voada_km")
    sums = flights.groupBy("ano", "natureza", "aeroporto_origem_uf", "empresa_sigla").agg(
        sum_or_zero(fuel).alias("reported"),
        sum_or_zero(F.when(fuel.isNull(), km)).alias("open_km"),
        F.count(F.when(fuel.isNull() & km.isNotNull(), 1)).alias("open_rows"),
        F.count(F.when(fuel.isNull() & km.isNull(), 1)).alias("lost_rows"),
        F.sum(F.when(km.isNotNull(), fuel)).alias("known_fuel"),
        F.sum(F.when(fuel.isNotNull(), km)).alias("known_km"),
    )
    carrier = Window.partitionBy("ano", "empresa_sigla")
    own = safe_ratio(F.sum("known_fuel").over(carrier), F.sum("known_km").over(carrier))
    yearly = sums.groupBy("ano").agg(safe_ratio(F.sum("known_fuel"), F.sum("known_km")).alias("year_rate"))
    rated = sums.withColumn("own_rate", own).join(yearly, "ano").withColumn("rate", F.coalesce("own_rate", "year_rate"))
    estimated = F.coalesce(F.col("open_km") * F.col("rate"), F.lit(0.0))
    unrated = F.when(F.col("rate").isNull(), F.col("open_rows")).otherwise(0)
    return rated.groupBy("ano", "natureza", "aeroporto_origem_uf").agg(
        F.sum(F.col("reported") + estimated).alias("litros"), F.sum(estimated).alias("litros_estimados"),
        F.sum(F.col("lost_rows") + unrated).alias("linhas_sem_estimativa"),
    ).select(
        "ano", "natureza", "aeroporto_origem_uf", "litros", "litros_estimados",
        (F.col("litros") * KG_PER_LITRE * CO2_PER_KG / 1000).alias("co2_t"), "linhas_sem_estimativa",
    )


# --- Reference SQL (DuckDB) stating the same results over the raw table -----

EMISSIONS_INVENTORY_SQL = f"""
WITH f AS (
  SELECT ano, natureza, aeroporto_origem_uf AS uf, empresa_sigla AS c,
    CASE WHEN isfinite(combustivel_litros) AND combustivel_litros > 0 THEN combustivel_litros END AS fuel,
    CASE WHEN isfinite(distancia_voada_km) AND distancia_voada_km > 0 THEN distancia_voada_km END AS km
  FROM ({STAGE_FLIGHTS_SQL})
),
own AS (SELECT ano, c, sum(fuel) / sum(km) AS rate FROM f WHERE fuel IS NOT NULL AND km IS NOT NULL GROUP BY ALL),
yearly AS (SELECT ano, sum(fuel) / sum(km) AS rate FROM f WHERE fuel IS NOT NULL AND km IS NOT NULL GROUP BY ALL),
e AS (
  SELECT f.*, CASE WHEN fuel IS NULL THEN km * coalesce(own.rate, yearly.rate) END AS guess
  FROM f LEFT JOIN own ON f.ano = own.ano AND f.c IS NOT DISTINCT FROM own.c LEFT JOIN yearly ON f.ano = yearly.ano
)
SELECT ano, natureza, uf AS aeroporto_origem_uf, sum(coalesce(fuel, guess, 0)) AS litros, sum(coalesce(guess, 0)) AS litros_estimados,
  sum(coalesce(fuel, guess, 0)) * {KG_PER_LITRE} * {CO2_PER_KG} / 1000 AS co2_t,
  count(*) FILTER (fuel IS NULL AND guess IS NULL) AS linhas_sem_estimativa
FROM e GROUP BY ALL
"""
