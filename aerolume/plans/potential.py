"""How many passengers a route could carry, given how busy its airports are and how far apart they lie."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolume.plans.marts import route_flights
from aerolume.plans.traffic import route_distance_check
from aerolume.schema import DESTINATION_CODE, ORIGIN_CODE, ROUTE_KEY

# The explained logarithm and those that explain it.
TARGET, FACTORS = "ln_p", ("ln_s", "ln_t", "ln_d")
# Factors that are so close to a combination of the others leave no unique solution.
LEAST_RANK = 1e-9


def yearly_coefficients(pairs: DataFrame) -> DataFrame:
    """``ano``, the intercept and a coefficient per factor, by ordinary least squares in every year.

    Means come first and then sums of products around them, both as grouped
    aggregations, so each year ends as one row of sums from which the small
    system is solved.  Years without a unique solution are left out.
    """
    columns = (TARGET, *FACTORS)
    means = pairs.groupBy("ano").agg(*[F.avg(c).alias(f"m_{c}") for c in columns])
    around = pairs.join(means, "ano").select("ano", *[(F.col(c) - F.col(f"m_{c}")).alias(c) for c in columns], *[f"m_{c}" for c in columns])
    sums = around.groupBy("ano", *[f"m_{c}" for c in columns]).agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in FACTORS for b in columns]
    )

    def solve(batches):
        for years in batches:
            out = []
            for year in years.to_dict("records"):
                products = np.array([[year[f"{a}_{b}"] for b in FACTORS] for a in FACTORS])
                scale = np.sqrt(np.diag(products))
                if not (scale > 0).all():
                    continue
                even = products / np.outer(scale, scale)
                if np.linalg.eigvalsh(even)[0] < LEAST_RANK:
                    continue
                slopes = np.linalg.solve(even, [year[f"{a}_{TARGET}"] for a in FACTORS] / scale) / scale
                start = year[f"m_{TARGET}"] - sum(k * year[f"m_{a}"] for k, a in zip(slopes, FACTORS, strict=True))
                out.append((year["ano"], start, *slopes))
            yield pd.DataFrame(out, columns=["ano", "intercept", *[f"k_{a}" for a in FACTORS]])

    return sums.mapInPandas(solve, "ano bigint, intercept double, " + ", ".join(f"k_{a} double" for a in FACTORS))


def route_pair_factors(flights: DataFrame, coords: DataFrame) -> DataFrame:
    """Per year and directed pair, the logarithms of passengers, of both airports' totals and of the distance."""
    pairs = route_flights(flights).where(F.col(ORIGIN_CODE) != F.col(DESTINATION_CODE)).groupBy(*ROUTE_KEY).agg(
        F.sum("passageiros_pagos").alias("passageiros_pagos")
    )
    total = {c: F.sum("passageiros_pagos").over(Window.partitionBy("ano", c)) for c in (ORIGIN_CODE, DESTINATION_CODE)}
    pairs = pairs.withColumns({"s": total[ORIGIN_CODE], "t": total[DESTINATION_CODE]})
    distance = route_distance_check(flights, coords).select(*ROUTE_KEY, F.col("distancia_km").alias("d"))
    kept = pairs.join(distance, list(ROUTE_KEY)).where("passageiros_pagos > 0 AND s > 0 AND t > 0 AND d > 0")
    logs = {TARGET: "passageiros_pagos", "ln_s": "s", "ln_t": "t", "ln_d": "d"}
    return kept.select(*ROUTE_KEY, "passageiros_pagos", *[F.log(F.col(c)).alias(name) for name, c in logs.items()])


def route_potential(flights: DataFrame, coords: DataFrame) -> DataFrame:
    """Expected paying passengers of every route and year (a gravity model), and the actual ones relative to them.

    ``razao`` far above 1 marks a route that carries more than its airports'
    size and distance suggest.  Pairs without coordinates, distance or
    passengers are left out, but count in their airports' totals.
    """
    pairs = route_pair_factors(flights, coords)
    fitted = F.col("intercept") + sum(F.col(f"k_{a}") * F.col(a) for a in FACTORS)
    return pairs.join(yearly_coefficients(pairs), "ano").select(
        *ROUTE_KEY, "passageiros_pagos", F.exp(fitted).alias("esperado"),
        (F.col("passageiros_pagos") / F.exp(fitted)).alias("razao"),
    )
