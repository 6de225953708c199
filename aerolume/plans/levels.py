"""Months in which an airport's traffic settled at a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_MONTHS, LEAST_RUN = 24, 12
PENALTY = 3.0
# Totals closer than this share of the series' spread are equally good.
TIE = 1e-10


def level_runs(y: np.ndarray, least: int = LEAST_RUN, penalty: float = PENALTY) -> list[int]:
    """Starts of the runs, and the end, that fit the series best as constant levels.

    The best division of the first ``j`` entries extends the best division of
    some shorter part by one run, so each length is solved once from all before
    it.  Every run costs ``penalty`` times the noise between neighbours times
    the logarithm of the length; of equally good divisions the one with the
    fewest runs is taken.
    """
    n, y = len(y), y - y.mean()
    per_run = penalty * (np.diff(y) ** 2).mean() / 2 * np.log(n)
    total, squares = np.concatenate([[0.0], np.cumsum(y)]), np.concatenate([[0.0], np.cumsum(y * y)])
    close = TIE * max(squares[-1], 1e-300)
    best, runs, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for j in range(least, n + 1):
        i = np.arange(0, j - least + 1)
        spread = squares[j] - squares[i] - (total[j] - total[i]) ** 2 / (j - i)
        cost = best[i] + np.maximum(spread, 0) + per_run
        good = np.flatnonzero(cost <= cost.min() + close)
        before[j] = good[np.argmin(runs[good])]
        best[j], runs[j] = cost[before[j]], runs[before[j]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(before[cuts[-1]]))
    return cuts[::-1]


def _airport_levels(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["ano", "mes"])
    figure = months["figure"].to_numpy(float)
    period = (months["ano"] * 100 + months["mes"]).to_numpy()
    cuts = level_runs(np.log1p(figure)) if len(figure) >= LEAST_MONTHS else []
    means = [figure[a:b].mean() for a, b in zip(cuts, cuts[1:])]
    changes = [None, *[b / a - 1 if a else None for a, b in zip(means, means[1:])]]
    rows = [(months["sigla"].iloc[0], period[a], period[b - 1], b - a, m, c) for a, b, m, c in zip(cuts, cuts[1:], means, changes)]
    return pd.DataFrame(rows, columns=["sigla", "inicio", "fim", "meses", "media", "variacao"]).astype({"variacao": object})


def airport_level_shifts(airport_monthly: DataFrame) -> DataFrame:
    """Per airport, the runs of at least a year at one level of passengers, and each level's change from the one before.

    Airports with under 24 months of traffic are left out.  A group is one
    airport's months, a few hundred rows at most however many flights there are.
    """
    moved = F.greatest(F.col("embarcados") + F.col("desembarcados"), F.lit(0))
    months = airport_monthly.where("mes BETWEEN 1 AND 12").select("sigla", "ano", "mes", moved.alias("figure"))
    return months.groupBy("sigla").applyInPandas(
        _airport_levels, "sigla string, inicio bigint, fim bigint, meses bigint, media double, variacao double"
    )
