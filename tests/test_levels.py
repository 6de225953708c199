"""Traffic levels against trying every division of small made-up series."""

import itertools

import numpy as np
import pytest

from aerolume.plans.levels import airport_level_shifts, level_runs


def cost(y, cuts, per_run):
    return sum(((y[a:b] - y[a:b].mean()) ** 2).sum() + per_run for a, b in zip(cuts, cuts[1:]))


@pytest.mark.parametrize("seed", range(12))
def test_division_is_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    n, least = 14, 3
    y = np.repeat(draw.normal(0, 2, 4), 4)[:n] + draw.normal(0, 0.4, n)
    per_run = 3 * (np.diff(y) ** 2).mean() / 2 * np.log(n)
    every = [(0, *c, n) for k in range(4) for c in itertools.combinations(range(1, n), k)]
    allowed = [c for c in every if all(b - a >= least for a, b in zip(c, c[1:]))]
    assert cost(y, level_runs(y, least), per_run) == pytest.approx(min(cost(y, c, per_run) for c in allowed))


def test_levels_of_airports(spark):
    # Made-up traffic: AAA collapses after 20 months, BBB never changes, CCC has too few months.
    rows = [("AAA", 2018 + k // 12, k % 12 + 1, (1000 if k < 20 else 10) + k % 2, 0) for k in range(40)]
    rows += [("BBB", 2018 + k // 12, k % 12 + 1, 5, -9) for k in range(30)] + [("CCC", 2018 + k // 12, k % 12 + 1, 5, 5) for k in range(23)]
    rows += [("AAA", 2018, 13, 9, 9)]
    months = spark.createDataFrame(rows, "sigla string, ano long, mes long, embarcados long, desembarcados long")
    out = sorted(map(tuple, airport_level_shifts(months).collect()))
    assert out == [("AAA", 201801, 201908, 20, 1000.5, None), ("AAA", 201909, 202104, 20, 10.5, pytest.approx(10.5 / 1000.5 - 1)),
                   ("BBB", 201801, 202006, 30, 0.0, None)]
