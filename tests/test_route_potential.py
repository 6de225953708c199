"""The gravity model against numpy's least squares."""

from collections import defaultdict

import numpy as np
import pytest

from aerolume import jobs
from aerolume.plans.potential import yearly_coefficients
from aerolume.plans.traffic import ROUTE_DISTANCE_CHECK_SQL
from tests.support import run_sql, tables_dir


def test_expected_passengers_match_a_plain_fit(spark):
    folder = tables_dir("sf0.001")
    pairs = run_sql(f"""
        SELECT ano, aeroporto_origem_sigla AS o, aeroporto_destino_sigla AS d, CAST(sum(try_cast(passageiros_pagos AS BIGINT)) AS BIGINT) AS p
        FROM (SELECT try_cast(ano AS BIGINT) AS ano, try_cast(mes AS BIGINT) AS mes, passageiros_pagos,
                aeroporto_de_origem_sigla AS aeroporto_origem_sigla, aeroporto_de_destino_sigla AS aeroporto_destino_sigla FROM traffic_raw)
        WHERE ano IS NOT NULL AND mes IS NOT NULL AND aeroporto_origem_sigla <> '' AND aeroporto_destino_sigla <> ''
          AND aeroporto_origem_sigla <> aeroporto_destino_sigla GROUP BY ALL""", folder)
    km = {tuple(r[:3]): r[3] for r in run_sql(
        f"SELECT ano, aeroporto_origem_sigla, aeroporto_destino_sigla, distancia_km FROM ({ROUTE_DISTANCE_CHECK_SQL})", folder
    ).itertuples(index=False)}
    start, end, years = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in pairs.itertuples():
        start[r.ano, r.o] += r.p or 0
        end[r.ano, r.d] += r.p or 0
    for r in pairs.itertuples():
        factors = (r.p or 0, start[r.ano, r.o], end[r.ano, r.d], km.get((r.ano, r.o, r.d), 0))
        if min(factors) > 0:
            years[r.ano].append(((r.o, r.d), np.log(np.array(factors, float))))
    expected = {}
    for ano, rows in years.items():
        logs = np.array([x for _, x in rows])
        design = np.column_stack([np.ones(len(logs)), logs[:, 1:]])
        if np.linalg.matrix_rank(design) == 4:
            fitted = design @ np.linalg.lstsq(design, logs[:, 0], rcond=None)[0]
            expected |= {(ano, *pair): np.exp(f) for (pair, _), f in zip(rows, fitted, strict=True)}
    out = {tuple(r[:3]): r for r in jobs.route_potential(spark, folder).collect()}
    assert out.keys() == expected.keys() and len(out) > 100
    for key, r in out.items():
        assert r["esperado"] == pytest.approx(expected[key], rel=1e-6)
        assert r["razao"] == pytest.approx(r["passageiros_pagos"] / expected[key], rel=1e-6)


def test_a_year_without_a_unique_solution_is_left_out(spark):
    rows = [(1, p, s, t, 2.0) for p, s, t in [(1.0, 2.0, 3.0), (2.0, 3.0, 1.0), (3.0, 1.0, 2.0), (4.0, 5.0, 1.0), (1.0, 1.0, 1.0)]]
    rows += [(2, 1.0 + s + 2 * t - d, s, t, d) for s, t, d in [(1.0, 2.0, 3.0), (2.0, 1.0, 0.5), (0.0, 1.0, 5.0), (3.0, 3.0, 1.0), (1.0, 0.0, 0.0)]]
    out = yearly_coefficients(spark.createDataFrame(rows, "ano long, ln_p double, ln_s double, ln_t double, ln_d double")).collect()
    assert [r["ano"] for r in out] == [2]
    assert list(out[0])[1:] == pytest.approx([1.0, 1.0, 2.0, -1.0])
