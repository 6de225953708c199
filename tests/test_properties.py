"""Laws the results must obey, and approximate results against exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolume import jobs
from aerolume.plans import carriers, marts, network, reports, staging
from aerolume.schema import RAW_COLUMNS, RAW_SCHEMA, ROUTE_DIMS, ROUTE_KEY
from aerolume.sources import TableFolder
from tests.support import assert_same_rows, spark_pandas, tables_dir


@pytest.fixture(scope="module")
def odd():
    return tables_dir("odd")


def test_results_do_not_depend_on_partitioning_or_order(spark, odd):
    raw = TableFolder(spark, odd).raw()
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    a = marts.route_monthly(staging.stage_flights(raw))
    b = marts.route_monthly(staging.stage_flights(shuffled))
    assert_same_rows(spark_pandas(b), spark_pandas(a))


def test_top_routes_at_most_n_per_year_and_outrank_the_rest(spark, odd):
    annual = jobs.annual_routes(spark, odd).cache()
    top = reports.top_routes(annual, jobs.airport_coords(spark, odd), n=20)
    per_year = {r["ano"]: r["c"] for r in top.groupBy("ano").agg(F.count("*").alias("c")).collect()}
    assert max(per_year.values()) <= 20
    cut = {r["ano"]: r["m"] for r in top.groupBy("ano").agg(F.min("total_passageiros").alias("m")).collect()}
    kept = top.select(*[F.col(c).alias(f"k_{c}") for c in ROUTE_DIMS])
    dropped = annual.join(kept, [annual[c].eqNullSafe(kept[f"k_{c}"]) for c in ROUTE_DIMS], "left_anti")
    assert dropped.count() == annual.count() - top.count()
    for r in dropped.groupBy("ano").agg(F.max("total_passageiros").alias("m")).collect():
        assert r["m"] <= cut[r["ano"]]


def test_carrier_mix_keys_match_top_route_pairs_and_shares_stay_below_one(spark, odd):
    top = jobs.top_routes(spark, odd)
    mix = jobs.route_carrier_mix(spark, odd)
    top_keys = {tuple(r) for r in top.select(*ROUTE_KEY).distinct().collect()}
    mix_keys = {tuple(r) for r in mix.select(*ROUTE_KEY).distinct().collect()}
    assert mix_keys == top_keys
    assert mix.groupBy("chave").agg(F.count("*").alias("c")).where("c > 5").count() == 0
    over = mix.groupBy("chave").agg(F.sum("pct").alias("s")).where("s > 1.0000001")
    assert over.count() == 0


def test_coordinate_lookup_keeps_every_route(spark, odd):
    annual = jobs.annual_routes(spark, odd)
    top = reports.top_routes(annual, jobs.airport_coords(spark, odd))
    plain = reports.top_routes(annual, jobs.airport_coords(spark, odd).limit(0))
    assert top.count() == plain.count()


def test_approx_routes_within_five_percent_and_same_rows(spark, odd):
    exact = {(r["empresa_sigla"], r["ano"]): r["rotas"] for r in jobs.carrier_network_size(spark, odd).collect()}
    approx = {(r["empresa_sigla"], r["ano"]): r["rotas_aprox"] for r in jobs.approx_routes_per_carrier(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_percentiles_follow_rank_rule(spark, odd):
    rm = jobs.route_monthly(spark, odd)
    lf = rm.where(F.col("load_factor").isNotNull() & ~F.isnan("load_factor")
                  & (F.abs("load_factor") != float("inf"))).select("ano", "load_factor").toPandas()
    got = jobs.approx_load_factor_percentiles(spark, odd).toPandas().set_index("ano")
    assert set(got.index) == set(lf["ano"])
    for ano, g in lf.groupby("ano"):
        values = np.sort(g["load_factor"].to_numpy())
        n = len(values)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = got.loc[ano, col]
            assert v in set(values)
            below = np.searchsorted(values, v, side="left")
            assert abs(below - q * n) <= 0.01 * n + 1


def test_heavy_hitters_include_and_exclude_by_share(spark, odd):
    flights = jobs.stage_flights(spark, odd)
    exact = (
        marts.route_flights(flights).groupBy("ano", "aeroporto_origem_sigla", "aeroporto_destino_sigla")
        .agg(F.sum("passageiros_pagos").alias("p")).toPandas()
    )
    exact["share"] = exact["p"] / exact.groupby("ano")["p"].transform("sum")
    got = jobs.heavy_hitter_routes(spark, odd).toPandas()
    merged = exact.merge(got, how="left", on=["ano", "aeroporto_origem_sigla", "aeroporto_destino_sigla"])
    assert merged[merged["share"] >= 0.005]["share_estimada"].notna().all()
    assert merged[merged["share"] < 0.004]["share_estimada"].isna().all()
    hit = merged[merged["share_estimada"].notna()]
    assert (abs(hit["share_estimada"] - hit["share"]) <= 0.001).all()


def _tiny_flights(spark, legs):
    """Made-up flight rows for a small network: (year, origin, destination, paid, departures)."""
    rows = []
    for ano, o, d, paid, dep in legs:
        v = dict.fromkeys(RAW_COLUMNS)
        v.update({"empresa_sigla": "X1", "ano": str(ano), "mes": "1", "aeroporto_de_origem_sigla": o,
                  "aeroporto_de_destino_sigla": d, "passageiros_pagos": str(paid), "decolagens": str(dep)})
        rows.append(tuple(v[c] for c in RAW_COLUMNS))
    return staging.stage_flights(spark.createDataFrame(rows, RAW_SCHEMA))


TINY = [
    (2020, "A", "B", 10, 1), (2020, "B", "C", 5, 1), (2020, "C", "A", 7, 1), (2020, "C", "D", 3, 1),
    (2020, "D", "E", 0, 1), (2020, "F", "G", 4, 1), (2020, "E", "E", 9, 1), (2020, "A", "C", 1, 0),
    (2021, "A", "B", 2, 1), (2021, "B", "A", 2, 1), (2021, "B", "C", 8, 2),
]


def test_pagerank_matches_dense_solution(spark):
    got = {(r["ano"], r["sigla"]): r["pagerank"] for r in network.airport_pagerank(_tiny_flights(spark, TINY)).collect()}
    for ano in (2020, 2021):
        edges = {}
        for a, o, d, paid, _ in TINY:
            if a == ano and o != d:
                edges[(o, d)] = edges.get((o, d), 0) + paid
        edges = {k: w for k, w in edges.items() if w > 0}
        nodes = sorted({n for e in edges for n in e})
        idx = {n: i for i, n in enumerate(nodes)}
        size = len(nodes)
        m = np.zeros((size, size))
        for (o, d), w in edges.items():
            m[idx[d], idx[o]] += w
        out = m.sum(axis=0)
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        a = np.eye(size) - 0.85 * (p + np.outer(np.full(size, 1 / size), (out == 0).astype(float)))
        x = np.linalg.solve(a, np.full(size, 0.15 / size))
        for n in nodes:
            assert got[(ano, n)] == pytest.approx(x[idx[n]], rel=1e-8)
        assert sum(v for (a_, _), v in got.items() if a_ == ano) == pytest.approx(1.0)


def test_components_triangles_and_hops_on_a_small_network(spark):
    flights = _tiny_flights(spark, TINY)
    comps = {(r["ano"], r["sigla"]): (r["componente"], r["tamanho"]) for r in network.network_components(flights).collect()}
    assert comps[(2020, "D")] == ("A", 5) and comps[(2020, "G")] == ("F", 2) and comps[(2021, "C")] == ("A", 3)
    tri = {r["ano"]: (r["ligacoes"], r["triangulos"]) for r in network.triangle_routes(flights).collect()}
    assert tri == {2020: (6, 1), 2021: (2, 0)}
    hops = {(r["ano"], r["sigla"]): r["saltos"] for r in network.hops_from_airport(flights, "A").collect()}
    assert hops == {(2020, "A"): 0, (2020, "B"): 1, (2020, "C"): 2, (2020, "D"): 3, (2020, "E"): 4,
                    (2021, "A"): 0, (2021, "B"): 1, (2021, "C"): 2}
    stops = {(r["ano"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]): r["escalas"]
             for r in network.one_stop_connections(flights).collect()}
    assert stops[(2020, "A", "C")] == 1 and (2020, "C", "B") in stops and (2021, "A", "C") in stops
    assert (2020, "B", "A") in stops and (2021, "A", "A") not in stops


def test_carrier_network_counts_codes_exactly(spark, odd):
    flights = jobs.stage_flights(spark, odd)
    legs = carriers.flown_legs(flights).select("empresa_sigla", "ano", "aeroporto_origem_sigla", "aeroporto_destino_sigla").toPandas()
    got = {(r["empresa_sigla"], r["ano"]): (r["aeroportos"], r["rotas"]) for r in carriers.carrier_network_size(flights).collect()}
    for (c, a), g in legs.groupby(["empresa_sigla", "ano"]):
        airports = set(g["aeroporto_origem_sigla"]) | set(g["aeroporto_destino_sigla"])
        pairs = set(zip(g["aeroporto_origem_sigla"], g["aeroporto_destino_sigla"]))
        assert got[(c, a)] == (len(airports), len(pairs))
