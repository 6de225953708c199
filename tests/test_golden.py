"""Hand-computed results over the golden rows."""

import pytest

from aerolume.plans import marts, reports, staging
from tests.fixtures import golden_airports, golden_raw


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def flights(spark):
    return staging.stage_flights(golden_raw(spark)).cache()


@pytest.fixture(scope="module")
def route_month(flights):
    return marts.route_monthly(flights).cache()


def test_staging_drops_header_and_missing_month(flights):
    assert flights.count() == 9
    assert {r["ano"] for r in flights.collect()} == {2019, 2020}


def test_staging_trims_state_and_blanks_become_null(flights):
    states = {(r["aeroporto_origem_sigla"], r["aeroporto_origem_uf"]) for r in flights.collect()}
    assert ("SBGR", "SP") in states and ("KMIA", None) in states
    assert not any(uf is not None and uf != uf.strip() for _, uf in states)


def test_decimal_comma_is_null(flights):
    kmia = [r for r in flights.collect() if r["aeroporto_origem_sigla"] == "KMIA"][0]
    assert kmia["ask"] is None and kmia["rpk"] == 10.0


def test_route_monthly_values(route_month):
    got = {(r["ano"], r["mes"], r["natureza"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]):
           (r["qtd_empresas"], r["total_decolagens"], r["total_passageiros_pagos"], r["total_passageiros_gratis"],
            r["total_passageiros"], r["total_ask"], r["total_rpk"], r["load_factor"])
           for r in route_month.collect()}
    assert got == {
        (2019, 1, "DOM", "SBGR", "SBRJ"): (2, 3, 150, 10, 160, 2000.0, 1200.0, 0.6),
        (2019, 1, "DOM", "SBRJ", "SBGR"): (1, 3, 160, 0, 160, 2000.0, 1000.0, 0.5),
        (2019, 1, "INT", "KMIA", "SBGR"): (1, 1, 5, 0, 5, None, 10.0, None),
        (2019, 1, "INT", "SBGR", "SBRJ"): (1, 1, 30, 0, 30, 0.0, 10.0, None),
        (2019, 2, "DOM", "SBGR", "SBRJ"): (2, 2, 70, None, None, 500.0, 300.0, 0.6),
        (2020, 4, "DOM", "SBGR", "ZZZZ"): (1, 1, 0, 0, 0, 0.0, 0.0, None),
    }


def test_market_monthly_keeps_rows_without_airport(flights):
    got = {(r["ano"], r["mes"], r["natureza"], r["empresa_sigla"]):
           (r["total_decolagens"], r["total_passageiros_pagos"], r["total_ask"], r["total_rpk"])
           for r in marts.market_monthly(flights).collect()}
    assert got == {
        (2019, 1, "DOM", "AA"): (6, 269, 3100.0, 1850.0),
        (2019, 1, "DOM", "BB"): (1, 50, 1000.0, 400.0),
        (2019, 1, "INT", "AA"): (1, 30, 0.0, 10.0),
        (2019, 1, "INT", "BB"): (1, 5, None, 10.0),
        (2019, 2, "DOM", "AA"): (1, 70, 500.0, 300.0),
        (2019, 2, "DOM", "CC"): (1, None, None, None),
        (2020, 4, "DOM", "AA"): (1, 0, 0.0, 0.0),
    }


def test_annual_routes_null_month_total_adds_nothing(route_month):
    got = {(r["ano"], r["natureza"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]):
           (r["total_decolagens"], r["total_passageiros_pagos"], r["total_passageiros_gratis"],
            r["total_passageiros"], r["total_ask"], r["total_rpk"], r["load_factor"], r["total_carga_paga_kg"])
           for r in reports.annual_routes(route_month).collect()}
    assert got == {
        (2019, "DOM", "SBGR", "SBRJ"): (5, 220, 10, 160, 2500.0, 1500.0, 0.6, 0.0),
        (2019, "DOM", "SBRJ", "SBGR"): (3, 160, 0, 160, 2000.0, 1000.0, 0.5, 0.0),
        (2019, "INT", "SBGR", "SBRJ"): (1, 30, 0, 30, 0.0, 10.0, None, 0.0),
        (2019, "INT", "KMIA", "SBGR"): (1, 5, 0, 5, 0.0, 10.0, None, 0.0),
        (2020, "DOM", "SBGR", "ZZZZ"): (1, 0, 0, 0, 0.0, 0.0, None, 0.0),
    }


def test_airport_coords_first_complete_record(spark):
    got = {r["ident"]: (r["latitude_deg"], r["longitude_deg"]) for r in reports.airport_coords(golden_airports(spark)).collect()}
    assert got == {"SBGR": (-23.5, -46.5), "SBRJ": (-22.9, -43.2)}


def test_top_routes_ties_and_missing_coordinates(spark, route_month):
    top = reports.top_routes(reports.annual_routes(route_month), reports.airport_coords(golden_airports(spark)), n=3)
    got = {(r["ano"], r["natureza"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]):
           (r["origem_lat"], r["destino_lat"]) for r in top.collect()}
    assert got == {
        (2019, "DOM", "SBGR", "SBRJ"): (-23.5, -22.9),
        (2019, "DOM", "SBRJ", "SBGR"): (-22.9, -23.5),
        (2019, "INT", "SBGR", "SBRJ"): (-23.5, -22.9),
        (2020, "DOM", "SBGR", "ZZZZ"): (-23.5, None),
    }


@pytest.mark.parametrize("k", [5, 1])
def test_route_carrier_mix_counts_pair_once_and_share_uses_whole_route(spark, flights, route_month, k):
    top = reports.top_routes(reports.annual_routes(route_month), reports.airport_coords(golden_airports(spark)), n=3)
    mix = reports.route_carrier_mix(flights, top, k=k)
    got = rows(mix, "chave", "posicao", "sigla", "passageiros_pagos", "pct")
    expected = [
        ("2019|SBGR|SBRJ", 1, "AA", 200, 0.8),
        ("2019|SBGR|SBRJ", 2, "BB", 50, 0.2),
        ("2019|SBGR|SBRJ", 3, "CC", 0, None),
        ("2019|SBRJ|SBGR", 1, "AA", 160, 1.0),
        ("2020|SBGR|ZZZZ", 1, "AA", 0, None),
    ]
    assert got == sorted((e for e in expected if e[1] <= k), key=repr)


def test_regional_monthly(route_month):
    got = {(r["ano"], r["mes"], r["aeroporto_origem_uf"]):
           (r["total_decolagens"], r["total_passageiros_pagos"], r["total_passageiros_gratis"],
            r["total_passageiros"], r["total_ask"], r["total_rpk"], r["load_factor"])
           for r in reports.regional_monthly(route_month).collect()}
    assert got == {
        (2019, 1, "RJ"): (3, 160, 0, 160, 2000.0, 1000.0, 0.5),
        (2019, 1, "SP"): (4, 180, 10, 190, 2000.0, 1210.0, 0.605),
        (2019, 2, "SP"): (2, 70, 0, 0, 500.0, 300.0, 0.6),
        (2020, 4, "SP"): (1, 0, 0, 0, 0.0, 0.0, None),
    }


def test_routes_for_carrier_is_subset_of_top(spark, flights, route_month):
    top = reports.top_routes(reports.annual_routes(route_month), reports.airport_coords(golden_airports(spark)), n=3)
    mix = reports.route_carrier_mix(flights, top)
    bb = reports.routes_for_carrier(top, mix, "BB")
    assert rows(bb, "ano", "natureza", "aeroporto_origem_sigla") == sorted(
        [(2019, "DOM", "SBGR"), (2019, "INT", "SBGR")], key=repr)
    assert reports.routes_for_carrier(top, mix, "bb").count() == 0


def test_quarantine_reasons_and_month_thirteen_kept(spark):
    from aerolume.schema import RAW_COLUMNS, RAW_SCHEMA

    # Made-up periods: header line, missing year, blank month, year text, month 13.
    periods = [("ANO", "MES"), (None, "1"), ("2020", ""), ("ANO", "1"), ("2020", "13"), ("2020", " 1")]
    rows = []
    for ano, mes in periods:
        v = dict.fromkeys(RAW_COLUMNS)
        v.update({"ano": ano, "mes": mes, "empresa_sigla": "AA"})
        rows.append(tuple(v[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    reasons = {(r["ano"], r["mes"], r["motivo"]) for r in staging.quarantine_invalid_rows(raw).collect()}
    assert reasons == {
        ("ANO", "MES", "cabecalho"), (None, "1", "ano_invalido"), ("2020", "", "mes_invalido"),
        ("ANO", "1", "ano_invalido"), ("2020", " 1", "mes_invalido"),
    }
    kept = staging.stage_flights(raw).collect()
    assert [(r["ano"], r["mes"]) for r in kept] == [(2020, 13)]
    assert staging.stage_flights(raw).count() + staging.quarantine_invalid_rows(raw).count() == len(periods)
