"""Plan shape: built-in expressions only, no cartesian products, pushed-down scans, per-task top-k."""

import contextlib
import io

import pytest

from aerolume import jobs
from tests.support import tables_dir

BATCH_JOBS = [
    "stage_flights", "route_monthly", "market_monthly", "airport_coords", "annual_routes", "top_routes",
    "route_carrier_mix", "regional_monthly", "passengers_by_region", "routes_for_carrier", "quarantine_invalid_rows",
    "stage_flights_distinct", "cast_failure_report", "duplicate_row_summary", "natural_key_conflicts",
    "carrier_name_changes", "airport_attribute_conflicts", "unknown_airports", "impossible_figures",
    "route_year_carriers", "airport_monthly_traffic", "busiest_month_per_airport", "top_airports_per_year",
    "state_flow_matrix", "international_by_country", "traffic_cube", "national_monthly_series",
    "cargo_monthly_by_airport", "undirected_airport_pairs", "route_distance_check", "recovery_vs_2019",
    "carrier_network_size", "approx_routes_per_carrier", "top_routes_by_carrier", "carrier_market_share",
    "market_concentration", "route_concentration", "carrier_efficiency", "top_cargo_carriers",
    "carrier_yoy_growth", "regional_monthly_by_carrier", "route_yoy_growth", "route_trailing_12m",
    "route_seasonality", "route_service_span", "route_service_runs", "route_entries_exits",
    "top_route_rank_movement", "route_month_outliers", "heavy_hitter_routes", "approx_load_factor_percentiles",
    "triangle_routes", "one_stop_connections", "feed_file_audit", "feed_reissue_changes",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian_operators(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_top_routes_limits_each_year_before_the_shuffle(spark):
    text = plan(jobs.top_routes(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.market_monthly(spark, tables_dir("sf0.001")))
    read = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert read and all("bagagem_kg" not in line and "aeroporto_de_destino_nome" not in line for line in read)


def test_route_filter_reaches_the_scan(spark):
    text = plan(jobs.route_monthly(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(aeroporto_de_origem_sigla)" in text or "Not(EqualTo(aeroporto_de_origem_sigla,))" in text


def test_carrier_mix_filters_flights_with_a_broadcast_semi_join(spark):
    text = plan(jobs.route_carrier_mix(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_rank_movement_never_windows_a_whole_year(spark):
    text = plan(jobs.top_route_rank_movement(spark, tables_dir("sf0.001")))
    windows = [line for line in text.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))]
    assert "WindowGroupLimit" in text
    assert all("row_number()" in line for line in windows)


def test_connections_are_counted_where_their_legs_meet(spark):
    text = plan(jobs.one_stop_connections(spark, tables_dir("sf0.001"))).split("== Physical Plan ==")[1]
    assert "Exchange" not in text[:text.index("Generate")]
