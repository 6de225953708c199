"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``traffic_raw.parquet`` (the raw statistics snapshot, all
text), ``traffic_feed.parquet`` (delivered monthly files) and
``airports.parquet`` (the airport directory).  Every job returns a lazy
DataFrame; jobs that must store tables or checkpoints do so under the
session's shared work folder (see ``aerolume.session.work_dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolume import streaming
from aerolume.plans import (
    carriers,
    emissions,
    feed,
    forecast,
    incremental,
    levels,
    marts,
    mergers,
    network,
    potential,
    published,
    quality,
    reconciliation,
    refresh,
    reports,
    routes,
    staging,
    star,
    traffic,
)
from aerolume.session import home_dir, run_dir
from aerolume.sources import TableFolder


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_flights(TableFolder(spark, tables_dir).raw())


def _route_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.route_monthly(_flights(spark, tables_dir))


def _coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_coords(TableFolder(spark, tables_dir).airports())


def _top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    annual = reports.annual_routes(_route_monthly(spark, tables_dir))
    return reports.top_routes(annual, _coords(spark, tables_dir))


def _carrier_mix(spark: SparkSession, tables_dir: str, top: DataFrame | None = None) -> DataFrame:
    top = top if top is not None else _top_routes(spark, tables_dir)
    return reports.route_carrier_mix(_flights(spark, tables_dir), top)


# --- Staging and marts ---------------------------------------------------------

def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 38-column flights, stored partitioned by year; returns the stored table.

    Rows whose year or month does not parse are dropped.
    """
    path = os.path.join(home_dir(spark, "stage_flights", tables_dir), "flights")
    staging.store_flights(_flights(spark, tables_dir), path)
    return incremental.read_flights(spark, path)


def route_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed route x month x nature with carrier count, totals and load factor."""
    return _route_monthly(spark, tables_dir)


def market_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier x month x nature departures, paying passengers, ASK and RPK."""
    return marts.market_monthly(_flights(spark, tables_dir))


# --- Dashboard reports ---------------------------------------------------------

def airport_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport code -> coordinates, first complete record per code."""
    return _coords(spark, tables_dir)


def annual_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route x year roll-up, zero-filled, before any cut."""
    return reports.annual_routes(_route_monthly(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's 150 busiest routes with coordinates for the map."""
    return _top_routes(spark, tables_dir)


def route_carrier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest carriers of each top route key, with shares."""
    return _carrier_mix(spark, tables_dir)


def regional_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin state x region x month roll-up of the monthly routes."""
    return reports.regional_monthly(_route_monthly(spark, tables_dir))


def passengers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total passengers per year and origin region."""
    return reports.passengers_by_region(reports.regional_monthly(_route_monthly(spark, tables_dir)))


def routes_for_carrier(spark: SparkSession, tables_dir: str, carrier: str | None = None) -> DataFrame:
    """Top routes that list the carrier with this code, or else the one that is on the most lists."""
    top = _top_routes(spark, tables_dir)
    mix = _carrier_mix(spark, tables_dir, top)
    return reports.routes_for_carrier(top, mix, carrier) if carrier else reports.routes_for_leading_carrier(top, mix)


# --- Data quality ----------------------------------------------------------------

def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that staging drops, with the reason, stored as their own table; returns it."""
    path = os.path.join(run_dir(spark, "quarantine_invalid_rows"), "quarantine")
    staging.quarantine_invalid_rows(TableFolder(spark, tables_dir).raw()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_flights_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights with exact repeated raw rows collapsed."""
    return staging.stage_flights_distinct(TableFolder(spark, tables_dir).raw())


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric raw column: valid, blank, unparseable and non-finite counts."""
    return quality.cast_failure_report(TableFolder(spark, tables_dir).raw())


def duplicate_row_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repetition in the raw snapshot."""
    return quality.duplicate_row_summary(TableFolder(spark, tables_dir).raw())


def natural_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics that share their natural key but disagree."""
    return quality.natural_key_conflicts(_flights(spark, tables_dir))


def carrier_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes reported under more than one name."""
    return quality.carrier_name_changes(_flights(spark, tables_dir))


def airport_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes whose attributes vary across rows."""
    return quality.airport_attribute_conflicts(_flights(spark, tables_dir))


def unknown_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route endpoint codes without coordinates, with traffic affected."""
    return quality.unknown_airports(_route_monthly(spark, tables_dir), _coords(spark, tables_dir))


def impossible_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose figures cannot all be true."""
    return quality.impossible_figures(_flights(spark, tables_dir))


def route_year_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct carriers per directed pair and year."""
    return quality.route_year_carriers(_flights(spark, tables_dir))


# --- Traffic -----------------------------------------------------------------------

def airport_monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers boarded and landed, departures and arrivals per airport and month."""
    return traffic.airport_monthly_traffic(_flights(spark, tables_dir))


def busiest_month_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak month per airport and year."""
    return traffic.busiest_month_per_airport(traffic.airport_monthly_traffic(_flights(spark, tables_dir)))


def top_airports_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's 20 busiest airports."""
    return traffic.top_airports_per_year(traffic.airport_monthly_traffic(_flights(spark, tables_dir)))


def state_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly state-to-state paying passengers and departures."""
    return traffic.state_flow_matrix(_flights(spark, tables_dir))


def international_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly international paying passengers to and from each foreign country."""
    return traffic.international_by_country(_flights(spark, tables_dir))


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers and departures with all subtotals over four dimensions."""
    return traffic.traffic_cube(_flights(spark, tables_dir))


def national_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly series per flight nature."""
    return traffic.national_monthly_series(_flights(spark, tables_dir))


def cargo_monthly_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly freight and mail loaded at each origin airport."""
    return traffic.cargo_monthly_by_airport(_flights(spark, tables_dir))


def undirected_airport_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly traffic per unordered airport pair."""
    return traffic.undirected_airport_pairs(_flights(spark, tables_dir))


def route_distance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported distance per departure against great-circle distance."""
    return traffic.route_distance_check(_flights(spark, tables_dir), _coords(spark, tables_dir))


def airport_pair_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport pair's yearly place and its number of carriers with at least 5% of its passengers."""
    return traffic.airport_pair_competition(_flights(spark, tables_dir))


def recovery_vs_2019(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly paying passengers from 2020 on relative to the same month of 2019."""
    return traffic.recovery_vs_2019(_flights(spark, tables_dir))


# --- Carriers ----------------------------------------------------------------------

def carrier_network_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airports and routes per carrier and year."""
    return carriers.carrier_network_size(_flights(spark, tables_dir))


def approx_routes_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per carrier and year."""
    return carriers.approx_routes_per_carrier(_flights(spark, tables_dir))


def top_routes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's ten busiest routes per year."""
    return carriers.top_routes_by_carrier(_flights(spark, tables_dir))


def carrier_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly carrier shares of paying passengers and RPK per nature."""
    return carriers.carrier_market_share(_flights(spark, tables_dir))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly HHI of carrier RPK per nature."""
    return carriers.market_concentration(_flights(spark, tables_dir))


def route_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier concentration per directed route and year."""
    return carriers.route_concentration(_flights(spark, tables_dir))


def carrier_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly operating ratios per carrier."""
    return carriers.carrier_efficiency(_flights(spark, tables_dir))


def top_cargo_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's ten largest cargo carriers."""
    return carriers.top_cargo_carriers(_flights(spark, tables_dir))


def carrier_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in carrier RPK."""
    return carriers.carrier_yoy_growth(_flights(spark, tables_dir))


def regional_monthly_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional indicators split by carrier."""
    return carriers.regional_monthly_by_carrier(_flights(spark, tables_dir))


# --- Routes ------------------------------------------------------------------------

def route_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in paying passengers per directed pair."""
    return routes.route_yoy_growth(_flights(spark, tables_dir))


def route_trailing_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling twelve-month paying passengers per directed pair."""
    return routes.route_trailing_12m(_flights(spark, tables_dir))


def route_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month shares of each pair's paying passengers."""
    return routes.route_seasonality(_flights(spark, tables_dir))


def route_service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last served month of each pair."""
    return routes.route_service_span(_flights(spark, tables_dir))


def route_service_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of monthly service per pair."""
    return routes.route_service_runs(_flights(spark, tables_dir))


def route_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes opened, dropped and active per year."""
    return routes.route_entries_exits(_flights(spark, tables_dir))


def route_growth_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's yearly change in passengers by carriers that came, left and stayed."""
    return routes.route_growth_breakdown(_flights(spark, tables_dir))


def route_fare_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's yearly traffic on regular, non-regular and other flights."""
    return routes.route_fare_class_mix(_flights(spark, tables_dir))


def route_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's passengers against those expected from airport size and distance."""
    return potential.route_potential(_flights(spark, tables_dir), _coords(spark, tables_dir))


def top_route_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-year rank of each year's top routes."""
    return routes.top_route_rank_movement(reports.annual_routes(_route_monthly(spark, tables_dir)))


def route_month_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-months far from the pair's usual level."""
    return routes.route_month_outliers(_flights(spark, tables_dir))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with at least half a percent of a year's paying passengers."""
    return routes.heavy_hitter_routes(_flights(spark, tables_dir))


def approx_load_factor_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate load-factor percentiles of monthly routes per year."""
    return routes.approx_load_factor_percentiles(_route_monthly(spark, tables_dir))


# --- Network -----------------------------------------------------------------------

def triangle_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pairs and triangles per year."""
    return network.triangle_routes(_flights(spark, tables_dir))


def one_stop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs reachable with one connection but no direct leg."""
    return network.one_stop_connections(_flights(spark, tables_dir))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly weighted PageRank of airports."""
    return network.airport_pagerank(_flights(spark, tables_dir))


def network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of each year's network."""
    return network.network_components(_flights(spark, tables_dir))


def airport_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose closure would cut others off, per year."""
    return network.airport_closure_impact(_flights(spark, tables_dir))


def hops_from_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin airport to every airport, per year."""
    flights = _flights(spark, tables_dir)
    return network.hops_from_airport(flights, network.busiest_origin(flights))


# --- Feed ---------------------------------------------------------------------------

# As a pattern, the path finds the table's files whether it is one file or a folder of parts.
FEED_FILES = "traffic_feed.parque[t]"


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.read_feed_stream(spark, os.path.join(tables_dir, FEED_FILES))


def feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered row exactly once (checkpointed file sink); returns the landing table."""
    tables = streaming.FeedTables(run_dir(spark, "feed_landing"))
    streaming.land(_feed_stream(spark, tables_dir), tables).awaitTermination()
    return streaming.read_landing(spark, tables)


def feed_latest_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming upsert of each month's latest delivery; returns the stored table."""
    tables = streaming.FeedTables(run_dir(spark, "feed_latest_issue"))
    streaming.run_latest_issue(_feed_stream(spark, tables_dir), tables, with_route_monthly=False).awaitTermination()
    return streaming.read_latest_issue(spark, tables)


def feed_route_monthly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly route aggregate kept current as deliveries arrive; returns the stored aggregate."""
    tables = streaming.FeedTables(run_dir(spark, "feed_route_monthly_stream"))
    streaming.run_latest_issue(_feed_stream(spark, tables_dir), tables, with_route_monthly=True).awaitTermination()
    return streaming.read_route_monthly(spark, tables)


def feed_monthly_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of the latest delivery received within 45 days of the month's end."""
    tables = streaming.FeedTables(run_dir(spark, "feed_monthly_on_time"))
    streaming.run_delivery_summaries(_feed_stream(spark, tables_dir), tables).awaitTermination()
    streaming.run_monthly_on_time(spark, tables).awaitTermination()
    return streaming.read_monthly_on_time(spark, tables)


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit line per delivered file."""
    return feed.feed_file_audit(TableFolder(spark, tables_dir).feed())


def feed_reissue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reissued months changed, per route and carrier."""
    return feed.feed_reissue_changes(TableFolder(spark, tables_dir).feed())


def feed_verified_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let only deliveries with their full declared row count replace months; returns the check of each delivery."""
    tables = streaming.FeedTables(run_dir(spark, "feed_verified_load"))
    manifest = TableFolder(spark, tables_dir).table("traffic_manifest")
    streaming.run_verified_load(_feed_stream(spark, tables_dir), tables, manifest).awaitTermination()
    return streaming.delivery_report(spark, tables, manifest)


def publication_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every monthly publication showed of each month, and its revision since the one before."""
    return feed.publication_vintages(TableFolder(spark, tables_dir).feed())


def merge_feed_into_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot's flights, then replace the months the feed reissued."""
    tables = TableFolder(spark, tables_dir)
    flights_path = os.path.join(home_dir(spark, "merge_feed_into_flights", tables_dir), "flights")
    staging.store_flights(staging.stage_flights(tables.raw()), flights_path, by_month=True)
    incremental.merge_feed_months(feed.latest_issue(tables.feed()), flights_path)
    return incremental.read_flights(spark, flights_path)


def refresh_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights and their monthly route aggregate, merge the feed, refresh changed months only."""
    tables = TableFolder(spark, tables_dir)
    root = home_dir(spark, "refresh_changed_months", tables_dir)
    flights_path = os.path.join(root, "flights")
    aggregate_path = os.path.join(root, "route_monthly")
    staging.store_flights(staging.stage_flights(tables.raw()), flights_path, by_month=True)
    incremental.store_by_month(marts.route_monthly(incremental.read_flights(spark, flights_path)), aggregate_path)
    months = incremental.merge_feed_months(feed.latest_issue(tables.feed()), flights_path)
    incremental.refresh_route_monthly(spark, flights_path, aggregate_path, months)
    return incremental.read_route_monthly(spark, aggregate_path)


# --- Monthly refresh ------------------------------------------------------------------

def monthly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage, aggregate and publish the dashboard documents; returns the record-count manifest.

    The documents are files such as ``<out_dir>/documents/rotas_mensal.json``.
    Without ``out_dir`` they go to a lasting folder of their own under the
    shared work folder.
    """
    tables = TableFolder(spark, tables_dir)
    return refresh.monthly_refresh(spark, tables.raw(), tables.airports(), out_dir or home_dir(spark, "monthly_refresh", tables_dir))


def published_document_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the dashboard documents, read the files back and profile every field."""
    out_dir = out_dir or home_dir(spark, "published_document_profile", tables_dir)
    monthly_refresh(spark, tables_dir, out_dir)
    return published.document_profile(published.read_documents(spark, refresh.documents_dir(out_dir)))


# --- Tables for SQL and for other tools ------------------------------------------------

def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed flights and the marts under names for SQL; returns what each view leaves out by month."""
    reconciliation.publish_tables(spark, TableFolder(spark, tables_dir).raw(), home_dir(spark, "mart_reconciliation", tables_dir))
    return reconciliation.mart_reconciliation(spark)


def star_schema_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store carrier and airport dimensions with every renaming, and facts that refer to them; returns the dimensions."""
    return star.load_star_schema(spark, _flights(spark, tables_dir), out_dir or home_dir(spark, "star_schema_load", tables_dir))


# --- Forecast -------------------------------------------------------------------------

def route_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next twelve months of paying passengers for the latest year's top airport pairs."""
    flights = _flights(spark, tables_dir)
    return forecast.route_demand_forecast(flights, _top_routes(spark, tables_dir))


# --- Emissions, mergers and traffic levels -----------------------------------------

def emissions_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel and CO2 per year, nature and origin state, gaps in the reported fuel estimated."""
    return emissions.emissions_inventory(_flights(spark, tables_dir))


def carrier_merger_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a merger of any two carriers would do to competition on their common routes."""
    return mergers.carrier_merger_effects(_flights(spark, tables_dir))


def airport_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each airport's traffic settled at a new level, and how far it moved."""
    return levels.airport_level_shifts(traffic.airport_monthly_traffic(_flights(spark, tables_dir)))


# --- Further dashboard views --------------------------------------------------------

def regional_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin state and region rolled up to the year."""
    return reports.regional_annual(_route_monthly(spark, tables_dir))


def carrier_monthly_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier monthly load factor and its change from a year before."""
    return reports.carrier_monthly_load_factor(marts.market_monthly(_flights(spark, tables_dir)))
