"""The monthly refresh: stage, aggregate and publish the dashboard documents.

Shared results are stored once and read back (the typed flights, the
monthly route mart and the top routes), so each later step starts from a
short plan instead of recomputing from the raw text.  Documents are written
one by one, each replacing its previous version, and the metadata document
with the run's start time is written last, as the mark of a complete run (it
holds null while a run is under way or was stopped); a rerun after a stop
rewrites every output.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolume.operators import sanitize_non_finite
from aerolume.plans import marts, reports, staging
from aerolume.plans.incremental import read_flights, read_route_monthly
from aerolume.schema import MARKET_KEYS, REGION_KEYS, ROUTE_DIMS
from aerolume.sources.json_sink import write_json_document, write_json_keyed, write_json_records

# Published document names, as the dashboard fetches them.
ROUTES_DOCUMENT = "rotas_mensal"
CARRIERS_DOCUMENT = "rotas_empresas"
MARKET_DOCUMENT = "mercado_mensal"
REGIONAL_DOCUMENT = "regional_mensal"
METADATA_DOCUMENT = "metadata"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("documento", T.StringType(), False),
    T.StructField("registros", T.LongType(), False),
    T.StructField("atualizado_em", T.StringType(), False),
])


def iso_utc_text(instant: datetime) -> str:
    """An instant as ISO-8601 UTC text with microseconds and '+00:00'."""
    return instant.astimezone(timezone.utc).isoformat(timespec="microseconds")


def documents_dir(out_dir: str) -> str:
    """Where a refresh into ``out_dir`` publishes its documents."""
    return os.path.join(out_dir, "documents")


def monthly_refresh(spark: SparkSession, raw: DataFrame, airports: DataFrame, out_dir: str,
                    started: datetime | None = None, single_document: bool = True,
                    airport_order: str = "line_no") -> DataFrame:
    """Run the whole refresh into ``out_dir`` and return the manifest of record counts.

    Writes ``flights`` (the typed table, partitioned by year),
    ``route_monthly`` and ``top_routes`` (stored intermediates) and the
    JSON documents under ``documents/``: the annual top routes, the carrier
    lists keyed by 'ano|origem|destino', the market and the regional series,
    and the metadata.  Non-finite numbers are written as null.  All four
    data documents are bounded by the domain (top-n routes, months by
    carriers or states), so by default each is one JSON file as the
    dashboard expects; ``single_document=False`` writes JSON Lines instead.
    ``airport_order`` names the airport column giving file order (``line_no``
    in the stored directory, ``file_order`` from ``read_airports_csv``).
    """
    started = started or datetime.now(timezone.utc)
    stamp = iso_utc_text(started)
    docs = documents_dir(out_dir)

    # The mark of an earlier complete run goes first, so that a stopped run leaves none.
    mark = os.path.join(docs, f"{METADATA_DOCUMENT}.json")
    write_json_document(spark.range(1).select(F.lit(None).cast("string").alias("atualizado_em")), mark)

    flights_path = os.path.join(out_dir, "flights")
    staging.store_flights(staging.stage_flights(raw), flights_path)
    flights = read_flights(spark, flights_path)

    route_path = os.path.join(out_dir, "route_monthly")
    marts.route_monthly(flights).write.mode("overwrite").parquet(route_path)
    route_monthly = read_route_monthly(spark, route_path)

    top_path = os.path.join(out_dir, "top_routes")
    coords = reports.airport_coords(airports, order=airport_order)
    reports.top_routes(reports.annual_routes(route_monthly), coords).write.mode("overwrite").parquet(top_path)
    top = spark.read.parquet(top_path)

    # The four documents only read the stored tables, so they are written as
    # concurrent Spark jobs; the metadata document follows once all are done.
    def publish(name, df, write):
        return name, write(df, os.path.join(docs, f"{name}.json"))

    documents = [
        (ROUTES_DOCUMENT, sanitize_non_finite(top),
         lambda d, p: write_json_records(d, p, list(ROUTE_DIMS), single_document)),
        (CARRIERS_DOCUMENT, sanitize_non_finite(reports.nested_carrier_mix(reports.route_carrier_mix(flights, top))),
         lambda d, p: write_json_keyed(d, "chave", "empresas", p, single_document)),
        (MARKET_DOCUMENT, sanitize_non_finite(marts.market_monthly(flights)),
         lambda d, p: write_json_records(d, p, list(MARKET_KEYS), single_document)),
        (REGIONAL_DOCUMENT, sanitize_non_finite(reports.regional_monthly(route_monthly)),
         lambda d, p: write_json_records(d, p, list(REGION_KEYS), single_document)),
    ]
    with ThreadPoolExecutor(max_workers=len(documents)) as pool:
        counts = dict(pool.map(lambda doc: publish(*doc), documents))

    manifest = spark.createDataFrame(
        [(name, counts[name], stamp) for name, _, _ in documents], MANIFEST_SCHEMA
    )
    write_json_document(spark.range(1).select(F.lit(stamp).alias("atualizado_em")), mark)
    return manifest
