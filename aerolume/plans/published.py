"""Reading the published dashboard documents back, and profiling every field."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolume.plans import marts, reports
from aerolume.plans.refresh import CARRIERS_DOCUMENT, MARKET_DOCUMENT, REGIONAL_DOCUMENT, ROUTES_DOCUMENT
from aerolume.schema import FLIGHT_SCHEMA

COORDINATES = "ident string, latitude_deg double, longitude_deg double"


def read_documents(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The records of the four data documents in ``folder``, by document name.

    The carrier lists give one record per listed carrier.  Types are those of
    the tables that the documents were written from.
    """
    flights = spark.createDataFrame([], FLIGHT_SCHEMA)
    routes = marts.route_monthly(flights)
    records = {
        ROUTES_DOCUMENT: reports.top_routes(reports.annual_routes(routes), spark.createDataFrame([], COORDINATES)),
        MARKET_DOCUMENT: marts.market_monthly(flights),
        REGIONAL_DOCUMENT: reports.regional_monthly(routes),
    }
    path = {name: os.path.join(folder, f"{name}.json") for name in (*records, CARRIERS_DOCUMENT)}
    read = {name: spark.read.schema(df.schema).json(path[name], multiLine=True, mode="FAILFAST") for name, df in records.items()}
    lists = reports.nested_carrier_mix(reports.route_carrier_mix(flights, records[ROUTES_DOCUMENT])).schema["empresas"].dataType
    whole = spark.read.text(path[CARRIERS_DOCUMENT], wholetext=True)
    by_route = F.from_json("value", T.MapType(T.StringType(), lists), {"mode": "FAILFAST"})
    carriers = whole.select(F.explode(by_route).alias("chave", "empresas")).select(F.explode("empresas").alias("e"))
    return read | {CARRIERS_DOCUMENT: carriers.select("e.*")}


def _field_profile(field: T.StructField) -> Column:
    column = F.col(field.name)
    total = F.coalesce(F.sum(column.cast("double")), F.lit(0.0)) if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
    return F.struct(
        F.lit(field.name).alias("campo"), F.count(F.lit(1)).alias("registros"),
        F.count(F.when(column.isNull(), 1)).alias("nulos"), total.alias("soma"),
    )


def document_profile(documents: dict[str, DataFrame]) -> DataFrame:
    """One row per document and field: its records, how many lack a value, and the sum of a numeric field."""
    profiles = [
        df.agg(F.array(*[_field_profile(f) for f in df.schema.fields]).alias("fields")).select(
            F.lit(name).alias("documento"), F.inline("fields")
        )
        for name, df in documents.items()
    ]
    out = profiles[0]
    for profile in profiles[1:]:
        out = out.unionByName(profile)
    return out
