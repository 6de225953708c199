"""Publishing and loading: strict JSON documents, the text snapshot round trip, the refresh."""

import glob
import json
import os

import pytest

from aerolume.operators import sanitize_non_finite
from aerolume.plans.refresh import monthly_refresh
from aerolume.schema import RAW_COLUMNS, RAW_SCHEMA
from aerolume.sources import (
    TableFolder,
    load_raw_snapshot,
    read_raw_csv,
    write_json_document,
    write_json_keyed,
    write_json_records,
    write_raw_csv,
)
from tests.fixtures import golden_airports, golden_raw
from tests.support import assert_same_rows, spark_pandas, tables_dir


def _strict(text):
    def reject(token):
        raise ValueError(f"non-standard JSON number {token}")
    return json.loads(text, parse_constant=reject)


def _read_text(path):
    """A document's one file, or the part files of a folder."""
    parts = sorted(glob.glob(os.path.join(path, "part-*"))) if os.path.isdir(path) else [path]
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_json_records_strict_with_nulls_and_accents(spark, tmp_path):
    # Made-up names and figures.
    df = spark.createDataFrame([("São Paulo", float("nan"), None, 2), ("Açaí", float("inf"), "x", 1)],
                               "nome string, v double, s string, k int")
    out = str(tmp_path / "doc.json")
    write_json_records(sanitize_non_finite(df), out, order_by=["k"], single_document=True)
    text = _read_text(out)
    doc = _strict(text)
    assert [d["k"] for d in doc] == [1, 2]
    assert doc[0] == {"nome": "Açaí", "v": None, "s": "x", "k": 1}
    assert doc[1]["s"] is None and "São Paulo" in text


def test_json_lines_and_keyed_object(spark, tmp_path):
    # Made-up route keys and carrier lists.
    df = spark.createDataFrame([("2019|A|B", [("AA", 0.5)]), ("2019|B|A", [("BB", None)])],
                               "chave string, empresas array<struct<sigla:string,pct:double>>")
    one = str(tmp_path / "one.json")
    write_json_keyed(df, "chave", "empresas", one, single_document=True)
    assert _strict(_read_text(one)) == {"2019|A|B": [{"sigla": "AA", "pct": 0.5}],
                                        "2019|B|A": [{"sigla": "BB", "pct": None}]}
    lines = str(tmp_path / "lines.json")
    write_json_keyed(df, "chave", "empresas", lines)
    parsed = [_strict(line) for line in _read_text(lines).splitlines()]
    assert sorted(list(p)[0] for p in parsed) == ["2019|A|B", "2019|B|A"]
    meta = str(tmp_path / "meta.json")
    write_json_document(spark.createDataFrame([("2026-01-01T00:00:00.000000+00:00",)], "atualizado_em string"), meta)
    assert _strict(_read_text(meta)) == {"atualizado_em": "2026-01-01T00:00:00.000000+00:00"}


def test_text_snapshot_round_trip_keeps_nulls_blanks_and_headers(spark, tmp_path):
    # Made-up raw rows: NULL, empty and blank text must all survive.
    rows = []
    for i, val in enumerate([None, "", " ", "\tSP ", "NÃO REGULAR", "ANO"]):
        v = {c: val for c in RAW_COLUMNS}
        v["ano"] = "ANO" if val == "ANO" else "2020"
        v["empresa_sigla"] = f"C{i}"
        rows.append(tuple(v[c] for c in RAW_COLUMNS))
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    text = str(tmp_path / "csv")
    write_raw_csv(df, text)
    back = read_raw_csv(spark, text)
    assert_same_rows(spark_pandas(back), spark_pandas(df))
    stored = str(tmp_path / "stored")
    load_raw_snapshot(back, stored)
    again = load_raw_snapshot(read_raw_csv(spark, text), stored)
    assert again.count() == len(rows)
    assert_same_rows(spark_pandas(again), spark_pandas(df))


def test_monthly_refresh_publishes_strict_documents(spark, tmp_path):
    out = str(tmp_path / "refresh")
    manifest = {r["documento"]: (r["registros"], r["atualizado_em"])
                for r in monthly_refresh(spark, golden_raw(spark), golden_airports(spark), out).collect()}
    assert {k: v[0] for k, v in manifest.items()} == {
        "rotas_mensal": 5, "rotas_empresas": 4, "mercado_mensal": 7, "regional_mensal": 4,
    }
    stamps = {v[1] for v in manifest.values()}
    assert len(stamps) == 1 and stamps.pop().endswith("+00:00")
    docs = os.path.join(out, "documents")
    routes = _strict(_read_text(os.path.join(docs, "rotas_mensal.json")))
    carriers = _strict(_read_text(os.path.join(docs, "rotas_empresas.json")))
    meta = _strict(_read_text(os.path.join(docs, "metadata.json")))
    assert len(routes) == 5 and set(carriers) == {"2019|SBGR|SBRJ", "2019|SBRJ|SBGR", "2019|KMIA|SBGR", "2020|SBGR|ZZZZ"}
    assert carriers["2019|SBGR|SBRJ"][0] == {"sigla": "AA", "nome": "Empresa AA", "passageiros_pagos": 200, "pct": 0.8}
    assert meta["atualizado_em"] == manifest["rotas_mensal"][1]
    market = _strict(_read_text(os.path.join(docs, "mercado_mensal.json")))
    assert len(market) == 7


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_monthly_refresh_counts_match_the_jobs(spark, tmp_path, scale):
    from aerolume import jobs

    folder = tables_dir(scale)
    t = TableFolder(spark, folder)
    manifest = {r["documento"]: r["registros"] for r in monthly_refresh(spark, t.raw(), t.airports(), str(tmp_path / "r")).collect()}
    assert manifest["rotas_mensal"] == jobs.top_routes(spark, folder).count()
    assert manifest["rotas_empresas"] == jobs.route_carrier_mix(spark, folder).select("chave").distinct().count()
    assert manifest["mercado_mensal"] == jobs.market_monthly(spark, folder).count()
    assert manifest["regional_mensal"] == jobs.regional_monthly(spark, folder).count()


def test_airport_csv_keeps_first_complete_record_across_splits(spark, tmp_path):
    from aerolume.plans.reports import airport_coords
    from aerolume.sources import read_airports_csv

    # Made-up directory: each code appears three times; the first line has no
    # latitude, the second is the wanted record, the third was moved later.
    lines = ["id,ident,type,latitude_deg,longitude_deg"]
    n = 400
    for i in range(n):
        lines.append(f"{i},C{i:04d},small_airport,NA,{i}.0")
    for i in range(n):
        lines.append(f"{n + i},C{i:04d},small_airport,{i}.5,{i}.25")
    for i in range(n):
        lines.append(f"{2 * n + i},C{i:04d},closed,99.0,99.0")
    path = tmp_path / "airports.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        airports = read_airports_csv(spark, str(path))
        assert airports.rdd.getNumPartitions() > 5
        got = {r["ident"]: (r["latitude_deg"], r["longitude_deg"])
               for r in airport_coords(airports, order="file_order").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == n
    assert all(got[f"C{i:04d}"] == (i + 0.5, i + 0.25) for i in range(n))


def test_json_lines_sorted_and_counted_once(spark, tmp_path):
    # Made-up keys, some NULL.
    df = spark.createDataFrame([(i % 7 if i % 5 else None, i) for i in range(200)], "k int, v int").repartition(4)
    out = str(tmp_path / "lines")
    assert write_json_records(df, out, order_by=["k", "v"]) == 200
    rows = [_strict(line) for line in _read_text(out).splitlines()]
    keys = [(r["k"] is None, r["k"] if r["k"] is not None else 0, r["v"]) for r in rows]
    assert len(rows) == 200 and keys == sorted(keys)


def test_monthly_refresh_json_lines_form(spark, tmp_path):
    out = str(tmp_path / "refresh_lines")
    manifest = {r["documento"]: r["registros"] for r in monthly_refresh(
        spark, golden_raw(spark), golden_airports(spark), out, single_document=False).collect()}
    assert manifest == {"rotas_mensal": 5, "rotas_empresas": 4, "mercado_mensal": 7, "regional_mensal": 4}
    docs = os.path.join(out, "documents")
    routes = [_strict(line) for line in _read_text(os.path.join(docs, "rotas_mensal.json")).splitlines()]
    carriers = [_strict(line) for line in _read_text(os.path.join(docs, "rotas_empresas.json")).splitlines()]
    assert len(routes) == 5 and len(carriers) == 4 and all(len(c) == 1 for c in carriers)
