"""Documents published as files in a named folder, and what is read back from them."""

import json
import os

import pytest

from aerolume import jobs
from aerolume.__main__ import main
from aerolume.plans import published, refresh
from tests.fixtures import golden_airports, golden_raw
from tests.support import tables_dir


def test_profile_of_documents_matches_a_plain_reading_of_the_files(spark, tmp_path):
    out = str(tmp_path / "site")
    for _ in range(2):  # a second run replaces the files and gives the same rows
        refresh.monthly_refresh(spark, golden_raw(spark), golden_airports(spark), out)
        docs = refresh.documents_dir(out)
        names = {f for f in os.listdir(docs) if not f.startswith(".")}
        assert names == {f"{n}.json" for n in ("rotas_mensal", "rotas_empresas", "mercado_mensal", "regional_mensal", "metadata")}
        assert all(os.path.isfile(os.path.join(docs, n)) for n in names)

        expected = {}
        for name in ("rotas_mensal", "rotas_empresas", "mercado_mensal", "regional_mensal"):
            with open(os.path.join(docs, f"{name}.json"), encoding="utf-8") as f:
                records = json.load(f)
            if name == "rotas_empresas":
                records = [carrier for listed in records.values() for carrier in listed]
            for field in records[0]:
                values = [r[field] for r in records]
                text = any(isinstance(v, str) for v in values)
                expected[name, field] = (len(records), values.count(None), None if text else sum(v or 0 for v in values))
        rows = published.document_profile(published.read_documents(spark, docs)).collect()
        got = {(r["documento"], r["campo"]): (r["registros"], r["nulos"], r["soma"]) for r in rows}
        assert got.keys() == expected.keys()
        for key, (count, nulls, total) in got.items():
            assert (count, nulls) == expected[key][:2]
            if total is not None:
                assert total == pytest.approx(expected[key][2])


def test_the_command_line_passes_options_to_jobs(spark, tmp_path):
    main(["monthly_refresh", tables_dir("sf0.001"), str(tmp_path / "manifest"), "--set", f"out_dir={tmp_path}/site"])
    assert os.path.isfile(tmp_path / "site" / "documents" / "mercado_mensal.json")
    mix = jobs.route_carrier_mix(spark, tables_dir("sf0.001"))
    carrier = mix.where("sigla IS NOT NULL").agg({"sigla": "max"}).first()[0]
    main(["routes_for_carrier", tables_dir("sf0.001"), str(tmp_path / "routes"), "--set", f"carrier={carrier}"])
    listed = {(r["ano"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]) for r in mix.where(mix["sigla"] == carrier).collect()}
    rows = spark.read.parquet(str(tmp_path / "routes")).collect()
    assert {(r["ano"], r["aeroporto_origem_sigla"], r["aeroporto_destino_sigla"]) for r in rows} == listed != set()
