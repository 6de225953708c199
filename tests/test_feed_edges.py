"""Deliveries split over files, equal arrival times, and raw values at the edge of what parses; all rows are made up."""

import os
import re
from aerolume.functions import parse_decimal, parse_integer
from aerolume.schema import RAW_COLUMNS
from aerolume.sources import read_airports_csv, read_raw_csv
from aerolume.sources.raw_csv import write_raw_csv


def test_numbers_before_a_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("2019\n", "1.5\n"), ("2019", "1.5")], "i string, d string")
    assert [tuple(r) for r in df.select(parse_integer("i"), parse_decimal("d")).collect()] == [(None, None), (2019, 1.5)]


def test_line_breaks_inside_values_survive_the_text_file(spark, tmp_path):
    row = dict.fromkeys(RAW_COLUMNS) | {"empresa_nome": "two\nlines", "ano": "2020", "mes": "1"}
    raw = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS)] * 2, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    write_raw_csv(raw, str(tmp_path / "raw"))
    assert [r.asDict() for r in read_raw_csv(spark, str(tmp_path / "raw")).collect()] == [row] * 2


def test_missing_airport_codes_are_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ident,name\nNA,x\nSBGR,NULL\n")
    rows = read_airports_csv(spark, str(tmp_path / "a.csv")).orderBy("file_order").collect()
    assert [(r["ident"], r["name"]) for r in rows] == [(None, "x"), ("SBGR", None)]
