"""The flights as a star schema: dimensions that keep every renaming, and facts that refer to them."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolume.functions import period_number
from aerolume.plans.staging import STAGE_FLIGHTS_SQL
from aerolume.schema import FLIGHT_COLUMNS

CARRIER, AIRPORT = "empresa", "aeroporto"
# Where the facts mention a member: the dimension, and the prefix of the code and name columns.
MENTIONS = ((CARRIER, "empresa"), (AIRPORT, "aeroporto_origem"), (AIRPORT, "aeroporto_destino"))
DIMENSION_COLUMNS = ("dimensao", "sigla", "nome", "inicio", "fim", "ocorrencias", "atual")


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Accents as single characters (Unicode NFC), for which Spark has no function."""
    return names.map(lambda s: unicodedata.normalize("NFC", s), na_action="ignore")


def _clean_name(name: Column) -> Column:
    return F.nullif(F.trim(F.regexp_replace(composed(name), r"(?U)\s+", " ")), F.lit(""))


def monthly_names(flights: DataFrame) -> DataFrame:
    """``dimensao, sigla, ano, mes, nome, n``: each member's mentions in a month and its most frequent name.

    Mentions are counted per raw name before names are cleaned, so only a
    small table goes through the cleaning.
    """
    mentions = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimensao"), F.col(f"{c}_sigla").alias("sigla"), F.col(f"{c}_nome").alias("nome")) for d, c in MENTIONS
    ]))
    raw = flights.select("ano", "mes", mentions.alias("m")).where("m.sigla != ''").groupBy(
        "m.dimensao", "m.sigla", "ano", "mes", "m.nome"
    ).agg(F.count(F.lit(1)).alias("n"))
    names = raw.withColumn("nome", _clean_name(F.col("nome"))).groupBy("dimensao", "sigla", "ano", "mes", "nome").agg(F.sum("n").alias("n"))
    most = F.min(F.when(F.col("nome").isNotNull(), F.struct((-F.col("n")).alias("less"), "nome")))
    return names.groupBy("dimensao", "sigla", "ano", "mes").agg(most["nome"].alias("nome"), F.sum("n").alias("n"))


def name_versions(flights: DataFrame) -> DataFrame:
    """One row per unbroken run of months in which a carrier or airport code kept its name.

    A month without a name continues the one before it, or takes the first
    that follows; months without mentions do not end a run.  ``inicio`` and
    ``fim`` are ano*100+mes, ``atual`` marks a member's last version.
    """
    member = Window.partitionBy("dimensao", "sigla").orderBy("ano", "mes")
    back, ahead = member.rowsBetween(Window.unboundedPreceding, 0), member.rowsBetween(0, Window.unboundedFollowing)
    named = monthly_names(flights).withColumn("nome", F.coalesce(
        F.last("nome", ignorenulls=True).over(back), F.first("nome", ignorenulls=True).over(ahead)
    ))
    changed = (~F.col("nome").eqNullSafe(F.lag("nome").over(member))).cast("int")
    runs = named.withColumn("changed", changed).withColumn("run", F.sum("changed").over(member))
    month = F.struct("ano", "mes", period_number("ano", "mes").alias("periodo"))
    versions = runs.groupBy("dimensao", "sigla", "nome", "run").agg(
        F.min(month)["periodo"].alias("inicio"), F.max(month)["periodo"].alias("fim"), F.sum("n").alias("ocorrencias")
    )
    last = F.max("run").over(Window.partitionBy("dimensao", "sigla"))
    return versions.withColumn("atual", F.col("run") == last).select(*DIMENSION_COLUMNS)


def version_key(code: Column | str, start: Column | str) -> Column:
    """How facts refer to a version: code and first month, such as 'AAA|201907'."""
    return F.concat_ws("|", code, start)


def facts(flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Every flights row once, its names replaced by references to the versions valid in its month.

    A row without a code has no reference there.
    """
    month = period_number("ano", "mes")
    for dimension, column in MENTIONS:
        valid = versions.where(F.col("dimensao") == dimension).select(
            F.col("sigla").alias("_code"), F.col("inicio").alias("_from"), F.col("fim").alias("_to"),
            version_key("sigla", "inicio").alias(f"{column}_versao"),
        )
        flights = flights.join(
            valid, (flights[f"{column}_sigla"] == valid["_code"]) & month.between(valid["_from"], valid["_to"]), "left"
        ).drop("_code", "_from", "_to")
    names = {f"{column}_nome" for _, column in MENTIONS}
    return flights.select(*[c for c in FLIGHT_COLUMNS if c not in names], *[f"{column}_versao" for _, column in MENTIONS])


def load_star_schema(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Store ``dim_empresa``, ``dim_aeroporto`` and ``fato_voos`` under ``out_dir``; returns both dimensions."""
    paths = {d: os.path.join(out_dir, f"dim_{d}") for d in (CARRIER, AIRPORT)}
    versions = name_versions(flights).persist()
    for dimension, path in paths.items():
        versions.where(F.col("dimensao") == dimension).coalesce(1).write.mode("overwrite").parquet(path)
    versions.unpersist()
    stored = spark.read.parquet(paths[CARRIER]).unionByName(spark.read.parquet(paths[AIRPORT]))
    facts(flights, stored).hint("rebalance", "ano").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "ano"
    ).parquet(os.path.join(out_dir, "fato_voos"))
    return stored


# --- Reference SQL (DuckDB) ----------------------------------------------------

# Both dimensions: every run of months in which a code kept its name.
NAME_VERSIONS_SQL = f"""
WITH flights AS ({STAGE_FLIGHTS_SQL}),
m AS (
  SELECT 'empresa' AS dimensao, empresa_sigla AS sigla, empresa_nome AS nome, ano, mes FROM flights
  UNION ALL SELECT 'aeroporto', aeroporto_origem_sigla, aeroporto_origem_nome, ano, mes FROM flights
  UNION ALL SELECT 'aeroporto', aeroporto_destino_sigla, aeroporto_destino_nome, ano, mes FROM flights
), c AS (
  SELECT dimensao, sigla, ano, mes, count(*) AS n,
    nullif(trim(regexp_replace(nfc_normalize(nome), '[\\s\\x0B\\x85\\pZ]+', ' ', 'g'), ' '), '') AS nome
  FROM m WHERE sigla <> '' GROUP BY ALL
), best AS (
  SELECT dimensao, sigla, ano, mes, nome FROM c WHERE nome IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dimensao, sigla, ano, mes ORDER BY n DESC, nome) = 1
), t AS (SELECT dimensao, sigla, ano, mes, CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY ALL),
f AS (
  SELECT t.*, coalesce(last_value(nome IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       first_value(nome IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS nome
  FROM t LEFT JOIN best USING (dimensao, sigla, ano, mes) WINDOW w AS (PARTITION BY dimensao, sigla ORDER BY ano, mes)
), g AS (
  SELECT *, CASE WHEN nome IS DISTINCT FROM lag(nome) OVER (PARTITION BY dimensao, sigla ORDER BY ano, mes) THEN 1 ELSE 0 END AS x FROM f
), r AS (SELECT *, sum(x) OVER (PARTITION BY dimensao, sigla ORDER BY ano, mes) AS run FROM g)
SELECT dimensao, sigla, nome, min(ano * 100 + mes) AS inicio, max(ano * 100 + mes) AS fim, CAST(sum(n) AS BIGINT) AS ocorrencias,
  run = max(run) OVER (PARTITION BY dimensao, sigla) AS atual
FROM r GROUP BY dimensao, sigla, nome, run
"""
