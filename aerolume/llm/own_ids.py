"""Documents without an id, or with one that others have too, handled like all the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import sent_if_small, stored

# Ids made here lie above this; given ones are taken to lie below.
MADE_IDS = 1 << 62


def spare_name(df: DataFrame) -> str:
    """A name that no column has."""
    return max(df.columns, key=len) + "_"


def by_own_id(documents: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the documents while each has a ``doc_id`` of its own.

    An integer id that only one row has stays.  Other rows get one made from id
    and text, so it is the same wherever the row is read again; rows equal in
    both share it.  ``step`` must pass on all columns; afterwards every row has
    the id it came with.
    """
    given, hit = spare_name(documents), spare_name(documents) + "_"
    repeated = documents.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(repeated.select("doc_id", F.lit(True).alias(hit)))
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(MADE_IDS - 1)).bitwiseOR(F.lit(MADE_IDS))
    own = F.when(F.col("doc_id").isNull() | F.col(hit).isNotNull(), made).otherwise(F.col("doc_id").cast("bigint"))
    named = documents.join(sent_if_small(repeated), "doc_id", "left").withColumn(given, F.col("doc_id")).withColumn("doc_id", own).drop(hit)
    return step(named).select(*[F.col(given).alias(c) if c == "doc_id" else F.col(c) for c in documents.columns])


def one_of_each_made_id(documents: DataFrame) -> DataFrame:
    """Within ``by_own_id``: rows that repeat both id and text come once."""
    made = F.col("doc_id") >= MADE_IDS
    return documents.where(~made).unionByName(documents.where(made).dropDuplicates(["doc_id"]))
