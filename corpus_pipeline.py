"""From raw documents to packed training sequences, one stored stage after the other.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept; ``sf_dir`` holds the labels and the benchmark.  All stages but
the last return documents with their own columns.  Documents without an id, or
with an id that others share, are treated like all others; of rows that repeat
both id and text, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolume.llm.decontamination import without_benchmark
from aerolume.llm.near_duplicates import near_duplicate_groups
from aerolume.llm.own_ids import by_own_id, one_of_each_made_id
from aerolume.llm.packing import packed_pieces, sequence_texts
from aerolume.llm.quality import good_documents
from aerolume.llm.queries import trusted_documents
from aerolume.llm.secrets import without_secrets
from aerolume.llm.storage import sent_if_small, stored
from aerolume.session import run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones."""
    ids = stored(dropped.select("doc_id").distinct())
    return docs.join(sent_if_small(ids), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs, trusted_documents(spark, sf_dir))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies (five-word shingles, similarity 0.8)."""
    return by_own_id(docs, lambda d: one_of_each_made_id(_without(d, near_duplicate_groups(d).where("NOT kept"))))


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return by_own_id(docs, lambda d: without_benchmark(d, items))


def secrets_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    clean = by_own_id(docs, without_secrets)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts packed into sequences."""
    return sequence_texts(docs, packed_pieces(docs))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", not_in_benchmark),
    ("secret scans", secrets_removed),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read again."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
