"""Each operator applied to the tables of a folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolume.llm.decontamination import benchmark_matches
from aerolume.llm.fingerprints import fingerprint_groups
from aerolume.llm.language import identify_languages
from aerolume.llm.language_model import text_scores
from aerolume.llm.licences import licence_matches
from aerolume.llm.near_duplicates import near_duplicate_groups
from aerolume.llm.packing import packed_pieces, packed_sequences
from aerolume.llm.quality import quality_verdicts
from aerolume.llm.secrets import find_secrets
from aerolume.llm.toxicity import toxicity_scores
from aerolume.llm.url_filters import ALLOW, BLOCK, url_verdicts
from aerolume.llm.vector_codes import compress_vectors

URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed part number of each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that people marked as good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers and names."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by its aliases."""
    return url_verdicts(_table(spark, folder, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's probability by the language model; part 2 of 7 is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scores = text_scores(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sequence_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences that all documents fill."""
    return packed_sequences(packed_pieces(_table(spark, folder, "documents")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is good enough to train on."""
    return quality_verdicts(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licence_matches(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's languages; part 2 of 4 is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string that looks like a secret, and whether it is taken for one."""
    return find_secrets(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; part 2 of 4 is held out of training."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, on four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 entries, with what the code leaves out."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and its group of near copies."""
    return fingerprint_groups(_table(spark, folder, "documents"), shingle_words=4)
