"""Quality rules: fixed counts per text, and a comparison with trusted text.

The comparison asks of every document whether its words and word pairs are
more like a trusted set of documents or like the corpus as a whole.  Both
sides are multinomials over hashed n-grams; the score is the log-likelihood
ratio per n-gram, so long and short texts are judged alike, and one threshold
decides every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.text import constant_array, hash_windows, let, spaced

SYMBOLS = "#*$%&|<>"
# Hash buckets of the n-gram counts, and the trusted documents used at most.
BUCKETS = 10_000
TRUSTED_DOCUMENTS = 50_000
# Occurrences added to both sides of every ratio.
PRIOR = 10.0
# Documents below this log-likelihood ratio (nats per n-gram) are rejected.
MIN_RATIO = -0.05
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _grams(hashes: Column) -> Column:
    """Buckets of the words and of the neighbouring word pairs."""
    pairs = hash_windows(hashes, 2)
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(spaced(text), " "), ""), lambda w: F.xxhash64(w))


def ngram_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, one array: each bucket's log ratio of trusted to raw frequency.

    ``trusted`` holds the ``doc_id`` of documents known to be good; at most
    ``TRUSTED_DOCUMENTS`` of them (those of smallest hash) form the target.
    The raw side counts every document.  ``PRIOR`` keeps rare buckets near 0.
    """
    chosen = (
        trusted.select("doc_id").dropna().distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("good", F.lit(1))
    )
    counts = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
        .select("good", F.explode(let(_word_hashes(F.col("text")), _grams)).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("target"))
    )
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").na.fill(0, ["raw", "target"])
    gathered = filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("cells"),
        F.sum("target").alias("targets"), F.sum("raw").alias("raws"),
    )
    # What the trusted share of a bucket would be if trusted text were like the rest; the document that is
    # being judged holds the n-gram itself, so that occurrence is left out.
    expected = lambda c: F.greatest(c["raw"] - 1, F.lit(0)) * F.col("targets") / F.greatest("raws", F.lit(1))
    return gathered.select(
        F.transform("cells", lambda c: F.log((c["target"] + PRIOR) / (expected(c) + PRIOR))).alias("ratios")
    )


def _covered(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more.

    Windows are sorted by hash, so equal ones become neighbours; the positions
    of those, in order, each add the words that the one before left uncovered.
    """
    def repeated(pairs: Column) -> Column:
        last = F.size(pairs) - 1
        hit = F.filter(
            F.sequence(F.lit(0), last),
            lambda i: ((i > 0) & (pairs[F.greatest(i - 1, F.lit(0))]["h"] == pairs[i]["h"]))
            | ((i < last) & (pairs[F.least(i + 1, last)]["h"] == pairs[i]["h"])),
        )
        return F.sort_array(F.transform(hit, lambda i: pairs[i]["p"]))

    def total(at: Column) -> Column:
        gaps = F.transform(
            F.sequence(F.lit(1), F.size(at) - 1), lambda i: F.least(F.lit(REPEAT_WINDOW), at[i] - at[i - 1])
        )
        return F.when(F.size(at) == 1, F.lit(REPEAT_WINDOW)).otherwise(
            F.aggregate(gaps, F.lit(REPEAT_WINDOW), lambda a, g: a + g)
        )

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(let(F.sort_array(placed), repeated), total)
    ).cast("bigint")


def _mean_ratio(grams: Column, ratios: Column) -> Column:
    total = F.aggregate(grams, F.lit(0.0), lambda a, g: a + ratios[g])
    return F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(F.lit(0.0))


def _judged(text: Column, ratios: Column) -> Column:
    """``n_words, n_repeat_words, ratio`` of a text."""
    return let(_word_hashes(text), lambda h: F.struct(
        F.size(h).cast("bigint").alias("n_words"),
        let(hash_windows(h, REPEAT_WINDOW), _covered).alias("n_repeat_words"),
        let(_grams(h), lambda g: _mean_ratio(g, ratios)).alias("ratio"),
    ))


def _base_failed(judged: Column) -> Column:
    return (judged["n_words"] < MIN_WORDS) | (100 * judged["n_repeat_words"] > MAX_REPEAT_PERCENT * judged["n_words"])


def good_documents(documents: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The rows, with all columns, whose text ``quality_verdicts`` keeps.

    Each row is judged by its own text, so missing and repeated ids make no difference.
    """
    ratios = constant_array(ngram_ratios(documents, trusted).first()["ratios"])
    return documents.where(let(_judged(F.col("text"), ratios), lambda j: ~_base_failed(j) & (j["ratio"] >= min_ratio)))


def quality_verdicts(documents: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document with its counts, its ratio and whether it is kept.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    NULL text counts as one without words, and such documents are rejected by
    ``base_failed``, as are those with fewer than 20 words or with more than
    30% of their words in repeated 8-word windows.  Repeated ``doc_id`` rows are
    each judged.  With no trusted document, every ratio is 0 or nearly so and
    only the counts decide.
    """
    ratios = constant_array(ngram_ratios(documents, trusted).first()["ratios"])
    text = F.col("text")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.length(F.replace(spaced(x), F.lit(" "))) > 0)
    symbols = F.coalesce(text, F.lit(""))
    for mark in SYMBOLS:
        symbols = F.replace(symbols, F.lit(mark))
    measured = documents.select(
        "doc_id",
        F.length(F.replace(spaced(text), F.lit(" "))).cast("bigint").alias("word_chars"),
        (F.length(F.coalesce(text, F.lit(""))) - F.length(symbols)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _judged(text, ratios).alias("m"),
    )
    failed = _base_failed(F.col("m"))
    return measured.select(
        "doc_id", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("m.ratio") >= min_ratio)).alias("kept"), "m.ratio",
    )
