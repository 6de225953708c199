"""The languages of a document and their shares.

Every language is a distribution over hashed byte trigrams.  A document is
read as a mixture of them: expectation-maximisation estimates the shares, and
a language only stays in the mixture if it raises the likelihood by more than
its penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.hashing import byte_slices
from aerolume.llm.storage import sent_if_small, stored

BUCKETS = 1 << 15
# Labelled documents that each language's trigrams are counted on, about.
DOCUMENTS_PER_LANGUAGE = 3000
STEPS = 12
# Nats per trigram that another language must gain, besides half the logarithm of the trigram count.
MIN_GAIN = 0.02
UNKNOWN = "und"


def trigram_counts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's byte trigrams, a space put at both ends, and how often each occurs."""
    b = np.concatenate([[32], data, [32]]).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    h = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
    counts = np.bincount((h * np.uint32(0x27D4EB2F)) >> np.uint32(17), minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen].astype(float)


def mixture(chances: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``chances``) and the log-likelihood, by expectation-maximisation."""
    shares = np.full(len(chances), 1 / len(chances))
    for _ in range(steps if len(chances) > 1 else 0):
        shares = shares * (chances @ (counts / (shares @ chances))) / counts.sum()
    return shares, float(counts @ np.log(shares @ chances))


def languages_of(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen languages, largest share first, and their shares."""
    total = counts.sum()
    penalty = 0.5 * np.log(total + 1) + MIN_GAIN * total
    first = int(np.argmax(np.log(chances) @ counts))
    chosen, shares, best = [first], np.ones(1), float(counts @ np.log(chances[first]))
    order = [k for k in np.argsort(-mixture(chances, counts)[0], kind="stable") if k != first]
    for k in order:
        trial, likelihood = mixture(chances[[*chosen, k]], counts)
        if likelihood - best <= penalty:
            break
        chosen, shares, best = [*chosen, int(k)], trial, likelihood
    by_share = np.argsort(-shares, kind="stable")
    return np.array(chosen)[by_share], shares[by_share]


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for row, data, offsets in byte_slices(batch.column("text")):
            for k in range(len(offsets) - 1):
                seen, counts = trigram_counts(data[offsets[k] : offsets[k + 1]])
                totals.setdefault(names[row + k], np.zeros(BUCKETS))[seen] += counts
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "bucket": seen, "n": counts[seen]})


def language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``lang`` and each one's smoothed trigram frequencies.

    Counts about ``DOCUMENTS_PER_LANGUAGE`` texts of each language, picked by a
    hash of ``doc_id``, and all texts of a language that has no more.
    """
    known = labelled.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    picked = F.pmod(F.xxhash64("doc_id"), F.col("size")) < DOCUMENTS_PER_LANGUAGE
    texts = known.join(sent_if_small(sizes), "lang").where(picked).select("lang", F.lower("text").alias("text"))
    counted = texts.mapInArrow(_count_rows, "lang string, bucket long, n double")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[table["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int), table["bucket"].to_numpy(int)] += table["n"].to_numpy(float)
    return names, counts / counts.sum(axis=1, keepdims=True)


def _predict(names: list[str], chances: np.ndarray) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            for row, data, offsets in byte_slices(batch.column("text")):
                found = []
                for k in range(len(offsets) - 1):
                    if not (letters[row + k] and names):
                        found.append((UNKNOWN, 0.0, [], []))
                        continue
                    seen, counts = trigram_counts(data[offsets[k] : offsets[k + 1]])
                    chosen, shares = languages_of(chances[:, seen], counts)
                    found.append((names[chosen[0]], min(1.0, float(shares[0])), [names[c] for c in chosen], shares.tolist()))
                best, score, listed, parts = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(found)), pa.array(best, pa.string()), pa.array(score, pa.float64()),
                    pa.array(listed, pa.list_(pa.string())), pa.array(parts, pa.list_(pa.float64())),
                ], ["doc_id", "lang_pred", "score", "languages", "shares"])

    return predict


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, languages, shares`` of every document.

    ``lang_pred`` is the language of the largest share and ``score`` that share.
    ``labelled`` (``doc_id, text, lang``) is learned from.  A text that is NULL
    or has no letter is ``und`` with a score of 0, as is every text if nothing
    is labelled.
    """
    names, chances = language_model(labelled)
    text = F.lower("text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")).mapInArrow(
        _predict(names, chances),
        f"doc_id {kind}, lang_pred string, score double, languages array<string>, shares array<double>",
    )
