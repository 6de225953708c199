"""A hashed maximum-entropy language model that scores whole texts.

The next word is predicted in steps.  All words are split into nested classes
by the bits of their hash: the first bit names one of two classes, each is
split by the second bit, and so on.  Every step is a softmax over the two
halves, whose score adds up a fixed part from the words' frequency and one
weight per feature of the context: the word before, and the last very common
word, which skips all that lies between.  A weight
belongs to a feature and a split, and both are hashed into one table.

The smallest classes are so small that a common word mostly has one to itself.
Within them a word has its relative frequency, counted over the whole corpus
and discounted, so that unseen words keep a share that fits the corpus.

The weights are trained by gradient steps on all texts: every task starts from
the common weights, runs over its own texts, and the changes are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.hashing import BASE, byte_slices, lower_ascii, mix, word_hashes, word_spans
from aerolume.llm.storage import stored

END = np.uint64(0xE0D0E0D0E0D0E0D1)
# Splits on the way to a smallest class.
DEPTH = 10
CLASSES = 1 << DEPTH
# Weights of all features and splits together; they are sent to every task in rows of LANES.
WEIGHTS = 1 << 19
LANES = 32
# Very common words that the skipping feature looks back for.
LANDMARKS = 12
# Words whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 1 << 16
# The texts are dealt into so many parts; the weights are averaged after each.
ROUNDS = 2
# Tokens that a training task takes at least, so that small files do not send the whole table each.
TASK_TOKENS = 500_000
STEP_TOKENS = 1024
SCORED_TOKENS = 8192
RATE = 0.2
# Squared gradient that every weight starts with; larger values hold rare features back.
PRIOR = 1.0


@dataclass(frozen=True)
class Tokens:
    """The tokens of consecutive texts, each text closed by its end token."""

    hashes: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """What all tasks know of the counted words; every array has a fixed size.

    Per smallest class: ``total`` is the count of its words and ``room`` the
    part of it that unseen words share.  Per class and split: ``path`` places
    the split in the weight table, ``lean`` is its score without context and
    ``mass`` the share of all tokens that pass it.  ``common`` holds sorted
    words with their ``counts``; ``discount`` is taken off every count.
    """

    landmarks: np.ndarray
    common: np.ndarray
    counts: np.ndarray
    discount: float
    total: np.ndarray
    room: np.ndarray
    path: np.ndarray
    side: np.ndarray
    lean: np.ndarray
    mass: np.ndarray


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    texts = len(offsets) - 1
    hashes = np.full(len(starts) + texts, END, np.uint64)
    hashes[np.arange(len(starts)) + np.repeat(np.arange(texts), np.diff(first))] = word_hashes(data, starts, ends)
    return Tokens(hashes, first + np.arange(texts + 1))


def smallest_class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - DEPTH)).astype(np.int64)


def split_tables(total: np.ndarray) -> dict[str, np.ndarray]:
    """The tables per smallest class and split, from the smallest classes' totals."""
    sums = [total]
    while len(sums[-1]) > 1:
        sums.append(sums[-1].reshape(-1, 2).sum(axis=1))
    sums.reverse()
    classes = np.arange(CLASSES)
    path, side, lean, mass = (np.zeros((CLASSES, DEPTH), kind) for kind in (np.int64, np.float32, np.float32, np.float32))
    for d in range(DEPTH):
        node = classes >> (DEPTH - d)
        own = classes >> (DEPTH - d - 1)
        path[:, d] = mix((node + (1 << d)).astype(np.uint64)) % np.uint64(WEIGHTS)
        side[:, d] = 2 * (own & 1) - 1
        lean[:, d] = np.log(sums[d + 1][own] / sums[d + 1][own ^ 1])
        mass[:, d] = sums[d][node] / sums[0][0]
    return {"path": path, "side": side, "lean": lean, "mass": mass}


def context_features(t: Tokens, landmarks: np.ndarray) -> np.ndarray:
    """Per token, places in the weight table for the word before and the last landmark."""
    n = len(t.hashes)
    at = np.arange(n)
    start = np.repeat(t.first[:-1], np.diff(t.first))
    missing = np.uint64(1)

    def word(places):
        return np.where(places >= start, t.hashes[np.maximum(places, 0)], missing)

    last = np.full(n, -1)
    if len(landmarks):
        k = np.minimum(np.searchsorted(landmarks, t.hashes), len(landmarks) - 1)
        last[1:] = np.maximum.accumulate(np.where(landmarks[k] == t.hashes, at, -1))[:-1]
    kinds = [word(at - 1), word(last)]
    hashed = [mix(w * BASE + np.uint64(k)) % np.uint64(WEIGHTS) for k, w in enumerate(kinds)]
    return np.stack(hashed, axis=1).astype(np.int64)


def _split_scores(weights: np.ndarray, v: Vocabulary, features: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each split's score for the half that holds the token, and where every feature's weights stand."""
    path, side = v.path.take(classes, axis=0), v.side.take(classes, axis=0)
    places = [features[:, k, None] ^ path for k in range(features.shape[1])]
    return v.lean.take(classes, axis=0) + side * sum(weights.take(p) for p in places), places


def class_logs(weights: np.ndarray, v: Vocabulary, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log10 probability of every token's smallest class after its context."""
    scores, _ = _split_scores(weights, v, features, classes)
    return -np.log1p(np.exp(-np.clip(scores, -40, 40))).sum(axis=1, dtype=np.float64) / np.log(10)


def gradient_steps(weights: np.ndarray, squares: np.ndarray, v: Vocabulary, features: np.ndarray, classes: np.ndarray) -> None:
    """Adaptive gradient steps over the tokens in order, changing ``weights`` and ``squares`` in place.

    Squared gradients are kept per feature; a split takes the part of them
    that its share of all tokens suggests.
    """
    for a in range(0, len(classes), STEP_TOKENS):
        f, c = features[a : a + STEP_TOKENS], classes[a : a + STEP_TOKENS]
        scores, places = _split_scores(weights, v, f, c)
        slope = v.side.take(c, axis=0) / (1 + np.exp(np.clip(scores, -40, 40)))
        square = np.einsum("ij,ij->i", slope, slope) / DEPTH
        for k, at in enumerate(places):
            np.add.at(squares, f[:, k], square)
            step = RATE * slope / np.sqrt(PRIOR + squares.take(f[:, k])[:, None] * v.mass.take(c, axis=0))
            np.add.at(weights, at.ravel(), step.ravel())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in byte_slices(batch.column("text")):
            words, n = np.unique(tokens_of(data, offsets).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _train(v: Vocabulary, weights: np.ndarray) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, squares = weights.copy(), np.zeros(WEIGHTS, np.float32)
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                t = tokens_of(data, offsets)
                gradient_steps(mine, squares, v, context_features(t, v.landmarks), smallest_class(t.hashes))
        change = (mine - weights).reshape(-1, LANES)
        moved = np.flatnonzero(change.any(axis=1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(moved) + 1, dtype=np.int32) * LANES), pa.array(change[moved].reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(moved), lists], ["at", "change"])

    return train


def trained_weights(texts: DataFrame, v: Vocabulary, tokens: int) -> np.ndarray:
    """The weights after one pass over all texts with their number of ``tokens``, in ``ROUNDS`` parts.

    A weight moves by the mean change of the tasks that met it.
    """
    weights = np.zeros(WEIGHTS, np.float32)
    for k in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k).select("text").coalesce(tokens // ROUNDS // TASK_TOKENS + 1)
        changes = part.mapInArrow(_train(v, weights), "at long, change array<float>")
        lanes = [F.col("change")[lane] for lane in range(LANES)]
        mean = [F.sum(c) / F.greatest(F.count(F.when(c != 0, 1)), F.lit(1)) for c in lanes]
        table = changes.groupBy("at").agg(F.array(*[m.cast("float") for m in mean]).alias("change")).toArrow()
        if table.num_rows:
            change = table.column("change").combine_chunks().flatten().to_numpy().reshape(-1, LANES)
            weights.reshape(-1, LANES)[table.column("at").to_numpy()] += change
    return weights


def _score(v: Vocabulary, weights: np.ndarray) -> Callable:
    base, own = np.log10(v.counts + 1), np.log10(v.counts - v.discount)
    unseen, total = np.log10(v.room), np.log10(v.total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                t = tokens_of(data, offsets)
                features, classes = context_features(t, v.landmarks), smallest_class(t.hashes)
                logs = np.concatenate([
                    class_logs(weights, v, features[a : a + SCORED_TOKENS], classes[a : a + SCORED_TOKENS])
                    for a in range(0, len(classes), SCORED_TOKENS)
                ]) - total[classes]
                held, by_count = np.zeros(len(logs), bool), np.zeros(len(logs))
                if len(v.common):
                    k = np.minimum(np.searchsorted(v.common, t.hashes), len(v.common) - 1)
                    held = v.common[k] == t.hashes
                    by_count[held] = base[k[held]]
                    logs[held] += own[k[held]]
                logs[~held] += unseen[classes[~held]]
                begin = t.first[:-1]
                rare = np.concatenate([[0], np.cumsum(~held)])[t.first]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(begin)), pa.array(np.diff(t.first)),
                    pa.array(np.add.reduceat(held, begin, dtype=np.int64)), pa.array(np.add.reduceat(by_count, begin)),
                    pa.array(np.add.reduceat(logs, begin)),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(t.hashes[~held].view(np.int64))),
                ], ["doc_id", "n_tokens", "known", "by_count", "by_model", "rare"])

    return score


def learned_vocabulary(words: DataFrame) -> Vocabulary:
    """The fixed-size tables of a stored word table ``word, n``.

    The discount is the share of words seen once among those seen once or
    twice, the latter counted double.  A class without words has room for one
    unseen word.
    """
    once, twice = words.agg(F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    discount = min(once / (once + 2 * twice), 0.95) if once else 0.5
    total, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    in_class = F.shiftrightunsigned("word", 64 - DEPTH).alias("class")
    for c, n, some in words.groupBy(in_class).agg(F.sum("n"), F.count(F.lit(1))).collect():
        total[c], kinds[c] = n, some
    top = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    common = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    total = np.where(kinds > 0, total, 1.0)
    return Vocabulary(
        landmarks=np.sort(common[common != END][:LANDMARKS]), common=common[order], counts=top["n"].to_numpy(float)[order],
        discount=discount, total=total, room=np.where(kinds > 0, discount * kinds, 1.0), **split_tables(total),
    )


def text_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    A text's tokens are its words, A-Z lower-cased, and one end.  ``base_score``
    is its log10 probability if words are independent, from the counts in
    ``training`` with one added to each and one unseen word; ``score`` is the
    model's.  ``n_known`` tokens occur in ``training``.  A NULL text is an empty
    one, repeated rows are scored each, and a NULL ``doc_id`` stays.  Words are
    told apart by 64-bit hashes; the model takes all unseen words of a smallest
    class for one.
    """
    texts = training.select("doc_id", "text")
    words = stored(texts.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    v = learned_vocabulary(words)
    n_all, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    weights = trained_weights(texts, v, n_all)

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        _score(v, weights), f"doc_id {kind}, n_tokens long, known long, by_count double, by_model double, rare array<long>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    # Tasks took the words that they do not hold for unseen ones; those that were counted gain the difference.
    rooms = documents.sparkSession.createDataFrame([(k, float(r)) for k, r in enumerate(v.room)], "class long, room double")
    in_class = F.shiftrightunsigned("word", 64 - DEPTH).alias("class")
    gains = words.select("word", "n", in_class).join(F.broadcast(rooms), "class").select(
        "word", F.log10(F.col("n") + 1).alias("count_log"), F.log10((F.col("n") - v.discount) / F.col("room")).alias("gain")
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(gains.hint("merge"), "word").groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum("count_log").alias("more_count"), F.sum("gain").alias("gain"))
    )
    none = F.lit(0.0)
    by_count = F.col("by_count") + F.coalesce("more_count", none) - F.col("n_tokens") * F.log10(F.lit(float(n_all + n_words + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"), by_count.alias("base_score"),
        (F.col("by_model") + F.coalesce("gain", none)).alias("score"),
    )
