"""Toxic documents by gradient-boosted trees over a few dense features.

The features are densities, so that texts of any length compare: insults from
a list and insults learned from labelled texts, insults near a second person,
capitals, exclamation and other punctuation, and disguised or drawn-out words.
An isotonic fit turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import stored

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
idiot idiots stupid moron morons loser losers trash scum clown clowns worthless pathetic disgusting dumb fool ugly
garbage filth vermin imbecile bastard bitch shit fuck fucking asshole crap retard jerk freak creep
dumm dummkopf arschloch trottel abschaum wertlos scheisse scheiße hurensohn blödmann
stupide imbécile connard connasse salaud merde débile ordure
estúpido estúpida idiota imbécil basura mierda cabrón gilipollas puta
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi ton vous votre tú ti usted eres".split())
_INSULTS = frozenset(w.encode() for w in INSULTS)
_SECOND_PERSON = frozenset(w.encode() for w in SECOND_PERSON)
NEAR = 4
DISGUISE = str.maketrans("013457@$!", "oieastasi")
# Labelled documents used at most: half give the learned words and the calibration, half the trees.
TRAINING_DOCUMENTS = 20_000
LEARNED_WORDS = 200
TREES, DEPTH, SEED = 20, 3, 7
FEATURES = ["listed", "learned", "hits", "near_person", "capitals", "exclaims", "punctuation", "disguised", "drawn_out"]

# Every ASCII character but letters becomes a space; bytes of other letters stay.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_TYPOGRAPHIC = re.compile("[\u00a0\u00a1\u00ab\u00bb\u00bf\u2010-\u206f\u3000-\u3002]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DISGUISE_MARK = re.compile(r"[^\W_][013457@$!]+[^\W_]")
_DISGUISED = re.compile(r"(?=\S*[^\W\d_])[^\W_]*[013457@$!][^\W_]+")


def _drawn_out(letters: bytes) -> int:
    """Places where one letter stands four times in a row."""
    b = np.frombuffer(letters, np.uint8)
    same = (b[1:] == b[:-1]) & (b[1:] != 32)
    return int(np.count_nonzero(same[2:] & same[1:-1] & same[:-2]))


def features(text: str, learned: frozenset[bytes]) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for a text without words."""
    low = _TYPOGRAPHIC.sub(" ", text.lower())
    letters = low.encode("utf-8", "replace").translate(_LETTERS_ONLY)
    tokens = letters.split()
    if not tokens:
        return [0.0] * len(FEATURES)
    listed = [i for i, w in enumerate(tokens) if w in _INSULTS]
    known = sum(map(learned.__contains__, tokens))
    near = sum(not _SECOND_PERSON.isdisjoint(tokens[max(0, i - NEAR) : i + NEAR + 1]) for i in listed)
    disguised = 0
    if _DISGUISE_MARK.search(low):
        disguised = sum(w.translate(DISGUISE) in INSULTS for w in _DISGUISED.findall(low))
    n, chars = len(tokens), len(text)
    marks = letters.count(b" ") - text.count(" ") - text.count("\n")
    return [len(listed) / n, known / n, float(min(len(listed) + known, 20)), near / n, len(_UPPER.findall(text)) / chars,
            text.count("!") / chars, marks / chars, disguised / n, _drawn_out(letters) / n]


def _measure(learned: frozenset[bytes]) -> Callable:
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["features"] = [features(t or "", learned) for t in frame["text"]]
            yield frame.drop(columns="text")

    return measure


def learned_insults(labelled: DataFrame) -> frozenset[bytes]:
    """The words that most set toxic texts apart: in at least 2% of them, and five of them, and ten times as common as elsewhere."""
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(x or 0) for x in totals)
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = labelled.select("toxic", F.explode(found).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    ).where((F.col("t") >= 5) & (F.col("t") >= 0.02 * toxic))
    lift = (F.col("t") / max(toxic, 1)) / ((F.col("c") + 1) / (clean + 1))
    top = counts.withColumn("lift", lift).where("lift >= 10").orderBy(F.desc("lift"), "word").limit(LEARNED_WORDS)
    return frozenset(r["word"].encode() for r in top.collect())


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` of every document; ``score`` is the probability of the label 1.

    ``labels`` (``doc_id, toxic``) is what may be learned from; at most
    ``TRAINING_DOCUMENTS`` labelled documents are used, those whose ``doc_id`` has
    the smallest hash.  A NULL text is scored like an empty one.  Without both
    kinds of labels, a text scores 1 if it holds a listed insult and else 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = stored(texts.join(F.broadcast(chosen), "doc_id"))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    words_from, trees_from = labelled.where(half == 0), labelled.where(half == 1)
    learned = learned_insults(words_from)

    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInPandas(_measure(learned), f"doc_id {kind}, features array<double>")
    sample = lambda df: df.mapInPandas(_measure(learned), f"doc_id {kind}, toxic double, features array<double>").select(
        F.col("toxic").alias("label"), array_to_vector("features").alias("features")
    )
    trees_sample, calibration = stored(sample(trees_from)), stored(sample(words_from))
    if min(trees_sample.select("label").distinct().count(), calibration.select("label").distinct().count()) < 2:
        scored = measured.select("doc_id", (F.col("features")[0] > 0).cast("double").alias("score"))
    else:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(trees_sample)
        raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
        fit = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(calibration).select("raw", "label"))
        vectors = measured.select("doc_id", array_to_vector("features").alias("features"))
        scored = fit.transform(raw(vectors)).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
