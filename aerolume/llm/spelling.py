"""Spelling variants: words one letter apart, each led to the spelling that is far more frequent.

The near words of a whole block of the vocabulary are found at once in a
bit-sliced position index: for every position and letter a bit set says which
words have that letter there.  Reading all words letter by letter, bitwise
steps over 64 words at a time keep the sets of words that agree so far without
an error, and with one: a replaced letter, or one letter more or less, which
looks up the index one position further or back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import sent_if_small, stored
from aerolume.llm.text import ascii_lower

# Letters of words: A-Z, a-z and the Latin-1 letters with accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
# Words compared with each other at once, about.
BLOCK = 2048


def word_counts(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: the runs of letters in all whole texts, A-Z lower-cased, that are long and frequent enough."""
    runs = documents.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    long_enough = runs.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _letter_sets(letters: np.ndarray, kinds: int) -> np.ndarray:
    """For one position, each letter's set of words as a row of 64-bit numbers."""
    has = letters[None, :] == np.arange(kinds)[:, None]
    packed = np.packbits(has, axis=1, bitorder="little")
    room = -packed.shape[1] % 8
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, room)))).view(np.uint64)


def one_error_sets(words: list[str], length: int, start: int, stop: int) -> np.ndarray:
    """For every word the set of words that are one error away from it, as bits in the order of ``words``.

    All words have ``length`` letters or one more; pairs of two longer words
    are left out.  Only pairs that first differ from position ``start`` on and
    before ``stop`` count; a ``stop`` at ``length`` includes the end.
    """
    letters = np.array(words, dtype=f"<U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    kinds, letters = np.unique(np.append(letters, np.uint32(0)), return_inverse=True)
    letters = letters[:-1].reshape(len(words), length + 1)  # 0 stands for the end of a word
    longer = letters[:, length] > 0
    before, here = None, _letter_sets(letters[:, 0], len(kinds))
    longer_set = _letter_sets(longer.astype(int), 2)[1]

    same = np.full((len(words), here.shape[1]), ~np.uint64(0))
    replaced, more, fewer = (np.zeros_like(same) for _ in range(3))
    wanted = same
    for at in range(length + 1):
        if at == start:
            wanted = same
        if at == stop and stop < length:
            wanted = wanted & ~same
        letter = letters[:, at]
        after = _letter_sets(letters[:, at + 1], len(kinds)) if at < length else None
        match = here[letter]
        if at < length:  # a word of the shorter length ends here
            more = (more | same) & after[letter]
        fewer = same if before is None else (fewer & before[letter]) | same
        replaced = (replaced & match) | (same & ~match)
        same = same & match
        before, here = here, after
    near = np.where(longer[:, None], (replaced | fewer) & ~longer_set, replaced | (more & longer_set))
    near &= wanted
    if len(words) % 64:
        near[:, len(words) // 64] &= np.uint64((1 << len(words) % 64) - 1)
        near[:, len(words) // 64 + 1 :] = 0
    return near


def _near_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in its block, and the most frequent of them."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    near = one_error_sets(rows["word"].tolist(), *(int(rows[c].iloc[0]) for c in ("length", "start", "stop")))
    counts = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
    some = np.flatnonzero(counts)
    near = near[some]
    column = (near != 0).argmax(axis=1)
    lowest = near[np.arange(len(some)), column]
    first = 64 * column + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
    return pd.DataFrame({
        "word": rows["word"].to_numpy()[some], "n_near": counts[some],
        "form": rows["word"].to_numpy()[first], "form_n": rows["n"].to_numpy()[first],
    })


def _outside(start: Column, stop: Column) -> Column:
    """The letters that stay when a shorter word's positions ``start`` to ``stop`` are cut out.

    A longer word keeps as many letters at its end, and so agrees if the error lies in the cut.
    """
    kept_end = F.col("length") - stop
    return F.concat(F.substring("word", F.lit(1), start), F.lit(" "), F.substring("word", F.length("word") - kept_end + 1, kept_end))


def _blocks(words: DataFrame) -> DataFrame:
    """The words dealt to blocks of about ``BLOCK``, so that any two near words meet in exactly one.

    A word takes part with its own length, where it may meet longer words, and
    with one less, where it may meet shorter ones.  Where too many words meet,
    they are dealt by the letters outside the first or the second half of the
    positions in which they may differ, and so on down to one position; there
    a few thousand spellings are the most that an alphabet allows.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    open_ = words.select("word", "n", lengths).withColumns({"start": F.lit(0), "stop": F.col("length"), "outside": F.lit(" ")})
    key = ["length", "start", "stop", "outside"]
    done = None
    while True:
        sizes = open_.groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
        large = stored(sizes.where((F.col("size") > BLOCK) & (F.col("stop") - F.col("start") > 1)).drop("size"))
        small = open_.join(sent_if_small(large), key, "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            break
        middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
        halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
        split = open_.join(sent_if_small(large), key, "left_semi").select("word", "n", "length", F.explode(halves).alias("half"))
        open_ = stored(split.select("word", "n", "length", "half.*").withColumn("outside", _outside(F.col("start"), F.col("stop"))))
    done = stored(done)
    region = ["length", "start", "stop"]
    shares = stored(done.groupBy(*region).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("shares")))
    return done.join(sent_if_small(shares), region).select("word", "n", *region, F.pmod(F.xxhash64("outside"), "shares").alias("share"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word`` with a ``form``: where following forms ends."""
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.drop("next")
        steps = steps.drop("next")


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per frequent word of the texts: ``word, form, root, n, n_near, form_n``.

    Near words differ by exactly one inserted, deleted or replaced letter.  A
    word's ``form`` is its most frequent near word (ties: the smaller one) if
    that is at least ``ratio`` times as frequent as the word, else NULL;
    ``root`` is where following forms ends, the word itself without a form.
    Texts are read whole; NULL and empty ones have no words.  Repeated rows
    count again, ids play no part, and no documents give no rows.
    """
    words = stored(word_counts(documents, least_letters, least_count))
    met = _blocks(words).groupBy("length", "start", "stop", "share").applyInPandas(
        _near_in_block, "word string, n_near bigint, form string, form_n bigint"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    led = F.col("form_n") >= ratio * F.col("n")
    found = stored(found.select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
