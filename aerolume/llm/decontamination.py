"""Benchmark questions inside training documents, also with their numbers and names exchanged.

Texts are first brought to templates: numbers, names and units keep their
place but lose their value.  Documents that share enough template windows with
a benchmark item are then looked at again with the values in place: each copy of
a question exchanges each value for one other throughout, an accidental likeness
does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import sent_if_small, stored
from aerolume.llm.text import hash_windows, let

WINDOW = 5
# Share of an item's windows that a document must hold, and the least share of values exchanged one to one in an occurrence.
MIN_COVERAGE = 0.5
MIN_CONSISTENCY = 0.5

# A type mark stands before every word whose value can be exchanged.
NAME, NUMBER, UNIT = "@", "#", "&"
MARKS = NAME + NUMBER + UNIT
UNITS = "km|cm|mm|m|mi|ft|kg|g|mg|lb|lbs|oz|l|ml|s|sec|min|h|hr|hrs|hours|minutes|seconds|days|weeks|months|years|" \
    "miles|meters|metres|feet|inches|pounds|grams|liters|litres|dollars|euros|cents|usd|eur|percent|mph|kmh|kw|kwh|gb|mb"


def marked_text(text: Column) -> Column:
    """The text in lower case with a type mark before every word that can be exchanged.

    A number is digits with inner ``.``, ``,``, ``:`` or ``/``; a unit follows a
    number; a name is any capitalised word, since a sentence may begin with one.
    """
    out = F.coalesce(text, F.lit(""))
    for mark in (NAME, NUMBER, UNIT):
        out = F.replace(out, F.lit(mark), F.lit(" "))
    out = F.regexp_replace(out, r"\p{Lu}(?<![\p{L}\p{N}_].)\p{Ll}+", f"{NAME}$0")

    def with_numbers(t: Column) -> Column:
        n = F.regexp_replace(t, r"(?<![\p{L}\d])\d+(?:[.,:/]\d+)*", f"{NUMBER}$0")
        n = F.regexp_replace(n, rf"({NUMBER}[\d.,:/]+ ?)(?i:({UNITS}))(?![\p{{L}}\d])", f"$1 {UNIT}$2")
        return F.when(t.rlike("[0-9]"), F.regexp_replace(n, r"(?<=\d)[.,:/](?=\d)", "_")).otherwise(t)

    return F.lower(let(out, with_numbers))


def _split(marked: Column) -> Column:
    return F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{N}}{NAME}{NUMBER}{UNIT}_]+"), "")


def marked_words(text: Column) -> Column:
    """The words without punctuation, exchangeable ones behind their type mark."""
    return _split(marked_text(text))


def _template(text: Column) -> Column:
    """The marked text or word without the values behind its marks."""
    return F.regexp_replace(text, rf"([{NAME}{NUMBER}{UNIT}])[\p{{L}}\p{{N}}_]+", "$1")


def _template_hashes(text: Column) -> Column:
    """Hashes of all windows of the marked words, taken without the marked words' values."""
    def template(t: Column) -> Column:
        has_marks = t.contains(NAME) | t.contains(NUMBER) | t.contains(UNIT)
        return F.when(has_marks, _template(t)).otherwise(t)

    return let(_split(let(marked_text(text), template)), lambda w: hash_windows(w, WINDOW))


def _readings(word: list[Column]) -> Column:
    """The window's templates, first with every capitalised word as a name, then with some or all of them as plain words.

    A document may write the same word small, within a sentence or throughout.
    """
    def longer(readings: Column, w: Column) -> Column:
        ways = F.when(w.startswith(NAME), F.array(F.lit(NAME), F.translate(w, NAME, ""))).otherwise(F.array(_template(w)))
        return F.flatten(F.transform(readings, lambda r: F.transform(ways, lambda way: F.concat(r, F.array(way)))))

    readings = F.array(F.array().cast("array<string>"))
    for w in word:
        readings = longer(readings, w)
    return F.transform(readings, lambda r: F.xxhash64(*[r[k] for k in range(WINDOW)]))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, at, hash, window, values``: every window of every item, ``values`` with NULL for fixed words.

    ``window`` names the window's template and ``hash`` is what a document's
    window must have to match it, one row for each of its readings.
    """
    split = benchmark.select("item_id", marked_words(F.col("text")).alias("marked"))
    places = F.when(F.size("marked") >= WINDOW, F.sequence(F.lit(0), F.size("marked") - WINDOW))
    placed = split.select("item_id", "marked", F.explode(places).alias("at"))
    word = [F.col("marked")[F.col("at") + k] for k in range(WINDOW)]
    values = [F.when(F.substring(w, 1, 1).isin(NAME, NUMBER, UNIT), F.translate(w, MARKS, "")) for w in word]
    read = placed.select("item_id", "at", F.array(*values).alias("values"), _readings(word).alias("hashes"))
    return read.select("item_id", "at", F.explode("hashes").alias("hash"), F.col("hashes")[0].alias("window"), "values")


def _document_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, place, hash, own``: every window of every document with its words."""
    split = documents.select(
        "doc_id", _split(F.translate(marked_text(F.col("text")), MARKS, "")).alias("plain"),
        _template_hashes(F.col("text")).alias("hashes"),
    )
    placed = split.select("doc_id", "plain", F.posexplode("hashes").alias("place", "hash"))
    return placed.select("doc_id", "place", "hash", F.slice("plain", F.col("place") + 1, WINDOW).alias("own"))


def _sound_windows(matched: DataFrame, min_consistency: float) -> DataFrame:
    """``doc_id, item_id, window, size, consistency``: the matched windows that speak for a copy.

    Windows at the same distance from their place in the item belong to one
    occurrence, which is judged on its own: a document may hold an item several
    times, each time with other values.  A window whose values are unchanged
    always counts, one made of exchanged values alone never does.
    """
    occurrences = matched.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_list(F.struct("window", "values", "own")).alias("held")
    )
    exchanged = F.array_distinct(F.flatten(F.transform("held", lambda h: F.array_compact(F.zip_with(
        h["values"], h["own"], lambda v, o: F.when(v.isNotNull(), F.struct(v.alias("item"), o.alias("own")))
    )))))
    values = F.size(F.array_distinct(F.col("exchanged")["item"]))
    judged = occurrences.withColumn("exchanged", exchanged).select(
        "doc_id", "item_id", "held",
        F.when(F.size("exchanged") == 0, 1.0).otherwise(values / F.greatest(F.size("exchanged"), F.lit(1))).alias("consistency"),
    )

    def sound(h: Column) -> Column:
        unchanged = F.forall(F.zip_with(h["values"], h["own"], lambda v, o: v.isNull() | (v == o)), lambda same: same)
        return unchanged | ((F.col("consistency") >= min_consistency) & F.exists(h["values"], lambda v: v.isNull()))

    kept = judged.select("doc_id", "item_id", "consistency", F.filter("held", sound)["window"].alias("windows"))
    return kept.select("doc_id", "item_id", F.explode("windows").alias("window"), F.size("windows").alias("size"), "consistency")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                      min_consistency: float = MIN_CONSISTENCY) -> DataFrame:
    """``doc_id, item_id, coverage, consistency`` of every document that holds a benchmark item.

    ``coverage`` is the share of the item's distinct template windows found in
    the document with unchanged or consistently exchanged values.
    ``consistency`` is that of the fullest occurrence: its distinct item values
    over its distinct exchanges (item value, document value), 1 if every value
    was always exchanged for the same one, or if there are none.  Items of
    fewer than five words have no window and match nothing, as do NULL texts
    and rows without an id.
    """
    documents = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull())
    placed = stored(_item_windows(items))
    windows = stored(placed.select("item_id", "hash", "window").distinct())
    totals = windows.groupBy("item_id").agg(F.count_distinct("window").alias("total"))

    def covered(found: DataFrame, *more: Column) -> DataFrame:
        counted = found.groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("common"), *more)
        share = counted.join(totals, "item_id").withColumn("coverage", F.col("common") / F.col("total"))
        return share.where(F.col("coverage") >= min_coverage)

    found = documents.select(
        "doc_id", F.explode(F.array_distinct(_template_hashes(F.col("text")))).alias("hash")
    )
    likely = stored(covered(found.join(sent_if_small(windows), "hash")).select("doc_id", "item_id"))

    ids = stored(likely.select("doc_id").distinct())
    again = _document_windows(documents.join(sent_if_small(ids), "doc_id", "left_semi"))
    matched = again.join(placed, "hash").join(sent_if_small(likely), ["doc_id", "item_id"], "left_semi")
    fullest = F.max(F.struct("size", "consistency"))["consistency"].alias("consistency")
    return covered(_sound_windows(matched, min_consistency), fullest).select("doc_id", "item_id", "coverage", "consistency")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    hits = stored(benchmark_matches(documents, benchmark).select("doc_id").distinct())
    return documents.join(sent_if_small(hits), "doc_id", "left_anti").select(*documents.columns)
