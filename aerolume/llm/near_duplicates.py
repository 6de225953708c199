"""Groups of near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles.  SuperMinHash gives every shingle
one random permutation of the signature's places and a random rank for each,
so a shingle competes for place after place in order and the work on a
document ends as soon as no later rank can win.  The places of one signature
are thereby filled evenly, which makes estimates steadier than with
independent hash functions.  Bands of the signature propose pairs; every
proposed pair is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.components import connected_components
from aerolume.llm.hashing import byte_slices, join_hashes, lower_ascii, mix, shingle_sets
from aerolume.llm.storage import sent_if_small, stored

# 28 bands of 6 places: a pair of similarity 0.8 shares a band with probability 0.9998.
BANDS, BAND_ROWS = 28, 6
PLACES = BANDS * BAND_ROWS
# Shingles ranked at once (each needs PLACES bytes).
BLOCK = 60_000
# Documents compared with one copy of their hub's set, about.
HUB_PART = 200


def superminhash(values: np.ndarray, first: np.ndarray, places: int = PLACES) -> np.ndarray:
    """One row of ``places`` minima per set; ``first`` holds where each set's ``values`` begin, and the end."""
    sets = len(first) - 1
    out = np.full((sets, places), np.inf)
    owner = np.repeat(np.arange(sets), np.diff(first))
    order = np.empty((len(values), places), np.uint8)
    order[:] = np.arange(places, dtype=np.uint8)
    for j in range(places):
        if not len(values):
            break
        draw = mix(values + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        rank = j + (draw >> np.uint64(32)).astype(np.float64) / 2.0**32
        swap = j + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(places - j)).astype(np.int64)
        line = np.arange(len(values))
        place = order[line, swap]
        order[line, swap] = order[:, j]
        np.minimum.at(out.reshape(-1), owner * places + place, rank)
        open_sets = out.max(axis=1) > j + 1
        going = open_sets[owner]
        if not going.all():
            values, owner, order = values[going], owner[going], order[going]
    return out


def _blocks(first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive sets of about ``BLOCK`` values together."""
    start = 0
    while start < len(first) - 1:
        stop = max(int(np.searchsorted(first, first[start] + BLOCK, "right")) - 1, start + 1)
        yield start, stop
        start = stop


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _set_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def signatures(shingle_words: int) -> Callable:
    """For ``mapInArrow``: ``doc_id, text`` to the set's size, two sums that identify it, and its band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                values, first = shingle_sets(lower_ascii(data), offsets, shingle_words)
                sizes = np.diff(first)
                bands = np.empty((len(sizes), BANDS), np.uint64)
                for a, b in _blocks(first):
                    ranks = superminhash(values[first[a] : first[b]], first[a : b + 1] - first[a]).view(np.uint64)
                    flat = ranks.reshape(-1)
                    keys = join_hashes(flat, np.arange(0, flat.size, BAND_ROWS), BAND_ROWS).reshape(-1, BANDS)
                    bands[a:b] = mix(keys + np.arange(BANDS, dtype=np.uint64))
                has = sizes > 0
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(sizes)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(_set_sums(values, first)),
                    pa.array(_set_sums(values ^ np.uint64(0x5851F42D4C957F2D), first)),
                    _lists(bands[has].reshape(-1), np.where(has, BANDS, 0)),
                ], ["doc_id", "n_shingles", "s1", "s2", "bands"])

    return sign


def shingle_lists(shingle_words: int) -> Callable:
    """For ``mapInArrow``: ``doc_id, text`` to the document's whole shingle set."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                values, first = shingle_sets(lower_ascii(data), offsets, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(first) - 1), _lists(values, np.diff(first))], ["doc_id", "shingles"]
                )

    return lists


def _sets_of(ids: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, shingles`` of the stored ``ids``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    chosen = documents.join(sent_if_small(ids), "doc_id", "left_semi")
    return chosen.mapInArrow(shingle_lists(shingle_words), f"doc_id {kind}, shingles array<bigint>")


def _compared(pairs: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs ``a, b`` with how many shingles they have in common and in all, from their full sets."""
    sets = _sets_of(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), documents, shingle_words)
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(other, "b").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("both")
    ).select("a", "b", "common", (F.col("both") - F.col("common")).alias("all"))


def _shared_buckets(members: DataFrame) -> DataFrame:
    """``bucket, doc_id, hub`` of all band buckets with two members or more.

    The hub is the member that meets the most others over all its buckets: in a
    family of copies that is one close to the common original.
    """
    buckets = members.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"))
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    hubs = shared.join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("hub"))
    return stored(shared.drop("size").join(hubs, "bucket"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets (A-Z lower-cased) are at least
    ``percent`` percent similar; ``component_id`` is the smallest ``doc_id``
    that links lead to, and that document is the one ``kept``.  A document
    without words, or with a NULL text, is linked with nothing.  A row with a
    NULL ``doc_id`` has no component and is kept.  ``doc_id`` is taken as the
    key: rows that repeat it with different texts share one component.

    Documents with equal sets are one class from the start and only its
    smallest member goes on.  Each band bucket first compares its members with
    one of them, its hub; after grouping, documents that met the same hub but
    are still apart are compared if they differ from it in enough of the same
    places to be linked.  So a bucket of thousands of copies costs about one
    comparison each, and no proposed link is lost.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = stored(documents.mapInArrow(
        signatures(shingle_words), f"doc_id {kind}, n_shingles bigint, s1 bigint, s2 bigint, bands array<bigint>"
    ))
    full = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = full.groupBy("s1", "s2").agg(F.min("doc_id").alias("first"))
    members = full.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    shared = _shared_buckets(members)

    near = shared.where("doc_id != hub").select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
    tried = stored(near.distinct())
    similar = 100 * F.col("common") >= percent * F.col("all")
    links = stored(_compared(tried, documents, shingle_words).where(similar).select("a", "b"))
    groups = connected_components(links, "a", "b")

    apart = stored(_still_apart(shared, groups, documents, shingle_words, percent).join(tried, ["a", "b"], "left_anti"))
    if not apart.isEmpty():
        more = _compared(apart, documents, shingle_words).where(similar).select("a", "b")
        groups = connected_components(links.unionByName(more), "a", "b")

    labels = groups.select(F.col("node").alias("first"), "component")
    named = classes.join(labels, "first", "left").select("s1", "s2", F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return signed.join(named, ["s1", "s2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _still_apart(shared: DataFrame, groups: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` in different groups that met the same hub and could still be linked.

    Copies of one text have most shingles in common, so they are told apart by
    where they differ from their hub: its shingles that a document lacks, and
    those that the document adds.  Two documents have in common what neither
    lacks, plus the differences they share.  With ``own`` a document's part of
    what a link asks for beyond that, a pair is linked exactly if it shares at
    least ``own + own`` differences.  Such pairs meet among their rarest
    differences (all but the last ``own + own - 1``), which is what is joined.
    A pair that needs no shared difference at all is linked through the hub's
    closest document, so that one comparison is enough.
    """
    members = shared.select("hub", "doc_id").distinct()
    named = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "hub", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = named.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("members"))
    mixed = stored(sizes.groupBy("hub").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups"),
        F.ceil(F.sum("members") / HUB_PART).alias("parts"),
    ).where("groups > 1").drop("groups"))
    # A hub may have met a large part of all documents, so these are dealt out over parts of their own.
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    named = stored(named.join(sent_if_small(mixed), "hub").withColumn("part", part).drop("parts"))

    sets = stored(_sets_of(stored(named.select("doc_id").distinct()), documents, shingle_words))
    differing = named.join(sets.withColumnRenamed("shingles", "x"), "doc_id").join(
        mixed.select("hub", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("h")), "hub"), ["hub", "part"]
    ).select("hub", "doc_id", "component", "main", F.size("x").alias("n"), F.size("h").alias("m"),
             F.array_except("h", "x").alias("lacks"), F.array_except("x", "h").alias("adds"))
    own = percent / (100 + percent) * F.col("n") - (F.col("m") - F.size("lacks")) + F.col("m") / 2
    differing = stored(differing.select(
        "hub", "doc_id", "component", "main", own.alias("own"), F.concat("lacks", "adds").alias("differences")
    ))
    closest = stored(differing.groupBy("hub").agg(F.min(F.struct("own", "doc_id", "component")).alias("closest")))
    asked = differing.join(sent_if_small(closest), "hub").withColumn(
        "least", F.greatest(F.lit(1), F.ceil(F.col("own") + F.col("closest.own") - 1e-6)).cast("int")
    )
    certain = asked.where((F.col("own") + F.col("closest.own") < 1e-6) & (F.col("component") != F.col("closest.component"))).select(
        F.col("doc_id").alias("x"), F.col("closest.doc_id").alias("y")
    )

    each = asked.where(F.size("differences") >= F.col("least")).select(
        "hub", "doc_id", "component", "main", "own", "least", F.explode("differences").alias("shingle")
    )
    repeated = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    ranked = each.join(repeated, ["hub", "shingle"]).groupBy("hub", "doc_id", "component", "main", "own", "least").agg(
        F.sort_array(F.collect_list(F.struct("k", "shingle"))).alias("ranked")
    ).where(F.size("ranked") >= F.col("least"))
    rare = stored(ranked.select(
        "hub", "doc_id", "component", "main", "own", F.size("ranked").alias("held"),
        F.posexplode(F.slice("ranked", F.lit(1), F.size("ranked") - F.col("least") + 1)).alias("at", "r"),
    ).select("hub", "doc_id", "component", "main", "own", (F.col("held") - F.col("at")).alias("left"), F.col("r.shingle").alias("shingle")))

    # Within the largest group all are joined already, so one side is always a smaller group.  From the
    # first shared difference on, the rest of both lists must suffice for what the pair needs.
    one, other = rare.where("component != main").alias("one"), rare.alias("other")
    met = one.join(other, (F.col("one.hub") == F.col("other.hub")) & (F.col("one.shingle") == F.col("other.shingle"))
                   & (F.col("one.component") != F.col("other.component"))
                   & ((F.col("other.component") == F.col("other.main")) | (F.col("one.doc_id") < F.col("other.doc_id")))
                   & (F.least("one.left", "other.left") >= F.col("one.own") + F.col("other.own") - 1e-6))
    pairs = met.select(F.col("one.doc_id").alias("x"), F.col("other.doc_id").alias("y")).unionByName(certain)
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
