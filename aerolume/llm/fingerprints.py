"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two fingerprints of 64 bits that differ in at most four places differ in at
most one place of one of four fixed groups of 25 or 26 places.  In each group
the anchors are the words of a covering code, so that every pattern has an
anchor at most one place away.  A fingerprint goes to all anchors at most two
places away; those include the nearest anchor of every fingerprint that
differs from it in one place.  So only fingerprints at one anchor need to be
compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.components import connected_components
from aerolume.llm.storage import sent_if_small, stored

SEED = 42
# Most differing places of linked fingerprints; the groups below are made for this number.
MOST = 4
# Fields of a fingerprint as (lowest place, places), and the groups formed of them.  With four differing
# places, either the first field has at most one, or two of the others have at most one together.
FIELDS = [(0, 26), (26, 13), (39, 13), (52, 12)]
GROUPS = [[0], [1, 2], [1, 3], [2, 3]]
# The code fixes the first 15 places of a group by 4 parity checks and leaves the others free.
CHECKED = 15
# Fingerprints compared in one task, about; an anchor with more is dealt in squares.
TASK_ROWS = 1 << 18
ANCHOR_ROWS = 1 << 15

_PLAIN = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles (A-Z lower-cased), zero without words."""
    words = text.translate(_PLAIN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[width:], strict=False)], np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), TASK_ROWS):
        some = hashes[k : k + TASK_ROWS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int) -> Callable:
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return prints


def _changes(places: int) -> list[list[int]]:
    """By parity checks: the changes of at most two places that lead from a pattern with them to an anchor."""
    found = [[] for _ in range(CHECKED + 1)]
    for count in range(3):
        for changed in combinations(range(places), count):
            checks = 0
            for at in changed:
                checks ^= at + 1 if at < CHECKED else 0
            found[checks].append(sum(1 << at for at in changed))
    return found


def _anchors() -> Column:
    """The anchors of all groups that a fingerprint ``print`` goes to."""
    out = []
    for number, group in enumerate(GROUPS):
        pattern, places = F.lit(0).cast("bigint"), 0
        for start, width in (FIELDS[k] for k in group):
            field = F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << width) - 1))
            pattern, places = pattern.bitwiseOR(F.shiftleft(field, places)), places + width
        checks = F.lit(0)
        for bit in range(4):
            covered = sum(1 << at for at in range(CHECKED) if at + 1 >> bit & 1)
            checks = checks + (F.bit_count(pattern.bitwiseAND(F.lit(covered))) % 2) * (1 << bit)
        changes = F.array(*[F.array(*[F.lit(c).cast("bigint") for c in some]) for some in _changes(places)])
        out.append(_moved(pattern.bitwiseOR(F.lit(number << 32)), F.get(changes, checks)))
    return F.concat(*out)


def _moved(pattern: Column, changes: Column) -> Column:
    return F.transform(changes, lambda c: pattern.bitwiseXOR(c))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unites the sets of rows ``a`` and ``b``, pair by pair; ``root`` is each row's smallest partner."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def linked_rows(anchors: np.ndarray, prints: np.ndarray, most: int = MOST) -> np.ndarray:
    """For rows sorted by anchor, the first row each one is linked to within its anchor, itself if none.

    Every row is compared with the next one, then with the one after it, and
    so on.  An anchor whose rows are all linked already is left out from then
    on, so many copies of one text cost little.
    """
    root, rows = np.arange(len(anchors)), np.arange(len(anchors))
    first, last = np.searchsorted(anchors, anchors, "left"), np.searchsorted(anchors, anchors, "right")
    step = 1
    while True:
        rows = rows[rows + step < last[rows]]
        if not len(rows):
            return root
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most]
        root = _join(root, near, near + step)
        if step & (step - 1) == 0:
            unlinked = np.bincount(first, root != first, minlength=len(anchors))
            rows = rows[unlinked[first[rows]] > 0]
        step += 1


def _links(table: pa.Table) -> pa.Table:
    """The links of a task's fingerprints, each one to the first of its set."""
    anchors, prints = (table.column(c).to_numpy() for c in ("anchor", "print"))
    order = np.lexsort((prints, anchors))
    anchors, prints = anchors[order], prints[order]
    root = linked_rows(anchors, prints.view(np.uint64))
    linked = root != np.arange(len(root))
    pairs = np.unique(np.stack([prints[linked], prints[root[linked]]], 1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _dealt(placed: DataFrame) -> DataFrame:
    """``task, anchor, print``: anchors dealt to tasks of bounded size.

    The rows of an anchor with too many are cut into shares by their
    fingerprint, and every two shares meet in an anchor of their own.
    """
    sizes = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > ANCHOR_ROWS)
    large = stored(sizes.select("anchor", F.ceil(F.col("size") / ANCHOR_ROWS).cast("int").alias("shares")))
    tasks = placed.count() // TASK_ROWS + 1
    if not large.isEmpty():
        cut = placed.join(sent_if_small(large), "anchor")
        own = F.pmod(F.xxhash64("print"), "shares").cast("int")
        meeting = cut.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        square = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
        whole = placed.join(sent_if_small(large), "anchor", "left_anti")
        placed = whole.unionByName(meeting.select(square.alias("anchor"), "print"))
    return placed.select(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"), "anchor", "print")


def fingerprint_groups(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    A place of the 64-bit fingerprint is set if it is in more than half of the
    hashes of the text's word shingles, repeats included; a text with fewer
    words is one shingle, and one without words, empty or NULL has fingerprint
    zero.  Documents whose fingerprints differ in at most four places are
    linked, those with zero like any other; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A NULL ``doc_id`` names no component but
    gets that of its fingerprint.  Repeated rows come back each.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = stored(documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, print bigint"))
    distinct = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first")))
    # Every fingerprint goes to dozens of anchors, so the small table is spread for what it becomes.
    anchors_each = sum(len(_changes(sum(FIELDS[k][1] for k in group))[0]) for group in GROUPS)
    spread = distinct.repartition(distinct.count() * anchors_each // TASK_ROWS + 1, "print")
    placed = stored(spread.select("print", F.explode(_anchors()).alias("anchor")))
    links = _dealt(placed).groupBy("task").applyInArrow(_links, "a bigint, b bigint")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "print")
    named = stored(distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "component").select("print", "component_id")
    return signed.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
