"""Short codes for vectors: every part of a vector is named by the nearest entry of a codebook.

Nearest entries are found in a tree over a codebook's entries (a geometric
near-neighbour access tree).  A node holds a few split points, hands every
other entry to the nearest of them, and keeps between which distances from
each split point the entries of each branch lie.  A query's distances to the
split points then rule out whole branches.  Distances are compared as whole
numbers; only the rule that skips branches uses square roots, and it leaves
room for their rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import sent_if_small, stored

# Split points of a node, and the most entries that are not split further.
BRANCHES, LEAF = 6, 4
# Room for rounding of square roots when a branch is ruled out.
ROUNDING = 1e-9
# Components are taken as at most this large, so that sums of squares stay exact.
LARGEST = 2.0**20
# Vectors searched at once.
ROWS = 8192


@dataclass
class Node:
    """Split points and, for each, the branch of the entries nearest to it with its distances to all split points."""

    splits: np.ndarray
    branches: list[Node | None]
    nearest: np.ndarray
    farthest: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number squared distances of all rows of ``a`` to all rows of ``b``."""
    out = np.zeros((len(a), len(b)), np.int64)
    for k in range(a.shape[1]):
        step = a[:, k, None] - b[None, :, k]
        out += step * step
    return out


def grow_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node | None:
    """The tree over the ``members`` (row numbers) of a codebook part."""
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    if len(members) <= LEAF:
        return Node(members, [None] * len(members), np.zeros((len(members),) * 2), np.zeros((len(members),) * 2))
    far = squared_distances(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < BRANCHES:  # each next split point lies farthest from those before it
        away = far[chosen].min(axis=0)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    owner = far[np.ix_(chosen, rest)].argmin(axis=0)
    branches, nearest, farthest = [], np.zeros((BRANCHES, BRANCHES)), np.zeros((BRANCHES, BRANCHES))
    for j in range(BRANCHES):
        own = rest[owner == j]
        branches.append(grow_tree(entries, members[own]))
        if len(own):
            span = np.sqrt(far[np.ix_(chosen, own)])
            nearest[:, j], farthest[:, j] = span.min(axis=1), span.max(axis=1)
    return Node(members[chosen], branches, nearest, farthest)


def _search(node: Node, entries: np.ndarray, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
    """Improves ``best`` (squared distance) and ``index`` of the queries at ``rows`` from a node's entries."""
    squares = squared_distances(queries[rows], entries[node.splits])
    for k, entry in enumerate(node.splits):
        now, held = squares[:, k], best[rows]
        better = (now < held) | ((now == held) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = now[better], entry
    away = np.sqrt(squares)
    for j, branch in enumerate(node.branches):
        if branch is None:
            continue
        least = np.maximum(away - node.farthest[:, j], node.nearest[:, j] - away).max(axis=1)
        room = ROUNDING * (1 + away.max(axis=1) + node.farthest[:, j].max())
        open_ = rows[least <= np.sqrt(best[rows]) + room]
        if len(open_):
            _search(branch, entries, queries, open_, best, index)


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query's nearest entry (ties: the first) and its squared distance."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    index = np.full(len(queries), len(entries))
    _search(tree, entries, queries, np.arange(len(queries)), best, index)
    return index, best


def _whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """A batch's vectors as rows of whole numbers, each component times ``scale`` and rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(values, -LARGEST, LARGEST) * scale).astype(np.int64).reshape(len(column), -1)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[tuple]:
    """Slices of the batches with their parts, every part's entry and its squared distance."""
    trees = [grow_tree(book) for book in books]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            parts = _whole_numbers(piece.column("vector"), scale).reshape(piece.num_rows, len(books), -1)
            found = [nearest_entries(tree, book, parts[:, p]) for p, (tree, book) in enumerate(zip(trees, books, strict=True))]
            yield piece, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _entry_sums(books: np.ndarray, scale: int) -> Callable:
    """For ``mapInArrow``: what the vectors of a task add to every entry, one row per component."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, parts, index, _ in _assigned(batches, books, scale):
            for p in range(len(books)):
                np.add.at(total[p], index[:, p], parts[:, p])
                count[p] += np.bincount(index[:, p], minlength=books.shape[1])
        used = np.repeat(count.reshape(-1), books.shape[2])
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1)[at]), pa.array(used[at])], ["at", "total", "used"])

    return sums


def _codes(books: np.ndarray, scale: int) -> Callable:
    """For ``mapInArrow``: every vector's code and its error."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, index, squares in _assigned(batches, books, scale):
            text = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("vec_id"), piece.column("label"), pa.array(text, pa.string()), pa.array(squares.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    return codes


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """One row per usable vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components become
    whole numbers (times ``scale``, rounded down) and a vector is cut into
    ``parts`` equal parts.  Each part's codebook starts with that part of the
    ``entries`` (at most 256) smallest ids and is moved ``rounds`` times to the
    rounded-down mean of what is assigned to each entry.  ``code`` has two hex
    digits per part, ``error`` is the squared distance between vector and
    code, and ``label_error`` sums it over equal labels, NULL ones together.

    Dropped are vectors that are NULL or empty, hold a NULL or non-finite
    component, or differ in length from the one with the smallest id, whose
    length ``parts`` must divide.  Components beyond 2^20 count as 2^20.
    Repeated rows are coded each; a NULL id comes last when entries start.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits needs 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").alias("vector"), "label").where(
        vectors["embedding"].isNotNull() & (F.size(vectors["embedding"]) > 0) & F.coalesce(finite, F.lit(False))
    )
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    shortest = usable.orderBy(*order).select(F.size("vector")).first()
    length = shortest[0] if shortest else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    starts = [r["vector"] for r in usable.orderBy(*order).limit(entries).collect()]
    whole = np.floor(np.clip(np.array(starts, np.float64).reshape(-1, length), -LARGEST, LARGEST) * scale).astype(np.int64)
    books = np.ascontiguousarray(whole.reshape(len(whole), parts, length // parts).transpose(1, 0, 2))

    for _ in range(rounds if len(whole) else 0):
        sums = usable.select("vector").mapInArrow(_entry_sums(books, scale), "at bigint, total bigint, used bigint")
        moved = books.reshape(-1).copy()
        for at, total, used in sums.groupBy("at").agg(F.sum("total"), F.sum("used")).collect():
            moved[at] = total // used
        books = moved.reshape(books.shape)

    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = stored(usable.mapInArrow(_codes(books, scale), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"))
    labels = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(sent_if_small(labels), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
