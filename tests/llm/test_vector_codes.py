"""Vector codes against a plain search through every entry, on made-up vectors."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from aerolume.llm.vector_codes import compress_vectors, grow_tree, nearest_entries


def brute_codes(rows, parts, entries, rounds=2, scale=256):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(scale * x) for x in v] for _, v, _ in kept]
    size = len(whole[0]) // parts
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[assign(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(members[k]) for c in zip(*members[k], strict=True)) if members[k] else e for k, e in enumerate(book)]
    found = [[assign(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    labels = defaultdict(int)
    for (_, _, label), e in zip(kept, errors, strict=True):
        labels[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {r[0]: ("".join(f"{k:02x}" for _, k in f), e, labels[r[2]], digest) for r, f, e in zip(kept, found, errors, strict=True)}


@pytest.mark.parametrize("spread", [3, 40, 100_000])
def test_the_tree_finds_the_first_of_the_nearest_entries(spread):
    draw = np.random.default_rng(spread)
    entries, queries = draw.integers(-spread, spread, (200, 3)), draw.integers(-spread, spread, (3000, 3))
    index, squares = nearest_entries(grow_tree(entries), entries, queries)
    far = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == far.argmin(axis=1)).all() and (squares == far.min(axis=1)).all()


def test_codes_match_brute_force_with_odd_rows(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.round(draw.normal(0, 0.3, 8), 2)], i % 3 or None) for i in range(400)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.1] * 7 + [None], 1), (503, [math.nan] * 8, 1), (504, [math.inf] + [0.0] * 7, 1)]
    rows += [(600 + i, rows[7][1], 2) for i in range(30)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    out = {r["vec_id"]: tuple(r)[1:] for r in compress_vectors(table, parts=4, entries=16).collect()}
    assert out == brute_codes(rows, 4, 16)


def test_few_other_and_no_vectors(spark):
    shape = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [1.0, 2.0, 3.0], 5), (None, [1e30, -1e30], None)]
    out = compress_vectors(spark.createDataFrame(rows, shape), parts=2).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in out) == [(0, 0), (1, 0), (1, 0)]
    assert compress_vectors(spark.createDataFrame([], shape)).count() == 0
