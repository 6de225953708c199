"""Spelling variants against brute force over made-up words."""

import random
from collections import Counter

import pytest

from aerolume.llm import spelling
from aerolume.llm.spelling import one_error_sets, spelling_variants


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_variants(counts, ratio=5):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def vocabulary(seed, size, letters="abé"):
    draw = random.Random(seed)
    return {"".join(draw.choice(letters) for _ in range(draw.randrange(6, 10))): int(5 * 6 ** draw.uniform(0, 3)) for _ in range(size)}


def texts_of(spark, counts):
    rows = [(k, " ".join([w] * min(500, n - k)), "x", 1) for w, n in counts.items() for k in range(0, n, 500)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n long")


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_sets_of_one_error_match_brute_force(size):
    draw = random.Random(size)
    words = sorted({"".join(draw.choice("ab") for _ in range(draw.choice([8, 9]))) for _ in range(size)})
    for start, stop in [(0, 8), (0, 4), (4, 8), (3, 4)]:
        sets = one_error_sets(words, 8, start, stop)
        for i, w in enumerate(words):
            got = {v for j, v in enumerate(words) if int(sets[i, j // 64]) >> j % 64 & 1}
            same = {v: next((k for k in range(8) if v[k] != w[k]), 8) for v in words}
            assert got == {
                v for v in words
                if one_error(w, v) and min(len(v), len(w)) == 8 and same[v] >= start and (same[v] < stop or stop == 8)
            }


@pytest.mark.parametrize("block", [2048, 8])
def test_variants_match_brute_force_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = vocabulary(5, 260)
    out = {r["word"]: tuple(r)[1:] for r in spelling_variants(texts_of(spark, counts)).collect()}
    assert out == brute_variants(counts)
    assert any(root != w and form != root for w, (form, root, *_) in out.items() if form)


def test_odd_texts_have_no_words_or_count_whole(spark):
    rows = [(1, None), (2, ""), (3, " 12 - "), (None, "Spelled spelled, SPELLED"), (4, "spelled x spelled"), (4, "spelled x spelled"),
            (5, "Éclair1éclair " * 3), (6, "letter" * 20_000 + " ")]
    out = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["word"], r["root"], r["n"], r["n_near"]) for r in out) == Counter([("spelled", "spelled", 7, 0)])
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
