"""Fingerprint groups against brute force on made-up texts and fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerolume.llm import fingerprints
from aerolume.llm.fingerprints import _anchors, fingerprint, fingerprint_groups, linked_rows


def brute_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def near_copies(seed, copies, length=90):
    draw = random.Random(seed)
    words = [draw.choice("kalo mira tesu bado ÉCLAIR Run fine".split()) + str(draw.randrange(50)) for _ in range(length)]
    out = []
    for _ in range(copies):
        copy = list(words)
        copy[draw.randrange(length)] = "edit" + str(draw.randrange(999))
        out.append(" \t".join(copy))
    return out


@pytest.mark.parametrize("rows", [1 << 15, 5])
def test_groups_match_brute_force_with_odd_rows(spark, monkeypatch, rows):
    monkeypatch.setattr(fingerprints, "ANCHOR_ROWS", rows)
    texts = [None, "", " \n ", "one", "ONE", "one two three"] + [t for s in range(8) for t in near_copies(s, 12)]
    prints = {i: brute_fingerprint(t, 4) for i, t in enumerate(texts)}
    groups = brute_groups(prints)
    assert 10 < len(set(groups.values())) < len(texts) - 20
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    out = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprint_groups(table, 4).collect()}
    assert out == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_any_four_changed_places_share_an_anchor(spark):
    draw, pairs = random.Random(2), []
    for _ in range(400):
        one = draw.getrandbits(64)
        other = one
        for at in draw.sample(range(64), 4):
            other ^= 1 << at
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (one, other)))
    table = spark.createDataFrame(pairs, "a long, b long")
    one, other = (table.withColumn("print", F.col(c)).withColumn("anchors", _anchors()) for c in "ab")
    met = one.join(other.select("a", "b", F.col("anchors").alias("others")), ["a", "b"]).where(F.arrays_overlap("anchors", "others"))
    assert met.count() == 400


def test_rows_are_linked_within_their_anchor_only():
    draw = np.random.default_rng(4)
    anchors, prints = np.repeat(np.arange(5), 60), draw.integers(0, 1 << 14, 300).astype(np.uint64)
    root = linked_rows(anchors, prints, most=1)
    for k in range(5):
        at = range(60 * k, 60 * k + 60)
        group, changed = {i: i for i in at}, True
        while changed:
            changed = False
            for i in at:
                for j in at:
                    if group[i] != group[j] and int(prints[i] ^ prints[j]).bit_count() <= 1:
                        group[i] = group[j] = min(group[i], group[j])
                        changed = True
        assert [root[i] for i in at] == [group[i] for i in at]


def test_long_text_repeated_rows_missing_ids_and_no_documents(spark):
    long = " ".join(near_copies(3, 1, 1000) * 400)
    rows = [(7, long), (7, long), (None, long), (None, "")]
    groups = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    out = sorted(((r["doc_id"] or 0, r["component_id"]) for r in groups), key=lambda row: row[0])
    assert out[2:] == [(7, 7), (7, 7)] and {c for _, c in out[:2]} == {7, None}
    assert fingerprint(long.encode(), 5) != 0
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
