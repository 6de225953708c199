"""Pairs of airports with one connection, on made-up networks, against brute force and in bounded tasks."""

import random

from pyspark.sql import functions as F

from aerolume.operators.graph import two_leg_connections


def brute_connections(legs):
    direct = {(a, b) for a, b in legs if a != b and a and b}
    stops = {}
    for a, b in direct:
        for x, c in direct:
            if x == b and c != a and (a, c) not in direct:
                stops[a, c] = stops.get((a, c), 0) + 1
    return stops


def test_connections_match_brute_force_for_any_block_size(spark):
    networks = {1: [("A", "B"), ("B", "C"), ("B", "A"), ("C", "C"), ("B", "C"), (None, "A"), ("C", None)], 2: [("A", "B")]}
    for k in range(3, 9):
        draw = random.Random(k)
        networks[k] = [tuple(f"N{draw.randrange(5 * k)}" for _ in range(2)) for _ in range(20 * k)]
    edges = spark.createDataFrame([(g, a, b) for g, legs in networks.items() for a, b in legs], "ano long, a string, b string")
    right = {(g, a, c): n for g, legs in networks.items() for (a, c), n in brute_connections(legs).items()}
    for more in ({}, {"block": 50}):
        rows = two_leg_connections(edges, "ano", "a", "b", **more).collect()
        assert len(rows) == len(right) and {(r["ano"], r["a"], r["b"]): r["escalas"] for r in rows} == right
    assert two_leg_connections(edges.limit(0), "ano", "a", "b").count() == 0


def test_the_pairs_of_a_hub_are_dealt_out_over_tasks(spark):
    legs = [(1, f"I{k}", "HUB") for k in range(60)] + [(1, "HUB", f"O{k}") for k in range(60)]
    out = two_leg_connections(spark.createDataFrame(legs, "ano long, a string, b string"), "ano", "a", "b", block=100)
    tasks = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 3600 and len(tasks) > 10 and max(tasks) < 900
