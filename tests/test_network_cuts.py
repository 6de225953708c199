"""Airports whose closure cuts others off, on small made-up networks and against brute force."""

import random

from aerolume.operators.graph import cut_nodes


def brute_cuts(links):
    nodes = {n for link in links for n in link}
    near = {n: {y for x, y in [*links, *((b, a) for a, b in links)] if x == n and y != n} for n in nodes}

    def reach(start, closed):
        seen, todo = {start}, [start]
        while todo:
            for y in near[todo.pop()] - seen - {closed}:
                seen.add(y)
                todo.append(y)
        return seen

    out = {}
    for v in nodes:
        rest, sizes = reach(v, None) - {v}, []
        while rest:
            piece = reach(next(iter(rest)), v)
            sizes.append(len(piece))
            rest -= piece
        if len(sizes) > 1:
            out[v] = (len(sizes), sum(sizes) - max(sizes))
    return out


def test_cut_nodes_match_brute_force_in_every_group(spark):
    graphs = {
        1: [("A", "B"), ("B", "C"), ("C", "D"), ("D", "B"), ("D", "E"), ("E", "F")],  # a ring with two tails
        2: [("H", x) for x in "ABCDE"] + [("A", "B"), ("X", "Y"), ("Z", "Z"), ("A", "H")],  # a hub, a pair, a loop
        3: [("A", "B")],
    }
    for k in range(10, 22):
        draw = random.Random(k)
        graphs[k] = [tuple(f"N{draw.randrange(14):02}" for _ in range(2)) for _ in range(draw.randrange(8, 22))]
    edges = spark.createDataFrame([(g, a, b) for g, links in graphs.items() for a, b in links], "ano long, a string, b string")
    out = {(r["ano"], r["node"]): (r["pieces"], r["cut_off"]) for r in cut_nodes(edges, "ano", "a", "b").collect()}
    assert out == {(g, v): cut for g, links in graphs.items() for v, cut in brute_cuts(links).items()}
    assert out[1, "B"] == (2, 1) and out[1, "D"] == (2, 2) and out[2, "H"] == (4, 3)
