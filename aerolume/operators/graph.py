"""Graph algorithms over edge DataFrames, one independent graph per group.

Every algorithm takes a ``group`` column (for example the year), so all
groups advance together in the same distributed iterations.  Iterative
algorithms cut their lineage with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor re-reads the last checkpoint instead
of replaying every round, and plans stay small.
"""

from __future__ import annotations

from itertools import count
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.session import work_dir

PAIRS_PER_TASK = 1 << 18


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_links(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """Distinct unordered pairs (a < b) of different nodes linked in either direction."""
    a, b = F.col(src), F.col(dst)
    return (
        edges.where(a != b)
        .select(group, F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def triangle_count(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """Per group: linked unordered pairs (``ligacoes``) and triangles (``triangulos``).

    Each link is oriented from the endpoint of lower degree to the one of
    higher degree (ties by node), so every node has few out-links (at most
    about the square root of twice the link count).  A triangle is then
    found once, as a path u -> v -> w closed by u -> w; the path join
    therefore produces O(m^1.5) candidates in the worst case rather than all
    neighbour pairs of a hub.
    """
    links = undirected_links(edges, group, src, dst)
    ends = links.select(group, F.col("a").alias("n")).unionByName(links.select(group, F.col("b").alias("n")))
    degree = ends.groupBy(group, "n").agg(F.count(F.lit(1)).alias("deg"))
    da = degree.select(group, F.col("n").alias("a"), F.col("deg").alias("da"))
    db = degree.select(group, F.col("n").alias("b"), F.col("deg").alias("db"))
    ranked = links.join(da, [group, "a"]).join(db, [group, "b"])
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        group,
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    first = oriented.select(group, "u", F.col("v").alias("mid"))
    second = oriented.select(group, F.col("u").alias("mid"), F.col("v").alias("w"))
    paths = first.join(second, [group, "mid"])
    closing = oriented.select(group, "u", F.col("v").alias("w"))
    triangles = paths.join(closing, [group, "u", "w"], "left_semi").groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("triangulos")
    )
    link_counts = links.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("ligacoes"))
    return link_counts.join(triangles, group, "left").select(
        group, "ligacoes", F.coalesce("triangulos", F.lit(0).cast("bigint")).alias("triangulos")
    )


def two_leg_connections(legs: DataFrame, group: str, src: str, dst: str, block: int = PAIRS_PER_TASK) -> DataFrame:
    """Per group, pairs (a, c) without a direct leg but joined through some b.

    Returns ``group, src, dst, escalas`` where ``escalas`` counts the
    connecting nodes.  Starts and ends are dealt into strips, and each
    crossing of two strips is a block of pairs.  It receives every leg out of
    its starts and every leg into its ends, so all paths of a pair meet in one
    task and only legs are shuffled.  There are enough strips and tasks for a
    task to count about ``block`` pairs, however large the network or a hub.
    """
    direct = _checkpoint(legs.where(F.col(src) != F.col(dst)).select(group, src, dst).distinct())
    ends = direct.select(group, F.col(src).alias("n"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        direct.select(group, F.col(dst).alias("n"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    degree = ends.groupBy(group, "n").agg(F.sum("o").alias("o"), F.sum("i").alias("i"))
    # No more pairs than paths, nor than starts times ends.
    pairs = F.least(F.sum(F.col("o") * (F.col("i") + 1)), F.count_if(F.col("o") > 0) * F.count_if(F.col("i") > 0))
    largest, total = degree.groupBy(group).agg(pairs.alias("pairs")).agg(F.max("pairs"), F.sum("pairs")).first()
    strips, tasks = ceil(sqrt((largest or 1) / block)), ceil((total or 1) / block)

    def strip(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(strips)).cast("int")

    nobody = F.lit(None)
    into = direct.select(group, F.col(dst).alias("b"), F.col(src).alias("a"), nobody.alias("c"))
    # A start also leads to itself, so its direct legs show up as paths with b = a.
    itself = direct.select(group, F.col(src).alias("b"), F.col(src).alias("a"), nobody.alias("c")).distinct()
    out = direct.select(group, F.col(src).alias("b"), nobody.alias("a"), F.col(dst).alias("c"))
    every_strip = F.sequence(F.lit(0), F.lit(strips - 1))
    blocks = F.when(F.col("a").isNotNull(), F.transform(every_strip, lambda s: strip("a") * strips + s)).otherwise(
        F.transform(every_strip, lambda s: s * strips + strip("c"))
    )
    dealt = into.unionByName(itself).unionByName(out).withColumn("block", F.explode(blocks))
    through = dealt.repartition(tasks, group, "block").groupBy(group, "block", "b").agg(
        F.collect_list("a").alias("a"), F.collect_list("c").alias("c")
    )
    paths = through.withColumn("a", F.explode("a")).withColumn("c", F.explode("c")).where(F.col("a") != F.col("c"))
    counted = paths.groupBy(group, "block", "a", "c").agg(
        F.count(F.lit(1)).cast("bigint").alias("escalas"), F.max(F.col("a") == F.col("b")).alias("direct")
    )
    return counted.where(~F.col("direct")).select(group, F.col("a").alias(src), F.col("c").alias(dst), "escalas")


def pagerank(edges: DataFrame, group: str, src: str, dst: str, weight: str, damping: float = 0.85,
             max_iter: int = 500, tol: float = 1e-10, check_every: int = 5) -> DataFrame:
    """Weighted PageRank per group; the mass of nodes without out-links is spread evenly.

    ``edges`` holds one row per (group, src, dst) with a positive weight.
    The ranks solve PR(v) = (1-d)/N + d * (sum over u->v of PR(u) w(u,v)/out(u)
    + dangling/N).  With uniform teleport and uniform dangling spread, PR is
    the normalised solution of x = (1-d)/N + d * P'x, where P' simply has no
    out-links for dangling nodes; iterating that form needs no per-round
    group total.

    Each round joins the edges with the current vector and sums the
    contributions per node, with the teleport term added in the same
    aggregation.  Rounds are chained lazily and checkpointed every
    ``check_every`` rounds, when the largest relative change is compared with
    ``tol``; ranks that have not settled after ``max_iter`` rounds are an error.
    Returns ``group, node, pagerank``.
    """
    e = edges.select(group, F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy(group, "u").agg(F.sum("w").alias("out_w"))
    d = float(damping)
    trans = _checkpoint(
        e.join(out_w, [group, "u"]).select(group, "u", F.col("v").alias("node"),
                                           (F.lit(d) * F.col("w") / F.col("out_w")).alias("p"))
    )
    nodes = (
        e.select(group, F.col("u").alias("node")).unionByName(e.select(group, F.col("v").alias("node"))).distinct()
    )
    n = nodes.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("n"))
    base = _checkpoint(nodes.join(n, group).select(group, "node", (F.lit(1 - d) / F.col("n")).alias("t"),
                                                   (F.lit(1.0) / F.col("n")).alias("x")))
    teleport = base.select(group, "node", F.col("t").alias("c"))
    x = base.select(group, "node", "x")
    for i in range(1, max_iter + 1):
        vec = x.select(group, F.col("node").alias("u"), "x")
        contrib = trans.join(vec, [group, "u"]).select(group, "node", (F.col("x") * F.col("p")).alias("c"))
        step = contrib.unionByName(teleport).groupBy(group, "node").agg(F.sum("c").alias("x"))
        if i % check_every == 0 or i == max_iter:
            step = _checkpoint(step.join(x.select(group, "node", F.col("x").alias("old")), [group, "node"]))
            delta = step.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")).alias("m")).first()["m"]
            x = step.drop("old")
            if delta is None or delta < tol:
                break
        else:
            x = step
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    total = x.groupBy(group).agg(F.sum("x").alias("_sum"))
    return x.join(total, group).select(group, "node", (F.col("x") / F.col("_sum")).alias("pagerank"))


def connected_components(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """Per group, each node's component labelled by its smallest node, and the component size.

    Minimum-label propagation: every round each node takes the smallest
    label among itself and its neighbours, until no label changes.
    Returns ``group, node, component, size``.
    """
    a, b = F.col(src), F.col(dst)
    adj = (
        edges.select(group, a.alias("x"), b.alias("y"))
        .unionByName(edges.select(group, b.alias("x"), a.alias("y")))
        .where(F.col("x") != F.col("y"))
        .distinct()
    )
    adj = _checkpoint(adj)
    nodes = edges.select(group, a.alias("node")).unionByName(edges.select(group, b.alias("node"))).distinct()
    labels = _checkpoint(nodes.select(group, "node", F.col("node").alias("label")))
    while True:
        incoming = (
            adj.join(labels.select(group, F.col("node").alias("x"), "label"), [group, "x"])
            .groupBy(group, F.col("y").alias("node"))
            .agg(F.min("label").alias("nl"))
        )
        new = labels.join(incoming, [group, "node"], "left").select(
            group, "node", F.col("label").alias("old"),
            F.least("label", F.coalesce("nl", F.col("label"))).alias("label"),
        )
        new = _checkpoint(new)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.drop("old")
        if changed == 0:
            break
    sizes = labels.groupBy(group, "label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, [group, "label"]).select(group, "node", F.col("label").alias("component"), "size")


def bfs_hops(edges: DataFrame, group: str, src: str, dst: str, sources: DataFrame) -> DataFrame:
    """Fewest directed edges from a start node to every reachable node, per group.

    ``sources`` holds a ``node`` column: the start, in every group where it
    appears in the edges (0 hops there).  Each round expands the frontier by
    one edge and drops nodes already reached.  Returns ``group, node, hops``.
    """
    e = _checkpoint(edges.select(group, F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    present = e.select(group, F.col("u").alias("node")).unionByName(e.select(group, F.col("v").alias("node"))).distinct()
    start = present.join(F.broadcast(sources.select("node").distinct()), "node", "left_semi").select(group, "node")
    visited = _checkpoint(start.withColumn("hops", F.lit(0)))
    frontier = visited
    for k in count(1):
        reached = (
            e.join(frontier.select(group, F.col("node").alias("u")), [group, "u"])
            .select(group, F.col("v").alias("node")).distinct()
            .join(visited.select(group, "node"), [group, "node"], "left_anti")
        )
        reached = _checkpoint(reached.withColumn("hops", F.lit(k)))
        if reached.limit(1).count() == 0:
            break
        visited = _checkpoint(visited.unionByName(reached))
        frontier = reached
    return visited


def _rooted_tree(adjacent: DataFrame, roots: DataFrame, group: str) -> DataFrame:
    """``group, node, path``: a breadth-first tree of every component, each node with its way from the root."""
    tree = frontier = _checkpoint(roots.select(group, "node", F.array("node").alias("path")))
    while not frontier.isEmpty():
        reached = (
            adjacent.join(frontier.select(group, F.col("node").alias("x"), "path"), [group, "x"])
            .groupBy(group, F.col("y").alias("node")).agg(F.min_by("path", "x").alias("path"))
            .join(tree.select(group, "node"), [group, "node"], "left_anti")
        )
        frontier = _checkpoint(reached.select(group, "node", F.array_append("path", F.col("node")).alias("path")))
        tree = _checkpoint(tree.unionByName(frontier))
    return tree


def cut_nodes(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """Per group, the nodes whose removal splits their component.

    Returns ``group, node, pieces, cut_off``: into how many pieces the rest of
    the component falls, and how many nodes lie outside the largest piece.
    Direction and repeated edges do not matter.

    Every link outside a breadth-first tree closes a cycle with the two tree
    paths to its ends, and no single node can cut a cycle.  So the children of
    a node stay together without it if they lie on a chain of such cycles, and
    each remaining bundle of subtrees is a piece.  The work per link grows with
    the depth of the tree, which is small in a transport network.
    """
    links = _checkpoint(undirected_links(edges, group, src, dst))
    adjacent = links.select(group, F.col("a").alias("x"), F.col("b").alias("y"))
    adjacent = _checkpoint(adjacent.unionByName(links.select(group, F.col("b").alias("x"), F.col("a").alias("y"))))
    components = _checkpoint(connected_components(links, group, "a", "b"))
    tree = _rooted_tree(adjacent, components.where("node = component"), group)
    tree = _checkpoint(tree.withColumn("parent", F.get("path", F.size("path") - 2)))

    ends = links
    for end in "ab":
        ends = ends.join(tree.select(group, F.col("node").alias(end), F.col("path").alias(f"path_{end}"),
                                     F.col("parent").alias(f"parent_{end}")), [group, end])
    closing = ends.where(~F.col("parent_a").eqNullSafe(F.col("b")) & ~F.col("parent_b").eqNullSafe(F.col("a")))
    on_cycle = F.concat(F.array_except("path_a", "path_b"), F.array_except("path_b", "path_a"))
    bundles = connected_components(closing.select(group, "a", F.explode(on_cycle).alias("on")).distinct(), group, "a", "on")

    bundle = F.coalesce("component", "node")
    below = tree.select(group, F.explode("path").alias("node")).groupBy(group, "node").agg(F.count(F.lit(1)).alias("below"))
    nodes = _checkpoint(tree.select(group, "node", "parent").join(below, [group, "node"]).join(
        bundles.drop("size"), [group, "node"], "left"
    ).select(group, "node", "parent", "below", F.when(F.col("parent").isNotNull(), bundle).alias("bundle")))
    parents = nodes.select(group, F.col("node").alias("parent"), F.col("bundle").alias("upward"))
    own = nodes.join(parents, [group, "parent"]).where(~F.col("bundle").eqNullSafe(F.col("upward")))
    pieces = own.groupBy(group, "parent", "upward", "bundle").agg(F.sum("below").alias("nodes"))
    down = pieces.groupBy(group, F.col("parent").alias("node"), "upward").agg(
        F.count(F.lit(1)).alias("down"), F.max("nodes").alias("largest"), F.sum("nodes").alias("total")
    )
    others = F.col("size") - 1
    up = others - F.col("total")  # what hangs together with the parent; nothing for a root
    return down.join(components.select(group, "node", "size"), [group, "node"]).select(
        group, "node",
        (F.col("down") + F.col("upward").isNotNull().cast("bigint")).alias("pieces"),
        (others - F.greatest("largest", up)).alias("cut_off"),
    ).where("pieces > 1")
