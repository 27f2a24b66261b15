"""CURE clustering operators.

A bounded sample is clustered by single linkage, computed as a minimum spanning
tree (Borůvka rounds: every component takes its lightest outgoing edge, then
components are merged by pointer jumping) with the ``k - 1`` heaviest tree edges
cut.  Each cluster gets up to ``n`` well-scattered representatives by
farthest-point selection, moved a fraction ``p`` toward the centroid.  The full
point table is then assigned to the nearest shrunk representative with a
one-row broadcast of all representatives (at most ``k * n``), so the large
table is scanned once and never shuffled.

Distances are Euclidean; every tie is broken by ids, so results are
deterministic: edges order by ``(distance, id1, id2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import _flatten, connected_components
from quarry.runtime import cut


def euclid(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def complete_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def pair_distances(sample: DataFrame) -> DataFrame:
    """Distance of every unordered pair ``id1 < id2`` of sample points."""
    a = sample.select(F.col("point_id").alias("id1"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    b = sample.select(F.col("point_id").alias("id2"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    return a.join(b, F.col("id1") < F.col("id2")).select(
        "id1", "id2", euclid(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("distance"))


def minimum_spanning_tree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Minimum spanning forest under the total order ``(distance, id1, id2)``.

    Borůvka: each round every component picks its lightest outgoing edge, the
    picked edges join the tree and components merge (a component points at the
    one across its edge; of a mutual pair the smaller id stays root; pointer
    jumping flattens).  At most log2(n) rounds, each checkpointed.
    """
    comp = cut(nodes.select("node", F.col("node").alias("p")))
    tree = []
    while True:
        labelled = (edges.join(comp.select(F.col("node").alias("id1"), F.col("p").alias("c1")), "id1")
                    .join(comp.select(F.col("node").alias("id2"), F.col("p").alias("c2")), "id2")
                    .filter(F.col("c1") != F.col("c2")))
        key = F.struct("distance", "id1", "id2")
        out = labelled.select(F.col("c1").alias("c"), key.alias("e"), F.col("c2").alias("o")).unionByName(
            labelled.select(F.col("c2").alias("c"), key.alias("e"), F.col("c1").alias("o")))
        best = cut(out.groupBy("c").agg(F.min(F.struct("e", "o")).alias("b"))
                   .select("c", F.col("b.e").alias("e"), F.col("b.o").alias("o")))
        if best.isEmpty():
            break
        tree.append(best.select("e.id1", "e.id2", "e.distance").distinct())
        back = best.select(F.col("c").alias("o"), F.col("o").alias("o_back"))
        hooks = best.join(back, "o", "left").select(
            F.col("c").alias("node"),
            F.when((F.col("o_back") == F.col("c")) & (F.col("c") < F.col("o")), F.col("c"))
            .otherwise(F.col("o")).alias("h"))
        roots = cut(comp.select(F.col("p").alias("node")).distinct().join(hooks, "node", "left")
                    .select("node", F.coalesce("h", "node").alias("p")))
        roots = _flatten(roots)
        comp = cut(comp.join(roots.select(F.col("node").alias("p"), F.col("p").alias("np")), "p")
                   .select("node", F.col("np").alias("p")))
    if not tree:
        return edges.limit(0).select("id1", "id2", "distance")
    result = tree[0]
    for part in tree[1:]:
        result = result.unionByName(part)
    return cut(result.distinct())


def cut_tree(nodes: DataFrame, tree: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Clusters ``point_id, cluster_id`` left without the tree's ``k - 1`` heaviest edges, and these edges."""
    heaviest = cut(tree.orderBy(F.col("distance").desc(), F.col("id1").desc(), F.col("id2").desc())
                   .limit(max(k - 1, 0)))
    kept = cut(tree.join(heaviest, ["id1", "id2"], "left_anti")
               .select(F.col("id1").alias("src"), F.col("id2").alias("dst")))
    comps = connected_components(nodes, kept)
    labels = comps.select("component").distinct()
    numbered = labels.withColumn("cluster_id", (F.row_number().over(Window.orderBy("component")) - 1).cast("int"))
    return comps.join(F.broadcast(numbered), "component").select(F.col("node").alias("point_id"), "cluster_id"), heaviest


def single_linkage(sample: DataFrame, k: int) -> DataFrame:
    """Single-linkage clusters of the sample, ``point_id, cluster_id``, numbered
    0..k-1 by their lowest member id; merging stops at ``k`` clusters."""
    nodes = cut(sample.select(F.col("point_id").alias("node")))
    return cut_tree(nodes, minimum_spanning_tree(nodes, cut(pair_distances(sample))), k)[0]


def single_linkage_range(sample: DataFrame, ks: range) -> tuple[DataFrame, dict[int, float]]:
    """Clusters ``k, point_id, cluster_id`` for every ``k`` in ``ks`` the sample is large enough for.

    The tree is cut once, for the largest ``k``.  Fewer clusters arise by putting the
    lightest of the cut edges back, at most ``max(ks) - 1`` of them.  The second result
    is the smallest distance between two clusters for each ``k``.
    """
    nodes = cut(sample.select(F.col("point_id").alias("node")))
    tree = minimum_spanning_tree(nodes, cut(pair_distances(sample)))
    finest, removed = cut_tree(nodes, tree, max(ks))
    finest = cut(finest)
    ends = [finest.select(F.col("point_id").alias(end), F.col("cluster_id").alias(f"c{end[-1]}")) for end in ("id1", "id2")]
    edges = sorted(removed.join(ends[0], "id1").join(ends[1], "id2").select("distance", "id1", "id2", "c1", "c2").collect(), reverse=True)
    rows, gaps = [], {}
    for k in (k for k in ks if 2 <= k <= len(edges) + 1):
        label = list(range(len(edges) + 1))
        for edge in edges[k - 1:]:
            a, b = sorted((label[edge.c1], label[edge.c2]))
            label = [a if x == b else x for x in label]
        number = {x: n for n, x in enumerate(sorted(set(label)))}
        rows += [(k, c, number[x]) for c, x in enumerate(label)]
        gaps[k] = edges[k - 2].distance
    merged = sample.sparkSession.createDataFrame(rows, "k int, _finest int, cluster_id int")
    return (finest.withColumnRenamed("cluster_id", "_finest").join(F.broadcast(merged), "_finest")
            .select("k", "point_id", "cluster_id"), gaps)


def centroids(members: DataFrame) -> DataFrame:
    """Member count and mean coordinates per cluster."""
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"), F.avg("x").alias("x"), F.avg("y").alias("y"))


def representatives(members: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` scattered points per cluster: first the member with the
    smallest (x, y, point_id), then repeatedly the member farthest from its
    nearest chosen representative (ties to the lowest point_id)."""
    first = members.groupBy("cluster_id").agg(F.min(F.struct("x", "y", "point_id")).alias("r")).select(
        "cluster_id", F.col("r.point_id").alias("point_id"), F.col("r.x").alias("x"), F.col("r.y").alias("y"),
        F.lit(1).alias("rep_rank"))
    chosen = [cut(first)]
    pool = cut(members.join(first.select("cluster_id", F.col("x").alias("rx"), F.col("y").alias("ry")), "cluster_id")
               .withColumn("near", euclid(F.col("x"), F.col("y"), F.col("rx"), F.col("ry"))).drop("rx", "ry")
               .join(first.select("cluster_id", "point_id"), ["cluster_id", "point_id"], "left_anti"))
    for rank in range(2, n + 1):
        pick = cut(pool.groupBy("cluster_id").agg(F.max(F.struct(F.col("near"), (-F.col("point_id")).alias("neg"))).alias("b"))
                   .select("cluster_id", (-F.col("b.neg")).alias("point_id"))
                   .join(pool.select("cluster_id", "point_id", "x", "y"), ["cluster_id", "point_id"])
                   .withColumn("rep_rank", F.lit(rank)))
        if pick.isEmpty():
            break
        chosen.append(pick)
        step = pool.join(pick.select("cluster_id", F.col("x").alias("rx"), F.col("y").alias("ry")), "cluster_id", "left")
        pool = cut(step.withColumn("near", F.when(F.col("rx").isNull(), F.col("near")).otherwise(
            F.least("near", euclid(F.col("x"), F.col("y"), F.col("rx"), F.col("ry"))))).drop("rx", "ry")
            .join(pick.select("cluster_id", "point_id"), ["cluster_id", "point_id"], "left_anti"))
    result = chosen[0]
    for part in chosen[1:]:
        result = result.unionByName(part)
    return result.select("cluster_id", "rep_rank", "point_id", "x", "y")


def shrink(reps: DataFrame, cents: DataFrame, p: float) -> DataFrame:
    """Move each representative a fraction ``p`` toward its centroid."""
    c = cents.select("cluster_id", F.col("x").alias("cx"), F.col("y").alias("cy"))
    keep = 1.0 - p
    return reps.join(c, "cluster_id").select(
        "cluster_id", "rep_rank",
        (F.col("cx") + F.lit(keep) * (F.col("x") - F.col("cx"))).alias("x"),
        (F.col("cy") + F.lit(keep) * (F.col("y") - F.col("cy"))).alias("y"))


def assign(points: DataFrame, shrunk: DataFrame) -> DataFrame:
    """Cluster of the nearest shrunk representative (ties to the lowest
    cluster_id) for every complete point.

    All representatives travel as one broadcast row (at most ``k * n``
    entries); points keep their partitioning and are not shuffled.
    """
    reps = F.broadcast(shrunk.agg(F.collect_list(F.struct("cluster_id", "x", "y")).alias("_reps")))
    best = F.array_min(F.transform(
        "_reps",
        lambda r: F.struct(euclid(F.col("x"), F.col("y"), r["x"], r["y"]).alias("d"), r["cluster_id"].alias("c"))))
    return complete_points(points).crossJoin(reps).select("point_id", "x", "y", best["c"].alias("cluster_id"))
