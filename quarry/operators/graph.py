"""Graph operators: link deduplication and adjacency, HITS, the simple undirected
friendship graph, Laplacian, connected components, Fiedler vector and repeated spectral bisection.

Graphs are node and edge DataFrames.  Iterations keep every vector distributed
in tables and cut lineage each round with a written table, so plans do not grow.
The driver only holds scalars and small coefficient matrices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.spectral import fiedler
from quarry.runtime import claim_run, cut, finished_rounds, join_kept, join_unique, keep_by, release, save, task_count

# ------------------------------------------------------------------ links

def distinct_links(links: DataFrame) -> DataFrame:
    """One row per distinct directed (src, dst) with copies and first/last seen."""
    return (
        links.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seen_at").alias("first_seen"),
             F.max("seen_at").alias("last_seen"))
    )


def adjacency(edges: DataFrame, reverse: bool = False) -> DataFrame:
    """Sorted distinct neighbour list per node (out-links, or in-links if reverse).

    The list for a node is its output row, so a hub's whole list is gathered by
    design; the edges are already distinct, so ``collect_list`` does no set work.
    """
    key, other = ("dst", "src") if reverse else ("src", "dst")
    name, deg = ("sources", "in_degree") if reverse else ("targets", "out_degree")
    return (
        edges.groupBy(F.col(key).alias("node"))
        .agg(F.array_sort(F.collect_list(other)).alias(name))
        .withColumn(deg, F.size(name))
    )


def degree_profile(edges: DataFrame) -> DataFrame:
    """Distinct out- and in-degree of every node and whether it links to itself."""
    out_side = edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                            (F.col("src") == F.col("dst")).alias("loop"))
    in_side = edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                           F.lit(False).alias("loop"))
    return out_side.unionByName(in_side).groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.max("loop").alias("self_loop"),
    )


# ------------------------------------------------------------------ HITS

def _propagate(edges: DataFrame, scores: DataFrame, forward: bool, parts: int) -> DataFrame:
    """Send each node's whole score along its edges and sum per receiving node.

    ``edges`` are kept by the sending end in ``parts`` tasks, so only scores and sums are shuffled.
    """
    send, recv = ("src", "dst") if forward else ("dst", "src")
    return (
        join_kept(edges, scores.select(F.col("node").alias(send), "score"), send, parts)
        .groupBy(F.col(recv).alias("node"))
        .agg(F.sum("score").alias("score"))
    )


def max_normalise(scores: DataFrame) -> DataFrame:
    """Divide every score by the largest (a one-row broadcast).

    ``scores`` are read twice, so sums should be persisted first.
    """
    top = F.broadcast(scores.agg(F.max("score").alias("_top")))
    return scores.crossJoin(top).select("node", (F.col("score") / F.col("_top")).alias("score"))


def hits(edges: DataFrame, rounds: int, run_dir: str, tolerance: float | None = None):
    """HITS hubs and authorities with max-normalisation and no degree division.

    Hubs start at 1 on every node with an out-edge.  Each round computes
    authorities from hubs, normalises them, then hubs from the new authorities.
    After every round both score tables are written under ``run_dir/round=R``;
    a later call with the same folder resumes after the last finished round.
    With ``tolerance`` the loop also stops after the first round in which no
    score moved by more than it.  Returns ``(scores, rounds_done)`` where scores
    has ``node, role, score``.
    """
    if rounds < 1:
        raise ValueError("HITS needs at least one round")
    spark = edges.sparkSession
    claim_run(run_dir, edges)
    start = finished_rounds(spark, run_dir, "round", "done", rounds)
    if start:
        auth = spark.read.parquet(f"{run_dir}/round={start}/authority")
        hub = spark.read.parquet(f"{run_dir}/round={start}/hub")
    else:
        auth = None
        hub = edges.select(F.col("src").alias("node")).distinct().withColumn("score", F.lit(1.0))
    r = start
    # Whether the last finished round had already settled is stored with it.
    moved = spark.read.schema("round int, moved double").parquet(f"{run_dir}/round={r}/done").first()["moved"] if start else None
    converged = tolerance is not None and moved is not None and moved <= tolerance
    parts = task_count(edges)
    by_src, by_dst = keep_by(edges, "src", parts), keep_by(edges, "dst", parts)
    while r < rounds and not converged:
        r += 1
        compare = tolerance is not None and auth is not None
        new_auth = _score(by_src, hub, True, parts, auth if compare else None, f"{run_dir}/round={r}/authority")
        new_hub = _score(by_dst, new_auth, False, parts, hub if compare else None, f"{run_dir}/round={r}/hub")
        moved = max(_max_change(new_auth), _max_change(new_hub)) if compare else None
        converged = moved is not None and moved <= tolerance
        spark.createDataFrame([(r, moved)], "round int, moved double").write.mode("overwrite").parquet(f"{run_dir}/round={r}/done")
        auth, hub = new_auth, new_hub
    by_src.unpersist()
    by_dst.unpersist()
    auth, hub = auth.select("node", "score"), hub.select("node", "score")
    scores = auth.withColumn("role", F.lit("authority")).unionByName(hub.withColumn("role", F.lit("hub")))
    return scores.select("node", "role", "score"), r


def _score(edges: DataFrame, scores: DataFrame, forward: bool, parts: int, before: DataFrame | None, path: str) -> DataFrame:
    """Write the normalised scores that ``scores`` give to the other role; their sums are shuffled once."""
    sums = _propagate(edges, scores, forward, parts).persist()
    found = save(_beside(max_normalise(sums), before), path)
    sums.unpersist()
    return found


def _beside(scores: DataFrame, before: DataFrame | None) -> DataFrame:
    """Scores with those of the round before, if given; every round scores the same nodes."""
    if before is None:
        return scores
    return scores.join(before.select("node", F.col("score").alias("before")).hint("merge"), "node", "left")


def _max_change(scores: DataFrame) -> float:
    change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
    return float(scores.agg(F.max(change)).first()[0] or 0.0)


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every ``node`` that can be reached from ``seeds`` along the edges, the seeds included."""
    reached = cut(seeds.select("node").distinct())
    newest = cut(reached)
    while not newest.isEmpty():
        found = cut(edges.join(newest.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node")).distinct()
                    .join(reached, "node", "left_anti"))
        more = cut(reached.unionByName(found))
        release(reached, newest)
        reached, newest = more, found
    return reached


# -------------------------------------------------------------- PageRank

def pagerank(edges: DataFrame, rounds: int, run_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every node after ``rounds`` rounds; scores add up to 1.

    Nodes without out-edges share their score among all nodes.  Every round is
    written under ``run_dir``, and a later call resumes after the last finished one.
    """
    spark = edges.sparkSession
    claim_run(run_dir, edges, damping)
    nodes = cut(degree_profile(edges).select("node", "out_degree"))
    # Without nodes there is no score to work out, but the plans still divide by their number.
    total = max(nodes.count(), 1)
    start = finished_rounds(spark, run_dir, "round", "scores", rounds)
    scores = (spark.read.parquet(f"{run_dir}/round={start}/scores") if start
              else nodes.withColumn("score", F.lit(1.0) / F.lit(total)))
    parts = task_count(edges)
    by_src = keep_by(edges, "src", parts)
    for r in range(start + 1, rounds + 1):
        sent = scores.filter("out_degree > 0").select("node", (F.col("score") / F.col("out_degree")).alias("score"))
        idle = F.broadcast(scores.agg(F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("score"))), F.lit(0.0)).alias("_idle")))
        received = _propagate(by_src, sent, True, parts)
        score = F.lit((1 - damping) / total) + damping * (F.coalesce("score", F.lit(0.0)) + F.col("_idle") / F.lit(total))
        scores = save(nodes.join(received, "node", "left").crossJoin(idle).select("node", "out_degree", score.alias("score")),
                      f"{run_dir}/round={r}/scores")
    by_src.unpersist()
    return scores.select("node", "score")


# ------------------------------------------------------------- undirected

def simple_edges(pairs: DataFrame) -> DataFrame:
    """Undirected simple graph: one ``src < dst`` row per connected pair."""
    return (
        pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def all_nodes(pairs: DataFrame) -> DataFrame:
    """Every id seen at either end of a row, self-loop rows included."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.filter(F.col("node").isNotNull()).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree of every node (0 for nodes with no edge)."""
    deg = both_directions(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return nodes.join(deg, "node", "left").select("node", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def laplacian(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Non-zero entries ``(i, j, value)`` of L = D - A."""
    diag = node_degrees(nodes, edges).filter(F.col("degree") > 0).select(
        F.col("node").alias("i"), F.col("node").alias("j"), F.col("degree").cast("double").alias("value"))
    off = both_directions(edges).select(F.col("src").alias("i"), F.col("dst").alias("j"),
                                        F.lit(-1.0).alias("value"))
    return diag.unionByName(off)


def remove_nodes(nodes: DataFrame, edges: DataFrame, gone: DataFrame):
    """Drop ``gone`` nodes and every edge touching them; other nodes stay."""
    g = gone.select("node")
    kept_nodes = nodes.join(g, "node", "left_anti")
    kept_edges = (edges.join(g.withColumnRenamed("node", "src"), "src", "left_anti")
                  .join(g.withColumnRenamed("node", "dst"), "dst", "left_anti")
                  .select("src", "dst"))
    return kept_nodes, kept_edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round, every node with a smaller neighbour hooks onto the smallest one,
    the hooks are flattened into stars, and the edges are contracted to distinct
    pairs of star centres.  Later rounds see centres only, so the tables shrink
    at least by half each time.  The rounds' labels are put together at the end.
    """
    left = cut(edges.select("src", "dst").filter(F.col("src") != F.col("dst")))
    rounds = []
    while not left.isEmpty():
        hooks = left.groupBy(F.greatest("src", "dst").alias("node")).agg(F.min(F.least("src", "dst")).alias("p"))
        stars = _flatten(cut(hooks))
        ends = {end: stars.select(F.col("node").alias(end), F.col("p").alias(f"{end}_p")) for end in ("src", "dst")}
        contracted = cut(join_unique(join_unique(left, ends["src"], "src"), ends["dst"], "dst")
                         .select(F.coalesce("src_p", "src").alias("src"), F.coalesce("dst_p", "dst").alias("dst"))
                         .filter(F.col("src") != F.col("dst")).distinct())
        release(left)
        left = contracted
        rounds.append(stars)
    release(left)
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("p"), F.col("p").alias("pp"))
        earlier = join_unique(rounds.pop(), later, "p").select("node", F.coalesce("pp", "p").alias("p"))
        labels = earlier.unionByName(labels)
    return nodes.join(cut(labels), "node", "left").select("node", F.coalesce("p", "node").alias("component"))


def _flatten(parent: DataFrame) -> DataFrame:
    """Pointer jumping until every node points at a root (a root may have a row of its own)."""
    while True:
        grand = parent.select(F.col("node").alias("p"), F.col("p").alias("pp"))
        step = cut(join_unique(parent.select("node", "p"), grand, "p")
                   .select("node", F.coalesce("pp", "p").alias("p"),
                           F.coalesce(F.col("pp") != F.col("p"), F.lit(False)).alias("_moved")))
        release(parent)
        parent = step
        if step.filter("_moved").isEmpty():
            return parent.drop("_moved")


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")


# ------------------------------------------------------------ Fiedler vector

ZERO_TOL = 1e-9


def fiedler_vector(nodes: DataFrame, edges: DataFrame, tol: float = 1e-7, normalised: bool = False) -> DataFrame:
    """Unit eigenvector of the second-smallest eigenvalue of L = D - A on a connected graph.

    If ``normalised``, of I - D^(-1/2) A D^(-1/2) instead.

    Returns ``node, value, eigenvalue``; the lowest node with ``|value| > 1e-9`` is
    positive.  ``tol`` bounds the norm of the residual.
    """
    degrees = cut(node_degrees(nodes, edges))
    if degrees.count() < 2:
        raise ValueError("a Fiedler vector needs at least two nodes")
    x = cut(fiedler(degrees, edges, tol, normalised))
    first = x.filter(F.abs("value") > ZERO_TOL).orderBy("node").select("value").first()
    sign = -1.0 if first is not None and first[0] < 0 else 1.0
    return x.select("node", (F.col("value") * F.lit(sign)).alias("value"), "eigenvalue")


def sign_sides(fiedler: DataFrame) -> DataFrame:
    """Side 1 for values above the zero tolerance, -1 below it, 0 otherwise."""
    side = F.when(F.col("value") > ZERO_TOL, 1).when(F.col("value") < -ZERO_TOL, -1).otherwise(0)
    return fiedler.select("node", side.alias("side"))


def largest_component(components: DataFrame) -> DataFrame:
    """Nodes of the largest component (ties: smallest component id)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(1)
    return components.join(F.broadcast(best.select("component")), "component").select("node")


def induced_edges(edges: DataFrame, keep: DataFrame) -> DataFrame:
    k = keep.select("node")
    return (edges.join(k.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(k.withColumnRenamed("node", "dst"), "dst", "left_semi"))


def spectral_clusters(nodes: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Split into ``k`` clusters by repeatedly bisecting the remainder.

    Each of the ``k - 1`` steps emits, from the remainder R, its smallest
    connected component when R is disconnected (lowest id on a tie), else the
    smaller sign side of R's Fiedler vector (the positive side on a tie; zero
    entries stay in R).  Emitted clusters are not split again; R is the last.
    """
    r_nodes, r_edges = cut(nodes.select("node")), cut(edges.select("src", "dst"))
    emitted = []
    for cid in range(k - 1):
        if r_nodes.count() <= 1:
            raise ValueError(f"the remainder has one node before {k} clusters were formed")
        comps = connected_components(r_nodes, r_edges)
        sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        if sizes.count() > 1:
            small = sizes.orderBy("size", "component").limit(1).select("component")
            part = comps.join(F.broadcast(small), "component").select("node")
        else:
            sides = cut(sign_sides(fiedler_vector(r_nodes, r_edges)))
            counts = {r["side"]: r["n"] for r in sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
            pick = 1 if counts.get(1, 0) <= counts.get(-1, 0) else -1
            part = sides.filter(F.col("side") == pick).select("node")
        part = cut(part.withColumn("cluster_id", F.lit(cid)))
        emitted.append(part)
        r_nodes, r_edges = remove_nodes(r_nodes, r_edges, part)
        r_nodes, r_edges = cut(r_nodes), cut(r_edges)
    result = r_nodes.withColumn("cluster_id", F.lit(k - 1))
    for part in emitted:
        result = result.unionByName(part)
    return result.select("node", "cluster_id")
