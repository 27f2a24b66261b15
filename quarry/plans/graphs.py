"""Link-graph and friendship-graph jobs: deduplicated links, adjacency lists,
degrees, HITS scores, connected components, the Laplacian, Fiedler vectors and
spectral partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.events import ranked_top
from quarry.runtime import cut, new_run_dir, save
from quarry.sources import sinks
from quarry.sources.tables import read_table

HITS_ROUNDS = 10
HITS_TOLERANCE = 1e-9
HITS_MAX_ROUNDS = 500
TOPIC_SEEDS = (1, 2, 3, 4, 5)
PAGERANK_ROUNDS, DAMPING = 20, 0.85
CONNECTORS = (1, 2, 3, 4, 5)
SPECTRAL_K = 4


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.distinct_links(read_table(spark, tables_dir, "links"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges, materialised once for iterative use."""
    return cut(_links(spark, tables_dir).select("src", "dst"))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct link with how often and when it was seen."""
    return _links(spark, tables_dir)


def link_adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's sorted distinct out-link targets."""
    return g.adjacency(_links(spark, tables_dir).select("src", "dst"))


def link_reverse_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's sorted distinct in-link sources."""
    return g.adjacency(_links(spark, tables_dir).select("src", "dst"), reverse=True)


def link_degree_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in- and out-degree per page and whether it links to itself."""
    return g.degree_profile(_links(spark, tables_dir).select("src", "dst"))


def hits_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    rounds: int = HITS_ROUNDS) -> DataFrame:
    """Hub and authority scores after ten max-normalised HITS rounds, with the
    per-round tables checkpointed and ``node,score`` text outputs per role."""
    out = out_dir or new_run_dir(spark, "hits")
    scores, _ = g.hits(_edges(spark, tables_dir), rounds, f"{out}/rounds")
    result = save(scores, f"{out}/scores")
    for role in ("authority", "hub"):
        sinks.write_scores(result.filter(F.col("role") == role), f"{out}/{role}")
    return result


def hits_first_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after one round: authority is normalised distinct in-degree."""
    scores, _ = g.hits(_edges(spark, tables_dir), 1, new_run_dir(spark, "hits-one"))
    return scores


def hits_until_converged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """HITS iterated until no score moves by more than 1e-9 (at most 500 rounds)."""
    out = out_dir or new_run_dir(spark, "hits-converge")
    scores, done = g.hits(_edges(spark, tables_dir), HITS_MAX_ROUNDS, f"{out}/rounds",
                          tolerance=HITS_TOLERANCE)
    return scores.withColumn("rounds", F.lit(done))


def hits_personalised(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      seeds: tuple[int, ...] = TOPIC_SEEDS, rounds: int = HITS_ROUNDS) -> DataFrame:
    """HITS scores within the pages that can be reached from seed pages."""
    out = out_dir or new_run_dir(spark, "hits-topic")
    edges = _edges(spark, tables_dir)
    scope = g.reachable(edges, spark.createDataFrame([(seed,) for seed in seeds], "node bigint"))
    inside = cut(edges.join(scope.withColumnRenamed("node", "src"), "src", "left_semi"))
    scores, _ = g.hits(inside, rounds, f"{out}/rounds")
    return scores


def pagerank_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        rounds: int = PAGERANK_ROUNDS, damping: float = DAMPING) -> DataFrame:
    """PageRank of every page after twenty rounds, each of them written."""
    out = out_dir or new_run_dir(spark, "pagerank")
    return g.pagerank(_edges(spark, tables_dir), rounds, f"{out}/rounds", damping)


def top_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest authority scores after ten rounds, with in-degrees."""
    edges = _edges(spark, tables_dir)
    scores, _ = g.hits(edges, HITS_ROUNDS, new_run_dir(spark, "hits-top"))
    auth = scores.filter(F.col("role") == "authority").select("node", "score")
    top = ranked_top(auth, [F.col("score").desc(), F.col("node").asc()], 20)
    indeg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return top.join(indeg, "node").select("place", "node", "score", "in_degree")


# ------------------------------------------------------------- friendship

def _friend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_edges")


def _friend_graph(spark: SparkSession, tables_dir: str):
    rows = _friend_rows(spark, tables_dir)
    return cut(g.all_nodes(rows)), cut(g.simple_edges(rows))


def friend_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``src < dst`` edge per tied pair, without loops or repeats."""
    return g.simple_edges(_friend_rows(spark, tables_dir))


def friend_node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbours of every person (0 for self-tie-only people)."""
    rows = _friend_rows(spark, tables_dir)
    return g.node_degrees(g.all_nodes(rows), g.simple_edges(rows))


def friend_graph_laplacian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero entries of the unnormalised Laplacian."""
    rows = _friend_rows(spark, tables_dir)
    return g.laplacian(g.all_nodes(rows), g.simple_edges(rows))


def friend_graph_minus_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees after removing the connector people 1-5 and their ties."""
    rows = _friend_rows(spark, tables_dir)
    gone = spark.createDataFrame([(c,) for c in CONNECTORS], "node bigint")
    nodes, edges = g.remove_nodes(g.all_nodes(rows), g.simple_edges(rows), gone)
    return g.node_degrees(nodes, edges)


def friend_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component (smallest member id) and component size of every person."""
    nodes, edges = _friend_graph(spark, tables_dir)
    return g.component_sizes(g.connected_components(nodes, edges))


def _largest_component_graph(spark: SparkSession, tables_dir: str):
    nodes, edges = _friend_graph(spark, tables_dir)
    keep = cut(g.largest_component(g.connected_components(nodes, edges)))
    return keep, cut(g.induced_edges(edges, keep))


def fiedler_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiedler vector and λ2 of the largest friendship component; no rows if nobody has a friend."""
    return _fiedler(spark, tables_dir)


def _fiedler(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    nodes, edges = _largest_component_graph(spark, tables_dir)
    if edges.isEmpty():
        return spark.createDataFrame([], "node bigint, value double, eigenvalue double")
    return g.fiedler_vector(nodes, edges, **settings)


def fiedler_vector_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiedler vector of the normalised Laplacian, in which people with many ties weigh no more than others."""
    return _fiedler(spark, tables_dir, tol=5e-9, normalised=True)


def spectral_bisection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign split of the largest component by its Fiedler vector."""
    return g.sign_sides(_fiedler(spark, tables_dir))


def spectral_partition_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           k: int = SPECTRAL_K) -> DataFrame:
    """Four clusters by repeated bisection of the remainder, written as one line
    of ascending ids per cluster in emission order."""
    out = out_dir or new_run_dir(spark, "spectral")
    nodes, edges = _friend_graph(spark, tables_dir)
    result = save(g.spectral_clusters(nodes, edges, k), f"{out}/clusters")
    sinks.write_graph_clusters(result, f"{out}/text")
    return result


# Reference SQL (DuckDB) over ``links`` and ``friend_edges``, used by the tests.
_DISTINCT_LINKS_SQL = """
WITH dl AS (
  SELECT src, dst, count(*) AS copies, min(seen_at) AS first_seen, max(seen_at) AS last_seen
  FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
)
"""

DISTINCT_LINKS_SQL = _DISTINCT_LINKS_SQL + """
SELECT src, dst, copies, first_seen AT TIME ZONE 'UTC', last_seen AT TIME ZONE 'UTC' FROM dl
"""

LINK_ADJACENCY_LISTS_SQL = _DISTINCT_LINKS_SQL + """
SELECT src AS node, list_sort(list(dst)) AS targets, count(*)::INTEGER AS out_degree FROM dl GROUP BY src
"""

LINK_REVERSE_ADJACENCY_SQL = _DISTINCT_LINKS_SQL + """
SELECT dst AS node, list_sort(list(src)) AS sources, count(*)::INTEGER AS in_degree FROM dl GROUP BY dst
"""

LINK_DEGREE_PROFILE_SQL = _DISTINCT_LINKS_SQL + """
, ends AS (SELECT src AS node, 1 AS o, 0 AS i, src = dst AS lp FROM dl
           UNION ALL SELECT dst, 0, 1, false FROM dl)
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, bool_or(lp) AS self_loop
FROM ends GROUP BY node
"""


def _hits_rounds_sql(rounds: int) -> str:
    """HITS unrolled into one CTE pair per round."""
    parts = [_DISTINCT_LINKS_SQL.rstrip().rstrip(")") + ")",
             ", h0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS score FROM dl)"]
    for r in range(1, rounds + 1):
        parts.append(f"""
, ar{r} AS (SELECT dl.dst AS node, sum(h.score) AS score FROM dl JOIN h{r-1} h ON dl.src = h.node GROUP BY dl.dst)
, a{r} AS (SELECT node, score / (SELECT max(score) FROM ar{r}) AS score FROM ar{r})
, hr{r} AS (SELECT dl.src AS node, sum(a.score) AS score FROM dl JOIN a{r} a ON dl.dst = a.node GROUP BY dl.src)
, h{r} AS (SELECT node, score / (SELECT max(score) FROM hr{r}) AS score FROM hr{r})""")
    parts.append(f"""
SELECT node, 'authority' AS role, score FROM a{rounds}
UNION ALL SELECT node, 'hub', score FROM h{rounds}
""")
    return "".join(parts)


HITS_SCORES_JOB_SQL = _hits_rounds_sql(HITS_ROUNDS)

HITS_FIRST_ROUND_SQL = _hits_rounds_sql(1)


def _pagerank_sql(rounds: int) -> str:
    """PageRank unrolled into one materialised CTE per round."""
    parts = [_DISTINCT_LINKS_SQL, """
, deg AS MATERIALIZED (SELECT node, sum(o) AS out_degree FROM
    (SELECT src AS node, 1 AS o FROM dl UNION ALL SELECT dst, 0 FROM dl) GROUP BY node)
, p0 AS (SELECT node, out_degree, 1.0::DOUBLE / (SELECT count(*) FROM deg) AS score FROM deg)"""]
    for r in range(1, rounds + 1):
        parts.append(f"""
, s{r} AS (SELECT dl.dst AS node, sum(p.score / p.out_degree) AS score FROM dl JOIN p{r-1} p ON dl.src = p.node GROUP BY dl.dst)
, p{r} AS MATERIALIZED (SELECT deg.node, out_degree, 0.15 / (SELECT count(*) FROM deg) + 0.85 * (coalesce(s.score, 0)
    + (SELECT coalesce(sum(score), 0) FROM p{r-1} WHERE out_degree = 0) / (SELECT count(*) FROM deg)) AS score
  FROM deg LEFT JOIN s{r} s ON deg.node = s.node)""")
    return "".join(parts) + f"\nSELECT node, score FROM p{rounds}"


PAGERANK_SCORES_JOB_SQL = _pagerank_sql(PAGERANK_ROUNDS)

_FRIEND_GRAPH_SQL = """
WITH fe AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM friend_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), nodes AS (
  SELECT DISTINCT node FROM (SELECT src AS node FROM friend_edges UNION ALL SELECT dst FROM friend_edges)
  WHERE node IS NOT NULL
), both_dirs AS (SELECT src, dst FROM fe UNION ALL SELECT dst, src FROM fe),
deg AS (SELECT n.node, count(b.dst)::BIGINT AS degree FROM nodes n LEFT JOIN both_dirs b ON n.node = b.src
        GROUP BY n.node)
"""

FRIEND_GRAPH_EDGES_SQL = _FRIEND_GRAPH_SQL + "SELECT src, dst FROM fe"

FRIEND_NODE_DEGREES_SQL = _FRIEND_GRAPH_SQL + "SELECT node, degree FROM deg"

FRIEND_GRAPH_LAPLACIAN_SQL = _FRIEND_GRAPH_SQL + """
SELECT node AS i, node AS j, degree::DOUBLE AS value FROM deg WHERE degree > 0
UNION ALL SELECT src, dst, -1.0 FROM both_dirs
"""

FRIEND_GRAPH_MINUS_CONNECTORS_SQL = _FRIEND_GRAPH_SQL + """
SELECT n.node, count(b.dst)::BIGINT AS degree
FROM nodes n LEFT JOIN both_dirs b ON n.node = b.src AND b.dst NOT IN (1, 2, 3, 4, 5)
WHERE n.node NOT IN (1, 2, 3, 4, 5) GROUP BY n.node
"""
