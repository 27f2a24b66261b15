"""CURE jobs over ``point_sample`` (the fixed-size fitting sample) and
``points`` (the full table): pair distances, single-linkage clusters, their
link distances and centroids, representatives, the full assignment and its
summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.runtime import cut, new_run_dir, save
from quarry.sources import sinks
from quarry.sources.tables import read_table

K, N_REPS, SHRINK = 8, 4, 0.2
K_RANGE = range(2, 13)


def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut(cl.complete_points(read_table(spark, tables_dir, "point_sample")))


def sample_members(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Complete sample points with their single-linkage cluster."""
    sample = _sample(spark, tables_dir)
    return cut(cl.single_linkage(sample, k).join(sample, "point_id"))


def sample_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True distance of every unordered pair of complete sample points."""
    return cl.pair_distances(cl.complete_points(read_table(spark, tables_dir, "point_sample")))


def single_link_sample_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample cut into eight single-linkage clusters."""
    return cl.single_linkage(_sample(spark, tables_dir), K)


def sample_cluster_link_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest-member distance between every pair of sample clusters."""
    members = sample_members(spark, tables_dir)
    dist = cl.pair_distances(members.select("point_id", "x", "y"))
    lab = members.select("point_id", "cluster_id")
    both = (dist.join(lab.select(F.col("point_id").alias("id1"), F.col("cluster_id").alias("a")), "id1")
            .join(lab.select(F.col("point_id").alias("id2"), F.col("cluster_id").alias("b")), "id2")
            .filter(F.col("a") != F.col("b")))
    return both.groupBy(F.least("a", "b").alias("cluster1"), F.greatest("a", "b").alias("cluster2")).agg(
        F.min("distance").alias("distance"))


def sample_cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean position of each sample cluster."""
    return cl.centroids(sample_members(spark, tables_dir))


def cure_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four farthest-point representatives per sample cluster."""
    return cl.representatives(sample_members(spark, tables_dir), N_REPS)


def fit_representatives(members: DataFrame, n: int = N_REPS, p: float = SHRINK):
    """Representatives of the sample clusters before and after shrinking."""
    reps = cut(cl.representatives(members, n))
    return reps, cut(cl.shrink(reps, cl.centroids(members), p))


def shrunk_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representatives moved 20% of the way to their centroid."""
    return fit_representatives(sample_members(spark, tables_dir))[1]


def cure_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = K,
                        n: int = N_REPS, p: float = SHRINK) -> DataFrame:
    """Whole CURE job: fit on the sample, assign every complete point.

    Writes the assignment, ``x,y,cluster`` lines in point order, each
    cluster's representatives before shrinking, and the points set aside for a
    missing coordinate.
    """
    out = out_dir or new_run_dir(spark, "cure")
    reps, shrunk = fit_representatives(sample_members(spark, tables_dir, k), n, p)
    points = read_table(spark, tables_dir, "points")
    assigned = save(cl.assign(points, shrunk), f"{out}/assignment")
    points.filter(F.col("x").isNull() | F.col("y").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    sinks.write_point_clusters(assigned, f"{out}/text")
    sinks.write_representatives(reps, f"{out}/representatives")
    return assigned.select("point_id", "cluster_id")


def cure_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean position of each cluster over the full assignment."""
    _, shrunk = fit_representatives(sample_members(spark, tables_dir))
    assigned = cl.assign(read_table(spark, tables_dir, "points"), shrunk)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("points"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))


def cure_cluster_count_job(spark: SparkSession, tables_dir: str, ks: range = K_RANGE, n: int = N_REPS,
                           p: float = SHRINK) -> DataFrame:
    """How well CURE fits the points with each number of clusters ``k``, to choose one.

    All ``k`` are fitted at once, as clusters of their own, numbered k * 2^16 + cluster.
    """
    sample = _sample(spark, tables_dir)
    labels, gaps = cl.single_linkage_range(sample, ks)
    members = cut(labels.join(sample, "point_id")
                  .select("point_id", "x", "y", (F.shiftleft("k", 16) + F.col("cluster_id")).alias("cluster_id")))
    _, shrunk = fit_representatives(members, n, p)
    points = read_table(spark, tables_dir, "points")
    found = [cl.assign(points, shrunk.filter(F.shiftright("cluster_id", 16) == k)) for k in gaps]
    if not found:
        return spark.createDataFrame([], "k int, link_distance double, clusters int, smallest bigint, largest bigint, "
                                         "mean_distance double")
    assigned = cut(reduce(DataFrame.unionByName, found))
    means = cut(assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"), F.avg("x").alias("mean_x"),
                                                   F.avg("y").alias("mean_y")))
    away = cl.euclid(F.col("x"), F.col("y"), F.col("mean_x"), F.col("mean_y"))
    per_cluster = (assigned.join(F.broadcast(means), "cluster_id")
                   .groupBy("cluster_id").agg(F.first("points").alias("points"), F.sum(away).alias("away")))
    distances = spark.createDataFrame(list(gaps.items()), "k int, link_distance double")
    return (per_cluster.groupBy(F.shiftright("cluster_id", 16).alias("k"))
            .agg(F.count(F.lit(1)).cast("int").alias("clusters"), F.min("points").alias("smallest"),
                 F.max("points").alias("largest"), (F.sum("away") / F.sum("points")).alias("mean_distance"))
            .join(F.broadcast(distances), "k")
            .select("k", "link_distance", "clusters", "smallest", "largest", "mean_distance"))


# Reference SQL (DuckDB) over ``point_sample``, used by the tests.
SAMPLE_PAIR_DISTANCES_SQL = """
WITH s AS (SELECT point_id, x, y FROM point_sample WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT a.point_id AS id1, b.point_id AS id2, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM s a JOIN s b ON a.point_id < b.point_id
"""
