import numpy as np
import pytest
from helpers import write_table

from quarry.operators import clustering as cl
from quarry.plans import clustering

SAMPLE = [(0, 1.0, 1.0), (1, 2.0, 1.0), (2, 1.0, 3.0), (3, 4.0, 2.0), (4, 10.0, 10.0), (5, 11.0, 12.0),
          (6, 13.0, 10.0), (7, 14.0, 13.0)]


def test_cure_fixture(spark):
    sample = spark.createDataFrame(SAMPLE, "point_id long, x double, y double")
    labels = {r.point_id: r.cluster_id for r in cl.single_linkage(sample, 2).collect()}
    assert labels == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1, 7: 1}
    members = cl.single_linkage(sample, 2).join(sample, "point_id")
    cents = {r.cluster_id: (r.x, r.y) for r in cl.centroids(members).collect()}
    assert cents == {0: (2.0, 1.75), 1: (12.0, 11.25)}
    reps = cl.representatives(members, 3)
    got = sorted((r.cluster_id, r.rep_rank, r.x, r.y) for r in reps.collect())
    assert got == [(0, 1, 1.0, 1.0), (0, 2, 4.0, 2.0), (0, 3, 1.0, 3.0),
                   (1, 1, 10.0, 10.0), (1, 2, 14.0, 13.0), (1, 3, 13.0, 10.0)]
    shrunk = cl.shrink(reps, cl.centroids(members), 0.2)
    pts = {(r.cluster_id, r.rep_rank): (round(r.x, 6), round(r.y, 6)) for r in shrunk.collect()}
    assert pts[(0, 1)] == (1.2, 1.15) and pts[(1, 3)] == (12.8, 10.25)
    new = spark.createDataFrame([(100, 0.0, 0.0), (101, 6.0, 6.0), (102, 8.0, 7.0), (103, 20.0, 20.0),
                                 (104, None, 1.0)], "point_id long, x double, y double")
    assigned = {r.point_id: r.cluster_id for r in cl.assign(new, shrunk).collect()}
    assert assigned == {100: 0, 101: 0, 102: 1, 103: 1}


def test_true_single_linkage_on_a_line(spark):
    line = spark.createDataFrame([(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 4.0, 0.0), (4, 7.0, 0.0)],
                                 "point_id long, x double, y double")
    labels = {r.point_id: r.cluster_id for r in cl.single_linkage(line, 2).collect()}
    assert labels == {1: 0, 2: 0, 3: 0, 4: 1}


def test_distances_between_sample_clusters(spark, tables_dir):
    # Eight pairs of neighbours, far apart along a line; each pair is a cluster.
    rows = [(2 * k + j, 10.0 * k * k + j, 0.0) for k in range(1, 9) for j in range(2)]
    write_table(spark, tables_dir, "point_sample", [*rows, (99, None, 1.0)])
    got = {(r.cluster1, r.cluster2): r.distance for r in clustering.sample_cluster_link_distances(spark, tables_dir).collect()}
    starts = [10.0 * k * k for k in range(1, 9)]
    assert got == {(a, b): pytest.approx(starts[b] - starts[a] - 1) for a in range(8) for b in range(a + 1, 8)}


def test_cluster_counts_match_single_runs(spark, tables_dir):
    rng = np.random.default_rng(1)
    rows = [(k, *xy) for k, xy in enumerate((rng.integers(0, 3, (40, 2)) * 10 + rng.random((40, 2))).tolist())]
    write_table(spark, tables_dir, "point_sample", rows[:14])
    write_table(spark, tables_dir, "points", [*rows, (99, None, 1.0)])
    got = {r.k: r for r in clustering.cure_cluster_count_job(spark, tables_dir, range(3, 5)).collect()}
    assert sorted(got) == [3, 4]
    links = [min(r.distance for r in clustering.cl.pair_distances(spark.createDataFrame(rows[:14], "point_id long, x double, y double")).collect()
                 if label[r.id1] != label[r.id2])
             for label in [{r.point_id: r.cluster_id for r in cl.single_linkage(
                 spark.createDataFrame(rows[:14], "point_id long, x double, y double"), 3).collect()}]]
    assert got[3].link_distance == pytest.approx(links[0])
    groups = {}
    for r in clustering.cure_clustering_job(spark, tables_dir, k=3).collect():
        groups.setdefault(r.cluster_id, []).append(rows[r.point_id][1:])
    away = [np.linalg.norm(np.array(g) - np.mean(g, axis=0), axis=1).sum() for g in groups.values()]
    sizes = [len(g) for g in groups.values()]
    assert (got[3].clusters, got[3].smallest, got[3].largest) == (len(groups), min(sizes), max(sizes))
    assert got[3].mean_distance == pytest.approx(sum(away) / 40)
