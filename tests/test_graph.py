from datetime import datetime

import numpy as np
import pytest
from helpers import plan_text, write_table

from quarry.operators import graph as g
from quarry.plans import graphs
from quarry.runtime import cut, join_unique, keep_by


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_hits_fixture(spark, tmp_path):
    edges = _edges(spark, [(1, 2), (1, 3), (1, 4), (2, 1), (2, 4), (3, 5), (4, 2), (4, 3), (1, 2)])
    edges = g.distinct_links(edges.withColumn("seen_at", edges.src.cast("timestamp"))).select("src", "dst")
    one, _ = g.hits(edges, 1, str(tmp_path / "one"))
    got = {(r.node, r.role): round(r.score, 5) for r in one.collect()}
    assert got == {(1, "authority"): 0.5, (2, "authority"): 1.0, (3, "authority"): 1.0, (4, "authority"): 1.0,
                   (5, "authority"): 0.5, (1, "hub"): 1.0, (2, "hub"): 0.5, (3, "hub"): 0.16667,
                   (4, "hub"): 0.66667}
    two, _ = g.hits(edges, 2, str(tmp_path / "two"))
    got = {(r.node, r.role): round(r.score, 5) for r in two.collect()}
    assert got[(5, "authority")] == 0.1 and got[(2, "hub")] == 0.41379 and got[(3, "hub")] == 0.03448


def test_kept_edges_are_not_shuffled_again(spark):
    edges = keep_by(_edges(spark, [(1, 2), (1, 3), (2, 3), (3, 1)]), "src", 3)
    scores = cut(spark.createDataFrame([(1, 1.0), (2, 0.5), (3, 0.25)], "node long, score double"))
    sums = g._propagate(edges, scores, True, 3)
    added = [line for line in plan_text(sums).splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert len(added) == 1 and "hashpartitioning(dst" in added[0]
    assert {r.node: r.score for r in sums.collect()} == {1: 0.25, 2: 1.0, 3: 1.5}
    edges.unpersist()


def test_link_sums_are_shuffled_once(spark, tmp_path, monkeypatch):
    kept, divide = [], g.max_normalise
    monkeypatch.setattr(g, "max_normalise", lambda sums: kept.append(sums.is_cached) or divide(sums))
    g.hits(_edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)]), 2, str(tmp_path / "run"))
    assert kept == [True] * 4


def test_hits_resumes(spark, tmp_path):
    edges = _edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)])
    run = str(tmp_path / "run")
    g.hits(edges, 2, run)
    resumed, rounds = g.hits(edges, 4, run)
    fresh, _ = g.hits(edges, 4, str(tmp_path / "fresh"))
    assert rounds == 4
    assert sorted(resumed.collect()) == sorted(fresh.collect())


def test_components_match_union_find(spark, small_dir):
    nodes, edges = graphs._friend_graph(spark, small_dir)
    got = {r.node: r.component for r in g.connected_components(nodes, edges).collect()}
    parent = {n: n for n in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in edges.collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in got:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    assert got == expected


CLIQUES = ([(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a < b]
           + [(a, b) for a in range(4, 8) for b in range(4, 8) if a < b]
           + [(a, b) for a in range(8, 13) for b in range(8, 13) if a < b] + [(3, 4), (7, 8)])


def test_fiedler_matches_numpy(spark):
    edges = _edges(spark, CLIQUES)
    nodes = g.all_nodes(edges)
    x = {r.node: (r.value, r.eigenvalue) for r in g.fiedler_vector(nodes, edges).collect()}
    n = 12
    lap = np.zeros((n, n))
    for a, b in CLIQUES:
        lap[a - 1, b - 1] = lap[b - 1, a - 1] = -1
    lap += np.diag(-lap.sum(axis=1))
    vals, vecs = np.linalg.eigh(lap)
    assert abs(x[1][1] - 0.177607) < 1e-6 and abs(vals[1] - x[1][1]) < 1e-8
    vec = np.array([x[i][0] for i in range(1, 13)])
    assert np.linalg.norm(lap @ vec - vals[1] * vec) < 1e-6
    assert vec[0] > 0 and abs(vec.sum()) < 1e-9


def test_spectral_clusters_fixture(spark):
    edges = _edges(spark, CLIQUES)
    got = {r.node: r.cluster_id for r in g.spectral_clusters(g.all_nodes(edges), edges, 3).collect()}
    assert got == {**{n: 0 for n in range(8, 13)}, **{n: 1 for n in (1, 2, 3)}, **{n: 2 for n in range(4, 8)}}


def test_salted_lookups_are_never_broadcast(spark, capsys):
    rows, lookup = cut(spark.range(20).withColumnRenamed("id", "k")), cut(spark.range(10).selectExpr("id AS k", "id * 2 AS v"))
    joined = join_unique(rows, lookup, "k")
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in joined.filter("v IS NOT NULL").collect()) == [(k, 2 * k) for k in range(10)]


def test_finished_hits_run_stays_finished(spark, tmp_path):
    edges = _edges(spark, [(1, 2), (1, 3), (2, 3), (3, 1)])
    rounds = [g.hits(edges, 200, str(tmp_path / "run"), tolerance=1e-3)[1] for _ in range(3)]
    assert rounds[0] > 2 and len(set(rounds)) == 1


def test_friend_degrees_keep_self_loop_people(spark, tables_dir):
    # Made-up ties: a repeat, a reversal and a person seen only with themselves.
    write_table(spark, tables_dir, "friend_edges", [(1, 2), (2, 1), (1, 2), (3, 3), (2, 4)])
    got = {r.node: r.degree for r in graphs.friend_node_degrees(spark, tables_dir).collect()}
    assert got == {1: 1, 2: 2, 3: 0, 4: 1}


def test_topic_scores_cover_reachable_pages(spark, tables_dir):
    rows = [(1, 10), (10, 11), (11, 1), (11, 12), (20, 1), (20, 21), (3, None)]
    write_table(spark, tables_dir, "links", [(a, b, datetime(2026, 3, 1)) for a, b in rows])
    got = graphs.hits_personalised(spark, tables_dir).collect()
    want, _ = g.hits(_edges(spark, rows[:4]), 10, f"{tables_dir}/want")
    assert sorted(got) == sorted(want.collect())
    assert graphs.hits_personalised(spark, tables_dir, seeds=(12, 77)).count() == 0


def test_a_run_folder_serves_one_input(spark, tmp_path):
    g.pagerank(_edges(spark, [(1, 2), (2, 1)]), 1, str(tmp_path / "run"))
    with pytest.raises(ValueError):
        g.pagerank(_edges(spark, [(1, 2), (2, 3)]), 1, str(tmp_path / "run"))


def test_normalised_fiedler_vector(spark, tables_dir):
    write_table(spark, tables_dir, "friend_edges", [*CLIQUES, (40, 41), (1, 1)])
    x = {r.node: (r.value, r.eigenvalue) for r in graphs.fiedler_vector_normalized(spark, tables_dir).collect()}
    ties = np.zeros((12, 12))
    for a, b in CLIQUES:
        ties[a - 1, b - 1] = ties[b - 1, a - 1] = 1
    size = np.sqrt(ties.sum(axis=1))
    laplacian = np.eye(12) - ties / np.outer(size, size)
    vector = np.array([x[k + 1][0] for k in range(12)])
    assert abs(np.linalg.eigvalsh(laplacian)[1] - x[1][1]) < 1e-9 and abs(vector @ size) < 1e-8
    assert np.linalg.norm(laplacian @ vector - x[1][1] * vector) <= 1e-8 and vector[0] > 0
