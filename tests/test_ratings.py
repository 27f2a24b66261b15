import numpy as np

from helpers import plan_text, write_table

from quarry.operators import factorization as fz
from quarry.plans import ratings
from quarry.runtime import cut, keep_by

MATRIX = [[5, 2, 4, 4, 3], [3, 1, 2, 4, 1], [2, None, 3, 1, 4], [2, 5, 4, 3, 5], [4, 4, 5, 4, None]]


def _cells(spark):
    rows = [(u + 1, i + 1, float(v)) for u, row in enumerate(MATRIX) for i, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_cells_last_row_wins_and_zero_deletes(spark):
    raw = spark.createDataFrame([(1, 1, 1, 4.0), (2, 1, 1, 2.0), (3, 2, 1, 4.0), (4, 2, 1, 0.0), (5, 3, None, 1.0),
                                 (6, 0, 2, 3.0)], "rating_id long, user_id long, item_id long, rating double")
    cells = {(r.user_id, r.item_id): r.rating for r in fz.rating_cells(raw).collect()}
    assert cells == {(1, 1): 2.0}
    reasons = {r.rating_id: r.reason for r in fz.rating_quarantine(raw).collect()}
    assert reasons == {1: "superseded", 3: "superseded", 4: "zero", 5: "missing", 6: "bad_id"}


def test_uv_fixture_histories(spark, tmp_path):
    frozen = ratings.uv_fit(_cells(spark), str(tmp_path / "a"), rank=2, iterations=3, freeze_last=True)
    got = [round(r.rmse, 4) for r in frozen.history.orderBy("iteration").collect()]
    assert got == [0.996, 0.994, 0.994]
    free = ratings.uv_fit(_cells(spark), str(tmp_path / "b"), rank=2, iterations=3, freeze_last=False)
    got = [round(r.rmse, 4) for r in free.history.orderBy("iteration").collect()]
    assert got == [0.9909, 0.952, 0.7394]


def test_uv_resume_equals_straight_run(spark, tmp_path):
    run = str(tmp_path / "r")
    ratings.uv_fit(_cells(spark), run, rank=3, iterations=2)
    resumed = ratings.uv_fit(_cells(spark), run, rank=3, iterations=3)
    straight = ratings.uv_fit(_cells(spark), str(tmp_path / "s"), rank=3, iterations=3)
    assert [round(r.rmse, 10) for r in resumed.history.orderBy("iteration").collect()] == \
        [round(r.rmse, 10) for r in straight.history.orderBy("iteration").collect()]


def test_als_matches_numpy(spark, tmp_path):
    cells = _cells(spark)
    fit = ratings.als_fit(cells, str(tmp_path / "als"), rank=2, iterations=3, reg=0.01)
    m = np.array([[np.nan if v is None else v for v in row] for row in MATRIX])
    items = np.array([[((j * 7919 + (k + 1) * 104729) % 1000 + 1) / 1001 for k in range(2)] for j in range(1, 6)])
    hist = []
    for _ in range(3):
        users = np.array([np.linalg.solve(items[~np.isnan(m[u])].T @ items[~np.isnan(m[u])] + 0.05 * np.eye(2),
                                          items[~np.isnan(m[u])].T @ m[u][~np.isnan(m[u])]) for u in range(5)])
        items = np.array([np.linalg.solve(users[~np.isnan(m[:, i])].T @ users[~np.isnan(m[:, i])] + 0.05 * np.eye(2),
                                          users[~np.isnan(m[:, i])].T @ m[:, i][~np.isnan(m[:, i])])
                          for i in range(5)])
        err = (m - users @ items.T)[~np.isnan(m)]
        hist.append(np.sqrt(np.mean(err ** 2)))
    got = [r.rmse for r in fit.history.orderBy("iteration").collect()]
    assert np.allclose(got, hist, atol=1e-9)


def test_top_unrated_is_exact(spark, tmp_path):
    fit = ratings.uv_fit(_cells(spark), str(tmp_path / "t"), rank=3, iterations=2)
    top = ratings.top_unrated(fit, 2, block_users=2, block_items=2).collect()
    u = {r.id: np.array(r.features) for r in fit.users.collect()}
    v = {r.id: np.array(r.features) for r in fit.items.collect()}
    for user in u:
        rated = {i + 1 for i, val in enumerate(MATRIX[user - 1]) if val is not None}
        cands = sorted(((-(u[user] @ v[i]), i) for i in v if i not in rated))[:2]
        got = [(r.place, r.item_id) for r in top if r.user_id == user]
        assert sorted(got) == [(p + 1, i) for p, (_, i) in enumerate(cands)]


def test_models_are_compared_on_held_out_cells(spark, tables_dir):
    rng = np.random.default_rng(8)
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(1, 13) for i in range(1, 9) if rng.random() < 0.6]
    rows.append((99, 1, 3.0))  # a single cell, which stays in the training set
    rows.append((12, 50, 2.0))  # an item without training cells
    write_table(spark, tables_dir, "ratings", [(k + 1, *r, None) for k, r in enumerate(rows)])
    got = {(r.model, r.rank, r.reg): r for r in ratings.rating_model_comparison_job(
        spark, tables_dir, als_ranks=(2,), penalties=(0.01,), uv_ranks=(2,), iterations=2).collect()}
    last = {u: k for k, (u, _, _) in enumerate(rows)}
    test = [k for u, k in last.items() if u != 99]
    cells = spark.createDataFrame([r for k, r in enumerate(rows) if k not in test], "user_id long, item_id long, rating double")
    fit = ratings.uv_fit(cells, f"{tables_dir}/uv", 2, 2)
    u, v = ({r.id: np.array(r.features) for r in side.collect()} for side in (fit.users, fit.items))
    error = lambda part: np.sqrt(np.mean([(r - u[a] @ v[b]) ** 2 for a, b, r in part if b in v]))
    row = got["uv", 2, 0.0]
    assert row.test_cells == len(test) - 1 and len(got) == 2
    assert np.isclose(row.test_rmse, error([rows[k] for k in test]))
    assert np.isclose(row.train_rmse, error([r for k, r in enumerate(rows) if k not in test]))


def test_kept_cells_and_users_sums_are_not_shuffled(spark):
    cells = keep_by(_cells(spark), "user_id", 3)
    items = cut(fz.initial_item_factors(_cells(spark), 2))
    users = fz.als_half_step(cells, items, "user_id", 5, 0.01, 2, 3)
    assert "ENSURE_REQUIREMENTS" not in plan_text(users)
    plain = fz.als_half_step(_cells(spark), items, "user_id", 5, 0.01, 2)
    got, want = ({r.id: np.round(r.features, 9).tolist() for r in side.collect()} for side in (users, plain))
    assert got == want and len(got) == 5
    cells.unpersist()


def test_items_are_solved_alike_from_shuffled_user_factors(spark, monkeypatch):
    cells = keep_by(_cells(spark), "user_id", 3)
    users = cut(fz.als_half_step(cells, fz.initial_item_factors(_cells(spark), 2), "user_id", 5, 0.01, 2, 3))
    small = fz.als_half_step(cells, users, "item_id", 5, 0.01, 2, 3).collect()
    monkeypatch.setattr(fz, "BROADCAST_LIMIT_BYTES", 0)
    large = fz.als_half_step(cells, users, "item_id", 5, 0.01, 2, 3)
    assert "hashpartitioning(user_id" not in "".join(x for x in plan_text(large).splitlines() if "ENSURE_REQUIREMENTS" in x)
    assert {r.id: np.round(r.features, 9).tolist() for r in large.collect()} == \
        {r.id: np.round(r.features, 9).tolist() for r in small}
    cells.unpersist()
