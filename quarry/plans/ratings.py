"""Rating jobs: cleaned matrix cells, quarantine, incremental merge, ALS and UV
factorisation with per-iteration checkpoints, predictions and recommendations.

Fits write their factor tables and RMSE history under a run folder after every
iteration; calling a fit again with the same folder resumes after the last
finished iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import utc_day
from quarry.operators import factorization as fz
from quarry.runtime import claim_run, cut, finished_rounds, keep_by, new_run_dir, read_stored, save, task_count
from quarry.sources import sinks
from quarry.sources.days import changed_days, record_days, rows_of
from quarry.sources.tables import read_table

ALS_RANK, ALS_ITERATIONS, ALS_REG = 10, 5, 0.01
UV_RANK, UV_ITERATIONS = 3, 5
TOP_N = 10
# Pieces into which a user's ratings are cut when items are compared.
RATING_PIECES = 8
DAILY_CELLS = "user_id bigint, item_id bigint, rating double, last_rating_id bigint, day date"


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut(fz.rating_cells(_ratings(spark, tables_dir)))


def rating_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (user, item, rating) cells after cleaning and de-duplication."""
    return fz.rating_cells(_ratings(spark, tables_dir))


def rating_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row that supplies no cell, with its reason."""
    return fz.rating_quarantine(_ratings(spark, tables_dir))


def initial_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic ALS starting factors for every rated item."""
    return fz.initial_item_factors(fz.rating_cells(_ratings(spark, tables_dir)), ALS_RANK) \
        .withColumnRenamed("id", "item_id")


@dataclass
class Fit:
    users: DataFrame
    items: DataFrame
    history: DataFrame
    cells: DataFrame
    n_users: int
    n_items: int
    rank: int


def _sizes(cells: DataFrame) -> tuple[int, int]:
    row = cells.agg(F.countDistinct("user_id"), F.countDistinct("item_id")).first()
    return int(row[0]), int(row[1])


def _history(spark: SparkSession, run_dir: str, upto: int) -> DataFrame:
    """The RMSE after each iteration; a fit without cells has none."""
    paths = [f"{run_dir}/iter={i}/rmse" for i in range(1, upto + 1)]
    history = spark.read.parquet(*paths) if paths else spark.createDataFrame([], "iteration int, rmse double")
    return history.filter(F.col("rmse").isNotNull())


def _iterate(cells: DataFrame, run_dir: str, rank: int, iterations: int, settings: tuple, start: Callable[[], tuple],
             step: Callable[[DataFrame, int, DataFrame, DataFrame, str, int], DataFrame]) -> Fit:
    """Solve users, then items, ``iterations`` times; each reads the cells twice.

    ``start`` gives the first user and item factors; ``step`` solves one side, given
    the cells, kept by user, and the number of tasks that keep them, its factors so far, the other side's, its id column and the other side's size.
    Every finished iteration is written with its training RMSE.
    """
    spark = cells.sparkSession
    n_users, n_items = _sizes(cells)
    claim_run(run_dir, cells, *settings)
    done = finished_rounds(spark, run_dir, "iter", "rmse", iterations)
    if done:
        users, items = (spark.read.parquet(f"{run_dir}/iter={done}/{side}") for side in ("users", "items"))
    else:
        users, items = start()
    parts = task_count(cells)
    kept = keep_by(cells, "user_id", parts)
    for it in range(done + 1, iterations + 1):
        users = save(step(kept, parts, users, items, "user_id", n_items), f"{run_dir}/iter={it}/users")
        items = save(step(kept, parts, items, users, "item_id", n_users), f"{run_dir}/iter={it}/items")
        spark.createDataFrame([(it, fz.half_step_rmse(items))], "iteration int, rmse double").write.mode("overwrite") \
            .parquet(f"{run_dir}/iter={it}/rmse")
    kept.unpersist()
    return Fit(users.select("id", "features"), items.select("id", "features"), _history(spark, run_dir, iterations),
               cells, n_users, n_items, rank)


def als_fit(cells: DataFrame, run_dir: str, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
            reg: float = ALS_REG) -> Fit:
    """ALS from deterministic item factors, with the penalty scaled by the size of the fixed side."""
    return _iterate(cells, run_dir, rank, iterations, ("als", rank, reg), lambda: (None, fz.initial_item_factors(cells, rank)),
                    lambda kept, parts, _, fixed, key, n_fixed: fz.als_half_step(kept, fixed, key, n_fixed, reg, rank, parts))


def uv_fit(cells: DataFrame, run_dir: str, rank: int = UV_RANK, iterations: int = UV_ITERATIONS,
           freeze_last: bool = True, zero: float = 0.0) -> Fit:
    """UV decomposition by coordinate descent from an all-ones start.

    Each iteration updates the users' coordinates one at a time, then the items'.
    With ``freeze_last`` the last coordinate stays 1 on both sides.
    """
    coords = range(rank - 1 if freeze_last else rank)
    return _iterate(cells, run_dir, rank, iterations, ("uv", rank, freeze_last, zero),
                    lambda: (_ones(cells, "user_id", rank), _ones(cells, "item_id", rank)),
                    lambda kept, parts, mine, fixed, key, n_fixed: fz.uv_half_step(kept, mine, fixed, key, n_fixed, rank, coords, zero, parts))


def _write_fit(fit: Fit, out: str) -> None:
    sinks.write_rmse_history(fit.history, f"{out}/rmse_text")
    _factor_table(fit).write.mode("overwrite").parquet(f"{out}/factors")


def _factor_table(fit: Fit) -> DataFrame:
    return (fit.users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(fit.items.select(F.lit("item").alias("side"), "id", "features")))


def als_factorisation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rank: int = ALS_RANK,
                          iterations: int = ALS_ITERATIONS, reg: float = ALS_REG) -> DataFrame:
    """ALS (rank 10, 5 iterations, λ = 0.01): RMSE after each iteration."""
    out = out_dir or new_run_dir(spark, "als")
    fit = als_fit(_cells(spark, tables_dir), f"{out}/iterations", rank, iterations, reg)
    _write_fit(fit, out)
    return fit.history


def als_factor_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item factors after the five ALS iterations."""
    return _factor_table(als_fit(_cells(spark, tables_dir), new_run_dir(spark, "als-factors")))


def als_user_half_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User factors solved once from the deterministic item starts."""
    cells = _cells(spark, tables_dir)
    _, n_items = _sizes(cells)
    users = fz.als_half_step(cells, fz.initial_item_factors(cells, ALS_RANK), "user_id", n_items, ALS_REG, ALS_RANK)
    return users.select(F.col("id").alias("user_id"), "features")


def uv_decomposition_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rank: int = UV_RANK,
                         iterations: int = UV_ITERATIONS) -> DataFrame:
    """UV decomposition (rank 3, last coordinate frozen): RMSE per iteration."""
    out = out_dir or new_run_dir(spark, "uv")
    fit = uv_fit(_cells(spark, tables_dir), f"{out}/iterations", rank, iterations)
    _write_fit(fit, out)
    return fit.history


def _uv(spark: SparkSession, tables_dir: str) -> Fit:
    return uv_fit(_cells(spark, tables_dir), new_run_dir(spark, "uv-fit"))


def uv_factor_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item factors after five UV iterations."""
    return _factor_table(_uv(spark, tables_dir))


def uv_predicted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and residual of the fitted UV model on every observed cell."""
    fit = _uv(spark, tables_dir)
    return fz.predictions(fit.cells, fit.users, fit.items, fit.n_users, fit.n_items, fit.rank)


def _ones(cells: DataFrame, key: str, rank: int) -> DataFrame:
    return fz.constant_factors(cells.select(F.col(key).alias("id")).distinct(), rank)


def _first_coordinate(cells: DataFrame, side: str, fixed: DataFrame, n_fixed: int) -> DataFrame:
    """All-ones factors of one side after the update of their first coordinate."""
    return fz.uv_half_step(cells, _ones(cells, side, UV_RANK), fixed, side, n_fixed, UV_RANK, range(1))


def uv_user_coordinate_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First UV step from all-ones factors: each user's best first coordinate."""
    cells = _cells(spark, tables_dir)
    users = _first_coordinate(cells, "user_id", _ones(cells, "item_id", UV_RANK), _sizes(cells)[1])
    return users.select(F.col("id").alias("user_id"), F.col("features")[0].alias("coord0"))


def uv_item_coordinate_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's best first coordinate after the users' first coordinates moved."""
    cells = _cells(spark, tables_dir)
    n_users, n_items = _sizes(cells)
    users = cut(_first_coordinate(cells, "user_id", _ones(cells, "item_id", UV_RANK), n_items))
    items = _first_coordinate(cells, "item_id", users, n_users)
    return items.select(F.col("id").alias("item_id"), F.col("features")[0].alias("coord0"))


def uv_top_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the ten best-scoring items the user has no cell for."""
    fit = _uv(spark, tables_dir)
    return top_unrated(fit, TOP_N)


def top_unrated(fit: Fit, n: int, block_users: int = 1024, block_items: int = 4096) -> DataFrame:
    """Exact top-``n`` unrated items per user by predicted score, ties to the lower item_id.

    Users and items are packed into blocks, and every pair of blocks is one matrix
    product.  Rated items are struck out within it, so ``n`` rows per user and item
    block leave it.
    """
    rated = fit.cells.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("item_id").alias("rated"))
    fields = "ids array<bigint>, factors binary, owners array<int>, rated array<bigint>"

    def pack(size: int):
        def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in range(0, len(batch), size):
                    part = batch.iloc[k:k + size].sort_values("id")
                    lists = [np.asarray(x, np.int64) for x in part["rated"]]
                    yield pd.DataFrame({
                        "ids": [part["id"].to_numpy()], "factors": [np.stack(part["features"]).tobytes()],
                        "owners": [np.repeat(np.arange(len(part), dtype=np.int32), [len(x) for x in lists])],
                        "rated": [np.concatenate(lists)]})
        return blocks

    users = fit.users.join(rated, "id").mapInPandas(pack(block_users), fields)
    items = (fit.items.withColumn("rated", F.array().cast("array<bigint>")).mapInPandas(pack(block_items), fields)
             .select(F.col("ids").alias("items"), F.col("factors").alias("item_factors")))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, factors, owners, rated, items, item_factors in batch.itertuples(index=False):
                scores = np.frombuffer(factors).reshape(len(ids), -1) @ np.frombuffer(item_factors).reshape(len(items), -1).T
                at = np.minimum(np.searchsorted(items, rated), len(items) - 1)
                here = items[at] == rated
                scores[owners[here], at[here]] = -np.inf
                rows = np.arange(len(ids))
                for _ in range(min(n, len(items))):
                    top = scores.argmax(axis=1)
                    found = scores[rows, top]
                    left = found > -np.inf
                    yield pd.DataFrame({"user_id": ids[left], "item_id": items[top[left]], "prediction": found[left]})
                    scores[rows, top] = -np.inf

    scored = cut(users).crossJoin(cut(items)).mapInPandas(best, "user_id long, item_id long, prediction double")
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("item_id").asc())
    ranked = scored.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= n)
    return ranked.select("user_id", "place", "item_id", "prediction")


def rating_model_comparison_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                als_ranks: tuple[int, ...] = (5, 10), penalties: tuple[float, ...] = (0.01, 0.0001),
                                uv_ranks: tuple[int, ...] = (2, 3), iterations: int = 5) -> DataFrame:
    """Training and held-out error of both factorisations with several settings.

    The newest cell of every user with two or more is held out.  Cells of items
    without training cells can't be predicted and don't count.
    """
    out = out_dir or new_run_dir(spark, "rating-models")
    cells = cut(fz.rating_cells(_ratings(spark, tables_dir), keep_id=True))
    newest = cells.groupBy("user_id").agg(F.max("last_rating_id").alias("last_rating_id"), F.count(F.lit(1)).alias("n")) \
        .filter("n > 1").drop("n")
    train = cut(cells.join(newest, ["user_id", "last_rating_id"], "left_anti").select("user_id", "item_id", "rating"))
    test = cut(cells.join(newest, ["user_id", "last_rating_id"]).select("user_id", "item_id", "rating"))
    fits = [("als", rank, reg, als_fit(train, f"{out}/als-{rank}-{reg}", rank, iterations, reg))
            for rank in als_ranks for reg in penalties]
    fits += [("uv", rank, 0.0, uv_fit(train, f"{out}/uv-{rank}", rank, iterations, zero=1e-9)) for rank in uv_ranks]
    rows = []
    for model, rank, reg, fit in fits:
        train_rmse = fit.history.filter(F.col("iteration") == iterations).agg(F.max("rmse")).first()[0]
        predicted = fz.predictions(test, fit.users, fit.items, fit.n_users, fit.n_items, rank)
        rows.append((model, rank, reg, train_rmse, *fz.rmse(predicted)))
    return save(spark.createDataFrame(rows, "model string, rank int, reg double, train_rmse double, test_cells bigint, "
                                            "test_rmse double"), f"{out}/comparison")


def item_similarity_job(spark: SparkSession, tables_dir: str, min_users: int = 3) -> DataFrame:
    """Cosine similarity of the centred ratings of every two items that ``min_users`` users rated.

    Users' rating lists are cut into pieces and every two pieces of a user meet in a
    row, so a user with very many ratings spreads over tasks.
    """
    cells = _cells(spark, tables_dir)
    means = cells.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    centred = cut(cells.join(means, "user_id").select("user_id", "item_id", (F.col("rating") - F.col("mean")).alias("x")))
    lengths = cut(centred.groupBy("item_id").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length")))
    pieces = cut(centred.withColumn("piece", F.pmod(F.xxhash64("item_id"), F.lit(RATING_PIECES)).cast("int"))
                 .groupBy("user_id", "piece").agg(F.collect_list(F.struct("item_id", "x")).alias("own")))
    other = pieces.select("user_id", F.col("piece").alias("other_piece"), F.col("own").alias("other"))
    pairs = (pieces.join(other, "user_id").filter("piece <= other_piece")
             .select(F.explode("own").alias("a"), "other", (F.col("piece") == F.col("other_piece")).alias("same"))
             .select("a", F.explode("other").alias("b"), "same")
             .filter((F.col("a.item_id") < F.col("b.item_id")) | (~F.col("same") & (F.col("a.item_id") != F.col("b.item_id")))))
    sums = pairs.groupBy(F.least("a.item_id", "b.item_id").alias("item1"), F.greatest("a.item_id", "b.item_id").alias("item2")) \
        .agg(F.count(F.lit(1)).alias("common_users"), F.sum(F.col("a.x") * F.col("b.x")).alias("dot"))
    long = lengths.filter(F.col("length") >= 1e-9)
    return (sums.filter(F.col("common_users") >= min_users)
            .join(long.select(F.col("item_id").alias("item1"), F.col("length").alias("length1")), "item1")
            .join(long.select(F.col("item_id").alias("item2"), F.col("length").alias("length2")), "item2")
            .select("item1", "item2", "common_users",
                    F.round(F.col("dot") / (F.col("length1") * F.col("length2")), 6).alias("similarity")))


def rating_cells_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a stored cell table current by merging one rating day at a time.

    The store is log-structured: each merged day is a partition of that day's
    winning row per cell (zeros kept as deletion markers), written with
    partition overwrite, so re-merging a day replaces it with identical rows.
    The live table is the newest rating_id per cell across all merged days,
    minus deletion markers.  A later call with the same ``out_dir`` merges only
    days that are new or got more rows since.
    """
    out = out_dir or new_run_dir(spark, "rating-cells")
    ratings = _ratings(spark, tables_dir)
    valid = ratings.filter(fz.invalid_reason(ratings).isNull()).withColumn("day", utc_day("rated_at"))
    days = changed_days(ratings, utc_day("rated_at"), ["rating_id"], f"{out}/merged")
    if not days.isEmpty():
        merge_rating_days(rows_of(valid.withColumnRenamed("day", "rated_day"), F.col("rated_day"), days)
                          .withColumnRenamed("rated_day", "day"), f"{out}/days")
        record_days(days, f"{out}/merged")
    return live_cells(spark, f"{out}/days")


def merge_rating_days(valid_rows: DataFrame, store: str) -> None:
    """Upsert the valid rows of one or more days into the store, one partition
    per day; each partition holds the day's newest row per cell."""
    spark = valid_rows.sparkSession
    winners = valid_rows.groupBy("day", "user_id", "item_id").agg(
        F.max_by("rating", "rating_id").alias("rating"), F.max("rating_id").alias("last_rating_id"))
    winners.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def live_cells(spark: SparkSession, store: str) -> DataFrame:
    """Newest row per cell over every merged day; zero ratings delete."""
    rows = read_stored(spark, store, DAILY_CELLS)
    newest = rows.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "last_rating_id").alias("rating"), F.max("last_rating_id").alias("last_rating_id"))
    return newest.filter(F.col("rating") != 0)


# Reference SQL (DuckDB) over the raw table ``ratings``, used by the tests.
_CELLS_SQL = """
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND user_id >= 1 AND item_id >= 1
), win AS (
  SELECT user_id, item_id, arg_max(rating, rating_id) AS rating, max(rating_id) AS last_rating_id
  FROM valid GROUP BY user_id, item_id
), cells AS (SELECT user_id, item_id, rating FROM win WHERE rating <> 0),
ones AS (SELECT user_id, avg(rating - 2) AS c FROM cells GROUP BY user_id)
"""

RATING_MATRIX_CELLS_SQL = _CELLS_SQL + "SELECT user_id, item_id, rating FROM cells"

RATING_CELLS_MERGE_SQL = _CELLS_SQL + "SELECT user_id, item_id, rating, last_rating_id FROM win WHERE rating <> 0"

RATING_ROW_QUARANTINE_SQL = _CELLS_SQL + """
SELECT rating_id, CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'missing' ELSE 'bad_id' END
FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR user_id < 1 OR item_id < 1
UNION ALL
SELECT v.rating_id, CASE WHEN v.rating_id < w.last_rating_id THEN 'superseded' ELSE 'zero' END
FROM valid v JOIN win w USING (user_id, item_id)
WHERE v.rating_id < w.last_rating_id OR w.rating = 0
"""

ITEM_SIMILARITY_SQL = _CELLS_SQL + """
, centred AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cells)
, lengths AS (SELECT item_id, sqrt(sum(x * x)) AS length FROM centred GROUP BY item_id)
SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS common_users,
       round(sum(a.x * b.x) / (any_value(la.length) * any_value(lb.length)), 6) AS similarity
FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.item_id < b.item_id
JOIN lengths la ON la.item_id = a.item_id JOIN lengths lb ON lb.item_id = b.item_id
WHERE la.length >= 1e-9 AND lb.length >= 1e-9
GROUP BY a.item_id, b.item_id HAVING count(*) >= 3
"""

INITIAL_FACTORS_SQL = _CELLS_SQL + """
SELECT item_id, list_transform(range(10), lambda k: ((((item_id * 7919 + (k + 1) * 104729) % 1000) + 1) / 1001)::DOUBLE)
       AS features
FROM (SELECT DISTINCT item_id FROM cells)
"""

UV_USER_COORDINATE_UPDATE_SQL = _CELLS_SQL + "SELECT user_id, c AS coord0 FROM ones"

UV_ITEM_COORDINATE_UPDATE_SQL = _CELLS_SQL + """
SELECT item_id, CASE WHEN sum(o.c * o.c) = 0 THEN 1.0 ELSE sum(o.c * (r.rating - 2)) / sum(o.c * o.c) END AS coord0
FROM cells r JOIN ones o USING (user_id) GROUP BY item_id
"""
