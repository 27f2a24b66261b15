"""Rating-matrix operators: cell cleaning, quarantine, deterministic starts,
ALS half-steps, UV coordinate updates, predictions, RMSE and top-N scoring.

The matrix is kept sparse as ``(user_id, item_id, rating)`` cells and factors as
``(id, features array<double>)`` tables.  Each least-squares step joins the
cells to the fixed side's factors and sums the normal equations per id with
``groupBy().agg(sum...)``; the sums are partial aggregates, so an id holding a
large share of the cells is combined map-side instead of landing whole in one
task.  Only the per-id rank x rank solves run in Python, batched with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import BROADCAST_LIMIT_BYTES, join_kept, maybe_broadcast

FEATURE_BYTES = 8


# ----------------------------------------------------------------- cells

def invalid_reason(ratings: DataFrame) -> Column:
    """'missing' for a null id or rating, 'bad_id' for an id below 1, else null."""
    missing = F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull()
    bad = (F.col("user_id") < 1) | (F.col("item_id") < 1)
    return F.when(missing, "missing").when(bad, "bad_id")


def rating_cells(ratings: DataFrame, keep_id: bool = False) -> DataFrame:
    """Observed cells: valid rows, the largest rating_id per (user, item) wins,
    then cells whose winning rating is 0 ('not rated') are dropped."""
    valid = ratings.filter(invalid_reason(ratings).isNull())
    win = valid.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "rating_id").alias("rating"), F.max("rating_id").alias("last_rating_id"))
    cells = win.filter(F.col("rating") != 0)
    return cells if keep_id else cells.drop("last_rating_id")


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Every rating_id that supplies no cell, with the first reason that applies."""
    tagged = ratings.withColumn("reason", invalid_reason(ratings))
    bad = tagged.filter(F.col("reason").isNotNull()).select("rating_id", "reason")
    valid = tagged.filter(F.col("reason").isNull())
    latest = F.max("rating_id").over(Window.partitionBy("user_id", "item_id"))
    ranked = valid.withColumn("_latest", latest)
    reason = (F.when(F.col("rating_id") < F.col("_latest"), "superseded")
              .when(F.col("rating") == 0, "zero"))
    lost = ranked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("rating_id", "reason")
    return bad.unionByName(lost)


# --------------------------------------------------------------- factors

def initial_item_factors(cells: DataFrame, rank: int = 10) -> DataFrame:
    """Deterministic starts in (0, 1): entry k of item j is
    ((j*7919 + (k+1)*104729) mod 1000 + 1) / 1001, in integer arithmetic."""
    items = cells.select(F.col("item_id").alias("id")).distinct()
    j = F.pmod(F.col("id"), F.lit(1000))

    def entry(k: Column) -> Column:
        return (F.pmod(j * 7919 + (k + 1) * 104729, F.lit(1000)) + 1) / F.lit(1001.0)

    return items.select("id", F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), entry).alias("features"))


def constant_factors(ids: DataFrame, rank: int, value: float = 1.0) -> DataFrame:
    return ids.select("id", F.array_repeat(F.lit(value), rank).alias("features"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _attach(cells: DataFrame, factors: DataFrame, key: str, name: str, n: int, rank: int) -> DataFrame:
    side = maybe_broadcast(factors.select(F.col("id").alias(key), F.col("features").alias(name)),
                           n, rank * FEATURE_BYTES + 16)
    return cells.join(side, key)


def with_factors(cells: DataFrame, users: DataFrame, items: DataFrame, n_users: int, n_items: int,
                 rank: int) -> DataFrame:
    """Cells with the user factor ``u`` and item factor ``v`` attached.

    A factor table is broadcast when its counted size is under the limit;
    otherwise the join shuffles and adaptive execution splits skewed keys.
    """
    return _attach(_attach(cells, users, "user_id", "u", n_users, rank), items, "item_id", "v", n_items, rank)


def predictions(cells: DataFrame, users: DataFrame, items: DataFrame, n_users: int, n_items: int,
                rank: int) -> DataFrame:
    """Cells with ``prediction = u . v`` (unclipped) and ``error = rating - prediction``."""
    joined = with_factors(cells, users, items, n_users, n_items, rank)
    return joined.select("user_id", "item_id", "rating", dot("u", "v").alias("prediction")) \
        .withColumn("error", F.col("rating") - F.col("prediction"))


def rmse(predicted: DataFrame) -> tuple[int, float | None]:
    """Number of predicted cells and their root mean squared error."""
    return tuple(predicted.agg(F.count(F.lit(1)), F.sqrt(F.avg(F.col("error") * F.col("error")))).first())


# ---------------------------------------------------------------- fitting

def half_step(cells: DataFrame, fixed: DataFrame, solve_for: str, n_fixed: int, rank: int,
              solve: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
              start: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """New factors for every id on one side, given the other side's: id, features, squares and cells.

    One pass over the cells sums ``y y^T``, ``r y`` and ``r^2`` per id, where ``y`` is the
    fixed side's factor.  ``solve`` turns a batch of these matrices and vectors, and the
    ids' factors in ``start``, into new factors; without ``start`` they are zeros.  The
    sums also give the squared errors over an id's ``cells``, as ``squares``.

    If ``cells`` are kept by user in ``parts`` tasks, neither they nor the users' sums are
    shuffled, only the users' factors.
    """
    other = "item_id" if solve_for == "user_id" else "user_id"
    if parts and other == "user_id" and n_fixed * (rank * FEATURE_BYTES + 16) > BROADCAST_LIMIT_BYTES:
        joined = join_kept(cells, fixed.select(F.col("id").alias(other), F.col("features").alias("y")), other, parts)
    else:
        joined = _attach(cells, fixed, other, "y", n_fixed, rank)
    y = F.col("y")
    upper = [(a, b) for a in range(rank) for b in range(a, rank)]
    sums = [F.sum(y[a] * y[b]).alias(f"g{a}_{b}") for a, b in upper]
    sums += [F.sum(F.col("rating") * y[a]).alias(f"r{a}") for a in range(rank)]
    sums += [F.sum(F.col("rating") * F.col("rating")).alias("rr"), F.count(F.lit(1)).alias("cells")]
    normal = joined.groupBy(F.col(solve_for).alias("id")).agg(*sums)
    if start is not None:
        start = start.select("id", F.col("features").alias("start"))
        normal = join_kept(normal, start, "id", parts) if parts and solve_for == "user_id" else normal.join(start, "id")

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            gram = np.zeros((len(pdf), rank, rank))
            for a, b in upper:
                gram[:, a, b] = gram[:, b, a] = pdf[f"g{a}_{b}"]
            target = pdf[[f"r{a}" for a in range(rank)]].to_numpy(float)
            x = solve(gram, target, np.stack(pdf["start"]) if "start" in pdf else np.zeros_like(target))
            squares = pdf["rr"] - 2 * (x * target).sum(axis=1) + np.einsum("na,nab,nb->n", x, gram, x)
            yield pd.DataFrame({"id": pdf["id"], "features": list(x), "squares": squares.clip(lower=0),
                                "cells": pdf["cells"]})

    return normal.mapInPandas(solve_batches, "id long, features array<double>, squares double, cells long")


def half_step_rmse(factors: DataFrame) -> float | None:
    """Root mean squared error over all cells after a half-step; None without cells."""
    return factors.agg(F.sqrt(F.sum("squares") / F.sum("cells"))).first()[0]


def als_half_step(cells: DataFrame, fixed: DataFrame, solve_for: str, n_fixed: int, reg: float,
                  rank: int, parts: int | None = None) -> DataFrame:
    """Regularised least squares for every id on one side given the other side:
    ``(sum y y^T + reg * n_fixed * I) x = sum r y`` over the id's cells, where
    ``n_fixed`` is the number of ids on the fixed side."""
    ridge = reg * n_fixed * np.eye(rank)
    return half_step(cells, fixed, solve_for, n_fixed, rank,
                     lambda gram, target, _: np.linalg.solve(gram + ridge, target[:, :, None])[:, :, 0], parts=parts)


def uv_half_step(cells: DataFrame, mine: DataFrame, fixed: DataFrame, solve_for: str, n_fixed: int, rank: int,
                 coords: range, zero: float = 0.0, parts: int | None = None) -> DataFrame:
    """Best value of each of ``coords`` in turn for every id on one side, all else fixed.

    Coordinate ``s`` becomes ``sum w_s e / sum w_s^2``, where ``w`` is the other side's
    factor and ``e`` the rating less what the other coordinates predict.  A denominator
    of at most ``zero`` gives 1.  ``mine`` has the side's factors so far.
    """

    def update(gram: np.ndarray, target: np.ndarray, start: np.ndarray) -> np.ndarray:
        x = start.copy()
        for s in coords:
            size = gram[:, s, s]
            rest = target[:, s] - np.einsum("na,na->n", gram[:, s], x) + size * x[:, s]
            x[:, s] = np.where(size > zero, rest / np.where(size > zero, size, 1.0), 1.0)
        return x

    return half_step(cells, fixed, solve_for, n_fixed, rank, update, mine, parts)
