"""Frequent-itemset operators: basket cleaning, pair expansion, PCY bucket
filtering, level-wise A-Priori (optionally per group), SON candidate checking
and a bounded-memory frequent-item summary.

Baskets are rows ``(basket_id, items)`` where ``items`` is a sorted array of
distinct ids.  Thresholds are inclusive counts computed exactly from a decimal
support fraction.  All counting is ``groupBy().count()`` with map-side partial
aggregation, so hot items and bundles are combined before the shuffle; the only
broadcasts are the frequent-item set (at most ``size / support`` items, where
``size`` is the mean basket size) and tables bounded by a parameter (buckets).
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import INTEGER_TOKEN
from quarry.runtime import cut, join_unique, release


def clean_baskets(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse comma-separated item lines into sorted sets of integer ids.

    Tokens are trimmed of white space and empty tokens ignored.  ``status`` is
    'blank' when no token remains, 'invalid' when any token is not a signed
    base-10 integer that fits in 64 bits, else 'ok'; ``items`` is empty unless ok.
    """
    tokens = F.filter(
        F.transform(F.split(F.col(line_col), ",", -1), lambda t: F.regexp_replace(t, r"^\s+|\s+$", "")),
        lambda t: t != "",
    )
    bad_token = F.exists("_tok", lambda t: ~t.rlike(INTEGER_TOKEN) | t.try_cast("bigint").isNull())
    status = F.when(F.size("_tok") == 0, "blank").when(bad_token, "invalid").otherwise("ok")
    items = F.array_sort(F.array_distinct(F.transform("_tok", lambda t: t.try_cast("bigint"))))
    return (
        lines.withColumn("_tok", tokens)
        .withColumn("status", status)
        .withColumn("items", F.when(F.col("status") == "ok", items).otherwise(F.array().cast("array<bigint>")))
        .drop("_tok")
    )


def ok_baskets(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("status") == "ok").drop("status")


def min_count_for(support: str | float | Decimal, n_col: str) -> Column:
    """Smallest integer count c with c >= support * n, in exact integer arithmetic."""
    frac = Fraction(Decimal(str(support)))
    p, q = frac.numerator, frac.denominator
    return F.expr(f"({p} * CAST({n_col} AS BIGINT) + {q - 1}) div {q}")


def exact_min_count(support: str | float | Decimal, n: int) -> int:
    """Python twin of :func:`min_count_for` for a known basket count."""
    frac = Fraction(Decimal(str(support)))
    return -((-frac.numerator * n) // frac.denominator)


def pair_array(items: Column | str) -> Column:
    """All unordered pairs ``struct(item1, item2)`` with item1 < item2 of a sorted set."""
    arr = F.col(items) if isinstance(items, str) else items
    return F.flatten(F.transform(
        arr,
        lambda x, i: F.transform(
            F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
            lambda y: F.struct(x.alias("item1"), y.alias("item2")),
        ),
    ))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """One row per basket and unordered pair of its distinct items."""
    return baskets.select("basket_id", F.inline(pair_array("items")))


def item_supports(baskets: DataFrame) -> DataFrame:
    """Number of baskets containing each item."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("support")
    )


def frequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    return item_supports(baskets).filter(F.col("support") >= min_count)


def restrict_to(baskets: DataFrame, frequent: DataFrame, item_col: str = "item") -> DataFrame:
    """Drop infrequent items from every basket without shuffling the baskets.

    The frequent set is gathered into one broadcast row: each frequent item has
    support of at least ``min_count``, so there are at most ``total items /
    min_count`` of them.
    """
    keep = F.broadcast(frequent.agg(F.collect_list(item_col).alias("_keep")))
    return (
        baskets.crossJoin(keep)
        .withColumn("items", F.array_sort(F.array_intersect("items", "_keep")))
        .drop("_keep")
    )


def pcy_bucket(i: Column, j: Column, a: int, b: int, n_buckets: int) -> Column:
    """``(a*i + b*j) mod n_buckets``, non-negative, with operands reduced first so
    that 64-bit ids cannot overflow."""
    n = n_buckets
    return F.pmod(
        F.lit(a % n) * F.pmod(i, F.lit(n)) + F.lit(b % n) * F.pmod(j, F.lit(n)), F.lit(n)
    )


def pcy_bucket_counts(pairs: DataFrame, a: int, b: int, n_buckets: int, min_count: int) -> DataFrame:
    """Pair occurrences (rows of ``pairs``) per hash bucket and the frequent flag."""
    return (
        pairs.select(pcy_bucket(F.col("item1"), F.col("item2"), a, b, n_buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .withColumn("is_frequent", F.col("pair_count") >= min_count)
    )


def in_frequent_bucket(pairs: DataFrame, buckets: DataFrame, a: int, b: int, n_buckets: int) -> DataFrame:
    """The pair occurrences whose bucket is frequent.

    The frequent-bucket list has at most ``n_buckets`` rows and is broadcast.
    """
    freq_buckets = F.broadcast(buckets.filter("is_frequent").select("bucket"))
    placed = pairs.withColumn("bucket", pcy_bucket(F.col("item1"), F.col("item2"), a, b, n_buckets))
    return placed.join(freq_buckets, "bucket", "left_semi").drop("bucket")


def pair_supports(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item1", "item2").agg(F.count(F.lit(1)).alias("support"))


# ------------------------------------------------------- subsets of baskets

def basket_subsets(baskets: DataFrame, smallest: int = 1, largest: int = 2) -> DataFrame:
    """One row (basket_id, itemset) per basket and subset of ``smallest`` to ``largest`` of its items."""
    if not 1 <= smallest <= largest:
        raise ValueError("subset sizes must be at least 1 and in order")
    rows = _start(baskets)
    levels = []
    for size in range(1, largest + 1):
        rows = rows if size == 1 else _extend(rows)
        if size >= smallest:
            levels.append(rows.select("basket_id", "itemset"))
    return reduce(DataFrame.unionByName, levels)


def _start(baskets: DataFrame) -> DataFrame:
    """Every single item of a basket as ``itemset``, with the basket's larger items as ``rest``."""
    return _extend(baskets.withColumn("itemset", F.array().cast("array<bigint>")).withColumnRenamed("items", "rest"))


def _extend(rows: DataFrame) -> DataFrame:
    """Extend each itemset by every item in ``rest``, which keeps the items above it."""
    others = [c for c in rows.columns if c not in ("itemset", "rest")]
    return (rows.select(*others, "itemset", "rest", F.posexplode("rest").alias("_at", "_x"))
            .select(*others, F.concat("itemset", F.array("_x")).alias("itemset"),
                    F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest")))


def contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """The rows of ``baskets``, once for each ``itemset`` that the basket contains in full.

    An item or pair of a basket finds the itemsets that begin with it; only their
    other items are compared then.  ``itemsets`` may have the columns of ``baskets``
    other than basket_id and items as well, which must agree.  Its distinct items
    must be few enough to broadcast, as frequent ones are.
    """
    on = [c for c in itemsets.columns if c in baskets.columns]
    # Written, so that the pairs below don't work out the reduced items again for every item.
    reduced = cut(restrict_to(baskets, itemsets.select(F.explode("itemset").alias("item")).distinct()))
    singles = itemsets.filter(F.size("itemset") == 1).withColumn("item1", F.get("itemset", F.lit(0)))
    larger = (itemsets.filter(F.size("itemset") > 1)
              .withColumns({"item1": F.get("itemset", F.lit(0)), "item2": F.get("itemset", F.lit(1))}))
    by_item = reduced.select("*", F.explode("items").alias("item1")).join(singles, [*on, "item1"]).drop("item1")
    by_pair = (reduced.select("*", F.inline(pair_array("items"))).join(larger, [*on, "item1", "item2"])
               .filter(F.size(F.array_except("itemset", "items")) == 0).drop("item1", "item2"))
    return by_item.unionByName(by_pair).drop("items")


def apply_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each basket, the consequents it lacks of ``rules`` (antecedent, consequent, confidence) whose antecedent it holds.

    Offers are grouped before the basket's own items are taken out, so each item is
    looked up once per basket, however many rules name it.
    """
    held = contained_itemsets(baskets, rules.select(F.col("antecedent").alias("itemset")).distinct())
    offers = (held.withColumnRenamed("itemset", "antecedent").join(rules, "antecedent")
              .groupBy("basket_id", F.col("consequent").alias("item"))
              .agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules")))
    return offers.join(baskets.select("basket_id", F.explode("items").alias("item")), ["basket_id", "item"], "left_anti")


# ---------------------------------------------------------------- A-Priori

def _generate(freq_prev: DataFrame, k: int) -> DataFrame:
    """A-Priori candidates of size k > 2: join frequent (k-1)-sets sharing a prefix,
    then keep only sets whose every (k-1)-subset is frequent."""
    left = freq_prev.select("_g", F.slice("itemset", 1, k - 2).alias("_p"),
                            F.element_at("itemset", -1).alias("_x"))
    right = left.withColumnRenamed("_x", "_y")
    cand = (left.join(right, ["_g", "_p"]).filter(F.col("_x") < F.col("_y"))
            .select("_g", F.concat("_p", F.array("_x", "_y")).alias("itemset")))
    drops = F.transform(
        F.sequence(F.lit(0), F.lit(k - 3)),
        lambda d: F.filter("itemset", lambda _v, pos: pos != d),
    )
    subsets = cand.select("_g", "itemset", F.explode(drops).alias("_sub"))
    known = freq_prev.select("_g", F.col("itemset").alias("_sub"))
    missing = subsets.join(known, ["_g", "_sub"], "left_anti").select("_g", "itemset")
    return cand.join(missing, ["_g", "itemset"], "left_anti")


def apriori(baskets: DataFrame, thresholds: DataFrame, max_size: int | None = None) -> DataFrame:
    """Level-wise frequent itemsets per group.

    ``baskets`` has ``_g`` (group key) and sorted ``items``; ``thresholds`` has
    ``_g`` and ``min_count``.  Returns ``_g, itemset, size, support`` for every
    itemset whose support within its group reaches the group's threshold.

    Baskets first lose the items that aren't frequent in their group, so all their
    pairs are candidates.  Each later level extends the itemsets that proved frequent
    by larger items of the same basket and writes those that are candidates; they are
    counted and extended from there.  The driver only learns whether a level is empty.
    """
    thresholds = cut(thresholds.select("_g", "min_count"))

    def frequent(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("_g", "itemset").agg(F.count(F.lit(1)).alias("support"))
        return cut(join_unique(counts, thresholds, "_g", "inner")
                   .filter(F.col("support") >= F.col("min_count")).drop("min_count"))

    freq = frequent(baskets.select("_g", F.explode("items").alias("_x")).select("_g", F.array("_x").alias("itemset")))
    levels = [freq.withColumn("size", F.lit(1))]
    keep = freq.groupBy("_g").agg(F.collect_list(F.element_at("itemset", 1)).alias("_keep"))
    reduced = cut(join_unique(baskets.select("_g", "items"), keep, "_g", "inner")
                  .select("_g", F.array_sort(F.array_intersect("items", "_keep")).alias("items"))
                  .filter(F.size("items") > 1))
    rows, size = _extend(_start(reduced)), 2
    while max_size is None or size <= max_size:
        if size > 2:
            extended = _extend(rows.join(freq.select("_g", "itemset"), ["_g", "itemset"], "left_semi"))
            written = cut(extended.join(_generate(freq, size), ["_g", "itemset"], "left_semi"))
            release(rows)
            rows = written
        freq = frequent(rows)
        if freq.isEmpty():
            break
        levels.append(freq.withColumn("size", F.lit(size)))
        size += 1
    return reduce(DataFrame.unionByName, levels).select("_g", "itemset", "size", "support")


# ------------------------------------------------- bounded-memory frequent items

def misra_gries(baskets: DataFrame, counters: int) -> DataFrame:
    """Approximate item supports with a Misra-Gries summary of ``counters`` slots.

    Each task summarises its partition in at most ``counters`` slots (batches of
    baskets are counted exactly with NumPy and folded in, then every slot is
    decreased by the (counters+1)-th largest count); the summaries are merged by
    item with one more such decrement.  Estimates never exceed the true count and
    fall short of it by at most ``total occurrences / (counters + 1)``.
    """
    import numpy as np
    import pandas as pd

    def _shrink(keys, vals):
        if len(vals) <= counters:
            return keys, vals
        cut_at = np.partition(vals, len(vals) - counters - 1)[len(vals) - counters - 1]
        vals = vals - cut_at
        keep = vals > 0
        return keys[keep], vals[keep]

    def summarise(batches):
        keys = np.empty(0, dtype=np.int64)
        vals = np.empty(0, dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            flat = np.concatenate([np.asarray(a, dtype=np.int64) for a in pdf["items"]] or [keys])
            if flat.size == 0:
                continue
            allk = np.concatenate([keys, flat])
            allv = np.concatenate([vals, np.ones(flat.size, dtype=np.int64)])
            u, inv = np.unique(allk, return_inverse=True)
            c = np.bincount(inv, weights=allv).astype(np.int64)
            keys, vals = _shrink(u, c)
        yield pd.DataFrame({"item": keys, "count": vals})

    parts = baskets.select("items").mapInPandas(summarise, "item long, count long")
    merged = parts.groupBy("item").agg(F.sum("count").alias("count"))
    # The (counters+1)-th largest merged count, found by a distributed top-n.
    kth = merged.orderBy(F.col("count").desc()).limit(counters + 1)
    delta = F.broadcast(kth.agg(
        F.when(F.count(F.lit(1)) > counters, F.min("count")).otherwise(F.lit(0)).alias("_delta")
    ))
    return (merged.crossJoin(delta)
            .select("item", (F.col("count") - F.col("_delta")).alias("support_est"))
            .filter(F.col("support_est") > 0))


def counters_for(total_occurrences: int, n_baskets: int, epsilon: float) -> int:
    """Slots needed so that the Misra-Gries error stays below ``epsilon * n_baskets``."""
    return math.floor(total_occurrences / (epsilon * max(n_baskets, 1))) + 1
