from itertools import combinations

import numpy as np
from helpers import write_table

from quarry.operators import itemsets as it
from quarry.plans import itemsets

BASKETS = ["1,2,3", "1,2,3,4", "1,2,4", "2,3,5", "1,2,3", "4,5", "3,4,6", "1,5"]


def _baskets(spark, rows):
    return spark.createDataFrame([(i + 1, items) for i, items in enumerate(rows)], "basket_id long, items array<long>")


def test_clean_baskets(spark, tables_dir):
    # Made-up basket lines with blanks, repeats and bad tokens.
    lines = [" 3, 1,2,2 ,", "", "x12,4", "7", "1,-2", "NULL", "5,,6"]
    write_table(spark, tables_dir, "basket_lines", [(i + 1, 1, None, s) for i, s in enumerate(lines)])
    got = {r.basket_id: (r.items, r.status) for r in itemsets.clean_baskets(spark, tables_dir).collect()}
    assert got == {1: ([1, 2, 3], "ok"), 2: ([], "blank"), 3: ([], "invalid"), 4: ([7], "ok"),
                   5: ([-2, 1], "ok"), 6: ([], "invalid"), 7: ([5, 6], "ok")}


def test_pcy_fixture(spark):
    b = _baskets(spark, [sorted(int(x) for x in s.split(",")) for s in BASKETS])
    freq = it.frequent_items(b, 3)
    assert {r.item: r.support for r in freq.collect()} == {1: 5, 2: 5, 3: 5, 4: 4, 5: 3}
    buckets = it.pcy_bucket_counts(it.basket_pairs(b), 1, 2, 7, 3)
    assert {r.bucket: r.pair_count for r in buckets.collect()} == {0: 4, 1: 5, 2: 3, 3: 2, 4: 3, 5: 5, 6: 1}
    pairs = it.in_frequent_bucket(it.basket_pairs(it.restrict_to(b, freq)), buckets, 1, 2, 7)
    cands = {(r.item1, r.item2): r.support for r in it.pair_supports(pairs).collect()}
    assert {k: v for k, v in cands.items() if v >= 3} == {(1, 2): 4, (1, 3): 3, (2, 3): 4}
    assert {k: v for k, v in cands.items() if v < 3} == {(1, 4): 2, (1, 5): 1, (2, 5): 1, (3, 4): 2, (4, 5): 1}


def _brute(baskets, min_count):
    counts = {}
    for items in baskets:
        for k in range(1, len(items) + 1):
            for sub in combinations(sorted(set(items)), k):
                counts[sub] = counts.get(sub, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_son_matches_brute_force(spark):
    rows = [sorted(int(x) for x in s.split(",")) for s in BASKETS]
    got = {tuple(r.itemset): r.support for r in itemsets.son_frequent_itemsets(_baskets(spark, rows), "0.375").collect()}
    assert got == _brute(rows, 3)
    assert got[(1, 2, 3)] == 3


def test_son_matches_fp_growth(spark, small_dir):
    from pyspark.ml.fpm import FPGrowth

    ok = it.ok_baskets(itemsets._cleaned(spark, small_dir))
    n = ok.count()
    son = {tuple(r.itemset): r.support for r in itemsets.son_frequent_itemsets(ok, "0.05").collect()}
    min_count = it.exact_min_count("0.05", n)
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n).fit(ok)
    ref = {tuple(sorted(r["items"])): r["freq"] for r in fp.freqItemsets.collect() if r["freq"] >= min_count}
    assert son == ref


def test_approx_items_within_bounds(spark, small_dir):
    exact = {r.item: r.support for r in it.item_supports(it.ok_baskets(itemsets._cleaned(spark, small_dir))).collect()}
    approx = {r.item: r.support_est for r in itemsets.approx_frequent_items(spark, small_dir).collect()}
    n = itemsets._ok(spark, small_dir).count()
    min_count, eps = it.exact_min_count("0.01", n), 0.001 * n
    for item, s in exact.items():
        if s >= min_count:
            assert item in approx
    for item, est in approx.items():
        assert exact[item] >= min_count - eps and abs(est - exact[item]) <= eps


def test_subsets_of_any_size(spark):
    rows = [[1, 2, 3, 4], [5], [2, 4, 6]]
    got = sorted((r.basket_id, *r.itemset) for r in it.basket_subsets(_baskets(spark, rows), 2, 3).collect())
    assert got == sorted((k + 1, *sub) for k, items in enumerate(rows) for size in (2, 3) for sub in combinations(items, size))


def _write_baskets(spark, tables_dir, rows, stores=1):
    write_table(spark, tables_dir, "basket_lines",
                [(k + 1, k % stores + 1, None, ",".join(map(str, items))) for k, items in enumerate(rows)])


def _random_baskets(n):
    rng = np.random.default_rng(6)
    rows = [sorted(set(rng.geometric(0.12, rng.integers(1, 9)).tolist())) for _ in range(n)]
    return [sorted({*r, 90, 91, 92, 93}) if k % 4 == 0 else r for k, r in enumerate(rows)]


def test_itemsets_per_store(spark, tables_dir):
    rows = _random_baskets(240)
    _write_baskets(spark, tables_dir, rows, stores=3)
    got = {(r.store_id, *r.itemset): r.support for r in itemsets.apriori_itemsets_per_store(spark, tables_dir).collect()}
    assert got == {(s + 1, *k): v for s in range(3) for k, v in _brute(rows[s::3], 20).items()}


def test_chunk_candidates(spark, tables_dir):
    rows = _random_baskets(120)
    _write_baskets(spark, tables_dir, [*rows, *rows])
    by_id = [*rows, *rows]
    chunks = [_brute([r for k, r in enumerate(by_id) if (k + 1) % 2 == c], 2) for c in (0, 1)]
    got = {tuple(r.itemset): r.chunks for r in itemsets.son_local_candidates(spark, tables_dir).collect()}
    assert got == {k: (k in chunks[0]) + (k in chunks[1]) for k in {*chunks[0], *chunks[1]}}


def test_rules_and_labels_from_itemsets(spark, tables_dir):
    rows = _random_baskets(150)
    _write_baskets(spark, tables_dir, rows)
    found = _brute(rows, 8)  # 5 % of 150 baskets, rounded up
    want = {}
    for items, support in found.items():
        for c in items if len(items) > 1 else ():
            left = tuple(x for x in items if x != c)
            if 10 * support >= 7 * found[left]:
                want[left, c] = (support, support / found[left], support * 150 / (found[left] * found[c,]))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in itemsets.basket_association_rules_job(spark, tables_dir, support="0.05", confidence="0.7").collect()}
    assert want and got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)
    labels = itemsets.basket_frequent_itemsets(spark, tables_dir, support="0.05", smallest=2, largest=3).collect()
    assert sorted((r.basket_id, *r.itemset) for r in labels) == sorted(
        (k + 1, *s) for k, r in enumerate(rows) for s in found if len(s) in (2, 3) and set(s) <= set(r))


def test_second_bucket_filter_keeps_frequent_pairs(spark, tables_dir):
    rows = _random_baskets(150)
    _write_baskets(spark, tables_dir, rows)
    out = f"{tables_dir}/out"
    got = itemsets.pcy_multistage(spark, tables_dir, out, (1, 2, 11), (3, 5, 13), "0.1").collect()
    pairs = _brute(rows, 1)
    assert {(r.item1, r.item2) for r in got if r.is_frequent} == {k for k, v in pairs.items() if len(k) == 2 and v >= 15}
    first = itemsets.PcyRun(spark, tables_dir, (1, 2, 11), "0.1").candidates().collect()
    assert {tuple(r)[:3] for r in got} <= {tuple(r) for r in first}
    assert all(r.support == pairs[r.item1, r.item2] for r in got)
    assert spark.read.parquet(f"{out}/bucket_rates").count() == 2


def test_recommendations_match_brute_force(spark, tables_dir):
    lines = [*BASKETS, "5,5,1", "", "9", "1,2,x"]
    write_table(spark, tables_dir, "basket_lines", [(i + 1, 1, None, s) for i, s in enumerate(lines)])
    baskets = {i + 1: {int(x) for x in s.split(",")} for i, s in enumerate(lines) if s and "x" not in s}
    counts = _brute(baskets.values(), 2)
    want = {}
    for basket_id, items in baskets.items():
        for itemset, support in counts.items():
            for item in itemset:
                left = tuple(x for x in itemset if x != item)
                if left and 2 * support >= counts[left] and items.issuperset(left) and item not in items:
                    want.setdefault((basket_id, item), []).append(support / counts[left])
    got = itemsets.basket_recommendations_job(spark, tables_dir, support="0.2").collect()
    assert len(want) > 5 and len(got) == len(want)
    assert {(r.basket_id, r.item): (r.confidence, r.rules) for r in got} == {k: (max(v), len(v)) for k, v in want.items()}
