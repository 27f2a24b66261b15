"""Basket jobs: cleaning, size profile, pair counts, PCY, A-Priori per store,
SON and bounded-memory frequent items.

Every job reads ``basket_lines`` from ``tables_dir`` and works on the 'ok'
baskets (sorted sets of distinct integer ids).  Support thresholds are inclusive
and computed exactly from decimal fractions of the basket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as it
from quarry.runtime import cut, new_run_dir, save
from quarry.sources import sinks
from quarry.sources.tables import read_table

SUPPORT = "0.01"
# Bucket functions (a * i + b * j) mod n, as (a, b, n).
PCY_HASHING = (47, 1, 100003)
PCY_SECOND_HASHING = (1009, 31, 99991)
STORE_SUPPORT, STORE_FLOOR = "0.02", 20
CONFIDENCE = "0.5"
SON_CHUNKS = 2
APPROX_EPSILON = 0.001


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "basket_lines").select("basket_id", "store_id", "line")
    return it.clean_baskets(lines).drop("line")


def _ok(spark: SparkSession, tables_dir: str, materialise: bool = False) -> DataFrame:
    ok = it.ok_baskets(_cleaned(spark, tables_dir))
    return cut(ok) if materialise else ok


def clean_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket line as a sorted item set with its status."""
    return _cleaned(spark, tables_dir).select("basket_id", "store_id", "items", "status")


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets per size and the pair occurrences they generate."""
    sizes = _ok(spark, tables_dir).select(F.size("items").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets")).withColumn(
        "pairs", F.col("baskets") * F.col("size") * (F.col("size") - 1) / 2
    ).withColumn("pairs", F.col("pairs").cast("bigint"))


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items in at least 1% of the ok baskets (rounded up)."""
    ok = _ok(spark, tables_dir)
    total = F.broadcast(ok.agg(F.count(F.lit(1)).alias("n")))
    return (it.item_supports(ok).crossJoin(total)
            .filter(F.col("support") >= it.min_count_for(SUPPORT, "n")).select("item", "support"))


def basket_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket expanded into its unordered item pairs."""
    return it.basket_pairs(_ok(spark, tables_dir))


def all_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact support of every co-occurring pair (no threshold)."""
    return it.pair_supports(it.basket_pairs(_ok(spark, tables_dir)))


class PcyRun:
    """The intermediate tables of one PCY run over materialised ok baskets.

    ``hashing`` is (a, b, number of buckets) of the bucket function.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, hashing: tuple[int, int, int] = PCY_HASHING,
                 support: str = SUPPORT):
        self.hashing = hashing
        self.baskets = _ok(spark, tables_dir, materialise=True)
        self.min_count = it.exact_min_count(support, self.baskets.count())
        self.freq_items = cut(it.frequent_items(self.baskets, self.min_count))
        self.buckets = cut(it.pcy_bucket_counts(it.basket_pairs(self.baskets), *hashing, self.min_count))

    def surviving_pairs(self) -> DataFrame:
        """Every occurrence of a pair of frequent items in a frequent bucket.

        Baskets lose their infrequent items first, so other pairs are never formed.
        """
        pairs = it.basket_pairs(cut(it.restrict_to(self.baskets, self.freq_items)))
        return it.in_frequent_bucket(pairs, self.buckets, *self.hashing)

    def candidates(self) -> DataFrame:
        return it.pair_supports(self.surviving_pairs())

    def bucket_rate(self) -> DataFrame:
        return bucket_rate(self.buckets, self.hashing[2])


def bucket_rate(buckets: DataFrame, n_buckets: int) -> DataFrame:
    """Share of all buckets, empty ones included, that are frequent."""
    frequent = buckets.agg(F.count_if("is_frequent").alias("frequent_buckets"))
    return frequent.select(
        "frequent_buckets",
        F.lit(n_buckets).cast("bigint").alias("n_buckets"),
        F.round(F.col("frequent_buckets") / F.lit(n_buckets), 3).alias("rate"),
    )


def pcy_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First PCY pass: pair occurrences per non-empty bucket."""
    return PcyRun(spark, tables_dir).buckets


def pcy_frequent_bucket_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buckets (empty ones included) that are frequent."""
    return PcyRun(spark, tables_dir).bucket_rate()


def pcy_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of frequent items in a frequent bucket, with their support."""
    return PcyRun(spark, tables_dir).candidates()


def pcy_false_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates that proved infrequent."""
    run = PcyRun(spark, tables_dir)
    return run.candidates().filter(F.col("support") < run.min_count)


def pcy_frequent_pairs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           hashing: tuple[int, int, int] = PCY_HASHING, support: str = SUPPORT) -> DataFrame:
    """Whole PCY job: frequent items and pairs, plus failed candidates and the
    frequent-bucket share written beside them."""
    out = out_dir or new_run_dir(spark, "pcy")
    run = PcyRun(spark, tables_dir, hashing, support)
    cands = save(run.candidates(), f"{out}/candidates")
    singles = run.freq_items.select(F.array("item").alias("itemset"), F.lit(1).alias("size"), "support")
    pairs = cands.filter(F.col("support") >= run.min_count).select(
        F.array("item1", "item2").alias("itemset"), F.lit(2).alias("size"), "support")
    result = save(singles.unionByName(pairs), f"{out}/itemsets")
    sinks.write_itemsets(result, f"{out}/frequentset", separator=", ")
    sinks.write_pairs(cands.filter(F.col("support") < run.min_count), f"{out}/false_candidates")
    run.bucket_rate().write.mode("overwrite").parquet(f"{out}/bucket_rate")
    return result


def pcy_multistage(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   hashing: tuple[int, int, int] = PCY_HASHING,
                   second_hashing: tuple[int, int, int] = PCY_SECOND_HASHING, support: str = SUPPORT) -> DataFrame:
    """Pairs left by PCY and a second bucket filter over its surviving pairs, with their support.

    The share of frequent buckets of both stages is written beside the result.
    """
    out = out_dir or new_run_dir(spark, "pcy-multistage")
    run = PcyRun(spark, tables_dir, hashing, support)
    pairs = run.surviving_pairs()
    second = cut(it.pcy_bucket_counts(pairs, *second_hashing, run.min_count))
    stages = (run.bucket_rate().withColumn("stage", F.lit(1))
              .unionByName(bucket_rate(second, second_hashing[2]).withColumn("stage", F.lit(2))))
    stages.write.mode("overwrite").parquet(f"{out}/bucket_rates")
    return (it.pair_supports(it.in_frequent_bucket(pairs, second, *second_hashing))
            .withColumn("is_frequent", F.col("support") >= run.min_count))


def _thresholds(baskets: DataFrame, support: str, floor: int = 1) -> DataFrame:
    """Smallest frequent count within each group of baskets."""
    return baskets.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).select(
        "_g", F.greatest(it.min_count_for(support, "n"), F.lit(floor)).alias("min_count"))


def apriori_itemsets_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets within each store at max(ceil(2% of its baskets), 20)."""
    baskets = _ok(spark, tables_dir, materialise=True).withColumn("_g", F.col("store_id").cast("bigint"))
    found = it.apriori(baskets, _thresholds(baskets, STORE_SUPPORT, STORE_FLOOR))
    return found.select(F.col("_g").cast("int").alias("store_id"), "itemset", "size", "support")


def _chunked(baskets: DataFrame, n_chunks: int) -> DataFrame:
    return baskets.select("basket_id", "items", F.pmod(F.col("basket_id"), F.lit(n_chunks)).cast("bigint").alias("_g"))


def son_local_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON first phase: itemsets frequent within at least one basket chunk."""
    chunks = _chunked(_ok(spark, tables_dir, materialise=True), SON_CHUNKS)
    local = it.apriori(chunks, _thresholds(chunks, SUPPORT))
    return local.groupBy("itemset").agg(
        F.first("size").alias("size"), F.count(F.lit(1)).cast("int").alias("chunks"))


def son_frequent_itemsets(baskets: DataFrame, support: str, n_chunks: int = SON_CHUNKS) -> DataFrame:
    """SON: mine each chunk locally, complete the counts and keep the globally frequent itemsets.

    A chunk in which an itemset is frequent has counted it already.  So only the
    other chunks of the itemsets that some chunk lacks are searched again.
    """
    chunks = _chunked(baskets, n_chunks)
    local = cut(it.apriori(chunks, _thresholds(chunks, support)).select("_g", "itemset", "support"))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(n_chunks - 1).cast("bigint"))
    lacking = (local.groupBy("itemset").agg(F.collect_list("_g").alias("_in")).filter(F.size("_in") < n_chunks)
               .select("itemset", F.explode(F.array_except(every, F.col("_in"))).alias("_g")))
    lacking = cut(lacking)
    counts = local.select("itemset", "support")
    if not lacking.isEmpty():
        more = it.contained_itemsets(chunks, lacking).groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))
        counts = counts.unionByName(more)
    min_count = it.exact_min_count(support, baskets.count())
    return (counts.groupBy("itemset").agg(F.sum("support").alias("support")).filter(F.col("support") >= min_count)
            .select("itemset", F.size("itemset").alias("size"), "support"))


def _frequent_itemsets(spark: SparkSession, tables_dir: str, out: str, support: str) -> tuple[DataFrame, DataFrame]:
    """Clean the baskets, keep invalid lines aside and write the frequent itemsets; returns these and the ok baskets."""
    cleaned = cut(_cleaned(spark, tables_dir))
    cleaned.filter(F.col("status") != "ok").select("basket_id", "store_id", "status") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    ok = it.ok_baskets(cleaned)
    return save(son_frequent_itemsets(ok, support), f"{out}/itemsets"), ok


def son_frequent_itemsets_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              support: str = SUPPORT) -> DataFrame:
    """Whole SON job: every frequent itemset at 1% support, written in size then
    numeric order, with invalid basket lines kept aside."""
    out = out_dir or new_run_dir(spark, "son")
    result, _ = _frequent_itemsets(spark, tables_dir, out, support)
    sinks.write_itemsets(result, f"{out}/text", separator=",")
    return result


def basket_frequent_itemsets(spark: SparkSession, tables_dir: str, support: str = SUPPORT, smallest: int = 1,
                             largest: int | None = None) -> DataFrame:
    """Every frequent itemset in every basket, of ``smallest`` to ``largest`` items."""
    found, ok = _frequent_itemsets(spark, tables_dir, new_run_dir(spark, "basket-itemsets"), support)
    wanted = found.filter((F.col("size") >= smallest) & (F.lit(largest is None) | (F.col("size") <= F.lit(largest or 0))))
    return it.contained_itemsets(ok.select("basket_id", "items"), wanted.select("itemset", "size"))


def basket_association_rules_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 support: str = SUPPORT, confidence: str = CONFIDENCE) -> DataFrame:
    """Rules "baskets with these items also hold that one", from the frequent itemsets.

    Every subset of a frequent itemset is frequent too, so its support is known.
    The confidence is compared in whole numbers.
    """
    rules, _ = _association_rules(spark, tables_dir, out_dir or new_run_dir(spark, "rules"), support, confidence)
    return rules


def _association_rules(spark: SparkSession, tables_dir: str, out: str, support: str,
                       confidence: str) -> tuple[DataFrame, DataFrame]:
    """Write the rules under ``out``; returns them and the ok baskets."""
    found, ok = _frequent_itemsets(spark, tables_dir, out, support)
    rules = (found.filter("size > 1").select("itemset", "support", F.posexplode("itemset").alias("_at", "consequent"))
             .select(F.filter("itemset", lambda x: x != F.col("consequent")).alias("antecedent"), "consequent", "support"))
    left = found.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_left"))
    right = found.filter("size = 1").select(F.element_at("itemset", 1).alias("consequent"), F.col("support").alias("_right"))
    lift = F.col("support") * F.lit(float(ok.count())) / (F.col("_left") * F.col("_right"))
    kept = save(rules.join(left, "antecedent").filter(F.col("support") >= it.min_count_for(confidence, "_left"))
                .join(right, "consequent")
                .select("antecedent", "consequent", "support", (F.col("support") / F.col("_left")).alias("confidence"),
                        lift.alias("lift")), f"{out}/rules")
    return kept, ok


def basket_recommendations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               support: str = SUPPORT, confidence: str = CONFIDENCE) -> DataFrame:
    """Items that go with each basket's contents, by the association rules that apply to it.

    Returns every item that some rule adds to a basket without it, with the best
    confidence and the number of such rules.  The result table is written to ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "recommendations")
    rules, ok = _association_rules(spark, tables_dir, out, support, confidence)
    baskets = ok.select("basket_id", "items")
    return save(it.apply_rules(baskets, rules), f"{out}/result")


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent items from a Misra-Gries summary whose error is below 0.1% of
    the basket count; reports every item that may reach the 1% threshold."""
    ok = _ok(spark, tables_dir, materialise=True)
    stats = ok.agg(F.count(F.lit(1)).alias("b"), F.sum(F.size("items")).alias("occ")).first()
    n_baskets, occurrences = int(stats["b"]), int(stats["occ"] or 0)
    min_count = it.exact_min_count(SUPPORT, n_baskets)
    counters = it.counters_for(occurrences, n_baskets, APPROX_EPSILON)
    est = it.misra_gries(ok, counters)
    return est.filter(F.col("support_est") >= F.lit(min_count - APPROX_EPSILON * n_baskets))


# Reference SQL (DuckDB) over the raw table ``basket_lines``, used by the tests.
_CLEAN_BASKETS_SQL = r"""
WITH t AS (
  SELECT basket_id, store_id,
         list_filter(list_transform(string_split(line, ','),
                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS toks
  FROM basket_lines
), cb AS (
  SELECT basket_id, store_id,
    CASE WHEN len(toks) = 0 THEN 'blank'
         WHEN list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                 AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'ok'
         ELSE 'invalid' END AS status,
    toks
  FROM t
), cleaned AS (
  SELECT basket_id, store_id,
         CASE WHEN status = 'ok' THEN list_sort(list_distinct(list_transform(toks, lambda x: x::BIGINT)))
              ELSE []::BIGINT[] END AS items, status
  FROM cb
), ok AS (SELECT basket_id, store_id, items FROM cleaned WHERE status = 'ok'),
occ AS (SELECT basket_id, unnest(items) AS item FROM ok),
pairs AS (SELECT a.basket_id, a.item AS item1, b.item AS item2
          FROM occ a JOIN occ b ON a.basket_id = b.basket_id AND a.item < b.item),
params AS (SELECT count(*) AS n_ok, (count(*) + 99) // 100 AS min_count FROM ok),
freq AS (SELECT item, count(*) AS support FROM occ GROUP BY item
         HAVING count(*) >= (SELECT min_count FROM params)),
buckets AS (SELECT (47 * item1 + item2) % 100003 AS bucket, count(*) AS pair_count FROM pairs GROUP BY 1),
cands AS (SELECT item1, item2, count(*) AS support FROM pairs
          WHERE item1 IN (SELECT item FROM freq) AND item2 IN (SELECT item FROM freq)
            AND (47 * item1 + item2) % 100003 IN
                (SELECT bucket FROM buckets WHERE pair_count >= (SELECT min_count FROM params))
          GROUP BY item1, item2)
"""

CLEAN_BASKETS_SQL = _CLEAN_BASKETS_SQL + "SELECT basket_id, store_id, items, status FROM cleaned"

BASKET_SIZE_DISTRIBUTION_SQL = _CLEAN_BASKETS_SQL + """
SELECT len(items)::INTEGER AS size, count(*) AS baskets,
       (count(*) * len(items) * (len(items) - 1) // 2)::BIGINT AS pairs
FROM ok GROUP BY len(items)
"""

FREQUENT_ITEMS_SQL = _CLEAN_BASKETS_SQL + "SELECT item, support FROM freq"

BASKET_ITEM_PAIRS_SQL = _CLEAN_BASKETS_SQL + "SELECT basket_id, item1, item2 FROM pairs"

ALL_PAIR_COUNTS_SQL = _CLEAN_BASKETS_SQL + \
    "SELECT item1, item2, count(*) AS support FROM pairs GROUP BY item1, item2"

PCY_BUCKET_COUNTS_SQL = _CLEAN_BASKETS_SQL + """
SELECT bucket, pair_count, pair_count >= (SELECT min_count FROM params) AS is_frequent FROM buckets
"""

PCY_FREQUENT_BUCKET_RATE_SQL = _CLEAN_BASKETS_SQL + """
SELECT count(*) AS frequent_buckets, 100003::BIGINT AS n_buckets, round(count(*) / 100003, 3) AS rate
FROM buckets WHERE pair_count >= (SELECT min_count FROM params)
"""

PCY_CANDIDATE_PAIRS_SQL = _CLEAN_BASKETS_SQL + "SELECT item1, item2, support FROM cands"

PCY_FALSE_CANDIDATES_SQL = _CLEAN_BASKETS_SQL + \
    "SELECT item1, item2, support FROM cands WHERE support < (SELECT min_count FROM params)"

PCY_FREQUENT_PAIRS_JOB_SQL = _CLEAN_BASKETS_SQL + """
SELECT [item] AS itemset, 1 AS size, support FROM freq
UNION ALL
SELECT [item1, item2], 2, support FROM cands WHERE support >= (SELECT min_count FROM params)
"""

STREAMING_FREQUENT_ITEMS_SQL = FREQUENT_ITEMS_SQL
