"""Prefix tree of conversations: what they share from the start, and how much text that saves."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import cut, join_unique, release

# Longer conversations and larger families of nodes are ordered in blocks of about this size.
BLOCK_ROWS = 1024
# A list of so few arcs is ranked directly.
FEW_ARCS = 4096


def running(turns: DataFrame, block: Column, order: list[Column], value: Column, total: Callable[[Column], Column],
            add: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Add the running total of ``value`` over each conversation's turns, one block of them at a time."""
    turns = turns.withColumn("_block", block).withColumn("_value", value)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "_block").agg(total(F.col("_value")).alias("_total"))
    before = blocks.select("conv_id", "_block", total(F.col("_total")).over(earlier).alias("_before")).dropna()
    return (turns.withColumn("_inside", total(F.col("_value")).over(inside)).join(before, ["conv_id", "_block"], "left")
            .withColumn(name, add(F.col("_inside"), F.coalesce("_before", F.lit(0))))
            .drop("_block", "_value", "_inside", "_before"))


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn its depth, the key of the conversation up to it, and that of the turn before.

    A key is the exclusive or, over the turns so far, of 128-bit hashes of their place and content.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    lean = cut(turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("_a"), F.xxhash64(text, role, F.lit(1)).alias("_b"),
        F.octet_length(text).cast("bigint").alias("bytes")))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_ROWS), F.lit(-1 << 62))
    placed = running(lean, block, [F.col("turn").asc_nulls_first(), F.col("_a"), F.col("_b")],
                     F.lit(1), F.sum, lambda a, b: a + b, "depth")
    placed = cut(placed.select("conv_id", "depth", "bytes", F.xxhash64("depth", "_a", "_b").alias("_a"),
                               F.xxhash64("_b", "_a", "depth").alias("_b")))
    release(lean)
    keyed = placed
    for part in ("a", "b"):
        keyed = running(keyed, F.floor(F.col("depth") / BLOCK_ROWS), [F.col("depth")], F.col(f"_{part}"), F.bit_xor,
                        Column.bitwiseXOR, part)
    return keyed.select("conv_id", "depth", "bytes", F.struct("a", "b").alias("key"), F.struct(
        F.col("a").bitwiseXOR(F.col("_a")).alias("a"), F.col("b").bitwiseXOR(F.col("_b")).alias("b")).alias("parent_key"))


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: arc 2n enters node n and arc 2n + 1 leaves it.

    ``nodes`` has node, parent, leaf weight and saved weight; a node's weights lie on the arc that
    enters it.  Siblings follow each other within blocks, and blocks within their parent.
    """
    children = nodes.filter("parent IS NOT NULL").select("node", "parent")
    blocks = cut(children.groupBy("parent").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")))
    children = cut(join_unique(children, blocks, "parent").withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")))
                   .drop("_blocks"))
    follows = F.lead("node").over(Window.partitionBy("parent", "_block").orderBy("node"))
    firsts = children.groupBy("parent", "_block").agg(F.min("node").alias("_first"))
    next_block = firsts.withColumn("_first", F.lead("_first").over(Window.partitionBy("parent").orderBy("_block"))).dropna()
    siblings = (children.withColumn("_next", follows).join(next_block, ["parent", "_block"], "left")
                .select("node", F.coalesce("_next", "_first").alias("sibling")))
    child = firsts.groupBy(F.col("parent").alias("node")).agg(F.min_by("_first", "_block").alias("child"))
    linked = nodes.join(siblings, "node", "left").join(child, "node", "left")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    nothing = F.lit(0).cast("bigint")
    return linked.select(F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next"), F.col("leaf"), F.col("saved")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                 nothing.alias("leaf"), nothing.alias("saved"))))).select("col.*")


def sums_before(arcs: DataFrame) -> DataFrame:
    """For each arc of a linked list, the weights of all arcs before it.

    Every arc throws a coin each round.  One that shows tails after one that shows heads leaves
    the list and hands its weights to that arc, so a quarter of the list goes at a time.  Once
    few are left they are added up in order, and the rounds are undone from last to first.
    """
    spark, rounds = arcs.sparkSession, []
    left = cut(arcs)
    while left.count() > FEW_ARCS:
        def tails(arc: str) -> Column:
            return F.xxhash64(arc, F.lit(len(rounds))) % 2 != 0

        goes = tails("arc")
        takes = ~tails("arc") & F.col("next").isNotNull() & tails("next")
        takers = left.filter(takes).select(F.col("arc").alias("into"), F.col("next").alias("arc"),
                                           F.col("leaf").alias("_leaf"), F.col("saved").alias("_saved"))
        met = cut(left.filter(goes).join(takers, "arc", "left"))
        merged = met.filter("into IS NOT NULL").select(F.col("into").alias("arc"), "next", (F.col("leaf") + F.col("_leaf")).alias("leaf"),
                                                       (F.col("saved") + F.col("_saved")).alias("saved"))
        shorter = cut(left.filter(~goes & ~takes).unionByName(merged)
                      .unionByName(met.filter("into IS NULL").select(*left.columns)))
        release(left)
        left = shorter
        rounds.append(met)

    links = {row.arc: row for row in left.collect()}
    arc = next(iter(links.keys() - {row.next for row in links.values()}), None)
    leaf, saved, ranked = 0, 0, []
    while arc is not None:
        ranked.append((arc, leaf, saved))
        leaf, saved, arc = leaf + links[arc].leaf, saved + links[arc].saved, links[arc].next
    placed = [spark.createDataFrame(ranked, "arc bigint, leaf bigint, saved bigint")]
    for met in reversed(rounds):
        known = reduce(DataFrame.unionByName, placed).withColumnsRenamed({"arc": "into", "leaf": "_l", "saved": "_s"})
        placed.append(cut(met.select("arc", "into", "_leaf", "_saved").join(known, "into")
                          .select("arc", (F.col("_l") + F.col("_leaf")).alias("leaf"), (F.col("_s") + F.col("_saved")).alias("saved"))))
        release(met)
    return reduce(DataFrame.unionByName, placed)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of everything that conversations share from their first turn on.

    ``turns`` needs conv_id, turn, role and text; ``conversations`` may name more conv_ids, those
    without turns.  Returns two tables:

    - nodes: a node stands for a beginning of ``depth`` turns; the root has none.  conv_id is its
      smallest member, and names the node together with depth.  Then parent_conv_id, n_convs (members),
      n_children, n_leaves (childless nodes below it or itself) and saved_tokens: bytes of text
      that needn't be stored or read again, over the node and all below it.
    - ends: conv_id, node_conv_id and depth, for each conversation the node at which it ends.

    Turns go by number, those without one first and equal numbers by a hash of their content.
    Null roles and texts count as empty.  Rows without a conv_id are left out; without any
    conversation both tables are empty.
    """
    path = cut(prefixes(turns))
    ids = path.select("conv_id") if conversations is None else path.select("conv_id").unionByName(conversations.select("conv_id").dropna())
    ids = cut(ids.distinct())
    top = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    columns = ["key", "parent_key", "conv_id", "depth", "n_convs", "bytes"]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        top.alias("key"), F.lit(None).cast(path.schema["key"].dataType).alias("parent_key"), "conv_id",
        F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(0).cast("bigint").alias("bytes"))
    nodes = path.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes"))
    nodes = cut(nodes.select(columns).unionByName(root.select(columns)).withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    families = nodes.groupBy("parent_key").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent_key", "key")
    nodes = cut(join_unique(nodes, parents, "parent_key").join(families, "key", "left")
                .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint")))

    weighed = nodes.select("node", "parent", (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    # What lies between entering and leaving a node is its subtree.
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    subtrees = sums_before(tour(weighed)).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.sum(sign * F.col("leaf")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    last = path.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = ids.join(last, "conv_id", "left").withColumn("key", F.coalesce("key", top))
    ends = join_unique(ends, nodes.select("key", F.col("conv_id").alias("node_conv_id"), "depth"), "key").drop("key")
    return nodes.join(subtrees, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_tokens"), ends
