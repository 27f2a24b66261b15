"""Similarity join, conversation tree and hard negatives against brute force, on small made-up tables."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_tree, hard_negatives, jaccard


def word_sets(texts, size=3):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("percent, list_rows", [(90, 2048), (60, 5)])
def test_similar_texts_form_the_same_groups_as_all_pairs(spark, monkeypatch, percent, list_rows):
    monkeypatch.setattr(jaccard, "LIST_ROWS", list_rows)
    monkeypatch.setattr(jaccard, "NEIGHBOURS", 2)
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(40)]
    for base in texts[:3]:  # large groups of edited copies, some just below the limit
        for _ in range(40):
            copy = base.split()
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", None, "One", "one", "ONE two", "É", "é", "repeat " * 30_000, "repeat " * 5]
    texts += [texts[0].upper().replace(" ", "\t\n")] * 9
    ids = rng.permutation(len(texts)) - 20
    sets = list(word_sets(texts))
    group = {int(i): int(i) for i in ids}
    for (i, a), (j, b) in itertools.combinations(zip(map(int, ids), sets), 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = {k: new if v == old else v for k, v in group.items()}
    docs = spark.createDataFrame([(int(i), t, "x", 1) for i, t in zip(ids, texts)],
                                 "doc_id bigint, text string, digest string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.group_similar(docs, percent=percent).collect()}
    assert got == {int(i): (len(s), group[int(i)]) for i, s in zip(ids, sets)}


def test_similar_texts_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (None, "a b c d"), (None, "i j k l"), (5, "e f g h")]
    got = jaccard.group_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (5, 1)]
    assert jaccard.group_similar(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_prefixes_of_similar_sets_share_enough():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(1, 80))
        partners = np.sort(rng.choice([0, 0, 3, 200], size)).astype(float)
        length, need = jaccard.choose_prefix(partners, 90)
        assert 1 <= need <= length <= size
        assert length == size - -(-90 * size // 100) + need


# Chat turns made up for this test.
CHATS = {
    3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    -8: [("user", "hi"), ("assistant", "hello")],
    4: [("user", "hi"), ("assistant", "hello"), ("user", "more é")],
    6: [("system", "hi"), ("assistant", "hello")],
    9: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    12: [("", ""), ("", "")],
    **{100 + k: [("user", "common")] + [("user", f"{k % 7}")] * (k % 5) for k in range(60)},
}


def expected_tree(chats):
    members, ends, below = defaultdict(list), {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), *below[node]))
    for conv, turns in chats.items():
        ends[conv] = min(members[tuple(turns)]), len(turns)
    return rows, ends


@pytest.mark.parametrize("block, few", [(1024, 4096), (2, 10)])
def test_conversation_tree(spark, monkeypatch, block, few):
    monkeypatch.setattr(conversation_tree, "BLOCK_ROWS", block)
    monkeypatch.setattr(conversation_tree, "FEW_ARCS", few)
    # Numbers have gaps, the first turn may have none, and empty contents are null.
    rows = [(conv, None if at == 0 and conv % 2 else at * 10 - 5, role or None, text or None, 0)
            for conv, turns in CHATS.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)],
                                  "conv_id bigint, turn bigint, role string, text string, depth int")
    more = spark.createDataFrame([(7,), (3,), (None,)], "conv_id bigint")
    nodes, ends = conversation_tree.conversation_tree(turns, more)
    want_nodes, want_ends = expected_tree({**CHATS, 7: []})
    assert {tuple(r) for r in nodes.collect()} == want_nodes and nodes.count() == len(want_nodes)
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in ends.collect()} == want_ends


def test_conversation_tree_of_nothing(spark):
    nodes, ends = conversation_tree.conversation_tree(
        spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0


def expected_negatives(rows, anchors, positives=5, negatives=3):
    usable = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all()),
                                        key=lambda r: (r[0], r[1])):
        usable.setdefault(vec_id, (label, np.floor(np.array(vector) * 256).astype(int)))
    found = set()
    for a in anchors & usable.keys():
        label, vector = usable[a]
        scored = sorted((-int(v @ vector), i, own == label) for i, (own, v) in usable.items() if i != a)
        for top, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 50 * -top <= 100 * -s[0] <= 95 * -top][:negatives]
            found |= {(a, p, rank, i, -top, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 8))
    rows = [(i, int(i % 3), (centres[i % 3] * 0.3 + rng.normal(size=8) * 0.2 + 0.2).tolist()) for i in range(300)]
    rows += [(i, i % 2, [0.25] * 8) for i in range(300, 360)]  # many ties
    rows += [(360, None, [0.1] * 8), (361, 1, None), (362, 1, [None] * 8), (363, 1, [float("nan")] * 8), (None, 1, [0.1] * 8),
             (364, 1, [float("inf")] + [0.0] * 7), (370, 2, [0.0] * 8), (10, 2, [9.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, label int, embedding array<double>, score int")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = expected_negatives(rows, set(range(0, 400, 10)))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
