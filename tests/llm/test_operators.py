"""Corpus operators against brute force, on small tables made up for these tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import decontamination, exact_dedup, hosts, mixing, personal_data, sharding, simhash

# Columns whose names the operators use for their own results are there on purpose.
DOCS = "doc_id bigint, text string, source string, size string, fingerprint string, shard string"


def table(spark, rows):
    """Documents from (doc_id, text, source) rows."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    """Random sentences with exact copies, near copies, a null, an empty and a long text, and a hot source."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(150)]
    texts += [texts[0]] * 40 + [texts[1].replace(" ", "\n\t", 3)] * 3 + [None, "", "  ", None, "long " * 90_000]
    texts += [texts[2] + f" extra{k}" for k in range(30)]
    names = ["hot", "a", "b", "", None]
    rows = [(k * 7 % 1009, text, names[0 if k % 3 == 0 else k % 5]) for k, text in enumerate(texts)]
    return rows, table(spark, rows)


@pytest.mark.parametrize("filter_words", [None, 1000])
def test_most_unique_texts_are_no_possible_copies(spark, filter_words):
    digests = spark.range(12_000).selectExpr("id AS doc_id", "sha2(string(if(id < 300, id % 100, id)), 256) AS text_sha256")
    marked = exact_dedup.mark_possible_copies(digests, filter_words).filter("_may_repeat")
    assert marked.filter("doc_id < 300").count() == 300
    assert marked.count() - 300 < (400 if filter_words is None else 2400)


def test_exact_duplicates(corpus):
    rows, docs = corpus
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in rows}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    want = {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in plain.items()}
    for words in (1 << 16, 2):  # a filter that is far too small lets more rows through, with the same result
        got = exact_dedup.find_duplicates(docs, filter_words=words).collect()
        assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == want


def test_near_duplicates_match_all_pairs(spark, corpus, monkeypatch):
    rows, docs = corpus
    prints = {i: simhash.fingerprint(t) for i, t, _ in rows}
    parent = {p: p for p in prints.values()}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for p in parent:
        for q in parent:
            if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 4:
                parent[root(q)] = root(p)
    least = {}
    for i in sorted(prints):
        least.setdefault(root(prints[i]), i)
    want = {i: (f"{p & (2 ** 64 - 1):016x}", least[root(p)]) for i, p in prints.items()}
    assert len(least) < len(parent)
    for cell_rows in (4096, 3):  # cells that are compared in parts give the same groups
        monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
        got = simhash.near_duplicates(docs).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())


def test_popcount_distance_is_a_lower_bound():
    v = np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64)
    a, b = v[:250], v[250:]
    counts = lambda x: sum(np.abs(np.bitwise_count(x[0] >> np.uint64(k) & np.uint64(3)).astype(int)
                                  - np.bitwise_count(x[1] >> np.uint64(k) & np.uint64(3))) for k in range(0, 64, 2))
    assert (np.bitwise_count(simhash.popcounts(a) ^ simhash.popcounts(b)) == counts((a, b))).all()
    assert (counts((a, b)) <= np.bitwise_count(a ^ b)).all()


def test_shards_grow_into_the_new_one_only(corpus):
    rows, docs = corpus
    got = sharding.shard_documents(docs, 12).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 12)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_count_of_shards_grows_into_the_new_one_only():
    keys = np.random.default_rng(5).integers(0, 2 ** 63, 5000).astype(np.uint64)
    before = sharding.place(keys, sharding.layout(1))
    for shards in range(2, 52):
        after = sharding.place(keys, sharding.layout(shards))
        assert set(after[after != before].tolist()) == {shards - 1}
        before = after


def test_shards_hold_whole_documents(spark, corpus):
    rows, docs = corpus
    sharded = sharding.shard_corpus(spark, docs, "")
    assert len(set(sharded.columns)) == len(sharded.columns)
    got = sharded.collect()
    assert sorted((r.doc_id, r.text or "", r.source or "") for r in got) == sorted((i, t or "", s or "") for i, t, s in rows)
    assert all(r.size == len((r.text or "").encode()) + 16 for r in got)


def test_weights_decide_shares_and_confine_movement():
    keys = np.random.default_rng(2).integers(0, 2 ** 63, 40_000).astype(np.uint64)
    tree = sharding.layout(12)
    before = sharding.place(keys, tree)
    assert abs(np.bincount(before) / len(keys) - 1 / 12).max() < 0.01
    heavier = sharding.layout(12)
    heavier.children[0].children[0].children[1].own_weight = 3.0
    after = sharding.place(keys, heavier)
    moved = before != after
    region = {shard: shard // 10 for shard in range(12)}
    assert all(region[a] == 0 for a in after[moved].tolist())
    assert abs((after == 1).mean() - 3 / 14) < 0.01


def test_mix_meets_filled_targets(corpus):
    rows, docs = corpus
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    total = Counter()
    for i, s in source.items():
        total[s] += sizes[i]
    order = sorted((s for s in total if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full = set()
    while True:
        level = (sum(total.values()) - sum(3 * total[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * level > 3 * total[s]}
        if not more:
            break
        full |= more
    got = mixing.mix(docs, part_words=3000).collect()
    taken = Counter()
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.size == sizes[r.doc_id] and r.source_size == total[s] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(3 * total[s] if s in full else weight[s] * level)
    assert full and len(got) == len(rows)
    assert all(abs(taken[r] - (3 * total[r] if r in full else weight[r] * level)) <= 2 * mixing.BLOCK_WORDS for r in order)


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 310.0, "e": 1.0}
    units = spark.createDataFrame([(k, v, seats, f"{seats}") for seats in (7, 10, 31) for k, v in votes.items()],
                                  "unit string, votes double, seats bigint, ballot string")
    got = {(r.ballot, r.unit): r.blocks for r in mixing.apportion(units, ["ballot"], "unit", "votes", "seats").collect()}
    for seats in (7, 10, 31):
        best = sorted(((v / (2 * n + 1), k) for k, v in votes.items() for n in range(seats)), reverse=True)[:seats]
        assert {k: got[f"{seats}", k] for k in votes} == {k: sum(x[1] == k for x in best) for k in votes}


def test_benchmark_items_are_found_also_reworded(spark):
    rng = np.random.default_rng(4)
    words = [f"w{k}x" for k in range(3000)]
    items = [" ".join(rng.choice(words, n)) + ". " + " ".join(rng.choice(words, 6)) + "." for n in (8, 20, 40, 150)]
    fill = lambda n: " ".join(rng.choice(words, n))
    docs, want = [], set()
    for k, item in enumerate(items):
        tokens = item.split()
        reworded = " ".join("other" if j % 7 == 3 else t.upper() for j, t in enumerate(tokens))
        docs += [(10 * k, f"{fill(100)} {item} {fill(90)}"), (10 * k + 1, f"{fill(37)} {reworded}"),
                 (10 * k + 2, f"{fill(50)} {' '.join(tokens[:len(tokens) // 2])} {fill(60)}"), (10 * k + 3, fill(300))]
        want |= {(10 * k, k), (10 * k + 1, k)}
    docs = table(spark, [(i, t, "s") for i, t in docs] + [(98, None, None), (99, "", "s")])
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (7, None), (8, ""), (9, "w1x")], "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_with_a_third_of_their_words_replaced_are_found(spark):
    rng = np.random.default_rng(6)
    common, rare = [f"c{k}" for k in range(200)], [f"r{k}" for k in range(4000)]
    fill = lambda n: " ".join(rng.choice(common, n))
    items = [" ".join(rng.choice(rare) if rng.random() < 0.4 else rng.choice(common) for _ in range(45)) + "." for _ in range(100)]
    reworded = [" ".join(f"other{k}" if k % 3 == 1 else w for k, w in enumerate(item.split())) for item in items[:20]]
    docs = table(spark, [(k, f"{fill(90)} {t} {fill(70)}", "s") for k, t in enumerate(reworded)]
                 + [(100 + k, fill(200), "s") for k in range(100)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= {(k, k) for k in range(20)} and len(found) >= 18


def test_leaks_go_whatever_their_id(spark, tmp_path):
    item = "which river runs past the old mill at noon. the green one."
    spark.createDataFrame([(1, item), (None, "how many bells ring in the tall tower. seven of them.")],
                          "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(None, f"so {item} yes", "s"), (5, item, "s"), (5, "a clean text with the same id", "s"), (None, None, "s"),
                         (6, "How many bells ring in the tall tower? Seven of them!", "s"), (7, "", None)])
    kept = decontamination.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (5, "a clean text with the same id"), (7, "")]


def test_longest_common_subsequence():
    assert decontamination.common_words([1, 2, 3, 2, 5], [9, 2, 1, 3, 2, 2, 5]) == 4
    assert decontamination.common_words([1], []) == 0


# Personal data in these texts is made up.
TEXTS = ["Mail a.b+c@x-y.example.org, or d@e.", "from 10.0.0.255 to 10.0.0.256 or 1.2.3.4.5", "card 4111 1111 1111 1111, not 4111111111111112",
         "call +1 (555) 010-9999 now", "é +49 30 1234567 é@b.c_d@e.f", None, "", "no data", "4111111111111111 " * 500]


def test_personal_data_patterns(spark):
    docs = table(spark, [(k, t, "s") for k, t in enumerate(TEXTS)])
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())][:8] == [
        (1, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert got[0].spans.split(",")[0] == "email:5:26" and got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert personal_data.redact(TEXTS[0], got[0].spans).startswith("Mail <email>, or")


def test_repeats_of_personal_data_are_labelled_alike():
    shapes = np.log(np.full((personal_data.SHAPES, 5), 0.1) + np.array([0.5, 0, 0, 0, 0]))
    model = personal_data.FieldModel(shapes, 1.0, 4.0)
    text = "Write to maria77@mail.example.org today. Later maria77 wrote back to room 12."
    base, spans = personal_data.find(text, model)
    assert len(base) == 1 and [text[a:b] for a, _, b in spans] == ["maria77@mail.example.org", "maria77"]


def found_by(model, text):
    return [text[a:b] for a, _, b in personal_data.find(text, model)[1]]


@pytest.mark.parametrize("first, later", [("+12125550134", "2125550134"), ("+1 212 555 0134", "212-555-0134"),
                                          ("4111 1111 1111 1111", "1111-1111-1111")])
def test_numbers_repeat_in_another_spelling(first, later):
    """The numbers are made up for the test."""
    shapes = np.log(np.full((personal_data.SHAPES, 5), [0.96, 0.01, 0.01, 0.01, 0.01]))
    model = personal_data.FieldModel(shapes, 1.0, personal_data.REPEAT_LINK)
    text = f"call {first} today or {later} later, not 987654321012 on 2026-03-01"
    base, spans = personal_data.find(text, model)
    assert [text[a:b] for a, _, b in base] == [first]
    assert [text[a:b] for a, _, b in spans] == [first, later] and spans[0][1] == spans[1][1]


def test_trained_model_labels_every_repeat(spark):
    # Made-up addresses.
    texts = [f"Ask user{k}@mail.example.org about room {k} or floor 7 in 2024." for k in range(10, 60)]
    model = personal_data.train(table(spark, [(k, t, "s") for k, t in enumerate(texts)]))
    text = "In room 12 maria77 sat. Write to maria77@mail.example.org today. Later maria77 left 2024 and maria77 came back."
    assert found_by(model, text) == ["maria77", "maria77@mail.example.org", "maria77", "maria77"]


def test_names_without_digits_repeat_their_address(spark):
    # Made-up addresses.
    model = personal_data.train(table(spark, [(k, f"Ask user{k}@mail.example.org by {k}.", "s") for k in range(10, 60)]))
    text = "Mail <mailto:jane.doe@example.org>, or support@example.org. Then (Jane.Doe) called support; jane said so."
    assert found_by(model, text) == ["jane.doe@example.org", "support@example.org", "Jane.Doe"]


def test_shapes_label_tokens_in_texts_without_patterns(spark):
    # Made-up phone and card numbers; the numbers with a wrong check digit are no cards.
    texts = [f"Call +1 (212) 555-01{k} or pay by 4111111111111111 not 41111111111111{k}." for k in range(12, 60)]
    model = personal_data.train(table(spark, [(k, t, "s") for k, t in enumerate(texts)]))
    assert found_by(model, "Call 555-0199 today.") == ["555-0199"]
    assert found_by(model, "Call 555-0199 today, or write to a@example.org.") == ["555-0199", "a@example.org"]
    assert found_by(model, "Item 4111111111111112 of a list.") == []
    assert personal_data.find(None, model) == ([], [])


def test_rules_then_links_judge_pages(spark):
    link = '<a class="x" href="https://{}/p">x</a>'
    pages = [(1, "https://A.Example.org/en/12?q#f", ""), (2, "http://a.example.org/es/", ""), (3, "x://org", ""), (4, None, None),
             (5, "no scheme", ""), (6, "http://bad.com/de/1", ""), (7, "http://ring.net/a", link.format("bad.com")),
             (8, "http://good.com/fr/1", link.format("fine.net")), (9, "http://fine.net/a", ""), (10, "http://x.comic/fr/", "")]
    docs = spark.createDataFrame([(*p, "r", "v") for p in pages], "page_id bigint, url string, html string, rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(docs).collect()}
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("example.org/es/", "block") and got[3] == ("org", "", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == "block" and got[7][2:] == (None, "block") and got[9][2:] == (None, "allow") and got[10][2] is None


def test_empty_tables(spark):
    docs = table(spark, [])
    for result in (exact_dedup.find_duplicates(docs), simhash.near_duplicates(docs), sharding.shard_documents(docs),
                   mixing.mix(docs), personal_data.find_personal_data(docs, personal_data.train(docs))):
        assert result.count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(0, "https://h0.com/de/", "")] + [(k, f"https://h{k}.com/", f'<a href="https://h{k - 1}.com/">') for k in range(1, 25)]
    verdicts = hosts.judge(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert verdicts.filter("verdict = 'block'").count() == 25


def test_mixed_corpus_keeps_rows_without_or_with_the_same_id(spark):
    texts = [f"text number {k} of a source" for k in range(64)]  # six whole blocks of words
    docs = table(spark, [(None if k < 10 else 5 if k < 20 else k, text, "s") for k, text in enumerate(texts)] + [(None, "", "s")])
    mixed = mixing.mix_corpus(spark, docs, "")
    assert mixed.columns == docs.columns and sorted(r.text for r in mixed.collect()) == sorted([*texts, ""])


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = ("red apples fall from old trees", "seven ships sail to the north", "cold rain on a tin roof", "who rang the bell at noon")
    docs = table(spark, [(1, a, "s"), (1, a, "s"), (1, b, "s"), (2, b, "s"), (None, c, "s"), (None, c, "s"), (None, a, "s"), (0, d, "s"), (1, d, "s")])
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 1), (c, None), (d, 0)])


def test_benchmark_items_in_scripts_without_spaces_are_found(spark):
    items = ["世界上最高的山峰是哪一座？珠穆朗玛峰。", "日本で一番長い川は何ですか。信濃川です。", "แม่น้ำที่ยาวที่สุดในประเทศไทยคือแม่น้ำชี"]
    plain = ["今天天气很好，我们去公园散步。", "昨日は友達と映画を見ました。", "วันนี้อากาศดีมาก", "世界上最高的山峰是哪一座？我不知道。"]
    docs = table(spark, [(k, plain[k] + item + plain[k], "s") for k, item in enumerate(items)] + [(9 + k, t, "s") for k, t in enumerate(plain)])
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(0, 0), (1, 1), (2, 2)]
