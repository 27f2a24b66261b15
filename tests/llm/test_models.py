"""Text models: held-out accuracy on small corpora made up for these tests."""

import zlib

import numpy as np
import pytest

from quarry.llm import language, quality, text, toxicity

WORDS = [f"word{k}" for k in range(60)]
DOCS = "doc_id bigint, text string, source string, score string"


def sentences(seed, rows, extra=()):
    rng = np.random.default_rng(seed)
    return [" ".join([*rng.choice(WORDS, 20), *extra]) for _ in range(rows)]


def test_word_hashes_ignore_place_case_and_punctuation():
    a, b = text.word_hashes("One, two! THREE"), text.word_hashes("xx three (one) two")
    assert a[0] == b[2] and a[1] == b[3] and a[2] == b[1]
    assert len(text.word_hashes(None)) == len(text.word_hashes(" .,\t")) == 0
    long = text.word_hashes("é" * 700_000 + " one " + "b " * 600_000 + "two")
    assert long[1] == a[0] and long[-1] == a[1] and len(set(long[2:-1].tolist())) == 1


def test_toxicity_separates_held_out_texts(spark):
    rows = [(t, 0) for t in sentences(1, 120)] + [(t, 1) for t in sentences(2, 60, ["blorp", "you", "zark"])]
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int")
    model = toxicity.train(labelled)
    assert 0 < len(model.features) < 500
    docs = spark.createDataFrame(
        [(k, t, "s", "old") for k, t in enumerate(sentences(3, 20) + sentences(4, 20, ["Blorp!", "you", "ZARK"]))]
        + [(90, None, None, None), (91, "", "s", "x")], DOCS)
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert len(got) == 42
    assert max(got[k] for k in range(20)) < 0.5 <= min(got[k] for k in range(20, 40))
    assert got[90] == got[91] < 0.5


def test_calibration_finds_the_factor_and_offset_of_the_log_odds():
    rng = np.random.default_rng(6)
    sums = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < toxicity.sigmoid(1.5 * sums + 1)
    assert np.allclose(toxicity.calibrate(sums, labels), (1.5, 1), atol=0.1)
    assert np.allclose(toxicity.calibrate(np.zeros(0), np.zeros(0)), (1, 0))


def test_toxicity_without_examples_calls_nothing_toxic(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, label int"))
    assert toxicity.score(spark.createDataFrame([(1, "a", "s", "x")], DOCS), model).first().toxicity < 0.01


def test_quality_orders_three_grades(spark):
    groups = [("!!", 0), ("~~", 1), ("", 2)]
    rows = [(" ".join(w + end for w in t.split()), grade) for end, grade in groups for t in sentences(grade, 80)]
    model = quality.train(spark.createDataFrame([*rows, (None, 2)], "text string, label int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    docs = spark.createDataFrame([(grade, " ".join(w + end for w in sentences(9, 1)[0].split()), "s", "x")
                                  for end, grade in groups] + [(7, None, None, None)], DOCS)
    got = {r.doc_id: r for r in quality.score(docs, model, at_least=1).collect()}
    assert got[0].expected_grade < got[1].expected_grade < got[2].expected_grade
    assert got[0].tail_probability < 0.5 < got[1].tail_probability
    assert 0 <= got[7].expected_grade <= 2
    with pytest.raises(ValueError):
        quality.train(spark.createDataFrame([], "text string, label int"))


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    make = lambda syllables: " ".join("".join(rng.choice(syllables, 3)) for _ in range(30))
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["ße", "rü", "gl"]}
    rows = [(make(s), name) for name, s in kinds.items() for _ in range(40)]
    docs = spark.createDataFrame([(k, t, name, "x") for k, (t, name) in enumerate(
        [(make(s), name) for name, s in kinds.items() for _ in range(10)])]
        + [(90, None, None, None), (91, "12 !?", "s", "x")], DOCS)
    model = language.train(docs, spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, label string"))
    got = language.identify(docs, model).collect()
    assert all(r.language == r.source and 0.5 < r.language_score <= 1 for r in got if r.doc_id < 90)
    assert {(r.language, r.language_score) for r in got if r.doc_id >= 90} == {("und", 0.0)}


def test_language_model_sees_no_held_out_text(spark, tmp_path):
    held_out = {k for k in range(60) if zlib.crc32(str(k).encode()) % 4 == 2}
    got = []
    for other in ("kato mika", "rügl ßerü " * 50):
        rows = [(k, other if k in held_out else " ".join([("kato", "rügl")[k % 2]] * (k % 9 + 1)), ("aa", "bb")[k % 2]) for k in range(60)]
        rows += [(60, "½ ² ①", "aa"), (61, "rügl only here", None)]
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        found = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
        assert {k for k, r in found.items() if r.held_out} - {60, 61} == held_out and found[60].lang_pred == "und"
        got.append({k: (r.lang_pred, r.score) for k, r in found.items() if k not in held_out})
    assert got[0] == got[1] and got[0][61][0] == "bb"
