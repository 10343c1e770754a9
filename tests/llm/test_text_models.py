"""Toxicity, language and likelihood models: held-out results and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm import language, masked_lm, toxicity
from cartwise.llm.words import find_words


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (None, "a b"), (3, "123 !?")],
                                 "doc_id long, text string").withColumn("score", F.lit("x"))


def best_split(gains):
    best = max((sum(gains[a:b]), a, b) for a in range(len(gains)) for b in range(a + 1, len(gains) + 1))
    return best[0]


def test_segments_hold_the_best_sum():
    rng = np.random.default_rng(6)
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0), 1.0)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        places = np.flatnonzero(rng.random(n) < 0.2)
        weights = rng.random(len(places)) * 0.3
        gains = np.full(n, -toxicity.STEP_COST)
        gains[places] = weights
        found = model.segments(places, weights)
        assert all(a <= b < c for (_, b, _), (c, _, _) in zip(found, found[1:], strict=False) for a in [b])
        if len(places):
            assert max(s for *_, s in found) == pytest.approx(best_split(gains.tolist()))


def test_toxicity_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, tables).filter("held_out").join(labels, "doc_id") \
        .groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] > 0.65 and share[0] < 0.02


def test_toxicity_is_found_in_every_language(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = toxicity.toxicity_scores(spark, tables).filter("held_out").join(labels, "doc_id") \
        .join(langs, "doc_id").filter("toxic is not null").groupBy("lang", "toxic") \
        .agg(F.avg("predicted").alias("share")).collect()
    share = {(r.lang, r.toxic): r.share for r in rows}
    assert len(share) == 8
    assert all(x > 0.8 if toxic else x < 0.03 for (_, toxic), x in share.items()), share


def test_few_toxic_documents_make_a_word_telling():
    one, few, common = toxicity.word_weights(np.array([1, 5, 40]), np.array([0, 0, 250]), 2250, 17750)
    assert one < 0.1 and few > 2 and common < 0.5


def test_languages_of_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = language.predicted_languages(spark, tables).filter("held_out").join(truth, "doc_id") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99


def test_rare_languages_are_learned_beside_common_ones(spark):
    """Made-up languages: each draws its words from a list of its own, and some shared names."""
    draw = np.random.default_rng(2)
    words = {lang: ["".join(draw.choice(list(letters), 5)) for _ in range(300)] + ["berlin", "paris"]
             for lang, letters in (("aa", "abcdefgh"), ("bb", "ghijklmn"))}
    rows = [(i, lang, " ".join(draw.choice(words[lang], 40)))
            for i, lang in enumerate(["aa"] * 1500 + ["bb"] * 12)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = language.name_languages(documents, language.learn_languages(documents))
    right = {r.lang: r.right for r in got.groupBy("lang").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert right == {"aa": 1.0, "bb": 1.0}
    nothing = language.learn_languages(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.name_languages(documents, nothing).collect()} == {"und"}


def test_context_predicts_words(spark):
    """Invented texts in which a word follows from its neighbours."""
    ordered = " ".join("one two three four five six".split() * 30)
    words = np.random.default_rng(1).permutation(ordered.split())
    df = spark.createDataFrame([(i, ordered) for i in range(200)] + [(200, " ".join(words))],
                               "doc_id long, text string")
    scores = masked_lm.score_likelihood(df, masked_lm.train_masked_model(df, 4))
    got = {r.doc_id: r.perplexity for r in scores.filter("doc_id in (0, 200)").collect()}
    assert got[0] < 2 and got[200] > 2 * got[0]


def test_every_word_is_masked_in_one_round():
    """Invented words in texts of several lengths."""
    texts = pa.array([" ".join(f"w{i % 7}" for i in range(n)) for n in (0, 1, 5, 300)])
    for rounds in (1, 2, 3):
        turns = masked_lm._turns(find_words(texts), rounds)
        assert len(turns) == 306 and set(turns.tolist()) == set(range(rounds))


def test_each_word_has_its_own_count(spark, monkeypatch):
    """Invented words: 200,000 rare ones, one that occurs often, and one never seen."""
    monkeypatch.setattr(masked_lm, "KNOWN", 100)
    texts = [(i, " ".join(f"w{j}" for j in range(i * 1000, i * 1000 + 1000)) + " often" * 50)
             for i in range(200)]
    model = masked_lm.train_masked_model(spark.createDataFrame(texts, "doc_id long, text string"), 0)
    counts = {r.n: r["count"] for r in model.words.groupBy("n").count().collect()}
    assert counts == {1: 200_000, 10_000: 1}
    odd = spark.createDataFrame([(i, f"w{i}") for i in range(190_000, 190_300)] + [(-1, "never")],
                                "doc_id long, text string")
    got = {r.doc_id: r.perplexity for r in masked_lm.score_likelihood(odd, model).collect()}
    seen = [p for i, p in got.items() if i >= 0]
    # One occurrence in some 210,000 words, whatever else the corpus holds
    assert 50_000 < min(seen) and max(seen) < 600_000 and got[-1] > 1.5 * np.median(seen)


def test_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(odd, labels)
    got = toxicity.score_toxicity(odd, model).collect()
    assert len(got) == 5 and all(r.score < toxicity.TOXIC for r in got)
    named = language.name_languages(odd, language.learn_languages(odd.withColumn("lang", F.lit("en"))))
    assert [r.lang_pred for r in named.orderBy("doc_id", "text").collect()][1:] == ["und"] * 4
    scored = masked_lm.score_likelihood(odd, masked_lm.train_masked_model(odd, 1))
    assert [r.n_words for r in scored.orderBy("doc_id").collect()] == [2, 0, 0, 2, 2]
    assert toxicity.score_toxicity(odd.filter("false"), model).count() == 0
    untrained = masked_lm.train_masked_model(odd.filter("false"), 1)
    assert masked_lm.score_likelihood(odd, untrained).count() == 5
