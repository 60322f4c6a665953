"""Text features and the Naive Bayes model against hand-worked values and a brute-force model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postmood.functions.text import NUM_BUCKETS, term_counts, token_bucket, tokenize
from postmood.operators.classifier import (MissingLabelError, fit_sentiment_model, load_model,
                                           model_parameters, save_model, score, tfidf)
from postmood.plans import training
from postmood.plans.common import training_lines
from tests import brute_force as bf

TOKEN_CASES = [
    ("Good Film!", ["good", "film!"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a b", ["a b"]),
    ("ÉTÉ #Tag", ["été", "#tag"]),
    ("x\x0by\x0cz", ["x", "y", "z"]),
]

BUCKET_CASES = {"": 249180, "a": 107107, "bad": 145380, "good": 113432, "film": 17291,
                "great": 261870, "été": 207973}


def test_tokenizer_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    got = {r["text"]: r["tokens"] for r in tokenize(df, "text").collect()}
    for text, expected in TOKEN_CASES:
        assert got[text] == expected, text
        assert bf.tokens(text) == expected, text


def test_bucket_values(spark):
    df = spark.createDataFrame([(t,) for t in BUCKET_CASES], "token string")
    got = {r["token"]: r["bucket"] for r in token_bucket(df).collect()}
    assert got == BUCKET_CASES
    assert {t: bf.bucket(t) for t in BUCKET_CASES} == BUCKET_CASES


def test_term_counts_are_counts(spark):
    df = spark.createDataFrame([(["good", "good", "", "film"],), ([],)], "tokens array<string>")
    rows = term_counts(df).collect()
    assert rows[0]["buckets"] == sorted(rows[0]["buckets"])
    assert dict(zip(rows[0]["buckets"], rows[0]["counts"])) == {113432: 2.0, 249180: 1.0, 17291: 1.0}
    assert rows[1]["buckets"] == [] and rows[1]["counts"] == []


def _tiny(spark, rows):
    return spark.createDataFrame(rows, "sentence string, label double")


def test_tiny_model_values(spark):
    model = fit_sentiment_model(_tiny(spark, [("good film", 1.0), ("great good", 1.0), ("bad film", 0.0)]))
    probe = spark.createDataFrame([("good",), ("bad bad",), ("unseen",), ("   ",)], "sentence string")
    got = {r["sentence"]: r for r in score(model, probe).collect()}
    expected = {"good": (1.0, 0.818181), "bad bad": (0.0, 0.727276), "unseen": (1.0, 0.599998),
                "   ": (1.0, 0.600000)}
    for text, (pred, proba) in expected.items():
        assert got[text]["predict"] == pred
        assert got[text]["proba"] == pytest.approx(proba, abs=1e-6)
        assert 0.5 <= got[text]["proba"] <= 1.0


def test_tie_is_negative(spark):
    model = fit_sentiment_model(_tiny(spark, [("good", 1.0), ("bad", 0.0)]))
    row = score(model, spark.createDataFrame([("unseen",)], "sentence string")).first()
    assert row["predict"] == 0.0 and row["proba"] == pytest.approx(0.5)


def test_missing_label_fails_clearly(spark):
    with pytest.raises(MissingLabelError):
        fit_sentiment_model(_tiny(spark, [("good", 1.0), ("great", 1.0)]))
    with pytest.raises(MissingLabelError):
        fit_sentiment_model(spark.createDataFrame([], "sentence string, label double"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parameters_and_scores_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = training_lines(spark, tables_dir)
    local = [(r["sentence"], r["label"]) for r in lines.collect()]
    ref = bf.NaiveBayes(local)

    params = {(r["label"], r["bucket"]): r for r in model_parameters(lines).collect()}
    seen = {b for c in (0.0, 1.0) for b in ref.t[c]}
    assert {b for _, b in params} == seen
    for (label, b), r in params.items():
        assert r["term_count"] == int(ref.t[label].get(b, 0.0))
        assert r["log_prob"] == pytest.approx(ref.log_prob(label, b), rel=1e-12)
        assert r["log_prior"] == pytest.approx(ref.log_prior(label), rel=1e-12)

    from postmood.plans.common import sentiment_model
    statuses = spark.read.parquet(f"{tables_dir}/statuses.parquet").where(F.col("text").isNotNull())
    scored = score(sentiment_model(spark, tables_dir), statuses.select("id", "text"), "text").collect()
    for r in scored[:400]:
        want = ref.score(r["text"])
        assert r["predict"] == want["predict"]
        assert r["raw_0"] == pytest.approx(want["raw_0"], rel=1e-9)
        assert r["raw_1"] == pytest.approx(want["raw_1"], rel=1e-9)
        assert r["p_1"] == pytest.approx(want["p_1"], abs=1e-9)
        assert r["proba"] == pytest.approx(want["proba"], abs=1e-9)
    job = training.nb_score(spark, tables_dir)
    assert job.columns == ["id", "received_at", "raw_0", "raw_1", "p_1", "predict", "proba"]
    assert sorted((r["id"], r["predict"]) for r in job.collect()) == \
        sorted((r["id"], r["predict"]) for r in scored)


def test_model_roundtrip_scores_the_same(spark, small_dir, tmp_path):
    lines = training_lines(spark, small_dir)
    model = fit_sentiment_model(lines)
    path = str(tmp_path / "model")
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path)
    stages = loaded.stages
    assert stages[1].getNumFeatures() == NUM_BUCKETS and not stages[1].getBinary()
    assert stages[2].getSmoothing() == 1.0
    probe = lines.select("sentence")
    a = score(model, probe).select("sentence", "raw_0", "raw_1", "predict").collect()
    b = score(loaded, probe).select("sentence", "raw_0", "raw_1", "predict").collect()
    assert sorted(a) == sorted(b)


def test_tfidf_weights(spark, small_dir):
    lines = training_lines(spark, small_dir)
    local = [(r["path"], r["line_no"], r["sentence"]) for r in lines.collect()]
    n = len(local)
    df = {}
    for _, _, text in local:
        for b in bf.term_counts(text):
            df[b] = df.get(b, 0) + 1
    got = {(r["path"], r["line_no"]): r for r in tfidf(lines).collect()}
    for path, line_no, text in local[:200]:
        counts = bf.term_counts(text)
        r = got[(path, line_no)]
        assert r["buckets"] == sorted(counts)
        for b, w in zip(r["buckets"], r["weights"]):
            assert w == pytest.approx(counts[b] * math.log((n + 1) / (df[b] + 1)), rel=1e-9, abs=1e-12)


def test_bucket_sum_fit_equals_line_fit(spark, odd_dir):
    lines = training_lines(spark, odd_dir)
    a = fit_sentiment_model(lines, method="bucket_sums").stages[2]
    b = fit_sentiment_model(lines, method="lines").stages[2]
    assert a.pi.toArray() == pytest.approx(b.pi.toArray(), rel=1e-12)
    assert a.theta.toArray().ravel().tolist() == pytest.approx(b.theta.toArray().ravel().tolist(), rel=1e-12)
