"""Posts labelled by emoji (made up for the test), and both models on them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from postmood.operators.classifier import MissingLabelError, fit_sentiment_model, load_model, score
from postmood.plans.emoji import post_trained_model, posts_labelled_by_emoji


def test_labels_and_clean_texts(spark):
    texts = [("good \U0001F44D\U0001F3FD day", "en"), ("love ❤️", "en"), ("bad \U0001F62D", "en"), ("bad \U0001F62D", "en"),
             ("both \U0001F62D\U0001F600", "en"), ("none \U0001F525", "en"), ("fr \U0001F600", "fr"), (None, "en"), ("\U0001F600", "en")]
    got = {r.text: (r.label, r.sentence) for r in posts_labelled_by_emoji(spark.createDataFrame(texts, "text string, lang string")).collect()}
    assert got == {texts[0][0]: (1.0, "good  day"), texts[1][0]: (1.0, "love "), texts[2][0]: (0.0, "bad "), "\U0001F600": (1.0, "")}


def test_both_models_on_the_archive(spark, odd_dir, tmp_path):
    rows = post_trained_model(spark, odd_dir, str(tmp_path)).collect()
    posts = posts_labelled_by_emoji(spark.read.parquet(f"{odd_dir}/statuses.parquet")).persist()
    assert {(r.text, r.label) for r in rows} == {(r.text, r.label) for r in posts.collect()} and len(rows) == posts.count()
    train = [r.text for r in rows if r.split == "train"]
    assert abs(len(train) - 0.7 * len(rows)) <= 3 * (0.21 * len(rows)) ** 0.5 + 1
    again = fit_sentiment_model(posts.where(posts["text"].isin(train)))
    predictions = {r.text: r.predict for r in score(again, posts).collect()}
    reviews = {r.text: r.predict for r in score(load_model(f"{tmp_path}/review-model"), posts).collect()}
    for r in rows:
        assert r.review_prediction == reviews[r.text]
        assert r.post_prediction == (predictions[r.text] if r.split == "test" else None)
    report = {x["model"]: x for p in Path(tmp_path, "accuracy").glob("*.json") for x in map(json.loads, p.read_text().splitlines())}
    test = [r for r in rows if r.split == "test"]
    assert report["post"]["accuracy"] == pytest.approx(sum(r.post_prediction == r.label for r in test) / len(test))
    assert report["review"]["test_rows"] == len(test)


def test_a_label_without_training_posts_fails(spark, small_dir, tmp_path):
    statuses = spark.read.parquet(f"{small_dir}/statuses.parquet").where("not text rlike '[\U0001F621\U0001F62D\U0001F44E]'")
    statuses.write.parquet(f"{tmp_path}/statuses.parquet")
    spark.read.parquet(f"{small_dir}/review_files.parquet").write.parquet(f"{tmp_path}/review_files.parquet")
    with pytest.raises(MissingLabelError):
        post_trained_model(spark, str(tmp_path))
