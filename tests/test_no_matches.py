"""Jobs whose sinks stay empty return no rows, with the usual columns; exports are replaced."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postmood.functions.wire import decode_posts
from postmood.plans import archive, search, streams, topic, training
from postmood.schemas import SCORED_COLUMNS


@pytest.fixture(scope="module")
def quiet_dir(spark, small_dir, tmp_path_factory):
    """The small tables with texts that mention no keyword and topic values that are no posts."""
    folder = str(tmp_path_factory.mktemp("quiet"))
    for name in ("statuses", "topic_records", "review_files", "tracking_config", "search_requests"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "statuses":
            table = table.withColumn("text", F.lit("~"))
        if name == "topic_records":
            table = table.withColumn("value", F.lit(b"{}"))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [archive.archive_sentiment, search.search_to_topic, search.search_export,
                                 search.kafka_sink, streams.score_and_fan_out])
def test_batch_jobs_without_a_match(spark, small_dir, quiet_dir, job):
    got = job(spark, quiet_dir)
    assert got.count() == 0
    assert got.columns == job(spark, small_dir).columns


def test_streams_without_a_match(spark, quiet_dir, tmp_path):
    # The streams read a folder of files.
    live = streams.run_live(spark, quiet_dir, str(tmp_path / "live"), landing=f"{quiet_dir}/statuses.parquet")
    posts = streams.run_topic(spark, quiet_dir, str(tmp_path / "topic"), landing=f"{quiet_dir}/topic_records.parquet")
    for fan_out in (live, posts):
        rows = streams.read_json_batches(spark, fan_out.json_root)
        assert rows.columns == SCORED_COLUMNS and rows.count() == 0
        assert streams.index_state(streams.read_documents(spark, fan_out.index_root)).count() == 0


def test_export_of_a_search_that_stopped_matching_is_emptied(spark, small_dir, quiet_dir, tmp_path):
    assert search.search_export(spark, small_dir, str(tmp_path)).count() > 0
    assert search.search_export(spark, quiet_dir, str(tmp_path)).count() == 0


def test_text_after_the_object_is_not_json(spark, tmp_path):
    # Made-up post for this test.
    post = json.dumps({"id": 1, "user": "u", "sentence": "s", "country": "none", "lang": "en", "retweetCount": 0,
                       "isRetweet": False, "keySearch": "k", "eventDate": "d"})
    repeated = post[:-1] + ', "extra": 1, "extra": 2}'
    cases = [(post, None), (f" {post}\n", None), (repeated, None), (post + "xyz", "not_json"), (post + "}", "not_json"),
             (post + "]", "not_json"), (post + post, "not_json"), (f"{post},{post}", "not_json"), ("null", "not_object"),
             (f'{post},"a"],["b"', "not_json"), ("", "not_json")]
    rows = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "n int, text string")
    got = decode_posts(rows.select("n", F.encode("text", "UTF-8").alias("value")), keep=("n",)).collect()
    assert {r["n"]: r["reason"] for r in got} == {n: reason for n, (_, reason) in enumerate(cases)}


def test_rejected_records_are_quarantined(spark, small_dir, tmp_path):
    decoded = topic.decode_posts_job(spark, small_dir, str(tmp_path / "rejected"))
    kept = spark.read.parquet(str(tmp_path / "rejected"))
    assert kept.count() == decoded.where("reason IS NOT NULL").count() > 0


def test_accuracy_is_written_beside_the_model(spark, small_dir, tmp_path):
    run = training.run_training(spark, small_dir, str(tmp_path / "model"))
    test = [r for r in run.lines.collect() if r["split"] == "test"]
    report = spark.read.json(str(tmp_path / "model-accuracy")).first()
    assert report["accuracy"] == pytest.approx(sum(r["prediction"] == r["label"] for r in test) / len(test))


def test_smoothing_is_chosen_by_accuracy_and_refitted(spark, small_dir, tmp_path):
    rows = training.smoothing_selection(spark, small_dir, (0.5, 2.0), str(tmp_path / "model")).collect()
    best = max(rows, key=lambda r: (r["accuracy"], -r["smoothing"]))
    assert [r for r in rows if r["chosen"]] == [best]
    assert training.load_model(str(tmp_path / "model")).stages[-1].getSmoothing() == best["smoothing"]
