"""Streams equal their batch form, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postmood.plans import archive, streams, topic
from postmood.schemas import SCORED_COLUMNS, TABLE_SCHEMAS
from postmood.streaming.runner import run_to_completion
from postmood.sources.streams import status_stream

NO_DATE = [c for c in SCORED_COLUMNS if c != "eventDate"]


def _rows(df, cols=NO_DATE):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_live_stream_equals_batch(spark, small_dir, tmp_path):
    got = streams.live_sentiment(spark, small_dir, run_dir=str(tmp_path / "live"))
    want = archive.archive_scored(spark, small_dir)
    assert _rows(got) == _rows(want)
    assert got.select("eventDate").distinct().count() >= 1
    assert all(d.endswith("Z") for (d,) in got.select("eventDate").distinct().collect())


def test_status_stream_keeps_every_row(spark, odd_dir, tmp_path):
    got = streams.status_stream_job(spark, odd_dir, run_dir=str(tmp_path / "s"))
    want = spark.read.parquet(f"{odd_dir}/statuses.parquet")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_topic_stream_equals_batch(spark, odd_dir, tmp_path):
    got = streams.topic_sentiment(spark, odd_dir, run_dir=str(tmp_path / "t"))
    want = topic.topic_scored(spark, odd_dir)
    assert _rows(got, SCORED_COLUMNS) == _rows(want, SCORED_COLUMNS)


def test_dedupe_keeps_first_delivery(spark, odd_dir, tmp_path):
    got = streams.streaming_dedupe_statuses(spark, odd_dir, run_dir=str(tmp_path / "d"))
    rows = spark.read.parquet(f"{odd_dir}/statuses.parquet").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    out = {}
    for r in got.collect():
        out.setdefault(r["id"], []).append(r)
    assert set(out) == set(by_id)
    horizon = 24 * 3600
    for i, deliveries in by_id.items():
        first = min(d["received_at"] for d in deliveries)
        kept = sorted(out[i], key=lambda r: r["received_at"])
        assert kept[0]["received_at"] == first
        assert kept[0] in [d for d in deliveries if d["received_at"] == first]
        late = [d for d in deliveries if (d["received_at"] - first).total_seconds() > horizon]
        assert len(kept) <= 1 + len(late)


def test_windowed_counts_within_bounds(spark, odd_dir, tmp_path):
    from collections import Counter
    got = {(r["window_start"], r["key_search"]): r
           for r in streams.windowed_sentiment_stream(spark, odd_dir, run_dir=str(tmp_path / "w")).collect()}
    rows = archive.archive_scored(spark, odd_dir, keep=["created_at", "received_at"]).collect()
    upper, lower, upper_pos, lower_pos = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        key = (r["created_at"].replace(minute=0, second=0, microsecond=0), r["keySearch"])
        upper[key] += 1
        upper_pos[key] += r["predict"] == 1.0
        if (r["received_at"] - r["created_at"]).total_seconds() <= 600:
            lower[key] += 1
            lower_pos[key] += r["predict"] == 1.0
    assert len(got) == len(set(got))
    for key in lower:
        assert key in got
    for key, r in got.items():
        assert lower[key] <= r["posts"] <= upper[key]
        assert lower_pos[key] <= r["positives"] <= upper_pos[key]


@pytest.fixture(scope="module")
def folders_dir(spark, tmp_path_factory):
    """Made-up tables that are folders of files, the newest statuses in the first files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    statuses = [(k, start + timedelta(hours=k), start + timedelta(hours=k), "a zorvex day", "en", 1, False, (k, "name", "handle"), None, None)
                for k in range(70)]
    rows = {"statuses": statuses, "tracking_config": [(1, "zorvex", None, None)],
            "review_files": [("pos/1", "pos", "1", "good"), ("neg/1", "neg", "1", "bad")]}
    for name, made_up in rows.items():
        table = spark.createDataFrame(made_up, TABLE_SCHEMAS[name])
        table = table.repartitionByRange(70, F.desc("created_at")) if name == "statuses" else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_table_may_be_a_folder_of_files(spark, folders_dir, tmp_path):
    got = streams.keyword_counts_stream(spark, folders_dir, run_dir=str(tmp_path / "k")).collect()
    assert [(r["key_search"], r["posts"]) for r in got] == [("zorvex", 70)]


def test_windows_count_every_file_of_a_table(spark, folders_dir, tmp_path):
    got = streams.windowed_sentiment_stream(spark, folders_dir, run_dir=str(tmp_path / "w")).collect()
    assert len({r["window_start"] for r in got}) == len(got) == sum(r["posts"] for r in got) == 70


def test_summary_by_time_bucket(spark, small_dir):
    from postmood.operators.summaries import sentiment_summary
    scored = archive.archive_scored(spark, small_dir, keep=["created_at"])
    hourly = sentiment_summary(scored, by_country=False, time_bucket="1 hour")
    assert hourly.columns == ["key_search", "bucket_start", "posts", "positives", "positive_share", "mean_proba"]
    assert hourly.agg(F.sum("posts")).first()[0] == scored.count()


def test_status_stream_reads_json_landings(spark, odd_dir, tmp_path):
    from postmood.streaming.runner import run_to_completion, with_trigger
    statuses = spark.read.parquet(f"{odd_dir}/statuses.parquet")
    statuses.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "landing"))
    stream = status_stream(spark, str(tmp_path / "landing"), file_format="json")
    writer = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
              .option("checkpointLocation", str(tmp_path / "ckpt")))
    run_to_completion(with_trigger(writer, None).start())
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.count() == statuses.count()
    assert got.exceptAll(statuses).count() == 0


def test_kafka_source_decodes_values_of_one_topic(spark, odd_dir, tmp_path):
    got = streams.kafka_source_job(spark, odd_dir, run_dir=str(tmp_path / "k"))
    assert got.columns == ["topic", "partition", "offset", "timestamp", "value"]
    records = spark.read.parquet(f"{odd_dir}/topic_records.parquet").collect()
    want = sorted((r["partition"], r["offset"],
                   None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace"))
                  for r in records if r["topic"] == "post-stream")
    rows = got.collect()
    assert {r["topic"] for r in rows} == {"post-stream"}
    assert sorted((r["partition"], r["offset"], r["value"]) for r in rows) == want


def test_fields_of_another_type_read_as_null_and_the_stream_goes_on(spark, odd_dir, tmp_path):
    """Landed files with mistyped, missing and extra fields, made up from good ones."""
    good = spark.read.parquet(f"{odd_dir}/statuses.parquet").limit(200).persist()
    landing = str(tmp_path / "landing")
    good.write.parquet(f"{landing}/1")
    (good.withColumn("retweet_count", F.lit("many")).withColumn("created_at", F.lit(5)).withColumn("extra", F.lit(1))
     .withColumn("user", F.struct(F.lit("x").alias("id"), F.col("user.name"), F.lit("more").alias("more"))).drop("place")
     .write.parquet(f"{landing}/2"))
    good.withColumn("text", F.struct("text")).withColumn("id", F.col("retweet_count")).write.parquet(f"{landing}/3")
    got = streams.status_stream_job(spark, odd_dir, str(tmp_path / "run"), landing=f"{landing}/*")
    null, user = F.lit(None), good.schema["user"].dataType
    mistyped = good.select("id", null.cast("timestamp"), "received_at", "text", "lang", null.cast("int"), "retweeted",
                           F.struct(null.cast("long"), F.col("user.name"), null.cast("string")).cast(user),
                           null.cast(good.schema["place"].dataType), "retweeted_status")
    third = good.withColumn("text", null.cast("string")).withColumn("id", F.col("retweet_count").cast("long"))
    want = good.union(mistyped).union(third)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.toDF(*got.columns).collect()))
