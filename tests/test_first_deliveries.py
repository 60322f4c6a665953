"""Streams that count each status once, over several micro-batches and a restart."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from postmood.plans.common import sentiment_model
from postmood.plans.streams import HourlySentimentJob
from postmood.schemas import STATUS
from postmood.sources.streams import status_stream
from postmood.streaming.runner import OverdueRows, run_to_completion

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def status(key, created, received, retweets=1, text="a zorvex day"):
    """A made-up status; times are hours after the start."""
    at = [START + timedelta(hours=h) for h in (created, received)]
    return (key, *at, text, "en", retweets, False, (key, "name", "handle"), None, None)


def land(spark, rows, folder, part):
    spark.createDataFrame(rows, STATUS).repartition(3).write.parquet(f"{folder}/part-{part}")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return sentiment_model(spark, small_dir)


@pytest.mark.parametrize("cuts", [[9], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_hourly_counts_do_not_depend_on_the_batches(spark, model, tmp_path, cuts):
    rows = [status(1, 0.5, 0.5), status(2, 0.6, 3, 2), status(1, 0.5, 4, 5), status(3, 5, 5), status(4, 30, 30),
            status(5, 1.5, 31), status(5, 1.5, 32), status(1, 0.5, 33), status(6, 40, 40)]
    overdue = OverdueRows()
    spark.streams.addListener(overdue)
    job = HourlySentimentJob(model, ["zorvex"], str(tmp_path))
    left_out = 0
    for a, b in zip([0, *cuts], cuts):
        land(spark, rows[a:b], f"{tmp_path}/landing", b)
        query = job.start(status_stream(spark, f"{tmp_path}/landing/*"))
        run_to_completion(query)
        left_out += overdue.of(query)
    got = {((r.window_start.replace(tzinfo=timezone.utc) - START).total_seconds() / 3600, r.posts, r.late_posts)
           for r in job.table(spark).collect()}
    assert got == {(0, 2, 1), (1, 1, 1), (5, 1, 0), (30, 1, 0), (40, 1, 0)} and left_out == 0

    for k, row in enumerate([status(7, 100, 100), status(8, 10, 101), status(9, 60, 101)]):
        land(spark, [row], f"{tmp_path}/landing", 90 + k)
        query = job.start(status_stream(spark, f"{tmp_path}/landing/*"))
        run_to_completion(query)
        left_out += overdue.of(query)
    spark.streams.removeListener(overdue)
    hours = {r.window_start.replace(tzinfo=timezone.utc) - START for r in job.table(spark).collect()}
    assert timedelta(hours=60) in hours and timedelta(hours=10) not in hours and left_out == 1


def test_hourly_state_has_a_partition_for_each_core(spark, model, tmp_path):
    land(spark, [status(1, 0.5, 0.5)], f"{tmp_path}/landing", 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_to_completion(HourlySentimentJob(model, ["zorvex"], str(tmp_path)).start(status_stream(spark, f"{tmp_path}/landing/*")))
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != str(len(parts))
