"""Keywords that change while the live stream runs (made-up statuses)."""

from __future__ import annotations

from datetime import timedelta

from postmood.plans.common import sentiment_model
from postmood.sources.streams import status_stream
from postmood.streaming.runner import run_to_completion
from postmood.streaming.schedule import ScheduledSentimentJob, Setting
from tests.test_first_deliveries import START, land, status


def test_a_status_is_matched_by_the_keywords_of_its_landing_time(spark, small_dir, tmp_path):
    settings = [Setting(1, ("zorvex",))]
    job = ScheduledSentimentJob(sentiment_model(spark, small_dir), lambda: settings, str(tmp_path / "out"))
    land(spark, [status(1, 0, 1), status(2, 0, 1, text="kelpa")], f"{tmp_path}/landing", 0)
    query = job.start(status_stream(spark, f"{tmp_path}/landing/*"), "0 seconds")
    query.processAllAvailable()
    settings.append(Setting(7, ("kelpa", "zorvex"), START + timedelta(hours=5)))  # without a restart
    land(spark, [status(1, 0, 5, text="zorvex kelpa"), status(3, 0, 4.99, text="kelpa"), status(4, 0, 4.99), status(5, 0, 6, text="none")],
         f"{tmp_path}/landing", 1)
    query.processAllAvailable()
    query.stop()
    got = sorted((r.config_id, r.id, r.keySearch) for r in job.delivered(spark).collect())
    assert got == [(1, 1, "zorvex"), (1, 4, "zorvex"), (7, 1, "kelpa")]


def test_a_setting_may_return_within_one_batch(spark, small_dir, tmp_path):
    """Both of its periods count, also for a repeated delivery; null fields are left out as in the live stream."""
    settings = [Setting(1, ("zorvex",)), Setting(7, ("kelpa", "zorvex"), START + timedelta(hours=5)),
                Setting(1, ("zorvex",), START + timedelta(hours=10))]
    job = ScheduledSentimentJob(sentiment_model(spark, small_dir), lambda: settings, str(tmp_path / "out"))
    rows = [status(1, 0, 1), status(1, 0, 1), status(2, 0, 5, text="zorvex kelpa"), status(3, 0, 10, text="kelpa zorvex"), status(4, 0, 11),
            status(5, 0, 11, text="kelpa"), status(6, 0, 1, text=None), status(7, 0, 6, retweets=None)]
    land(spark, rows, f"{tmp_path}/landing", 0)
    run_to_completion(job.start(status_stream(spark, f"{tmp_path}/landing/*"), None))
    got = sorted((r.config_id, r.id, r.keySearch) for r in job.delivered(spark).collect())
    assert got == [(1, 1, "zorvex"), (1, 1, "zorvex"), (1, 3, "zorvex"), (1, 4, "zorvex"), (7, 2, "kelpa")]
