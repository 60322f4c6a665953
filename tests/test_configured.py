"""Streams by tracking setting: all of them at once, wrong names, and the command that runs one until stopped."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time
from collections import Counter
from pathlib import Path

import pytest

import postmood
from postmood.operators.classifier import load_model
from postmood.plans import archive, configured, topic
from postmood.plans.common import tracked_keywords
from postmood.plans.configured import ConfiguredStream, configured_streams
from postmood.schemas import SCORED_COLUMNS

NO_DATE = [c for c in SCORED_COLUMNS if c != "eventDate"]


def counted(df, columns=NO_DATE):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_every_setting_gives_its_own_rows(spark, odd_dir, monkeypatch):
    loaded = []
    monkeypatch.setattr(configured, "load_model", lambda path: loaded.append(path) or load_model(path))
    got = configured_streams(spark, odd_dir).persist()
    assert len(loaded) == 1  # by all streams together
    settings = spark.read.parquet(f"{odd_dir}/tracking_config.parquet").collect()
    topics = {}
    for s in settings:
        keywords = tracked_keywords(spark, odd_dir, s.config_id)
        mine = got.where(f"config_id = {s.config_id}")
        assert counted(mine.where("stream = 'live'")) == counted(archive.archive_scored(spark, odd_dir, keywords))
        if s.use_topic and s.topic:
            if s.topic not in topics:
                topics[s.topic] = counted(topic.topic_scored(spark, odd_dir, s.topic), SCORED_COLUMNS)
            assert counted(mine.where("stream = 'topic'"), SCORED_COLUMNS) == topics[s.topic]
        else:
            assert mine.where("stream = 'topic'").isEmpty()
    got.unpersist()


@pytest.mark.parametrize("stream, config_id, message", [
    ("dead", 1, "unknown stream"), ("live", 99, "config_id 99"), ("topic", 99, "config_id 99"), ("topic", 1, "no topic switched on"),
    ("topic", 4, "no topic switched on"), ("topic", 6, "no topic switched on")])
def test_wrong_names_start_nothing(spark, small_dir, tmp_path, stream, config_id, message):
    with pytest.raises(ValueError, match=message):
        ConfiguredStream(stream, config_id, small_dir, str(tmp_path / "out")).start(spark, None)
    assert not (tmp_path / "out").exists() and not spark.streams.active


def test_the_command_runs_until_stopped_and_resumes(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    statuses = spark.read.parquet(f"{small_dir}/statuses.parquet")
    command = [sys.executable, "-m", "postmood.streaming", "live", small_dir, str(tmp_path / "out"), "--config-id", "3", "--landing",
               f"{landing}/*", "--master", "local[2]"]
    env = os.environ | {"PYTHONPATH": str(Path(postmood.__file__).parents[1])}
    for part in (0, 1):
        statuses.where(f"id % 2 = {part}").write.parquet(f"{landing}/part-{part}")
        running = subprocess.Popen(command, env=env, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
        mark, until = tmp_path / f"out/live/config_id=3/checkpoint/commits/{part}", time.monotonic() + 180
        while not mark.exists() and running.poll() is None and time.monotonic() < until:
            time.sleep(0.2)
        running.send_signal(signal.SIGTERM)
        assert running.wait(60) == 0 and mark.exists()
    got = ConfiguredStream("live", 3, small_dir, str(tmp_path / "out")).delivered(spark)
    assert counted(got) == counted(archive.archive_scored(spark, small_dir, tracked_keywords(spark, small_dir, 3)))
