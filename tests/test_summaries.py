"""Approximate summaries within their stated error bounds, and topic summaries against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postmood.plans import archive, topic
from postmood.plans.common import tracked_keywords
from tests import brute_force as bf
from tests.test_wire import python_reason


def _statuses(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/statuses.parquet")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_authors_within_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    keywords = {k for k in tracked_keywords(spark, tables_dir) if k}
    exact = defaultdict(set)
    for r in _statuses(spark, tables_dir).select("text", "user").collect():
        if r["text"] is None:
            continue
        for k in keywords:
            if k in r["text"] and r["user"] is not None and r["user"]["id"] is not None:
                exact[k].add(r["user"]["id"])
    got = {r["keyword"]: r["authors_est"] for r in archive.approx_distinct_authors_per_keyword(spark, tables_dir).collect()}
    for k, users in exact.items():
        assert abs(got[k] - len(users)) <= max(0.1 * len(users), 2)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_confidence_quantiles_within_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in archive.archive_scored(spark, tables_dir).select("keySearch", "proba").collect():
        groups[r["keySearch"]].append(r["proba"])
    got = {r["key_search"]: r for r in archive.approx_confidence_quantiles_job(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[k][col]
            assert v in values
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_top_tokens_within_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = (_statuses(spark, tables_dir).where((F.col("lang") == "en") & F.col("text").isNotNull())
            .select("id", "received_at", "text").collect())
    first = {}
    for r in sorted(rows, key=lambda r: r["received_at"]):
        first.setdefault(r["id"], r["text"])
    counts = Counter(t for text in first.values() for t in bf.tokens(text) if t != "")
    total = sum(counts.values())
    got = {r["token"]: r["count_est"] for r in archive.approx_top_tokens_job(spark, tables_dir).collect()}
    for token, c in counts.items():
        if c >= total / 100:
            assert token in got
    for token, est in got.items():
        assert counts[token] >= total / 500
        assert counts[token] - total / 1000 <= est <= counts[token]


def test_sampled_share_within_bound(spark, small_dir):
    f = 0.3
    exact = defaultdict(lambda: [0, 0])
    for r in archive.archive_scored(spark, small_dir).select("keySearch", "predict").collect():
        exact[r["keySearch"]][0] += 1
        exact[r["keySearch"]][1] += r["predict"] == 1.0
    got = archive.sampled_sentiment_share_job(spark, small_dir, fraction=f, seed=11).collect()
    for r in got:
        n, pos = exact[r["key_search"]]
        p = pos / n
        m = r["sample_posts"]
        assert abs(r["posts_est"] - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f
        assert abs(r["positive_share_est"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def _decoded(records):
    out = []
    for r in records:
        reason = python_reason(r["value"])
        doc = json.loads(bytes(r["value"]).decode("utf-8", "replace")) if reason is None else None
        out.append((r, reason, doc))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_topic_summaries_match_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet").collect()
    decoded = _decoded(records)

    want = defaultdict(lambda: [0, set()])
    for r, reason, _ in decoded:
        want[(r["topic"], reason)][0] += 1
        want[(r["topic"], reason)][1].add((r["partition"], r["offset"]))
    got = {(r["topic"], r["reason"]): (r["records"], r["distinct_offsets"])
           for r in topic.decode_reject_summary(spark, tables_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}

    runs = defaultdict(dict)
    for r, reason, doc in decoded:
        if reason is None:
            runs[(r["topic"], doc["keySearch"], doc["eventDate"])][(r["partition"], r["offset"])] = (r, doc)
    got_runs = {(r["topic"], r["key_search"], r["event_date"]): r for r in topic.search_run_summary(spark, tables_dir).collect()}
    assert set(got_runs) == set(runs)
    for key, recs in runs.items():
        g = got_runs[key]
        assert g["posts"] == len(recs)
        assert g["distinct_ids"] == len({d["id"] for _, d in recs.values()})
        assert g["langs"] == sorted({d["lang"] for _, d in recs.values()})

    pattern = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    late = []
    for r, reason, doc in decoded:
        if reason is None and pattern.match(doc["eventDate"]):
            event = dt.datetime.fromisoformat(doc["eventDate"].ljust(26, "0") if "." in doc["eventDate"]
                                              else doc["eventDate"]).replace(tzinfo=dt.timezone.utc)
            appended = r["timestamp"].astimezone(dt.timezone.utc)
            delay = (appended - event).total_seconds()
            if delay > 3600:
                late.append((r["topic"], r["partition"], r["offset"], math.floor(delay)))
    got_late = sorted((r["topic"], r["partition"], r["offset"], r["delay_seconds"])
                      for r in topic.late_topic_records(spark, tables_dir).collect())
    assert got_late == sorted(late)


def test_alerts_equal_a_loop_over_hours(spark):
    """Made-up negatives of two keywords: quiet weeks, steady ones, bursts and repeated deliveries."""
    import random
    from collections import defaultdict
    from datetime import datetime, timedelta, timezone
    from statistics import fmean, pstdev
    from postmood.operators.summaries import sentiment_alerts
    draw, start = random.Random(3), datetime(2026, 3, 1, 5, 30, tzinfo=timezone.utc)
    rows = [(0, "a", start, 1.0)]
    for hour in range(600):
        for key, usual in (("a", 0), ("b", 3), (" B", 1)):
            count = draw.choice([0, usual, usual + 1]) if usual else int(hour in (100, 167, 168, 169, 400))
            count += 9 * (draw.random() < 0.01)
            ids = range(len(rows), len(rows) + count)
            rows += [(k, key, start + timedelta(hours=hour, minutes=draw.randrange(29)), 0.0) for k in ids for _ in range(1 + k % 2)]
    negatives = defaultdict(set)
    for k, key, at, predict in rows:
        if predict == 0.0:
            negatives[key, (at - start.replace(minute=0)) // timedelta(hours=1)].add(k)
    want = {}
    for key in ("a", "b", " B"):
        for hour in range(168, 601):
            before = [len(negatives.get((key, h), ())) for h in range(hour - 168, hour)]
            n, mean, sd = len(negatives.get((key, hour), ())), fmean(before), pstdev(before)
            if n > mean + 3 * sd + 1e-9:
                want[key, start.replace(minute=0) + timedelta(hours=hour)] = (n, round(mean, 9), round(sd, 9))
    scored = spark.createDataFrame(rows, "id long, keySearch string, created_at timestamp, predict double")
    got = {(r.key_search, r.hour.replace(tzinfo=timezone.utc)): (r.negatives, round(r.baseline_mean, 9), round(r.baseline_sd, 9))
           for r in sentiment_alerts(scored).collect()}
    assert got == want and len(want) > 5
