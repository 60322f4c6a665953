"""Live and search record rules on hand-written statuses, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postmood.functions.fields import ingest_timestamp, run_timestamp
from postmood.functions.keywords import keywords_of, parse_keyword_config
from postmood.operators.posts import filter_language, normalize_search_hit, normalize_status
from postmood.schemas import STATUS

KEYWORDS = ["alpha", "beta"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def status(i, text, lang="en", user=("Name", "handle"), place=None, embedded=False, retweeted=False,
           retweet_count=3):
    u = None if user is None else (i, user[0], user[1])
    return (i, T0, T0, text, lang, retweet_count, retweeted, u, place, (99,) if embedded else None)


def statuses(spark):
    rows = [
        status(1, "alpha is good", place=("France", "Paris")),
        status(2, "beta before alpha"),
        status(3, "alphabet soup"),
        status(4, "Alpha only"),
        status(5, "beta", embedded=True, retweeted=False),
        status(6, "alpha", lang="fr"),
        status(7, "alpha", user=None),
        status(8, None),
        status(9, "alpha", lang=None),
        status(10, "alpha", place=(None, "Somewhere")),
        status(11, "alpha", retweet_count=None),
        status(12, "alpha", user=(None, "h")),
    ]
    return spark.createDataFrame(rows, STATUS)


def test_live_rules(spark):
    posts = normalize_status(statuses(spark), KEYWORDS, clock=T0)
    got = {r["id"]: r for r in posts.collect()}
    assert set(got) == {1, 2, 3, 5, 6, 9, 10, 12}
    assert got[1]["keySearch"] == "alpha" and got[1]["country"] == "France"
    assert got[2]["keySearch"] == "alpha" and got[2]["country"] == "non"
    assert got[3]["keySearch"] == "alpha"
    assert got[5]["isRetweet"] is True
    assert got[10]["country"] == "non"
    assert got[12]["user"] is None
    assert got[1]["eventDate"] == "2026-03-01T12:00:00.123Z"
    english = filter_language(normalize_status(statuses(spark), KEYWORDS, clock=T0), "en")
    assert sorted(r["id"] for r in english.collect()) == [1, 2, 3, 5, 10, 12]


def test_empty_keyword_matches_any_text(spark):
    posts = normalize_status(statuses(spark), ["zzz", ""], clock=T0)
    ids = sorted(r["id"] for r in posts.collect())
    assert 4 in ids and 8 not in ids and 7 not in ids
    assert all(r["keySearch"] == "" for r in posts.collect())


def test_search_rules(spark):
    hits = statuses(spark).where(F.col("text").isNotNull()).select(
        F.lit(7).cast("long").alias("request_id"), F.array(F.lit("Alpha"), F.lit("x")).alias("terms"),
        F.lit(T0).alias("requested_at"), *[c for c in STATUS.fieldNames()])
    got = {r["id"]: r for r in normalize_search_hit(hits).collect()}
    assert got[1]["country"] == "Paris" and got[2]["country"] == "none"
    assert got[5]["isRetweet"] is False
    assert got[1]["user"] == "handle" and got[7]["user"] is None
    assert {r["keySearch"] for r in got.values()} == {"Alpha"}
    assert got[1]["eventDate"] == "2026-03-01T12:00:00.123456"


def test_timestamp_formats(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 10, 11, 12),), (dt.datetime(2026, 3, 4, 10, 11, 12, 999),)],
                               "t timestamp")
    got = df.select(ingest_timestamp(F.col("t")).alias("a"), run_timestamp(F.col("t")).alias("b")).collect()
    assert [r["a"] for r in got] == ["2026-03-04T10:11:12.000Z", "2026-03-04T10:11:12.000Z"]
    assert [r["b"] for r in got] == ["2026-03-04T10:11:12", "2026-03-04T10:11:12.000999"]


def test_keyword_lines(spark):
    cfg = spark.createDataFrame(
        [(1, "zorvex,quillby,marlo"), (2, "tenzo, brisk ,Zorvex"), (4, "kelpa,,quillby"), (7, "a,b,"),
         (8, ""), (9, "solo")], "config_id long, keywords string")
    got = {}
    for r in parse_keyword_config(cfg).collect():
        got.setdefault(r["config_id"], []).append((r["position"], r["keyword"]))
    assert got[2] == [(0, "tenzo"), (1, " brisk "), (2, "Zorvex")]
    assert got[4] == [(0, "kelpa"), (1, ""), (2, "quillby")]
    assert got[7] == [(0, "a"), (1, "b")]
    assert got[8] == [(0, "")]
    assert got[9] == [(0, "solo")]
    assert keywords_of(cfg, 2) == ["tenzo", " brisk ", "Zorvex"]


def test_thousands_of_keywords(spark):
    from postmood.functions.keywords import first_keyword, mentions_any
    words = [f"word{k};" for k in range(5000)]
    posts = spark.createDataFrame([("has word4321; and word77;",), ("none",), (None,)], "text string")
    rows = posts.select(first_keyword(posts.text, words), mentions_any(posts.text, words)).collect()
    assert [tuple(r) for r in rows] == [("word77;", True), (None, False), (None, False)]
