"""JSON wire format: strict decoding against a plain-Python validator, and encode/decode round trips."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from postmood.functions.wire import decode_posts, encode_post
from postmood.plans import search, topic
from postmood.schemas import POST_COLUMNS, SEARCH_POST_COLUMNS

_STRINGS = ["user", "sentence", "country", "lang", "keySearch", "eventDate"]


def _reject(*_):
    raise ValueError("not standard JSON")


def python_reason(value: bytes | None) -> str | None:
    """The first rejection reason of a topic value, by the wire rules."""
    if value is None:
        return "null_value"
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        doc = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    if any(k not in doc for k in POST_COLUMNS):
        return "missing_field"
    if any(doc[k] is None for k in POST_COLUMNS):
        return "null_field"
    ok = (type(doc["id"]) is int and -2 ** 63 <= doc["id"] < 2 ** 63
          and type(doc["retweetCount"]) is int and -2 ** 31 <= doc["retweetCount"] < 2 ** 31
          and type(doc["isRetweet"]) is bool
          and all(type(doc[k]) is str for k in _STRINGS))
    return None if ok else "wrong_type"


# A valid post; the values are made up for the test.
BASE = {"id": 1, "user": "u1", "sentence": "good film", "country": "none", "lang": "en",
        "retweetCount": 2, "isRetweet": False, "eventDate": "2024-01-01T00:00:07.179575",
        "keySearch": "film"}


def _variants():
    base = json.dumps(BASE)
    yield "valid", base.encode(), None
    yield "extra key", json.dumps({**BASE, "x": 1}).encode(), None
    yield "reordered", json.dumps(dict(reversed(list(BASE.items())))).encode(), None
    yield "fr", json.dumps({**BASE, "lang": "fr"}).encode(), None
    yield "odd date", json.dumps({**BASE, "eventDate": "x"}).encode(), None
    yield "escapes", json.dumps({**BASE, "sentence": "café \U0001F44D"}).encode(), None
    for k in POST_COLUMNS:
        yield f"missing {k}", json.dumps({x: v for x, v in BASE.items() if x != k}).encode(), "missing_field"
        yield f"null {k}", json.dumps({**BASE, k: None}).encode(), "null_field"
    yield "id string", base.replace('"id": 1', '"id": "1"').encode(), "wrong_type"
    yield "rc float", base.replace('"retweetCount": 2', '"retweetCount": 2.0').encode(), "wrong_type"
    yield "rc overflow", base.replace('"retweetCount": 2', '"retweetCount": 3000000000').encode(), "wrong_type"
    yield "id overflow", base.replace('"id": 1', '"id": 99999999999999999999').encode(), "wrong_type"
    yield "user number", json.dumps({**BASE, "user": 5}).encode(), "wrong_type"
    yield "user object", json.dumps({**BASE, "user": {"x": 1}}).encode(), "wrong_type"
    yield "flag string", json.dumps({**BASE, "isRetweet": "false"}).encode(), "wrong_type"
    yield "array", ("[" + base + "]").encode(), "not_object"
    yield "scalar", b"5", "not_object"
    yield "truncated", base[:-5].encode(), "not_json"
    yield "empty", b"", "not_json"
    yield "null value", None, "null_value"
    # Deliberately corrupted bytes (an invalid UTF-8 byte), made up for the test.
    yield "bad utf8", base.replace("good", "go\udcffod").encode("utf-8", "surrogateescape"), None


CASES = list(_variants())


def test_decode_hand_cases(spark):
    rows = [(i, v) for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary") \
        .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    got = {r["offset"]: r for r in decode_posts(df).collect()}
    for i, (name, value, reason) in enumerate(CASES):
        assert got[i]["reason"] == reason, name
        assert python_reason(value) == reason, name
        if reason is None:
            assert got[i]["id"] == 1 and got[i]["retweetCount"] == 2, name
        else:
            assert all(got[i][c] is None for c in POST_COLUMNS), name
    bad = got[len(CASES) - 1]
    assert "�" in bad["sentence"]


def test_each_field_is_taken_from_a_value_once(spark):
    decoded = decode_posts(spark.range(1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                                 F.col("id").cast("string").cast("binary").alias("value")))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert {name: plan.count(f"$.{name},") for name in POST_COLUMNS} == dict.fromkeys(POST_COLUMNS, 1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decode_matches_python_validator(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet")
    got = topic.decode_posts_job(spark, tables_dir)
    assert got.count() == records.count()
    expected = sorted((r["topic"], r["partition"], r["offset"], python_reason(r["value"]) or "")
                      for r in records.collect())
    actual = sorted((r["topic"], r["partition"], r["offset"], r["reason"] or "") for r in got.collect())
    assert actual == expected


def test_encode_then_decode_round_trip(spark, small_dir):
    posts = search.normalize_search_hit_job(spark, small_dir) \
        .withColumn("offset", F.monotonically_increasing_id())
    records = posts.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
                           F.encode(encode_post(SEARCH_POST_COLUMNS), "UTF-8").alias("value"))
    decoded = {r["offset"]: r for r in decode_posts(records).collect()}
    rows = posts.collect()
    assert rows and len(decoded) == len(rows)
    for r in rows:
        d = decoded[r["offset"]]
        if any(r[c] is None for c in POST_COLUMNS):
            assert d["reason"] == "null_field"
        else:
            assert d["reason"] is None
            assert all(d[c] == r[c] for c in POST_COLUMNS)


def test_encoded_value_has_all_keys(spark, small_dir):
    values = [json.loads(r["value"]) for r in search.encode_posts_job(spark, small_dir).collect()]
    assert values
    for v in values:
        assert set(v) == set(POST_COLUMNS)


def _mutations(seed: int = 5, n: int = 300):
    """Random changes to a valid post (all values made up for the test)."""
    rnd = random.Random(seed)
    odd_values = [None, "x", 1, 2.5, -3, 3000000000, 99999999999999999999, True, [], {"a": 1}, "1"]
    for i in range(n):
        doc = dict(BASE, id=i)
        for _ in range(rnd.randint(0, 2)):
            key = rnd.choice(POST_COLUMNS)
            action = rnd.random()
            if action < 0.3:
                doc.pop(key, None)
            else:
                doc[key] = rnd.choice(odd_values)
        text = json.dumps(doc)
        shape = rnd.random()
        if shape < 0.05:
            text = text[: rnd.randint(0, len(text) - 1)]
        elif shape < 0.1:
            text = "[" + text + "]"
        yield i, text.encode()


def test_decode_random_mutations_match_python(spark):
    cases = list(_mutations())
    df = spark.createDataFrame(cases, "offset long, value binary") \
        .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    got = {r["offset"]: r["reason"] for r in decode_posts(df).collect()}
    for i, value in cases:
        assert got[i] == python_reason(value), value
