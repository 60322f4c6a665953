"""Term search against plain matching; search-path rules on hand-written rows."""

from __future__ import annotations

from postmood.operators.search import count_matches, keyword_search, search_top_n
from postmood.plans.common import sentiment_model
from postmood.plans.search import kafka_sink, search_export, search_posts, search_to_sentiment, search_to_topic, stage_hits


def _rows(df):
    return sorted((r["request_id"], r["id"], r["text"]) for r in df.collect())


def test_search_equals_plain_matching(spark, odd_dir):
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{odd_dir}/search_requests.parquet").collect()}
    statuses = spark.read.parquet(f"{odd_dir}/statuses.parquet")
    want = sorted((r["request_id"], s["id"], s["text"]) for r in requests.values() for s in statuses.collect()
                  if s["text"] is not None and s["lang"] == (r["lang"] or "en") and r["terms"] is not None
                  and all(t is not None and t.lower() in s["text"].lower() for t in r["terms"]))
    got = keyword_search(spark.read.parquet(f"{odd_dir}/search_requests.parquet"), statuses)
    assert _rows(got) == want
    assert len(want) > 0


def test_terms_are_anded_case_insensitive_untrimmed(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    statuses = spark.createDataFrame(
        [(1, t, t, "Zorvex loves Café", "en", 1, False, (1, "n", "h"), None, None),
         (2, t, t, "zorvex only", "en", 1, False, (1, "n", "h"), None, None),
         (3, t, t, "a quillby b", "en", 1, False, (1, "n", "h"), None, None),
         (4, t, t, "zorvex love", "fr", 1, False, (1, "n", "h"), None, None),
         (5, t, t, None, "en", 1, False, (1, "n", "h"), None, None),
         (6, t, t, "zorvex love", None, 1, False, (1, "n", "h"), None, None)],
        "id long, created_at timestamp, received_at timestamp, text string, lang string, retweet_count int, "
        "retweeted boolean, user struct<id:bigint,name:string,screen_name:string>, "
        "place struct<country:string,name:string>, retweeted_status struct<id:bigint>")
    requests = spark.createDataFrame(
        [(1, ["ZORVEX", "love"], None, t, None, None), (1, ["ZORVEX", "love"], None, t, None, None),
         (2, [" quillby "], "en", t, None, None), (3, ["café"], "en", t, None, None),
         (4, ["nothing"], "en", t, None, None)],
        "request_id long, terms array<string>, lang string, requested_at timestamp, topic string, "
        "export_path string")
    hits = sorted((r["request_id"], r["id"]) for r in keyword_search(requests, statuses).collect())
    assert hits == [(1, 1), (2, 3), (3, 1)]
    counts = {r["request_id"]: r["hits"] for r in count_matches(requests, statuses).collect()}
    assert counts == {1: 1, 2: 1, 3: 1, 4: 0}


def test_a_text_is_lowered_once_for_all_terms(spark, small_dir):
    plan = search_posts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(text") == 1


def test_only_hits_that_go_somewhere_are_staged(spark, odd_dir):
    posts = search_posts(spark, odd_dir)
    staged = stage_hits(spark, posts)
    used = posts.where("topic is not null or export_path is not null")
    assert staged.drop("export_key").exceptAll(used).isEmpty() and 0 < staged.count() == used.count() < posts.count()


def test_top_n_caps_before_language_filter(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    rows = [(i, t, t, "kelpa news", "fr" if i % 2 else "en", 0, False, None, None, None) for i in range(1, 301)]
    statuses = spark.createDataFrame(
        rows, "id long, created_at timestamp, received_at timestamp, text string, lang string, retweet_count int, "
              "retweeted boolean, user struct<id:bigint,name:string,screen_name:string>, "
              "place struct<country:string,name:string>, retweeted_status struct<id:bigint>")
    got = sorted(r["id"] for r in search_top_n(statuses, "KELPA").collect())
    assert got == [i for i in range(201, 301) if i % 2]


def test_exports_overwrite(spark, small_dir, tmp_path):
    root = str(tmp_path / "exports")
    first = search_export(spark, small_dir, export_root=root).count()
    second = search_export(spark, small_dir, export_root=root).count()
    assert first == second > 0


def test_published_records_equal_plain_ones(spark, odd_dir):
    """The values sent to the topics, built here from the requests and statuses row by row."""
    import json
    from collections import Counter
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{odd_dir}/search_requests.parquet").collect()}
    want = Counter()
    for s in spark.read.parquet(f"{odd_dir}/statuses.parquet").collect():
        for r in requests.values():
            if r["topic"] is None or s["text"] is None or s["lang"] != (r["lang"] or "en") or r["terms"] is None \
                    or not all(t is not None and t.lower() in s["text"].lower() for t in r["terms"]):
                continue
            place = s["place"]["name"] if s["place"] else None
            post = {"id": s["id"], "user": s["user"] and s["user"]["screen_name"], "sentence": s["text"],
                    "country": "none" if place is None else place, "lang": s["lang"], "retweetCount": s["retweet_count"],
                    "isRetweet": s["retweeted"], "keySearch": r["terms"][0] if r["terms"] else None,
                    "eventDate": r["requested_at"].isoformat()}
            want[r["request_id"], r["topic"], json.dumps(post, sort_keys=True)] += 1
    sent = Counter((r["request_id"], r["topic"], json.dumps(json.loads(r["value"]), sort_keys=True))
                   for r in search_to_topic(spark, odd_dir).collect())
    assert sent == want and len(want) > 100
    landed = kafka_sink(spark, odd_dir).collect()
    assert all(r["key"] is None for r in landed)
    assert Counter((r["topic"], json.dumps(json.loads(bytes(r["value"])), sort_keys=True)) for r in landed) == Counter(
        {k: n for k, n in sum((Counter({k[1:]: n}) for k, n in want.items()), Counter()).items()})


def test_searches_are_answered_with_sentiment(spark, odd_dir, tmp_path):
    import json
    from collections import Counter
    from postmood.operators.classifier import score
    published = [(r["topic"], json.loads(r["value"])) for r in search_to_topic(spark, odd_dir).collect()]
    good = [(t, *(p[k] for k in ("id", "lang", "retweetCount", "isRetweet", "eventDate", "keySearch", "country")), p["sentence"])
            for t, p in published if None not in p.values()]
    rows = spark.createDataFrame(good, "topic string, id long, lang string, retweetCount int, isRetweet boolean, eventDate string, "
                                       "keySearch string, country string, sentence string")
    got = search_to_sentiment(spark, odd_dir, str(tmp_path))
    want = score(sentiment_model(spark, odd_dir), rows).select(*got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    rejected = spark.read.parquet(f"{tmp_path}/sentiment/*/quarantine/batch_id=*")
    assert rejected.count() == len(published) - len(good) > 0 and rejected.where("reason <> 'null_field'").isEmpty()
