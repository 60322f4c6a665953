"""Retweet cascades against chains followed one by one."""

from __future__ import annotations

from collections import defaultdict

import pytest

from postmood.operators.cascades import retweet_cascades, retweet_roots
from postmood.operators.classifier import score
from postmood.plans.common import sentiment_model


def plain(rows):
    known = {}
    for r in rows:
        k = known.setdefault(r["id"], {"originals": set(), "authors": set(), "times": set(), "texts": set()})
        k["originals"].add(r["retweeted_status"] and r["retweeted_status"]["id"])
        k["authors"].add(r["user"] and r["user"]["id"])
        k["times"].add(r["created_at"])
        if r["text"] is not None:
            k["texts"].add((r["received_at"], r["text"]))
    above = {k: min(v["originals"] - {None}, default=None) for k, v in known.items()}
    found = defaultdict(list)
    for k in known:
        at, steps = k, 0
        while above.get(at) is not None and steps <= len(known):
            at, steps = above[at], steps + 1
        if 0 < steps <= len(known):
            found[at].append((min(known[k]["times"]), steps, min(known[k]["authors"] - {None}, default=None)))
    out = {}
    for root, members in found.items():
        times = sorted(m[0] for m in members)
        texts = known[root]["texts"] if root in known else set()
        last = {t for at, t in texts if at == max(texts)[0]}
        out[root] = (root in known, len(members), len({m[2] for m in members} - {None}), max(m[1] for m in members), times[0],
                     times[(len(times) + 1) // 2 - 1]), last
    return out


def test_archive_cascades(spark, odd_dir):
    statuses, model = spark.read.parquet(f"{odd_dir}/statuses.parquet"), sentiment_model(spark, odd_dir)
    want = plain(statuses.collect())
    got = {r.root_id: r for r in retweet_cascades(statuses, model).collect()}
    assert set(got) == set(want) and len(got) > 100
    texts = sorted({t for _, last in want.values() for t in last})
    classes = {r.text: r.predict for r in score(model, spark.createDataFrame([(t,) for t in texts], "text string"), "text").collect()}
    for root, (values, last) in want.items():
        assert tuple(got[root])[1:7] == values
        assert got[root].root_predict in ({classes[t] for t in last} or {None})


@pytest.mark.parametrize("links, want", [
    ([(k, k - 1) for k in range(1, 40)], {k: (0, k) for k in range(1, 40)}),
    ([(1, 2), (2, 3), (3, 1), (4, 3), (5, 5), (6, 7)], {6: (7, 1)}),
    ([], {}),
])
def test_long_chains_and_loops(spark, links, want):
    assert {r.id: (r.root, r.steps) for r in retweet_roots(spark.createDataFrame(links, "id long, original long")).collect()} == want
