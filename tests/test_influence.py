"""Author influence against a plain solution of its equations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from postmood.operators import influence as steps
from postmood.operators.influence import influence, retweet_links
from postmood.plans import audits


def plain(rows):
    """Influence by solving the linear equations; rows are (status id, author, original)."""
    author, original = {}, {}
    for key, user, of in rows:
        for found, value in ((author, user), (original, of)):
            if value is not None:
                found[key] = min(found.get(key, value), value)
    links = Counter((author[k], author[o]) for k, o in original.items()
                    if k in author and o in author and author[k] != author[o])
    users = sorted({u for pair in links for u in pair})
    at, n = {u: k for k, u in enumerate(users)}, len(users)
    made, received = Counter(), Counter()
    for (a, b), count in links.items():
        made[a] += count
        received[b] += count
    passed = np.full((n, n), 1 / n) * np.array([made[u] == 0 for u in users])
    for (a, b), count in links.items():
        passed[at[b], at[a]] = count / made[a]
    values = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {u: (received[u], made[u], v) for u, v in zip(users, values)}


@pytest.mark.parametrize("rows", [
    [(1, 10, None), (2, 20, 1), (3, 30, 2), (4, 10, 3), (5, 20, 1), (5, 20, 1), (6, 20, 6), (7, 10, 1), (8, None, 1), (9, 40, 99)],
    [(1, 10, None), (2, 20, 1)],
    [(1, 10, None), (1, 5, None), (2, 20, 1), (2, 7, None), (3, 5, 2)],
])
def test_made_up_links(spark, rows):
    statuses = spark.createDataFrame([(k, (u,), None if o is None else (o,)) for k, u, o in rows],
                                     "id long, user struct<id:long>, retweeted_status struct<id:long>")
    got = {r[0]: tuple(r)[1:] for r in influence(retweet_links(statuses)).collect()}
    want = plain(rows)
    assert set(got) == set(want)
    for user, values in want.items():
        assert got[user][:2] == values[:2] and got[user][2] == pytest.approx(values[2], rel=1e-3)


def test_archive_authors(spark, odd_dir):
    statuses = spark.read.parquet(f"{odd_dir}/statuses.parquet").select("id", "user.id", "retweeted_status.id").collect()
    want = plain([tuple(r) for r in statuses])
    got = {r.user_id: r for r in audits.influential_authors(spark, odd_dir).collect()}
    assert set(got) == set(want) and sum(r.influence for r in got.values()) == pytest.approx(1)
    for user, (received, made, value) in want.items():
        r = got[user]
        assert (r.retweets_received, r.retweets_made) == (received, made) and r.influence == pytest.approx(value, rel=1e-3)


def test_no_links(spark, odd_dir):
    assert influence(retweet_links(spark.read.parquet(f"{odd_dir}/statuses.parquet").limit(0))).isEmpty()


def test_more_authors_take_no_more_steps(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(steps, "keep_table", lambda df, purpose, keep=steps.keep_table: kept.append(purpose) or keep(df, purpose))
    taken = []
    for pairs in (1, 50):
        made_up = [(a, b, 1) for k in range(pairs) for a, b in ((2 * k, 2 * k + 1), (2 * k + 1, 2 * k))]
        kept.clear()
        got = influence(spark.createDataFrame(made_up, "source long, target long, links long"), tolerance=0.2).collect()
        assert [r.influence for r in got] == pytest.approx([0.5 / pairs] * 2 * pairs)
        taken.append(kept.count("influence-step"))
    assert taken[0] == taken[1]
