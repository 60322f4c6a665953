"""Erasing authors from all outputs, following retweets to the end."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest

from postmood.plans import archive, streams
from postmood.plans.streams import run_erasure
from postmood.session import keep_table
from postmood.sinks.erasure import statuses_to_erase


def plain_erased(rows, users):
    """Rows are (status id, author, original)."""
    erased = {k for k, user, _ in rows if user in users}
    retweets = defaultdict(set)
    for k, _, original in rows:
        if original is not None:
            retweets[original].add(k)
    todo = list(erased)
    while todo:
        new = retweets[todo.pop()] - erased
        erased |= new
        todo += new
    return erased


def test_retweets_of_retweets_are_followed(spark):
    """Made-up statuses: chains, a cycle, deliveries that differ, and missing values."""
    rows = [(1, 10, None), (2, 20, 1), (3, 30, 2), (4, 40, 3), (4, 40, None), (5, 50, 6), (6, 60, 5), (7, None, 99), (8, None, None),
            (9, 70, None), (9, 10, None), (10, 80, 9), (99, 90, None)]
    statuses = spark.createDataFrame([(k, (u,), None if o is None else (o,)) for k, u, o in rows],
                                     "id long, user struct<id:long>, retweeted_status struct<id:long>")
    for users in ([10], [50], [12345], [20, 90]):
        assert {r.id for r in statuses_to_erase(statuses, users).collect()} == plain_erased(rows, users)


@pytest.fixture(scope="module")
def erased(spark, odd_dir, tmp_path_factory):
    run = str(tmp_path_factory.mktemp("erase"))
    return run_erasure(spark, odd_dir, run)


def test_erasing_again_or_an_unknown_author_changes_no_file(spark, odd_dir, erased):
    outputs, _ = erased
    root = Path(outputs.archive).parent
    files = {p: p.stat().st_mtime_ns for p in root.rglob("*") if p.is_file()}
    statuses = spark.read.parquet(f"{odd_dir}/statuses.parquet")
    for users in ([987654321012], [-5]):
        assert set(outputs.erase(spark, statuses_to_erase(statuses, users)).values()) == {0}
    assert files == {p: p.stat().st_mtime_ns for p in root.rglob("*") if p.is_file()}
