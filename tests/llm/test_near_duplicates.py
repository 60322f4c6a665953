"""How near-duplicate candidates of crowded buckets are gathered, and how its tables are kept."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from postmood.llm import near_duplicates
from postmood.llm.near_duplicates import _block_keys


def test_a_set_is_gathered_once_for_its_block_however_many_blocks_it_meets(spark):
    blocks = 12
    made_up = [(7, one, other, [10 * one, 10 * one + 1], [10 * other, 10 * other + 1]) for one in range(blocks) for other in range(one, blocks)]
    candidates = spark.createDataFrame(made_up, "bucket long, one long, block long, a array<long>, b array<long>")
    got = {(r["bucket"], r["block"]): sorted(r["keys"]) for r in _block_keys(candidates).collect()}
    assert got == {(7, k): [10 * k, 10 * k + 1] for k in range(blocks)}


@pytest.fixture
def many_tasks(spark):
    """Every shuffle goes to 24 tasks, however few rows it has."""
    wanted = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield 24
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("meetings", [near_duplicates.MEETINGS, -1])
def test_small_tables_go_into_few_files_however_many_tasks_made_them(spark, many_tasks, monkeypatch, meetings):
    monkeypatch.setattr(near_duplicates, "MEETINGS", meetings)  # -1: turns go on until one links nothing
    draw = random.Random(9)
    texts = []  # made up for the test: ten texts of 60 words, each with eight copies that have one word changed
    for _ in range(10):
        base = [f"w{draw.randrange(500)}" for _ in range(60)]
        texts += [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in draw.sample(range(60), 8)] + [" ".join(base)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert {r["id"]: r["component_id"] for r in found.collect()} == {k: k - k % 9 for k in range(90)}
    files = Counter(os.path.basename(os.path.dirname(path)) for path in found.inputFiles())
    assert any(name.startswith("distinct-sets") for name in files)
    assert max(files.values()) <= spark.sparkContext.defaultParallelism < many_tasks
