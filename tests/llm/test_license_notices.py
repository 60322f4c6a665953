"""Licence notices against a plain search of word runs, and misprinted notices (all texts made up for the test)."""

from __future__ import annotations

import random
import re

import pytest

from postmood.llm import license_notices
from postmood.llm.license_notices import BASE_NOTICES, Notice, find_notices

SCHEMA = "doc_id long, text string, notices string"


def test_exact_places_equal_a_plain_search(spark):
    draw = random.Random(1)
    words = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "é", "x"]
    phrases = [n.phrase for n in BASE_NOTICES]
    texts = [draw.choice([" ", ", ", "-"]).join(
        draw.choice(phrases).upper() if draw.random() < 0.1 else draw.choice(words) for _ in range(60)) for _ in range(60)]
    texts += [None, "", " ...\n", "cc by nc cc by nc", "xcc by nc", "cc by ncé", "Under The MIT License", "x " * 50_000 + "CC-BY-NC",
              texts[0]]
    rows = spark.createDataFrame([(k % 60, t, "clash") for k, t in enumerate(texts)] + [(None, texts[1], None)], SCHEMA)
    found = find_notices(rows).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        have = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), r.doc.text or ""))
        want = sorted((k, k + len(p.split()), p) for p in phrases for k in range(len(have)) if have[k:k + len(p.split())] == p.split())
        assert r.n_words == len(have)
        assert sorted((n["first"], n["end"], n["phrase"]) for n in r.notices if n["edits"] == 0 and n["phrase"] in phrases) == want


@pytest.mark.parametrize("text, labels", [
    ("Released undr the MIT licence.", ["mit"]),
    ("under the mti license", []),
    ("Apache Licence, Version 2.0", ["apache-2"]),
    ("Apache License, Version 1.1", []),
    ("CC BY-ND 4.0", []),
    ("the GNU Genral Public License, version 3", ["gpl-3"]),
    ("walk under the big license plate", []),
])
def test_misprints_are_found_but_not_other_licences(spark, text, labels):
    assert [n["label"] for n in find_notices(spark.createDataFrame([(1, text, "")], SCHEMA)).first().notices] == labels


def test_every_match_within_the_edits_has_an_unchanged_piece(spark):
    """Made-up phrase with random edits: all places are found, at the right words."""
    draw, phrase = random.Random(2), "some quite ordinary words from that notice"
    texts = []
    for _ in range(200):
        letters = list(phrase)
        for _ in range(3):
            at = draw.randrange(1, len(letters) - 1)
            letters[at:at + draw.randrange(2)] = draw.choice(["", "q"])
        texts.append("zz yy " + "".join(letters) + " xx")
    rows = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA)
    found = find_notices(rows, [Notice("a", phrase)]).collect()
    assert all(len(r.notices) == 1 and r.notices[0]["first"] == 2 for r in found)


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_document_table(spark, small_dir):
    rows = license_notices.document_notices(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.n_base == 0) == (r.first_word is None) == (r.base_labels == "")
