"""Fill-in-the-middle rearrangement against a plain version, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from postmood.llm import fill_in_middle
from postmood.llm.fill_in_middle import rearrange, restored

SCHEMA = "doc_id long, text string, form string"


def plain(key, text):
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of 1- to 4-byte characters, markers at all places, repeated passages and a very long text."""
    draw = random.Random(5)
    passage = "".join(draw.choice("abc de\n é ß 漢 🙂<>") for _ in range(3000))
    texts = [passage[draw.randrange(2000):][:draw.choice([1, 2, 40, 900, 3000])] for _ in range(120)]
    texts += ["x" * k + draw.choice(["<P>", "<S>", "<M>"]) + passage[:draw.randrange(300)] for k in range(0, 700, 7)]
    texts += [None, "", "<", "<P", "<<S", "a" * 50_000, "é" * 9_000, passage * 120]
    return [(k, t, "clash") for k, t in enumerate(texts)] + [(None, passage, None), (3, texts[3], "clash"), (3, texts[3], "clash")]


def test_equals_a_plain_version_and_restores_every_text(spark, rows):
    found = rearrange(spark.createDataFrame(rows, SCHEMA)).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc.doc_id, r.doc.text), (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in found if r.doc.text
                 if r.doc.doc_id is not None)
    assert got == sorted(((k, t), plain(k, t)) for k, t, _ in rows if t and k is not None)
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    assert all(r.again == (r.doc.text or "") for r in found)


def test_equal_passages_give_equal_chunks():
    """A passage keeps its chunks wherever it stands, but for the first ones."""
    draw = random.Random(9)
    passage = bytes(draw.randrange(97, 123) for _ in range(40_000))

    def chunks(data):
        import numpy as np
        text = fill_in_middle.ChunkedText(data, 0, fill_in_middle._content_cuts(np.frombuffer(data, np.uint8)))
        return {data[a:b] for a, b in zip(text.ends, text.ends[1:])}

    alone = chunks(passage)
    assert len(alone & chunks(b"something else before it" * 7 + passage)) > 0.8 * len(alone) > 20


def test_empty_table(spark):
    assert rearrange(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_document_table(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = fill_in_middle.document_arrangements(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(plain(r.doc_id, texts[r.doc_id])[4].encode()).hexdigest()
