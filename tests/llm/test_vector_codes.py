"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from postmood.llm import vector_codes
from postmood.llm.vector_codes import codebook_digest, encode_vectors, fit_codebooks, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(k, [math.floor(4096 * x) for x in v], lab) for k, v, lab in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return [], []
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if k in groups else e for k, e in enumerate(books[p])]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, sorted((str(k), "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for (k, _, _), f in zip(kept, found))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: near repeats, exact repeats, ties, and unusable ones."""
    draw = random.Random(8)
    rows = [(k, [round(draw.gauss(0, 0.2), draw.choice([1, 3])) for _ in range(16)], draw.choice([None, 1, 2])) for k in range(400)]
    rows += [rows[5]] * 3 + [(None, rows[9][1], 1), (401, None, None), (402, [None] + [0.1] * 15, 1), (403, [math.nan] * 16, 1),
                             (404, [math.inf] + [0.0] * 15, 2)]
    return [(k, v and [x if x is None else float(np.float32(x)) for x in v], lab) for k, v, lab in rows]


def test_codes_equal_a_plain_version(spark, rows):
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    books, want = plain_codes(rows)
    fitted = fit_codebooks(vectors)
    assert fitted.tolist() == [[list(e) for e in b] for b in books]
    got = encode_vectors(vectors, fitted).collect()
    assert sorted((str(r.row.vec_id), r.code, r.error) for r in got) == want


def test_search_finds_the_nearest_entry_and_the_lower_number_on_ties():
    draw = np.random.default_rng(3)
    for entries in (1, 2, 16, 60):
        points, book = draw.integers(-6, 6, (500, 2)), draw.integers(-6, 6, (entries, 2))
        apart = ((points[:, None] - book[None]) ** 2).sum(2)
        number, distance = nearest_entries(points, book)
        assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_few_and_no_vectors(spark, rows):
    few = spark.createDataFrame([(*r, "") for r in rows[:3]], SCHEMA)
    books = fit_codebooks(few)
    assert books.shape == (8, 3, 2) and encode_vectors(few, books).where("error = 0").count() == 3
    for none in (few.limit(0), spark.createDataFrame([(1, None, 1, "")], SCHEMA)):
        assert encode_vectors(none, fit_codebooks(none)).isEmpty()


@pytest.mark.parametrize("vector", [[0.1] * 9, [1e9] * 8])
def test_vectors_that_cannot_be_cut_or_counted_fail_clearly(spark, vector):
    with pytest.raises(Exception, match="vector"):
        fit_codebooks(spark.createDataFrame([(1, vector, 1, "")], SCHEMA))


def test_embedding_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    books, want = plain_codes([(r.vec_id, r.embedding, r.label) for r in table])
    rows = vector_codes.embedding_codes(spark, odd_dir).collect()
    assert sorted((str(r.vec_id), r.code, r.error) for r in rows) == want
    assert {r.codebooks_sha256 for r in rows} == {codebook_digest(np.array(books))}
    assert sum({r.label_error for r in rows}) == sum(r.error for r in rows)
