"""Corpus preparation on small made-up rows, odd ones included, against plain-Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postmood.llm import (decontamination, fingerprints, language, mixing, near_duplicates, page_text, quality, repeats, sharding,
                          toxicity)

WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: near copies of a few, a long one, an exact repeat, blank, empty and null ones."""
    draw = random.Random(4)
    texts = []
    for _ in range(8):
        base = [draw.choice(WORDS) for _ in range(60)]
        for edits in (0, 1, 4, 12):
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(60)] = draw.choice(WORDS)
            texts.append(" ".join(words))
    texts += ["", "  \n", None, "one", "One", " ".join(draw.choice(WORDS) for _ in range(20_000))]
    rows = [(k, t, "big" if k % 3 else None, "en", "x") for k, t in enumerate(texts)]
    rows += [rows[5], (None, texts[7], "big", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard string")


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 200])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, block_shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rows = docs.collect()
    sets = []
    for r in rows:
        words = re.findall(r"\S+", (r.text or "").lower())
        sets.append({tuple(words)} if len(words) == 1 else set(zip(words, words[1:])))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = []
    for k, r in enumerate(rows):
        ids = [x.doc_id for x, g in zip(rows, group) if g == group[k] and x.doc_id is not None]
        want.append((r.doc_id, len(sets[k]), min(ids, default=None)))
    got = [tuple(r) for r in near_duplicates.near_duplicates(docs, shingle_words=2).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages_equal_a_plain_search(spark, docs, block_bytes):
    cut = " ".join(docs.first().text.split()[5:30])
    items = [(1, cut.upper()), (2, "w1 w2"), (3, "one"), (4, None), (5, ""), (10, cut)]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"),
                                          block_bytes=block_bytes).collect()
    for r in found:
        words, hit, ids = re.findall(r"[a-z0-9]+", (r.doc.text or "").lower()), set(), set()
        for item, text in items:
            want = re.findall(r"[a-z0-9]+", (text or "").lower())
            size = min(10, len(want))
            windows = {tuple(want[k:k + size]) for k in range(len(want) - size + 1)} if want else set()
            for k in range(len(words)):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(str(item))
        assert {k for s in r.spans for k in range(s["first"], s["end"])} == hit
        assert r["items"] == sorted(ids) and r.n_words == len(words)


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs, spark):
    placed = sharding.assign_shards(docs, shards=5).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    rows = spark.range(3000).select(sharding.jump_shard(F.col("id"), 9).alias("a"),
                                    sharding.jump_shard(F.col("id"), 10).alias("b")).collect()
    assert all(r.b in (r.a, 9) for r in rows) and 200 < sum(r.b == 9 for r in rows) < 400


def test_copies_of_a_document_stand_apart_in_their_shard(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'x' copy", "explode(array(1, 2)) reading").drop("reading")
    placed = corpus_pipeline.assign_shards(spark, docs, "").collect()
    slots, places = {}, {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault((r.doc_id, r.shard), []).append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(places) == 2000 and all(len(found) == 2 for found in places.values())
    assert sum(abs(a - b) == 1 for a, b in places.values()) < 100


def test_documents_are_shuffled_once_to_their_shards(spark, capsys):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "none"), (None, "none")], "doc_id long, text string")
    placed = sharding.assign_shards(docs, spread_copies=True)
    placed.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("doc#" in columns for columns in shuffled) == 1
    assert sorted(r.text for r in placed.collect()) == ["none", "none", "one", "one"]


def test_mix_reads_every_document(docs):
    mixed = mixing.mix_sources(docs, mixing.word_count("text"), max_repeats=2.0)
    assert mixed.select("doc.doc_id", "doc.text").distinct().count() == docs.select("doc_id", "text").distinct().count()
    assert mixed.where("position < 0 or position > 1").isEmpty()


def test_fingerprints_tell_equality_and_locate_edits(spark):
    text = "first line of it\nsecond line\n\nanother section\nlast"
    rows = spark.createDataFrame([(text, text), (text, text.replace("second", "other")), (None, "")], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = rows.select((a == b).alias("same"), F.size(fingerprints.differing_paragraphs(a, b)).alias("n")).collect()
    assert [tuple(r) for r in found] == [(True, 0), (False, 1), (True, 0)]


def test_different_texts_differ_where_short_hashes_agree(spark):
    """Two made-up texts whose last pieces have the same short hash."""
    rows = spark.createDataFrame([("epnqcxnubjobaewp", "tvtnnjemnibcomdh")], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    assert rows.select((F.left(a, F.lit(64)) != F.left(b, F.lit(64))).alias("differ")).first().differ


def test_roots_equal_a_plain_tree(docs):
    from hashlib import md5, sha256
    def root(text):
        sections = [[md5(line.encode()).hexdigest() for line in part.split("\n")] for part in (text or "").split("\n\n")]
        return sha256("".join(md5("".join(s).encode()).hexdigest() for s in sections).encode()).hexdigest()
    rows = docs.select("text", F.left(fingerprints.fingerprint(F.col("text")), F.lit(64)).alias("root")).collect()
    assert all(r.root == root(r.text) for r in rows)


def test_next_texts_follow_the_order_of_ids(docs):
    rows = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect())
    want = [(r[2], rows[(k + 1) % len(rows)][2]) for k, r in enumerate(rows)]
    assert sorted(tuple(r)[1:] for r in fingerprints.with_next_text(docs).collect()) == sorted(want)


def test_main_text_without_article_elements(spark):
    page = ("<html><body><div class='menu'>Home</div><div class=top>Same on all</div><div class='text'><p>Body {0} &amp; more<br>"
            "line<p>End {0}</div><div class=comments>Hi {0}</div></body></html>")
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(6)] + [(6, None, None), (7, "x", "")]
    found = {r.page.id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == {k: f"Body {k} & more line\n\nEnd {k}" for k in range(6)} | {6: "", 7: ""}


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='with-header'", "div class='widget'", "form"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_inside_a_container_named_like_an_aside(spark, wrapper, element):
    page = f"<body><nav>Home</nav><{wrapper}><{element}><p>A long text of page {{0}}</p></{element}></{wrapper.split()[0]}></body>"
    rows = spark.createDataFrame([(k, "http://a.example/x", page.format(k)) for k in range(4)], "id long, url string, html string")
    assert {r.page.id: r.text for r in page_text.extract_main_text(rows).collect()} == {
        k: f"A long text of page {k}" for k in range(4)}


def main_texts(spark, pages):
    rows = spark.createDataFrame([(k, "http://a.example/x", page) for k, page in enumerate(pages)], "id long, url string, html string")
    return [r.text.split("\n\n") for r in sorted(page_text.extract_main_text(rows).collect(), key=lambda r: r.page.id)]


def test_form_controls_go_and_table_cells_stay_apart(spark):
    """Invented pages with a table, a sentence that some articles share, and controls inside the text."""
    page = ("<body><nav>Home</nav><article><p>Text of article {0} <button>Share</button><select><option>One<option>Two</select></p>{1}"
            "<table><tr><td>Name{0}</td><td>Value{0}</td></tr></table></article><footer>Same</footer></body>")
    shared = "<p>A true sentence in three of eight</p>"
    found = main_texts(spark, [page.format(k, shared if k < 3 else "") for k in range(8)])
    assert found == [[f"Text of article {k}", *["A true sentence in three of eight"] * (k < 3), f"Name{k} Value{k}"] for k in range(8)]


def test_template_decides_inside_article_elements(spark):
    """Invented pages: a notice inside main on each of them, and bodies outside the article elements of teaser cards."""
    body = "One long invented sentence of page {0} that goes on for a while. " * 3
    inside = [f"<body><main><p>Share this page<p>{body}</main><div>{{0}} views</div></body>".format(k) for k in range(8)]
    assert main_texts(spark, inside) == [[body.format(k).strip()] for k in range(8)]
    cards = [f"<body><div class=text><p>{body}</div><article>Card {{0}}</article><article>Card x{{0}}</article></body>".format(k)
             for k in range(8)]
    assert all(body.format(k).strip() in found for k, found in enumerate(main_texts(spark, cards)))


def test_copies_and_divided_articles_keep_their_text(spark):
    """Invented pages: near half of them copies, and each article in two containers."""
    page = ("<body><div>Same on all</div><div class=a><p>First part of article {0}, the longer one of both<p>More of {0}</div>"
            "<div class=b><ul><li>Second part of {0}</ul></div></body>")
    kinds = [*range(8), *[9] * 6]
    assert main_texts(spark, [page.format(k) for k in kinds]) == [
        [f"First part of article {k}, the longer one of both", f"More of {k}", f"Second part of {k}"] for k in kinds]


def test_classifiers_without_anything_to_learn_from(docs, spark):
    none, n = spark.createDataFrame([], "doc_id long, quality int, toxic int"), docs.count()
    assert np.isclose(quality.score_quality(docs, quality.fit_quality(docs, none)).agg(F.sum("score")).first()[0], n / 2)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("score = 0").count() == n
    assert language.identify_languages(docs, language.fit_languages(docs.limit(0))).where("language = 'und'").count() == n


def test_quality_is_learned_from_positive_labels_alone(spark):
    """Invented good texts of words and bad ones of symbols; seven in ten are good, and only good ones have labels."""
    draw = random.Random(8)
    good = {k for k in range(900) if draw.random() < 0.7}
    texts = [(k, " ".join(draw.choice(WORDS[10:]) if k in good else draw.choice(["$$", "#!", "w1", "%"]) for _ in range(40)))
             for k in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in sorted(good)[::4]], "doc_id long, quality int")
    found = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert sum((r.score >= 0.5) == (r.doc.doc_id in good) for r in found) >= 0.97 * len(found)
    prior = quality.class_prior(np.arange(500, 1000.0), np.concatenate((np.arange(500, 1000, 2.0), np.arange(250.0))))
    assert 0.45 < prior < 0.55


def test_toxic_spans_are_learned_from_few_labelled_texts(spark):
    """Made-up insults, each in a few texts and always after the same word; one stands in clean texts too."""
    draw = random.Random(3)
    letters = "bdfgklmprtvz"
    insults = ["".join(draw.choice(letters) + draw.choice("ou") for _ in range(4)) for _ in range(12)]
    plain = ["".join(draw.choice("hnsctw") + draw.choice("aei") for _ in range(3)) for _ in range(300)]
    rows = []
    for k in range(480):
        words = [draw.choice(plain) for _ in range(30)]
        if k % 2 or k % 40 == 0:
            words[10:12] = ["you", insults[k // 2 % 12 if k % 2 else 0]]
        rows.append((k, " ".join(words), k % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 360").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 360 and doc_id % 40 <> 0"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc.toxic == 1) for r in found) >= 0.95 * len(found)


def test_language_stage_drops_only_texts_in_no_language(spark):
    """Invented texts of common words, and made-up random letters."""
    draw = random.Random(6)
    common = ["the", "house", "and", "river", "with", "morning", "people", "under", "which", "light", "there", "small", "garden", "of"]
    rows = [(k, " ".join(draw.choice(common) for _ in range(60)), "en") for k in range(200)]
    rows += [(k, "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)), None) for k in range(200, 220)]
    docs = spark.createDataFrame([*rows, (220, "12 34", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(200))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 220


def test_repeated_passages_equal_a_plain_search(spark):
    draw = random.Random(7)
    line = "".join(draw.choice("abcd é") for _ in range(70))
    texts = [line + "x" * 200, "y" + line, line[:49], None, "", "x" * 120, line + line, "é" * 60, "ß" + "é" * 40, line * 500]
    rows = [(k // 2 if k > 6 else 9 - k, t, "spans") for k, t in enumerate(texts)] + [(None, line, None), (None, line, None)]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    got = sorted(((r.doc.doc_id, r.doc.text, bytes(r.kept)) for r in found.collect()), key=str)
    want = []
    for key, text, _ in rows:
        data = (text or "").encode()
        lower = [(t or "").encode() for k, t, _ in rows if k is not None and (key is None or k < key)]
        gone = set()
        for at in range(len(data) - 49):
            if any(data[at:at + 50] in other for other in lower):
                gone.update(range(at, at + 50))
        want.append((key, text, bytes(b for k, b in enumerate(data) if k not in gone)))
    assert got == sorted(want, key=str)
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_findings_of_a_bucket_travel_in_one_row_for_each_group_of_texts():
    """Made-up findings of 20 buckets in 300 texts, two of which share an id."""
    texts = [(k, 0) for k in range(299)] + [(7, -1)]
    sent = []
    for bucket in range(20):
        found = pa.table({"id": [t[0] for t in texts], "digest": pa.array([t[1] for t in texts], pa.int32()),
                          "found": [bytes([bucket] * (k % 3)) for k in range(300)]})
        sent.append(repeats._pack_found(found, 4))
        assert sent[-1].num_rows == 4
    sent = pa.concat_tables(sent)
    got = {}
    for group in range(4):
        for r in repeats._gather_found(sent.filter(pc.equal(sent["bucket"], group))).to_pylist():
            assert got.setdefault((r["id"], r["digest"]), r["found"]) is r["found"]
    assert {k: sorted(v) for k, v in got.items()} == {t: sorted([*range(20)] * (k % 3)) for k, t in enumerate(texts)}
