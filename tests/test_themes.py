"""Themes of made-up posts whose themes are known."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timezone

from postmood.operators.themes import post_themes, theme_words
from pyspark.sql import functions as F

KNOWN = {
    "food": "pizza pasta sauce cheese oven bread dinner tomato basil kitchen".split(),
    "travel": "airport flight hotel luggage passport beach ticket island tourist train".split(),
    "sport": "goal referee stadium striker coach league penalty defender trophy keeper".split(),
    "music": "guitar concert drummer album chorus melody singer vinyl piano lyrics".split(),
}
COMMON = "really today people think something about maybe again everyone look".split()
AT = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "id long, received_at timestamp, text string, lang string"


def posts(draw, count=600):
    rows = []
    for k in range(count):
        theme = draw.choice(sorted(KNOWN))
        words = draw.sample(KNOWN[theme], 4) + draw.sample(COMMON, 4)
        draw.shuffle(words)
        rows.append((k, AT, f"{draw.choice(['zorvex', 'marlo'])} {' '.join(words)} https://a.example/{k}", "en"))
    return rows


def test_posts_on_known_themes_are_grouped_correctly(spark):
    rows = posts(random.Random(4))
    rows += rows[:50] + [(9001, AT, None, "en"), (9002, AT, "zorvex", "en"), (9003, AT, "zorvex pizza", "fr"), (9004, AT, "no keyword", "en")]
    rows += [(10_000 + k, AT, "zorvex the same copied text each time", "en") for k in range(200)]
    found = post_themes(spark.createDataFrame(rows, SCHEMA), ["zorvex", "marlo", ""], themes=4, words=5).collect()
    for key in ("zorvex", "marlo"):
        mine = {}
        for r in found:
            named = Counter(name for name, words in KNOWN.items() for w in r.typical_words if w in words)
            if r.key_search == key and named:
                name, hits = named.most_common(1)[0]
                assert hits == 5 and name not in mine
                mine[name] = r.posts
        texts = {k: t for k, _, t, _ in rows if t and key in t and k < 9000}
        want = Counter(name for t in texts.values() for name, words in KNOWN.items() if set(t.split()) & set(words))
        assert set(mine) == set(want)
        assert all(want[n] <= mine[n] <= want[n] + (201 if key == "zorvex" else 0) for n in want)
        assert abs(sum(r.share for r in found if r.key_search == key) - 1) < 1e-9


def test_words_leave_out_links_mentions_and_keywords(spark):
    rows = spark.createDataFrame([("Zorvex's zorvexcon @someone Über-good https://x.example/words ok good",)], "t string")
    assert rows.select(theme_words(F.col("t"), ["Zorvex", " "]).alias("w")).first().w == ["über", "good"]


def test_nothing_to_tell_apart(spark):
    one = spark.createDataFrame([(1, AT, "zorvex alone", "en")], SCHEMA)
    assert [(r.theme, r.posts) for r in post_themes(one, ["zorvex"]).collect()] == [(-1, 1)]
    assert post_themes(one.limit(0), ["zorvex"]).isEmpty()
