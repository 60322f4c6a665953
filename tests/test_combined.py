"""One table of both feeds, built again row by row."""

from __future__ import annotations

from collections import defaultdict

from postmood.functions.wire import decode_posts
from postmood.plans import archive
from postmood.plans.combined import combined_feeds


def test_last_landed_row_of_each_id(spark, odd_dir):
    rows = defaultdict(list)
    for r in archive.archive_scored(spark, odd_dir, keep=["received_at", "place"]).collect():
        rows[r.id].append(((r.received_at, True, r.retweetCount), ("live", r.received_at, r.lang, r.retweetCount, r.isRetweet,
                           r.keySearch.lower().strip(" "), r.place and r.place.country, r.place and r.place.name)))
    records = spark.read.parquet(f"{odd_dir}/topic_records.parquet")
    for r in decode_posts(records, keep=("timestamp",)).where("reason is null").collect():
        rows[r.id].append(((r.timestamp, False, r.retweetCount), ("topic", r.timestamp, r.lang, r.retweetCount, None,
                           r.keySearch.lower().strip(" "), None, None if r.country == "none" else r.country)))
    got = combined_feeds(spark, odd_dir).collect()
    assert len(got) == len(rows) and {r.feed for r in got} == {"live", "topic"}
    for r in got:
        last = max(order for order, _ in rows[r.id])
        assert tuple(r)[1:9] in [values for order, values in rows[r.id] if order == last]
        assert 0.5 <= r.proba <= 1 and r.predict in (0.0, 1.0)
