"""Dashboard tables over scored posts and the status archive.

Aggregations group on low-cardinality keys (keyword, country, day) with a
map-side partial aggregate, so the shuffle carries one row per key and task.
Per-id reductions ("latest delivery of each status") use ``max_by``/``min_by``,
which combine rows before the shuffle, as a sorted window cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.keywords import matched_keywords


def _sentiment_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("predict") == 1.0, 1)).alias("positives"),
    ]


def _with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("positive_share", (F.col("positives") / F.col("posts")).cast("double"))


def sentiment_summary(scored: DataFrame, by_country: bool = True, time_bucket: str | None = None,
                      time_col: str = "created_at") -> DataFrame:
    """Posts, positives, positive share and mean confidence per keyword.

    Grouped by country too unless ``by_country`` is false; with ``time_bucket``
    (for example ``"1 hour"``) also by tumbling windows of ``time_col``, which
    adds a ``bucket_start`` column.
    """
    keys = [F.col("keySearch").alias("key_search")]
    if by_country:
        keys.append(F.col("country"))
    if time_bucket:
        keys.append(F.window(time_col, time_bucket).getField("start").alias("bucket_start"))
    agg = scored.groupBy(*keys).agg(*_sentiment_aggs(), F.avg("proba").alias("mean_proba"))
    names = [c for c in ("key_search", "country", "bucket_start") if c in agg.columns]
    return _with_share(agg).select(*names, "posts", "positives", "positive_share", "mean_proba")


def latest_per_id(df: DataFrame, order: Sequence[str] = ("received_at", "retweetCount"),
                  key: str = "id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    Implemented as ``max_by`` over a struct with map-side partial aggregation, so repeated deliveries collapse before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_per_id(df: DataFrame, order: Sequence[str] = ("received_at",), key: str = "id") -> DataFrame:
    """One row per ``key``: its first delivered row (smallest ``order`` values, nulls first)."""
    cols = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), ordering).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def sentiment_trend_daily(latest: DataFrame) -> DataFrame:
    """Posts, positives, share and mean confidence per (keyword, posting day)."""
    agg = latest.groupBy(F.col("keySearch").alias("key_search"), "day").agg(
        *_sentiment_aggs(), F.avg("proba").alias("mean_proba"))
    return _with_share(agg).select("key_search", "day", "posts", "positives", "positive_share",
                                   "mean_proba")


def top_retweeted(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most retweeted posts per keyword (ties: higher id first).

    ``row_number() <= n`` lets Spark apply a per-task group limit before the
    shuffle, so each task ships at most ``n`` rows per keyword.
    """
    w = Window.partitionBy("keySearch").orderBy(F.col("retweetCount").desc_nulls_last(),
                                                F.col("id").desc())
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("keySearch").alias("key_search"), F.col("rank").cast("int"), "id",
                         "retweetCount", "predict", "proba")


def retweet_share(latest: DataFrame) -> DataFrame:
    """Posts and sentiment per (keyword, retweet or original), with the retweet share."""
    agg = latest.groupBy(F.col("keySearch").alias("key_search"),
                         F.col("isRetweet").alias("is_retweet")).agg(*_sentiment_aggs())
    totals = agg.groupBy("key_search").agg(F.sum("posts").alias("_all"))
    return (_with_share(agg).join(totals, "key_search")
            .withColumn("retweet_share", (F.col("posts") / F.col("_all")).cast("double"))
            .select("key_search", "is_retweet", "posts", "positives", "positive_share", "retweet_share"))


def hourly_keyword_volume(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Distinct statuses and authors per (keyword, posting hour), all languages."""
    items = sorted({k for k in keywords if k != ""})
    firsts = first_per_id(statuses.where(F.col("text").isNotNull())
                          .select("id", "received_at", "created_at", F.col("user.id").alias("user_id"),
                                  F.array_distinct(matched_keywords(F.col("text"), items)).alias("found")),
                          order=("received_at", "user_id"))
    tagged = firsts.select("id", "user_id",
                           # whole hours since 1970, so in UTC whatever the session's zone
                           F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600).alias("hour"),
                           F.explode("found").alias("keyword"))
    return (tagged.groupBy("keyword", "hour")
            .agg(F.count(F.lit(1)).alias("statuses"), F.countDistinct("user_id").alias("authors")))


def keyword_cooccurrence(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Statuses mentioning both keywords of each unordered pair (first delivery per id).

    Pairs are formed inside each row from its (small) set of matched keywords.
    """
    items = sorted({k for k in keywords if k != ""})
    found = F.array_sort(F.array_distinct(matched_keywords(F.col("text"), items)))
    matched = first_per_id(statuses.select("id", "received_at", found.alias("m")), order=("received_at", "m"))
    pairs = matched.where(F.size("m") >= 2).select(
        "id", F.explode(F.flatten(F.transform(
            F.col("m"), lambda a: F.transform(F.filter(F.col("m"), lambda b: b > a),
                                              lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b"))))))
        .alias("p"))
    return (pairs.groupBy(F.col("p.keyword_a").alias("keyword_a"), F.col("p.keyword_b").alias("keyword_b"))
            .agg(F.count(F.lit(1)).alias("statuses")))


def sentiment_alerts(scored: DataFrame, hours: int = 168, deviations: int = 3) -> DataFrame:
    """Hours in which a keyword drew far more negative posts than in the ``hours`` before.

    One row per keyword and UTC hour whose negatives (distinct ids) exceed the
    mean of the hours right before it by more than ``deviations`` standard
    deviations.  Hours without negatives count as 0 there, but no rows are
    made for them: the sums over the rows there are suffice.  Hours whose baseline
    would begin before the first post of all are not judged.  The
    comparison is exact, in whole numbers, so equality is never an alert.
    """
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    begin = scored.agg(F.min(hour)).scalar()
    counts = (scored.groupBy(F.col("keySearch").alias("key_search"), hour.alias("at"))
              .agg(F.countDistinct(F.when(F.col("predict") == 0.0, F.col("id"))).alias("negatives")))
    before = Window.partitionBy("key_search").orderBy("at").rangeBetween(-hours, -1)
    n = F.col("negatives").cast("decimal(18,0)")
    sums = counts.select("*", F.coalesce(F.sum(n).over(before), F.lit(0)).cast("decimal(18,0)").alias("s"),
                         F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(34,0)").alias("s2"))
    above = (n * hours - F.col("s")).cast("decimal(19,0)")
    spread = F.col("s2") * hours - F.col("s") * F.col("s")
    alerts = sums.where((F.col("at") - hours >= begin) & (above > 0) & (above * above > spread * deviations ** 2))
    return alerts.select("key_search", F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "negatives",
                         (F.col("s").cast("double") / hours).alias("baseline_mean"),
                         (F.sqrt(spread.cast("double")) / hours).alias("baseline_sd"))
