"""Approximate summaries for cheap answers at scale.

* distinct authors per keyword: HyperLogLog++ (``approx_count_distinct``);
* confidence quantiles: Greenwald-Khanna sketches (``percentile_approx``);
* frequent tokens: a fixed number of counters per partition (Misra-Gries),
  merged by a shuffle;
* sampled shares: Bernoulli row sampling.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.keywords import matched_keywords
from postmood.session import keep_table

# The per-group and per-partition functions below run in Python workers, which
# need not have this package installed: ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Relative standard deviation of the distinct-author sketch.
AUTHORS_RSD = 0.02
#: Accuracy parameter of the quantile sketch (error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
#: Share of all tokens by which a token's count may fall short.
TOKEN_ERROR_SHARE = 1.0 / 1000
#: Reported tokens have an estimated count of at least this share of all tokens.
TOKEN_REPORT_SHARE = 9.0 / 1000


def approx_distinct_authors(statuses: DataFrame, keywords: Sequence[str], rsd: float = AUTHORS_RSD) -> DataFrame:
    """Estimated distinct non-null author ids per matched keyword (every delivered row)."""
    items = sorted({k for k in keywords if k != ""})
    tagged = statuses.where(F.col("text").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.explode(F.array_distinct(matched_keywords(F.col("text"), items))).alias("keyword"))
    return tagged.groupBy("keyword").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("authors_est"))


def approx_confidence_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of confidence per keyword."""
    q = F.percentile_approx("proba", [0.5, 0.9, 0.99], accuracy)
    return (scored.groupBy(F.col("keySearch").alias("key_search")).agg(q.alias("q"))
            .select("key_search", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _count_partition(counters: int):
    """Frequent tokens of one partition in at most ``counters`` counts (Misra-Gries), and its number of tokens."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            tokens = batch["tokens"].explode()
            found = tokens[tokens.notna() & (tokens != "")].value_counts()
            total += int(found.sum())
            counts = counts.add(found, fill_value=0)
            if len(counts) > counters:
                counts = counts - counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > 0]
        yield pd.DataFrame({"token": [None, *counts.index], "count": [total, *counts.astype("int64")]})
    return run


def approx_top_tokens(texts: DataFrame, error_share: float = TOKEN_ERROR_SHARE,
                      report_share: float = TOKEN_REPORT_SHARE) -> DataFrame:
    """Frequent non-empty tokens of a ``tokens`` array column, with lower-bound counts.

    Each partition keeps 1 / ``error_share`` counters, however many distinct
    tokens it holds, so the merged estimate undercounts a token by at most
    ``error_share`` x T over all partitions (T = all tokens counted).  Tokens
    whose estimate reaches ``report_share`` x T are reported; with the defaults
    every token with at least T/100 occurrences is reported and none with
    fewer than T/500.  Only the counters and each partition's total are shuffled.
    """
    partial = texts.select("tokens").mapInPandas(_count_partition(round(1 / error_share)), "token string, count long")
    merged = keep_table(partial.groupBy("token").agg(F.sum("count").alias("count_est")), "token-counts")
    # The row without a token holds T; the counts are kept, so the texts are read once.
    total = merged.where("token is null").select("count_est").scalar()
    return merged.where(F.col("token").isNotNull() & (F.col("count_est") >= F.lit(report_share) * total))


def sampled_sentiment_share(scored: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Post count and positive share per keyword estimated from a Bernoulli row sample."""
    sample = scored.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy(F.col("keySearch").alias("key_search")).agg(
        F.count(F.lit(1)).alias("sample_posts"),
        F.avg(F.when(F.col("predict") == 1.0, 1.0).otherwise(0.0)).alias("positive_share_est"))
    return agg.select("key_search", "sample_posts",
                      (F.col("sample_posts") / F.lit(fraction)).alias("posts_est"), "positive_share_est")
