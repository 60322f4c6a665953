"""Term search over the status archive.

Every search request is tested against every archive status of its language:
the lower-cased text must contain each lower-cased term.  Statuses and requests
join on language and a term found in the text; Spark picks the join by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.schemas import STATUS_COLUMNS

#: Language searched when a request names none.
DEFAULT_SEARCH_LANGUAGE = "en"
#: Hits per search request in the single-page search.
SEARCH_PAGE_SIZE = 100

_HIT_COLUMNS = [c for c in STATUS_COLUMNS if c not in ("created_at", "received_at")]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request once (a request submitted twice is a copy)."""
    return requests.dropDuplicates(["request_id"])


def contains_all_terms(text: Column, terms: Column) -> Column:
    """Lower-cased text contains every lower-cased term (no trimming or normalisation)."""
    lowered = F.lower(text)
    return text.isNotNull() & F.forall(terms, lambda t: F.contains(lowered, F.lower(t)))


def keyword_search(requests: DataFrame, statuses: DataFrame, request_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per (request, matching status row): ``request_id`` plus the hit's fields.

    A status delivered twice is a hit twice.  ``request_columns`` names extra
    request fields to carry along (for example ``terms`` and ``requested_at``).
    A request without terms matches every status of its language; one with a
    null among its terms matches none.

    Each request is filed under its longest term.  A status is lower-cased
    once, tested once against the distinct filed terms, and meets only the
    requests filed under a term that it contains.
    """
    lowered_terms = F.transform("terms", lambda t: F.lower(t))
    reqs = (distinct_requests(requests)
            .where(F.col("terms").isNotNull() & ~F.exists("terms", lambda t: t.isNull()))
            .select("request_id",
                    F.coalesce(F.col("lang"), F.lit(DEFAULT_SEARCH_LANGUAGE)).alias("search_lang"),
                    lowered_terms.alias("search_terms"),
                    *[F.col(c).alias(f"req_{c}") for c in request_columns])
            .withColumn("filed_under", F.coalesce(
                F.array_max(F.transform("search_terms", lambda t: F.struct(F.length(t).alias("n"), t.alias("term"))))
                .getField("term"), F.lit(""))))
    # Requests are settings that people write, so their distinct terms fit one value.
    filed = reqs.agg(F.collect_set("filed_under")).scalar()
    texts = (statuses.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
             .select(*_HIT_COLUMNS, F.lower("text").alias("lowered"), filed.alias("filed"))
             .select(*_HIT_COLUMNS, "lowered",
                     F.explode(F.filter("filed", lambda t: F.contains(F.col("lowered"), t))).alias("found_term")))
    joined = texts.join(reqs, (F.col("lang") == F.col("search_lang")) & (F.col("found_term") == F.col("filed_under"))
                        & F.forall("search_terms", lambda t: F.contains(F.col("lowered"), t)))
    return joined.select(
        "request_id",
        *[F.col(c) for c in _HIT_COLUMNS],
        *[F.col(f"req_{c}").alias(c) for c in request_columns])


def count_matches(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Hits per distinct request id, 0 when none; every hit counted."""
    hits = keyword_search(requests, statuses).groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    ids = requests.select("request_id").distinct()
    return (ids.join(hits, "request_id", "left")
            .select("request_id", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")))


def search_top_n(statuses: DataFrame, term: str, lang: str = "fr",
                 n: int = SEARCH_PAGE_SIZE) -> DataFrame:
    """The ``n`` newest hits of a term in any language, then only those of ``lang``.

    Newest is highest id, ties broken by later landing; the cap applies before
    the language filter, as a one-page search does.  Spark keeps a top-``n``
    per task and merges them, so no full sort happens.
    """
    hits = statuses.where(contains_all_terms(F.col("text"), F.array(F.lit(term))))
    page = hits.orderBy(F.col("id").desc(), F.col("received_at").desc()).limit(n)
    return page.where(F.col("lang") == F.lit(lang)).select("id", "text")
