"""Tracked keywords: parsing the configured line and matching post text.

The live path tags a status with the first tracked keyword, in list order, that
its text contains as a plain, case-sensitive substring.  Matching is a native
higher-order ``filter`` over a literal keyword array, evaluated inside the JVM
for every row; the keyword list is tiny and lives in the plan as a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_keyword_line(line: Column) -> Column:
    """Split a comma-separated keyword line into its ordered items.

    Items are kept exactly as written (no trimming, case kept); inner empty
    items stay, trailing empty items are dropped, and an empty line gives one
    empty item -- the behaviour of Java's ``String.split``.
    """
    parts = F.split(line, ",", -1)
    # Index of the last non-empty item; trailing empties after it are dropped.
    last_kept = F.aggregate(
        F.sequence(F.lit(1), F.size(parts)),
        F.lit(0),
        lambda acc, i: F.when(F.length(F.element_at(parts, i)) > 0, i).otherwise(acc),
    )
    return (F.when(line == "", F.array(F.lit("")))
            .otherwise(F.slice(parts, 1, last_kept)))


def parse_keyword_config(config: DataFrame) -> DataFrame:
    """One row per (config_id, position) with the keyword item as written."""
    return (config
            .select("config_id", F.posexplode(split_keyword_line(F.col("keywords")))
                    .alias("position", "keyword"))
            .select("config_id", F.col("position").cast("int"), "keyword"))


def keywords_of(config: DataFrame, config_id: int = 1) -> list[str]:
    """The keyword list of one tracking setting, as a Python list.

    The setting table is a handful of rows, so reading one line to the driver
    is bounded; the list then becomes a literal in every plan that matches.
    """
    row = (config.where(F.col("config_id") == config_id)
           .select(split_keyword_line(F.col("keywords")).alias("k")).first())
    if row is None:
        raise ValueError(f"no tracking setting with config_id {config_id}")
    return list(row["k"])


def keyword_array(keywords: Sequence[str] | Column) -> Column:
    """The keyword list as an array literal (order and repeats kept); a column with a list for each row stays as it is."""
    if isinstance(keywords, Column):
        return keywords
    if not keywords:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(k) for k in keywords])


def matched_keywords(text: Column, keywords: Sequence[str] | Column, case_sensitive: bool = True) -> Column:
    """Keywords that occur in ``text`` as substrings, in list order, repeats kept.

    Null text gives null.  With ``case_sensitive=False`` both sides are
    lower-cased (full Unicode lower-casing, no normalisation).
    """
    if case_sensitive:
        matches = F.filter(keyword_array(keywords), lambda k: F.contains(text, k))
    else:
        lowered = F.lower(text)
        matches = F.filter(keyword_array(keywords), lambda k: F.contains(lowered, F.lower(k)))
    return F.when(text.isNotNull(), matches)


def first_keyword(text: Column, keywords: Sequence[str] | Column, case_sensitive: bool = True) -> Column:
    """The first keyword in list order that ``text`` contains, else null; any number of keywords."""
    return F.get(matched_keywords(text, keywords, case_sensitive), F.lit(0))


def mentions_any(text: Column, keywords: Sequence[str] | Column) -> Column:
    """True when ``text`` contains at least one keyword (case-sensitive)."""
    return text.isNotNull() & F.exists(keyword_array(keywords), lambda k: F.contains(text, k))
