"""What posts are about: themes found without labels, described by their typical words.

Posts become weighted word counts and are grouped by k-means on the angle between
them.  One grouping serves all keywords, so themes can be compared across them,
and each keyword's own typical words describe them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.keywords import matched_keywords
from postmood.functions.text import sparse_entries
from postmood.operators.summaries import first_per_id
from postmood.session import keep_table

#: Words that the grouping looks at: the most frequent ones, which bounds the model whatever the number of posts.
VOCABULARY = 20_000
#: Words in fewer posts than this, or in a larger share of them, tell no themes apart.
LEAST_POSTS, LARGEST_SHARE = 3, 0.3
#: Starts of the grouping with other first members; the tightest result is kept.
STARTS = 4


def theme_words(text: Column, keywords: Sequence[str]) -> Column:
    """Distinct lower-case words of three letters or more, without links, mentions and tracked keywords."""
    plain = F.regexp_replace(F.lower(text), r"https?://\S+|@\w+", " ")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"(\p{L}{3,})"), 1))
    tracked = [k.strip().lower() for k in keywords if k.strip()]
    return F.filter(words, lambda w: ~F.exists(F.array(*map(F.lit, tracked)), lambda k: F.contains(w, k))) if tracked else words


def fit_themes(posts: DataFrame, themes: int, seed: int = 1) -> PipelineModel | None:
    """A grouping of posts by their ``words``, or none if no word tells posts apart."""
    telling = StopWordsRemover(inputCol="words", outputCol="telling")
    counts = CountVectorizer(inputCol="telling", outputCol="counts", vocabSize=VOCABULARY, minDF=LEAST_POSTS, maxDF=LARGEST_SHARE)
    try:
        counting = counts.fit(telling.transform(posts))
    except IllegalArgumentException:  # the vocabulary is empty
        return None
    weighting = Pipeline(stages=[telling, counting, IDF(inputCol="counts", outputCol="weights"),
                                 Normalizer(inputCol="weights", outputCol="features")]).fit(posts)
    rows = with_direction(weighting.transform(posts)).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [KMeans(k=themes, seed=seed + n, distanceMeasure="cosine", predictionCol="theme").fit(rows) for n in range(STARTS)]
        return PipelineModel([*weighting.stages, min(fits, key=lambda m: m.summary.trainingCost)])
    finally:
        rows.unpersist()


def with_direction(weighted: DataFrame) -> DataFrame:
    """Posts with at least one word of the vocabulary; the angle of others isn't defined."""
    return weighted.where(F.size(sparse_entries(F.col("counts")).getField("indices")) > 0)


def post_themes(statuses: DataFrame, keywords: Sequence[str], themes: int = 12, words: int = 8, lang: str = "en",
                seed: int = 1) -> DataFrame:
    """The themes of each keyword's posts, most frequent first, with their typical words.

    One row per keyword and theme that occurs there: ``posts`` (distinct statuses, by
    their first delivery), ``share`` of the keyword's posts, ``typical_words`` and an ``example``.
    A word is typical if more posts of the theme have it than its share of all posts
    suggests.  Posts without any telling word form the theme -1.  Equal texts
    count once when themes are formed, so that copied posts don't make themes of their own.
    """
    found = F.array_distinct(F.filter(matched_keywords(F.col("text"), keywords), lambda k: k != ""))
    posts = first_per_id(statuses.where((F.col("lang") == lang) & F.col("text").isNotNull()).select("id", "received_at", "text"),
                         order=("received_at", "text"))
    tagged = posts.select("id", "text", found.alias("keys"), theme_words(F.col("text"), keywords).alias("words")).where(F.size("keys") > 0)
    tagged = keep_table(tagged, "theme-posts")
    model = fit_themes(tagged.dropDuplicates(["text"]), themes, seed)
    none = tagged.withColumn("theme", F.lit(-1))
    if model is None:
        grouped = none
    else:
        weighted = PipelineModel(model.stages[:-1]).transform(tagged)
        placed = model.stages[-1].transform(with_direction(weighted)).select("id", "theme")
        grouped = none.drop("theme").join(placed, "id", "left").fillna(-1, ["theme"])
    rows = keep_table(grouped.select("id", "text", "words", "theme", F.explode("keys").alias("key_search")), "themes")

    sizes = rows.groupBy("key_search", "theme").agg(F.count(F.lit(1)).alias("posts"), F.min("text").alias("example"))
    totals = sizes.groupBy("key_search").agg(F.sum("posts").alias("all_posts"))
    inside = rows.select("key_search", "theme", F.explode("words").alias("word")).groupBy("key_search", "theme", "word").agg(
        F.count(F.lit(1)).alias("n"))
    usual = inside.groupBy("key_search", "word").agg(F.sum("n").alias("usual"))
    # How much more often the theme's posts have the word than all posts of the keyword, weighted by how many have it.
    weight = F.col("n") * F.ln(F.col("n") / F.col("posts") / (F.col("usual") / F.col("all_posts")))
    ranked = (inside.join(usual, ["key_search", "word"]).join(sizes.drop("example"), ["key_search", "theme"]).join(totals, "key_search")
              .select("key_search", "theme", "word", weight.alias("weight")).where("weight > 0")
              .withColumn("rank", F.row_number().over(Window.partitionBy("key_search", "theme").orderBy(F.desc("weight"), "word")))
              .where(F.col("rank") <= words))
    typical = ranked.groupBy("key_search", "theme").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]).alias("typical_words"))
    return (sizes.join(totals, "key_search").join(typical, ["key_search", "theme"], "left")
            .select("key_search", "theme", "posts", (F.col("posts") / F.col("all_posts")).alias("share"),
                    F.coalesce("typical_words", F.array().cast("array<string>")).alias("typical_words"), "example")
            .orderBy("key_search", F.desc("posts"), "theme"))
