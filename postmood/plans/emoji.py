"""How well the model trained on reviews does on real posts, which label themselves by their emoji."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.classifier import fit_sentiment_model, save_model, score
from postmood.operators.evaluation import accuracy
from postmood.operators.splits import TRAIN_FRACTION, unit_hash
from postmood.plans.common import sentiment_model
from postmood.session import keep_table, scratch_path
from postmood.sources import tables

#: Emoji that mark a post as positive or as negative.
HAPPY = ("\U0001F600", "\U0001F44D", "❤", "\U0001F389")
UNHAPPY = ("\U0001F621", "\U0001F62D", "\U0001F44E")
#: Characters that give the labels away: the emoji, the sign for their coloured form, and skin tones.
_TELLTALES = "[" + "".join(HAPPY + UNHAPPY) + "️\U0001F3FB-\U0001F3FF]"


def posts_labelled_by_emoji(statuses: DataFrame, lang: str = "en") -> DataFrame:
    """Distinct texts with emoji of one kind only: ``text``, ``label`` and, without the emoji, ``sentence``."""
    def has(emoji: tuple[str, ...]):
        return F.exists(F.array(*map(F.lit, emoji)), lambda e: F.contains(F.col("text"), e))

    texts = statuses.where((F.col("lang") == lang) & F.col("text").isNotNull()).select("text").distinct()
    return (texts.where(has(HAPPY) != has(UNHAPPY))
            .select("text", has(HAPPY).cast("double").alias("label"), F.regexp_replace("text", _TELLTALES, "").alias("sentence")))


def post_trained_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Predictions of the review-trained model and of one trained on posts, for posts labelled by emoji.

    About 70% of the posts, drawn by a hash of their text, train the second model,
    which predicts the others.  Both models are saved below ``output`` (a fresh folder
    under the checkpoint root by default) with their accuracy on the test posts.
    Fails if the training posts lack a label.
    """
    output = output or scratch_path(spark, "post-trained")
    split = F.when(unit_hash(F.col("text")) < TRAIN_FRACTION, "train").otherwise("test")
    posts = keep_table(posts_labelled_by_emoji(tables.statuses(spark, tables_dir)).withColumn("split", split), "labelled-posts")
    models = {"review": sentiment_model(spark, tables_dir), "post": fit_sentiment_model(posts.where("split = 'train'"))}
    scored = posts
    for name, model in models.items():
        save_model(model, f"{output}/{name}-model")
        scored = score(model, scored).select(*scored.columns, F.col("predict").alias(f"{name}_prediction"))
    result = keep_table(scored.select("text", "label", "split", "review_prediction",
                                      F.when(F.col("split") == "test", F.col("post_prediction")).alias("post_prediction")), "post-trained")
    report = [accuracy(result.withColumn("prediction", F.col(f"{name}_prediction"))).select(F.lit(name).alias("model"), "*")
              for name in models]
    report[0].unionByName(report[1]).coalesce(1).write.mode("overwrite").json(f"{output}/accuracy")
    return result
