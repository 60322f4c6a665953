"""How posts spread: retweets, retweets of retweets, and so on, counted at the post they all lead to.

Every retweet points to its original.  Pointers are followed by doubling: in each
step a status takes over the pointer of the status that it points to, so a chain
of a thousand retweets takes ten steps.  Chains that run into a loop never end and count nowhere.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.operators.classifier import score
from postmood.session import keep_table


def retweet_roots(links: DataFrame) -> DataFrame:
    """(id, root, steps) of every status in ``links`` (id, original) whose chain of originals ends."""
    sources = links.select(F.col("id").alias("known"), F.lit(True).alias("goes_on"))
    pointers = keep_table(links.join(sources, F.col("original") == F.col("known"), "left")
                          .select("id", F.col("original").alias("root"), F.lit(1).alias("steps"), F.col("goes_on").isNull().alias("ended")),
                          "retweet-pointers")
    left = pointers.where("not ended").count()
    while left:
        ahead = pointers.selectExpr("id as root", "root as next_root", "steps as more", "ended as next_ended")
        moved = pointers.where("not ended").join(ahead, "root").select(
            "id", F.col("next_root").alias("root"), (F.col("steps") + F.col("more")).alias("steps"), F.col("next_ended").alias("ended"))
        pointers = keep_table(pointers.where("ended").unionByName(moved), "retweet-pointers")
        before, left = left, pointers.where("not ended").count()
        if left == before:  # whatever ends is found in time, so only loops are left
            break
    return pointers.where("ended").select("id", "root", "steps")


def _middle_times(members: DataFrame) -> DataFrame:
    """(root, half_at): when half of a root's retweets had been posted.

    The hour is found from counts by hour, and only the retweets of that hour are put in order,
    so the retweets of a viral post are never sorted in one task.
    """
    hour = F.floor(F.unix_seconds("time") / 3600)
    hours = members.groupBy("root", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    by_root = Window.partitionBy("root")
    upto = F.sum("n").over(by_root.orderBy("hour"))
    wanted = (hours.select("*", upto.alias("upto"), F.ceil(F.sum("n").over(by_root) / 2).alias("half"))
              .where((F.col("upto") >= F.col("half")) & (F.col("upto") - F.col("n") < F.col("half")))
              .select("root", "hour", (F.col("half") - F.col("upto") + F.col("n")).alias("place")))
    inside = members.select("root", "time", hour.alias("hour")).join(wanted, ["root", "hour"])
    return (inside.withColumn("at", F.row_number().over(by_root.orderBy("time"))).where(F.col("at") == F.col("place"))
            .select("root", F.col("time").alias("half_at")))


def retweet_cascades(statuses: DataFrame, model: PipelineModel) -> DataFrame:
    """One row for each post that others lead back to by retweeting, with the reach, depth and speed of its spread.

    Deliveries of one status count once: its smallest original and author, and its
    earliest time.  ``captured`` tells whether the post itself is in the table;
    ``root_predict`` is its predicted class, from the text received last.
    """
    known = keep_table(statuses.groupBy("id").agg(
        F.min("retweeted_status.id").alias("original"), F.min("user.id").alias("author"), F.min("created_at").alias("time"),
        F.max_by("text", F.when(F.col("text").isNotNull(), F.col("received_at"))).alias("text")), "cascade-statuses")
    roots = retweet_roots(known.where("original is not null").select("id", "original"))
    members = keep_table(roots.join(known.select("id", "author", "time"), "id"), "cascade-members")
    spread = members.groupBy("root").agg(F.count(F.lit(1)).alias("retweets"), F.countDistinct("author").alias("authors"),
                                         F.max("steps").alias("depth"), F.min("time").alias("first_at"))
    posts = keep_table(known.select("id", "text").join(spread.select(F.col("root").alias("id")), "id", "left_semi"), "cascade-roots")
    texts = keep_table(posts.where("text is not null"), "cascade-texts")
    classes = score(model, texts, "text").select("id", "predict")
    captured = posts.select("id", F.lit(True).alias("captured")).join(classes, "id", "left").withColumnRenamed("id", "root")
    return spread.join(_middle_times(members), "root").join(captured, "root", "left").select(
        F.col("root").alias("root_id"), F.coalesce("captured", F.lit(False)).alias("captured"), "retweets", "authors", "depth",
        "first_at", "half_at", F.col("predict").alias("root_predict"))
