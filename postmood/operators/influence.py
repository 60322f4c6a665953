"""Influence of authors by who retweets them.

An author's influence is a small equal share plus what the authors who retweet them pass
on; each of those divides most of its own influence among the posts it retweeted.
Authors who retweet nobody pass theirs on to everybody equally.

That equal part only scales all values alike.  So it is enough to add up what one
unit for each author comes to when it is passed on again and again, and to
divide by the total in the end.  An author passes on what has arrived once it is
large enough to matter.  What never gets there is small beside every author's own
unit, so the number of steps doesn't grow with the number of authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.session import keep_table

#: Share of its influence that an author passes on.
PASSED_ON = 0.85
#: Largest relative error of an author's influence.
TOLERANCE = 5e-4
#: Steps after which the search for a solution gives up.
MAX_STEPS = 300
#: Steps after which small amounts are passed on too, so that the total shrinks by ``PASSED_ON`` each time at least.
PATIENT_STEPS = 100


def retweet_links(statuses: DataFrame) -> DataFrame:
    """Who retweeted whom (``source``, ``target``) and how many distinct statuses did (``links``).

    A status's author and original are the smallest ids among its deliveries, so
    repeats don't count.  Statuses without either, originals that aren't in the
    table and authors retweeting themselves give no link.
    """
    known = statuses.groupBy("id").agg(F.min("user.id").alias("author"), F.min("retweeted_status.id").alias("original"))
    originals = known.select(F.col("id").alias("original"), F.col("author").alias("target")).where("target is not null")
    retweets = known.where("author is not null and original is not null").select("original", F.col("author").alias("source"))
    return (retweets.join(originals, "original").where("source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def influence(links: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Influence of every author in ``links``, with the retweets received and made; the values sum to 1.

    Each value is within ``tolerance`` of the solution, relative to itself.  Every
    step is written to the checkpoint folder: a lost executor repeats one
    step at most.  The links stay in memory, dealt out by who passes on, so a step
    shuffles only the amounts.
    """
    spark = links.sparkSession
    links = keep_table(links, "retweet-links")
    made = links.groupBy("source").agg(F.sum("links").alias("made"))
    shares = keep_table(links.join(made, "source").select("source", "target", (F.col("links") / F.col("made")).alias("share")),
                        "retweet-shares")
    shares = (shares.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source")
              .sortWithinPartitions("source").persist())
    ends = F.explode(F.array(F.struct(F.col("source").alias("user_id"), F.lit(0).cast("long").alias("received"), F.col("links").alias("made")),
                             F.struct(F.col("target").alias("user_id"), F.col("links").alias("received"), F.lit(0).cast("long").alias("made"))))
    authors = keep_table(links.select(ends.alias("e")).groupBy("e.user_id")
                         .agg(F.sum("e.received").alias("retweets_received"), F.sum("e.made").alias("retweets_made")), "retweet-authors")

    # What each author has got in all, and what of it still waits to be passed on.
    amounts = authors.select("user_id", F.lit(1.0).alias("amount"), F.lit(1.0).alias("waiting"))
    for step in range(MAX_STEPS):
        goes = F.col("waiting") > (tolerance if step < PATIENT_STEPS else 0.0)
        passed = (shares.join(amounts.where(goes).select("user_id", "waiting"), F.col("source") == F.col("user_id"))
                  .select(F.col("target").alias("user_id"), (F.col("share") * F.col("waiting") * passed_on).alias("amount")))
        stays = amounts.select("user_id", "amount", F.when(goes, 0.0).otherwise(F.col("waiting")).alias("waiting"))
        amounts = keep_table(stays.union(passed.select("user_id", "amount", F.col("amount").alias("waiting"))).groupBy("user_id")
                             .agg(F.sum("amount").alias("amount"), F.sum("waiting").alias("waiting")), "influence-step")
        # One unit waiting at every author would add less than the solution itself, so this bounds the relative error.
        if (amounts.agg(F.max("waiting")).first()[0] or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError(f"influence did not settle in {MAX_STEPS} steps")
    shares.unpersist()
    values = authors.join(amounts, "user_id")
    return values.select("user_id", "retweets_received", "retweets_made",
                         (F.col("amount") / amounts.agg(F.sum("amount")).scalar()).alias("influence"))
