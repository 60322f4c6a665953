"""Held-out quality of the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(evaluated: DataFrame, split_col: str = "split") -> DataFrame:
    """One row: test rows, correct predictions and their share (null without test rows)."""
    test = evaluated.where(F.col(split_col) == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
    ).select("test_rows", "correct",
             F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows"))
             .cast("double").alias("accuracy"))


def confusion_counts(evaluated: DataFrame, split_col: str = "split") -> DataFrame:
    """Test rows per (label, prediction) for all four pairs, zeros included."""
    spark = SparkSession.getActiveSession() or evaluated.sparkSession
    test = evaluated.where(F.col(split_col) == "test")
    counts = test.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)],
                                 "label double, prediction double")
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def accuracy_by_fold(predictions: DataFrame) -> DataFrame:
    """Accuracy per fold and overall (fold null) of cross-validated predictions."""
    correct = F.count(F.when(F.col("prediction") == F.col("label"), 1))
    rows = F.count(F.lit(1))
    per_fold = predictions.groupBy("fold").agg(rows.alias("rows"), correct.alias("correct"))
    overall = predictions.agg(rows.alias("rows"), correct.alias("correct")) \
        .select(F.lit(None).cast("int").alias("fold"), "rows", "correct")
    return (per_fold.unionByName(overall)
            .withColumn("accuracy", (F.col("correct") / F.col("rows")).cast("double")))
