"""Reading the corpus tables and keeping intermediate tables of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.session import keep_table

__all__ = ["corpus_table", "keep_evenly", "keep_table"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_evenly(df: DataFrame, purpose: str, files: int) -> DataFrame:
    """Like :func:`keep_table`, with the rows dealt evenly over ``files`` files, however many tasks made them.

    Starting a task and its file takes longer than writing a few rows, so
    small tables of many tasks go into few files.
    """
    return keep_table(df.repartition(files), purpose)
