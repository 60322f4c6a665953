"""Batch readers for the landed Parquet tables.

Each reader declares the table's schema instead of inferring it and returns a
lazy DataFrame, so Catalyst prunes unread columns (nested ones included) and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postmood.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of landed tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statuses")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_files")


def tracking_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword settings: a fixed-size table, read as it is."""
    return read_table(spark, tables_dir, "tracking_config")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests: a fixed-size table, read as it is."""
    return read_table(spark, tables_dir, "search_requests")
