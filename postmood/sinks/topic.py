"""Publishing posts to a message topic.

With Spark's Kafka connector the records go to the broker; without it they are
landed as files in the broker's record layout (topic, key, value), which the
topic stream reader consumes the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def topic_records(rows: DataFrame, topic_col: str = "topic", value_col: str = "value") -> DataFrame:
    """Records with a null key and the UTF-8 bytes of the JSON text as value."""
    return rows.select(F.col(topic_col).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish(rows: DataFrame, bootstrap_servers: str | None = None, landing_dir: str | None = None) -> None:
    """Send each row to the topic named in its ``topic`` column.

    Uses the broker when ``bootstrap_servers`` is given, else appends the
    records as Parquet under ``landing_dir``.
    """
    records = topic_records(rows)
    if bootstrap_servers:
        if not kafka_available(rows.sparkSession):
            raise RuntimeError("the Kafka connector (spark-sql-kafka) is not on the classpath")
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return
    if not landing_dir:
        raise ValueError("either bootstrap_servers or landing_dir is required")
    records.write.mode("append").parquet(landing_dir)
