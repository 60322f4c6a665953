"""Streaming sources: landed statuses and the post topic.

Statuses are read from their landing folder with the declared nested schema
(never inferred) and a bound on files per micro-batch.  The post topic is read
from Kafka when a broker is given, otherwise from files landed in the broker's
record layout; either way each record's value is exposed as a UTF-8 string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.wire import utf8_text
from postmood.schemas import STATUS, TOPIC_RECORD
from postmood.sources.lenient import WHOLE_FILE, decode_files

#: Files taken per micro-batch from a landing folder.
MAX_FILES_PER_TRIGGER = 64
#: The greatest bound that Spark takes: every file at once.
ALL_FILES = (1 << 31) - 1
#: Records taken per micro-batch from a broker.
MAX_OFFSETS_PER_TRIGGER = 1_000_000
#: Topic read when none is named.
DEFAULT_TOPIC = "post-stream"


def _file_stream(spark: SparkSession, schema, landing: str, file_glob: str | None,
                 max_files_per_trigger: int, file_format: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if file_format == "json":
        # Timestamps as the feed writes them; a field of another type reads as null.
        reader = reader.option("mode", "PERMISSIVE").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    return reader.format(file_format).load(landing)


def status_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                  max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, file_format: str = "parquet",
                  lenient: bool = False) -> DataFrame:
    """Unbounded DataFrame of landed statuses (files in the ``landing`` folder).

    Files may be Parquet or JSON Lines (``file_format="json"``); either way the
    nested status schema is declared, never inferred.  ``file_glob`` restricts
    the files taken from the folder (for example when several tables land side
    by side).  A Parquet field of another type than declared stops the stream, unless
    it is ``lenient``: then the field reads as null, as it always does from JSON.
    """
    if lenient and file_format == "parquet":
        return decode_files(_file_stream(spark, WHOLE_FILE, landing, file_glob, max_files_per_trigger, "binaryFile"), STATUS)
    return _file_stream(spark, STATUS, landing, file_glob, max_files_per_trigger, file_format)


def topic_stream(spark: SparkSession, topic: str = DEFAULT_TOPIC, bootstrap_servers: str | None = None,
                 landing: str | None = None, file_glob: str | None = None,
                 starting_offsets: str = "latest",
                 max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                 max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Raw records of one topic in the broker's record layout.

    From Kafka: subscribe from ``starting_offsets`` (latest on a first start;
    a restart resumes from the checkpoint).  Offsets are tracked only in the
    query's checkpoint; Spark never commits them to the broker.  From landed
    files: every landed record counts as arriving after the subscription.
    """
    if bootstrap_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
                .load())
    if not landing:
        raise ValueError("either bootstrap_servers or landing is required")
    records = _file_stream(spark, TOPIC_RECORD, landing, file_glob, max_files_per_trigger)
    return records.where(F.col("topic") == F.lit(topic))


def topic_values(records: DataFrame) -> DataFrame:
    """Topic records with the key dropped and the value decoded from UTF-8."""
    return records.select("topic", "partition", "offset", "timestamp",
                          utf8_text(F.col("value")).alias("value"))
