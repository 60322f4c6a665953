"""Record layouts shared by every job.

Field names are the wire format of the live and topic paths, so they keep their
camel case.  Schemas are declared, never inferred: a landed file whose field has
another type yields null for that field instead of changing the column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

PLACE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
])

EMBEDDED_STATUS = T.StructType([T.StructField("id", T.LongType())])

#: A status as the live feed delivers it (only the fields the jobs read).
STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("user", USER),
    T.StructField("place", PLACE),
    T.StructField("retweeted_status", EMBEDDED_STATUS),
])

STATUS_COLUMNS = [f.name for f in STATUS.fields]

#: The nine-field post record both ingest paths produce.
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("isRetweet", T.BooleanType()),
    T.StructField("eventDate", T.StringType()),
    T.StructField("keySearch", T.StringType()),
])

POST_COLUMNS = [f.name for f in POST.fields]

#: Order of the post fields as the search path writes them.
SEARCH_POST_COLUMNS = ["id", "user", "sentence", "country", "lang", "retweetCount",
                       "isRetweet", "keySearch", "eventDate"]

#: The scored record delivered to JSON batches and the search index.
SCORED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("isRetweet", T.BooleanType()),
    T.StructField("eventDate", T.StringType()),
    T.StructField("proba", T.DoubleType()),
    T.StructField("predict", T.DoubleType()),
    T.StructField("keySearch", T.StringType()),
    T.StructField("country", T.StringType()),
])

SCORED_COLUMNS = [f.name for f in SCORED.fields]

#: The scored table of the archive, partitioned by posting day.
ARCHIVED = T.StructType([*SCORED.fields, T.StructField("day", T.DateType())])

#: A search-index document as kept for the bulk loader.
INDEX_DOCUMENT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("index", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("version", T.StructType([
        T.StructField("landed", T.LongType()),
        T.StructField("retweets", T.IntegerType()),
    ])),
])

#: The wide scored record that keeps author and text.
SCORED_WIDE_COLUMNS = ["id", "user", "text", "country", "lang", "retweetCount", "isRetweet",
                       "eventDate", "proba", "predict", "keySearch"]

#: The message-broker record layout (as Spark's Kafka source exposes it).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REVIEW_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("directory", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

TRACKING_CONFIG = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("use_topic", T.BooleanType()),
    T.StructField("topic", T.StringType()),
])

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("lang", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("export_path", T.StringType()),
])

TABLE_SCHEMAS = {
    "statuses": STATUS,
    "topic_records": TOPIC_RECORD,
    "review_files": REVIEW_FILE,
    "tracking_config": TRACKING_CONFIG,
    "search_requests": SEARCH_REQUEST,
}
