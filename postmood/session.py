"""Session settings and shared scratch locations.

Jobs never invent machine-local folders on a cluster: scratch output (stream
checkpoints, sink directories of self-contained runs, saved models) lives under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is missing, as in local runs and tests, is a private folder created and
registered as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Settings a sentiment job wants; the session time zone is UTC because every
#: timestamp in the wire records is written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "postmood", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Streams started inside shuffle into so many partitions; the session's own setting comes back after."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, partitions)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` (the SparkContext's checkpoint
    directory).  On a cluster it must be set to a folder every executor can
    reach.  Only in local mode, when it is unset, is a private folder made and
    registered, so that later calls in the same session agree on it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder; jobs keep checkpoints and "
                             "scratch output there")
        current = tempfile.mkdtemp(prefix="postmood-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def read_batches(spark: SparkSession, root: str, schema: StructType, file_format: str) -> DataFrame:
    """Rows of every ``batch_id=N`` folder under ``root``; none when no batch was written."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(file_format).load(root).select(*schema.names)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of a job.

    The root keeps its scheme, so that every process resolves the path on the
    same file system.  Writers create the folders.
    """
    return f"{checkpoint_root(spark)}/postmood/{purpose}-{uuid.uuid4().hex[:12]}"


def keep_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor repeats none
    of the work before them, and Spark knows the table's size when it plans
    joins.  The files go when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
