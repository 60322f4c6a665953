"""The labelled review corpus: one directory per label, one example per line.

The corpus is read as a table of whole files (``path``, ``directory``,
``file_name``, ``content``), so listing and line splitting are distributed
scans rather than a driver-side walk over the file system.  Use
:func:`read_corpus_directory` to build that table from text files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Corpus directories of the full positive and negative sets and their labels.
POSITIVE_DIR, NEGATIVE_DIR = "pos", "neg"
LABELS = {POSITIVE_DIR: 1.0, NEGATIVE_DIR: 0.0}


def _empty_files(spark: SparkSession, base: str) -> list[str]:
    """Names of the zero-length regular files directly inside ``base`` (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isFile() and st.getLen() == 0)


def read_corpus_directory(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """Whole-file rows of the regular files directly inside ``root/directory``.

    Produces the corpus table layout.  Files are read whole as bytes and
    decoded as UTF-8, so line breaks (CR included) are kept; sub-directories
    are not entered and a missing directory gives no rows.  Spark plans no
    split for a zero-length file, so empty files are added from the listing.
    """
    base = f"{root.rstrip('/')}/{directory}"
    schema = "path string, directory string, file_name string, content string"
    empty = [(f"{directory}/{n}", directory, n, "") for n in _empty_files(spark, base)]
    try:
        files = spark.read.format("binaryFile").load(base)
    except Exception as err:  # missing directory -> empty corpus
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame(empty, schema)
        raise
    name = F.col("_metadata.file_name")
    found = files.select(
        F.concat(F.lit(directory + "/"), name).alias("path"),
        F.lit(directory).alias("directory"),
        name.alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    return found.unionByName(spark.createDataFrame(empty, schema)) if empty else found


def read_corpus(spark: SparkSession, root: str,
                directories: tuple[str, ...] = (POSITIVE_DIR, NEGATIVE_DIR)) -> DataFrame:
    """The corpus table of several label directories under ``root``."""
    parts = [read_corpus_directory(spark, root, d) for d in directories]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corpus_files(review_files: DataFrame, directory: str) -> DataFrame:
    """Files directly inside one directory, with their text unchanged."""
    return (review_files.where(F.col("directory") == directory)
            .select("path", "file_name", "content"))


def split_lines(content_col: str = "content") -> F.Column:
    """Lines of a whole-file text: one final break removed, then split at LF or CRLF."""
    content = F.col(content_col)
    stripped = F.regexp_replace(content, r"\r?\n\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\r?\n", -1))


def corpus_lines(review_files: DataFrame, directory: str, label: float) -> DataFrame:
    """Labelled lines of one directory with their 0-based index within the file."""
    files = corpus_files(review_files, directory)
    return (files
            .select("path", F.posexplode(split_lines()).alias("line_no", "sentence"))
            .select("path", F.col("line_no").cast("int"), "sentence",
                    F.lit(float(label)).alias("label")))


def union_labeled(review_files: DataFrame, positive: str = POSITIVE_DIR,
                  negative: str = NEGATIVE_DIR) -> DataFrame:
    """Positive lines (1.0) and negative lines (0.0) together, duplicates kept.

    Both sides come from one scan of the corpus table: the directory filter
    keeps only the two directories and each line takes its directory's label.
    """
    files = review_files.where(F.col("directory").isin(positive, negative))
    label = F.when(F.col("directory") == positive, F.lit(1.0)).otherwise(F.lit(0.0))
    return (files
            .select("path", label.alias("label"),
                    F.posexplode(split_lines()).alias("line_no", "sentence"))
            .select("path", F.col("line_no").cast("int"), "sentence", "label"))
