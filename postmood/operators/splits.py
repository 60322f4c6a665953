"""Train/test splits and cross-validation folds of the labelled lines.

The default split is key-based: each line's side comes from a hash of
(path, line_no, seed) alone, so it repeats across runs, partitionings and
executor losses.  The hash is MD5 of the key text ("path|line_no|seed"), whose
first 52 bits give a uniform value in [0, 1); any engine with MD5 can redraw
the same split.  ``mode="random"`` uses ``randomSplit`` instead, whose result
depends on the input's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 1234
TRAIN_FRACTION = 0.7
FOLDS = 5
_UNIT = 1 << 52


def unit_hash(*cols: Column, seed: int = SPLIT_SEED) -> Column:
    """A uniform value in [0, 1) from MD5 of the columns' text joined by '|' with the seed."""
    key = F.concat_ws("|", *[c.cast("string") for c in cols], F.lit(str(seed)))
    top_bits = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double")
    return top_bits / float(_UNIT)


def train_test_split(lines: DataFrame, train_fraction: float = TRAIN_FRACTION,
                     seed: int = SPLIT_SEED, mode: str = "key") -> DataFrame:
    """Add ``split`` = 'train' or 'test' to each line, lines assigned independently."""
    if mode == "key":
        side = F.when(unit_hash(F.col("path"), F.col("line_no"), seed=seed) < train_fraction,
                      F.lit("train")).otherwise(F.lit("test"))
        return lines.withColumn("split", side)
    if mode == "random":
        train, test = lines.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return (train.withColumn("split", F.lit("train"))
                .unionByName(test.withColumn("split", F.lit("test"))))
    raise ValueError(f"unknown split mode {mode!r}")


def file_level_split(lines: DataFrame, train_fraction: float = TRAIN_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` with every line of one file on the same side (no leakage)."""
    side = F.when(unit_hash(F.col("path"), seed=seed) < train_fraction, F.lit("train")) \
        .otherwise(F.lit("test"))
    return lines.withColumn("split", side)


def assign_folds(lines: DataFrame, folds: int = FOLDS, seed: int = SPLIT_SEED + 1) -> DataFrame:
    """Add ``fold`` in [0, folds) from the file path alone."""
    fold = F.floor(unit_hash(F.col("path"), seed=seed) * folds).cast("int")
    return lines.withColumn("fold", fold)
