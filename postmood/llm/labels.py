"""Labelled rows to fit on, and the rows held out from fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key_col: str, folds: int) -> Column:
    """Remainder of the CRC-32 of a key written as text; null for a null key."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % folds


def fitting_sample(labelled: DataFrame, label_col: str, key_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    A row is drawn by the hash of its key, so every run draws the same rows.
    The labels' counts come to the driver: labels are a short list.
    """
    counts = labelled.groupBy(label_col).count().where(F.col(label_col).isNotNull()).collect()
    if not counts:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for label, n in counts for x in (label, per_label / n)])[F.col(label_col)]
    draw = F.pmod(F.xxhash64(F.col(key_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(draw < share)
