"""Shared inputs of the jobs: keyword list, trained model, clocks."""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.keywords import keywords_of
from postmood.operators.classifier import fit_sentiment_model
from postmood.sources import tables
from postmood.sources.corpus import union_labeled

#: Tracking setting used when a job is not given a keyword list.
DEFAULT_CONFIG_ID = 1

_model_lock = threading.Lock()
_models: dict[tuple[str, str], tuple[tuple, PipelineModel]] = {}


def tracked_keywords(spark: SparkSession, tables_dir: str,
                     config_id: int = DEFAULT_CONFIG_ID) -> list[str]:
    """Keyword list of one tracking setting (items untrimmed, order kept)."""
    return keywords_of(tables.tracking_config(spark, tables_dir), config_id)


def training_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labelled lines of the full positive and negative corpus directories."""
    return union_labeled(tables.review_files(spark, tables_dir))


def corpus_version(spark: SparkSession, tables_dir: str) -> tuple:
    """What changes when the corpus files do: their number, paths, sizes and change times."""
    files = tables.review_files(spark, tables_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def sentiment_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model fitted on all corpus lines, trained once per session and corpus.

    Jobs of one session share the fitted model instead of refitting it, until
    a corpus file changes; the model itself is two rows of 262,144 weights, independent of data size.
    """
    key = (spark.sparkContext.applicationId, str(tables_dir))
    version = corpus_version(spark, tables_dir)
    with _model_lock:
        fitted_on, model = _models.get(key, (None, None))
        if fitted_on != version:
            model = fit_sentiment_model(training_lines(spark, tables_dir))
            _models[key] = (version, model)
    return model


def archive_clock(statuses: DataFrame) -> Column:
    """Default clock of a batch run: the archive's latest landing time.

    A scalar subquery evaluated with the job, so repeated runs over the same
    archive stamp the same time.
    """
    return statuses.agg(F.max("received_at")).scalar()
