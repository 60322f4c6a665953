"""The sentiment classifier: Tokenizer -> HashingTF -> multinomial Naive Bayes.

Fitting and scoring use Spark ML.  By default the term counts are first summed
per (label, bucket) with a shuffle keyed by bucket, so no single task merges
the whole corpus; the Naive Bayes estimator then fits on those sums (a handful
of weighted rows), which gives the same model as fitting on every line.  The
model's size is bounded by the feature space (2 x 262,144 weights), never by
the corpus.  Scoring is a narrow map with the model shipped once per stage: no
shuffle, safe on streams.

Model formulas, with V buckets, N lines, N_c lines of class c, T_cj the count
of bucket j in class c and T_c its sum over j:

* log prior  pi_c = ln((N_c + 1) / (N + 2))
* log prob   theta_cj = ln((T_cj + 1) / (T_c + V))
* raw_c = pi_c + sum_j count_j * theta_cj;  d = raw_1 - raw_0
* predict = 1.0 if d > 0 else 0.0 (a tie is negative); p_1 = 1 / (1 + e^-d)
* proba = max(p_1, 1 - p_1), the confidence of the predicted class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postmood.functions.text import NUM_BUCKETS, hashing_tf, sparse_entries, tokenizer

#: Smoothing of the sentiment model.
SMOOTHING = 1.0
#: Column names inside the fitted pipeline.
TEXT, WORDS, FEATURES, LABEL = "sentence", "words", "features", "label"
_MODEL_OUTPUTS = [WORDS, FEATURES, "rawPrediction", "probability", "prediction"]


class MissingLabelError(ValueError):
    """Raised when training data lacks one of the two labels."""


def sentiment_pipeline(smoothing: float = SMOOTHING, num_features: int = NUM_BUCKETS) -> Pipeline:
    """The unfitted three-stage model."""
    return Pipeline(stages=[
        tokenizer(TEXT, WORDS),
        hashing_tf(WORDS, FEATURES, num_features),
        NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, smoothing=smoothing,
                   modelType="multinomial"),
    ])


def require_both_labels(lines: DataFrame, label_col: str = LABEL) -> dict[float, int]:
    """Line counts per label; fails clearly unless both 0.0 and 1.0 occur.

    The aggregate returns at most a few rows (one per label value).
    """
    counts = {r[0]: r[1] for r in lines.groupBy(label_col).count().collect()}
    missing = [lab for lab in (0.0, 1.0) if counts.get(lab, 0) == 0]
    if missing:
        raise MissingLabelError(
            f"training lines lack label(s) {missing}; both 0.0 and 1.0 are required "
            f"(counts seen: {counts})")
    return counts


def fit_sentiment_model(lines: DataFrame, smoothing: float = SMOOTHING,
                        num_features: int = NUM_BUCKETS, check_labels: bool = True,
                        method: str = "bucket_sums") -> PipelineModel:
    """Fit the model on labelled lines (``sentence`` string, ``label`` double).

    ``method="bucket_sums"`` (default) sums term counts per (label, bucket)
    across the cluster and fits the estimator on the sums; ``method="lines"``
    hands every hashed line to the estimator, whose merge runs in one task per
    label.
    """
    train = lines.select(F.col(TEXT).cast("string"), F.col(LABEL).cast("double"))
    if check_labels:
        require_both_labels(train)
    if method == "lines":
        return sentiment_pipeline(smoothing, num_features).fit(train)
    if method != "bucket_sums":
        raise ValueError(f"unknown fitting method {method!r}")
    return _fit_on_bucket_sums(train, smoothing, num_features)


def sufficient_statistics(train: DataFrame, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Weighted rows that carry everything Naive Bayes learns from ``train``.

    For each label one row holds the summed term counts with weight 1 and
    another an empty vector with weight N_c - 1, so an estimator fitted on
    these rows sees the class's line count N_c (for the prior) and its term
    totals T_cj (for the weights) exactly.  The sums are computed with a
    shuffle keyed by (label, bucket) and have at most 2 x ``num_features``
    entries, a bound independent of the corpus, so they are gathered on the
    driver to build the rows.
    """
    spark = train.sparkSession
    hashed = hashed_lines(train.select(TEXT, LABEL), num_features=num_features)
    sums = (hashed.select(LABEL, F.explode(F.arrays_zip("buckets", "counts")).alias("e"))
            .groupBy(LABEL, F.col("e.buckets").alias("bucket"))
            .agg(F.sum("e.counts").alias("t")))
    by_label: dict[float, list[tuple[int, float]]] = {0.0: [], 1.0: []}
    for r in sums.collect():
        by_label.setdefault(r[LABEL], []).append((int(r["bucket"]), float(r["t"])))
    lines_per_label = {r[0]: r[1] for r in train.groupBy(LABEL).count().collect()}
    rows = []
    for label, n_c in sorted(lines_per_label.items()):
        entries = sorted(by_label.get(label, []))
        rows.append((label, 1.0, SparseVector(num_features, [b for b, _ in entries], [t for _, t in entries])))
        if n_c > 1:
            rows.append((label, float(n_c - 1), SparseVector(num_features, [], [])))
    schema = StructType([StructField(LABEL, DoubleType()), StructField("weight", DoubleType()),
                         StructField(FEATURES, VectorUDT())])
    return spark.createDataFrame(rows, schema)


def fit_from_statistics(statistics: DataFrame, smoothing: float = SMOOTHING,
                        num_features: int = NUM_BUCKETS) -> PipelineModel:
    """The three-stage model from :func:`sufficient_statistics` rows."""
    nb = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, weightCol="weight", smoothing=smoothing,
                    modelType="multinomial").fit(statistics)
    return PipelineModel(stages=[tokenizer(TEXT, WORDS), hashing_tf(WORDS, FEATURES, num_features), nb])


def _fit_on_bucket_sums(train: DataFrame, smoothing: float, num_features: int) -> PipelineModel:
    """Fit Naive Bayes on per-label bucket sums; same model as fitting on every line."""
    return fit_from_statistics(sufficient_statistics(train, num_features), smoothing, num_features)


def score(model: PipelineModel, df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Add ``raw_0``, ``raw_1``, ``p_1``, ``predict`` and ``proba`` for a non-null text column.

    Rows with null text must be removed first.  Input columns are kept.
    """
    clash = [c for c in _MODEL_OUTPUTS if c in df.columns]
    if clash:
        raise ValueError(f"input already has model output columns {clash}")
    staged, temp = df, None
    if text_col != TEXT:
        temp = "_input_sentence" if TEXT in df.columns else None
        if temp:
            staged = staged.withColumnRenamed(TEXT, temp)
        staged = staged.withColumn(TEXT, F.col(text_col))
    out = model.transform(staged)
    # Only the raw class scores are read: the model's probability and
    # prediction columns are pruned, and both follow from d = raw_1 - raw_0.
    out = out.withColumn("_raw", vector_to_array(F.col("rawPrediction")))
    d = F.col("raw_1") - F.col("raw_0")
    out = (out.drop(*_MODEL_OUTPUTS)
           .withColumn("raw_0", F.col("_raw")[0]).withColumn("raw_1", F.col("_raw")[1]).drop("_raw")
           .withColumn("p_1", 1.0 / (1.0 + F.exp(-d)))
           .withColumn("predict", F.when(d > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .withColumn("proba", 1.0 / (1.0 + F.exp(-F.abs(d)))))
    if text_col != TEXT:
        out = out.drop(TEXT)
        if temp:
            out = out.withColumnRenamed(temp, TEXT)
    return out


def class_probabilities(scored: DataFrame) -> DataFrame:
    """``p0``, ``p1`` and the confidence ``proba`` of scored rows."""
    return scored.select("id", (1.0 - F.col("p_1")).alias("p0"), F.col("p_1").alias("p1"), "proba")


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing whatever is at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def hashed_lines(lines: DataFrame, text_col: str = TEXT,
                 num_features: int = NUM_BUCKETS) -> DataFrame:
    """Lines with sparse ``buckets``/``counts`` arrays of their tokens."""
    tok = tokenizer(text_col, "_words").transform(lines)
    tf = hashing_tf("_words", "_tf", num_features).transform(tok)
    entries = sparse_entries(F.col("_tf"))
    return (tf.withColumn("buckets", entries.getField("indices"))
            .withColumn("counts", entries.getField("values"))
            .drop("_words", "_tf"))


def model_parameters(lines: DataFrame, smoothing: float = SMOOTHING,
                     num_features: int = NUM_BUCKETS, check_labels: bool = True) -> DataFrame:
    """The Naive Bayes parameters as a table, one row per (label, bucket) seen in training.

    Term counts are summed per bucket with a map-side partial aggregation, so
    the shuffle carries at most one row per bucket and task before the merge.
    Each bucket seen in either class gets a row for both labels.
    """
    lines_per_label = require_both_labels(lines) if check_labels else \
        {r[0]: r[1] for r in lines.groupBy(LABEL).count().collect()}
    hashed = hashed_lines(lines.select(TEXT, LABEL), num_features=num_features)
    entries = hashed.select(LABEL, F.explode(F.arrays_zip("buckets", "counts")).alias("e"))
    per_bucket = (entries.groupBy(F.col("e.buckets").alias("bucket"))
                  .agg(F.sum(F.when(F.col(LABEL) == 0.0, F.col("e.counts")).otherwise(0.0)).alias("t0"),
                       F.sum(F.when(F.col(LABEL) == 1.0, F.col("e.counts")).otherwise(0.0)).alias("t1")))
    n0, n1 = float(lines_per_label.get(0.0, 0)), float(lines_per_label.get(1.0, 0))
    n = float(sum(lines_per_label.values()))
    totals = per_bucket.agg(F.struct(F.sum("t0").alias("t0"), F.sum("t1").alias("t1"))).scalar()
    tot0, tot1 = totals.getField("t0"), totals.getField("t1")
    long_form = per_bucket.select(
        "bucket",
        F.explode(F.array(
            F.struct(F.lit(0.0).alias("label"), F.col("t0").alias("t")),
            F.struct(F.lit(1.0).alias("label"), F.col("t1").alias("t")))).alias("c"))
    v = float(num_features)
    a = float(smoothing)
    is_neg = F.col("c.label") == 0.0
    t_c = F.when(is_neg, tot0).otherwise(tot1)
    n_c = F.when(is_neg, F.lit(n0)).otherwise(F.lit(n1))
    return long_form.select(
        F.col("c.label").alias("label"),
        F.col("bucket").cast("int"),
        F.col("c.t").cast("long").alias("term_count"),
        F.log((F.col("c.t") + a) / (t_c + v * a)).alias("log_prob"),
        F.log((n_c + a) / (n + 2.0 * a)).alias("log_prior"),
    )


def tfidf(lines: DataFrame, text_col: str = TEXT, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Term counts of each line weighted by IDF fitted on the same lines.

    ``idf_j = ln((N + 1) / (df_j + 1))``; weights are count x idf, not normalised,
    and a bucket present in every line keeps its (zero) entry.
    """
    model = Pipeline(stages=[tokenizer(text_col, "_words"),
                             hashing_tf("_words", "_tf", num_features),
                             IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=0)]).fit(lines)
    out = model.transform(lines)
    entries = sparse_entries(F.col("_tfidf"))
    return (out.withColumn("buckets", entries.getField("indices"))
            .withColumn("weights", entries.getField("values"))
            .drop("_words", "_tf", "_tfidf"))

