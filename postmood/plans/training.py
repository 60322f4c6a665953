"""Corpus, training and model-quality jobs over the review corpus table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import term_counts, token_bucket, tokenize
from postmood.operators.classifier import (MissingLabelError, fit_from_statistics, fit_sentiment_model,
                                           load_model, model_parameters, require_both_labels, save_model,
                                           score, sufficient_statistics, tfidf)
from postmood.operators.evaluation import accuracy, accuracy_by_fold, confusion_counts
from postmood.operators.splits import (FOLDS, assign_folds, file_level_split, train_test_split)
from postmood.operators.posts import normalize_status
from postmood.plans.common import archive_clock, sentiment_model, tracked_keywords, training_lines
from postmood.session import path_exists, scratch_path
from postmood.sources import tables
from postmood.sources.corpus import POSITIVE_DIR, corpus_files, corpus_lines, split_lines, union_labeled

#: Smoothing values compared by the smoothing selection job.
SMOOTHING_GRID = (0.25, 0.5, 1.0, 2.0, 4.0)


# --- corpus ---------------------------------------------------------------

def corpus_files_job(spark: SparkSession, tables_dir: str, directory: str = POSITIVE_DIR) -> DataFrame:
    """Files directly inside one corpus directory with their whole text."""
    return corpus_files(tables.review_files(spark, tables_dir), directory)


def corpus_lines_job(spark: SparkSession, tables_dir: str, directory: str = POSITIVE_DIR,
                     label: float = 1.0) -> DataFrame:
    """Labelled lines of one corpus directory."""
    return corpus_lines(tables.review_files(spark, tables_dir), directory, label)


def union_labeled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative lines as one labelled training set."""
    return training_lines(spark, tables_dir)


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled line assigned to 'train' (about 70%) or 'test'."""
    return train_test_split(training_lines(spark, tables_dir)).select("path", "line_no", "label", "split")


def file_level_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split that keeps all lines of one review file on the same side."""
    return file_level_split(training_lines(spark, tables_dir)).select("path", "line_no", "label", "split")


def _blank(line):
    """A line with no character other than the space."""
    return line.rlike(r"\A *\z")


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, blank and punctuation-only lines per corpus directory.

    Lines are counted with array functions on each file's line array, so no
    per-line rows are materialised before the per-directory aggregate.
    """
    files = tables.review_files(spark, tables_dir)
    lines = split_lines()
    per_file = files.select(
        "directory",
        (F.col("content") == "").alias("empty"),
        F.contains(F.col("content"), F.lit("\r")).alias("crlf"),
        F.size(lines).alias("n_lines"),
        F.size(F.filter(lines, _blank)).alias("n_blank"),
        F.size(F.filter(lines, lambda s: ~_blank(s) & ~s.rlike(r"[\p{L}\p{N}]"))).alias("n_punct"),
    )
    return per_file.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_files"),
        F.sum("n_lines").cast("long").alias("lines"),
        F.sum("n_blank").cast("long").alias("blank_lines"),
        F.sum("n_punct").cast("long").alias("punct_lines"),
        F.count(F.when(F.col("crlf"), 1)).alias("crlf_files"),
    )


def duplicate_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct files with byte-identical, non-empty content.

    Files are matched on a content digest (an equi-join on a 32-byte key), then
    the contents are compared to rule out digest collisions.
    """
    files = (tables.review_files(spark, tables_dir).where(F.col("content") != "")
             .select("path", "directory", "content", F.sha2(F.col("content"), 256).alias("digest")))
    a = files.select(*[F.col(c).alias(f"{c}_a") for c in files.columns])
    b = files.select(*[F.col(c).alias(f"{c}_b") for c in files.columns])
    pairs = a.join(b, (F.col("digest_a") == F.col("digest_b")) & (F.col("path_a") < F.col("path_b"))
                   & (F.col("content_a") == F.col("content_b")))
    label_a = F.substring(F.col("directory_a"), 1, 3)
    label_b = F.substring(F.col("directory_b"), 1, 3)
    same = label_a.isin("pos", "neg") & (label_a == label_b)
    return pairs.select("path_a", "path_b", same.alias("same_label"))


# --- model fitting and scoring ---------------------------------------------

def nb_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes parameters (term counts, log probabilities, log priors) of all corpus lines."""
    return model_parameters(training_lines(spark, tables_dir))


def tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of the corpus lines weighted by IDF fitted on them."""
    return tfidf(training_lines(spark, tables_dir)).select("path", "line_no", "buckets", "weights")


def scored_statuses(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Every status with text, scored by the corpus model."""
    model = sentiment_model(spark, tables_dir) if model is None else model
    statuses = tables.statuses(spark, tables_dir).where(F.col("text").isNotNull())
    scored = score(model, statuses.select("id", "received_at", "text"), "text")
    return scored.select("id", "received_at", "raw_0", "raw_1", "p_1", "predict", "proba")


def nb_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class log-scores, positive probability and predicted class of every status text."""
    return scored_statuses(spark, tables_dir)


def model_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score every status text with a saved-and-reloaded copy of the corpus model.

    The model is saved (replacing whatever is at ``path``) and read back
    through a separate SQL session, as another job would load it.
    """
    path = path or scratch_path(spark, "model")
    save_model(sentiment_model(spark, tables_dir), path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    return scored_statuses(spark, tables_dir, model=loaded)


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case whitespace tokens of every status text."""
    statuses = tables.statuses(spark, tables_dir).where(F.col("text").isNotNull())
    return tokenize(statuses.select("id", "received_at", "text"), "text").select("id", "received_at", "tokens")


def hashing_tf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts (ascending buckets, counts) of every status text."""
    tokens = tokenize_job(spark, tables_dir)
    return term_counts(tokens).select("id", "received_at", F.col("buckets").cast("array<int>"),
                                      F.col("counts").cast("array<double>"))


# --- training and evaluation -----------------------------------------------

@dataclass
class TrainingRun:
    """Outcome of one training run: per-line results, held-out accuracy, model location."""
    lines: DataFrame
    accuracy: DataFrame
    model_path: str
    model: PipelineModel


def run_training(spark: SparkSession, tables_dir: str | None, model_path: str | None = None,
                 mode: str = "key", corpus: DataFrame | None = None) -> TrainingRun:
    """Split the corpus 70/30, fit on the train lines, score the test lines, save the model.

    The corpus is the ``review_files`` table of ``tables_dir``, or ``corpus``
    in the same layout (for example :func:`postmood.sources.corpus.read_corpus`
    over text files on disk).  The held-out accuracy is written beside the model,
    at the model's path with ``-accuracy`` added.  Fails with :class:`MissingLabelError`, writing no
    model, when the corpus is empty or a label has no train line.
    """
    lines = training_lines(spark, tables_dir) if corpus is None else union_labeled(corpus)
    # The split lines feed the label check, the fit, the scoring and the report.
    split = train_test_split(lines, mode=mode).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    require_both_labels(train)
    model = fit_sentiment_model(train, check_labels=False)
    test = split.where(F.col("split") == "test")
    scored = score(model, test).select("path", "line_no", "label", "split",
                                       F.col("predict").alias("prediction"))
    result = (train.select("path", "line_no", "label", "split",
                           F.lit(None).cast("double").alias("prediction"))
              .unionByName(scored))
    model_path = model_path or scratch_path(spark, "model")
    save_model(model, model_path)
    held_out = accuracy(result)
    report = f"{model_path.rstrip('/')}-accuracy"
    held_out.write.mode("overwrite").json(report)
    split.unpersist()
    return TrainingRun(result, spark.read.schema(held_out.schema).json(report), model_path, model)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line split and held-out predictions of a model fitted on 70% of the corpus."""
    return run_training(spark, tables_dir).lines


def accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the 70/30 training run."""
    return run_training(spark, tables_dir).accuracy


def confusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out confusion counts of the 70/30 training run."""
    return confusion_counts(run_training(spark, tables_dir).lines)


def load_or_train_model(spark: SparkSession, tables_dir: str, model_path: str) -> PipelineModel:
    """Load the saved model; train and save one first only when the path is absent.

    A present but unreadable model raises; it is never silently replaced.
    """
    if not path_exists(spark, model_path):
        run_training(spark, tables_dir, model_path=model_path)
    return load_model(model_path)


def load_or_train(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Usable posts of all languages scored with the saved (or newly trained) model."""
    model_path = model_path or scratch_path(spark, "saved-model")
    model = load_or_train_model(spark, tables_dir, model_path)
    statuses = tables.statuses(spark, tables_dir)
    clock = archive_clock(tables.statuses(spark, tables_dir))
    posts = normalize_status(statuses, tracked_keywords(spark, tables_dir), clock)
    scored = score(model, posts)
    return scored.select(*posts.columns, "proba", "predict")


def cross_validated_predictions(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """Predictions of each line by a model fitted on the other folds (files as folds)."""
    # Every fold's fit and scoring reads the same lines: keep them once.
    lines = assign_folds(training_lines(spark, tables_dir), folds).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for k in range(folds):
        rest = lines.where(F.col("fold") != k)
        try:
            require_both_labels(rest)
        except MissingLabelError as err:
            raise MissingLabelError(f"fold {k}: the other folds lack a label: {err}") from err
        model = fit_sentiment_model(rest, check_labels=False)
        held = lines.where(F.col("fold") == k)
        parts.append(score(model, held).select("path", "line_no", "fold", "label",
                                               F.col("predict").alias("prediction")))
    lines.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold cross-validated predictions.

    They are written to ``output`` (a fresh folder under the checkpoint root by
    default) as ``predictions``, with the accuracy per fold and overall beside
    them as ``accuracy``.
    """
    output = output or scratch_path(spark, "cross-validation")
    predictions = cross_validated_predictions(spark, tables_dir)
    predictions.write.mode("overwrite").parquet(f"{output}/predictions")
    written = spark.read.schema(predictions.schema).parquet(f"{output}/predictions")
    accuracy_by_fold(written).write.mode("overwrite").json(f"{output}/accuracy")
    return written


def smoothing_selection(spark: SparkSession, tables_dir: str, grid: tuple[float, ...] = SMOOTHING_GRID,
                        model_path: str | None = None) -> DataFrame:
    """Held-out accuracy of each smoothing value on the 70/30 split; the best is marked.

    The chosen value (highest accuracy, the smaller value on a tie) is refitted
    on all lines and saved at ``model_path`` (under the checkpoint root by default).
    """
    rows = []
    lines = training_lines(spark, tables_dir)
    split = train_test_split(lines).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    require_both_labels(train)
    # The term sums do not depend on the smoothing: compute them once, fit per value.
    statistics = sufficient_statistics(train)
    for a in grid:
        model = fit_from_statistics(statistics, smoothing=a)
        scored = score(model, test).select("label", F.col("predict").alias("prediction"),
                                           F.lit("test").alias("split"))
        metrics = accuracy(scored).first()
        rows.append((float(a), int(metrics["test_rows"]), int(metrics["correct"]), metrics["accuracy"]))
    split.unpersist()
    best = max(rows, key=lambda r: (r[3] if r[3] is not None else -1.0, -r[0]))
    save_model(fit_sentiment_model(lines, smoothing=best[0]), model_path or scratch_path(spark, "selected-model"))
    data = [(a, n, c, acc, a == best[0]) for a, n, c, acc in rows]
    return spark.createDataFrame(
        data, "smoothing double, test_rows bigint, correct bigint, accuracy double, chosen boolean")


# --- vocabulary views -------------------------------------------------------

def informative_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus tokens with their class counts and the model's positive-minus-negative weight."""
    lines = training_lines(spark, tables_dir)
    tokens = tokenize(lines, "sentence").select("label", F.explode("tokens").alias("token"))
    counts = (tokens.where(F.col("token") != "")
              .groupBy("token")
              .agg(F.count(F.when(F.col("label") == 1.0, 1)).alias("pos_count"),
                   F.count(F.when(F.col("label") == 0.0, 1)).alias("neg_count")))
    with_bucket = token_bucket(counts)
    params = model_parameters(lines)
    weights = (params.groupBy("bucket")
               .agg((F.sum(F.when(F.col("label") == 1.0, F.col("log_prob")))
                     - F.sum(F.when(F.col("label") == 0.0, F.col("log_prob")))).alias("weight")))
    return (with_bucket.join(weights, "bucket", "left")
            .select("token", F.col("bucket").cast("int"), "pos_count", "neg_count", "weight"))


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets reached by two or more distinct tokens of the corpus and the statuses."""
    lines = training_lines(spark, tables_dir).select(F.col("sentence").alias("text"))
    texts = tables.statuses(spark, tables_dir).where(F.col("text").isNotNull()).select("text")
    vocab = (tokenize(lines.unionByName(texts), "text")
             .select(F.explode("tokens").alias("token")).distinct())
    buckets = token_bucket(vocab)
    return (buckets.groupBy("bucket")
            .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens"))
            .where(F.col("n_tokens") >= 2)
            .select(F.col("bucket").cast("int"), "tokens", F.col("n_tokens").cast("int")))



# --- reference SQL (DuckDB, tables as views under their names) --------------

#: Lines of each corpus file: one final break removed, split at LF or CRLF.
_CORPUS_LINES_CTE = """
files AS (
  SELECT path, directory, regexp_split_to_array(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') AS lines
  FROM review_files WHERE content <> ''),
lines AS (
  SELECT path, directory, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS sentence
  FROM (SELECT path, directory, lines, unnest(generate_series(1, len(lines))) AS i FROM files))
"""

CORPUS_FILES_SQL = """
SELECT path, file_name, content FROM review_files WHERE directory = 'pos'
"""

CORPUS_LINES_SQL = "WITH " + _CORPUS_LINES_CTE + """
SELECT path, line_no, sentence, 1.0::DOUBLE AS label FROM lines WHERE directory = 'pos'
"""

UNION_LABELED_SQL = "WITH " + _CORPUS_LINES_CTE + """
SELECT path, line_no, sentence, CASE WHEN directory = 'pos' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM lines WHERE directory IN ('pos', 'neg')
"""

CORPUS_STATS_SQL = """
WITH f AS (
  SELECT directory, content = '' AS empty, contains(content, chr(13)) AS crlf,
         CASE WHEN content = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') END AS lines
  FROM review_files)
SELECT directory, count(*) AS files, count(*) FILTER (WHERE empty) AS empty_files,
       sum(len(lines))::BIGINT AS lines,
       sum(len(list_filter(lines, lambda s: regexp_full_match(s, ' *'))))::BIGINT AS blank_lines,
       sum(len(list_filter(lines, lambda s: NOT regexp_full_match(s, ' *')
                                           AND NOT regexp_matches(s, '[\\p{L}\\p{N}]'))))::BIGINT AS punct_lines,
       count(*) FILTER (WHERE crlf) AS crlf_files
FROM f GROUP BY directory
"""

DUPLICATE_CORPUS_FILES_SQL = """
SELECT a.path AS path_a, b.path AS path_b,
       (left(a.directory, 3) IN ('pos', 'neg') AND left(a.directory, 3) = left(b.directory, 3)) AS same_label
FROM review_files a JOIN review_files b
  ON a.content = b.content AND a.path < b.path
WHERE a.content <> ''
"""


def _tokens_sql(text: str) -> str:
    """DuckDB expression: the classifier's tokens of a text column."""
    stripped = f"regexp_replace(lower({text}), '[ \\t\\n\\x0B\\f\\r]+$', '')"
    return (f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE regexp_split_to_array({stripped}, '[ \\t\\n\\x0B\\f\\r]') END")


#: Hashed bucket of every token of ``vocab(token)``: MurmurHash3 x86 32-bit of
#: the UTF-8 bytes with seed 42, modulo 262,144, in 64-bit unsigned arithmetic.
BUCKETS_CTE = """
hx AS (SELECT token, hex(encode(token)) || '00000000' AS h, octet_length(encode(token)) AS n FROM vocab),
words AS (
  SELECT token, n,
    list_transform(generate_series(0, n // 4 - 1), lambda i:
      ('0x' || substr(h, 8*i+7, 2) || substr(h, 8*i+5, 2) || substr(h, 8*i+3, 2) || substr(h, 8*i+1, 2))::UBIGINT) AS ws,
    ('0x' || substr(h, 8*(n//4)+7, 2) || substr(h, 8*(n//4)+5, 2) || substr(h, 8*(n//4)+3, 2)
          || substr(h, 8*(n//4)+1, 2))::UBIGINT AS tail
  FROM hx),
mixed AS (
  SELECT token, n,
    list_transform(ws, lambda k: (((((k * 3432918353) % 4294967296) * 32768) % 4294967296
                                   + ((k * 3432918353) % 4294967296) // 131072) * 461845907) % 4294967296) AS ks,
    (((((tail * 3432918353) % 4294967296) * 32768) % 4294967296
      + ((tail * 3432918353) % 4294967296) // 131072) * 461845907) % 4294967296 AS kt
  FROM words),
folded AS (
  SELECT token, n, kt,
    list_reduce(ks, lambda acc, k: ((((xor(acc, k) * 8192) % 4294967296 + xor(acc, k) // 524288) * 5)
                                    + 3864292196) % 4294967296, 42::UBIGINT) AS h1
  FROM mixed),
fin AS (SELECT token, xor(xor(h1, kt), n::UBIGINT) AS h FROM folded),
fin1 AS (SELECT token, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM fin),
fin2 AS (SELECT token, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM fin1),
buckets AS (SELECT token, CAST(xor(h, h >> 16) % 262144 AS INTEGER) AS bucket FROM fin2)
"""

#: Training lines of the full pos/neg directories with their tokens.
TRAIN_TOKENS_CTE = _CORPUS_LINES_CTE + f""",
train AS (
  SELECT path, line_no, sentence, CAST(CASE WHEN directory = 'pos' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
  FROM lines WHERE directory IN ('pos', 'neg')),
train_tok AS (SELECT label, unnest({_tokens_sql('sentence')}) AS token FROM train)
"""

#: Naive Bayes parameters: per (label, bucket) counts, class totals and priors.
MODEL_CTE = """
t_cj AS (SELECT label, bucket, count(*) AS t FROM train_tok JOIN buckets USING (token) GROUP BY label, bucket),
t_c AS (SELECT c.label, coalesce(sum(t_cj.t), 0) AS tc
        FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label) LEFT JOIN t_cj ON t_cj.label = c.label GROUP BY c.label),
n_all AS (SELECT count(*) AS n FROM train),
prior AS (SELECT c.label, ln((count(train.label) + 1.0) / (any_value(n_all.n) + 2.0)) AS lp
          FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label) LEFT JOIN train ON train.label = c.label, n_all
          GROUP BY c.label)
"""

NB_TRAIN_SQL = "WITH " + TRAIN_TOKENS_CTE + """,
vocab AS (SELECT DISTINCT token FROM train_tok),
""" + BUCKETS_CTE + "," + MODEL_CTE + """,
seen AS (SELECT DISTINCT bucket FROM t_cj)
SELECT c.label, s.bucket, CAST(coalesce(t_cj.t, 0) AS BIGINT) AS term_count,
       ln((coalesce(t_cj.t, 0) + 1.0) / (t_c.tc + 262144.0)) AS log_prob, prior.lp AS log_prior
FROM seen s CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label)
LEFT JOIN t_cj ON t_cj.bucket = s.bucket AND t_cj.label = c.label
JOIN t_c ON t_c.label = c.label JOIN prior ON prior.label = c.label
"""

#: Scores of every status with text: ``rows(rid, id, received_at, text)`` -> ``scores``.
SCORES_CTE = f"""
rows_tok AS (SELECT rid, unnest({_tokens_sql('text')}) AS token FROM rows),
vocab AS (SELECT DISTINCT token FROM train_tok UNION SELECT DISTINCT token FROM rows_tok),
""" + BUCKETS_CTE + "," + MODEL_CTE + """,
theta AS (SELECT b.bucket, t_c.label, ln((coalesce(t_cj.t, 0) + 1.0) / (t_c.tc + 262144.0)) AS lp
          FROM (SELECT DISTINCT bucket FROM buckets) b CROSS JOIN t_c
          LEFT JOIN t_cj ON t_cj.bucket = b.bucket AND t_cj.label = t_c.label),
sums AS (SELECT rt.rid, sum(th.lp) FILTER (WHERE th.label = 0.0) AS s0, sum(th.lp) FILTER (WHERE th.label = 1.0) AS s1
         FROM rows_tok rt JOIN buckets USING (token) JOIN theta th ON th.bucket = buckets.bucket
         GROUP BY rt.rid),
raw AS (SELECT r.*, (SELECT lp FROM prior WHERE label = 0.0) + coalesce(sums.s0, 0) AS raw_0,
               (SELECT lp FROM prior WHERE label = 1.0) + coalesce(sums.s1, 0) AS raw_1
        FROM rows r LEFT JOIN sums ON sums.rid = r.rid),
scores AS (SELECT *, 1.0 / (1.0 + exp(raw_0 - raw_1)) AS p_1,
                  CAST(CASE WHEN raw_1 - raw_0 > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS predict,
                  greatest(1.0 / (1.0 + exp(raw_0 - raw_1)), 1.0 - 1.0 / (1.0 + exp(raw_0 - raw_1))) AS proba
           FROM raw)
"""

NB_SCORE_SQL = "WITH " + TRAIN_TOKENS_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, id, received_at, text FROM statuses WHERE text IS NOT NULL),
""" + SCORES_CTE + """
SELECT id, received_at, raw_0, raw_1, p_1, predict, proba FROM scores
"""

TOKENIZE_SQL = f"""
SELECT id, received_at, {_tokens_sql('text')} AS tokens FROM statuses WHERE text IS NOT NULL
"""

HASHING_TF_SQL = "WITH " + TRAIN_TOKENS_CTE + f""",
rows AS (SELECT row_number() OVER () AS rid, id, received_at, text FROM statuses WHERE text IS NOT NULL),
rows_tok AS (SELECT rid, unnest({_tokens_sql('text')}) AS token FROM rows),
vocab AS (SELECT DISTINCT token FROM rows_tok),
""" + BUCKETS_CTE + """,
counts AS (SELECT rid, bucket, count(*) AS c FROM rows_tok JOIN buckets USING (token) GROUP BY rid, bucket),
per_row AS (SELECT rid, list(bucket ORDER BY bucket) AS buckets, list(CAST(c AS DOUBLE) ORDER BY bucket) AS counts
            FROM counts GROUP BY rid)
SELECT r.id, r.received_at, coalesce(p.buckets, CAST([] AS INTEGER[])) AS buckets,
       coalesce(p.counts, CAST([] AS DOUBLE[])) AS counts
FROM rows r LEFT JOIN per_row p ON p.rid = r.rid
"""

HASH_COLLISIONS_SQL = "WITH " + TRAIN_TOKENS_CTE + f""",
vocab AS (SELECT DISTINCT token FROM train_tok
          UNION SELECT DISTINCT unnest({_tokens_sql('text')}) AS token FROM statuses WHERE text IS NOT NULL),
""" + BUCKETS_CTE + """
SELECT bucket, list_sort(list(token)) AS tokens, CAST(count(*) AS INTEGER) AS n_tokens
FROM buckets GROUP BY bucket HAVING count(*) >= 2
"""

INFORMATIVE_TOKENS_SQL = "WITH " + TRAIN_TOKENS_CTE + """,
vocab AS (SELECT DISTINCT token FROM train_tok),
""" + BUCKETS_CTE + "," + MODEL_CTE + """,
theta AS (SELECT t_cj_all.bucket, t_c.label, ln((coalesce(t_cj.t, 0) + 1.0) / (t_c.tc + 262144.0)) AS lp
          FROM (SELECT DISTINCT bucket FROM buckets) t_cj_all CROSS JOIN t_c
          LEFT JOIN t_cj ON t_cj.bucket = t_cj_all.bucket AND t_cj.label = t_c.label),
w AS (SELECT bucket, sum(lp) FILTER (WHERE label = 1.0) - sum(lp) FILTER (WHERE label = 0.0) AS weight
      FROM theta GROUP BY bucket),
tc AS (SELECT token, count(*) FILTER (WHERE label = 1.0) AS pos_count,
              count(*) FILTER (WHERE label = 0.0) AS neg_count
       FROM train_tok WHERE token <> '' GROUP BY token)
SELECT tc.token, b.bucket, tc.pos_count, tc.neg_count, w.weight
FROM tc JOIN buckets b USING (token) JOIN w ON w.bucket = b.bucket
"""

TFIDF_SQL = "WITH " + TRAIN_TOKENS_CTE.replace(
    "train_tok AS (SELECT label, unnest(", "train_tok AS (SELECT path, line_no, label, unnest(") + """,
vocab AS (SELECT DISTINCT token FROM train_tok),
""" + BUCKETS_CTE + """,
counts AS (SELECT path, line_no, bucket, count(*) AS c FROM train_tok JOIN buckets USING (token)
           GROUP BY path, line_no, bucket),
df AS (SELECT bucket, count(*) AS d FROM counts GROUP BY bucket),
n_all AS (SELECT count(*) AS n FROM train),
weighted AS (SELECT c.path, c.line_no, c.bucket, c.c * ln((n_all.n + 1.0) / (df.d + 1.0)) AS w
             FROM counts c JOIN df USING (bucket), n_all),
per_line AS (SELECT path, line_no, list(bucket ORDER BY bucket) AS buckets, list(w ORDER BY bucket) AS weights
             FROM weighted GROUP BY path, line_no)
SELECT t.path, t.line_no, coalesce(p.buckets, CAST([] AS INTEGER[])) AS buckets,
       coalesce(p.weights, CAST([] AS DOUBLE[])) AS weights
FROM train t LEFT JOIN per_line p ON p.path = t.path AND p.line_no = t.line_no
"""

#: Uniform value in [0, 1) of a key text: the first 52 bits of its MD5.
_UNIT_OF_KEY = "CAST(('0x' || substr(md5({key}), 1, 13))::BIGINT AS DOUBLE) / CAST(4503599627370496 AS DOUBLE)"
_LINE_KEY = "path || '|' || CAST(line_no AS VARCHAR) || '|1234'"
_FILE_KEY = "path || '|1234'"

#: Corpus lines of pos/neg with their label and their side of the 70/30 split.
LABELLED_SPLIT_CTE = _CORPUS_LINES_CTE + f""",
labelled AS (
  SELECT path, line_no, sentence, CAST(CASE WHEN directory = 'pos' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
         CASE WHEN {_UNIT_OF_KEY.format(key=_LINE_KEY)} < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM lines WHERE directory IN ('pos', 'neg')),
train AS (SELECT path, line_no, sentence, label FROM labelled WHERE split = 'train'),
train_tok AS (SELECT label, unnest({_tokens_sql('sentence')}) AS token FROM train)
"""

TRAIN_TEST_SPLIT_SQL = "WITH " + LABELLED_SPLIT_CTE + """
SELECT path, line_no, label, split FROM labelled
"""

FILE_LEVEL_SPLIT_SQL = "WITH " + _CORPUS_LINES_CTE + f"""
SELECT path, line_no, CAST(CASE WHEN directory = 'pos' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       CASE WHEN {_UNIT_OF_KEY.format(key=_FILE_KEY)} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM lines WHERE directory IN ('pos', 'neg')
"""

#: Held-out lines scored by the model fitted on the train lines: ``evaluated``.
_EVALUATED_CTE = "WITH " + LABELLED_SPLIT_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, path, line_no, label, sentence AS text
         FROM labelled WHERE split = 'test'),
""" + SCORES_CTE + """,
evaluated AS (
  SELECT path, line_no, label, 'test' AS split, predict AS prediction FROM scores
  UNION ALL
  SELECT path, line_no, label, 'train' AS split, CAST(NULL AS DOUBLE) AS prediction FROM train)
"""

TRAIN_AND_EVALUATE_SQL = _EVALUATED_CTE + """
SELECT path, line_no, label, split, prediction FROM evaluated
"""

ACCURACY_SQL = _EVALUATED_CTE + """
SELECT count(*) AS test_rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) END
         AS accuracy
FROM evaluated WHERE split = 'test'
"""

CONFUSION_COUNTS_SQL = _EVALUATED_CTE + """
SELECT g.label, g.prediction, count(e.path) AS rows
FROM (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) g(label, prediction)
LEFT JOIN (SELECT * FROM evaluated WHERE split = 'test') e ON e.label = g.label AND e.prediction = g.prediction
GROUP BY g.label, g.prediction
"""

#: Usable posts of all languages scored by the model of the 70/30 training run.
LOAD_OR_TRAIN_SQL = "WITH " + LABELLED_SPLIT_CTE + """,
cfg AS (
  SELECT CASE WHEN keywords = '' THEN ['']
              WHEN regexp_replace(keywords, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(keywords, ',+$', ''), ',') END AS k
  FROM tracking_config WHERE config_id = 1),
clk AS (SELECT strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS c FROM statuses),
rows AS (
  SELECT row_number() OVER () AS rid, s.id, s."user".name AS "user", s.text, s.lang,
         coalesce(s.place.country, 'non') AS country, s.retweet_count AS retweetCount,
         s.retweeted_status IS NOT NULL AS isRetweet,
         list_filter(cfg.k, lambda x: contains(s.text, x))[1] AS keySearch
  FROM statuses s, cfg
  WHERE s.text IS NOT NULL AND s."user" IS NOT NULL AND s.retweet_count IS NOT NULL
    AND len(list_filter(cfg.k, lambda x: contains(s.text, x))) > 0),
""" + SCORES_CTE + """
SELECT id, "user", text AS sentence, country, lang, retweetCount, isRetweet, clk.c AS eventDate, keySearch,
       proba, predict
FROM scores, clk
"""

#: Each line predicted by the model fitted on the other four folds (files as folds).
CROSS_VALIDATED_ACCURACY_SQL = "WITH " + _CORPUS_LINES_CTE + f""",
labelled AS (
  SELECT path, line_no, sentence, CAST(CASE WHEN directory = 'pos' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
         CAST(floor({_UNIT_OF_KEY.format(key="path || '|1235'")} * 5) AS INTEGER) AS fold
  FROM lines WHERE directory IN ('pos', 'neg')),
folds AS (SELECT CAST(range AS INTEGER) AS k FROM range(5)),
tok AS (SELECT path, line_no, fold, label, unnest({_tokens_sql('sentence')}) AS token FROM labelled),
vocab AS (SELECT DISTINCT token FROM tok),
""" + BUCKETS_CTE + """,
occ AS (SELECT t.path, t.line_no, t.fold, t.label, b.bucket FROM tok t JOIN buckets b USING (token)),
t_kcj AS (SELECT f.k, o.label, o.bucket, count(*) AS t FROM occ o JOIN folds f ON o.fold <> f.k
          GROUP BY f.k, o.label, o.bucket),
t_kc AS (SELECT f.k, c.label, coalesce(sum(t_kcj.t), 0) AS tc
         FROM folds f CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label)
         LEFT JOIN t_kcj ON t_kcj.k = f.k AND t_kcj.label = c.label GROUP BY f.k, c.label),
n_k AS (SELECT f.k, count(*) AS n, count(*) FILTER (WHERE l.label = 0.0) AS n0,
               count(*) FILTER (WHERE l.label = 1.0) AS n1
        FROM folds f JOIN labelled l ON l.fold <> f.k GROUP BY f.k),
sums AS (
  SELECT o.path, o.line_no,
         sum(ln((coalesce(t0.t, 0) + 1.0) / (c0.tc + 262144.0))) AS s0,
         sum(ln((coalesce(t1.t, 0) + 1.0) / (c1.tc + 262144.0))) AS s1
  FROM occ o
  JOIN t_kc c0 ON c0.k = o.fold AND c0.label = 0.0
  JOIN t_kc c1 ON c1.k = o.fold AND c1.label = 1.0
  LEFT JOIN t_kcj t0 ON t0.k = o.fold AND t0.label = 0.0 AND t0.bucket = o.bucket
  LEFT JOIN t_kcj t1 ON t1.k = o.fold AND t1.label = 1.0 AND t1.bucket = o.bucket
  GROUP BY o.path, o.line_no),
raw AS (
  SELECT l.path, l.line_no, l.fold, l.label,
         ln((n_k.n0 + 1.0) / (n_k.n + 2.0)) + coalesce(s.s0, 0) AS raw_0,
         ln((n_k.n1 + 1.0) / (n_k.n + 2.0)) + coalesce(s.s1, 0) AS raw_1
  FROM labelled l JOIN n_k ON n_k.k = l.fold
  LEFT JOIN sums s ON s.path = l.path AND s.line_no = l.line_no)
SELECT path, line_no, fold, label, CAST(CASE WHEN raw_1 - raw_0 > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction
FROM raw
"""
