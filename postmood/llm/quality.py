"""Quality of documents, learned from trusted good ones and unlabelled web text.

Only positive labels teach the classifier; the rest of its input is unlabelled.
It minimises the non-negative unbiased risk: the loss on unlabelled texts, less
what good ones among them add at the estimated class prior, never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm import textbytes
from postmood.llm.labels import fitting_sample, fold
from postmood.llm.tables import corpus_table

#: Documents that the classifier is fitted on, at most about as many.
POSITIVES, UNLABELLED = 4000, 8000
_BYTES = 129
_HIDDEN = 16


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of each ASCII byte and of all others, and how long, varied and repetitive the words are."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(rows * _BYTES + np.minimum(data, _BYTES - 1), minlength=n * _BYTES).reshape(n, _BYTES)
    size = np.maximum(np.diff(offsets), 1)[:, None]
    starts, ends, owner = textbytes.byte_runs(data > 32, offsets)
    words = textbytes.SpanHasher(data).spans(starts, ends)
    n_words = np.bincount(owner, minlength=n)
    order = np.lexsort((words, owner))
    again = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.bincount(owner[order][1:][again], minlength=n)
    in_a_row = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    some = np.maximum(n_words, 1)
    return np.column_stack((np.sqrt(counts / size), np.log1p(n_words), repeated / some, np.sqrt(in_a_row / some),
                            np.bincount(owner, ends - starts, n) / some / 10)).astype(np.float32)


@dataclass
class QualityModel:
    """Standardised features, one hidden layer, one score."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.tanh((features - self.mean) / self.spread @ first + bias) @ second + offset[0]

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512,
            rate: float = 0.005, decay: float = 1e-4, seed: int = 3) -> QualityModel:
        draw = np.random.default_rng(seed)
        n = positive.shape[1]
        layers = [draw.normal(0, n ** -0.5, (n, _HIDDEN)), np.zeros(_HIDDEN), draw.normal(0, 0.2, _HIDDEN), np.zeros(1)]
        model = cls(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01, [x.astype(np.float32) for x in layers])
        means, squares = [np.zeros_like(x) for x in model.layers], [np.zeros_like(x) for x in model.layers]
        for step in range(1, steps + 1):
            given = np.concatenate((positive[draw.integers(0, len(positive), batch)],
                                    unlabelled[draw.integers(0, len(unlabelled), batch)]))
            given = (given - model.mean) / model.spread
            hidden = np.tanh(given @ model.layers[0] + model.layers[1])
            chance = 1 / (1 + np.exp(-np.clip(hidden @ model.layers[2] + model.layers[3][0], -30, 30)))
            # Sigmoid loss: 1 - chance for a positive, chance for a negative.
            slope = chance * (1 - chance) / batch
            negative_risk = chance[batch:].mean() - prior * chance[:batch].mean()
            if negative_risk >= 0:
                slope[:batch] *= -2 * prior
            else:  # undo what drove the risk of negatives below zero
                slope[:batch] *= prior
                slope[batch:] *= -1
            into = slope[:, None] * model.layers[2] * (1 - hidden ** 2)
            gradients = [given.T @ into, into.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for part, gradient, mean, square in zip(model.layers, gradients, means, squares):
                gradient = gradient + decay * part
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                part -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return model


def class_prior(positive: np.ndarray, mixed: np.ndarray, miss: float = 0.1) -> float:
    """The largest share of positives that the scores of unlabelled texts allow, from held-out scores of both kinds.

    Above any threshold lie at least as many unlabelled texts as the positives among
    them.  So the share is at most the ratio of the two tails; the threshold with
    the least ratio decides, once sampling error (missed with chance ``miss``) is added.
    """
    limits = np.unique(positive)
    tails = [1 - np.searchsorted(np.sort(x), limits, "left") / len(x) for x in (positive, mixed)]
    error = sum(np.sqrt(np.log(4 / miss) / 2 / len(x)) for x in (positive, mixed))
    best = np.argmin((tails[1] + error) / tails[0])
    return float(np.clip(tails[1][best] / tails[0][best], 0.01, 0.99))


def _features(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample, gathered on the driver."""
    def read(batches):
        for batch in batches:
            for _, _, data, offsets in textbytes.slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in text_features(data, offsets)], pa.binary())], ["features"])

    rows = sorted(bytes(r[0]) for r in texts.mapInArrow(read, "features binary").collect())
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1 if rows else 0)


def fit_quality(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel | None:
    """A model from the keys labelled 1 and the texts; None without positives or texts.

    Other labels aren't used.  The class prior is estimated: models fitted on one half
    of the sampled texts rank the other half, and :func:`class_prior` reads it off the ranks.  Repeated rows count as often as they stand there.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull())
    chosen = fitting_sample(labels.where(F.col(label_col) == 1), label_col, key_col, POSITIVES).select(key_col).distinct()
    text = F.col(text_col).cast("string")
    positive = _features(docs.join(F.broadcast(chosen), key_col).select(text))  # about POSITIVES keys
    others = docs.select(key_col, text.alias("text"), F.lit(1).alias("any"))
    unlabelled = _features(fitting_sample(others, "any", key_col, UNLABELLED).select("text"))
    if not len(positive) or not len(unlabelled):
        return None
    prior = 0.5
    if min(len(positive), len(unlabelled)) > 1:
        draw = np.random.default_rng(5)
        positive, unlabelled = draw.permutation(positive), draw.permutation(unlabelled)
        for _ in range(2):  # a model fitted at a better prior tells positives better from the others
            found = []
            for half in (0, 1):
                model = QualityModel.fit(positive[half::2], unlabelled[half::2], prior)
                found.append(class_prior(model.logits(positive[1 - half::2]), model.logits(unlabelled[1 - half::2])))
            prior = float(np.mean(found))
    return QualityModel.fit(positive, unlabelled, prior)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """The document's own columns as the struct ``doc``, with ``score`` from 0 to 1; higher is better.

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """
    given = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([given.schema["doc"], T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        for batch in batches:
            scores = [np.empty(0)]
            for lo, hi, data, offsets in textbytes.slices(batch.column(1)):
                logits = shared.value.logits(text_features(data, offsets)) if shared.value else np.zeros(hi - lo)
                scores.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores), pa.float64())],
                                             ["doc", "score"])

    return given.mapInArrow(read, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the two thirds of labels that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(fold("doc_id", 3) != 1), labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc.doc_id", F.coalesce(fold("doc.doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
