"""Language of documents by a small convolutional network over bytes.

Filters of several widths slide over the embedded bytes of a window, each
filter's highest response is kept, and a softmax over the responses gives the
window's language.  A document's language is that of all its windows together,
so whole texts count.  The network is trained in numpy on windows of a bounded
sample of labelled documents.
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

#: Labelled documents of each language, and windows of each, that the network is fitted on.
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 1500, 3
WINDOW = 256
UNDETERMINED = "und"

_EMBEDDING, _WIDTHS, _FILTERS = 8, (2, 3, 4, 5), 10
_SPAN = max(_WIDTHS)
_MASK = np.concatenate([np.repeat(np.arange(_SPAN) < w, _EMBEDDING)[:, None].repeat(_FILTERS, 1) for w in _WIDTHS],
                       axis=1).astype(np.float32)


@dataclass
class ByteNetwork:
    """Embedding, filters (zero beyond their width), and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    doubt: float = 0.0  # by how much the undetermined class must lead, if there is one

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        n = _MASK.shape[1]
        return cls(languages, draw.normal(0, 0.5, (256, _EMBEDDING)).astype(np.float32),
                   draw.normal(0, 0.2, _MASK.shape).astype(np.float32) * _MASK, np.zeros(n, np.float32),
                   draw.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.embedding[windows]
        n = windows.shape[1] - _SPAN + 1
        return np.concatenate([embedded[:, k:k + n] for k in range(_SPAN)], axis=2)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of every language for each row of ``WINDOW`` bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for lo in range(0, len(windows), 64):
            responses = (self._patches(windows[lo:lo + 64]) @ self.filters).max(axis=1)
            scores = np.maximum(responses + self.filter_bias, 0) @ self.output + self.output_bias
            scores -= scores.max(axis=1, keepdims=True)
            out[lo:lo + 64] = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01,
            seed: int = 11) -> None:
        """Adam on the cross-entropy; only the position of each filter's highest response has a gradient."""
        draw = np.random.default_rng(seed)
        parts = [self.embedding, self.filters, self.filter_bias, self.output, self.output_bias]
        means, squares = [np.zeros_like(x) for x in parts], [np.zeros_like(x) for x in parts]
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(windows), batch)
            own = windows[rows].copy()
            short = draw.random(batch) < 0.3  # texts may end anywhere in a window
            own[short] *= np.arange(WINDOW) < draw.integers(16, WINDOW, short.sum())[:, None]
            patches = self._patches(own)
            responses = patches @ self.filters
            best = responses.argmax(axis=1)
            top = np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.filter_bias
            hidden = np.maximum(top, 0)
            scores = hidden @ self.output + self.output_bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(batch), labels[rows]] -= 1
            chance /= batch
            into = (chance @ self.output.T) * (top > 0)
            picked = patches[np.arange(batch)[:, None], best]
            to_patch = into[:, :, None] * self.filters.T
            embedding = np.zeros_like(self.embedding)
            for k in range(_SPAN):
                np.add.at(embedding, own[np.arange(batch)[:, None], best + k],
                          to_patch[:, :, k * _EMBEDDING:(k + 1) * _EMBEDDING])
            gradients = [embedding, np.einsum("bfp,bf->pf", picked, into) * _MASK, into.sum(axis=0),
                         hidden.T @ chance, chance.sum(axis=0)]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for part, gradient, mean, square in zip(parts, gradients, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                part -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of every row, the last one filled up with zeros, and their rows."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[rows] + number * WINDOW
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[at]
    return windows * (np.arange(WINDOW) < (offsets[rows + 1] - at)[:, None]), rows


def noise_windows(windows: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """Windows in no language: bytes of real ones in random order, random letters with and without spaces, other scripts."""
    draw = np.random.default_rng(seed)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    code = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    out = np.empty((count, WINDOW), np.uint8)
    for k in range(count):
        if k % 4 == 0:
            out[k] = draw.permutation(windows[draw.integers(len(windows))])
        elif k % 4 == 1:
            out[k] = np.where(draw.random(WINDOW) < draw.choice([0.0, 0.1, 0.2]), 32, draw.choice(letters, WINDOW))
        elif k % 4 == 2:
            out[k] = draw.choice(code, WINDOW)
        else:
            first = draw.choice([0x3B1, 0x430, 0x5D0, 0x627, 0x915, 0xE01, 0x3042, 0x4E00, 0xAC00])
            text = "".join(" " if x < 0.15 else chr(first + int(x * 25)) for x in draw.random(WINDOW))
            out[k] = np.frombuffer(text.encode()[:WINDOW], np.uint8)
    return out


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                  docs_per_language: int = DOCS_PER_LANGUAGE, reject: bool = False) -> ByteNetwork | None:
    """A network fitted on random windows of a sample of ``labelled``; None without any labelled text.

    With ``reject`` it also learns to tell texts in no known language, which are
    undetermined then.  They must look less like a language than all but one in
    a thousand labelled windows, whole or cut short.
    """
    sample = fitting_sample(labelled.where(F.col(text_col).isNotNull()), lang_col, key_col, docs_per_language)

    def read(batches):
        for batch in batches:
            draw = np.random.default_rng(5)
            for lo, _, data, offsets in textbytes.slices(batch.column(1)):
                windows, rows = text_windows(data, offsets)
                order = np.lexsort((draw.random(len(rows)), rows))
                first = np.searchsorted(rows, rows)
                order = np.sort(order[np.arange(len(rows)) - first < WINDOWS_PER_DOC])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[order] + lo)),
                     pa.array([w.tobytes() for w in windows[order]], pa.binary())], ["lang", "window"])

    rows = (sample.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
            .mapInArrow(read, "lang string, window binary").collect())
    if not rows:
        return None
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    windows = np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW)
    labels = np.array([languages.index(r["lang"]) for r in rows])
    if not reject:
        network = ByteNetwork.fresh(languages)
        network.fit(windows, labels)
        return network
    if UNDETERMINED not in languages:
        languages.append(UNDETERMINED)
    other = languages.index(UNDETERMINED)
    noise = noise_windows(windows, max(100, len(windows) // max(1, len(languages) - 1)))
    network = ByteNetwork.fresh(languages)
    network.fit(np.concatenate((windows, noise)), np.append(labels, np.full(len(noise), other)))
    known = windows[labels != other]
    if len(known):
        short = known * (np.arange(WINDOW) < np.random.default_rng(9).integers(8, WINDOW, len(known))[:, None])
        logs = network.log_probabilities(np.concatenate((known, short.astype(np.uint8))))
        network.doubt = max(0.0, float(np.quantile(logs[:, other] - np.delete(logs, other, 1).max(axis=1), 0.999)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """The document's own columns as the struct ``doc``, with ``language`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is undetermined with score 0, as is
    every text when there was nothing to learn from.
    """
    given = docs.select(F.struct(*docs.columns).alias("doc"), F.when(
        F.col(text_col).cast("string").rlike(r"\p{L}"), F.col(text_col).cast("string")).alias("text"))
    schema = T.StructType([given.schema["doc"], T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def read(batches):
        network = shared.value
        for batch in batches:
            names, scores = [], []
            for lo, hi, data, offsets in textbytes.slices(batch.column(1)):
                if network is None:
                    names += [UNDETERMINED] * (hi - lo)
                    scores += [0.0] * (hi - lo)
                    continue
                windows, rows = text_windows(data, offsets)
                logs = np.zeros((hi - lo, len(network.languages)))
                np.add.at(logs, rows, network.log_probabilities(windows))
                logs /= np.maximum(np.bincount(rows, minlength=hi - lo), 1)[:, None]
                if UNDETERMINED in network.languages and len(network.languages) > 1:
                    logs[:, network.languages.index(UNDETERMINED)] -= network.doubt
                best, empty = logs.argmax(axis=1), np.diff(offsets) == 0
                chances = np.exp(logs)
                names += [UNDETERMINED if e else network.languages[k] for k, e in zip(best, empty)]
                scores += np.where(empty, 0.0, chances.max(axis=1) / chances.sum(axis=1)).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc", "language", "score"])

    return given.mapInArrow(read, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from the three quarters that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc.doc_id", F.coalesce(fold("doc.doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")
