"""Toxic documents by a support vector machine over a subsequence string kernel.

Texts are read in spans of one or two words.  Two spans are alike if they share
subsequences of three letters, also with gaps, which weigh less the longer they
are.  So an insult is recognised with letters inserted, left out or in another
ending, and a phrase by the letters where its words meet.  Punctuation inside
words is dropped, and letters standing alone are joined, before spans are compared.

The machine is trained on spans of labelled sentences, with the Nyström method:
spans are described by their likeness to a few landmark spans.  As the kernel's
subsequences can be listed, the trained machine folds into one weight for each
subsequence, and whole texts are scored by looking these up.  A document is as
toxic as its worst span.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm import textbytes
from postmood.llm.labels import fitting_sample, fold
from postmood.llm.tables import corpus_table, keep_table

#: Labelled documents of each class that the machine is fitted on, and landmark spans.
DOCS_PER_CLASS, LANDMARKS = 4000, 500
#: Log-likelihood ratios from which spans are examples of toxic ones; labelled texts kept from training tell which is best.
EVIDENCE = (4.0, 8.0, 14.0)
#: Times that the machine is trained again with the spans of clean texts that it took for toxic ones.
CORRECTIONS = 3
#: Weight of one skipped letter.
GAP = 0.5
#: Offsets of the second and third letter from the first, and their weights.
_STEPS = [(a, b, GAP ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]
_DROPPED = 255


def _letter_codes() -> np.ndarray:
    """Six-bit codes: 0 white space, 1-26 letters of either case, 27 digits, 32-63 bytes beyond ASCII."""
    codes = np.full(256, _DROPPED, np.uint8)
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(1, 27)
    codes[0x30:0x3A] = 27
    codes[0x80:] = 32 + np.arange(0x80, 0x100) % 32
    return codes


_CODES = _letter_codes()


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes with one space before each word; starts, ends and rows of the words."""
    codes = np.insert(_CODES[data], offsets[:-1], 0)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    keep = codes != _DROPPED
    for _ in range(2):
        codes, rows = codes[keep], rows[keep]
        starts, ends, _ = textbytes.byte_runs(codes > 0, np.array([0, len(codes)]))
        single = ends - starts == 1
        joined = np.flatnonzero(single[1:] & single[:-1] & (rows[starts[1:]] == rows[starts[:-1]]))
        if not len(joined):
            break
        marks = np.zeros(len(codes) + 1, np.int32)
        np.add.at(marks, ends[joined], 1)
        np.add.at(marks, starts[joined + 1], -1)
        keep = np.cumsum(marks[:-1]) == 0
    rows, lengths = rows[starts], ends - starts
    solid = codes > 0
    ends = np.cumsum(lengths + 1)
    return codes[solid | np.append(solid[1:], False)], ends - lengths, ends, rows


def word_norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a span's vector of subsequences, with the space before it as first letter."""
    return np.sqrt(np.maximum(sum(w * w * np.maximum(lengths + 1 - b, 0) for _, b, w in _STEPS), 1e-9))


def subsequences(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, reach: np.ndarray):
    """(positions, last positions, subsequence numbers, weight) for every gap pattern.

    A subsequence starts in a word, or the space before it, and ends before the word's ``reach``.
    """
    room = np.zeros(len(codes), np.int64)
    lengths = ends - starts + 1
    inside = np.repeat(starts - 1 - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    room[inside] = np.repeat(reach, lengths) - inside
    wide = codes.astype(np.int32)
    for a, b, weight in _STEPS:
        at = np.flatnonzero(room > b)
        yield at, at + b, (wide[at] << 12) | (wide[at + a] << 6) | wide[at + b], weight


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of every subsequence
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Margin and letter codes of each text's most toxic span; -10 without words."""
        codes, starts, ends, rows = plain_words(data, offsets)
        out, spans = np.full(len(offsets) - 1, -10.0), [b""] * (len(offsets) - 1)
        if len(starts):
            paired = np.append(rows[1:] == rows[:-1], False)
            reach = np.where(paired, np.append(ends[1:], 0), ends)
            own, onward = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
            word_end = np.repeat(ends, ends - starts + 1)
            for at, last, numbers, weight in subsequences(codes, starts, ends, reach):
                found = weight * self.weights[numbers]
                onward[at] += found
                own[at] += found * (last < word_end[at])
            own, onward = np.add.reduceat(own, starts - 1), np.add.reduceat(onward, starts - 1)
            alone = own / word_norms(ends - starts) + self.bias
            pairs = np.where(paired, (onward + np.append(own[1:], 0)) / word_norms(reach - starts) + self.bias, -np.inf)
            margins = np.maximum(alone, pairs)
            order = np.lexsort((margins, rows))
            last = order[np.flatnonzero(np.diff(rows[order], append=-1))]
            out[rows[last]] = margins[last]
            for k in last.tolist():
                spans[rows[k]] = codes[starts[k]:(reach if pairs[k] > alone[k] else ends)[k]].tobytes()
        return out, spans

    def chances(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _vectors(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Span numbers, subsequence numbers and weights of all spans' normalised vectors."""
    offsets = np.cumsum([0, *map(len, spans)])
    codes = np.insert(np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], 0)
    starts = offsets[:-1] + np.arange(len(spans)) + 1
    ends = starts + np.diff(offsets)
    norms = word_norms(ends - starts)
    found = [(np.searchsorted(starts - 1, at, "right") - 1, numbers, weight)
             for at, _, numbers, weight in subsequences(codes, starts, ends, ends)]
    owner = np.concatenate([f[0] for f in found])
    values = np.concatenate([np.full(len(f[0]), f[2]) for f in found]) / norms[owner]
    return owner, np.concatenate([f[1] for f in found]), values.astype(np.float32)


def train_spans(insults: list[bytes], mistaken: list[bytes], common: list[bytes], landmarks: int = LANDMARKS, steps: int = 300,
                penalty: float = 1e-4, rate: float = 0.05) -> ToxicityModel:
    """Support vector machine on toxic spans against clean ones that resemble them and common ones, as letter codes.

    The three lists weigh the same; each has the most telling spans first.
    """
    others = mistaken + common
    chosen = insults[:landmarks // 2] + others[:landmarks - len(insults[:landmarks // 2])]
    owner, numbers, values = _vectors(chosen)
    known, places = np.unique(numbers, return_inverse=True)
    table = np.zeros((len(known) + 1, len(chosen)), np.float32)  # the last row is for all other subsequences
    np.add.at(table, (places, owner), values)
    place_of = np.full(1 << 18, len(known))
    place_of[known] = np.arange(len(known))
    words = insults + others
    likeness = np.zeros((len(words), len(chosen)), np.float32)
    for lo in range(0, len(words), 1000):
        owner, numbers, values = _vectors(words[lo:lo + 1000])
        order = np.argsort(owner, kind="stable")
        filled, first = np.unique(owner[order], return_index=True)
        likeness[lo + filled] = np.add.reduceat(table[place_of[numbers[order]]] * values[order, None], first)
    among = likeness[[*range(len(insults[:landmarks // 2])), *range(len(insults), len(insults) + len(chosen)
                                                                    - len(insults[:landmarks // 2]))]]
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    given = likeness @ root.astype(np.float32)
    sign = np.repeat([1.0, -1.0], [len(insults), len(others)])
    share = np.concatenate([np.full(len(x), 1 / len(x)) for x in (insults, mistaken, common) if x])
    weights, bias = np.zeros(given.shape[1]), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        wrong = (sign * (given @ weights.astype(np.float32) + bias) < 1) * sign * share
        gradient = np.append(penalty * weights - wrong.astype(np.float32) @ given, -wrong.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel((table @ (root @ weights)).astype(np.float32)[place_of], float(bias))


def span_counts(sentences: DataFrame) -> DataFrame:
    """(span, toxic, clean): how many of the (label, text) sentences of each kind have a span of one or two words."""
    def read(batches):
        for batch in batches:
            for lo, hi, data, offsets in textbytes.slices(batch.column(1)):
                codes, starts, ends, rows = plain_words(data, offsets)
                text, kinds = codes.tobytes(), batch.column(0).slice(lo, hi - lo).to_pylist()
                starts, ends, rows = starts.tolist(), ends.tolist(), rows.tolist()
                found = {(r, text[a:b]) for r, a, b in zip(rows, starts, ends) if b - a > 1}
                found.update((r, text[a:b]) for r, after, a, b in zip(rows, rows[1:], starts, ends[1:]) if r == after)
                counts = Counter((kinds[r], span) for r, span in found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[1] for k in counts], pa.binary()),
                     *(pa.array([n if k[0] == kind else 0 for k, n in counts.items()], pa.int64()) for kind in (1, 0))],
                    ["span", "toxic", "clean"])

    return (sentences.mapInArrow(read, "span binary, toxic long, clean long")
            .groupBy("span").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _missed(margins: np.ndarray, toxic: np.ndarray, edge: float) -> float:
    """Share of toxic texts up to the edge and of clean ones above it."""
    return float((margins[toxic] <= edge).mean() + (margins[~toxic] > edge).mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel | None:
    """A model from (key, label 0 or 1) and the texts; None unless both classes have texts with words.

    Every sentence has its text's label, and counts once however often it was
    copied.  Spans that toxic sentences have more often than chance explains are
    the toxic examples.  How sure that must be, and how often to correct the
    machine, is chosen on a quarter of the labelled texts that it is not trained on.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull())
    chosen = fitting_sample(labels, label_col, key_col, DOCS_PER_CLASS).groupBy(key_col).agg(F.max(label_col).alias("label"))
    sample = keep_table(docs.join(F.broadcast(chosen), key_col).select(
        F.col("label").cast("long").alias("label"), F.col(text_col).cast("string").alias("text"),
        (F.pmod(F.xxhash64(key_col, F.lit("choice")), F.lit(4)) == 0).alias("apart")), "toxicity-sample")
    sizes = {(r["label"], r["apart"]): r["count"] for r in sample.groupBy("label", "apart").count().collect()}
    split = all(sizes.get((label, apart)) for label in (0, 1) for apart in (True, False))
    sentences = (sample.where(~F.col("apart") | F.lit(not split))
                 .select("label", F.explode(F.split("text", r"[.!?]+\s+|\n+")).alias("text")).distinct())
    counts = keep_table(span_counts(sentences), "toxicity-spans")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not (total["toxic"] and total["clean"]):
        return None
    share = total["toxic"] / (total["toxic"] + total["clean"])
    both = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0.0))
    telling = (counts.where(F.col("toxic") > both * share).select("span", evidence.alias("evidence"))
               .orderBy(F.desc("evidence"), "span").limit(2000).collect())
    others = [bytes(r[0]) for r in counts.where(F.col("toxic") <= both * share).orderBy(F.desc("clean"), "span")
              .limit(4000).collect()]
    if not telling or not others:
        return None

    def judge(model: ToxicityModel) -> list[tuple[float, int, bool, bytes]]:
        def read(batches):
            for batch in batches:
                for lo, hi, data, offsets in textbytes.slices(batch.column(1)):
                    margins, spans = model.worst(data, offsets)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(margins), *(batch.column(k).slice(lo, hi - lo) for k in (0, 2)), pa.array(spans, pa.binary())],
                        ["worst", "label", "apart", "span"])
        return sorted((r[0], r[1], r[2], bytes(r[3])) for r in
                      sample.mapInArrow(read, "worst double, label long, apart boolean, span binary").collect())

    best = None
    for count in sorted({max(1, sum(r["evidence"] >= level for r in telling)) for level in EVIDENCE}):
        insults, mistaken = [bytes(r["span"]) for r in telling[:count]], []
        for step in range(CORRECTIONS + 1):
            model = train_spans(insults, mistaken, others)
            rows = judge(model)
            margins, toxic = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]) == 1
            # Halfway between the classes where fewest are on the wrong side, each class counting the same.
            missed = np.cumsum(toxic) / toxic.sum() + 1 - np.cumsum(~toxic) / (~toxic).sum()
            cut = int(missed.argmin())
            edge = float(margins[cut] + margins[min(cut + 1, len(margins) - 1)]) / 2
            unseen = np.array([r[2] or not split for r in rows])
            quality = _missed(margins[unseen], toxic[unseen], edge), float(missed[cut])
            if best is None or quality < best[0]:
                model.slope = 4.0 / max(0.1, float(margins[toxic].mean() - edge))
                model.offset = -model.slope * edge
                best = quality, model
            mistaken = list(dict.fromkeys([w for m, label, apart, w in reversed(rows) if label == 0 and len(w) > 1 and m > -1
                                           and not (apart and split)] + mistaken))
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """The document's own columns as the struct ``doc``, with ``score`` from 0 to 1; higher is more toxic.

    Null, empty and wordless texts get the lowest score that the model gives.
    Without a model every score is 0.
    """
    given = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([given.schema["doc"], T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        model = shared.value
        for batch in batches:
            scores = [np.empty(0)]
            for lo, hi, data, offsets in textbytes.slices(batch.column(1)):
                scores.append(model.chances(model.worst(data, offsets)[0]) if model else np.zeros(hi - lo))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores), pa.float64())],
                                             ["doc", "score"])

    return given.mapInArrow(read, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the four fifths of labels that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc.doc_id", F.coalesce(fold("doc.doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
