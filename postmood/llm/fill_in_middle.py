"""Rearranging documents for fill-in-the-middle training.

A document is cut at two places, counted in characters, and its parts are put in
an order from which a model learns to write the middle from what surrounds it.
UTF-8 has no fixed character width, so the places must be found by counting.

Copies and quoted passages make much of a corpus repeat.  A rolling hash cuts
texts into chunks where their content says so, hence equal passages give equal
chunks wherever they stand.  What counting needs of a chunk (its characters, and
whether a marker stands in it) is remembered under the chunk's own bytes; sums over the
chunks then tell which one holds a cut, and only that one is looked into.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.llm import textbytes
from postmood.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many are rearranged, and of 100 rearranged ones so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

_MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
#: Bytes under the rolling hash, and least, most and usual distance between the ends of chunks.
_WINDOW, _LEAST, _MOST, _USUAL = 32, 128, 4096, 512
#: Chunks whose summary a task remembers: 32 MB at most.
_REMEMBERED = 1 << 13
#: Bytes hashed at once.
_BLOCK = 1 << 20

ARRANGED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType()),
])


def _starts(chunk: bytes) -> np.ndarray:
    """Positions of the bytes that begin a character."""
    return np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)


@lru_cache(_REMEMBERED)
def _summary(chunk: bytes) -> tuple[int, bool]:
    """Characters that begin in the chunk, and whether a marker stands in it."""
    return len(_starts(chunk)), any(m in chunk for m in _MARKERS)


def _content_cuts(data: np.ndarray) -> list[int]:
    """Positions after which the rolling hash lets a chunk end."""
    cuts = []
    for lo in range(0, len(data), _BLOCK):
        hashes = textbytes.SpanHasher(data[lo:lo + _BLOCK + _WINDOW - 1]).windows(_WINDOW)
        cuts += (np.flatnonzero(hashes % np.uint64(_USUAL) == 0) + (lo + _WINDOW)).tolist()
    return cuts


class ChunkedText:
    """A text as chunks, with the number of characters before each and the marker test."""

    def __init__(self, data: bytes, start: int, cuts: list[int]):
        """``cuts`` has the ends that the content allows, in a buffer where the text begins at ``start``."""
        self.data, self.ends, self.before, self.marked = data, [0], [0], False
        while (at := self.ends[-1]) < len(data):
            k = bisect_left(cuts, start + at + _LEAST)
            end = min(cuts[k] - start if k < len(cuts) else len(data), at + _MOST, len(data))
            chunk = data[at:end]
            count, marked = _summary(chunk)
            seam = data[max(at - 2, 0):at + 2]
            self.marked = self.marked or marked or any(m in seam for m in _MARKERS)
            self.ends.append(end)
            self.before.append(self.before[-1] + count)

    def __len__(self) -> int:
        return self.before[-1]

    def position(self, chars: int) -> int:
        """Where in the bytes the first ``chars`` characters end."""
        if chars >= len(self):
            return len(self.data)
        k = bisect_left(self.before, chars + 1) - 1
        return self.ends[k] + int(_starts(self.data[self.ends[k]:self.ends[k + 1]])[chars - self.before[k]])


def _arranged(text: ChunkedText, draws: tuple[int, int, int, int]) -> tuple:
    n, data = len(text), text.data
    if not n or text.marked or draws[2] % 100 >= REARRANGED:
        return n, "plain", None, None, data
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    a, b = text.position(first), text.position(second)
    p, s, m = _MARKERS
    if draws[3] % 100 < SUFFIX_FIRST:
        return n, "spm", first, second - first, b"".join((s, data[b:], p, data[:a], m, data[a:b]))
    return n, "psm", first, second - first, b"".join((p, data[:a], s, data[b:], m, data[a:b]))


def _read(text_col: str, schema: pa.Schema):
    def read(batches):
        for batch in batches:
            docs, draws = batch.columns
            for lo, hi, data, offsets in textbytes.slices(docs.field(text_col)):
                cuts = _content_cuts(data)
                rows = [_arranged(ChunkedText(data[a:b].tobytes(), int(a), cuts), tuple(d))
                        for a, b, d in zip(offsets, offsets[1:], draws.slice(lo, hi - lo).to_pylist())]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(lo, hi - lo), *(pa.array(c, pa.binary()).cast(f.type) if f.name == "output" else pa.array(c, f.type)
                                                for c, f in zip(columns, schema))], ["doc", *schema.names])
    return read


def draws(key: Column, seed: int = 1) -> Column:
    """Four 32-bit numbers that depend on the seed and the key alone; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def rearrange(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, in one pass without a shuffle.

    Returns the document's own columns as the struct ``doc``, its characters
    ``n``, the form, the lengths of prefix and middle in characters, and the
    ``output``.  The key and the seed alone decide form and cuts, so repeated
    rows come out alike.  A tenth of the documents stay ``plain``, and so do empty
    and null texts (as an empty output) and texts that contain a marker.  An empty
    table gives no rows.
    """
    packed = docs.select(F.struct(*docs.columns).alias("doc"), draws(F.col(key_col), seed).alias("draws"))
    return packed.mapInArrow(_read(text_col, to_arrow_schema(ARRANGED)), T.StructType([packed.schema["doc"], *ARRANGED]))


def restored(output: Column, form: Column) -> Column:
    """The document's text again, from an output and its form."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), F.lit(f"{PREFIX}|{SUFFIX}|{MIDDLE}"), F.lit(-1))
    return (F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
            .when(form == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(output))


def document_arrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged: form, lengths, and digests of the output and of the text rebuilt from it."""
    found = rearrange(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output"), 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
