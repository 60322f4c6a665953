"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items.  For
every block of two words a shift table says how far the search may jump, since
no window can end before that; most blocks of ordinary text occur in no pattern
and allow the longest jump.  Where the shift is zero, the patterns ending in that
block form a bucket, and comparing their words one by one confirms occurrences.

Items with fewer words than a window are one pattern each; patterns of each
length have tables of their own, so that short items do not shorten the jumps
of the others.  The search advances many stretches of text at once in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.llm import textbytes
from postmood.llm.tables import corpus_table

WINDOW_WORDS = 10
#: Benchmark text that one search table holds; a larger benchmark is searched in several blocks of items.
BLOCK_BYTES = 32 << 20
_TABLE_BITS = 20
#: Words of text that one stretch of the search covers.
_STRETCH = 64

#: Digits, letters a-z and everything outside ASCII make words (after A-Z became a-z).
_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the row each stands in."""
    data = textbytes.lower_ascii(data)
    starts, ends, rows = textbytes.byte_runs(_WORD[data], offsets)
    return textbytes.SpanHasher(data).spans(starts, ends), rows


@dataclass
class PatternTable:
    """Shift table and suffix buckets of all patterns of one length."""

    patterns: np.ndarray  # one row of word hashes for each pattern, in the order of their last blocks
    suffixes: np.ndarray
    shifts: np.ndarray
    numbers: np.ndarray  # of the patterns

    @classmethod
    def build(cls, patterns: np.ndarray, numbers: np.ndarray) -> PatternTable:
        length = patterns.shape[1]
        block = min(2, length)
        shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.int64)
        for end in range(block - 1, length):
            np.minimum.at(shifts, cls._slots(cls._blocks(patterns, np.full(len(patterns), end), block)),
                          length - 1 - end)
        last = cls._blocks(patterns, np.full(len(patterns), length - 1), block)
        order = np.argsort(last, kind="stable")
        return cls(patterns[order], last[order], shifts, numbers[order])

    @staticmethod
    def _blocks(rows: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
        at = np.arange(len(rows))
        first = rows[at, ends - 1] if block == 2 else np.zeros(len(rows), np.uint64)
        return textbytes.mix(first * np.uint64(3) + rows[at, ends])

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word's position and pattern number of every occurrence within one row."""
        length = self.patterns.shape[1]
        found_at, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        at = np.arange(length - 1, len(words), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(words))
        while len(at):
            before = words[at - 1] if length > 1 else np.uint64(0)
            blocks = textbytes.mix(before * np.uint64(3) + words[at])
            shift = self.shifts[self._slots(blocks)]
            here = np.flatnonzero((shift == 0) & (rows[at] == rows[at - length + 1]))
            first = np.searchsorted(self.suffixes, blocks[here], "left")
            end = np.searchsorted(self.suffixes, blocks[here], "right")
            while len(here := here[keep := first < end]):
                first, end = first[keep], end[keep]
                same = np.ones(len(here), bool)
                for back in range(length):
                    same[same] = self.patterns[first[same], length - 1 - back] == words[at[here[same]] - back]
                found_at.append(at[here[same]])
                found.append(self.numbers[first[same]])
                first = first + 1
            at = at + np.maximum(shift, 1)
            at, stop = at[alive := at < stop], stop[alive]
        return np.concatenate(found_at), np.concatenate(found)


@dataclass
class Patterns:
    tables: list[PatternTable]
    items: list[list[str]]  # ids of the items that hold each pattern

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Patterns:
        """All windows of the items; equal windows of several items are one pattern."""
        words, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for lo, _, data, offsets in textbytes.slices(pa.array([t for _, t in items], pa.string())):
            w, r = words_of(data, offsets)
            words.append(w)
            rows.append(r + lo)
        words, rows = np.concatenate(words), np.concatenate(rows)
        counts = np.bincount(rows, minlength=len(items))
        first = np.cumsum(counts) - counts
        by_length = defaultdict(lambda: defaultdict(set))
        for (item, _), n, at in zip(items, counts, first):
            length = min(n, window)
            for k in range(at, at + n - length + 1 if n else at):
                by_length[length][words[k:k + length].tobytes()].add(item)
        tables, owners = [], []
        for length, patterns in sorted(by_length.items()):
            numbers = np.arange(len(owners), len(owners) + len(patterns))
            owners += [sorted(x for x in ids if x is not None) for ids in patterns.values()]
            tables.append(PatternTable.build(np.frombuffer(b"".join(patterns), np.uint64).reshape(-1, length), numbers))
        return cls(tables, owners)


#: What the search adds to a document.
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()),
                                                     T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _search_batch(texts: pa.Array, patterns: Patterns, before: list[tuple]) -> list[list]:
    """Word counts, merged spans of hit words and item ids of all texts; ``before`` has those of earlier blocks."""
    counts, all_spans, all_items = [], [], []
    for lo, hi, data, offsets in textbytes.slices(texts):
        words, rows = words_of(data, offsets)
        n = np.bincount(rows, minlength=hi - lo)
        first = np.cumsum(n) - n
        spans, items = [[] for _ in n], [set() for _ in n]
        cover = np.zeros(len(words) + 1, np.int64)
        for row, (old_spans, old_items) in enumerate(before[lo:hi]):
            items[row].update(old_items)
            for span in old_spans:
                cover[first[row] + span["first"]] += 1
                cover[first[row] + span["end"]] -= 1
        for table in patterns.tables:
            at, number = table.search(words, rows)
            np.add.at(cover, at - table.patterns.shape[1] + 1, 1)
            np.add.at(cover, at + 1, -1)
            pairs = np.unique(rows[at] * len(patterns.items) + number)
            for row, k in zip((pairs // len(patterns.items)).tolist(), (pairs % len(patterns.items)).tolist()):
                items[row].update(patterns.items[k])
        starts, ends, _ = textbytes.byte_runs(np.cumsum(cover[:-1]) > 0, np.append(first, len(words)))
        for row, a, b in zip(rows[starts].tolist(), (starts - first[rows[starts]]).tolist(), (ends - starts).tolist()):
            spans[row].append({"first": a, "end": a + b})
        counts += n.tolist()
        all_spans += spans
        all_items += [sorted(x) for x in items]
    return [counts, all_spans, all_items]


def _searcher(patterns, text_col: str, schema: pa.Schema):
    def read(batches):
        for batch in batches:
            before = list(zip(*(c.to_pylist() for c in batch.columns[2:])))
            found = _search_batch(batch.column(0).field(text_col), patterns.value, before)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, f.type) for x, f in zip(found, schema))],
                ["doc", *schema.names])
    return read


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the benchmark passages in it, over its whole text.

    Returns the document's own columns as the struct ``doc``, its number of
    words, the merged spans of words inside occurrences (from ``first`` to
    before ``end``) and the ids of the items found, as strings.  Null and
    wordless texts have no words and no hits, and such items no patterns.  Items
    without an id mark words but are not listed.  Repeated rows stay.

    Only items are gathered on the driver, a block of at most ``block_bytes`` at
    a time; documents then pass the blocks one after the other in one job.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("string").alias("words")).where("words is not null")
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    found = docs.select(F.struct(*docs.columns).alias("doc"))
    schema = T.StructType([found.schema["doc"], *FOUND])
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == k).collect()
        patterns = docs.sparkSession.sparkContext.broadcast(Patterns.of([tuple(r) for r in block], window))
        found = found.mapInArrow(_searcher(patterns, text_col, to_arrow_schema(FOUND)), schema)
    return found


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents: hit words, items found and their digest."""
    found = find_passages(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
