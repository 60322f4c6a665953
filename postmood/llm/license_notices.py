"""Finding short licence notices in documents, small misprints included.

A notice that stands in a text with at most k edits keeps at least one of any
k + 1 pieces of it unchanged (the pigeonhole principle).  So the exact pieces are
searched first, which is quick, and only around their places does the regex
library match the whole notice with a bounded number of edits.

Texts are compared as words: A-Z become a-z, and whatever separates words counts
as one space.  A notice's telling words, such as the version, allow no edit.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.llm import textbytes
from postmood.llm.tables import corpus_table

#: One edit (a character put in, left out or changed) is allowed for every so many characters of a notice.
CHARS_PER_EDIT = 10
#: Verified surroundings that a task remembers; notices repeat word for word.
_REMEMBERED = 1 << 14

#: A-Z as a-z; digits, letters and bytes outside ASCII stay, everything else separates words.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, its licence, and the words that must stand as they are."""
    label: str
    phrase: str
    telling: tuple[str, ...] = ()


#: Notices whose exact places are counted for themselves.
BASE_NOTICES = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("apache", "2")),
    Notice("cc-by-nc", "cc by nc", ("cc", "by", "nc")),
)
#: Further wordings of these and other licences.
MORE_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("free", "software")),
    Notice("apache-2", "apache org licenses license 2 0", ("apache", "2")),
    Notice("cc-by-nc", "creative commons attribution noncommercial", ("commons",)),
    Notice("gpl-2", "gnu general public license version 2", ("2",)),
    Notice("gpl-3", "gnu general public license version 3", ("3",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser",)),
    Notice("mpl-2", "mozilla public license version 2", ("mozilla", "2")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", ("source", "binary")),
)

#: What the search adds to a document; ``first`` and ``end`` number its words from 0, ``end`` being the one after the notice.
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("phrase", T.StringType()),
        T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("edits", T.IntegerType()), T.StructField("found", T.StringType())]))),
])


class NoticeSearch:
    """The exact pieces and the tolerant pattern of one notice."""

    def __init__(self, notice: Notice, chars_per_edit: int):
        self.notice, self.phrase = notice, notice.phrase.encode()
        self.telling = {w.encode() for w in notice.telling}
        size = len(self.phrase)
        self.edits = size // chars_per_edit
        bounds = [size * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.pieces = [(a, self.phrase[a:b]) for a, b in zip(bounds, bounds[1:])]
        pattern = rb"(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.phrase, literal_spaces=True), self.edits)
        self.pattern = regex.compile(pattern, regex.BESTMATCH)
        self.verify = lru_cache(_REMEMBERED)(self._verify)

    def _verify(self, around: bytes) -> tuple[int, int, int] | None:
        """Edits, start and end of the best match in the surroundings of a piece."""
        match = self.pattern.search(around)
        if match is None or not self.telling <= set(match.group().split()):
            return None
        return sum(match.fuzzy_counts), match.start(), match.end()

    def places(self, words: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of the notice in words set between single spaces.

        All exact places count.  One with edits counts unless it overlaps a better one.
        """
        found, size = set(), len(self.phrase)
        for offset, piece in self.pieces:
            at = words.find(piece)
            while at >= 0:
                start = at - offset
                if start > 0 and words.startswith(b" %s " % self.phrase, start - 1):
                    found.add((0, start, start + size))
                elif self.edits:
                    low = max(0, start - self.edits - 1)
                    if best := self.verify(words[low:max(low, start + size + self.edits + 1)]):
                        found.add((best[0], low + best[1], low + best[2]))
                at = words.find(piece, at + 1)
        kept: list[tuple[int, int, int]] = []
        for edits, start, end in sorted(found):
            k = bisect(kept, (start,))
            if not edits or not (k and kept[k - 1][1] > start or k < len(kept) and kept[k][0] < end):
                insort(kept, (start, end, edits))
        return kept


def _notices_of(words: bytes, searches: list[NoticeSearch]) -> list[dict]:
    out = []
    for search in searches:
        number, counted = 0, 1
        for start, end, edits in search.places(words):
            number, counted = number + words.count(b" ", counted, start), start
            found = words[start:end]
            out.append({"label": search.notice.label, "phrase": search.notice.phrase, "first": number,
                        "end": number + found.count(b" ") + 1, "edits": edits, "found": found.decode("utf-8", "replace")})
    return sorted(out, key=lambda n: (n["first"], n["end"], n["phrase"]))


def find_notices(docs: DataFrame, notices: Sequence[Notice] = BASE_NOTICES + MORE_NOTICES, text_col: str = "text",
                 chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Every document with the licence notices in its whole text, in one pass without a shuffle.

    Returns the document's own columns as the struct ``doc``, its number of
    words, and a list of notices: licence, phrase, place in words, number of
    edits and the words found.  Null, empty and wordless texts have no words and
    no notices.  Repeated rows stay; an empty table gives no rows.
    """
    schema = to_arrow_schema(FOUND)

    def read(batches):
        searches = [NoticeSearch(n, chars_per_edit) for n in notices]
        for batch in batches:
            column = batch.column(0)
            for lo, hi, data, offsets in textbytes.slices(column.field(text_col)):
                counts, found = [], []
                for a, b in zip(offsets, offsets[1:]):
                    words = data[a:b].tobytes().translate(_AS_WORDS).split()
                    counts.append(len(words))
                    found.append(_notices_of(b" %s " % b" ".join(words), searches))
                yield pa.RecordBatch.from_arrays(
                    [column.slice(lo, hi - lo), *(pa.array(x, f.type) for x, f in zip((counts, found), schema))],
                    ["doc", *schema.names])

    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    return packed.mapInArrow(read, T.StructType([packed.schema["doc"], *FOUND]))


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents: exact places of the base notices, and the labels of all notices found.

    ``score`` is the likeness of the best match, 1 for an exact one and 0 without any.
    """
    found = find_notices(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin([n.phrase for n in BASE_NOTICES]))
    base = found.select("doc.doc_id", "n_words", "notices", exact.alias("base"))

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return base.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                       F.array_min("base.first").alias("first_word"), F.array_max("base.first").alias("last_word"),
                       labels("base").alias("base_labels"), labels("notices").alias("labels"),
                       F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
