"""Long passages that repeat across documents, found in every text byte by byte.

A passage of LENGTH bytes is removed from a document if it also starts in a
document with a smaller id.  Every string of LENGTH bytes belongs to one bucket,
named by the least hash among its short substrings (its anchor), so equal strings
meet in one task wherever they stand.  Neighbouring strings mostly share their
anchor and travel as one segment of text.  The anchors alone are compared first,
four bytes each, and only segments whose anchor stands in several documents travel.

A task first compares the segments of the texts that it reads together.  Of equal
ones only those of the smallest id leave the task; the others are repeats already.
So a passage that stands in every document sends one segment a slice of texts.

What a bucket finds goes back packed, one row for each group of texts, and is put
together there for every text.  The strings of a text lie in more and more buckets
as the corpus grows, so a row for each text of each bucket would be too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm import textbytes
from postmood.llm.tables import corpus_table

#: Bytes that must repeat, and bytes of the substrings that anchors are chosen from.
LENGTH, ANCHOR = 50, 24
#: Text that is read together, and text whose strings share a bucket.
SLICE_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20
#: Buckets' worth of texts whose findings are put together at once.
GROUP_BUCKETS = 8

_CHOICES = LENGTH - ANCHOR + 1
_LAST_ID = (1 << 63) - 1
_CODEC = pa.Codec("zstd", 3)


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that some spans cover together; spans that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[:len(starts)])
    return starts[first], reach[np.append(first[1:], len(starts))[:len(first)] - 1]


def _spans_by_owner(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Owners with spans, and their merged spans as pairs of 32-bit numbers."""
    starts, ends = union((owner << 32) + starts, (owner << 32) + ends)
    owner, cuts = np.unique(starts >> 32, return_index=True)
    pairs = np.column_stack((starts, ends)).astype(np.uint32)
    return owner, [part.tobytes() for part in np.split(pairs, cuts[1:])] if len(owner) else []


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, rows and anchors of the longest runs of strings that share an anchor."""
    low = textbytes.SpanHasher(data).windows(ANCHOR)
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    width = 1
    while 2 * width <= _CHOICES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    n = len(data) - LENGTH + 1
    low = np.minimum(low[:n], low[_CHOICES - width:][:n])
    fits = np.zeros(n + 1, np.int8)  # counts up where a row's strings begin and down behind its last one
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(fits, offsets[long], 1)
    np.add.at(fits, offsets[long + 1] - LENGTH + 1, -1)
    fits = np.cumsum(fits[:-1], dtype=np.int8) > 0
    change = np.append(True, low[1:] != low[:-1])
    change[offsets[long]] = True
    starts = np.flatnonzero(fits & change)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)) + LENGTH - 1, offsets[rows + 1])
    return starts, ends, rows, low[starts]


def _pack(rows: np.ndarray, ids: np.ndarray, digests: np.ndarray, *columns: np.ndarray, text: bytes = b"") -> tuple[int, bytes]:
    """Size and compressed form of 32-bit columns, sorted by row, with the ids and digests of their texts."""
    used, counts = np.unique(rows, return_counts=True)
    parts = [np.array([len(used), len(rows)], np.int64), ids[used], digests[used], counts.astype(np.uint32),
             *(c.astype(np.uint32) for c in columns)]
    packed = b"".join([*(p.tobytes() for p in parts), text])
    return len(packed), _CODEC.compress(packed, asbytes=True)


def _unpack(size: int, packed: bytes, columns: int) -> tuple[np.ndarray, ...]:
    """Ids and digests of the texts; text numbers and the columns; the bytes after them."""
    data, at, found = _CODEC.decompress(packed, size), 16, []
    n_rows, n = np.frombuffer(data, np.int64, 2)
    for kind, count in [(np.int64, n_rows), (np.int32, n_rows), (np.uint32, n_rows)] + [(np.uint32, n)] * columns:
        found.append(np.frombuffer(data, kind, count, at))
        at += found[-1].nbytes
    ids, digests, counts, *values = found
    return ids, digests, np.repeat(np.arange(n_rows), counts), *values, np.frombuffer(data, np.uint8, offset=at)


_SENT = pa.schema([("bucket", pa.int64()), ("size", pa.int64()), ("packed", pa.binary()), ("id", pa.int64()),
                   ("digest", pa.int32())])
_FOUND = pa.schema([("id", pa.int64()), ("digest", pa.int32()), ("found", pa.binary())])
_SENT_COLUMNS, _FOUND_COLUMNS = "bucket long, size long, packed binary, id long, digest int", "id long, digest int, found binary"


def _known(owner: np.ndarray, values: list[bytes], ids: np.ndarray, digests: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows that pass the comparison as they are; they have no ``size``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(digests[owner].astype(np.int64) % buckets), pa.nulls(len(owner), pa.int64()), pa.array(values, pa.binary()),
         pa.array(ids[owner]), pa.array(digests[owner])], schema=_SENT)


def _by_bucket(anchors: np.ndarray, buckets: int, pack) -> pa.RecordBatch:
    """One row for each bucket, packed from the places of its anchors."""
    bucket = ((anchors >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    packed = [pack(part) for part in np.split(order, cuts[1:])] if len(used) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array([p[0] for p in packed], pa.int64()), pa.array([p[1] for p in packed], pa.binary()),
         pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int32())], schema=_SENT)


def _read(batches, text_col: str):
    """(first row, end row, ids, digests, bytes, offsets) of slices of the documents, and their batch."""
    for batch in batches:
        ids, digests = (batch.column(k).to_numpy() for k in (1, 2))
        for lo, hi, data, offsets in textbytes.slices(batch.column(0).field(text_col).cast(pa.large_string()), SLICE_BYTES):
            yield batch, lo, hi, ids[lo:hi], digests[lo:hi], data, offsets


def _send_anchors(text_col: str, buckets: int):
    """Each anchor of a slice once; texts learn at once which anchors they share with others of the slice."""
    def read(batches):
        for _, _, _, ids, digests, data, offsets in _read(batches, text_col):
            _, _, rows, anchors = segments(data, offsets)
            _, shared = _above_least(anchors, ids[rows])
            yield _known(*_anchors_by_owner(rows[shared], anchors[shared]), ids, digests, buckets)
            anchors, first = np.unique(anchors, return_index=True)
            rows = rows[first]
            order = np.argsort(rows, kind="stable")
            anchors, rows = anchors[order], rows[order]
            yield _by_bucket(anchors, buckets, lambda part: _pack(rows[part], ids, digests, _short(anchors[part])))
    return read


def _short(anchors: np.ndarray) -> np.ndarray:
    return anchors.astype(np.uint32)


def _anchors_by_owner(owner: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Owners, sorted already, and the lower halves of their anchors."""
    owner, cuts = np.unique(owner, return_index=True)
    return owner, [part.tobytes() for part in np.split(_short(anchors), cuts[1:])] if len(owner) else []


def _shared_anchors(sent: pa.Table) -> pa.Table:
    """The anchors of one bucket that stand in texts with different ids, one row for every text that has some."""
    known = sent.filter(pa.compute.is_null(sent["size"])).select(["id", "digest", "packed"]).rename_columns(_FOUND.names)
    blobs = [_unpack(size, packed.as_py(), 1) for size, packed in zip(sent["size"].to_pylist(), sent["packed"]) if size]
    if not blobs:
        return known.cast(_FOUND)
    first = np.cumsum([0, *(len(b[0]) for b in blobs)])
    ids, digests, anchors = (np.concatenate([b[k] for b in blobs]) for k in (0, 1, 3))
    owners = np.concatenate([b[2] + n for b, n in zip(blobs, first)])
    _, shared = _above_least(anchors, ids[owners])
    texts, values = _anchors_by_owner(owners[shared], anchors[shared])
    return pa.concat_tables([known.cast(_FOUND), pa.table([pa.array(ids[texts]), pa.array(digests[texts]),
                                                           pa.array(values, pa.binary())], schema=_FOUND)])


def _send_segments(text_col: str, buckets: int):
    """Segments with shared anchors for every bucket, and the repeats known already."""
    def read(batches):
        for batch, lo, hi, ids, digests, data, offsets in _read(batches, text_col):
            starts, ends, rows, anchors = segments(data, offsets)
            lists = [found or b"" for found in batch.column(3).slice(lo, hi - lo).to_pylist()]
            wanted = np.repeat(np.arange(hi - lo) << 32, [len(x) // 4 for x in lists]) + np.frombuffer(b"".join(lists), np.uint32)
            shared = np.isin((rows << 32) + _short(anchors), wanted)
            starts, ends, rows, anchors = (x[shared] for x in (starts, ends, rows, anchors))
            again, _ = _above_least(textbytes.SpanHasher(data).spans(starts, ends), ids[rows])
            places = starts - offsets[rows]
            yield _known(*_spans_by_owner(rows[again], places[again], (places + ends - starts)[again]), ids, digests, buckets)
            starts, ends, rows, anchors, places = (x[~again] for x in (starts, ends, rows, anchors, places))
            text = data.tobytes()
            yield _by_bucket(anchors, buckets, lambda part: _pack(
                rows[part], ids, digests, np.diff(places[part], prepend=0), ends[part] - starts[part],
                text=b"".join([text[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())])))
    return read


def _above_least(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place, whether its key also stands with a smaller id, and whether with any other id."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    above, mixed = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        sizes, sorted_ids = np.diff(np.append(first, len(keys))), ids[order]
        least = np.minimum.reduceat(sorted_ids, first)
        above[order] = sorted_ids > np.repeat(least, sizes)
        mixed[order] = np.repeat(np.maximum.reduceat(sorted_ids, first) > least, sizes)
    return above, mixed


def _compare(sent: pa.Table) -> pa.Table:
    """Repeats among the segments of one bucket, one row for every text that has some."""
    known = sent.filter(pa.compute.is_null(sent["size"]))
    ids, digests, places, owners, strings, of_segment = ([] for _ in range(6))
    n_texts = n_segments = 0
    for size, packed in zip(sent["size"].to_pylist(), sent["packed"]):
        if size is None:
            continue
        own_ids, own_digests, text, steps, lengths, data = _unpack(size, packed.as_py(), 2)
        lengths = lengths.astype(np.int64)
        hasher, begins = textbytes.SpanHasher(data), np.cumsum(lengths) - lengths
        counts = lengths - LENGTH + 1
        segment = np.repeat(np.arange(len(lengths)), counts)
        within = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings.append(hasher.windows(LENGTH)[begins[segment] + within])
        of_segment.append(counts)
        ids.append(own_ids)
        digests.append(own_digests)
        owners.append(text + n_texts)
        places.append(np.cumsum(steps, dtype=np.uint32).astype(np.int64))
        n_texts += len(own_ids)
        n_segments += len(lengths)
    out = [known.select(["id", "digest", "packed"]).rename_columns(_FOUND.names)]
    if n_segments:
        ids, digests, owners, places, strings, counts = map(
            np.concatenate, (ids, digests, owners, places, strings, of_segment))
        segment = np.repeat(np.arange(n_segments, dtype=np.int32), counts)
        first = np.cumsum(counts) - counts
        hit = np.flatnonzero(_above_least(strings, ids[owners[segment]])[0])
        starts = places[segment[hit]] + hit - first[segment[hit]]
        texts, spans = _spans_by_owner(owners[segment[hit]], starts, starts + LENGTH)
        out.append(pa.table([pa.array(ids[texts]), pa.array(digests[texts]), pa.array(spans, pa.binary())], schema=_FOUND))
    return pa.concat_tables([t.cast(_FOUND) for t in out])


def _pack_found(found: pa.Table, groups: int) -> pa.Table:
    """The findings of one bucket, one row for each group of texts."""
    ids, digests = (found[name].to_numpy() for name in ("id", "digest"))
    values = found["found"].to_pylist()
    lengths = np.array([len(x) for x in values], np.int64)
    keys = textbytes.mix(ids.astype(np.uint64) ^ digests.astype(np.uint64))
    return pa.Table.from_batches([_by_bucket(keys, groups, lambda part: _pack(
        part, ids, digests, lengths[part], text=b"".join([values[k] for k in part.tolist()])))])


def _gather_found(sent: pa.Table) -> pa.Table:
    """The findings of all buckets for one group of texts, one row for every text."""
    blobs = [_unpack(size, packed.as_py(), 1) for size, packed in zip(sent["size"].to_pylist(), sent["packed"])]
    ids, digests, lengths, data = (np.concatenate([b[k] for b in blobs]) for k in (0, 1, 3, 4))

    def values(ends: np.ndarray, data: pa.Buffer) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])

    order = np.lexsort((digests, ids))
    found = values(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.py_buffer(data)).take(pa.array(order))
    ids, digests = ids[order], digests[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])))
    ends = np.frombuffer(found.buffers()[1], np.int64)[np.append(first, len(ids))]
    return pa.table([pa.array(ids[first]), pa.array(digests[first]), values(ends, found.buffers()[2]).cast(pa.binary())],
                    schema=_FOUND)


#: What the search adds to a document: the removed runs of bytes, from ``start`` to before ``end``, and the other bytes.
REPEATS = T.StructType([
    T.StructField("repeats", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                       T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType()),
])


def _cut(text_col: str):
    """Merge each document's spans and leave them out of its bytes."""
    def read(batches):
        for batch in batches:
            data, offsets = textbytes.utf8(batch.column(0).field(text_col).cast(pa.large_string()))
            repeats, kept = [], []
            for row, spans in enumerate(batch.column(1).to_pylist()):
                pairs = np.frombuffer(spans or b"", np.uint32).reshape(-1, 2).astype(np.int64)
                starts, ends = (x.tolist() for x in union(pairs[:, 0], pairs[:, 1]))
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                repeats.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(repeats, pa.list_(span)), pa.array(kept, pa.binary())],
                                             ["doc", "repeats", "kept"])
    return read


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the passages that also start in a document with a smaller id, and the bytes without them.

    Returns the document's own columns as the struct ``doc``, ``repeats`` and
    ``kept``.  Null texts count as empty; texts shorter than LENGTH bytes stay
    whole.  Ids are integers.  Repeated rows, and rows with the same id, take
    nothing from each other; null ids count as one id, larger than all others.
    Different texts under one id are told apart by a 32-bit hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    groups = buckets // GROUP_BUCKETS + 1
    # Both joins below deal the documents out alike, so Spark shuffles them once.
    given = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                        F.hash(text, F.col(id_col).isNull()).alias("digest"))

    def with_found(sent: DataFrame, compare) -> DataFrame:
        found = (sent.groupBy("bucket").applyInArrow(lambda rows: _pack_found(compare(rows), groups), _SENT_COLUMNS)
                 .groupBy("bucket").applyInArrow(_gather_found, _FOUND_COLUMNS))
        return given.join(found, ["id", "digest"], "left").select("doc", "id", "digest", "found")

    anchored = with_found(given.mapInArrow(_send_anchors(text_col, buckets), _SENT_COLUMNS), _shared_anchors)
    found = with_found(anchored.mapInArrow(_send_segments(text_col, buckets), _SENT_COLUMNS), _compare)
    schema = T.StructType([given.schema["doc"], *REPEATS])
    return found.select("doc", "found").mapInArrow(_cut(text_col), schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents: removed bytes and runs, and the digest of what is left."""
    found = cut_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
