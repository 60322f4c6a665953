"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document's set holds the hashes of its distinct word shingles.  Documents
whose MinHash signatures agree on a whole band of rows are candidates.  A
candidate pair's signatures are compared a batch at a time, and the pair is
dropped as soon as the posterior probability that it reaches the wanted
similarity falls below the chosen miss probability.  The full sets of the
survivors decide.

Work is done per distinct shingle set, not per document, so a group of copies
costs as much as one document however large it is.  Within a band's bucket the
sets are compared with one of them, then those still apart with another one, and
so on while that finds links and many sets are apart.  Only sets which are apart
even then are compared with all others of the bucket, block by block within tasks.  So no component is split,
while a bucket of thousands of near copies gives thousands of pairs, not millions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm import textbytes
from postmood.llm.components import connected_components
from postmood.llm.tables import corpus_table, keep_evenly, keep_table

#: Bands and signature rows in each: a pair at similarity 0.8 misses all bands with a chance of 3 in a million.
BANDS, BAND_ROWS = 32, 5
#: Chance of dropping a pair at the wanted similarity while its signatures are compared.
MISS_PROBABILITY = 1e-6
#: Signature rows compared before each decision.
BATCH_ROWS = 32
#: Text whose shingles are made at once; the arrays for it take up to 100 times as much.
SLICE_BYTES = 1 << 19
#: Sets that a task compares at once with as many others, and their shingles, 8 bytes each.
BLOCK_SETS, BLOCK_SHINGLES = 256, 100_000
#: Documents for each file of the tables kept in between.
FILE_DOCUMENTS = 10_000
#: Signatures that a set may meet in a bucket on average before another turn is cheaper than comparing all of them.
MEETINGS = 1000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_DRAWS = np.random.default_rng(8128).integers(1, 1 << 32, (2, BANDS * BAND_ROWS, 1), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _DRAWS[0] | np.uint32(1), _DRAWS[1]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; words are runs of anything but ASCII white space."""
    for lo, hi, data, offsets in textbytes.slices(texts, SLICE_BYTES):
        data = textbytes.lower_ascii(data)
        starts, ends, rows = textbytes.byte_runs(~_SPACE[data], offsets)
        words = textbytes.SpanHasher(data).spans(starts, ends)
        hashes, rows = textbytes.shingles(words, rows, hi - lo, size)
        cuts = np.searchsorted(rows, np.arange(hi - lo + 1))
        for k in range(hi - lo):
            yield np.unique(hashes[cuts[k]:cuts[k + 1]])


def set_key(shingles: np.ndarray) -> int | None:
    """64-bit fingerprint of a set of hashes; None for the empty set."""
    if not len(shingles):
        return None
    both = np.bitwise_xor.reduce(shingles, keepdims=True) + np.add.reduce(textbytes.mix(shingles), keepdims=True)
    return int(textbytes.mix(both).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set, from the upper half of its hashes."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (_FACTORS * values[at:at + 4096] + _SHIFTS).min(axis=1), out=low)
    return low


def least_matches(similarity: float, miss: float, rows: int, batch: int = BATCH_ROWS) -> list[tuple[int, int]]:
    """(rows compared, matches needed to go on) after each batch.

    With a uniform prior, m matches in n rows leave a Beta(m + 1, n - m + 1)
    posterior; its tail above the wanted similarity is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * similarity ** k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [(n, next(m for m in range(n + 1) if m == n or tail(m, n) >= miss)) for n in range(batch, rows + 1, batch)]


def _sets_table(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(id, n_shingles, set_key, signature) of every document; key and signature are null for an empty set."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, set_key long, signature binary"

    def read(batches):
        for batch in batches:
            counts, keys, signatures = [], [], []
            seen: dict[int, bytes] = {}
            for found in shingle_sets(batch.column(1), size):
                counts.append(len(found))
                key = set_key(found)
                if key is None:
                    keys.append(None)
                    signatures.append(None)
                    continue
                if key not in seen:
                    seen[key] = signature(found).tobytes()
                keys.append(key)
                signatures.append(seen[key])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(read, schema)


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, key, n) for every band of every distinct set; a bucket's remainder by BANDS is its band."""
    def read(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32)
            rows = rows.reshape(len(keys), BANDS, BAND_ROWS).astype(np.uint64)
            hashes = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for k in range(BAND_ROWS):
                hashes = textbytes.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            hashes = hashes - hashes % np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.reshape(-1).view(np.int64)), pa.array(np.repeat(keys, BANDS)),
                 pa.array(np.repeat(batch.column(2).to_numpy(), BANDS))], ["bucket", "key", "n"])

    return sets.select("key", "signature", "n").mapInArrow(read, "bucket long, key long, n long")


def _similar_signatures(pairs: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Candidate pairs (a, b) that the sequential comparison of signatures leaves."""
    steps = least_matches(similarity, miss, BANDS * BAND_ROWS)

    def read(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32)
                           .reshape(batch.num_rows, -1) for k in (2, 3))
            every = np.arange(batch.num_rows)
            alive, _ = _surviving(left, right, every, every, steps)
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])

    own = sets.select(F.col("key").alias("a"), F.col("signature").alias("left"))
    other = sets.select(F.col("key").alias("b"), F.col("signature").alias("right"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "left", "right").mapInArrow(read, "a long, b long")


def _full_sets(keys: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str,
               size: int, files: int) -> DataFrame:
    """(key, shingles) of the named sets, made again from one text each."""
    wanted = keys.distinct().join(sets.select("key", "id"), "key")

    def read(batches):
        for batch in batches:
            keys, found = [], []
            for key, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                if set_key(shingles) == key:  # an id may stand on several texts
                    keys.append(key)
                    found.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.binary())],
                                             ["key", "shingles"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return keep_table(texts.join(wanted, texts["id"].eqNullSafe(wanted["id"])).select("key", "text")
                      .repartition(files).mapInArrow(read, "key long, shingles binary"), "shingles")


def _reach(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets share ``percent`` of all their members."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def _links(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    def compare(batches):
        for batch in batches:
            good = [_reach(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent)
                    for pair in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(good, pa.bool_())) for k in (0, 1)],
                                             ["a", "b"])

    return (pairs.join(full.select(F.col("key").alias("a"), F.col("shingles").alias("left")), "a")
            .join(full.select(F.col("key").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def _surviving(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray,
               steps: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (a, b) of signature numbers that stay likely enough after every batch of rows."""
    matches, done = np.zeros(len(a), np.int64), 0
    for n, needed in steps:
        matches = matches + (left[a, done:n] == right[b, done:n]).sum(axis=1)
        alive = matches >= needed
        a, b, matches, done = a[alive], b[alive], matches[alive], n
    return a, b


def _first_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first band on which the signatures of each pair agree."""
    return (left == right).reshape(len(left), BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)


def _meetings(members: DataFrame) -> float:
    """Signatures that each member of a bucket meets on average when those apart are compared with all others."""
    found = (members.groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("apart").alias("apart"))
             .agg(F.sum(F.col("all") * F.col("apart").cast("double")) / F.sum("all")).first()[0])
    return found or 0.0


def _apart_candidates(members: DataFrame, sets: DataFrame, percent: int, miss: float, files: int) -> DataFrame:
    """Pairs between different components of a bucket that the sequential comparison leaves.

    The members of a bucket are dealt into blocks, and every task compares the
    signatures of two blocks.  Blocks of the bucket's main component are not
    compared with each other.  Returns one row (bucket, one, block, a, b) for two
    blocks, with the keys of the pairs in the arrays a and b.  A pair that shares several
    buckets is named in the first of them only.
    """
    steps = least_matches(percent / 100, miss, BANDS * BAND_ROWS)
    blocks = members.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = keep_evenly(
        members.join(blocks, "bucket").join(sets.select("key", "signature"), "key")
        .groupBy("bucket", "apart", F.pmod(F.xxhash64("key"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("key", "n", "component", "signature")).alias("sets")), "blocks", files)

    def columns(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        keys, sizes, components, signatures = block.values.flatten()
        rows = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32)
        return keys.to_numpy(), sizes.to_numpy(), components.to_numpy(), rows.reshape(len(keys), -1)

    def compare(batches):
        for batch in batches:
            found = []
            for bucket, one, other in zip(batch.column(0).to_pylist(), batch.column(3), batch.column(4)):
                (keys, sizes, components, left), (to, to_sizes, to_components, right) = columns(one), columns(other)
                near = 100 * np.minimum.outer(sizes, to_sizes) >= percent * np.maximum.outer(sizes, to_sizes)
                a, b = _surviving(left, right, *np.nonzero(near & np.not_equal.outer(components, to_components)), steps)
                first = _first_band(left[a], right[b]) == bucket % BANDS
                found.append((keys[a[first]], to[b[first]]))
            pairs = [pa.array([side[k] for side in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *pairs], ["bucket", "one", "block", "a", "b"])

    one = dealt.where("apart").select("bucket", F.col("block").alias("one"), F.col("sets").alias("left"))
    return (one.join(dealt, "bucket").where("not apart or one <= block")
            .select("bucket", "one", F.when(F.col("apart"), F.col("block")).otherwise(-1 - F.col("block")).alias("block"),
                    "left", "sets")
            .mapInArrow(compare, "bucket long, one long, block long, a array<long>, b array<long>").where("size(a) > 0"))


def _block_keys(candidates: DataFrame) -> DataFrame:
    """(bucket, block, keys): the sets of each block that are in any pair of :func:`_apart_candidates`, once each."""
    ends = candidates.select("bucket", F.col("one").alias("block"), F.col("a").alias("keys")).union(
        candidates.select("bucket", "block", F.col("b").alias("keys")))
    return ends.groupBy("bucket", "block").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"))


def _block_links(candidates: DataFrame, blocks: DataFrame, full: DataFrame, percent: int, files: int) -> DataFrame:
    """The pairs (a, b) of :func:`_apart_candidates` whose full shingle sets reach the similarity.

    The sets are gathered once for each block and travel as a whole to the blocks that it meets.
    """
    sets = keep_evenly(blocks.select("bucket", "block", F.explode("keys").alias("key")).join(full, "key")
                       .groupBy("bucket", "block").agg(F.collect_list(F.struct("key", "shingles")).alias("sets")), "blocks", files)

    def members(block: pa.ListScalar) -> dict[int, np.ndarray]:
        keys, shingles = block.values.flatten()
        return {key: np.frombuffer(x.as_buffer(), np.uint64) for key, x in zip(keys.to_pylist(), shingles)}

    def compare(batches):
        for batch in batches:
            found = []
            for left, right, one, other in zip(*(batch.column(k) for k in range(4))):
                own, to = members(one), members(other)
                found += [(a, b) for a, b in zip(left.values.to_pylist(), right.values.to_pylist())
                          if _reach(own[a], to[b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    own = sets.select("bucket", F.col("block").alias("one"), F.col("sets").alias("left"))
    return (candidates.join(own, ["bucket", "one"]).join(sets, ["bucket", "block"]).select("a", "b", "left", "sets")
            .mapInArrow(compare, "a long, b long"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int,
             miss: float) -> tuple[DataFrame, DataFrame]:
    """Rows (id, n_shingles, set_key) and, for every distinct set, (set_key, id, component, component_id)."""
    rows = keep_table(_sets_table(docs, id_col, text_col, shingle_words), "shingle-sets")
    files = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / FILE_DOCUMENTS))

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        return keep_evenly(df, purpose, files)

    sets = keep(rows.where("set_key is not null").groupBy(F.col("set_key").alias("key"))
                .agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n"),
                     F.any_value("signature").alias("signature")), "distinct-sets")
    buckets = _buckets(sets)
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = keep(buckets.join(shared, "bucket"), "buckets")
    # The text that others were copied from shares the most buckets with the most sets.
    central = members.groupBy("key").agg(F.sum("members").alias("central"))
    members = keep(members.join(central, "key").select("bucket", "key", "n", "central", F.col("key").alias("component")), "buckets")
    # No smaller set can reach the similarity with a larger one beyond this ratio of sizes.
    alike = F.expr(f"component <> to_component and 100 * least(n, to_n) >= {percent} * greatest(n, to_n)")

    def full_sets(keys: DataFrame) -> DataFrame:
        return _full_sets(keys, sets, docs, id_col, text_col, shingle_words, files)

    groups = sets.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    for turn in itertools.count():
        # First with the most central one, then with others in random order, until little is apart or nothing more is linked.
        first = F.struct(-F.col("central"), "key", "n", "component")
        order = F.struct(F.xxhash64("key", F.lit(turn)), "key", "n", "component") if turn else first
        hubs = (members.groupBy("bucket").agg(F.min(order).alias("hub"), F.min(first).alias("main"),
                                              F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low <> high")
                .selectExpr("bucket", "hub.key to", "hub.n to_n", "hub.component to_component", "main.component main"))
        members = keep(members.join(hubs, "bucket").withColumn("apart", F.expr("component <> main")), "buckets")
        if turn and _meetings(members) <= MEETINGS:
            break
        pairs = members.where(alike).select(F.greatest("key", "to").alias("a"), F.least("key", "to").alias("b"))
        pairs = keep(_similar_signatures(pairs.distinct(), sets, percent / 100, miss), "candidates")
        found = keep(_links(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("key"))), percent), "links")
        if found.isEmpty():
            break
        groups = keep(connected_components(groups.union(found), files).toDF("a", "b"), "components")
        members = (members.select("bucket", "key", "n", "central").join(groups.toDF("key", "component"), "key", "left")
                   .select("bucket", "key", "n", "central", F.coalesce("component", "key").alias("component")))
        members = keep(members, "buckets")
    # What is still apart from the most central one meets all members of its bucket.
    pairs = keep(_apart_candidates(members, sets, percent, miss, files), "candidates")
    blocks = keep(_block_keys(pairs), "blocks")
    found = keep(_block_links(pairs, blocks, full_sets(blocks.select(F.explode("keys").alias("key"))), percent, files), "links")
    groups = connected_components(groups.union(found), files)

    lowest = (groups.join(sets.select(F.col("key").alias("node"), "id"), "node")
              .groupBy("component").agg(F.min("id").alias("component_id")))
    labels = sets.join(groups, sets["key"] == groups["node"], "left").join(lowest, "component", "left").select(
        F.col("key").alias("set_key"), sets["id"], F.coalesce("component", "key").alias("component"),
        F.coalesce("component_id", sets["id"]).alias("component_id"))
    return rows, labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, miss: float = MISS_PROBABILITY) -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both; ``component_id`` is the smallest id reachable over links.
    A document without words (null, empty or blank text) has no shingles, is
    linked with nothing and is its own component.  Repeated rows stay and share
    a component; null ids count as larger than any id.
    """
    rows, labels = _grouped(docs, id_col, text_col, shingle_words, percent, miss)
    return rows.join(labels.select("set_key", "component_id"), "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         percent: int = 80, miss: float = MISS_PROBABILITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of repeated rows one stays.  Documents without words all stay.
    """
    _, labels = _grouped(docs, id_col, text_col, shingle_words, percent, miss)
    first = F.struct(F.col("id").isNull(), "id", "set_key")
    kept = (labels.groupBy("component").agg(F.min(first).alias("first"))
            .selectExpr("first.set_key kept_key", "first.id kept_id"))
    kept = keep_table(kept, "kept-sets")
    schema = T.StructType([T.StructField("doc", docs.schema), T.StructField("set_key", T.LongType()),
                           T.StructField("empty", T.BooleanType())])

    def tag(batches):
        for batch in batches:
            keys = [set_key(found) for found in shingle_sets(batch.column(0).field(text_col).cast(pa.string()), shingle_words)]
            empty = [key is None for key in keys]
            # Documents without words are spread over tasks by their place in the batch.
            spread = textbytes.mix(np.arange(len(keys), dtype=np.uint64)).view(np.int64).tolist()
            keys = [other if key is None else key for key, other in zip(keys, spread)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(empty, pa.bool_())],
                                             ["doc", "set_key", "empty"])

    tagged = docs.select(F.struct(*docs.columns).alias("doc")).mapInArrow(tag, schema)
    same = (F.col("set_key") == F.col("kept_key")) & ~F.col("empty")
    wanted = F.col("empty") | F.col(f"doc.{id_col}").eqNullSafe(F.col("kept_id")) & F.col("kept_key").isNotNull()
    copy = F.row_number().over(Window.partitionBy("set_key").orderBy("empty"))
    return (tagged.join(kept, same, "left").where(wanted).withColumn("copy", copy)
            .where("empty or copy = 1").select("doc.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their word pairs; the smallest id of each group is kept."""
    found = near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
