"""Short codes for embedding vectors: each part of a vector is replaced by the number of a typical part.

Vectors are cut into equal parts, and each part position has a codebook of a few
entries, fitted by alternating between assigning parts to their nearest entry and
moving entries to the mean of their parts.  All arithmetic is on integers, so results
don't depend on how rows are spread over tasks.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others by distance.  From some entry, the search walks that entry's list; on meeting a
nearer entry it goes on with the list of that one.  It may stop where the list is
farther from the present entry than twice that entry's own distance, as by the
triangle inequality nothing nearer can follow.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.tables import corpus_table, keep_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Integer steps of one unit of a vector's component.
SCALE = 4096
#: Largest size of an integer component, so that sums of squares fit 64 bits.
_LARGEST = 1 << 27
#: Vectors searched at once.
_BATCH = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers: row, part, component within the part."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    width, rest = divmod(len(flat), len(vectors))
    if rest or width % parts or (np.diff(vectors.offsets.to_numpy()) != width).any():
        raise ValueError(f"vectors must be equally long and divide into {parts} parts")
    if len(flat) and np.abs(flat).max() > _LARGEST:
        raise ValueError(f"vector components must lie within {_LARGEST // SCALE} of 0")
    return flat.astype(np.int64).reshape(len(vectors), parts, width // parts)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point, the lower number on ties.

    Orchard's search from entry 0, one step for all points at a time.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    number = np.arange(len(points))
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    step = np.zeros(len(points), np.int64)
    while len(number):
        present = best[number]
        entry = lists[present, step[number]]
        going = between[present, entry] <= 4 * distance[number]
        number, entry = number[going], entry[going]
        new = ~visited[number, entry]
        at, to = number[new], entry[new]
        visited[at, to] = True
        apart = ((points[at] - entries[to]) ** 2).sum(1)
        step[number] += 1
        nearer = (apart < distance[at]) | ((apart == distance[at]) & (to < best[at]))
        at = at[nearer]
        best[at], distance[at], step[at] = to[nearer], apart[nearer], 0
        number = number[step[number] < len(entries)]
    return best, distance


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part and entry; none for an empty table."""
    rows = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).collect()
    if not rows:
        return np.empty((parts, 0, 0), np.int64)
    return _steps(pa.array([list(r[0]) for r in rows], pa.list_(pa.float64())), parts).transpose(1, 0, 2)


def _assigned(batches, codebooks: np.ndarray):
    """Batches of rows with their vectors as whole numbers, the entry of each part and its squared distance."""
    for whole in batches:
        for lo in range(0, whole.num_rows, _BATCH):
            batch = whole.slice(lo, _BATCH)
            steps = _steps(batch.column(0), len(codebooks))
            found = [nearest_entries(steps[:, p], book) for p, book in enumerate(codebooks)]
            yield batch, steps, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, rounded down.

    Each task adds up its own parts, so only one row for each used entry leaves it.
    """
    parts, entries, width = codebooks.shape

    def sums(batches):
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for _, steps, nearest, _ in _assigned(batches, codebooks):
            for p in range(parts):
                np.add.at(totals, (nearest[p] + p * entries, slice(1, None)), steps[:, p])
            totals[:, 0] += np.bincount((nearest + np.arange(parts)[:, None] * entries).ravel(), minlength=len(totals))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in totals[used].T)],
                                         ["entry", *(f"c{k}" for k in range(width + 1))])

    columns = [f"c{k}" for k in range(width + 1)]
    rows = vectors.mapInArrow(sums, ", ".join(f"{c} long" for c in ["entry", *columns]))
    moved = codebooks.copy().reshape(parts * entries, width)
    for entry, count, *total in rows.groupBy("entry").agg(*[F.sum(c) for c in columns]).collect():
        moved[entry] = [t // count for t in total]
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) fitted on all usable vectors.

    They start at the vectors with the smallest ids; an entry that no part is nearest to
    stays where it is.  With fewer vectors than entries there are as many entries as vectors.
    """
    kept = vectors.where(usable(F.col(vector_col)))
    codebooks = first_codebooks(kept, id_col, vector_col, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _moved(kept.select(vector_col), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's code (two hex digits a part) and squared error, beside its other columns in ``row``.

    Null vectors and those with null or non-finite components are left out; repeated rows stay.
    """
    rest = [c for c in vectors.columns if c != vector_col]
    packed = vectors.where(usable(F.col(vector_col))).select(vector_col, F.struct(*rest).alias("row"))

    def codes(batches):
        for batch, _, nearest, distances in _assigned(batches, codebooks):
            text = [bytes(c).hex() for c in nearest.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(text, pa.string()), pa.array(distances.sum(0))],
                                             ["row", "code", "error"])

    return packed.mapInArrow(codes, f"row {packed.schema['row'].dataType.simpleString()}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label's vectors together, and the codebooks' digest.

    The label's sum is joined to the rows rather than taken in a window: a label may hold any share of them.
    """
    vectors = corpus_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    coded = keep_table(encode_vectors(vectors, codebooks).select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
