"""Compressing vectors to codes: one codebook for each part of a vector, learned from the vectors themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.session import stored

#: Components count in steps of 1/256 and are held within 2**26 steps, which keeps all distances exact.
STEPS, LIMIT = 256, 1 << 26
#: Cells that a task remembers for each part; beyond that it starts afresh.
_CELLS = 1 << 16


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole steps, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(np.clip(flat * STEPS, -LIMIT, LIMIT)).astype(np.int64).reshape(len(vectors), -1)


class GridCells:
    """Nearest codebook entries, found through a grid whose cells remember which entries can be nearest.

    For a cell, an entry is out of question if its least distance to the cell's box exceeds the
    greatest distance of another entry.  What remains is computed once for each cell that holds a
    vector and then kept; only these entries are compared with the vectors in full.
    """

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        # A cell is as wide as entries lie apart on average along a side, as a power of two.
        spread = np.ptp(codebook, 0).max() / len(codebook) ** (1 / codebook.shape[1]) if len(codebook) else 0
        self.shift = max(int(spread).bit_length() - 1, 0)
        self.numbers: dict[bytes, int] = {}
        self.candidates = np.zeros((0, 1), np.int64)

    def _open_cells(self, cells: np.ndarray) -> None:
        """Adds rows of candidates for new cells; a row is filled up with its first candidate."""
        low = cells << self.shift
        high = low + (1 << self.shift) - 1
        rows = []
        for at in range(0, len(cells), 1024):
            a, b = low[at : at + 1024, None], high[at : at + 1024, None]
            least = (np.maximum(np.maximum(a - self.codebook, self.codebook - b), 0) ** 2).sum(2)
            most = (np.maximum(np.abs(self.codebook - a), np.abs(self.codebook - b)) ** 2).sum(2)
            possible = least <= most.min(1, keepdims=True)
            width = possible.sum(1).max()
            order = np.argsort(~possible, axis=1, kind="stable")[:, :width]
            rows.append(np.where(np.take_along_axis(possible, order, 1), order, order[:, :1]))
        width = max(self.candidates.shape[1], *(r.shape[1] for r in rows))
        widen = lambda r: np.concatenate([r, np.repeat(r[:, :1], width - r.shape[1], 1)], 1)
        self.candidates = np.concatenate([widen(r) for r in (self.candidates, *rows)])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lowest among equals, and its squared distance."""
        cells, of = np.unique(parts >> self.shift, axis=0, return_inverse=True)
        keys = [row.tobytes() for row in cells]
        if len(self.numbers) > _CELLS:
            self.numbers, self.candidates = {}, self.candidates[:0]
        new = [i for i, key in enumerate(keys) if key not in self.numbers]
        if new:
            self.numbers.update(zip([keys[i] for i in new], range(len(self.numbers), len(self.numbers) + len(new))))
            self._open_cells(cells[new])
        candidates = self.candidates[np.array([self.numbers[key] for key in keys], np.int64)[of.ravel()]]
        distance = np.zeros(candidates.shape, np.int64)
        for k in range(parts.shape[1]):
            distance += (self.codebook[candidates, k] - parts[:, k, None]) ** 2
        # Candidates stand in the order of the codebook, so the first of equals is the lowest.
        best = distance.argmin(1)[:, None]
        return np.take_along_axis(candidates, best, 1)[:, 0], np.take_along_axis(distance, best, 1)[:, 0]


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch its parts, their entries and their squared distances."""
    grids = [GridCells(c) for c in codebooks]
    for batch in batches:
        if batch.num_rows:
            parts = whole_numbers(batch.column("vector")).reshape(batch.num_rows, len(codebooks), -1)
            found = [grid.nearest(parts[:, p]) for p, grid in enumerate(grids)]
            yield batch, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean, rounded down, of the parts nearest to it."""
    n, size, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n * size, width), np.int64), np.zeros(n * size, np.int64)
        for _, parts, codes, _ in _assigned(batches, codebooks):
            entry = (codes + np.arange(n) * size).ravel()
            np.add.at(total, entry, parts.reshape(-1, width))
            count += np.bincount(entry, minlength=n * size)
        used = np.flatnonzero(count)
        yield pa.record_batch({"entry": used, "count": count[used], "sums": pa.array(list(total[used]), pa.list_(pa.int64()))})

    partial = vectors.mapInArrow(sums, "entry long, count long, sums array<long>")
    # One row for each entry reaches the driver, as many as the codebooks hold.
    rows = partial.groupBy("entry").agg(F.sum("count").alias("count"), *(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width))).collect()
    out = codebooks.reshape(-1, width).copy()
    for row in rows:
        out[row[0]] = [s // row[1] for s in row[2:]]
    return out.reshape(codebooks.shape)


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id_column, code, error, label_error)`` for each usable vector, and the codebooks by part, entry and place.

    A vector is cut into equal ``parts``; a code holds two hex digits for each: the number of the nearest
    entry in that part's codebook.  ``error`` is the squared distance, in steps of 1/256 of a component,
    and ``label_error`` its sum over the rows with the same label, NULL labels together (NULL if it passes
    64 bits, which only components in the thousands can bring about).  Codebooks start
    as the parts of the vectors with the smallest ids and move to the means of what they stand for.

    Vectors that are NULL, empty or hold NULL or non-finite components are left out, and so are those
    whose length differs from the first one's.  Repeated rows count each time; among equal ids the
    smaller vector comes first, and NULL ids come last.  Fewer rows than ``entries`` give shorter
    codebooks, an empty table gives none.  Other columns are not read.  ``parts`` must divide the length.
    """
    if entries > 256:
        raise ValueError("two hex digits hold 256 entries")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")).where(_usable(F.col(vector_column)) & (F.size(vector_column) > 0))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*order).limit(1).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"{parts} parts do not divide vectors of {length} components")
    rows = rows.where(F.size("vector") == length)
    start = rows.select("id", "vector").orderBy(*order).limit(entries).collect()
    codebooks = np.zeros((parts, 0, length // parts), np.int64)
    if start:
        codebooks = whole_numbers(pa.array([r.vector for r in start], pa.list_(pa.float64()))).reshape(len(start), parts, -1).transpose(1, 0, 2)
        for _ in range(rounds):
            codebooks = _improved(rows.select("vector"), codebooks)

    digits = np.array([f"{i:02x}" for i in range(256)])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _assigned(batches, codebooks):
            texts = pc.binary_join_element_wise(*(pa.array(digits[codes[:, p]]) for p in range(parts)), "")
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "code": texts, "error": distances.sum(1)})

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = stored(rows.mapInArrow(code, f"id {types['id']}, label {types['label']}, code string, error long"))
    per_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select(F.col("id").alias(id_column), "code", "error", "label_error"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all ``embeddings``, with a digest of the codebooks."""
    codes, codebooks = vector_codes(spark.read.parquet(f"{root}/embeddings.parquet"))
    return codes.withColumn("codebooks_sha256", F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))).cast("binary"), 256))
