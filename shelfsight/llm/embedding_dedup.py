"""Near-duplicate vectors by cosine, from products of 8-bit tiles with a bound on their error."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.graph import connected_components
from shelfsight.session import materialize

_ROWS = 512


def quantize(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit levels of unit vectors, each vector's scale, and the length of what rounding took from it."""
    scale = np.abs(unit).max(axis=1) / 127
    levels = np.rint(unit / scale[:, None])
    return levels.astype(np.float32), scale, np.linalg.norm(unit - levels * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of unit vectors whose double-precision cosine reaches the threshold.

    Let a unit vector x be its levels plus a rest of length e, and y likewise with f.  The product of
    the levels then misses x.y by e + f + ef at most.  Only pairs that this leaves open are computed
    in full.  The levels' products are whole numbers, which single precision holds exactly up to
    1040 dimensions.
    """
    (a, scale_a, rest_a), (b, scale_b, rest_b) = quantize(left), quantize(right)
    f = rest_b.max(initial=0)
    least = ((threshold - rest_a - f - rest_a * f - 1e-5) / scale_a).astype(np.float32)[:, None]
    for at in range(0, len(a), _ROWS):
        rough = a[at : at + _ROWS] @ b.T
        rough *= scale_b.astype(np.float32)
        i, j = np.nonzero(rough >= least[at : at + _ROWS])
        for k in range(0, len(i), 1 << 17):
            x, y = i[k : k + (1 << 17)] + at, j[k : k + (1 << 17)]
            hit = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            yield x[hit], y[hit]


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Makes ``root``, which maps each number to the least of its group, hold the groups that the pairs connect."""
    while len(apart := np.flatnonzero(root[i] != root[j])):
        a, b = root[i[apart]], root[j[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Links of each vector within a tile of two blocks, and another vector that stands for its group in the tile."""
    times, own, other = (tile.column(c).to_numpy() for c in ("times", "own", "other"))
    lengths, column = pc.list_value_length(tile.column("vector")).to_numpy(), tile.column("vector").combine_chunks()
    links, root = np.zeros(len(times), np.int64), np.arange(len(times))

    def unit(rows: np.ndarray, n: int) -> np.ndarray:
        x = column.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(-1, n)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    low = np.minimum(own, other)[0]
    for n in np.unique(lengths):
        first, second = np.flatnonzero((lengths == n) & (own == low)), np.flatnonzero((lengths == n) & (own != low))
        alone = (own == other).all()
        if not len(first) or not (alone or len(second)):
            continue
        left = unit(first, n)
        for i, j in close_pairs(left, left if alone else unit(second, n), threshold):
            i, j = first[i], (first if alone else second)[j]
            if alone:
                i, j = i[i != j], j[i != j]
            else:
                links += np.bincount(j, times[i], len(links)).astype(np.int64)
            links += np.bincount(i, times[j], len(links)).astype(np.int64)
            join_roots(root, i, j)
    linked, ids = np.flatnonzero(links), tile.column("first")
    return pa.table({"key": tile.column("key").take(linked), "links": links[linked], "from": ids.take(linked), "to": ids.take(root[linked])})


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", block: int = 4096) -> DataFrame:
    """``(id_column, n_links, component_id, kept)`` for every row: vectors linked by a cosine of at least ``threshold``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the row whose id that is.  Vectors that are NULL, empty, all zero or hold
    NULL or non-finite components, and rows with a NULL id, have no links.  Vectors of different
    lengths are never linked.  Rows that repeat an id are compared one by one, and the id joins their
    components.  Other columns are not read.

    Equal vectors are compared once, however many rows share them.  The distinct ones are dealt into
    blocks, and each two blocks meet in one task as a tile.  A tile returns a number of links for each
    vector and one edge that places it in its group, not the links themselves.  The work is quadratic
    in the number of distinct vectors, in equal tiles.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    key = F.concat_ws(":", F.xxhash64(vector), F.hash(vector), F.size(vector))
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"), F.when(F.coalesce(usable, F.lit(False)), key).alias("key"))
    distinct = materialize(rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("times"), F.any_value("vector").alias("vector")))
    blocks = -(-distinct.count() // block) or 1
    tiles = distinct.withColumn("own", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    id_type = rows.schema["id"].dataType.simpleString()
    found = materialize(
        tiles.groupBy(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .applyInArrow(lambda tile: _compare_tile(threshold, tile), f"key string, links long, from {id_type}, to {id_type}")
    )
    groups = connected_components(found.select("from", "to").distinct(), src="from", dst="to", node="first")
    summary = distinct.select("key", "first", "times").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(groups, "first", "left")
    summary = summary.select("key", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return (
        rows.select("id", "key").join(summary, "key", "left")
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
