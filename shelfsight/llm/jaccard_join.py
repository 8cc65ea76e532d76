"""Joining documents whose sets of word shingles are similar, by signatures of parts of the shingle domain.

The method follows Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (VLDB 2006).
Sets fall into bands by size.  In a band, the domain of all shingles is cut into parts, and a set's
shingles within one part make a signature.  Similar sets differ in so few shingles that these can't
touch all parts, so that the sets share signatures.  Large sets first keep one shingle in 2, 4, 8, ...,
chosen by hash, which leaves every band with sets of much the same size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.shingles import mix, shingle_sets
from shelfsight.llm.texts import text_slices
from shelfsight.operators.graph import connected_components
from shelfsight.session import materialize

PARTS = 48
#: Sets with a similarity of 0.75 or more share this many signatures, or all but a quarter of them in smaller sets.
#: It is certain for sets below ``PARTS`` shingles; else a pair falls short with a probability below 1e-6.
SHARED = 4
SIMILAR = 75
SAMPLED = 192
BROADCAST_IDS = 1_000_000


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set in its own band, and in the next if a similar set can lie there.

    Below ``PARTS`` shingles each shingle is a part of its own.
    """
    size, out = len(shingles), []
    own = max(0, (size // PARTS).bit_length())
    for band in range(own, (size * 100 // SIMILAR // PARTS).bit_length() + 1):
        if band == 0:
            out.append(mix(shingles + np.uint64(1)))
            continue
        kept = shingles[(shingles >> np.uint64(40)) & np.uint64((1 << band - 1) - 1) == 0]
        part = (kept % np.uint64(PARTS)).astype(np.int64)
        sums = np.zeros(PARTS, np.uint64)
        np.add.at(sums, part, mix(kept))
        used = np.bincount(part, minlength=PARTS) > 0
        out.append(mix(sums + np.arange(PARTS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))[used])
    return np.concatenate(out)


def _describe(rows: DataFrame) -> DataFrame:
    """Adds to each row the size of its set, a 128-bit hash that only equal sets share, and the set's signatures."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = shingle_sets(texts)
            hashes = [f"{int(mix(s).sum()):x}:{int(mix(s * np.uint64(3)).sum()):x}" if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"), pa.array(map(len, sets), pa.int64()), pa.array(hashes, pa.string()), pa.array([signatures(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["id", "text_hash", "n_shingles", "set_hash", "signatures"],
            )

    return rows.mapInArrow(describe, "id long, text_hash long, n_shingles long, set_hash string, signatures array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of representatives that share enough signatures and whose texts are similar in fact."""
    of = lambda side: sets.select(F.col("first").alias(side), F.col("signatures").alias(f"signatures_{side}"), F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * SIMILAR / 100)).alias(f"needed_{side}"), F.col("text_hash").alias(f"hash_{side}"))
    likely = materialize(
        pairs.join(of("a"), "a").join(of("b"), "b")
        .where(F.size(F.array_intersect("signatures_a", "signatures_b")) >= F.least("needed_a", "needed_b"))
        .select("a", "b", "hash_a", "hash_b")
    )
    wanted = likely.select(F.col("a").alias("id"), F.col("hash_a").alias("text_hash")).union(likely.select("b", "hash_b")).distinct()
    texts = rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, ["id", "text_hash"], "left_semi")
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text_hash").alias(f"hash_{name}"), F.col("text").alias(f"text_{name}"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, a in text_slices([batch], "text_a"):
                b = [t or b"" for t in part.column("text_b").cast(pa.binary()).to_pylist()]
                keep = []
                for x, y in zip(shingle_sets(a), shingle_sets(b)):
                    common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    keep.append(100 * common >= SIMILAR * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialize(likely.join(side("a"), ["a", "hash_a"]).join(side("b"), ["b", "hash_b"]).select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


def _looked_at(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A band and the set's shingles to look at in it: all of them, or in higher bands a sample by hash."""
    size = len(shingles)
    for band in range((size // SAMPLED).bit_length(), (size * 100 // SIMILAR // SAMPLED).bit_length() + 1):
        kept = shingles[(shingles >> np.uint64(40)) & np.uint64((1 << band) - 1) == 0]
        yield band, kept


def _crossing(rows: DataFrame, open_: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of documents from different components that can be similar still.

    With shingles in order of rarity, those before the first one that two sets share are in one set alone.
    Of similar sets x and y, x has at most (100 |x| - SIMILAR |y|) / (100 + SIMILAR) such shingles.  So each
    place in x has a reach, 100 |x| - (100 + SIMILAR) * (shingles before it): x meets there only sets
    y with SIMILAR |y| within it, and where x is within the reach of y.  Where a set is sampled, fewer shingles
    count as before a place, to keep the risk below 1e-6.
    """
    wanted = open_.select(F.col("first").alias("id"), "text_hash", "component")
    texts = rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, ["id", "text_hash"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, slice_ in text_slices(batches):
            at, sizes, looked, found = [], [], [], [np.zeros(0, np.uint64)]
            for i, shingles in enumerate(shingle_sets(slice_)):
                for band, kept in _looked_at(shingles):
                    at += [i] * len(kept)
                    sizes += [len(shingles)] * len(kept)
                    looked += [len(kept)] * len(kept)
                    found.append(mix(kept + np.uint64(band)))
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(at), part.column("component").take(at), pa.array(sizes, pa.int32()), pa.array(looked, pa.int32()), pa.array(np.concatenate(found).view(np.int64))],
                ["id", "component", "size", "looked", "shingle"],
            )

    uses = texts.select("id", "component", "text").mapInArrow(look, "id long, component long, size int, looked int, shingle long")
    by_shingle = Window.partitionBy("shingle")
    # Shingles that no other set holds come first in any case; they are only counted.
    shared = F.when(F.col("users") > 1, F.struct("users", "shingle"))
    sets = uses.withColumn("users", F.count("*").over(by_shingle)).groupBy("id", "component", "size", "looked").agg(F.count_if(F.col("users") == 1).alias("alone"), F.collect_set(shared).alias("shared"))
    placed = sets.select("id", "component", F.col("size").cast("long").alias("size"), "looked", "alone", F.posexplode(F.array_sort("shared")).alias("place", "use"))
    excess = F.ceil(2.3 * F.sqrt(F.col("looked") * (1 - F.col("looked") / F.col("size"))))
    before = F.floor(F.greatest(F.col("alone") + F.col("place") - excess, F.lit(0)) * F.col("size") / F.col("looked"))
    placed = placed.select("id", "component", "size", (F.col("size") * 100 - before * (100 + SIMILAR)).alias("reach"), F.col("use.shingle").alias("shingle"))
    rare = placed.where(F.col("reach") * 100 >= F.col("size") * SIMILAR * SIMILAR)
    apart = F.min("component").over(by_shingle) != F.max("component").over(by_shingle)
    # Components meet first, then their documents: a large component alone makes no pairs.
    met = materialize(
        rare.withColumn("apart", apart).where("apart").groupBy("shingle", "component")
        .agg(F.min("size").alias("least"), F.max("reach").alias("reach"), F.collect_list(F.struct("id", "size", "reach")).alias("sets"))
    )
    side = lambda name: met.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("component", "least", "reach", "sets")))
    within = lambda reach, size: F.col(reach) >= F.col(size) * SIMILAR
    both = side("a").join(side("b"), "shingle").where((F.col("component_a") < F.col("component_b")) & within("reach_a", "least_b") & within("reach_b", "least_a"))
    both = both.select(F.explode("sets_a").alias("a"), "sets_b").select("a", F.explode("sets_b").alias("b"))
    return both.where(within("a.reach", "b.size") & within("b.reach", "a.size")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id)`` for every row: groups of documents linked by similar texts.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest id reachable by links.  A text of fewer than five words is one
    shingle.  Texts that are NULL, empty or blank, and rows with a NULL id, link with nothing.  Rows that
    repeat an id are compared one by one, and the id joins their groups.  Ids are whole numbers.

    Equal sets are represented by one document.  Then each signature links its documents to the first
    of them, which settles large groups of near copies with one pair for each document.  Only
    documents of different groups that still share a signature are compared with each other, where they
    share one of their rarer shingles, which similar documents must: a passage that many documents
    hold doesn't bring them together.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    described = materialize(_describe(rows))
    sets = materialize(
        described.where(F.col("set_hash").isNotNull() & F.col("id").isNotNull())
        .groupBy("set_hash")
        .agg(F.min_by(F.struct("id", "text_hash", "n_shingles", "signatures"), "id").alias("one"))
        .select("set_hash", F.col("one.id").alias("first"), "one.text_hash", "one.n_shingles", "one.signatures")
    )
    by_signature = Window.partitionBy("signature")
    signed = sets.select("first", F.explode("signatures").alias("signature"))
    met = materialize(signed.withColumn("lead", F.min("first").over(by_signature)).withColumn("last", F.max("first").over(by_signature)).where(F.col("lead") != F.col("last")).drop("last"))
    links = _similar(met.where(F.col("lead") != F.col("first")).select(F.col("lead").alias("a"), F.col("first").alias("b")).distinct(), sets, rows)

    groups = connected_components(links, src="a", dst="b", node="first")
    grouped = met.join(groups, "first", "left").withColumn("component", F.coalesce("component", "first"))
    apart = F.min("component").over(by_signature) != F.max("component").over(by_signature)
    open_ = materialize(grouped.withColumn("apart", apart).where("apart").select("first", "component").distinct())
    crossing = _crossing(rows, sets.join(open_, "first").select("first", "component", "text_hash"))
    links = links.union(_similar(crossing, sets, rows))

    groups = connected_components(links, src="a", dst="b", node="first")
    named = sets.select("set_hash", "first").join(groups, "first", "left").select("set_hash", F.coalesce("component", "first").alias("component_id"))
    return described.join(named, "set_hash", "left").select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar texts among all ``documents``."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those similar to a kept one with a smaller id.

    Rows with a NULL id stay, and so do all rows of a kept id.
    """
    dropped = similar_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti")
