"""Shards of equal row counts, cut from a Hilbert curve through several properties of the rows.

Rows that are close in all properties at once lie close on the curve, so that each shard covers a
small range of every property, and a filter on any of them can skip most shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.session import materialize


def text_rank(column: Column) -> Column:
    """A number that orders strings by their first six bytes, for use as a dimension."""
    return F.conv(F.rpad(F.hex(F.substring(column.cast("string").cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def quantized(df: DataFrame, dimensions: Mapping[str, Column], bits: int) -> DataFrame:
    """Adds ``_cell``: for each dimension, how many of its ``2**bits - 1`` quantiles lie below the row's value.

    The quantiles cover all rows; NULL gets cell 0.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(c.cast("double"), shares).alias(name) for name, c in dimensions.items())).first()
    below = lambda name, c: F.size(F.filter(F.array(*map(F.lit, cuts[name] or [0.0])), lambda cut: cut < c))
    return df.withColumn("_cell", F.array(*(F.when(c.isNull(), 0).otherwise(below(name, c.cast("double"))) for name, c in dimensions.items())))


def with_hilbert_index(df: DataFrame, dimensions: int, bits: int) -> DataFrame:
    """Replaces ``_cell`` with ``_curve``, its position on the Hilbert curve.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the turns from the highest bit
    down, apply the Gray code, and interleave the bits.
    """
    turns = F.array(*(F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("dim")) for b in range(bits - 1, 0, -1) for i in range(dimensions)))

    def turn(cell: Column, step: Column) -> Column:
        own, low = F.get(cell, step["dim"]), step["bit"] - 1
        flips = own.bitwiseAND(step["bit"]) != 0
        swap = F.when(flips, low).otherwise(cell[0].bitwiseXOR(own).bitwiseAND(low))
        return F.transform(cell, lambda v, i: F.when((i == 0) | ((i == step["dim"]) & ~flips), v.bitwiseXOR(swap)).otherwise(v))

    turned = df.withColumn("_cell", F.reduce(turns, F.col("_cell"), turn))
    xor = lambda values: F.reduce(values, F.lit(0), lambda a, b: a.bitwiseXOR(b))
    gray = turned.withColumn("_cell", F.transform("_cell", lambda v, i: xor(F.slice("_cell", F.lit(1), i + 1))))
    last = F.element_at("_cell", -1)
    flipped = gray.withColumn("_low", xor(F.array(F.lit(0), *(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0) for b in range(1, bits)))))
    bit = lambda i, b: F.shiftright(F.col("_cell")[i].bitwiseXOR(F.col("_low")), b).bitwiseAND(F.lit(1)).cast("long")
    place = sum((F.shiftleft(bit(i, b), b * dimensions + dimensions - 1 - i) for b in range(bits) for i in range(dimensions)), F.lit(0).cast("long"))
    return flipped.withColumn("_curve", place).drop("_cell", "_low")


def assign_shards(df: DataFrame, dimensions: Mapping[str, Column], shards: int, ties: Sequence[str], bits: int = 5) -> DataFrame:
    """Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard); shard sizes differ by one row at most.

    Rows are sorted by their place on the curve, then by the columns ``ties``, and the order is cut
    into equal runs.  The sort deals rows out by ranges of curve and ties together, so that no value
    of a dimension, however common, has to fit one task; a row's rank is its place in its partition
    plus the sizes of the partitions before.  All columns and repeated rows are kept, NULLs sort
    first, and an empty table gives an empty result.
    """
    indexed = with_hilbert_index(quantized(df, dimensions, bits), len(dimensions), bits)
    keys = ["_curve", *ties]
    ranked = materialize(indexed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = ranked.groupBy(part.alias("_part")).count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"), F.sum("count").over(Window.partitionBy()).alias("_rows"))
    return (
        ranked.withColumn("_part", part)
        .join(before, "_part")
        .withColumn("_rank", F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn("shard", F.expr(f"int(_rank * {shards} div _rows)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _rows + {shards - 1}) div {shards}"))
        .select(*df.columns, "shard", "slot")
    )


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All ``documents`` in shards by source, language and length: ids, sizes and checksums with their places."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    dimensions = {"source": text_rank(F.col("source")), "lang": text_rank(F.col("lang")), "size": F.col("size")}
    placed = assign_shards(rows, dimensions, shards, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
