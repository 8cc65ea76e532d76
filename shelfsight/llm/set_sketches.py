"""Pairs of sets that can be similar, told by their sizes and by short sketches of them.

The sketches are those of Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches" (WWW 2014).  Each element of a set flips one bit, so that the bits in which two sketches differ
come from the elements that are in one set alone.  There are at least as many of these as such bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.graph import connected_components

WORDS = 16
BITS = 64 * WORDS
#: Sets of a bucket that one task compares with others at a time.
SLICE = 4096


def sketch_words(element: Column) -> list[Column]:
    """Aggregates ``word0``, ``word1``, ... of a set's distinct 64-bit hashes: its sketch."""
    word, bit = element.bitwiseAND(F.lit(WORDS - 1)), F.shiftrightunsigned(element, 8).bitwiseAND(F.lit(63)).cast("int")
    flipped = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return [F.coalesce(F.bit_xor(F.when(word == i, flipped)), F.lit(0).cast("long")).alias(f"word{i}") for i in range(WORDS)]


def _can_be_similar(similarity: float) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow the similarity.

    Large sets that differ in the most elements allowed flip some bits twice.  Their sketches differ in a number of
    bits with a known mean and spread; a similar pair exceeds the bound of five times the spread with a
    probability below 1e-6.
    """
    a, b = F.col("size_a"), F.col("size_b")
    near = (a >= b * similarity - 1e-9) & (b >= a * similarity - 1e-9)
    apart = (a + b) * ((1 - similarity) / (1 + similarity)) + 1e-9
    mean = (1 - F.exp(apart * (-2 / BITS))) * (BITS / 2)
    bound = F.least(apart, mean + 5 * F.sqrt((1 - F.exp(apart * (-4 / BITS))) * (BITS / 4)))
    differing = sum((F.bit_count(F.col(f"word{i}_a").bitwiseXOR(F.col(f"word{i}_b"))) for i in range(1, WORDS)), F.bit_count(F.col("word0_a").bitwiseXOR(F.col("word0_b"))))
    return near & (differing <= bound)


def _sides(*names: str) -> list[Column]:
    """The fields of the structs ``a`` and ``b`` as columns ``<field>_a`` and ``<field>_b``."""
    return [F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "ab" for name in names]


def _neighbours(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of sets from different components that are next to each other in a bucket and can be similar."""
    member = F.struct("key", "component", *sketches.columns[1:])
    before = F.lag(member).over(Window.partitionBy("bucket").orderBy("place", "key"))
    pairs = members.join(sketches, "key").select(member.alias("a"), before.alias("b")).select(*_sides("key", "component", *sketches.columns[1:]))
    return _ordered(pairs.where((F.col("component_a") != F.col("component_b")) & _can_be_similar(similarity)))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def _crossing(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of sets from different components that share a bucket and can be similar.

    The sets of a bucket's largest component meet only those outside it, so that it makes no work alone.
    Large buckets are dealt over several tasks.
    """
    by_bucket = Window.partitionBy("bucket")
    met = members.withColumn("apart", F.min("component").over(by_bucket) != F.max("component").over(by_bucket)).where("apart")
    met = met.withColumn("of_component", F.count("*").over(Window.partitionBy("bucket", "component")))
    met = met.withColumn("main", F.max(F.struct("of_component", "component")).over(by_bucket)["component"])
    met = met.withColumn("slices", F.ceil(F.count("*").over(by_bucket) / SLICE).cast("int")).select("bucket", "key", "component", "main", "slices")
    met = met.join(sketches, "key")
    outside = met.where(F.col("component") != F.col("main")).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    everyone = met.withColumn("slice", F.pmod(F.hash("key"), "slices"))
    side = lambda df, name: df.select("bucket", "slice", *(F.col(c).alias(f"{c}_{name}") for c in ("key", "component", "main", *sketches.columns[1:])))
    once = (F.col("component_b") == F.col("main_b")) | (F.col("key_a") < F.col("key_b"))
    return _ordered(side(outside, "a").join(side(everyone, "b"), ["bucket", "slice"]).where((F.col("component_a") != F.col("component_b")) & once & _can_be_similar(similarity)))


def links_between(open_: DataFrame, members: DataFrame, sketches: DataFrame, similarity: float, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``(a, b)`` that join the components of ``open_``, ``(key, component)``, wherever similar sets share a bucket.

    ``members`` holds ``(bucket, key, place)``, ``sketches`` holds ``(key, size, word0, word1, ...)``, and ``similar`` keeps
    the pairs that are similar in fact.  Neighbours by ``place`` are compared first.  This joins most of a large
    group of near copies with a few pairs for each; only what is apart still is compared with all others.
    """
    links = similar(_neighbours(members.join(open_, "key"), sketches, similarity))
    known = open_.select(F.col("key").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.union(links), src="a", dst="b", node="key")
    grouped = members.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    return links.union(similar(_crossing(grouped, sketches, similarity)))
