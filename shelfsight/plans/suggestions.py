"""Trained library objects for products whose training name matches none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions.text import name_key
from shelfsight.session import materialize
from shelfsight.sources.raw import RawTables


def _runs(key: Column, length: int) -> Column:
    """The distinct runs of ``length`` characters of a key with a space at either end."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(padded) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(padded, at, F.lit(length))))


def _bounded(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``wanted`` with ``bound``, the distance to some key of ``known``: the nearest is no further away.

    Each run of characters stands for one key that holds it, so that a key is measured against a few others only.
    """
    runs = lambda name: F.explode(F.concat(*(_runs(F.col(name), n) for n in (2, 4, 8)))).alias("run")
    holders = known.select("known", runs("known")).groupBy("run").agg(F.min("known").alias("known"))
    measured = wanted.select("wanted", runs("wanted")).join(holders, "run").select("wanted", "known").distinct()
    nearest = measured.groupBy("wanted").agg(F.min(F.levenshtein("wanted", "known")).alias("bound"))
    shortest = known.agg(F.min(F.char_length("known"))).scalar()
    farthest = F.greatest(F.char_length("wanted"), shortest)
    return wanted.join(nearest, "wanted", "left").select("wanted", F.coalesce("bound", farthest).alias("bound"))


def nearest_keys(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``(wanted, known, distance)``: for each text of ``wanted`` all of ``known`` at the smallest edit distance.

    Both tables hold distinct, filled texts in the column of their name.  One
    edit changes at most two pairs of neighbouring characters.  Texts at most
    ``bound`` edits apart therefore share one of any ``2 * bound + 1`` pairs,
    and the rarest ones are looked up.  A text with fewer pairs than that
    resembles none, and meets all whose length allows such a distance.
    """
    # A length is written with a sign that no pair of characters holds.
    length = lambda n: F.concat(F.lit("#"), n.cast("string"))
    pairs = known.select("known", F.explode(_runs(F.col("known"), 2)).alias("token"))
    tokens = pairs.unionByName(known.select("known", length(F.char_length("known")).alias("token")))
    holders = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("holders"))

    bounded = materialize(_bounded(wanted, known))
    by_rarity = (
        bounded.select("wanted", "bound", F.explode(_runs(F.col("wanted"), 2)).alias("token"))
        .join(holders, "token", "left")
        .groupBy("wanted", "bound").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(0)).alias("n"), "token")))["token"].alias("pairs"))
    )
    size, needed = F.char_length("wanted"), 2 * F.col("bound") + 1
    lengths = F.transform(F.sequence(F.greatest(size - F.col("bound"), F.lit(1)), size + F.col("bound")), length)
    looked_up = F.when(F.size("pairs") >= needed, F.slice("pairs", F.lit(1), needed)).otherwise(lengths)
    met = by_rarity.select("wanted", "bound", F.explode(looked_up).alias("token")).join(tokens, "token")
    possible = met.where(F.abs(size - F.char_length("known")) <= F.col("bound")).select("wanted", "bound", "known").distinct()
    near = materialize(possible.withColumn("distance", F.levenshtein("wanted", "known")).where(F.col("distance") <= F.col("bound")).drop("bound"))
    return near.join(near.groupBy("wanted").agg(F.min("distance").alias("distance")), ["wanted", "distance"]).select("wanted", "known", "distance")


def library_match_suggestions(products: DataFrame, library_objects: DataFrame) -> DataFrame:
    """Per product without a library object of its training name: the objects with the most similar names.

    Names are compared in lower case, without accents, by their letters and
    digits; ``distance`` counts the characters to insert, delete or replace.
    All objects at the smallest distance are returned, however large it is.
    """
    names = library_objects.select(F.col("name").alias("train_name"))
    unmatched = (
        products.where(F.col("train_name").isNotNull()).join(names, "train_name", "left_anti")
        .select("prod_id", "train_name", name_key("train_name").alias("wanted")).where(F.col("wanted") != "")
    )
    objects = library_objects.select("library_object_id", "name", name_key("name").alias("known")).where(F.col("known") != "")
    nearest = nearest_keys(unmatched.select("wanted").distinct(), objects.select("known").distinct())
    return (
        unmatched.join(nearest, "wanted").join(objects, "known")
        .select("prod_id", "train_name", "library_object_id", "name", "distance").distinct()
    )


def build_library_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return library_match_suggestions(raw["products"], raw["library_objects"])


# --- reference SQL (DuckDB) -------------------------------------------------------

_KEY = "regexp_replace(strip_accents(lower({c})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"

# DuckDB measures distances in bytes; keys without other than Latin letters have one for each character.
LIBRARY_MATCH_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT prod_id, train_name, {_KEY.format(c='train_name')} AS wanted FROM products
           WHERE train_name IS NOT NULL AND train_name NOT IN (SELECT name FROM library_objects WHERE name IS NOT NULL)),
l AS (SELECT library_object_id, name, {_KEY.format(c='name')} AS known FROM library_objects),
d AS (SELECT prod_id, train_name, library_object_id, name, CAST(levenshtein(wanted, known) AS INTEGER) AS distance
      FROM p CROSS JOIN l WHERE wanted <> '' AND known <> '')
SELECT * FROM d QUALIFY distance = min(distance) OVER (PARTITION BY prod_id)
"""
