"""Finding documents that hold passages of benchmark items, word for word."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.session import materialize

#: Characters between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BROADCAST_WORDS = 1_000_000


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")


def _lowered(words: Column) -> Column:
    """Words joined by spaces, with A-Z in lower case."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def item_windows(items: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """``(words, items)``: every distinct run of ``width`` words, or the whole of a shorter item, with the ids of its items."""
    rows = items.select(F.col(id_column).cast("string").alias("item"), F.split(_lowered(_words(F.col(text_column))), " ").alias("all")).where(F.col("all")[0] != "")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - width + 1))
    return rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, F.lit(width)))).alias("words")).groupBy("words").agg(F.collect_set("item").alias("items"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Adds to each window its rarest word among all documents, ``anchor``, and the word's place in it, ``at``."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct().select("word", F.lower("word").alias("lower"))
    distinct = vocabulary.select("lower").distinct()
    if distinct.count() <= BROADCAST_WORDS:
        distinct = F.broadcast(distinct)
    seen = docs.select(F.explode("words").alias("word")).select(F.lower("word").alias("lower")).join(distinct, "lower").groupBy("lower").count()
    counts = vocabulary.join(seen, "lower", "left").select("word", F.coalesce("count", F.lit(0)).alias("seen"))
    placed = windows.select("words", "items", F.posexplode("words").alias("at", "word")).join(counts, "word")
    return placed.groupBy("words").agg(F.first("items").alias("items"), F.min_by(F.struct(F.lower("word").alias("anchor"), "at"), F.struct("seen", "word", "at")).alias("rarest")).select("words", "items", "rarest.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", block: int = 200_000) -> DataFrame:
    """How much of each document occurs in the benchmark, one row for each input row.

    Returns ``(id_column, text_hash, n_words, n_hit, items)``: the document's words, those inside any
    occurrence of a window of ``width`` consecutive item words, and the sorted ids of the items met.

    A window lies in a document only where the window's rarest word does.  So documents join the
    windows on that word alone, and each meeting is verified at once: the window must fit between the
    document's ends and equal its words there.  Windows are broadcast, ``block`` at a time however many
    there are.  Texts and items that are NULL, empty or without words have no words and no hits.
    Repeated rows get equal results; NULL ids are ids.
    """
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")).alias("key"), _words(F.coalesce(text_column, F.lit(""))).alias("words"))
    windows = materialize(rarest_words(rows, materialize(item_windows(benchmark, width, item_column, "text"))))
    blocks = -(-windows.count() // block) or 1
    size = F.size("window")

    def meet(n: int) -> DataFrame:
        part = windows.where(F.pmod(F.hash("words"), F.lit(blocks)) == n).select(F.col("words").alias("window"), F.array_join("words", " ").alias("written"), "items", "anchor", "at")
        words = rows.select("key", "words", F.posexplode("words").alias("place", "word"))
        start = F.col("place") - F.col("at")
        fits = (start >= 0) & (start + size <= F.size("words"))
        same = _lowered(F.slice("words", F.greatest(start, F.lit(0)) + 1, size)) == F.col("written")
        return words.join(F.broadcast(part), (F.lower("word") == F.col("anchor")) & fits & same).select("key", "items", start.alias("start"), size.alias("size"))

    hits = reduce(DataFrame.unionByName, map(meet, range(blocks)))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1)))
    found = hits.groupBy("key").agg(F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return rows.select("key", F.size("words").cast("long").alias("n_words")).join(found, "key", "left").select(
        F.col("key.id").alias(id_column), "key.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated() -> Column:
    """At least one word in twenty is part of a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of all ``documents`` by ``benchmark``."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    bad = find_contamination(docs, benchmark).where(is_contaminated()).select(F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key")).distinct()
    key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash"))
    return docs.join(bad, key == bad["key"], "left_anti")
