"""Removing lines that repeat, exactly or nearly, across and within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.set_sketches import links_between, sketch_words
from shelfsight.operators.graph import connected_components
from shelfsight.session import materialize

VALUES, BANDS = 18, 18
#: Bytes of a shingle: nine characters of four bytes.
WIDTH = 36
BROADCAST_LINES = 1_000_000
#: Lines of nothing else are blank; texts with carriage returns at their line ends have such lines between paragraphs.
BLANK = " \t\r\f\v\u00a0\u3000"


def _characters(line: Column) -> Column:
    """The line in lower case, without white space around it, with four bytes for each character: any position is found at once."""
    return F.encode(F.lower(F.btrim(line, F.lit(" \t\r"))), "UTF-32")


def _positions(characters: Column) -> Column:
    """Where shingles start, in bytes from 1: at each character with eight more after it, or once in a shorter line."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(characters) - (WIDTH - 1), F.lit(1)), F.lit(4))


def character_shingles(line: Column) -> Column:
    """Hashes of the nine characters from each position on, in lower case; a shorter line is one shingle."""
    # An array of one element binds the characters, so that they are made once and not for each position.
    return F.flatten(F.transform(F.array(_characters(line)), lambda c: F.transform(_positions(c), lambda at: F.xxhash64(F.substring(c, at, F.lit(WIDTH))))))


def _banded(lines: DataFrame) -> DataFrame:
    """``(key, band)`` of all distinct lines: hashes of groups of three MinHash values.

    Each value is the shingle hash that differs least, bitwise, from a constant.  The groups overlap,
    which finds more pairs for the same number of values.
    """
    shingles = lines.select("key", _characters(F.col("line")).alias("characters")).select("key", "characters", F.explode(_positions(F.col("characters"))).alias("at"))
    shingles = shingles.select("key", F.hash(F.substring("characters", F.col("at"), F.lit(WIDTH))).alias("shingle"))
    least = shingles.groupBy("key").agg(*(F.min(F.col("shingle").bitwiseXOR(F.hash(F.lit(i)))).alias(f"v{i}") for i in range(VALUES)))
    # 40 bits keep unlike groups apart and take less room than 64.
    bands = F.array(*(F.shiftrightunsigned(F.xxhash64(F.lit(b), f"v{b}", f"v{(b + 1) % VALUES}", f"v{(b + 4) % VALUES}"), 24) for b in range(BANDS)))
    return least.select("key", F.explode(bands).alias("band"))


def _bounded(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_LINES else df


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of line keys whose shingle sets are similar in fact."""
    side = lambda name: texts.select(F.col("key").alias(name), F.col("line").alias(f"line_{name}"))
    sets = F.struct(*(F.array_distinct(character_shingles(F.col(f"line_{name}"))).alias(name) for name in "ab"))
    # An array of one element binds the two sets, so that each is computed once.
    alike = F.exists(F.array(sets), lambda s: F.size(F.array_intersect(s.a, s.b)) * (1 + similarity) >= similarity * (F.size(s.a) + F.size(s.b)))
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b"))


def _links_between(open_: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` of the lines ``(key, component)`` from different components.

    Such lines share two neighbouring MinHash values, as all but 1 of 20,000 pairs at a similarity of 0.75 do.
    """
    sets = open_.join(texts, "key").select("key", F.array_distinct(character_shingles(F.col("line"))).alias("shingles"))
    shingles = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    least = (F.min(F.col("shingle").bitwiseXOR(F.xxhash64(F.lit(i)))).alias(f"v{i}") for i in range(VALUES))
    sketched = materialize(shingles.groupBy("key", "size").agg(*least, *sketch_words(F.col("shingle"))))
    value = lambda i: F.col(f"v{i % VALUES}")
    # The values after those of the bucket put the most similar lines next to each other.
    buckets = F.array(*(F.struct(F.xxhash64(F.lit(i), value(i), value(i + 1)).alias("bucket"), F.array(value(i + 2), value(i + 3)).alias("place")) for i in range(VALUES)))
    members = sketched.select("key", F.inline(buckets))
    sketches = sketched.drop(*(f"v{i}" for i in range(VALUES)))
    return links_between(open_, members, sketches, similarity, lambda pairs: _similar(pairs, texts, similarity))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, without lines that an earlier line equals or resembles.

    Lines resemble each other when the Jaccard similarity of their character shingles reaches
    ``similarity``; of each group linked that way the line that comes first by document id and place
    stays.  Documents stay too, with an empty text if no line is left.  Lines of white space alone stay,
    and so do NULL texts.  Rows that repeat both id and text count as one document and are cut alike.

    Equal lines share one key and meet no one twice.  Lines that share a band first meet one of
    them, which settles large groups of near copies with one pair for each line.  Lines of a band that are
    in different groups still are then compared with each other by sketches of their shingles.  The
    similarity of each pair that these leave is computed in full.  Of pairs at a similarity of 0.75, 997 of 1000 share a
    band.
    """
    document = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    lines = docs.select(document.alias("document"), F.posexplode(F.split(text_column, "\n")).alias("place", "line")).where(F.btrim("line", F.lit(BLANK)) != "")
    lines = lines.withColumn("key", F.xxhash64("line"))

    by_band = Window.partitionBy("band")
    met = materialize(_banded(lines).withColumn("lead", F.min("key").over(by_band)).where(F.col("lead") != F.col("key")))
    wanted = met.select("key").union(met.select("lead")).distinct()
    texts = materialize(lines.join(_bounded(wanted), "key", "left_semi").groupBy("key").agg(F.any_value("line").alias("line")))
    links = _similar(met.select(F.col("lead").alias("a"), F.col("key").alias("b")).distinct(), texts, similarity)

    groups = connected_components(links, src="a", dst="b", node="key")
    grouped = met.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = F.min("component").over(by_band) != F.max("component").over(by_band)
    open_ = materialize(grouped.withColumn("apart", apart).where("apart").select("key", "component").distinct())
    links = links.union(_links_between(open_, texts, similarity))

    groups = connected_components(links, src="a", dst="b", node="key")
    firsts = lines.groupBy("key").agg(F.min(F.struct("document", "place")).alias("first"), F.count("*").alias("times"))
    repeated = firsts.join(groups, "key", "left").where((F.col("times") > 1) | F.col("component").isNotNull()).select("key", "first", F.coalesce("component", "key").alias("component"))
    kept = repeated.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = materialize(repeated.join(kept, "component").select("key", "kept"))
    dropped = lines.join(_bounded(repeated), "key").where(F.struct("document", "place") != F.col("kept")).groupBy("document").agg(F.collect_set("place").alias("places"))

    # The document's columns travel in a struct, so their names can't clash with those used here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    joined = docs.select(row.alias("row"), document.alias("document")).join(dropped, "document", "left")
    text = F.col(f"row.`{text_column}`")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("places", i)), "\n")
    cut = F.when(F.col("places").isNull(), text).otherwise(rest)
    return joined.select(*((cut if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_repeated_document_lines(docs: DataFrame) -> DataFrame:
    """The same for ``documents``, whose column ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without repeated lines."""
    return drop_repeated_document_lines(spark.read.parquet(f"{root}/documents.parquet"))
