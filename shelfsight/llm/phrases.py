"""Collocations: phrases whose words occur together more often than apart, for each language.

Texts are first parsed into overlapping chunks that end at content-triggered words, so that copied
passages give the same chunks wherever they stand.  Phrases are then counted in the distinct chunks
alone, each weighted by how often it was parsed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.shingles import mix
from shelfsight.llm.texts import text_slices
from shelfsight.session import stored

LONGEST = 4
#: About one word form in so many ends a chunk.
TRIGGER = 16
#: Bits that mark frequent word pairs: 8 MB, however many pairs there are.
MARKS = 1 << 26
_CHUNK_BYTES = 1 << 23

#: A-Z count as lower case, a tab as a space, and every mark that ends a piece as a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def parse_chunks(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of all texts: the number of each one's text, its words, and how many of them it owns.

    A chunk starts where the one before it ended and runs to the next trigger word or the end of the
    piece; these words are its own.  Up to three words of the next chunk follow, so that every phrase
    lies whole in the chunk that owns its first word.
    """
    plain = [t.translate(_PLAIN) for t in texts]
    joined = b"\n".join(plain) + b"\n"
    while b"  " in joined:
        joined = joined.replace(b"  ", b" ")
    data = np.frombuffer(joined, np.uint8)
    blank = np.concatenate([[True], (data == 0x20) | (data == 0x0A)])
    change = np.diff(blank.astype(np.int8))
    starts, ends = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
    if not len(starts):
        return np.zeros(0, np.int64), [], np.zeros(0, np.int64)
    # A word ends a piece if a line feed stands before the next word; spaces may surround it.
    feeds = np.concatenate([[0], np.cumsum(data == 0x0A)])
    last = np.append(feeds[starts[1:]] > feeds[ends[:-1]], True)
    form = (data[starts].astype(np.uint64) << np.uint64(24)) | (data[ends - 1].astype(np.uint64) << np.uint64(16)) | (data[(starts + ends) // 2].astype(np.uint64) << np.uint64(8)) | (ends - starts).astype(np.uint64)
    closes = np.flatnonzero(last | ((mix(form) >> np.uint64(32)) % np.uint64(TRIGGER) == 0))
    opens = np.concatenate([[0], closes[:-1] + 1])
    piece_ends = np.flatnonzero(last)
    reach = np.minimum(closes + LONGEST - 1, piece_ends[np.searchsorted(piece_ends, closes)])
    # Replacing double spaces moved the texts' bounds, so texts are told apart by counting their line feeds.
    text_feeds = np.cumsum([t.count(b"\n") + 1 for t in plain])
    of = np.searchsorted(text_feeds, feeds[starts[opens]], "right")
    return of, [joined[a:b] for a, b in zip(starts[opens].tolist(), ends[reach].tolist())], closes - opens + 1


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        of, chunks, own = parse_chunks(texts)
        yield pa.record_batch({"lang": rows.column("lang").take(pa.array(of)), "chunk": pa.array(chunks, pa.binary()).cast(pa.string()), "own": own.astype(np.int32)})


def chunk_dictionary(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Distinct ``(lang, chunk, own)`` with ``times``, how often each was parsed."""
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_chunk_batches, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until their chunks fill some megabytes; phrases that repeat there are sent once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("chunk").nbytes
        if size >= _CHUNK_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row of the columns, equal for equal rows alone."""
    out, size = columns[0], int(columns[0].max()) + 1
    for column in columns[1:]:
        width = int(column.max()) + 1
        if size * width >= 1 << 63:
            values, out = np.unique(out, return_inverse=True)
            size = len(values)
        out, size = out * width + column, size * width
    return out


def _pair_marks(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit that stands for a pair of words, from checksums of language and words."""
    return (mix(mix((lang << np.uint64(32)) + first) + second) >> np.uint64(20)) % np.uint64(MARKS)


def _checksums(values: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(v) for v in values.cast(pa.binary()).to_pylist()], np.uint64)


def _count_phrases(lengths: tuple[int, ...], marks: bytes | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, words, phrase, n)``: phrases that start at the chunks' own words; with ``marks`` only those whose pairs are all marked."""
    marked = None if marks is None else np.frombuffer(marks, np.uint8)
    for table in _joined_batches(batches):
        split = pc.split_pattern(table.column("chunk").combine_chunks(), " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words, forms = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
        chunk_of = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        langs = table.column("lang").combine_chunks().dictionary_encode()
        lang, times = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64), table.column("times").to_numpy()
        fits = place < table.column("own").to_numpy()[chunk_of]
        left = sizes[chunk_of] - place
        frequent = None
        if marked is not None:
            sums, lang_sums = _checksums(forms), _checksums(langs.dictionary)
            bit = _pair_marks(lang_sums[lang[chunk_of[:-1]]], sums[words[:-1]], sums[words[1:]]).astype(np.int64)
            frequent = np.append(marked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1, 0).astype(bool)
        for n in lengths:
            at = fits & (left >= n)
            for k in range(n - 1 if frequent is not None else 0):
                at[: len(at) - k] &= frequent[k:]
            at = np.flatnonzero(at)
            if not len(at):
                continue
            key = _numbered(lang[chunk_of[at]], *(words[at + k] for k in range(n)))
            order = np.argsort(key, kind="stable")
            heads = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            one = at[order[heads]]
            total = np.add.reduceat(times[chunk_of[at[order]]], heads)
            phrase = pc.binary_join_element_wise(*(forms.take(pa.array(words[one + k])) for k in range(n)), " ") if n > 1 else forms.take(pa.array(words[one]))
            yield pa.record_batch({"lang": langs.dictionary.take(pa.array(lang[chunk_of[one]])), "words": np.full(len(one), n, np.int32), "phrase": phrase, "n": total})


def phrase_counts(chunks: DataFrame, lengths: tuple[int, ...], marks: bytes | None = None) -> DataFrame:
    """``(lang, words, phrase, n)`` of all phrases of the given numbers of words in a chunk dictionary."""
    schema = "lang string, words int, phrase string, n long"
    return chunks.mapInArrow(lambda batches: _count_phrases(lengths, marks, batches), schema).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _marks_of(pairs: DataFrame) -> bytes:
    """The bits of all pairs ``(lang, phrase)``; other pairs may share a bit, which costs time and changes no count."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = pc.split_pattern(batch.column("phrase"), " ")
                # Spark's bitmaps count from 1.
                yield pa.record_batch({"bit": _pair_marks(_checksums(batch.column("lang")), *(_checksums(pc.list_element(words, k)) for k in (0, 1))).astype(np.int64) + 1})

    bit = pairs.select("lang", "phrase").mapInArrow(bits, "bit long")
    buckets = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = bytearray(MARKS // 8)
    for row in buckets:
        out[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = row.bits
    return bytes(out)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    Words end at spaces and tabs and phrases at ``. , ; : ! ?`` and line ends; A-Z count as lower case.
    A phrase counts from ``least`` occurrences ``a`` on.  Its score is ``2000000 * a / (l + r)`` in
    whole numbers, where ``l`` and ``r`` are the occurrences of its two parts at the cut that makes the
    score lowest.  ``n`` is the number of words in the language.  A phrase that lies inside a longer
    one which has four fifths of its occurrences is left out.  Ties go to more occurrences, then to
    the phrase that comes first in byte order.

    NULL texts count as empty, and a NULL language is ``und``.  Repeated rows count each time, and
    texts may have any length.  Other columns are not read.  An empty table gives no rows.

    A phrase can only be frequent if each pair of words in it is.  Longer phrases are counted where that
    holds; the frequent pairs are marked in a bitmap of fixed size, whose errors never drop a phrase.
    """
    chunks = stored(chunk_dictionary(docs, text_column, lang_column))
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    frequent = stored(phrase_counts(chunks, (1, 2)).where(F.col("n") >= least))
    marks = _marks_of(frequent.where("words = 2"))
    long = phrase_counts(chunks, tuple(range(3, LONGEST + 1)), marks).where(F.col("n") >= least)
    known = stored(frequent.unionByName(long))

    candidates = known.where("words > 1")
    cuts = candidates.select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    counted = lambda part, name: known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    score = F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as long)")
    scored = cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]).withColumn("score", score)
    scored = scored.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each phrase inside a longer one, with the most occurrences that any longer one has.
    inner = candidates.where("words > 2").select("lang", "n", "words", F.split("phrase", " ").alias("w"))
    inner = inner.select("lang", "n", "words", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "n", F.explode(F.expr("transform(sequence(1, words - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    whole = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(5 * F.col("longer") < 4 * F.col("a"), F.lit(True)))

    # A language's best phrases are among the best of each of its parts, so no task ranks them all.
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    leading = whole.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all ``documents``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
