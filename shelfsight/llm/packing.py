"""Packing tokenized documents into as few sequences of a fixed size as possible."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.texts import text_slices
from shelfsight.session import materialize

KNOWN_WORDS = 400_000
_RANKS = 1 << 44


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task keeps to its own core
    import tokenizers

    return tokenizers.Tokenizer.from_str(definition)


#: An ASCII sign after a letter or digit starts a new token in any case.  An apostrophe may not.
_SIGN = rb"[!-&(-/:-@\[-`{-~]"
_SIGN_AFTER_WORD = re.compile(b"(" + _SIGN + b")(?<=[a-z0-9]" + _SIGN + b")")


def _words(text: bytes) -> list[str]:
    """The text's words for a tokenizer that ignores case and white space, in a form that makes them repeat more often.

    Text that may name a special token stays as it is.
    """
    if b"<|" not in text:
        text = _SIGN_AFTER_WORD.sub(rb" \1", text.lower())
    return text.decode().replace("\n", " ").split(" ")


class _WordIds:
    """The token ids of words, as little-endian 32-bit numbers.

    Words seen lately are known; when they become too many, those not seen again since are forgotten.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = _tokenizer(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        split = [_words(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(of_text) if ids is None] for of_text in found]
        unseen = {words[i] for words, places in zip(split, gaps) for i in places}
        again = unseen & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        new = list(unseen - again)
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = encoding.ids
            self.known[word] = pack_numbers(f"<{len(ids)}I", *ids)
        for words, of_text, places in zip(split, found, gaps):
            for i in places:
                of_text[i] = self.known[words[i]]
        return map(b"".join, found)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """Shared by the tasks that a worker process runs in turn."""
    return _WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document and its end, cut into pieces of at most ``capacity``.

    Returns ``(id_column, piece, start, length, ids)``; ``ids`` holds little-endian unsigned 32-bit
    numbers.  The tokenizer must ignore case, drop white space and start a new token where a sign follows
    a word, so that a text's ids are those of its words in turn.  NULL and empty texts are an end alone.  Repeated and NULL ids stay as they are.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        for rows, texts in text_slices(batches):
            ids, piece, start, pieces = [], [], [], []
            for doc, tokens in zip(rows.column("id").to_pylist(), words.of(texts)):
                tokens += end
                for i, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    ids.append(doc), piece.append(i), start.append(at // 4), pieces.append(tokens[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, rows.column("id").type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def fullest(lengths: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, as times for each length.

    Bit b of a state tells whether some of the lengths so far add up to b.
    """
    states, used = [1], []
    for length in sorted((n for n in lengths if n <= room), reverse=True):
        for _ in range(min(lengths[length], room // length)):
            states.append((states[-1] | states[-1] << length) & ((2 << room) - 1))
            used.append(length)
        if states[-1] >> room:
            break
    total, out = states[-1].bit_length() - 1, defaultdict(int)
    for before, length in zip(reversed(states[:-1]), reversed(used)):
        if not before >> total & 1:
            out[length] += 1
            total -= length
    return out


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fills bins by minimum slack: ``(number of equal bins, times for each length)``.

    A bin takes the longest piece left and then the fullest feasible combination.  Bins repeat while
    their pieces last, so that the work depends on the number of distinct lengths, not of pieces.
    """
    left, out = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        bin_ = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        bin_[longest] += 1
        repeats = min(left[n] // times for n, times in bin_.items())
        for n, times in bin_.items():
            left[n] -= repeats * times
            if not left[n]:
                del left[n]
        out.append((repeats, dict(bin_)))
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of equal length are interchangeable: only the number of pieces of each length reaches the
    driver, and each piece finds its place from its number among those of its length.  All columns
    are kept; repeated rows are packed one by one; an empty table stays empty.
    """
    names, fields = pieces.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            numbers = []
            for n in batch.column("length").to_pylist():
                numbers.append(seen[n])
                seen[n] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())], [*batch.schema.names, "_task", "_number"])

    numbered = materialize(pieces.mapInArrow(number, f"{fields}, _task int, _number long"))
    tasks = numbered.groupBy("_task", "length").count()
    before = tasks.select("_task", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("_task")) - F.col("count")).alias("_before"))
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    runs, ranks, sequence = [], defaultdict(int), 0
    for repeats, bin_ in plan_bins(counts, capacity):
        offset = 0
        for length, times in bin_.items():
            runs.append((length * _RANKS + ranks[length], sequence, times, offset))
            ranks[length] += repeats * times
            offset += times * length
        sequence += repeats
    keys, first, times, offsets = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            key = length * _RANKS + batch.column("_number").to_numpy() + batch.column("_before").to_numpy()
            run = np.searchsorted(keys, key, "right") - 1
            bin_, slot = np.divmod(key - keys[run], times[run])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(first[run] + bin_), pa.array(offsets[run] + slot * length)], [*names, "sequence_id", "offset"])

    return numbered.join(before, ["_task", "length"]).select(*names, "_number", "_before").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, default_tokenizer_path(), capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))
