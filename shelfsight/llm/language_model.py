"""Log probabilities of texts under a subword model that sums over all segmentations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.texts import row_numbers, text_slices
from shelfsight.llm.unigram import WORD_MARK, Lattice, Vocabulary, default_model_path, load_vocabulary, matrices
from shelfsight.session import materialize

COUNTED_WORDS = 300_000
END = b" "  # stands for the end of a text among the words, none of which holds a space


def _count_words(rows: DataFrame) -> DataFrame:
    """``(word, seen)``: every word of all texts with its count in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part, texts in text_slices(batches):
            for text, training in zip(texts, part.column("training").to_pylist()):
                words = [*text.lower().split(), END]
                seen.update(words if training else dict.fromkeys(words, 0))
            if len(seen) > COUNTED_WORDS:
                yield batch(seen)
                seen.clear()
        yield batch(seen)

    def batch(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "seen"])

    return rows.mapInArrow(count, "word binary, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))


def _lattices(words: list[bytes], vocabulary: Vocabulary) -> Iterator[tuple[list[str], Lattice]]:
    for run, codes, lengths in matrices([WORD_MARK + w.decode() for w in words]):
        yield run, Lattice(vocabulary, codes, lengths)


def fit(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary with each piece weighted by its expected use in the distinct training words.

    One step of expectation maximisation from the vocabulary's own scores: every
    segmentation of a word counts with its probability.  Each word counts once, since the
    pieces are to spell words that no training text has.  Only a number for each piece
    reaches the driver, however many words there are.  One is added to each number.
    """
    size = vocabulary.end + 1

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size)
        for batch in batches:
            for _, lattice in _lattices(batch.column("word").to_pylist(), vocabulary):
                out += lattice.expected_pieces(size)
        used = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(out[used])], ["piece", "uses"])

    counts = np.ones(size)
    trained = words.where((F.col("seen") > 0) & (F.col("word") != F.lit(END)))
    for piece, uses in trained.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
        counts[piece] += uses
    return replace(vocabulary, log_p=np.log(counts / counts.sum()))


def _score_words(words: DataFrame, vocabulary: Vocabulary, tokens: int, distinct: int) -> DataFrame:
    """Adds to each word whether it is known, its smoothed unigram log10 probability, and the model's.

    To the model a word seen in training is also a piece of its own; Witten and Bell's share is left to new words.
    """
    new = np.log(max(distinct, 1) / max(tokens + distinct, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            log_p = {w[1:].encode(): p for run, lattice in _lattices([w for w in words if w != END], vocabulary) for w, p in zip(run, lattice.log_probability())}
            seen = batch.column("seen").to_numpy()
            spelled = np.array([log_p.get(w, -np.inf if tokens else 0.0) for w in words])
            whole = np.log(np.maximum(seen, 1e-300) / max(tokens + distinct, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array((seen > 0).astype(np.int64)), pa.array(np.log10((seen + 1) / (tokens + distinct + 1))), pa.array(np.logaddexp(whole, new + spelled) / np.log(10))],
                ["word", "known", "base", "model"],
            )

    return words.mapInArrow(score, "word binary, known long, base double, model double")


def score_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    dictionary_words: int = 300_000,
) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns ``(id_column, held_out, n_tokens, n_known, train_tokens, base_score, score)``, one row for
    each input row.  Words are lower-cased (A-Z) and end at white space; the end of a text is a token
    too.  ``base_score`` is the add-one unigram probability of the words.  ``score`` sums the
    probabilities of all ways to cut the words into pieces: those of the vocabulary, and the training words.

    All texts are counted.  The ``dictionary_words`` most frequent words go to every task with their
    scores, which bounds what is broadcast; a document's other words meet their scores in a join.
    NULL, empty and blank texts consist of their end alone.  Rows where ``training`` is NULL are held
    out.  Repeated and NULL ids are scored row by row.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kind = rows.schema["id"].dataType.simpleString()
    words = materialize(_count_words(rows))
    total, tokens, distinct = words.agg(F.count("*"), F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    cut = words.agg(F.percentile_approx("seen", max(0.0, 1 - dictionary_words / max(total, 1)), 100_000)).first()[0]
    fitted = fit(words, vocabulary)
    frequent = F.col("seen") > (cut or 0)
    known = docs.sparkSession.sparkContext.broadcast({bytes(r.word): (r.known, r.base, r.model) for r in _score_words(words.where(frequent), fitted, tokens, distinct).toLocalIterator()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, table = row_numbers(), known.value
        for part, texts in text_slices(batches):
            # A document has a row with the sums over its frequent words, whose word no text holds, and a row for each other word.
            row, word, times, ids, held_out, n_tokens, sums = [], [], [], [], [], [], []
            for text, doc, is_training in zip(texts, part.column("id").to_pylist(), part.column("training").to_pylist()):
                number, total, n_known, base, model = next(numbers), 0, 0, 0.0, 0.0
                for w, n in Counter([*text.lower().split(), END]).items():
                    total += n
                    if found := table.get(w):
                        n_known, base, model = n_known + n * found[0], base + n * found[1], model + n * found[2]
                    else:
                        row.append(number), word.append(w), times.append(n), ids.append(None), held_out.append(None), n_tokens.append(None), sums.append((0, 0.0, 0.0))
                row.append(number), word.append(b" %d" % number), times.append(1), ids.append(doc), held_out.append(not is_training), n_tokens.append(total), sums.append((n_known, base, model))
            n_known, base, model = zip(*sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(word, pa.binary()), pa.array(times), pa.array(ids, part.column("id").type), pa.array(held_out, pa.bool_()), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base), pa.array(model)],
                ["row", "word", "times", "id", "held_out", "n_tokens", "n_known", "base_sum", "model_sum"],
            )

    uses = rows.mapInArrow(look_up, f"row long, word binary, times long, id {kind}, held_out boolean, n_tokens long, n_known long, base_sum double, model_sum double")
    rare = _score_words(words.where(~frequent), fitted, tokens, distinct)
    summed = lambda total, value: F.sum(F.col(total) + F.col("times") * F.coalesce(value, F.lit(0)))
    return (
        uses.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            summed("n_known", F.col("known")).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            summed("base_sum", F.col("base")).alias("base_score"),
            summed("model_sum", F.col("model")).alias("score"),
        )
        .drop("row")
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, one in seven of which is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, load_vocabulary(default_model_path()), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
