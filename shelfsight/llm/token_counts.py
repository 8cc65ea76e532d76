"""Token counts of documents under a subword vocabulary, without tokenizing any word twice in a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.texts import text_slices
from shelfsight.llm.unigram import WORD_MARK, Vocabulary, default_model_path, load_vocabulary, trie_token_counts

KNOWN_WORDS = 400_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and tokens of every document: ``(id_column, n_words, n_tokens)``, one row for each input row.

    A word is a run of characters between white space, marked at its start; its tokens are the
    pieces of its likeliest segmentation.  A task puts the words it hasn't met yet into a trie and
    scores each shared prefix once, then adds up the stored counts of a document's words.  What it
    remembers is bounded: beyond ``KNOWN_WORDS`` words it starts anew.
    NULL, empty and blank texts have 0 tokens.  NULL and repeated ids stay as they are.  Other
    columns, whatever their names, are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for rows, texts in text_slices(batches, "text"):
            split = [t.decode().split() for t in texts]
            if len(known) > KNOWN_WORDS:
                known.clear()
            if new := set().union(*split) - known.keys():
                known |= {w[1:]: n for w, n in trie_token_counts(vocabulary, [WORD_MARK + w for w in new]).items()}
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(map(len, split), pa.int64()), pa.array([sum(map(known.__getitem__, w)) for w in split], pa.int64())],
                ["id", "n_words", "n_tokens"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every row of ``documents``."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), load_vocabulary(default_model_path()))
