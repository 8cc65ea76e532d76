"""Turns raw documents into packed training sequences.

Documents of poor quality go first, then lines and whole documents that repeat others, then documents
that hold benchmark passages.  What is left is packed into sequences of tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfsight.llm.decontamination import drop_contaminated
from shelfsight.llm.jaccard_join import keep_one_of_each_group
from shelfsight.llm.line_dedup import drop_repeated_document_lines
from shelfsight.llm.packing import packed_pieces
from shelfsight.llm.text_quality import keep_good
from shelfsight.session import checkpoint_dir, shuffles_freed


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_document_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_pieces(docs)


STAGES = [("quality", quality), ("lines", lines), ("near copies", near_copies), ("benchmarks", benchmarks), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents`` in turn, each reading what the one before wrote to the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        with shuffles_freed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
