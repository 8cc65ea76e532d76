"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder reliable checkpoints go to.

    Taken from the context, else from the ``spark.checkpoint.dir`` setting;
    the jobs never choose a folder of their own, because on a cluster it must
    be shared storage that survives the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block delete their shuffle files when they end.

    Otherwise these stay until the driver collects garbage, so that a job of many
    steps holds the shuffles of all of them on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts the lineage of iterative jobs and of merges that overwrite the table
    they read; a lost executor re-reads the copy instead of recomputing.  The
    shuffles behind the copy are deleted.
    """
    checkpoint_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table to the checkpoint folder, which takes less room there than a checkpoint."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
