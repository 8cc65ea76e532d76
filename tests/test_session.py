"""What a step written to the checkpoint folder leaves on the local disk."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from shelfsight.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark) -> set[Path]:
    """Shuffle data in the folders of this session's disk manager."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")}


def test_a_written_step_leaves_no_shuffle_files(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP, None)
    before = _shuffle_files(spark)
    counts = spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).count()
    written = materialize(counts)
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert written.count() == counts.count() == 1000
    assert sorted(written.collect()) == sorted(counts.collect())
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
