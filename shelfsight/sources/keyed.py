"""A Parquet table updated by replacing whole key groups.

Rows are stored partitioned by a hash bucket of their key.  An update names
the keys it touches and brings their new rows; only the buckets holding those
keys are read and rewritten (dynamic partition overwrite), so the cost of an
update follows the keys it touches, not the table size.  Replaying an update
gives the same table, which makes streaming micro-batches and resumed merges
safe to repeat.

Each rewritten bucket also gets one marker row, so a bucket whose rows were
all deleted is still rewritten (and emptied) by the overwrite.  Readers never
see markers.  Where a table format with ``MERGE INTO`` is available, the same
update is a single merge statement; this class keeps the jobs runnable on
plain Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
MARKER = "_marker"


class KeyedTable:
    """A Parquet table at ``path`` whose rows are replaced per value of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
        except AnalysisException as missing:
            # Any other fault must surface: an update of a table taken for absent would replace it.
            if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def _stored(self) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(self.path)

    def read(self) -> DataFrame:
        """The stored rows, without bucket or marker columns."""
        df = self._stored()
        return df.where(~F.col(MARKER)).drop(BUCKET, MARKER)

    @staticmethod
    def _buckets_in(df: DataFrame) -> list[int]:
        """The buckets an update rewrites: at most ``buckets`` small integers reach the driver, which prune the scan."""
        return [r[BUCKET] for r in df.select(BUCKET).distinct().collect()]

    def _write(self, df: DataFrame, dynamic: bool) -> None:
        """Write ``df``; a dynamic overwrite may read the buckets that it replaces, since they stay until all new rows are written."""
        writer = df.write.mode("overwrite").partitionBy(BUCKET)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``."""
        self._write(rows.withColumn(BUCKET, self._bucket_of()).withColumn(MARKER, F.lit(False)), dynamic=False)

    def replace_keys(self, rows: DataFrame, touched: DataFrame) -> None:
        """Delete every stored row whose key is in ``touched`` and insert ``rows``.

        ``rows`` must only hold touched keys; a touched key without new rows is
        deleted.  Creates the table when it does not exist yet.
        """
        touched = touched.select(*self.keys).distinct().withColumn(BUCKET, self._bucket_of())
        new = rows.withColumn(BUCKET, self._bucket_of()).withColumn(MARKER, F.lit(False))
        if not self.exists():
            self._write(new, dynamic=False)
            return
        wanted = self._buckets_in(touched)
        rows_now = self._stored().where(F.col(BUCKET).isin(wanted) & ~F.col(MARKER))
        gone = touched.select(*(F.col(k).alias(f"_gone_{k}") for k in self.keys))
        same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_gone_{k}")) for k in self.keys))
        kept = rows_now.join(gone, same_key, "left_anti").select(*new.columns)
        markers = self.spark.createDataFrame([(b,) for b in wanted], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields],
            BUCKET,
            F.lit(True).alias(MARKER),
        )
        self._write(kept.unionByName(new).unionByName(markers.select(*new.columns)), dynamic=True)

    def fold_in(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``combine`` makes of ``rows`` together with the stored rows of their buckets.

        ``combine`` must keep a row for every key and give the same rows again when its
        result is combined with rows that it has had before, so that an update can be
        repeated.  Creates the table when it does not exist yet.
        """
        if not self.exists():
            self.overwrite(combine(rows))
            return
        wanted = self._buckets_in(rows.select(self._bucket_of().alias(BUCKET)))
        rows_now = self._stored().where(F.col(BUCKET).isin(wanted) & ~F.col(MARKER)).select(*rows.columns)
        folded = combine(rows_now.unionByName(rows))
        self._write(folded.withColumn(BUCKET, self._bucket_of()).withColumn(MARKER, F.lit(False)), dynamic=True)


class BatchLog:
    """Append-only store of streamed rows, partitioned by key bucket and micro-batch id.

    Appending a micro-batch overwrites only its own partitions, so a replayed
    batch replaces itself instead of adding copies.  Reading the rows of some
    keys prunes to their buckets.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn(BUCKET, self._bucket_of())
            .withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, "_batch")
            .parquet(self.path)
        )

    def rows_for(self, touched: DataFrame) -> DataFrame:
        """Every stored row whose key is in ``touched``, from every batch so far."""
        keys = touched.select(*self.keys).distinct().withColumn(BUCKET, self._bucket_of())
        # At most ``buckets`` small integers reach the driver, to prune the scan.
        wanted = [r[BUCKET] for r in keys.select(BUCKET).distinct().collect()]
        rows = self.spark.read.option("basePath", self.path).parquet(self.path)
        return (
            rows.where(F.col(BUCKET).isin(wanted))
            .join(keys.drop(BUCKET), self.keys, "left_semi")
            .drop(BUCKET, "_batch")
        )
