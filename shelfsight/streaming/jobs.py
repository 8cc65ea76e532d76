"""Streaming jobs: curated visits, latest answers, daily rep counts, shelf layout, reconciled answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.time import epoch_day, minutes_between, shift_hours
from shelfsight.operators.dedup import latest_per_key
from shelfsight.operators.filters import keep_active
from shelfsight.plans.answers import KEYS, latest_user_answers, reconciled_answers
from shelfsight.plans.curated import curated_visits, rep_cohort
from shelfsight.plans.shelf import shelf_layout
from shelfsight.sources.keyed import BatchLog, KeyedTable
from shelfsight.sources.schemas import raw_schema


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` as rows of raw table ``table``."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "update", sink=None, path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def start_curated_visits(
    visits: DataFrame, users: DataFrame, target_path: str, checkpoint: str,
    cfg: AuditConfig = DEFAULT_CONFIG, trigger: dict | None = None,
) -> StreamingQuery:
    """Curate streamed visit rows into a Parquet folder, each distinct curated row once.

    Exact duplicate rows are dropped across micro-batches by streaming
    deduplication; the file sink commits each batch exactly once.
    """
    cohort = rep_cohort(users, cfg).select("user_id").distinct()
    start = shift_hours(F.col("created_at"), cfg.utc_offset_hours)
    end = shift_hours(F.col("completed_at"), cfg.utc_offset_hours)
    curated = (
        keep_active(visits)
        .join(cohort, "user_id", "inner")
        .select(
            "visit_id", "store_id", "user_id", start.alias("created_at_ts"), end.alias("completed_at_ts"),
            minutes_between(start, end).alias("duration_min"), "visit_completed",
        )
        .dropDuplicates()
    )
    return _start(curated, checkpoint, trigger, mode="append", path=target_path)


def start_latest_user_answers(
    responses: DataFrame, target: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the newest answer per visit and question as answer rows stream in.

    ``target`` holds the newest row per key so far; each micro-batch is folded
    into it, so that no other state grows with the answers.  An older answer
    arriving late never wins over a newer one.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        target.fold_in(batch, lambda rows: latest_per_key(rows, KEYS, "created_at", "resp_id"))

    return _start(responses, checkpoint, trigger, mode="append", sink=sink)


def latest_user_answers_view(target: KeyedTable, questions: DataFrame) -> DataFrame:
    """The stored latest answers with their question's task, text and type."""
    return latest_user_answers(target.read(), questions)


def start_rep_daily_counts(
    visits: DataFrame, users: DataFrame, target: KeyedTable, checkpoint: str,
    cfg: AuditConfig = DEFAULT_CONFIG, trigger: dict | None = None,
) -> StreamingQuery:
    """Running per-rep, per-local-day visit counts and minutes; a repeated visit counts once."""
    cohort = rep_cohort(users, cfg).select("user_id").distinct()
    start = shift_hours(F.col("created_at"), cfg.utc_offset_hours)
    end = shift_hours(F.col("completed_at"), cfg.utc_offset_hours)
    counts = (
        keep_active(visits)
        .dropDuplicates(["visit_id"])
        .join(cohort, "user_id", "inner")
        .select(
            "user_id", "visit_completed", epoch_day(start).alias("local_day"),
            minutes_between(start, end).alias("duration_min"),
        )
        .groupBy("user_id", "local_day")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("visit_completed"), 1)).alias("completed"),
            F.sum("duration_min").alias("total_minutes"),
            F.avg("duration_min").alias("mean_minutes"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Kept, because each further reading would update the state of all visits and days again.
        batch = batch.persist()
        try:
            # The state has many parts, which would write as many small files for each bucket.
            target.replace_keys(batch.hint("rebalance"), batch.select("user_id", "local_day"))
        finally:
            batch.unpersist()

    return _start(counts, checkpoint, trigger, sink=sink)


def start_shelf_layout(
    inferences: DataFrame, recognitions: DataFrame, boxes: BatchLog, target: KeyedTable, checkpoint: str,
    cfg: AuditConfig = DEFAULT_CONFIG, trigger: dict | None = None,
) -> StreamingQuery:
    """Shelf rows and positions, revised for every photo that receives more boxes.

    Each micro-batch lands its boxes in ``boxes``, recomputes the layout of
    the photos it touched from all their boxes so far, and replaces those
    photos' rows in ``target`` (keyed by ``recognition_id``).
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            boxes.append(batch, batch_id)
            touched = batch.select("recognition_id").distinct()
            layout = shelf_layout(boxes.rows_for(touched), recognitions, cfg)
            target.replace_keys(layout, touched)
        finally:
            batch.unpersist()

    return _start(inferences, checkpoint, trigger, mode="append", sink=sink)


def answer_stream_rows(automatic_responses: DataFrame, responses: DataFrame) -> DataFrame:
    """Automatic and user answer streams as one stream of tagged rows with a shared layout."""
    auto = automatic_responses.select(
        F.lit("a").alias("_src"), F.col("aut_resp_id").alias("_id"), *KEYS,
        F.col("answer").alias("_text"), F.lit(None).cast("timestamp").alias("created_at"),
    )
    user = responses.select(
        F.lit("u").alias("_src"), F.col("resp_id").alias("_id"), *KEYS, F.col("value").alias("_text"), "created_at",
    )
    return auto.unionByName(user)


def start_reconciled_answers(
    automatic_responses: DataFrame, responses: DataFrame,
    questions: DataFrame, tasks: DataFrame, visits: DataFrame, users: DataFrame,
    log: BatchLog, target: KeyedTable, checkpoint: str,
    cfg: AuditConfig = DEFAULT_CONFIG, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep reconciled answers current as automatic and user answers stream in.

    Each micro-batch lands its rows in ``log`` (keyed by visit and question),
    recomputes the reconciled rows of the keys it touched from all their
    answers so far, and replaces those keys in ``target``.
    """
    visits_curated = curated_visits(visits, users, cfg)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.append(batch, batch_id)
            touched = batch.select(*KEYS).distinct()
            rows = log.rows_for(touched).persist()
            auto_rows = rows.where(F.col("_src") == "a").select(
                F.col("_id").alias("aut_resp_id"), *KEYS, F.col("_text").alias("answer")
            )
            user_rows = rows.where(F.col("_src") == "u").select(
                F.col("_id").alias("resp_id"), *KEYS, F.col("_text").alias("value"), "created_at"
            )
            scope = visits_curated.join(touched.select("visit_id").distinct(), "visit_id", "left_semi")
            fresh = reconciled_answers(auto_rows, user_rows, questions, scope, tasks, cfg)
            target.replace_keys(fresh, touched)
            rows.unpersist()
        finally:
            batch.unpersist()

    return _start(answer_stream_rows(automatic_responses, responses), checkpoint, trigger, mode="append", sink=sink)

