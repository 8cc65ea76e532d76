"""Structured Streaming versions of the curation jobs.

Every job reads raw rows as a stream, keeps what it must remember in Spark's
state store or in a keyed table, and writes its result so that, once the
whole input has streamed, the target equals the batch job over the whole
input.  Late and out-of-order rows are never dropped (no watermark discards
them), and every sink is safe to replay after a restart from the checkpoint.
"""

from shelfsight.streaming.jobs import (
    read_stream,
    start_curated_visits,
    start_latest_user_answers,
    latest_user_answers_view,
    start_rep_daily_counts,
    start_shelf_layout,
    start_reconciled_answers,
    answer_stream_rows,
)

__all__ = [
    "read_stream",
    "start_curated_visits",
    "start_latest_user_answers",
    "latest_user_answers_view",
    "start_rep_daily_counts",
    "start_shelf_layout",
    "start_reconciled_answers",
    "answer_stream_rows",
]
