"""Run one streaming job from the command line.

    python -m shelfsight.streaming latest_user_answers --raw-root /data/raw \\
        --landing /landing/responses --target /curated/latest --checkpoint /cp/latest

Static lookups (users, questions, tasks, visits, recognitions) are read from
``--raw-root``.  Without ``--every`` the job processes what has landed and
stops; with it, it runs until stopped, one micro-batch per interval.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfsight import streaming
from shelfsight.sources.keyed import BatchLog, KeyedTable
from shelfsight.sources.raw import RawTables

JOBS = ("curated_visits", "latest_user_answers", "rep_daily_counts", "shelf_layout", "reconciled_answers")


def run(argv: list[str] | None = None, spark: SparkSession | None = None):
    parser = argparse.ArgumentParser(prog="python -m shelfsight.streaming", description="Run a shelfsight streaming job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--raw-root", required=True, help="folder of the raw tables used as static lookups")
    parser.add_argument("--landing", required=True, help="folder where the streamed table's Parquet files land")
    parser.add_argument("--landing-responses", help="for reconciled_answers: where user answers land")
    parser.add_argument("--target", required=True, help="output folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--log", help="for shelf_layout and reconciled_answers: folder of the landed-rows log")
    parser.add_argument("--buckets", type=int, default=64, help="hash buckets of keyed outputs")
    parser.add_argument("--every", help="processing-time trigger such as '1 minute'")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"shelfsight-{args.job}").getOrCreate()
    raw = RawTables.from_folder(spark, args.raw_root)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    keys = ["visit_id", "question_id"]
    if args.job == "curated_visits":
        stream = streaming.read_stream(spark, args.landing, "visits")
        return streaming.start_curated_visits(stream, raw["users"], args.target, args.checkpoint, trigger=trigger)
    if args.job == "latest_user_answers":
        stream = streaming.read_stream(spark, args.landing, "responses")
        target = KeyedTable(spark, args.target, keys, args.buckets)
        return streaming.start_latest_user_answers(stream, target, args.checkpoint, trigger=trigger)
    if args.job == "rep_daily_counts":
        stream = streaming.read_stream(spark, args.landing, "visits")
        target = KeyedTable(spark, args.target, ["user_id", "local_day"], args.buckets)
        return streaming.start_rep_daily_counts(stream, raw["users"], target, args.checkpoint, trigger=trigger)
    if not args.log:
        parser.error(f"{args.job} needs --log")
    if args.job == "shelf_layout":
        stream = streaming.read_stream(spark, args.landing, "inferences")
        boxes = BatchLog(spark, args.log, ["recognition_id"], args.buckets)
        target = KeyedTable(spark, args.target, ["recognition_id"], args.buckets)
        return streaming.start_shelf_layout(stream, raw["recognitions"], boxes, target, args.checkpoint, trigger=trigger)
    if not args.landing_responses:
        parser.error("reconciled_answers needs --landing-responses")
    auto = streaming.read_stream(spark, args.landing, "automatic_responses")
    user = streaming.read_stream(spark, args.landing_responses, "responses")
    log = BatchLog(spark, args.log, keys, args.buckets)
    target = KeyedTable(spark, args.target, keys, args.buckets)
    return streaming.start_reconciled_answers(
        auto, user, raw["questions"], raw["tasks"], raw["visits"], raw["users"], log, target, args.checkpoint,
        trigger=trigger,
    )


def main(argv: list[str] | None = None) -> None:
    run(argv).awaitTermination()


if __name__ == "__main__":
    main()
