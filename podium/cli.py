"""Command line for the batch stages and the streaming job.

    spark-submit podium/cli.py medallion --landing s3://b/landing --root s3://b/lake
    spark-submit podium/cli.py bronze --landing s3://b/landing --root s3://b/lake
    spark-submit podium/cli.py silver --root s3://b/lake
    spark-submit podium/cli.py gold --root s3://b/lake
    spark-submit podium/cli.py stream --checkpoint s3://b/ck/enrich --bio-table athlete_bio

or ``python -m podium ...`` where PySpark is installed.  Each batch stage is
its own application, as a scheduler runs them; a failure exits non-zero so the
scheduler stops the chain.  ``stream`` reads the broker
and database settings from the environment (see ``podium.config``).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.config import JdbcConfig, KafkaConfig
from podium.session import build_session
from podium.sources import jdbc, topics
from podium.streaming.checkpoints import checkpoint_run
from podium.streaming.enrich import running_fresh_averages, start_batches
from podium.streaming.sinks import ConsoleSink, JdbcSnapshotSink, TopicSink


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="podium")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("medallion", "bronze"):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True, help="folder with <table>/ CSV files")
        s.add_argument("--root", required=True, help="lake root holding bronze/, silver/, gold/")
    for name in ("silver", "gold"):
        s = sub.add_parser(name)
        s.add_argument("--root", required=True)
    s = sub.add_parser("stream")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--bio-table", default="athlete_bio")
    s.add_argument("--bio-partitions", type=int, default=64)
    s.add_argument("--max-offsets-per-trigger", type=int, default=None)
    s.add_argument("--trigger-seconds", type=int, default=30)
    s.add_argument("--decode-mode", choices=("compat", "strict"), default="compat")
    s.add_argument("--finite-only", action="store_true")
    s.add_argument("--table-mode", choices=("append", "latest"), default="append")
    s.add_argument("--reset", action="store_true", help="drop earlier progress and replay the topic from its start")
    s.add_argument("--console", action="store_true", help="also print every micro-batch's averages")
    return p


def start_enrichment(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """The enrichment between broker and database, with all it keeps in one folder per reset."""
    kafka, db = KafkaConfig.from_env(), JdbcConfig.mysql_from_env()
    messages = topics.read_kafka_stream(spark, kafka, max_offsets_per_trigger=args.max_offsets_per_trigger)
    place = checkpoint_run(spark, args.checkpoint, args.reset)
    run = int(place.rpartition("=")[2])
    outputs = [TopicSink(kafka), JdbcSnapshotSink(db, db.table(kafka.output_name), args.table_mode, run)]
    batches = running_fresh_averages(
        lambda: jdbc.read_jdbc_ranges(spark, db, args.bio_table, "athlete_id", num_partitions=args.bio_partitions),
        f"{place}/state", outputs + [ConsoleSink()] * args.console, args.decode_mode, args.finite_only,
    )
    return start_batches(messages, batches, f"{place}/progress", {"processingTime": f"{args.trigger_seconds} seconds"})


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session(f"podium-{args.command}")
    from podium.plans.medallion import StageFailed, run_medallion, to_bronze_from_files, to_gold, to_silver

    try:
        if args.command == "medallion":
            run_medallion(
                spark, None, args.root, stages={"bronze": lambda: to_bronze_from_files(spark, args.landing, args.root)}
            )
        elif args.command == "bronze":
            to_bronze_from_files(spark, args.landing, args.root)
        elif args.command == "silver":
            to_silver(spark, args.root)
        elif args.command == "gold":
            to_gold(spark, args.root)
        else:
            start_enrichment(spark, args).awaitTermination()
    except StageFailed as exc:
        logging.getLogger("podium").error("%s", exc)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
