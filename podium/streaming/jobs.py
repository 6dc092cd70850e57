"""Streaming queries over a folder of tables, each run to completion.

The result topic is replayed from its Parquet archive (``event_messages``)
with the file source and ``availableNow``, so every function processes all
messages present, then stops and returns a read of what its sinks wrote.
Against a live broker the same ``enrich_stream`` / ``start_stream`` calls take
``read_kafka_stream`` as the source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.payload import encode_rows
from podium.operators.averages import AVG_KEYS
from podium.operators.changes import bio_versions
from podium.session import run_dir
from podium.sources.layers import read_table, stream_table
from podium.sources.topics import MESSAGE_COLUMNS
from podium.streaming.agreed import AgreedOutputs, read_agreed
from podium.streaming.balance import keep_balance, total_balance
from podium.streaming.checkpoints import checkpoint_run
from podium.streaming.enrich import (
    enrich_stream,
    rejects_stream,
    running_fresh_averages,
    start_asof_stream,
    start_batches,
    start_stream,
)
from podium.streaming.late_bio import FollowedAverages, start_followed_averages
from podium.streaming.medal_tally import start_medal_tally
from podium.streaming.sinks import (
    ConsoleSink,
    LatestTableSink,
    SnapshotLogSink,
    TopicArchiveSink,
    UpsertTableSink,
    read_latest_snapshot,
    read_versioned,
    remove_folder,
)
from podium.streaming.topic_store import read_topic_store, start_topic_store

ONCE = {"availableNow": True}


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The archived result topic of ``folder`` as a message stream."""
    return stream_table(spark, folder, "event_messages", MESSAGE_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _enrich(spark: SparkSession, folder: str, sinks, root: str, **kwargs) -> None:
    """Complete snapshots to ``sinks``; biographies are read anew in every micro-batch."""
    run = running_fresh_averages(lambda: read_table(spark, folder, "athlete_bio"), f"{root}/state", sinks, **kwargs)
    _run(start_batches(topic_replay(spark, folder), run, f"{root}/checkpoint", ONCE))


def stream_enrich_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Running averages of the enriched stream; every snapshot goes to the output
    topic and the output table; returns the final complete snapshot."""
    root = run_dir(spark, "stream_enrich_avg")
    _enrich(spark, folder, [TopicArchiveSink(f"{root}/topic"), SnapshotLogSink(f"{root}/table")], root)
    return read_latest_snapshot(spark, f"{root}/table", AVG_KEYS)


def stream_snapshot_log(spark: SparkSession, folder: str) -> DataFrame:
    """The output table as a log: every micro-batch's full snapshot with its batch id."""
    root = run_dir(spark, "stream_snapshot_log")
    _enrich(spark, folder, [TopicArchiveSink(f"{root}/topic"), SnapshotLogSink(f"{root}/table")], root)
    return spark.read.parquet(f"{root}/table")


def snapshot_log_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot log read back as its latest snapshot, retried copies dropped."""
    root = run_dir(spark, "snapshot_log_latest")
    _enrich(spark, folder, [SnapshotLogSink(f"{root}/table")], root)
    return read_latest_snapshot(spark, f"{root}/table", AVG_KEYS)


def stream_avg_latest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment whose output table holds only the latest snapshot."""
    root = run_dir(spark, "stream_avg_latest_table")
    _enrich(spark, folder, [LatestTableSink(f"{root}/table")], root)
    return read_versioned(spark, f"{root}/table")


def stream_avg_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment emitting changed groups only, merged by group key into a table."""
    root = run_dir(spark, "stream_avg_upsert")
    averages = enrich_stream(topic_replay(spark, folder), read_table(spark, folder, "athlete_bio"))
    _run(start_stream(averages, [UpsertTableSink(f"{root}/table", AVG_KEYS)], f"{root}/checkpoint", "update", ONCE))
    return read_versioned(spark, f"{root}/table")


def stream_fanout_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot written once to the output topic and once to the output
    table from one persisted batch; returns the topic's messages."""
    root = run_dir(spark, "stream_fanout_sinks")
    _enrich(spark, folder, [TopicArchiveSink(f"{root}/topic"), LatestTableSink(f"{root}/table")], root)
    return spark.read.parquet(f"{root}/topic")


def stream_console_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch's averages printed while the output topic and table are written."""
    root = run_dir(spark, "stream_console_output")
    _enrich(spark, folder, [ConsoleSink(), TopicArchiveSink(f"{root}/topic"), LatestTableSink(f"{root}/table")], root)
    return read_versioned(spark, f"{root}/table")


def stream_reset_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment run once, then reset and run over the whole topic again.

    Progress, running totals and output of a run share a folder, so after the
    reset nothing of the first run is left in the averages.
    """
    root = run_dir(spark, "stream_reset_replay")

    def run(reset: bool) -> str:
        place = checkpoint_run(spark, root, reset)
        _enrich(spark, folder, [LatestTableSink(f"{place}/table")], place)
        return place

    remove_folder(spark, f"{run(reset=False)}/checkpoint")
    return read_versioned(spark, f"{run(reset=True)}/table")


def stream_topic_store(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a typed table dated by event time, each message once; rejects kept aside."""
    root = run_dir(spark, "stream_topic_store")
    _run(start_topic_store(topic_replay(spark, folder), f"{root}/store", f"{root}/checkpoint", ONCE))
    return read_topic_store(spark, f"{root}/store")


def stream_rejects(spark: SparkSession, folder: str, decode_mode: str = "compat") -> DataFrame:
    """Side output: messages whose payload yields no athlete id, raw payload kept."""
    root = run_dir(spark, "stream_rejects")
    rejects = rejects_stream(topic_replay(spark, folder), decode_mode)
    query = (
        rejects.writeStream.format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**ONCE)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{root}/rejects")


def stream_avg_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment with strict decoding and finite measures; rejects routed aside."""
    root = run_dir(spark, "stream_avg_strict")
    rejects = rejects_stream(topic_replay(spark, folder), "strict")
    side = (
        rejects.writeStream.format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{root}/checkpoint_rejects")
        .trigger(**ONCE)
        .start()
    )
    try:
        _enrich(spark, folder, [LatestTableSink(f"{root}/table")], root, decode_mode="strict", finite_only=True)
        _run(side)
    finally:
        side.stop()
    return read_versioned(spark, f"{root}/table")


def stream_avg_fresh_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment in which biographies change while the stream runs: each
    message joins the biography version (stored rows plus the change feed) that
    was current at its broker time, so later changes do not rewrite what was
    already counted and earlier messages do not see them."""
    root = run_dir(spark, "stream_avg_fresh_bio")

    def versions(athletes: DataFrame) -> DataFrame:
        bio, changes = (read_table(spark, folder, name) for name in ("athlete_bio", "bio_changes"))
        return bio_versions(*(rows.join(athletes, "athlete_id", "left_semi") for rows in (bio, changes)))

    sinks = [LatestTableSink(f"{root}/table")]
    _run(start_asof_stream(topic_replay(spark, folder), versions, sinks, f"{root}/checkpoint", f"{root}/state", ONCE))
    return read_versioned(spark, f"{root}/table")


def stream_avg_late_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment whose averages are corrected when a biography comes, changes or goes."""
    root = run_dir(spark, "stream_avg_late_bio")
    kind = read_table(spark, folder, "bio_changes").schema
    changes = stream_table(spark, folder, "bio_changes", kind)
    run = FollowedAverages(
        spark, lambda: read_table(spark, folder, "athlete_bio"), f"{root}/kept", [LatestTableSink(f"{root}/table")]
    )
    _run(start_followed_averages(topic_replay(spark, folder), changes, run, f"{root}/checkpoint", ONCE))
    return read_versioned(spark, f"{root}/table")


def stream_message_balance(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every message, per topic and partition, added up over all micro-batches."""
    root = run_dir(spark, "stream_message_balance")
    run = keep_balance(spark, lambda: read_table(spark, folder, "athlete_bio"), f"{root}/balance")
    writer = topic_replay(spark, folder).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(run)
    _run(writer.trigger(**ONCE).start())
    return total_balance(spark.read.parquet(f"{root}/balance"))


def stream_outputs_agree(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment whose topic and table show the same micro-batch at any time: each
    average of the table, the number of its batch and the message that the topic has for it."""
    root = run_dir(spark, "stream_outputs_agree")
    outputs = {"table": lambda batch: batch, "topic": encode_rows}
    _enrich(spark, folder, [AgreedOutputs(f"{root}/outputs", outputs)], root)
    batch_id, (table, topic) = read_agreed(spark, f"{root}/outputs", "table", "topic")
    messages = table.select("*", F.to_json(F.struct(*table.columns)).alias("value"))
    return messages.join(topic.select("value"), "value").select(*table.columns, F.lit(batch_id).alias("batch_id"), "value")


def stream_medals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Medals per country and day of the event, each message once."""
    root = run_dir(spark, "stream_medals_by_day")
    messages = topic_replay(spark, folder)
    _run(start_medal_tally(
        messages, lambda: read_table(spark, folder, "athlete_bio"), f"{root}/tally", f"{root}/checkpoint", ONCE
    ))
    return read_versioned(spark, f"{root}/tally")
