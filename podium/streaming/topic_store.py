"""The result topic stored as a typed table, each message once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.messages import decode_messages
from podium.streaming.state import disk_state

_WRITTEN = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ| \d\d:\d\d:\d\d)$"
_EPOCH = r"^-?\d{1,12}$"


def event_time(text: Column) -> Column:
    """The instant that a message states in UTC: ISO text with ``Z`` or with a space, or epoch seconds."""
    iso = F.concat(F.left(text, F.lit(10)), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))
    return F.when(text.rlike(_WRITTEN), iso.try_cast("timestamp")).when(
        text.rlike(_EPOCH), F.timestamp_seconds(text.try_cast("bigint"))
    )


def event_date(time: Column) -> Column:
    """The UTC date of ``time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def first_sent(messages: DataFrame) -> DataFrame:
    """A stream's messages without re-sent copies (equal key and value), however far apart."""
    return messages.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["key", "digest"])


def start_topic_store(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, decode_mode: str = "compat"
) -> StreamingQuery:
    """Store ``messages`` under ``<path>/messages`` and those without an athlete id under ``<path>/rejects``.

    Messages of equal key and value are re-sent copies and stored once, however
    far apart; the state holds the key and a digest of every distinct message,
    so it grows with the topic and lies on disk (``disk_state``).  Each micro-batch has its own folder, which a
    retry overwrites.  Messages are laid out by event date, for readers that
    want some days only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = batch.where("athlete_id is not null").drop("partition", "offset", "value")
            dated = stored.withColumn("event_date", event_date(F.col("event_time")))
            # Few files per day, and a day with many messages spread over several tasks.
            dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(
                f"{path}/messages/batch_id={batch_id}"
            )
            batch.where("athlete_id is null").select("partition", "offset", F.col("value").cast("string")).write.mode(
                "overwrite"
            ).parquet(f"{path}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    decoded = decode_messages(first_sent(messages), decode_mode, keep=("partition", "offset", "value"))
    timed = decoded.withColumn("event_time", event_time(F.col("event_time_text"))).drop("event_time_text")
    writer = timed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    with disk_state(messages.sparkSession):
        return (writer.trigger(**trigger) if trigger else writer).start()


def read_topic_store(spark: SparkSession, path: str) -> DataFrame:
    """``athlete_id``, ``sport``, ``medal``, ``event_time`` and ``event_date`` of every stored message."""
    schema = "athlete_id bigint, sport string, medal string, event_time timestamp, batch_id bigint, event_date date"
    return spark.read.schema(schema).parquet(f"{path}/messages").drop("batch_id")
