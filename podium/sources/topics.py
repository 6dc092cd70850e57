"""Message topics: the broker source and sink, and a file archive of a topic.

The broker is read with Structured Streaming's Kafka source.  A topic archived
as Parquet (one row per delivered message, in the broker's column layout) can
be replayed as a stream with the file source, which is how backfills and
local runs feed the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.config import KafkaConfig

# Column layout of a message as delivered by the broker source.
MESSAGE_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def read_kafka_stream(
    spark: SparkSession,
    cfg: KafkaConfig,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Streaming DataFrame of raw messages from one topic.

    ``max_offsets_per_trigger`` caps the messages per micro-batch over all
    partitions; leave it unset (no cap) unless batches must stay small.  Messages
    that expired before they were read stop the stream, unless
    ``fail_on_data_loss`` is turned off.
    """
    reader = (
        spark.readStream.format("kafka")
        .options(**cfg.options())
        .option("subscribe", topic or cfg.input_topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_kafka(df: DataFrame, cfg: KafkaConfig, topic: str | None = None) -> None:
    """Write a DataFrame with ``key`` and ``value`` columns to a topic (batch)."""
    (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .options(**cfg.options())
        .option("topic", topic or cfg.output_topic)
        .save()
    )


def read_message_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame replaying a topic archived as Parquet files.

    ``glob`` selects files inside ``folder`` (for example one table among
    several); each new file is read once, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(MESSAGE_COLUMNS).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
