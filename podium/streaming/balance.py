"""Accounts for every message of the enrichment: joined, unmatched or rejected."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.measures import numeric_rows
from podium.operators.messages import decode_messages

log = logging.getLogger(__name__)
PLACE = ("topic", "partition")
OUTCOMES = ("joined", "unmatched", "rejected")


class UnbalancedBatch(RuntimeError):
    """A micro-batch in which messages were lost or doubled."""


def message_balance(messages: DataFrame, bio: DataFrame, decode: Callable[..., DataFrame] = decode_messages) -> DataFrame:
    """``received``, ``joined``, ``unmatched`` and ``rejected`` messages per topic and partition.

    ``received`` is counted before decoding, the others behind the join with the
    athletes that have a usable biography, so a step between that loses or doubles
    messages shows.  Messages are reduced to one row per athlete before they are
    joined.
    """
    received = messages.groupBy(*PLACE).agg(F.count("*").alias("received"))
    usable = numeric_rows(bio).where("athlete_id is not null").select("athlete_id").distinct().withColumn("usable", F.lit(True))
    decoded = decode(messages, keep=PLACE).groupBy(*PLACE, "athlete_id").agg(F.count("*").alias("n"))
    outcome = F.when(F.col("athlete_id").isNull(), "rejected").when(F.col("usable"), "joined").otherwise("unmatched")
    told = decoded.join(usable, "athlete_id", "left").withColumn("outcome", outcome)
    counts = told.groupBy(*PLACE).agg(*(F.sum(F.when(F.col("outcome") == o, F.col("n"))).alias(o) for o in OUTCOMES))
    return total_balance(received.unionByName(counts, allowMissingColumns=True))


def total_balance(balances: DataFrame) -> DataFrame:
    """Balances of several batches added up."""
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("received", *OUTCOMES)]
    return balances.groupBy(*PLACE).agg(*totals)


def keep_balance(
    spark: SparkSession, read_bio: Callable[[], DataFrame], path: str, decode: Callable[..., DataFrame] = decode_messages
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch's balance to ``<path>/batch_id=<n>``.

    A balance that doesn't add up is written too, then stops the query with ``UnbalancedBatch``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            folder = f"{path}/batch_id={batch_id}"
            message_balance(batch, read_bio(), decode).write.mode("overwrite").parquet(folder)
        finally:
            batch.unpersist()
        wrong = spark.read.parquet(folder).where("received != joined + unmatched + rejected").limit(5).collect()
        if wrong:
            log.error("batch %d: messages don't add up: %s", batch_id, wrong)
            raise UnbalancedBatch(f"batch {batch_id}: {wrong}")

    return run
