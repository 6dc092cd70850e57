"""Running averages that follow the biographies.

Messages and biography changes arrive in one stream.  Besides the averages, the
number of messages per athlete, sport and medal is kept (``KeptAverages``), so a
biography that comes, changes or goes corrects what its athlete's earlier
messages added, without reading the topic again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.changes import CHANGED_FIELDS, apply_changes
from podium.operators.mergeable import SUMS, person_sums, result_counts
from podium.operators.messages import decode_messages
from podium.plans.kept_averages import KeptAverages
from podium.streaming.enrich import usable_bio
from podium.streaming.sinks import Sink, fan_out

CHANGE_COLUMNS = ("athlete_id", "changed_at", "change_id", "op", *CHANGED_FIELDS)


def effective_changes(changes: DataFrame) -> DataFrame:
    """The few changes of every athlete that later ones still depend on: the last
    one, the last delete and the last that sets each field."""
    row = F.struct(*CHANGE_COLUMNS[1:])
    upsert = F.col("op") != "delete"
    wanted = [F.lit(True), ~upsert, *(upsert & F.col(name).isNotNull() for name in CHANGED_FIELDS)]
    last = F.array_distinct(F.array_compact(F.array(*(F.max(F.when(test, row)) for test in wanted))))
    return changes.groupBy("athlete_id").agg(last.alias("rows")).select("athlete_id", F.inline("rows"))


class FollowedAverages:
    """``foreachBatch`` function; everything it keeps lies under ``path``, a folder per batch.

    ``read_bio`` gives the biographies as they were before the first change.  A
    retried batch overwrites its own folders, and a restart goes on from them.
    """

    def __init__(
        self, spark: SparkSession, read_bio: Callable[[], DataFrame], path: str, sinks: Sequence[Sink],
        decode_mode: str = "compat", merge_every: int = 50,
    ):
        self.spark, self.read_bio, self.path, self.decode_mode = spark, read_bio, path.rstrip("/"), decode_mode
        self.kept = KeptAverages(spark, f"{self.path}/averages", merge_every)
        self.deliver = fan_out(sinks)

    def _changes(self, batch_id: int) -> DataFrame:
        whole = batch_id - batch_id % self.kept.merge_every
        return self.spark.read.parquet(*(f"{self.path}/changes/step={i}" for i in range(whole, batch_id + 1)))

    def _keep_changes(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.kept.merge_every == 0:
            changes = effective_changes(self._changes(batch_id - 1).unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/step={batch_id}")

    def _bio(self, athletes: DataFrame, batch_id: int) -> DataFrame:
        """Usable biographies of ``athletes`` with all changes up to ``batch_id``."""
        stored = self.read_bio().join(athletes, "athlete_id", "left_semi")
        if batch_id < 0:
            return usable_bio(stored)
        return usable_bio(apply_changes(stored, self._changes(batch_id).join(athletes, "athlete_id", "left_semi")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changes = batch.where("op is not null").select(*CHANGE_COLUMNS)
            self._keep_changes(changes, batch_id)
            counts = result_counts(decode_messages(batch.where("op is null"), self.decode_mode, keep=())).checkpoint()
            now = person_sums(self._bio(counts.select("athlete_id").distinct(), batch_id))
            changed = changes.select("athlete_id").distinct()
            both = self._bio(changed, batch_id).withColumn("sign", F.lit(1)).union(
                self._bio(changed, batch_id - 1).withColumn("sign", F.lit(-1))
            )
            differing = person_sums(both).where(" or ".join(f"{name} != 0" for name in SUMS))
            self.kept.update(batch_id, counts, now, differing)
        finally:
            batch.unpersist()
        self.deliver(self.kept.averages(batch_id).withColumn("timestamp", F.current_timestamp()), batch_id)


def start_followed_averages(
    messages: DataFrame, changes: DataFrame, run: FollowedAverages, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start ``run`` on the streams of messages and biography changes, read as one."""
    both = messages.select("value").unionByName(changes.select(*CHANGE_COLUMNS), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run.__call__)
    return (writer.trigger(**trigger) if trigger else writer).start()
