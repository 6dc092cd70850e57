"""Several outputs of a stream whose readers always see the same micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podium.streaming.sinks import VersionedTable, read_versioned, remove_folder


class AgreedOutputs:
    """A sink with several ``outputs``: for each name the form in which a batch is written.

    All outputs of a batch go to a new folder.  A record that names the folder is
    written last, and readers follow the newest record.  So a failure between two
    outputs leaves every reader with the batch before, and a retry can't touch what
    is being read.  Folders that this object wrote are removed once two newer
    batches are complete.
    """

    def __init__(self, path: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.path, self.outputs = path.rstrip("/"), outputs
        self.records = VersionedTable(f"{self.path}/complete")
        self._written: list[str] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.path}/batches/{batch_id}-{uuid.uuid4().hex}"
        for name, form in self.outputs.items():
            form(batch).write.parquet(f"{folder}/{name}")
        self.records.write(spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string").coalesce(1), batch_id)
        self._written.append(folder)
        while len(self._written) > 2:
            remove_folder(spark, self._written.pop(0))


def read_agreed(spark: SparkSession, path: str, *names: str) -> tuple[int, list[DataFrame]] | None:
    """The newest complete batch: its id and the outputs ``names``; None before the first."""
    record = read_versioned(spark, f"{path.rstrip('/')}/complete")
    if record is None:
        return None
    batch_id, folder = record.first()
    return batch_id, [spark.read.parquet(f"{folder}/{name}") for name in names]
