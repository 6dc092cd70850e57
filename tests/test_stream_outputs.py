"""Outputs that agree, state on disk, resets and the command line's stream.

All athletes, messages and logins are made up for the tests.
"""

import json
import os

import pytest
from podium.session import run_dir
from podium.streaming import jobs
from podium.streaming.agreed import AgreedOutputs, read_agreed
from podium.streaming.topic_store import start_topic_store
from tests.compare import spark_rows


def test_a_failure_between_outputs_leaves_both_readers_behind(spark):
    path = run_dir(spark, "agreed")
    broken = []

    def second(batch):
        if broken:
            raise OSError("disk full")
        return batch

    sink = AgreedOutputs(path, {"table": lambda batch: batch, "topic": second})
    assert read_agreed(spark, path, "table") is None

    def seen():
        batch_id, frames = read_agreed(spark, path, "table", "topic")
        return batch_id, *(frame.first()[0] for frame in frames)

    for i in range(4):
        sink.write(spark.range(i, i + 1), i)
        assert seen() == (i, i, i)
    broken.append(True)
    with pytest.raises(OSError):
        sink.write(spark.range(4, 5), 4)
    assert seen() == (3, 3, 3)
    broken.clear()
    sink.write(spark.range(4, 5), 4)
    assert seen() == (4, 4, 4)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_agreed_topic_has_every_row_of_the_table(spark, data_dir, size):
    found = jobs.stream_outputs_agree(spark, f"{data_dir}/{size}")
    table = jobs.stream_avg_latest_table(spark, f"{data_dir}/{size}")
    assert spark_rows(found.drop("value", "batch_id")) == spark_rows(table)


def test_topic_store_keeps_its_state_on_disk(spark, tmp_path):
    spark.createDataFrame([(None, b"{}", 0, 1)], "key binary, value binary, partition int, offset long").write.parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema("key binary, value binary, partition int, offset long").parquet(f"{tmp_path}/topic")
    start_topic_store(stream, f"{tmp_path}/store", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
    files = [name for _, _, names in os.walk(f"{tmp_path}/checkpoint/state") for name in names]
    assert any(name.endswith(".changelog") for name in files)
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")
