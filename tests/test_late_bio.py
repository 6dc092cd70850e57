"""Averages that follow the biographies, and the balance of every message.

All athletes, messages and changes are made up for the tests.
"""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from podium.operators.messages import decode_messages
from podium.plans import batch
from podium.session import run_dir
from podium.streaming import jobs
from podium.streaming.balance import UnbalancedBatch, keep_balance, message_balance
from tests.compare import assert_same, duck

CHANGE = "change_id long, athlete_id long, op string, changed_at timestamp, height string, weight string, sex string"


@pytest.mark.parametrize("name", ["stream_avg_late_bio", "stream_message_balance"])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_tables_match_sql(spark, data_dir, name, size):
    folder = f"{data_dir}/{size}"
    assert assert_same(getattr(jobs, name)(spark, folder), duck(folder), getattr(batch, f"{name.upper()}_SQL")) > 0


def made_up_days(days: int):
    draw = random.Random(11)
    bio = [(i, "M", f"N{i % 2}", str(170 + i), "70") for i in range(1, 5)] + [(1, "M", "N9", "199", "99")]
    messages, changes = [], []
    for day in range(days):
        messages.append([json.dumps({"athlete_id": draw.randint(1, 7), "sport": draw.choice("ab")}) for _ in range(6)])
        changes.append([
            (10 * day + i, draw.randint(1, 7), draw.choice(["upsert", "upsert", "delete"]), datetime(2026, 1, draw.randint(1, 20)),
             draw.choice(["180", "x", None]), draw.choice(["80", "nan", None]), draw.choice(["F", None]))
            for i in range(day % 4)
        ])
    return bio, messages, changes


def test_a_lost_message_stops_the_stream(spark):
    bio = spark.createDataFrame([(1, "180", "80"), (1, "181", "80"), (2, "x", "80")], "athlete_id long, height string, weight string")
    values = ['{"athlete_id": 1}', '{"athlete_id": 1}', '{"athlete_id": 2}', "no message", None]
    rows = [("t", i % 2, i, v and v.encode()) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert {tuple(r) for r in message_balance(messages, bio).collect()} == {("t", 0, 3, 1, 1, 1), ("t", 1, 2, 1, 0, 1)}
    path = run_dir(spark, "balance")
    keep_balance(spark, lambda: bio, path)(messages, 0)

    def losing(batch, keep):
        return decode_messages(batch.where(F.col("offset") != 2), keep=keep)

    with pytest.raises(UnbalancedBatch):
        keep_balance(spark, lambda: bio, path, losing)(messages, 1)
    assert spark.read.parquet(path).count() == 4
