"""Streams over tables that are stored as folders of files.

All athletes and messages are made up for the tests.
"""

import json
from datetime import UTC, datetime

import pytest

from podium.session import run_dir
from podium.sources.topics import MESSAGE_COLUMNS
from podium.streaming import jobs

AVERAGE = ("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight")
RACE = ("Rowing", "Gold", "Male", "NOR", 180.0, 80.0)


@pytest.fixture(scope="module")
def folder(spark):
    """One athlete, a result message of theirs and one that tells nothing, each in a file of its own."""
    root = run_dir(spark, "folders")
    race = json.dumps({"athlete_id": 1, "sport": "Rowing", "medal": "Gold", "timestamp": "2026-08-01T10:00:00Z"})
    start = datetime(2026, 8, 1, tzinfo=UTC)
    rows = {
        "athlete_bio": ([(1, "Male", "NOR", "180", "80")], "athlete_id long, sex string, country_noc string, height string, weight string"),
        "bio_changes": (
            [(i, 2, "delete", start, None, None, None, None) for i in range(2)],
            "change_id long, athlete_id long, op string, changed_at timestamp, height string, weight string, sex string, country_noc string",
        ),
        "event_messages": ([(None, text.encode(), "results", 0, i, start, 0) for i, text in enumerate((race, "{}"))], MESSAGE_COLUMNS),
    }
    for name, (files, schema) in rows.items():
        for row in files:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield root
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


@pytest.mark.parametrize(
    "job,columns,row",
    [
        (jobs.stream_avg_fresh_bio, AVERAGE, RACE),
        (jobs.snapshot_log_latest, AVERAGE, RACE),
        (jobs.stream_avg_latest_table, AVERAGE, RACE),
        (jobs.stream_avg_late_bio, AVERAGE, RACE),
        (jobs.stream_avg_strict, AVERAGE, RACE),
        (jobs.stream_avg_upsert, AVERAGE, RACE),
        (jobs.stream_console_output, AVERAGE, RACE),
        (jobs.stream_enrich_avg, AVERAGE, RACE),
        (jobs.stream_fanout_sinks, ("get_json_object(value, '$.sport')",), ("Rowing",)),
        (jobs.stream_medals_by_day, ("string(event_date)", "gold"), ("2026-08-01", 1)),
        (jobs.stream_message_balance, ("received", "joined", "unmatched", "rejected"), (2, 1, 0, 1)),
        (jobs.stream_outputs_agree, AVERAGE, RACE),
        (jobs.stream_reset_replay, AVERAGE, RACE),
        (jobs.stream_rejects, ("offset",), (1,)),
        (jobs.stream_snapshot_log, AVERAGE, RACE),
        (jobs.stream_topic_store, ("athlete_id", "sport"), (1, "Rowing")),
    ],
)
def test_reads_every_file_of_a_table(spark, folder, job, columns, row):
    assert [tuple(found) for found in job(spark, folder).selectExpr(*columns).collect()] == [row]
