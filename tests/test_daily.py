"""The daily run, layer previews, the medal table and the stored topic.

All athletes, files and messages are made up for the tests.
"""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from podium.plans import batch, medals
from podium.plans.daily import (
    RESULT_FILES_TO_SILVER_SQL,
    DailyLayers,
    medallion_daily_increment,
    result_files_to_silver,
    run_daily,
)
from podium.plans.medallion import BIO, RESULTS, StageFailed
from podium.session import run_dir
from podium.sources.history import RowHistory
from podium.sources.landing import read_landing_by_name
from podium.sources.layers import read_layer, read_table
from podium.streaming import jobs
from podium.streaming.topic_store import read_topic_store, start_topic_store
from tests.compare import assert_same, duck, spark_rows

LINES = "file string, line_no long, line string"
CHANGES = "change_id long, athlete_id long, op string, changed_at timestamp, height string, weight string, sex string"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_medal_table_matches_sql(spark, folder):
    assert assert_same(medals.gold_medal_table(spark, folder), duck(folder), medals.GOLD_MEDAL_TABLE_SQL) > 0


def test_team_medals_count_once_and_ties_share_a_place(spark):
    rows = [
        (1, "1996 Games", "nor", 10, "Gold"), (1, "1996 Games", "NOR", 10, "gold "), (1, "1996 Games", "SWE", 11, "Gold"),
        (1, "1996 Games", "DEN", 12, "Silver"), (1, "1996 Games", None, 13, "Bronze"), (1, "1996 Games", "FIN", 14, None),
    ]
    results = spark.createDataFrame(rows, "edition_id long, edition string, country_noc string, result_id long, medal string")
    found = {r["country_noc"]: (r["edition"], r["total"], r["place"]) for r in medals.medal_table(results).collect()}
    assert found == {
        "NOR": ("1996Games", 1, 1), "SWE": ("1996Games", 1, 1), "DEN": ("1996Games", 1, 3), "NONE": ("1996Games", 1, 4)
    }


def daily_input(spark):
    stored = {
        BIO: spark.createDataFrame(
            [(1, "A", "180", "80", "Male", "NOR"), (2, "B", "170", "70", "Male", "NOR")],
            "athlete_id long, name string, height string, weight string, sex string, country_noc string",
        ),
        RESULTS: spark.createDataFrame([(1, "Rowing", "Gold"), (2, "Rowing", "Gold")], "athlete_id long, sport string, medal string"),
    }
    lines = spark.createDataFrame(
        [
            (f"{BIO}/day.csv", 0, "athlete_id,height,weight,sex,country_noc,extra"),
            (f"{BIO}/day.csv", 1, "3,190,90,Male,NOR,x"),
            (f"{BIO}/day.csv", 2, "none,150,50,Male,NOR"),
            (f"{RESULTS}/day.csv", 0, "sport,athlete_id,medal"),
            (f"{RESULTS}/day.csv", 1, "Rowing,3,Gold"),
        ],
        LINES,
    )
    changes = spark.sql(
        "SELECT * FROM VALUES (1L, 1L, 'upsert', timestamp'2026-01-01', '200', null, null),"
        " (2L, 2L, 'delete', timestamp'2026-01-01', null, null, null) AS"
        " t(change_id, athlete_id, op, changed_at, height, weight, sex)"
    )
    return lines, changes, stored


def test_daily_run_adds_files_and_changes_once(spark):
    lines, changes, stored = daily_input(spark)
    first, second = run_dir(spark, "day"), run_dir(spark, "day")
    run_daily(spark, lines, changes, stored.get, first)
    run_daily(spark, lines, changes, lambda table: read_layer(spark, first, "bronze", table), second)
    for root in (first, second):
        rows = read_layer(spark, root, "gold", "avg_stats").drop("timestamp").collect()
        assert [tuple(r) for r in rows] == [("Rowing", "Gold", "Male", "NOR", 195.0, 85.0)]


def test_daily_run_without_new_files_and_with_a_failing_stage(spark):
    lines, changes, stored = daily_input(spark)
    root = run_dir(spark, "day")
    run_daily(spark, lines.limit(0), changes.limit(0), stored.get, root)
    assert read_layer(spark, root, "gold", "avg_stats").first()["avg_height"] == 175.0
    with pytest.raises(StageFailed) as failed:
        run_daily(spark, lines, changes.drop("op"), stored.get, run_dir(spark, "day"))
    assert failed.value.stage == "bronze"


def test_daily_run_on_whole_tables(spark, folder):
    found = medallion_daily_increment(spark, folder)
    assert found.count() == found.select("sport", "medal", "sex", "country_noc").distinct().count() > 0


def test_preview_names_every_column(spark, folder, capsys):
    rows = batch.layer_preview(spark, folder).collect()
    types = {(r["layer"], r["table_name"], r["column_name"]): r["column_type"] for r in rows}
    assert types["bronze", BIO, "athlete_id"] == "bigint"
    assert types["gold", "avg_stats", "timestamp"] == "timestamp"
    assert {k[1:]: t for k, t in types.items() if k[0] == "bronze"} == {k[1:]: t for k, t in types.items() if k[0] == "silver"}
    assert "silver.athlete_event_results" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name,sql",
    [
        ("stream_topic_store", batch.STREAM_TOPIC_STORE_SQL),
        ("stream_reset_replay", batch.STREAM_AVG_BACKFILL_SQL),
        ("stream_console_output", batch.STREAM_AVG_BACKFILL_SQL),
    ],
)
def test_streams_match_sql(spark, folder, name, sql):
    assert assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql) > 0


def test_topic_store_over_several_batches_and_a_restart(spark):
    root = run_dir(spark, "topic-store")
    schema = "key binary, value binary, partition int, offset long"

    def deliver(*rows):
        messages = [(None, value.encode(), 0, i) for i, value in enumerate(rows)]
        spark.createDataFrame(messages, schema).write.mode("append").parquet(f"{root}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{root}/topic")
        query = start_topic_store(stream, f"{root}/store", f"{root}/checkpoint", {"availableNow": True})
        query.awaitTermination()

    def message(athlete, time):
        return json.dumps({"athlete_id": athlete, "sport": "Rowing", "timestamp": time})

    deliver(message(1, "2026-08-01T23:59:59Z"), message(1, "2026-08-01T23:59:59Z"), "no message")
    deliver(message(1, "2026-08-01T23:59:59Z"), message(2, "1785542400"), message(3, "2026-13-01 00:00:00"), message(4, "soon"))
    found = {r["athlete_id"]: r["event_date"] for r in read_topic_store(spark, f"{root}/store").collect()}
    assert found == {1: date(2026, 8, 1), 2: date(2026, 8, 1), 3: None, 4: None}
    assert read_topic_store(spark, f"{root}/store").count() == 4
    assert [r["value"] for r in spark.read.parquet(f"{root}/store/rejects").collect()] == ["no message"]


def test_days_equal_a_full_run(spark, folder):
    layers = DailyLayers(spark, run_dir(spark, "days"), buckets=4)
    tables = {table: read_table(spark, folder, table) for table in (BIO, RESULTS)}
    lines, changes = (read_table(spark, folder, name) for name in ("landing_lines", "bio_changes"))
    layers.start(tables[BIO], tables[RESULTS])
    halves = [F.pmod(F.xxhash64("file"), F.lit(2)) == half for half in (0, 1)]
    early = F.col("change_id") % 3 == 0
    layers.add_day(1, lines.where(halves[0]), changes.where(early))
    for _ in range(2):  # the second day is run twice
        layers.add_day(2, lines.where(halves[1]), changes)
    first, second = run_dir(spark, "full"), run_dir(spark, "full")
    run_daily(spark, lines.where(halves[0]), changes.where(early), tables.get, first)
    run_daily(spark, lines.where(halves[1]), changes, lambda table: read_layer(spark, first, "bronze", table), second)
    found, expected = (spark_rows(read_layer(spark, root, "gold", "avg_stats")) for root in (layers.root, second))
    assert found == expected


def test_stored_rows_stay_where_they_are(spark):
    rows = spark.range(1000).select("id", F.lit(None).cast("string").alias("text"))
    history = RowHistory(spark, run_dir(spark, "history"), rows.schema, buckets=8)
    history.add(rows, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = history.new_rows(rows.where("id % 2 = 0").union(rows.select(-F.col("id"), "text")), 1)
        assert new.count() == 999
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plan[plan.rindex("SortMergeJoin"):].split("FileScan parquet spark_catalog")
    assert "Bucketed: true" in stored[1]
    assert "Exchange" not in stored[0][stored[0].rindex("Sort ["):]


def test_result_files_match_sql(spark, folder):
    assert assert_same(result_files_to_silver(spark, folder), duck(folder), RESULT_FILES_TO_SILVER_SQL) > 0


def test_files_with_other_headers(spark):
    lines = spark.createDataFrame(
        [
            ("a", 0, "x,y"), ("a", 1, '1,"p, ""q"""'), ("a", 2, "2"), ("a", 3, "3,r,s"),
            ("b", 0, "more,y,x,z"), ("b", 1, "m,t,4,n"), ("b", 2, "m,,five"), ("c", 0, "z"), ("c", 1, "only"),
        ],
        LINES,
    )
    found = read_landing_by_name(lines, [("x", "bigint"), ("y", "string")]).collect()
    assert {tuple(r) for r in found} == {(1, 'p, "q"'), (2, None), (3, "r"), (4, "t"), (None, None)}
    assert len(found) == 6
    assert read_landing_by_name(lines.limit(0), [("x", "bigint")]).count() == 0
