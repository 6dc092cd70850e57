"""Batch and streaming jobs against their DuckDB SQL, on sf0.01 and the odd tables."""

import pytest
from pyspark.sql import functions as F

from podium.plans import batch
from podium.streaming import jobs
from tests.compare import assert_same, duck

WITH_SQL = [
    ("landing_malformed_lines", batch.LANDING_MALFORMED_LINES_SQL),
    ("landing_bio_to_bronze_typed", batch.LANDING_BIO_TO_BRONZE_TYPED_SQL),
    ("medallion_from_landing", batch.MEDALLION_FROM_LANDING_SQL),
    ("bronze_bio_to_silver", batch.BRONZE_BIO_TO_SILVER_SQL),
    ("bronze_results_to_silver", batch.BRONZE_RESULTS_TO_SILVER_SQL),
    ("gold_avg_stats", batch.GOLD_AVG_STATS_SQL),
    ("gold_avg_stats_keep_null", batch.GOLD_AVG_STATS_KEEP_NULL_SQL),
    ("silver_row_counts", batch.SILVER_ROW_COUNTS_SQL),
    ("results_without_bio", batch.RESULTS_WITHOUT_BIO_SQL),
    ("join_collision_rename", batch.JOIN_COLLISION_RENAME_SQL),
    ("clean_text_keep_null", batch.CLEAN_TEXT_KEEP_NULL_SQL),
    ("dedup_full_rows_results", batch.DEDUP_FULL_ROWS_RESULTS_SQL),
    ("measure_filter_bio", batch.MEASURE_FILTER_BIO_SQL),
    ("measure_filter_finite", batch.MEASURE_FILTER_FINITE_SQL),
    ("cast_measures_float", batch.CAST_MEASURES_FLOAT_SQL),
    ("bio_unknown_country", batch.BIO_UNKNOWN_COUNTRY_SQL),
    ("payload_decode_compat", batch.PAYLOAD_DECODE_COMPAT_SQL),
    ("payload_decode_strict", batch.PAYLOAD_DECODE_STRICT_SQL),
    ("message_resend_dedup", batch.MESSAGE_RESEND_DEDUP_SQL),
    ("stream_unmatched_messages", batch.STREAM_UNMATCHED_MESSAGES_SQL),
    ("stream_avg_backfill", batch.STREAM_AVG_BACKFILL_SQL),
    ("bio_changes_current", batch.BIO_CHANGES_CURRENT_SQL),
    ("bio_merge_changes", batch.BIO_MERGE_CHANGES_SQL),
    ("bio_state_as_of", batch.BIO_STATE_AS_OF_SQL),
    ("bio_history", batch.BIO_HISTORY_SQL),
]

STREAMS = [
    ("stream_enrich_avg", batch.STREAM_AVG_BACKFILL_SQL),
    ("stream_avg_latest_table", batch.STREAM_AVG_BACKFILL_SQL),
    ("stream_avg_upsert", batch.STREAM_AVG_BACKFILL_SQL),
    ("snapshot_log_latest", batch.STREAM_AVG_BACKFILL_SQL),
    ("stream_rejects", batch.STREAM_REJECTS_SQL),
    ("stream_avg_strict", batch.STREAM_AVG_STRICT_SQL),
    ("stream_avg_fresh_bio", batch.STREAM_AVG_FRESH_BIO_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
def test_batch_query_matches_sql(spark, folder, con, name, sql):
    assert_same(getattr(batch, name)(spark, folder), con, sql) >= 0


@pytest.mark.parametrize("name,sql", STREAMS, ids=[n for n, _ in STREAMS])
def test_stream_query_matches_sql(spark, folder, con, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), con, sql) > 0


def test_snapshot_log_and_topic_hold_the_averages(spark, folder, con):
    log = jobs.stream_snapshot_log(spark, folder)
    assert [r[0] for r in log.select("batch_id").distinct().collect()] == [0]
    assert_same(log.drop("batch_id"), con, batch.STREAM_AVG_BACKFILL_SQL)
    kind = ", ".join(f"{name} {kind}" for name, kind in log.drop("batch_id").dtypes)
    sent = jobs.stream_fanout_sinks(spark, folder).where("key is null")
    # NaN travels as text in JSON, which the reader takes for the number again.
    assert_same(sent.select(F.from_json("value", kind).alias("m")).select("m.*"), con, batch.STREAM_AVG_BACKFILL_SQL)


def test_gold_columns_and_types(spark, sf):
    df = batch.gold_avg_stats(spark, sf)
    assert df.dtypes == [
        ("sport", "string"), ("medal", "string"), ("sex", "string"), ("country_noc", "string"),
        ("avg_height", "double"), ("avg_weight", "double"), ("timestamp", "timestamp"),
    ]
    assert df.select("timestamp").distinct().count() == 1


def test_silver_is_idempotent(spark, sf):
    from podium.plans.medallion import silver_frame
    from podium.sources.layers import read_table

    once = silver_frame(read_table(spark, sf, "athlete_bio"))
    twice = silver_frame(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_without_bio_partition_silver_results(spark, sf):
    from podium.plans.medallion import silver_frame
    from podium.sources.layers import read_table

    results = silver_frame(read_table(spark, sf, "athlete_event_results"))
    bio_ids = silver_frame(read_table(spark, sf, "athlete_bio")).select("athlete_id").distinct()
    matched = results.join(bio_ids, "athlete_id", "left_semi").count()
    assert matched + batch.results_without_bio(spark, sf).count() == results.count()


def test_payload_encode_round_trip(spark, sf):
    import json

    from podium.sources.layers import read_table

    src = read_table(spark, sf, "athlete_event_results")
    enc = batch.payload_encode_results(spark, sf)
    assert enc.where("key IS NOT NULL").count() == 0
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in enc.collect())
    want = sorted(
        json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in src.collect()
    )
    assert got == want


def test_encode_gold_round_trip(spark, sf):
    import json

    enc = batch.payload_encode_gold(spark, sf).collect()
    assert enc and all(r.key is None for r in enc)
    keys = {"sport", "medal", "sex", "country_noc", "timestamp"}
    assert all(keys <= set(json.loads(r.value)) for r in enc)


def test_landing_types(spark, sf):
    bio = batch.landing_bio_to_bronze(spark, sf)
    assert dict(bio.dtypes)["athlete_id"] == "bigint"
    assert all(t == "string" for c, t in bio.dtypes if c != "athlete_id")
    res = batch.landing_results_to_bronze(spark, sf)
    assert dict(res.dtypes) == {
        "edition": "string", "edition_id": "int", "country_noc": "string", "sport": "string", "event": "string",
        "result_id": "bigint", "athlete": "string", "athlete_id": "bigint", "pos": "int", "medal": "string",
        "is_team_sport": "boolean",
    }
