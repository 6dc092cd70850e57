"""Physical plans: pushdown, pruning, no Python evaluation, one parse per message."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from podium.functions.text import clean_text
from podium.plans import batch
from podium.plans.athletes import relink
from podium.plans.medallion import gold_frame, silver_frame
from podium.sources.layers import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_evaluation_in_batch_jobs(spark, sf):
    for name in ("bronze_results_to_silver", "gold_avg_stats", "payload_decode_compat", "stream_avg_backfill",
                 "bio_merge_changes", "landing_malformed_lines", "cast_measures_float"):
        plan = _plan(getattr(batch, name)(spark, sf))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_measure_filter_pushes_null_checks_and_prunes(spark, sf):
    plan = _plan(batch.measure_filter_finite(spark, sf))
    assert "IsNotNull(height)" in plan and "IsNotNull(weight)" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_gold_aggregates_before_joining(spark, sf):
    df = gold_frame(silver_frame(read_table(spark, sf, "athlete_bio")),
                    silver_frame(read_table(spark, sf, "athlete_event_results")))
    tree = _plan(df).split("\n\n")[0]
    below_join = tree[tree.index("Join"):]
    # Both join inputs are aggregates (results counted per athlete, sport and
    # medal; biographies summed per athlete, sex and country).
    assert below_join.count("HashAggregate") >= 4


def test_payload_is_parsed_once(spark, sf):
    plan = _plan(batch.payload_decode_compat(spark, sf).where("athlete_id IS NOT NULL"))
    physical = plan.split("== Physical Plan ==")[1].split("\n\n")[0]
    assert "Generate" in physical
    detail = plan.split("== Physical Plan ==")[1]
    assert detail.count("from_json(") == 1


def test_hot_athlete_and_name_are_not_sorted_in_one_task(spark):
    bio = spark.createDataFrame([(1, "Ann", "NOR")], "athlete_id long, name string, country_noc string")
    rows = spark.range(1000).select(
        F.when(F.col("id") % 2 == 0, 1).cast("long").alias("athlete_id"), F.lit("None").alias("athlete"), F.lit("NOR").alias("country_noc")
    )
    _, found = relink(rows, bio)
    assert "SortMergeJoin" not in _plan(found) and "hashpartitioning" not in _plan(found)


def test_cleaning_lists_characters_instead_of_ranges(spark):
    plan = _plan(spark.range(1).select(clean_text(F.col("id").cast("string"))))
    assert re.search(r"regexp_replace\(.*\[\^abc", plan)
