"""Averages brought up to date step by step equal those of a full run.

All athletes, results and corrections are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from podium.operators.measures import cast_measures
from podium.operators.mergeable import person_sums, result_counts
from podium.plans import corrections
from podium.plans.kept_averages import KeptAverages
from podium.plans.medallion import BIO, RESULTS, gold_frame, to_silver
from podium.session import run_dir
from podium.sources.layers import read_layer, read_table
from tests.compare import assert_same, duck, spark_rows

BIO_ROW = "athlete_id long, sex string, country_noc string, height string, weight string, sign int"
RESULT_ROW = "athlete_id long, sport string, medal string, sign int"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_corrections_match_sql(spark, folder):
    found = corrections.gold_result_corrections(spark, folder)
    assert assert_same(found, duck(folder), corrections.GOLD_RESULT_CORRECTIONS_SQL) > 0


def test_corrections_applied_again_change_nothing(spark, folder):
    root = run_dir(spark, "corrections")
    gold = KeptAverages(spark, f"{root}/gold")
    to_silver(spark, f"{root}/0", source=lambda table: read_table(spark, folder, table))
    corrections.start_gold(spark, f"{root}/0", gold)
    changes = read_table(spark, folder, "result_changes")
    corrections.apply_corrections(spark, changes, f"{root}/0", f"{root}/1", gold, 1)
    once = read_layer(spark, f"{root}/1", "silver", RESULTS)
    twice, changed = corrections.correct_results(once, changes)
    assert changed.isEmpty()
    assert spark_rows(twice) == spark_rows(once)
    full = gold_frame(read_layer(spark, f"{root}/0", "silver", BIO), once).drop("timestamp")
    assert spark_rows(gold.averages(1)) == spark_rows(full)


def test_random_changes_equal_a_full_run(spark):
    draw = random.Random(5)
    texts = ["180", "171.3", "nan", "inf", "-inf", None, "x", "3e12", "0.001"]

    def person(i):
        return (i, draw.choice("MF"), draw.choice(["NOR", None]), draw.choice(texts), draw.choice(texts))

    def result():
        return (draw.choice([1, 2, 3, 4, 9, None]), draw.choice(["Rowing", None]), draw.choice(["Gold", "Silver"]))

    people = {i: [person(i) for _ in range(draw.randint(1, 2))] for i in range(1, 5)}
    results: list[tuple] = []
    gold = KeptAverages(spark, run_dir(spark, "kept"), merge_every=3)

    def sums(rows):
        return person_sums(cast_measures(spark.createDataFrame(rows, BIO_ROW)))

    for step in range(8):
        new = [result() for _ in range(6)]
        gone = [results.pop(draw.randrange(len(results))) for _ in range(min(len(results), 3))]
        results += new
        i = draw.randint(1, 5)
        before, people[i] = people.get(i, []), [person(i) for _ in range(draw.randint(0, 2))]
        changed = [(*p, -1) for p in before] + [(*p, 1) for p in people[i]]
        counts = result_counts(spark.createDataFrame([(*r, 1) for r in new] + [(*r, -1) for r in gone], RESULT_ROW))
        now = sums([(*p, 1) for rows in people.values() for p in rows])
        gold.update(step, counts, now, sums(changed))
        gold.update(step, counts, now, sums(changed))  # a retried step
    bio = spark.createDataFrame([(*p, 1) for rows in people.values() for p in rows], BIO_ROW)
    full = gold_frame(bio, spark.createDataFrame([(*r, 1) for r in results], RESULT_ROW)).drop("timestamp")
    assert spark_rows(gold.averages(7)) == spark_rows(full)


def test_each_result_is_read_once_a_step(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(sport):
        read.add(1)
        return sport

    gold = KeptAverages(spark, run_dir(spark, "kept"))
    people = person_sums(cast_measures(spark.createDataFrame([(1, "M", "NOR", "180", None, 1)], BIO_ROW)))
    rows = [(1, "Rowing", None, 1), (1, "Rowing", None, 1), (None, "Rowing", "Gold", 1), (2, None, "Gold", 1)]
    results = spark.createDataFrame(rows, RESULT_ROW).select("athlete_id", noted("sport").alias("sport"), "medal", "sign")
    for step in range(2):
        gold.update(step, result_counts(results), people)
    assert read.value <= 2 * len(rows)
    assert spark_rows(gold.sums(1).select("sport", "medal", "pairs")) == {("Rowing", None, 4): 1}
