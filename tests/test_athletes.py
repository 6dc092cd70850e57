"""Athlete profiles, results linked to their athletes again, and the live medal tally.

All athletes and messages are made up for the tests.
"""

import json

import pytest

from podium.plans import athletes, batch
from podium.session import run_dir
from podium.streaming import jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (athletes.athlete_profiles, athletes.ATHLETE_PROFILES_SQL),
        (athletes.results_relink, athletes.RESULTS_RELINK_SQL),
        (jobs.stream_medals_by_day, batch.STREAM_MEDALS_BY_DAY_SQL),
    ],
)
def test_whole_tables_match_sql(spark, data_dir, job, sql, size):
    assert assert_same(job(spark, f"{data_dir}/{size}"), duck(f"{data_dir}/{size}"), sql) > 0


def test_lost_results_get_the_only_athlete_of_that_name(spark):
    bio = spark.createDataFrame(
        [(1, "Ann", "NOR"), (1, "ann", "nor"), (2, "Bo", "SWE"), (3, "BO", "SWE"), (4, "None", "DEN"), (None, "Cy", "FIN")],
        "athlete_id long, name string, country_noc string",
    )
    rows = [(9, "ANN", "Nor"), (None, "Ann", "NOR"), (1, "Ann", "NOR"), (None, "Bo", "SWE"), (8, "None", "DEN"), (None, "Cy", "FIN")]
    linked, found = athletes.relink(spark.createDataFrame(rows, "athlete_id long, athlete string, country_noc string"), bio)
    assert {tuple(r) for r in found.collect()} == {
        (9, "ANN", "Nor", 1), (None, "Ann", "NOR", 1), (None, "Bo", "SWE", None), (8, "None", "DEN", None), (None, "Cy", "FIN", None)
    }
    assert sorted(linked.collect(), key=str) == sorted(
        [(1, "ANN", "Nor"), (1, "Ann", "NOR"), (None, "Bo", "SWE"), (8, "None", "DEN"), (None, "Cy", "FIN")], key=str
    )


def test_results_are_not_searched_again_for_lost_ones(spark):
    bio = spark.createDataFrame([(1, "Ann", "NOR"), (2, None, "SWE")], "athlete_id long, name string, country_noc string")
    rows = [(None, "Ann", "NOR"), (None, None, "SWE"), (7, "Ann", None), (7, "Ann", None), (1, None, None)]
    path = f"{run_dir(spark, 'stored')}/results"
    spark.createDataFrame(rows, "athlete_id long, athlete string, country_noc string").write.parquet(path)
    linked, found = athletes.relink(spark.read.parquet(path), bio)
    assert not [file for file in found.inputFiles() if path in file]
    assert sorted(found.collect(), key=str) == sorted(
        [(None, "Ann", "NOR", 1), (None, None, "SWE", None), (7, "Ann", None, None), (7, "Ann", None, None)], key=str
    )
    assert sorted(linked.collect(), key=str) == sorted(
        [(1, "Ann", "NOR"), (None, None, "SWE"), (7, "Ann", None), (1, None, None)], key=str
    )
