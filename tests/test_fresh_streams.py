"""Biographies that arrive while a stream runs, unchanged upserts, and starting over.

All athletes and messages are made up for the tests.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from podium.functions.payload import decode_payload
from podium.sources.layers import read_table

BIO = "athlete_id long, sex string, country_noc string, height string, weight string"


def messages(spark, *athletes):
    rows = [(json.dumps({"athlete_id": a, "sport": "Rowing", "medal": "Gold"}),) for a in athletes]
    return spark.createDataFrame(rows, "value string").withColumn("timestamp", F.current_timestamp())


@pytest.mark.parametrize("mode", ["compat", "strict"])
def test_wrong_types_and_other_text_give_null(spark, mode):
    payloads = {
        '{"athlete_id": 1, "sport": 5, "medal": true}': (1, None, None),
        '{"athlete_id": "1", "sport": "a"}': (None, "a", None),
        '{"athlete_id": 1.0, "sport": {"b": 1}, "medal": [2]}': (None, '{"b":1}', "[2]"),
        '{"athlete_id": 1} trailing': None,
        '{"athlete_id": 1}{"athlete_id": 2}': None,
        '{"athlete_id": 1},{"athlete_id": 2}': None,
        "{'athlete_id': 1}": None,
        "[1]": None,
        "": None,
    }
    table = spark.createDataFrame([(p,) for p in payloads], "value string")
    found = {r["value"]: r["m"] for r in table.select("value", decode_payload("value", mode).alias("m")).collect()}
    for payload, expected in payloads.items():
        message = found[payload]
        assert (message and tuple(message)[:3]) in ((expected,) if expected else (None, (None, None, None))), payload


def test_reading_a_table_adds_no_shuffle(spark, sf):
    plan = read_table(spark, sf, "athlete_bio")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
