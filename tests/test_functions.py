import csv
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions import clean_text, csv_field_count, decode_payload, parse_double, parse_float


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_clean_text_examples(spark):
    cases = {
        " Adwen O'Neil- ": "AdwenO'Neil",
        "-181": "181",
        "179,6": "179,6",
        "José Núñez": "JosNez",
        "1960-01-01": "19600101",
        "-1.5e-3": "1.5e3",
        "team_USA": "teamUSA",
        'O\'Neil "x", Jr.': 'O\'Neil"x",Jr.',
        "tab\there\nnew": "tabherenew",
        "": "",
        None: "None",
    }
    rows = _one_col(spark, list(cases)).select("v", clean_text("v").alias("c")).collect()
    assert {r.v: r.c for r in rows} == cases


def test_clean_text_keeps_null(spark):
    row = _one_col(spark, [None]).select(clean_text("v", None).alias("c")).first()
    assert row.c is None


def _python_clean(s):
    return re.sub(r"[^A-Za-z0-9,.'\"]", "", "None" if s is None else s)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=20))
def test_clean_text_matches_python_model(spark, values):
    rows = _one_col(spark, values).select(clean_text("v").alias("c")).collect()
    assert [r.c for r in rows] == [_python_clean(v) for v in values]


def test_parse_double_truth_table(spark):
    nan = float("nan")
    cases = {
        "180": 180.0, " 180 ": 180.0, "\t181\n": 181.0, "1.8e2": 180.0, "180d": 180.0, "180F": 180.0,
        "1.": 1.0, ".5": 0.5, "+5": 5.0, "-181": -181.0,
        "nan": nan, "-NaN": nan, "inf": float("inf"), "-Inf": float("-inf"), "Infinity": float("inf"),
        "179,6": None, "181 cm": None, "None": None, "n/a": None, "-": None, "?": None, "0x10": None, "": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", parse_double("v").alias("d")).collect()
    for r in rows:
        want = cases[r.v]
        if want is None:
            assert r.d is None, r.v
        elif want != want:
            assert r.d != r.d, r.v
        else:
            assert r.d == want, r.v


def test_parse_float_rounds_to_32_bits(spark):
    row = _one_col(spark, ["170.1", "181cm", "1.81e0"]).select(parse_float("v").alias("f")).collect()
    import struct

    assert row[0].f == struct.unpack("f", struct.pack("f", 170.1))[0]
    assert row[1].f is None
    assert abs(row[2].f - 1.81) < 1e-6
    assert dict(_one_col(spark, ["1"]).select(parse_float("v").alias("f")).dtypes)["f"] == "float"


def test_csv_field_count_matches_csv_module(spark):
    # Made-up CSV lines, some with quoted commas and doubled quotes.
    lines = ['a,b,c', 'a,"b,x",c,d', 'a', '1,,3', '"x ""y"", z",2', '', ',,', '"a,b",,"c"""']
    rows = _one_col(spark, lines).select("v", csv_field_count("v").alias("n")).collect()
    for r in rows:
        assert r.n == len(next(csv.reader([r.v]))) if r.v else r.n == 1


# Made-up message payloads covering the forms a topic may carry.
PAYLOADS = [
    ('{"athlete_id":1,"sport":"Ski","medal":null}', (1, "Ski", None), (1, "Ski", None)),
    ('"{\\"athlete_id\\":8,\\"sport\\":\\"Judo\\"}"', (8, "Judo", None), (8, "Judo", None)),
    ('"{"athlete_id":9,"sport":"Luge"}"', (9, "Luge", None), (None, None, None)),
    ('[{"athlete_id":1}]', (None, None, None), (None, None, None)),
    ('{"athlete_id":5,"sport":"a"', (None, None, None), (None, None, None)),
    ('not json', (None, None, None), (None, None, None)),
    ('{"athlete_id":"7","sport":"x"}', (None, "x", None), (None, "x", None)),
    ('{"athlete_id":1.0,"sport":"x"}', (None, "x", None), (None, "x", None)),
    ('{"athlete_id":99999999999999999999,"sport":"x"}', (None, "x", None), (None, "x", None)),
    ('{"ATHLETE_ID":6}', (None, None, None), (None, None, None)),
    ('{"athlete_id":3,"sport":{"a":1},"extra":2}', (3, '{"a":1}', None), (3, '{"a":1}', None)),
    ('{"athlete_id":4,"sport":"caf\\u00e9"}', (4, "cafu00e9", None), (4, "café", None)),
    ('{"athlete_id":4,"sport":"say \\"hi\\""}', (None, None, None), (4, 'say "hi"', None)),
    ("", (None, None, None), (None, None, None)),
    (None, (None, None, None), (None, None, None)),
]


def test_decode_payload_both_modes(spark):
    df = spark.createDataFrame([(p[0].encode() if p[0] is not None else None,) for p in PAYLOADS], "value binary")
    for mode, idx in (("compat", 1), ("strict", 2)):
        d = decode_payload(F.col("value"), mode)
        rows = df.select(d.getField("athlete_id"), d.getField("sport"), d.getField("medal")).collect()
        for payload, row in zip(PAYLOADS, rows):
            assert tuple(row) == payload[idx], (mode, payload[0], tuple(row))
