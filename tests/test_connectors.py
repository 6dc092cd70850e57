"""JDBC range reads on an in-process Derby database; connector settings."""

import uuid
from podium.operators.quality import malformed_lines, unknown_codes

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_malformed_lines_counts_fields(spark):
    # Made-up landing lines: one short, one long, one with a quoted comma.
    lines = spark.createDataFrame(
        [("f", 0, "a,b,c"), ("f", 1, "1,2"), ("f", 2, '1,"2,3",4'), ("f", 3, "1,2,3,4"), ("g", 0, "x"), ("g", 1, "y")],
        "file string, line_no bigint, line string",
    )
    out = sorted((r.file, r.line_no, r.expected, r.found) for r in malformed_lines(lines).collect())
    assert out == [("f", 1, 3, 2), ("f", 3, 3, 4)]


def test_unknown_codes_exact_match(spark):
    bio = spark.createDataFrame([(1, "ATO"), (2, "ato"), (3, "ATO "), (4, None)], "athlete_id int, country_noc string")
    codes = spark.createDataFrame([("ATO",)], "noc string")
    assert sorted(r.athlete_id for r in unknown_codes(bio, codes).collect()) == [2, 3, 4]
