"""CSV landing lines loaded by Spark against Python's csv module."""

import csv
from collections import Counter

from podium.sources.landing import infer_csv_types, read_landing_csv


def _model(rows, prefix):
    header, out = None, []
    for f, n, line in sorted(rows):
        if not f.startswith(prefix):
            continue
        cells = next(csv.reader([line])) if line else [""]
        if n == 0:
            header = cells
            continue
        cells = (cells + [None] * len(header))[: len(header)]
        out.append(tuple(None if c == "" else c for c in cells))
    return header, out


# Made-up landing lines with short, long, quoted and empty fields.
LINES = [
    ("t/part-0.csv", 0, "id,name,flag,score"),
    ("t/part-0.csv", 1, '1,"Ann, Jr.",True,1.5'),
    ("t/part-0.csv", 2, '2,"Bo ""B"" C",false,'),
    ("t/part-0.csv", 3, "3,Cy"),
    ("t/part-0.csv", 4, "4,Di,TRUE,2,extra,cells"),
    ("t/part-1.csv", 0, "id,name,flag,score"),
    ("t/part-1.csv", 1, '5000000000," spaced ",False,-3e2'),
    ("t/part-1.csv", 2, "6,Ed,True,7"),
    ("u/part-0.csv", 0, "other"),
    ("u/part-0.csv", 1, "x"),
]


def test_landing_csv_against_csv_module(spark):
    lines = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    df = read_landing_csv(lines, "t/")
    header, want = _model(LINES, "t/")
    assert df.columns == header
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "flag": "boolean", "score": "double"}
    got = Counter(tuple(None if v is None else v for v in r) for r in df.collect())
    typed = Counter(
        (int(a), b, None if c is None else c.lower() == "true", None if d is None else float(d)) for a, b, c, d in want
    )
    assert got == typed


def test_declared_schema_makes_bad_values_null(spark):
    lines = spark.createDataFrame(
        [("t/a.csv", 0, "id,v"), ("t/a.csv", 1, "12,x"), ("t/a.csv", 2, "1e3,y"), ("t/a.csv", 3, "99999999999999999999,z")],
        "file string, line_no bigint, line string",
    )
    rows = read_landing_csv(lines, "t/", [("id", "bigint"), ("v", "string")]).collect()
    assert sorted((r.id, r.v) for r in rows if r.id is not None) == [(12, "x")]
    assert len(rows) == 3


def test_infer_all_null_column_is_string(spark):
    df = spark.createDataFrame([(None, "1"), (None, "2")], "a string, b string")
    assert infer_csv_types(df) == {"a": "string", "b": "int"}


def test_csv_files_load_like_lines(spark, tmp_path):
    from podium.plans.medallion import to_bronze_from_files
    from podium.session import run_dir
    from podium.sources.layers import read_layer

    folder = tmp_path / "athlete_bio"
    folder.mkdir()
    body = [line for f, n, line in LINES if f == "t/part-0.csv"]
    (folder / "part-0.csv").write_text("\n".join(body) + "\n")
    root = run_dir(spark, "csv-files")
    to_bronze_from_files(spark, str(tmp_path), root, tables=("athlete_bio",))
    files = read_layer(spark, root, "bronze", "athlete_bio")
    lines = spark.createDataFrame(LINES, "file string, line_no bigint, line string").where("file = 't/part-0.csv'")
    from_lines = read_landing_csv(lines, "t/")
    assert sorted(map(tuple, files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)
