"""CSV landing files held as lines, loaded into typed DataFrames.

The landing table has one row per physical line: ``file``, ``line_no``
(0 is the header of its file) and ``line``.  Lines are parsed with Spark's own
CSV parser (``from_csv``): comma separated, double-quoted fields may hold
commas, a doubled quote inside stands for one, an empty field is NULL, short
lines are padded with NULL and extra fields dropped.

Types are either declared or inferred.  Inference is one aggregate pass over
the data lines (like ``inferSchema``): a column is ``int`` when every non-NULL
value is an integer within 32 bits, ``bigint`` within 64 bits, ``double`` when
every value is a decimal number, ``boolean`` when every value is True/False in
any case, else ``string``.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.csv_text import csv_field_count

# Quoting as in the landing files: a doubled quote inside a quoted field is
# one quote (Spark's default escape character is a backslash).
CSV_OPTIONS = {"quote": '"', "escape": '"'}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _table_lines(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file").startswith(prefix))


def header_of(lines: DataFrame, prefix: str) -> list[str]:
    """Column names from the header lines of the files under ``prefix``.

    Only the distinct header lines reach the driver (one per distinct header,
    not per file).  Files of one table must share their header.
    """
    headers = (
        _table_lines(lines, prefix).where(F.col("line_no") == 0).select("line").distinct().limit(2).collect()
    )
    if not headers:
        raise ValueError(f"no header line for files under {prefix!r}")
    if len(headers) > 1:
        raise ValueError(f"files under {prefix!r} have different headers")
    return next(csv.reader([headers[0][0]]))


def _parse_lines(lines: DataFrame, prefix: str, names: list[str]) -> DataFrame:
    schema = ", ".join(f"`{n}` string" for n in names)
    rows = _table_lines(lines, prefix).where(F.col("line_no") > 0)
    return rows.select(F.from_csv("line", schema, CSV_OPTIONS).alias("r")).select(
        *[F.col("r").getField(n).alias(n) for n in names]
    )


def infer_csv_types(df: DataFrame) -> dict[str, str]:
    """Type of every string column by the inference rule, in one aggregate pass."""
    candidates = ("int", "bigint", "double", "boolean")
    checks = []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        is_int = c.rlike(_INTEGER)
        tests = {
            "int": is_int & c.try_cast("int").isNotNull(),
            "bigint": is_int & c.try_cast("bigint").isNotNull(),
            "double": c.rlike(_DECIMAL) & c.try_cast("double").isNotNull(),
            "boolean": F.lower(c).isin("true", "false"),
        }
        checks.append(F.count_if(c.isNotNull()).alias(f"n{i}"))
        checks += [F.count_if(tests[t]).alias(f"{t}{i}") for t in candidates]
    counts = df.agg(*checks).first().asDict()
    types = {}
    for i, name in enumerate(df.columns):
        n = counts[f"n{i}"]
        matching = [t for t in candidates if n > 0 and counts[f"{t}{i}"] == n]
        types[name] = matching[0] if matching else "string"
    return types


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        t = types.get(name, "string")
        if t == "string":
            cols.append(c.alias(name))
        elif t in ("int", "bigint"):
            cols.append(F.when(c.rlike(_INTEGER), c.try_cast(t)).alias(name))
        elif t == "boolean":
            cols.append(
                F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False)).alias(name)
            )
        else:
            cols.append(c.try_cast(t).alias(name))
    return df.select(*cols)


def read_landing_csv(
    lines: DataFrame,
    prefix: str,
    schema: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Rows of the CSV files under ``prefix`` as a typed DataFrame.

    With ``schema`` (``[(name, type), ...]`` by position) the header line is
    skipped and values that do not fit their type become NULL.  Without it the
    header gives the names and types are inferred over all data lines.
    """
    if schema is not None:
        names = [n for n, _ in schema]
        return _typed(_parse_lines(lines, prefix, names), dict(schema))
    names = header_of(lines, prefix)
    raw = _parse_lines(lines, prefix, names)
    return _typed(raw, infer_csv_types(raw))


def read_landing_by_name(lines: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """Rows of CSV files whose headers may differ, as the columns ``types`` (name, type).

    Every line is cut into fields once and each field found by its place in the
    header of its own file, however many headers there are.  Columns that a file
    lacks are NULL, as are values that don't fit; other columns are left out.
    """
    headers = lines.where("line_no = 0")
    width = headers.agg(F.max(csv_field_count(F.col("line")))).first()[0] or 1
    schema = ", ".join(f"f{i} string" for i in range(width))

    def fields(rows: DataFrame, name: str) -> DataFrame:
        read = rows.select("file", F.from_csv("line", schema, CSV_OPTIONS).alias("read"))
        return read.select("file", F.array(*(f"read.f{i}" for i in range(width))).alias(name))

    cells = fields(lines.where("line_no > 0"), "cells").join(fields(headers, "names"), "file")
    named = [
        F.try_element_at("cells", F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int")).alias(name)
        for name, _ in types
    ]
    return _typed(cells.select(*named), dict(types))


def read_csv_files(
    spark,
    uri: str,
    schema: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """CSV files under ``uri`` (any file system Spark reads) with a header line.

    Same quoting rules as the landing lines; short rows are padded with NULL and
    extra cells dropped (permissive mode).  Without ``schema`` types are
    inferred by Spark (one extra pass); pass one for large inputs.
    """
    reader = spark.read.options(header="true", mode="PERMISSIVE", **CSV_OPTIONS)
    if schema is not None:
        return reader.schema(", ".join(f"`{n}` {t}" for n, t in schema)).csv(uri)
    return reader.option("inferSchema", "true").csv(uri)
