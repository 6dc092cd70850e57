"""Validation side outputs: rows the loaders and joins would silently bend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.csv_text import csv_field_count


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Landing lines whose field count differs from their file's header.

    The header count per file (one row per file) is joined back to the data
    lines; ``expected`` is the header's count, ``found`` the line's.
    """
    headers = lines.where(F.col("line_no") == 0).select(
        "file", csv_field_count(F.col("line")).alias("expected")
    )
    data = lines.where(F.col("line_no") > 0).withColumn("found", csv_field_count(F.col("line")))
    return (
        data.join(headers, on="file", how="inner")
        .where(F.col("found") != F.col("expected"))
        .select("file", "line_no", "line", "expected", "found")
    )


def unknown_codes(rows: DataFrame, codes: DataFrame, column: str = "country_noc", code: str = "noc") -> DataFrame:
    """Rows whose ``column`` is NULL or equals no ``code`` exactly (case and
    spaces matter)."""
    listed = codes.select(F.col(code).alias(column)).where(F.col(column).isNotNull()).distinct()
    return rows.join(listed, on=column, how="left_anti").select(*[F.col(f"`{c}`") for c in rows.columns])
