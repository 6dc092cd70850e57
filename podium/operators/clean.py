"""Silver cleaning: text columns cleaned, then full-row deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from podium.functions.text import clean_text


def string_columns(df: DataFrame) -> list[str]:
    """Top-level string columns (collated strings included)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(df: DataFrame, null_literal: str | None = "None", columns: list[str] | None = None) -> DataFrame:
    """Clean every string column (or ``columns``) in one projection.

    Other columns pass through unchanged and the column order is kept.
    """
    targets = set(string_columns(df) if columns is None else columns)
    return df.select(
        *[
            clean_text(df[f"`{c}`"], null_literal).alias(c) if c in targets else df[f"`{c}`"]
            for c in df.columns
        ]
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equals NULL).

    One hash aggregate on all columns with a map-side partial step, so repeated
    rows are merged before the shuffle.
    """
    return df.dropDuplicates()
