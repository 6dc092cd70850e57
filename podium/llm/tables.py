"""Shared pieces of the text operators: word rules, written tables, table reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.layers import materialize as materialize

# Space, tab, line feed, vertical tab, form feed, carriage return: what ends a word.
WORD_GAPS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_bucket(column: Column, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``: the fold of a document (null id: null)."""
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(buckets))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, for use inside other lambdas."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
