"""Result messages: decoding into fields and removal of re-sent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.payload import decode_payload


def decode_messages(messages: DataFrame, mode: str = "compat", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus the decoded ``athlete_id``, ``sport``, ``medal``
    and ``event_time_text``; works on batch and streaming DataFrames.

    The decoded struct is expanded with ``inline`` so each payload is parsed
    once.  Selecting its fields one by one would let the optimizer split the
    parse into one pruned ``from_json`` per field (and one more for a filter on
    the id), parsing every message several times.  A NULL struct expands to a
    row of NULLs, so no message is lost.
    """
    d = decode_payload(F.col("value"), mode)
    expanded = messages.select(*keep, F.inline(F.array(d)))
    return expanded.toDF(*keep, "athlete_id", "sport", "medal", "event_time_text")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One message per set of copies (equal key and value, NULL equal to NULL):
    the earliest by timestamp, then lower partition, then lower offset.

    A grouped ``min`` over a struct ordered by those columns: partial
    aggregation merges copies map-side, so a heavily re-sent message never
    gathers in one task.
    """
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in messages.columns if c not in ("key", "value", *order)]
    first = messages.groupBy("key", "value").agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*[F.col(c) if c in ("key", "value") else F.col(f"_first.{c}") for c in messages.columns])
