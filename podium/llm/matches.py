"""Positions of regular-expression matches, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.llm.tables import let

SPAN = "struct<start:bigint,end:bigint,text:string>"
# Matches listed at a time.  An array is copied whenever it grows, so the spans of
# a text with very many matches are listed in chunks, and the chunks joined once.
CHUNK = 256


def match_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, text) of the non-overlapping matches, leftmost first.

    Offsets count code points; ``end`` is exclusive.  The text is cut at the
    matches, and the lengths of the pieces give the offsets.  Texts without a
    match cost one search.  A null text has no matches.
    """

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["text"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    def located(pairs: Column) -> Column:
        def chunk(acc: Column, first: Column) -> Column:
            start = F.struct(acc["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            part = F.aggregate(F.slice(pairs, first, F.lit(CHUNK)), start, step)
            return let(part, lambda p: F.struct(
                p["at"].alias("at"), F.array_append(acc["chunks"], p["spans"]).alias("chunks")))

        nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("chunks"))
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(CHUNK))
        return F.aggregate(firsts, nothing, chunk, lambda acc: F.flatten(acc["chunks"]))

    def paired(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.zip_with(found, gaps, lambda m, gap: F.struct(gap.alias("gap"), m.alias("text")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(let(found, paired), located)).otherwise(F.array().cast(f"array<{SPAN}>"))
