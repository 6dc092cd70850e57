"""Finds benchmark passages in documents with one Aho-Corasick automaton.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item of fewer words is one pattern as a whole).  Texts and items are normalised
alike: A-Z lower-cased, everything between words one space.  The automaton
holds all patterns and reads each normalised text once, and matches are mapped
back to word and character positions of the original text.

The automaton is broadcast, so its size is bounded: a benchmark with more
pattern text than ``max_pattern_chars`` is split into blocks that scan the
documents one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import free_name, materialize

HITS = (
    "struct<n_words:bigint,ranges:array<struct<first:int,last:int,start:int,end:int>>,items:array<string>>"
)
# Digits, letters (lower-cased) and all non-ASCII bytes are parts of words; the rest separates them.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _pattern_blocks(
    benchmark: DataFrame, window: int, max_chars: int
) -> Iterator[dict[bytes, tuple[int, set[str]]]]:
    """Blocks of pattern -> (words, item ids), read from Spark a partition at a time."""
    block: dict[bytes, tuple[int, set[str]]] = {}
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = normal_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            pattern = b" " + b" ".join(words[i : i + length]) + b" "
            if pattern not in block:
                if size + len(pattern) > max_chars and block:
                    yield block
                    block, size = {}, 0
                block[pattern] = (length, set())
                size += len(pattern)
            if item is not None:
                block[pattern][1].add(item)
    if block:
        yield block


def _automaton(patterns: dict[bytes, tuple[int, set[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, (length, items) in patterns.items():
        automaton.add_word(pattern.decode("latin-1"), (length, tuple(items)))
    automaton.make_automaton()
    return automaton


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word of ``text``, in characters."""
    raw = text.encode("utf-8", "replace")
    in_word = np.frombuffer(b" " + raw.translate(_NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    # Characters that begin before each byte: continuation bytes begin none.
    begun = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return begun[edges[::2]], begun[edges[1::2]]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(text: str | None, automaton, before: dict | None) -> dict:
    words = normal_words(text)
    ranges = [(r["first"], r["last"]) for r in before["ranges"]] if before else []
    items = set(before["items"]) if before else set()
    normal = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(normal.decode("latin-1"))) if words and len(automaton) else []
    if matches:
        spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
        ends = np.searchsorted(spaces, [end for end, _ in matches])
        found = {(int(end) - length, int(end)) for end, (_, (length, _)) in zip(ends, matches, strict=True)}
        ranges += found
        for _, (_, ids) in matches:
            items.update(ids)
    if ranges:
        starts, stops = _word_offsets(text)
        ranges = [
            {"first": a, "last": b, "start": int(starts[a]), "end": int(stops[b - 1])}
            for a, b in _merged(ranges)
        ]
    return {"n_words": len(words), "ranges": ranges, "items": sorted(items)}


def _scanner(automaton_patterns, first: bool):
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(automaton_patterns.value)
        for texts, before in batches:
            earlier = [None] * len(texts) if first else before.to_dict("records")
            yield pd.DataFrame(
                [_scan(t, automaton, b) for t, b in zip(texts, earlier, strict=True)],
                columns=["n_words", "ranges", "items"],
            )

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_pattern_chars: int = 4_000_000,
    column: str = "hits",
) -> DataFrame:
    """``docs`` with a column ``hits`` (or another name): words, hit ranges and the items found.

    A range gives the hit words (``first``, ``last`` exclusive) and their place
    in the original text (``start``, ``end`` in characters).  Items are listed
    by id as text, sorted, each once; items without an id count as hits but are
    not listed.  Null texts have no words.  An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    scanned, first = docs, True
    for block in _pattern_blocks(benchmark, window, max_pattern_chars):
        if not first:
            scanned = materialize(scanned, "benchmark-hits")
        before = F.lit(None).cast(HITS) if first else F.col(column)
        scanned = scanned.withColumn(
            column, _scanner(spark.sparkContext.broadcast(block), first)(F.col("text"), before)
        )
        first = False
    if first:
        scanned = docs.withColumn(
            column, _scanner(spark.sparkContext.broadcast({}), True)(F.col("text"), F.lit(None).cast(HITS))
        )
    return scanned


def hit_words(hits: str = "hits") -> Column:
    """Number of words inside any found passage."""
    return F.aggregate(
        F.col(f"{hits}.ranges"), F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"]
    )


def is_contaminated(hits: str = "hits") -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    n = hit_words(hits)
    return (n > 0) & (20 * n >= F.col(f"{hits}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents."""
    hits = free_name(docs, "hits")
    return find_benchmark_passages(docs, benchmark, column=hits).where(~is_contaminated(hits)).drop(hits)
