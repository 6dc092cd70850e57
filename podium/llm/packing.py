"""Packs tokenized documents into training sequences, shortest pack first.

A document's tokens are cut into full sequences and one rest.  The histogram of
the rest lengths (at most ``size`` numbers, whatever the corpus) is packed on
the driver: lengths are placed longest first, each into the pack with the most
free space, and equal packs are counted together as one pattern.  Pieces are
then numbered within their length, and their number picks the pattern, the
sequence and the offset.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import materialize

# Split rule of the byte-level vocabulary: contractions, letters, numbers, other signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
DOCUMENT_END = 0
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks are in ``ranks_file`` (base64 token and id a line)."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def tokenize_pieces(docs: DataFrame, ranks_file: str, size: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Each document's ids, with a closing id 0, cut into pieces of ``size`` and a rest.

    A null text counts as empty and gives one piece of one id.  ``ids`` holds the
    ids as little-endian unsigned 16-bit numbers (the vocabulary fits), or null
    with ``keep_ids=False``; ``ids_crc32`` is that of their 32-bit form.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_file)
        columns = ["doc_id", *(part.split()[0] for part in PIECES.split(", "))]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array(
                    [*encoding.encode(text or "", allowed_special="all"), DOCUMENT_END], "<u4"
                )
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    stored = piece.astype("<u2").tobytes() if keep_ids else None
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), stored))
                    held += 100 + 2 * len(piece) * keep_ids
                if held > 1 << 25:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, f"doc_id string, {PIECES}")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


@dataclass
class _Packs:
    """``count`` equal packs of pieces with these ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a sequence, number of such sequences) that hold all pieces.

    The number of patterns is bounded by the number of lengths, not of pieces.
    """
    by_space: dict[int, list[_Packs]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for space in range(size, length - 1, -1):
            waiting = by_space.get(space)
            while left and waiting:
                packs = waiting[-1]
                taken = min(left, packs.count)
                packs.count -= taken
                if not packs.count:
                    waiting.pop()
                by_space[space - length].append(_Packs((*packs.lengths, length), taken))
                left -= taken
            if not left:
                break
        # New packs take as many of this length as fit, so that one pattern serves them all.
        while left:
            each = min(size // length, left)
            count = left // each
            by_space[size - each * length].append(_Packs((length,) * each, count))
            left -= count * each
    return [(packs.lengths, packs.count) for waiting in by_space.values() for packs in waiting]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank exclusive, first sequence, offset) of every slot of every pattern."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return rows


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``.

    Pieces are numbered within (length, salt) and shifted by the counts of the
    smaller salts, so even a length that most pieces share is numbered by many
    tasks.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    salts = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)))
    # At most size * salts rows.
    counts = materialize(salted.groupBy("length", "salt").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        "length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    numbered = (
        salted.withColumn("number", F.row_number().over(within) - 1)
        .join(shifts, ["length", "salt"])
        .withColumn("rank", F.col("number") + F.col("shift"))
    )
    places = spark.createDataFrame(
        _places(pack_histogram(histogram, size)),
        "piece_length long, from_rank long, to_rank long, first_sequence long, offset long",
    )
    # Its size depends on ``size`` alone, so every executor can hold it.
    placed = numbered.join(
        F.broadcast(places),
        (F.col("length") == F.col("piece_length"))
        & (F.col("rank") >= F.col("from_rank"))
        & (F.col("rank") < F.col("to_rank")),
    )
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(
    docs: DataFrame, ranks_file: str, size: int = 1024, keep_ids: bool = True
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and place every piece in a sequence."""
    return pack_pieces(materialize(tokenize_pieces(docs, ranks_file, size, keep_ids), "token-pieces"), size)
