"""Compresses vectors to one codebook entry per part, learned by active-entry Lloyd rounds.

A vector's components become integers and the vector is cut into equal parts.
Each part position has a codebook, and a part is stored as the number of its
nearest entry.  Lloyd's rounds assign every part and then move each entry to
the mean of its parts.  Most entries soon stay where they are, so every row
keeps its entries with their exact distances: a part whose entry did not move
is compared with the moved entries only, all others with the whole codebook.
That gives the same codes as comparing everything, ties to the lower entry
included, because entries that did not move were beaten before.

All sums are whole numbers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import materialize

STEP = 256  # integers per unit of a component
# Components beyond this integer count as this one, so that squares fit 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are integer components; ``moved[part, entry]`` tells what the last round changed."""

    entries: np.ndarray
    moved: np.ndarray

    def decode(self, codes: bytes) -> np.ndarray:
        """The vector that ``codes`` stand for: the middle of each integer step."""
        chosen = self.entries[np.arange(len(self.entries)), np.frombuffer(codes, np.uint8)]
        return (chosen.reshape(-1) + 0.5) / STEP


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest nearest entry of each row, and its squared distance."""
    apart = (entries**2).sum(1) - 2 * (parts @ entries.T)
    codes = apart.argmin(1)
    return codes, apart[np.arange(len(parts)), codes] + (parts**2).sum(1)


def reassign(parts: np.ndarray, codes: np.ndarray, apart: np.ndarray, books: Codebooks) -> None:
    """Bring ``codes`` and distances ``apart`` (rows by part) up to date with ``books``, in place."""
    for p, (entries, moved) in enumerate(zip(books.entries, books.moved, strict=True)):
        active = np.flatnonzero(moved)
        if not len(active):
            continue
        rescan = moved[codes[:, p]]
        settled = np.flatnonzero(~rescan)
        if len(settled):
            found, distance = _nearest(parts[settled, p], entries[active])
            found = active[found]
            old_code, old = codes[settled, p], apart[settled, p]
            better = (distance < old) | ((distance == old) & (found < old_code))
            codes[settled[better], p] = found[better]
            apart[settled[better], p] = distance[better]
        rescan = np.flatnonzero(rescan)
        codes[rescan, p], apart[rescan, p] = _nearest(parts[rescan, p], entries)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _integers(components: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * STEP), -LARGEST, LARGEST).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with codes and distances for ``books``; the first time from ``cells`` alone."""
    parts = len(books.entries)
    first = "codes" not in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _matrix(batch.column("cells"))
            cells = _integers(cells) if first else cells.astype(np.int64)
            cut = cells.reshape(len(cells), parts, -1)
            if first:
                codes, apart = np.zeros((2, len(cells), parts), np.int64)
                reassign(cut, codes, apart, Codebooks(books.entries, np.ones_like(books.moved)))
            else:
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8)
                codes = codes.reshape(len(cells), parts).astype(np.int64)
                apart = _matrix(batch.column("distances")).copy()
                reassign(cut, codes, apart, books)
            packed = codes.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    _lists(cells.astype(np.int32)),
                    pa.array([packed[i : i + parts] for i in range(0, len(packed), parts)], pa.binary()),
                    _lists(apart),
                ],
                ["row", "cells", "codes", "distances"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(assign, f"row {kind}, cells array<int>, codes binary, distances array<bigint>")


def _updated(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean (rounded down) of its parts; unused entries stay.

    Each task adds up its rows, so what is shuffled and reaches the driver has
    the size of the codebooks.
    """
    parts, size, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            cut = _matrix(batch.column("cells")).reshape(len(batch), parts, width)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=size)
                for i in range(width):
                    totals[p, :, i] += np.bincount(codes[:, p], cut[:, p, i], size).astype(np.int64)
        used = np.argwhere(np.repeat(counts[:, :, None], width, 2))
        p, entry, i = used.T
        columns = [p, entry, i, totals[p, entry, i], counts[p, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    sums = rows.select("cells", "codes").mapInArrow(add, "part long, entry long, place long, total long, n long")
    means = sums.groupBy("part", "entry", "place").agg((F.expr("sum(total)")).alias("total"), F.sum("n").alias("n"))
    entries = books.entries.copy()
    for part, entry, place, total, n in means.collect():
        entries[part, entry, place] = total // n
    return Codebooks(entries, (entries != books.entries).any(2))


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2
) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Each component x becomes floor(256 x).  Codebooks start as the parts of the
    ``size`` (at most 256) vectors with the smallest ids (ties: smaller vector;
    null ids last) and take ``rounds`` Lloyd rounds.  The result has the other
    columns of ``vectors`` as the struct ``row``, ``codes`` (a byte per part) and
    ``distances`` (squared, in integer steps, per part).

    Vectors that are null, or hold null, NaN or infinite components, are left out,
    as are those whose length is not the most frequent one.  Repeated rows count
    each time.  Without usable vectors the result is empty.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = vectors.where(finite & (F.size(column) > 0))
    common = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    others = [F.col(f"`{name}`") for name in vectors.columns if name != column]
    rows = usable.where(F.size(column) == length).select(F.struct(*others).alias("row"), F.col(column).alias("cells"))
    seeds = rows.orderBy(F.asc_nulls_last(f"row.`{id_column}`"), "cells").limit(size).select("cells").collect()
    entries = _integers(np.array([s["cells"] for s in seeds], np.float64).reshape(-1, parts, length // parts))
    entries = entries.transpose(1, 0, 2) if seeds else np.zeros((parts, 1, length // parts), np.int64)
    books = Codebooks(np.ascontiguousarray(entries), np.ones(entries.shape[:2], bool))
    for _ in range(rounds):
        rows = materialize(_assigned(rows, books), "vector-codes")
        books = _updated(rows, books)
    return materialize(_assigned(rows, books).drop("cells"), "vector-codes"), books
