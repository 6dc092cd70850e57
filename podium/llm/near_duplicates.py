"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A text is the set of its word n-grams.  Its sketch deals the hashed n-grams out
to segments and XORs each segment together, so every bit is a parity.  One
differing n-gram changes one segment only: the number of differing segments is
a lower bound of the symmetric difference.  Two sets that are similar enough
differ in at most ``d`` n-grams, where ``d`` follows from their size band; with
``d + 1 + spare`` segments at least ``1 + spare`` segments are equal.  Joining on
equal segments therefore finds every similar pair.  A second sketch of single
parity bits is compared by Hamming distance, again a lower bound, and an exact
comparison of the sets decides.

Scale: equal sets are one node.  Segments that hold only common passages are
equal in many texts; each text leaves out its ``spare`` most crowded segments
of a size band, which loses nothing: similar texts share at least one more, and
the least crowded one they share is left out by neither.  Dense groups are
first linked through their most central member, and only pairs that are not yet
connected are compared after that, so a group of copies never produces all its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.tables import free_name, materialize

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = [np.uint64(m) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)]
# 64-bit numbers in the bit sketch of a set.
PARITY_WORDS = 8
_PARITY = [f"parity_{i}" for i in range(PARITY_WORDS)]
# Up to this many texts are looked up by a broadcast table of 64-bit hashes; more by a shuffled join.
BROADCAST_ROWS = 1_000_000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram."""
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(tokens))
    combined = np.full(len(tokens) - length + 1, length, np.uint64)
    for i in range(length):
        combined = _mix(combined * _MIX[2] + hashes[i : len(hashes) - length + 1 + i])
    return np.unique(combined)


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``top`` / ``bottom``, and the size bands it implies."""

    top: int
    bottom: int

    def bands(self, size: int) -> list[int]:
        """Lower edges of the bands up to the one that holds ``size``, and the edge above it."""
        edges = [1]
        while edges[-1] <= size:
            edges.append(max(edges[-1] + 1, edges[-1] * self.bottom // self.top + 1))
        return edges

    def difference(self, smaller: int) -> int:
        """The most n-grams in which a set of this size can differ from a similar, larger one."""
        return smaller * (self.bottom - self.top) // self.top

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return self.bottom * both >= self.top * (len(a) + len(b) - both)


def _spare(difference: int) -> int:
    return 4 + difference // 8


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Each n-gram flips one bit, so differing bits never outnumber differing n-grams."""
    bits = 64 * PARITY_WORDS
    flips = np.bincount((_mix(shingles ^ _MIX[1]) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def segment_keys(shingles: np.ndarray, similar: Similarity) -> tuple[np.ndarray, list[int]]:
    """Join keys of a set, for its own size band and the one below, and the spare segments of each.

    A pair of similar sets lies in one band or in two neighbouring ones.  Bands
    in which no difference is allowed need no keys: equal sets are one node.
    The lowest bit of a key tells even bands from odd ones; the spare segments
    are listed in that order.
    """
    edges = similar.bands(len(shingles))
    keys, spare = [np.zeros(0, np.uint64)], [0, 0]
    for band in {len(edges) - 2, max(0, len(edges) - 3)}:
        difference = similar.difference(edges[band + 1] - 1)
        if not difference:
            continue
        spare[band % 2] = _spare(difference)
        segments = difference + 1 + _spare(difference)
        place = _mix(shingles + np.uint64(band)) % np.uint64(segments)
        order = np.argsort(place, kind="stable")
        filled, starts = np.unique(place[order], return_index=True)
        parity = np.zeros(segments, np.uint64)
        parity[filled.astype(np.int64)] = np.bitwise_xor.reduceat(shingles[order], starts)
        label = np.arange(segments, dtype=np.uint64) + np.uint64(band << 32)
        hashed = _mix(parity ^ _mix(label + _MIX[2]))
        keys.append(hashed & ~np.uint64(1) | np.uint64(band % 2))
    return np.concatenate(keys), spare


def sketch(docs: DataFrame, words: int, similar: Similarity) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (hash of the set), ``n_shingles``, ``spare``, ``keys``, ``parity``.

    ``node`` is null for a text without words.  Within a task only the first text
    of each node carries keys, so many copies add little to the join.
    """

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in batch.itertuples(index=False):
                shingles = shingle_set(text, words)
                node = keys = spare = parity = None
                if len(shingles):
                    node = xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)
                    if node not in seen:
                        seen.add(node)
                        found, spare = segment_keys(shingles, similar)
                        keys, parity = found.view(np.int64), parity_bits(shingles)
                name = None if node is None else str(node)
                rows.append((doc_id, text_hash, name, len(shingles), spare, keys, parity))
            columns = ["doc_id", "text_hash", "node", "n_shingles", "spare", "keys", "parity"]
            yield pd.DataFrame(rows, columns=columns)

    # Ids travel as text: pandas would turn numbers with nulls into floats.
    found = docs.select(
        F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_hash"), "text"
    ).mapInPandas(
        compute,
        "doc_id string, text_hash long, node string, n_shingles long,"
        " spare array<int>, keys array<long>, parity array<long>",
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn(
        "node", F.col("node").cast("long")
    )


def _shared_segments(sketches: DataFrame) -> DataFrame:
    """``key``, ``node`` and its ``central`` weight for equal segments of several nodes.

    Each node's most crowded segments, as many as are spare, are left out.
    """
    by_key = Window.partitionBy("key")
    band = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    members = materialize(
        sketches.where("keys is not null")
        .select("node", "spare", F.explode("keys").alias("key"))
        .select("node", "key", F.get("spare", band).alias("spare"))
        .withColumns({"low": F.min("node").over(by_key), "high": F.max("node").over(by_key)})
        .where("low != high")
        .select("key", "node", "spare")
        .distinct(),
        "shared-segments",
    )
    crowds = members.withColumn("crowd", F.count("*").over(by_key))
    by_node = Window.partitionBy("node")
    place = F.row_number().over(Window.partitionBy("node", band).orderBy(F.desc("crowd"), "key"))
    return materialize(
        crowds.withColumns({"place": place, "central": F.sum("crowd").over(by_node)})
        .where("place > spare")
        .select("key", "node", "central"),
        "segment-members",
    )


def _sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its n-gram hashes, for ``nodes`` only, from one text each."""
    wanted = materialize(
        sketches.where("keys is not null")
        .join(nodes, "node")
        .groupBy("node")
        .agg(F.min("text_hash").alias("text_hash"))
        .select("text_hash", "node"),
        "wanted-texts",
    )
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in texts])

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(wanted, "text_hash")
    once = texts.select("node", hashes("text").alias("shingles"))
    return materialize(once.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = zip(left, right, strict=True)
        return pd.Series(
            [similar.holds(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs], dtype=bool
        )

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.distinct().join(left, "a").join(right, "b")
    return materialize(joined.where(linked("left", "right")).select("a", "b"), "similar-pairs")


def _unconnected_pairs(
    members: DataFrame, components: DataFrame, sketches: DataFrame, similar: Similarity
) -> DataFrame:
    """Candidate pairs whose ends are in different components so far.

    Of each such pair at least one end is outside the segment's largest
    component, so two members of a large group are never paired.  Sizes and bit
    sketches rule out most pairs as they meet.
    """
    placed = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    largest = (
        placed.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    bits = (
        sketches.where("keys is not null")
        .groupBy("node")
        .agg(F.first("n_shingles").alias("size"), F.first("parity").alias("parity"))
        .select("node", "size", *(F.get("parity", F.lit(i)).alias(name) for i, name in enumerate(_PARITY)))
    )
    placed = materialize(
        placed.join(largest, "key")
        .withColumn("outside", F.col("component") != F.col("largest"))
        .drop("central", "largest", "parts")
        .join(bits, "node"),
        "unconnected-members",
    )
    other = placed.select("key", *(F.col(c).alias(f"b_{c}") for c in placed.columns if c != "key"))
    apart = sum(
        (F.bit_count(F.col(name).bitwiseXOR(F.col(f"b_{name}"))) for name in _PARITY[1:]),
        F.bit_count(F.col(_PARITY[0]).bitwiseXOR(F.col(f"b_{_PARITY[0]}"))),
    )
    sizes, slack = F.col("size") + F.col("b_size"), similar.bottom - similar.top
    possible = (
        (F.col("component") != F.col("b_component"))
        & (~F.col("b_outside") | (F.col("node") < F.col("b_node")))
        & (similar.bottom * F.least("size", "b_size") >= similar.top * F.greatest("size", "b_size"))
        & (apart * (similar.bottom + similar.top) <= sizes * slack)
    )
    return (
        placed.where("outside")
        .join(other, (placed["key"] == other["key"]) & possible)
        .select(F.least("node", "b_node").alias("a"), F.greatest("node", "b_node").alias("b"))
    )


def link_documents(docs: DataFrame, words: int = 5, similar: Similarity = Similarity(80, 100)) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links.
    Texts without words have no n-grams and are linked with nothing.  Rows with
    a null id take part; a component of such rows alone has a null id.
    """
    sketches = materialize(sketch(docs, words, similar), "sketches")
    members = _shared_segments(sketches)
    central = members.groupBy("key").agg(F.max(F.struct("central", "node"))["node"].alias("hub"))
    sets = _sets(docs, sketches, members.select("node").distinct(), words)
    to_hub = members.join(central, "key").where("node != hub").select(
        F.col("hub").alias("a"), F.col("node").alias("b")
    )
    links = _verified(to_hub, sets, similar)
    apart = _unconnected_pairs(members, connected_components(links), sketches, similar)
    rest = _verified(apart, sets, similar)
    components = connected_components(links.union(rest))

    # Smallest id per node first: copies collapse before anything is joined.
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    grouped = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similar: Similarity = Similarity(80, 100)
) -> DataFrame:
    """``docs`` with one row of every group of linked texts: the one with the smallest id.

    Texts without words all stay.  Of rows that repeat both id and text, one stays.
    """
    linked = link_documents(docs, words, similar).where("n_shingles > 0")
    rows = materialize(linked, "linked-documents")
    kept = (
        rows.groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
        .select(F.col("component_id").alias("group_id"), F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    judged = (
        rows.groupBy("component_id", "doc_id", "text_hash")
        .agg(F.count("*").alias("copies"))
        .join(kept, F.col("component_id").eqNullSafe(F.col("group_id")))
        .select("doc_id", "text_hash", "copies", is_kept.alias("kept"))
    )
    marks = materialize(judged.where("not kept or copies > 1"), "copies")
    text_hash = free_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(marks["doc_id"]) & (hashed[text_hash] == marks["text_hash"])
    single = hashed.join(marks, same, "left_anti")
    repeated = hashed.join(marks.where("kept"), same, "left_semi").dropDuplicates(["doc_id", text_hash])
    return single.union(repeated).drop(text_hash)
