"""Ranks documents for queries by passing query bundles from term owner to term owner.

The terms of all queries are dealt to a few owners, rare terms first.  The
documents are dealt to shards, and for every shard a bundle of queries starts
out with no scores.  At each stage the bundle meets the postings of one owner
(a cogroup), adds their whole-number contributions to its sparse document
scores and moves on to the next owner.  After the last one each shard hands in
its best documents, and the best of those are the result.

On the way a bundle lets go of documents that can't be among the best any more:
those whose score, with all that later owners could add, stays below the score
that enough others have already.  Frequent words come last, when few documents
are left, so what travels is small, and the result is that of scoring all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.decontamination import normal_words
from podium.llm.tables import materialize

# A term adds less than its weight times this to any score.
MOST_PER_WEIGHT = 1_000_000
PARTS = "array<struct<owner:int,number:int,weight:bigint>>"
SCORES = ("docs", "doc_ids", "scores")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document and distinct term, and one without term per document."""
    for batch in batches:
        rows: list[int] = []
        terms: list[bytes | None] = []
        times: list[int] = []
        lengths: list[int] = []

        def counted(batch=batch, rows=rows, terms=terms, times=times, lengths=lengths) -> pa.RecordBatch:
            places = pa.array(rows, pa.int64())
            columns = [batch.column("doc").take(places), batch.column("doc_id").take(places)]
            columns += [pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc", "doc_id", "n", "term", "tf"])

        for i, text in enumerate(batch.column("text")):
            words = normal_words(text.as_py())
            if not words:
                continue
            found = Counter(words)
            rows += [i] * (len(found) + 1)
            terms += [None, *found]
            times += [0, *found.values()]
            lengths += [len(words)] * (len(found) + 1)
            if len(rows) > 1 << 17:
                yield counted()
                for column in (rows, terms, times, lengths):
                    column.clear()
        yield counted()


def _item_terms(items: DataFrame, bundle_items: int) -> DataFrame:
    """``bundle``, ``item_id`` and ``term``, each term of an item once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[w.decode() for w in set(normal_words(text.as_py()))] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.string()))], ["item_id", "terms"])

    named = items.where("item_id is not null").select("item_id", "text")
    bundles = -(-max(named.count(), 1) // bundle_items)
    kind = items.schema["item_id"].dataType.simpleString()
    return named.mapInArrow(split, f"item_id {kind}, terms array<string>").select(
        F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"), "item_id", F.explode("terms").alias("term")
    ).distinct()


def _stage(owner: int, last: bool, top: int):
    """Function of a shard's bundle and the postings that ``owner`` has for it."""
    numbers = pa.list_(pa.int64())
    kind = pa.struct([("owner", pa.int32()), ("number", pa.int32()), ("weight", pa.int64())])

    def add_scores(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        bundles, postings = bundles.combine_chunks(), postings.combine_chunks()
        number, doc, doc_id, value = (postings[c].to_numpy() for c in ("number", "doc", "doc_id", "value"))
        order = np.argsort(number, kind="stable")
        number, value = number[order], value[order]
        held = np.concatenate([np.asarray(d, np.int64) for d in bundles["docs"].to_pylist()] or [np.zeros(0, np.int64)])
        held_ids = np.concatenate([np.asarray(d, np.int64) for d in bundles["doc_ids"].to_pylist()] or [np.zeros(0, np.int64)])
        docs, at = np.unique(np.concatenate([doc, held]), return_index=True)
        ids = np.concatenate([doc_id, held_ids])[at]
        places = np.searchsorted(docs, doc[order])
        out: dict[str, list] = {name: [] for name in SCORES}
        for parts, old_docs, old_scores in zip(*(bundles[c].to_pylist() for c in ("parts", "docs", "scores")), strict=True):
            scores = np.zeros(len(docs), np.int64)
            scores[np.searchsorted(docs, old_docs)] = old_scores
            for part in parts:
                if part["owner"] == owner:
                    first, end = np.searchsorted(number, [part["number"], part["number"] + 1])
                    scores[places[first:end]] += value[first:end]
            left = np.flatnonzero(scores)
            if len(left) > top:
                to_come = MOST_PER_WEIGHT * sum(part["weight"] for part in parts if part["owner"] > owner)
                enough = np.partition(scores[left], -top)[-top]
                left = left[scores[left] + to_come >= enough]
            if last:
                left = left[np.lexsort((docs[left], ids[left], -scores[left]))[:top]]
            for name, values in zip(SCORES, (docs, ids, scores), strict=True):
                out[name].append(values[left])
        kept = {name: bundles[name] for name in ("shard", "bundle", "item_id")} | {"parts": bundles["parts"].cast(pa.list_(kind))}
        return pa.table(kept | {name: pa.array(values, numbers) for name, values in out.items()})

    return add_scores


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, owners: int = 4, shard_docs: int = 4_000, bundle_items: int = 1_000
) -> DataFrame:
    """The ``top`` documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  Rare terms and terms frequent in a short document weigh more.
    Equal scores go by ``doc_id``; only scores above 0 count.

    Every row of ``docs`` is a document of its own, repeated ids included.
    Documents with a null id count in the term statistics but aren't listed.
    Null texts have no terms.  Items of equal id are one item; null ids are left out.
    """
    item_terms = materialize(_item_terms(items, bundle_items), "search-items")
    vocabulary = materialize(item_terms.select("bundle", "term").distinct(), "search-terms")
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("bigint"), "text")
    counted = numbered.mapInArrow(_count_terms, "doc long, doc_id long, n long, term string, tf long")
    found = materialize(counted.join(vocabulary, "term", "left").where("bundle is not null or term is null"), "search-counts")
    n_docs, n_terms = found.where("term is null").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    heaviest = 1000 * np.log((2 * n_docs + 2) / 3) + 1
    rarity = F.least(F.floor(F.col("weight") * owners / heaviest), F.lit(owners - 1))
    weights = materialize(
        found.where("term is not null").groupBy("bundle", "term").agg(F.count("*").alias("df"))
        .withColumn("weight", weight)
        .select("bundle", "term", "weight", (owners - 1 - rarity).cast("int").alias("owner"),
                F.row_number().over(Window.partitionBy("bundle").orderBy("term")).alias("number")),
        "search-weights",
    )
    shards = n_docs // shard_docs + 1
    damping = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")
    postings = (
        found.where("doc_id is not null").join(weights, ["bundle", "term"]).withColumn("m", damping)
        .select(F.pmod(F.xxhash64("doc"), F.lit(shards)).alias("shard"), "bundle", "owner", "number", "doc", "doc_id",
                F.expr("weight * ((1000000000L * tf) div (1000 * tf + 8 * m))").alias("value"))
    )
    nothing = F.array().cast("array<bigint>")
    bundles = (
        item_terms.join(weights, ["bundle", "term"]).groupBy("bundle", "item_id")
        .agg(F.collect_list(F.struct("owner", "number", "weight")).alias("parts"))
        .select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), "bundle", "item_id", "parts",
                nothing.alias("docs"), nothing.alias("doc_ids"), nothing.alias("scores"))
    )
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"shard long, bundle long, item_id {kind}, parts {PARTS}, " + ", ".join(f"{name} array<bigint>" for name in SCORES)
    for owner in range(owners):
        own = postings.where(F.col("owner") == owner).drop("owner")
        bundles = (
            bundles.groupBy("shard", "bundle").cogroup(own.groupBy("shard", "bundle"))
            .applyInArrow(_stage(owner, owner == owners - 1, top), schema)
        )
    best = bundles.select("item_id", F.inline(F.arrays_zip(*SCORES)))
    order = Window.partitionBy("item_id").orderBy(F.desc("scores"), "doc_ids", "docs")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.col("doc_ids").alias("doc_id"), F.col("scores").alias("score"))

