"""Mixes the sources of a corpus to target weights, as a table of what goes where.

The documents of each source are laid end to end and cut into blocks of equal
length.  The mix consists of output shards with a fixed number of slots, each
for one block.  How many slots of a shard go to which source is drawn
multinomially: a source gets the whole part of its expected number, and the
slots left over are drawn by the remaining fractions, which keeps small mixes
close to their targets.  A source's slots are numbered through all shards, and
the number is moved by a pseudorandom permutation of the source's blocks (another
one each time all blocks are used up).  The block's number then joins the slot to
the pieces of documents in it.

Everything is DataFrame expressions.  The same documents and seed give the same
mix on any cluster.  Running totals are made in two steps, so the documents or
slots of a large source are spread over many tasks; only the list of sources,
one row each, is ordered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 24
PIECE_ROWS = 1 << 14  # rows scanned in one go for running totals


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """``index`` moved one-to-one within 0..size-1 by a pseudorandom permutation that ``key`` picks.

    In each round every index has one partner, and a digest that both share says
    whether they swap (a swap-or-not shuffle), so it works for any size.
    """
    # An index and its partner add up to the round's mirror, modulo ``size``.
    mirrors = F.transform(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), lambda turn: F.pmod(F.xxhash64(*key, turn), size))

    def swap(at: Column, mirror: Column) -> Column:
        partner = F.pmod(mirror - at, size)
        return F.when(F.xxhash64(mirror, F.greatest(at, partner)) > 0, partner).otherwise(at)

    return F.aggregate(mirrors, index.cast("bigint"), swap)


def running_total(rows: DataFrame, amount: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over the earlier rows of the same ``source_no``.

    Rows are in the order of ``piece``, then ``order``.  Each piece is summed by
    itself and then moved by the total of the pieces before it.
    """
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_no", "piece").orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy("source_no").orderBy("piece").rowsBetween(*earlier)
    carried = rows.groupBy("source_no", "piece").agg(F.sum(amount).alias("total")).select(
        "source_no", "piece", F.coalesce(F.sum("total").over(across), F.lit(0)).alias("carried")
    )
    summed = rows.withColumn("before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(carried, ["source_no", "piece"]).withColumn("before", F.col("before") + F.col("carried")).drop("carried")


def source_targets(sized: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """One row per source: ``source_no`` (from 0, by code point, null last), ``source_size`` and ``target``.

    The targets share the size of the whole corpus by ``weight``, a positive
    expression of ``source`` and ``source_no``.  None is above ``most`` times its
    source's size; what that leaves over goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ).withColumns({"weight": weight.cast("double"), "limit": F.col("source_size") * F.lit(float(most))})
    # Sources in the order in which they reach their limit as the level (size per weight) rises.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = numbered.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source_no", "source", "source_size", target.alias("target"))


def _draw_slots(sources: DataFrame, block: int, shard_slots: int, most: int, seed: int) -> DataFrame:
    """``shard``, ``slot``, ``source_no`` and ``block`` of every slot of the mix."""
    spark = sources.sparkSession
    blocks = F.ceil(F.col("source_size") / block)
    # The last block of a source may be short, so blocks are counted at their mean length.
    wanted = sources.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), (F.col("target") * blocks / F.col("source_size")).alias("slots")
    )
    total = wanted.agg(F.sum("slots")).first()[0] or 0.0
    shards = max(1, -(-int(total) // shard_slots))
    size = int(total) // shards
    order = Window.orderBy("source_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    expected = wanted.withColumn("expected", F.col("slots") * (size / max(total, 1.0))).withColumn("whole", F.floor("expected"))
    whole = expected.agg(F.sum("whole")).first()[0] or 0
    # A line from 0 to ``size``: first the whole slots of each source, then the fractions.
    first = F.coalesce(F.sum("whole").over(earlier), F.lit(0)).cast("double")
    rest = whole + F.coalesce(F.sum(F.col("expected") - F.col("whole")).over(earlier), F.lit(0.0))
    lines = expected.select("source_no", "blocks", first.alias("low"), (first + F.col("whole")).alias("high")).union(
        expected.withColumn("low", rest).select(
            "source_no", "blocks", "low", F.coalesce(F.lead("low").over(order), F.lit(float(size))).alias("high"))
    )
    cells = lines.where("low < high").withColumn(
        "cell", F.explode(F.sequence(F.floor("low"), F.ceil("high") - 1))
    )
    number, share = F.col("id"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) / float(1 << 40)
    slots = spark.range(shards * size).select(
        F.floor(number / max(size, 1)).alias("shard"), F.pmod(number, F.lit(max(size, 1))).alias("slot"), share.alias("share")
    )
    mixed = slots.withColumn("turn", permuted(F.col("slot"), F.lit(size), F.lit(seed), F.col("shard")))
    spot = F.when(F.col("turn") < whole, F.col("turn")).otherwise(whole + F.col("share") * (size - whole))
    drawn = (
        mixed.withColumn("spot", spot).withColumn("cell", F.floor("spot"))
        .join(materialize(cells, "mix-lines"), "cell").where("low <= spot and spot < high")
        .select("shard", "slot", "source_no", "blocks", F.floor(F.col("shard") * shard_slots / PIECE_ROWS).alias("piece"))
    )
    numbered = running_total(materialize(drawn, "mix-slots"), F.lit(1), ["shard", "slot"])
    turn = F.floor(F.col("before") / F.col("blocks"))
    # Draws beyond the last permitted use of a source's blocks stay empty.
    return numbered.withColumn("turn", turn).where(F.col("turn") < most).select(
        "shard", "slot", "source_no",
        permuted(F.col("before") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("turn")).alias("block"),
    )


def mix_sources(
    docs: DataFrame, weight: Column, block: int = 32, shard_slots: int = 1024, most: int = 3, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents that it is made of.

    The mix has a row per piece of a document in a slot: ``shard``, ``slot``,
    ``source_no``, ``before`` and ``size`` (which name the document), ``start`` (its
    words before the piece) and ``words``.  The documents have ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target`` and the same naming columns.  See
    ``source_targets`` for ``weight``; no document is used more than ``most`` times.

    Null and empty texts have size 0 and no piece.  Documents without a source
    form one of their own.  Repeated rows are documents of their own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = materialize(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    sources = materialize(source_targets(sized, weight, most), "mix-sources")
    pieces = sized.count() // PIECE_ROWS * 4 + 1
    known = sized.withColumn("piece", F.pmod(F.xxhash64("doc_id", "size"), F.lit(pieces))).join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    placed = materialize(running_total(known, F.col("size"), ["doc_id", "size"]).drop("piece"), "mix-documents")

    start, end = F.col("before"), F.col("before") + F.col("size")
    numbers = F.sequence(F.floor(start / block), F.floor((end - 1) / block))
    parts = placed.where("size > 0").select("source_no", "before", "size", F.explode(numbers).alias("block"))
    low, high = F.greatest(F.col("block") * block, start), F.least((F.col("block") + 1) * block, end)
    parts = parts.select("source_no", "block", "before", "size", (low - start).alias("start"), (high - low).alias("words"))
    return _draw_slots(sources, block, shard_slots, most, seed).join(parts, ["source_no", "block"]).drop("block"), placed


def words_taken(mix: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: the words that the mix takes of each document, repeats counted."""
    key = ["source_no", "before", "size"]
    taken = mix.groupBy(*key).agg(F.sum("words").alias("taken"))
    return placed.join(taken, key, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
