"""Scores texts by how well a model of the training texts predicts them.

Every word is predicted in its place, as a path of binary decisions that several
hashed-context predictors foresee and gated weights combine (``word_paths``).
Frequent words have a path of their own.  All others share one that says "a rare
word"; which one it is follows from its count over all training texts, and for new
words from its spelling (``spelling``).  The sum is the text's total
log-probability, which is also its size in bits under the model.

Word counts grow with the corpus and are joined, never collected.  Only the
``FREQUENT`` most common words travel to every task; the others of each
document meet their counts in a shuffled join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import spelling, word_paths
from podium.llm.tables import materialize

FREQUENT = 1 << 16
# Learning from fewer words isn't worth a task's tables.
WORDS_PER_TASK = 1 << 21
# A word tells the group of a text if this share of its occurrences is in one group.
TELLING = 0.9
_SHARDS = 64
_ADDED_AT_ONCE = 256
_TABLES = "shard int, counts binary, others binary"
# Stretches of words that are predicted and then counted: short at first, then longer.
_WORDS_AT_ONCE = (1 << 10, 1 << 17)
_BYTES_AT_ONCE = 1 << 25


def split_words(texts: pa.Array) -> pa.ListArray:
    """The lower-cased words of each text and one end mark (the empty word)."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # What follows the last gap is the end mark.
    marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    return pc.ascii_split_whitespace(marked)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose texts fit in memory several times over, or one row with a longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        portion = np.cumsum(sizes, dtype=np.int64) // _BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
        for first, end in pairwise([*starts, len(batch)]):
            yield batch.slice(first, end - first)


def count_words(docs: DataFrame) -> DataFrame:
    """Each ``word`` with its count ``n`` in the texts to learn from, and the ``group`` that it tells, if any.

    ``docs`` has ``text``, ``learn`` and ``group``; the words of texts that are not
    learned from are listed too, with a count of 0 if they are in no other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            for kind in pa.Table.from_batches([batch]).group_by(["group", "learn"]).aggregate([]).to_pylist():
                group, learn = kind["group"], kind["learn"]
                of_group = pc.is_null(batch["group"]) if group is None else pc.equal(batch["group"], group)
                texts = batch["text"].filter(pc.and_kleene(of_group, pc.equal(batch["learn"], learn)))
                words, n = pc.value_counts(split_words(texts).flatten()).flatten()
                n = n if learn else pa.array(np.zeros(len(n), np.int64))
                groups = pa.array([group], pa.string()).take(pa.array(np.zeros(len(n), np.int32)))
                yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), groups, n], ["word", "group", "n"])

    counted = docs.select("text", "learn", "group").mapInArrow(count, "word binary, group string, n long")
    by_group = counted.groupBy("word", "group").agg(F.sum("n").alias("n"))
    most = F.max(F.when(F.col("group").isNotNull(), F.struct("n", "group")))
    words = by_group.groupBy("word").agg(F.sum("n").alias("n"), most.alias("most"))
    group = F.when((F.col("n") > 1) & (F.col("most.n") >= TELLING * F.col("n")), F.col("most.group"))
    return materialize(words.select("word", "n", group.alias("group")), "word-counts")


def _pack(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.CompressedInputStream(pa.py_buffer(packed), "zstd").read(), np.int64)


def _tables(counts: np.ndarray, others: np.ndarray) -> Iterator[pd.DataFrame]:
    """One task's counts in shards, packed: most cells are small or empty."""
    for shard, part in enumerate(np.split(counts.reshape(-1), _SHARDS)):
        yield pd.DataFrame({"shard": [shard], "counts": [_pack(part)], "others": [b"" if shard else others.tobytes()]})


def _add_up(tables: DataFrame, tasks: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The log-odds of all tasks' counts, and the sum of the other numbers; none without a task.

    Tables are added a bounded number at a time, so no task holds those of all.
    """

    def total(rows: pd.DataFrame) -> tuple[np.ndarray, bytes]:
        counts = sum(map(_unpack, rows["counts"]))
        return counts, sum(np.frombuffer(part) for part in rows["others"]).tobytes()

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        counts, others = total(rows)
        return rows[:1].assign(counts=[_pack(counts)], others=[others])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        counts, others = total(rows)
        return rows[:1].assign(counts=[spelling.log_odds(counts).tobytes()], others=[others])

    tables = tables.withColumn("branch", F.spark_partition_id())
    while tasks > _ADDED_AT_ONCE:
        tables = tables.withColumn("branch", F.floor(F.col("branch") / _ADDED_AT_ONCE).cast("int"))
        tables = tables.groupBy("shard", "branch").applyInPandas(add, f"{_TABLES}, branch int")
        tasks = -(-tasks // _ADDED_AT_ONCE)
    shards = tables.drop("branch").groupBy("shard").applyInPandas(finish, _TABLES).orderBy("shard").collect()
    if not shards:
        return None
    return np.concatenate([np.frombuffer(row["counts"], np.float32) for row in shards]), np.frombuffer(shards[0]["others"])


def _gathered(texts: Iterable[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbered words of several texts, and how many each has: ``size`` words at first, then more at once."""
    waiting, held = [], 0
    for text in texts:
        waiting.append(np.frombuffer(text, np.int32))
        held += len(waiting[-1])
        if held >= size:
            yield np.concatenate(waiting), np.fromiter(map(len, waiting), np.int64)
            waiting, held, size = [], 0, min(size * 4, _WORDS_AT_ONCE[1])
    if waiting:
        yield np.concatenate(waiting), np.fromiter(map(len, waiting), np.int64)


class _Vocabulary:
    """Numbers and paths of frequent words; number 0 stands for any other word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, groups: pd.Series, total: int):
        self.words, self.rare = words, int(total - counts.sum())
        self.counts = np.concatenate([[max(self.rare, 1)], counts]).astype(np.int64)
        codes, sizes = word_paths.make_codes(self.counts)
        self.paths = word_paths.Paths(codes, sizes, np.concatenate([[0], pd.factorize(groups)[0] + 1]))

    def numbers(self, words: pa.Array) -> np.ndarray:
        found = pc.index_in(words, value_set=pa.array(self.words, pa.binary()))
        return pc.fill_null(found, -1).to_numpy() + np.int32(1)


def number_words(docs: DataFrame, vocabulary) -> DataFrame:
    """The texts of ``docs`` as ``numbers`` of words (32 bits each) and a list of their ``rare`` ones.

    ``vocabulary`` is a broadcast one.  ``docs`` has ``row``, ``doc_id``, ``learn`` and ``text``.
    Long texts come in pieces, numbered by ``piece``.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            texts = split_words(batch["text"])
            words, ends = texts.flatten().cast(pa.binary()), texts.offsets.to_numpy()
            numbers = vocabulary.value.numbers(words)
            pieces = -(-np.diff(ends) // _WORDS_AT_ONCE[1])
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = np.append(ends[row] + piece * _WORDS_AT_ONCE[1], len(words))

            def before(each: np.ndarray, ends=ends) -> np.ndarray:
                return np.concatenate([[0], np.cumsum(each, dtype=np.int64)])[ends]

            rare = numbers == 0
            places = pa.py_buffer((ends * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[name].take(pa.array(row)) for name in ("row", "doc_id", "learn")),
                    pa.array(piece),
                    pa.array(np.diff(ends)),
                    pa.array(np.diff(before(pc.binary_length(words).to_numpy() + 1))),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, places, pa.py_buffer(numbers)]),
                    pa.ListArray.from_arrays(before(rare).astype(np.int32), words.filter(pa.array(rare))),
                ],
                ["row", "doc_id", "learn", "piece", "n_tokens", "n_bytes", "numbers", "rare"],
            )

    schema = (
        "row long, doc_id string, learn boolean, piece long, n_tokens long, n_bytes long, "
        "numbers binary, rare array<binary>"
    )
    return materialize(docs.select("row", "doc_id", "learn", "text").mapInArrow(number, schema), "text-words")


def learn_paths(texts: DataFrame, vocabulary, tasks: int) -> word_paths.Reader:
    """Count and weigh the contexts of all words of ``texts``, which are numbered by a broadcast ``vocabulary``."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner, paths = word_paths.Learner(), vocabulary.value.paths
        for words, sizes in _gathered((text for batch in batches for text in batch["numbers"]), _WORDS_AT_ONCE[0]):
            learner.read(paths, words, sizes)
        yield from _tables(learner.counts, learner.learned())

    learned = _add_up(texts.select("numbers").coalesce(tasks).mapInPandas(learn, _TABLES), tasks)
    start = word_paths.Learner()
    odds, others = learned or (spelling.log_odds(start.counts), start.learned())
    return word_paths.Reader.of(odds.reshape(word_paths.HASHED, -1), others)


def learn_spelling(words: DataFrame, tasks: int) -> spelling.Speller:
    """Fit the bit predictors on the distinct ``words``, and their weights on an eighth of them kept apart.

    The weights are learned online from words that the predictors have not met,
    so they suit new words.
    """
    apart = F.pmod(F.crc32("word"), F.lit(8)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = spelling.empty_counts()
        for batch in batches:
            spelling.count_bits(list(batch["word"]), counts)
        yield from _tables(counts, np.zeros(0))

    counted = words.where(~apart).select("word").coalesce(tasks).mapInPandas(count, _TABLES)
    learned = _add_up(counted, tasks)
    odds = learned[0] if learned else spelling.log_odds(spelling.empty_counts())
    odds = odds.reshape(len(spelling.ORDERS), -1)
    shared = words.sparkSession.sparkContext.broadcast(odds)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, seen = spelling.start_weights(), 0
        for batch in batches:
            spelling.learn_weights(list(batch["word"]), shared.value, weights)
            seen += len(batch)
        yield pd.DataFrame({"seen": [seen], "weights": [weights.reshape(-1) * seen]})

    each = words.where(apart).select("word").coalesce(tasks).mapInPandas(learn, "seen long, weights array<double>")
    sums = each.where("seen > 0").select("seen", F.posexplode("weights").alias("place", "weight")).groupBy("place")
    mean = sums.agg((F.sum("weight") / F.sum("seen")).alias("mean")).orderBy("place").collect()
    weights = spelling.start_weights()
    return spelling.Speller(odds, np.array([row["mean"] for row in mean]).reshape(weights.shape) if mean else weights)


def _most_frequent(words: DataFrame) -> DataFrame:
    """The words of the highest counts from 2 on, at most ``FREQUENT`` of them."""
    level = F.floor(F.log2("n") * 8)
    sizes = words.where("n > 1").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, held = float("inf"), 0
    for row in sizes:
        held += row["count"]
        if held > FREQUENT:
            break
        lowest = row["level"]
    return words.where((F.col("n") > 1) & (level >= F.lit(lowest)))


def score_texts(docs: DataFrame, learn: Column, group: Column | None = None) -> DataFrame:
    """Log-probabilities (base 10) of every whole text, one row per row of ``docs``.

    Learns from the rows where ``learn`` holds; ``group`` tells apart kinds of
    training texts and is not looked at when a text is scored.  ``base_score``
    is that of smoothed word counts alone, ``score`` that of the model, and
    ``bits_per_byte`` is ``score`` as bits over the size of the words with one
    separator each.  A null text is empty: just an end mark.
    """
    spark = docs.sparkSession
    learn = F.coalesce(learn, F.lit(False))
    kind = F.lit(None).cast("string") if group is None else group.cast("string")
    counts = count_words(docs.select("text", learn.alias("learn"), kind.alias("group")))
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1))
    total, distinct, once = sizes.first()
    tasks = max(8, total // WORDS_PER_TASK)
    frequent = _most_frequent(counts)
    top = frequent.toPandas()
    vocabulary = _Vocabulary(list(top["word"]), top["n"].to_numpy(np.int64), top["group"], total)
    rare, shared = vocabulary.rare, spark.sparkContext.broadcast(vocabulary)
    del top, vocabulary
    # Ids travel as text, whatever their type.
    ids = F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string")
    texts = number_words(docs.select(*ids, learn.alias("learn"), "text"), shared)
    reader = spark.sparkContext.broadcast(learn_paths(texts.where("learn"), shared, tasks))
    speller = spark.sparkContext.broadcast(learn_spelling(counts.where("n > 0"), max(8, distinct // WORDS_PER_TASK)))
    # Share of rare words seen once: the chance that the next rare word is new (Good and Turing).
    new_word = min(0.99, max(once, 1) / max(rare, 1))

    all_words = total + 0.1 * (distinct + 1)

    @F.pandas_udf("double")
    def chance(words: pd.Series, n: pd.Series) -> pd.Series:
        spelled = new_word * np.exp(speller.value.log_probability(list(words)))
        return pd.Series(np.log10(np.maximum((1 - new_word) * n.to_numpy() / max(rare, 1) + spelled, 1e-300)))

    others = materialize(
        counts.join(frequent.select("word"), "word", "left_anti").select("word", "n", chance("word", "n").alias("chance")), "rare-words"
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, n = shared.value.paths, shared.value.counts
        for batch in batches:
            first = 0
            for found, sizes in _gathered(batch["numbers"], _WORDS_AT_ONCE[1]):
                text, known = np.repeat(np.arange(len(sizes)), sizes), found > 0
                score = reader.value.log_probability(paths, found, sizes) / np.log(10)
                base_score = np.where(known, np.log10((n[found] + 0.1) / all_words), 0)
                yield batch[first : first + len(sizes)].drop(columns="numbers").assign(
                    n_known=np.bincount(text, known, len(sizes)).astype(np.int64),
                    base_score=np.bincount(text, base_score, len(sizes)),
                    score=np.bincount(text, score, len(sizes)),
                )
                first += len(sizes)

    schema = "row long, n_tokens long, n_bytes long, n_known long, base_score double, score double"
    read_words = materialize(texts.select("row", "n_tokens", "n_bytes", "numbers").mapInPandas(read, schema), "text-scores")
    found = texts.select("row", F.explode("rare").alias("word")).join(others, "word")
    rare_words = found.select(
        "row",
        F.when(F.col("n") > 0, F.lit(1)).otherwise(0).alias("n_known"),
        F.log10((F.col("n") + 0.1) / all_words).alias("base_score"),
        F.col("chance").alias("score"),
    )
    sums = [F.sum(name).alias(name) for name in read_words.columns if name != "row"]
    scores = read_words.unionByName(rare_words, allowMissingColumns=True).groupBy("row").agg(*sums)
    whole = texts.where("piece = 0").select("row", "doc_id", (~F.col("learn")).alias("held_out")).join(scores, "row")
    bits = -F.col("score") * F.lit(float(np.log2(10)))
    return whole.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )
