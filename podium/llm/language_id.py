"""Language identification with language-bitmask n-gram filters.

Counts of 4-byte n-grams over all training texts pick, per language, the
n-grams that are typical for it.  One bit-sliced Bloom filter holds them all:
each cell is a bit mask with one bit per language, and the AND of an n-gram's
cells is the set of languages that contain it.  A text's n-grams are looked up
at once, and the per-language popcounts, corrected for each language's
false-positive rate, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import materialize

UNKNOWN = "und"
_HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
# Letters lower-cased; other ASCII characters separate words; non-ASCII bytes stay.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_CHUNK = 1 << 22


def ngrams(text: str | None) -> np.ndarray:
    """Every 4-byte n-gram of the lower-cased words, word borders included, as 32-bit numbers."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_NORMAL).split()
    if not words:
        return np.zeros(0, np.uint32)
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 4:
        raw = np.append(raw, np.uint32(32))
    return raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def _cells(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cells of each n-gram, one array per hash function."""
    return [((grams * np.uint32(m)) ^ (grams >> np.uint32(15))) * np.uint32(m | 1) >> np.uint32(32 - bits) for m in _HASHES]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    bits: int
    cells: np.ndarray  # (2**bits, languages / 64) masks
    false_positive: np.ndarray
    most_common: str

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Per language, how many of ``grams`` its filter contains."""
        counts = np.zeros(len(self.languages), np.int64)
        for start in range(0, len(grams), _CHUNK):
            places = _cells(grams[start : start + _CHUNK], self.bits)
            for plane in range(self.cells.shape[1]):
                column = self.cells[:, plane]
                found = column[places[0]]
                for place in places[1:]:
                    found = found & column[place]
                for i in range(plane * 64, min(len(self.languages), plane * 64 + 64)):
                    counts[i] += np.count_nonzero(found & np.uint64(1 << (i % 64)))
        return counts

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, share of the evidence); ``und`` for texts without a letter."""
        grams = ngrams(text)
        if not self.languages or not text or not (len(grams) and _has_letter(text)):
            return UNKNOWN, 0.0
        rate = self.false_positive
        evidence = np.maximum(self.hits(grams) - len(grams) * rate, 0) / (1 - rate)
        if not evidence.any():
            return self.most_common, 0.0
        best = int(evidence.argmax())
        return self.languages[best], float(min(1.0, evidence[best] / evidence.sum()))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def build_filter(
    typical: pd.DataFrame, languages: list[str], most_common: str, cells_per_ngram: int = 12
) -> LanguageFilter:
    """``typical`` has one row per ``lang`` (its place in ``languages``) and ``gram`` (32-bit)."""
    per_language = typical.groupby("lang").size().max() if len(typical) else 1
    bits = max(10, int(np.ceil(np.log2(per_language * cells_per_ngram))))
    cells = np.zeros((1 << bits, (len(languages) + 63) // 64 or 1), np.uint64)
    rates = np.zeros(len(languages))
    for i in range(len(languages)):
        grams = typical.loc[typical["lang"] == i, "gram"].to_numpy(np.int64).astype(np.uint32)
        used = np.zeros(1 << bits, bool)
        for place in _cells(grams, bits):
            used[place] = True
        cells[used, i // 64] |= np.uint64(1 << (i % 64))
        rates[i] = min(0.5, used.mean() ** len(_HASHES))
    return LanguageFilter(languages, bits, cells, rates, most_common)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over the whole texts of a table with ``lang`` and ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                buffered, size = [], 0
                for text in [*rows["text"], None]:
                    if text is not None:
                        buffered.append(ngrams(text))
                        size += len(buffered[-1])
                    if buffered and (text is None or size > _CHUNK):
                        counts = pd.Series(np.concatenate(buffered)).value_counts(sort=False)
                        yield pd.DataFrame(
                            {"lang": language, "gram": counts.index.astype("int64"), "n": counts.to_numpy("int64")}
                        )
                        buffered, size = [], 0

    counted = texts.where("text is not null").select("lang", "text").mapInPandas(
        count, "lang string, gram long, n long"
    )
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, least_share: float = 1e-6, contrast: float = 0.3) -> LanguageFilter:
    """Learn from all rows of ``labelled`` (``text``, non-null ``lang``).

    An n-gram is typical for a language when its share of that language's text
    is at least ``contrast`` times its highest share in any language.  The filter
    holds all of those that make up ``least_share`` of the language or more, of
    which there can't be over ``1 / least_share``, however large the corpus is.
    """
    counts = materialize(count_ngrams(labelled.where("lang is not null")), "ngram-counts")
    # One row per language, so the counts of a large language stay spread over all tasks.
    totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")), "ngram-totals")
    sizes = {row["lang"]: row["total"] for row in totals.collect()}
    if not sizes:
        return build_filter(pd.DataFrame({"lang": [], "gram": []}), [], UNKNOWN)
    languages = sorted(sizes)
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    typical = shares.withColumn("highest", F.max("share").over(Window.partitionBy("gram"))).where(
        (F.col("share") >= contrast * F.col("highest")) & (F.col("share") >= least_share) & (F.col("n") > 1)
    )
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    chosen = typical.select(number.alias("lang"), "gram").toPandas()
    return build_filter(chosen, languages, max(languages, key=lambda name: sizes[name]))


def predict_language(spark, model: LanguageFilter, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
