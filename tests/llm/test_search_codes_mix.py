"""Vector codes, ranked search and the source mix against plain restatements, on whole tables and odd rows."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podium.llm import queries
from podium.llm.ranked_search import rank_documents
from podium.llm.source_mix import mix_sources, permuted, words_taken
from podium.llm.vector_codes import compress_vectors
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def table(folder, name):
    rows = pd.read_parquet(f"{folder}/{name}.parquet")
    for column in {"text", "source"} & set(rows):
        rows[column] = [t if isinstance(t, str) else None for t in rows[column]]
    return rows


def test_codes_equal_plain_rounds(spark, folder):
    vectors = table(folder, "embeddings").sort_values("vec_id")
    fit = [v is not None and len(v) and np.isfinite(np.asarray(v, float)).all() for v in vectors["embedding"]]
    kept = vectors[fit]
    codes, errors, books = plain.vector_codes(np.stack(kept["embedding"].tolist()), 16, 64, 2)
    found = queries.compressed_vectors(spark, folder).toPandas().sort_values("vec_id")
    assert found["vec_id"].tolist() == kept["vec_id"].tolist()
    assert found["code"].tolist() == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert found["error"].tolist() == errors.tolist()
    by_label = pd.Series(errors).groupby(kept["label"].to_numpy(), dropna=False).transform("sum")
    assert found["label_error"].tolist() == by_label.tolist()
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    assert set(found["codebooks_sha256"]) == {digest}


def test_codes_of_many_rounds_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    values = np.round(draw.normal(size=(600, 6)), 1).tolist()
    rows = [(i, v, "x") for i, v in enumerate(values)] + [(0, values[0], "x"), (None, values[1], "x")]
    bad = [(900, None, "x"), (901, [], "x"), (902, [1.0], "x"), (903, [None] * 6, "x"), (904, [math.nan] * 6, "x"), (905, [math.inf] * 6, "x")]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, codes string").repartition(5)
    coded, books = compress_vectors(vectors, parts=3, size=9, rounds=6)
    found = {r["row"]["vec_id"]: r for r in coded.collect()}
    assert len(found) == 601 and coded.count() == 602
    # The first row stands twice among those that the codebooks start from.
    order = sorted(rows, key=lambda r: (r[0] is None, r[0], r[1]))
    codes, errors, entries = plain.vector_codes(np.array([r[1] for r in order]), 3, 9, 6)
    assert (books.entries == entries).all()
    for (i, _, _), code, error in zip(order, codes, errors, strict=True):
        assert (list(found[i]["codes"]), sum(found[i]["distances"])) == (code.tolist(), error)
    near = books.decode(bytes(found[5]["codes"]))
    assert abs(((near - values[5]) ** 2).sum() - sum(found[5]["distances"]) / 256**2) < 0.1
    assert compress_vectors(vectors.limit(0), parts=3)[0].count() == 0


def test_ranking_equals_scoring_all(spark, folder):
    docs, items = table(folder, "documents"), table(folder, "benchmark")
    expected = plain.ranking(list(zip(docs["doc_id"], docs["text"])), list(zip(items["item_id"], items["text"])), 10)
    found = queries.ranked_documents(spark, folder).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found) == sorted(expected)


def test_ranking_of_odd_rows_in_many_shards(spark):
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[int(60 * x**3)] for x in draw.random(draw.integers(1, 40))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[8]), (400, None), (401, ""), (402, "?! -")]
    rows += [(i, "Same w1 words é") for i in range(500, 520)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("term", F.lit(1)).repartition(4)
    items = [(f"q{i}", " ".join(draw.choice(words, 12))) for i in range(30)]
    items += [("same", "same WORDS É"), ("copy", "same é words"), ("none", "unknown"), ("null", None), (None, "w1"), ("same", "w1")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = rank_documents(docs, benchmark, top=5, owners=3, shard_docs=25, bundle_items=10).collect()
    joined = [(i, t) for i, t in items if i not in ("same", None)] + [("same", "same WORDS É w1")]
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found) == sorted(plain.ranking(rows, joined, 5))
    assert rank_documents(docs.limit(0), benchmark).count() == rank_documents(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, folder):
    docs = table(folder, "documents")
    found = queries.mixed_sources(spark, folder).toPandas().set_index("doc_id")
    again = queries.mixed_sources(spark, folder).toPandas().set_index("doc_id")
    assert found["taken"].to_dict() == again["taken"].to_dict()
    docs["size"] = [len(plain.words(t)) for t in docs["text"]]
    sizes = docs.groupby("source", dropna=False)["size"].sum().to_dict()
    sizes = {None if pd.isna(s) else s: n for s, n in sizes.items()}
    targets = plain.mix_targets(sizes, (1, 2, 3), 3)
    assert found["size"].to_dict() == dict(zip(docs["doc_id"], docs["size"]))
    assert (found["taken"] <= 3 * found["size"]).all()
    source = dict(zip(docs["doc_id"], docs["source"]))
    taken = found.groupby(found.index.map(lambda i: str(source[i])))["taken"].sum()
    for name, target in targets.items():
        rows = found[[source[i] == name for i in found.index]]
        assert np.allclose(rows["target"], target) and (rows["source_size"] == sizes[name]).all()
        assert abs(taken[str(name)] - target) <= max(0.05 * target, 128), name


def test_mix_pieces_make_up_the_slots(spark):
    rows = [(i, " ".join("w" * (i % 90)), "large" if i % 3 else f"s{i % 2}") for i in range(400)]
    rows += [(i, "a b c", None) for i in range(500, 503)] + [(600, None, "large"), (601, "", "empty"), (1, "w", "large"), (None, "x y", "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("?"))
    mix, placed = mix_sources(docs, F.when(F.col("source") == "large", 1).otherwise(9), block=10, shard_slots=50)
    pieces = mix.toPandas()
    assert pieces.groupby(["shard", "slot"])["words"].sum().max() == 10
    assert pieces.groupby(["source_no", "before", "start"]).size().max() <= 3
    taken = words_taken(mix, placed).toPandas()
    assert len(taken) == len(rows)
    sums = taken.groupby("source_no").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((sums["taken"] - sums["target"]).abs() <= 0.05 * sums["target"] + 10).all()
    assert (sums["target"] <= 3 * sums["source_size"]).all()
    assert sorted(sums["target"] / sums["source_size"].clip(1))[-1] == 3
    mix, placed = mix_sources(docs.limit(0), F.lit(1))
    assert mix.count() == words_taken(mix, placed).count() == 0


def test_permutations_are_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        moved = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(5), F.lit(1)).alias("to")).toPandas()["to"]
        assert sorted(moved) == list(range(size))
    assert Counter(moved == range(size))[True] < 20
