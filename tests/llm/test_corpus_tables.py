"""Every text query over whole tables, against plain restatements and held-out labels."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import queries
from podium.llm.language_model import score_texts
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


@pytest.fixture(scope="module")
def docs(folder):
    rows = pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    return rows.assign(text=[t if isinstance(t, str) else None for t in rows["text"]])


def result(frame, key="doc_id"):
    return frame.toPandas().set_index(key).sort_index()


def assert_same(found, expected):
    expected = pd.DataFrame(expected, index=found.index)
    for name in expected:
        assert found[name].tolist() == expected[name].tolist(), name


def test_quality_ranks_held_out_labels(spark, folder):
    found = result(queries.ranked_quality(spark, folder))
    labels = pd.read_parquet(f"{folder}/labels.parquet").dropna().set_index("doc_id")
    judged = found.join(labels["quality"], how="inner").query("held_out")
    assert (judged["predicted"] == judged["quality"]).mean() > 0.9
    assert found["score"].between(0, 1).all()


def test_quality_rule_counts(spark, folder, docs):
    found = result(queries.quality_rules(spark, folder))
    assert_same(found, [plain.rule_counts(t) for t in docs["text"]])
    assert not (found["kept"] & found["base_failed"]).any()


def test_near_duplicate_groups_equal_all_pairs(spark, folder, docs):
    found = result(queries.near_duplicate_groups(spark, folder))
    sets = {i: plain.shingles(t, 3) for i, t in docs["text"].items()}
    groups = plain.components(sets, 90, 100)
    assert found["n_shingles"].to_dict() == {i: len(s) for i, s in sets.items()}
    assert found["component_id"].to_dict() == groups


def test_benchmark_passages(spark, folder, docs):
    found = result(queries.contaminated_documents(spark, folder))
    items = pd.read_parquet(f"{folder}/benchmark.parquet")[["item_id", "text"]]
    windows = plain.benchmark_windows(list(items.itertuples(index=False, name=None)))
    assert_same(found, [plain.contamination(t, windows) for t in docs["text"]])


def test_archives_give_back_every_page(spark, folder):
    found = result(queries.archived_pages(spark, folder), "page_id")
    pages = pd.read_parquet(f"{folder}/pages.parquet").set_index("page_id").sort_index()
    payloads = [(t if isinstance(t, str) else "").encode() for t in pages["html"]]
    first: dict[bytes, int] = {}
    for i, payload in zip(pages.index, payloads, strict=True):
        first.setdefault(payload, i)
    for (i, row), payload in zip(found.iterrows(), payloads, strict=True):
        revisit = len(payload) >= 100 and first[payload] != i
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == first[payload] if revisit else pd.isna(row["refers_to"])


def test_word_counts_of_the_model(spark, folder, docs):
    found = result(queries.text_probabilities(spark, folder))
    train = [t for i, t in docs["text"].items() if plain.fold(i, 10)]
    expected = plain.unigram_scores(list(docs["text"]), train)
    assert list(zip(found["n_tokens"], found["n_known"], strict=True)) == [e[:2] for e in expected]
    assert np.allclose(found["base_score"], [e[2] for e in expected])


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    found = queries.text_probabilities(spark, f"{data_dir}/sf0.01").toPandas()
    held_out = found[found["held_out"]]
    assert held_out["score"].sum() > held_out["base_score"].sum()
    assert 0 < held_out["bits_per_byte"].median() < 8


def test_word_order_counts(spark):
    # Made-up sentences: "red" is always followed by "fox" and "blue" by "whale".
    lines = [f"the red fox saw the blue whale number {i % 7}" for i in range(1200)]
    rows = [(i, " ".join(lines[i : i + 5]), True) for i in range(1190)]
    rows += [(5000, "the red fox saw the blue whale", False), (5001, "whale the fox blue the saw red", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("known")).where("held_out").collect()}
    assert scores[5000] > scores[5001] + 1


def test_secrets(spark, folder, docs):
    found = result(queries.linked_credentials(spark, folder))
    expected = [plain.secret_spans(t) for t in docs["text"]]
    assert_same(found, [{k: v for k, v in e.items() if k != "base"} for e in expected])
    for spans, e in zip(found["spans"], expected, strict=True):
        assert set(e["base"].split(",")) <= set(spans.split(","))


def test_packing_holds_every_token_once(spark, folder, docs):
    found = queries.packed_documents(spark, folder).toPandas()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs["text"].items()}
    for row in found.itertuples():
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[row.doc_id]))
    assert found["length"].sum() == sum(map(len, ids.values()))
    assert not found.duplicated(["doc_id", "start"]).any()
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered["offset"] + ordered["length"]
    assert (ends.groupby(ordered["sequence_id"]).shift(1, fill_value=0) == ordered["offset"]).all()
    assert ends.max() <= 1024
    assert found["length"].sum() > 0.95 * 1024 * found["sequence_id"].nunique()


def test_languages_of_held_out_texts(spark, folder, docs):
    found = result(queries.identified_languages(spark, folder)).join(docs)
    judged = found[found["held_out"] & found["lang"].notna() & found["text"].notna()]
    assert (judged["lang_pred"] == judged["lang"]).mean() > 0.95
    assert (found.loc[found["text"].isna(), "lang_pred"] == "und").all()
