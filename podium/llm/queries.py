"""Text-corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.credentials import credential_report
from podium.llm.decontamination import find_benchmark_passages, hit_words, is_contaminated
from podium.llm.language_id import learn_languages, predict_language
from podium.llm.language_model import score_texts
from podium.llm.near_duplicates import Similarity, link_documents
from podium.llm.packing import pack_documents
from podium.llm.pseudonyms import pseudonymize_documents
from podium.llm.quality_ranking import learn_quality, quality_score
from podium.llm.quality_rules import apply_quality_rules
from podium.llm.ranked_search import rank_documents
from podium.llm.source_mix import mix_sources, words_taken
from podium.llm.tables import id_bucket, materialize, read_documents
from podium.llm.vector_codes import compress_vectors
from podium.llm.warc import archive_pages, read_archives
from podium.session import run_dir

TOKEN_RANKS = "byte_bpe_50k.tiktoken"  # in the folder named by TOKENIZER_DIR
PSEUDONYM_KEY = "spark.podium.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session; an open stand-in where none is set (trial runs)."""
    return spark.conf.get(PSEUDONYM_KEY, "trial-key-not-secret")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the certified quality rules keep it."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    judged = apply_quality_rules(docs, labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonymize_documents(read_documents(spark, folder), pseudonym_key(spark))


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with weak candidates only where their parts co-occur."""
    return credential_report(read_documents(spark, folder))


def ranked_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned outside the held-out third."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = learn_quality(docs, labels.where(id_bucket(F.col("doc_id"), 3) != 1))
    return docs.select(
        "doc_id",
        F.coalesce(id_bucket(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in which documents, and how much of each is hit."""
    found = find_benchmark_passages(
        read_documents(spark, folder).select("doc_id", "text"), read_documents(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.col("hits.ranges").alias("passages"),
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned outside the held-out quarter."""
    docs = read_documents(spark, folder)
    fold = id_bucket(F.col("doc_id"), 4)
    model = learn_languages(docs.where(fold != 2))
    return docs.select(
        "doc_id",
        F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
        predict_language(spark, model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each record."""
    pages = read_documents(spark, folder, "pages")
    manifest = archive_pages(pages, run_dir(spark, "warc"))
    id_type = pages.schema["page_id"].dataType
    return read_archives(manifest, payload=False).select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def token_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return pack_documents(read_documents(spark, folder), token_ranks(), keep_ids=False).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are linked by sharing nine tenths of their word triples."""
    return link_documents(read_documents(spark, folder), words=3, similar=Similarity(90, 100)).drop("text_hash")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of nine tenths of them."""
    docs = read_documents(spark, folder)
    return score_texts(docs, id_bucket(F.col("doc_id"), 10) != 0, group=F.col("lang"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with their errors, and a digest of the codebooks they refer to."""
    coded, books = compress_vectors(read_documents(spark, folder, "embeddings"))
    listed = ",".join(map(str, books.entries.reshape(-1).tolist()))
    rows = coded.select(
        "row.vec_id",
        "row.label",
        F.lower(F.hex("codes")).alias("code"),
        F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, d: total + d).alias("error"),
    )
    # Written first: a short list of labels is then known to be short, and a frequent one isn't shuffled.
    by_label = materialize(
        rows.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error")), "label-errors"
    )
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(listed).cast("binary"), 256).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, by the words they share."""
    return rank_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix that weighs the sources 1, 2, 3 and so on again."""
    weight = F.col("source_no") % 3 + 1
    mix, placed = mix_sources(read_documents(spark, folder), weight)
    return words_taken(mix, placed).select("doc_id", "size", "source_size", "target", "taken")
