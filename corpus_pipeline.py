"""Prepares a document corpus for training: filter, deduplicate, clean, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read back as the next stage's documents.  All but the last
return the columns of ``documents``; the last returns the token pieces with
their places in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.decontamination import drop_contaminated
from podium.llm.near_duplicates import drop_near_duplicates
from podium.llm.packing import pack_documents
from podium.llm.pseudonyms import pseudonymize_documents
from podium.llm.quality_ranking import drop_low_quality
from podium.llm.queries import pseudonym_key, token_ranks
from podium.llm.tables import materialize, read_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that rank above the learned quality cutoff."""
    return drop_low_quality(docs, read_documents(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word runs."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without substantial passages of the benchmark."""
    return drop_contaminated(docs, read_documents(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by pseudonyms."""
    return pseudonymize_documents(docs, pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return pack_documents(docs, token_ranks())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
