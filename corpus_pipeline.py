"""From raw documents to training sequences.

Every stage takes the session, the documents its predecessor kept, and the
folder of the other tables.  ``run`` writes each stage's result to the shared
folder and reads it again for the next, so a lost executor costs at most the
stage at hand.

Null and empty texts pass all stages but the last as texts without words: one of
them stays.  Repeated rows count as exact duplicates.  Empty tables give an empty
result, and other columns are handed on up to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_claims.llm.exact_dedup import drop_exact_duplicates
from outage_claims.llm.packing import pack_documents
from outage_claims.llm.quality import keep_accepted
from outage_claims.llm.simhash import drop_near_duplicates
from outage_claims.llm.suffix_dedup import drop_repeats
from outage_claims.session import new_work_dir


# Fifty short words.
PASSAGE_BYTES = 200


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like the documents labelled good."""
    return keep_accepted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of some fifty words or more that other places repeat."""
    return drop_repeats(docs, length=PASSAGE_BYTES)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the remaining texts."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("repeated passages", without_repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
