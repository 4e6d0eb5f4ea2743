"""Exact deduplication of texts that holds up when one text has millions of copies.

Texts are compared after lower-casing A-Z; null counts as the empty text.
Copies are combined in three steps, each grouping by digest *and* full text:
within each input task, then per digest and salt (so that the copies of one
text meet in several tasks), then the few salt winners of each digest.  Only
after the full texts were compared is the digest trusted to stand for the
text; two different texts with one digest stop the job instead of being
merged.

Defined cases: of equal texts the row with the largest id stays; a null id
loses to every other id.  Repeated rows of one id and text are one document:
they count in the group size, appear once among the groups, and one of them
stays.  An empty table gives an empty result.  Other columns may have any name
and type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outage_claims.llm.text import as_rows, ascii_lower

SALTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _texts(docs: DataFrame, text: str, id: str, digest: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select(docs[id].alias("id"), ascii_lower(F.coalesce(docs[text], F.lit(""))).alias("content"))
    return rows.withColumn("digest", digest(F.col("content")))


def _winners(texts: DataFrame, salts: int) -> DataFrame:
    """Per digest: the largest id of its text and the number of rows that hold it."""
    per_task = texts.withColumn("salt", F.spark_partition_id() % salts)
    per_salt = per_task.groupBy("digest", "salt", "content").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    per_text = per_salt.repartition("digest").groupBy("digest", "content").agg(
        F.max("id").alias("id"), F.sum("n").alias("n"))
    differ = F.raise_error(F.lit("two different texts have the same digest"))
    return per_text.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("id").alias("keep_id"), F.max("n").alias("group_size"),
    ).select("digest", "keep_id", F.when(F.col("texts") > 1, differ.cast("long")).otherwise(F.col("group_size"))
             .alias("group_size"))


def duplicate_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per document: id, keep_id (the row that stays), group_size, kept, text_sha256 (of the lower-cased text)."""
    texts = _texts(docs, text, id, digest)
    members = texts.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("copies"))
    return members.join(_winners(texts, salts), on="digest").select(
        F.col("id").alias(id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", salts: int = SALTS,
                          digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    def row_of(id: str) -> Column:
        """One key for digest and id: joining and numbering by it take a single shuffle of the rows."""
        return F.concat("digest", F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")).alias("row_of")

    winners = _winners(_texts(docs, text, id, digest), salts).select(row_of("keep_id"), "group_size")
    content = ascii_lower(F.coalesce(F.col("row")[text], F.lit("")))
    rows = as_rows(docs).select("row", F.col("row")[id].alias("id"), digest(content).alias("digest")).select(
        "row", row_of("id"))
    return (
        rows.join(winners, on="row_of")
        .withColumn("copy", F.row_number().over(Window.partitionBy("row_of").orderBy(F.lit(1)))).where("copy = 1")
        .where("group_size > 0").select("row.*")
    )


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate groups of the documents table."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
