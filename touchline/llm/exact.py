"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import staged, table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: str = "text"):
    """Hex SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """One row per distinct text ever accepted, bucketed and sorted by digest.

    Columns: text_sha256, keep_id (the document that stands for the text).
    The buckets let an anti-join read the index without shuffling or sorting it.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark, self.name = spark, name
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(name):
            self.append(spark.createDataFrame([], "text_sha256 string, keep_id bigint"))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        (entries.write.mode("append").format("parquet").bucketBy(self.buckets, "text_sha256")
         .sortBy("text_sha256").saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the new texts of docs to the index and say of every document whether it stays.

    Texts are equal when they match after deleting ASCII white space. A text that
    the index already holds keeps its earlier document; among new equal texts the
    longest original stays, then the smallest doc_id. Running the same load again
    changes nothing, since an accepted document finds itself in the index.

    Returns doc_id, keep_id, group_size (equal texts in docs), kept, text_sha256, and
    n_chars, the code points of the text. Null texts equal empty ones. A null doc_id
    loses to any other id. Rows that repeat a doc_id with the same text all carry its
    decision; no input rows give no output rows.
    """
    digests = staged(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_digest().alias("text_sha256"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
    ), "digests")
    groups = digests.groupBy("text_sha256").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    ).select("text_sha256", (-F.col("best.order")).alias("keep_id"), "group_size")

    known = index.read().hint("merge")
    index.append(groups.select("text_sha256", "keep_id").join(known, "text_sha256", "left_anti"))

    # Most documents stand for themselves. Only the others are looked up, in a written table, so that the join's
    # two sides are plain scans: it can split a text that very many documents share.
    own = groups.withColumnRenamed("keep_id", "own id")
    others = staged(own.join(index.read(), "text_sha256").where("group_size > 1 or not keep_id <=> `own id`")
                    .select(F.col("text_sha256").alias("digest"), F.struct("keep_id", "group_size").alias("group")), "shared-texts")
    keep = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group.keep_id"))
    return digests.join(others, F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group.group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "n_chars")


def only_first_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of docs that stay: one for each text, with all columns of docs."""
    staying = deduplicate(docs, index).where("kept").select(
        F.col("doc_id").alias("id to match"), F.col("text_sha256").alias("digest to match"))
    rows = docs.withColumn("digest of text", text_digest())
    return (rows.join(staying, F.col("doc_id").eqNullSafe(F.col("id to match"))
                      & (F.col("digest of text") == F.col("digest to match")), "left_semi")
            .dropDuplicates(["doc_id", "digest of text"]).drop("digest of text"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own in the session's catalog."""
    return DigestIndex(spark, f"text_digests_{uuid4().hex}")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text of the documents table, found by loading it into a new index."""
    return deduplicate(table(spark, folder, "documents"), new_index(spark))
