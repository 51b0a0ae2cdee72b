"""From raw documents to a training mix: quality filter, exact and near deduplication, decontamination, mixing.

Every stage takes (spark, docs, sf_dir): docs is what the stage before it kept, and sf_dir the folder with the
tables labels and benchmark. All but the last return the columns of docs; the last repeats each document
as often as the mix takes it and numbers the copies. Null texts and ids, repeated rows and empty tables are
handled as the stages' operators say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontaminate import without_benchmarks
from touchline.llm.exact import new_index, only_first_copies
from touchline.llm.mixing import mixed_documents
from touchline.llm.near import without_near_copies
from touchline.llm.quality import good_documents
from touchline.llm.tables import staged, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return only_first_copies(docs, new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmarks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmarks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made of the documents table in sf_dir; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
