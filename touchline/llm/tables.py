"""Input tables and the shared scratch folder of the corpus operators."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new path below spark.checkpoint.dir, or below the warehouse if that is unset.

    Every executor can reach both. Results read these tables lazily, so they stay
    until the owner of the folder expires them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the scratch folder and read it back: later steps don't compute it again, and it outlives lost executors."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A 64-bit hash of doc_id and text. It tells rows apart that share an id or have none; equal rows have equal keys."""
    return F.xxhash64("doc_id", "text")


def rows_with_keys(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of docs whose row_key() is in the first column of keys (left_semi) or is not (left_anti)."""
    return docs.join(keys.select(F.col(keys.columns[0]).alias("key to match")), row_key() == F.col("key to match"), how)


def bitmap(values: DataFrame) -> np.ndarray:
    """A set of 64-bit integers, the first column of values, as one bit for each remainder modulo a power of two.

    It has at least sixteen bits a value, so it lets few others pass, up to 2**30 bits (128 MB). With more values it
    tells less apart; what it lets pass must be checked by a join, and it never misses a value. Spark sets the bits.
    """
    bits = min(30, max(16, values.count().bit_length() + 4))
    name = values.columns[0]
    words = (values.select(F.shiftright(F.col(name).bitwiseAND(2**bits - 1), 6).alias("word"), F.expr(f"shiftleft(1L, cast(`{name}` & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow())
    found = np.zeros(2**bits // 64, dtype=np.int64)
    found[words["word"].to_numpy()] = words["bit"].to_numpy()
    return found


def in_bitmap(values: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    places = values.astype(np.int64) & (64 * len(bitmap) - 1)
    return (bitmap[places >> 6] >> (places & 63)) & 1 == 1
