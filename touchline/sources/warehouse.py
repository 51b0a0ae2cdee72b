"""The stored tables: games, teams and game reports, plus load requests.

Every read passes the declared schema. The games table is written partitioned
by ``competition_id`` and ``season``; reading it back restores the declared
column order (Spark moves partition columns to the end) and keeps ``season``
as text (inference would turn ``2023`` into a number). A target that does
not exist yet reads as an empty table, so a first load needs no set-up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table (partitioned or not) with its declared schema and column order."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])


def read_games(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.GAMES)


def read_teams(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TEAMS)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REPORTS)


def read_load_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOAD_REQUESTS)
