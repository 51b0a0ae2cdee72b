"""Sinks: append new rows to the stored tables without duplicating keys.

A load brings rows for three tables. ``PublishedTables`` shows readers a load
whole or not at all. ``Targets`` are three plain Parquet tables without a
transaction across them, so a load writes teams, then reports, then games: a
row in ``games`` marks a finished game, and a rerun after a crash between
writes finds the game still new and completes it. With both, every sink skips
keys that are stored already, so a rerun writes nothing twice. This assumes
one writer at a time per target.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.sources import warehouse as W


class Appended(NamedTuple):
    """How many rows a write added to each table, counted while they were written."""

    teams: int
    reports: int
    games: int


@dataclass(frozen=True)
class Targets:
    """Paths of the three stored tables a load appends to."""

    games: str
    teams: str
    reports: str

    def read_games(self, spark: SparkSession) -> DataFrame:
        return W.read_games(spark, self.games)

    def read_teams(self, spark: SparkSession) -> DataFrame:
        return W.read_teams(spark, self.teams)

    def read_reports(self, spark: SparkSession) -> DataFrame:
        return W.read_reports(spark, self.reports)

    def write(self, teams: DataFrame, reports: DataFrame, games: DataFrame) -> Appended:
        """Add rows to the tables one after another, games last."""
        return Appended(write_rows(teams, self.teams), write_rows(reports, self.reports), write_games(games, self.games))


class Snapshot(NamedTuple):
    """The three stored tables as they were after one and the same load."""

    teams: DataFrame
    reports: DataFrame
    games: DataFrame


@dataclass(frozen=True)
class PublishedTables:
    """The three stored tables in one folder, where each load appears whole or not at all.

    A load writes its rows to partitions of its own (``load=...``) of ``teams``,
    ``reports`` and ``games``. One row in the table ``loads``, a single small file
    written last, then publishes them: readers take the rows of listed loads only. What a
    crashed load left behind is never read, and the next load writes those rows again.
    To move plain tables here, ``write`` their rows to a new folder once.
    """

    folder: str

    def loads(self, spark: SparkSession) -> DataFrame:
        """The published loads, with the time and the number of rows that each added."""
        return W.read_table(spark, f"{self.folder}/loads", schemas.LOADS)

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """All three tables as of now; loads that are published later don't change them."""
        # Spark lists a table's files when it is opened. The list of loads is opened first, so the
        # files of every load on it are there when the tables are listed.
        published = self.loads(spark).select("load")

        def rows(name: str, schema: T.StructType) -> DataFrame:
            stored = W.read_table(spark, f"{self.folder}/{name}", T.StructType([*schema.fields, schemas.LOADS["load"]]))
            return stored.join(published, "load", "left_semi").select(*schema.names)

        return Snapshot(rows("teams", schemas.TEAMS), rows("reports", schemas.REPORTS), rows("games", schemas.GAMES))

    def read_games(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).games

    def read_teams(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).teams

    def read_reports(self, spark: SparkSession) -> DataFrame:
        return self.snapshot(spark).reports

    def write(self, teams: DataFrame, reports: DataFrame, games: DataFrame) -> Appended:
        """Add rows to all tables at once; without any rows nothing is published."""
        load = uuid.uuid4().hex
        teams, reports, games = (rows.withColumn("load", F.lit(load)) for rows in (teams, reports, games))
        added = Appended(write_rows(teams, f"{self.folder}/teams", "load"), write_rows(reports, f"{self.folder}/reports", "load"),
                         write_games(games, f"{self.folder}/games", "load"))
        if any(added):
            row = games.sparkSession.createDataFrame([(load, *added)], "load string, n_teams bigint, n_reports bigint, n_games bigint")
            write_rows(row.withColumn("published_at", F.current_timestamp()).select(*schemas.LOADS.names).coalesce(1), f"{self.folder}/loads")
        return added


def _missing_keys(rows: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key the stored table lacks, staged: later writes to that table don't change them."""
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct()
    return rows.join(stored_keys, rows[key].eqNullSafe(stored_keys["_stored_key"]), "left_anti").checkpoint()


def missing_games(games: DataFrame, stored: DataFrame) -> DataFrame:
    """The games, one per id, whose id is not stored."""
    one_per_id = (games.groupBy("id").agg(F.min(F.struct(*schemas.GAME_COLUMNS[1:])).alias("g"))
                  .select("id", *[F.col(f"g.{c}").alias(c) for c in schemas.GAME_COLUMNS[1:]]))
    return _missing_keys(one_per_id.select(*schemas.GAME_COLUMNS), stored)


def missing_reports(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """The reports whose id is not stored."""
    return _missing_keys(reports.select(*schemas.REPORT_COLUMNS), stored)


class NullTeamError(ValueError):
    """A new team has a null id or name; nothing was written."""


def missing_teams(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The teams whose id is not stored, one row per id with its smallest name. A null id or name: ``NullTeamError``."""
    nulls = candidates.where(F.col("id").isNull() | F.col("name").isNull()).count()
    if nulls:
        raise NullTeamError(f"{nulls} new team candidates have a null id or name")
    one_per_id = candidates.groupBy("id").agg(F.min("name").alias("name"))
    return _missing_keys(one_per_id.select("id", "name"), stored)


def write_rows(rows: DataFrame, target: str, *partitions: str) -> int:
    """Add rows to a table and return their number; no rows, no write."""
    if rows.isEmpty():
        return 0
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(*partitions).parquet(target)
    return written.get["n"]


def write_games(rows: DataFrame, target: str, *partitions: str, write_spread: int = 8) -> int:
    """Add rows to the games table, partitioned by competition and season, and return their number."""
    # Cluster by partition directory, salted by id so one large season is
    # written by several tasks rather than one.
    salt = F.pmod(F.xxhash64("id"), F.lit(write_spread))
    return write_rows(rows.repartition("competition_id", "season", salt), target, "competition_id", "season", *partitions)


def append_games(games: DataFrame, target: str) -> DataFrame:
    """Append games (one per id) whose id the target lacks; returns the rows written."""
    rows = missing_games(games, W.read_games(games.sparkSession, target))
    write_games(rows, target)
    return rows


def append_game_reports(reports: DataFrame, target: str) -> DataFrame:
    """Append reports whose id the target lacks; returns the rows written."""
    rows = missing_reports(reports, W.read_reports(reports.sparkSession, target))
    write_rows(rows, target)
    return rows


def append_teams(candidates: DataFrame, target: str) -> DataFrame:
    """Append new teams; returns the rows written. Stored rows are never updated."""
    rows = missing_teams(candidates, W.read_teams(candidates.sparkSession, target))
    write_rows(rows, target)
    return rows
