"""The input tables of one environment, read from a folder of Parquet tables.

A folder holds ``saved_pages``, ``load_requests``, ``stored_games``,
``stored_teams`` and ``stored_reports``, each as ``{name}.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import pages as P
from touchline.sources import warehouse as W


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def saved_pages(self) -> DataFrame:
        return P.read_saved_pages(self.spark, self.path("saved_pages"))

    def load_requests(self) -> DataFrame:
        return W.read_load_requests(self.spark, self.path("load_requests"))

    def stored_games(self) -> DataFrame:
        return W.read_games(self.spark, self.path("stored_games"))

    def stored_teams(self) -> DataFrame:
        return W.read_teams(self.spark, self.path("stored_teams"))

    def stored_reports(self) -> DataFrame:
        return W.read_reports(self.spark, self.path("stored_reports"))
