"""Saved web pages: the loader's only input from the site.

A saved page is one HTTP response body with its URL and fetch time. The same
URL is saved many times (weekly schedule snapshots, re-fetches after an error
page), so most jobs read only the newest row of each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas

# Path of a URL: everything after scheme and host, without query or fragment.
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
SCHEDULE_PATH = r"^/en/comps/([0-9]+)/([0-9]{4}-[0-9]{4})/schedule/\z"
MATCH_PATH = r"^/en/matches/([0-9a-f]+)\z"


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved-pages table with its declared schema."""
    return spark.read.schema(schemas.SAVED_PAGES).parquet(path)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH, 1)


def page_kind(url: Column) -> Column:
    """'schedule', 'match' or 'other', from the URL path alone."""
    path = url_path(url)
    return (F.when(path.rlike(SCHEDULE_PATH), F.lit("schedule"))
            .when(path.rlike(MATCH_PATH), F.lit("match"))
            .otherwise(F.lit("other")))


def schedule_scope(url: Column) -> tuple[Column, Column]:
    """(competition_id, season) of a schedule URL; nulls for other pages."""
    path = url_path(url)
    is_schedule = path.rlike(SCHEDULE_PATH)
    competition = F.when(is_schedule, F.regexp_extract(path, SCHEDULE_PATH, 1).try_cast("bigint"))
    season = F.when(is_schedule, F.regexp_extract(path, SCHEDULE_PATH, 2))
    return competition, season


def match_game_id(url: Column) -> Column:
    """Game id of a match-page URL; null for other pages."""
    path = url_path(url)
    return F.when(path.rlike(MATCH_PATH), F.regexp_extract(path, MATCH_PATH, 1))


def scan_pages(pages: DataFrame) -> DataFrame:
    """Every saved row, classified by URL, with the page size in characters.

    Narrow: no shuffle, and only ``length(html)`` of the page body is kept.
    """
    competition, season = schedule_scope(F.col("url"))
    return pages.select(
        "url",
        "fetched_at",
        page_kind(F.col("url")).alias("kind"),
        competition.alias("competition_id"),
        season.alias("season"),
        match_game_id(F.col("url")).alias("game_id"),
        F.length("html").cast("bigint").alias("html_chars"),
    )


def newest_rows(pages: DataFrame) -> DataFrame:
    """The newest row of every URL, with how many rows the URL had.

    Newest is the greatest ``fetched_at``; among rows saved at the same time,
    the greatest ``html`` in binary order. The maximum of the struct is a
    partial aggregate: each map task keeps one row per URL before the shuffle,
    so a URL saved thousands of times (a schedule snapshotted all season)
    sends one page per task across the network instead of every snapshot.
    """
    newest = (pages.groupBy("url")
              .agg(F.max(F.struct("fetched_at", "html")).alias("newest"),
                   F.count(F.lit(1)).alias("n_rows")))
    return newest.select("url", "newest.fetched_at", "newest.html", "n_rows")


def settled_saves(pages: DataFrame) -> DataFrame:
    """The pages, where rows with one URL and fetch time all have the same body: the greatest in binary order.

    Rows may repeat, so drop repeated results. Bodies are compared by hash where they are read; only those
    that differ at one time, which is rare, are shuffled.
    """
    save = ["url", "fetched_at"]
    hashes = pages.select(*save, F.xxhash64("html").alias("h")).groupBy(*save).agg(F.min("h").alias("low"), F.max("h").alias("high"))
    tied = hashes.where("low != high").select(*save)
    if tied.isEmpty():
        return pages
    greatest = pages.join(tied, save, "left_semi").groupBy(*save).agg(F.max("html").alias("html"))
    return pages.select(*save, "html").join(tied, save, "left_anti").unionByName(greatest)


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """Newest row of every URL with its page kind and row count."""
    return newest_rows(pages).select(
        "url", page_kind(F.col("url")).alias("kind"), "fetched_at", "html", "n_rows")


def newest_schedule_pages(pages: DataFrame) -> DataFrame:
    """Newest snapshot of every schedule URL, with its competition and season.

    The URL filter runs before the aggregation, so match pages never reach
    the shuffle.
    """
    competition, season = schedule_scope(F.col("url"))
    schedules = pages.where(url_path(F.col("url")).rlike(SCHEDULE_PATH))
    return newest_rows(schedules).select(
        "url", competition.alias("competition_id"), season.alias("season"),
        "fetched_at", "html", "n_rows")


def newest_match_pages(pages: DataFrame) -> DataFrame:
    """Newest snapshot of every match URL, with its game id."""
    matches = pages.where(url_path(F.col("url")).rlike(MATCH_PATH))
    return newest_rows(matches).select(
        "url", match_game_id(F.col("url")).alias("game_id"), "fetched_at", "html", "n_rows")


# ---------------------------------------------------------------------------
# The same results stated in SQL over the input tables, for checking.

_PATH_SQL = r"regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_KIND_SQL = rf"""CASE WHEN regexp_full_match({_PATH_SQL}, '/en/comps/[0-9]+/[0-9]{{4}}-[0-9]{{4}}/schedule/') THEN 'schedule'
     WHEN regexp_full_match({_PATH_SQL}, '/en/matches/[0-9a-f]+') THEN 'match' ELSE 'other' END"""

SCAN_PAGES_SQL = rf"""
SELECT url, fetched_at, {_KIND_SQL} AS kind,
       CASE WHEN {_KIND_SQL} = 'schedule'
            THEN TRY_CAST(regexp_extract({_PATH_SQL}, '^/en/comps/([0-9]+)/', 1) AS BIGINT) END AS competition_id,
       CASE WHEN {_KIND_SQL} = 'schedule'
            THEN regexp_extract({_PATH_SQL}, '^/en/comps/[0-9]+/([0-9]{{4}}-[0-9]{{4}})/', 1) END AS season,
       CASE WHEN {_KIND_SQL} = 'match' THEN regexp_extract({_PATH_SQL}, '^/en/matches/([0-9a-f]+)$', 1) END AS game_id,
       length(html) AS html_chars
FROM saved_pages
"""

LATEST_SNAPSHOTS_SQL = rf"""
SELECT url, {_KIND_SQL} AS kind, fetched_at, html, n_rows FROM (
  SELECT url, fetched_at, html, count(*) OVER (PARTITION BY url) AS n_rows,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS k
  FROM saved_pages) WHERE k = 1
"""
