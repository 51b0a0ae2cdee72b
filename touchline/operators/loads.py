"""What a load would add: requests, stored keys, new games, new teams, reports.

These steps decide what is new before anything is written. Each compares an
incoming table with a stored one through an anti-join on the key, so stored
tables are read only as narrow key columns and scoped by partition filters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import markup as M
from touchline.operators import match as MT
from touchline.operators import schedule as S
from touchline.sources import pages as P

_SIGNED_INT = r"^\s*[+-]?[0-9]+\s*$"
_SEASON = r"^[0-9]{4}-[0-9]{4}\z"

# ---------------------------------------------------------------------------
# Load requests.


def validate_requests(requests: DataFrame) -> DataFrame:
    """Type and check load requests as typed by an operator.

    Competitions must be integers (sign and surrounding blanks allowed), seasons
    exactly ``YYYY-YYYY``, and the optional cap an integer. ``error`` names the
    first failing field; the parsed columns are null when it is set.
    """
    comps = F.split(F.col("competition_ids"), ",")
    seasons = F.split(F.col("seasons"), ",")
    comps_ok = F.forall(comps, lambda c: c.rlike(_SIGNED_INT) & F.trim(c).try_cast("bigint").isNotNull())
    seasons_ok = F.forall(seasons, lambda s: s.rlike(_SEASON))
    cap = F.col("max_gameweek")
    cap_ok = cap.isNull() | (cap.rlike(_SIGNED_INT) & F.trim(cap).try_cast("bigint").isNotNull())
    error = (F.when(~F.coalesce(comps_ok, F.lit(False)), F.lit("competition_ids"))
             .when(~F.coalesce(seasons_ok, F.lit(False)), F.lit("seasons"))
             .when(~cap_ok, F.lit("max_gameweek")))
    return requests.select(
        "request_id",
        F.when(error.isNull(), F.transform(comps, lambda c: F.trim(c).try_cast("bigint"))).alias("competition_ids"),
        F.when(error.isNull(), seasons).alias("seasons"),
        F.when(error.isNull(), F.trim(cap).try_cast("bigint")).alias("max_gameweek"),
        error.alias("error"),
    )


def _schedule_suffix(url: Column) -> Column:
    return F.regexp_extract(url, r"(/en/comps/[^/]*/[^/]*/schedule/)$", 1)


def page_manifest(valid_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Every competition and season of each valid request, its schedule path and whether a page was saved.

    The saved side is read as URLs only (no page bodies) and reduced to
    distinct schedule paths before the join.
    """
    pairs = (valid_requests.where(F.col("error").isNull())
             .select("request_id", F.explode("competition_ids").alias("competition_id"), "seasons")
             .select("request_id", "competition_id", F.explode("seasons").alias("season"))
             .distinct())
    pairs = pairs.select(
        "request_id", "competition_id", "season",
        F.format_string("/en/comps/%d/%s/schedule/", F.col("competition_id"), F.col("season")).alias("path"),
        F.format_string("sched_%s_%d_1", F.col("season"), F.col("competition_id")).alias("table_id"),
    )
    saved = (pages.select(_schedule_suffix(F.col("url")).alias("path"))
             .where(F.col("path") != "").distinct().withColumn("page_found", F.lit(True)))
    return (pairs.join(saved, "path", "left")
            .select("request_id", "competition_id", "season", "path", "table_id",
                    F.coalesce("page_found", F.lit(False)).alias("page_found")))


# ---------------------------------------------------------------------------
# Stored keys.


def stored_game_ids(stored_games: DataFrame,
                    competition_ids: Sequence[int] | DataFrame,
                    seasons: Sequence[str] | DataFrame) -> DataFrame:
    """Ids stored for the requested competitions and seasons, duplicates and '' kept.

    Lists become ``IN`` filters, which prune the games table's
    ``competition_id`` and ``season`` partitions. A DataFrame of allowed
    values becomes a semi-join instead.
    """
    games = stored_games
    if isinstance(competition_ids, DataFrame):
        games = games.join(competition_ids.select("competition_id").distinct(), "competition_id", "left_semi")
    else:
        games = games.where(F.col("competition_id").isin([int(c) for c in competition_ids]))
    if isinstance(seasons, DataFrame):
        games = games.join(seasons.select("season").distinct(), "season", "left_semi")
    else:
        games = games.where(F.col("season").isin(list(seasons)))
    return games.select("id")


def stored_team_ids(stored_teams: DataFrame) -> DataFrame:
    """All stored team ids, duplicates kept."""
    return stored_teams.select("id")


def schedule_scopes(pages: DataFrame) -> DataFrame:
    """Distinct ``(competition_id, season)`` of saved schedule URLs; reads the URL column only."""
    competition, season = P.schedule_scope(F.col("url"))
    return (pages.select(competition.alias("competition_id"), season.alias("season"))
            .where(F.col("season").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# New games and teams.


def anti_join_ids(incoming: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose ``id`` is not among ``stored_ids``; null matches null.

    Duplicates among incoming rows all stay. The planner picks a broadcast
    or a sort-merge anti-join from the measured size of the stored side.
    """
    stored = stored_ids.select(F.col("id").alias("_stored_id")).distinct()
    return incoming.join(stored, incoming["id"].eqNullSafe(stored["_stored_id"]), "left_anti")


def new_games(pages: DataFrame, stored_games: DataFrame,
              competition_ids: Sequence[int] | None = None,
              seasons: Sequence[str] | None = None,
              max_gameweek: int | None = 100,
              strict: bool = False,
              with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Calendar rows whose id is not stored for the requested competitions and seasons.

    Without lists every saved schedule is read, and stored ids count when
    their competition is among the saved schedules' competitions and their
    season among their seasons. Returns ``(new_games, calendar_rejects)``.
    """
    calendar, rejects = S.season_calendar(pages, competition_ids, seasons, max_gameweek,
                                          strict=strict, with_position=with_position)
    if competition_ids is None:
        scopes = schedule_scopes(pages)
        stored = stored_game_ids(stored_games, scopes, scopes)
    else:
        stored = stored_game_ids(stored_games, competition_ids, seasons)
    return anti_join_ids(calendar, stored), rejects


def union_teams(calendar: DataFrame, *keep: str) -> DataFrame:
    """Home and away ``(id, name)`` pairs of every calendar row, stacked; duplicates kept.

    ``keep`` names columns of the row to put before each pair.
    """
    both = F.array(
        F.struct(F.col("home_id").alias("id"), F.col("home_team").alias("name")),
        F.struct(F.col("away_id").alias("id"), F.col("away_team").alias("name")),
    )
    return calendar.select(*keep, F.inline(both))


def distinct_teams(team_rows: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` pairs, compared as exact text."""
    return team_rows.select("id", "name").distinct()


def new_teams(games: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Distinct team pairs of ``games`` whose id is not stored (compared on id only)."""
    return anti_join_ids(distinct_teams(union_teams(games)), stored_team_ids(stored_teams))


def one_per_game(games: DataFrame) -> DataFrame:
    """Games with a non-empty id, one row per id (the smallest when an id repeats).

    Output: ``game_id, home_id, away_id, competition_id, season, date, gameweek``.
    """
    keyed = games.where(F.col("id") != "")
    pick = F.min(F.struct("competition_id", "season", "gameweek", "date", "home_id", "away_id"))
    return (keyed.groupBy("id").agg(pick.alias("g"))
            .select(F.col("id").alias("game_id"), "g.home_id", "g.away_id",
                    "g.competition_id", "g.season", "g.date", "g.gameweek"))


# ---------------------------------------------------------------------------
# Match pages.


def game_match_pages(pages: DataFrame, game_ids: DataFrame, broadcast_ids: bool = False) -> DataFrame:
    """Newest saved page of ``/en/matches/{id}`` for each id in ``game_ids.game_id``.

    Pages of other games are dropped by a semi-join before the newest-row
    aggregation, so only the pages a load needs are shuffled and parsed. A
    semi-join can only build its hash table from the ids, so the pages are
    never the broadcast side. ``broadcast_ids`` forces a broadcast of the
    ids; pass it only when their count is known to fit (see ``ids_fit_broadcast``).
    Output: ``game_id, url, fetched_at, html, n_rows``.
    """
    matches = pages.where(P.url_path(F.col("url")).rlike(P.MATCH_PATH)) \
        .withColumn("game_id", P.match_game_id(F.col("url")))
    ids = game_ids.select("game_id")
    if broadcast_ids:
        ids = F.broadcast(ids)
    wanted = matches.join(ids, "game_id", "left_semi")
    newest = (wanted.groupBy("game_id", "url")
              .agg(F.max(F.struct("fetched_at", "html")).alias("newest"), F.count(F.lit(1)).alias("n_rows")))
    return newest.select("game_id", "url", "newest.fetched_at", "newest.html", "n_rows")


def has_scorebox(html: Column) -> Column:
    """True when the page (comments removed) holds a div with class token ``scorebox``."""
    return F.regexp_instr(M.strip_hidden(html), F.lit(MT._SCOREBOX_OPEN)) > 0


def match_page_lookup(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Each game with its newest match page: url, fetch time, row count and whether it is a real page."""
    per_game = one_per_game(games)
    found = game_match_pages(pages, per_game).select(
        "game_id", "url", "fetched_at", "n_rows", has_scorebox(F.col("html")).alias("is_page"))
    return (per_game.join(found, "game_id", "left")
            .select(F.col("game_id").alias("id"), "home_id", "away_id", "url", "fetched_at",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "is_page"))


_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def _size_in_bytes(text: str) -> int:
    """A Spark size setting ('10485760b', '64MB', '-1') in bytes."""
    match = re.fullmatch(r"\s*(-?[0-9]+)\s*([a-zA-Z]*)\s*", text)
    if match is None or match.group(2).lower() not in _SIZE_UNITS:
        raise ValueError(f"not a size: {text!r}")
    return int(match.group(1)) * _SIZE_UNITS[match.group(2).lower()]


def ids_fit_broadcast(spark, n_ids: int, bytes_per_id: int = 64) -> bool:
    """Whether ``n_ids`` game ids fit under the session's broadcast join threshold (off when negative)."""
    limit = _size_in_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))
    return limit >= 0 and n_ids * bytes_per_id <= limit


def game_facts(pages: DataFrame, games: DataFrame, broadcast_ids: bool = False) -> DataFrame:
    """One row per game (``one_per_game`` columns) with the parsed facts of its newest match page."""
    per_game = one_per_game(games)
    facts = MT.parse_match_pages(game_match_pages(pages, per_game, broadcast_ids)).select("game_id", "facts")
    return per_game.join(facts, "game_id", "left")


def report_sides_of(pages: DataFrame, games: DataFrame, accepted: bool | None = None) -> DataFrame:
    """Both sides of every game with report values, flags, reasons and ``game_ok``."""
    return MT.report_sides(game_facts(pages, games), accepted)


def game_reports(pages: DataFrame, games: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Two 53-column reports per game whose page gives complete reports, and the rejects.

    ``games`` are calendar rows; empty ids are skipped and each id is taken
    once. A game with equal team ids, no page, a missing section or a blank
    or unreadable needed cell is rejected whole. Returns
    ``(reports, rejects)`` with rejects as ``game_id, team_id, reason``.
    """
    facts = game_facts(pages, games)
    return reports_and_rejects(facts, strict)


def reports_and_rejects(facts: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Accepted reports and reject reasons from games joined with their page facts."""
    reports = MT.report_sides(facts, accepted=True)
    if strict:
        reports = MT.report_sides(facts, accepted=None).withColumn(
            "_check", F.when(F.col("game_ok"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit("match page rejected for game "), F.col("game_id"), F.lit(": "),
                F.array_join("reasons", ", ")))))
        reports = reports.select(*schemas.REPORT_COLUMNS, "_check").where(F.col("_check"))
    reports = reports.select(*schemas.REPORT_COLUMNS)
    rejects = (MT.report_sides(facts, accepted=False)
               .select("game_id", "team_id", F.explode("reasons").alias("reason")).distinct())
    return reports, rejects


# ---------------------------------------------------------------------------
# Summaries before writing.


def load_summary(games: DataFrame, teams: DataFrame, batch_size: int = 10) -> DataFrame:
    """One row: new games (duplicates counted), new teams and write batches."""
    n_games = games.agg(F.count(F.lit(1)).alias("n_games"))
    n_teams = teams.agg(F.count(F.lit(1)).alias("n_teams"))
    return n_games.crossJoin(n_teams).select(
        "n_games", "n_teams", F.ceil(F.col("n_games") / F.lit(batch_size)).cast("bigint").alias("n_batches"))


def assign_batches(games: DataFrame, pair_order: DataFrame, batch_size: int = 10) -> DataFrame:
    """Number games into consecutive batches of ``batch_size`` in request order.

    ``games`` carry ``competition_id, season, row_pos``; ``pair_order`` gives
    each pair's ``request_pos``. Positions are computed without a global
    sort: a window within each pair (one schedule table, a few hundred rows)
    plus an offset from the running total of the small per-pair counts.
    """
    ordered = games.join(pair_order.select("competition_id", "season", "request_pos"),
                         ["competition_id", "season"])
    counts = ordered.groupBy("competition_id", "season", "request_pos").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("request_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("competition_id", "season",
                            F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset"))
    within = Window.partitionBy("competition_id", "season").orderBy("row_pos", "id")
    position = F.col("offset") + F.row_number().over(within) - 1
    return (ordered.join(offsets, ["competition_id", "season"])
            .select("id", "competition_id", "season", "row_pos",
                    (F.floor(position / F.lit(batch_size)) + 1).cast("bigint").alias("batch")))


def null_check(calendar_rows: DataFrame, candidates: DataFrame, strict: bool = False) -> DataFrame:
    """Null cells per column of the uncapped calendar (per pair) and of the new-team candidates.

    ``calendar_rows`` carry ``competition_id, season`` and the eight fixture
    columns. A load must stop when any count is above zero; in strict mode reading the result fails then.
    """
    columns = ["gameweek", "date", "home_team", "score", "away_team", "id", "home_id", "away_id"]
    per_pair = calendar_rows.groupBy("competition_id", "season").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    calendar_part = per_pair.unpivot(["competition_id", "season"], columns, "column_name", "n_null")
    team_part = candidates.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ["id", "name"]]) \
        .select(F.lit(None).cast("bigint").alias("competition_id"), F.lit("teams").alias("season"), "id", "name") \
        .unpivot(["competition_id", "season"], ["id", "name"], "column_name", "n_null")
    counts = calendar_part.unionByName(team_part)
    if strict:
        counts = counts.withColumn("n_null", F.when(F.col("n_null") == 0, F.col("n_null")).otherwise(
            F.raise_error(F.concat(F.lit("null cells in column "), F.col("column_name"), F.lit(" of "), F.col("season")))))
    return counts


# ---------------------------------------------------------------------------
# The same results stated in SQL over the input tables, for checking.

VALIDATE_REQUESTS_SQL = r"""
WITH s AS (
  SELECT request_id, string_split(competition_ids, ',') AS comps, string_split(seasons, ',') AS seas, max_gameweek
  FROM load_requests),
c AS (
  SELECT *,
    coalesce(list_bool_and(list_transform(comps, lambda x: regexp_full_match(x, '\s*[+-]?[0-9]+\s*')
                                          AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL)), false) AS comps_ok,
    coalesce(list_bool_and(list_transform(seas, lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{4}'))), false) AS seas_ok,
    (max_gameweek IS NULL OR (regexp_full_match(max_gameweek, '\s*[+-]?[0-9]+\s*')
                              AND TRY_CAST(trim(max_gameweek) AS BIGINT) IS NOT NULL)) AS cap_ok
  FROM s),
e AS (
  SELECT *, CASE WHEN NOT comps_ok THEN 'competition_ids' WHEN NOT seas_ok THEN 'seasons'
                 WHEN NOT cap_ok THEN 'max_gameweek' END AS error FROM c)
SELECT request_id,
       CASE WHEN error IS NULL THEN list_transform(comps, lambda x: CAST(trim(x) AS BIGINT)) END AS competition_ids,
       CASE WHEN error IS NULL THEN seas END AS seasons,
       CASE WHEN error IS NULL THEN TRY_CAST(trim(max_gameweek) AS BIGINT) END AS max_gameweek,
       error
FROM e
"""

STORED_GAME_IDS_SQL = """
SELECT id FROM stored_games WHERE competition_id IN (9) AND season IN ('2023-2024')
"""

STORED_TEAM_IDS_SQL = """
SELECT id FROM stored_teams
"""
