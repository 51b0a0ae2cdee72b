"""Checks and compaction of the stored tables.

The stored tables are plain appends, so they carry exact duplicates, games
whose id was never read (``''``), and reports orphaned by a crash between
two writes. These jobs find and set aside such rows. Rows with an empty game
id are filtered out before any shuffle on the game id, so the many rows
sharing ``''`` never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas


def dedupe_stored_games(stored_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct games with a non-empty id, and a one-row count of rows with id ''."""
    kept = stored_games.where(F.col("id") != "").distinct().select(*schemas.GAME_COLUMNS)
    empty = stored_games.agg(F.count_if(F.col("id") == "").cast("bigint").alias("n_empty_id"))
    return kept, empty


def dedupe_stored_reports(stored_reports: DataFrame) -> DataFrame:
    """Distinct reports of identified games, in warehouse column order."""
    return stored_reports.where(F.col("game_id") != "").distinct().select(*schemas.REPORT_COLUMNS)


def game_scopes(stored_games: DataFrame) -> DataFrame:
    """One row per non-empty stored id with the smallest ``(competition_id, season, date, gameweek)``."""
    pick = F.min(F.struct("competition_id", "season", "date", "gameweek")).alias("g")
    return (stored_games.where(F.col("id") != "").groupBy("id").agg(pick)
            .select(F.col("id").alias("game_id"), "g.competition_id", "g.season", "g.date", "g.gameweek"))


def team_name_conflicts(stored_teams: DataFrame) -> DataFrame:
    """Team ids stored under more than one name, with the names in binary order."""
    grouped = stored_teams.groupBy("id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return (grouped.where(F.size("names") >= 2)
            .select("id", "names", F.size("names").cast("bigint").alias("n_names"),
                    F.get("names", 0).alias("stored_name")))


def games_missing_reports(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Stored games without both a home and an away report."""
    games = game_scopes(stored_games).select(F.col("game_id").alias("id"), "competition_id", "season")
    sides = (stored_reports.where(F.col("game_id") != "")
             .where(F.col("location").isin("home", "away"))
             .groupBy("game_id").agg(F.count_distinct("location").alias("n_reports")))
    joined = games.join(sides, games["id"] == sides["game_id"], "left")
    return (joined.select("id", "competition_id", "season",
                          F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"))
            .where(F.col("n_reports") < 2))


def reports_missing_teams(stored_reports: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Team ids of stored reports absent from the team dimension, with their report counts."""
    counts = stored_reports.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_reports"))
    teams = stored_teams.select(F.col("id").alias("team_id")).distinct()
    return counts.join(teams, "team_id", "left_anti").select("team_id", "n_reports")


def _distinct_reports(stored_reports: DataFrame) -> DataFrame:
    """Distinct identified reports, hash-partitioned by game id.

    Partitioning by ``game_id`` first lets the de-duplication and any later
    aggregation by game reuse one shuffle.
    """
    return stored_reports.where(F.col("game_id") != "").repartition("game_id").distinct()


def report_invariants(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Per stored game: one home and one away report, mirrored goals, possession summing to one."""
    games = stored_games.where(F.col("id") != "").select(F.col("id").alias("game_id")).distinct()
    reports = _distinct_reports(stored_reports)
    home = F.col("location") == "home"
    away = F.col("location") == "away"
    per_game = reports.groupBy("game_id").agg(
        F.count_if(home).alias("n_home"),
        F.count_if(away).alias("n_away"),
        F.max(F.when(home, F.struct("goals", "goals_against", "possession"))).alias("h"),
        F.max(F.when(away, F.struct("goals", "goals_against", "possession"))).alias("a"),
        F.bool_and(F.col("id").eqNullSafe(F.concat("game_id", F.lit("_"), "team_id"))).alias("id_ok"),
    )
    joined = games.join(per_game, "game_id", "left")
    single = (F.col("n_home") == 1) & (F.col("n_away") == 1)
    mirror = single & (F.col("h.goals") == F.col("a.goals_against")) & (F.col("a.goals") == F.col("h.goals_against"))
    possession = F.when(single, F.col("h.possession") + F.col("a.possession"))
    out = joined.select(
        "game_id",
        F.coalesce("n_home", F.lit(0)).cast("bigint").alias("n_home"),
        F.coalesce("n_away", F.lit(0)).cast("bigint").alias("n_away"),
        F.coalesce(mirror, F.lit(False)).alias("goals_mirror"),
        possession.alias("possession_sum"),
        F.coalesce("id_ok", F.lit(True)).alias("id_ok"),
    )
    ok = ((F.col("n_home") == 1) & (F.col("n_away") == 1) & F.col("goals_mirror") & F.col("id_ok")
          & F.coalesce(F.abs(F.col("possession_sum") - 1.0) <= 1e-9, F.lit(False)))
    return out.withColumn("ok", ok)


def game_results(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """One row per stored game with exactly one home and one away report: teams, score, xG, result."""
    scopes = game_scopes(stored_games)
    reports = _distinct_reports(stored_reports)
    home = F.col("location") == "home"
    away = F.col("location") == "away"
    per_game = reports.groupBy("game_id").agg(
        F.count_if(home).alias("n_home"),
        F.count_if(away).alias("n_away"),
        F.max(F.when(home, F.struct("team_id", "goals", "xg"))).alias("h"),
        F.max(F.when(away, F.struct("team_id", "goals", "xg"))).alias("a"),
    ).where((F.col("n_home") == 1) & (F.col("n_away") == 1))
    out = scopes.join(per_game, "game_id")
    result = (F.when(F.col("h.goals") > F.col("a.goals"), F.lit("H"))
              .when(F.col("h.goals") == F.col("a.goals"), F.lit("D")).otherwise(F.lit("A")))
    return out.select(
        "game_id", "competition_id", "season", "date", "gameweek",
        F.col("h.team_id").alias("home_id"), F.col("a.team_id").alias("away_id"),
        F.col("h.goals").alias("home_goals"), F.col("a.goals").alias("away_goals"),
        F.col("h.xg").alias("home_xg"), F.col("a.xg").alias("away_xg"),
        result.alias("result"),
    )


def scoped_reports(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Distinct identified reports with the competition and season of their stored game."""
    scopes = game_scopes(stored_games).select("game_id", "competition_id", "season")
    return _distinct_reports(stored_reports).join(scopes, "game_id")


# ---------------------------------------------------------------------------
# The same results stated in SQL over the input tables, for checking.

DEDUPE_STORED_GAMES_SQL = """
SELECT DISTINCT id, competition_id, date, season, gameweek FROM stored_games WHERE id <> ''
"""

DEDUPE_STORED_REPORTS_SQL = f"""
SELECT DISTINCT {", ".join(schemas.REPORT_COLUMNS)} FROM stored_reports WHERE game_id <> ''
"""

TEAM_NAME_CONFLICTS_SQL = """
SELECT id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS n_names, min(name) AS stored_name
FROM stored_teams GROUP BY id HAVING count(DISTINCT name) >= 2
"""

_GAME_SCOPES_SQL = """
SELECT id AS game_id, arg_min(competition_id, (competition_id, season, date, gameweek)) AS competition_id,
       arg_min(season, (competition_id, season, date, gameweek)) AS season,
       arg_min(date, (competition_id, season, date, gameweek)) AS date,
       arg_min(gameweek, (competition_id, season, date, gameweek)) AS gameweek
FROM stored_games WHERE id <> '' GROUP BY id
"""

GAMES_MISSING_REPORTS_SQL = f"""
WITH g AS ({_GAME_SCOPES_SQL}),
r AS (SELECT game_id, count(DISTINCT location) AS n FROM stored_reports
      WHERE game_id <> '' AND location IN ('home', 'away') GROUP BY game_id)
SELECT g.game_id AS id, g.competition_id, g.season, coalesce(r.n, 0) AS n_reports
FROM g LEFT JOIN r ON g.game_id = r.game_id WHERE coalesce(r.n, 0) < 2
"""

REPORTS_MISSING_TEAMS_SQL = """
SELECT team_id, count(*) AS n_reports FROM stored_reports
WHERE team_id NOT IN (SELECT id FROM stored_teams WHERE id IS NOT NULL) GROUP BY team_id
"""

REPORT_INVARIANTS_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(schemas.REPORT_COLUMNS)} FROM stored_reports WHERE game_id <> ''),
per AS (
  SELECT game_id,
         count(*) FILTER (WHERE location = 'home') AS n_home,
         count(*) FILTER (WHERE location = 'away') AS n_away,
         max(goals) FILTER (WHERE location = 'home') AS hg, max(goals_against) FILTER (WHERE location = 'home') AS hga,
         max(goals) FILTER (WHERE location = 'away') AS ag, max(goals_against) FILTER (WHERE location = 'away') AS aga,
         max(possession) FILTER (WHERE location = 'home') AS hp, max(possession) FILTER (WHERE location = 'away') AS ap,
         bool_and(id IS NOT DISTINCT FROM game_id || '_' || team_id) AS id_ok
  FROM r GROUP BY game_id),
g AS (SELECT DISTINCT id AS game_id FROM stored_games WHERE id <> ''),
j AS (
  SELECT g.game_id, coalesce(n_home, 0) AS n_home, coalesce(n_away, 0) AS n_away,
         coalesce(n_home = 1 AND n_away = 1 AND hg = aga AND ag = hga, false) AS goals_mirror,
         CASE WHEN n_home = 1 AND n_away = 1 THEN hp + ap END AS possession_sum,
         coalesce(id_ok, true) AS id_ok
  FROM g LEFT JOIN per ON g.game_id = per.game_id)
SELECT *, (n_home = 1 AND n_away = 1 AND goals_mirror AND id_ok
           AND coalesce(abs(possession_sum - 1.0) <= 1e-9, false)) AS ok FROM j
"""

GAME_RESULTS_SQL = f"""
WITH g AS ({_GAME_SCOPES_SQL}),
r AS (SELECT DISTINCT {", ".join(schemas.REPORT_COLUMNS)} FROM stored_reports WHERE game_id <> ''),
per AS (
  SELECT game_id,
         count(*) FILTER (WHERE location = 'home') AS n_home, count(*) FILTER (WHERE location = 'away') AS n_away,
         max(team_id) FILTER (WHERE location = 'home') AS home_id, max(team_id) FILTER (WHERE location = 'away') AS away_id,
         max(goals) FILTER (WHERE location = 'home') AS home_goals, max(goals) FILTER (WHERE location = 'away') AS away_goals,
         max(xg) FILTER (WHERE location = 'home') AS home_xg, max(xg) FILTER (WHERE location = 'away') AS away_xg
  FROM r GROUP BY game_id)
SELECT g.game_id, competition_id, season, date, gameweek, home_id, away_id, home_goals, away_goals, home_xg, away_xg,
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS result
FROM g JOIN per ON g.game_id = per.game_id WHERE n_home = 1 AND n_away = 1
"""

SCOPED_REPORTS_SQL = f"""
SELECT r.*, g.competition_id, g.season
FROM (SELECT DISTINCT {", ".join(schemas.REPORT_COLUMNS)} FROM stored_reports WHERE game_id <> '') r
JOIN ({_GAME_SCOPES_SQL}) g ON r.game_id = g.game_id
"""
