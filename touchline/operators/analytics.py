"""Football analytics over the stored games and reports.

Standings, form, head-to-head records, home advantage and team season
totals are grouped aggregates and windows partitioned by competition,
season and team, so no partition holds more than one team's season.
Rating models that need an ordered replay or a small solve per season run
as grouped pandas functions over compact result rows (a few numbers per
game), one group per competition or per competition and season.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import warehouse as WH


def _team_games(results: DataFrame) -> DataFrame:
    """Each game result seen from both teams: goals and xG for and against, points."""
    both = F.array(
        F.struct(F.col("home_id").alias("team_id"), F.lit("home").alias("location"),
                 F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
                 F.col("home_xg").alias("xg_for"), F.col("away_xg").alias("xg_against")),
        F.struct(F.col("away_id").alias("team_id"), F.lit("away").alias("location"),
                 F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
                 F.col("away_xg").alias("xg_for"), F.col("home_xg").alias("xg_against")),
    )
    sides = results.select("game_id", "competition_id", "season", "date", F.inline(both))
    points = (F.when(F.col("goals_for") > F.col("goals_against"), 3)
              .when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0))
    return sides.withColumn("points", points.cast("bigint"))


def league_table(results: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Standings per competition and season, ranked by points, goal difference, goals scored."""
    games = _team_games(results)
    table = games.groupBy("competition_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("points") == 0).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("points").alias("points"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    names = stored_teams.groupBy("id").agg(F.min("name").alias("name"))
    ranked = table.withColumn("rank", F.rank().over(order).cast("bigint"))
    return (ranked.join(names, ranked["team_id"] == names["id"], "left")
            .select("competition_id", "season", "team_id", "name", "played", "won", "drawn", "lost",
                    "goals_for", "goals_against", "goal_diff", "points", "rank"))


def team_form(results: DataFrame, window: int = 5) -> DataFrame:
    """Each team's form before every game: its previous ``window`` games of the same competition and season."""
    games = _team_games(results)
    before = (Window.partitionBy("team_id", "competition_id", "season")
              .orderBy("date", "game_id").rowsBetween(-window, -1))
    n = F.count(F.lit(1)).over(before)
    return games.select(
        "game_id", "team_id", "location",
        n.cast("bigint").alias("form_games"),
        F.coalesce(F.sum("points").over(before), F.lit(0)).cast("bigint").alias("form_points"),
        F.coalesce(F.sum("goals_for").over(before), F.lit(0)).cast("bigint").alias("form_goals_for"),
        F.coalesce(F.sum("goals_against").over(before), F.lit(0)).cast("bigint").alias("form_goals_against"),
        F.avg("xg_for").over(before).alias("form_xg_for"),
        F.avg("xg_against").over(before).alias("form_xg_against"),
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, from the smaller id's point of view."""
    a_home = F.col("home_id") <= F.col("away_id")
    a_goals = F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = results.select(
        F.least("home_id", "away_id").alias("team_a"), F.greatest("home_id", "away_id").alias("team_b"),
        a_goals.alias("a_goals"), b_goals.alias("b_goals"), "date")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("a_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.count_if(F.col("a_goals") < F.col("b_goals")).alias("b_wins"),
        F.sum("a_goals").alias("a_goals"),
        F.sum("b_goals").alias("b_goals"),
        F.max("date").alias("last_date"),
    )


def home_advantage(results: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins, and mean goals and xG by side, per competition and season."""
    games = F.count(F.lit(1))
    return results.groupBy("competition_id", "season").agg(
        games.alias("games"),
        (F.count_if(F.col("result") == "H") / games).alias("home_win_share"),
        (F.count_if(F.col("result") == "D") / games).alias("draw_share"),
        (F.count_if(F.col("result") == "A") / games).alias("away_win_share"),
        F.avg("home_goals").alias("mean_home_goals"),
        F.avg("away_goals").alias("mean_away_goals"),
        F.avg("home_xg").alias("mean_home_xg"),
        F.avg("away_xg").alias("mean_away_xg"),
    )


def xg_overperformance(results: DataFrame) -> DataFrame:
    """Goals against expected goals per team and season, for and against."""
    games = _team_games(results)
    out = games.groupBy("competition_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("goals_for").alias("goals"),
        F.sum("xg_for").alias("xg"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("xg_against").alias("xg_against"),
    )
    return out.select("*", (F.col("goals") - F.col("xg")).alias("finishing"),
                      (F.col("xg_against") - F.col("goals_against")).alias("keeping"))


def team_season_totals(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Season totals of every report statistic per team, competition and season."""
    reports = WH.scoped_reports(stored_games, stored_reports)
    return reports.groupBy("competition_id", "season", "team_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.avg("possession").alias("avg_possession"),
        *[F.sum(c).cast(schemas.REPORTS[c].dataType).alias(f"sum_{c}") for c in schemas.REPORT_MEASURES],
    )


def discipline_table(stored_games: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Fouls and cards per team and season, in total and per game."""
    reports = WH.scoped_reports(stored_games, stored_reports)
    out = reports.groupBy("competition_id", "season", "team_id").agg(
        F.count_distinct("game_id").alias("games"),
        *[F.sum(c).alias(c) for c in
          ["fouls", "fouled", "cards_yellow", "cards_red", "cards_yellow_red", "pens_conceded"]],
    )
    cards = F.col("cards_yellow") + F.col("cards_red") + F.col("cards_yellow_red")
    return out.select("*", (F.col("fouls") / F.col("games")).alias("fouls_per_game"),
                      (cards / F.col("games")).alias("cards_per_game"))


def approx_stat_quantiles(stored_games: DataFrame, stored_reports: DataFrame,
                          stats: tuple[str, ...] = ("xg", "shots", "possession")) -> DataFrame:
    """Approximate median and 90th percentile of report statistics per competition and season.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so no group's values are gathered in one place.
    """
    reports = WH.scoped_reports(stored_games, stored_reports)
    long = reports.select(
        "competition_id", "season",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                           for s in stats])))
    q = F.percentile_approx("value", [0.5, 0.9], 10000)
    return (long.groupBy("competition_id", "season", "stat")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("competition_id", "season", "stat", "n",
                    F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")))


def approx_daily_urls(scanned_pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct URLs saved per day and page kind (HyperLogLog++)."""
    return (scanned_pages.groupBy(F.to_date("fetched_at").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("url", rsd).cast("bigint").alias("n_urls")))


# ---------------------------------------------------------------------------
# Rating models.

_ELO_SCHEMA = "competition_id bigint, team_id string, rating double, games bigint, last_date date"

# The grouped functions below are built inside factories so that Spark ships
# them to the Python workers by value; they use only numpy and pandas.


def _elo_replay(k: float, start: float):
    def replay(games: pd.DataFrame) -> pd.DataFrame:
        games = games.sort_values(["date", "game_id"], kind="mergesort")
        rating: dict = {}
        played: dict = {}
        last: dict = {}
        for h, a, hg, ag, day in zip(games["home_id"], games["away_id"], games["home_goals"],
                                     games["away_goals"], games["date"]):
            rh, ra = rating.get(h, start), rating.get(a, start)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
            rating[h] = rh + k * (score - expected)
            rating[a] = ra - k * (score - expected)
            for t in (h, a):
                played[t] = played.get(t, 0) + 1
                last[t] = day
        teams = sorted(rating)
        return pd.DataFrame({
            "competition_id": games["competition_id"].iloc[0] if len(games) else None,
            "team_id": teams,
            "rating": [rating[t] for t in teams],
            "games": [played[t] for t in teams],
            "last_date": [last[t] for t in teams],
        })
    return replay


def elo_ratings(results: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Elo ratings replayed in date order within each competition, across seasons.

    Elo is sequential by definition, so each competition's compact result
    rows (ids, goals, date) are replayed in one grouped pandas function.
    """
    slim = results.select("competition_id", "game_id", "date", "home_id", "away_id", "home_goals", "away_goals")
    return slim.groupBy("competition_id").applyInPandas(_elo_replay(k, start), _ELO_SCHEMA)


_MASSEY_SCHEMA = "competition_id bigint, season string, team_id string, rating double, home_term double"


def _massey_solver():
    def solve(games: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(set(games["home_id"]) | set(games["away_id"]))
        index = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        x = np.zeros((len(games), n + 1))
        rows = np.arange(len(games))
        x[rows, games["home_id"].map(index).to_numpy()] += 1.0
        x[rows, games["away_id"].map(index).to_numpy()] -= 1.0
        x[:, n] = 1.0
        y = (games["home_goals"] - games["away_goals"]).to_numpy(dtype=float)
        solution = np.linalg.pinv(x) @ y
        return pd.DataFrame({
            "competition_id": games["competition_id"].iloc[0],
            "season": games["season"].iloc[0],
            "team_id": teams,
            "rating": solution[:n],
            "home_term": solution[n],
        })
    return solve


def massey_ratings(results: DataFrame) -> DataFrame:
    """Least-squares strengths from goal margins with a home term, per competition and season.

    The minimum-norm least-squares solution makes the ratings of every
    connected group of teams sum to zero.
    """
    slim = results.select("competition_id", "season", "home_id", "away_id", "home_goals", "away_goals")
    return slim.groupBy("competition_id", "season").applyInPandas(_massey_solver(), _MASSEY_SCHEMA)


_POISSON_SCHEMA = ("competition_id bigint, season string, team_id string, attack double, defence double, "
                   "mu double, home double")


def _has_finite_maximum(home: np.ndarray, away: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, n: int) -> bool:
    """Whether the Poisson likelihood of the goal rates has its maximum at finite parameters.

    It has none if the parameters can move forever in a direction that lowers the
    rate of some goalless sides and leaves the rate of all that scored as it is. Along it,
    attack minus defence plus the side's own term is at most 0, and 0 where goals were scored.
    Up to scale the home side's term is 0, 1 or -1, which leaves bounds on differences of two
    values each: they can be met if no cycle of bounds is negative, and a bound has room if it
    does not close a cycle of length 0.
    """
    attack, defence = np.concatenate([home, away]), n + np.concatenate([away, home])
    scored = np.concatenate([home_goals, away_goals]) > 0
    at_home = np.arange(len(attack)) < len(home)
    for term in (0.0, 1.0, -1.0):
        bound = np.where(at_home, -term, 0.0)
        least = np.full((2 * n, 2 * n), np.inf)
        np.fill_diagonal(least, 0.0)
        np.minimum.at(least, (defence, attack), bound)
        np.minimum.at(least, (attack[scored], defence[scored]), -bound[scored])
        for k in range(2 * n):
            np.minimum(least, least[:, k, None] + least[k], out=least)
        if (np.diag(least) >= 0).all() and (least[attack, defence] + bound > 0).any():
            return False
    return True


def _log_likelihood(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> float:
    return float(y @ (x @ beta) - np.exp(np.minimum(x @ beta, 700)).sum())


def fit_goal_rates(home: np.ndarray, away: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, n: int,
                   unique: bool = False, max_iter: int = 200) -> tuple[np.ndarray, np.ndarray, float, float] | None:
    """Attack and defence of ``n`` teams, base and home rate; None if the maximum is not finite.

    ``home`` and ``away`` number the teams of each game. With ``unique``, also None if
    several parameters reach the maximum, as for groups of teams that never met.
    """
    # Sum-to-zero coding: every team but the last has its own column, the last is minus their sum.
    games = len(home)
    code = np.vstack([np.eye(n - 1), -np.ones((1, n - 1))])
    ones, zeros = np.ones((games, 1)), np.zeros((games, 1))
    x = np.vstack([np.hstack([ones, ones, code[home], -code[away]]), np.hstack([ones, zeros, code[away], -code[home]])])
    y = np.concatenate([home_goals, away_goals])
    if unique and np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    if not _has_finite_maximum(home, away, home_goals, away_goals, n):
        return None
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(max_iter):
        rate = np.exp(x @ beta)
        step = np.linalg.lstsq(x.T @ (x * rate[:, None]), x.T @ (y - rate), rcond=None)[0]
        if np.max(np.abs(step)) < 1e-9 * max(1.0, np.max(np.abs(beta))):
            attack, defence = beta[2:n + 1], beta[n + 1:]
            return np.append(attack, -attack.sum()), np.append(defence, -defence.sum()), beta[0], beta[1]
        before = _log_likelihood(x, y, beta)
        while _log_likelihood(x, y, beta + step) < before - 1e-9 * abs(before):
            step = step / 2
        beta = beta + step
    raise ArithmeticError("the goal rates did not converge")


def _season_goal_rates(games: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(games["home_id"]) | set(games["away_id"]))
    index = {t: i for i, t in enumerate(teams)}
    scope = games["competition_id"].iloc[0], games["season"].iloc[0]
    try:
        rates = fit_goal_rates(
            games["home_id"].map(index).to_numpy(), games["away_id"].map(index).to_numpy(),
            games["home_goals"].to_numpy(dtype=float), games["away_goals"].to_numpy(dtype=float), len(teams))
    except ArithmeticError as error:
        raise ArithmeticError(f"competition {scope[0]}, season {scope[1]}: {error}") from error
    attack, defence, mu, home = rates or (None, None, None, None)
    return pd.DataFrame({"competition_id": scope[0], "season": scope[1], "team_id": teams}).assign(
        attack=attack, defence=defence, mu=mu, home=home)


def goal_rate_model(results: DataFrame) -> DataFrame:
    """Poisson attack, defence, base and home rates per competition and season, by maximum likelihood.

    Newton steps on the log-likelihood with sum-to-zero attack and defence.
    A season whose maximum is not finite (a team that never scored or never
    conceded, for one) gets null parameters; one whose fit does not converge
    fails the job and is named.
    """
    slim = results.select("competition_id", "season", "home_id", "away_id", "home_goals", "away_goals")
    return slim.groupBy("competition_id", "season").applyInPandas(_season_goal_rates, _POISSON_SCHEMA)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the input tables, for checking.

_TEAM_GAMES_SQL = f"""
WITH res AS ({WH.GAME_RESULTS_SQL}),
tg AS (
  SELECT game_id, competition_id, season, date, home_id AS team_id, 'home' AS location,
         home_goals AS goals_for, away_goals AS goals_against, home_xg AS xg_for, away_xg AS xg_against FROM res
  UNION ALL
  SELECT game_id, competition_id, season, date, away_id, 'away', away_goals, home_goals, away_xg, home_xg FROM res)
SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
FROM tg
"""

LEAGUE_TABLE_SQL = f"""
WITH tg AS ({_TEAM_GAMES_SQL}),
t AS (SELECT competition_id, season, team_id, count(*) AS played,
             count(*) FILTER (WHERE points = 3) AS won, count(*) FILTER (WHERE points = 1) AS drawn,
             count(*) FILTER (WHERE points = 0) AS lost, sum(goals_for) AS goals_for,
             sum(goals_against) AS goals_against, sum(points) AS points
      FROM tg GROUP BY ALL),
names AS (SELECT id, min(name) AS name FROM stored_teams GROUP BY id)
SELECT competition_id, season, team_id, names.name, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, points,
       rank() OVER (PARTITION BY competition_id, season
                    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS rank
FROM t LEFT JOIN names ON t.team_id = names.id
"""

TEAM_FORM_SQL = f"""
WITH tg AS ({_TEAM_GAMES_SQL})
SELECT game_id, team_id, location,
  count(*) OVER w AS form_games,
  coalesce(sum(points) OVER w, 0) AS form_points,
  coalesce(sum(goals_for) OVER w, 0) AS form_goals_for,
  coalesce(sum(goals_against) OVER w, 0) AS form_goals_against,
  avg(xg_for) OVER w AS form_xg_for,
  avg(xg_against) OVER w AS form_xg_against
FROM tg
WINDOW w AS (PARTITION BY team_id, competition_id, season ORDER BY date, game_id
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

HEAD_TO_HEAD_SQL = f"""
WITH res AS ({WH.GAME_RESULTS_SQL}),
p AS (SELECT least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b,
             CASE WHEN home_id <= away_id THEN home_goals ELSE away_goals END AS a_goals,
             CASE WHEN home_id <= away_id THEN away_goals ELSE home_goals END AS b_goals, date FROM res)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_goals > b_goals) AS a_wins,
       count(*) FILTER (WHERE a_goals = b_goals) AS draws, count(*) FILTER (WHERE a_goals < b_goals) AS b_wins,
       sum(a_goals) AS a_goals, sum(b_goals) AS b_goals, max(date) AS last_date
FROM p GROUP BY team_a, team_b
"""

HOME_ADVANTAGE_SQL = f"""
WITH res AS ({WH.GAME_RESULTS_SQL})
SELECT competition_id, season, count(*) AS games,
       count(*) FILTER (WHERE result = 'H') / count(*) AS home_win_share,
       count(*) FILTER (WHERE result = 'D') / count(*) AS draw_share,
       count(*) FILTER (WHERE result = 'A') / count(*) AS away_win_share,
       avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals,
       avg(home_xg) AS mean_home_xg, avg(away_xg) AS mean_away_xg
FROM res GROUP BY competition_id, season
"""

XG_OVERPERFORMANCE_SQL = f"""
WITH tg AS ({_TEAM_GAMES_SQL})
SELECT competition_id, season, team_id, count(*) AS games, sum(goals_for) AS goals, sum(xg_for) AS xg,
       sum(goals_against) AS goals_against, sum(xg_against) AS xg_against,
       sum(goals_for) - sum(xg_for) AS finishing, sum(xg_against) - sum(goals_against) AS keeping
FROM tg GROUP BY competition_id, season, team_id
"""

TEAM_SEASON_TOTALS_SQL = f"""
WITH r AS ({WH.SCOPED_REPORTS_SQL})
SELECT competition_id, season, team_id, count(DISTINCT game_id) AS games, avg(possession) AS avg_possession,
       {", ".join(f"sum({c}) AS sum_{c}" for c in schemas.REPORT_MEASURES)}
FROM r GROUP BY competition_id, season, team_id
"""

DISCIPLINE_TABLE_SQL = f"""
WITH r AS ({WH.SCOPED_REPORTS_SQL})
SELECT competition_id, season, team_id, count(DISTINCT game_id) AS games, sum(fouls) AS fouls,
       sum(fouled) AS fouled, sum(cards_yellow) AS cards_yellow, sum(cards_red) AS cards_red,
       sum(cards_yellow_red) AS cards_yellow_red, sum(pens_conceded) AS pens_conceded,
       sum(fouls) / count(DISTINCT game_id) AS fouls_per_game,
       (sum(cards_yellow) + sum(cards_red) + sum(cards_yellow_red)) / count(DISTINCT game_id) AS cards_per_game
FROM r GROUP BY competition_id, season, team_id
"""
