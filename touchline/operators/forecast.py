"""Forecasts of games from goal rates: single fixtures, a backtest on past games, and the end of a season.

Both sides of a game score independent Poisson goals, whose means follow from the
rates of ``analytics.goal_rate_model``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.analytics import fit_goal_rates

PAIR = ["competition_id", "season"]


def result_chances(home_goals: float, away_goals: float) -> tuple[float, float, float]:
    """Chances that the first of two Poisson counts with these means is larger, equal and smaller."""
    largest = max(home_goals, away_goals)
    goals = np.arange(int(largest + 12 * np.sqrt(largest)) + 40)
    log_factorials = np.cumsum(np.log(np.maximum(goals, 1)))
    home, away = (np.exp(goals * np.log(max(mean, 1e-300)) - mean - log_factorials) for mean in (home_goals, away_goals))
    chances = home @ (np.cumsum(away) - away), home @ away, away @ (np.cumsum(home) - home)
    return tuple(float(c / sum(chances)) for c in chances)


def _chances(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for home, away in parts:
        rows = [(None, None, None) if np.isnan(h) or np.isnan(a) else result_chances(h, a)
                for h, a in zip(home.to_numpy(dtype=float), away.to_numpy(dtype=float), strict=True)]
        yield pd.DataFrame(rows, columns=["p_home", "p_draw", "p_away"], dtype=float)


def fixture_forecast(fixtures: DataFrame, rates: DataFrame) -> DataFrame:
    """Expected goals and chances of every fixture; null where a team has no rates in its competition and season."""
    home = rates.select(*PAIR, F.col("team_id").alias("home_id"), "mu", "home",
                        F.col("attack").alias("home_attack"), F.col("defence").alias("home_defence"))
    away = rates.select(*PAIR, F.col("team_id").alias("away_id"),
                        F.col("attack").alias("away_attack"), F.col("defence").alias("away_defence"))
    known = fixtures.join(home, [*PAIR, "home_id"], "left").join(away, [*PAIR, "away_id"], "left")
    home_goals = F.exp(F.col("mu") + F.col("home") + F.col("home_attack") - F.col("away_defence"))
    away_goals = F.exp(F.col("mu") + F.col("away_attack") - F.col("home_defence"))
    chances = F.pandas_udf(_chances, "p_home double, p_draw double, p_away double")
    return known.select(
        *PAIR, "home_id", "away_id", "gameweek", "date", "note", home_goals.alias("home_goals"), away_goals.alias("away_goals"),
    ).withColumn("chances", chances("home_goals", "away_goals")).select("*", "chances.*").drop("chances")


def _score_season(games: pd.DataFrame) -> pd.DataFrame:
    """Forecast each day's games from the days before, and score the forecasts."""
    index = {t: i for i, t in enumerate(sorted(set(games["home_id"]) | set(games["away_id"])))}
    days = games["date"].to_numpy(dtype="datetime64[D]")
    home, away = (games[c].map(index).to_numpy() for c in ("home_id", "away_id"))
    home_goals, away_goals = (games[c].to_numpy(dtype=float) for c in ("home_goals", "away_goals"))
    log_losses, briers = [], []
    for day in np.unique(days):
        past, today = days < day, days == day
        teams = np.unique(np.concatenate([home[past], away[past]]))
        today &= np.isin(home, teams) & np.isin(away, teams)
        if not today.any():
            continue
        place = np.zeros(len(index), dtype=np.int64)
        place[teams] = np.arange(len(teams))
        rates = fit_goal_rates(place[home[past]], place[away[past]], home_goals[past], away_goals[past], len(teams), unique=True)
        if rates is None:
            continue
        attack, defence, mu, at_home = rates
        for k in np.flatnonzero(today):
            h, a = place[home[k]], place[away[k]]
            chances = np.array(result_chances(np.exp(mu + at_home + attack[h] - defence[a]), np.exp(mu + attack[a] - defence[h])))
            result = 0 if home_goals[k] > away_goals[k] else 1 if home_goals[k] == away_goals[k] else 2
            log_losses.append(-np.log(chances[result]))
            briers.append(((chances - np.eye(3)[result]) ** 2).sum())
    n = len(briers)
    return pd.DataFrame({"competition_id": games["competition_id"].iloc[:1], "season": games["season"].iloc[:1], "n_games": len(games),
                         "n_forecast": n, "log_loss": np.mean(log_losses) if n else None, "brier": np.mean(briers) if n else None})


def forecast_backtest(results: DataFrame) -> DataFrame:
    """How well goal rates foretell results: mean log loss and Brier score per competition and season.

    Every game is forecast from games of earlier days only. Games whose teams have not
    both played before, or before which the rates have no single finite maximum, are not forecast.
    """
    games = results.select(*PAIR, "date", "home_id", "away_id", "home_goals", "away_goals")
    return games.groupBy(*PAIR).applyInPandas(
        _score_season, "competition_id bigint, season string, n_games bigint, n_forecast bigint, log_loss double, brier double")


def _simulator(runs: int):
    def simulate(games: pd.DataFrame) -> pd.DataFrame:
        scope = games["competition_id"].iloc[0], games["season"].iloc[0]
        games = games.sort_values(["home_id", "away_id", "date"])
        teams = sorted(set(games["home_id"]) | set(games["away_id"]))
        index, n = {t: i for i, t in enumerate(teams)}, len(teams)
        random = np.random.default_rng(zlib.crc32(f"{scope[0]}/{scope[1]}".encode()))
        points, margin, scored = (np.zeros((n, runs), dtype=np.int64) for _ in range(3))
        played, so_far, expected = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n)
        columns = ["home_id", "away_id", "home_goals", "away_goals", "played", "p_home", "p_draw", "p_away"]
        for home_id, away_id, home_mean, away_mean, done, *chances in games[columns].itertuples(index=False):
            h, a = index[home_id], index[away_id]
            home = np.full(runs, int(home_mean)) if done else random.poisson(home_mean, runs)
            away = np.full(runs, int(away_mean)) if done else random.poisson(away_mean, runs)
            for team, own, other, win in ((h, home, away, 0), (a, away, home, 2)):
                gained = 3 * (own > other) + (own == other)
                points[team] += gained
                margin[team] += own - other
                scored[team] += own
                if done:
                    played[team] += 1
                    so_far[team] += gained[0]
                expected[team] += gained[0] if done else 3 * chances[win] + chances[1]
        first = np.ones((n, runs), dtype=bool)
        for order in (points, margin, scored):
            first &= order == np.where(first, order, np.iinfo(np.int64).min).max(axis=0)
        return pd.DataFrame({"competition_id": scope[0], "season": scope[1], "team_id": teams, "played": played,
                             "points": so_far, "expected_points": expected, "p_first": first.mean(axis=1)})
    return simulate


def season_simulation(calendar: DataFrame, rejects: DataFrame, forecasts: DataFrame, runs: int = 20_000) -> DataFrame:
    """Expected final points of every team of an unfinished season, and its chance to finish first.

    The remaining games are drawn ``runs`` times, with a seed made of competition and season,
    so the chance is within 0.015 of the exact one and reruns agree. Teams are ranked as in the league
    table, and all that share the first rank count. Seasons with a fixture that has no
    forecast, or with an unusable schedule, are left out. One season is one group: a few hundred games.
    """
    complete = forecasts.groupBy(*PAIR).agg(F.count_if(F.col("p_home").isNull()).alias("unknown")).where("unknown = 0")
    pairs = complete.select(*PAIR).join(rejects.select(*PAIR), PAIR, "left_anti")
    goals = [F.regexp_extract("score", r"^\s*([0-9]+)\s*–\s*([0-9]+)\s*$", k).try_cast("double") for k in (1, 2)]
    none = F.lit(None).cast("double")
    results = (calendar.select(*PAIR, "home_id", "away_id", "date", goals[0].alias("home_goals"), goals[1].alias("away_goals"))
               .where(F.col("home_goals").isNotNull()).groupBy(*PAIR, "home_id", "away_id")
               .agg(F.min(F.struct("date", "home_goals", "away_goals")).alias("game"))
               .select(*PAIR, "home_id", "away_id", "game.*", F.lit(True).alias("played"),
                       none.alias("p_home"), none.alias("p_draw"), none.alias("p_away")))
    remaining = forecasts.select(*PAIR, "home_id", "away_id", "date", "home_goals", "away_goals", F.lit(False).alias("played"),
                                 "p_home", "p_draw", "p_away")
    return (results.union(remaining).join(pairs, PAIR, "left_semi").groupBy(*PAIR).applyInPandas(
        _simulator(runs), "competition_id bigint, season string, team_id string, played bigint, points bigint, "
                          "expected_points double, p_first double"))
