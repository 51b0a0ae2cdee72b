"""A classifier of match results from pre-match form, trained and scored with Spark ML.

Features are each side's form before the game (points, goals and xG over
its previous five games of the season) and the Elo ratings of both teams
before kick-off. Games before a date cut-off train a multinomial logistic
regression; later games are scored. Features and scoring run distributed;
only the model's coefficients live on the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import analytics as A

_RESULTS = ["H", "D", "A"]
_FORM = ["form_games", "form_points", "form_goals_for", "form_goals_against", "form_xg_for", "form_xg_against"]
_PREGAME_SCHEMA = "game_id string, home_elo double, away_elo double"


def _pregame_elo(k: float = 20.0, start: float = 1500.0):
    def replay(games: pd.DataFrame) -> pd.DataFrame:
        games = games.sort_values(["date", "game_id"], kind="mergesort")
        rating: dict = {}
        out = []
        for gid, h, a, hg, ag in zip(games["game_id"], games["home_id"], games["away_id"],
                                     games["home_goals"], games["away_goals"]):
            rh, ra = rating.get(h, start), rating.get(a, start)
            out.append((gid, rh, ra))
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
            rating[h] = rh + k * (score - expected)
            rating[a] = ra - k * (score - expected)
        return pd.DataFrame(out, columns=["game_id", "home_elo", "away_elo"])
    return replay


def match_features(results: DataFrame) -> DataFrame:
    """One row per game: result, both sides' form before the game and pre-game Elo ratings."""
    form = A.team_form(results)
    home = form.where(F.col("location") == "home").select(
        "game_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(f"home_{c}") for c in _FORM])
    away = form.where(F.col("location") == "away").select(
        "game_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(f"away_{c}") for c in _FORM])
    slim = results.select("competition_id", "game_id", "date", "home_id", "away_id", "home_goals", "away_goals")
    elo = slim.groupBy("competition_id").applyInPandas(_pregame_elo(), _PREGAME_SCHEMA)
    return (results.select("game_id", "competition_id", "season", "date", "result")
            .join(home, "game_id").join(away, "game_id").join(elo, "game_id")
            .withColumn("elo_diff", F.col("home_elo") - F.col("away_elo")))


def result_model(results: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Train on the earliest ``train_share`` of games by date and predict home win, draw or away win.

    Output: one row per game with its ``split`` ('train' or 'test'), the
    actual and predicted result and the three class probabilities.
    """
    features = match_features(results).withColumn("day", F.datediff(F.col("date"), F.lit("1970-01-01")))
    quantiles = features.approxQuantile("day", [train_share], 0.001)
    cutoff = quantiles[0] if quantiles else 0
    features = features.withColumn("split", F.when(F.col("day") < cutoff, "train").otherwise("test"))
    inputs = [f"home_{c}" for c in _FORM] + [f"away_{c}" for c in _FORM] + ["elo_diff"]
    label = StringIndexerModel.from_labels(_RESULTS, inputCol="result", outputCol="label")
    pipeline = Pipeline(stages=[
        label,
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=100),
    ])
    train = features.where(F.col("split") == "train")
    model = pipeline.fit(train if train.take(1) else features)
    scored = model.transform(features)
    probability = vector_to_array(F.col("probability"))
    predicted = F.element_at(F.array(*[F.lit(r) for r in _RESULTS]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "game_id", "competition_id", "season", "date", "split", "result",
        predicted.alias("predicted"),
        F.get(probability, 0).alias("p_home"), F.get(probability, 1).alias("p_draw"),
        F.get(probability, 2).alias("p_away"))
