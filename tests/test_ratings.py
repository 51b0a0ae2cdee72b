"""Ratings against plain-Python and numpy versions, on built rows and on stored results."""

import datetime
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from touchline import jobs
from touchline.operators import analytics as A

RESULTS = ("game_id string, competition_id bigint, season string, date date, home_id string, away_id string, "
           "home_goals bigint, away_goals bigint")

D = datetime.date
# Built rows: two competitions, draws, a same-day pair ordered by game id, a
# team that only plays away, and a season with two unconnected groups.
BUILT = [
    ("g2", 1, "2023-2024", D(2023, 8, 1), "a", "b", 2, 0),
    ("g1", 1, "2023-2024", D(2023, 8, 1), "c", "a", 1, 1),
    ("g3", 1, "2023-2024", D(2023, 8, 8), "b", "c", 0, 3),
    ("g4", 1, "2023-2024", D(2023, 8, 15), "a", "c", 0, 1),
    ("g5", 1, "2024-2025", D(2024, 8, 1), "b", "a", 4, 4),
    ("g6", 2, "2023-2024", D(2023, 9, 1), "x", "y", 1, 0),
    ("g7", 2, "2023-2024", D(2023, 9, 2), "z", "w", 0, 2),
    ("g8", 2, "2023-2024", D(2023, 9, 3), "y", "x", 2, 2),
]


def brute_elo(rows, k=20.0, start=1500.0):
    out = {}
    for comp in {r[1] for r in rows}:
        games = sorted((r for r in rows if r[1] == comp), key=lambda r: (r[3], r[0]))
        rating, played, last = {}, {}, {}
        for gid, _, _, day, h, a, hg, ag in games:
            rh, ra = rating.get(h, start), rating.get(a, start)
            e_home = 1 / (1 + math.pow(10, (ra - rh) / 400))
            s_home = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
            rating[h], rating[a] = rh + k * (s_home - e_home), ra + k * ((1 - s_home) - (1 - e_home))
            for t in (h, a):
                played[t] = played.get(t, 0) + 1
                last[t] = day
        for t in rating:
            out[(comp, t)] = (rating[t], played[t], last[t])
    return out


def brute_massey(rows):
    out = {}
    for scope in {(r[1], r[2]) for r in rows}:
        games = [r for r in rows if (r[1], r[2]) == scope]
        teams = sorted({r[4] for r in games} | {r[5] for r in games})
        x = np.zeros((len(games), len(teams) + 1))
        for i, r in enumerate(games):
            x[i, teams.index(r[4])] = 1
            x[i, teams.index(r[5])] = -1
            x[i, -1] = 1
        y = np.array([r[6] - r[7] for r in games], dtype=float)
        solution, *_ = np.linalg.lstsq(x, y, rcond=None)
        for i, t in enumerate(teams):
            out[(scope[0], scope[1], t)] = (solution[i], solution[-1])
    return out


def _check_elo(got, expected):
    assert set(got) == set(expected)
    for key, (rating, games, last) in expected.items():
        assert got[key][0] == pytest.approx(rating, abs=1e-9)
        assert got[key][1:] == (games, last)


def _check_massey(got, expected):
    assert set(got) == set(expected)
    for key, (rating, home) in expected.items():
        assert got[key][0] == pytest.approx(rating, abs=1e-7)
        assert got[key][1] == pytest.approx(home, abs=1e-7)


def test_elo_on_built_rows(spark):
    results = spark.createDataFrame(BUILT, RESULTS)
    got = {(r["competition_id"], r["team_id"]): (r["rating"], r["games"], r["last_date"])
           for r in A.elo_ratings(results).collect()}
    _check_elo(got, brute_elo(BUILT))
    # Ratings are zero-sum within a competition.
    for comp in (1, 2):
        total = sum(v[0] for k, v in got.items() if k[0] == comp)
        assert total == pytest.approx(1500.0 * sum(1 for k in got if k[0] == comp))


def test_massey_on_built_rows(spark):
    results = spark.createDataFrame(BUILT, RESULTS)
    got = {(r["competition_id"], r["season"], r["team_id"]): (r["rating"], r["home_term"])
           for r in A.massey_ratings(results).collect()}
    _check_massey(got, brute_massey(BUILT))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_on_stored_results(spark, folder):
    rows = [(r["game_id"], r["competition_id"], r["season"], r["date"], r["home_id"], r["away_id"],
             r["home_goals"], r["away_goals"]) for r in jobs.game_results(spark, data_dir(folder)).collect()]
    assert rows
    elo = {(r["competition_id"], r["team_id"]): (r["rating"], r["games"], r["last_date"])
           for r in jobs.elo_ratings(spark, data_dir(folder)).collect()}
    _check_elo(elo, brute_elo(rows))
    massey = {(r["competition_id"], r["season"], r["team_id"]): (r["rating"], r["home_term"])
              for r in jobs.massey_ratings(spark, data_dir(folder)).collect()}
    _check_massey(massey, brute_massey(rows))


def test_goal_rates_meet_the_likelihood_equations(spark):
    """At the maximum, every team's expected goals for and against equal the real ones, and so do all home goals."""
    games, rates = jobs.game_results(spark, data_dir("sf0.01")).collect(), {}
    for r in jobs.goal_rate_model(spark, data_dir("sf0.01")).collect():
        rates[r["competition_id"], r["season"], r["team_id"]] = r
    fitted, off = {}, {}
    for g in games:
        scope = g["competition_id"], g["season"]
        home, away = rates[(*scope, g["home_id"])], rates[(*scope, g["away_id"])]
        if home["mu"] is None:
            continue
        fitted.setdefault(scope, set()).update((g["home_id"], g["away_id"]))
        more_home = g["home_goals"] - math.exp(home["mu"] + home["home"] + home["attack"] - away["defence"])
        more_away = g["away_goals"] - math.exp(home["mu"] + away["attack"] - home["defence"])
        for key, more in ((("home", g["home_id"]), more_home), (("for", g["home_id"]), more_home), (("against", g["away_id"]), more_home),
                          (("for", g["away_id"]), more_away), (("against", g["home_id"]), more_away)):
            key = (scope, "home") if key[0] == "home" else (scope, *key)
            off[key] = off.get(key, 0.0) + more
    assert fitted
    assert max(map(abs, off.values())) < 1e-5
    for scope, teams in fitted.items():
        assert sum(rates[(*scope, t)]["attack"] for t in teams) == pytest.approx(0, abs=1e-9)
        assert sum(rates[(*scope, t)]["defence"] for t in teams) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("scores, finite", [
    ([("a", "b", 2, 1), ("b", "a", 1, 1)], True),
    ([("a", "b", 2, 0), ("b", "a", 0, 1)], False),  # b never scored
    ([("a", "b", 1, 0), ("b", "a", 1, 0)], False),  # nobody scored away
    # Every team scored and conceded, but only b conceded to a: a's attack and b's defence can fall together for ever.
    ([("a", "b", 1, 1), ("b", "a", 2, 1), ("c", "d", 1, 2), ("d", "c", 1, 1), ("a", "c", 0, 3)], False),
    # One more game, in which d scores against b, ties b's defence to the others.
    ([("a", "b", 1, 1), ("b", "a", 2, 1), ("c", "d", 1, 2), ("d", "c", 1, 1), ("a", "c", 0, 3), ("d", "b", 2, 0)], True),
])
def test_goal_rates_are_null_only_without_a_finite_maximum(spark, scores, finite):
    rows = [(f"g{k}", 1, "2023-2024", D(2023, 8, 1), *s) for k, s in enumerate(scores)]
    found = A.goal_rate_model(spark.createDataFrame(rows, RESULTS)).collect()
    assert {r["attack"] is not None for r in found} == {finite}


def test_quantiles_lie_near_their_ranks(spark):
    from touchline.operators import warehouse as WH
    from touchline.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    values = {}
    for r in WH.scoped_reports(t.stored_games(), t.stored_reports()).collect():
        for stat in ("xg", "shots", "possession"):
            values.setdefault((r["competition_id"], r["season"], stat), []).append(float(r[stat]))
    found = {(r["competition_id"], r["season"], r["stat"]): r for r in jobs.approx_stat_quantiles(spark, data_dir("sf0.01")).collect()}
    assert found.keys() == values.keys()
    for key, each in values.items():
        assert found[key]["n"] == len(each)
        for share, value in ((0.5, found[key]["p50"]), (0.9, found[key]["p90"])):
            below, up_to = sum(v < value for v in each), sum(v <= value for v in each)
            assert value in each
            assert below - 1 <= (share + 0.01) * len(each) and up_to + 1 >= (share - 0.01) * len(each)


def test_result_chances_beat_the_shares_of_results(spark):
    found = jobs.result_model(spark, data_dir("sf0.1")).collect()
    assert len({r["game_id"] for r in found}) == len(found) == jobs.game_results(spark, data_dir("sf0.1")).count()
    chances = [dict(zip("HDA", (r["p_home"], r["p_draw"], r["p_away"]), strict=True)) for r in found]
    assert all(sum(c.values()) == pytest.approx(1) and r["predicted"] == max(c, key=c.get) for r, c in zip(found, chances, strict=True))
    train = [(r["result"], c) for r, c in zip(found, chances, strict=True) if r["split"] == "train"]
    assert max(r["date"] for r in found if r["split"] == "train") < min(r["date"] for r in found if r["split"] == "test")
    share = {x: sum(result == x for result, _ in train) / len(train) for x in "HDA"}
    assert sum(math.log(c[x]) for x, c in train) > sum(math.log(share[x]) for x, _ in train)
