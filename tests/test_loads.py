"""Loads append exactly what is new, a rerun appends nothing and a crashed load heals."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchline import schemas
from touchline.operators import loads as L
from touchline.plans import load as LD
from touchline.plans.store import Targets
from touchline.sources import pages as P
from touchline.sources.tables import Tables

FOLDER = "sf0.01"


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _copy_stored(t: Tables, base: str, games=None, teams=None, reports=None) -> Targets:
    targets = Targets(games=os.path.join(base, "games"), teams=os.path.join(base, "teams"),
                      reports=os.path.join(base, "reports"))
    (t.stored_games() if games is None else games).write.partitionBy("competition_id", "season").parquet(targets.games)
    (t.stored_teams() if teams is None else teams).write.parquet(targets.teams)
    (t.stored_reports() if reports is None else reports).write.parquet(targets.reports)
    return targets


def _scope(t: Tables):
    scopes = L.schedule_scopes(t.saved_pages()).collect()
    return sorted({r["competition_id"] for r in scopes}), sorted({r["season"] for r in scopes})


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    t = Tables(spark, data_dir(FOLDER))
    comps, seasons = _scope(t)
    base = tmp_path_factory.mktemp("first-load")
    targets = _copy_stored(t, str(base))
    before = {
        "games": _rows(targets.read_games(spark), schemas.GAME_COLUMNS),
        "teams": _rows(targets.read_teams(spark), ["id", "name"]),
        "reports": _rows(targets.read_reports(spark), schemas.REPORT_COLUMNS),
    }
    result = LD.load(t.saved_pages(), targets, comps, seasons)
    appended = {
        "games": _rows(result.games, schemas.GAME_COLUMNS),
        "teams": _rows(result.teams, ["id", "name"]),
        "reports": _rows(result.reports, schemas.REPORT_COLUMNS),
    }
    return t, comps, seasons, targets, before, appended


def test_load_appends_new_games_with_both_reports(spark, first_load):
    t, comps, seasons, targets, before, appended = first_load
    assert appended["games"], "the folder's saved pages hold new games"
    after_games = _rows(targets.read_games(spark), schemas.GAME_COLUMNS)
    assert after_games == before["games"] + appended["games"]
    new_ids = {g[0] for g in appended["games"]}
    assert not new_ids & {g[0] for g in before["games"]}
    reports = targets.read_reports(spark)
    per_game = Counter(r["game_id"] for r in reports.where(F.col("game_id").isin(list(new_ids))).collect())
    assert set(per_game) == new_ids
    assert set(per_game.values()) == {2}
    # Every team of an appended report is in the teams table.
    team_ids = {r["id"] for r in targets.read_teams(spark).collect()}
    assert {r[2] for r in appended["reports"]} <= team_ids


def test_appended_games_are_the_accepted_new_games(spark, first_load):
    t, comps, seasons, targets, before, appended = first_load
    new, _ = L.new_games(t.saved_pages(), t.stored_games(), comps, seasons)
    reports, _ = L.game_reports(t.saved_pages(), new)
    accepted = {r["game_id"] for r in reports.collect()}
    assert {g[0] for g in appended["games"]} == accepted


def test_rerun_appends_nothing(spark, first_load):
    t, comps, seasons, targets, before, appended = first_load
    games_before = _rows(targets.read_games(spark), schemas.GAME_COLUMNS)
    again = LD.load(t.saved_pages(), targets, comps, seasons)
    assert again.games.count() == 0
    assert again.reports.count() == 0
    assert again.n_teams == 0
    assert _rows(targets.read_games(spark), schemas.GAME_COLUMNS) == games_before


def test_crash_before_games_write_heals(spark, first_load, tmp_path):
    """Teams and reports written, games not: a rerun writes only the missing games."""
    t, comps, seasons, targets, before, appended = first_load
    crashed = _copy_stored(t, str(tmp_path), teams=targets.read_teams(spark), reports=targets.read_reports(spark))
    healed = LD.load(t.saved_pages(), crashed, comps, seasons)
    assert _rows(healed.games, schemas.GAME_COLUMNS) == appended["games"]
    assert healed.reports.count() == 0
    assert healed.n_teams == 0
    assert (_rows(crashed.read_reports(spark), schemas.REPORT_COLUMNS)
            == _rows(targets.read_reports(spark), schemas.REPORT_COLUMNS))


def test_batched_load_writes_the_same_tables(spark, first_load, tmp_path):
    t, comps, seasons, targets, before, appended = first_load
    batched = _copy_stored(t, str(tmp_path))
    LD.load(t.saved_pages(), batched, comps, seasons, batch_size=3)
    assert (_rows(batched.read_games(spark), schemas.GAME_COLUMNS)
            == _rows(targets.read_games(spark), schemas.GAME_COLUMNS))
    assert (_rows(batched.read_reports(spark), schemas.REPORT_COLUMNS)
            == _rows(targets.read_reports(spark), schemas.REPORT_COLUMNS))
    assert (_rows(batched.read_teams(spark), ["id", "name"])
            == _rows(targets.read_teams(spark), ["id", "name"]))


@pytest.mark.parametrize("comps, seasons, cap", [
    ("", "2023-2024", None),
    ("9", "2023/2024", None),
    ("nine", "2023-2024", None),
    ("9", "2023-2024", "twenty"),
])
def test_invalid_parameters_write_nothing(spark, tmp_path, comps, seasons, cap):
    t = Tables(spark, data_dir(FOLDER))
    targets = Targets(games=str(tmp_path / "games"), teams=str(tmp_path / "teams"), reports=str(tmp_path / "reports"))
    with pytest.raises(LD.InvalidParameters):
        LD.incremental_update(t.saved_pages(), targets, comps, seasons, cap)
    assert not (tmp_path / "games").exists()
    assert not (tmp_path / "teams").exists()
    assert not (tmp_path / "reports").exists()


def test_load_into_empty_targets_creates_partitioned_games(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    comps, seasons = _scope(t)
    targets = Targets(games=str(tmp_path / "games"), teams=str(tmp_path / "teams"), reports=str(tmp_path / "reports"))
    result = LD.load(t.saved_pages(), targets, comps, seasons)
    n = result.games.count()
    assert n > 0
    assert targets.read_games(spark).count() == n
    assert targets.read_reports(spark).count() == 2 * n
    partitions = [p.name for p in (tmp_path / "games").iterdir() if p.is_dir()]
    assert partitions and all(p.startswith("competition_id=") for p in partitions)


def test_request_queue_gives_each_game_to_the_first_covering_request(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    comps, seasons = _scope(t)
    pair = (str(comps[0]), seasons[0])
    at = datetime.datetime(2024, 1, 1)
    # Built requests: two cover the same pair; the one without a time is queued first,
    # a later one is shadowed, and an invalid one appends nothing.
    requests = spark.createDataFrame([
        (3, at, pair[0], pair[1], None),
        (1, at + datetime.timedelta(days=1), pair[0], pair[1], None),
        (2, None, pair[0], pair[1], "100"),
        (4, at, "x", pair[1], None),
    ], schemas.LOAD_REQUESTS)
    targets = Targets(games=str(tmp_path / "games"), teams=str(tmp_path / "teams"), reports=str(tmp_path / "reports"))
    appended, failed = LD.request_queue(requests, t.saved_pages(), targets)
    rows = appended.collect()
    assert rows
    assert {r["request_id"] for r in rows} == {2}
    assert {(r["request_id"], r["reason"]) for r in failed.collect()} == {(4, "invalid competition_ids")}
    assert targets.read_games(spark).count() == len(rows)


def test_request_queue_equals_loading_requests_one_after_another(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    (comp, season), other = L.schedule_scopes(t.saved_pages()).orderBy("competition_id", "season").first(), "2010-2011"
    # Made-up pages: the same games listed under another season too, with other spellings of the teams.
    copies = t.saved_pages().where(F.col("url").endswith(f"/{comp}/{season}/schedule/")).select(
        F.replace("url", F.lit(season), F.lit(other)).alias("url"), "fetched_at",
        F.regexp_replace(F.replace("html", F.lit(season), F.lit(other)), "(/squads/[^>]*>)", "$1A ").alias("html"))
    t.saved_pages().union(copies).write.parquet(str(tmp_path / "pages"))
    pages = spark.read.parquet(str(tmp_path / "pages"))
    listed = L.new_games(pages, t.stored_games().limit(0), [comp], [season])[0].where("id != ''")
    weeks = sorted({r["gameweek"] for r in listed.join(P.newest_match_pages(pages), F.col("id") == F.col("game_id")).collect()})
    low, middle = weeks[0], weeks[len(weeks) // 2]
    queue = [(comp, season, low), (comp, other, middle), (comp, f"{season},{other}", None), (comp, season, low), (comp, other, 3)]
    at = datetime.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(9 - k, at + datetime.timedelta(days=k), str(c), s, None if cap is None else str(cap))
         for k, (c, s, cap) in enumerate(queue)], schemas.LOAD_REQUESTS)

    # One game of the listed ones is stored before, under the other season.
    known = listed.orderBy("id").limit(1)
    games = known.select("id", "competition_id", "date", F.lit(other).alias("season"), "gameweek")
    tables = []
    for name in ("queue", "loads"):
        targets = _copy_stored(t, str(tmp_path / name), games, t.stored_teams().limit(0), t.stored_reports().limit(0))
        if name == "queue":
            appended, failed = LD.request_queue(requests, pages, targets)
            owners = {r["id"]: r["request_id"] for r in appended.collect()}
            assert failed.count() == 0
        else:
            expected = {}
            for k, (c, s, cap) in enumerate(queue):
                expected |= {r["id"]: 9 - k for r in LD.load(pages, targets, [c], s.split(","), cap).games.collect()}
        tables.append((_rows(targets.read_games(spark), schemas.GAME_COLUMNS), _rows(targets.read_teams(spark), ["id", "name"]),
                       _rows(targets.read_reports(spark), schemas.REPORT_COLUMNS)))
    assert len(set(expected.values())) > 1
    assert owners == expected
    for got, one_by_one in zip(*tables, strict=True):
        assert got == one_by_one


def test_load_history_equals_loading_requests_one_after_another(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    comps, seasons = _scope(t)
    # Made-up page: a schedule whose only game has a link without an id.
    (comp, season), unnamed = L.schedule_scopes(t.saved_pages()).orderBy("competition_id", "season").first(), "2011-2012"
    newest = P.newest_schedule_pages(t.saved_pages()).where((F.col("competition_id") == comp) & (F.col("season") == season))
    copy = newest.select(F.replace("url", F.lit(season), F.lit(unnamed)).alias("url"), "fetched_at",
                         F.regexp_replace(F.replace("html", F.lit(season), F.lit(unnamed)), "/en/matches/[0-9a-fA-F]+", "/en/matches/-").alias("html"))
    t.saved_pages().union(copy).write.parquet(str(tmp_path / "pages"))
    pages = spark.read.parquet(str(tmp_path / "pages"))
    every = ",".join(map(str, comps))
    queue = [(every, seasons[-1], "5"), ("nine", seasons[0], None), (every, ",".join(seasons), None), (str(comp), f"{season},{unnamed}", None),
             (str(comp), f"{season},{unnamed}", " 100 "), (str(comp), "1990-1991", None)]
    at = datetime.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(90 - k, at + datetime.timedelta(days=k), *typed) for k, typed in enumerate(queue)], schemas.LOAD_REQUESTS)

    targets = _copy_stored(t, str(tmp_path / "queue"))
    history = str(tmp_path / "history")
    found = [tuple(r) for r in LD.load_history(requests, pages, targets, history).orderBy("run").collect()]
    one_by_one, expected = _copy_stored(t, str(tmp_path / "loads")), []
    for k, typed in enumerate(queue):
        try:
            done = LD.validate_parameters(spark, *typed)
        except LD.InvalidParameters:
            expected.append((k + 1, 90 - k, at + datetime.timedelta(days=k), *typed, "competition_ids", 0, 0, 0, [], []))
            continue
        _, rejects = L.S.season_calendar(pages, *done[:2])
        pairs = sorted({f"{r.competition_id}/{r.season}" for r in rejects.collect()})
        counts, skipped = (0, 0, 0), []
        if not pairs:
            result = LD.load(pages, one_by_one, *done)
            counts = (result.games.count(), result.n_teams, result.reports.count())
            skipped = sorted({r.game_id for r in result.skipped_games.collect()})
        expected.append((k + 1, 90 - k, at + datetime.timedelta(days=k), *typed, "schedule" if pairs else None, *counts, pairs, skipped))
    assert found == expected
    assert any(r[-1] for r in found) and sum(r[7] for r in found) > 0

    again = [tuple(r) for r in LD.load_history(requests, pages, targets, history).orderBy("run").collect()]
    assert [(r[0] - len(queue), *r[1:7], *r[10:]) for r in again] == [(*r[:7], *r[10:]) for r in found]
    assert all(r[7:10] == (0, 0, 0) for r in again)
    assert spark.read.parquet(history).count() == 2 * len(queue)
