"""Ready-to-run jobs over a folder of input tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding the input
tables (see ``touchline.sources.tables``) and returns a lazy DataFrame with
the query's default parameters. Nothing here writes; loads that append to
stored tables are in ``touchline.plans.load`` and take target paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import analytics as A
from touchline.operators import cells as C
from touchline.operators import forecast as FC
from touchline.operators import history as H
from touchline.operators import loads as L
from touchline.operators import match as MT
from touchline.operators import players as PL
from touchline.operators import prediction
from touchline.operators import schedule as S
from touchline.operators import warehouse as WH
from touchline.sources import pages as P
from touchline.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------------------
# Pages and schedule tables.

def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_pages(_t(spark, folder).saved_pages())


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_snapshots(_t(spark, folder).saved_pages())


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.html_table_rows(_t(spark, folder).saved_pages())[0]


def html_cells(spark: SparkSession, folder: str) -> DataFrame:
    return C.html_cells(_t(spark, folder).saved_pages())


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.drop_blank_rows(_t(spark, folder).saved_pages())


def completed_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.completed_games(_t(spark, folder).saved_pages())


def typed_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return S.typed_fixtures(_t(spark, folder).saved_pages())


def tag_scope(spark: SparkSession, folder: str) -> DataFrame:
    return S.tag_scope(_t(spark, folder).saved_pages())


def link_ids(spark: SparkSession, folder: str) -> DataFrame:
    return S.link_ids(_t(spark, folder).saved_pages())


def attach_ids(spark: SparkSession, folder: str) -> DataFrame:
    return S.attach_ids(_t(spark, folder).saved_pages())


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return S.season_calendar(_t(spark, folder).saved_pages())[0]


def gameweek_cap(spark: SparkSession, folder: str, max_gameweek: int = 21) -> DataFrame:
    calendar, _ = S.season_calendar(_t(spark, folder).saved_pages(), max_gameweek=None)
    return S.gameweek_cap(calendar, max_gameweek)


def union_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """The calendars of all saved schedule pairs stacked, read in one pass over the pages."""
    pages = _t(spark, folder).saved_pages()
    return S.season_calendar_for(pages, L.schedule_scopes(pages))[0].select(*schemas.CALENDAR_COLUMNS)


def unplayed_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return S.unplayed_fixtures(_t(spark, folder).saved_pages())


def noted_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.noted_games(_t(spark, folder).saved_pages())


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.reconcile_counts(_t(spark, folder).saved_pages())


def schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    return H.schedule_changes(_t(spark, folder).saved_pages())


def approx_daily_urls(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_urls(P.scan_pages(_t(spark, folder).saved_pages()))


# ---------------------------------------------------------------------------
# Requests, stored keys, new games and teams.

def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return L.validate_requests(_t(spark, folder).load_requests())


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.page_manifest(L.validate_requests(t.load_requests()), t.saved_pages())


def stored_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.stored_game_ids(_t(spark, folder).stored_games(), [9], ["2023-2024"])


def stored_team_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.stored_team_ids(_t(spark, folder).stored_teams())


def _new_games(t: Tables, with_position: bool = False) -> DataFrame:
    return L.new_games(t.saved_pages(), t.stored_games(), with_position=with_position)[0]


def new_games(spark: SparkSession, folder: str) -> DataFrame:
    return _new_games(_t(spark, folder))


def new_teams(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.new_teams(_new_games(t), t.stored_teams())


def union_teams(spark: SparkSession, folder: str) -> DataFrame:
    return L.union_teams(season_calendar(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    return L.distinct_teams(L.union_teams(season_calendar(spark, folder)))


def match_page_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.match_page_lookup(_new_games(t), t.saved_pages())


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    games = _new_games(t)
    return L.load_summary(games, L.new_teams(games, t.stored_teams()))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    pages = t.saved_pages()
    order = L.schedule_scopes(pages).withColumn(
        "request_pos", F.row_number().over(Window.orderBy("competition_id", "season")))
    return L.assign_batches(_new_games(t, with_position=True), order)


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    pages = t.saved_pages()
    calendar_rows = S.explode_rows(S.newest_parsed_schedules(pages)).where("completed")
    return L.null_check(calendar_rows, L.new_teams(_new_games(t), t.stored_teams()))


# ---------------------------------------------------------------------------
# Match pages and reports.

def _sides(t: Tables, accepted: bool | None = None) -> DataFrame:
    return L.report_sides_of(t.saved_pages(), _new_games(t), accepted)


def game_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _sides(_t(spark, folder), accepted=True).select(*schemas.REPORT_COLUMNS)


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (_sides(_t(spark, folder), accepted=False)
            .select("game_id", "team_id", F.explode("reasons").alias("reason")).distinct())


def team_sides(spark: SparkSession, folder: str) -> DataFrame:
    return MT.team_sides(L.one_per_game(_new_games(_t(spark, folder))))


def report_key(spark: SparkSession, folder: str) -> DataFrame:
    sides = MT.team_sides(L.one_per_game(_new_games(_t(spark, folder))))
    return sides.select("game_id", "location", MT.report_key(F.col("game_id"), F.col("team_id")).alias("id"))


def scorebox_goals(spark: SparkSession, folder: str) -> DataFrame:
    return _sides(_t(spark, folder)).where("has_two_scores").select(
        "game_id", "team_id", "location", "goals", "goals_against")


def possession_split(spark: SparkSession, folder: str) -> DataFrame:
    return _sides(_t(spark, folder)).where("has_team_stats").select("game_id", "team_id", "location", "possession")


def _one_side_per_team(sides: DataFrame) -> DataFrame:
    """Without the away side of games whose two team ids are equal: both sides read the same tables."""
    return sides.where((F.col("location") == "home") | ~F.array_contains("reasons", "same_team"))


def keeper_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _one_side_per_team(_sides(_t(spark, folder))).where("has_keeper_table").select(
        "game_id", "team_id", *[c for c, _, _ in schemas.KEEPER_STATS])


def _section_stats(spark: SparkSession, folder: str, section: str) -> DataFrame:
    columns = [c for c, sec, _, _ in schemas.FOOTER_STATS if sec == section]
    return _one_side_per_team(_sides(_t(spark, folder))).where(f"has_{section}").select("game_id", "team_id", *columns)


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "summary")


def passing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "passing")


def pass_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "passing_types")


def defense_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "defense")


def touch_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "possession")


def misc_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _section_stats(spark, folder, "misc")


def player_reports(spark: SparkSession, folder: str) -> DataFrame:
    return PL.player_reports(_t(spark, folder).saved_pages())


def schedule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return H.schedule_audit(_t(spark, folder).saved_pages())[0]


def stale_schedules(spark: SparkSession, folder: str) -> DataFrame:
    return H.stale_schedules(_t(spark, folder).saved_pages())


def missing_match_pages(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return H.missing_match_pages(_new_games(t), t.saved_pages())


def scope_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return H.scope_coverage(t.saved_pages(), t.stored_games())


def audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """The reports of a sample of the new games; only their match pages are parsed."""
    t = _t(spark, folder)
    games = H.audit_sample(_new_games(t), fraction, seed)
    return L.report_sides_of(t.saved_pages(), games, accepted=True).select(*schemas.REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Stored tables.

def dedupe_stored_games(spark: SparkSession, folder: str) -> DataFrame:
    return WH.dedupe_stored_games(_t(spark, folder).stored_games())[0]


def dedupe_stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    return WH.dedupe_stored_reports(_t(spark, folder).stored_reports())


def team_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return WH.team_name_conflicts(_t(spark, folder).stored_teams())


def games_missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return WH.games_missing_reports(t.stored_games(), t.stored_reports())


def reports_missing_teams(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return WH.reports_missing_teams(t.stored_reports(), t.stored_teams())


def report_invariants(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return WH.report_invariants(t.stored_games(), t.stored_reports())


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return WH.game_results(t.stored_games(), t.stored_reports())


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    return A.league_table(game_results(spark, folder), _t(spark, folder).stored_teams())


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_form(game_results(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return A.head_to_head(game_results(spark, folder))


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return A.home_advantage(game_results(spark, folder))


def xg_overperformance(spark: SparkSession, folder: str) -> DataFrame:
    return A.xg_overperformance(game_results(spark, folder))


def team_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.team_season_totals(t.stored_games(), t.stored_reports())


def discipline_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.discipline_table(t.stored_games(), t.stored_reports())


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.approx_stat_quantiles(t.stored_games(), t.stored_reports())


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return A.elo_ratings(game_results(spark, folder))


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return A.massey_ratings(game_results(spark, folder))


def goal_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    return A.goal_rate_model(game_results(spark, folder))


def result_model(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.result_model(game_results(spark, folder))


def fixture_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.fixture_forecast(unplayed_fixtures(spark, folder), goal_rate_model(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_backtest(game_results(spark, folder))


def season_simulation(spark: SparkSession, folder: str) -> DataFrame:
    calendar, rejects = S.season_calendar(_t(spark, folder).saved_pages())
    return FC.season_simulation(calendar, rejects, fixture_forecast(spark, folder))
