"""Queries against the SQL that states their results, run by DuckDB on the same tables."""

import datetime
import math
from collections import Counter

import duckdb
import pytest

from tests.conftest import data_dir
from touchline import jobs
from touchline.operators import analytics as A
from touchline.operators import loads as L
from touchline.operators import warehouse as WH
from touchline.sources import pages as P

STATEMENTS = {
    "scan_pages": P.SCAN_PAGES_SQL,
    "latest_snapshots": P.LATEST_SNAPSHOTS_SQL,
    "validate_requests": L.VALIDATE_REQUESTS_SQL,
    "stored_game_ids": L.STORED_GAME_IDS_SQL,
    "stored_team_ids": L.STORED_TEAM_IDS_SQL,
    "dedupe_stored_games": WH.DEDUPE_STORED_GAMES_SQL,
    "dedupe_stored_reports": WH.DEDUPE_STORED_REPORTS_SQL,
    "team_name_conflicts": WH.TEAM_NAME_CONFLICTS_SQL,
    "games_missing_reports": WH.GAMES_MISSING_REPORTS_SQL,
    "reports_missing_teams": WH.REPORTS_MISSING_TEAMS_SQL,
    "report_invariants": WH.REPORT_INVARIANTS_SQL,
    "game_results": WH.GAME_RESULTS_SQL,
    "league_table": A.LEAGUE_TABLE_SQL,
    "team_form": A.TEAM_FORM_SQL,
    "head_to_head": A.HEAD_TO_HEAD_SQL,
    "home_advantage": A.HOME_ADVANTAGE_SQL,
    "xg_overperformance": A.XG_OVERPERFORMANCE_SQL,
    "team_season_totals": A.TEAM_SEASON_TOTALS_SQL,
    "discipline_table": A.DISCIPLINE_TABLE_SQL,
}
TABLES = ["saved_pages", "load_requests", "stored_games", "stored_teams", "stored_reports"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    names, expected = _duck(folder, STATEMENTS[name])
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert df.columns == names
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
