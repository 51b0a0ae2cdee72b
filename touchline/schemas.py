"""Declared schemas of every table the loader reads or writes.

Ids are text throughout: game and team ids are hexadecimal strings such as
``00123456`` or ``12345e67`` that would change meaning if inferred as numbers.
Every read passes one of these schemas, so partition columns and inferred
types never drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

SAVED_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

LOAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("competition_ids", T.StringType()),
    T.StructField("seasons", T.StringType()),
    T.StructField("max_gameweek", T.StringType()),
])

# One row for every load request that was run.
LOAD_HISTORY = T.StructType([
    T.StructField("run", T.LongType()),
    *LOAD_REQUESTS.fields,
    T.StructField("error", T.StringType()),
    T.StructField("n_games", T.LongType()),
    T.StructField("n_teams", T.LongType()),
    T.StructField("n_reports", T.LongType()),
    T.StructField("skipped_pairs", T.ArrayType(T.StringType())),
    T.StructField("skipped_games", T.ArrayType(T.StringType())),
])

# One row for every load whose rows readers may see.
LOADS = T.StructType([
    T.StructField("load", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("n_teams", T.LongType()),
    T.StructField("n_reports", T.LongType()),
    T.StructField("n_games", T.LongType()),
])

GAMES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("season", T.StringType()),
    T.StructField("gameweek", T.LongType()),
])
GAME_COLUMNS = [f.name for f in GAMES.fields]

TEAMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("gameweek", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("home_id", T.StringType()),
    T.StructField("away_id", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("competition_id", T.LongType()),
])
CALENDAR_COLUMNS = [f.name for f in CALENDAR.fields]

# Footer statistics of a team report, in warehouse column order:
# (report column, page section, data-stat of the footer cell, type).
# The section is the suffix of the table id ``stats_{team_id}_{section}``.
FOOTER_STATS = [
    ("assists", "summary", "assists", "bigint"),
    ("pens_scored", "summary", "pens_made", "bigint"),
    ("pens_att", "summary", "pens_att", "bigint"),
    ("shots", "summary", "shots", "bigint"),
    ("shots_on_target", "summary", "shots_on_target", "bigint"),
    ("touches", "summary", "touches", "bigint"),
    ("xg", "summary", "xg", "double"),
    ("npxg", "summary", "npxg", "double"),
    ("xg_assist", "summary", "xg_assist", "double"),
    ("sca", "summary", "sca", "double"),
    ("gca", "summary", "gca", "double"),
    ("passes", "summary", "passes", "bigint"),
    ("passes_completed", "summary", "passes_completed", "bigint"),
    ("progressive_passes", "summary", "progressive_passes", "bigint"),
    ("carries", "summary", "carries", "bigint"),
    ("progressive_carries", "summary", "progressive_carries", "bigint"),
    ("take_ons", "summary", "take_ons", "bigint"),
    ("take_ons_won", "summary", "take_ons_won", "bigint"),
    ("pass_xa", "passing", "pass_xa", "double"),
    ("pass_final_third", "passing", "passes_into_final_third", "bigint"),
    ("corner_kicks", "passing_types", "corner_kicks", "bigint"),
    ("crosses", "passing_types", "crosses", "bigint"),
    ("tackles", "defense", "tackles", "bigint"),
    ("tackles_won", "defense", "tackles_won", "bigint"),
    ("challenges", "defense", "challenges", "bigint"),
    ("challenges_success", "defense", "challenge_tackles", "bigint"),
    ("blocks", "defense", "blocks", "bigint"),
    ("interceptions", "defense", "interceptions", "bigint"),
    ("errors", "defense", "errors", "bigint"),
    ("clearances", "defense", "clearances", "bigint"),
    ("touches_def_pen_area", "possession", "touches_def_pen_area", "bigint"),
    ("touches_def_3rd", "possession", "touches_def_3rd", "bigint"),
    ("touches_mid_3rd", "possession", "touches_mid_3rd", "bigint"),
    ("touches_att_3rd", "possession", "touches_att_3rd", "bigint"),
    ("touches_att_pen_area", "possession", "touches_att_pen_area", "bigint"),
    ("aerials_won", "misc", "aerials_won", "bigint"),
    ("aerials_lost", "misc", "aerials_lost", "bigint"),
    ("cards_yellow", "misc", "cards_yellow", "bigint"),
    ("cards_red", "misc", "cards_red", "bigint"),
    ("cards_yellow_red", "misc", "cards_yellow_red", "bigint"),
    ("fouls", "misc", "fouls", "bigint"),
    ("fouled", "misc", "fouled", "bigint"),
    ("pens_conceded", "misc", "pens_conceded", "bigint"),
]

# The six per-team statistics tables of a match page, in page order.
SECTIONS = ["summary", "passing", "passing_types", "defense", "possession", "misc"]

# Keeper table sums: (report column, data-stat summed over keeper rows, type).
KEEPER_STATS = [
    ("shots_on_target_against", "gk_shots_on_target_against", "bigint"),
    ("gk_saves", "gk_saves", "bigint"),
    ("gk_psxg", "gk_psxg", "double"),
]

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}

REPORTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("goals", T.LongType()),
        T.StructField("goals_against", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("possession", T.DoubleType()),
    ]
    + [T.StructField(name, _SPARK_TYPES[kind]) for name, _, _, kind in FOOTER_STATS]
    + [T.StructField(name, _SPARK_TYPES[kind]) for name, _, kind in KEEPER_STATS]
)
REPORT_COLUMNS = [f.name for f in REPORTS.fields]

# Numeric report columns from goals to gk_psxg, possession excluded.
REPORT_MEASURES = [
    f.name for f in REPORTS.fields
    if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name != "possession"
]
