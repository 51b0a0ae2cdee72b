"""Match pages to one report per player.

The six statistics tables of a team list its players; a player's report joins
their rows. Tables are cut into rows inside the page's row, and only the
cells a report reads are shuffled to bring a player's tables together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import markup as M
from touchline.functions.reuse import built_once
from touchline.operators import match as MT
from touchline.operators import schedule as S
from touchline.sources import pages as P

PLAYER_LINK = r"/players/([a-f0-9]+)/"
# (report column, page section, data-stat of the cell, type)
PLAYER_STATS = [("goals", "summary", "goals", "bigint"), *schemas.FOOTER_STATS]
_ABOUT = ["player", "position", "minutes"]


@built_once
def _closed_tables() -> Column:
    """The page's tables that have their end tag, as ``array<struct<id, body>>``."""
    whole = F.filter(M.split_elements(F.col("_clean"), "table"), lambda t: t.rlike(r"(?i)</table\s*>"))
    return F.transform(whole, lambda t: F.struct(
        M.attribute(M.open_tag(t), "id").alias("id"), M.element_body(t, "table").alias("body")))


@built_once
def _section_tables() -> Column:
    """Team, section and body of both teams' statistics tables."""
    teams = F.array_distinct(F.slice(F.coalesce(F.col("teams")["scorebox"]["links"], F.array().cast("array<string>")), 1, 2))
    sections = F.array(*map(F.lit, schemas.SECTIONS))

    def of_team(team: Column) -> Column:
        return F.transform(sections, lambda name, i: F.struct(
            team.alias("team_id"), i.alias("place"), name.alias("section"),
            F.get(F.filter("_tables", lambda t: t["id"] == F.concat(F.lit("stats_"), team, F.lit("_"), name)), 0)["body"].alias("body")))

    return F.flatten(F.transform(teams, of_team))


@built_once
def _player_rows() -> Column:
    """The first row of every player in the table ``body``, with the cells a report reads."""
    stats = sorted({stat for _, _, stat, _ in PLAYER_STATS} | set(_ABOUT))

    def read(row: Column) -> Column:
        return M.let(M.cells(row["body"]), lambda cells: F.struct(
            S.link_id(M.first_href(M.first_cell(cells, "player", kind=None)["inner"]), PLAYER_LINK).alias("player_id"),
            F.transform(F.filter(cells, lambda c: c["stat"].isin(stats)), lambda c: F.struct(
                c["stat"].alias("stat"), M.text_content(c["inner"]).alias("text"))).alias("cells")))

    rows = F.transform(M.rows(F.coalesce(M.section(F.col("body"), "tbody"), F.lit(""))), read)
    return M.let(rows, lambda all_rows: M.let(all_rows["player_id"], lambda ids: F.filter(
        all_rows, lambda row, i: (row["player_id"] != "") & (F.array_position(ids, row["player_id"]) == i + 1))))


def player_reports(pages: DataFrame) -> DataFrame:
    """One row per game, team and player on the newest page of every match.

    Name, position and minutes come from the first table that lists the player. A blank,
    unreadable or missing cell gives null. A table cut off by the end of the page is not read.
    """
    tables = (P.newest_match_pages(pages).select("game_id", M.visible_markup(F.col("html")).alias("_clean"))
              .select("game_id", MT.teams_of_page().alias("teams"), _closed_tables().alias("_tables"))
              .select("game_id", F.inline_outer(_section_tables())).where(F.col("body").isNotNull()))
    rows = (tables.select("game_id", "team_id", "place", "section", F.inline_outer(_player_rows()))
            .where(F.col("player_id").isNotNull()))

    def text(stat: str) -> Column:
        return F.get(F.filter("cells", lambda c: c["stat"] == stat), 0)["text"]

    def value(section: str, stat: str, kind: str) -> Column:
        read = M.read_int(text(stat)) if kind == "bigint" else M.read_decimal(text(stat))
        return F.when(F.col("section") == section, read)

    about = F.struct("place", text("player").alias("player"), text("position").alias("position"),
                     M.read_int(text("minutes")).alias("minutes"))
    keys = ["game_id", "team_id", "player_id"]
    return (rows.select(*keys, about.alias("about"), *[value(*how).alias(name) for name, *how in PLAYER_STATS])
            .groupBy(*keys).agg(F.min("about").alias("about"), *[F.max(name).alias(name) for name, *_ in PLAYER_STATS])
            .select(*keys, *[f"about.{c}" for c in _ABOUT], *[name for name, *_ in PLAYER_STATS]))
