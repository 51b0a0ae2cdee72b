"""Match pages to the 53-column team reports.

A match page is parsed once into a compact struct: the scorebox goals and
team links, the home possession text, and for every ``stats_*`` and
``keeper_stats_*`` table only the cells a report needs (the ``td`` cells of
its first footer and its keeper cells). The page body is dropped right
after, so the join with the games and everything downstream handles a few
kilobytes per game instead of the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import markup as M
from touchline.functions.reuse import built_once
from touchline.functions.shorten import shortened

_SCOREBOX_OPEN = r"""(?i)<div\b[^>]*[\s"']class\s*=\s*(["']?)(?:[^"'>]*\s)?scorebox(?:\s[^"'>]*)?\1[\s>/]"""
_TEAM_STATS_OPEN = r"""(?i)<[a-z][a-z0-9]*\b[^>]*[\s"']id\s*=\s*["']?team_stats(?:["'\s>/])"""
_STATS_TABLE = r"^(?:stats_.+_(?:summary|passing|passing_types|defense|possession|misc)|keeper_stats_.+)$"
_KEEPER_STATS = [stat for _, stat, _ in schemas.KEEPER_STATS]
_FOOT_STATS = sorted({stat for _, _, stat, _ in schemas.FOOTER_STATS})
# The scorebox and the possession block nearly always end within this many characters.
_NEAR = 8_192
_SQUAD = r"/squads/([a-f0-9]+)/"


def _scorebox(clean: Column) -> Column:
    """Goals texts, distinct team ids and all team links of the scorebox: ``struct<found, scores, squads, links>``.

    The page is split before every ``<div`` and ``</div``; a fold over the
    pieces tracks the nesting depth from the scorebox's opening tag and,
    while inside it, collects ``div.score`` texts and ``/squads/`` ids.
    Divs after the scorebox closes are skipped, and a scorebox cut off by
    the end of the page runs to the end. The text near the opening tag is
    read first, and the rest of the page only if the scorebox doesn't end there.
    """
    init = F.struct(
        F.lit(0).alias("depth"),
        F.lit(False).alias("done"),
        F.array().cast("array<string>").alias("scores"),
        F.array().cast("array<string>").alias("squads"),
    )

    def step(acc: Column, piece: Column) -> Column:
        opening = piece.rlike(r"(?i)^<div[\s>/]")
        closing = piece.rlike(r"(?i)^</div")
        depth = acc["depth"] + F.when(opening, 1).when(closing, -1).otherwise(0)
        is_score = opening & M.has_class_token(M.open_tag(piece), "score")
        score_text = M.text_content(F.regexp_replace(piece, r"^<[^>]*>", ""))
        return F.when(acc["done"], acc).otherwise(F.struct(
            depth.alias("depth"),
            (depth <= 0).alias("done"),
            F.when(is_score, F.array_append(acc["scores"], score_text)).otherwise(acc["scores"]).alias("scores"),
            F.concat(acc["squads"], F.regexp_extract_all(piece, F.lit(_SQUAD), 1)).alias("squads"),
        ))

    def read(start: Column) -> Column:
        # The last piece of the near text may be cut short, so it doesn't count.
        near = M.let(M.split_at_tags(F.substr(clean, start, F.lit(_NEAR)), "div"), lambda pieces: F.aggregate(
            F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0))), init, step))
        box = M.let(near, lambda b: F.when(b["done"], b).otherwise(
            F.aggregate(M.split_at_tags(F.substr(clean, start), "div"), init, step)))
        return M.let(F.when(start > 0, box), lambda b: F.struct(
            (start > 0).alias("found"),
            b["scores"].alias("scores"),
            F.array_distinct(b["squads"]).alias("squads"),
            b["squads"].alias("links"),
        ))

    return M.let(F.regexp_instr(clean, F.lit(_SCOREBOX_OPEN)), read)


def _element_from(html: Column) -> Column:
    """The element whose opening tag begins ``html``, without its closing tag, as ``text``; to the end if it isn't closed (``done``)."""
    tag = F.regexp_extract(html, r"^<([A-Za-z][A-Za-z0-9]*)", 1)
    pieces = F.split(html, F.concat(F.lit("(?i)(?=</?"), tag, F.lit(r"[\s>/])")))

    def step(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + F.when(piece.startswith("</"), -1).otherwise(1)
        return F.when(acc["done"], acc).otherwise(F.struct(
            depth.alias("depth"), (depth <= 0).alias("done"),
            F.when(depth > 0, F.concat(acc["text"], piece)).otherwise(acc["text"]).alias("text")))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("done"), F.lit("").alias("text"))
    return F.aggregate(pieces, start, step)


def _possession_text(clean: Column) -> Column:
    """Text of the first ``td`` inside the element with id ``team_stats``; struct<found, text>."""
    def read(start: Column) -> Column:
        element = M.let(_element_from(F.substr(clean, start, F.lit(_NEAR))), lambda near: F.when(near["done"], near["text"])
                        .otherwise(_element_from(F.substr(clean, start))["text"]))
        td = F.regexp_extract(element, r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|\z)", 1)
        return F.struct((start > 0).alias("found"), F.when(start > 0, M.text_content(td)).alias("text"))

    return M.let(F.regexp_instr(clean, F.lit(_TEAM_STATS_OPEN)), read)


def _stat_tables(clean: Column) -> Column:
    """Statistics and keeper tables with only the cells a report reads.

    Player rows are most of a page, so the footer is cut out of a table in one pass over them.
    """
    named = F.transform(M.split_elements(clean, "table"), lambda c: F.struct(M.attribute(M.open_tag(c), "id").alias("id"), c.alias("html")))
    wanted = F.filter(named, lambda t: t["id"].rlike(_STATS_TABLE))

    def text(cell: Column) -> Column:
        """Text of a cell. Most hold a bare number, which needs no further reading."""
        return M.let(F.regexp_extract(cell, r"^[^>]*>([0-9.]+)</td>", 1), lambda number: F.when(number != "", number).otherwise(
            M.text_content(M.element_body(cell, "td"))))

    def texts(html: Column, stats: list[str]) -> Column:
        """Text of the ``td`` cells with one of the ``stats``."""
        read = F.transform(M.split_elements(html, "td", stop="t[hd]"), lambda c: F.struct(M.attribute(M.open_tag(c), "data-stat").alias("stat"), c.alias("html")))
        return F.transform(F.filter(read, lambda c: c["stat"].isin(stats)), lambda c: F.struct(
            c["stat"].alias("stat"), text(c["html"]).alias("text")))

    def compact(t: Column) -> Column:
        keeper = F.when(t["id"].startswith("keeper_stats_"), M.element_body(t["html"], "table")).otherwise(F.lit(""))
        return M.let(M.table_foot(t["html"]), lambda foot: F.struct(
            t["id"].alias("id"),
            (foot != "").alias("has_foot"),
            texts(F.regexp_replace(foot, r"^<[^>]*>", ""), _FOOT_STATS).alias("foot"),
            texts(keeper, _KEEPER_STATS).alias("keeper"),
        ))

    return F.transform(wanted, compact)


def parse_match_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``facts``: scorebox, possession text and report cells.

    Other input columns are kept. Comments and scripts are removed first, so
    a section that only exists inside a comment counts as missing. Player
    rows go with them, as no report reads them.
    """
    staged = pages.withColumn("_clean", M.without_nested_tables(shortened(F.col("html")))).drop("html")
    return staged.withColumn("facts", _facts()).drop("_clean")


@built_once
def _facts() -> Column:
    return F.struct(
        _scorebox(F.col("_clean")).alias("scorebox"),
        _possession_text(F.col("_clean")).alias("team_stats"),
        _stat_tables(F.col("_clean")).alias("tables"),
    )


def page_teams(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``teams``: scorebox (see ``_scorebox``) and ``played_on``, the day the page gives."""
    staged = pages.withColumn("_clean", M.strip_hidden(F.col("html"))).drop("html")
    return staged.withColumn("teams", teams_of_page()).drop("_clean")


@built_once
def teams_of_page() -> Column:
    """Scorebox and day of a page without comments, from the column ``_clean``."""
    day = F.regexp_extract(F.col("_clean"), r"""(?i)\sdata-venue-date\s*=\s*["']?([0-9]{4}-[0-9]{2}-[0-9]{2})""", 1)
    return F.struct(_scorebox(F.col("_clean")).alias("scorebox"), F.try_to_date(day, "yyyy-MM-dd").alias("played_on"))


def possession_value(text: Column) -> Column:
    """'55%' as 0.55: trimmed, '%' removed, read as a decimal, divided by 100."""
    bare = F.regexp_replace(M.strip_ws(text), r"^%+|%+$", "")
    return M.read_decimal(bare) / F.lit(100.0)


def _table(facts: Column, table_id: Column) -> Column:
    return F.get(F.filter(facts["tables"], lambda t: t["id"] == table_id), 0)


def _foot_text(table: Column, stat: str) -> Column:
    return F.get(F.filter(table["foot"], lambda c: c["stat"] == F.lit(stat)), 0)["text"]


def _read(text: Column, kind: str) -> Column:
    return M.read_int(text) if kind == "bigint" else M.read_decimal(text)


def _keeper_sum(table: Column, stat: str, kind: str) -> Column:
    """Sum of a keeper stat over all keeper rows; blanks count 0, an unreadable cell gives null."""
    zero = F.lit(0).cast(kind)
    cells = F.filter(table["keeper"], lambda c: c["stat"] == F.lit(stat))
    values = F.transform(cells, lambda c: F.when(c["text"].isNull(), zero).otherwise(_read(c["text"], kind)))
    return F.aggregate(values, zero, lambda acc, v: acc + v)


def sides(games: DataFrame) -> DataFrame:
    """Two rows per game, home then away, by position in the schedule row.

    Input: ``game_id, home_id, away_id`` plus any columns, which are kept.
    Adds ``team_id``, ``opponent_id`` and ``location``. Equal ids still give
    one home and one away row.
    """
    both = F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("away_id").alias("opponent_id"),
                 F.lit("home").alias("location")),
        F.struct(F.col("away_id").alias("team_id"), F.col("home_id").alias("opponent_id"),
                 F.lit("away").alias("location")),
    )
    return games.select("*", F.inline(both))


def team_sides(games: DataFrame) -> DataFrame:
    """``game_id, team_id, location``: one row per side of each game."""
    return sides(games).select("game_id", "team_id", "location")


def report_key(game_id: Column, team_id: Column) -> Column:
    """``game_id + '_' + team_id``; null when either part is null."""
    return F.concat(game_id, F.lit("_"), team_id)


def _side(facts: Column, game_id: Column, team: Column, home: Column, same_team: Column) -> Column:
    """Report values and reject reasons of one side of a game, as a struct.

    The side's seven tables are looked up once, each footer cell once and
    each value parsed once; ``let`` binds every stage so the 53 columns and
    the reasons reuse them instead of repeating the lookups.
    """
    scores = facts["scorebox"]["scores"]
    home_goals = M.read_int(F.get(scores, 0))
    away_goals = M.read_int(F.get(scores, 1))
    home_possession = possession_value(facts["team_stats"]["text"])
    has_page = facts.isNotNull()

    picked = F.struct(
        *[_table(facts, F.concat(F.lit("stats_"), team, F.lit(f"_{sec}"))).alias(sec) for sec in schemas.SECTIONS],
        _table(facts, F.concat(F.lit("keeper_stats_"), team)).alias("keeper"),
    )

    def with_tables(tables: Column) -> Column:
        present = {sec: tables[sec].isNotNull() & F.coalesce(tables[sec]["has_foot"], F.lit(False))
                   for sec in schemas.SECTIONS}
        texts = F.struct(*[_foot_text(tables[sec], stat).alias(col) for col, sec, stat, _ in schemas.FOOTER_STATS])

        def with_texts(text: Column) -> Column:
            parsed = F.struct(
                *[_read(text[col], kind).alias(col) for col, _, _, kind in schemas.FOOTER_STATS],
                *[F.when(tables["keeper"].isNotNull(), _keeper_sum(tables["keeper"], stat, kind)).alias(col)
                  for col, stat, kind in schemas.KEEPER_STATS],
                home_goals.alias("_home_goals"), away_goals.alias("_away_goals"),
                home_possession.alias("_home_possession"),
            )

            def with_values(v: Column) -> Column:
                values = {
                    "id": report_key(game_id, team),
                    "game_id": game_id,
                    "team_id": team,
                    "goals": F.when(home, v["_home_goals"]).otherwise(v["_away_goals"]),
                    "goals_against": F.when(home, v["_away_goals"]).otherwise(v["_home_goals"]),
                    "location": F.when(home, F.lit("home")).otherwise(F.lit("away")),
                    "possession": F.when(home, v["_home_possession"]).otherwise(F.lit(1.0) - v["_home_possession"]),
                }
                reasons = [
                    F.when(~has_page, F.lit("no_page")),
                    F.when(has_page & (v["_home_goals"].isNull() | v["_away_goals"].isNull()), F.lit("no_score")),
                    F.when(has_page & v["_home_possession"].isNull(), F.lit("no_possession")),
                    F.when(same_team, F.lit("same_team")),
                ]
                reasons += [F.when(has_page & ~present[sec], F.lit(f"no_section:{sec}")) for sec in schemas.SECTIONS]
                for col, sec, stat, _ in schemas.FOOTER_STATS:
                    values[col] = F.when(present[sec], v[col])
                    reasons.append(F.when(present[sec] & text[col].isNull(), F.lit(f"blank_cell:{sec}:{stat}")))
                    reasons.append(F.when(present[sec] & text[col].isNotNull() & v[col].isNull(),
                                          F.lit(f"bad_number:{sec}:{stat}")))
                keeper = tables["keeper"]
                reasons.append(F.when(has_page & keeper.isNull(), F.lit("no_keeper_table")))
                for col, stat, _ in schemas.KEEPER_STATS:
                    values[col] = v[col]
                    reasons.append(F.when(keeper.isNotNull() & v[col].isNull(), F.lit(f"bad_number:keeper:{stat}")))
                fields = [values[c].cast(schemas.REPORTS[c].dataType).alias(c) for c in schemas.REPORT_COLUMNS]
                flags = [
                    has_page.alias("has_page"),
                    F.coalesce(facts["scorebox"]["found"], F.lit(False)).alias("has_scorebox"),
                    F.coalesce(F.size(scores) >= 2, F.lit(False)).alias("has_two_scores"),
                    F.coalesce(facts["team_stats"]["found"], F.lit(False)).alias("has_team_stats"),
                    keeper.isNotNull().alias("has_keeper_table"),
                    *[present[sec].alias(f"has_{sec}") for sec in schemas.SECTIONS],
                ]
                return F.struct(*fields, *flags, F.array_compact(F.array(*reasons)).alias("reasons"))

            return M.let(parsed, with_values)

        return M.let(texts, with_texts)

    return M.let(picked, with_tables)


@built_once
def _both_sides() -> Column:
    """The home and the away side of a row with ``facts, game_id, home_id, away_id``.

    One side expression is applied to both teams, so it is built only once.
    """
    facts, game_id = F.col("facts"), F.col("game_id")
    same = F.coalesce(F.col("home_id") == F.col("away_id"), F.lit(False))
    teams = F.array(
        F.struct(F.col("home_id").alias("team"), F.lit(True).alias("home")),
        F.struct(F.col("away_id").alias("team"), F.lit(False).alias("home")),
    )
    return F.transform(teams, lambda t: _side(facts, game_id, t["team"], t["home"], same))


def report_sides(games_with_facts: DataFrame, accepted: bool | None = None) -> DataFrame:
    """Both sides of every game with report values, presence flags and reasons.

    Input: one row per game with ``game_id, home_id, away_id`` and ``facts``
    (null when no page was saved). Both sides are built in the game's row, so
    ``game_ok`` (no reason on either side) needs no shuffle. ``accepted``
    keeps only sides of accepted (True) or rejected (False) games; the choice
    is made inside the side array, so the optimizer cannot push it below the
    parse as a filter and repeat the work.
    Output: one row per side with the 53 report columns, the flags,
    ``reasons`` and ``game_ok``.
    """
    staged = games_with_facts.select(
        *[c for c in games_with_facts.columns if c not in ("facts",)], _both_sides().alias("_sides"))
    staged = staged.withColumn(
        "game_ok", F.forall(F.col("_sides"), lambda s: F.size(s["reasons"]) == 0))
    sides_col = F.col("_sides")
    if accepted is not None:
        sides_col = F.filter(sides_col, lambda s: F.col("game_ok") == F.lit(accepted))
    keep = [c for c in staged.columns if c not in ("_sides", "game_id")]
    return staged.select(*keep, F.inline_outer(sides_col)).where(F.col("location").isNotNull())
