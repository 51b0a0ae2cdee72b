"""Schedule pages to the calendar of completed games.

A schedule page holds one table, ``sched_{season}_{competition}_1``, with a
row per fixture. Each newest snapshot is parsed once into an array of row
structs, and every page-level decision (is the table there, does a completed
row hold a null) is taken on that array. Rows of one page therefore never
need a shuffle to be judged together; they are exploded only at the end.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import markup as M
from touchline.functions.reuse import built_once
from touchline.sources import pages as P

GAME_LINK = r"/matches/([a-f0-9]+)/"
TEAM_LINK = r"/squads/([a-f0-9]+)/"

# Typed columns that must not be null in a completed row.
_REQUIRED = ["gameweek", "date", "home_team", "score", "away_team"]


def _cell(cells: Column, label: str) -> Column:
    return F.try_element_at(cells, F.lit(label))


def read_date(text: Column) -> Column:
    """A calendar date written ``YYYY-MM-DD`` (a time of day after it is dropped); else null."""
    day = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?$", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def link_id(href: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in a link, '' when the link is missing or does not match."""
    return F.regexp_extract(F.coalesce(href, F.lit("")), pattern, 1)


def _stat_cell(cells: Column, stat: str) -> Column:
    return M.first_cell(cells, stat, kind=None)


def parse_schedules(pages: DataFrame) -> DataFrame:
    """Parse schedule snapshots into one row per page with an array of table rows.

    Input columns: ``url, competition_id, season, fetched_at, html``. Output
    replaces ``html`` by ``table_found``, ``whole`` (the page doesn't end inside the table) and ``rows``; each row struct holds
    its position, class, the cells keyed by header label, the typed fixture
    fields, the link ids and the flags the calendar needs.
    """
    keys = ["url", "competition_id", "season", "fetched_at"]
    staged = pages.select(*keys, _schedule_table().alias("_table"))
    staged = staged.select(
        *keys,
        F.col("_table").isNotNull().alias("table_found"),
        F.coalesce(F.col("_table.whole"), F.lit(True)).alias("whole"),
        _header_labels().alias("_labels"),
        _raw_rows().alias("_raw"),
    )
    staged = staged.select(*keys, "table_found", "whole", _shaped_rows().alias("_shaped"))
    staged = staged.select(*keys, "table_found", "whole", _derived_rows().alias("rows"))
    return staged.withColumn("reject_reason", _reject_reason())


@built_once
def _schedule_table() -> Column:
    """Body of the page's ``sched_{season}_{competition}_1`` table, and whether it has its end; null when missing."""
    path = P.url_path(F.col("url"))
    competition_text = F.regexp_extract(path, P.SCHEDULE_PATH, 1)
    table_id = F.concat(F.lit("sched_"), F.col("season"), F.lit("_"), competition_text, F.lit("_1"))
    found = F.filter(M.split_elements(M.visible_markup(F.col("html")), "table"), lambda t: M.attribute(M.open_tag(t), "id") == table_id)

    def finished_rows(body: Column) -> Column:
        """A cut-off table without the row that the cut left unfinished."""
        rest = F.substring_index(F.lower(body), "<tr", -1)
        return F.when(F.contains(F.lower(body), F.lit("<tr")) & ~F.contains(rest, F.lit("</tr")),
                      F.substr(body, F.lit(1), F.length(body) - F.length(rest) - 3)).otherwise(body)

    def table(t: Column) -> Column:
        whole, body = t.rlike(r"(?i)</table\s*>"), M.element_body(t, "table")
        return F.struct(F.when(whole, body).otherwise(M.let(body, finished_rows)).alias("body"), whole.alias("whole"))

    return M.let(F.get(found, 0), lambda t: F.when(t.isNotNull(), table(t)))


@built_once
def _header_labels() -> Column:
    head = M.section(F.col("_table.body"), "thead")
    head_cells = F.filter(M.cells(F.coalesce(head, F.lit(""))), lambda c: c["kind"] == "th")
    return M.mangle_labels(F.transform(head_cells, lambda c: M.text_content(c["inner"])))


@built_once
def _raw_rows() -> Column:
    body_rows = M.rows(F.coalesce(M.section(F.col("_table.body"), "tbody"), F.lit("")))
    return F.transform(body_rows, lambda r, i: F.struct(
        (i + 1).cast("bigint").alias("row_pos"),
        M.attribute(r["tag"], "class").alias("row_class"),
        M.class_tokens(r["tag"]).alias("tokens"),
        M.cells(r["body"]).alias("cells"),
    ))


@built_once
def _shaped_rows() -> Column:
    def by_label(texts: Column) -> Column:
        n = F.least(F.size(F.col("_labels")), F.size(texts))
        return F.map_from_arrays(F.slice(F.col("_labels"), 1, n), F.slice(texts, 1, n))

    def shape(r: Column) -> Column:
        return F.struct(
            r["row_pos"].alias("row_pos"),
            r["row_class"].alias("row_class"),
            r["tokens"].alias("tokens"),
            M.let(F.transform(r["cells"], lambda c: M.text_content(c["inner"])), by_label).alias("cells"),
            _stat_cell(r["cells"], "match_report")["inner"].alias("report_html"),
            _stat_cell(r["cells"], "home_team")["inner"].alias("home_html"),
            _stat_cell(r["cells"], "away_team")["inner"].alias("away_html"),
            _stat_cell(r["cells"], "notes").alias("notes_cell"),
        )

    return F.transform(F.col("_raw"), shape)


@built_once
def _derived_rows() -> Column:
    def derive(r: Column) -> Column:
        cells = r["cells"]
        spacer = (F.array_contains(r["tokens"], "spacer") & F.array_contains(r["tokens"], "partial_table")
                  & F.array_contains(r["tokens"], "result_all"))
        blank = F.forall(F.map_values(cells), lambda v: v.isNull())
        kept = ~blank & ~spacer
        completed = kept & F.coalesce(_cell(cells, "Match Report") == "Match Report", F.lit(False)) \
            & _cell(cells, "Notes").isNull()
        report_link = F.regexp_extract(F.coalesce(r["report_html"], F.lit("")), r"(?is)<a\b[^>]*>(.*?)(?:</a\s*>|\z)", 1)
        has_report_link = F.coalesce(r["report_html"], F.lit("")).rlike(r"(?i)<a\b")
        return F.struct(
            r["row_pos"].alias("row_pos"),
            r["row_class"].alias("row_class"),
            cells.alias("cells"),
            spacer.alias("spacer"),
            F.array_contains(r["tokens"], "thead").alias("header"),
            blank.alias("blank"),
            completed.alias("completed"),
            M.read_int(_cell(cells, "Wk")).alias("gameweek"),
            read_date(_cell(cells, "Date")).alias("date"),
            _cell(cells, "Home").alias("home_team"),
            _cell(cells, "Score").alias("score"),
            _cell(cells, "Away").alias("away_team"),
            link_id(M.first_href(r["report_html"]), GAME_LINK).alias("id"),
            link_id(M.first_href(r["home_html"]), TEAM_LINK).alias("home_id"),
            link_id(M.first_href(r["away_html"]), TEAM_LINK).alias("away_id"),
            _cell(cells, "Notes").alias("note"),
            # Cell pass of the count check: a notes cell without text and a
            # report cell whose first link reads 'Match Report'.
            (~spacer & r["notes_cell"].isNotNull() & M.text_content(r["notes_cell"]["inner"]).isNull()
             & has_report_link & F.coalesce(M.text_content(report_link) == "Match Report", F.lit(False))
             ).alias("id_row"),
        )

    return F.transform(F.col("_shaped"), derive)


@built_once
def _reject_reason() -> Column:
    null_in_completed = F.exists(
        F.col("rows"),
        lambda r: r["completed"] & reduce(operator.or_, [r[c].isNull() for c in _REQUIRED]))
    return (F.when(~F.col("table_found"), F.lit("no_table"))
            .when(~F.col("whole"), F.lit("cut_off"))
            .when(null_in_completed, F.lit("null_in_completed_row")))


def explode_rows(parsed: DataFrame, rows: Column | None = None) -> DataFrame:
    """One output row per table row of every parsed page.

    ``rows`` may replace the page's row array, for example by one emptied for
    rejected pages. Pages are kept or dropped this way, inside the array,
    rather than by filtering on a page-level column: such a filter would be
    pushed below the parse and repeat it. For the same reason the explode is
    an outer one followed by a filter on its output; a plain explode lets
    the optimizer infer a non-empty-array filter below the parse.
    """
    return parsed.select(
        "url", "competition_id", "season", "fetched_at", "table_found", "reject_reason",
        F.inline_outer(F.col("rows") if rows is None else rows),
    ).where(F.col("row_pos").isNotNull())


def _side_output(parsed: DataFrame, reason: Column, *keys: str) -> DataFrame:
    """``keys`` plus ``reason`` for every page where ``reason`` is not null."""
    out = parsed.select(*keys, F.explode_outer(F.array_compact(F.array(reason))).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def newest_parsed_schedules(pages: DataFrame, paths: Sequence[str] | None = None) -> DataFrame:
    """Parse the newest snapshot of every schedule URL (or of the given paths only)."""
    if paths is not None:
        pages = pages.where(P.url_path(F.col("url")).isin(list(paths)))
    return parse_schedules(P.newest_schedule_pages(pages))


# ---------------------------------------------------------------------------
# Row-level steps, each from the newest snapshot of every schedule URL.

def html_table_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Body rows of each schedule table with cells keyed by header label, and the pages without a whole table."""
    parsed = newest_parsed_schedules(pages)
    fault = F.when(~F.col("table_found"), F.lit("no_table")).when(~F.col("whole"), F.lit("cut_off"))
    rows = explode_rows(parsed, F.filter(F.col("rows"), lambda r: fault.isNull())).select(
        "url", "competition_id", "season", "row_pos", "row_class", "cells")
    rejects = _side_output(parsed, fault, "url", "competition_id", "season")
    return rows, rejects


def _rows(pages: DataFrame) -> DataFrame:
    return explode_rows(newest_parsed_schedules(pages))


def drop_blank_rows(pages: DataFrame) -> DataFrame:
    """Schedule rows without all-empty and spacer rows."""
    return (_rows(pages).where(~F.col("blank") & ~F.col("spacer"))
            .select("url", "competition_id", "season", "row_pos", "row_class", "cells"))


def completed_games(pages: DataFrame) -> DataFrame:
    """Rows of played games without a note."""
    return _rows(pages).where("completed").select("url", "competition_id", "season", "row_pos", "cells")


def typed_fixtures(pages: DataFrame) -> DataFrame:
    """Fixture columns of completed rows, typed."""
    return _rows(pages).where("completed").select(
        "url", "row_pos", "gameweek", "date", "home_team", "score", "away_team")


def tag_scope(pages: DataFrame) -> DataFrame:
    """Competition and season of every completed row, taken from the page's request, not its text."""
    return _rows(pages).where("completed").select("url", "row_pos", "season", "competition_id")


def link_ids(pages: DataFrame) -> DataFrame:
    """Game and team ids from the links of completed rows ('' when a link misses the pattern)."""
    return _rows(pages).where("completed").select("url", "row_pos", "id", "home_id", "away_id")


def attach_ids(pages: DataFrame) -> DataFrame:
    """Typed completed fixtures with the ids of the same row.

    Fixture fields and ids are read from the same parsed row, so pairing them
    is exact by construction and costs no join.
    """
    return _rows(pages).where("completed").select(
        "url", "row_pos", "gameweek", "date", "home_team", "score", "away_team", "id", "home_id", "away_id")


# ---------------------------------------------------------------------------
# The calendar.

def schedule_path(competition_id: int, season: str) -> str:
    return f"/en/comps/{competition_id}/{season}/schedule/"


def requested_pairs(spark: SparkSession, competition_ids: Sequence[int], seasons: Sequence[str]) -> DataFrame:
    """Every requested competition with every season, in request order, with its schedule path."""
    rows, seen = [], set()
    for ci, c in enumerate(competition_ids):
        for si, s in enumerate(seasons):
            if (int(c), s) in seen:
                continue
            seen.add((int(c), s))
            rows.append((int(c), s, schedule_path(int(c), s), f"sched_{s}_{int(c)}_1", len(rows)))
    return spark.createDataFrame(
        rows, "competition_id bigint, season string, path string, table_id string, request_pos bigint")


def season_calendar(pages: DataFrame,
                    competition_ids: Sequence[int] | None = None,
                    seasons: Sequence[str] | None = None,
                    max_gameweek: int | None = 100,
                    strict: bool = False,
                    with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Completed games of the requested competitions and seasons, and the rejected pairs.

    Without lists, every saved schedule is read. A pair with no saved page, no
    table, a page that ends inside the table, or a completed row holding a null (unreadable Wk or Date, blank
    team or score) gives no rows and a reject; the check runs before the
    gameweek cap. In strict mode any reject fails the job.

    Returns ``(calendar, rejects)``; rejects have ``competition_id, season, reason``.
    ``with_position`` adds the source ``url`` and ``row_pos`` of every row.
    """
    if (competition_ids is None) != (seasons is None):
        raise ValueError("give both competition_ids and seasons, or neither")
    if competition_ids is not None:
        spark = pages.sparkSession
        pairs = requested_pairs(spark, competition_ids, seasons)
        paths = [schedule_path(int(c), s) for c in competition_ids for s in seasons]
        parsed = newest_parsed_schedules(pages, paths)
        found = parsed.select("competition_id", "season")
        missing = (pairs.join(found, ["competition_id", "season"], "left_anti")
                   .select("competition_id", "season", F.lit("no_page").alias("reason")))
    else:
        parsed = newest_parsed_schedules(pages)
        missing = None

    reason = F.col("reject_reason")
    rejects = _side_output(parsed, reason, "competition_id", "season")
    if missing is not None:
        rejects = rejects.unionByName(missing)

    if strict:
        unsaved = missing.first() if missing is not None else None
        if unsaved is not None:
            raise ValueError(f"no saved schedule for competition {unsaved['competition_id']}, season {unsaved['season']}")
        kept = F.when(reason.isNull(), F.col("rows")).otherwise(F.raise_error(F.concat(
            F.lit("schedule rejected for competition "), F.col("competition_id").cast("string"),
            F.lit(", season "), F.col("season"), F.lit(": "), reason)))
    else:
        kept = F.filter(F.col("rows"), lambda r: reason.isNull())
    calendar = explode_rows(parsed, kept).where("completed")
    if max_gameweek is not None:
        calendar = calendar.where(F.col("gameweek") <= F.lit(int(max_gameweek)))
    extra = ["url", "row_pos"] if with_position else []
    return calendar.select(*schemas.CALENDAR_COLUMNS, *extra), rejects


def season_calendar_for(pages: DataFrame, pairs: DataFrame,
                        max_gameweek: int | None = 100) -> tuple[DataFrame, DataFrame]:
    """``season_calendar`` for a DataFrame of ``(competition_id, season)`` pairs.

    Pages are matched to the pairs' schedule paths by a semi-join before the
    newest-snapshot aggregation. Rows keep ``url`` and ``row_pos``.
    """
    paths = pairs.select("competition_id", "season",
                         F.format_string("/en/comps/%d/%s/schedule/", "competition_id", "season").alias("_path"))
    wanted = pages.join(paths.select("_path"), P.url_path(F.col("url")) == F.col("_path"), "left_semi")
    parsed = parse_schedules(P.newest_schedule_pages(wanted))
    reason = F.col("reject_reason")
    missing = (paths.join(parsed.select("competition_id", "season"), ["competition_id", "season"], "left_anti")
               .select("competition_id", "season", F.lit("no_page").alias("reason")))
    rejects = _side_output(parsed, reason, "competition_id", "season").unionByName(missing)
    calendar = explode_rows(parsed, F.filter(F.col("rows"), lambda r: reason.isNull())).where("completed")
    if max_gameweek is not None:
        calendar = calendar.where(F.col("gameweek") <= F.lit(int(max_gameweek)))
    return calendar.select(*schemas.CALENDAR_COLUMNS, "url", "row_pos"), rejects


def gameweek_cap(calendar: DataFrame, max_gameweek: int = 100) -> DataFrame:
    """Calendar rows up to and including ``max_gameweek``."""
    return calendar.where(F.col("gameweek") <= F.lit(int(max_gameweek)))


def unplayed_fixtures(pages: DataFrame) -> DataFrame:
    """Fixtures in the newest schedules that have not been played yet."""
    rows = _rows(pages).where(~F.col("blank") & ~F.col("spacer") & ~F.col("header"))
    report = F.try_element_at(F.col("cells"), F.lit("Match Report"))
    unplayed = F.col("score").isNull() & F.coalesce(report != "Match Report", F.lit(True))
    return rows.where(unplayed).select(
        "competition_id", "season", "gameweek", "date", "home_id", "away_id", "home_team", "away_team",
        F.col("note"))


def noted_games(pages: DataFrame) -> DataFrame:
    """Schedule rows carrying a note (postponed, cancelled, awarded), with whether they were played."""
    rows = _rows(pages).where(~F.col("blank") & ~F.col("spacer") & ~F.col("header"))
    return rows.where(F.col("note").isNotNull()).select(
        "competition_id", "season", "row_pos", "gameweek", "date", "home_team", "away_team", "note",
        F.coalesce(F.try_element_at(F.col("cells"), F.lit("Match Report")) == "Match Report",
                   F.lit(False)).alias("has_report"))


def reconcile_counts(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Per schedule, completed fixtures (header pass) against id rows (cell pass)."""
    parsed = newest_parsed_schedules(pages)
    n_fixtures = F.size(F.filter(F.col("rows"), lambda r: r["completed"])).cast("bigint")
    n_ids = F.size(F.filter(F.col("rows"), lambda r: r["id_row"])).cast("bigint")
    out = parsed.select(
        "competition_id", "season",
        F.when(F.col("table_found"), n_fixtures).alias("n_fixtures"),
        F.when(F.col("table_found"), n_ids).alias("n_ids"),
    ).withColumn("ok", F.coalesce(F.col("n_fixtures") == F.col("n_ids"), F.lit(False)))
    if strict:
        out = out.withColumn("ok", F.when(F.col("ok"), F.col("ok")).otherwise(F.raise_error(F.concat(
            F.lit("fixture and id counts differ for competition "), F.col("competition_id").cast("string"),
            F.lit(", season "), F.col("season")))))
    return out
