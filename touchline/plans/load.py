"""Incremental loads: validate, find what is new, write teams, reports, games.

One load is one Spark job graph over all requested competitions and
seasons, not a loop over pages. The set of accepted new games is staged
with ``checkpoint()`` (written to the cluster's checkpoint directory) before
the first write: a lazy anti-join against a table would otherwise evaluate
to nothing once that table has been appended to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import loads as L
from touchline.operators import match as MT
from touchline.operators import schedule as S
from touchline.plans.store import Appended, PublishedTables, Targets, missing_games, missing_reports, missing_teams, write_rows
from touchline.sources import warehouse as W


Store = Targets | PublishedTables


class InvalidParameters(ValueError):
    """Load parameters failed validation; nothing was written."""


@dataclass
class LoadResult:
    """What a load appended and what it skipped, with reasons."""

    games: DataFrame
    reports: DataFrame
    teams: DataFrame
    n_games: int
    n_reports: int
    n_teams: int
    skipped_pairs: DataFrame
    skipped_games: DataFrame


def validate_parameters(spark: SparkSession, competition_ids: str, seasons: str,
                        max_gameweek: str | None) -> tuple[list[int], list[str], int | None]:
    """Check load parameters with the same rules as stored load requests."""
    row = spark.createDataFrame(
        [(0, competition_ids, seasons, max_gameweek)],
        "request_id bigint, competition_ids string, seasons string, max_gameweek string")
    checked = L.validate_requests(row).first()
    if checked["error"] is not None:
        raise InvalidParameters(f"invalid {checked['error']}: "
                                f"competition_ids={competition_ids!r}, seasons={seasons!r}, "
                                f"max_gameweek={max_gameweek!r}")
    return list(checked["competition_ids"]), list(checked["seasons"]), checked["max_gameweek"]


def _stage_new_games(pages: DataFrame, calendar: DataFrame, stored_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage the report sides of new games; return ``(staged_sides, new_calendar_rows)``."""
    new = L.anti_join_ids(calendar, stored_ids).checkpoint()
    # The staged games are counted, so their ids are broadcast to the page
    # scan only when their measured size fits; otherwise the planner decides.
    n_ids = new.select("id").distinct().count()
    sides = MT.report_sides(L.game_facts(pages, new, L.ids_fit_broadcast(pages.sparkSession, n_ids)))
    return sides.checkpoint(), new


def _rows_to_write(new: DataFrame, staged: DataFrame, targets: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Teams, reports and games of the accepted staged games that the targets lack."""
    accepted = staged.where("game_ok")
    calendar_rows = new.join(accepted.select(F.col("game_id").alias("id")).distinct(), "id", "left_semi")
    games = accepted.where(F.col("location") == "home").select(
        F.col("game_id").alias("id"), "competition_id", "date", "season", "gameweek")
    spark = staged.sparkSession
    stored_teams = targets.read_teams(spark)
    return (missing_teams(L.new_teams(calendar_rows, stored_teams), stored_teams),
            missing_reports(accepted, targets.read_reports(spark)), missing_games(games, targets.read_games(spark)))


def _write_in_batches(teams: DataFrame, reports: DataFrame, games: DataFrame, new: DataFrame, staged: DataFrame,
                      order: DataFrame, batch_size: int, targets: Store) -> Appended:
    """Write consecutive accepted games in batches, each with its reports and the teams it is first to bring.

    The targets were compared once, so a batch only filters the staged rows and writes them.
    """
    firsts = new.groupBy("id", "competition_id", "season").agg(F.min("row_pos").alias("row_pos"))
    accepted = staged.where("game_ok").select(F.col("game_id").alias("id")).distinct()
    batches = (L.assign_batches(firsts.join(accepted, "id", "left_semi"), order, batch_size)
               .groupBy("id").agg(F.min("batch").alias("batch")).checkpoint())
    brought = L.union_teams(new.join(batches, "id"), "batch").groupBy("id").agg(F.min("batch").alias("batch"))
    teams = teams.join(brought, "id").checkpoint()
    reports = reports.join(batches.withColumnRenamed("id", "game_id"), "game_id").checkpoint()
    games = games.join(batches, "id").checkpoint()
    added = [Appended(0, 0, 0)]
    for batch in range(1, (batches.agg(F.max("batch")).first()[0] or 0) + 1):
        part = F.col("batch") == batch
        added.append(targets.write(teams.where(part).select(*teams.columns[:-1]), reports.where(part).select(*schemas.REPORT_COLUMNS),
                                   games.where(part).select(*schemas.GAME_COLUMNS)))
    return Appended(*map(sum, zip(*added, strict=True)))


def _skipped_games(new: DataFrame, staged: DataFrame) -> DataFrame:
    empty = new.where(F.col("id") == "").select(
        F.col("id").alias("game_id"), F.lit(None).cast("string").alias("team_id"), F.lit("empty_id").alias("reason"))
    rejected = (staged.where(~F.col("game_ok"))
                .select("game_id", "team_id", F.explode("reasons").alias("reason")).distinct())
    return empty.unionByName(rejected)


def load(pages: DataFrame, targets: Store, competition_ids: Sequence[int], seasons: Sequence[str],
         max_gameweek: int | None = None, strict: bool = False, batch_size: int | None = None) -> LoadResult:
    """Load the requested competitions and seasons into ``targets``; parameters already typed.

    With ``batch_size``, accepted games are written in consecutive batches
    of that many games (teams, reports, games per batch), so a failure
    loses at most one batch and a rerun writes exactly what is missing. Every
    batch is three writes in turn: take large ones for long backfills.
    """
    spark = pages.sparkSession
    cap = 100 if max_gameweek is None else int(max_gameweek)
    calendar, pair_rejects = S.season_calendar(pages, competition_ids, seasons, cap, strict=strict,
                                               with_position=True)
    stored = L.stored_game_ids(targets.read_games(spark), competition_ids, seasons)
    staged, new = _stage_new_games(pages, calendar, stored)
    if strict:
        bad = staged.where(~F.col("game_ok")).select("game_id", "reasons").first()
        if bad is not None:
            raise ValueError(f"match page rejected for game {bad['game_id']}: {', '.join(bad['reasons'])}")
    skipped_games = _skipped_games(new, staged)
    teams, reports, games = _rows_to_write(new, staged, targets)
    if batch_size is None:
        added = targets.write(teams, reports, games)
    else:
        order = S.requested_pairs(spark, competition_ids, seasons)
        added = _write_in_batches(teams, reports, games, new, staged, order, batch_size, targets)
    return LoadResult(games, reports, teams, added.games, added.reports, added.teams, pair_rejects, skipped_games)


def incremental_update(pages: DataFrame, targets: Store, competition_ids: str, seasons: str,
                       max_gameweek: str | None = None, strict: bool = False) -> LoadResult:
    """Validated incremental load from text parameters ('9,11', '2022-2023,2023-2024', '21').

    Invalid parameters raise ``InvalidParameters`` before anything is read
    or written. A second run appends nothing.
    """
    comps, season_list, cap = validate_parameters(pages.sparkSession, competition_ids, seasons, max_gameweek)
    return load(pages, targets, comps, season_list, cap, strict=strict)


def weekly_update(pages: DataFrame, targets: Store) -> LoadResult:
    """The scheduled weekly load: competition 9, season 2023-2024, gameweeks up to 21."""
    return incremental_update(pages, targets, "9", "2023-2024", "21")


def backfill(pages: DataFrame, targets: Store, competition_ids: Sequence[int], seasons: Sequence[str],
             max_gameweek: int | None = None, strict: bool = False,
             batch_size: int | None = None) -> LoadResult:
    """Load many competitions and seasons in one job, without parameter validation.

    Resumable: every sink skips stored keys and games are written last, so
    rerunning after a failure appends exactly what is still missing.
    """
    return load(pages, targets, list(competition_ids), list(seasons), max_gameweek,
                strict=strict, batch_size=batch_size)


# ---------------------------------------------------------------------------
# A queue of stored load requests.


def _first_requests(pairs: DataFrame) -> DataFrame:
    """The requests that are first to admit some gameweek of a pair: those above ``above`` up to ``cap``.

    ``pairs`` are reduced to one request per cap before the window, so a pair
    that many requests name does not gather them in one task.
    """
    per_cap = pairs.groupBy("competition_id", "season", "cap").agg(F.min("place").alias("place"))
    earlier = (Window.partitionBy("competition_id", "season").orderBy("place")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (per_cap.withColumn("above", F.max("cap").over(earlier))
            .where(F.col("above").isNull() | (F.col("cap") > F.col("above"))))


def _rows_by_request(calendar: DataFrame, pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Calendar rows with the ``place`` of each request that has to look at them.

    A game listed once, and stored nowhere but under its own pair, is settled by
    the first request that covers it: every later one finds it stored, or
    rejects its page again. Only games listed or stored in several ways meet all
    requests that cover them.
    """
    rows = calendar.where(F.col("id") != "")
    listings = rows.select("id", "competition_id", "season", "gameweek", "date", "home_id", "away_id").distinct()
    several = listings.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    elsewhere = listings.select("id", "competition_id", "season").join(stored.select(
        "id", F.col("competition_id").alias("stored_competition"), "stored_season"), "id").where(
        (F.col("competition_id") != F.col("stored_competition")) | (F.col("season") != F.col("stored_season")))
    unsettled = several.union(elsewhere.select("id")).distinct()

    scope = ["competition_id", "season"]
    once = (rows.join(unsettled, "id", "left_anti").join(_first_requests(pairs), scope)
            .where((F.col("gameweek") <= F.col("cap"))
                   & (F.col("above").isNull() | (F.col("gameweek") > F.col("above")))))
    again = rows.join(unsettled, "id", "left_semi").join(pairs, scope).where(F.col("gameweek") <= F.col("cap"))
    return once.select("place", *rows.columns).union(again.select("place", *rows.columns))


@dataclass
class QueueRun:
    """What a queue of requests did. ``place`` tells which request: a struct that sorts in queue order.

    ``checked``: place and validation error of every request. ``rejected_pairs``: place, competition_id, season, reason.
    ``games``, ``teams``, ``reports``: place and the rows that the request appended. ``skipped_games``: place and id of
    new games that a request could not load.
    """

    checked: DataFrame
    rejected_pairs: DataFrame
    games: DataFrame
    teams: DataFrame
    reports: DataFrame
    skipped_games: DataFrame


def run_queue(requests: DataFrame, pages: DataFrame, targets: Store) -> QueueRun:
    """Run stored load requests in submission order.

    The tables end as if the requests had been loaded one after another, by
    ``submitted_at`` and ``request_id``, each against what the ones before it
    left. Stored tables only grow, so this is decided for all requests at once:
    each looks at its own schedule rows, a game belongs to the first request that
    finds it new and accepts its page, and a team's name comes from the first
    request that brings the team. All rows are then written in
    one go. A request that is invalid or names a pair without a usable
    schedule appends nothing.
    """
    spark = pages.sparkSession
    # A request's place in the queue. Comparing places orders requests without
    # gathering them in one task; the typed text tells apart requests that share an id.
    texts = ["competition_ids", "seasons", "max_gameweek"]
    place = F.struct("submitted_at", "request_id", *texts)
    checked = L.validate_requests(requests.select(place.alias("request_id"), *texts)).withColumnRenamed(
        "request_id", "place").distinct().checkpoint()
    valid = checked.where(F.col("error").isNull()).select(
        "place", F.array_sort(F.array_distinct("competition_ids")).alias("competition_ids"),
        F.array_sort(F.array_distinct("seasons")).alias("seasons"),
        F.coalesce("max_gameweek", F.lit(100)).cast("bigint").alias("cap"))

    def pairs_of(queue: DataFrame) -> DataFrame:
        return queue.select("place", "cap", F.explode("competition_ids").alias("competition_id"), "seasons").select(
            "place", "cap", "competition_id", F.explode("seasons").alias("season"))

    calendar, pair_rejects = S.season_calendar_for(
        pages, pairs_of(valid).select("competition_id", "season").distinct(), max_gameweek=None)
    calendar = calendar.checkpoint()
    rejected_pairs = pairs_of(valid).join(pair_rejects.checkpoint(), ["competition_id", "season"]).select(
        "place", "competition_id", "season", "reason")
    usable = valid.join(rejected_pairs, "place", "left_anti").checkpoint()
    # A request that repeats an earlier one finds nothing new.
    queue = usable.groupBy("competition_ids", "seasons", "cap").agg(F.min("place").alias("place")).checkpoint()
    scopes = queue.select("place", "competition_ids", "seasons")

    stored = targets.read_games(spark).select(
        "id", "competition_id", F.col("season").alias("stored_season")).distinct().checkpoint()
    seen = _rows_by_request(calendar, pairs_of(queue), stored)
    known = stored.select(F.col("id").alias("stored_id"), F.col("competition_id").alias("stored_competition"),
                          "stored_season")
    in_scope = (F.array_contains("competition_ids", F.col("stored_competition"))
                & F.array_contains("seasons", F.col("stored_season")))
    new = (seen.join(scopes, "place")
           .join(known, (F.col("id") == F.col("stored_id")) & in_scope, "left_anti").checkpoint())

    ids = new.select(F.col("id").alias("game_id")).distinct()
    found = L.game_match_pages(pages, ids, L.ids_fit_broadcast(spark, ids.count()))
    facts = MT.parse_match_pages(found).select("game_id", "facts")
    listing = ["competition_id", "season", "gameweek", "date", "home_id", "away_id"]
    pick = F.min(F.struct(*listing)).alias("game")
    games = new.groupBy("place", F.col("id").alias("game_id")).agg(pick).select("place", "game_id", "game.*")
    accepted = MT.report_sides(games.join(facts, "game_id", "left"), accepted=True).checkpoint()
    refused = games.join(accepted, ["place", "game_id"], "left_anti").select("game_id", *listing).distinct().checkpoint()

    # The request that appends a game, and the pair it is stored under from then on.
    first = (accepted.groupBy("game_id")
             .agg(F.min(F.struct("place", "competition_id", "season", "date", "gameweek")).alias("first"))
             .join(stored.select(F.col("id").alias("game_id")), "game_id", "left_anti").checkpoint())
    stored_since = (
        accepted.select("place", "game_id").distinct().join(scopes, "place").join(first, "game_id")
        .withColumn("stored_competition", F.col("first.competition_id"))
        .withColumn("stored_season", F.col("first.season"))
        .where((F.col("place") > F.col("first.place")) & in_scope).select("place", "game_id"))
    accepted = accepted.join(stored_since, ["place", "game_id"], "left_anti")

    # Every request that lists a refused game, or one without an id, meets it again, unless another one has stored it.
    again = calendar.join(refused.select(F.col("game_id").alias("id")), "id", "left_semi").unionByName(calendar.where("id = ''"))
    met = (again.join(pairs_of(usable), ["competition_id", "season"]).where(F.col("gameweek") <= F.col("cap"))
           .groupBy("place", F.col("id").alias("game_id")).agg(pick).select("place", "game_id", "game.*"))
    met = (met.where("game_id = ''").select("place", "game_id")
           .union(met.join(refused, ["game_id", *listing], "left_semi").select("place", "game_id"))
           .join(usable.select("place", "competition_ids", "seasons"), "place"))
    since = first.select(F.col("game_id").alias("stored_id"), F.col("first.place").alias("since"),
                         F.col("first.competition_id").alias("stored_competition"), F.col("first.season").alias("stored_season"))
    skipped = (met.join(known, (F.col("game_id") == F.col("stored_id")) & in_scope, "left_anti")
               .join(since, (F.col("game_id") == F.col("stored_id")) & (F.col("place") > F.col("since")) & in_scope, "left_anti")
               .select("place", F.col("game_id").alias("id")))

    brought = new.withColumnRenamed("id", "game_id").join(accepted, ["place", "game_id"], "left_semi")
    names = (L.union_teams(brought, "place").groupBy("id").agg(F.min(F.struct("place", "name")).alias("first"))
             .select("id", "first.name", "first.place"))
    teams = missing_teams(names.select("id", "name"), targets.read_teams(spark))
    reports = accepted.groupBy("id").agg(F.min_by(F.struct(*schemas.REPORT_COLUMNS), "place").alias("report"), F.min("place").alias("place"))
    written = missing_reports(reports.select("report.*"), targets.read_reports(spark))
    owners = first.select(F.col("game_id").alias("id"), F.col("first.place").alias("place"), "first")
    appended = missing_games(owners.select("id", *[F.col("first")[c].alias(c) for c in schemas.GAME_COLUMNS[1:]]), targets.read_games(spark))
    targets.write(teams, written, appended)
    return QueueRun(checked.select("place", "error"), rejected_pairs, *[
        rows.join(places.select("id", "place"), "id") for rows, places in ((appended, owners), (teams, names), (written, reports))], skipped)


def request_queue(requests: DataFrame, pages: DataFrame, targets: Store) -> tuple[DataFrame, DataFrame]:
    """Run stored load requests (see ``run_queue``); returns ``(appended, failed_requests)``.

    ``appended`` has the games with the request that appended each; failed requests are listed with their reason.
    """
    run = run_queue(requests, pages, targets)
    request = F.col("place.request_id").alias("request_id")
    invalid = run.checked.where(F.col("error").isNotNull()).select(request, F.concat(F.lit("invalid "), F.col("error")).alias("reason"))
    unusable = run.rejected_pairs.groupBy("place").agg(F.concat(F.lit("unusable schedule: "), F.array_join(F.sort_array(F.collect_set(
        F.format_string("%d/%s %s", "competition_id", "season", "reason"))), ", ")).alias("reason"))
    return run.games.select(request, *schemas.GAME_COLUMNS), invalid.unionByName(unusable.select(request, "reason"))


def load_history(requests: DataFrame, pages: DataFrame, targets: Store, history: str) -> DataFrame:
    """Run stored load requests (see ``run_queue``) and add a row for each to the history table, failed ones included.

    ``run`` numbers the requests in queue order, after the runs that the table already has. ``error`` is the
    field that failed validation, or 'schedule' if a requested pair has no usable schedule; such a run appends
    nothing. The counts are of the rows that the run itself appended: a repeated run adds none, one that mends a broken
    load only what was missing. Returns the rows added. Queues are typed by hand, so numbering them in one task is no burden.
    """
    spark, place = pages.sparkSession, "place"
    run = run_queue(requests, pages, targets)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(place).agg(F.count(F.lit(1)).alias(name))

    def listed(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return rows.groupBy(place).agg(F.sort_array(F.collect_set(value)).alias(name))

    out = run.checked
    for part in (counted(run.games, "n_games"), counted(run.teams, "n_teams"), counted(run.reports, "n_reports"),
                 listed(run.rejected_pairs, F.format_string("%d/%s", "competition_id", "season"), "skipped_pairs"),
                 listed(run.skipped_games, F.col("id"), "skipped_games")):
        out = out.join(part, place, "left")
    before = W.read_table(spark, history, schemas.LOAD_HISTORY).agg(F.max("run")).first()[0] or 0
    nothing = F.array().cast("array<string>")
    rows = out.select(
        (F.row_number().over(Window.orderBy(place)) + before).cast("bigint").alias("run"), "place.*",
        F.when(F.col("error").isNull() & F.col("skipped_pairs").isNotNull(), "schedule").otherwise(F.col("error")).alias("error"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_games", "n_teams", "n_reports")],
        *[F.coalesce(n, nothing).alias(n) for n in ("skipped_pairs", "skipped_games")],
    ).select(*schemas.LOAD_HISTORY.names).checkpoint()
    write_rows(rows, history)
    return rows
