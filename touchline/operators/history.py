"""Coverage of the saved pages: snapshots over time, missing pages, sampling.

These jobs watch the crawl rather than load it: which games became complete
between two snapshots of a schedule, which new games still lack a usable
match page, how far each competition and season is covered, and a seeded
sample of extracted reports for a manual check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import loads as L
from touchline.operators import match as MT
from touchline.operators import schedule as S
from touchline.sources import pages as P


def schedule_changes(pages: DataFrame, max_gameweek: int = 100) -> DataFrame:
    """Per schedule URL and snapshot, the game ids completed in it but not in the snapshot before.

    Every snapshot (distinct ``fetched_at``; the greatest page on a tie) is
    parsed once into its calendar ids. Only the narrow ``(url, fetched_at)``
    list is numbered per URL; each ``(url, id)`` then looks at the snapshot
    numbers it appears in, and a snapshot is a change for that id when the
    id is missing from the snapshot right before it. The window is keyed by
    URL and id, so even a URL saved thousands of times spreads across tasks.
    """
    competition, season = P.schedule_scope(F.col("url"))
    schedules = pages.where(P.url_path(F.col("url")).rlike(P.SCHEDULE_PATH))
    parsed = S.parse_schedules(P.settled_saves(schedules).select(
        "url", competition.alias("competition_id"), season.alias("season"), "fetched_at", "html"))
    reason = F.col("reject_reason")
    ids = F.array_distinct(F.transform(
        F.filter(F.col("rows"), lambda r: reason.isNull() & r["completed"] & (r["gameweek"] <= max_gameweek)),
        lambda r: r["id"]))
    completed = parsed.select("url", "fetched_at", F.explode_outer(ids).alias("id")).where(F.col("id").isNotNull()).distinct()

    by_url = Window.partitionBy("url").orderBy("fetched_at")
    timeline = (schedules.select("url", "fetched_at").distinct()
                .withColumn("position", F.row_number().over(by_url))
                .withColumn("previous_fetched_at", F.lag("fetched_at").over(by_url)))
    by_id = Window.partitionBy("url", "id").orderBy("position")
    placed = (completed.join(timeline, ["url", "fetched_at"])
              .withColumn("position_before", F.lag("position").over(by_id)))
    changed = placed.where(F.col("position_before").isNull()
                           | (F.col("position_before") != F.col("position") - 1))
    return changed.select("url", "fetched_at", "previous_fetched_at", "id")


def schedule_audit(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What became of every row of every saved schedule: ``(snapshots, faulty_rows)``.

    A row counts once: as blank (empty, spacer or repeated header), noted, unplayed, faulty, or a game. Faults are
    'bad:' and a column: a gameweek or date that is blank or unreadable, a blank team or score, an id that its link
    lacks. ``reasons`` are the snapshot's faults, with 'no_table' or 'cut_off' (the page ends inside the table; its last,
    unfinished row isn't counted). Pages are read where they lie; only the counts are shuffled.
    """
    competition, season = P.schedule_scope(F.col("url"))
    schedules = pages.where(P.url_path(F.col("url")).rlike(P.SCHEDULE_PATH))
    parsed = S.parse_schedules(P.settled_saves(schedules).select(
        "url", competition.alias("competition_id"), season.alias("season"), "fetched_at", "html"))

    def judged(row: Column) -> Column:
        missing = {c: row[c].isNull() for c in ("gameweek", "date", "home_team", "score", "away_team")}
        missing |= {c: row[c] == "" for c in ("id", "home_id", "away_id")}
        faults = F.array_compact(F.array(*[F.when(is_bad, F.lit(f"bad:{c}")) for c, is_bad in missing.items()]))
        played = F.coalesce(F.try_element_at(row["cells"], F.lit("Match Report")) == "Match Report", F.lit(False))
        kind = (F.when(row["blank"] | row["spacer"] | row["header"], "blank").when(row["note"].isNotNull(), "noted")
                .when(~played, "unplayed").when(F.size(faults) > 0, "faulty").otherwise("games"))
        return F.struct(row["row_pos"].alias("row_pos"), kind.alias("kind"), F.when(kind == "faulty", faults).alias("faults"))

    keys = ["url", "fetched_at", "competition_id", "season"]
    rows = F.transform(F.coalesce("rows", F.array().cast(parsed.schema["rows"].dataType)), judged)
    read = parsed.select(*keys, "table_found", "whole", rows.alias("judged")).dropDuplicates(["url", "fetched_at"])

    def of_kind(kind: str) -> Column:
        return F.filter("judged", lambda r: r["kind"] == kind)

    faults = F.flatten(F.transform(of_kind("faulty"), lambda r: r["faults"]))
    page = F.array_compact(F.array(F.when(~F.col("table_found"), "no_table").when(~F.col("whole"), "cut_off")))
    snapshots = read.select(
        *keys, F.size("judged").cast("bigint").alias("n_rows"),
        *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("blank", "noted", "unplayed", "faulty", "games")],
        F.array_sort(F.array_distinct(F.concat(faults, page))).alias("reasons"))
    faulty = read.select("url", "fetched_at", F.inline_outer(of_kind("faulty"))).where("row_pos is not null")
    return snapshots, faulty.select("url", "fetched_at", "row_pos", "faults")


def stale_schedules(pages: DataFrame) -> DataFrame:
    """Schedules whose newest snapshot is older than the newest page of one of their games: fetch these again.

    A game belongs to a schedule if any snapshot links its report, or lists its
    two teams on its day (before a game, the report link is missing). Error pages
    name no teams and don't count. ``n_newer`` counts the games with a newer page,
    ``n_unlisted`` those that the newest snapshot doesn't show as played. Every page
    is parsed where it is read; only rows of ids and dates are shuffled.
    """
    competition, season = P.schedule_scope(F.col("url"))
    schedules = pages.where(P.url_path(F.col("url")).rlike(P.SCHEDULE_PATH))
    snapshots = S.parse_schedules(schedules.select(
        "url", competition.alias("competition_id"), season.alias("season"), "fetched_at", "html"))
    row = ["url", "id", "home_id", "away_id", "date"]
    shown = F.coalesce(F.try_element_at("cells", F.lit("Match Report")) == "Match Report", F.lit(False))
    listed = (S.explode_rows(snapshots).select(*row, F.lit(False).alias("shown"))
              .union(S.explode_rows(S.newest_parsed_schedules(pages)).select(*row, shown))
              .groupBy(*row).agg(F.max("shown").alias("shown")))

    matches = pages.where(P.url_path(F.col("url")).rlike(P.MATCH_PATH)).select(
        P.match_game_id(F.col("url")).alias("game_id"), "fetched_at", "html")
    squads = F.col("teams")["scorebox"]["squads"]
    usable = F.when(F.size(squads) >= 2, F.struct(
        F.col("fetched_at").alias("match_at"), F.get(squads, 0).alias("home_id"), F.get(squads, 1).alias("away_id"),
        F.col("teams")["played_on"].alias("date")))
    games = (MT.page_teams(matches).groupBy("game_id").agg(F.max(usable).alias("newest"))
             .where(F.col("newest").isNotNull()).select("game_id", "newest.*"))

    found = ["url", "game_id", "match_at"]
    by_link = listed.join(games.select("game_id", "match_at"), F.col("id") == F.col("game_id")).select(*found, "shown")
    by_teams = listed.drop("id").join(games, ["home_id", "away_id", "date"]).select(*found, "shown")
    newest = schedules.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    newer = (by_link.union(by_teams).groupBy(*found).agg(F.max("shown").alias("shown"))
             .join(newest, "url").where(F.col("match_at") > F.col("fetched_at")))
    return newer.groupBy("url", "fetched_at").agg(
        F.max("match_at").alias("newest_match_at"), F.count(F.lit(1)).alias("n_newer"),
        F.count_if(~F.col("shown")).alias("n_unlisted"),
    ).select("url", competition.alias("competition_id"), season.alias("season"), "fetched_at", "newest_match_at",
             "n_newer", "n_unlisted")


def missing_match_pages(new_games: DataFrame, pages: DataFrame) -> DataFrame:
    """New games that cannot load: no saved match page, or an error page as the newest one."""
    per_game = L.one_per_game(new_games)
    found = L.game_match_pages(pages, per_game).select(
        "game_id", L.has_scorebox(F.col("html")).alias("is_page"))
    joined = per_game.join(found, "game_id", "left")
    reason = F.when(F.col("is_page").isNull(), F.lit("no_page")).when(~F.col("is_page"), F.lit("error_page"))
    return (joined.select(F.col("game_id").alias("id"), "competition_id", "season", "gameweek", "date",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def scope_coverage(pages: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Per competition and season: schedule saved, completed, stored, new and loadable game counts.

    The calendar is read once for the completed and new counts: each row is
    flagged as stored or not by a left join with the stored ids of the saved
    schedules' competitions and seasons. Match pages are semi-joined with the
    new ids, so the page side is never the one broadcast.
    """
    keys = ["competition_id", "season"]
    calendar, _ = S.season_calendar(pages)
    scopes_saved = L.schedule_scopes(pages)
    stored_ids = (L.stored_game_ids(stored_games, scopes_saved, scopes_saved)
                  .select(F.col("id").alias("_stored_id")).distinct().withColumn("_is_stored", F.lit(True)))
    flagged = (calendar.join(stored_ids, calendar["id"].eqNullSafe(stored_ids["_stored_id"]), "left")
               .select(*keys, "id", F.col("_is_stored").isNull().alias("is_new")))
    counts = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_completed"),
                                        F.count_if("is_new").alias("n_new"))
    keyed = flagged.where(F.col("is_new") & (F.col("id") != "")).select(
        F.col("id").alias("game_id"), *keys).distinct()
    usable = L.game_match_pages(pages, keyed).where(L.has_scorebox(F.col("html"))).select("game_id")
    loadable = (keyed.join(usable, "game_id", "left_semi").groupBy(*keys)
                .agg(F.count_distinct("game_id").alias("n_loadable")))
    schedules = scopes_saved.withColumn("has_schedule", F.lit(True))
    stored = (stored_games.where(F.col("id") != "").groupBy(*keys)
              .agg(F.count_distinct("id").alias("n_stored")))
    scopes = schedules.select(*keys).unionByName(stored_games.select(*keys)).distinct()
    out = scopes
    for part in (schedules, counts, stored, loadable):
        out = out.join(part, keys, "left")
    return out.select(
        *keys,
        F.coalesce("has_schedule", F.lit(False)).alias("has_schedule"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_completed", "n_stored", "n_new", "n_loadable")])


def audit_sample(games: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded sample of games, each kept with probability ``fraction``.

    The draw hashes the game id with the seed: the same seed gives the same
    games, and the sample is taken before any match page is read.
    """
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale)) / F.lit(float(scale))
    return games.where(draw < F.lit(fraction))
