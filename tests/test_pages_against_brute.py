"""Schedule and match-page jobs against the plain-Python reading in ``brute``."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.conftest import data_dir
from touchline import jobs

FOLDERS = os.environ.get("TOUCHLINE_BRUTE_FOLDERS", "sf0.01,odd").split(",")


def _pages(folder):
    t = pq.read_table(f"{data_dir(folder)}/saved_pages.parquet").to_pylist()
    return brute.newest((r["url"], r["fetched_at"], r["html"]) for r in t)


def _stored(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def _calendar_rows(df):
    return Counter(
        (r["gameweek"], str(r["date"]), r["home_team"], r["score"], r["away_team"], r["id"], r["home_id"],
         r["away_id"], r["season"], r["competition_id"]) for r in df.collect())


def _brute_new_games(folder):
    newest = _pages(folder)
    cal, _ = brute.calendar(newest)
    comps = {c for *_, c in cal} | {int(brute.SCHEDULE.match(u).group(1)) for u in newest if brute.SCHEDULE.match(u)}
    seasons = {brute.SCHEDULE.match(u).group(2) for u in newest if brute.SCHEDULE.match(u)}
    stored = {g["id"] for g in _stored(folder, "stored_games")
              if g["competition_id"] in comps and g["season"] in seasons}
    return newest, [r for r in cal if r[5] not in stored]


@pytest.mark.parametrize("folder", FOLDERS)
def test_season_calendar(spark, folder):
    newest = _pages(folder)
    expected, _ = brute.calendar(newest)
    got = _calendar_rows(jobs.season_calendar(spark, data_dir(folder)))
    assert got == Counter(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_games(spark, folder):
    _, expected = _brute_new_games(folder)
    got = _calendar_rows(jobs.new_games(spark, data_dir(folder)))
    assert got == Counter(expected)


def _brute_sides(folder):
    newest, new = _brute_new_games(folder)
    games = {}
    for r in sorted(new, key=lambda r: (r[9], r[8], r[0], r[1], r[6], r[7])):
        if r[5] and r[5] not in games:
            games[r[5]] = (r[6], r[7])
    sides = {}
    for gid, (h, a) in games.items():
        url = next((u for u in newest if brute.MATCH.match(u) and brute.MATCH.match(u).group(1) == gid), None)
        html = newest[url][1] if url else None
        sides[gid] = brute.match_sides(gid, h, a, html)
    return sides


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_reports_and_rejects(spark, folder):
    sides = _brute_sides(folder)
    expected_reports = {}
    expected_rejects = set()
    for gid, pair in sides.items():
        reasons = [r for _, rs in pair for r in rs]
        if reasons:
            for rep, rs in pair:
                for reason in (rs if rep.get("team_id") else []):
                    expected_rejects.add((gid, rep["team_id"], reason))
                if "no_page" in rs:
                    expected_rejects.add((gid, rep["team_id"], "no_page"))
        else:
            for rep, _ in pair:
                expected_reports[rep["id"]] = rep
    got = {r["id"]: r.asDict() for r in jobs.game_reports(spark, data_dir(folder)).collect()}
    assert set(got) == set(expected_reports)
    for key, rep in expected_reports.items():
        for col, value in rep.items():
            if isinstance(value, float):
                assert _close(got[key][col], value), (key, col)
            else:
                assert got[key][col] == value, (key, col)
    rejects = {tuple(r) for r in jobs.report_rejects(spark, data_dir(folder)).collect()}
    assert rejects == expected_rejects


@pytest.mark.parametrize("folder", FOLDERS)
def test_html_table_rows(spark, folder):
    newest = _pages(folder)
    expected = {}
    for url, (_, html, _) in newest.items():
        if brute.SCHEDULE.match(url):
            found, rows = brute.schedule_rows(url, html)
            for r in rows:
                expected[(url, r["row_pos"])] = (r["row_class"], r["cells"])
    got = {(r["url"], r["row_pos"]): (r["row_class"], dict(r["cells"]))
           for r in jobs.html_table_rows(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_unplayed_and_noted(spark, folder):
    newest = _pages(folder)
    unplayed, noted = Counter(), Counter()
    for url, (_, html, _) in newest.items():
        if not brute.SCHEDULE.match(url):
            continue
        m = brute.SCHEDULE.match(url)
        comp, season = int(m.group(1)), m.group(2)
        _, rows = brute.schedule_rows(url, html)
        for r in rows:
            if r["blank"] or r["spacer"] or r["header"]:
                continue
            report = r["cells"].get("Match Report")
            if r["score"] is None and report != "Match Report":
                unplayed[(comp, season, r["gameweek"], r["date"], r["home_id"], r["away_id"],
                          r["home_team"], r["away_team"], r["note"])] += 1
            if r["note"] is not None:
                noted[(comp, season, r["row_pos"], r["note"], report == "Match Report")] += 1
    got_unplayed = Counter((r["competition_id"], r["season"], r["gameweek"], None if r["date"] is None else str(r["date"]),
                            r["home_id"], r["away_id"], r["home_team"], r["away_team"], r["note"])
                           for r in jobs.unplayed_fixtures(spark, data_dir(folder)).collect())
    got_noted = Counter((r["competition_id"], r["season"], r["row_pos"], r["note"], r["has_report"])
                        for r in jobs.noted_games(spark, data_dir(folder)).collect())
    assert got_unplayed == unplayed
    assert got_noted == noted


def _brute_schedule_changes(folder):
    snapshots: dict = {}
    for r in pq.read_table(f"{data_dir(folder)}/saved_pages.parquet").to_pylist():
        if not brute.SCHEDULE.match(r["url"]):
            continue
        key = (r["url"], r["fetched_at"])
        if key not in snapshots or r["html"] > snapshots[key]:
            snapshots[key] = r["html"]
    by_url: dict = {}
    for (url, ts), html in snapshots.items():
        found, rows = brute.schedule_rows(url, html)
        done = [r for r in rows if r["completed"]]
        bad = not found or any(r[c] is None for r in done
                               for c in ("gameweek", "date", "home_team", "score", "away_team"))
        ids = set() if bad else {r["id"] for r in done if r["gameweek"] <= 100}
        by_url.setdefault(url, []).append((ts, ids))
    out = []
    for url, snaps in by_url.items():
        snaps.sort(key=lambda s: s[0])
        before_ts, before_ids = None, set()
        for ts, ids in snaps:
            out += [(url, ts, before_ts, i) for i in ids - before_ids]
            before_ts, before_ids = ts, ids
    return Counter(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_changes(spark, folder):
    got = Counter((r["url"], r["fetched_at"], r["previous_fetched_at"], r["id"])
                  for r in jobs.schedule_changes(spark, data_dir(folder)).collect())
    assert got == _brute_schedule_changes(folder)


def _has_scorebox(html):
    return any(n.tag == "div" and "scorebox" in n.classes() for n in brute.parse(html).iter())


@pytest.mark.parametrize("folder", FOLDERS)
def test_scope_coverage(spark, folder):
    newest = _pages(folder)
    calendar, _ = brute.calendar(newest)
    saved = {(int(m.group(1)), m.group(2)) for m in map(brute.SCHEDULE.match, newest) if m}
    comps, seasons = {c for c, _ in saved}, {s for _, s in saved}
    games = _stored(folder, "stored_games")
    stored_in_scope = {g["id"] for g in games if g["competition_id"] in comps and g["season"] in seasons}
    usable = {m.group(1) for m in map(brute.MATCH.match, newest) if m and _has_scorebox(newest[m.group(0)][1])}
    scopes = saved | {(g["competition_id"], g["season"]) for g in games}
    expected = {}
    for scope in scopes:
        rows = [r for r in calendar if (r[9], r[8]) == scope]
        new = [r for r in rows if r[5] not in stored_in_scope]
        expected[scope] = (
            scope in saved,
            len(rows),
            len({g["id"] for g in games if (g["competition_id"], g["season"]) == scope and g["id"] != ""}),
            len(new),
            len({r[5] for r in new if r[5] != "" and r[5] in usable}),
        )
    got = {(r["competition_id"], r["season"]): (r["has_schedule"], r["n_completed"], r["n_stored"], r["n_new"],
                                                r["n_loadable"])
           for r in jobs.scope_coverage(spark, data_dir(folder)).collect()}
    assert got == expected


def _scorebox_squads(html):
    root = brute.parse(html)
    box = next((d for d in root.find_all("div") if "scorebox" in d.classes()), None)
    squads = []
    for a in (box.find_all("a") if box is not None else []):
        m = brute.re.search(r"/squads/([a-f0-9]+)/", a.attrs.get("href") or "")
        if m and m.group(1) not in squads:
            squads.append(m.group(1))
    return squads


# ---------------------------------------------------------------------------
# The steps between pages and loads, one by one, on the folder with repeated and odd rows.

ODD = "odd"


@pytest.fixture(scope="module")
def schedule_rows():
    """(url, competition, season, row) of every row in the newest schedules."""
    out = []
    for url, (_, html, _) in _pages(ODD).items():
        if m := brute.SCHEDULE.match(url):
            out += [(url, int(m.group(1)), m.group(2), r) for r in brute.schedule_rows(url, html)[1]]
    return out


def test_rows_are_kept_typed_and_linked(spark, schedule_rows):
    def found(job, *columns):
        rows = job(spark, data_dir(ODD)).collect()
        return {(r["url"], r["row_pos"]): tuple(str(r[c]) if c == "date" and r[c] else r[c] for c in columns) for r in rows}

    shown = {(u, r["row_pos"]): (c, s, r["row_class"], r["cells"])
             for u, c, s, r in schedule_rows if not r["blank"] and not r["spacer"]}
    assert len(shown) < len(schedule_rows)
    assert found(jobs.drop_blank_rows, "competition_id", "season", "row_class", "cells") == shown

    done = [(u, c, s, r) for u, c, s, r in schedule_rows if r["completed"]]
    assert 0 < len(done) < len(shown)
    assert found(jobs.completed_games, "competition_id", "season", "cells") == {
        (u, r["row_pos"]): (c, s, r["cells"]) for u, c, s, r in done}
    assert found(jobs.tag_scope, "competition_id", "season") == {(u, r["row_pos"]): (c, s) for u, c, s, r in done}
    typed, ids = ("gameweek", "date", "home_team", "score", "away_team"), ("id", "home_id", "away_id")
    for job, columns in ((jobs.typed_fixtures, typed), (jobs.link_ids, ids), (jobs.attach_ids, typed + ids)):
        assert found(job, *columns) == {(u, r["row_pos"]): tuple(r[c] for c in columns) for u, _, _, r in done}


def test_calendars_are_capped_stacked_and_give_teams(spark):
    calendar, _ = brute.calendar(_pages(ODD))
    assert _calendar_rows(jobs.union_calendars(spark, data_dir(ODD))) == Counter(calendar)
    capped = _calendar_rows(jobs.gameweek_cap(spark, data_dir(ODD)))
    assert capped == Counter(r for r in calendar if r[0] <= 21)
    teams = Counter(pair for r in calendar for pair in ((r[6], r[2]), (r[7], r[4])))
    assert Counter(tuple(r) for r in jobs.union_teams(spark, data_dir(ODD)).collect()) == teams
    assert Counter(tuple(r) for r in jobs.distinct_teams(spark, data_dir(ODD)).collect()) == Counter(set(teams))


def test_counts_of_fixtures_ids_and_nulls(spark, schedule_rows):
    def id_row(tr):
        cells = [c for c in tr.iter() if c.tag in ("td", "th")]
        notes, report = (next((c for c in cells if c.attrs.get("data-stat") == s), None) for s in ("notes", "match_report"))
        link = report.find("a") if report else None
        return (notes is not None and brute.clean_text(notes) is None and brute.clean_text(link) == "Match Report"
                and not {"spacer", "partial_table", "result_all"} <= set(tr.classes()))

    counts, nulls = {}, {}
    for url, (_, html, _) in _pages(ODD).items():
        if m := brute.SCHEDULE.match(url):
            comp, season = int(m.group(1)), m.group(2)
            table = brute.parse(html).find("table", id=f"sched_{season}_{comp}_1")
            done = [r for u, _, _, r in schedule_rows if u == url and r["completed"]]
            n_ids = sum(map(id_row, table.find("tbody").find_all("tr"))) if table else None
            counts[comp, season] = (len(done), n_ids, len(done) == n_ids) if table else (None, None, False)
            for c in ("gameweek", "date", "home_team", "score", "away_team", "id", "home_id", "away_id") if done else ():
                nulls[comp, season, c] = sum(r[c] is None for r in done)
    got = {(r["competition_id"], r["season"]): (r["n_fixtures"], r["n_ids"], r["ok"])
           for r in jobs.reconcile_counts(spark, data_dir(ODD)).collect()}
    assert got == counts
    got = {(r["competition_id"], r["season"], r["column_name"]): r["n_null"] for r in jobs.null_check(spark, data_dir(ODD)).collect()}
    assert got == nulls | {(None, "teams", "id"): 0, (None, "teams", "name"): 0}


def test_new_games_get_teams_batches_and_pages(spark, schedule_rows):
    newest, new = _brute_new_games(ODD)
    stored = {t["id"] for t in _stored(ODD, "stored_teams")}
    teams = {pair for r in new for pair in ((r[6], r[2]), (r[7], r[4])) if pair[0] not in stored}
    assert Counter(tuple(r) for r in jobs.new_teams(spark, data_dir(ODD)).collect()) == Counter(teams)
    assert tuple(jobs.load_summary(spark, data_dir(ODD)).first()) == (len(new), len(teams), -(-len(new) // 10))

    ids = {(r[9], r[8], r[5]) for r in new}
    order = sorted((c, s, r["row_pos"], r["id"]) for _, c, s, r in schedule_rows if r["completed"] and (c, s, r["id"]) in ids)
    assert len(order) == len(new)
    assert {tuple(r) for r in jobs.assign_batches(spark, data_dir(ODD)).collect()} == {
        (i, c, s, pos, k // 10 + 1) for k, (c, s, pos, i) in enumerate(order)}

    pages = {m.group(1): newest[m.group(0)] for m in map(brute.MATCH.match, newest) if m}
    expected = {i: (pages[i][0], pages[i][2], _has_scorebox(pages[i][1])) if i in pages else (None, 0, None)
                for _, _, i in ids if i}
    assert {r["id"]: (r["fetched_at"], r["n_rows"], r["is_page"])
            for r in jobs.match_page_lookup(spark, data_dir(ODD)).collect()} == expected
    assert {r["id"]: r["reason"] for r in jobs.missing_match_pages(spark, data_dir(ODD)).collect()} == {
        i: "no_page" if usable is None else "error_page" for i, (_, _, usable) in expected.items() if not usable}


def test_each_part_of_a_match_page(spark):
    games = _brute_sides(ODD)
    sides = [side for pair in games.values() for side in pair]
    read = [(rep, reasons) for rep, reasons in sides if "no_page" not in reasons]
    assert {tuple(r) for r in jobs.team_sides(spark, data_dir(ODD)).collect()} == {
        (rep["game_id"], rep["team_id"], rep["location"]) for rep, _ in sides}
    assert {tuple(r) for r in jobs.report_key(spark, data_dir(ODD)).collect()} == {
        (rep["game_id"], rep["location"], f"{rep['game_id']}_{rep['team_id']}") for rep, _ in sides}

    sections = {"summary": jobs.summary_stats, "passing": jobs.passing_stats, "passing_types": jobs.pass_type_stats,
                "defense": jobs.defense_stats, "possession": jobs.touch_zone_stats, "misc": jobs.misc_stats}
    parts = [(job, [c for c, s, _, _ in brute.FOOTER if s == sec], f"no_section:{sec}") for sec, job in sections.items()]
    parts += [(jobs.keeper_totals, [c for c, _, _ in brute.KEEPER], "no_keeper_table"),
              (jobs.scorebox_goals, ["location", "goals", "goals_against"], "no_score"),
              (jobs.possession_split, ["location", "possession"], "no_possession")]
    for job, columns, missing in parts:
        rows = job(spark, data_dir(ODD)).collect()
        found = {(r["game_id"], r["team_id"]): [r[c] for c in columns]
                 for r in rows if missing != "no_possession" or r["possession"] is not None}
        expected = {(rep["game_id"], rep["team_id"]): [rep[c] for c in columns] for rep, reasons in read if missing not in reasons}
        assert found.keys() == expected.keys(), missing
        for key, values in expected.items():
            assert found[key] == [pytest.approx(v) if isinstance(v, float) else v for v in values], (key, missing)


def test_a_sample_holds_whole_games(spark):
    reports = {r["id"]: r for r in jobs.game_reports(spark, data_dir(ODD)).collect()}
    sample = {r["id"]: r for r in jobs.audit_sample(spark, data_dir(ODD), fraction=0.5).collect()}
    assert sample.items() <= reports.items()
    assert set(Counter(r["game_id"] for r in sample.values()).values()) == {2}
    n = len(reports) / 2
    assert abs(len(sample) / 2 - n / 2) <= 2 * n**0.5


def test_distinct_urls_per_day(spark):
    rows = {}
    for r in pq.read_table(f"{data_dir(ODD)}/saved_pages.parquet", columns=["url", "fetched_at"]).to_pylist():
        kind = "schedule" if brute.SCHEDULE.match(r["url"]) else "match" if brute.MATCH.match(r["url"]) else "other"
        rows.setdefault((r["fetched_at"].date(), kind), []).append(r["url"])
    found = {(r["day"], r["kind"]): (r["n_rows"], r["n_urls"]) for r in jobs.approx_daily_urls(spark, data_dir(ODD)).collect()}
    assert {k: n for k, (n, _) in found.items()} == {k: len(v) for k, v in rows.items()}
    assert all(abs(found[k][1] - len(set(v))) <= max(1, 0.05 * len(set(v))) for k, v in rows.items())
