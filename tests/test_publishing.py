"""Readers see a load whole or not at all, whenever they look and wherever it stops."""

from collections import Counter

import pytest

from tests.conftest import data_dir
from touchline import schemas
from touchline.operators import loads as L
from touchline.plans import load as LD
from touchline.plans import store
from touchline.sources.tables import Tables


def contents(snapshot: store.Snapshot) -> list[Counter]:
    return [Counter(tuple(r) for r in rows.collect()) for rows in snapshot]


@pytest.fixture()
def seeded(spark, tmp_path):
    """Published tables with half of the stored rows, and the other half."""
    t = Tables(spark, data_dir("sf0.001"))
    halves = [rows.randomSplit([0.5, 0.5], seed=1) for rows in (t.stored_teams(), t.stored_reports(), t.stored_games())]
    tables = store.PublishedTables(str(tmp_path / "tables"))
    tables.write(*[first for first, _ in halves])
    return tables, [second for _, second in halves]


def stop_at(monkeypatch, table: str, before: bool):
    """Make the process fail just before or after it writes a table."""
    write_rows = store.write_rows

    def failing(rows, target, *partitions):
        if not target.endswith(f"/{table}"):
            return write_rows(rows, target, *partitions)
        if not before:
            write_rows(rows, target, *partitions)
        raise OSError(f"stopped at {table}")

    monkeypatch.setattr(store, "write_rows", failing)


@pytest.mark.parametrize("table, before", [("teams", True), ("teams", False), ("reports", False), ("games", False), ("loads", True)])
def test_a_write_that_stops_anywhere_leaves_the_old_state(spark, seeded, monkeypatch, table, before):
    tables, more = seeded
    old = contents(tables.snapshot(spark))
    with monkeypatch.context() as patch:
        stop_at(patch, table, before)
        with pytest.raises(OSError):
            tables.write(*more)
    assert contents(tables.snapshot(spark)) == old
    tables.write(*more)
    assert contents(tables.snapshot(spark)) == [a + b for a, b in zip(old, contents(store.Snapshot(*more)), strict=True)]


def test_readers_see_all_of_a_load_or_nothing(spark, seeded, monkeypatch):
    tables, more = seeded
    opened_before = tables.snapshot(spark)
    old, write_rows, seen = contents(opened_before), store.write_rows, []

    def watched(rows, target, *partitions):
        seen.append((tables.snapshot(spark), contents(tables.snapshot(spark))))
        return write_rows(rows, target, *partitions)

    monkeypatch.setattr(store, "write_rows", watched)
    added = tables.write(*more)
    assert len(seen) == 4
    assert all(state == old for _, state in seen)
    # What was opened before the load was published stays as it was.
    assert all(contents(snapshot) == old for snapshot in [opened_before, *[s for s, _ in seen]])
    assert added == tuple(rows.count() for rows in more)
    assert contents(tables.snapshot(spark)) != old


def test_published_loads_are_counted_and_empty_ones_left_out(spark, seeded):
    tables, more = seeded
    none = [rows.limit(0) for rows in more]
    assert tables.write(*none) == (0, 0, 0)
    tables.write(more[0], *none[1:])
    first, second = tables.loads(spark).orderBy("published_at").collect()
    assert first["n_teams"] + second["n_teams"] == tables.read_teams(spark).count()
    assert (first["n_reports"], first["n_games"]) == (tables.read_reports(spark).count(), tables.read_games(spark).count())
    assert (second["n_reports"], second["n_games"]) == (0, 0)


def test_new_folder_reads_as_empty_tables(spark, tmp_path):
    empty = store.PublishedTables(str(tmp_path / "none")).snapshot(spark)
    assert [rows.count() for rows in empty] == [0, 0, 0]
    assert [rows.schema.names for rows in empty] == [schemas.TEAMS.names, schemas.REPORTS.names, schemas.GAMES.names]


def test_a_load_that_was_stopped_is_done_whole_by_the_next(spark, tmp_path, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    scopes = L.schedule_scopes(t.saved_pages()).collect()
    pairs = sorted({r["competition_id"] for r in scopes}), sorted({r["season"] for r in scopes})
    plain = store.Targets(*[str(tmp_path / name) for name in ("games", "teams", "reports")])
    expected = LD.load(t.saved_pages(), plain, *pairs)
    assert expected.n_games > 0

    tables = store.PublishedTables(str(tmp_path / "tables"))
    with monkeypatch.context() as patch:
        stop_at(patch, "games", before=False)
        with pytest.raises(OSError):
            LD.load(t.saved_pages(), tables, *pairs)
    assert [rows.count() for rows in tables.snapshot(spark)] == [0, 0, 0]
    result = LD.load(t.saved_pages(), tables, *pairs, batch_size=2)
    assert (result.n_teams, result.n_reports, result.n_games) == (expected.n_teams, expected.n_reports, expected.n_games)
    assert contents(tables.snapshot(spark)) == contents(store.Snapshot(plain.read_teams(spark), plain.read_reports(spark), plain.read_games(spark)))
    assert LD.load(t.saved_pages(), tables, *pairs).n_games == 0
