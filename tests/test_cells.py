"""Cells, possession and strict checks on small pages made up for the test, and all cells of the saved pages."""

import html
import time
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from touchline import jobs
from touchline.functions import markup as M
from touchline.operators import loads, match, schedule


def first_by(nodes, key):
    seen = {}
    for n in nodes:
        if n.attrs.get(key) is not None:
            seen.setdefault(n.attrs[key], n)
    return seen


def brute_keys(url, page):
    for table_id, table in first_by(brute.parse(page).find_all("table"), "id").items():
        for section in ("thead", "tbody", "tfoot"):
            part = table.find(section)
            for pos, row in enumerate(part.find_all("tr") if part else (), 1):
                for stat, cell in first_by((c for c in row.iter() if c.tag in ("td", "th")), "data-stat").items():
                    link = next((a.attrs["href"] for a in cell.find_all("a") if "href" in a.attrs), None)
                    yield url, table_id, section, pos, stat, link


def test_all_cells_are_listed(spark):
    rows = pq.read_table(f"{data_dir('odd')}/saved_pages.parquet").to_pylist()
    newest = brute.newest((r["url"], r["fetched_at"], r["html"]) for r in rows)
    expected = Counter(key for url, (_, page, _) in newest.items() for key in brute_keys(url, page))
    found = Counter(tuple(r) for r in jobs.html_cells(spark, data_dir("odd")).select("url", "table_id", "section", "row_pos", "stat", "href").collect())
    assert sum(found.values()) > 1000
    assert found == expected


@pytest.mark.parametrize("block, text", [
    ("<div id='team_stats'></div>", None),
    ("<div id='team_stats'><div><table><tr><td>55%</td></tr></table></div></div>", "55%"),
    ("<div id='team_stats'><div></div><td>61%</td>", "61%"),
])
def test_possession_is_read_inside_its_own_block(spark, block, text):
    page = spark.createDataFrame([(f"<p>x</p>{block}<table><tr><td>77</td></tr></table>",)], "html string")
    found = page.select(match._possession_text(M.strip_hidden(F.col("html"))).alias("p")).first().p
    assert (found.found, found.text) == (True, text)


def test_strict_checks_fail(spark):
    pages = spark.createDataFrame([], "url string, fetched_at timestamp_ntz, html string")
    with pytest.raises(ValueError, match="no saved schedule for competition 9"):
        schedule.season_calendar(pages, [9], ["2023-2024"], strict=True)
    rows = spark.createDataFrame([(9, "2023-2024", *["x"] * 7, None)], "competition_id long, season string, gameweek string, date string, "
                                 "home_team string, score string, away_team string, id string, home_id string, away_id string")
    teams = spark.createDataFrame([("a", "b")], "id string, name string")
    assert {r.column_name: r.n_null for r in loads.null_check(rows, teams).collect()}["away_id"] == 1
    with pytest.raises(Exception, match="null cells in column away_id"):
        loads.null_check(rows, teams, strict=True).collect()


def test_character_references_are_decoded_as_a_browser_does(spark):
    texts = ["Brighton &amp; Hove", "Brighton &amp Hove", "a&ampb;", "&cacute;&ccaron;&eacute;", "&#8211; &#8211 &#xE9;&#XE9", "&notit; &notin; &unknown; & &;", "R&D", "&#;", ""]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", M.decode_entities(F.col("t")).alias("t"))
    assert {r.k: r.t for r in found.collect()} == {k: html.unescape(t) for k, t in enumerate(texts)}
