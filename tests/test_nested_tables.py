"""Tables inside tables, missing end tags and pages cut off, against the tree of an HTML parser. All pages are made up."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute
from touchline.functions import markup as M
from touchline.operators.schedule import html_table_rows, season_calendar

URL = "https://www.matchstats.test/en/comps/9/2023-2024/schedule/"
SCHEMA = "url string, fetched_at timestamp_ntz, html string"
HEADS = ["Wk", "Date", "Home", "Score", "Away", "Match Report", "Notes"]


def saved(spark, pages):
    return spark.createDataFrame([(url, datetime(2024, 1, 1), page) for url, page in pages], SCHEMA)


def random_table(rng, depth, ids):
    """A table with cells that may hold tables, some end tags missing, and any case of tags."""
    def tag(name):
        return name.upper() if rng.random() < 0.2 else name

    def end(name, needed=False):
        return f"</{tag(name)}>" if needed or rng.random() < 0.7 else ""

    def cell(k):
        kind = rng.choice(["td", "td", "th"])
        inner = rng.choice(["", "a&amp;b", " x ", f"<a href='/l/{rng.randrange(9)}'>link</a>", "<b>1</b>2"])
        if depth < 3 and rng.random() < 0.15:
            inner += random_table(rng, depth + 1, ids) + rng.choice(["", "after"])
        return f"<{tag(kind)} data-stat='s{k}'>{inner}{end(kind)}"

    ids.append(f"t{len(ids)}")
    out = f"<{tag('table')} id='{ids[-1]}'>"
    for part in rng.choice([["tbody"], ["thead", "tbody"], ["thead", "tbody", "tfoot"]]):
        rows = "".join(f"<{tag('tr')}>" + "".join(cell(k) for k in range(rng.randrange(1, 4))) + end("tr") for _ in range(rng.randrange(1, 4)))
        out += f"<{part}>{rows}{end(part)}"
    return out + end("table", needed=True)


def own_parts(node, tags):
    """The nodes below one with these tags, not looking into tables."""
    for child in node.children:
        if isinstance(child, brute.Node) and child.tag != "table":
            if child.tag in tags:
                yield child
            else:
                yield from own_parts(child, tags)


def schedule(rows, end="</tbody></table></body></html>"):
    head = "".join(f"<th>{h}</th>" for h in HEADS)
    return f"<body><table id='sched_2023-2024_9_1'><thead><tr>{head}</tr></thead><tbody>{''.join(rows)}{end}"


def game(k, note=""):
    return (f"<tr><th data-stat='gameweek'>{k}</th><td data-stat='date'>2023-09-0{k}</td><td data-stat='home_team'><a href='/en/squads/a{k}/x'>A{k}</a></td>"
            f"<td data-stat='score'>1–0</td><td data-stat='away_team'><a href='/en/squads/b{k}/x'>B{k}</a></td>"
            f"<td data-stat='match_report'><a href='/en/matches/c{k}/x'>Match Report</a></td><td data-stat='notes'>{note}</td></tr>")


def test_games_after_a_nested_table_are_kept(spark):
    inner = "<table><thead><tr><th>x</th></tr></thead><tbody><tr><td data-stat='gameweek'>77</td></tr><tr><td></td></tr></tbody></table>"
    games = [game(k) for k in range(1, 6)]
    games[2] = games[2].replace("A3</a>", f"A3</a>{inner}")
    rows, rejects = season_calendar(saved(spark, [(URL, schedule(games))]))
    assert sorted((r.gameweek, r.id, r.home_id) for r in rows.collect()) == [(k, f"c{k}", f"a{k}") for k in range(1, 6)]
    assert rejects.count() == 0


@pytest.mark.parametrize("end", ["", "<tr><td>6</td><td", "</tbody>"])
def test_a_page_cut_off_in_its_table_is_rejected(spark, end):
    pages = saved(spark, [(URL, schedule([game(1), game(2)], end))])
    for rows, rejects in (season_calendar(pages), html_table_rows(pages)):
        assert rows.count() == 0
        assert [r.reason for r in rejects.collect()] == ["cut_off"]
    with pytest.raises(Exception, match="cut_off"):
        season_calendar(pages, strict=True)[0].collect()


def test_pages_without_nested_tables_stay_as_they_are(spark):
    page = "<table id='a'><tr><td>1</table>x<TABLE><tr><td>2</td></table></table><table"
    assert spark.createDataFrame([(page,)], "html string").select(M.visible_markup(F.col("html"))).first()[0] == page


def test_a_line_feed_after_a_url_makes_it_another_page(spark):
    from touchline.sources.pages import scan_pages
    urls = [URL, URL + "\n", "https://www.matchstats.test/en/matches/ab12", "https://www.matchstats.test/en/matches/ab12\n"]
    assert {r.url: r.kind for r in scan_pages(saved(spark, [(u, "") for u in urls])).collect()} == dict(zip(urls, ["schedule", "other", "match", "other"]))
