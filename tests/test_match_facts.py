"""What is read from a match page, on small pages made up for these tests."""

from touchline.functions.shorten import shorten
from touchline.operators import match as MT

FAR = "<p>text</p>" * (MT._NEAR // 8)


def facts(spark, html):
    return MT.parse_match_pages(spark.createDataFrame([(html,)], "html string")).select("facts.*").first()


def test_only_footer_cells_of_a_report_are_kept(spark):
    page = """<table id="stats_a1_defense"><tbody><tr><td data-stat="tackles">7</td></tr></tbody>
        <TFOOT class="x"><tr><th data-stat="player">2 Players</th><td data-stat="tackles">19<td data-stat="tackles_pct">50.0</td>
        <td data-stat="blocks"> 4 </td></tr></TFOOT></table><tfoot><tr><td data-stat="errors">1</td></tr></tfoot>
        <table id="stats_b2_defense"><tbody><tr><td data-stat="tackles">3</td></tr></tbody></table>"""
    first, second = facts(spark, page)["tables"]
    assert (first["has_foot"], [tuple(c) for c in first["foot"]]) == (True, [("tackles", "19"), ("blocks", "4")])
    assert (second["has_foot"], second["foot"]) == (False, [])


def test_a_long_scorebox_is_read_to_its_end(spark):
    box = f'<div class="scorebox"><div class="score">2</div>{FAR}<a href="/squads/a1/"></a><div class="score">1</div></div>'
    read = facts(spark, f'{box}<div class="score">9</div>')["scorebox"]
    assert (read["found"], read["scores"], read["squads"]) == (True, ["2", "1"], ["a1"])
    assert facts(spark, FAR)["scorebox"].asDict() == {"found": False, "scores": None, "squads": None, "links": None}


def test_possession_is_read_from_the_whole_block_and_nothing_after_it(spark):
    late = facts(spark, f'<div id="team_stats">{FAR}<div></div><table><tr><td>55%</td></tr></table></div>')
    assert late["team_stats"]["text"] == "55%"
    outside = facts(spark, f'<div id="team_stats"><div></div></div>{FAR}<table><tr><td>55%</td></tr></table>')
    assert (outside["team_stats"]["found"], outside["team_stats"]["text"]) == (True, None)


def test_player_rows_are_left_out_before_a_page_is_read(spark):
    rows = '<tr><td data-stat="tackles">7</td></tr>' * 500
    foot = '<tfoot><tr><td data-stat="tackles">19</td><td data-stat="blocks"><b>4</b></td></tr></tfoot></table>'
    page = f'<script>x</script><table id="stats_a1_defense"><tbody>{rows}</tbody>{foot}'
    assert shorten(page) == f'<table id="stats_a1_defense"><tbody><tr><td data-stat="tackles">7</td>{foot}'
    assert [tuple(c) for c in facts(spark, page)["tables"][0]["foot"]] == [("tackles", "19"), ("blocks", "4")]


def test_rows_that_may_be_needed_are_kept():
    cells, foot = "<td>1</td><td>2</td>", "<tfoot></tfoot></table>"
    for page in (f'<table id="keeper_stats_a1">{cells}{foot}', f"<table>{cells}<table></table>{foot}", f"<table>{cells}</div>{foot}",
                 f'<table>{cells}<a href="/squads/a1/"></a>{foot}', f"<table>{cells}", ""):
        assert shorten(page) == page
    assert shorten(None) is None
