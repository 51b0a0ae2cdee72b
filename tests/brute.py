"""A slow, plain-Python reading of saved pages, used only to check the Spark jobs.

It builds a small element tree with the standard library's ``html.parser``
(comments and script text never enter the tree), then applies the same
rules as the jobs one page at a time. It shares no code with the library.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags whose opening closes an open element of the same kind (or listed kinds).
CLOSES = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
          "tbody": {"tbody", "thead", "tfoot", "tr", "td", "th"},
          "tfoot": {"tbody", "thead", "tfoot", "tr", "td", "th"},
          "thead": {"tbody", "thead", "tfoot", "tr", "td", "th"}}


class Node:
    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find_all(self, tag: str | None = None, **attrs):
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if all(n.attrs.get(k) == v for k, v in attrs.items()):
                yield n

    def find(self, tag: str | None = None, **attrs):
        return next(self.find_all(tag, **attrs), None)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def direct(self, tag: str):
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.in_script = True
            return
        if tag in CLOSES:
            n = self.cur
            while n is not self.root and n.tag != "table":
                if n.tag in CLOSES[tag]:
                    self.cur = n.parent  # the outermost one ends, with what it holds
                n = n.parent
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False
            return
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.in_script:
            self.cur.children.append(data)


def parse(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def clean_text(node: Node | None) -> str | None:
    if node is None:
        return None
    t = node.text().strip()
    return t or None


def read_int(t: str | None) -> int | None:
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t.strip()):
        return None
    return int(t)


def read_decimal(t: str | None) -> float | None:
    if t is None or not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", t.strip()):
        return None
    return float(t)


def newest(rows):
    """rows: iterable of (url, fetched_at, html) -> {url: (fetched_at, html, n_rows)}."""
    out: dict = {}
    for url, ts, html in rows:
        best = out.get(url)
        n = best[2] + 1 if best else 1
        if best is None or (ts, html) > (best[0], best[1]):
            out[url] = (ts, html, n)
        else:
            out[url] = (best[0], best[1], n)
    return out


SCHEDULE = re.compile(r"^https?://[^/]+/en/comps/([0-9]+)/([0-9]{4}-[0-9]{4})/schedule/$")
MATCH = re.compile(r"^https?://[^/]+/en/matches/([0-9a-f]+)$")


def schedule_rows(url: str, html: str):
    """(table_found, rows) of a schedule page; each row a dict as the jobs describe it."""
    m = SCHEDULE.match(url)
    comp, season = m.group(1), m.group(2)
    root = parse(html)
    table = root.find("table", id=f"sched_{season}_{comp}_1")
    if table is None:
        return False, []
    thead = table.find("thead")
    labels = [clean_text(th) for th in thead.find_all("th")] if thead else []
    seen: dict = {}
    unique = []
    for i, lab in enumerate(labels):
        lab = lab if lab is not None else f"Unnamed: {i}"
        k = seen.get(lab, 0)
        unique.append(lab if k == 0 else f"{lab}.{k}")
        seen[lab] = k + 1
    tbody = table.find("tbody")
    rows = []
    for pos, tr in enumerate(tbody.find_all("tr") if tbody else [], start=1):
        cells = [c for c in tr.iter() if c.tag in ("td", "th")]
        texts = [clean_text(c) for c in cells]
        cellmap = dict(zip(unique, texts))

        def stat_cell(stat):
            return next((c for c in cells if c.attrs.get("data-stat") == stat), None)

        def href(cell):
            a = cell.find("a") if cell is not None else None
            return a.attrs.get("href") if a is not None else None

        def link(h, pat):
            mm = re.search(pat, h or "")
            return mm.group(1) if mm else ""

        classes = tr.classes()
        spacer = {"spacer", "partial_table", "result_all"} <= set(classes)
        blank = all(v is None for v in cellmap.values())
        completed = (not blank and not spacer and cellmap.get("Match Report") == "Match Report"
                     and cellmap.get("Notes") is None)
        wk = cellmap.get("Wk")
        date = cellmap.get("Date")
        dm = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?", date or "")
        rows.append({
            "row_pos": pos, "row_class": tr.attrs.get("class"), "cells": cellmap, "spacer": spacer,
            "blank": blank, "header": "thead" in classes, "completed": completed,
            "gameweek": read_int(wk), "date": dm.group(1) if dm else None,
            "home_team": cellmap.get("Home"), "score": cellmap.get("Score"), "away_team": cellmap.get("Away"),
            "id": link(href(stat_cell("match_report")), r"/matches/([a-f0-9]+)/"),
            "home_id": link(href(stat_cell("home_team")), r"/squads/([a-f0-9]+)/"),
            "away_id": link(href(stat_cell("away_team")), r"/squads/([a-f0-9]+)/"),
            "note": cellmap.get("Notes"),
        })
    return True, rows


def calendar(pages_newest: dict, max_gameweek: int = 100):
    """Calendar rows (as tuples in calendar column order) and rejected pairs of every saved schedule."""
    out, rejects = [], []
    for url, (_, html, _) in pages_newest.items():
        m = SCHEDULE.match(url)
        if not m:
            continue
        comp, season = int(m.group(1)), m.group(2)
        found, rows = schedule_rows(url, html)
        if not found:
            rejects.append((comp, season, "no_table"))
            continue
        done = [r for r in rows if r["completed"]]
        if any(r[c] is None for r in done for c in ("gameweek", "date", "home_team", "score", "away_team")):
            rejects.append((comp, season, "null_in_completed_row"))
            continue
        for r in done:
            if r["gameweek"] <= max_gameweek:
                out.append((r["gameweek"], r["date"], r["home_team"], r["score"], r["away_team"],
                            r["id"], r["home_id"], r["away_id"], season, comp))
    return out, rejects


FOOTER = [
    ("assists", "summary", "assists", int), ("pens_scored", "summary", "pens_made", int),
    ("pens_att", "summary", "pens_att", int), ("shots", "summary", "shots", int),
    ("shots_on_target", "summary", "shots_on_target", int), ("touches", "summary", "touches", int),
    ("xg", "summary", "xg", float), ("npxg", "summary", "npxg", float), ("xg_assist", "summary", "xg_assist", float),
    ("sca", "summary", "sca", float), ("gca", "summary", "gca", float), ("passes", "summary", "passes", int),
    ("passes_completed", "summary", "passes_completed", int),
    ("progressive_passes", "summary", "progressive_passes", int), ("carries", "summary", "carries", int),
    ("progressive_carries", "summary", "progressive_carries", int), ("take_ons", "summary", "take_ons", int),
    ("take_ons_won", "summary", "take_ons_won", int), ("pass_xa", "passing", "pass_xa", float),
    ("pass_final_third", "passing", "passes_into_final_third", int),
    ("corner_kicks", "passing_types", "corner_kicks", int), ("crosses", "passing_types", "crosses", int),
    ("tackles", "defense", "tackles", int), ("tackles_won", "defense", "tackles_won", int),
    ("challenges", "defense", "challenges", int), ("challenges_success", "defense", "challenge_tackles", int),
    ("blocks", "defense", "blocks", int), ("interceptions", "defense", "interceptions", int),
    ("errors", "defense", "errors", int), ("clearances", "defense", "clearances", int),
    ("touches_def_pen_area", "possession", "touches_def_pen_area", int),
    ("touches_def_3rd", "possession", "touches_def_3rd", int),
    ("touches_mid_3rd", "possession", "touches_mid_3rd", int),
    ("touches_att_3rd", "possession", "touches_att_3rd", int),
    ("touches_att_pen_area", "possession", "touches_att_pen_area", int),
    ("aerials_won", "misc", "aerials_won", int), ("aerials_lost", "misc", "aerials_lost", int),
    ("cards_yellow", "misc", "cards_yellow", int), ("cards_red", "misc", "cards_red", int),
    ("cards_yellow_red", "misc", "cards_yellow_red", int), ("fouls", "misc", "fouls", int),
    ("fouled", "misc", "fouled", int), ("pens_conceded", "misc", "pens_conceded", int),
]
SECTIONS = ["summary", "passing", "passing_types", "defense", "possession", "misc"]
KEEPER = [("shots_on_target_against", "gk_shots_on_target_against", int), ("gk_saves", "gk_saves", int),
          ("gk_psxg", "gk_psxg", float)]


def match_sides(game_id: str, home_id: str, away_id: str, html: str | None):
    """Two (report dict, reasons) pairs for a game, home first."""
    out = []
    if html is None:
        for team, loc in ((home_id, "home"), (away_id, "away")):
            out.append(({"game_id": game_id, "team_id": team, "location": loc}, ["no_page"]))
        return out
    root = parse(html)
    box = next((d for d in root.find_all("div") if "scorebox" in d.classes()), None)
    scores = [clean_text(d) for d in box.find_all("div") if "score" in d.classes()] if box else []
    hg = read_int(scores[0]) if len(scores) > 0 else None
    ag = read_int(scores[1]) if len(scores) > 1 else None
    ts = root.find(id="team_stats")
    td = ts.find("td") if ts is not None else None
    ptext = clean_text(td)
    poss = read_decimal(ptext.strip().strip("%")) if ptext else None
    poss = poss / 100 if poss is not None else None
    tables: dict = {}
    for t in root.find_all("table"):
        if "id" in t.attrs and t.attrs["id"] not in tables:
            tables[t.attrs["id"]] = t
    for team, loc in ((home_id, "home"), (away_id, "away")):
        home = loc == "home"
        rep = {"id": f"{game_id}_{team}", "game_id": game_id, "team_id": team,
               "goals": hg if home else ag, "goals_against": ag if home else hg, "location": loc,
               "possession": poss if home else (1 - poss if poss is not None else None)}
        reasons = []
        if hg is None or ag is None:
            reasons.append("no_score")
        if poss is None:
            reasons.append("no_possession")
        if home_id == away_id:
            reasons.append("same_team")
        foot = {}
        for sec in SECTIONS:
            t = tables.get(f"stats_{team}_{sec}")
            f = t.find("tfoot") if t is not None else None
            foot[sec] = f
            if f is None:
                reasons.append(f"no_section:{sec}")
        for col, sec, stat, kind in FOOTER:
            f = foot[sec]
            if f is None:
                rep[col] = None
                continue
            cell = f.find("td", **{"data-stat": stat})
            text = clean_text(cell)
            val = (read_int if kind is int else read_decimal)(text)
            rep[col] = val
            if text is None:
                reasons.append(f"blank_cell:{sec}:{stat}")
            elif val is None:
                reasons.append(f"bad_number:{sec}:{stat}")
        kt = tables.get(f"keeper_stats_{team}")
        if kt is None:
            reasons.append("no_keeper_table")
            for col, _, _ in KEEPER:
                rep[col] = None
        else:
            for col, stat, kind in KEEPER:
                total = kind(0)
                for cell in kt.find_all("td", **{"data-stat": stat}):
                    text = clean_text(cell)
                    if text is None:
                        continue
                    val = (read_int if kind is int else read_decimal)(text)
                    if val is None:
                        total = None
                        reasons.append(f"bad_number:keeper:{stat}")
                        break
                    total += val
                rep[col] = total
        out.append((rep, reasons))
    return out
