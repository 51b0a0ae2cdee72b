"""Leave out the player rows of match pages before the rest of a page is read.

Player rows are most of a match page, while a team report reads only table
footers and the keepers' tables. Plain text search takes them out far faster
than column expressions, which then have a small part of the page left to read.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The same as markup._HIDDEN, in Python's notation.
_HIDDEN = re.compile(r"<(?:!--.*?(?:-->|\Z)|script\b.*?(?:</script\s*>|\Z))", re.S | re.A)
_TAG = re.compile(r"<(?:/?(?:table|div)|tfoot)\b", re.I | re.A)
# Rows with any of these may belong to the scorebox or the possession block of a damaged page.
_OTHER_PARTS = ("/squads/", "team_stats", "TEAM_STATS")


def shorten(html: str | None) -> str | None:
    """The page without comments and scripts, and without the rows between a table's first cell and its footer.

    Tables of keepers stay whole, and so does every table that holds another table or a ``div`` before its footer.
    """
    if html is None:
        return None
    page = _HIDDEN.sub("", html)
    kept, done = [], 0
    for table, foot in pairwise(_TAG.finditer(page)):
        if table[0].lower() != "<table" or foot[0].lower() != "<tfoot" or page[table.end()] not in " \t\n\r\f\v>/":
            continue
        tag_end = page.find(">", table.end(), foot.start())
        first_cell = page.find("</td>", tag_end, foot.start())
        if tag_end < 0 or first_cell < 0 or "keeper_stats_" in page[table.start():tag_end]:
            continue
        rows = page[first_cell + 5:foot.start()]
        if not any(part in rows for part in _OTHER_PARTS):
            kept.append(page[done:first_cell + 5])
            done = foot.start()
    return "".join(kept) + page[done:]


def shortened(html: Column) -> Column:
    """``shorten`` as a column."""
    # Rows go to Python a hundred at a time; Arrow's batches could hold gigabytes of pages.
    return F.udf(shorten, StringType(), useArrow=False)(html)
