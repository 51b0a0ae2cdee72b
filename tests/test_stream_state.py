"""Streams that keep a table: their values, and no loss or double count over restarts. All pages are made up."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.test_nested_tables import URL, schedule
from touchline.operators import loads as L

OTHER = URL.replace("/9/", "/8/")
MATCH = "https://www.matchstats.test/en/matches/"
BOX = "<div class='scorebox'><a href='/en/squads/a1/x'>A</a><a href='/en/squads/{}/y'>B</a></div>"


def arrive(folder, n, rows):
    """Put a file of saved pages (url, day, html) where the stream looks."""
    urls, days, pages = zip(*rows)
    table = pa.table({"url": urls, "fetched_at": pa.array([datetime(2024, 1, d) for d in days], pa.timestamp("us")), "html": pages})
    pq.write_table(table, folder / f"part-{n}.parquet")
    os.utime(folder / f"part-{n}.parquet", (1_000_000 + n, 1_000_000 + n))


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_page_manifest(spark):
    requests = spark.createDataFrame([(1, None, "9, 8", "2023-2024,2022-2023", None), (2, None, "9,9", "2023-2024", "3"), (3, None, "x", "2023-2024", None)],
                                     "request_id long, submitted_at timestamp_ntz, competition_ids string, seasons string, max_gameweek string")
    pages = spark.createDataFrame([(URL, None, ""), (URL, None, ""), (MATCH + "c1", None, "")], "url string, fetched_at timestamp_ntz, html string")
    found = {tuple(r) for r in L.page_manifest(L.validate_requests(requests), pages).collect()}
    assert found == {(k, c, s, f"/en/comps/{c}/{s}/schedule/", f"sched_{s}_{c}_1", (c, s) == (9, "2023-2024"))
                     for k, c, s in [(1, 9, "2023-2024"), (1, 9, "2022-2023"), (1, 8, "2023-2024"), (1, 8, "2022-2023"), (2, 9, "2023-2024")]}
