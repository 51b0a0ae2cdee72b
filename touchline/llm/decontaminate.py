"""Benchmark decontamination: documents that repeat runs of words from test items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import bitmap, in_bitmap, row_key, rows_with_keys, staged, table
from touchline.llm.tokens import Words, mixed, run_hashes

# All ASCII bytes but letters and digits stand between words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
HIT = pa.struct([("fingerprint", pa.int64()), ("run", pa.string()), ("words", pa.int32()), ("starts", pa.list_(pa.int32()))])


@dataclass(frozen=True)
class Winnowing:
    """window: words that a document must share in a row. gram: words in each hashed piece of it.

    Every window is known by the smallest hash of its grams, so texts that share a
    window share its fingerprint.
    """

    window: int = 10
    gram: int = 5

    def fingerprints(self, words: np.ndarray, length: int) -> np.ndarray:
        """The fingerprint of each run of `length` words."""
        gram = min(self.gram, length)
        grams = run_hashes(words, gram)
        n = len(words) - length + 1
        least = grams[:n].copy()
        for k in range(1, length - gram + 1):
            np.minimum(least, grams[k:k + n], out=least)
        return mixed(least + np.uint64(length)).view(np.int64)


def runs_at(text: bytes, spans: tuple[np.ndarray, np.ndarray], places: np.ndarray, length: int) -> list[str]:
    """The words of the runs that start at the given words, in lower case with one space between."""
    starts, ends = (x.tolist() for x in spans)
    low = text.lower()
    return [b" ".join(low[starts[k]:ends[k]] for k in range(p, p + length)).decode("utf-8", "replace") for p in places.tolist()]


def item_runs(items: DataFrame, how: Winnowing) -> DataFrame:
    """item_id, words, fingerprint and run of every window of the items; a shorter item is one window."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Words(SEPARATORS)
        for batch in batches:
            out = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                spans = reader.spans(text or b"")
                if length := min(how.window, len(spans[0])):
                    prints = how.fingerprints(reader.hashes(text, spans), length)
                    runs = runs_at(text, spans, np.arange(len(prints)), length)
                    out += [(item, length, p, r) for p, r in zip(prints.tolist(), runs, strict=True)]
            columns = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.string()), strict=True)],
                ["item_id", "words", "fingerprint", "run"])

    return items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "item_id string, words int, fingerprint bigint, run string").distinct()


def possible_hits(docs: DataFrame, runs: DataFrame, how: Winnowing) -> DataFrame:
    """doc_id, n_words and hits of every row: the runs whose fingerprint an item may have."""
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(runs.select("fingerprint")))
    lengths = sorted(r["words"] for r in runs.select("words").distinct().collect())  # one to `window` values

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bits = Words(SEPARATORS), wanted.value
        for batch in batches:
            counts, hits = [], []
            for value in batch["text"]:
                text = value.as_py() or b""
                spans = reader.spans(text)
                words, found = reader.hashes(text, spans), []
                for length in lengths:
                    if len(words) >= length:
                        prints = how.fingerprints(words, length)
                        places = np.flatnonzero(in_bitmap(prints, bits))
                        same: dict[tuple[int, str], list[int]] = {}
                        for p, run in zip(places.tolist(), runs_at(text, spans, places, length) if len(places) else (), strict=True):
                            same.setdefault((int(prints[p]), run), []).append(p)
                        found += [{"fingerprint": f, "run": r, "words": length, "starts": s} for (f, r), s in same.items()]
                counts.append(len(words))
                hits.append(found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(HIT))],
                                             ["doc_id", "n_words", "hits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id bigint, n_words bigint, hits array<struct<fingerprint bigint, run string, words int, starts array<int>>>")


def contamination(docs: DataFrame, items: DataFrame, how: Winnowing | None = None) -> DataFrame:
    """What each document shares with the benchmark items (item_id, text).

    A word of a document is hit if it lies in a run of `window` words that an item also
    has; an item with fewer words counts if the document has all of them in a row. Words
    are runs of ASCII letters and digits and of all other characters, A-Z as a-z.

    Fingerprints are looked up in a bitmap first; those that pass are joined
    with the items, by fingerprint and words, and overlapping runs are merged.

    Returns a row for each row of docs: doc_id, n_words, n_hit, n_items, item_ids (as
    sorted strings) and contaminated. Null and empty texts have no words, and such items
    match nothing. Items that share an id count once; a null id counts as ''. Rows that
    repeat a doc_id are judged each on its own.
    """
    how = how or Winnowing()
    runs = staged(item_runs(items, how), "item-runs")
    rows = staged(possible_hits(docs, runs, how).withColumn("row", F.monotonically_increasing_id()), "possible-hits")
    hits = rows.where(F.size("hits") > 0).select("row", F.inline("hits"))
    matched = staged(hits.join(runs.select("fingerprint", "run").distinct(), ["fingerprint", "run"], "left_semi"), "hits")

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        matched.select("row", F.explode("starts").alias("start"), "words").withColumn("end", F.col("start") + F.col("words"))
        .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
        .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    shared = (
        matched.select("row", "fingerprint", "run").join(runs, ["fingerprint", "run"])
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return rows.drop("hits").join(covered, "row", "left").join(shared, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, whose text repeats no benchmark item, whatever their doc_id."""
    found = contamination(docs.select(row_key().alias("doc_id"), "text"), items)
    return rows_with_keys(docs, found.where("contaminated"), "left_anti")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark table, and a digest of the items it repeats."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
