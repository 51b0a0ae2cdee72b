"""Near-duplicate documents: MinHash bands find candidates, odd sketches thin them, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.tables import bitmap, in_bitmap, row_key, rows_with_keys, staged, table
from touchline.llm.tokens import FACTOR, Words, mixed, shingle_set

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class NearDuplicates:
    """Settings of the search.

    Documents are linked when percent of their joint shingles are common to both.
    With 32 bands of 5 MinHash values, a pair at 80 percent shares no band with a
    chance of 3 in a million. least_estimate lies six standard errors below the
    threshold. block and block_shingles are how many documents, and shingles of theirs, one task compares with as many others.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    sketch_bits: int = 1024
    least_estimate: float = 0.6
    block: int = 512
    block_shingles: int = 4_000_000

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    def minhash(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of every hash function over the shingles."""
        seeds = mixed(np.arange(1, 2 * self.samples + 1, dtype=np.uint64))
        masks = (seeds[: self.samples] >> np.uint64(32)).astype(np.uint32)
        factors = (seeds[self.samples:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(self.samples, 2**32 - 1, dtype=np.uint32)
        for k in range(0, len(values), 64):
            np.minimum(least, ((values[k:k + 64, None] ^ masks) * factors).min(axis=0), out=least)
        return least.astype(np.uint64)

    def band_keys(self, least: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in least.reshape(self.bands, self.band_rows).T:
            keys = mixed(keys * np.uint64(FACTOR) + column)
        return keys.view(np.int64)

    def odd_sketch(self, least: np.ndarray) -> np.ndarray:
        """Each sample flips one bit: equal samples of two documents cancel in the XOR of their sketches."""
        places = mixed(least + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))) % np.uint64(self.sketch_bits)
        odd = np.bincount(places.astype(np.int64), minlength=self.sketch_bits) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)

    def estimate(self, a: Column, b: Column) -> Column:
        """Similarity of two documents from the bits in which their odd sketches differ."""
        differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        share = F.least(2 * differing / F.lit(float(self.sketch_bits)), F.lit(0.999))
        return 1 + F.log(1 - share) * (self.sketch_bits / (4 * self.samples))


def signatures(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal shingle sets), bands and sketch of every row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(WHITE_SPACE)
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words, how.shingle)
                if len(shingles):
                    least = how.minhash(shingles)
                    out.append((len(shingles), xxhash.xxh3_128_digest(shingles.data), how.band_keys(least), how.odd_sketch(least)))
                else:
                    out.append((0, None, None, None))
            n, ids, bands, sketches = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch array<bigint>")


def shingle_sets(docs: DataFrame, nodes: DataFrame, how: NearDuplicates) -> DataFrame:
    """node, shingles and short (their upper halves) for the documents in nodes, and possibly some others."""
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(nodes))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = Words(WHITE_SPACE), wanted.value
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(batch["node"].to_numpy(zero_copy_only=False), bits)))
            sets = [shingle_set(text.as_py(), words, how.shingle) for text in batch["text"]]
            short = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(short, pa.binary())],
                ["node", "shingles", "short"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "node bigint, shingles binary, short binary")


def confirmed(pairs: DataFrame, sets: DataFrame, how: NearDuplicates) -> DataFrame:
    """The pairs a, b whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def enough(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            return 100 * common >= how.percent * (len(x) + len(y) - common)

        return pd.Series([enough(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set b"))
    return pairs.join(left, "a").join(right, "b").where(similar("set a", "set b")).select("a", "b")


def links_between(members: DataFrame, sets: DataFrame, how: NearDuplicates) -> DataFrame:
    """Candidate links between documents of one band that stand in different components.

    members: band, node, n_shingles, component and main, whether the component is that of the band's
    centre. Large bands are cut into blocks, and every pair of blocks is compared by one
    task, save those that lie wholly in the main component. Of the links from a
    document to one other component, the closest is returned. Only half of each hash is compared here,
    so pairs up to one percent below the threshold also count; the full sets decide later.
    """
    def parts(which: Column | None = None) -> Column:
        """Into how many parts to cut a band's documents, or some of them."""
        which = F.lit(True) if which is None else which
        shingles = F.sum(F.when(which, F.col("n_shingles")).otherwise(0))
        return F.greatest(F.ceil(F.count_if(which) / how.block), F.ceil(shingles / how.block_shingles))

    counts = members.groupBy("band").agg(
        parts().alias("all parts"), parts(~F.col("main")).alias("other parts"), parts(F.col("main")).alias("main parts"),
        (F.min("component") != F.max("component")).alias("several")).where("several")
    whole = F.col("all parts") == 1
    part = F.pmod(F.xxhash64("node"), F.when(F.col("main"), F.col("main parts")).otherwise(F.col("other parts")))
    blocks = (
        members.join(counts, "band")
        .withColumn("other parts", F.when(whole, 1).otherwise(F.col("other parts")))
        .withColumn("main parts", F.when(whole, 0).otherwise(F.col("main parts")))
        .withColumn("part", F.when(whole, 0).otherwise(part + F.when(F.col("main"), F.col("other parts")).otherwise(0)))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.when(F.col("part") < F.col("other parts"), F.col("other parts") + F.col("main parts")).otherwise(F.col("other parts")) - 1)))
        .select("band", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "node", "component", "main")
    )

    def closest(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint32) for s in block["short"]]
        sizes = np.array([len(s) for s in sets])
        starts, (kinds, places) = np.cumsum(sizes) - sizes, np.unique(np.concatenate(sets), return_inverse=True)
        nodes, parts, marked, found = block["node"].to_numpy(), block["component"].to_numpy(), np.zeros(len(kinds), dtype=np.int32), {}
        for k in np.flatnonzero(~block["main"].to_numpy()):
            own = places[starts[k]:starts[k] + sizes[k]]
            marked[own] = 1
            common = np.add.reduceat(marked[places], starts)
            marked[own] = 0
            joint = sizes + sizes[k] - common
            for m in np.flatnonzero((parts != parts[k]) & (100 * common >= (how.percent - 1) * joint)):
                key, near = (nodes[k], parts[m]), common[m] / joint[m]
                found[key] = max(found.get(key, (0, 0)), (near, nodes[m]))
        return pd.DataFrame([(a, b) for (a, _), (_, b) in found.items()], columns=["a", "b"], dtype="int64")

    return (blocks.join(sets.select("node", "short"), "node").groupBy("band", "i", "j")
            .applyInPandas(closest, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, how: NearDuplicates | None = None) -> DataFrame:
    """Which documents are near copies of one another: doc_id, n_shingles, component_id and kept.

    A document's set is that of its word shingles, A-Z as a-z, words between ASCII white
    space; a shorter text is one shingle. Linked documents, also through others, form a
    component, named by its smallest doc_id, which is the one kept.

    Documents with equal sets are merged first. In each band the document with the most
    neighbours is compared with all others, which finds most links with few pairs;
    then what stands in different components of a band is compared in blocks.

    Null and empty texts have no shingles and are linked with nothing. Rows that repeat a
    doc_id belong together. A row with a null doc_id joins documents with an equal set, and
    otherwise stays, with a null component_id. An empty table gives an empty result.
    """
    how = how or NearDuplicates()
    rows = staged(signatures(docs, how), "signatures")
    groups = staged(rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = rows.join(groups, "set_id", "left_semi").join(
        groups.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch")

    in_bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    sizes = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(in_bands.join(sizes, "band"), "bands")
    central = members.groupBy("node").agg(F.sum("size").alias("neighbours"))
    centres = staged(members.join(central, "node").groupBy("band").agg(
        F.max(F.struct("neighbours", (-F.col("node")).alias("order"))).alias("top")).select("band", (-F.col("top.order")).alias("centre")), "centres")

    sketches = nodes.join(central, "node", "left_semi").select("node", "sketch")
    pairs = (
        members.join(centres, "band").where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
        .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch a")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch b")), "b")
        .where(how.estimate(F.col("sketch a"), F.col("sketch b")) >= how.least_estimate).select("a", "b")
    )
    sets = staged(shingle_sets(docs, central.select("node"), how), "shingle-sets")
    links = staged(confirmed(pairs, sets, how), "links")
    found = staged(components(links), "components")

    named = members.join(found, "node", "left").select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    main = centres.join(found, F.col("centre") == F.col("node"), "left").select(
        "band", F.coalesce("component", "centre").alias("main component"))
    placed = named.join(main, "band").withColumn("main", F.col("component") == F.col("main component"))
    more = staged(confirmed(links_between(placed, sets, how), sets, how), "more-links")
    if not more.isEmpty():
        found = staged(components(links.union(more)), "components")

    named = groups.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("of set"))
    component = F.coalesce("of set", "doc_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, that stay when one document stands for all its near copies.

    The smallest doc_id stays, a null one only without another. Rows are compared by their own
    text, also those without an id or with that of another text; equal rows stay or go together.
    """
    keyed = docs.select(row_key().alias("key"), F.col("doc_id").alias("id"), "text")
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    staying = found.join(keyed.select("key", "id").distinct(), "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("without id"), "id", "key")).alias("first"))
    return rows_with_keys(docs, staying.select("first.key"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents by their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), NearDuplicates(shingle=4))
