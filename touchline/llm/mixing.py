"""Mixing of document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import staged, table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def word_count(text: str = "text"):
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words each source should give, from the columns source and size of all documents.

    The sources in code point order, null last, weigh weights[0], weights[1], ...,
    repeating. Together they give as many words as there are. No source gives more than
    `most` times its words; what it leaves goes to the others by weight. With the
    sources ordered by the level (words per unit of weight) at which they reach that
    bound, the common level is the largest that any of them would see.

    Returns source, source_size, target: one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights)))
        .withColumn("bound", F.col("source_size") * float(most))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("target", F.least("bound", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def size_class(size: str = "size"):
    """Eight classes for every doubling of a document's words; its members differ by a tenth at most."""
    return F.floor(8 * F.log2(F.col(size) + F.lit(1.0))).cast("int")


def last_draws(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """source, class, source_size, target, rate and last draw: the greatest draw that gives a document of the class one more copy.

    rows: source, class and draw of every document. In a source ordered by class, copies are dealt out evenly: one
    wherever the running sum of the fraction passes a whole number, from a seeded start. Each class so has a quota,
    which goes to its smallest draws. Classes of over 4,096 documents need none: there, chance alone comes near enough.
    """
    by_class = Window.partitionBy("source").orderBy("class")
    start = F.xxhash64(F.lit(seed), F.col("source")).bitwiseAND(2**53 - 1) / F.lit(float(2**53))
    counts = rows.groupBy("source", "class").agg(F.count(F.lit(1)).alias("n"))
    same_source = F.col("source").eqNullSafe(F.col("of source"))
    classes = staged(
        counts.join(targets.withColumnRenamed("source", "of source"), same_source).drop("of source")
        .withColumn("rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
        .withColumn("fraction", F.col("rate") - F.floor("rate"))
        .withColumn("end", F.sum("n").over(by_class))
        .withColumn("quota", F.floor(F.col("end") * F.col("fraction") + start) - F.floor((F.col("end") - F.col("n")) * F.col("fraction") + start)),
        "size-classes")
    small = classes.where("n <= 4096").select(F.col("source").alias("of source"), F.col("class").alias("of class"), "quota")
    same = same_source & (F.col("class") == F.col("of class"))
    draws = (rows.join(small, same).groupBy("source", "class").agg(F.sort_array(F.collect_list("draw")).alias("draws"), F.max("quota").alias("quota"))
             .select(F.col("source").alias("of source"), F.col("class").alias("of class"),
                     F.when(F.col("quota") > 0, F.get("draws", F.col("quota") - 1)).otherwise(-1.0).alias("by quota")))
    return classes.join(draws, same, "left").select("source", "class", "source_size", "target", "rate", F.coalesce("by quota", "fraction").alias("last draw"))


def with_copies(docs: DataFrame, seed: int = 17, weights: Sequence[float] = WEIGHTS,
                most: float = MOST_REPEATS) -> DataFrame:
    """Add size, source_size, target and copies to docs: how often the mix takes each document.

    A source is repeated target / source_size times: every document gets the whole part of that rate, and one more
    copy with a chance of the rest. The draws come from a hash of seed, doc_id and text, and are spread over the
    sizes of a source's documents, so that small sources also come near their targets. The same documents give the
    same mix on every run.

    Null texts have no words. Documents without a source form a source of their own. A
    source without words gets no copies. Only equal rows share their draw.
    Columns of docs with the names of new ones are replaced.
    """
    chance = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).bitwiseAND(2**53 - 1) / F.lit(float(2**53))
    sized = docs.withColumn("size", word_count())
    rows = staged(sized.select("source", "size", size_class().alias("class"), chance.alias("draw")), "draws")
    found = staged(last_draws(rows, source_targets(rows, weights, most), seed), "last-draws").select(
        F.col("source").alias("source to match"), F.col("class").alias("class to match"), "source_size", "target", "rate", "last draw")
    return (
        sized.drop("source_size", "target", "copies").withColumn("draw of row", chance)
        .join(found, F.col("source").eqNullSafe(F.col("source to match")) & (size_class() == F.col("class to match")))
        .withColumn("copies", (F.floor("rate") + (F.col("draw of row") <= F.col("last draw")).cast("int")).cast("int"))
        .drop("source to match", "class to match", "rate", "last draw", "draw of row")
    )


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: each row of docs as often as it is taken, numbered from 1 in the column copy."""
    wanted = [c for c in docs.columns if c != "copy"]
    taken = with_copies(docs.select(*wanted), seed).where("copies > 0")
    return taken.select(*wanted, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each, with the sizes and targets behind it."""
    return with_copies(table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
