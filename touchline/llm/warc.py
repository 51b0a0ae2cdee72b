"""Web archives: writing pages as WARC records and reading the records back by their offsets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import scratch_folder, staged, table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: ten hex digits make eight base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_pages(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every row of pages (page_id, url, html) to gzip-compressed archives below path.

    Of pages with equal html, the one with the largest page_id becomes a response; the others
    become revisits, which name it and carry only their HTTP header. Null html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        html.alias("html"), base32_sha1(html).alias("digest"))
    repeated = staged(rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{PAGE}"), F.col("response").cast("string"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length("http") + F.when(revisit, 0).otherwise(F.octet_length("html"))).cast("string"), F.lit(END))
    (rows.join(repeated, "digest", "left").withColumn("http", http)
     .select(F.concat(header, F.col("http"), F.when(revisit, "").otherwise(F.col("html").cast("string"))).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", 200_000).text(path))


def reached(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which offsets a chain of records from offset 0 reaches, by pointer jumping.

    starts: sorted offsets at which a record may begin; following: where each would end.
    """
    n = len(starts)
    jump = np.searchsorted(starts, following)
    jump = np.append(np.where(np.append(starts, -1)[jump] == following, jump, n), n)
    found = np.append(starts == 0, False)
    for _ in range(n.bit_length() + 1):
        found[jump[found]] = True
        jump = jump[jump]
    return found[:n]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """header and block (binary) of every record in the WARC files at path.

    Spark cuts the files at every mark of a record's beginning. Each piece gives an offset
    and the offset at which its record would end. Only records on the chain from a
    file's start are real; a mark inside a payload is not on it, and its piece
    goes back to the record around it. A chain ends at a damaged record; what follows is
    left out. Per file, one task holds three numbers for each record. It lists only pieces that
    aren't whole records, so payloads are shuffled only if many records hold such marks.
    """
    end = F.instr("value", END)
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"))
    sizes = pieces.select(
        "file", "split", "piece", F.octet_length("value").cast("bigint").alias("size"),
        (F.octet_length(F.substring("value", F.lit(1), end - 1)) + F.regexp_extract(
            F.substring("value", F.lit(1), end - 1), r"(?i)(?:^|\n)Content-Length: *(\d{1,18})", 1).try_cast("bigint")
         + len(MAGIC) + 2 * len(END)).alias("record"))

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["split", "piece"])
        after = np.cumsum(rows["size"].to_numpy() + len(MAGIC))
        starts = after - rows["size"].to_numpy() - 2 * len(MAGIC)
        real = reached(starts, starts + rows["record"].fillna(-1).to_numpy(dtype=np.int64))
        owner = np.cumsum(real)
        lengths = np.bincount(owner)
        odd = (lengths[owner] > 1) | (owner == 0)
        return pd.DataFrame({"piece": rows["piece"], "file": rows["file"], "owner": owner})[odd]

    odd = staged(sizes.groupBy("file").applyInPandas(chained, "piece bigint, file string, owner bigint"), "odd-pieces")
    parts = pieces.select("piece", "value").join(odd.where("owner > 0"), "piece")
    joined = parts.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts")).select(
        F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    whole = pieces.join(odd.select("piece"), "piece", "left_anti").select("value").union(joined)
    header = F.substring("value", F.lit(1), end - 1)
    length = field(header, "Content-Length").cast("int")
    return whole.select(header.alias("header"), F.substring(F.substring("value", end + len(END), F.lit(2**31 - 1)).cast("binary"), F.lit(1), length).alias("block"))


def field(header: Column, name: str) -> Column:
    """A header's value; empty if it is missing."""
    return F.regexp_extract(header, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in archives written by write_pages: page_id, url, html (null for revisits), record_type,
    refers_to (the page a revisit repeats), payload_bytes and payload_digest, both of the full payload."""
    text = F.col("block").cast("string")
    end = F.instr(text, END)
    revisit = F.col("record_type") == "revisit"
    page = lambda name: F.nullif(F.regexp_extract(field(F.col("header"), name), rf"{PAGE}(-?\d+)", 1), F.lit("")).cast("bigint")
    return read_records(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), field(F.col("header"), "WARC-Target-URI").alias("url"),
        field(F.col("header"), "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.substring(text, F.lit(1), end - 1).alias("http"), F.substring(text, end + len(END), F.lit(2**31 - 1)).alias("html"),
        F.regexp_replace(field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", "").alias("stated"),
    ).withColumn("found", base32_sha1(F.col("html").cast("binary"))).select(
        "page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "record_type", "refers_to",
        F.when(revisit, field(F.col("http"), "Content-Length").cast("bigint")).otherwise(F.octet_length("html")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("stated")).otherwise(F.col("found")).alias("payload_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table, read the archives back and list their records."""
    path = scratch_folder(spark, "archives")
    write_pages(table(spark, folder, "pages"), path)
    return read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
