"""Quality rules for documents, and for the hosts they come from.

Each rule fails a document by counts over its whole text. What fails often on a host says something of the host's
other documents too, but a small host's rate says little. So rates are drawn towards the usual one, by a beta
distribution fitted to all hosts, before a host is judged.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import staged, table
from touchline.llm.tokens import Words, run_hashes

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# When a document fails by itself.
BASE_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
# What else counts against a host. Pages of code, tables or verse may fail these, so they don't drop a document alone.
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "10 * n_dup_lines > 3 * n_lines",
    "odd words": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}


class TextCounter:
    """Counts words, characters and repetitions in UTF-8 texts."""

    def __init__(self):
        self.words = Words(b" \t\n\x0b\x0c\r", fold_case=False)
        self.symbols = np.zeros(256, dtype=bool)
        self.symbols[list(b"#*$%&|<>")] = True
        self.in_word = self.words.inside.copy()
        self.in_word[128:192] = False  # the further bytes of a character

    def of(self, text: bytes) -> tuple[int, ...]:
        """The numbers named in COUNTS."""
        data = np.frombuffer(text, dtype=np.uint8)
        hashes = self.words.hashes(text)
        lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
        return (len(hashes), int(self.in_word[data].sum()), int(self.symbols[data].sum()), len(lines), len(lines) - len(set(lines)),
                repeated_words(hashes))


def repeated_words(hashes: np.ndarray) -> int:
    """How many words stand in a run of eight words that the text holds more than once."""
    runs = run_hashes(hashes, WINDOW)
    _, kinds, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kinds] > 1) if len(runs) else kinds
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str = "text") -> Column:
    """A struct of the numbers in COUNTS for a text; null counts as empty."""
    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TextCounter()
        for texts in batches:
            yield pd.DataFrame([counter.of(t) for t in texts], columns=COUNTS, dtype="int64")

    return counts(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def beta_prior(hosts: DataFrame, failures: str) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, from one row a host with n documents and their failures.

    The mean is the rate over all documents; the spread is what the hosts' rates vary by beyond chance (the moment
    estimate for unequal n). Hosts that differ no more than by chance give a narrow distribution, worth all
    documents together; with a single host, or where all or none fail, there is no spread to measure, and it is worth ten.
    """
    f, n = F.col(failures), F.col("n")
    row = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).cast("double").alias("n"), F.sum(f).cast("double").alias("f"),
                    F.sum(f.cast("double") * f / n).alias("squares"), F.sum(n.cast("double") * n).alias("n squared")).first()
    if not row["n"]:
        return 0.0, 10.0
    mean = row["f"] / row["n"]
    chance = mean * (1 - mean)
    room = row["n"] - row["n squared"] / row["n"] - (row["hosts"] - 1)
    worth = 10.0
    if chance and row["hosts"] > 1 and room > 0:
        alike = (row["squares"] - row["n"] * mean**2 - chance * (row["hosts"] - 1)) / (chance * room)
        worth = min(1 / alike - 1, row["n"]) if alike > 0 else row["n"]
    worth = max(worth, 0.01)
    return mean * worth, (1 - mean) * worth


def host_verdicts(counted: DataFrame, rules: Mapping[str, str], limit: float) -> DataFrame:
    """host, n and failed_rules of the hosts that fail a rule.

    A host does if more than `limit` of its documents that would pass at the usual rate fail: (rate - usual) /
    (1 - usual), with its rate drawn in. So a rule that most of a corpus fails doesn't condemn every host.
    """
    number = {name: f"failures {k}" for k, name in enumerate(rules)}
    hosts = staged(counted.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(rules[name])).alias(column) for name, column in number.items())), "hosts")
    failed = []
    for name, column in number.items():
        a, b = beta_prior(hosts, column)
        usual = a / (a + b)
        failed.append(F.when((F.col(column) + a) / (F.col("n") + a + b) > usual + limit * (1 - usual), F.lit(name)))
    return hosts.select("host", "n", F.array_compact(F.array(*failed)).alias("failed_rules")).where(F.size("failed_rules") > 0)


def judged_documents(docs: DataFrame, host: Column, base_rules: Mapping[str, str] = BASE_RULES,
                     host_rules: Mapping[str, str] = HOST_RULES, limit: float = 0.5) -> DataFrame:
    """Which documents stay: doc_id, host, the numbers in COUNTS, base_failed, host_failed_rules and kept.

    Rules are SQL conditions on COUNTS. A document goes if it fails a base rule, or if its host fails a host rule
    (see host_verdicts). Null and empty texts have no words and fail
    as short. A document without a host is judged by itself. Repeated rows count and are returned as often as they
    stand there; an empty table gives an empty result.
    """
    counted = staged(docs.select("doc_id", host.alias("host"), text_counts().alias("counts")).select("doc_id", "host", "counts.*"), "text-counts")
    bad = staged(host_verdicts(counted, host_rules, limit), "failed-hosts").select(F.col("host"), F.col("failed_rules").alias("host_failed_rules"))
    base_failed = F.expr(" or ".join(f"({rule})" for rule in base_rules.values()))
    return counted.join(bad, "host", "left").select(
        "doc_id", "host", *COUNTS, base_failed.alias("base_failed"), "host_failed_rules",
        (~base_failed & F.col("host_failed_rules").isNull()).alias("kept"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to the documents table, whose sources stand for hosts."""
    return judged_documents(table(spark, folder, "documents"), F.col("source"))
