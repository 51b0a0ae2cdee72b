"""Document and host rules against a plain reading of the texts."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchline.llm.rules import COUNTS, TextCounter, beta_prior, document_rules, judged_documents

SCHEMA = "doc_id long, host string, text string"
GOOD = " ".join(f"word{k}" for k in range(30))


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab#é漢 \n\t\r\x0b\x1f\x85", max_size=200))
def test_counts_equal_a_plain_reading(text):
    assert TextCounter().of(text.encode()) == plain(text)


def test_counts_of_long_and_empty_texts():
    counter = TextCounter()
    for text in ("", " \n ", "a", "a " * 100_000, "A b c d e f g h a b c d e f g h", "a b c d e f g h\n" * 3, GOOD):
        assert counter.of(text.encode()) == plain(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_of_the_tables(spark, folder):
    found = document_rules(spark, data_dir(folder)).collect()
    texts = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    got = Counter((r.doc_id, *(r[c] for c in COUNTS), r.base_failed) for r in found)
    expected = Counter()
    for r in texts:
        n = plain(r.text)
        expected[(r.doc_id, *n, n[0] < 20 or 100 * n[5] > 30 * n[0])] += 1
    assert got == expected
    assert not any(r.base_failed and r.kept for r in found)


def test_a_bad_host_drops_its_good_documents_but_a_small_one_does_not(spark):
    rows = [(k, "bad.example", "too short" if k % 10 else GOOD) for k in range(200)]
    rows += [(1000 + k, f"good{k % 20}.example", GOOD) for k in range(400)]
    rows += [(2000, "small.example", "short"), (2001, "small.example", GOOD), (3000, None, GOOD), (3001, None, None), (None, "good1.example", GOOD)]
    found = judged_documents(spark.createDataFrame(rows, SCHEMA), F.col("host")).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert not any(r.kept for r in found if r.host == "bad.example")
    assert {r.doc_id for r in found if r.host == "bad.example" and not r.base_failed} == set(range(0, 200, 10))
    assert kept == {*range(1000, 1400), 2001, 3000, None}
    assert len(found) == len(rows)


def test_a_rule_that_all_hosts_fail_condemns_none(spark):
    rows = [(k, f"h{k % 7}.example", GOOD if k % 10 == 0 else " ".join(f"{GOOD} # # # # # #".split()[::-1])) for k in range(500)]
    assert all(r.kept for r in judged_documents(spark.createDataFrame(rows, SCHEMA), F.col("host")).collect())


def test_an_empty_table_gives_an_empty_result(spark):
    assert judged_documents(spark.createDataFrame([], SCHEMA), F.col("host")).count() == 0


def test_the_prior_follows_how_much_hosts_differ(spark):
    def prior(rows):
        return beta_prior(spark.createDataFrame(rows, "n long, f long"), "f")

    alike = prior([(100, 50)] * 50)
    apart = prior([(100, 100), (100, 0)] * 25)
    assert sum(alike) == 5000 and sum(apart) < 0.1
    a, b = prior([(1000, 1000 * k // 10) for k in range(11)] * 5)  # rates spread evenly are close to beta(1, 1)
    assert 0.5 < a < 1.5 and 0.5 < b < 1.5
    assert prior([(10, 0)] * 3) == (0.0, 10.0)
    assert prior([]) == (0.0, 10.0)
