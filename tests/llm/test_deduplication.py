"""Exact and near deduplication, decontamination and components against plain Python."""

import hashlib
import random
import re

from touchline.llm.components import components
from touchline.llm.decontaminate import contamination, without_benchmarks
from touchline.llm.exact import deduplicate, new_index, only_first_copies
from touchline.llm.near import NearDuplicates, near_duplicates, without_near_copies

SCHEMA = "doc_id long, text string, copy string, node long"
WORDS = [f"w{k}" for k in range(300)]


def docs(spark, rows):
    """Rows with two more columns, whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "c", 7) for i, t in rows], SCHEMA)


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    rows = [(5, "a b"), (3, "ab"), (4, " a\tb\r\n"), (9, None), (8, ""), (7, " "), (2, "A b"), (2, "A b"), (None, "x"), (11, "x")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(docs(spark, rows), new_index(spark)).collect()}
    assert found == {(5, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True), (9, 7, 3, False), (8, 7, 3, False), (7, 7, 3, True),
                     (2, 2, 2, True), (None, 11, 2, False), (11, 11, 2, True)}
    digest = deduplicate(docs(spark, [(1, "a b")]), new_index(spark)).first().text_sha256
    assert digest == hashlib.sha256(b"ab").hexdigest()


def test_the_index_remembers_earlier_loads(spark):
    index = new_index(spark)
    assert [r.kept for r in deduplicate(docs(spark, [(5, "ab")]), index).collect()] == [True]
    later = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(docs(spark, [(1, "a b"), (2, "new"), (5, "ab")]), index).collect()}
    assert later == {1: (5, False), 2: (2, True), 5: (5, True)}
    assert index.read().count() == 2


def test_only_first_copies_keeps_whole_rows_once(spark):
    kept = only_first_copies(docs(spark, [(1, "x y"), (1, "x y"), (2, "xy"), (3, None)]), new_index(spark))
    assert kept.columns == ["doc_id", "text", "copy", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert only_first_copies(docs(spark, []), new_index(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    random.seed(3)
    chain = list(range(100, 160))
    random.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, k) for k in range(2, 20)] + [(30, 30), (40, 41), (41, 40)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({n for pair in links if pair[0] != pair[1] for n in pair}, [p for p in links if p[0] != p[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_equal_comparing_all_pairs(spark):
    random.seed(11)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "ONE two"), (1005, "x " * 5000), (1006, "x " * 5000)]
    for base in range(6):
        text = random.choices(WORDS, k=60)
        for k in range(15):
            changed = list(text)
            for _ in range(random.randrange(6)):
                changed[random.randrange(60)] = random.choice(WORDS)
            rows.append((base * 20 + k, " ".join(changed)))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    for block in (512, 4):  # also when a band has to be compared in blocks
        found = near_duplicates(docs(spark, rows), NearDuplicates(shingle=4, block=block)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs(spark, [])).count() == 0


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark):
    text, passage = " ".join(WORDS[:80]), " ".join(WORDS[100:115])
    rows = [(None, text), (None, f"{text} more"), (None, "clean"), (5, f"{text} again"), (5, "other words"), (6, f"see {passage}"), (6, "fine"),
            (None, f"quite another text stands here before {passage}"), (None, " ".join(WORDS[200:290])), (None, " ".join(WORDS[200:289]))]
    near = {(r.doc_id, r.text) for r in without_near_copies(docs(spark, rows)).collect()}
    assert near - set(rows[8:]) == {*rows[2:8]}
    assert len(near & set(rows[8:])) == 1
    clean = without_benchmarks(docs(spark, rows), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in clean.collect()} == set(rows) - {rows[5], rows[7]}


def test_benchmark_runs_equal_a_plain_search(spark):
    random.seed(5)
    items = [(k, " ".join(random.choices(WORDS, k=n))) for k, n in enumerate([30, 10, 12, 9, 3, 1, 25])]
    items += [(7, items[0][1]), (8, None), (9, ""), (8, "né à l'école")]
    rows = [(100, None), (101, ""), (102, "! ?"), (103, items[0][1].upper()), (104, "Né, À l' ÉCOLE né à l école")]
    for k in range(40):
        text = random.choices(WORDS[:200], k=random.randrange(60))
        item = random.choice(items)[1] or ""
        rows.append((k, "; ".join([*text, *item.split()[random.randrange(5):]])))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in rows:
        own, hit, which = words(text), set(), set()
        for item, other in items:
            there = words(other)
            n = min(10, len(there))
            for run in {tuple(there[k:k + n]) for k in range(len(there) - n + 1)} if n else ():
                for k in range(len(own) - n + 1):
                    if tuple(own[k:k + n]) == run:
                        hit.update(range(k, k + n))
                        which.add(str(item))
        expected[i] = (len(own), len(hit), sorted(which), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs(spark, rows), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected
    clean = without_benchmarks(docs(spark, rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[3]}
    assert contamination(docs(spark, rows), benchmark.limit(0)).where("contaminated").count() == 0
