"""Quality and toxicity on held-out documents, licences, source mixing and the pipeline."""

import random
import textwrap

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from touchline.llm.labelled import held_out
from touchline.llm.licenses import BSD_DISCLAIMER, BSD_NAMES, BSD_TERMS, licence_scan
from touchline.llm.mixing import mixed_documents, source_targets, with_copies
from touchline.llm.quality import document_quality, fit_quality, good_documents, scored_documents
from touchline.llm.toxicity import document_toxicity, fit_severity, toxic_documents


def share_right(spark, found, label, value):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").where(held_out())
    rows = found.join(labels, "doc_id").selectExpr(f"cast({value} as int) = {label} as right").collect()
    assert len(rows) > 50
    return sum(r.right for r in rows) / len(rows)


def test_quality_on_held_out_documents(spark):
    found = document_quality(spark, data_dir("sf0.01"))
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    assert share_right(spark, found, "quality", "predicted") > 0.97


def test_quality_that_shows_only_in_vocabulary(spark):
    random.seed(2)
    words = [[a + "".join(random.choices("абвгдежзик", k=7)) for _ in range(150)] for a in "мн"]  # invented words of one shape
    rows = [(k, " ".join(random.choices(words[k % 2], k=50))) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, quality int")
    found = scored_documents(docs, fit_quality(docs, labels)).where("held_out").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found) > 0.97 * len(found) > 100


def test_toxicity_on_held_out_documents(spark):
    found = document_toxicity(spark, data_dir("sf0.01")).withColumnRenamed("toxic", "found")
    assert share_right(spark, found, "toxic", "found") > 0.95


def test_a_rare_insult_tells_of_toxicity(spark):
    # Made-up documents: of 1,000 toxic ones, 15 have only an insult that no other has.
    rows = [(k, f"text{k} " + ("plain" if k % 5 else "rareinsult" if k < 75 else "commoninsult")) for k in range(5000)]
    docs = spark.createDataFrame([*rows, (None, "new rareinsult"), (None, "new plain")], "doc_id long, text string")
    model = fit_severity(docs, spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows], "doc_id long, toxic int"), most_rows=5000)
    assert [r.toxic for r in toxic_documents(docs.where("doc_id is null").orderBy("text"), model).collect()] == [False, True]


def test_models_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, ""), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert good_documents(docs, labels).count() == 4
    assert [r.toxic for r in toxic_documents(docs, fit_severity(docs, labels)).collect()] == [False] * 4
    assert good_documents(docs.limit(0), labels).count() == 0


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "plain"), ("a/b/d.txt", "x\nLicensed under CC BY-NC 4.0.\ny"),
             ("e/f.txt", None), ("COPYING", "Licensed under the Apache License, Version 2.0"), ("a/b/g/h.txt", "The license of version 2 is a word " * 50), (None, "x"),
             ("e/f.txt", "")]
    found = {(r.path, r.licence, r.licence_from) for r in licence_scan(spark.createDataFrame([(*f, 1.0) for f in files], "path string, text string, similarity double")).collect()}
    assert found == {("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c.txt", "MIT", "a/LICENSE"), ("a/b/d.txt", "CC-BY-NC-4.0", "a/b/d.txt"),
                     ("e/f.txt", "Apache-2.0", "COPYING"), ("COPYING", "Apache-2.0", "COPYING"), ("a/b/g/h.txt", "MIT", "a/LICENSE"), (None, None, None)}


def test_licence_texts_and_wrapped_headers_are_found(spark):
    gpl = """#!/bin/sh
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
echo something else entirely
"""
    bsd = "Copyright (c) 2020, A. Writer\n\n" + "\n".join(textwrap.wrap(BSD_TERMS, 70)) + "\n\n" + "\n".join(textwrap.wrap(BSD_DISCLAIMER, 70))
    wrapped = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 *
 * and so on */ int main() { return 0; }"""
    heading = "      GNU GENERAL PUBLIC LICENSE\n        Version 2, June 1991\n\n Copyright (C) 1989, 1991\n\n" + "Preamble and terms. " * 200
    files = [("run.sh", gpl), ("b/LICENSE", bsd), ("b/x.c", "int x;"), ("c.c", wrapped), ("d/COPYING", heading), ("d/y.c", "int y;"), ("z.c", "int z;")]
    found = {r.path: r.licence for r in licence_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"run.sh": "GPL-3.0-or-later", "b/LICENSE": "BSD-2-Clause", "b/x.c": "BSD-2-Clause", "c.c": "BSD-3-Clause",
                     "d/COPYING": "GPL-2.0-only", "d/y.c": "GPL-2.0-only", "z.c": None}


def test_exact_identifiers_and_bsd_headers(spark):
    code = "\n\n" + "int main() { return 0; }\n" * 40
    comment = "/*\n * " + "\n * ".join(textwrap.wrap(BSD_TERMS, 70))
    files = [("a/x.py", "# SPDX-License-Identifier: MIT\n" + code), ("b/LICENSE", "SPDX-License-Identifier: Apache-2.0"), ("b/y", "plain"),
             ("c.c", "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause */" + code),
             ("two.c", comment + " */" + code), ("three.c", comment + "\n * " + "\n * ".join(textwrap.wrap(BSD_NAMES, 70)) + " */" + code), ("none.c", "SPDX-License-Identifier:\n" + code)]
    found = {r.path: (r.licence, r.licence_from) for r in licence_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/x.py": ("MIT", "a/x.py"), "b/LICENSE": ("Apache-2.0", "b/LICENSE"), "b/y": ("Apache-2.0", "b/LICENSE"),
                     "c.c": ("(GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause", "c.c"), "two.c": ("BSD-2-Clause", "two.c"),
                     "three.c": ("BSD-3-Clause", "three.c"), "none.c": (None, None)}


def test_targets_stop_at_the_bound_and_share_the_rest(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 20, None: 70, "é": 0}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1]))
    expected, free, left = {}, set(sizes), float(sum(sizes.values()))
    while full := {s for s in free if 3 * sizes[s] < left * weights[s] / sum(weights[x] for x in free)}:
        share = left / sum(weights[x] for x in free)
        full = {min(full, key=lambda s: 3 * sizes[s] / weights[s])} if share else full
        for s in full:
            expected[s] = 3.0 * sizes[s]
            left -= expected[s]
        free -= full
    expected |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    assert found == pytest.approx(expected)


def test_the_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 7 + 1), "abc"[k % 3], "x") for k in range(3000)] + [(None, None, None, "y")], "doc_id long, text string, source string, copy string")
    mix = with_copies(docs)
    for r in mix.groupBy("source").agg({"target": "max", "size": "sum"}).join(mix.selectExpr("source", "size * copies as taken").groupBy("source").sum("taken"), "source").collect():
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.1)
    assert mixed_documents(docs).exceptAll(mixed_documents(docs.repartition(3))).count() == 0
    assert mixed_documents(docs).count() == mix.selectExpr("sum(copies)").first()[0]
    assert mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_small_sources_miss_their_targets_by_a_document_at_most(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    mix = with_copies(docs).selectExpr("source", "size", "target", "size * copies as taken").toPandas()
    for _, of in mix.groupby("source", dropna=False):
        assert abs(of["taken"].sum() - of["target"].iloc[0]) <= 1.2 * of["size"].max()
    assert (mix["taken"] <= 3 * mix["size"]).all()


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"word{k}", "ab"[k % 2]) for k in range(4000)], "doc_id long, text string, source string")
    for r in with_copies(docs).groupBy("source").agg({"target": "max", "copies": "sum"}).collect():
        assert r["sum(copies)"] == pytest.approx(r["max(target)"], rel=0.1)


def test_pipeline_keeps_the_columns_of_documents(spark):
    result = corpus_pipeline.run(spark, data_dir("odd"))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert 600 < result.count() < 1000


def test_every_stage_takes_odd_rows_and_empty_tables(spark, workdir):
    # Made-up documents: copies, near copies, a benchmark passage, nulls, repeated rows and a very long text.
    text = " ".join(f"word{k}" for k in range(80))
    passage = " ".join(f"item{k}" for k in range(15))
    rows = [(1, text), (2, text.replace(" ", "  ")), (3, text + " more"), (4, f"before {passage} after"), (5, None), (6, ""), (7, "own words"),
            (7, "own words"), (None, "without an id"), (8, " ".join(f"long{k}" for k in range(200_000)))]
    docs = spark.createDataFrame([(i, t, None, "s" if (i or 0) % 2 else None, None, 0, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, size long, node string")
    spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stage(spark, docs, workdir) for name, stage in stages.items() if name != "mixing"}
    ids = {name: sorted((r.doc_id for r in found.select("doc_id").collect()), key=str) for name, found in kept.items()}
    everything = sorted((i for i, _ in rows), key=str)
    assert all(found.columns == docs.columns for found in kept.values())
    assert ids["quality classifier"] == everything
    assert ids["exact dedup"] == [2, 3, 4, 5, 7, 8, None]
    assert ids["near dedup"] == [1, 4, 5, 6, 7, 7, 8, None]
    assert ids["decontamination"] == [i for i in everything if i != 4]
    mix = stages["mixing"](spark, docs, workdir)
    assert mix.columns == [*docs.columns, "copy"]
    assert mix.where("copy > 3").count() == 0
    for stage in stages.values():
        assert stage(spark, docs.limit(0), workdir).count() == 0
