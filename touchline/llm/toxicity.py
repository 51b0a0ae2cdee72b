"""Toxicity severity by cumulative-link ordinal regression on words and beginnings of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontaminate import SEPARATORS
from touchline.llm.labelled import training_rows
from touchline.llm.tables import table
from touchline.llm.tokens import Words, mixed

BEGINNINGS = (4, 5, 6)  # bytes
GRADES = 3  # of toxic documents, above grade 0 for the others


def text_features(text: bytes | None, reader: Words) -> np.ndarray:
    """Sorted distinct hashes of a text's words and of the beginnings of its longer words."""
    text = text or b""
    starts, ends = reader.spans(text)
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    found = [reader.hashes(text, (starts, ends))]
    for n in BEGINNINGS:
        longer = ends - starts > n
        found.append(mixed(reader.hashes(text, (starts[longer], starts[longer] + n)) + np.uint64(n)))
    return np.unique(np.concatenate(found).view(np.int64))


@dataclass
class SeverityModel:
    """One weight for each feature (sorted hashes), shared by all thresholds. A text's severity
    exceeds grade k with the chance logistic(sum of weights - thresholds[k])."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def present(self, text: bytes | None, reader: Words) -> np.ndarray:
        """Places of the text's features among those of the model."""
        found = text_features(text, reader)
        if not len(self.features) or not len(found):
            return np.empty(0, dtype=np.int64)
        places = np.minimum(np.searchsorted(found, self.features), len(found) - 1)
        return np.flatnonzero(found[places] == self.features)

    def exceeding(self, texts: pd.Series, reader: Words) -> np.ndarray:
        """For each text, the chances of a severity above 0, above 1, and so on."""
        sums = np.array([self.weights[self.present(t, reader)].sum() for t in texts])
        return logistic(sums[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def telling_features(rows: DataFrame, most: int, least_documents: int = 8) -> pd.DataFrame:
    """The features whose share differs most between toxic and other training documents, and toxic: where it is higher.

    A feature in fewer than `least_documents` documents tells more about a text than about toxicity, and is left out.
    rows: text and label. Spark adds up the counts that each task has made of its documents.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words(SEPARATORS)
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                features, n = np.unique(np.concatenate([text_features(t, reader) for t in texts]), return_counts=True)
                yield pd.DataFrame({"feature": features, "toxic": n * int(label > 0), "n": n})

    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") > 0).alias("toxic")).first()
    share = totals["toxic"] / max(1, totals["n"])
    expected = F.col("n") * share
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1e-9)
    return (rows.select("label", "text").mapInPandas(counted, "feature bigint, toxic bigint, n bigint")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
            .where(F.col("n") >= least_documents)
            .withColumn("surprise", surprise).where(F.abs("surprise") > 7)
            .orderBy(F.abs("surprise").desc(), "feature").limit(most)
            .select("feature", (F.col("surprise") > 0).alias("toxic")).toPandas().sort_values("feature"))


def fit_thresholds(present: list[np.ndarray], grades: np.ndarray, n_features: int, steps: int = 2000, decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and ordered thresholds of the cumulative-link model, by Adam.

    present: for each document, the features it has; grades: 0 to GRADES.
    """
    rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
    columns = np.concatenate([*present, np.empty(0, dtype=np.int64)]).astype(np.int64)
    top = int(grades.max(initial=0))
    values = np.concatenate([np.zeros(n_features), [1.0], np.zeros(GRADES - 1)])  # weights, first threshold, logs of the steps between them
    m, v = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if top else 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1:])
        limits = np.concatenate([[-np.inf], values[n_features] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        above, below = logistic(limits[grades + 1] - score), logistic(limits[grades] - score)
        chance = np.maximum(above - below, 1e-12)
        slope = np.zeros_like(values)
        slope[:n_features] = np.bincount(columns, (1 - above - below)[rows], minlength=n_features) / len(grades) + decay * weights
        at = (np.bincount(grades, below * (1 - below) / chance, minlength=GRADES + 1)[1:]
              - np.bincount(grades, above * (1 - above) / chance, minlength=GRADES + 1)[:-1]) / len(grades)
        slope[n_features] = at.sum()
        slope[n_features + 1:] = np.cumsum(at[::-1])[::-1][1:] * gaps + decay * values[n_features + 1:]
        m += 0.1 * (slope - m)
        v += 0.001 * (slope**2 - v)
        values -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    thresholds = values[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(values[n_features + 1:]))])
    return values[:n_features], thresholds if top else np.full(GRADES, 30.0)


def fit_severity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_features: int = 4096) -> SeverityModel:
    """Learn severity from at most `most_rows` labelled documents that aren't held out.

    Equal texts count once. The labels say only whether a document is toxic. Toxic ones are graded 1 to GRADES by
    thirds of the number of toxic words and beginnings they have; others have grade 0.
    Without toxic documents to learn from, nothing is called toxic.
    """
    rows = training_rows(docs, labels, "toxic", most_rows).dropDuplicates(["text"])
    telling = telling_features(rows, most_features)
    model = SeverityModel(telling["feature"].to_numpy(dtype=np.int64), np.zeros(len(telling)), np.zeros(GRADES))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words(SEPARATORS)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "present": [model.present(t, reader) for t in batch["text"]]})

    found = rows.select("label", "text").mapInPandas(present, "label int, present array<bigint>").toPandas()
    places, toxic = [np.asarray(p, dtype=np.int64) for p in found["present"]], found["label"].to_numpy(dtype=np.int64) > 0
    amounts = np.array([telling["toxic"].to_numpy(dtype=bool)[p].sum() for p in places], dtype=np.int64)
    limits = np.quantile(amounts[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else np.zeros(GRADES - 1)
    grades = np.where(toxic, 1 + (amounts[:, None] > limits).sum(axis=1), 0)
    model.weights, model.thresholds = fit_thresholds(places, grades, len(telling))
    return model


def severity(model: SeverityModel, text: str = "text") -> Column:
    """A struct: severity, the expected grade of a text from 0 to GRADES, and chance, that it is above 0."""
    @F.pandas_udf("severity double, chance double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Words(SEPARATORS)
        for texts in batches:
            above = model.exceeding(texts, reader)
            yield pd.DataFrame({"severity": above.sum(axis=1), "chance": above[:, 0]})

    return judged(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def toxic_documents(docs: DataFrame, model: SeverityModel, least: float = 0.3) -> DataFrame:
    """doc_id, severity (expected grade) and toxic (above grade 0 with a chance of at least `least`) of every row.

    Null and empty texts have no features and get the severity of such a text. Repeated rows are judged alike.
    """
    return docs.select("doc_id", severity(model).alias("judged")).select(
        "doc_id", "judged.severity", (F.col("judged.chance") >= least).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels table."""
    docs = table(spark, folder, "documents")
    return toxic_documents(docs, fit_severity(docs, table(spark, folder, "labels")))
