"""Quality classifier: pooled random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.labelled import held_out, training_rows
from touchline.llm.tables import table
from touchline.llm.tokens import Words, mixed

KINDS, WORDS = 8192, 65536  # word kinds, and whole words by their hash
ROWS, SIZE, MARKS = KINDS + WORDS, 32, 4  # vectors, numbers in a vector, and non-zero numbers in an index vector
FLUSH = 100_000


class WordNumbers:
    """Numbers the words of a text twice: by kind, and each word by itself.

    A word like the one before it is a repeat. The kind of a word of up to four bytes is
    the word, that of a longer one its shape: runs of lower-case letters, capitals, digits
    and each other sign count as one. So few kinds cover any vocabulary, also words that
    no document had before; the words themselves tell vocabularies apart.
    """

    def __init__(self):
        self.words = Words(b" \t\n\r\x0b\x0c")
        self.shapes = np.arange(256, dtype=np.uint8)
        self.shapes[97:123] = self.shapes[128:] = ord("a")
        self.shapes[65:91], self.shapes[48:58] = ord("A"), ord("0")

    def of(self, text: bytes) -> np.ndarray:
        """Two rows, with the kind and the word of every word in text order."""
        spans = starts, ends = self.words.spans(text)
        if not len(starts):
            return np.empty((2, 0), dtype=np.int64)
        hashes = self.words.hashes(text, spans)
        shapes = self.shapes[np.frombuffer(text, dtype=np.uint8)]
        first = np.ones(len(shapes), dtype=bool)
        first[1:] = shapes[1:] != shapes[:-1]
        first[starts] = True
        places = np.cumsum(first)
        sums = np.zeros(len(shapes) + 1, dtype=np.uint64)
        np.cumsum(np.where(first, self.words.values[shapes] * self.words.powers[places - 1], np.uint64(0)), out=sums[1:])
        shaped = mixed((sums[ends] - sums[starts]) * self.words.inverses[places[starts] - 1])
        kinds = np.where(ends - starts <= 4, hashes, shaped) % np.uint64(KINDS - 1) + np.uint64(1)
        numbers = np.stack([kinds, hashes % np.uint64(WORDS) + np.uint64(KINDS)])
        numbers[:, 1:][:, hashes[1:] == hashes[:-1]] = 0
        return numbers.astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero numbers in the random vector of every kind and word."""
    random = mixed(np.arange(1, ROWS * MARKS + 1, dtype=np.uint64)).reshape(ROWS, MARKS)
    return (random % np.uint64(SIZE)).astype(np.int64), np.where(random >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every kind and word: its own random vector and the mean of those of its neighbours in all documents.

    Each task adds up a table of fixed size, and Spark sums the tables; the result has at most ROWS rows.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, (places, signs), total = WordNumbers(), index_vectors(), np.zeros(ROWS * SIZE)

        def add(parts: list[np.ndarray]) -> None:
            ids = np.concatenate(parts, axis=1).ravel()  # the second row begins with a -1, so it stays apart
            left, right = ids[:-1], ids[1:]
            apart = (left >= 0) & (right >= 0)
            for word, near in ((left[apart], right[apart]), (right[apart], left[apart])):
                total[:] += np.bincount((word[:, None] * SIZE + places[near]).ravel(), signs[near].ravel(), minlength=ROWS * SIZE)

        between = np.full((2, 1), -1)
        pending, n = [between], 0
        for batch in batches:
            for text in batch["text"]:
                found = numbers.of(text or b"")
                for k in range(0, found.shape[1], FLUSH):
                    pending += [found[:, k:k + FLUSH + 1]]
                    n += pending[-1].shape[1]
                    if k + FLUSH < found.shape[1] or n >= FLUSH:
                        add(pending)
                        pending, n = [between], 0
                pending.append(between)
        add([*pending, between])
        table = total.reshape(ROWS, SIZE)
        seen = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[seen].astype(np.int64), columns=names).assign(kind=seen)

    names = [f"v{k}" for k in range(SIZE)]
    sums = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(contexts, ", ".join(f"{n} bigint" for n in [*names, "kind"]))
            .groupBy("kind").agg(*(F.sum(n).cast("float").alias(n) for n in names)))
    near = sums.select("kind", F.array(*names).alias("vector")).toArrow()
    places, signs = index_vectors()
    vectors = np.zeros((ROWS, SIZE), dtype=np.float32)
    np.add.at(vectors, (np.arange(ROWS)[:, None], places), signs)
    to_unit_length(vectors)
    for part in near.to_batches():
        rows = part["vector"].flatten().to_numpy().reshape(-1, SIZE).copy()
        to_unit_length(rows)
        vectors[part["kind"].to_numpy()] += rows
    return vectors


def to_unit_length(rows: np.ndarray) -> None:
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]


@dataclass
class QualityModel:
    """Word vectors, the network's layers (weights with the bias as last row) and the temperature of its output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def pooled(self, texts: pd.Series) -> np.ndarray:
        """The mean vector of each text's word kinds, then that of its words; zeros without words."""
        numbers, rows = WordNumbers(), np.zeros((len(texts), 2, SIZE), dtype=np.float32)
        for row, text in zip(rows, texts, strict=True):
            found = numbers.of(text or b"")
            if n := found.shape[1]:
                row[:] = [np.bincount(f, minlength=ROWS) @ self.vectors / n for f in found] if n > ROWS else self.vectors[found].mean(axis=1)
        return rows.reshape(len(texts), 2 * SIZE)

    def layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = with_one((pooled - self.mean) / self.scale)
        h = with_one(np.tanh(x @ self.hidden))
        return x, h, h @ self.output

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return logistic(self.layers(pooled)[2] / self.temperature)


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def train(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, units: int = 32, passes: int = 60, seed: int = 5) -> QualityModel:
    """Fit the network by Adam on nine tenths of the rows, and its temperature on the rest. Without rows it answers one half."""
    rng = np.random.default_rng(seed)
    model = QualityModel(vectors, np.zeros(2 * SIZE), np.ones(2 * SIZE), rng.normal(0, (2 * SIZE)**-0.5, (2 * SIZE + 1, units)), np.zeros(units + 1))
    if not len(labels):
        return model
    model.mean, model.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 10], order[len(order) // 10:]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.hidden, model.output)]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            x, h, out = model.layers(pooled[rows])
            error = (logistic(out) - labels[rows]) / len(rows)
            back = np.outer(error, model.output[:-1]) * (1 - h[:, :-1] ** 2)
            step += 1
            for weights, slope, (m, v) in zip((model.hidden, model.output), (x.T @ back, h.T @ error), moments, strict=True):
                slope = slope + 1e-4 * weights
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        out, y = model.layers(pooled[held])[2], labels[held]
        losses = {t: np.logaddexp(0, np.where(y == 1, -out, out) / t).mean() for t in np.geomspace(0.5, 8, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all documents and the network from at most `most_rows` labelled ones that aren't held out."""
    vectors = word_vectors(docs)
    reader = QualityModel(vectors, *[np.zeros(0)] * 4)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "vector": list(reader.pooled(batch["text"]))})

    rows = training_rows(docs, labels, "quality", most_rows).mapInPandas(pooled, "label int, vector array<float>").toArrow()
    found = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * SIZE)
    return train(vectors, found, rows["label"].to_numpy().astype(np.float32))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The chance that a text is of good quality, from its words alone. Null and empty texts share one score."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability(model.pooled(texts)))

    return score(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def scored_documents(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `least` on) of every row; repeated rows score alike."""
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of docs, with all their columns, that score at least `least`."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels table."""
    docs = table(spark, folder, "documents")
    return scored_documents(docs, fit_quality(docs, table(spark, folder, "labels")))
