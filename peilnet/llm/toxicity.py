"""Toxicity scores from a linear classifier over character n-grams.

An n-gram's weight starts from its naive Bayes log-count ratio: how much more often toxic texts hold it than
others, counted over all labelled texts. Logistic regression then learns a factor for each of these scaled features.
Tasks fit blocks of texts, so that every labelled text is learned from; an n-gram's factor is the mean over the texts
that hold it of what their blocks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.quality_rules import span_hashes
from peilnet.llm.storage import small_batches, stored

SIZES = (4, 5)
BUCKETS = 1 << 19
#: Texts with about so many n-grams of the model together are fitted at a time, which bounds a task's memory.
BLOCK_GRAMS = 8_000_000
#: A task fits about so many texts at least.
TASK_TEXTS = 4000
#: Bits by which texts without a label are left out before the others are shuffled: a 16 MB map of hashed ids.
MAP_BITS, PART_BITS = 1 << 27, 1 << 15
THRESHOLD = 0.3
MIN_TEXTS = 4
MIN_RATIO = 0.7


class Grams:
    """The distinct n-gram buckets of texts, found by one pass each over a table of last positions."""

    def __init__(self):
        self.last = np.zeros(BUCKETS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
        found = [span_hashes(points, at, at + n) for n in SIZES if (at := np.arange(len(points) - n + 1)).size]
        if not found:
            return np.zeros(0, np.int32)
        buckets = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)
        at = np.arange(len(buckets), dtype=np.int32)
        self.last[buckets] = at
        return buckets[self.last[buckets] == at]


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def score(self, grams: np.ndarray) -> float:
        """The probability that a text with these n-grams is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.weights[grams].sum(dtype=np.float64), -30, 30)))


def fit(grams: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, intercept: float, passes: int = 12,
        rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """The factors of the log-count ratios, and the intercept, learned from texts' n-grams (as places in ``ratio``)."""
    size = len(ratio)
    factor, squares, square = np.zeros(size), np.full(size, 1e-8), 1e-8
    shuffle = np.random.default_rng(0).permutation
    for _ in range(passes):
        for batch in np.array_split(shuffle(len(grams)), -(-len(grams) // 64)):
            at = np.concatenate([grams[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(grams[i]) for i in batch])
            scaled = ratio[at]
            margin = intercept + np.bincount(row, factor[at] * scaled, len(batch))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[batch]) / len(batch)
            step = np.bincount(at, error[row] * scaled, size) + decay * factor
            squares += step ** 2
            factor -= rate * step / np.sqrt(squares)
            square += error.sum() ** 2
            intercept -= rate * error.sum() / np.sqrt(square)
    return factor, float(intercept)


def totals(frame: DataFrame, names: list[str], size: int) -> np.ndarray:
    """The sums of some columns for each ``place`` from 0 to ``size``, one row per column."""
    found = frame.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    sums = np.zeros((len(names), size))
    for row, name in zip(sums, names):
        row[found.column("place").to_numpy()] = found.column(name).to_numpy()
    return sums


def count_grams(texts: DataFrame) -> np.ndarray:
    """For labels 0 and 1, how many texts hold each n-gram and, at the end, how many texts there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = Grams(), np.zeros((2, BUCKETS + 1), np.int64)
        for batch in small_batches(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label, grams(text)] += 1
                counts[label, BUCKETS] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([pa.array(at), *map(pa.array, counts[:, at])], names=["place", "other", "toxic"])

    return totals(texts.mapInArrow(run, "place long, other long, toxic long"), ["other", "toxic"], BUCKETS + 1)


def with_known_ids(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The texts (doc_id, text) without most of those whose id is not in ``known``; none of the others is left out."""
    # As text, ids have the same hash whatever their type.
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MAP_BITS))
    parts = known.select(place.alias("place")).groupBy(F.floor(F.col("place") / PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % PART_BITS).alias("bits")).collect()
    held = np.zeros((MAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        held[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(held.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            found = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(found == 1))

    return texts.select("doc_id", "text", place.alias("place")).mapInArrow(run, texts.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """All texts to learn from (doc_id, text, label), in each partition in the order of a hash of their ids.

    Rows with a null id or label and labels of absent documents are left out. An id counts once, however often
    it is repeated, and gives its least text. Hardly any text without a label is shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)).distinct()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    single = (with_known_ids(texts, known).join(known, "doc_id")
              .groupBy(F.xxhash64("doc_id").alias("place"), "doc_id", "label").agg(F.min("text").alias("text")))
    return single.sortWithinPartitions("place", "doc_id", "label").select("doc_id", "text", "label")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text", block_grams: int = BLOCK_GRAMS) -> Model:
    """Fit a model on all documents labelled 0 or 1.

    N-grams that are rare, or about as frequent in either class, are left out. If the texts are of one class, every
    text gets that class's smoothed share as its score. Only sums for each n-gram reach the caller.
    """
    texts = stored(labelled_texts(docs, labels, label, id_column, text_column).select("text", "label"), "labelled")
    counts = count_grams(texts)
    (other, toxic), sizes = counts[:, :-1], counts[:, -1]
    share = (sizes[1] + 0.5) / (sizes.sum() + 1)
    intercept, weights = float(np.log(share / (1 - share))), np.zeros(BUCKETS, np.float32)
    if not sizes.all():
        return Model(weights, intercept)
    ratio = np.log((toxic + 1) / (sizes[1] + 2)) - np.log((other + 1) / (sizes[0] + 2))
    features = np.flatnonzero((toxic + other >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO))
    size = len(features)
    shared = docs.sparkSession.sparkContext.broadcast((features.astype(np.int32), ratio[features]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, ratio = shared.value
        number = np.full(BUCKETS, -1, np.int32)
        number[features] = np.arange(size)
        grams, total = Grams(), np.zeros(size + 2)
        held, labels, n_held = [], [], 0

        def learn() -> None:
            factor, start = fit(held, np.array(labels), ratio, intercept)
            total[:size] += np.bincount(np.concatenate(held), minlength=size) * factor
            total[size:] += len(held) * start, len(held)

        for batch in small_batches(batches):
            for text, kind in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                known = number[grams(text)]
                held.append(known[known >= 0])
                labels.append(kind)
                n_held += len(held[-1])
                if n_held >= block_grams:
                    learn()
                    held, labels, n_held = [], [], 0
        if held:
            learn()
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["place", "total"])

    dealt = texts.coalesce(int(sizes.sum()) // TASK_TEXTS + 1)
    total = totals(dealt.mapInArrow(run, "place long, total double"), ["total"], size + 2)[0]
    weights[features] = total[:size] / (toxic + other)[features] * ratio[features]
    return Model(weights, float(total[size] / total[size + 1]))


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id and ``score``, from 0 to 1: how likely its whole text is toxic.

    Null and empty texts get the score of a text without any n-gram of the model. Every row gets a result,
    equal ones too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in small_batches(batches):
            found = [shared.value.score(grams(text)) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, whose score is below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in small_batches(batches):
            found = [shared.value.score(grams(text)) < threshold for text in batch.column(text_column).to_pylist()]
            yield batch.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
