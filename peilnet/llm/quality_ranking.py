"""Quality scores learned from preferences between documents.

Each pair of a good and a poor document says which should rank higher. The Bradley-Terry model gives the odds
of a preference as the difference of two scores, so logistic loss on differences of features learns the
scores. A quantile of the training scores then sets the threshold between good and poor.

Every labelled text is learned from: tasks fit blocks of texts, dealt out by a hash of their ids, and the mean of all
blocks' weights is the model. Its scale and its threshold come from all labelled texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.quality_rules import Texts, chunks
from peilnet.llm.storage import small_batches, stored
from peilnet.llm.toxicity import labelled_texts

#: So many texts are fitted at a time, which bounds a task's memory.
BLOCK = 50_000
#: A task fits about so many texts at least.
TASK_TEXTS = 10_000
#: Preferences in a block: every text is in one at least.
PAIRS = 100_000
THRESHOLD = 0.3

UPPER, DIGIT = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(48, 58)))
KINDS = [np.isin(np.arange(256), list(x)) for x in (b"#*$%&", b"|<>{}[]()=_\\/@~^", b"!?", b".,;:", b"\n")]


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: sizes, shares of kinds of characters, and repetition."""
    found = Texts(texts)
    words, size = np.maximum(found.n_words, 1), np.maximum(found.lengths, 1)
    lines, line_chars = found.repeated_lines()
    chars = np.maximum(found.word_chars, 1)
    again = [found.per_text(found.word_text, found.repeated_words(n) * found.word_sizes) / chars for n in (3, 6)]
    shares = [found.count(UPPER) / size, found.count(DIGIT) / size, *(found.count(kind) / words for kind in KINDS),
              *again, line_chars / chars]
    columns = [np.log1p(found.n_words), found.word_chars / words, np.log1p(lines)]
    columns += [y for x in shares for y in (x, np.sqrt(x), x > 0.1)]
    return np.column_stack(columns).astype(np.float64)


@dataclass
class Ranking:
    """A linear score over standardised features, and the scale on which ``THRESHOLD`` parts good from poor."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    width: float = 1.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -5, 5)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = (self.raw(rows) - self.cut) / self.width + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(scaled: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 1e-4,
        batch_size: int = 4096) -> np.ndarray:
    """Weights learned from pairs of a good and a poor text of one block, given as standardised features."""
    pick = np.random.default_rng(0)

    def side(kind: bool) -> np.ndarray:
        """The texts of one class, each as often as the others, in random order."""
        at, size = np.flatnonzero(good == kind), max(PAIRS, len(good))
        return np.concatenate([pick.permutation(at) for _ in range(-(-size // len(at)))])[:size]

    better, worse = side(True), side(False)
    weights = np.zeros(scaled.shape[1])
    for step in range(steps):
        at = np.arange(step * batch_size, (step + 1) * batch_size) % len(better)
        batch = scaled[better[at]] - scaled[worse[at]]
        missed = 1 / (1 + np.exp(np.clip(batch @ weights, -30, 30)))
        weights += rate / np.sqrt(1 + step / 20) * (missed @ batch / len(batch) - decay * weights)
    return weights


def _features(texts: list[bytes | None]) -> np.ndarray:
    found = [features(part) for part in chunks(texts)]
    return np.concatenate(found) if found else features([b""])[:0]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("row").flatten().to_numpy().reshape(batch.num_rows, -1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          text_column: str = "text", block: int = BLOCK) -> Ranking:
    """Fit a ranking on all documents labelled good (1) or poor (0).

    Their features are stored once. Only sums and quantiles over them, and the weights of each task, reach the caller.
    With texts of one class only there are no preferences, and every text scores alike.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = _features(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.record_batch([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "row"])

    texts = labelled_texts(docs, labels, label, id_column, text_column).select("text", "label")
    known = stored(texts.mapInArrow(describe, "label int, row array<double>"), "features")
    width = features([b""]).shape[1]
    columns = [F.col("row")[i] for i in range(width)]
    count, share_good, *facts = known.agg(F.count("*"), F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if share_good in (None, 0, 1):
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), cut=-1.0 if share_good else 1.0)
    model = Ranking(np.array(facts[:width]), np.maximum(facts[width:], 1e-6), np.zeros(width))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in itertools.chain(small_batches(batches), [None]):
            if held and (batch is None or size >= block):
                good = np.concatenate([x.column("label").to_numpy() for x in held]) == 1
                if good.any() and not good.all():
                    weights = fit(model.scaled(np.concatenate([_matrix(x) for x in held])), good)
                    yield pa.record_batch([pa.array([size]), pa.array([weights.tolist()])], names=["size", "weights"])
                held, size = [], 0
            if batch is not None:
                held.append(batch)
                size += batch.num_rows

    blocks = known.coalesce(count // TASK_TEXTS + 1).mapInArrow(learn, "size long, weights array<double>")
    means = [F.sum(F.col("size") * F.col("weights")[i]) / F.sum("size") for i in range(width)]
    model.weights = np.array(blocks.agg(*means).first(), float)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.raw(_matrix(batch)))], names=["score"])

    model.cut, deviation = known.mapInArrow(rank, "score double").agg(
        F.percentile_approx("score", 1 - share_good, 10_000), F.stddev_pop("score")).first()
    model.width = max(deviation / 4, 1e-6)
    return model


def score(docs: DataFrame, model: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id and ``score``, from 0 to 1 and higher for better texts; poor ones are below 0.3.

    Null and empty texts are scored as texts without words. Every row gets a result, equal ones too; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(_features(batch.column(1).cast(pa.binary()).to_pylist()))
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, score double")
