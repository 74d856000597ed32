"""Packs token ids into sequences of one length: documents are laid end to end and cut at fixed places.

A first pass encodes every document and stores its ids with the number of ids before it in its part of the table.
The parts' totals, added up, place each part in the whole; a second pass then cuts the stored ids into fixed
windows. A task finishes the windows that lie inside its rows. What it holds of a window at its edges it hands on
as a boundary record, and the records of one window are put together at the end.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peilnet.llm.storage import small_batches, stored
from peilnet.llm.token_files import TextEncoder

LENGTH = 2048
#: Longer texts are encoded in parts of about so many characters.
SLICE = 1 << 20
WORD_START = re.compile(r"(?<=[a-z0-9])(?= [a-z0-9])", re.IGNORECASE | re.ASCII)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> TextEncoder:
    """One encoder per Python worker, kept over its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition, end_id)


def encode(encoder: TextEncoder, text: str | None) -> bytes:
    """The ids of a long text and the end id, encoded part by part; parts begin at a space between two words."""
    parts, first = [], 0
    while len(text) - first > SLICE and (cut := WORD_START.search(text, first + SLICE)):
        parts.append(encoder.encode([text[first:cut.start()]])[0][:-len(encoder.end)])
        first = cut.start()
    return b"".join([*parts, encoder.encode([text[first:]])[0]])


def encoded_parts(docs: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The first pass, stored: part, before (ids before the document in its part), doc_id, n_tokens and ids.

    The ids are integers of two bytes where the vocabulary allows it, else of four.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(definition.value, end_id), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            long = [text is not None and len(text) > SLICE for text in texts]
            short = iter(encoder.encode([text for text, is_long in zip(texts, long) if not is_long]))
            ids = [encode(encoder, text) if is_long else next(short) for text, is_long in zip(texts, long)]
            sizes = np.array([len(x) for x in ids]) // encoder.dtype.itemsize
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.record_batch([pa.array(np.full(len(ids), part)), pa.array(before), batch.column(0), pa.array(sizes),
                                   pa.array(ids, pa.binary())],
                                  names=["part", "before", "doc_id", "n_tokens", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return stored(docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        run, f"part long, before long, doc_id {kind}, n_tokens long, ids binary"), "encoded")


class OpenWindow:
    """The part of one window that a task has seen: ids from one place on, and the pieces they belong to."""

    def __init__(self, place: int):
        self.first = self.end = place
        self.ids: list[np.ndarray] = []
        self.pieces: list[dict] = []

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int, length: int) -> None:
        self.pieces.append({"doc_id": doc_id, "start": start, "length": len(ids), "offset": self.end % length,
                            "doc_tokens": doc_tokens})
        self.ids.append(ids)
        self.end += len(ids)


def windows(rows: Iterator[tuple], length: int) -> Iterator[OpenWindow]:
    """Cut documents (place, doc_id, ids) at the multiples of ``length``; where places leave a gap, a window ends."""
    window = None
    for place, doc_id, ids in rows:
        start = 0
        while start < len(ids):
            at = place + start
            if window is None or window.end != at or at % length == 0:
                if window is not None:
                    yield window
                window = OpenWindow(at)
            part = ids[start:start + length - at % length]
            window.add(doc_id, start, part, len(ids), length)
            start += len(part)
    if window is not None:
        yield window


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
         length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` ids: sequence_id, ids and pieces. Only the very last one may be shorter.

    ``ids`` is binary (unsigned 32-bit little-endian integers). ``pieces`` are the boundaries in it, in order: doc_id,
    start (the document's ids before the piece), length, offset in the sequence and doc_tokens (all the document's
    ids). ``tokenizer`` is the path of a tokenizers file whose tokens never span white space, on the machine that
    plans the job. Each document ends with ``end_id``, and null and empty texts hold nothing else. Repeated rows and rows with
    null ids are documents of their own. Other columns are not read. An empty table gives no sequences.
    """
    encoded = encoded_parts(docs, tokenizer, end_id, id_column, text_column)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two numbers for each task of the first pass.
    bases = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select((F.col("base") + F.col("before")).alias("place"), "doc_id",
                                                              "n_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.int64()

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in small_batches(batches):
                kind = batch.column("doc_id").type
                place, doc_id, n_tokens, ids = (batch.column(x).to_pylist() for x in ("place", "doc_id", "n_tokens", "ids"))
                yield from zip(place, doc_id, (np.frombuffer(x, f"<u{len(x) // n}") for x, n in zip(ids, n_tokens)))

        found = windows(rows(), length)
        while held := list(itertools.islice(found, 500)):
            counts = [(name, pa.int64()) for name in ("start", "length", "offset", "doc_tokens")]
            yield pa.record_batch({
                "sequence_id": pa.array([x.first // length for x in held]),
                "size": pa.array([x.end - x.first for x in held]),
                "ids": pa.array([np.concatenate(x.ids).astype("<u4").tobytes() for x in held], pa.binary()),
                "pieces": pa.array([x.pieces for x in held], pa.list_(pa.struct([("doc_id", kind), *counts])))})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    cut = stored(placed.mapInArrow(run, (
        f"sequence_id long, size long, ids binary, pieces array<struct<doc_id: {kind}, start: long, length: long, "
        "offset: long, doc_tokens: long>>")), "windows")
    whole = F.col("size") == length
    parts = F.array_sort(F.collect_list(F.struct(F.col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")))
    joined = cut.where(~whole).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"))
    return cut.where(whole).select("sequence_id", "ids", "pieces").unionByName(joined)
