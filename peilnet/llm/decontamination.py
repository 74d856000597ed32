"""Finds passages of test sets in documents by a multi-pattern search over words.

A pattern is a window of consecutive words of a test item. The search follows Wu and Manber, with words as
the alphabet: a table tells for each block of two words how far the search may jump ahead, so most words are
never looked at; where it may not jump, the block selects the windows that end in it, their first block
narrows them down, and a direct comparison confirms an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.storage import small_batches, stored

WINDOW = 10
#: Test items are searched for in blocks of at most about this much text, so tables and broadcasts stay small.
BLOCK_BYTES = 4_000_000

# Runs of digits, letters a-z and everything beyond ASCII, in UTF-8 bytes with A-Z in lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: bytes | None) -> list[bytes]:
    return WORD.findall(text.lower()) if text else []


class WindowSearch:
    """Finds all occurrences of windows that have one number of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for at in range(self.jump):
                block = window[at:at + self.block]
                self.shift[block] = min(self.shift.get(block, self.jump), self.jump - 1 - at)
            self.ending[window[-self.block:]][window[:self.block]].append((list(window), items))

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """The first word's position and the items of each window that occurs."""
        shift, jump, length, n = self.shift, self.jump, self.length, len(text)
        at = length
        while at <= n:
            block = (text[at - 2], text[at - 1]) if length > 1 else (text[at - 1],)
            step = shift.get(block, jump)
            if step:
                at += step
                continue
            first = at - length
            for window, items in self.ending[block].get(tuple(text[first:first + self.block]), ()):
                if text[first:at] == window:
                    yield first, items
            at += 1


def searches(items: Iterable[tuple], window: int = WINDOW) -> list[WindowSearch]:
    """Searches for the windows of (item id, text) rows; an item of fewer words is one window."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        found = words(text)
        length = min(window, len(found))
        for at in range(len(found) - length + 1 if length else 0):
            by_length[length][tuple(found[at:at + length])].add(item_id)
    return [WindowSearch(length, windows) for length, windows in by_length.items()]


def search(text: list[bytes], tables: list[WindowSearch]) -> tuple[list[tuple[int, int]], set]:
    """Disjoint ascending spans of words (first, past the last) inside any occurrence, and the items found."""
    found, items = [], set()
    for table in tables:
        for first, owners in table.occurrences(text):
            found.append((first, first + table.length))
            items |= owners
    return merged(found), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple]]:
    """The distinct test items in blocks of bounded size, one at a time on the driver."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("binary").alias("text"))
    items = items.where(F.col("text").isNotNull() & F.col("item").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // BLOCK_BYTES)
    for number in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number)
        yield [(row.item, bytes(row.text)) for row in part.collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: its id, n_words, spans of words that occur in test items, and the items' ids.

    Every document meets every test item; a large benchmark is taken in blocks, each a pass over the
    documents. A null or empty text has no words; items without an id or words are never found; equal rows
    each get their result; other columns are not read.
    """
    item_type = benchmark.schema[item_column].dataType.simpleString()
    found = "spans array<struct<first:int, last:int>>, items array<" + item_type + ">"
    state = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        F.expr("cast(array() as array<struct<first:int, last:int>>)").alias("spans"),
                        F.expr(f"cast(array() as array<{item_type}>)").alias("items"))
    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, text string, n_words long, {found}"
    later = False
    for items in _blocks(benchmark, item_column, item_text_column):
        if later:
            state = stored(state, "passages")
        state, later = state.mapInArrow(_pass(state, items, window), schema), True
    if not later:
        state = state.mapInArrow(_pass(state, [], window), schema)
    return state.drop("text")


def _pass(state: DataFrame, items: list[tuple], window: int):
    """Adds what one block of test items finds to the rows."""
    block = state.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches(block.value, window)
        for batch in small_batches(batches):
            counts, spans, found = [], [], []
            for text, old_spans, old_items in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                                  batch.column("spans").to_pylist(),
                                                  batch.column("items").to_pylist()):
                split = words(text)
                new_spans, new_items = search(split, tables)
                counts.append(len(split))
                spans.append([{"first": a, "last": b} for a, b in merged(
                    new_spans + [(s["first"], s["last"]) for s in old_spans])])
                found.append(sorted(new_items.union(old_items)))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                pa.array(spans, batch.schema.field("spans").type), pa.array(found, batch.schema.field("items").type)],
                names=["doc_id", "text", "n_words", "spans", "items"])

    return run


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no window of any test item."""
    later = False
    for items in _blocks(benchmark, item_column, item_text_column):
        if later:
            docs = stored(docs, "without-passages")
        block, later = docs.sparkSession.sparkContext.broadcast(items), True

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            tables = searches(block.value, window)
            for batch in small_batches(batches):
                texts = batch.column(text_column).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array([not search(words(text), tables)[1] for text in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
