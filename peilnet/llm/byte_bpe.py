"""Byte-level BPE: texts to token ids by a file of merge ranks, and ids back to bytes."""

from __future__ import annotations

import base64
import functools
import re
import sys
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.storage import small_batches

MEMO_ENTRIES = 600_000

# White space, visible ASCII and Latin-1 letters. On such text two ranges stand for all letters and numbers,
# and Python's own expressions, which know no \p classes, split it twice as fast.
PLAIN = re.compile("[ \\t\\n\\r!-~À-ÿ]*")
PLAIN_CLASSES = {r"\p{L}": "A-Za-zÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9"}


def plain_pattern(pattern: str) -> str | None:
    """The pattern for plain text, or None if it uses other classes."""
    def ranges(found: re.Match) -> str:
        text = found[0]
        for name, characters in PLAIN_CLASSES.items():
            text = text.replace(name, characters if text[0] == "[" else f"[{characters}]")
        return text

    plain = re.sub(r"\[(?:\\.|[^\]])*\]|\\p\{\w+\}", ranges, pattern)
    return None if "\\p" in plain else plain


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the adjacent pair of lowest rank, leftmost first, is merged until none is left.

    A segment tree over the byte positions holds each live pair as rank and position, so its root is the next
    merge. A merge changes the pairs of two live neighbours, each a walk from a leaf to the root.
    """
    n = len(word)
    if word in ranks:
        return [ranks[word]]
    size = 1 << (n - 1).bit_length()
    none = (len(ranks) + (1 << 32)) * n
    tree = [none] * (2 * size)
    rank = ranks.get
    for at in range(n - 1):
        found = rank(word[at:at + 2])
        if found is not None:
            tree[size + at] = found * n + at
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def put(at: int, value: int) -> None:
        node = size + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < none:
        at = tree[1] % n
        gone = after[at]
        end = after[gone]
        after[at], before[end] = end, at
        put(gone, none)
        found = rank(word[at:after[end]]) if end < n else None
        put(at, none if found is None else found * n + at)
        previous = before[at]
        if previous >= 0:
            found = rank(word[previous:end])
            put(previous, none if found is None else found * n + previous)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class ShortWords:
    """Merges many short words side by side: a segment tree each, as rows of one array."""

    LONGEST = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.none = np.int64(len(ranks) + (1 << 32)) * self.LONGEST
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[word[:cut]] << 32 | ranks[word[cut:]], rank) for word, rank in ranks.items()
                       for cut in range(1, len(word)) if word[:cut] in ranks and word[cut:] in ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, (np.iinfo(np.int64).max, 0)))

    def _pair(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number; a missing side (-1) makes no pair."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        place = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[place] == key, self.merged[place] * width + at, self.none)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """The ids of words of at most ``width`` bytes (a power of two), each as 32-bit integers."""
        count = len(words)
        sizes = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join([word.ljust(width, b"\0") for word in words]), np.uint8).reshape(count, width)
        token = np.full((count, width + 1), -1, np.int64)
        token[:, :-1] = np.where(np.arange(width) < sizes[:, None], self.single[data], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), self.none, np.int64)
        tree[:, width:] = self._pair(token[:, :-1], token[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < self.none)
        while len(row):
            new, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            end = after[row, gone]
            token[row, at], token[row, gone] = new, -1
            after[row, at], before[row, end] = end, at
            previous = before[row, at]
            first = previous < 0
            previous = np.where(first, at, previous)
            tree[row, width + gone] = self.none
            tree[row, width + previous] = self._pair(token[row, previous], new, previous, width)
            tree[row, width + at] = self._pair(new, token[row, end], at, width)
            for leaf in (gone, at, previous):
                node = width + leaf
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < self.none]
        live = token >= 0
        ids, ends = token[live].astype(np.int32).tobytes(), np.cumsum(live.sum(axis=1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes with one set of ranks; ids of distinct words are kept, up to ``MEMO_ENTRIES``."""

    def __init__(self, lines: bytes, pattern: str):
        self.ranks = read_ranks(lines)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.short = ShortWords(self.ranks)
        self.split_any = regex.compile(pattern).findall
        plain = plain_pattern(pattern)
        self.split_plain = re.compile(plain).findall if plain else self.split_any
        self.memo: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return self.split_plain(text) if PLAIN.fullmatch(text) else self.split_any(text)

    def _learn(self, words: list[str]) -> None:
        """Whole tokens need no merge; short words go side by side, in arrays of the next power of two."""
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            data = word.encode("utf-8")
            rank = self.ranks.get(data)
            if rank is not None:
                self.memo[word] = rank.to_bytes(4, sys.byteorder)
            elif len(data) > ShortWords.LONGEST:
                self.memo[word] = np.array(merge(data, self.ranks), np.int32).tobytes()
            else:
                width = max(4, 1 << (len(data) - 1).bit_length())
                if width not in by_width:
                    by_width[width] = [], []
                known, encoded = by_width[width]
                known.append(word)
                encoded.append(data)
        for width, (known, encoded) in by_width.items():
            for at in range(0, len(known), 2048):
                self.memo.update(zip(known[at:at + 2048], self.short.merge(encoded[at:at + 2048], width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers in the machine's order; null counts as empty."""
        split, memo = [self.split(text or "") for text in texts], self.memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        self._learn(list(set(filterfalse(memo.__contains__, chain.from_iterable(split)))))
        return [b"".join(map(memo.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _codec(lines: bytes, pattern: str) -> Codec:
    """One codec per Python worker, kept over its tasks."""
    return Codec(lines, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as source:
        return source.read()


def _with_ids(part: pa.RecordBatch, codec: Codec) -> pa.RecordBatch:
    """The ids of the texts in the second column, beside the first."""
    ids = codec.encode(part.column(1).to_pylist())
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(ids), np.int32))
    return pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)],
                           names=["doc_id", "ids"])


def _with_decoded(part: pa.RecordBatch, codec: Codec) -> pa.RecordBatch:
    """The batch and the bytes that its ids stand for."""
    lists = part.column("ids")
    ids, ends = lists.flatten().to_pylist(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
    decoded = [codec.decode(ids[a:b]) if known else None
               for a, b, known in zip([0, *ends], ends, lists.is_valid().to_pylist())]
    return pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])


def _apply(rows: DataFrame, ranks: str, pattern: str, steps: list, schema: str) -> DataFrame:
    """The steps, one after the other, over a few rows at a time."""
    lines = rows.sparkSession.sparkContext.broadcast(_read(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value, pattern)
        for part in small_batches(batches):
            for step in steps:
                part = step(part, codec)
            yield part

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, ranks: str, pattern: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id and ``ids`` (array of int), encoded by the rank file at ``ranks``.

    Each match of ``pattern`` is encoded on its own; there are no special tokens. Null and empty texts have no
    ids. Every row gets a result, equal ones too; other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column))
    return _apply(texts, ranks, pattern, [_with_ids], "ids array<int>")


def decode(encoded: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the bytes that the ids stand for; null ids give null."""
    return _apply(encoded.select("doc_id", "ids"), ranks, pattern, [_with_decoded], "ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: str, pattern: str, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """What ``decode`` makes of ``encode``, with one Python worker a task instead of two."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column))
    return _apply(texts, ranks, pattern, [_with_ids, _with_decoded], "ids array<int>, decoded binary")
