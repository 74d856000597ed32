"""Aligns the tokens that two tokenizers cut the same texts into, and counts which pairs of tokens go together.

Two tokens are linked where their byte ranges lie in one group: the shortest stretch at whose end tokens of both
tokenizers end. An inverted index holds one bitmap of documents for each linked pair of token ids. A document is
a position in a block; blocks hold different documents, so their bitmaps are merged by laying them side by side
and adding up what they count. Extra planes of bitmaps hold how often a document has its pair: plane 0 marks the
documents, and plane k those whose further links need the value 2^(k-1). The pairs' counts then return to the
documents through the same postings.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peilnet.llm.storage import release_memory, small_batches, stored

#: No token of either kind reaches over a single space between two other characters.
CUT = re.compile(r"(?<=\S)(?= \S)")
WIDE = re.compile(r"\s\s")
#: Longer texts are cut at such a space, so that few words at a time become Python objects.
SLICE = 1 << 18
#: The table of words met is emptied beyond these sizes.
MEMO_WORDS, MEMO_CHARACTERS = 100_000, 1 << 23
TOGETHER = 500
#: A block is closed at so many documents or so many pairs of a document and a token pair.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 15, 1 << 19
#: Postings leave a worker in batches of so many rows.
POSTING_ROWS = 1 << 14

INDEX_TYPES = {"block": pa.int64(), "position": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
               "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
               "pair": pa.int64(), "plane": pa.int32(), "n_documents": pa.int64(), "documents": pa.binary()}


class Words:
    """Every word met so far, aligned; a word reaches up to the next single space.

    A word has a number, by which ``groups`` holds its groups as text, ``sizes`` its tokens of both kinds and its
    groups, and ``pairs`` from ``first[number]`` on its linked pairs as (pair, links). A word that a tokenizer does
    not give back byte for byte has sizes of -1.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # A byte-level token is written with one character for each of its bytes.
        self.a_lengths = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, number in self.a.get_vocab().items():
            self.a_lengths[number] = len(token)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        self.decimals = list(map(str, range(max(len(self.a_lengths), len(self.b_lengths)))))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.held = 0
        self.sizes = np.zeros((0, 3), np.int64)
        self.first, self.pairs = np.zeros(1, np.int64), np.zeros((0, 2), np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of the words, all of which begin with a space; numbers change when the table is full."""
        if len(self.groups) > MEMO_WORDS or self.held > MEMO_CHARACTERS:
            self.clear()
        new = list(set(words).difference(self.number))
        if new:
            self._add(new)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def _add(self, new: list[str]) -> None:
        # Words that neither begin nor end with more white space than their first space can be encoded together.
        apart = [word for word in new if word[-1].isspace() or word[1].isspace()]
        usual = list(set(new).difference(apart)) if apart else new
        kept = [part for at in range(0, len(usual), TOGETHER) for part in self._given_back(usual[at:at + TOGETHER])]
        kept += [part for word in apart for part in self._given_back([word])]
        words = [word for part, _ in kept for word in part]
        lost = list(set(new).difference(words)) if len(words) < len(new) else []
        self.number.update(zip(words + lost, range(len(self.groups), len(self.groups) + len(new))))
        self.held += sum(map(len, new))
        n_pairs = np.zeros(len(new), np.int64)
        if words:
            groups, sizes, n_pairs[:len(words)], pairs = self._aligned(words, kept)
            self.groups += groups
            self.sizes, self.pairs = np.concatenate([self.sizes, sizes]), np.concatenate([self.pairs, pairs])
        self.groups += [""] * len(lost)
        self.sizes = np.concatenate([self.sizes, np.full((len(lost), 3), -1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_pairs)])

    def _given_back(self, words: list[str]) -> list[tuple[list[str], list[int]]]:
        """The words whose bytes the second tokenizer gives back, in parts with the ids of each part."""
        text = "".join(words)
        ids = self.b.encode(text[1:])
        if b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode():
            return [(words, ids)]
        half = len(words) // 2
        return self._given_back(words[:half]) + self._given_back(words[half:]) if half else []

    def _aligned(self, words: list[str], parts: list[tuple[list[str], list[int]]]
                 ) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each word its groups as text, its sizes and how many pairs it has; and the pairs of all words."""
        a_ids = [x.ids for x in self.a.encode_batch_fast(["".join(part) for part, _ in parts], add_special_tokens=False)]
        a, b = (np.fromiter(itertools.chain.from_iterable(x), np.int64) for x in (a_ids, (ids for _, ids in parts)))
        # Words are laid end to end, so their own ends are ends of both kinds too.
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        last = np.searchsorted(ends, word_ends) + 1
        # In the order of the text: each group's tokens of the first kind, then those of the second.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([a, b])[order], side[order]
        mark = np.where(np.diff(side) == 0, 0, np.where(side[:-1] % 2 == 0, 1, 2))
        mark = np.append(mark, 3)
        mark[np.searchsorted(side, 2 * last) - 1] = 3
        text = "".join([self.decimals[i] + ",|;\n"[m] for i, m in zip(ids.tolist(), mark.tolist())])
        group, pairs = linked_pairs(a, a_group, b, b_group, len(ends))
        sizes = [np.diff(np.searchsorted(x, word_ends, "right"), prepend=0) for x in (a_ends, b_ends, ends)]
        return text.split("\n")[:-1], np.stack(sizes, axis=1), np.diff(np.searchsorted(group, last), prepend=0), pairs


def linked_pairs(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, groups: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """For each group its distinct pairs of ids, with how many pairs of tokens each stands for."""
    a_keys, a_count = np.unique(a_group << 32 | a, return_counts=True)
    b_keys, b_count = np.unique(b_group << 32 | b, return_counts=True)
    first = np.searchsorted(b_keys, np.arange(groups + 1) << 32)
    group = a_keys >> 32
    partners = np.diff(first)[group]
    one = np.repeat(np.arange(len(a_keys)), partners)
    other = np.arange(len(one)) - np.repeat(np.cumsum(partners) - partners - first[group], partners)
    pair = (a_keys[one] & 0xFFFFFFFF) << 32 | b_keys[other] & 0xFFFFFFFF
    return group[one], np.stack([pair, a_count[one] * b_count[other]], axis=1)


def words_of(text: str) -> list[str]:
    """A text that begins with a space, cut before each single space; a space at its end stays with the last word."""
    if text.endswith(" ") or WIDE.search(text):
        return CUT.split(text)
    return [" " + word for word in text.split(" ")[1:]]


def slices(text: str) -> Iterator[str]:
    """The text in parts of about ``SLICE`` characters, cut where words are."""
    first = 0
    while first < len(text):
        cut = CUT.search(text, first + SLICE)
        last = cut.start() if cut else len(text)
        yield text[first:last]
        first = last


def summed(pairs: np.ndarray) -> np.ndarray:
    """Rows of (pair, links) with equal pairs added up."""
    pairs = pairs[np.argsort(pairs[:, 0])]
    first = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
    return np.stack([pairs[first, 0], np.add.reduceat(pairs[:, 1], first)], axis=1) if len(pairs) else pairs


class Document:
    """The alignment of one document, filled part by part; nothing is left of it once a word is lost."""

    def __init__(self):
        self.groups: list[str] = []
        self.sizes = np.zeros(3, np.int64)
        self.pairs = [np.zeros((0, 2), np.int64)]
        self.lost = False

    def add(self, words: Words, numbers: np.ndarray) -> None:
        sizes = words.sizes[numbers]
        if self.lost or sizes[:, 0].min() < 0:
            self.__init__()
            self.lost = True
            return
        self.groups.append(";".join(map(words.groups.__getitem__, numbers.tolist())))
        self.sizes += sizes.sum(axis=0)
        first = words.first[numbers]
        n_pairs = words.first[numbers + 1] - first
        at = np.arange(n_pairs.sum()) + np.repeat(first - np.cumsum(n_pairs) + n_pairs, n_pairs)
        self.pairs.append(summed(words.pairs[at]))


def align_texts(table: Words, texts: list[str | None]) -> list[Document]:
    """Align texts, about ``SLICE`` characters at a time."""
    found = [Document() for _ in texts]
    parts = ((document, part) for document, text in zip(found, texts) if text for part in slices(" " + text))
    held, size = [], 0
    for document, part in itertools.chain(parts, [(None, "")]):
        if held and (document is None or size + len(part) > SLICE):
            numbers = np.split(table.numbers([word for _, words in held for word in words]),
                               np.cumsum([len(words) for _, words in held])[:-1])
            for (owner, _), own in zip(held, numbers):
                owner.add(table, own)
            held, size = [], 0
        held.append((document, words_of(part)))
        size += len(part)
    return found


def postings(links: np.ndarray, positions: np.ndarray, size: int) -> Iterator[dict[str, pa.Array]]:
    """A block's inverted index, plane by plane: each pair with the bitmap of its documents, ``POSTING_ROWS`` at a time.

    A bitmap over ``size`` positions is a list of 16-bit positions, or one bit for each position if that is shorter.
    """
    order = np.argsort(links[:, 0], kind="stable")
    links, positions = links[order], positions[order]
    further, dense = links[:, 1] - 1, -(-size // 8)
    for plane in range(int(further.max(initial=0)).bit_length() + 1):
        marked = np.flatnonzero(further >> (plane - 1) & 1) if plane else np.arange(len(links))
        pairs, held = links[marked, 0], positions[marked]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(starts, append=len(pairs))
        listed = held.astype("<u2").tobytes()
        for row in range(0, len(starts), POSTING_ROWS):
            first, count = starts[row:row + POSTING_ROWS], counts[row:row + POSTING_ROWS]
            bitmaps = [listed[2 * at:2 * (at + n)] for at, n in zip(first.tolist(), count.tolist())]
            for wide in np.flatnonzero(2 * count > dense).tolist():
                bits = np.zeros(8 * dense, bool)
                bits[held[first[wide]:first[wide] + count[wide]]] = True
                bitmaps[wide] = np.packbits(bits).tobytes()
            yield {"pair": pa.array(pairs[first]), "plane": pa.array(np.full(len(first), plane, np.int32)),
                   "n_documents": pa.array(count), "documents": pa.array(bitmaps, pa.binary())}


def positions_in(bitmap: bytes, count: int) -> np.ndarray:
    """The positions that a bitmap of so many documents holds."""
    if len(bitmap) == 2 * count:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


@functools.lru_cache(maxsize=1)
def _words(byte_level: str, pieces: bytes) -> Words:
    """One table per Python worker, kept over its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Words(byte_level, pieces)


def index_alignments(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Align all documents and index their linked pairs; both kinds of rows share one stored table.

    ``byte_level`` is the path of a tokenizers file with byte-level tokens (A), ``pieces`` that of a sentencepiece
    model (B), both on the machine that plans the job. Every text is encoded with a space before it. ``alignments``,
    ``pair_counts`` and ``link_scores`` read the table. Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have no tokens. Repeated rows and rows with null ids are documents of their own. Other
    columns are not read. A worker holds one block, and the words of ``SLICE`` characters, at a time.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        definitions = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    kind = docs.schema[id_column].dataType.simpleString()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, block, size = _words(*definitions.value), TaskContext.get().partitionId() << 32, 0
        links, positions, held = [], [], 0

        def rows(length: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(length, block))
            return pa.record_batch([columns.get(name, pa.nulls(length, of)) for name, of in types.items()],
                                   names=list(types))

        def close() -> Iterator[pa.RecordBatch]:
            if held:
                for part in postings(np.concatenate(links), np.concatenate(positions), size):
                    yield rows(len(part["pair"]), part)

        for batch in small_batches(batches):
            types = INDEX_TYPES | {"doc_id": batch.column(0).type}
            found = align_texts(table, batch.column(1).to_pylist())
            if size + len(found) > BLOCK_DOCUMENTS or held > BLOCK_LINKS:
                yield from close()
                block, size, links, positions, held = block + 1, 0, [], [], 0
                release_memory()
            pairs = [summed(np.concatenate(document.pairs)) for document in found]
            links += pairs
            positions += [np.full(len(x), size + at) for at, x in enumerate(pairs)]
            held += sum(map(len, pairs))
            n_a, n_b, n_groups = np.array([document.sizes for document in found]).T
            yield rows(len(found), {
                "position": pa.array(np.arange(size, size + len(found), dtype=np.int32)), "doc_id": batch.column(0),
                "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
                "n_links": pa.array([int(x[:, 1].sum()) for x in pairs], pa.int64()),
                "groups": pa.array([";".join(document.groups) for document in found])})
            size += len(found)
        yield from close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from indexed(batches)
        release_memory()  # the worker stays while later stages run

    return stored(docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        run, f"block long, position int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pair long, plane int, n_documents long, documents binary"), "alignments")


def alignments(index: DataFrame) -> DataFrame:
    """One row per document: its place (block, position), doc_id, n_a, n_b, n_groups, n_links and ``groups``.

    ``groups`` lists the token ids in order: ``a1,a2|b1;a3|b2,b3`` are two groups. It is empty without tokens.
    """
    return index.where("position is not null").select(
        "block", "position", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")


def pair_counts(index: DataFrame) -> DataFrame:
    """For each linked pair of ids (a, b): the documents that hold it linked, and its links in all of them.

    ``most`` tells whether no other pair of the same ``a`` has more documents.
    """
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    pairs = stored(index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_documents"))).alias("n_documents"),
        F.sum(weight * F.col("n_documents")).alias("n_links")).select(
        "pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"),
        "n_documents", "n_links"), "pairs")
    # One row per id of the first tokenizer, so its vocabulary bounds what is broadcast.
    top = pairs.groupBy("a").agg(F.max("n_documents").alias("top"))
    return pairs.join(F.broadcast(top), "a").withColumn("most", F.col("n_documents") == F.col("top")).drop("top")


def link_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each document with links, by its place: ``n_best`` (links whose pair is the most frequent of its A id) and
    ``count_sum`` (the pairs' document counts summed over all links), read off the postings."""
    scored = index.where("pair is not null").select("block", "pair", "plane", "n_documents", "documents").join(
        pairs.select("pair", F.col("n_documents").alias("count"), "most"), "pair").drop("pair")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best, total = None, *np.zeros((2, BLOCK_DOCUMENTS), np.int64)

        def scores() -> pa.RecordBatch:
            used = np.flatnonzero(total)
            return pa.record_batch([pa.array(np.full(len(used), current)), pa.array(used.astype(np.int32)),
                                    pa.array(best[used]), pa.array(total[used])],
                                   names=["block", "position", "n_best", "count_sum"])

        for batch in small_batches(batches, 100_000):
            blocks, plane = batch.column("block").to_numpy(), batch.column("plane").to_numpy().astype(np.int64)
            size, bitmaps = batch.column("n_documents").to_numpy(), batch.column("documents").to_pylist()
            links = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
            counted = links * batch.column("count").to_numpy()
            most = links * batch.column("most").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                if blocks[first] != current:
                    if current is not None:
                        yield scores()
                    current, best, total = int(blocks[first]), *np.zeros((2, BLOCK_DOCUMENTS), np.int64)
                at = np.concatenate([positions_in(x, n) for x, n in zip(bitmaps[first:last], size[first:last].tolist())])
                np.add.at(total, at, np.repeat(counted[first:last], size[first:last]))
                np.add.at(best, at, np.repeat(most[first:last], size[first:last]))
        if current is not None:
            yield scores()

    return scored.repartition("block").sortWithinPartitions("block").mapInArrow(
        run, "block long, position int, n_best long, count_sum long")
