"""Quality rules on repetition: how much of a text lies in word sequences and lines that it repeats.

Texts are measured many at a time in numpy. Prefix sums of a polynomial over the bytes give the hash of any
word or line at once, and the same over the words' hashes gives those of all windows of any length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.storage import small_batches

#: Texts are measured together up to about this many bytes; a longer text is measured whole, on its own.
CHUNK_BYTES = 300_000

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Largest share of a text's characters that repeated sequences of so many words may cover.
MAX_COVERED = {5: 0.15, 8: 0.12, 10: 0.10}
MAX_LINES_COVERED = 0.30

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x)]), dtype=np.uint64)
                 for x in (BASE, inverse))


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[first:last]`` for each span, equal wherever the values are."""
    power, inverse = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_scrambled(values.astype(np.uint64) + BASE) * power[:len(values)],
                                                     dtype=np.uint64)])
    return _scrambled((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


class Texts:
    """Counts for each of a list of texts, given as UTF-8 bytes."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.data, self.lengths = data, np.array([len(x) for x in texts], np.int64)
        self.starts = 1 + np.concatenate([[0], np.cumsum(self.lengths + 1)[:-1]]).astype(np.int64)
        space = SPACES[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.first, self.last = edge[::2], edge[1::2]
        self.word_text = np.searchsorted(self.starts, self.first, "right") - 1
        self.n_words = np.bincount(self.word_text, minlength=self.n)
        points = np.concatenate([[0], np.cumsum(~space & (data & 0xC0 != 0x80))])
        self.word_sizes = points[self.last] - points[self.first]
        self.word_chars = self.per_text(self.word_text, self.word_sizes)
        self.n_symbols = self.count(SYMBOLS)
        self.word_hashes = span_hashes(data, self.first, self.last)

    def count(self, kinds: np.ndarray) -> np.ndarray:
        """Per text, its bytes of which ``kinds`` (a flag for each byte value) is true."""
        total = np.concatenate([[0], np.cumsum(kinds[self.data])])
        return total[self.starts + self.lengths] - total[self.starts]

    def per_text(self, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.bincount(owner, sizes, self.n).astype(np.int64)

    def repeated_words(self, window: int) -> np.ndarray:
        """Which words lie in a sequence of ``window`` words that their text holds more than once."""
        count = len(self.first) - window + 1
        if count <= 0:
            return np.zeros(len(self.first), bool)
        at = np.arange(count)
        keys = span_hashes(self.word_hashes, at, at + window) + _scrambled(self.word_text[:count].astype(np.uint64))
        within = self.word_text[:count] == self.word_text[window - 1:]
        begins = np.flatnonzero(within)[repeated(keys[within])]
        change = np.zeros(len(self.first) + 1, np.int64)
        change[begins] += 1
        change[begins + window] -= 1
        return np.cumsum(change[:-1]) > 0

    def repeated_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its lines (with a word) that equal an earlier line, and the characters of words in them."""
        ends = np.flatnonzero(self.data == 10)
        first, last = ends[:-1] + 1, ends[1:]
        begin = np.searchsorted(self.first, first)
        filled = np.flatnonzero(np.searchsorted(self.first, last) > begin)
        first, last, begin = first[filled], last[filled], begin[filled]
        owner = np.searchsorted(self.starts, first, "right") - 1
        keys = span_hashes(self.data, first, last) + _scrambled(owner.astype(np.uint64))
        again = np.flatnonzero(repeated(keys))
        again = np.delete(again, np.unique(keys[again], return_index=True)[1])
        sizes = np.concatenate([[0], np.cumsum(self.word_sizes)])
        size = sizes[np.searchsorted(self.first, last[again])] - sizes[begin[again]]
        return np.bincount(owner[again], minlength=self.n), self.per_text(owner[again], size)


def judged(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts and verdicts of each text."""
    found = Texts(texts)
    n_dup_lines, line_chars = found.repeated_lines()
    covered = {window: found.repeated_words(window) for window in {REPEAT_WINDOW, *MAX_COVERED}}
    n_repeat_words = found.per_text(found.word_text, covered[REPEAT_WINDOW])
    failed = (found.n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * found.n_words)
    kept = ~failed & (line_chars <= MAX_LINES_COVERED * found.word_chars)
    for window, most in MAX_COVERED.items():
        kept &= found.per_text(found.word_text, covered[window] * found.word_sizes) <= most * found.word_chars
    return {"n_words": found.n_words, "word_chars": found.word_chars, "n_symbols": found.n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed, "kept": kept}


def chunks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of bounded size; null counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, the counts behind the rules, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or if more than 30 % of its words lie in repeated
    8-word sequences. It is kept if it passes them and repeated lines and sequences cover no more of its
    characters than allowed. Null and empty texts have no words and fail. Every row gets a result, equal ones
    too; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = 0
            for texts in chunks(batch.column(1).cast(pa.binary()).to_pylist()):
                found = judged(texts)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                     pa.array(found["base_failed"]), pa.array(found["kept"])],
                    names=["doc_id", *COUNTS, "base_failed", "kept"])
                at += len(texts)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")


def kept_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that the rules keep."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            verdicts = [judged(x)["kept"] for x in chunks(batch.column(text_column).cast(pa.binary()).to_pylist())]
            if verdicts:
                yield batch.filter(pa.array(np.concatenate(verdicts)))

    return docs.mapInArrow(run, docs.schema)
