"""Token ids in Arrow files of equal-length sequences.

Documents are laid end to end in ascending id order and cut into sequences of one fixed length. A file holds
record batches of fixed-size lists (the ids and a mask that tells tokens from padding), so a memory-mapped
reader reaches any sequence by arithmetic and without a copy. Each sequence also names the documents that
start in it, which is enough to get every document back from the files alone.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from peilnet.llm.storage import file_system, stored

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
MEMO_ENTRIES = 600_000

# White space, visible ASCII and Latin-1 letters: no composition and no context-dependent lower case.
PLAIN = re.compile("[ \\t\\n\\r!-~À-ÿ]*")
# The split that a tokenizers file states for lower-case text, and what it comes to for plain text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
FILES_SCHEMA = "shard int, path string, n_tokens long, n_documents long"


class TextEncoder:
    """Encodes whole texts with a tokenizers file, meeting each distinct word of plain text only once.

    The library's normalising and splitting take most of its time. Where the file splits lower-case text by
    ``SPLIT``, a plain text is split here instead, and the library's model encodes the words that are new. Up
    to ``MEMO_ENTRIES`` words are kept. Any other text takes the library's own way as a whole.
    """

    def __init__(self, definition: str, end_id: int):
        self.whole = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u4" if max(self.whole.get_vocab_size(), end_id + 1) > 1 << 16 else "<u2")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.memo: dict[str, bytes] = {}
        stated = json.loads(definition)
        self.splits_words = (
            [x["type"] for x in (stated["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and [x.get("pattern") for x in stated["pre_tokenizer"].get("pretokenizers", [])] == [{"Regex": SPLIT}, None])

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian integers; a null text counts as empty."""
        texts = [text or "" for text in texts]
        plain = [self.splits_words and "<|" not in text and bool(PLAIN.fullmatch(text)) for text in texts]
        split = [PLAIN_SPLIT.findall(text.lower()) for text, is_plain in zip(texts, plain) if is_plain]
        other = iter(self._ids(self.whole, [text for text, is_plain in zip(texts, plain) if not is_plain]))
        memo = self.memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        new = list(set().union(*split).difference(memo))
        memo.update(zip(new, self._ids(self.words, new)))
        known = iter([b"".join([memo[word] for word in words]) for words in split])
        return [next(known if is_plain else other) + self.end for is_plain in plain]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> TextEncoder:
    """One encoder per Python worker, kept over its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition, end_id)


def sequence_schema(id_type: pa.DataType, token_type: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(id_type)), ("starts", pa.list_(pa.int32()))])


class SequenceWriter:
    """Writes documents' tokens to one Arrow file, holding one record batch in memory."""

    def __init__(self, sink, id_type: pa.DataType, dtype: np.dtype, length: int):
        self.token_type = pa.from_numpy_dtype(dtype)
        self.schema = sequence_schema(id_type, self.token_type, length)
        self.id_type, self.dtype, self.length = id_type, dtype, length
        self.out = pa.ipc.new_file(sink, self.schema)
        self.size = length * SEQUENCES_PER_BATCH
        self.buffer, self.held, self.written = [], 0, 0
        self.documents, self.starts = [], []

    def add(self, doc_id, tokens: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.starts.append(self.held)
        while len(tokens):
            part, tokens = tokens[:self.size - self.held], tokens[self.size - self.held:]
            self.buffer.append(part)
            self.held += len(part)
            if self.held == self.size:
                self._flush()

    def _flush(self) -> None:
        rows = -(-self.held // self.length)
        ids = np.zeros(rows * self.length, self.dtype)
        ids[:self.held] = np.concatenate(self.buffer)
        starts = np.array(self.starts, np.int64)
        offsets = np.searchsorted(starts, np.arange(rows + 1) * self.length).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x, t)) for x, t in (
            (self.documents, self.id_type), ((starts % self.length).astype(np.int32), pa.int32()))]
        self.out.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids, self.token_type), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < self.held), self.length),
            *lists], schema=self.schema))
        self.written += self.held
        self.buffer, self.held, self.documents, self.starts = [], 0, [], []

    def close(self) -> None:
        if self.held:
            self._flush()
        self.out.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text and write the ids as Arrow files; return the files (shard, path, n_tokens, n_documents).

    ``tokenizer`` is the path of a tokenizers file whose tokens never span white space, on the machine that
    plans the job. Documents are range-partitioned by id, so files follow each other in id order and a task
    streams its documents into one file. A file appears under its name only once it is complete, and a
    repeated task writes the same content again. Null and empty texts hold just the end id; rows with equal
    ids all stay, next to each other; null ids come first. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, count = _encoder(definition.value, end_id), None, 0
        task = TaskContext.get()
        target, path = file_system(folder)
        name = f"{path}/tokens-{task.partitionId():06d}.arrow"
        partial = f"{path}/.partial-{task.taskAttemptId()}"
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                if writer is None:
                    target.create_dir(path, recursive=True)
                    sink = target.open_output_stream(partial)
                    writer = SequenceWriter(sink, part.column(0).type, encoder.dtype, length)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    writer.add(doc_id, np.frombuffer(ids, encoder.dtype))
                count += part.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            target.move(partial, name)
            yield pa.record_batch([pa.array([task.partitionId()], pa.int32()), pa.array([name]),
                                   pa.array([writer.written]), pa.array([count])],
                                  names=["shard", "path", "n_tokens", "n_documents"])

    ordered = (docs.select(F.col(id_column), F.col(text_column)).repartitionByRange(F.col(id_column))
               .sortWithinPartitions(id_column))
    return stored(ordered.mapInArrow(write, FILES_SCHEMA), "token-files")


def read_token_files(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Every document of the files: doc_id, start (tokens of all documents before it), n_tokens, and its ids.

    ``ids`` is binary: unsigned 32-bit little-endian integers. One task reads one file at a time, batch by batch.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("shard", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, _ = file_system(folder)
                with source.open_input_file(row["path"]) as stream, pa.ipc.open_file(stream) as file:
                    kind = file.schema.field("documents").type.value_type
                    for documents in _documents(file):
                        doc_ids, starts, ids = zip(*documents)
                        yield pa.record_batch([
                            pa.array(doc_ids, kind), pa.array([row["base"] + s for s in starts], pa.int64()),
                            pa.array([len(x) for x in ids], pa.int64()),
                            pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    return (placed.repartitionByRange(max(1, files.count()), "shard")
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary"))


def _documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[list[tuple]]:
    """Lists of (id, position in the file, ids), each with the documents whose end one record batch reveals."""
    opened, parts, base = None, [], 0
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        tokens = batch.column("ids").flatten().to_numpy()[:batch.column("mask").flatten().true_count]
        length, starts = batch.schema.field("ids").type.list_size, batch.column("starts")
        row = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy())
        cuts = [*(row * length + starts.flatten().to_numpy()).tolist(), len(tokens)]
        if parts:
            parts.append(tokens[:cuts[0]])
        done = []
        for doc_id, first, last in zip(batch.column("documents").flatten().to_pylist(), cuts, cuts[1:]):
            if parts:
                done.append((*opened, np.concatenate(parts)))
            opened, parts = (doc_id, base + first), [tokens[first:last]]
        base += len(tokens)
        if done:
            yield done
    if parts:
        yield [(*opened, np.concatenate(parts))]


class TokenFile:
    """Random access to one file's sequences, as views of the mapped file."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        self.full = self.file.get_batch(0).num_rows if self.file.num_record_batches else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids (a view without a copy) and the mask of one sequence."""
        batch = self.file.get_batch(number // self.full)
        row = number % self.full
        return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values
