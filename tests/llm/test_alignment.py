"""Aligned tokens and corpus-wide pair counts against token-by-token counting over whole texts."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peilnet.llm import alignment, queries, storage

TEXTS = ["the water level rises, the water level falls", "ends with a space ", "x ", "the the the the", "  two  spaces \n\n and\tmore", "漢字 é😀 end",
         "a▁b is not given back", None, "", " ", "x" * 300, "-" * 100 + " <|endoftext|> </s>", "the water level rises, the water level falls"]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plainly(files):
    """The groups of a text as two lists of ids each, found by walking through both token lists."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True

    def groups(text):
        a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        pieces = [(i, second.id_to_piece(i)) for i in (second.encode(text) if text else [])]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or b"".join(p for _, p in b) != (" " + text).encode():
            return []
        found, ends = [([], [])], [0, 0]
        while a or b:
            side = int(ends[1] < ends[0]) if ends[0] != ends[1] else 0
            if ends[0] == ends[1] and ends[0]:
                found.append(([], []))
            token, size = (b if side else a).pop(0)
            found[-1][side].append(token)
            ends[side] += len(size) if side else size
        return found

    return groups


def test_scores_equal_plain_counting(spark, files, plainly, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 40)  # so that even these texts are cut
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("pair", F.lit(1)).repartition(3)
    index = alignment.index_alignments(docs, *files)
    pairs = alignment.pair_counts(index)
    found = alignment.alignments(index).join(alignment.link_scores(index, pairs), ["block", "position"], "left")
    groups = [plainly(text) for text in TEXTS]
    links = [Counter((a, b) for one, other in x for a in one for b in other) for x in groups]
    documents = Counter(pair for x in links for pair in x)
    top = {a: max(n for (other, _), n in documents.items() if other == a) for a, _ in documents}
    assert {(r.a, r.b): (r.n_documents, r.n_links, r.most) for r in pairs.collect()} == {
        (a, b): (n, sum(x[a, b] for x in links), n == top[a]) for (a, b), n in documents.items()}
    assert sorted((r.doc_id, r.groups, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best or 0, r.count_sum or 0)
                  for r in found.collect()) == [
        (i, ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in x), sum(len(a) for a, _ in x),
         sum(len(b) for _, b in x), len(x), sum(links[i].values()),
         sum(n for (a, b), n in links[i].items() if documents[a, b] == top[a]),
         sum(n * documents[pair] for pair, n in links[i].items())) for i, x in enumerate(groups)]


def test_bitmaps_keep_positions_and_multiplicity():
    rng = np.random.default_rng(3)
    links = np.stack([np.repeat([5, 9, 11], [700, 3, 1]), rng.integers(1, 40, 704)], axis=1)
    at = np.concatenate([np.sort(rng.choice(1000, 700, replace=False)), [4, 8, 15], [999]])
    held = Counter()
    for rows in alignment.postings(links, at, 1000):
        for pair, plane, count, bitmap in zip(*(rows[x].to_pylist() for x in ("pair", "plane", "n_documents", "documents"))):
            assert len(bitmap) <= 125
            for position in alignment.positions_in(bitmap, count).tolist():
                held[pair, position] += 1 << max(plane - 1, 0)
    assert held == {(pair, position): n for (pair, n), position in zip(links.tolist(), at.tolist())}


def test_odd_and_missing_documents(odd, files):
    index = alignment.index_alignments(odd, *files)
    assert alignment.alignments(index).count() == odd.count()
    empty = alignment.index_alignments(odd.limit(0), *files)
    assert alignment.alignments(empty).count() == 0
    assert alignment.link_scores(empty, alignment.pair_counts(empty)).count() == 0


def test_postings_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(alignment, "POSTING_ROWS", 4)
    links = np.stack([np.arange(10), np.full(10, 2)], axis=1)
    parts = [(part["plane"][0].as_py(), part["pair"].to_pylist()) for part in alignment.postings(links, np.arange(10), 10)]
    assert parts == [(plane, pairs) for plane in (0, 1) for pairs in ([0, 1, 2, 3], [4, 5, 6, 7], [8, 9])]


def test_a_worker_gives_free_memory_back():
    def held():
        with open("/proc/self/status") as status:
            return next(int(line.split()[1]) for line in status if line.startswith("VmRSS"))

    blocks = [bytes(50_000) for _ in range(4_000)]
    last = blocks.pop()  # it keeps the allocator from shrinking by itself
    del blocks
    before = held()
    storage.release_memory()
    assert held() < before - 100_000 and last
