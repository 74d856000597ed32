"""Packed sequences against whole-text encoding laid end to end."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from peilnet.llm import packing, queries


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_file("word_bpe_49k.json")


def sequences(docs, vocabulary, length):
    return packing.pack(docs, vocabulary, 1, length=length).orderBy("sequence_id").collect()


@pytest.mark.parametrize("length", [7, 64, 100_000])
def test_every_id_lies_in_one_place(odd, vocabulary, length):
    found = sequences(odd, vocabulary, length)
    assert [row.sequence_id for row in found] == list(range(len(found)))
    assert all(len(row.ids) == 4 * length for row in found[:-1])
    documents = []
    for row in found:
        end = 0
        for piece in row.pieces:
            assert piece.offset == end
            end += piece.length
            ids = np.frombuffer(row.ids, "<u4")[piece.offset:end].tolist()
            if piece.start == 0:
                documents.append((piece.doc_id, piece.doc_tokens, ids))
            else:
                assert piece.start == len(documents[-1][2]) and piece.doc_id == documents[-1][0]
                documents[-1][2].extend(ids)
        assert 4 * end == len(row.ids)
    whole = Tokenizer.from_file(vocabulary)
    wanted = [(r.doc_id, whole.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd.collect()]
    assert sorted(((i, ids) for i, _, ids in documents), key=str) == sorted(wanted, key=str)
    assert all(n == len(ids) for _, n, ids in documents)


def test_no_documents_give_no_sequences(odd, vocabulary):
    assert sequences(odd.limit(0), vocabulary, 16) == []


def test_long_texts_are_encoded_in_parts(monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "SLICE", 50)
    with open(vocabulary, encoding="utf-8") as definition:
        encoder = packing.TextEncoder(definition.read(), 1)
    for text in ("Word's  and 漢字 more words, 12 34 é " * 20, "x" * 500, "á b <|endoftext|> c" * 9):
        assert packing.encode(encoder, text) == encoder.encode([text])[0]
