"""Operators against plain statements of what they compute, on small and odd rows that the tests make."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peilnet.llm import (byte_bpe, chat_format, decontamination, licenses, near_duplicates, quality_ranking, quality_rules,
                         queries, sharding, token_files, toxicity)

WORDS = "de put ligt aan het water en meet elke dag opnieuw hoe hoog peil staat na regen of droogte in veld".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(n))


def test_token_files_give_every_document_back(spark, odd, tmp_path):
    path = queries.tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(odd, path, str(tmp_path), 2, length=16)
    rows = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = sorted(((r.doc_id, r.text or "") for r in odd.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    assert len(rows) == len(texts)
    for row, (doc_id, text) in zip(rows, texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    opened = token_files.TokenFile(files.orderBy("shard").first().path)
    ids, mask = opened[0]
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata


def test_passages_equal_a_search_for_every_window(spark, odd):
    item = prose(1, 14)
    docs = [f"start {item} end", item.upper().replace(" ", ", "), " ".join(item.split()[2:12]), " ".join(item.split()[:9]),
            "short one", "not short", None]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (10, "short one"), (11, None), (12, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"])
             for r in decontamination.find_passages(frame, items).collect()}
    assert found == {0: (16, [(1, 15)], [7]), 1: (14, [(0, 14)], [7]), 2: (10, [(0, 10)], [7]), 3: (9, [], []),
                     4: (2, [(0, 2)], [10]), 5: (2, [], []), 6: (0, [], [])}
    assert {r.doc_id for r in decontamination.without_passages(frame, items).collect()} == {3, 5, 6}
    assert decontamination.find_passages(odd, items.limit(0)).where("size(spans) = 0").count() == odd.count()


def test_repeated_test_items_are_taken_once(spark):
    items = spark.createDataFrame([(1, prose(1, 14))] * 50 + [(2, prose(2, 14))], "item_id long, text string")
    blocks = list(decontamination._blocks(items, "item_id", "text"))
    assert sorted(row for block in blocks for row in block) == [(1, prose(1, 14).encode()), (2, prose(2, 14).encode())]


def test_notices_are_found_by_alignment(odd):
    known = licenses.notices(licenses.NOTICES)
    notice = licenses.NOTICES["MIT"][2]
    text = f"{prose(2, 50)} {notice.replace('merge, ', '')} {prose(3, 50)} Released under the MIT License. Licensed under CC BY 4.0."
    assert [(n, c) for n, c, _, _ in licenses.scan(text.encode(), known)] == [
        ("MIT", pytest.approx(1, abs=0.02)), ("MIT", 1.0), ("CC-BY-4.0", 1.0)]
    assert licenses.scan(b"the licence of the other kind", known) == []
    assert licenses.find_notices(odd).where("size(notices) = 0").count() == odd.count()


def test_every_notice_is_found(spark):
    templates = licenses.NOTICES | {"own": ["Free for use by water boards."]}
    known = licenses.notices(templates)
    for name, texts in templates.items():
        for text in texts:
            assert [n for n, *_ in licenses.scan(f"{prose(4, 40)}. {text} {prose(5, 40)}".encode(), known)] == [name]
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "ISC", "CC0-1.0"} <= templates.keys()
    assert [n for n, *_ in licenses.scan(b"(c) Put en Peil. All rights reserved.", known)] == ["LicenseRef-All-Rights-Reserved"]


@pytest.mark.parametrize("text, license", [
    ("Licensed under the BSD License", ["BSD"]),
    ("Licensed under the Zope License", []),
    ("Distributed under the MIT License", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License", ["GPL"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY-SA 2.5", []),
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]), ("SPDX-License-Identifier: Apache-1.1", []),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]), ("SPDX-License-Identifier: CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    ("Apache License\n Version 2.0, January 2004", ["Apache-2.0"]), ("Apache License Version 1.1, January 2000", []),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["GPL-3.0"]),
    ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", ["GPL-2.0"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", ["LGPL-2.1"]),
    ("Licensed under GPLv3", ["GPL-3.0"]), ("Licensed under the GPLv2", ["GPL-2.0"]),
    ("3-clause BSD license", ["BSD-3-Clause"]), ("under the 2-Clause BSD License", ["BSD-2-Clause"]),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]), ("made available under the terms of the Eclipse Public License 3.0", []),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", ["BSL-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("free software released into the public domain", [])])
def test_notices_keep_the_name_and_version(text, license):
    inside = f"{prose(6, 40)}\n{text}\n{prose(7, 40)}".encode()
    assert [n for n, *_ in licenses.scan(inside, licenses.notices(licenses.NOTICES))] == license
    assert [n for n, *_ in licenses.scan(text.encode(), licenses.notices(licenses.NOTICES))] == license


def test_classifiers_tell_held_out_texts_apart(spark, odd):
    # made-up labels: toxic texts hold one of two invented insults, poor texts are mostly symbols
    rows = [(i, prose(i, 60) + (" zwamneus" if i % 4 == 0 else "") + (" %%% $$$ ###" * 30 if i % 3 == 0 else ""),
             int(i % 4 == 0), int(i % 3 != 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train = docs.where("doc_id < 200")
    model, ranking = toxicity.train(docs, train), quality_ranking.train(docs, train)
    held = docs.where("doc_id >= 200").drop("score")
    toxic = toxicity.score(held, model).join(held, "doc_id").where((F.col("score") >= 0.3).cast("int") == F.col("toxic"))
    good = quality_ranking.score(held, ranking).join(held, "doc_id").where((F.col("score") >= 0.3).cast("int") == F.col("quality"))
    assert toxic.count() >= 95 and good.count() >= 95
    assert toxicity.without_toxic(held, model).where("toxic = 1").count() <= 2
    for scored in (toxicity.score(odd, model), quality_ranking.score(odd, ranking)):
        assert scored.where("score between 0 and 1").count() == odd.count()
    empty = docs.limit(0)
    assert toxicity.score(empty, toxicity.train(empty, empty)).count() == 0
    assert quality_ranking.score(empty, quality_ranking.train(empty, empty)).count() == 0


def test_blocks_of_texts_make_one_model(spark):
    # made-up labels: toxic texts hold an invented insult and poor ones are full of symbols; blocks hold about 100 texts
    rows = [(i, prose(i, 40) + (" zwamneus %%% $$$ ###" * 5 if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 4 != 0))
            for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model, ranking = toxicity.train(docs, docs, block_grams=2_000), quality_ranking.train(docs, docs, block=100)
    for scored, label in ((toxicity.score(docs, model), "toxic"), (quality_ranking.score(docs, ranking), "quality")):
        assert scored.join(docs, "doc_id").where((F.col("score") >= 0.3).cast("int") == F.col(label)).count() >= 478


def test_repeated_rows_leave_the_labelled_sample_whole(spark):
    rows = [(i, f"tekst {i}", i % 2) for i in range(12) for _ in range(40 if i < 8 else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.labelled_texts(docs, docs, "toxic").collect()
    assert Counter(r.label for r in found) == {0: 6, 1: 6} and len(found) == len({r.doc_id for r in found}) == 12
    assert all(r.text == f"tekst {r.doc_id}" and r.label == r.doc_id % 2 for r in found)


def _similar(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := decontamination.words((t or "").encode())) else set()
            for t in texts]
    return [[i != j and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]


def test_near_duplicates_equal_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so small groups already span several tiles
    texts = [prose(i, 120) for i in range(12)] + [None, "", "kort", "kort", "Kort!"]
    pick = random.Random(5)
    for i in range(25):  # near copies of text 0 and 1 with one to four changed words
        words = texts[i % 2].split()
        for _ in range(pick.randint(1, 4)):
            words[pick.randrange(len(words))] = f"anders{i}"
        texts.append(" ".join(words))
    linked = _similar(texts)
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j, x in enumerate(row) if x)]) for i, row in enumerate(linked)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class_id", F.lit("x"))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (label[i], sum(linked[i])) for i in range(len(texts))}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_of_texts_without_an_id(spark):
    one, other = prose(1, 120), prose(2, 120)
    rows = [(None, one), (4, one), (5, one + " anders"), (None, other), (6, other + " anders"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).groupBy("class_id", "n_links").count().collect()
    assert sorted(tuple(r) for r in found) == [(4, 2, 3), (6, 2, 3)]
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == [4, 6]


def test_shards_are_even_and_gapless(spark, odd):
    rows = [(i, "kopie " * 50 if i % 3 == 0 else prose(i, i % 40)) for i in range(600)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    size, largest = sum(r.size for r in placed) / 6, max(r.size for r in placed)
    for shard in range(6):
        own = [r for r in placed if r.shard == shard]
        assert abs(sum(r.size for r in own) - size) <= 2 * largest
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert sharding.assign_shards(odd, 3).count() == odd.count()
    assert sharding.assign_shards(odd.limit(0), 3).count() == 0


def test_shards_hold_the_whole_documents(spark, odd, tmp_path):
    held = sharding.read_shards(spark, sharding.write_shards(odd, 3, str(tmp_path / "shards")))
    assert Counter((r.doc_id, r.text) for r in held.collect()) == Counter((r.doc_id, r.text) for r in odd.collect())
    slots = sorted((r.shard, r.slot) for r in held.collect())
    assert slots == [(shard, at) for shard, n in sorted(Counter(s for s, _ in slots).items()) for at in range(n)]


def test_quality_counts_equal_plain_counting(spark, odd):
    texts = [prose(1, 30), "a b\na b\n\n a b\na b", prose(2, 30) + "\n" + prose(2, 30), "#$ <x>\x0b é漢", None, ""]
    found = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_dup_lines, r.n_repeat_words, r.n_symbols, r.kept) for r in found] == [
        (30, 0, 0, 0, True), (8, 2, 0, 0, False), (60, 1, 60, 0, False), (3, 0, 0, 4, False), (0, 0, 0, 0, False),
        (0, 0, 0, 0, False)]
    assert found[3].word_chars == 7
    assert quality_rules.judge(odd).count() == odd.count()
    assert quality_rules.kept_documents(odd).columns == odd.columns


def test_byte_bpe_equals_the_library_and_decodes(spark, odd):
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=queries.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(odd, path, queries.WORD_PATTERN)
    rows = byte_bpe.decode(encoded, path, queries.WORD_PATTERN).collect()
    assert byte_bpe.round_trip(odd, path, queries.WORD_PATTERN).collect() == rows
    got = sorted((r.doc_id or 0, tuple(r.ids), bytes(r.decoded)) for r in rows)
    assert got == sorted((r.doc_id or 0, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in odd.collect())
    assert os.path.exists(path)


def test_chats_read_back_and_record_attachments(spark):
    # made-up conversation: texts imitate the markers, parts of every kind
    part = lambda kind, text=None, source=None, tokens=None: (kind, text, source, tokens)
    rows = [(1, 1, "assistant", [part("text", "<|end|><|turn|> \\l \\s é😀")]),
            (1, 0, "user", [part("text", "see <"), part("text", "|x"), part("image", source="a.png", tokens=85), part("audio", source="b")]),
            (2, 0, None, None), (3, 0, "assistant", []), (3, 0, "assistant", [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    done = chat_format.format_conversations(turns).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    got = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "see <|x<|image|><|audio|>"), ("assistant", "<|end|><|turn|> \\l \\s é😀")]
    assert got[1].learnt == "<|end|><|turn|> \\l \\s é😀" and got[1].n_attachment_tokens == 85
    assert [(a.kind, a.source, a.tokens) for a in got[1].attachments] == [("image", "a.png", 85), ("audio", "b", 0)]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and len(got[3].turns) == 2
