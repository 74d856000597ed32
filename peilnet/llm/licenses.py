"""Finds licence notices in documents by aligning them with templates.

The alignment is the patience method: words that occur once in both texts are anchors, the longest run of
anchors in the same order holds, and the gaps between them are aligned in the same way. The share of the
template's words that find a partner says how much of the notice is there.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peilnet.llm.decontamination import words

MIN_COVERAGE = 0.8

KEY = re.compile(r"\[\[(.*?)\]\]", re.DOTALL)

# The kinds, versions and dates of two families whose notices differ in nothing else.
GNU = [("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
       ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")]
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
BSD_OPENING = (
    "[[Redistribution and use]] in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer.")
BSD_BINARY = (
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_ADVERTISING = (
    " [[All advertising materials]] mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization.")
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote]] "
    "products derived from this software without specific prior written permission.")

# Notices by SPDX identifier, or the family's name where a notice gives no version: the short forms in use and the
# standard paragraphs. Words in double brackets tell the licence from others and must stand in the text just so.
NOTICES = {
    "LicenseRef-All-Rights-Reserved": ["[[All rights reserved]]."],
    "Apache-2.0": [
        "[[Apache License Version 2.0]], January 2004",
        "Licensed under the [[Apache License]], [[Version 2]].0.",
        'Licensed under the [[Apache License]], [[Version 2]].0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."],
    "MIT": [
        "Released under the [[MIT]] License.",
        "Licensed under the [[MIT]] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."],
    "ISC": [
        "Licensed under the [[ISC]] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and [[this permission notice appear in all copies]]."],
    "BSD": ["Licensed under the [[BSD License]].", BSD_OPENING],
    "BSD-2-Clause": ["Licensed under the [[BSD 2-Clause]] License.", "[[2-Clause BSD]] License", BSD_OPENING + BSD_BINARY],
    "BSD-3-Clause": ["Licensed under the [[BSD 3-Clause]] License.", "[[3-Clause BSD]] License",
                     BSD_OPENING + BSD_BINARY + BSD_NAMES],
    "BSD-4-Clause": [BSD_OPENING + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES],
    "MPL-2.0": [
        "Licensed under the [[Mozilla Public License]], version [[2.0]].",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License]], v. [[2.0]]."],
    "BSL-1.0": [
        "Distributed under the [[Boost Software License]], [[Version 1.0]].",
        "[[Boost Software License]] - [[Version 1.0]] - August 17th, 2003"],
    "Unlicense": [
        "Licensed under the [[Unlicense]].",
        "This is [[free and unencumbered software]] released into the public domain."],
    "MIT-0": ["Licensed under the [[MIT No Attribution]] License."],
    "CC0-1.0": [
        "Licensed under [[CC0]] 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work."],
} | {
    name: [
        f"This work is licensed under the [[GNU {kind} Public License]], [[version {version}]].",
        f"Licensed under the [[GNU {kind} Public License]], [[version {version}]].",
        f"Licensed under the [[GNU {kind} Public License v{version}]].",
        f"Licensed under [[{name.split('-')[0]}v{version}]].",
        f"[[GNU {kind} Public License Version {version}]], {date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {kind} "
        f"Public License]] as published by the Free Software Foundation, either [[version {version}]] of the License, "
        "or (at your option) any later version.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {kind} "
        f"Public License]] [[version {version}]] as published by the Free Software Foundation."]
    for name, kind, version, date in GNU
} | {
    name.split("-")[0]: [f"Licensed under the [[GNU {kind} Public License]]."] for name, kind, *_ in GNU
} | {
    f"CC-{short}-{version}": [
        f"Licensed under [[CC {short} {version}]].",
        f"This work is licensed under a Creative Commons [[{long} {version}]] {scope} License."]
    for short, long in CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))
} | {
    f"EPL-{version}": [
        f"Licensed under the [[Eclipse Public License]], version [[{version}]].",
        f"[[Eclipse Public License]] - v [[{version}]]",
        f"This program and the accompanying materials are made available under the terms of the [[Eclipse Public License]] "
        f"v. [[{version}]]"]
    for version in ("1.0", "2.0")
}
FAMILIES = {"LicenseRef-All-Rights-Reserved", "BSD", "GPL", "LGPL", "AGPL"}
for _name in NOTICES.keys() - FAMILIES:
    NOTICES[_name].append(f"[[SPDX-License-Identifier: {_name}]]")


@dataclass(frozen=True)
class Notice:
    license: str
    words: list[bytes]
    #: Spans of words that must occur without a gap.
    keys: list[tuple[int, int]]


def notices(templates: dict[str, list[str]], least: float = MIN_COVERAGE) -> dict[bytes, list[tuple[Notice, int]]]:
    """The notices, and the position in them, by cue word: no notice of enough coverage lacks all its cues.

    The longest words are the cues, as they are rare elsewhere: one of the first key, or without keys one more
    than may be missing.
    """
    known: dict[bytes, list[tuple[Notice, int]]] = {}
    for name, texts in templates.items():
        for text in texts:
            split, keys = [], []
            for at, part in enumerate(KEY.split(text)):
                first = len(split)
                split += words(part.encode("utf-8"))
                if at % 2 and len(split) > first:
                    keys.append((first, len(split)))
            missing = len(split) - math.ceil(least * len(split))
            places = sorted(range(*keys[0]) if keys else range(len(split)), key=lambda at: -len(split[at]))
            for at in places[:1 if keys else missing + 1]:
                known.setdefault(split[at], []).append((Notice(name, split, keys), at))
    return known


def longest_ascending(values: list[int]) -> list[int]:
    """The indices of a longest ascending subsequence, by patience piles."""
    tops, piles, under = [], [], []
    for at, value in enumerate(values):
        pile = bisect.bisect_left(tops, value)
        under.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [at]
    found, at = [], piles[-1] if piles else -1
    while at >= 0:
        found.append(at)
        at = under[at]
    return found[::-1]


def align(text: list[bytes], template: tuple[bytes, ...] | list[bytes]) -> list[tuple[int, int]]:
    """Pairs of positions (in the text, in the template) of equal words, ascending in both."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        once = {w for w, n in Counter(text[a:b]).items() if n == 1}
        once &= {w for w, n in Counter(template[c:d]).items() if n == 1}
        if not once:
            continue
        place = {w: at for at, w in enumerate(text[a:b], a) if w in once}
        anchors = [(place[w], at) for at, w in enumerate(template[c:d], c) if w in once]
        anchors = [anchors[i] for i in longest_ascending([x for x, _ in anchors])]
        matched += anchors
        for (x, y), (u, v) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            if x + 1 < u and y + 1 < v:
                gaps.append((x + 1, u, y + 1, v))
    return sorted(matched)


def place(text: list[bytes], notice: Notice, at: int, offset: int) -> list[tuple[int, int]]:
    """The alignment that puts a notice's word ``offset`` on the text's word ``at``; empty if a key is not there."""
    begin, size = at - offset, len(notice.words)
    if any(text[begin + c:begin + d] != notice.words[c:d] for c, d in notice.keys[:1]):
        return []
    slack = size // 4 + 1
    first = max(0, begin - slack)
    before = align(text[first:at], notice.words[:offset])
    after = align(text[at + 1:begin + size + slack], notice.words[offset + 1:])
    pairs = [*((first + x, y) for x, y in before), (at, offset), *((at + 1 + x, offset + 1 + y) for x, y in after)]
    found = {y: x for x, y in pairs}
    whole = all(y in found and found[y] - y == found.get(c, 0) - c for c, d in notice.keys for y in range(c, d))
    return pairs if whole else []


def scan(text: bytes | None, known: dict[bytes, list[tuple[Notice, int]]],
         least: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
    """The notices in a text (licence, coverage, first word, past the last word), best first where they overlap."""
    split = words(text)
    if known.keys().isdisjoint(split):
        return []
    found, tried = set(), set()
    for at, word in enumerate(split):
        for notice, offset in known.get(word, ()):
            if (id(notice.words), at - offset) in tried:
                continue
            tried.add((id(notice.words), at - offset))
            pairs, size = place(split, notice, at, offset), len(notice.words)
            if pairs and len(pairs) >= least * size:
                found.add((len(pairs) / size, len(pairs), notice.license, pairs[0][0], pairs[-1][0] + 1))
    kept: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    # The longest notice of full coverage explains a passage best.
    for coverage, _, name, first, last in sorted(found, key=lambda x: (-x[1] * x[0] ** 2, x)):
        if taken.isdisjoint(range(first, last)):
            taken.update(range(first, last))
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda x: x[2])


def find_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document its id and ``notices``: licence, coverage and span of words of each notice, in text order.

    Whole texts are scanned. Null and empty texts have no notices; every row gets a result, equal ones too;
    other columns are not read. In ``templates``, double brackets mark the words that name a licence and its version.
    """
    known = notices(templates or NOTICES)
    kind = "array<struct<license:string, coverage:double, first:int, last:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                     ("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "first", "last"), x)) for x in scan(text, known)]
                     for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, fields)], names=["doc_id", "notices"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column)).mapInArrow(
        run, f"doc_id {id_type}, notices {kind}")
