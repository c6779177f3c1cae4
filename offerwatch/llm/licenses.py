"""Finding licence notices in documents by patience alignment.

A notice rarely stands in a text word for word. Words that occur once in the notice and once in a
stretch of text anchor the two; the longest run of anchors in the same order in both is kept, and
the gaps between them are aligned the same way, where more words are unique. The share of the
notice's words that found a partner is its coverage.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import read

ship_with_tasks(__name__)

#: Names of licences in notices. Those of Creative Commons are added below.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost] Software [License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL v3", "LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join(CREATIVE_COMMONS[x] for x in _parts.split("-"))
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = {"3.0": "Unported", "4.0": "International"}.get(_version, "Generic")
        NAMES[f"CC-{_parts}-{_version}"] = [
            f"Creative Commons {_long} {_version}] {_kind} [License",
            f"Creative Commons {_long} License {_version}",
            f"CC {_parts} {_version}",
        ]

#: Sentences around a licence's name.
STATEMENTS = [
    "This work is licensed under the [{}].",
    "Licensed under the [{}].",
    "Licensed under [{}].",
    "Released under the [{}].",
    "Released under [{}].",
    "Distributed under the terms of the [{}].",
    "Available under the [{}].",
    "Published under [{}].",
    "License: [{}].",
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {} License] as "
    "published by the Free Software Foundation, either version [{}] of the License, or (at your option) any later version."
)
_GNU_TERMS = "under the terms of the [GNU {} License] as published by the Free Software Foundation, either version [{}]"
_GNU_ONLY = "under the terms of the [GNU {} License] version [{}] as published by the Free Software Foundation"
_GNU_TITLE = "[GNU {} License Version {}], {} Copyright (C) Free Software Foundation, Inc."
_GNU = {
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
}
_BSD_START = (
    "[Redistribution] and use in [source] and [binary] forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_CLAUSES = (
    f"{_BSD_START}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the [distribution]."
)

#: Headers that licences ask for, and their own texts: whole ones if short, else how they begin.
TEXTS = {
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
        "Licensed under MIT or [Apache 2.0]",
        "Licensed under either of MIT license or [Apache License, Version 2.0]",
        "Licensed under either of [Apache License, Version 2.0] or MIT license",
    ],
    "BSD": [_BSD_START],
    "BSD-2-Clause": [f"{_BSD_CLAUSES} THIS SOFTWARE IS [PROVIDED] BY THE COPYRIGHT [HOLDERS] AND CONTRIBUTORS \"AS IS\""],
    "BSD-3-Clause": [
        f"{_BSD_CLAUSES} [Neither] the [name] of the copyright holder nor the names of its contributors may be used to [endorse] "
        "or promote products derived from this software without specific prior written permission."
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or [organization] obtaining a copy of the software and "
        "[accompanying] documentation covered by this license to use, reproduce, display, distribute, execute, and transmit "
        "the Software",
        "Distributed under the [Boost] Software [License, Version 1.0]. See accompanying file",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has [waived] all [copyright] and related or neighboring rights to this work",
        "[CC0 1.0 Universal]",
        "Creative Commons Legal Code [CC0 1.0 Universal]",
        "Released under [CC0 1.0]",
        "Licensed under [CC0]",
        "Dedicated to the public domain under [CC0]",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0] "
        "which is available at"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or [distribute] this software for any purpose with or [without fee] is hereby "
        "[granted], provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "MIT": [
        "Licensed under Apache 2.0 or [MIT]",
        "Licensed under either of Apache License, Version 2.0 or [MIT license]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated] "
        "documentation files, to [deal] in the Software without [restriction]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated] "
        "documentation files (the \"Software\"), to [deal] in the Software without [restriction], including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
        "[Mozilla Public License Version 2.0] 1. Definitions",
    ],
    "Unlicense": ["This is free and [unencumbered] software released into the [public domain]."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including [commercial] applications, and to [alter] it and [redistribute] it freely"
    ],
}

#: Notices that state the licence of a text or program. Words in brackets tell the licence from others.
NOTICES = {
    name: [
        *[statement.format(x) for x in NAMES.get(name, []) for statement in STATEMENTS],
        *([] if name in ("BSD", "Unlicense") else [f"SPDX-License-Identifier: [{name}]"]),
        *([x.format(*_GNU[name]) for x in (_GNU_HEADER, _GNU_TERMS, _GNU_ONLY, _GNU_TITLE)] if name in _GNU else []),
        *TEXTS.get(name, []),
    ]
    for name in sorted({*NAMES, *TEXTS})
}
#: Share of a notice's words that must be found, and of the words between the first and the last of them.
COVERAGE = 0.8

WORD = re.compile(r"\w+(?:\.\w+)*")
SPELLINGS = {"licence": "license", "licenced": "licensed"}
VERSION = re.compile(r"v?\.?(\d+(?:\.\d+)*?)(?:\.0)*")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def plain(word: str) -> str:
    """`word` in its American spelling, or if it is a version its number without a leading v and final zeros."""
    version = VERSION.fullmatch(word) if word[-1].isdigit() else None
    return version[1] if version else SPELLINGS.get(word, word)


def marked(notice: str) -> tuple[list[str], list[int], list[int]]:
    """Words of `notice`, the positions of those in brackets (of all if none are), and of those around them.

    The word "version" is often left out, so it is in neither list.
    """
    words, chosen, around = [], [], []
    for k, part in enumerate(re.split(r"[\[\]]", notice)):
        found = [plain(w) for w in words_of(part)]
        (chosen if k % 2 else around).extend(i for i, w in enumerate(found, len(words)) if w not in ("version", "v"))
        words += found
    return (words, chosen, around) if chosen else (words, around, [])


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once, at = Counter(text[a:b]), Counter(notice[c:d])
        where = {w: i for i, w in enumerate(text[a:b], a) if once[w] == 1}
        anchors = [(where[w], j) for j, w in enumerate(notice[c:d], c) if at[w] == 1 and w in where]
        anchors = rising(anchors)
        if anchors:
            found += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(ends, ends[1:]) if x + 1 < u and y + 1 < v]
    return sorted(found)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of `pairs` whose first numbers rise."""
    tops, last, before = [], [], []
    for k, (a, _) in enumerate(pairs):
        pile = bisect.bisect_left(tops, a)
        before.append(last[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(a)
            last.append(k)
        else:
            tops[pile], last[pile] = a, k
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


class Scanner:
    """Notices with the words that lead to them.

    A notice is found where enough of its words are: all that tell its licence from others, with no
    such word of another licence between them, and half of those around them, as a name alone states
    nothing. Of the telling words the one in the fewest notices leads to it.
    """

    def __init__(self, notices: dict[str, list[str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.notices = [(name, *marked(text)) for name, texts in sorted(notices.items()) for text in texts]
        self.leads: dict[str, list[int]] = {}
        self.own: dict[str, set[str]] = {}
        often = Counter(w for _, words, *_ in self.notices for w in set(words))
        for k, (name, words, needed, _) in enumerate(self.notices):
            self.own.setdefault(name, set()).update(words[j] for j in needed)
            lead = min(needed, key=lambda j: (words[j][0].isdigit(), often[words[j]], j))
            self.leads.setdefault(words[lead], []).append(k)
        self.telling = set().union(*self.own.values())

    def _states(self, k: int, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether `words`, aligned with notice `k` by `pairs`, name its licence and no other."""
        name, _, needed, around = self.notices[k]
        at = {j: i for i, j in pairs}
        if not all(j in at for j in needed) or 2 * sum(j in at for j in around) < len(around):
            return False
        used = set(at.values())
        between = {words[i] for i in range(at[needed[0]], at[needed[-1]]) if i not in used} - self.own[name]
        return not any(w in self.telling or w[0].isdigit() for w in between)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first word and end of each notice in `text`; of those named by the same words the longest match."""
        words, near = words_of(text), {}
        for i, word in enumerate(words):
            for k in self.leads.get(word, ()):
                near.setdefault(k, []).append(i)
        if near:
            words = [plain(w) for w in words]
        found = []
        for k, places in near.items():
            name, notice, needed, _ = self.notices[k]
            names, different = {notice[j] for j in needed}, set(notice)
            missing = len(notice) * (1 - self.coverage)
            reach, done, tried = int(len(notice) / self.coverage) + 1, -1, 0
            for i in places:
                if i < done or not names.issubset(words[max(0, i - reach + 1) : i + reach]):
                    continue
                best = None
                # The notice may start anywhere up to `reach` words before its leading word.
                for start in range(max(tried, done, i - reach + 1), i + 1):
                    if words[start] not in different or len(different.difference(words[start : start + reach])) > missing:
                        continue
                    pairs = align(words[start : start + reach], notice)
                    first, end = (start + pairs[0][0], start + pairs[-1][0] + 1) if pairs else (start, start + 1)
                    covered = len(pairs) / len(notice)
                    if covered < self.coverage or len(pairs) < self.coverage * (end - first):
                        continue
                    if self._states(k, words[start : start + reach], pairs):
                        named = [start + a for a, b in pairs if b in (needed[0], needed[-1])]
                        best = max(best or (0,), (covered, first - end, -first, named[0], named[-1] + 1))
                tried = 0 if best else i + 1
                if best:
                    first = -best[2]
                    done = first - best[1]
                    found.append((round(best[0] * len(notice)), name, best[0], first, done, best[3], best[4]))
        kept, names = [], []
        for _, name, covered, first, end, *named in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
            place = bisect.bisect(names, named)
            if (not place or names[place - 1][1] <= named[0]) and (place == len(names) or named[1] <= names[place][0]):
                names.insert(place, named)
                kept.append((name, covered, first, end))
        return sorted(kept, key=lambda x: (x[2], x[0]))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per notice found: the document's key, the licence, its coverage, and where it starts and ends, in words.

    Texts without a notice, null and empty ones included, give no row; repeated rows give theirs again.
    """
    fields = [("license", T.StringType()), ("coverage", T.DoubleType()), ("first_word", T.LongType()), ("end_word", T.LongType())]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *[T.StructField(*f) for f in fields]])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            rows = [(i, *found) for i, value in enumerate(batch.column(1)) for found in scanner.scan(value.as_py() or "")]
            of, *columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *arrays], names=schema.names)

    return docs.select(key, text).mapInArrow(scanned, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    return scan_licenses(read(spark, folder, "documents"))
