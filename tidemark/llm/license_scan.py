"""Finds license notices in documents by patience alignment with templates.

Where a text has enough neighbouring words of a template, the stretch around them
is aligned with it: words that occur once in both are anchors, the longest
increasing run of anchors is kept, and the gaps between them are aligned in the
same way.  The share of template words that find their place is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, with_text_result, word_blocks

COVERAGE = 0.8
SLACK = 0.25        # words that may be inserted, as a share of the template

# Common notices and the titles of full license texts, from the licenses' own public texts.
NOTICES = {
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
        "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004"),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
               "software and accompanying documentation covered by this license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0"),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version",
        "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
        "GNU General Public License Version 3, 29 June 2007"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version",
        "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
        "GNU Lesser General Public License Version 3, 29 June 2007"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MIT-reference": "Released under the MIT License",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0"),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
            "be held liable for any damages arising from the use of this software",
}

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FOUND = ("array<struct<license: string, start: bigint, end: bigint, coverage: double>>",
          pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()),
                              ("end", pa.int64()), ("coverage", pa.float64())])))


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Positions of words that the alignment pairs, in order."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:       # equal ends need no anchor
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: k for k, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = _longest_run([(place[w], k) for k, w in enumerate(template[c:d], c)
                                if in_template[w] == 1 and w in place])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]) if i + 1 < j and k + 1 < m]
    return sorted(pairs)


def _longest_run(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose text positions increase."""
    ends, piles, before = [], [], {}
    for anchor in anchors:
        k = bisect_left(ends, anchor[0])
        before[anchor] = piles[k - 1] if k else None
        ends[k:k + 1], piles[k:k + 1] = [anchor[0]], [anchor]
    run, last = [], piles[-1] if piles else None
    while last:
        run.append(last)
        last = before[last]
    return run[::-1]


class NoticeSearch:
    """Finds templates in a text's words."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = {(n, k): t.encode().translate(_WORD_BYTES).split() for n, texts in notices.items()
                          for k, t in enumerate([texts] if isinstance(texts, str) else texts)}
        self.seeds = defaultdict(list)
        for name, words in self.templates.items():
            for k, pair in enumerate(zip(words, words[1:])):
                self.seeds[pair].append((name, k))
        self.reach = 2 * max(map(len, self.templates.values()), default=0) + 2

    def __call__(self, text: bytes) -> list[dict]:
        best: list[dict] = []
        words, passed = [], 0
        for block in word_blocks(text.translate(_WORD_BYTES)):
            words += block
            self._search(words, passed, best)
            gone = max(0, len(words) - 2 * self.reach)
            passed += gone
            del words[:gone]
        return self._strongest(best)

    def _search(self, words: list[bytes], passed: int, found: list[dict]) -> None:
        """Aligns templates where enough of their neighbouring words would put them.

        Of a notice's n words, (1 - coverage) * n may be missing and `SLACK` * n
        others stand between them.  Each such word parts at most one pair of
        neighbours, so the other pairs are there and place the template alike.
        """
        places = defaultdict(Counter)
        for at, pair in enumerate(zip(words, words[1:])):
            for name, k in self.seeds.get(pair, ()):
                places[name][at - k] += 1
        for name, hits in places.items():
            template = self.templates[name]
            slack = int(SLACK * len(template)) + 1
            missing = int((1 - self.coverage) * len(template)) + 1
            starts = sorted(hits)
            before = [0, *accumulate(hits[s] for s in starts)]
            for at in starts:
                near = before[bisect_right(starts, at + slack + missing)] - before[bisect_left(starts, at - slack - missing)]
                if near < len(template) - 1 - slack - 2 * missing:
                    continue
                start = max(0, at - slack)
                pairs = align(words[start:max(0, at + len(template) + slack)], template)
                if len(pairs) >= self.coverage * len(template):
                    found.append({"license": name[0], "start": passed + start + pairs[0][0],
                                  "end": passed + start + pairs[-1][0] + 1, "coverage": len(pairs) / len(template),
                                  "length": len(template)})

    def _strongest(self, found: list[dict]) -> list[dict]:
        """Of notices that share words, the best covered; then the longest template."""
        kept: list[dict] = []
        rank = lambda f: (f["coverage"], f["length"])
        for f in sorted(found, key=lambda f: (f["start"], f["end"])):
            if kept and f["start"] < kept[-1]["end"]:
                if rank(f) > rank(kept[-1]):
                    kept[-1] = f
            else:
                kept.append(f)
        return kept


def with_notices(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, name: str = "notices",
                 text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the license notices in each whole text: license, first word,
    word after the last, and coverage (at least `COVERAGE`).

    ``notices`` maps names to template texts, one or several, of two words or more.  Null and
    empty texts have none; a notice that is repeated is reported each time.
    Rows, repeated ones too, and other columns stay; nothing is shuffled.
    """
    templates = dict(NOTICES if notices is None else notices)
    return with_text_result(docs, name, lambda: NoticeSearch(templates), *_FOUND,
                            text_col=text_col, keep_text=keep_text)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_notices(docs, keep_text=False).select(
        "doc_id", F.size("notices").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
