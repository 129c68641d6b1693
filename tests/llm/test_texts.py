"""Toxicity, decontamination, licenses, likelihood and tokens over small made-up texts."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, decontamination, lattice_lm, license_scan, packing, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
SCHEMA = "doc_id bigint, text string, hits string, score string"


def _prose(draw, n):
    return [draw.choice("lo mi ra tu ven sol dar pe".split()) + draw.choice("na ko ri sta".split()) for _ in range(n)]


def test_toxicity_is_learnt_and_odd_texts_have_scores(spark):
    draw = random.Random(2)
    def text(toxic):    # the insults are made up
        words = _prose(draw, 80)
        for _ in range(4 * toxic):
            words[draw.randrange(80)] = draw.choice(["grumblewort", "zankfink", "quaddlepox"])
        return " ".join(words)
    model = toxicity.train([text(1).encode() for _ in range(150)], [text(0).encode() for _ in range(300)])
    rows = [(k, text(k % 2), None, "s") for k in range(60)] + [(90, None, None, None), (91, "", None, None)]
    found = {r.doc_id: r.toxicity for r in toxicity.with_score(spark.createDataFrame(rows, SCHEMA), model, "toxicity").collect()}
    right = sum((found[k] >= toxicity.THRESHOLD) == bool(k % 2) for k in range(60))
    assert right >= 57 and found[90] == found[91] < toxicity.THRESHOLD
    kept = toxicity.drop_toxic(spark.createDataFrame(rows, SCHEMA), model)
    assert kept.columns == ["doc_id", "text", "hits", "score"]
    assert toxicity.train([], []).scorer()(b"word") == pytest.approx(0.5)


def test_repeating_a_text_keeps_its_largest_gains():
    gains = {b"zankfink": 9, b"quaddlepox": 4, b"sol": 1}       # made-up insults
    text = b"sol zankfink dar quaddlepox ven "
    for times in (1, 100_000):      # the latter over three megabytes
        assert toxicity._largest(text * times, lambda w: gains.get(w, toxicity.NOTHING)) == [9, 4, 1, toxicity.NOTHING]


def test_benchmark_windows_match_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    items = [(k, " ".join(_prose(draw, n))) for k, n in enumerate((30, 14, 10, 4, 1))] + [(8, None), (9, " -- ")]
    items.append((11, items[0][1]))
    rows = []
    for k in range(40):
        words = _prose(draw, draw.randrange(60))
        if k % 3 == 0:
            passage = items[k % 5][1].split()
            words[5:5] = passage[draw.randrange(3):][:draw.randrange(8, 15)]
        rows.append((k, " ".join(words).title().replace(" ", "-"), None, None))
    rows += [(50, None, None, None), (51, "", None, None)]
    windows = {}
    for item, text in items:
        words = decontamination_words(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    for part_bytes in (1 << 20, 200):
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        for r in decontamination.with_benchmark_hits(docs, benchmark, "found").collect():
            words, hit, found = decontamination_words(r.text), set(), set()
            for window, names in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= names
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def decontamination_words(text):
    return (text or "").lower().replace("-", " ").split()


def test_license_notices_are_found_where_they_stand(spark):
    apache = license_scan.NOTICES["Apache-2.0"][0]
    rows = [(1, f"some words. {apache}. the end", None, None), (2, f"{apache}\n{apache}", None, None),
            (3, "Licensed under CC BY-NC 4.0.", None, None), (4, "the version of the license", None, None),
            (5, None, None, None), (6, "under the sun " * 5_000 + apache.upper(), None, None)]
    found = {r.doc_id: [(n.license, n.start, n.end) for n in r.notices]
             for r in license_scan.with_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: [("Apache-2.0", 2, 10)], 2: [("Apache-2.0", 0, 8), ("Apache-2.0", 8, 16)],
                     3: [("CC-BY-NC-4.0", 0, 7)], 4: [], 5: [], 6: [("Apache-2.0", 15_000, 15_008)]}
    assert license_scan.align(b"a x b c".split(), b"a b y c".split()) == [(0, 0), (2, 1), (3, 3)]


# Headers as source files carry them, and how full license texts begin.
HEADERS = {
    "GPL-2.0": """ * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.""",
    "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL-2.1": """// This library is free software; you can redistribute it and/or modify it under
// the terms of the GNU Lesser General Public License as published by the Free Software Foundation;
// either version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright (C) 2007",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007",
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
    "ISC": """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:""",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated",
}


def test_headers_and_full_texts_are_recognised():
    search = license_scan.NoticeSearch(license_scan.NOTICES)
    for license, text in HEADERS.items():
        assert [n["license"] for n in search(f"int x; {text} and so on".encode())] == [license]
    together = "\n\nsome code\n\n".join(HEADERS.values())
    assert [n["license"] for n in search(together.encode())] == list(HEADERS)
    assert search(b"the terms of the license are at your option, provided that this software is free") == []


def test_damaged_notices_are_found_as_by_alignment_everywhere():
    draw, template = random.Random(8), license_scan.NOTICES["BSD"]
    search = license_scan.NoticeSearch({"BSD": template})
    words = [w.encode() for w in template.lower().replace(",", "").split()]
    for damage in range(9):
        for _ in range(20):
            text = [w for w in words]
            for _ in range(damage):
                k = draw.randrange(len(text))
                text[k:k + 1] = draw.choice([[], [b"other"], [text[k], b"other"]])
            text = [b"before"] * 30 + text + [b"after"] * 30
            slack = int(license_scan.SLACK * len(words)) + 1
            best = max(len(license_scan.align(text[max(0, k - slack):k + len(words) + slack], words)) for k in range(len(text)))
            found = search(b" ".join(text))
            assert bool(found) == (best >= license_scan.COVERAGE * len(words))


def test_lattice_sums_all_segmentations():
    lattice = lattice_lm.Lattice({"▁": 1, "▁a": 2, "a": 3, "ab": 4, "b": 5, "▁ab": 1})
    total = 16
    expected = sum(math.prod(w) / total ** len(w) for w in ([1, 3, 5], [1, 4], [2, 5], [1]))
    assert math.exp(lattice.log_probability(b"ab")) == pytest.approx(expected)
    counts = dict.fromkeys(lattice.logs, 0.0)
    lattice.add_expected(b"ab", 2.0, counts)
    assert counts["▁ab"] == pytest.approx(2 * (1 / total) / expected)


@needs_tokenizers
def test_text_scores_count_like_plain_python(spark):
    rows = [(1, "the cat the dog", None, None), (2, "The unseen cat", None, None), (3, None, None, None), (3, "", None, None)]
    held_out = F.col("doc_id") == 2
    found = {(r.id, r.n_tokens): r for r in lattice_lm.text_scores(
        spark.createDataFrame(rows, SCHEMA), f"{TOKENIZERS}/piece_bpe_32k.model", held_out).collect()}
    seen = found[2, 4]      # training: the 2, cat 1, dog 1, end 3
    assert (seen.n_known, seen.train_tokens) == (3, 7)
    assert seen.base_score == pytest.approx(sum(math.log10((c + 1) / (7 + 5)) for c in (2, 0, 1, 3)))
    assert all(r.score < 0 for r in found.values())


def test_repeated_words_cost_what_drawing_them_in_turn_costs():
    prior, text, seen, expected = {"a": 0.5, "b": 0.1, "c": 0.01}, "abcabaa", "", 0.0
    for word in text:
        expected += math.log((lattice_lm.BURST * prior[word] + seen.count(word)) / (lattice_lm.BURST + len(seen)))
        seen += word
    assert lattice_lm._section_score(np.log(list(prior.values())), np.array([4, 2, 1])) == pytest.approx(expected)


@needs_tokenizers
def test_text_scores_do_not_depend_on_blocks(spark):
    draw = random.Random(8)
    rows = [(k, " ".join(_prose(draw, draw.randrange(80))), None, None) for k in range(60)] + [(60, "long word " * 250_000, None, None)]
    def scores(parts):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        found = lattice_lm.text_scores(docs, f"{TOKENIZERS}/piece_bpe_32k.model", F.col("doc_id") % 5 == 2).collect()
        return {r.id: (r.n_tokens, r.n_known, pytest.approx(r.base_score), pytest.approx(r.score)) for r in found}
    whole = scores(1)
    assert whole[60][0] == 500_001 and len(whole) == 61
    assert scores(7) == {k: v[:2] + tuple(x.expected for x in v[2:]) for k, v in whole.items()}


@needs_tokenizers
def test_token_ids_equal_the_library(spark):
    path, draw = f"{TOKENIZERS}/word_bpe_49k.json", random.Random(4)
    letters = "abcdeinorstth's'llé ΣσςİıßñЖ中́ \n\t012<|…🙂"
    rows = [(k, "".join(draw.choices(letters, k=draw.randrange(60))), None, None) for k in range(300)]
    rows += [(400, None, None, None), (401, "a<|endoftext|>b", None, None), (402, "th" * 20_000, None, None)]
    library = Tokenizer.from_file(path)
    found = bpe.with_decoded_text(bpe.with_token_ids(spark.createDataFrame(rows, SCHEMA), path), path)
    for r in found.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_long_text_between_short_ones_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 60)
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    long = " ".join(f"w{k % 50}" for k in range(bpe.SHORT_TEXT // 2))
    texts = [" ".join(f"s{k}" for k in range(20)), long, "s3 s4"]
    library = Tokenizer.from_str(definition)
    for text, ids in zip(texts, bpe.SpeculativeBpe(definition).encode_all([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_words_beside_other_white_space_keep_their_own_ids():
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library, coder = Tokenizer.from_str(definition), bpe.SpeculativeBpe(definition)
    for k in range(60):     # made-up texts: one wide space stands alone, another one splits a word
        text = f"red{k} \u3000 green\u3000blue{k} white black{k}"
        coder.known.clear()
        ids, = coder.encode_all([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_row():
    draw = random.Random(6)
    lengths = [draw.randint(1, 50) for _ in range(400)]
    rows, rooms = packing.best_fit(lengths, 50), []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else 50
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    assert sorted(50 - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)
    assert sorted(k for row in rows for k in row) == list(range(400))


@needs_tokenizers
def test_packed_rows_hold_every_text(spark):
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    rows = [(k, "word and more " * k, None, None) for k in range(40)] + [(50, None, None, None)]
    pieces = {}
    for r in packing.packed_rows(spark.createDataFrame(rows, SCHEMA), ranks, row_tokens=64).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == 64
        for doc, start, a, b in zip(r.segment_ids, r.segment_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            pieces[doc, start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    words, end = packing.encoding(ranks)
    for doc, text, *_ in rows:
        ids = [i for key in sorted(pieces) if key[0] == doc for i in pieces[key]]
        assert ids[-1] == end and words.decode(ids[:-1]) == (text or "")
