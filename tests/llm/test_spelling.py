"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling as S


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def every_pair(texts, min_letters=5, min_count=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up(seed: int, letters: str, size: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)]
    return [" ".join(rng.choices(words, [1 / (k + 1) for k in range(size)], k=300)) for _ in range(40)]


ODD = [None, "", "  ", "Éclair, ÉCLAIR; éclair éclair×éclair Strasse Straße STRASSE strasse", "日本 naïve naive naïve naive naive naïve",
       "abcde " * 40 + "abcdx " * 20 + "abcyx " * 10 + "abzyx " * 5, "abcde1abcdef-abcdef_abcdef"]


@pytest.mark.parametrize("letters,size", [("ab", 400), ("abcdeé", 900)])
def test_equals_comparing_every_two_words(spark, letters, size):
    texts = made_up(size, letters, size) + ODD * 2
    rows = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    found = [tuple(r) for r in S.spelling_variants(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == every_pair(texts)


def test_common_halves_are_dealt_over_blocks(spark):
    texts = made_up(7, "ab", 500)
    words = S.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    few = {tuple(r) for r in S.near_words(words, block_words=5).collect()}
    assert few and few == {tuple(r) for r in S.near_words(words).collect()}


def test_very_long_words(spark):
    long = "ab" * 30_000        # made up
    texts = [" ".join([long] * 3 + [long[:40_000] + "c" + long[40_000:]] * 8)]
    found = S.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {(len(r["word"]), r["form"] and len(r["form"]), r["n_near"]) for r in found} == {(60_000, 60_001, 1), (60_001, None, 1)}


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert S.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
