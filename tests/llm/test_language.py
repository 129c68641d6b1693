"""Language identification: codewords, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import language_id as L


@pytest.mark.parametrize("languages,apart", [(2, 1), (3, 2), (4, 4), (6, 16), (7, 5), (40, 12)])
def test_codewords_differ_in_many_bits(languages, apart):
    code = L.codewords(languages)
    assert len(code) == languages and (abs(code.sum(0)) < languages).all()
    assert min((code[i] != code[j]).sum() for i in range(languages) for j in range(i)) >= apart


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = L.language_job(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in found if r["held_out"]]
    assert len(found) == docs.count() and 100 < len(held_out) < 300
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def _texts(letters: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)       # made-up languages that differ in their letters
    return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(n)]


def test_many_languages_and_odd_texts(spark):
    alphabets = {f"l{k}": "".join(random.Random(k).sample("abcdefghijklmnopqrstuvwxyzäöüéñ", 8)) for k in range(9)}
    rows = [(t, lang, 1) for lang, letters in alphabets.items() for t in _texts(letters, 20, 1)]
    rows += [(None, "l0", 1), ("", "l1", 1), ("only this", None, 1)]
    model = L.train(spark.createDataFrame(rows, "text string, lang string, score int"))
    assert list(model.languages) == sorted(alphabets)
    asked = [(t, lang, 1) for lang, letters in alphabets.items() for t in _texts(letters, 5, 2)]
    asked += [(None, "und", 1), ("", "und", 1), ("12 + 3 = 15!", "und", 1)] * 2
    asked += [((_texts(alphabets["l3"], 1, 3)[0] + " ") * 20_000, "l3", 1)]      # several megabytes
    found = L.with_language(spark.createDataFrame(asked, "text string, lang string, score int"), model).collect()
    assert len(found) == len(asked) and all(r["lang"] == r["language"]["lang_pred"] for r in found)
    assert all(r["language"]["ambiguous"] and r["language"]["score"] == 0 for r in found if r["lang"] == "und")


def test_mixed_text_is_ambiguous(spark):
    one, two = _texts("abcdef", 20, 1), _texts("uvwxyz", 20, 1)
    model = L.train(spark.createDataFrame([(t, "a") for t in one] + [(t, "u") for t in two], "text string, lang string"))
    mixed = [(one[0] + " " + two[0],), (one[0],)]
    found = L.with_language(spark.createDataFrame(mixed, "text string"), model).collect()
    assert not found[1]["language"]["ambiguous"] and found[1]["language"]["score"] > found[0]["language"]["score"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    for model in (L.train(docs), L.train(docs.limit(0))):
        assert L.with_language(docs, model).first()["language"]["lang_pred"] == "und"
    one = L.train(spark.createDataFrame([("some text", "en")], "text string, lang string"))
    assert L.with_language(docs, one).first()["language"]["lang_pred"] == "en"
