"""Exact and near deduplication against brute force over small made-up texts."""

import itertools
import random
import re

import xxhash

from tidemark.llm import exact_dedup, simhash
from tidemark.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, text_key string, kept boolean"
ROWS = [(3, "a b\tc", "x", True), (1, "ab c", None, None), (2, " a b c ", "y", False), (5, None, "", None),
        (4, "", None, True), (6, "   ", None, None), (None, "abc", None, None), (7, "other", None, None),
        (7, "other", None, None), (8, "long " * 40_000, "z", None), (9, "long" * 40_000, "z", None)]


def test_longest_of_equal_texts_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.text_groups(docs).collect()
    groups = {}
    for doc_id, text, *_ in ROWS:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    assert len(found) == len(ROWS) and sum(r.kept for r in found) == len(groups)
    expected = {}
    for group in groups.values():
        for _, missing, doc_id in group:
            expected[None if missing else doc_id] = (min(group)[2], len(group))
    assert {r.id: (r.keep_id, r.group_size) for r in found} == expected


def test_colliding_identifiers_are_replaced(spark):
    texts = [(i, f"text {i}") for i in range(300)]
    found = exact_dedup.text_groups(spark.createDataFrame(texts, "doc_id bigint, text string"), id_bytes=2)
    assert {r.group_size for r in found.collect()} == {1}


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for drop in (exact_dedup.drop_equal_texts, simhash.drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns
        assert sum(r.doc_id == 7 for r in left.collect()) == 1
        assert drop(docs.limit(0)).count() == 0
    assert {r.doc_id for r in exact_dedup.drop_equal_texts(docs).collect()} == {2, 6, 7, 8}


def test_unrelated_texts_stay_when_ids_repeat_or_are_missing(spark):
    texts = ["the tide comes in at noon today", "seven grey boats left the harbour", "bread needs flour water and salt",
             "a letter arrived from the north"]
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (None, texts[0]), (5, texts[2])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in left) == sorted(texts)
    assert {r.text: r.doc_id for r in left} == dict(zip(texts, (None, None, 4, 4)))


def test_chunks_follow_content():
    data = random.Random(1).randbytes(50_000)
    ends = exact_dedup.chunk_ends(data)
    moved = exact_dedup.chunk_ends(b"12345" + data)
    assert ends[-1] == len(data) and len(ends) > 20
    assert {e + 5 for e in ends[1:]} <= set(moved)
    assert max(b - a for a, b in itertools.pairwise([0, *exact_dedup.chunk_ends(b"a" * 70_000)])) <= exact_dedup.MAX_CHUNK


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One", "one two", "A b C d e a b c", "x " * 5_000):
        words = text.lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected


def _roots(values, linked):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    draw = random.Random(5)
    values = set()
    for _ in range(12):     # clusters, chains and strangers
        value = draw.getrandbits(64)
        for _ in range(12):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value - (1 << 64) if value >> 63 else value)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for paired_up_to in (1_000, 2):     # in pairs, and mostly through neighbours
        links = simhash.near_links(prints, paired_up_to=paired_up_to)
        found = {r.node: r.root for r in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in values} == _roots(values, near)


def test_components_of_paths_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
    assert len(found) == 101
