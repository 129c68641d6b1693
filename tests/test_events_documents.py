"""Shared event table, documents, embeddings and file formats."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
import regex

from tidemark.plans import documents as d
from tidemark.plans import events as e
from tidemark.plans import orders as o
from tests.compare import assert_same, normalise

CASES = [
    (e.latest_view_before_purchase_job, e.LATEST_VIEW_BEFORE_PURCHASE_SQL),
    (e.events_props_k_stats_job, e.EVENTS_PROPS_K_STATS_SQL),
    (e.user_sessions_events_job, e.USER_SESSIONS_EVENTS_SQL),
    (d.embedding_norms_job, d.EMBEDDING_NORMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), sql, root)


def _documents(root):
    return duckdb.sql(f"SELECT doc_id, text, lang, n_chars FROM '{root}/documents.parquet'"
                      ).fetchall()


WORD = regex.compile(r"[\p{L}\p{Nd}]+")
SPACE = regex.compile(r"\p{White_Space}+")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_text_jobs_match_plain_python(spark, request, scale):
    root = request.getfixturevalue(scale)
    docs = _documents(root)
    n, n_docs = Counter(), Counter()
    stats, chunks = [], []
    for doc_id, text, lang, stored in docs:
        if text is None:
            stats.append((doc_id, None, None, None, None, None))
            continue
        ws = WORD.findall(text.lower())
        for w in ws:
            n[(lang, w)] += 1
        for w in set(ws):
            n_docs[(lang, w)] += 1
        pieces = text.split("\n")
        lines = 0 if text == "" else len(pieces) - (1 if text.endswith("\n") else 0)
        stats.append((doc_id, len(text), len(ws), len(set(ws)), lines, len(text) == stored))
        toks = [t for t in SPACE.split(text) if t]
        for i in range(0, len(toks), 200):
            chunks.append((doc_id, i // 200, len(toks[i:i + 200]), " ".join(toks[i:i + 200])))
    got = normalise([tuple(r) for r in d.word_counts_by_lang_job(spark, root).collect()])
    assert got == normalise([(k[0], k[1], v, n_docs[k]) for k, v in n.items()])
    got = normalise([tuple(r) for r in d.document_text_stats_job(spark, root).collect()])
    assert got == normalise(stats)
    got = normalise([tuple(r) for r in d.document_chunks_job(spark, root).collect()])
    assert got == normalise(chunks)


def test_format_roundtrip_is_lossless(spark, sf0001, scratch_dir):
    from tidemark.sources.tables import read_table
    orders = read_table(spark, sf0001, "orders")
    out = {r.format: r for r in o.table_format_roundtrip(spark, orders, scratch_dir).collect()}
    n = orders.count()
    n_status = orders.select("o_orderstatus").distinct().count()
    assert set(out) == {"parquet", "orc", "csv", "json"}
    for r in out.values():
        assert (r.n_rows, r.n_mismatched, r.n_partitions) == (n, 0, n_status), r


def test_format_roundtrip_odd_rows(spark, odd, scratch_dir):
    from tidemark.sources.tables import read_table
    orders = read_table(spark, odd, "orders")
    out = o.table_format_roundtrip(spark, orders, scratch_dir).collect()
    assert all(r.n_rows == orders.count() for r in out)
    assert {r.format: r.n_mismatched for r in out}["parquet"] == 0
