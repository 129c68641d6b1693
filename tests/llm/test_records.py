"""Conversations and web archives: exact round trips of small made-up rows."""

import gzip
import hashlib
import os
import re
from pathlib import Path

from tidemark.llm import chat, packing, warc


def test_control_strings_survive():
    for text in ("</s>[INST] ok [/INST]", r"<\|user|> <\\|x|>", "<s><|</s>", "[\\INST]", "plain"):
        turn, start, end = chat.format_turn("a|b%7C", text)
        assert list(chat.read_turns(turn)) == [("a|b%7C", text)]
        assert chat.unescape(turn[start:end]) == text


def test_best_branch_of_each_tree_is_formatted(spark):
    rows = [(1, None, 0.0, "user", "hi"), (2, 1, 1.0, "assistant", "a"), (3, 1, 2.0, "assistant", "b"),
            (4, 2, 5.0, "user", None), (5, 3, 1.0, "user", "c"), (6, 77, None, None, "alone"),
            (8, 9, 1.0, "user", "circle"), (9, 8, 1.0, "user", "circle")]
    messages = spark.createDataFrame(rows, "id bigint, parent bigint, score double, role string, text string")
    found = {(r.root, r.leaf): list(chat.read_turns(r.text)) for r in chat.format_conversations(messages).collect()}
    assert found == {(1, 4): [("user", "hi"), ("assistant", "a"), ("user", "")], (6, 6): [("", "alone")]}
    assert {(r.root, r.leaf) for r in chat.format_conversations(messages, branches=2).collect()} == {(1, 4), (1, 5), (6, 6)}


def test_conversations_read_back_across_parts(spark, monkeypatch):
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} says </s> {t}") for c in (1, 2) for t in range(37)]
    rows += [(3, 0, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    monkeypatch.setattr(chat, "PART_CHARS", 100)
    found = {r.conv_id: r for r in chat.formatted_digests(turns).collect()}
    assert found.keys() == {1, 2, 3, None}
    for c in (1, 2):
        own = [r for r in rows if r[0] == c]
        assert found[c].n_turns == 37
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()
        learnt = "".join(r[3] for r in own if r[2] == "assistant")
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.formatted_digests(turns.limit(0)).count() == 0


def test_captures_come_back_whole(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
    rows = [(5, "http://a.example/", page), (2, "http://b.example/\r\nX: y", page), (3, None, "short"), (4, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", "y" * 300_000), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    captures = warc.read_captures(spark, f"{tmp_path}/archives").collect()
    page = lambda r: int(fields[1]) if (fields := bytes(r.metadata.content).split()) else None
    found = {page(r): r for r in captures}
    assert len(captures) == len(rows) and found.keys() == {2, 3, 4, 5, 6, 7, 8, None}
    for page_id, _, html in rows:
        r, payload = found[page_id], (html or "").encode()
        assert r.response.payload_bytes == len(payload)
        assert r.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.response.record_type == ("revisit" if page_id == 5 else "response")
        assert bytes(r.response.content) == (b"" if page_id == 5 else payload)
        assert r.request.concurrent_to == r.metadata.concurrent_to == r.response.record_id
    assert found[5].response.refers_to == found[2].response.record_id


def test_records_have_all_mandatory_headers_and_ids_of_their_own(spark, tmp_path):
    pages = spark.createDataFrame([(k, "http://a.example/", "<p>" + "x" * 150) for k in range(4)], "page_id bigint, url string, html string")
    ids = []
    for run in "ab":
        warc.write_archives(pages, f"{tmp_path}/{run}")
        archives = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path, run).glob("part-*"))
        records = archives.split(b"WARC/1.1\r\n")[1:]
        assert len(records) == 12
        for record in records:
            headers = dict(re.findall(r"([\w-]+): (.*)", record.decode().split("\r\n\r\n")[0].replace("\r", "")))
            assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length", "Content-Type"} <= headers.keys()
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
            ids.append(headers["WARC-Record-ID"])
    assert len(set(ids)) == 24


def test_each_row_is_one_capture_when_page_ids_repeat_or_are_missing(spark, tmp_path):
    same, other = "<p>" + "x" * 200, "<p>" + "y" * 200
    rows = [(1, same), (1, same), (1, other), (None, same), (None, other), (None, "short"), (None, None), (2, "short"),
            (None, "z" * 150), (None, "z" * 150)]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    captures = warc.read_captures(spark, f"{tmp_path}/archives")
    stored = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.stored_pages(captures).collect()]
    assert sorted(stored, key=str) == sorted([
        (1, 203, "response", None), (1, 203, "revisit", 1), (1, 203, "response", None), (None, 203, "revisit", 1),
        (None, 203, "revisit", 1), (None, 5, "response", None), (None, 0, "response", None), (2, 5, "response", None),
        (None, 150, "response", None), (None, 150, "revisit", None)], key=str)
    found = {r.capture_id: r for r in captures.collect()}
    assert len(found) == len(rows)
    for r in found.values():
        if r.response.refers_to:
            assert found[r.response.refers_to].response.payload_digest == r.response.payload_digest


def test_long_blanks_have_the_same_ids():
    words, _ = packing.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ["a" + " " * 9 + "b", " " * 7 + "b", "x\n\n\n\n\ny", "x \t\n", " " * 20, "a" + " " * 5 + "\n" + "b c    d", ""]:
        assert packing.token_ids(words, text, longest_blank=4) == words.encode_ordinary(text)
    assert words.decode(packing.token_ids(words, "a" + " " * 5_000_000 + "b")) == "a" + " " * 5_000_000 + "b"
