"""BPE encoding by speculation and verification, and decoding.

Merging pairs one by one is slow, and mostly unnecessary: taking the longest
known token at each position often gives the same result.  Those tokens are
right exactly if every two neighbours would also come out of merging their own
joined text, which is checked for all new words of many texts at once against
what is known about each pair.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from hashlib import sha256
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE, WordPiece

from tidemark.llm.common import read_table, with_text_result, word_blocks

REMEMBERED = 700_000    # white-space separated words whose ids a task keeps at hand
SHORT_TEXT = 1 << 16    # bytes
LONGEST_GUESS = 100     # letters; longer words are merged exactly at once
_END, _NONE = "\ue000", "\ue001"    # stand for a word's end and for no token; no word has them


class SpeculativeBpe:
    """Encodes and decodes like the tokenizers library does with the same
    definition, given as the text of its JSON file.

    It serves BPE models whose words never span ASCII white space.
    """

    def __init__(self, definition: str):
        library, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t.encode() for t, i in self.ids.items()}
        self.special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(self.tokens) + 2            # the last value stands for "no token"
        # Longest match from the left; a word with a letter that is no token, or
        # with more letters than LONGEST_GUESS, comes back as "no token".
        marked = {(t.removesuffix(self.end) + _END if self.end and t.endswith(self.end) else t): i for t, i in self.ids.items()}
        self.greedy = Tokenizer(WordPiece(marked | {_NONE: self.size - 1}, unk_token=_NONE, continuing_subword_prefix="",
                                          max_input_chars_per_word=LONGEST_GUESS))
        self.exact = Tokenizer(library.model)
        # The same merges within a word, where no letter is the last.
        prefix = {k: model[k] for k in ["continuing_subword_prefix"] if model[k]}
        self.inside = Tokenizer(BPE(self.ids, [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]], **prefix))
        self.fits: dict[int, bool] = {}             # left * size + right -> they stay apart
        self.known: dict[bytes, bytes] = {}         # ids of chunks and of words, as encode() gives them
        self.words: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The token ids as little-endian unsigned 32-bit numbers."""
        out = []
        for block in word_blocks(text):
            new = set(block).difference(self.known)
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                self.words.clear()
                new = set(block)
            if new:
                self._learn(new)
            out.append(b"".join(map(self.known.__getitem__, block)))
        return b"".join(out)

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """`encode` for several texts, which meets the new words of all short
        ones together."""
        new = set(b" ".join([t for t in texts if len(t) < SHORT_TEXT]).split()).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            return [self.encode(t) for t in texts]
        if new:
            self._learn(new)
        get = self.known.__getitem__
        # Short texts first: a long one may make room for its words by forgetting theirs.
        short = [b"".join(map(get, t.split())) if len(t) < SHORT_TEXT else None for t in texts]
        return [self.encode(t) if ids is None else ids for t, ids in zip(texts, short, strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text that the library gives for a definition without decoder:
        the tokens with blanks between them."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()

    def _learn(self, chunks: Iterable[bytes]) -> None:
        """Finds the ids of new chunks, all their words together."""
        chunks = list(chunks)
        words, counts = self._split([c.decode() for c in chunks])
        encoded = self.words
        new = [w for w in {*words}.difference(encoded) if isinstance(w, str)]
        encoded.update(zip(new, self._encode_words(new), strict=True))
        ids = iter([encoded.get(w, w) for w in words])
        for chunk, n in zip(chunks, counts, strict=True):
            self.known[chunk] = next(ids) if n == 1 else b"".join(islice(ids, n))

    def _split(self, chunks: list[str]) -> tuple[list[str | bytes], list[int]]:
        """The words of all chunks and their number in each chunk.

        Chunks are normalised and split in one call.  Where one of them holds a
        special token or other white space, halving finds it.
        """
        joined = " ".join(chunks)
        plain = joined.split() == chunks and not any(s in joined for s in self.special)
        if plain and self.normalizer:
            joined = self.normalizer.normalize_str(joined)
        ends = np.cumsum([len(c) + 1 for c in joined.split(" ")])
        if plain and len(ends) == len(chunks):
            found = self.splitter.pre_tokenize_str(joined)
            owner = np.searchsorted(ends, [start for _, (start, _) in found], "right")
            return [w for w, _ in found], np.bincount(owner, minlength=len(chunks)).tolist()
        if len(chunks) == 1:
            words = self._words(chunks[0])
            return words, [len(words)]
        half = len(chunks) // 2
        (words, counts), (more, further) = self._split(chunks[:half]), self._split(chunks[half:])
        return words + more, counts + further

    def _words(self, chunk: str) -> list[str | bytes]:
        """The chunk's words as the library splits them, and the ids of
        special tokens whose text stands in it."""
        for text, i in self.special.items():
            before, found, after = chunk.partition(text)
            if found:
                return [*self._words(before), i.to_bytes(4, "little"), *self._words(after)]
        if self.normalizer:
            chunk = self.normalizer.normalize_str(chunk)
        return [w for w, _ in self.splitter.pre_tokenize_str(chunk)] if chunk else []

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words: guessed all at once, every two neighbours checked,
        and merged exactly where two don't fit."""
        if not words:
            return []
        mark, none = _END if self.end else "", self.size - 1
        ids, owner = _ids_of(self.greedy, [w + mark for w in words])
        after = np.where(owner[:-1] == owner[1:], ids[1:], none)        # each word's end is a pair with "no token"
        pairs, places = np.unique(ids * self.size + np.r_[after, none], return_inverse=True)
        pairs = pairs.tolist()
        self._check([p for p in pairs if p not in self.fits])
        wrong = np.array([not self.fits[p] for p in pairs], bool)
        failed = np.unique(owner[wrong[places]])
        out = _per_word(ids, owner, len(words))
        merged = _ids_of(self.exact, [words[k] for k in failed.tolist()]) if len(failed) else (ids[:0], owner[:0])
        for k, exact in zip(failed.tolist(), _per_word(*merged, len(failed)), strict=True):
            out[k] = exact
        return out

    def _check(self, pairs: list[int]) -> None:
        """Finds whether merging the joined text of two tokens gives just them."""
        none, end = self.size - 1, self.end
        inside, last = [], []
        for pair in pairs:
            left, right = divmod(pair, self.size)
            if left == none:                    # a word without a guess
                self.fits[pair] = False
                continue
            tokens = [left] if right == none else [left, right]
            text = b"".join(self.tokens[i] for i in tokens).decode()
            ends = right == none or bool(end) and text.endswith(end)
            (last if ends else inside).append((pair, text.removesuffix(end), np.array(tokens, "<u4").tobytes()))
        for tokenizer, found in ((self.inside, inside), (self.exact, last)):
            if found:
                merged = _per_word(*_ids_of(tokenizer, [text for _, text, _ in found]), len(found))
                self.fits.update((pair, ids == tokens) for (pair, _, tokens), ids in zip(found, merged, strict=True))


def _ids_of(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, and the word that each belongs to."""
    found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.int64), np.array(found.word_ids, np.int64)


def _per_word(ids: np.ndarray, owner: np.ndarray, words: int) -> list[bytes]:
    data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(owner, minlength=words))
    return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]


def _definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, tokenizer: str, name: str = "token_ids",
                   text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of each whole text, as little-endian unsigned
    32-bit numbers in a binary column; no special tokens are added.

    ``tokenizer`` is the driver's path of a BPE definition of the tokenizers
    library.
    Null and empty texts have no ids; repeated rows and other columns stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))
    return with_text_result(docs, name, lambda: SpeculativeBpe(sent.value).encode_all, "binary",
                            pa.binary(), text_col, keep_text, together=True)


def with_decoded_text(docs: DataFrame, tokenizer: str, name: str = "decoded",
                      ids_col: str = "token_ids", keep_ids: bool = True) -> DataFrame:
    """``docs`` with the text that the ids of `with_token_ids` stand for."""
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))
    return with_text_result(docs, name, lambda: SpeculativeBpe(sent.value).decode, "string",
                            pa.string(), ids_col, keep_ids)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's doc_id, n_tokens, token_ids, ids_sha256 and, for what the
    ids decode to, decoded_sha256.  Both ways take one pass over the texts."""
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def make():
        coder = SpeculativeBpe(sent.value)
        return lambda texts: [{"token_ids": ids, "decoded_sha256": sha256(coder.decode(ids).encode()).hexdigest()}
                              for ids in coder.encode_all(texts)]

    fields = pa.struct([("token_ids", pa.binary()), ("decoded_sha256", pa.string())])
    coded = with_text_result(docs.select("doc_id", "text"), "coded", make, "struct<token_ids binary, decoded_sha256 string>",
                             fields, keep_text=False, together=True).select("doc_id", "coded.*")
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")


def bpe_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the
    lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, root, "documents")
    return encode_and_decode(docs, tokenizer or default_tokenizer()).drop("token_ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
