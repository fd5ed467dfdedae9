"""Byte-pair encoding of texts fragment by fragment, and decoding.

No token reaches over white space. A text can therefore be cut there, each
fragment encoded on its own and the ids put in a row. Few fragments are new to
a worker, and few words of those; the ids of the others are remembered.

Defined results for odd input: null and empty texts have no ids and decode to
the empty text; strings of special tokens in a text become those tokens;
repeated rows get equal results.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers.models import BPE

from formwarden.llm.remembered import Remembered

#: What the word tokenizer splits normalized text into; blanks between words are dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Fragments whose ids a worker keeps at a time, and as many words.
KEPT = 400_000
#: Characters of the longest fragment or word that is kept: scripts without blanks have very long ones, which rarely recur.
LONGEST_KEPT = 40
#: Marks that often follow a word, and are words of their own.
MARKS = ".,;:!?"
#: White space to Python, but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class FragmentEncoder:
    """Encodes with a lower-casing tokenizer whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            document = json.load(file)
        vocabulary = document["model"]["vocab"]
        suffix = document["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in document["model"]["merges"]]
        self.model = BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=suffix, cache_capacity=0)
        self.special = {t["content"]: t["id"] for t in document["added_tokens"]}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        ids = vocabulary | self.special
        self.tokens = [""] * (1 + max(ids.values()))
        for token, i in ids.items():
            self.tokens[i] = token
        self.packed = [struct.pack("<I", i) for i in range(len(self.tokens))]
        self.letters = byte_letters()
        self.words = Remembered(self._encode_word, KEPT, LONGEST_KEPT)
        self.fragments = Remembered(self._encode_fragment, KEPT, LONGEST_KEPT)

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isalpha()):  # these letters stand for themselves
            word = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(word)])

    def _encode_fragment(self, text: str) -> bytes:
        # Letter by letter, as the tokenizer does: no other form of sigma at the end of a word.
        normal = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        if normal.isalpha():
            return self.words[normal]
        if normal[:-1].isalpha() and normal[-1] in MARKS:
            return self.words[normal[:-1]] + self.words[normal[-1]]
        return b"".join(map(self.words.__getitem__, WORD.findall(normal)))

    def _encode_plain(self, text: str) -> bytes:
        if any(separator in text for separator in SEPARATORS):
            return self._encode_fragment(text)
        return b"".join(map(self.fragments.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        out, at, text = [], 0, text or ""
        for found in self.split_special.finditer(text):
            out += self._encode_plain(text[at : found.start()]), self.packed[self.special[found[0]]]
            at = found.end()
        return b"".join([*out, self._encode_plain(text[at:] if at else text)])

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with blanks between them, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def worker_encoder(path: str) -> FragmentEncoder:
    """The encoder of this worker process, which its tasks use one after the other."""
    return _encoder(path, os.stat(path).st_mtime_ns)


@functools.lru_cache(maxsize=1)
def _encoder(path: str, _changed: int) -> FragmentEncoder:
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document.

    tokenizer: path of its file, which every worker opens. keep_ids adds `ids`.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch["text"]]
            out = {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids],
            }
            yield pd.DataFrame(out | ({"ids": [np.frombuffer(x, "<u4").astype(int).tolist() for x in ids]} if keep_ids else {}))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(of, schema + (", ids array<bigint>" if keep_ids else ""))
