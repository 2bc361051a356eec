"""Byte-pair encoding of whole texts, word by word.

This is for tokenizers that lower-case, drop white space and mark word ends:
there a text's ids are those of its words in order, and a word met before needs
no second encoding.  Ids are bytes throughout: little-endian unsigned 32-bit
integers, one after the other.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"

# Encoded words that one Python worker remembers: about 100 MB.
REMEMBERED = 400_000

# Letters and marks of Latin scripts.  Words of these only are lower-cased and
# cut alike by every Unicode version; the tokenizers library takes the others.
_LATIN = regex.compile("[\x21-\x7e\xa1-\u024f\n]*")
_SPECIAL = "<|"
_WORD_END = "</w>"


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file; without a path, of :data:`VOCABULARY_FILE`
    in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_text(encoding="utf-8")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, characters from 256 on for
    the remaining bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts, each distinct word once while it is remembered.

    Merging is done by tiktoken, which is several times as fast per word, with
    the merges of the given tokenizer: a space, which no word holds, stands
    for the word end.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        parts = json.loads(definition)
        self._pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters, vocabulary = byte_of_character(), parts["model"]["vocab"]
        tokens = [*characters, *(c + _WORD_END for c in characters), *map("".join, parts["model"]["merges"])]
        ranks = {}
        for rank, token in enumerate(tokens):
            stem = token.removesuffix(_WORD_END)
            ranks[bytes(characters[c] for c in stem) + b" " * (stem != token)] = rank
        self._merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._id_of_rank = np.array([vocabulary[t] for t in tokens], "<u4")
        self._line_end = ranks[b"\n "]
        self._ids: dict[bytes, bytes] = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word; words hold no ASCII white space."""
        if not words:
            return []
        text = b"\n".join(words).decode()
        if _SPECIAL not in text and _LATIN.fullmatch(text):
            return self._encode_lines(text)
        own = text.split("\n")
        plain = [_SPECIAL not in w and _LATIN.fullmatch(w) is not None for w in own]
        merged = iter(self._encode_lines("\n".join(w for w, p in zip(own, plain) if p)))
        others = iter(self._library.encode_batch(
            [w for w, p in zip(own, plain) if not p], add_special_tokens=False))
        return [next(merged) if p else np.array(next(others).ids, "<u4").tobytes() for p in plain]

    def _encode_lines(self, text: str) -> list[bytes]:
        """Ids of each line of ``text``."""
        pieces = [w if w.isalpha() else " ".join(self._pieces.findall(w)) for w in text.lower().split("\n")]
        ranks = np.array(self._merges.encode_ordinary(" \n ".join(pieces) + " "), np.int64)
        ends = np.flatnonzero(ranks == self._line_end)
        ids = self._id_of_rank[ranks].tobytes()
        return [ids[4 * s:4 * e] for s, e in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ranks)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        cut = [(text or "").encode().split() for text in texts]
        distinct = set().union(*cut)
        new = list(distinct.difference(self._ids))
        if len(self._ids) + len(new) > REMEMBERED:
            self._ids.clear()
            new = list(distinct)
        self._ids.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self._ids.__getitem__, words)) for words in cut]
