"""Token ids of whole texts, each distinct word encoded once.

For vocabularies of the ``tokenizers`` library that put texts in lower case,
drop white space and split them by a pattern.  No token then reaches over white
space, so the ids of a text are those of its words, and the ids of a word in
Latin letters are those of the pieces that the vocabulary's pattern cuts it
into.  Any other word is handed to the library whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
from array import array

from tokenizers import Tokenizer, pre_tokenizers

#: Words, and pieces of words, that a task remembers before it starts anew: under 200 MB in all.
REMEMBERED = 400_000

#: Characters that lower case and composition change one by one, if at all, and white space.
_PLAIN = re.compile("[\t-\r -~À-ÿ]*").fullmatch


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    """One vocabulary for each Python process, which serves many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class _Known(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of what was asked for before."""

    def __init__(self, encode):
        self._new = encode

    def __missing__(self, key) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[key] = self._new(key)
        return ids


class TextIds:
    """Ids of texts as little-endian unsigned 32-bit bytes; one object serves one task."""

    def __init__(self, path: str):
        self._tokenizer = _tokenizer(path)
        rules = json.loads(self._tokenizer.to_str())
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # What the classes hold among plain characters in lower case.
        pattern = pattern.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
        self._split = re.compile(pattern).findall
        self._special = [token["content"] for token in rules["added_tokens"]]
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._visible = {c: visible.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._pieces = _Known(self._encode_piece)
        self._plain = _Known(self._encode_plain)
        self._words = _Known(self._encode_word)

    def _encode_piece(self, piece: str) -> bytes:
        found = self._tokenizer.model.tokenize(piece if piece.isascii() else piece.translate(self._visible))
        return _as_bytes([token.id for token in found])

    def _encode_plain(self, word: str) -> bytes:
        return b"".join([self._pieces[piece] for piece in self._split(word)])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            return self._plain[text.lower()]
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _is_plain(self, text: str) -> bool:
        return bool(_PLAIN(text)) and not any(token in text for token in self._special)

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        decoded = text.decode()
        if self._is_plain(decoded):
            return b"".join(map(self._plain.__getitem__, decoded.lower().split()))
        return b"".join(map(self._words.__getitem__, text.split()))


def _as_bytes(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()
