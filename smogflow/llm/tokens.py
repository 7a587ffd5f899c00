"""Token ids of whole texts, from a word-level byte-pair vocabulary file.

White space separates the words such a vocabulary knows, so the ids of a text
are the ids of its words in a row.  Each worker process remembers the words it
has seen; a text then costs one look-up per word.
"""

from __future__ import annotations

import json
import os
import struct

import regex
import tiktoken
from tokenizers import Tokenizer

REMEMBERED_WORDS = 400_000

# Visible characters of Latin-1: normalising them only means lower case.
_LATIN = regex.compile(r"[!-~¡-¬®-ÿ]+")
_END = b"\x00"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokens(dict):
    """Maps a word (UTF-8 bytes without white space) to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"]
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = [token["content"] for token in spec["added_tokens"]]
        byte_of = _byte_characters()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in self._special:
                ended = token.endswith(suffix)
                plain = bytes(byte_of[c] for c in (token.removesuffix(suffix) if ended else token))
                ranks[plain + _END if ended else plain] = rank
        # The same merges, with a zero byte as the end of a word.
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and max(text) <= "ÿ":
            ids = self._fast.encode_ordinary(text.lower() + "\x00")
        elif _LATIN.fullmatch(text) and not any(s in text for s in self._special):
            pieces = self._pieces.findall(text.lower())
            ids = self._fast.encode_ordinary("\x00".join(pieces) + "\x00") if pieces else []
        else:
            ids = self._whole.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


_loaded: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The vocabulary at ``path``, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
