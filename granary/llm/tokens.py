"""Encode text columns with a tokenizer file of the ``tokenizers`` library.

Two common kinds of byte-pair encoding are applied by ``tiktoken``, which merges several
times as fast and gives the same ids: plain byte-level ones, and those that lower-case a
text, drop its white space and mark the ends of words. Other tokenizers, and the few texts
in which a character would be treated differently, are left to the library itself.

The strings of special tokens are ordinary text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np


class Encoder:
    """Texts to ids, as little-endian unsigned 32-bit integers, by the library."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, text: str | None) -> bytes:
        return np.array(self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def _merger(vocabulary: dict[str, int], pieces: str, word_end: str = "", marker: bytes = b""):
    """A ``tiktoken`` encoding whose ids are in the order of its merges; a word's end is written as ``marker``."""
    import tiktoken

    # Bytes that don't print are written as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    values = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, rank in vocabulary.items():
        ends = bool(word_end) and token.endswith(word_end)
        ranks[bytes(values[c] for c in (token.removesuffix(word_end) if ends else token)) + (marker if ends else b"")] = rank
    return tiktoken.Encoding("merges", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


class ByteEncoder:
    """Texts to ids by a byte-level BPE."""

    #: How it parts a text.
    PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, vocabulary: dict[str, int], size: int):
        self._encoding = _merger(vocabulary, self.PIECES)
        self.vocabulary = size

    def encode(self, text: str | None) -> bytes:
        return np.array(self._encoding.encode_ordinary(text or ""), "<u4").tobytes()


#: Marks the end of a word while it is merged.
_END = "\x01"
_ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


#: White space that the pattern above and the tokenizer file treat alike.
_SPACES = set(" \t\n\r")


def _read_alike(character: str) -> bool:
    """Whether Python and the library class and lower-case a character alike.

    They may not for numbers that aren't digits, rarer white space, characters that only one
    of them knows, and the letter sigma.
    """
    if character in _SPACES:
        return True
    return character != "Σ" and character.isprintable() and unicodedata.category(character) not in ("Nl", "No", "Zs")


class WordEncoder:
    """Texts to ids by a BPE of lower-cased words whose tokens tell where a word ends."""

    NORMALIZER = ["NFC", "Replace", "Lowercase"]
    PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, definition: str, vocabulary: dict[str, int], word_end: str):
        self._encoding = _merger(vocabulary, f"[^{_END}]*{_END}", word_end, _END.encode())
        self._library = Encoder(definition)
        self.vocabulary = self._library.vocabulary
        self._alike: set[str] = set()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        unseen = set(text) - self._alike
        self._alike.update(filter(_read_alike, unseen))
        if not unseen <= self._alike:
            return self._library.encode(text)
        if text.isascii():
            words = _ASCII_WORD.findall(text.lower())
        else:
            words = _WORD.findall(unicodedata.normalize("NFC", text).lower())
        words.append("")
        return np.array(self._encoding.encode_ordinary(_END.join(words)), "<u4").tobytes()


@cache
def encoder(definition: str) -> Encoder | ByteEncoder | WordEncoder:
    """This process's encoder for a tokenizer definition (the content of its JSON file)."""
    parts = json.loads(definition)
    model, special = parts["model"], {t["content"] for t in parts["added_tokens"]}
    normalizer, cutter = parts["normalizer"], parts["pre_tokenizer"]
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    word_end = model.get("end_of_word_suffix")
    if sorted(vocabulary, key=vocabulary.get)[512 if word_end else 256 :] != merges:
        return Encoder(definition)
    if not word_end and normalizer is None and cutter == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        return ByteEncoder(vocabulary, len(model["vocab"].keys() | special))
    lowered = normalizer and [n["type"] for n in normalizer.get("normalizers", [])] == WordEncoder.NORMALIZER
    if word_end and lowered and [c.get("pattern") for c in cutter.get("pretokenizers", [])] == [{"Regex": WordEncoder.PIECES}, None]:
        return WordEncoder(definition, vocabulary, word_end)
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer file beside the driver; tasks get it by broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()
