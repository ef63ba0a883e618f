"""Pre-tokens and token ids of texts by a byte-level BPE file.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges bytes within
each of them.  Token counts need only the pre-tokens and the size of each.  Ids of whole texts come
from ``tiktoken``, which runs the same merges several times faster than the library that the
file belongs to.  Both agree with that library on every text.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata
from array import array

#: Texts up to this code point are split by ``re``, others by the library's own splitter.
LATIN_END = 0x24F
#: The faster library fails on runs of a million white-space characters; these are left to the other.
LONG_RUN = 100_000
CONTRACTIONS = "'(?:s|t|re|ve|m|ll|d)"
WHITE_SPACE = "\\t-\\r \\x85\\xa0"
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _latin_class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(LATIN_END + 1)
                   if unicodedata.category(chr(c))[0] == kind)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in printable)}


class ByteLevelTokenizer:
    """Splits texts into pre-tokens and gives the ids of each, as ``tokenizers`` would."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings["pre_tokenizer"] or {}
        if before.get("type") != "ByteLevel" or not before.get("use_regex", True) \
                or before.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.at_special = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.byte_letters = _byte_letters()
        letter, number = _latin_class("L"), _latin_class("N")
        self.latin_pieces = re.compile(
            f"{CONTRACTIONS}| ?[{letter}]+| ?[{number}]+| ?[^{WHITE_SPACE}{letter}{number}]+"
            f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall
        self.beyond_latin = re.compile(f"[^\\x00-{chr(LATIN_END)}]").search
        self.vocabulary = settings["model"]["vocab"]
        self.merges = settings["model"]["merges"]

    @functools.cached_property
    def fast(self):
        """The same merges in ``tiktoken``, which ranks them by the ids they give."""
        import tiktoken

        pairs = (m if isinstance(m, list) else m.split(" ") for m in self.merges)
        made = [self.vocabulary["".join(pair)] for pair in pairs]
        if made != sorted(made):
            raise ValueError("the ids don't follow the order of merges")
        letters = {chr(self.byte_letters.get(b, b)): b for b in range(256)}
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in self.vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={})

    def pieces(self, text: str) -> list[str]:
        """The pre-tokens of ``text``; a special token's string is a piece of its own."""
        if self.at_special and any(s in text for s in self.special):
            parts = self.at_special.split(text)
            return [piece for part in parts if part
                    for piece in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if not self.beyond_latin(text):
            return self.latin_pieces(text)
        found = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:stop] for _, (start, stop) in found]

    def count(self, piece: str) -> int:
        """The number of tokens of one pre-token."""
        if piece in self.special:
            return 1
        mapped = piece.encode().decode("latin-1").translate(self.byte_letters)
        return 1 if mapped in self.vocabulary else len(self.library.model.tokenize(mapped))

    def _has_long_run(self, text: str) -> bool:
        return len(text) >= LONG_RUN and any(
            run.end() - run.start() >= LONG_RUN for run in re.finditer(r"\s+", text))

    def packed_ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.beyond_latin(text) or any(s in text for s in self.special) \
                or self._has_long_run(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        packed = array("I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteLevelTokenizer:
    """The tokenizer of ``path``, read once per Python process."""
    return ByteLevelTokenizer(path)
