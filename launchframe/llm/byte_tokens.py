"""Byte-level BPE ids of whole texts, encoded word by word with a bounded cache.

In byte-level BPE a space opens a new pre-token, so a text falls into independent parts in front of
its spaces. Words repeat, so nearly all parts come from the cache. Only a space with white space on
both sides (or at the end) belongs to a longer run; texts with such runs, or with a special token's
string, are encoded whole. The fast encoder gives up on runs of very many white-space characters; another
one for the same vocabulary takes those texts.
"""

from __future__ import annotations

import base64
import re

import tiktoken
from tokenizers import Tokenizer

#: Pre-token pattern of the vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_INNER_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
_CACHED_WORDS = 1_000_000


class ByteEncoder(dict):
    """Maps a word to the little-endian 32-bit ids of the word with a space before it.

    ``ranks_path`` lists the vocabulary's pieces with their ranks, ``tokenizer_path`` is its full description.
    """

    def __init__(self, ranks_path: str, special: dict[str, int], tokenizer_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special, self._tokenizer_path = list(special), tokenizer_path

    def _whole(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode(text, allowed_special="all")
        except ValueError:  # its pattern runs out of stack
            ids = Tokenizer.from_file(self._tokenizer_path).encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = self._whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if _INNER_SPACE.search(text) or any(s in text for s in self._special):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))
