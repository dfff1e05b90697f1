"""Token ids of whole texts, encoded word by word through a cache.

A tokenizer never forms a token across a space that stands between two
non-blank characters: the space opens a new piece or is dropped. So a text is
cut there and each distinct piece is encoded once per worker. Plain pieces are
cut further, into letters, punctuation and line breaks, as every byte-level
tokenizer does, and their ids come from the tokenizer's model alone. A text that
spells out one of the tokenizer's special tokens is encoded whole, as such a
token can hold or drop spaces around it.
"""

from __future__ import annotations

import os
import re
import sys
from functools import lru_cache
from types import ModuleType

_CUT = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Without the apostrophe, which can begin a piece of its own, as in "we'll".
_MARKS = ".,;:!?#*$%&|<>()[]{}@+=/\\^_`~\"-"
_MARK = re.escape(_MARKS)
_WORD = re.compile(f"[{_LETTERS}]+").fullmatch
_PLAIN = re.compile(f" ?[{_LETTERS}]+| ?[{_MARK}]+|\n(?=[{_LETTERS}{_MARK}])")
# Pieces remembered by a worker; beyond it the cache starts afresh.
CACHED_PIECES = 1_000_000
# Words without a leading space, and marks: they come from the starts of texts and lines.
CACHED_STARTS = 1 << 16


class _Uncut(Exception):
    """A piece starts or ends with white space, so the text needs ``_CUT``."""


class TokenIds(dict):
    """Encodes texts as little-endian 32-bit ids, as the tokenizer does without
    adding special tokens.

    The mapping itself is the cache, from a piece to the ids of the piece with
    its leading space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._tokenize = tokenizer.model.tokenize
        self._bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        dropped = [c for c in " \n" if self._ids(c + "a") == self._ids("a")]
        # What the model sees in place of each plain character.
        self._alphabet = {
            c: "" if chr(c) in dropped else byte_level.pre_tokenize_str(normal(chr(c)))[0][0]
            for c in range(256)
            if re.fullmatch(f"[{_LETTERS}{_MARK} \n]", chr(c))
        }
        self._marks = {c: self._part(c) for c in _MARKS}
        self._known_part = lru_cache(CACHED_STARTS)(self._part)

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self._bytes[i] for i in ids])

    def _part(self, part: str) -> bytes:
        seen = part.translate(self._alphabet)
        return b"".join([self._bytes[t.id] for t in self._tokenize(seen)]) if seen else b""

    def __missing__(self, piece: str) -> bytes:
        if _WORD(piece):
            ids = self._part(" " + piece)
        elif piece[-1:] in self._marks and _WORD(piece, 0, len(piece) - 1):
            ids = self[piece[:-1]] + self._marks[piece[-1]]
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Uncut
        else:
            plain = _PLAIN.findall(" " + piece)
            if sum(map(len, plain)) != len(piece) + 1:
                ids = self._ids(" " + piece)
            elif len(plain) == 1:
                ids = self._part(" " + piece)
            else:
                ids = self[plain[0][1:]] + b"".join(map(self._known_part, plain[1:]))
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null or empty one."""
        if text and any(token in text for token in self._special):
            return self._ids(text)
        first, *rest = (text or "").split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Uncut
            start = self._known_part(first) if _WORD(first) else self._ids(first)
            return b"".join([start, *map(self.__getitem__, rest)])
        except _Uncut:
            first, *rest = _CUT.split(text)
            return b"".join([self._ids(first), *[self._ids(" " + p) if p[-1].isspace() or " " in p else self[p] for p in rest]])


def load_tokenizer(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    # Tasks get this package's functions by value, each with globals of its
    # own. Only a module of the worker outlives the task.
    loaded = vars(sys.modules.setdefault("_quorum_tokenizers", ModuleType("_quorum_tokenizers")))
    if path not in loaded:
        loaded[path] = TokenIds(path)
    return loaded[path]
