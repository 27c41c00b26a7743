"""Token ids of whole texts with a public byte-level BPE tokenizer.

The tokenizer splits a text into pieces before it merges bytes, and a piece never reaches across
the place before a single space that a non-space character follows. A text can therefore be cut
at all such places and its parts encoded on their own. The string of an added token, such as
<|endoftext|>, gets that token's id, as in the tokenizer's own ``encode``; white space in front of it is
split differently, so no cut is made there. Corpora repeat their words, so parts are
encoded once per worker and then looked up. A part that is one Latin word, with at most a full stop
or comma behind it, needs no splitting and goes straight to the tokenizer's merges.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# One word of Latin letters, and what may follow it.
WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
LETTERS = [c for c in map(chr, range(0x41, 0x100)) if WORD.fullmatch(c)]
# Parts kept per worker before the memory is given back, and the longest part worth keeping.
REMEMBERED = 1_500_000
LONGEST = 48
# Characters of text cut into parts at a time.
AT_ONCE = 1_000_000


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of the tokenizer file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian ids, remembering the ids of frequent parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        strings = "|".join(map(re.escape, added)) or r"\Z"
        # A space before a non-space character: the text may be cut in front of it.
        self.cut = re.compile(rf" (?=\S)(?!{strings})")
        # A space where the text may not be cut: before other white space or an added token, or at the end.
        self.no_cut = re.compile(rf" (?:\s|\Z|{strings})")
        # Characters that decide whether a cut is allowed in front of them.
        self.reach = 1 + max(map(len, added), default=1)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # The tokenizer's own stand-ins for the bytes of a space and of each Latin letter.
        stand_in = lambda c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
        self.space = stand_in(" ")
        self.letters = str.maketrans({c: stand_in(c) for c in LETTERS})
        self.stops = {c: self._whole([c])[0] for c in ".,"} | {"": b""}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _whole(self, parts: list[str]) -> list[bytes]:
        return [self._pack(x.ids) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts as :meth:`parts` gives them."""
        out, rest, merge = {}, [], self.tokenizer.model.tokenize
        for p in parts:
            if m := WORD.fullmatch(p):
                word, stop = m.groups()
                out[p] = self._pack([t.id for t in merge(self.space + word.translate(self.letters))]) + self.stops[stop]
            else:
                rest.append(p)
        return out | dict(zip(rest, self._whole([p[1:] if p[0] == " " else f" {p}" for p in rest])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes of ``dtype``; a null text is empty."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= AT_ONCE:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        parts = [self.parts(t) for t in texts]
        new = {p for ps in parts for p in ps if p not in known}
        long = {p for p in new if len(p) > LONGEST}
        short = list(new - long)
        known.update(self._encode(short))
        once = self._encode(list(long))
        get = known.__getitem__
        if not once:
            return [b"".join(map(get, ps)) for ps in parts]
        return [b"".join([once[p] if p in once else get(p) for p in ps]) for ps in parts]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        return [len(ids) // self.dtype.itemsize for ids in self.encode(texts)]

    def parts(self, text: str) -> list[str]:
        """The text cut at spaces, which belong to the part behind them and are left out. The first
        part, which has none, is marked with one: no other part begins with a space."""
        parts = self.cut.split(text) if self.no_cut.search(text) else text.split(" ")
        parts[0] = f" {parts[0]}"
        return parts


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)
