"""Byte-level BPE token ids for many texts, with repeated words encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two visible characters always starts a new token.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Words remembered per worker; beyond that the memory starts afresh.
REMEMBERED = 400_000


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Gives the ids of the tokenizer file's own library, special tokens not added.

    Texts that spell out a special token go to that library itself.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        alphabet = _byte_alphabet()
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        ranks = {bytes(alphabet[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(t) for t in ranks]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one go and cut the ids where each word's bytes end."""
        ids = np.array(self.plain.encode_ordinary("".join([f" {w}" for w in words])), "<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = 4 * (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1)
        whole, lo = ids.tobytes(), 0
        for word, hi in zip(words, cuts.tolist(), strict=True):
            self.known[word] = whole[lo:hi]
            lo = hi

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [CUT.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        inner = set().union(*(p[1:-1] for p in cut)) - self.known.keys()
        if inner:
            self._learn(list(inner))
        out = []
        for text, parts in zip(texts, cut, strict=True):
            if any(s in text for s in self.special):
                out.append(np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            elif len(parts) == 1:
                out.append(self._ids(text))
            else:
                middle = b"".join(map(self.known.__getitem__, parts[1:-1]))
                out.append(self._ids(parts[0]) + middle + self._ids(f" {parts[-1]}"))
        return out


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(definition)
