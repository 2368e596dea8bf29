"""Encoding whole texts with a tokenizer file, word by word from a cache.

Both supported pre-tokenizers always break a text where white space follows
another character, so the ids of a text are those of its stretches between such
places put together. Words repeat, so most stretches come from a bounded cache
and only new ones go through the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

_BREAK = re.compile(r"(?<=\S)(?=[ \n\t\r])")
# Letters are never joined with a mark after them.
_WORD_AND_MARK = re.compile(r"([ \n]?[A-Za-z]+)([.,]\n?)")
CACHED_STRETCHES = 800_000


def _stretches(text: str) -> list[str]:
    words = text.split()
    single = text.count(" ") + text.count("\n") == len(words) - 1 == len(text) - sum(map(len, words))
    if single and "\0" not in text:
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return _BREAK.split(text)


class Encoder:
    """Turns texts into ids (unsigned 32-bit, little-endian), each text closed by ``end_id``."""

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._end = np.uint32(end_id).tobytes()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Special tokens are not added, except for the closing id."""
        known, older = self._known, self._older
        split = [_stretches(text) for text in texts]
        new = set().union(*split).difference(known)
        again = new.intersection(older)
        known.update((part, older[part]) for part in again)
        new -= again
        words = {part: match.groups() for part in new if (match := _WORD_AND_MARK.fullmatch(part))}
        whole = list(new.difference(words).union(*words.values()).difference(known))
        known.update(zip(whole, [np.array(e.ids, np.uint32).tobytes() for e in
                                 self._tokenizer.encode_batch_fast(whole, add_special_tokens=False)]))
        known.update((part, known[word] + known[mark]) for part, (word, mark) in words.items())
        encoded = [b"".join(map(known.__getitem__, parts)) + self._end for parts in split]
        if len(known) > CACHED_STRETCHES // 2:
            # what is not met again before the next half fills up is forgotten
            self._known, self._older = {}, known
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so its cache lasts from task to task."""
    return Encoder(path, end_id)
