"""What is known about distinct words, worked out once for each word that comes up again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

KEPT_WORDS = 250_000
KEPT_LETTERS = 12 * KEPT_WORDS


def cut_words(data: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct words among those that begin at ``starts`` and end where the next one begins, and which each one is."""
    ends = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    distinct = words.dictionary_encode()
    return distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy()


def byte_letters() -> dict[str, int]:
    """The letters in which a byte-level vocabulary spells bytes: visible ones stand for themselves, the rest follow from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTable:
    """Keeps the results of ``describe`` for the words met first, among which are nearly all frequent ones.

    ``describe`` takes a list of words and returns a list of columns.  A column is an array with one value a word, or a
    pair of the numbers of values a word and all values.  Words met when the table is full are described anew each time.
    """

    def __init__(self, describe: Callable[[list[str]], list], kept: int = KEPT_WORDS):
        self.describe, self.kept = describe, kept
        self.known: dict[str, int] = {}
        self.letters = 0
        self.columns = describe([])

    def look_up(self, words: list[str]) -> tuple[np.ndarray, list]:
        """The place of each of some distinct words in the columns that are returned too."""
        at = np.array([*map(self.known.get, words)], float)  # not a number: new
        new = np.isnan(at)
        if not new.any():
            return at.astype(np.int64), self.columns
        at[new] = len(self.known) + np.arange(np.count_nonzero(new))
        added = [words[i] for i in np.flatnonzero(new).tolist()]
        columns = [tuple(map(np.append, c, d)) if isinstance(c, tuple) else np.concatenate([c, d])
                   for c, d in zip(self.columns, self.describe(added))]
        letters = self.letters + sum(map(len, added))
        if len(self.known) + len(added) <= self.kept and letters <= KEPT_LETTERS:
            self.known.update(zip(added, range(len(self.known), len(self.known) + len(added))))
            self.columns, self.letters = columns, letters
        return at.astype(np.int64), columns
