"""Token ids of whole texts with a public tokenizer, nearly all words encoded once per task."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shardfit.llm.columnar import WORD_SPACE, ranges, utf8, words
from shardfit.llm.word_table import WordTable, byte_letters, cut_words

ENCODED_AT_ONCE = 1_000
_LETTER, _MARK = 1, 4
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1)]] = _LETTER
_KIND[[*b".,;:!?*#$%&|"]] = _MARK
_SPELLED = {byte: letter for letter, byte in byte_letters().items()}


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins tokens across it.

    Such a tokenizer gives a text the ids of its white-space separated words, one after another, so each word that comes up
    again is encoded once.  The tokenizer's special tokens, where a text spells them out, are words of their own with
    their own ids.
    """

    def __init__(self, path: str):
        # A Spark task has one core; each further thread would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        # Longest first, as the tokenizer finds them.  Upper case tells them from all other words, which are in lower case.
        self.special = "|".join(re.escape(t) for t in sorted(special, key=len, reverse=True))
        self.special_ids = {t.upper(): i for t, i in special.items()}
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def table(self) -> WordTable:
        """A table of encoded words for ``encode``, to be kept as long as a task runs."""
        return WordTable(self._ids)

    def encode(self, texts: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the ``n + 1`` offsets of the texts in them; a null text has none."""
        data, off = utf8(self._lower(texts))
        first, words_before = self._split(data, off)
        seen = ~WORD_SPACE[data]
        distinct, word = cut_words(data[seen], np.cumsum(seen)[first] - 1)
        place, ((length, pool),) = table.look_up(distinct)
        place = place[word]
        length, start = length[place], (np.cumsum(length) - length)[place]
        return pool[ranges(start, length)], np.append(0, np.cumsum(length))[words_before]

    def _lower(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case (ASCII), with special tokens in upper case between spaces."""
        lower = pc.ascii_lower(texts)
        if not self.special or not pc.any(found := pc.match_substring_regex(texts, self.special)).as_py():
            return lower
        spelled = [" ".join(f" {x.upper()} " if k % 2 else pc.ascii_lower(x).as_py() for k, x in enumerate(
            re.split(f"({self.special})", text))) for text in texts.filter(found).to_pylist()]
        return pc.replace_with_mask(lower, found.fill_null(False), pa.array(spelled, lower.type))

    @staticmethod
    def _split(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of words, cut also between ASCII letters and ASCII punctuation, and how many precede each text."""
        first, _, _ = words(data, off)
        kind = _KIND[data]
        cut = np.flatnonzero(kind[1:] + kind[:-1] == _LETTER + _MARK) + 1
        begins = np.zeros(len(data), bool)
        begins[first] = begins[cut] = True
        first = np.flatnonzero(begins)
        return first, np.searchsorted(first, off)

    def _ids(self, spelled: list[str]) -> list:
        """The ids of distinct words.

        A word of letters in lower case passes the tokenizer's first steps as it is, so its model can take it directly.
        """
        ids: list[list[int] | None] = []
        for w in spelled:
            plain = w.isalpha() and (w.isascii() or w == w.lower() and is_normalized("NFC", w))
            ids.append([t.id for t in self.model.tokenize(w if w.isascii() else "".join(map(_SPELLED.__getitem__, w.encode())))] if plain
                       else [self.special_ids[w]] if w in self.special_ids else None)
        left = [k for k, x in enumerate(ids) if x is None]
        # An encoding is far larger than its ids, so only a few are held at once.
        for i in range(0, len(left), ENCODED_AT_ONCE):
            some = left[i:i + ENCODED_AT_ONCE]
            for k, e in zip(some, self.tokenizer.encode_batch_fast([spelled[k] for k in some], add_special_tokens=False)):
                ids[k] = e.ids
        return [(np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(chain.from_iterable(ids), np.uint32))]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept for the later tasks of the same Python worker."""
    return WordTokenizer(path)
