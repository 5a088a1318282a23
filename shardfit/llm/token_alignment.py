"""How the tokens of two tokenizers correspond, over a whole corpus.

Byte offsets at which tokens of both end cut a text into groups.  Most groups are one token of either kind with the same
bytes.  An array from the first tokenizer's ids to the second's tells these at once, and documents that hold them are
counted in a vector as long as the vocabulary.  Only pairs from other groups are counted through a shuffle.

Neither tokenizer joins what stands before a space to the space, so texts are aligned word by word, each distinct word once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shardfit.llm.columnar import ranges, slices, utf8
from shardfit.llm.word_table import WordTable, byte_letters, cut_words
from shardfit.session import ensure_checkpoint_dir

# The split pattern of the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
MARKS = ",|;"  # after an id: more of its kind follow, the other kind follows, the group ends
FREQUENT = 1 << 19  # pairs whose counts every task gets; rarer ones are joined
HELD_PAIRS = 2_000_000
_B_BITS = 20
_BEFORE_SPACE = np.zeros(256, bool)  # ASCII characters other than white space
_BEFORE_SPACE[0x21:0x7F] = True
_TWO_BYTES = np.zeros(256, bool)  # first bytes of two-byte characters, of which none is white space
_TWO_BYTES[0xC3:0xE0] = True


class _Vocabulary:
    """The bytes of each token, one after another."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.length[ids])]


class Aligner:
    """Both tokenizers, and the array from ids of the first to ids of the second with the same bytes (-1: none)."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as f:
            file = json.load(f)
        letters = byte_letters()
        special = {t["id"] for t in file["added_tokens"]}
        tokens = {i: bytes(map(letters.__getitem__, t)) for t, i in file["model"]["vocab"].items() if i not in special}
        self.encode_a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={t: i for i, t in tokens.items()},
                                          special_tokens={}).encode_ordinary
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        spelled = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        self.a = _Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.b = _Vocabulary(spelled)
        # Pieces for characters come before those for bytes, which only stand in for characters that have none.
        plain = {t: i for i, t in reversed([*enumerate(spelled)]) if self.pieces.is_byte(i)}
        plain |= {t: i for i, t in enumerate(spelled) if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        self.same = np.array([plain.get(tokens.get(i), -1) for i in range(len(self.a.length))])
        self.cuts = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.space = self.pieces.piece_to_id(SPACE_MARK)
        ids = range(max(len(self.a.length), len(self.b.length)))
        self.written = _Vocabulary([f"{i}{mark}".encode() for i in ids for mark in MARKS])

    def words(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words of the texts, each with the space before it, which each one is, and how many precede each text."""
        data, off = utf8(texts)
        full = np.diff(off) > 0
        begins = off[:-1][full]
        data = np.insert(data, begins, 0x20)
        begins = begins + np.arange(len(begins))
        first = np.zeros(len(data), bool)
        if self.cuts:
            first[1:] = (data[1:] == 0x20) & _closed(data)[:-1]
        first[begins] = True
        starts = np.flatnonzero(first)
        return *cut_words(data, starts), np.searchsorted(starts, off + np.append(0, np.cumsum(full)))

    def align(self, words: list[str]) -> Alignment:
        """The groups of words that begin with a space, by both tokenizers."""
        spelled = [w.encode() for w in words]
        text, ends = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([*map(len, spelled)], dtype=np.int64)
        # Words that nothing after them can change are encoded at once, the others one by one.
        runs, run = [], []
        for word, alone in zip(words, (~_closed(text)[ends - 1]).tolist()):
            run.append(word)
            if alone:
                runs.append("".join(run))
                run = []
        a = _flat(map(self.encode_a, [*runs, "".join(run)]))
        b = _flat(x or [self.space] for x in self.pieces.encode([w[1:] for w in words], num_threads=1)) if words else a
        whole = np.ones(len(words), bool)
        if not (np.array_equal(self.a.join(a), text) and np.array_equal(self.b.join(b), text)):
            ids = [(_flat([self.encode_a(w)]), _flat([self.pieces.encode(w[1:]) or [self.space]])) for w in words]
            whole = np.array([self.a.join(x).tobytes() == s == self.b.join(y).tobytes() for (x, y), s in zip(ids, spelled)])
            a, b = (_flat(x[k] for x, w in zip(ids, whole) if w) for k in (0, 1))
            ends = np.cumsum(np.where(whole, [*map(len, spelled)], 0))
        return Alignment(a, b, np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b]), ends, whole)


def _flat(ids) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


def _closed(data: np.ndarray) -> np.ndarray:
    """Whether a byte ends a character that is surely no white space, so that a space behind it begins a token."""
    out = _BEFORE_SPACE[data]
    out[1:] |= (data[1:] >= 0x80) & _TWO_BYTES[data[:-1]]
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class Alignment:
    """Groups of tokens of many words: which tokens, which word, and how often each pair of ids is linked."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, word_ends: np.ndarray, whole: np.ndarray):
        self.a, self.b, self.whole, n = a, b, whole, len(whole)
        cuts = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        self.group_a, self.group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        self.size_a, self.size_b = (np.bincount(g, minlength=len(cuts)) for g in (self.group_a, self.group_b))
        self.word = np.searchsorted(word_ends, cuts)
        count = lambda weights=None: np.bincount(self.word, weights, n).astype(np.int64)
        self.totals = np.column_stack([count(self.size_a), count(self.size_b), count(), count(self.size_a * self.size_b)])

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, pair of ids as one number, and how often it is linked there.  Repeated ids of a group are counted first."""
        (at_a, id_a, n_a), (at_b, id_b, n_b) = (self._distinct(*x) for x in ((self.group_a, self.a), (self.group_b, self.b)))
        per = np.bincount(at_b, minlength=len(self.word))
        partners = per[at_a]
        x, y = np.repeat(np.arange(len(at_a)), partners), ranges((np.cumsum(per) - per)[at_a], partners)
        return self.word[at_a[x]], (id_a[x] << _B_BITS) | id_b[y], n_a[x] * n_b[y]

    @staticmethod
    def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both, n = np.unique((group << _B_BITS) | ids, return_counts=True)
        return both >> _B_BITS, both & ((1 << _B_BITS) - 1), n

    def written(self, marked: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Each word's groups as ``a,a|b;a|b,b;``: how many bytes, and all bytes."""
        last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)]
        before = lambda size: np.append(0, np.cumsum(size))
        items = np.empty(len(self.a) + len(self.b), np.int64)
        items[np.arange(len(self.a)) + before(self.size_b)[self.group_a]] = self.a * len(MARKS) + last(self.group_a)
        items[np.arange(len(self.b)) + before(self.size_a)[self.group_b + 1]] = self.b * len(MARKS) + 2 * last(self.group_b)
        bytes_before = before(marked.length[items])
        tokens = before(self.totals[:, 0] + self.totals[:, 1])
        return np.diff(bytes_before[tokens]), marked.join(items)


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _per_text(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[before], axis=0)


def _count_pairs(files: tuple[str, str]):
    """How many documents hold each pair: ``b`` is null for ids with the same bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files)
        same = np.zeros(len(both.same), np.int64)

        def describe(words: list[str]) -> list:
            found = both.align(words)
            word, key, _ = found.pairs()
            return [found.whole, (np.bincount(word, minlength=len(words)), key)]

        table = WordTable(describe)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in held]), len(keys)).astype(np.int64)
            held.clear()
            return rows(keys >> _B_BITS, pa.array((keys & ((1 << _B_BITS) - 1)).astype(np.int32)), n)

        def rows(a: np.ndarray, b: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), b, pa.array(n)], ["a", "b", "n"])

        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                distinct, word, before = both.words(part["text"])
                place, (whole, (per, keys)) = table.look_up(distinct)
                place = place[word]
                text = np.repeat(np.arange(part.num_rows), np.diff(before))
                kept = (_per_text(~whole[place], before) == 0)[text]
                # Each word once a text, then each pair once a text.
                once = _distinct((text[kept] << 32) | place[kept])
                text, place = once >> 32, once & 0xFFFFFFFF
                n = per[place]
                once = _distinct((np.repeat(text, n) << 40) | keys[ranges((np.cumsum(per) - per)[place], n)])
                key, n = np.unique(once & ((1 << 40) - 1), return_counts=True)
                a = key >> _B_BITS
                alike = both.same[a] == key & ((1 << _B_BITS) - 1)
                same[a[alike]] += n[alike]
                held.append((key[~alike], n[~alike]))
                if sum(len(k) for k, _ in held) > HELD_PAIRS:
                    yield summed()
        if held:
            yield summed()
        a = np.flatnonzero(same)
        yield rows(a, pa.nulls(len(a), pa.int32()), same[a])

    return run


TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
MEASURES = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups_sha256 string, row long, rare array<struct<a: int, b: int, links: long>>")


def _measure(files: tuple[str, str], same: np.ndarray, best: np.ndarray, keys: np.ndarray, counts: np.ndarray):
    """The measures of each document, and its pairs that are missing from ``keys`` and so from its sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files)

        def describe(words: list[str]) -> list:
            found = both.align(words)
            word, key, links = found.pairs()
            a, b = key >> _B_BITS, key & ((1 << _B_BITS) - 1)
            at = np.searchsorted(keys[:-1], key)
            n = np.where(both.same[a] == b, same[a], np.where(keys[at] == key, counts[at], 0))
            rare = n == 0
            sums = np.zeros((len(words), 2), np.int64)
            np.add.at(sums, word, np.column_stack([links * (n == best[a]) * ~rare, links * n]))
            return [found.whole, np.hstack([found.totals, sums]), found.written(both.written),
                    (np.bincount(word[rare], minlength=len(words)), key[rare]), (np.bincount(word[rare], minlength=len(words)), links[rare])]

        table = WordTable(describe)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                distinct, word, before = both.words(part["text"])
                place, (whole, totals, (size, written), (per, key), (_, links)) = table.look_up(distinct)
                place = place[word]
                kept = _per_text(~whole[place], before) == 0
                sums = _per_text(totals[place], before) * kept[:, None]
                groups = memoryview(written[ranges((np.cumsum(size) - size)[place], size[place])])
                ends = np.append(0, np.cumsum(size[place]))[before].tolist()
                digest = [sha256(groups[i:j - 1]).hexdigest() if k and j > i else "" for i, j, k in zip(ends[:-1], ends[1:], kept.tolist())]
                n = per[place] * np.repeat(kept, np.diff(before))
                at = ranges((np.cumsum(per) - per)[place], n)
                pairs = pa.StructArray.from_arrays([pa.array((key[at] >> _B_BITS).astype(np.int32)), pa.array(
                    (key[at] & ((1 << _B_BITS) - 1)).astype(np.int32)), pa.array(links[at])], ["a", "b", "links"])
                ends = np.append(0, np.cumsum(n))[before].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, sums.T), pa.array(digest, pa.string()), pa.array(row + np.arange(part.num_rows)),
                     pa.ListArray.from_arrays(pa.array(ends), pairs)], ["doc_id", *TOTALS, "groups_sha256", "row", "rare"])
                row += part.num_rows

    return run


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """How each document's tokens by a byte-level tokenizer (A) and by a piece tokenizer (B) correspond.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A text is encoded with a space before it, without special
    tokens.  Offsets where tokens of both end cut it into groups; each A token is linked with each B token of its group.
    A pair of ids counts the documents of all ``docs`` that hold it linked.  Returns per row ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair counts most among those of its A id, ties included), ``count_sum``
    (over links) and ``groups_sha256``, the digest of the groups' ids, written ``a,a|b;a|b,b``.  A text that is null, empty or not
    given back by either tokenizer has no tokens: zeros and an empty digest.  Repeated rows count each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs, files = docs.select("doc_id", "text"), (byte_file, piece_file)
    counted = docs.select("text").mapInArrow(_count_pairs(files), "a int, b int, n long").checkpoint()
    # At most one row for each id of A.
    alike = counted.where("b is null").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    pairs = counted.where("b is not null").groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    top = pairs.groupBy("a").agg(F.max("n").alias("n")).toPandas()
    same = np.zeros(int(max([-1, *alike["a"], *top["a"]])) + 1, np.int64)
    best = same.copy()
    same[alike["a"]] = alike["n"]
    best[top["a"]] = top["n"]
    best = np.maximum(same, best)
    power = F.floor(F.log2("n")).cast("int")
    least, room = 64, frequent
    for r in pairs.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # 64 rows at most
        if r["count"] > room:
            break
        least, room = r["power"], room - r["count"]
    known = pairs.where(power >= least).select(F.shiftleft(F.col("a").cast("long"), _B_BITS).bitwiseOR(F.col("b")).alias("key"), "n").toPandas().sort_values("key")
    keys, counts = np.append(known["key"].to_numpy(np.int64), -1), np.append(known["n"].to_numpy(np.int64), 0)
    rows = docs.mapInArrow(_measure(files, same, best, keys, counts), MEASURES)
    columns = ["doc_id", *TOTALS, "groups_sha256"]
    rare = pairs.where(power < least)
    if rare.isEmpty():
        return rows.select(columns)
    rows = rows.checkpoint()
    highest = F.broadcast(docs.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(best)], "a int, best long"))
    more = (rows.select("row", F.explode("rare").alias("r")).select("row", "r.*").groupBy("row", "a", "b").agg(F.sum("links").alias("links"))
            .join(rare.join(highest, "a"), ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    added = {"n_best": "more_best", "count_sum": "more_sum"}
    return rows.join(more, "row", "left").select(*[
        (F.col(c) + F.coalesce(added[c], F.lit(0))).alias(c) if c in added else F.col(c) for c in columns])
