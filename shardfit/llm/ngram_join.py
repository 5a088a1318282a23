"""Near-duplicate documents: an exact Jaccard join on word shingles by filtering under several orders.

Order all shingles in one way, and a set of n of them can only reach the similarity with sets that share one of its
first ``n - ceil(least * n) + 1``, and the larger the sets, the more of them.  That holds for every order, so candidates
must share enough of such a prefix under each of three orders before their texts are compared.  Every order puts shingles last that very many documents share.

Documents with equal sets are one to start with.  Then each set is compared with a few others that share its first shingles, which
joins most copies at a cost in proportion to their number; prefixes are matched only between the classes left apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.columnar import mix, slices, utf8, word_hashes, words
from shardfit.llm.components import connected_components
from shardfit.session import ensure_checkpoint_dir

WORDS = 5
ORDERS = 3
HUBS = 3
COMMON = 8  # documents that share a shingle from which on it counts as common
TABLE_BITS = 22
FILTER_BITS = 24
TOKEN_BYTES = 5
COUNTED_AT_ONCE = 2_000_000
_MULTIPLIERS = mix(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(101, 101 + ORDERS, dtype=np.uint64))
# Copies agree in most of their first shingles here, where common ones come as early as rare ones.
_STAR_SALTS = mix(np.arange(201, 207, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, one text after another, and their ``n + 1`` offsets.

    A text of fewer words than a shingle has one, of all its words; one without words has none.
    """
    data, off = utf8(texts)
    starts, ends, before = words(data, off)
    w = word_hashes(data, starts, ends)
    runs = np.zeros(max(0, len(w) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs += w[k:k + len(runs)] * _MULTIPLIERS[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= WORDS:
            s = np.sort(runs[a:b - WORDS + 1])
            sets.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            sets.append(mix((w[a:b] * _MULTIPLIERS[:b - a]).sum(keepdims=True) + _MULTIPLIERS[WORDS:] * np.uint64(b - a)))
        else:
            sets.append(w[:0])
    offsets = np.cumsum([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else w[:0]), offsets


def _ranks(shingles: np.ndarray, order: int, common: np.ndarray) -> np.ndarray:
    """Places of shingles in one of the orders: by how common they are, then scrambled."""
    h = mix(shingles ^ _SALTS[order])
    return (common[shingles >> np.uint64(64 - TABLE_BITS)].astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8))


def _prefix(n: int, least: Fraction) -> int:
    return n - -(-n * least.numerator // least.denominator) + 1


def _enough(shared: Column, n_a: Column, n_b: Column, least: Fraction) -> Column:
    """Whether sets that share so many shingles of their prefixes can be similar enough.

    All shingles that two sets share lie in both prefixes or behind the one that ends first.
    """
    above, below = least.numerator, least.denominator
    behind = lambda n: F.ceil(n * above / F.lit(below)) - 1
    return (shared + F.greatest(behind(n_a), behind(n_b))) * (above + below) >= (n_a + n_b) * above


def _packed(ranks: np.ndarray) -> bytes:
    return np.ascontiguousarray(ranks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]).tobytes()


def _unpacked(tokens: bytes) -> np.ndarray:
    wide = np.zeros((len(tokens) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(tokens, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel().astype(np.int64)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """How common shingles are, as powers of two, in a table of fixed size by the leading bits of their hashes.

    Tasks report the shingles that they meet more than once.  An order stays valid whatever this table says; it only
    decides how many candidates pass.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            h = np.concatenate(held)
            held.clear()
            h.sort()
            same = np.zeros(len(h) + 1, bool)  # whether a shingle equals the one before it
            same[1:-1] = h[1:] == h[:-1]
            first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
            return pa.RecordBatch.from_arrays([pa.array(h[first].view(np.int64)), pa.array(last - first + 1)], ["h", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(shingle_sets(part["text"])[0])
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    yield repeated()
                    size = 0
        if held:
            yield repeated()

    power = F.floor(F.log2("n")).cast("int")
    rows = (docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= COMMON).groupBy(F.shiftrightunsigned("h", 64 - TABLE_BITS).alias("slot"))
            .agg(F.max(power).alias("power")).toPandas())
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    table[rows["slot"].to_numpy(int)] = rows["power"].to_numpy(int)
    return table


def membership(values: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size (2 MB) that has the bit of every value's hash set."""
    slot = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("long")), 64 - FILTER_BITS)
    rows = (values.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _member(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


SETS = "doc_id long, n_shingles long, sum long, xor long, own double, firsts array<long>, tokens binary, last long"


def _describe(common: np.ndarray, least: Fraction):
    """Size, fingerprint, part of shingles that aren't common, first shingles under a few plain scrambles, and the
    prefix under the first order with the place of its end, of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, off = shingle_sets(part["text"])
                ranks = _ranks(sets, 0, common)
                rows = []
                for a, b in zip(off[:-1].tolist(), off[1:].tolist()):
                    if a == b:
                        rows.append((0, 0, 0, 0.0, [], b"", 0))
                        continue
                    mine = np.sort(ranks[a:b])[:_prefix(b - a, least)]
                    firsts = [int(mix(sets[a:b] ^ salt).min().view(np.int64)) for salt in _STAR_SALTS]
                    own = mix(sets[a:b])
                    rows.append((b - a, int(own.sum().view(np.int64)), int(np.bitwise_xor.reduce(sets[a:b]).view(np.int64)),
                                 float((ranks[a:b] >> np.uint64(56) == 0).mean()), firsts, _packed(mine), int(mine[-1])))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.binary(), pa.int64()]
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns],
                                                 ["doc_id", "n_shingles", "sum", "xor", "own", "firsts", "tokens", "last"])

    return run


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``pairs``, and by chance of a few others."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    table = membership(ids, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(pa.array(_member(table, np.asarray(batch["slot"]))))

    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, text string")


def _verified(docs: DataFrame, pairs: DataFrame, least: Fraction) -> DataFrame:
    """The pairs whose sets are similar enough, from their whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                for few in slices(part, "text_b"):
                    (x, at), (y, to) = shingle_sets(few["text_a"]), shingle_sets(few["text_b"])
                    keep = []
                    for k in range(few.num_rows):
                        s, t = x[at[k]:at[k + 1]], y[to[k]:to[k + 1]]
                        both = len(np.intersect1d(s, t, assume_unique=True))
                        keep.append(both > 0 and both * least.denominator >= (len(s) + len(t) - both) * least.numerator)
                    yield few.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts_of(docs, pairs)
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _in_all_orders(docs: DataFrame, pairs: DataFrame, common: np.ndarray, least: Fraction) -> DataFrame:
    """The pairs that share a prefix shingle under each of the further orders too."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, off = shingle_sets(part["text"])
                ranks = [_ranks(sets, k, common) for k in range(1, ORDERS)]
                tokens = [[(np.sort(r[a:b])[:_prefix(b - a, least)] & np.uint64((1 << 40) - 1)).astype(np.int64)
                           if b > a else np.zeros(0, np.int64) for r in ranks] for a, b in zip(off[:-1], off[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(off)), *(pa.array([t[k] for t in tokens], pa.list_(pa.int64()))
                                                               for k in range(ORDERS - 1))], ["doc_id", "n", *names])

    names = [f"order{k}" for k in range(1, ORDERS)]
    found = _texts_of(docs, pairs).mapInArrow(prefixes, "doc_id long, n long, " + ", ".join(f"{n} array<long>" for n in names))
    side = lambda s: found.select(F.col("doc_id").alias(s), *[F.col(n).alias(f"{n}_{s}") for n in ["n", *names]])
    shared = [F.size(F.array_intersect(f"{n}_a", f"{n}_b")) for n in names]
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_enough(F.least(*shared), F.col("n_a"), F.col("n_b"), least)).select("a", "b").distinct()


def _prefix_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Pairs of sets in different classes that share a prefix shingle under the first order and may be alike by size.

    Takes ``doc_id``, ``n_shingles``, ``tokens``, ``last`` and ``class``.  A shared shingle makes a pair only if it can be the first
    one of a similar pair: enough shingles must follow it in both sets.  In the set whose prefix ends first, those of its prefix that
    no other class has in a prefix don't count, so a set with much text of its own meets few members of a large class.
    """
    carried = ["class", "doc_id", "n_shingles", "last"]

    def spread(table: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, "tokens")):
                tokens = [_unpacked(t) for t in batch["tokens"].to_pylist()]
                row = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
                token = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
                if table is None:  # one row for a class and shingle is enough to tell whether classes share it
                    kind = np.asarray(batch["class"])[row]
                    order = np.lexsort((kind, token))
                    token, kind = token[order], kind[order]
                    first = np.append(True, (token[1:] != token[:-1]) | (kind[1:] != kind[:-1]))[:len(token)]
                    yield pa.RecordBatch.from_arrays([pa.array(token[first]), pa.array(kind[first])], ["token", "class"])
                    continue
                kept = _member(table, (mix(token.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64))
                at = row[kept]
                place = (np.arange(len(row)) - np.searchsorted(row, row))[kept]
                alone = np.bincount(row[~kept], minlength=len(tokens))[at]
                before = alone + np.arange(len(at)) - np.searchsorted(at, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[kept]), pa.array(place), pa.array(before), *(batch[c].take(pa.array(at)) for c in carried)],
                    ["token", "place", "before", *carried])

        return run

    shared = (sets.select("tokens", "class").mapInArrow(spread(None), "token long, class long").groupBy("token")
              .agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("token").checkpoint())
    table = _token_membership(shared)
    rows = sets.select("tokens", *carried).mapInArrow(
        spread(table), "token long, place long, before long, " + ", ".join(f"{c} long" for c in carried)).join(shared, "token").checkpoint()
    # The largest class of a shingle is matched with the others only, never with itself.
    sizes = rows.groupBy("token", "class").agg(F.count("*").alias("n"))
    top = sizes.groupBy("token").agg(F.max(F.struct("n", "class")).alias("t")).select("token", F.col("t.class").alias("top"))
    rows = rows.join(top, "token").withColumn("largest", F.col("class") == F.col("top")).drop("top")
    x, y = rows.where("not largest").alias("x"), rows.alias("y")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    alike = F.least(n, m) * least.denominator >= F.greatest(n, m) * least.numerator
    once = F.col("y.largest") | (F.col("x.doc_id") < F.col("y.doc_id"))
    overlap = F.ceil((n + m) * least.numerator / F.lit(least.numerator + least.denominator))
    first = ((F.col("x.place") + overlap <= n) & (F.col("y.place") + overlap <= m)
             & F.when(F.col("x.last") <= F.col("y.last"), F.col("x.before") + overlap <= n).otherwise(F.col("y.before") + overlap <= m))
    return (x.join(y, F.col("x.token") == F.col("y.token")).where((F.col("x.class") != F.col("y.class")) & once & alike & first)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def _token_membership(tokens: DataFrame) -> np.ndarray:
    """As ``membership``, for shingles hashed in numpy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = mix(np.asarray(batch["token"]).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)
            bits = np.uint64(1) << (slot & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((slot >> np.uint64(6)).astype(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])

    rows = tokens.mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def near_documents(docs: DataFrame, least: str = "0.75") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``least`` between their sets of 5-word shingles.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are runs of anything but ASCII white space, with
    A-Z as a-z.  Returns per document ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the smallest
    ``doc_id`` reachable by links.  A text that is null or has no words links with nothing.  Rows that share a ``doc_id`` are one
    document, with the links of all its texts and the size of the largest; those without one link with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    part = Fraction(least)
    docs = docs.select("doc_id", "text")
    common = common_shingles(docs)
    sets = docs.mapInArrow(_describe(common, part), SETS).checkpoint()
    full = sets.where("doc_id is not null and n_shingles > 0")

    # One document stands for all with the same set.
    key = ["n_shingles", "sum", "xor"]
    first = full.groupBy(*key).agg(F.min(F.struct("doc_id", "own", "firsts")).alias("f")).select(*key, "f.doc_id", "f.own", "f.firsts")
    same = full.join(first.select(*key, F.col("doc_id").alias("b")), key).select(F.col("doc_id").alias("a"), "b").where("a != b")

    # Each set meets a few of those with which it shares a first shingle, the same few for all of them: those with the
    # least of their own, since a copy with few edits is similar to more of the others.
    firsts = first.select("doc_id", "own", "firsts", F.posexplode("firsts").alias("k", "token"))
    draw = F.xxhash64("doc_id", "k")
    hubs = firsts.groupBy("k", "token").agg(*[
        F.min(F.when(F.pmod(draw, F.lit(HUBS)) == r, F.struct("own", draw.alias("draw"), "doc_id", "firsts"))).alias(f"hub{r}")
        for r in range(HUBS)])
    hubs = hubs.select("k", "token", F.explode(F.array_distinct(F.array(*[
        F.struct(f"hub{r}.doc_id", f"hub{r}.firsts") for r in range(HUBS)]))).alias("hub"))
    agree = F.size(F.filter(F.zip_with("firsts", "hub.firsts", lambda x, y: x == y), lambda x: x))
    stars = (firsts.join(hubs, ["k", "token"]).where((F.col("doc_id") != F.col("hub.doc_id")) & (agree >= len(_STAR_SALTS) // 2))
             .select(F.least("hub.doc_id", "doc_id").alias("a"), F.greatest("hub.doc_id", "doc_id").alias("b")).distinct().checkpoint())
    links = same.unionByName(_verified(docs, stars, part)).checkpoint()
    classes = connected_components(links)

    members = full.join(first.select("doc_id").distinct(), "doc_id", "left_semi").join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", "tokens", "last", F.coalesce("component", "doc_id").alias("class"))
    pairs = _prefix_pairs(members, part).checkpoint()
    pairs = _in_all_orders(docs, pairs, common, part).checkpoint()
    more = _verified(docs, pairs, part)
    classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a != b").unionByName(more))
    sizes = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
