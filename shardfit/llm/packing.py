"""Hierarchical best-fit packing of tokenized documents into sequences of bounded length.

Each partition packs its own pieces by best fit, longest first.  Nearly full bins are final.  The others
move up a tree of tasks as single items, where best fit joins the bins of several partitions, until one node is left.
Only lengths and bin numbers move; tokens stay where they were made.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.columnar import ranges, slices
from shardfit.llm.tokens import word_tokenizer
from shardfit.session import ensure_checkpoint_dir, run_id

SEPARATOR = 0
FAN_IN = 16
# Open bins that a node hands on at most.  Best fit leaves a node at most one bin that isn't more than half full, and two
# bins can only be joined if one of them isn't.  So a node has no more joins to make than nodes below it, and each finds
# room in the emptiest bins, which are handed on.  The fuller ones beyond this number can't save a sequence.
OPEN_BINS = 5_000
PIECES_AT_ONCE = 500_000
PLACED_AT_ONCE = 128
HELD_ID_BYTES = 6 << 20
SLACK = 0.01

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, bin long, bin_offset long, "
          "fill long, node long")
_NAMES = [c.split()[0] for c in PIECES.split(", ")]
BINS = "bin long, fill long, node long, tokens array<int>, doc_ids array<long>, starts array<int>"
_BIN_NAMES = [c.split()[0] for c in BINS.split(", ")]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, into the fullest bin that still has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some open bin has r tokens of room
    made = 0
    for i, n in zip((order := np.argsort(-lengths, kind="stable")).tolist(), lengths[order].tolist()):
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k, made = capacity, made, made + 1
        bins[i], offsets[i] = k, capacity - room
        if left := room - n:
            by_room[left].append(k)
            rooms |= 1 << left
    return bins, offsets


def _pieces(docs: pa.RecordBatch, encode: Callable, capacity: int) -> list[np.ndarray]:
    """doc row, piece number, start, length and checksum of the pieces of tokenized documents, and all their ids."""
    ids, off = encode(docs["text"])
    sizes = np.diff(off) + 1
    ends = np.cumsum(sizes)
    tokens = np.full(int(ends[-1]), SEPARATOR, np.uint32)
    tokens[ranges(ends - sizes, sizes - 1)] = ids
    count = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), count)
    piece = ranges(np.zeros_like(count), count)
    start = piece * capacity
    length = np.minimum(sizes[doc] - start, capacity)
    at = (ends - sizes)[doc] + start
    raw = memoryview(tokens.astype("<u4").view(np.uint8))
    crc = np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())),
                      np.int64, len(at))
    return [doc, piece, start, length, crc, tokens]


def _pack_locally(path: str, capacity: int, whole_bins: bool):
    """Tokenizes and packs a partition; bins are numbered apart for every partition.

    Gives a row of ``PIECES`` for each piece, or one of ``BINS``, with all its tokens, for each bin.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId()
        tokenizer = word_tokenizer(path)
        table = tokenizer.table()
        held: list = []
        count, size, first = 0, 0, node << 33

        def packed() -> pa.RecordBatch:
            ids = pa.chunked_array([h[0] for h in held]).combine_chunks()
            piece, start, length, crc = (np.concatenate([h[k] for h in held]) for k in range(1, 5))
            bins, offsets = best_fit(length, capacity)
            fill = np.bincount(bins, length).astype(np.int64)[bins]
            begins = np.cumsum(length) - length
            if whole_bins:
                order = np.lexsort((offsets, bins))
                ids, length, offsets = ids.take(pa.array(order)), length[order], offsets[order]
                tokens = np.concatenate([h[5] for h in held]).view(np.int32)
                # Some pieces at a time, since their places take more memory than the tokens.
                tokens = np.concatenate([tokens[ranges(begins[order[i:i + PLACED_AT_ONCE]], length[i:i + PLACED_AT_ONCE])]
                                         for i in range(0, len(order), PLACED_AT_ONCE)])
                cuts = np.append(np.flatnonzero(offsets == 0), len(order)).astype(np.int32)
                ends = np.append(0, np.cumsum(length))[cuts].astype(np.int32)
                lists = lambda values, at: pa.ListArray.from_arrays(pa.array(at), values)
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(cuts) - 1) + first), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.full(len(cuts) - 1, node)),
                     lists(pa.array(tokens), ends), lists(ids, cuts), lists(pa.array(offsets.astype(np.int32)), cuts)], _BIN_NAMES)
            columns = [ids, pa.array(piece.astype(np.int32)), start, length, crc, bins + first, offsets, fill,
                       np.full(len(bins), node)]
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], _NAMES)

        for batch in batches:
            for part in slices(batch, "text"):
                doc, *rest, tokens = _pieces(part, lambda texts: tokenizer.encode(texts, table), capacity)
                held.append([part["doc_id"].take(pa.array(doc)), *rest, *([tokens] if whole_bins else [])])
                count, size = count + len(doc), size + tokens.nbytes * whole_bins
                if count >= PIECES_AT_ONCE or size >= HELD_ID_BYTES:
                    yield packed()
                    held, first, count, size = [], first + count, 0, 0
        if held:
            yield packed()

    return run


def _merge(capacity: int, nearly_full: int):
    """Joins open bins below one tree node by best fit.  ``members`` lists what a bin holds and where."""
    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("bin", ignore_index=True)
        bins, offsets = best_fit(items["fill"].to_numpy(), capacity)
        items = items.assign(group=bins, offset=offsets)
        rows = []
        for _, g in items.groupby("group", sort=False):
            members = [{"bin": m["bin"], "shift": m["shift"] + o} for o, ms in zip(g["offset"], g["members"]) for m in ms]
            rows.append((int(g["node"].iloc[0]), int(g["bin"].iloc[0]), int(g["fill"].sum()), members))
        out = pd.DataFrame(rows, columns=["node", "bin", "fill", "members"]).sort_values("fill", kind="stable")
        out["open"] = (out["fill"] < nearly_full) & (np.arange(len(out)) < OPEN_BINS)
        return out

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, slack: float = SLACK) -> DataFrame:
    """Places every token of every document in a sequence of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A document is its token ids and one id 0, so a null or
    empty text has one token.  Only a document longer than a sequence is cut, into full pieces and a rest.
    Repeated rows are packed each.  Returns per piece ``doc_id``, ``piece``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; the pieces of a sequence leave no gap.
    Bins filled to ``1 - slack`` are final at once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    nearly_full = int(capacity * (1 - slack))
    # Written down before the tree reads it, since a bin's number depends on its partition.
    local = docs.select("doc_id", "text").mapInArrow(_pack_locally(tokenizer_file, capacity, False), PIECES).checkpoint()
    moved = _joined_bins(local.where("bin_offset = 0"), capacity, nearly_full)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return local.join(moved, "bin", "left").select(
        *columns, F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("bin_offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def _joined_bins(bins: DataFrame, capacity: int, nearly_full: int) -> DataFrame:
    """``bin``, ``sequence_id`` and ``shift``: where the bins that are not nearly full end up.

    Takes ``node``, ``bin`` and ``fill``, a row for each bin, written down before.
    """
    member = F.array(F.struct("bin", F.lit(0).cast("long").alias("shift")))
    items = bins.where(F.col("fill") < nearly_full).select("node", "bin", "fill", member.alias("members"), F.lit(True).alias("open"))
    nodes = (bins.agg(F.max("node")).first()[0] or 0) + 1
    schema = "node long, bin long, fill long, members array<struct<bin: long, shift: long>>, open boolean"
    placed = []
    while True:
        nodes = -(-nodes // FAN_IN)
        items = (items.where("open").withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node")
                 .applyInPandas(_merge(capacity, nearly_full), schema)).checkpoint()
        placed.append(items.where(~F.col("open")) if nodes > 1 else items)
        if nodes == 1:
            break
    moved = placed[0]
    for p in placed[1:]:
        moved = moved.unionByName(p)
    return moved.select(F.col("bin").alias("sequence_id"), F.explode("members").alias("m")).select("sequence_id", "m.bin", "m.shift")


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, slack: float = SLACK) -> DataFrame:
    """Sequences of documents packed as by ``pack_documents``, ready to train on.

    Returns ``sequence_id``, ``tokens`` (the ids, at most ``capacity``), and for each piece of a document in it, in order,
    its ``doc_ids`` and ``starts``, the places where they begin, at which attention may be cut.  Tasks write their bins as whole
    sequences, and only the tokens of those that aren't nearly full move once more.
    """
    nearly_full = int(capacity * (1 - slack))
    path = f"{ensure_checkpoint_dir(docs.sparkSession)}/packed-{run_id()}"
    docs.select("doc_id", "text").mapInArrow(_pack_locally(tokenizer_file, capacity, True), BINS).write.parquet(path)
    bins = docs.sparkSession.read.parquet(path)
    moved = _joined_bins(bins.select("node", "bin", "fill"), capacity, nearly_full)
    columns = ["tokens", "doc_ids", "starts"]
    parts = bins.where(F.col("fill") < nearly_full).join(moved, "bin").groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("shift", *columns))).alias("parts"))
    starts = F.transform("parts", lambda p: F.transform(p["starts"], lambda s: (s + p["shift"]).cast("int")))
    joined = parts.select("sequence_id", F.flatten("parts.tokens").alias("tokens"), F.flatten("parts.doc_ids").alias("doc_ids"),
                          F.flatten(starts).alias("starts"))
    return bins.where(F.col("fill") >= nearly_full).select(F.col("bin").alias("sequence_id"), *columns).unionByName(joined)
