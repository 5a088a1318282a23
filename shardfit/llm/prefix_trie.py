"""The tree of shared beginnings of conversations, built as adaptive radix trees.

Each turn gets an id of fixed width, a digest of its role and text, and a conversation is the bytes of its turns' ids.
Conversations are dealt to tasks by ranges of these keys, and each task builds a radix tree of its own.  A node of
such a tree that lies between two turns is no node of the result; one whose compressed path spans several turns is several.

Only beginnings that the last key of a task shares with the first key of the next lie in more than one tree.  Of
these, each task gives sums that add up, as what they count belongs to the last task that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.session import ensure_checkpoint_dir, join_small, spark_parallelism

WIDTH = 16
TURNS_AT_ONCE = 200_000  # turns that a task builds its tree from, about
NO_ENDS = sha256().hexdigest()


class Few:
    """Up to 16 children, found by searching their bytes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Indexed:
        if (at := self.bytes.find(byte)) >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return Indexed(self).put(byte, node)
        else:
            self.bytes.append(byte)
            self.nodes.append(node)
        return self

    def all(self) -> list[Node]:
        return self.nodes


class Indexed:
    """Up to 48 children, found by an index of all bytes."""

    def __init__(self, few: Few):
        self.nodes, self.index = few.nodes, bytearray(256)
        for k, byte in enumerate(few.bytes):
            self.index[byte] = k + 1

    def get(self, byte: int) -> Node | None:
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if at := self.index[byte]:
            self.nodes[at - 1] = node
        elif len(self.nodes) == 48:
            return Full(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        return self

    def all(self) -> list[Node]:
        return self.nodes


class Full:
    """A place for each byte."""

    def __init__(self, indexed: Indexed):
        self.nodes = [indexed.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def all(self) -> list[Node]:
        return [n for n in self.nodes if n]


class Node:
    """The bytes that all keys below have next, those keys that end there, and the others by their next byte."""

    __slots__ = ("path", "ends", "children")

    def __init__(self, path: bytes, ends: list[int]):
        self.path, self.ends, self.children = path, ends, Few()


def shared_bytes(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)))


def radix_tree(keys: list[bytes]) -> Node:
    """An adaptive radix tree; ``ends`` hold positions in ``keys``."""
    root = Node(b"", [])
    for i, key in enumerate(keys):
        node, at = root, 0
        while True:
            same = len(node.path) if key.startswith(node.path, at) else shared_bytes(node.path, key[at:at + len(node.path)])
            at += same
            if same < len(node.path):
                rest = Node(node.path[same + 1:], node.ends)
                rest.children, byte = node.children, node.path[same]
                node.path, node.ends, node.children = node.path[:same], [], Few().put(byte, rest)
            if at == len(key):
                node.ends.append(i)
                break
            below = node.children.get(key[at])
            if below is None:
                node.children = node.children.put(key[at], Node(key[at + 1:], [i]))
                break
            node, at = below, at + 1
    return root


def turn_nodes(root: Node) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes at whole turns, parents first: each one's parent, its depth in turns, and where keys end (node, key)."""
    parent, depth, end_node, end_key = [-1], [0], [], []
    left = [(root, 0, 0)]
    while left:
        node, above, at = left.pop()
        to = at + len(node.path)
        for turn in range(max(1, -(-at // WIDTH)), to // WIDTH + 1):
            parent.append(above)
            depth.append(turn)
            above = len(parent) - 1
        end_node += [above] * len(node.ends)
        end_key += node.ends
        left += [(n, above, to + 1) for n in node.children.all()]
    return tuple(np.array(x, np.int64) for x in (parent, depth, end_node, end_key))


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, path binary, parent_path binary, first_end long, ends binary")


def _paths(key: bytes, shared: int) -> list[bytes]:
    """A digest for each whole turn among the first ``shared`` bytes of a key; none if that is negative."""
    made = blake2b(digest_size=16)
    out = [made.digest()] if shared >= 0 else []
    for at in range(WIDTH, shared + 1, WIDTH):
        made.update(key[at - WIDTH:at])
        out.append(made.digest())
    return out


def _build(shared_before: dict[int, int], shared_after: dict[int, int]):
    """The nodes of a task's keys.  Those shared with other tasks have a ``path`` and hold this task's part of the sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table, part = pa.Table.from_batches(rows), TaskContext.get().partitionId()
        ids, keys = table["conv_id"].to_numpy(), table["key"].to_pylist()
        parent, depth, end_node, end_key = turn_nodes(radix_tree(keys))
        size = len(parent)

        # Any key below a node knows the size of the node's last text.
        below = np.full(size, -1)
        below[end_node] = end_key
        n, low = np.bincount(end_node, minlength=size), np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(low, end_node, ids[end_key])
        levels = np.split(order := np.argsort(depth, kind="stable"), np.flatnonzero(np.diff(depth[order])) + 1)[:0:-1]
        for level in levels:
            up = parent[level]
            below[up] = np.maximum(below[up], below[level])
            np.add.at(n, up, n[level])
            np.minimum.at(low, up, low[level])
        sizes = np.frombuffer(b"".join(table["sizes"].to_pylist()), ">i8").astype(np.int64)
        lengths = np.array([len(k) // WIDTH for k in keys])
        text = np.where(depth > 0, np.append(sizes, 0)[(np.cumsum(lengths) - lengths)[below] + depth - 1], 0)

        path: dict[int, bytes] = {}
        owned = np.ones(size, bool)
        at_depth = lambda key: _on_path(keys.index(key), parent, end_node, end_key)
        for key, shared, mine in ((min(keys), shared_before.get(part, -1), True), (max(keys), shared_after.get(part, -1), False)):
            for node, digest in zip(at_depth(key), _paths(key, shared)):
                path[node] = digest
                owned[node] &= mine

        has_children = np.bincount(parent[1:], minlength=size) > 0
        children = np.bincount(parent[1:][owned[1:]], minlength=size)
        leaves = (~has_children & owned).astype(np.int64)
        saved = n * text - text * owned
        for level in levels:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])

        digest, first, ends = np.full(size, NO_ENDS, object), np.full(size, None, object), np.full(size, None, object)
        order = np.lexsort((ids[end_key], end_node))
        for group in np.split(order, np.flatnonzero(np.diff(end_node[order])) + 1):
            node, convs = int(end_node[group[0]]), ids[end_key[group]].tolist()
            said = ",".join(map(str, convs)).encode()
            if node in path:
                first[node], ends[node] = convs[0], said
            else:
                digest[node] = sha256(said).hexdigest()
        up = parent.tolist()
        paths = [path.get(i) for i in range(size)]
        above = [None] + [path.get(i) for i in up[1:]]
        of_parent = [None] + [None if p is not None else int(low[i]) for p, i in zip(above[1:], up[1:])]
        columns = [low, depth, pa.array(of_parent, pa.int64()), n, children, leaves, saved, pa.array(digest, pa.string()),
                   pa.array(paths, pa.binary()), pa.array(above, pa.binary()), pa.array(first, pa.int64()), pa.array(ends, pa.binary())]
        yield from pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns],
                                        [c.split()[0] for c in NODES.split(", ")]).to_batches(20_000)

    return run


def _on_path(key: int, parent: np.ndarray, end_node: np.ndarray, end_key: np.ndarray) -> list[int]:
    """The nodes from the root to the end of a key."""
    node, out = int(end_node[np.flatnonzero(end_key == key)[0]]), []
    while node >= 0:
        out.append(node)
        node = int(parent[node])
    return out[::-1]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's first and last key."""
    low = high = None
    for batch in batches:
        for key in batch["key"].to_pylist():
            low, high = key if low is None else min(low, key), key if high is None else max(high, key)
    if low is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([low]), pa.array([high])], ["part", "low", "high"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = [shared_bytes(a, b) for a, b in zip(batch["high"].to_pylist(), batch["next_low"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["part"], batch["next"], pa.array(n, pa.int64())], ["part", "next", "shared"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each path's ends, which come in order and in pieces."""
    path = made = None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([made.hexdigest()])], ["path", "digest"])
    for batch in batches:
        for p, ends in zip(batch["path"].to_pylist(), batch["ends"].to_pylist()):
            if p != path:
                if made:
                    yield row()
                path, made = p, sha256(ends)
            else:
                made.update(b"," + ends)
    if made:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    Takes ``turns`` with ``conv_id``, ``turn``, ``role`` and ``text``, in order of ``turn`` (null first, ties in an order of
    their contents that is always the same); a null role or text is empty.  ``conversations`` may name further ones by ``conv_id``, which have no turns.  Other
    columns are ignored, and so are rows without a ``conv_id``.  Repeated rows are turns of their own.  Without
    conversations there are no rows.  Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, itself included), ``saved_tokens`` (UTF-8 bytes of
    repeated texts below, itself included) and ``ends_sha256``, of the ids of conversations that end there, in order.

    A conversation is held as one key, of 16 bytes a turn.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"),
                    F.octet_length(text).cast("long").alias("size"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    told = turns.where("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    size = lambda t: F.lpad(F.hex(t["size"]), 16, "0")
    keys = told.select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: t["id"]), "")).alias("key"),
                       F.unhex(F.array_join(F.transform("t", size), "")).alias("sizes"))
    if conversations is not None:
        none = ids.where("conv_id is not null").distinct().join(told.select("conv_id"), "conv_id", "left_anti")
        keys = keys.unionByName(none.select("conv_id", F.lit(b"").alias("key"), F.lit(b"").alias("sizes")))
    parts = max(spark_parallelism(spark), turns.count() // turns_at_once + 1)
    keys = keys.repartitionByRange(parts, "key", "conv_id").checkpoint()

    edges = keys.select("key").mapInArrow(_edges, "part int, low binary, high binary")
    order = Window.orderBy("part")  # one row a task
    overlaps = (edges.select("part", "high", F.lead("part").over(order).alias("next"), F.lead("low").over(order).alias("next_low"))
                .where("next is not null").mapInArrow(_overlaps, "part int, next int, shared long").collect())
    build = _build({r["next"]: r["shared"] for r in overlaps}, {r["part"]: r["shared"] for r in overlaps})
    nodes = keys.mapInArrow(build, NODES).checkpoint()

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parted = nodes.where("path is not null")
    digests = (parted.where("ends is not null").select("path", "first_end", "ends").repartition("path")
               .sortWithinPartitions("path", "first_end").select("path", "ends").mapInArrow(_digests, "path binary, digest string"))
    shared = (parted.groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_path").alias("parent_path"), *sums)
              .join(digests, "path", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).checkpoint())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.where("path is null")
    below = own.where("parent_path is not null").select(*columns, "parent_path").drop("parent_conv_id").unionByName(
        shared.where("parent_path is not null").select(*[c for c in columns if c != "parent_conv_id"], "parent_path"))
    above = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return (own.where("parent_path is null").select(columns)
            .unionByName(shared.where("parent_path is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .unionByName(join_small(below, above, "parent_path", small_rows=shared.count()).select(columns)))
