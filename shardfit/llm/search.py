"""Exact BM25 top-k search with block-max pruning.

Documents are indexed once.  Every task scores its documents, some thousands at a time, with statistics of the whole corpus,
so the best of all tasks are the best of all documents.  A search of a small part of the documents gives each query a score to
start from, which its ``k`` best documents reach.  As in WAND, the lists of rare terms are followed first.  Those of frequent terms
are only followed for a query in blocks of documents that they could still bring up to its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shardfit.llm.columnar import mix, ranges, slices, utf8, word_hashes, words
from shardfit.session import ensure_checkpoint_dir, run_id, spark_parallelism

K1, B = 1.2, 0.75
SHARD, BLOCK, TILE = 4096, 128, 256
SHARD_BYTES = 16 << 20  # of terms
COMMON = 0.04  # part of a shard's documents from which on a term is scored as a matrix row
STARTED_FROM = 16  # one document in so many gives the scores to start from
QUERY_WORDS = 4_000_000  # distinct words of the queries that are searched for in one pass
QUERY_ROWS = 100_000  # and the queries themselves
INDEX = "doc_id long, size long, terms binary, counts binary"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word hash and count of each text's distinct words, and the texts' lengths in words."""
    data, off = utf8(texts)
    starts, ends, before = words(data, off)
    h, length = word_hashes(data, starts, ends), np.diff(before)
    doc, term, count = [], [], []
    for i, (a, b) in enumerate(zip(before[:-1], before[1:])):
        t, n = np.unique(h[a:b], return_counts=True)
        doc.append(np.full(len(t), i))
        term.append(t)
        count.append(n)
    return np.concatenate(doc), np.concatenate(term), np.concatenate(count), length


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's length, distinct terms in order, and how often it holds them."""
    for batch in batches:
        for part in slices(batch, "text"):
            doc, term, count, length = _terms(part["text"])
            off = np.searchsorted(doc, np.arange(part.num_rows + 1))
            packed = [pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((off * v.itemsize).astype(np.int32)), pa.py_buffer(v)])
                      for v in (term, count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(length), *packed], ["doc_id", "size", "terms", "counts"])


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a binary column, and how many each row has."""
    a = column.cast(pa.large_binary())
    _, off, data = a.buffers()
    off = np.frombuffer(off, np.int64)[a.offset:a.offset + len(a) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]].view(kind), np.diff(off) // np.dtype(kind).itemsize


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of an index, some thousands at a time."""
    held, rows, size = [], 0, 0
    for batch in batches:
        for part in slices(batch, "terms", SHARD_BYTES // 8):
            held.append(part)
            rows, size = rows + part.num_rows, size + part["terms"].nbytes
            if rows >= SHARD or size >= SHARD_BYTES:
                yield pa.concat_batches(held)
                held, rows, size = [], 0, 0
    if held:
        yield pa.concat_batches(held)


def _document_counts(vocabulary: np.ndarray):
    """How many documents hold each query word, and how many documents and words there are (terms -1 and -2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 2, np.int64)
        for shard in _shards(batches):
            distinct, n = np.unique(_numbers(shard["terms"], np.uint64)[0], return_counts=True)
            at = np.minimum(np.searchsorted(vocabulary, distinct), len(vocabulary) - 1)
            known = vocabulary[at] == distinct
            sums[at[known]] += n[known]
            sums[-2:] += shard.num_rows, int(np.asarray(shard["size"]).sum())
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["term", "n"])

    return run


def _first_copies(ids: np.ndarray, size: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """Leaves out documents that ``k`` others with the same words and smaller ids precede in every result."""
    marks = np.zeros(len(ids), np.uint64)
    np.add.at(marks, doc, mix(term ^ mix(count.astype(np.uint64))))
    order = np.lexsort((ids, size, marks))
    new = np.append(True, (np.diff(marks[order]) != 0) | (np.diff(size[order]) != 0))
    begins = np.flatnonzero(new)
    keep = np.zeros(len(ids), bool)
    keep[order] = np.arange(len(ids)) - begins[np.cumsum(new) - 1] < k
    return keep


class _Shard:
    """Documents of a task with the weights of the terms that queries have."""

    def __init__(self, rows: pa.RecordBatch, idf: np.ndarray, vocabulary: np.ndarray, mean: float, k: int):
        ids, size = np.asarray(rows["doc_id"]), np.asarray(rows["size"])
        (term, held), (count, _) = _numbers(rows["terms"], np.uint64), _numbers(rows["counts"], np.int32)
        doc = np.repeat(np.arange(len(ids)), held)
        keep = _first_copies(ids, size, doc, term, count, k)
        by_term = np.argsort(term)
        sorted_terms = term[by_term]
        cuts = np.flatnonzero(np.append(True, sorted_terms[1:] != sorted_terms[:-1])[:len(term)])
        at = np.minimum(np.searchsorted(vocabulary, sorted_terms[cuts]), len(vocabulary) - 1)
        at[vocabulary[at] != sorted_terms[cuts]] = -1
        at = np.repeat(at, np.diff(cuts, append=len(term)))
        known = (at >= 0) & keep[doc[by_term]]
        by_term, at = by_term[known], at[known]
        doc, count = doc[by_term], count[by_term]
        weight = idf[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[doc] / mean))
        found = np.bincount(at, minlength=len(idf))
        common = np.flatnonzero(found > COMMON * len(ids))
        self.row = np.full(len(idf), -1, np.int32)
        self.row[common] = np.arange(len(common))
        frequent = self.row[at] >= 0
        # Documents that frequent terms can give most come first, so that few blocks hold such documents.
        gain = np.bincount(doc[frequent], weight[frequent], minlength=len(ids))
        order = np.argsort(-gain, kind="stable")
        place = np.argsort(order)
        self.docs, self.width = ids[order], -(-len(ids) // BLOCK) * BLOCK
        self.gain = gain[order][::BLOCK]
        self.dense = np.zeros((len(common), self.width), np.float32)
        self.dense[self.row[at[frequent]], place[doc[frequent]]] = weight[frequent]
        self.maxima = self.dense.reshape(len(common), self.width // BLOCK, BLOCK).max(axis=2)
        self.rare_doc, self.rare_weight = place[doc[~frequent]].astype(np.int32), weight[~frequent].astype(np.float32)
        found[common] = 0
        self.count, self.start = found.astype(np.int32), (np.cumsum(found) - found).astype(np.int32)
        # The same terms document by document, for exact scores.
        self.end = np.cumsum(held)[order]
        self.held = held[order]
        self.term, self.weight = np.zeros(len(term), np.int32), np.zeros(len(term))
        self.term[by_term], self.weight[by_term] = at, weight

    def reached(self, query: np.ndarray, term: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a document whose score may be among the query's ``k`` best and at least ``least``."""
        has = np.zeros((len(least), len(self.dense)), np.float32)
        row = self.row[term]
        has[query[row >= 0], row[row >= 0]] = 1
        scores = np.zeros((len(least), self.width), np.float32)
        rare = self.count[term] > 0
        count = self.count[term[rare]]
        ends = np.cumsum(count, dtype=np.int32)
        at = np.arange(count.sum(), dtype=np.int32) + np.repeat(self.start[term[rare]] - (ends - count), count)
        to = np.repeat((query[rare] * self.width).astype(np.int32), count) + self.rare_doc[at]
        np.add.at(scores.reshape(-1), to, self.rare_weight[at])
        # Sums of n positive numbers in single precision are off by less than n parts in 2**23.
        slack = 1 - (np.bincount(query, minlength=len(least)) + 8) * 2.0**-23
        least = least * slack
        bound = scores.reshape(len(least), -1, BLOCK).max(axis=2) + np.minimum(has @ self.maxima, self.gain)
        opened = bound >= (least * slack)[:, None]
        for b in np.flatnonzero(opened.any(axis=0)):
            some, block = opened[:, b], slice(b * BLOCK, (b + 1) * BLOCK)
            if 2 * np.count_nonzero(some) > len(some):  # then leaving queries out costs more than it saves
                scores[:, block] += has @ self.dense[:, block]
            else:
                scores[some, block] += has[some] @ self.dense[:, block]
        if len(new := np.flatnonzero(least <= 0)) and self.width > k:
            least[new] = np.partition(scores[new], -k, axis=1)[:, -k] * slack[new] ** 2
        return np.nonzero(scores >= np.maximum(least, 1e-12).astype(np.float32)[:, None])

    def score(self, terms: np.ndarray, at: np.ndarray, mine: np.ndarray) -> np.ndarray:
        """Exact scores of the documents at some places for a query; ``mine`` is false for all terms before and after."""
        mine[terms] = True
        held = self.held[at]
        part = ranges(self.end[at] - held, held)
        scores = np.bincount(np.repeat(np.arange(len(at)), held), self.weight[part] * mine[self.term[part]], minlength=len(at))
        mine[terms] = False
        return np.round(scores, 9)


def _search(queries: list[np.ndarray], ids: np.ndarray, least: np.ndarray, idf: np.ndarray, vocabulary: np.ndarray, mean: float, k: int):
    """The ``k`` best documents of a task for every query, given as term numbers, of those that score ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor, mine = least.copy(), np.zeros(len(idf), bool)
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for rows in _shards(batches):
            shard = _Shard(rows, idf, vocabulary, mean, k)
            found = [best]
            order = np.argsort(floor, kind="stable")
            for first in range(0, len(queries), TILE):
                tile = order[first:first + TILE]
                terms = [queries[i] for i in tile]
                number = np.repeat(np.arange(len(tile)), [*map(len, terms)])
                q, at = shard.reached(number, np.concatenate(terms), floor[tile], k)
                cuts = np.flatnonzero(np.diff(q, prepend=-1))
                for i, places in zip(q[cuts], np.split(at, cuts[1:])):
                    scores = shard.score(terms[i], places, mine)
                    good = scores >= max(floor[tile[i]], 1e-9)
                    found.append([np.full(np.count_nonzero(good), tile[i]), shard.docs[places[good]], scores[good]])
            q, doc, score = (np.concatenate([f[j] for f in found]) for j in range(3))
            order = np.lexsort((doc, -score, q))
            q = q[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            best = [q[rank < k], doc[order][rank < k], score[order][rank < k]]
            full = rank == k - 1
            floor[q[full]] = score[order][full]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "doc_id", "score"])

    return run


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of highest BM25 score for each query, best first, ties by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and ``text``; rows without an id don't count.  Each
    distinct word of a query counts once, A-Z as a-z.  Only documents that share a word with a query are returned, so a query
    without words has none.  Repeated documents are found each.  The index of the documents is written below the session's
    checkpoint folder.  Queries are searched for in blocks of a bounded number of words, with passes over the index for
    each.  Returns ``query_id``, ``doc_id``, ``score`` and ``rank``.
    """
    spark = docs.sparkSession
    queries = queries.where("query_id is not null").select("query_id", "text")
    size = queries.agg(F.sum(F.length("text")).alias("letters"), F.count("*").alias("n")).first()
    blocks = max((size["letters"] or 0) // (6 * QUERY_WORDS), size["n"] // QUERY_ROWS) + 1
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    index = found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        number, term, _, _ = _terms(rows["text"].combine_chunks())
        if not len(term):
            continue
        if index is None:
            path = f"{ensure_checkpoint_dir(spark)}/search-{run_id()}"
            docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_index, INDEX).write.parquet(path)
            index = spark.read.schema(INDEX).parquet(path)
        vocabulary, at = np.unique(term, return_inverse=True)
        terms = np.split(at, np.searchsorted(number, np.arange(1, rows.num_rows)))
        counts = np.zeros(len(vocabulary) + 2)
        # Each task names every word that it finds, so there is one task a core.
        stats = (index.select("size", "terms").coalesce(spark_parallelism(spark)).mapInArrow(_document_counts(vocabulary), "term long, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
        counts[stats["term"].to_numpy(int)] = stats["n"].to_numpy(float)
        df, total, size = counts[:-2], counts[-2], counts[-1]
        idf = np.log(1 + (total - df + 0.5) / (df + 0.5))
        ids, mean = np.asarray(rows["query_id"]), max(size / max(total, 1), 1e-9)

        def search(part: DataFrame, names: np.ndarray, least: np.ndarray) -> DataFrame:
            return part.mapInArrow(_search(terms, names, least, idf, vocabulary, mean, k), "query_id long, doc_id long, score double")

        # Here a query goes by its number, since ids may repeat.  Each task gets a shard or so, since it has to find k documents for every query.
        few = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(STARTED_FROM)) == 0).coalesce(int(total / STARTED_FROM / SHARD) + 1)
        some = search(few, np.arange(len(ids)), np.zeros(len(ids)))
        start = some.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", "score").toPandas()
        least = np.zeros(len(ids))
        least[start["query_id"].to_numpy(int)] = start["score"].to_numpy(float)
        part = search(index, ids, least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, doc_id long, score double, rank int")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
