"""Packing and mixing on small made-up documents."""

import os
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shardfit.llm import packing
from shardfit.llm.mixing import mix_sources, mixed_documents
from shardfit.llm.packing import pack_documents, pack_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "Hello, wörld! it's 12 o'clock.", "naïve€, café... a.b!c   x", "<|endoftext|> word", "A<|startoftext|>B.<|endoftext|><|EndOfText|>", "the cat " * 900] * 4


def test_every_token_is_packed_once(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, bin int").repartition(3)
    got = pack_documents(docs, TOKENIZER, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        rows = got[got.doc_id == i].sort_values("piece")
        assert rows.start.tolist() == list(range(0, len(ids), 512)) and rows.length.sum() == len(ids)
        assert rows.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 512].tobytes()) for a in range(0, len(ids), 512)]
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 512
    assert got.sequence_id.nunique() <= got.length.sum() / 512 + 2


def test_sequences_give_back_the_ids(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, bin int").repartition(3)
    tokenizer, found = Tokenizer.from_file(TOKENIZER), {}
    for r in pack_sequences(docs, TOKENIZER, capacity=512).collect():
        assert 0 < len(r.tokens) <= 512 and r.starts[0] == 0
        for doc, a, b in zip(r.doc_ids, r.starts, [*r.starts[1:], len(r.tokens)]):
            found.setdefault(doc, []).append(r.tokens[a:b])
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(map(tuple, found[i])) == sorted(tuple(ids[k:k + 512]) for k in range(0, len(ids), 512))
    assert pack_sequences(docs.limit(0), TOKENIZER).count() == 0


def test_packing_takes_little_memory_beside_the_ids(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    docs = pa.RecordBatch.from_arrays([pa.array(range(4_000)), pa.array(["the cat " * 250] * 4_000)], ["doc_id", "text"])
    run = packing._pack_locally(TOKENIZER, 2048, True)
    list(run(iter([docs.slice(0, 1)])))
    tracemalloc.start()
    try:
        assert sum(len(t) for b in run(iter([docs])) for t in b["tokens"]) == 4_000 * 501
        assert tracemalloc.get_traced_memory()[1] < 5 * packing.HELD_ID_BYTES
    finally:
        tracemalloc.stop()


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", None][i % 4]) for i in range(800)] + [(900, None, "a"), (901, "", "z")]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string")
    mix = mix_sources(docs)
    got = mix.toPandas()
    assert len(got) == len(rows) + 2 and (got.taken <= 2 * got["size"]).all()
    sums = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((sums.taken - sums.target).abs() <= 0.01 * sums.target + 1).all()
    assert got.sort_values(["doc_id", "row"]).taken.tolist() == mix_sources(docs.repartition(5)).toPandas().sort_values(["doc_id", "row"]).taken.tolist()
    assert mixed_documents(docs, mix).count() == got.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_repeated_rows_are_mixed_evenly(spark):
    rows = [(1, "w " * 50, "a")] * 25_000 + [(i, "w " * 50, "a") for i in range(2, 40)] + [(i, "w " * 40, "b") for i in range(50, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    sums = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((sums.taken - sums.target).abs() <= 50).all()
    copies = got[got.doc_id == 1].copies
    assert len(copies) == 25_000 and copies.max() - copies.min() <= 1
