"""Token alignment against both tokenizers on whole texts, made up for the test or given."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shardfit.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a ", "  two  spaces ", "Hello, world's end.", "tabs\t\tand\n\n  lines \n", "naïve café — “quotes” … done", "日本語 のテキスト　です",
         "nbsp  x  y　 z", "a ▁ mark", "</s> <s> <|endoftext|> <0x41>", "=" * 333 + " " * 77 + "-" * 50, "🤖🤖 emoji 🇩🇪", "a\0b",
         "word " * 3000, "x" * 5000, "Привет, мир и люди", "word word other", "don't we're I'LL 123 4567"]


def _expected(rows):
    a_files, b_files = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_files.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    spell_a = lambda i: bytes(letters[c] for c in a_files.id_to_token(i))
    spell_b = lambda i: bytes([int(b_files.id_to_piece(i)[3:5], 16)]) if b_files.is_byte(i) else b_files.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for doc, text in rows:
        a = a_files.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_files.encode(text or "")
        x, y = [spell_a(i) for i in a], [spell_b(i) for i in b]
        groups = []
        if text and b"".join(x) == b"".join(y) == (" " + text).encode():
            i = k = at = to = 0
            group = ([], [])
            while i < len(a) or k < len(b):
                if at <= to:
                    group[0].append(a[i])
                    at, i = at + len(x[i]), i + 1
                else:
                    group[1].append(b[k])
                    to, k = to + len(y[k]), k + 1
                if at == to:
                    groups.append(group)
                    group = ([], [])
        links = Counter((p, q) for g in groups for p in g[0] for q in g[1])
        counts.update(links.keys())
        docs.append((doc, groups, links))
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    for doc, groups, links in docs:
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        yield (doc, sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), sum(links.values()),
               sum(n for k, n in links.items() if counts[k] == best[k[0]]), sum(n * counts[k] for k, n in links.items()),
               sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [1 << 19, 20])
def test_made_up_texts(spark, frequent):
    rows = [*enumerate(TEXTS), (3, "a "), (3, "a "), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(3)
    got = align_tokens(docs, *FILES, frequent=frequent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows), key=str)
    assert align_tokens(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("frequent", [1 << 19, 2000])
def test_given_documents(spark, sf0001, frequent):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    got = align_tokens(docs, *FILES, frequent=frequent).collect()
    assert sorted(map(tuple, got)) == sorted(_expected([(r.doc_id, r.text) for r in docs.collect()]))
