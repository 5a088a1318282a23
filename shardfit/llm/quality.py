"""Text quality by co-training two classifiers, one on a document's text and one on what is known about it.

Both start from the labelled rows of a bounded sample.  In each round, either one labels the unlabelled rows of
which it is surest, for the other to learn from.  Held-out labels then calibrate and weigh the two views together, and
all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.columnar import slices, utf8, word_hashes, words

SAMPLE = 40_000  # expected unlabelled documents that the classifiers learn from
LABELLED = 20_000  # expected labelled ones
ROUNDS = 4
SURE = 0.95
FIGURES = 10
BUCKET_BITS = 5  # of hashes, for runs of bytes and for pairs of words
BUCKETS = 1 << BUCKET_BITS
FEATURES = FIGURES + 2 * BUCKETS
_MIX = 0x9E3779B97F4A7C15
LOST_GOOD = 3  # bad documents that may be kept rather than lose a good one
_CLASSES = np.zeros((5, 256), bool)
_CLASSES[0, ord("A"):ord("Z") + 1] = True
_CLASSES[1, ord("0"):ord("9") + 1] = True
_CLASSES[2, [*b".,;:?'\"-()"]] = True
_CLASSES[3, [*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = True
_CLASSES[4, ord("\n")] = True


def _shares(slot: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The roots of the shares of slots in each text, from the slots of all and how many precede each text."""
    n = len(before) - 1
    row = np.repeat(np.arange(n) * BUCKETS, np.diff(before))
    counts = np.bincount(row + slot, minlength=n * BUCKETS).reshape(n, BUCKETS)
    return np.sqrt(counts / np.maximum(np.diff(before), 1)[:, None])


def text_features(texts: pa.Array) -> np.ndarray:
    """What the text view of a document sees.

    First come shares of byte classes (their roots, as small shares tell most), length and variety of words, and words that
    repeat the one before; then the shares of hashed runs of three bytes, and of hashed pairs of words.
    """
    data, off = utf8(texts)
    size = np.maximum(np.diff(off), 1)
    starts, ends, before = words(data, off)
    h = word_hashes(data, starts, ends)
    n = np.maximum(np.diff(before), 1)
    per = lambda v, at: np.diff(np.append(0, np.cumsum(v))[at])
    same = np.append(h[1:] == h[:-1], False)
    same[before[1:-1][before[1:-1] > 0] - 1] = False
    distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(before[:-1], before[1:])])
    columns = [np.sqrt(per(c[data], off) / size) for c in _CLASSES]
    length = per(ends - starts, before) / n
    columns += [np.log1p(np.diff(before)), length, np.sqrt(per(same, before) / n), distinct / n ** 0.8,
                per(np.minimum(ends - starts, 60) > 25, before) / n]
    runs = (data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]) * np.uint32(2654435761) if len(data) > 2 else data[:0]
    at = np.minimum(off, len(runs))
    pairs = (h[:-1] * np.uint64(3) + h[1:]) * np.uint64(_MIX) if len(h) > 1 else h[:0]
    return np.column_stack([*columns, _shares(runs >> (runs.dtype.itemsize * 8 - BUCKET_BITS), at),
                            _shares((pairs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.minimum(before, len(pairs)))])


def _about(source: list, lang: list, chars: list, rates: dict) -> np.ndarray:
    """Metadata features: how good labelled documents of the source and language are, and the length given."""
    n = np.array([c if c is not None and c >= 0 else 0 for c in chars], float)
    missing = np.array([c is None for c in chars], float)
    return np.column_stack([[rates["source"].get(s, 0.0) for s in source], [rates["lang"].get(x, 0.0) for x in lang],
                            np.log1p(n), np.log1p(n) ** 2, missing])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps on standardised columns; weights for raw columns, bias last.

    The many columns behind the first ``FIGURES`` each tell little, and are held to small weights.
    """
    mean, dev = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / dev, np.ones(len(x))])
    b = np.zeros(z.shape[1])
    penalty = np.append(np.where(np.arange(x.shape[1]) < FIGURES, 0.1, 1000.0), 1e-6)
    for _ in range(50):
        p = _sigmoid(z @ b)
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty), z.T @ (y - p) - penalty * b)
        b += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    w = b[:-1] / dev
    return np.append(w, b[-1] - w @ mean)


def _sigmoid(m: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(m / 2))


def _score(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    text: np.ndarray
    about: np.ndarray
    blend: np.ndarray  # weights of the two views' scores and a bias, fitted on held-out labels
    rates: dict
    threshold: float

    def probability(self, text: np.ndarray, about: np.ndarray) -> np.ndarray:
        views = np.column_stack([_score(text, self.text), _score(about, self.about)])
        return _sigmoid(_score(views, self.blend))


def _least_error(p: np.ndarray, labels: np.ndarray) -> float:
    """The threshold of least weighted error over both classes, in the middle of the gap that it falls in.

    A few wrong labels add about the same to the error of every threshold, so they hardly move it.
    """
    order = np.argsort(p, kind="stable")
    p, good = p[order], labels[order] == 1
    lost = np.append(0, np.cumsum(good))
    kept = np.count_nonzero(~good) - np.append(0, np.cumsum(~good))
    edges = np.concatenate([[0.0], p, [1.0]])
    error = np.where(edges[1:] > edges[:-1], LOST_GOOD * lost + kept, np.inf)
    k = int(np.argmin(error))
    return float((edges[k] + edges[k + 1]) / 2)


def co_train(text: np.ndarray, source: list, lang: list, chars: list, labels: np.ndarray, rounds: int = ROUNDS,
             seed: int = 5) -> QualityModel:
    """Fits both views from rows with labels 0, 1 or NaN (unlabelled).  A quarter of the labels is held out."""
    known = ~np.isnan(labels)
    held = known & (np.random.default_rng(seed).random(len(labels)) < 0.25)
    learn = known & ~held
    if len(np.unique(labels[learn])) < 2 or len(np.unique(labels[held])) < 2:
        if len(labels):
            raise ValueError("quality training needs good and bad labelled documents, some of each held out")
        return QualityModel(np.zeros(FEATURES + 1), np.zeros(6), np.zeros(3), {"source": {}, "lang": {}}, 0.0)
    rates = {}
    for name, values in (("source", source), ("lang", lang)):
        sums: dict = {}
        for v, y in zip((v for v, k in zip(values, learn) if k), labels[learn]):
            s = sums.setdefault(v, [0.0, 0.0])
            s[0] += y - labels[learn].mean()
            s[1] += 1
        rates[name] = {v: s / (n + 20) for v, (s, n) in sums.items()}
    views = [text, _about(source, lang, chars, rates)]
    taught = [np.where(learn, labels, np.nan) for _ in views]
    for step in range(rounds + 1):
        fits = [_logistic(v[~np.isnan(t)], t[~np.isnan(t)]) for v, t in zip(views, taught)]
        if step < rounds:
            for k in (0, 1):
                p = _sigmoid(_score(views[k], fits[k]))
                sure = ~known & np.isnan(taught[1 - k]) & (np.maximum(p, 1 - p) > SURE)
                # The surest rows first, a quarter of those left in each round.
                best = np.flatnonzero(sure)[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")]
                best = best[:len(best) // 4 + 1]
                taught[1 - k][best] = p[best] > 0.5
    scores = np.column_stack([_score(v, w) for v, w in zip(views, fits)])
    blend = _logistic(scores[held], labels[held])
    if (blend[:-1] < 0).any():  # a view that speaks against the held-out labels tells nothing
        blend = _logistic(scores[held] * (blend[:-1] > 0), labels[held]) * np.append(blend[:-1] > 0, True)
    p = _sigmoid(_score(scores, blend))
    return QualityModel(*fits, blend, rates, _least_error(p[held], labels[held]))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS,
                  labelled: int = LABELLED) -> QualityModel:
    """Co-trains on about ``labelled`` documents with labels and ``sample`` others, chosen by a hash of ``doc_id``.

    Only features of these reach the driver, one row an id; documents without an id aren't learned from.  Labels other
    than 0 and 1 don't count; a document labelled both ways has no label.  Without documents, the model keeps everything.
    """
    docs = docs.select("doc_id", "source", "lang", "n_chars", "text")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
             .select("doc_id", F.col("low").cast("double").alias("quality"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    # Few enough to broadcast, so that no text is shuffled.
    marks = F.broadcast(marks.where(chance < min(1.0, labelled / max(1, marks.count()))))
    part = min(1.0, sample / max(1, docs.count()))
    chosen = docs.join(marks, "doc_id", "left").where(
        F.col("doc_id").isNotNull() & (F.col("quality").isNotNull() | (chance < part)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                x = text_features(piece["text"]).astype(np.float32)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["source"], piece["lang"], piece["n_chars"], rows,
                                                  piece["quality"]], ["doc_id", "source", "lang", "n_chars", "x", "quality"])

    columns = ["source", "lang", "n_chars", "x", "quality"]
    rows = (chosen.select("doc_id", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"), "text", "quality")
            .mapInArrow(features, "doc_id long, source string, lang string, n_chars long, x array<float>, quality double")
            .groupBy("doc_id").agg(F.min(F.struct(*columns)).alias("r")).select("doc_id", "r.*").toPandas())
    rows = rows.sort_values("doc_id", kind="stable")
    plain = lambda c: [None if v != v else v for v in rows[c]]
    return co_train(np.vstack(rows["x"]) if len(rows) else np.zeros((0, FEATURES)), plain("source"), plain("lang"), plain("n_chars"), rows["quality"].to_numpy(float), rounds)


SCORES = "doc_id long, probability double, kept boolean"


def score_quality(docs: DataFrame, model: QualityModel, keep_columns: bool = False) -> DataFrame:
    """Each document's probability of good quality, and whether it is kept.

    Takes ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, each of which may be null.  With
    ``keep_columns`` the documents that are kept come back with their own columns instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                about = _about(*(piece[c].to_pylist() for c in ("source", "lang", "n_chars")), model.rates)
                p = model.probability(text_features(piece["text"]), about)
                kept = p >= model.threshold
                yield piece.filter(pa.array(kept)) if keep_columns else pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(p), pa.array(kept)], ["doc_id", "probability", "kept"])

    if keep_columns:
        return docs.mapInArrow(run, docs.schema)
    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(run, SCORES)
