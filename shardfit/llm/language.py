"""Language identification by fusion of text, declared language, address suffix and host.

The text gives each language a likelihood from byte trigrams.  What pages declare, where their addresses end and
which host they come from is weighed by how it goes with the text's languages over all rows: three grouped sums.  A
host's prior is smoothed towards its domain's, and that towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.columnar import slices, utf8
from shardfit.session import ensure_checkpoint_dir

SLOTS = 1 << 13
SAMPLE = 2000  # expected training texts per language
DISCOUNT = 0.1  # trigrams overlap and repeat, so each counts for a tenth of an independent one
SMOOTHING = 10.0  # texts that a host needs to weigh as much as its domain
# Input columns of these names give way to the ones made here.
OWN_COLUMNS = ["text", "markup", "evidence", "by_text", "tag", "suffix", "domain", "p", "language", "probability",
               "text_language", "kept", "trigrams", "of_tag", "of_suffix", "of_host", "of_domain"]
_MARKUP = r"(?is)<(script|style)\b.*?</(script|style)>|<!--.*?-->|<[^>]*>"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A slot for each byte trigram, A-Z as a-z."""
    b = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    return ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 13)


def _visible(texts: pa.Array, markup: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string())
    if not pc.any(markup).as_py():
        return texts
    return pc.if_else(markup, pc.replace_substring_regex(texts, _MARKUP, " "), texts)


@dataclass
class TextModel:
    table: np.ndarray  # log probability of each trigram slot, a row per language
    floor: np.ndarray  # mean log probability of a trigram that texts of the language keep above
    spread: np.ndarray  # deviation of the log probability of a single trigram


def train_text_model(texts: DataFrame, sample: int = SAMPLE) -> tuple[list[str], TextModel]:
    """Languages and their model of trigram slots, from rows of ``text`` and ``language``.

    About ``sample`` texts of each language are used, chosen by a hash of the text.  A language's floor lies one
    deviation of a trigram below what 99% of its texts reach, each measured without its own trigrams.
    """
    known = texts.where(F.col("language").isNotNull() & (F.length("text") > 2))
    sizes = {r["language"]: r["n"] for r in known.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], TextModel(np.zeros((0, SLOTS)), np.zeros(0), np.zeros(0))
    chance = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))]), F.col("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, off = utf8(part["text"])
                slots = _trigrams(data)
                for name, a, b in zip(part["language"].to_pylist(), off[:-1], off[1:] - 2):
                    own = np.bincount(slots[a:b], minlength=SLOTS)
                    sums[name] = sums[name] + own if name in sums else own
        for name, s in sums.items():
            at = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(s[at])],
                                             ["language", "slot", "n"])

    picked = known.where(F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53)) < chance)
    rows = (picked.select("text", "language").mapInArrow(count, "language string, slot long, n long")
            .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["language"].unique())
    counts = np.full((len(names), SLOTS), 0.5)
    counts[rows["language"].map(names.index).to_numpy(int), rows["slot"].to_numpy(int)] += rows["n"].to_numpy(float)
    share = counts / counts.sum(axis=1, keepdims=True)
    table = np.log(share)
    spread = np.sqrt((share * table ** 2).sum(axis=1) - (share * table).sum(axis=1) ** 2)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, off = utf8(part["text"])
                slots = _trigrams(data)
                means = []
                for name, a, b in zip(part["language"].to_pylist(), off[:-1], off[1:] - 2):
                    at, own = np.unique(slots[a:b], return_counts=True)
                    others = counts[names.index(name)]
                    means.append(own @ np.log(np.maximum(others[at] - own, 0.5) / max(others.sum() - own.sum(), 1.0)) / own.sum())
                yield pa.RecordBatch.from_arrays([part["language"], pa.array(means, pa.float64())], ["language", "mean"])

    low = {r["language"]: r["low"] for r in picked.select("text", "language").mapInArrow(reach, "language string, mean double")
           .groupBy("language").agg(F.percentile_approx("mean", 0.01).alias("low")).collect()}
    return names, TextModel(table, np.array([low[k] for k in names]) - spread, spread)


def _text_evidence(model: np.ndarray, keys: list[str]):
    """Log likelihood of each text under each language, discounted; zeros for texts of under three bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.ascontiguousarray(model.T, dtype=np.float32)
        n = table.shape[1]
        for batch in batches:
            for part in slices(batch, "text"):
                data, off = utf8(_visible(part["text"], part["markup"]))
                scores = np.zeros((part.num_rows, n))
                if len(data) > 2:
                    slots = _trigrams(data)
                    ends = np.clip(off - 2, 0, len(slots))
                    for k in range(n):
                        sums = np.append(0.0, np.cumsum(table[:, k][slots], dtype=np.float64))
                        begin = np.minimum(off[:-1], len(slots))
                        scores[:, k] = sums[np.maximum(ends[1:], begin)] - sums[begin]
                flat = pa.array((scores * DISCOUNT).ravel())
                evidence = pa.ListArray.from_arrays(pa.array(np.arange(0, scores.size + 1, n, dtype=np.int32)), flat)
                trigrams = pa.array(np.maximum(np.diff(off) - 2, 0).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), evidence, trigrams], [*keys, "evidence", "trigrams"])

    return run


def _softmax(scores: Column) -> Column:
    bound = F.transform(F.array(F.struct(scores.alias("s"), F.array_max(scores).alias("top"))),
                        lambda x: F.transform(x["s"], lambda v: F.exp(v - x["top"])))[0]
    return F.transform(F.array(bound), lambda e: F.transform(
        e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))[0]


def identify_languages(rows: DataFrame, languages: list[str], model: TextModel, least: float = 0.5) -> DataFrame:
    """The most probable language of each row, from all its evidence.

    Takes ``text``, ``markup`` (whether the text is HTML, whose tags, scripts and styles don't count), ``declared``,
    ``host`` and any other columns, which are returned unless named as in ``OWN_COLUMNS``.  Evidence that is null doesn't count; a declaration counts by
    its first subtag.  Adds ``language``, ``probability``, ``text_language`` (by text alone) and ``kept``:
    whether ``probability`` is at least ``least`` and the text, if any, is about as likely as known texts of the
    language.  So texts in none of ``languages`` aren't kept.  Ties go to the first language by name.  A row without
    any evidence has neither language nor probability and isn't kept, nor has any row without ``languages``.  Each row's own text is left out of its host's sums.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n = len(languages)
    keys = [c for c in rows.columns if c not in OWN_COLUMNS]
    types = dict(rows.dtypes)
    if not languages:
        none = lambda t: F.lit(None).cast(t)
        return rows.select(*keys, none("string").alias("language"), none("double").alias("probability"), none("string").alias("text_language"),
                           F.lit(False).alias("kept"))
    schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + ["evidence array<double>", "trigrams long"])
    text = F.coalesce("markup", F.lit(False))
    base = rows.withColumn("markup", text).mapInArrow(_text_evidence(model.table, keys), schema)
    labels = F.split("host", r"\.")
    base = base.withColumns({
        "by_text": _softmax(F.col("evidence")), "tag": F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]+)", 1)),
        "suffix": F.when(F.size(labels) > 1, F.element_at(labels, -1)),
        "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")}).checkpoint()

    total = [F.sum(F.col("by_text")[k]) for k in range(n)]
    sums = lambda by, name: (base.where(F.col(by).isNotNull()).groupBy(F.col(by).alias(name))
                             .agg(F.array(*total).alias(f"{name}_sums")))
    whole = base.agg(F.array(*total)).first()[0]
    whole = np.array([x or 0.0 for x in whole]) + 1.0
    prior = F.lit((whole / whole.sum()).tolist())

    def likelihood(column: str) -> Column:
        """How usual the value is among rows of each language; no evidence where it is null."""
        per = F.zip_with(column, F.lit(whole.tolist()), lambda s, w: F.log((s + 0.1) / (w + 1.0)))
        return F.coalesce(per, F.lit([0.0] * n))

    def smoothed(own: Column, towards: Column) -> Column:
        return F.transform(F.array(F.struct(own.alias("s"), towards.alias("t"))), lambda x: F.zip_with(
            x["s"], x["t"], lambda s, t: (F.greatest(s, F.lit(0.0)) + SMOOTHING * t)
            / (F.aggregate(x["s"], F.lit(0.0), lambda a, b: a + F.greatest(b, F.lit(0.0))) + SMOOTHING)))[0]

    fused = base
    for by, name in (("tag", "of_tag"), ("suffix", "of_suffix"), ("host", "of_host"), ("domain", "of_domain")):
        fused = fused.join(sums(by, name), F.col(by) == F.col(name), "left").drop(name)
    without = lambda c: F.coalesce(F.zip_with(c, "by_text", lambda s, p: s - p), F.lit([0.0] * n))
    host_prior = smoothed(without("of_host_sums"), smoothed(without("of_domain_sums"), prior))
    parts = F.arrays_zip(F.col("evidence").alias("e"), likelihood("of_tag_sums").alias("d"),
                         likelihood("of_suffix_sums").alias("s"), host_prior.alias("h"))
    names = F.lit(languages)
    fused = fused.withColumn("p", _softmax(F.transform(parts, lambda x: x["e"] + x["d"] + x["s"] + F.log(x["h"]))))
    best = lambda c: F.element_at(names, F.array_position(c, F.array_max(c)).cast("int"))
    at = F.array_position("p", F.array_max("p")).cast("int")
    of = lambda values: F.element_at(F.lit(values.tolist()), at)
    # Neighbouring trigrams share bytes, so a text has about a third as many independent ones.
    slack = 3 * of(model.spread) * F.sqrt(3 / F.col("trigrams"))
    likely = F.element_at("evidence", at) / DISCOUNT / F.col("trigrams") >= of(model.floor) - slack
    known = (F.col("trigrams") > 0) | (F.coalesce("tag", F.lit("")) != "") | F.col("host").isNotNull()
    kept = known & (F.array_max("p") >= least) & F.when(F.col("trigrams") > 0, likely).otherwise(True)
    return fused.select(*keys, F.when(known, best(F.col("p"))).alias("language"), F.when(known, F.array_max("p")).alias("probability"),
                        F.when(F.col("trigrams") > 0, best(F.col("by_text"))).alias("text_language"), kept.alias("kept"))
