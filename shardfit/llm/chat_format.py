"""Chat formatting by columnar byte assembly.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside roles and texts
get a backslash after their first character, which ``read_chat`` takes out again, so that no text can
open or close a turn.  A batch of turns is assembled at once: segment lengths, their running sum and the
target of every byte are computed in numpy, and all bytes are copied into one preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shardfit.llm.columnar import scatter, slices, utf8

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that public chat templates and tokenizers treat as marks.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = rf"([<\[])(\\*)({_REST})"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_REST})")
PART_BYTES = 32 << 20

FORMATTED = "conv_id long, part int, text string, n_turns long, loss_spans array<struct<start: long, length: long>>"
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _assemble(turns: pa.RecordBatch, trained_role: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all turns, each turn's start in them, and start and length of the texts to train on."""
    roles = turns["role"].cast(pa.large_string()).fill_null("")
    trained = np.asarray(pc.equal(roles, trained_role))
    line = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    (role, role_at), (text, text_at) = utf8(escape(line)), utf8(escape(turns["text"]))
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (OPEN, "\n", CLOSE)]
    n = turns.num_rows
    length = np.empty((n, 5), np.int64)
    length[:, 0::2] = [len(m) for m in marks]
    length[:, 1], length[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(length).reshape(n, 5)
    to = ends - length
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, m in enumerate(marks):
        out[to[:, 2 * k, None] + np.arange(len(m))] = m
    scatter(out, to[:, 1], role, role_at[:-1], length[:, 1])
    scatter(out, to[:, 3], text, text_at[:-1], length[:, 3])
    return out, to[:, 0], to[trained, 3], length[trained, 3]


def _conversations(turns: pa.RecordBatch, trained_role: str, first_part: int) -> pa.RecordBatch:
    """One row per run of equal ``conv_id``; the first run continues a conversation if ``first_part`` > 0."""
    out, turn_at, span_at, span_len = _assemble(turns, trained_role)
    begins = _run_starts(turns["conv_id"])
    at = turn_at[begins]
    of = np.searchsorted(at, span_at, "right") - 1
    counts = np.searchsorted(of, np.arange(len(begins) + 1))
    text = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(at, len(out))), pa.py_buffer(out))
    spans = pa.StructArray.from_arrays([pa.array(span_at - at[of]), pa.array(span_len)], ["start", "length"])
    part = np.zeros(len(begins), np.int32)
    part[0] = first_part
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].take(pa.array(begins)), pa.array(part), text.cast(pa.string()),
         pa.array(np.diff(np.append(begins, turns.num_rows))),
         pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans).cast(_SPAN)],
        ["conv_id", "part", "text", "n_turns", "loss_spans"])


def _run_starts(ids: pa.Array) -> np.ndarray:
    v, null = np.asarray(ids.fill_null(0)), np.asarray(ids.is_null())
    return np.flatnonzero(np.r_[True, (v[1:] != v[:-1]) | (null[1:] != null[:-1])])


def format_chat(conversations: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES) -> DataFrame:
    """One formatted text per conversation, with the byte spans of the texts to train on.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns follow one
    another by ``turn``, null first, and those with equal numbers by role and text; repeated rows stay.
    Null roles and texts count as empty, and a null ``conv_id`` is a conversation of its own.  A conversation
    longer than ``part_bytes`` goes on in further rows (``part`` 1, 2, ...), each of whole turns, so that no
    task has to hold one.  Rows of a conversation are adjacent and in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, part, current = 0, 0, None
        for batch in batches:
            for piece in slices(batch, "text"):
                if (held or part) and piece["conv_id"][0].as_py() != current:
                    if held:
                        yield _conversations(_joined(held), trained_role, part)
                    held, size, part = [], 0, 0
                last = int(_run_starts(piece["conv_id"])[-1])
                if last:
                    yield _conversations(_joined([*held, piece.slice(0, last)]), trained_role, part)
                    held, size, part = [], 0, 0
                held.append(piece.slice(last))
                size, current = size + held[-1].nbytes, piece["conv_id"][-1].as_py()
                if size > part_bytes:
                    yield _conversations(_joined(held), trained_role, part)
                    held, size, part = [], 0, part + 1
        if held:
            yield _conversations(_joined(held), trained_role, part)

    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def read_chat(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text."""
    turns = []
    for turn in text.split(OPEN)[1:]:
        role, _, body = turn.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(body[:-len(CLOSE)])))
    return turns


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and digests their turns and the texts under their spans.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped texts to train on.  Parts of a conversation must be adjacent and in
    order, as ``format_chat`` returns them; only digests are held between parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    done += _closed(state)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_chat(row["text"])
                raw = row["text"].encode()
                loss = "".join(unescape(raw[s["start"]:s["start"] + s["length"]].decode()) for s in row["loss_spans"])
                state[1] += len(turns)
                state[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(row["text"])
            yield _digest_rows(done)
        yield _digest_rows(_closed(state))

    return formatted.select("conv_id", "part", "text", "loss_spans").mapInArrow(run, DIGESTS)


def _closed(state: list) -> list[list]:
    return [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]] if state else []


def _digest_rows(rows: list[list]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)
