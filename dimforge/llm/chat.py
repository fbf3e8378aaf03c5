"""Format conversations as training text, with the spans on which a model is to be trained.

A conversation is a sequence of turns, each ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed. Control strings inside roles and texts get a backslash after their
first character (one more if they have some), which is undone by taking one away. Besides the
template's own, the marks ``<s> </s> [INST] [/INST]`` that many tokenizers know are escaped too.

Turns are assembled by columns: from the lengths of all headers, texts and ends follow their offsets
in the output, and the bytes are copied into one buffer through index arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import slices

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"([<\[])({})(\||/?s>|/?INST\])"
_TURN = re.compile(re.escape(START) + "([^\n]*)\n(.*?)" + re.escape(END), re.S)

PIECES = "conv_id long, piece int, text string, loss array<struct<start:int,end:int>>"


def escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, _CONTROL.format(r"\\*"), r"\1\\\2\3")


def unescaped(text: str) -> str:
    return re.sub(_CONTROL.format(r"\\+"), lambda m: m[1] + m[2][1:] + m[3], text)


def _role(role: str | None) -> str:
    """A role as it stands in the header, on one line."""
    return escaped(pa.array([(role or "").replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted piece, as they were before formatting."""
    line = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
    return [(line(role), unescaped(body)) for role, body in _TURN.findall(text)]


def _assemble(ids: np.ndarray, heads: pa.Array, learn: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Text of each run of equal ``ids``, and the spans of the turns to learn from, in code points."""
    end = np.frombuffer(END.encode(), np.uint8)
    head, at = np.frombuffer(heads.buffers()[2], np.uint8), np.frombuffer(heads.buffers()[1], np.int32)[: len(heads) + 1]
    lengths = np.stack([np.diff(at), np.diff(offsets), np.full(len(ids), len(end))], 1)
    ends = np.cumsum(lengths).reshape(-1, 3)
    begins = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for part, source, starts in ((0, head, at[:-1]), (1, data, offsets[:-1]), (2, end, np.zeros(len(ids), np.int64))):
        size = lengths[:, part]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(begins[:, part], size) + inside] = source[np.repeat(starts, size) + inside]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    borders = np.append(begins[first, 0], len(out))
    texts = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(borders), pa.py_buffer(out)])
    # Code points before each byte: all bytes but those that continue one.
    points = np.append(0, np.cumsum((out & 0xC0) != 0x80))
    run = np.searchsorted(first, np.flatnonzero(learn), "right") - 1
    low, high = (points[x[learn, 1]] - points[borders[run]] for x in (begins, ends))
    spans = pa.StructArray.from_arrays([pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(run, np.arange(len(first) + 1)), pa.int32()), spans)
    return first, texts.cast(pa.string()), loss


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text): conv_id, piece, text, loss.

    ``loss`` has the spans (code points of the piece, end exclusive) of the texts whose role is
    ``learn``. A long conversation comes as several pieces, counted from 0 and cut between turns;
    joined in order they are the whole text. Pieces of one conversation follow each other in one
    partition. Turns are ordered by number (null first), equal numbers by role and text; repeated
    rows stay. Null texts and roles are empty; turns with a null conv_id are one conversation.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, piece = (), 0
        for batch in batches:
            ids, roles = batch.column(0), batch.column(1).fill_null("").dictionary_encode()
            names = pa.array([f"{START}{_role(r)}\n" for r in roles.dictionary.to_pylist()], pa.string())
            heads, learns = names.take(roles.indices), pc.equal(roles.dictionary, learn).take(roles.indices)
            # Null gets a number of its own.
            runs = ids.dictionary_encode("encode").indices.to_numpy()
            for low, high, data, offsets in slices(escaped(batch.column(2).fill_null(""))):
                part = slice(low, high)
                head = pa.concat_arrays([heads[part]])
                first, texts, loss = _assemble(runs[part], head, learns[part].to_numpy(zero_copy_only=False), data, offsets)
                own = ids[part].take(pa.array(first))
                numbers = np.zeros(len(first), np.int32)
                numbers[0] = piece + 1 if (own[0].as_py(),) == last else 0
                last, piece = (own[-1].as_py(),), int(numbers[-1])
                yield pa.record_batch([own, pa.array(numbers), texts, loss], ["conv_id", "piece", "text", "loss"])

    ordered = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(each, PIECES)
