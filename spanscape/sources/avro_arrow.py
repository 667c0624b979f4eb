"""Avro message bodies decoded column by column in Arrow batches.

Every message comes with the step text of its writer schema (see
:func:`spanscape.sources.avro.resolve`).  The messages of a batch that share a text are
decoded together: each step advances all their positions at once with NumPy, over the
batch's value buffer.  Only schemas with unions, arrays or maps are walked message by
message.  Row order is kept, so the order within a topic partition survives.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spanscape.sources.avro import FRAME_BYTES, parse_schema, reader_leaves, spark_type

# Ship this module's functions with the task instead of importing the package on the
# executors, so that only PyArrow and NumPy have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INT_RANGE = (-(2**31), 2**31 - 1)
SIMPLE = {"string", "long", "int", "varint", "bytes", "fixed"}


class Columns:
    """Decoded values of a batch: numbers, or places in the value buffer for texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leaves: int):
        self.data, self.starts, self.ends = data, starts, ends
        self.ok = np.zeros(len(starts), bool)
        self.values = np.zeros((leaves, len(starts)), np.int64)
        self.lengths = np.zeros((leaves, len(starts)), np.int64)


def read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray, ok: np.ndarray) -> np.ndarray:
    """Zigzag numbers at the positions ``at``, which move on; ``ok`` turns false where one is cut off."""
    raw = np.zeros(len(at), np.uint64)
    active = ok.copy()
    for shift in range(0, 70, 7):
        ok &= ~active | (at < end)
        active &= at < end
        byte = data[np.where(active, at, 0)]
        raw |= np.where(active, (byte & 0x7F).astype(np.uint64) << np.uint64(shift), np.uint64(0))
        at += active
        active &= byte >= 0x80
        if not active.any():
            break
    ok &= ~active
    return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64)


def decode_together(out: Columns, rows: np.ndarray, steps: list) -> None:
    """Decode the messages ``rows``, which share their steps, one step at a time."""
    at, end = out.starts[rows] + FRAME_BYTES, out.ends[rows]
    ok = at <= end
    for kind, *rest in steps:
        if kind == "fixed":
            at += rest[0]
            ok &= at <= end
            continue
        value = read_varints(out.data, at, end, ok)
        if kind in ("string", "bytes"):
            ok &= (value >= 0) & (value <= end - at)
            value = np.where(ok, value, 0)
            if kind == "string":
                out.values[rest[0], rows], out.lengths[rest[0], rows] = at, value
            at += value
        elif kind != "varint":
            if kind == "int":
                ok &= (value >= INT_RANGE[0]) & (value <= INT_RANGE[1])
            out.values[rest[0], rows] = value
    out.ok[rows] = ok


def decode_alone(out: Columns, row: int, steps: list) -> None:
    """Decode one message whose steps depend on its content."""
    data, at, end = out.data, int(out.starts[row]) + FRAME_BYTES, int(out.ends[row])

    def varint() -> int:
        nonlocal at
        raw = 0
        for shift in range(0, 70, 7):
            if at >= end:
                break
            byte = int(data[at])
            at += 1
            raw |= (byte & 0x7F) << shift
            if byte < 0x80:
                raw &= 2**64 - 1
                return (raw >> 1) ^ -(raw & 1)
        raise ValueError("cut off")

    def skip(size: int) -> None:
        nonlocal at
        if not 0 <= size <= end - at:
            raise ValueError("cut off")
        at += size

    def walk(steps: list) -> None:
        for kind, *rest in steps:
            if kind == "unreadable":
                raise ValueError("no value for the reader")
            if kind == "fixed":
                skip(rest[0])
            elif kind == "blocks":
                while count := varint():
                    if count < 0:
                        varint()
                    # Items without content take no bytes, however many there are.
                    for _ in range(abs(count) if rest[0] else 0):
                        walk(rest[0])
            elif kind == "union":
                branch = varint()
                if not 0 <= branch < len(rest[0]):
                    raise ValueError("no such branch")
                walk(rest[0][branch])
            else:
                value = varint()
                if kind == "int" and not INT_RANGE[0] <= value <= INT_RANGE[1]:
                    raise ValueError("not an int")
                if kind == "string":
                    out.values[rest[0], row], out.lengths[rest[0], row] = at, value
                elif kind in ("long", "int"):
                    out.values[rest[0], row] = value
                if kind in ("string", "bytes"):
                    skip(value)

    try:
        walk(steps)
        out.ok[row] = True
    except ValueError:
        out.ok[row] = False


def texts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The texts at the given places of ``data``; bytes that aren't UTF-8 are replaced."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picked = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked)]
    found = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in found.to_pylist()], pa.string())


def decode_bodies(
    df: DataFrame, reader_json: str, *, value: str = "value", steps: str = "steps", out: str = "decoded"
) -> DataFrame:
    """``df`` with struct ``out`` (reader schema) and ``{out}_ok`` in place of ``value`` and ``steps``.

    A message without a value or steps, or whose body doesn't follow them, is not ok; its
    struct is null.
    """
    reader = parse_schema(reader_json)
    leaves = reader_leaves(reader)
    kept = [f for f in df.schema.fields if f.name not in (value, steps)]
    schema = T.StructType([*kept, T.StructField(out, spark_type(reader)), T.StructField(f"{out}_ok", T.BooleanType())])
    numbers = {"long": pa.int64(), "int": pa.int32()}

    def decoded(values: pa.Array, plans: pa.Array) -> Columns:
        values = values.cast(pa.binary())
        places = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
        content = values.buffers()[2]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(1, np.uint8)
        places = places.astype(np.int64)
        columns = Columns(data, places[:-1], places[1:], len(leaves))
        encoded = plans.dictionary_encode()
        usable = values.is_valid().to_numpy(zero_copy_only=False)
        codes = np.where(usable, encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False), -1)
        for code, text in enumerate(encoded.dictionary.to_pylist()):
            rows = np.flatnonzero(codes == code)
            steps, defaults = json.loads(text)
            if all(step[0] in SIMPLE for step in steps):
                decode_together(columns, rows, steps)
            else:
                for row in rows:
                    decode_alone(columns, row, steps)
            for slot, default in defaults:
                if leaves[slot][1] == "string":
                    columns.values[slot, rows], columns.lengths[slot, rows] = len(columns.data), len(default.encode())
                    columns.data = np.concatenate([columns.data, np.frombuffer(default.encode(), np.uint8)])
                else:
                    columns.values[slot, rows] = default
        return columns

    def tree(node: dict, arrays: Iterator[pa.Array], mask: pa.Array | None = None) -> pa.Array:
        if node["type"] != "record":
            return next(arrays)
        children = [tree(f["type"], arrays) for f in node["fields"]]
        return pa.StructArray.from_arrays(children, names=[f["name"] for f in node["fields"]], mask=mask)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = decoded(batch.column(value), batch.column(steps))
            lengths = np.where(found.ok, found.lengths, 0)
            arrays = (
                texts(found.data, np.where(found.ok, found.values[i], 0), lengths[i])
                if kind == "string"
                else pa.array(np.where(found.ok, found.values[i], 0), numbers[kind])
                for i, (_, kind) in enumerate(leaves)
            )
            struct = tree(reader, arrays, pa.array(~found.ok))
            passed = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*passed, struct, pa.array(found.ok)], names=schema.fieldNames())

    return df.mapInArrow(decode, schema)
