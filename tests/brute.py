"""Plain-Python versions of the conversion rules, used as independent oracles.

They read the parquet tables with PyArrow and apply the rules row by row, sharing no
code with the Spark operators.
"""

from __future__ import annotations

import io
import json

import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def millis(seconds, nano):
    if seconds is None or nano is None:
        return None
    m = seconds * 1000 + nano // 1_000_000
    return m if LONG_MIN <= m <= LONG_MAX else None


def parts(name: str) -> list[str]:
    """Split like Java's String.split on a literal dot: trailing empty parts dropped."""
    pieces = name.split(".")
    if name == "":
        return [""]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


SPAN_FIELDS = [
    "spanId", "landscapeToken", "timestamp", "hashCode", "fullyQualifiedOperationName",
    "hostname", "hostIpAddress", "appName", "appPid", "appLanguage",
]


def span_reason(span: dict):
    ts = span["timestamp"]
    if any(span[f] is None for f in SPAN_FIELDS) or ts["seconds"] is None or ts["nanoAdjust"] is None:
        return "null_field"
    if millis(ts["seconds"], ts["nanoAdjust"]) is None:
        return "time_overflow"
    if len(parts(span["fullyQualifiedOperationName"])) < 2:
        return "short_name"
    return None


def to_record(span: dict) -> tuple:
    p = parts(span["fullyQualifiedOperationName"])
    return (
        span["landscapeToken"],
        millis(span["timestamp"]["seconds"], span["timestamp"]["nanoAdjust"]),
        (span["hostIpAddress"], span["hostname"]),
        (span["appName"], span["appPid"], span["appLanguage"]),
        ".".join(p[:-2]),
        p[-2],
        p[-1],
        span["hashCode"],
    )


class Truncated(Exception):
    pass


def _read_long(buf: io.BytesIO) -> int:
    shift, acc = 0, 0
    while True:
        b = buf.read(1)
        if not b:
            raise Truncated()
        acc |= (b[0] & 0x7F) << shift
        if not b[0] & 0x80:
            break
        shift += 7
        if shift > 63:
            raise Truncated()
    return (acc >> 1) ^ -(acc & 1)


def _read_string(buf: io.BytesIO) -> str:
    n = _read_long(buf)
    if n < 0:
        raise Truncated()
    data = buf.read(n)
    if len(data) != n:
        raise Truncated()
    return data.decode("utf-8", "replace")


def _read(buf: io.BytesIO, schema):
    kind = schema if isinstance(schema, str) else schema["type"]
    if kind == "string":
        return _read_string(buf)
    if kind in ("long", "int"):
        v = _read_long(buf)
        if kind == "int" and not -(2**31) <= v < 2**31:
            raise Truncated()
        return v
    if kind == "record":
        return {f["name"]: _read(buf, f["type"]) for f in schema["fields"]}
    raise ValueError(kind)


def decode_message(value, registry: dict[int, str]):
    """(status, schema_id, span or None) for one framed span message."""
    if value is None:
        return "null_value", None, None
    if len(value) < 5 or value[0] != 0:
        return "bad_frame", None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in registry:
        return "unknown_schema", sid, None
    writer = json.loads(registry[sid])
    names = {f["name"] for f in writer["fields"]}
    if writer.get("name") != "SpanStructure" or not set(SPAN_FIELDS) <= names:
        return "bad_payload", sid, None
    try:
        span = _read(io.BytesIO(value[5:]), writer)
    except Truncated:
        return "bad_payload", sid, None
    return "known", sid, {f: span[f] for f in SPAN_FIELDS}


def topic_outcomes(folder: str):
    """Per message: (partition, offset, reason or None, span or None)."""
    registry = {r["schema_id"]: r["schema_json"] for r in read(folder, "writer_schemas")}
    out = []
    for m in read(folder, "span_messages"):
        status, sid, span = decode_message(m["value"], registry)
        if status != "known":
            out.append((m, sid, status, None))
            continue
        out.append((m, sid, span_reason(span), span))
    return out
