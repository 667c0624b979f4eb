"""Avro binary wire format: schemas, resolution, native encoding and native decoding.

Messages on the span and record topics are framed the way a schema registry expects:
a zero byte, the writer schema id as four big-endian bytes, then the Avro binary body.
Bodies use only zigzag varints (int, long), length-prefixed UTF-8 strings and nested
records.

* Each writer schema is resolved against the reader schema into a short step text: fields
  matched by name, extra writer fields skipped whatever their type, ``int`` promoted to
  ``long``, reader defaults filled in.  A writer that cannot be read (another record name,
  a missing field without default) gets no steps, and its messages are reported as
  undecodable.
* Encoding (:func:`with_encoded`) is built-in expressions only.
* Decoding (:mod:`spanscape.sources.avro_arrow`) follows the step texts in Arrow batches.
"""

from __future__ import annotations

import json
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Schemas are resolved on executors, which don't need this package: its functions travel with
# the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_BYTES = 5
_PAD = bytes(16)
_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class SchemaMismatch(ValueError):
    """A writer schema cannot be read with the reader schema."""


# ---------------------------------------------------------------------------
# Schema parsing (driver side, on the small registry table)
# ---------------------------------------------------------------------------


def parse_schema(text: str) -> dict:
    """Parse Avro schema JSON into a tree with named-type references expanded."""
    names: dict[str, dict] = {}

    def full_name(node: dict, namespace: str | None) -> tuple[str, str | None]:
        name = node["name"]
        if "." in name:
            return name, name.rsplit(".", 1)[0]
        ns = node.get("namespace", namespace)
        return (f"{ns}.{name}" if ns else name), ns

    def walk(node, namespace: str | None):
        if isinstance(node, str):
            if node in _PRIMITIVES:
                return {"type": node}
            key = node if node in names else (f"{namespace}.{node}" if namespace else node)
            if key not in names:
                raise SchemaMismatch(f"unknown named type {node!r}")
            return names[key]
        if isinstance(node, list):
            return {"type": "union", "branches": [walk(b, namespace) for b in node]}
        kind = node["type"]
        if isinstance(kind, (dict, list)):
            return walk(kind, namespace)
        if kind in _PRIMITIVES:
            return {"type": kind}
        if kind == "record" or kind == "error":
            fname, ns = full_name(node, namespace)
            out = {"type": "record", "name": fname.rsplit(".", 1)[-1], "fields": []}
            names[fname] = out
            for f in node["fields"]:
                entry = {"name": f["name"], "type": walk(f["type"], ns)}
                if "default" in f:
                    entry["default"] = f["default"]
                out["fields"].append(entry)
            return out
        if kind == "enum":
            fname, _ = full_name(node, namespace)
            out = {"type": "enum", "name": fname, "symbols": list(node["symbols"])}
            names[fname] = out
            return out
        if kind == "fixed":
            fname, _ = full_name(node, namespace)
            out = {"type": "fixed", "name": fname, "size": int(node["size"])}
            names[fname] = out
            return out
        if kind in ("array", "map"):
            return {"type": kind, "items": walk(node["items" if kind == "array" else "values"], namespace)}
        raise SchemaMismatch(f"unsupported Avro type {kind!r}")

    return walk(json.loads(text), None)


def spark_type(schema: dict) -> T.DataType:
    """The Spark type of a reader schema made of records, strings, ints and longs."""
    kind = schema["type"]
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])
    simple = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType()}
    if kind not in simple:
        raise SchemaMismatch(f"reader type {kind!r} is not supported")
    return simple[kind]


# ---------------------------------------------------------------------------
# Resolution: writer schema + reader schema -> steps
# ---------------------------------------------------------------------------
#
# A step is a list whose first element says what lies next in the body:
#   ["string", slot], ["long", slot], ["int", slot]  a value of the reader's leaf ``slot``
#   ["varint"], ["bytes"], ["fixed", size]           something to skip
#   ["union", [steps, ...]]                          a branch number, then that branch
#   ["blocks", steps]                                an array's or map's blocks of items
#   ["unreadable"]                                   a value that the reader cannot take

_SKIPPED = {
    "null": [],
    "boolean": [["fixed", 1]],
    "int": [["varint"]],
    "long": [["varint"]],
    "enum": [["varint"]],
    "float": [["fixed", 4]],
    "double": [["fixed", 8]],
    "string": [["bytes"]],
    "bytes": [["bytes"]],
}


def reader_leaves(schema: dict, path: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """(path, type) of each value in a reader schema; a leaf's slot is its index here."""
    if schema["type"] != "record":
        return [(path, schema["type"])]
    return [leaf for f in schema["fields"] for leaf in reader_leaves(f["type"], (*path, f["name"]))]


def _skip(writer: dict) -> list:
    kind = writer["type"]
    if kind == "fixed":
        return [["fixed", writer["size"]]]
    if kind == "record":
        return [step for f in writer["fields"] for step in _skip(f["type"])]
    if kind == "union":
        return [["union", [_skip(branch) for branch in writer["branches"]]]]
    if kind == "array":
        return [["blocks", _skip(writer["items"])]]
    if kind == "map":
        return [["blocks", [["bytes"], *_skip(writer["items"])]]]
    return _SKIPPED[kind]


def _read(writer: dict, reader: dict, path: tuple[str, ...], slots: dict, defaults: dict) -> list:
    """Steps that read a ``writer`` value as ``reader``; defaults of missing fields are added."""
    kind, wanted = writer["type"], reader["type"]
    if kind == "union":
        branches = []
        for branch in writer["branches"]:
            try:
                branches.append(_read(branch, reader, path, slots, defaults))
            except SchemaMismatch:
                branches.append([["unreadable"]])
        if all(branch == [["unreadable"]] for branch in branches):
            raise SchemaMismatch(f"field {'.'.join(path)}: no branch can be read as {wanted!r}")
        return [["union", branches]]
    if kind == wanted == "record":
        if writer["name"] != reader["name"]:
            raise SchemaMismatch(f"record {writer['name']!r} is not {reader['name']!r}")
        fields = {f["name"]: f for f in reader["fields"]}
        steps = []
        for f in writer["fields"]:
            found = fields.pop(f["name"], None)
            steps += _skip(f["type"]) if found is None else _read(
                f["type"], found["type"], (*path, f["name"]), slots, defaults
            )
        for name, f in fields.items():
            if "default" not in f or f["type"]["type"] == "record":
                raise SchemaMismatch(f"writer lacks field {'.'.join((*path, name))} and it has no default")
            defaults[slots[(*path, name)]] = f["default"]
        return steps
    if kind in {"string": ("string", "bytes"), "long": ("int", "long"), "int": ("int",)}.get(wanted, ()):
        return [[wanted, slots[path]]]
    raise SchemaMismatch(f"field {'.'.join(path)}: writer {kind!r} cannot be read as {wanted!r}")


def resolve(writer_json: str, reader_json: str) -> str:
    """The step text for bodies written with ``writer_json`` and read as ``reader_json``.

    Raises :class:`SchemaMismatch` when the two cannot be reconciled: another record name,
    a reader field without default missing in the writer, or an incompatible type.
    """
    reader = parse_schema(reader_json)
    slots = {path: i for i, (path, _) in enumerate(reader_leaves(reader))}
    defaults: dict[int, object] = {}
    steps = _read(parse_schema(writer_json), reader, (), slots, defaults)
    return json.dumps([steps, list(defaults.items())], separators=(",", ":"))


def resolve_or_none(writer_json: str | None, reader_json: str) -> str | None:
    """As :func:`resolve`, with None for a schema that is unreadable or refers to itself."""
    try:
        return resolve(writer_json, reader_json)
    except (SchemaMismatch, KeyError, TypeError, RecursionError, json.JSONDecodeError):
        return None


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _project_layers(df: DataFrame, layers: list[list[str]], per_statement: int = 24) -> DataFrame:
    """Apply projections in order, as nested SQL statements of up to ``per_statement`` layers.

    Chaining ``selectExpr`` would analyse the growing plan once per layer; a nested
    statement over a temporary view is analysed in one pass.  (The analyser resolves
    one nesting level per iteration, so very deep statements are split.)  The view
    only names the input while its statement is resolved.
    """
    spark = df.sparkSession
    cur = df
    for first in range(0, len(layers), per_statement):
        view = f"__spanscape_walk_{uuid.uuid4().hex}"
        cur.createOrReplaceTempView(view)
        try:
            chunk = layers[first : first + per_statement]
            text = f"SELECT {', '.join(chunk[0])} FROM {view}"
            for i, cols in enumerate(chunk[1:]):
                text = f"SELECT {', '.join(cols)} FROM ({text}) AS l{i}"
            cur = spark.sql(text)
        finally:
            spark.catalog.dropTempView(view)
    return cur


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------


def _zigzag_sql(n: str) -> str:
    return f"(shiftleft({n}, 1) ^ shiftright({n}, 63))"


# Every byte value once, in order: byte ``b`` of the output is ``substring(_BYTES, b + 1, 1)``.
_BYTES = "X'" + bytes(range(256)).hex() + "'"


def _varint_sql(z: str) -> str:
    """Varint bytes of an already zigzagged long, as binary.

    Seven bits per byte, least significant group first, with the continuation bit on
    every byte but the last.  Each byte is cut from a 256-byte constant.  A value below
    128 (most string lengths) is one cut; longer values cut all ten possible bytes and
    keep as many as the value needs, so no text conversion happens anywhere.
    """

    def cut(i: int) -> str:
        group = f"(shiftrightunsigned({z}, {7 * i}) & 127L)"
        if i == 9:  # the tenth byte holds the last bit and never continues
            return f"substring({_BYTES}, CAST({group} AS INT) + 1, 1)"
        more = f"CASE WHEN shiftrightunsigned({z}, {7 * (i + 1)}) != 0 THEN 128L ELSE 0L END"
        return f"substring({_BYTES}, CAST(({group} | {more}) AS INT) + 1, 1)"

    size = "CASE " + " ".join(f"WHEN shiftrightunsigned({z}, {7 * n}) = 0 THEN {n}" for n in range(1, 10)) + " ELSE 10 END"
    every = f"concat({', '.join(cut(i) for i in range(10))})"
    return (
        f"CASE WHEN shiftrightunsigned({z}, 7) = 0 THEN substring({_BYTES}, CAST({z} AS INT) + 1, 1) "
        f"ELSE substring({every}, 1, {size}) END"
    )


def frame_header(schema_id: int) -> bytes:
    """The five frame bytes: zero, then the schema id as big-endian int32."""
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)


def _leaves(writer: dict, columns: dict[str, str]) -> list[tuple[str, str]]:
    def enc(schema: dict, expr: str) -> list[tuple[str, str]]:
        kind = schema["type"]
        if kind == "record":
            out: list[tuple[str, str]] = []
            for f in schema["fields"]:
                out.extend(enc(f["type"], f"{expr}.{_q(f['name'])}"))
            return out
        if kind in ("string", "bytes"):
            return [("bytes", f"CAST({expr} AS BINARY)")]
        if kind in ("int", "long"):
            return [("number", f"CAST({expr} AS BIGINT)")]
        raise SchemaMismatch(f"cannot encode Avro type {kind!r}")

    out: list[tuple[str, str]] = []
    for f in writer["fields"]:
        if f["name"] not in columns:
            raise SchemaMismatch(f"no column for field {f['name']!r}")
        out.extend(enc(f["type"], columns[f["name"]]))
    return out


def with_encoded(
    df: DataFrame,
    columns: dict[str, str],
    writer_json: str,
    schema_id: int | None,
    out: str = "value",
) -> DataFrame:
    """``df`` plus binary column ``out``: the Avro body of ``writer_json`` from ``columns``.

    ``columns`` maps the writer's top-level field names to SQL expressions over ``df``
    (usually column names); nested records are taken from struct fields of the same
    names.  With ``schema_id`` the body is framed (zero byte, id as big-endian int32).
    Lengths and zigzag values are projected first, so the final concatenation only
    references plain columns.
    """
    leaves = _leaves(parse_schema(writer_json), columns)
    base = [_q(c) for c in df.columns]
    staged = []
    for i, (kind, expr) in enumerate(leaves):
        if kind == "bytes":
            staged.append(f"{expr} AS __enc_d{i}")
            staged.append(f"{_zigzag_sql(f'CAST(octet_length({expr}) AS BIGINT)')} AS __enc_z{i}")
        else:
            staged.append(f"{_zigzag_sql(expr)} AS __enc_z{i}")
    parts = []
    if schema_id is not None:
        parts.append(f"X'{frame_header(schema_id).hex()}'")
    for i, (kind, _) in enumerate(leaves):
        parts.append(_varint_sql(f"__enc_z{i}"))
        if kind == "bytes":
            parts.append(f"__enc_d{i}")
    body = f"concat({', '.join(parts)})"
    # The concatenation of every field's varint is long code.  Inside whole-stage code
    # generation it would land in one method too large for the JVM to compile to native
    # code; a higher-order function keeps this projection out of the fused stage, and a
    # stand-alone projection is generated as many small methods.  The test is always
    # true for a row that has a first field, and the value is null otherwise anyway.
    guard = f"exists(array(__enc_z0), x -> x IS NOT NULL)"
    return _project_layers(df, [[*base, *staged], [*base, f"CASE WHEN {guard} THEN {body} END AS {_q(out)}"]])
