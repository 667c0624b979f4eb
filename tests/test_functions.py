"""Column functions on hand-made edge cases: names, times, wire bytes and the partition hash."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanscape.functions.hashing import murmur2_bytes, with_kafka_partition
from spanscape.functions.names import class_name, method_name, operation_parts, package_name
from spanscape.functions.time import epoch_millis
from spanscape.operators.records import spans_to_records
from spanscape.schemas import RECORD_SCHEMA, SPAN_SCHEMA
from spanscape.sources.avro import parse_schema, resolve, with_encoded
from spanscape.sources.registry import Registry
from spanscape.sources.topic import decode_spans
from spanscape.schemas import RECORD_AVRO, SPAN_AVRO

# Operation names with the (package, class, method) they split into; None: too few parts.
NAMES = [
    ("C.m", ("", "C", "m")),
    ("a.b.C.m()", ("a.b", "C", "m()")),
    ("a.Outer$Inner.run", ("a", "Outer$Inner", "run")),
    ("a.C.<init>", ("a", "C", "<init>")),
    ("a.C.m.", ("a", "C", "m")),
    ("a.C.m...", ("a", "C", "m")),
    (".m", ("", "", "m")),
    ("a..m", ("a", "", "m")),
    ("..C.m", (".", "C", "m")),
    ("a.C.m(java.lang.String)", ("a.C.m(java", "lang", "String)")),
    ("a.C.m(int...)", ("a.C.m(int.", "", ")")),
    ("a.C.m.\n", ("a.C", "m", "\n")),
    (" a.C.m ", (" a", "C", "m ")),
    ("pä.Ü.方法", ("pä", "Ü", "方法")),
    ("m", None),
    ("m.", None),
    ("", None),
    ("...", None),
]

# (seconds, nanoAdjust, milliseconds or None on overflow).
TIMES = [
    (1700000000, 123456789, 1700000000123),
    (1, 999999, 1000),
    (1, 999999999, 1999),
    (1, -1, 999),
    (1, 1500000000, 2500),
    (-1, 500000, -1000),
    (0, -2147483648, -2148),
    (0, 2147483647, 2147),
    (9223372036854776, 0, None),
    (9223372036854776, -1000000000, 9223372036854775000),
    (-9223372036854776, 999999999, -9223372036854775001),
    (-9223372036854775808, 0, None),
    (None, 5, None),
]


def test_operation_name_rule(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "name string")
    parts = df.withColumn("p", operation_parts("name"))
    got = {r[0]: (r[1], r[2], r[3]) for r in parts.select("name", package_name("p"), class_name("p"), method_name("p")).collect()}
    for name, want in NAMES:
        assert got[name] == (want if want else (None, None, None)), name


def test_operation_parts_edges(spark):
    df = spark.createDataFrame([("",), ("...",), ("a.C.m.\n",), ("..C.m",)], "name string")
    got = {r[0]: r[1] for r in df.select("name", operation_parts("name")).collect()}
    assert got == {"": [""], "...": [], "a.C.m.\n": ["a", "C", "m", "\n"], "..C.m": ["", "", "C", "m"]}


def test_epoch_millis_rounds_down_and_detects_overflow(spark):
    df = spark.createDataFrame([(s, n) for s, n, _ in TIMES], "s long, n int")
    got = [r[0] for r in df.select(epoch_millis("s", "n")).collect()]
    assert got == [m for _, _, m in TIMES]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**62), 2**62), st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=60))
def test_epoch_millis_property(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n int")
    got = [r[0] for r in df.select(epoch_millis("s", "n")).collect()]
    want = []
    for s, n in pairs:
        m = s * 1000 + n // 1_000_000
        want.append(m if -(2**63) <= m < 2**63 else None)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters=".", blacklist_categories=("Cs",)), min_size=1), min_size=2, max_size=6))
def test_join_then_split_gives_the_parts_back(spark, parts):
    name = ".".join(parts)
    row = (
        spark.createDataFrame([(name,)], "name string")
        .withColumn("p", operation_parts("name"))
        .select(package_name("p"), class_name("p"), method_name("p"))
        .first()
    )
    rebuilt = ".".join([x for x in (row[0],) if x] + [row[1], row[2]])
    assert rebuilt == name


def test_parameters_with_dots_shift_the_split(spark):
    # A made-up span: the last two dots decide, even inside a parameter list.
    span = ("9f", "shop", (-2, 1_999_999), "77", "io.shop.Cart.add(java.util.List)", "web-1", "::1", "cart", "3", "kotlin")
    rec = spans_to_records(spark.createDataFrame([span], SPAN_SCHEMA)).first()
    assert tuple(rec) == (
        "shop", -1999, ("::1", "web-1"), ("cart", "3", "kotlin"), "io.shop.Cart.add(java", "util", "List)", "77",
    )


# Golden frames: a span with schema id 1 and its record with schema id 2.
SPAN_HEX = "00000000010473310274028094ebdc0302680e612e622e432e6d026e0e312e312e312e3106617070023704676f"
RECORD_HEX = "00000000020274b8170e312e312e312e31026e06617070023704676f06612e620243026d0268"


def test_mixed_writer_versions_decode_to_the_same_span(spark):
    # A writer that reorders the fields and adds one decodes to the same span.
    v1 = json.loads(SPAN_AVRO)
    fields = list(reversed(v1["fields"]))
    fields.insert(3, {"name": "agentVersion", "type": "string"})
    v3 = json.dumps({**v1, "fields": fields})
    span = spark.createDataFrame([("s1", "t", (1, -5), "h", "a.b.C.m", "n", "1.1.1.1", "app", "7", "go")], SPAN_SCHEMA)
    with_extra = span.withColumn("agentVersion", F.lit("9.9"))
    cols = {c: f"`{c}`" for c in with_extra.columns}
    m1 = with_encoded(span, {c: f"`{c}`" for c in span.columns}, SPAN_AVRO, 1).select("value")
    m3 = with_encoded(with_extra, cols, v3, 3).select("value")
    registry = Registry.of(spark, {1: ("s", 1, SPAN_AVRO), 3: ("s", 2, v3)})
    msgs = m1.union(m3).select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value")
    rows = decode_spans(msgs, registry).drop("partition", "offset").collect()
    assert {r.schema_id for r in rows} == {1, 3}
    assert len({tuple(r)[1:] for r in rows}) == 1


def test_writers_with_optional_and_repeated_fields(spark):
    """Made-up writers that add a union, an array and a map, or make a span field nullable."""
    schema = json.loads(SPAN_AVRO)

    def text(value):
        return bytes([2 * len(value)]) + value.encode()

    # Field bodies in wire order, after the made-up extra field.
    rest = b"".join([text("s1"), text("t"), bytes([2, 0]), *map(text, ("h", "a.b.C.m", "n", "1.1.1.1", "app", "7"))])
    extras = {
        10: (["null", "string"], b"\x00"),
        11: (["null", "string"], b"\x02" + text("x")),
        12: ({"type": "array", "items": "long"}, b"\x04\x02\x80\x01\x00"),
        13: ({"type": "array", "items": "string"}, b"\x01\x04" + text("y") + b"\x00"),
        14: ({"type": "map", "values": ["null", "int"]}, b"\x02" + text("k") + b"\x02\x06\x00"),
    }
    registry, messages = {}, []
    for schema_id, (kind, body) in extras.items():
        fields = [{"name": "extra", "type": kind}, *schema["fields"]]
        registry[schema_id] = ("s", 1, json.dumps({**schema, "fields": fields}))
        messages.append((0, schema_id, bytearray(b"\x00" + schema_id.to_bytes(4, "big") + body + rest + text("go"))))
    nullable = [{**f, "type": ["null", "string"]} if f["name"] == "appLanguage" else f for f in schema["fields"]]
    registry[20] = ("s", 1, json.dumps({**schema, "fields": nullable}))
    frame = b"\x00" + (20).to_bytes(4, "big") + rest
    messages += [(0, 20, bytearray(frame + b"\x02" + text("go"))), (0, 21, bytearray(frame + b"\x00"))]
    table = spark.createDataFrame(messages, "partition int, offset long, value binary")
    rows = {r.offset: r for r in decode_spans(table, Registry.of(spark, registry)).collect()}
    assert set(rows) == {*extras, 20}
    assert {tuple(r)[3:] for r in rows.values()} == {
        ("s1", "t", (1, 0), "h", "a.b.C.m", "n", "1.1.1.1", "app", "7", "go")
    }


def test_resolution_rejects_missing_fields_and_other_records():
    legacy = parse_schema(SPAN_AVRO)
    legacy_json = {"type": "record", "name": "SpanStructure", "fields": [f for f in json.loads(SPAN_AVRO)["fields"] if f["name"] != "appLanguage"]}
    with pytest.raises(ValueError):
        resolve(json.dumps(legacy_json), SPAN_AVRO)
    with pytest.raises(ValueError):
        resolve(RECORD_AVRO, SPAN_AVRO)
    assert legacy["name"] == "SpanStructure"


def _murmur2(data: bytes) -> int:
    m, r = 0x5BD1E995, 24
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail = data[4 * n4 :]
    if len(tail) == 3:
        h ^= tail[2] << 16
    if len(tail) >= 2:
        h ^= tail[1] << 8
    if len(tail) >= 1:
        h ^= tail[0]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=50))
def test_murmur2_matches_python(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    routed = with_kafka_partition(df, "t", 7).collect()
    got = [(murmur2_bytes(r.t.encode()), r.out_partition) for r in routed]
    want = [(_murmur2(t.encode()), (_murmur2(t.encode()) & 0x7FFFFFFF) % 7) for t in tokens]
    assert got == want


def test_record_schema_constants_agree():
    assert [f.name for f in RECORD_SCHEMA.fields] == [f["name"] for f in json.loads(RECORD_AVRO)["fields"]]


# Published MurmurHash2 values of the keyed producer's partitioner, as signed ints.
KAFKA_MURMUR2 = [
    ("21", -973932308),
    ("foobar", -790332482),
    ("a-little-bit-long-string", -985981536),
    ("a-little-bit-longer-string", -1486304829),
    ("lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8", -58897971),
    ("abc", 479470107),
]


def test_murmur2_known_values(spark):
    df = spark.createDataFrame([(k,) for k, _ in KAFKA_MURMUR2] + [(None,)], "k string")
    got = [murmur2_bytes(k.encode()) for k, _ in KAFKA_MURMUR2]
    assert [h - 2**32 if h >= 2**31 else h for h in got] == [v for _, v in KAFKA_MURMUR2]
    routed = with_kafka_partition(df, "k", 12).collect()
    assert [r.out_partition for r in routed] == [(v & 0x7FFFFFFF) % 12 for _, v in KAFKA_MURMUR2] + [None]


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
_span = st.tuples(
    _text, _text,
    st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1)),
    _text, _text, _text, _text, _text, _text, _text,
)
