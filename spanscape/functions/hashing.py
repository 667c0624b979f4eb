"""The partition a keyed Kafka producer picks for a key.

The default producer partitioner hashes the key bytes with 32-bit MurmurHash2 (seed
0x9747b28c) and takes ``(h & 0x7fffffff) mod n``.  Spark has no MurmurHash2.
:func:`with_kafka_partition` hashes each distinct key of an Arrow batch once, which is what
keys that repeat (landscape tokens) call for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's functions with the task instead of importing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MurmurHash2 constants used by the keyed producer: multiplier, shift and seed.
_M = 0x5BD1E995
_R = 24
_SEED = 0x9747B28C
_MASK32 = 0xFFFFFFFF


def murmur2_bytes(data: bytes) -> int:
    """32-bit MurmurHash2 (seed 0x9747b28c) of ``data``, unsigned."""
    h = (_SEED ^ len(data)) & _MASK32
    words = len(data) // 4
    for i in range(words):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * _M) & _MASK32
        k ^= k >> _R
        k = (k * _M) & _MASK32
        h = ((h * _M) & _MASK32) ^ k
    rest = data[4 * words :]
    if rest:
        for shift, b in zip((0, 8, 16), rest):
            h ^= b << shift
        h = (h * _M) & _MASK32
    h ^= h >> 13
    h = (h * _M) & _MASK32
    h ^= h >> 15
    return h


def with_kafka_partition(df: DataFrame, key: str, partitions: int, out: str = "out_partition") -> DataFrame:
    """``df`` plus ``out``: the keyed-producer partition of the UTF-8 bytes of column ``key``.

    Computed in Arrow batches, hashing each distinct key of a batch once: keys (landscape
    tokens) repeat heavily, so the cost follows the number of distinct keys per batch,
    with no shuffle, join or broadcast.
    """
    if partitions < 1:
        raise ValueError("a topic has at least one partition")
    names = list(df.columns)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.IntegerType())])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.column(names.index(key)).dictionary_encode()
            hashes = (murmur2_bytes(k.encode("utf-8")) for k in encoded.dictionary.to_pylist())
            parts = pa.array([(h & 0x7FFFFFFF) % partitions for h in hashes], pa.int32()).take(encoded.indices)
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=[*names, out])

    return df.mapInArrow(route, schema)
