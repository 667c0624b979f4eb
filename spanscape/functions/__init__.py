"""Column expressions: times, operation names and the keyed-producer partition hash."""

from spanscape.functions.hashing import murmur2_bytes, with_kafka_partition
from spanscape.functions.names import (
    class_name,
    method_name,
    operation_parts,
    package_name,
)
from spanscape.functions.time import epoch_millis, span_millis

__all__ = [
    "class_name",
    "epoch_millis",
    "method_name",
    "murmur2_bytes",
    "operation_parts",
    "package_name",
    "span_millis",
    "with_kafka_partition",
]
