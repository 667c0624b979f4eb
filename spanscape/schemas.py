"""Fixed schemas of spans, landscape records and span-topic messages.

Schemas are declared, never inferred: every source in this package reads with one of
these constants.  Field order is wire order.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

TIMESTAMP_TYPE = T.StructType(
    [
        T.StructField("seconds", T.LongType()),
        T.StructField("nanoAdjust", T.IntegerType()),
    ]
)

SPAN_SCHEMA = T.StructType(
    [
        T.StructField("spanId", T.StringType()),
        T.StructField("landscapeToken", T.StringType()),
        T.StructField("timestamp", TIMESTAMP_TYPE),
        T.StructField("hashCode", T.StringType()),
        T.StructField("fullyQualifiedOperationName", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("hostIpAddress", T.StringType()),
        T.StructField("appName", T.StringType()),
        T.StructField("appPid", T.StringType()),
        T.StructField("appLanguage", T.StringType()),
    ]
)

SPAN_COLUMNS = [f.name for f in SPAN_SCHEMA.fields]

NODE_TYPE = T.StructType(
    [
        T.StructField("ipAddress", T.StringType()),
        T.StructField("hostName", T.StringType()),
    ]
)

APPLICATION_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("pid", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("landscapeToken", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("node", NODE_TYPE),
        T.StructField("application", APPLICATION_TYPE),
        T.StructField("package", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("hashCode", T.StringType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# The columns of a Kafka source, used as well for files that stand in for a topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
    ]
)

CONSUMER_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

RECORD_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("record_json", T.StringType()),
    ]
)

# Avro schema of the span, as producers write it (version 1 of the span subject).
SPAN_AVRO = json.dumps(
    {
        "type": "record",
        "name": "SpanStructure",
        "namespace": "trace.model",
        "fields": [
            {"name": "spanId", "type": "string"},
            {"name": "landscapeToken", "type": "string"},
            {
                "name": "timestamp",
                "type": {
                    "type": "record",
                    "name": "Timestamp",
                    "namespace": "trace.model",
                    "fields": [
                        {"name": "seconds", "type": "long"},
                        {"name": "nanoAdjust", "type": "int"},
                    ],
                },
            },
            {"name": "hashCode", "type": "string"},
            {"name": "fullyQualifiedOperationName", "type": "string"},
            {"name": "hostname", "type": "string"},
            {"name": "hostIpAddress", "type": "string"},
            {"name": "appName", "type": "string"},
            {"name": "appPid", "type": "string"},
            {"name": "appLanguage", "type": "string"},
        ],
    }
)

# Avro schema of the landscape record, the service's output.  The language of an
# application defaults to "java" for writers that leave it out.
RECORD_AVRO = json.dumps(
    {
        "type": "record",
        "name": "LandscapeRecord",
        "namespace": "trace.model.flat",
        "fields": [
            {"name": "landscapeToken", "type": "string"},
            {"name": "timestamp", "type": "long"},
            {
                "name": "node",
                "type": {
                    "type": "record",
                    "name": "Node",
                    "fields": [
                        {"name": "ipAddress", "type": "string"},
                        {"name": "hostName", "type": "string"},
                    ],
                },
            },
            {
                "name": "application",
                "type": {
                    "type": "record",
                    "name": "Application",
                    "fields": [
                        {"name": "name", "type": "string"},
                        {"name": "pid", "type": "string"},
                        {"name": "language", "type": "string", "default": "java"},
                    ],
                },
            },
            {"name": "package", "type": "string"},
            {"name": "class", "type": "string"},
            {"name": "method", "type": "string"},
            {"name": "hashCode", "type": "string"},
        ],
    }
)

# Default registry ids: spans are written under 1, records under 2.
SPAN_SCHEMA_ID = 1
RECORD_SCHEMA_ID = 2

# The consumer group the service commits under.
SERVICE_GROUP = "landscape-reconstructor"
