"""The schema registry as a table, and the frame at the start of every message.

The registry (``schema_id, subject, version, schema_json``) holds one row per schema version.
Messages are left-joined to it by the id in their frame; Spark broadcasts it as long as it
is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscape.sources.avro import FRAME_BYTES, resolve_or_none

NULL_VALUE = "null_value"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_PAYLOAD = "bad_payload"
KNOWN = "known"


@dataclass(frozen=True)
class Registry:
    """Writer schemas by id, as a table."""

    table: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> Registry:
        return cls(table.select("schema_id", "subject", "version", "schema_json").dropna(subset=["schema_id"]))

    @classmethod
    def of(cls, spark: SparkSession, schemas: dict[int, tuple[str, int, str]]) -> Registry:
        """A registry of (subject, version, schema JSON) by id."""
        rows = [(schema_id, *entry) for schema_id, entry in schemas.items()]
        return cls(spark.createDataFrame(rows, "schema_id int, subject string, version int, schema_json string"))

    def writer_json(self, schema_id: int) -> str:
        """The schema registered under ``schema_id``."""
        row = self.table.where(F.col("schema_id") == F.lit(schema_id)).first()
        if row is None:
            raise KeyError(f"no schema {schema_id} in the registry")
        return row.schema_json

    def steps(self, reader_json: str) -> DataFrame:
        """(schema_id, known, steps): how to read each writer's bodies as ``reader_json``.

        ``steps`` is null for a writer that cannot be read.
        """
        resolved = F.udf(lambda text: resolve_or_none(text, reader_json), "string")
        return self.table.select("schema_id", F.lit(True).alias("known"), resolved("schema_json").alias("steps"))


def frame_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed message as a big-endian signed int32; null for a bad frame."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(frame_ok(value), signed.cast("int"))


def frame_ok(value: Column) -> Column:
    """True for a value of at least five bytes starting with a zero byte."""
    return (F.octet_length(value) >= FRAME_BYTES) & (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))


def frame_status(value: Column, known: Column) -> Column:
    """null_value, bad_frame, unknown_schema or known, the first that applies."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~frame_ok(value), F.lit(BAD_FRAME))
        .when(known.isNull(), F.lit(UNKNOWN_SCHEMA))
        .otherwise(F.lit(KNOWN))
    )


def resolve_writer_schemas(messages: DataFrame, registry: Registry) -> DataFrame:
    """Per message: partition, offset, schema_id, subject, version and frame status."""
    framed = messages.select("partition", "offset", "value", frame_schema_id(F.col("value")).alias("schema_id"))
    writers = registry.table.select("schema_id", "subject", "version", F.lit(True).alias("known"))
    return framed.join(writers, "schema_id", "left").select(
        "partition",
        "offset",
        "schema_id",
        "subject",
        "version",
        frame_status(F.col("value"), F.col("known")).alias("status"),
    )


# Reference SQL (DuckDB, views ``span_messages`` and ``writer_schemas``): frame id,
# status and registry entry per message, and message counts per day and id.
_FRAME_SQL = """
SELECT *,
  CASE WHEN value IS NULL OR octet_length(value) < 5 OR substr(hex(value), 1, 2) <> '00' THEN NULL
       ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS uid
FROM span_messages
"""

RESOLVE_WRITER_SCHEMAS_SQL = f"""
WITH f AS ({_FRAME_SQL}),
g AS (SELECT *, CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END::INTEGER AS sid FROM f)
SELECT g."partition", g."offset", g.sid AS schema_id,
       w.subject, w.version,
       CASE WHEN g.value IS NULL THEN 'null_value'
            WHEN g.sid IS NULL THEN 'bad_frame'
            WHEN w.schema_id IS NULL THEN 'unknown_schema'
            ELSE 'known' END AS status
FROM g LEFT JOIN writer_schemas w ON w.schema_id = g.sid
"""

WRITER_SCHEMA_USAGE_SQL = f"""
WITH f AS ({_FRAME_SQL})
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day,
       (CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END)::INTEGER AS schema_id,
       count(*) AS messages
FROM f GROUP BY ALL
"""
