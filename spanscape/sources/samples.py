"""Hand-written landscape records stored as JSON text, one object per row.

Each text is parsed once into a VARIANT, so value types can be checked exactly: string
fields must be JSON strings, node and application must be objects, and the timestamp
must be a JSON integer or a string of ASCII digits with an optional leading minus that
fits a long.  Keys ``package$`` and ``class$`` are the spelled-out record fields
``package`` and ``class``.  Rows that fail are quarantined with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"
BAD_FIELD = "bad_field"
BAD_TIMESTAMP = "bad_timestamp"

_STRING_FIELDS = {
    "landscapeToken": "$.landscapeToken",
    "hashCode": "$.hashCode",
    "method": "$.method",
    "package": "$['package$']",
    "class": "$['class$']",
    "ipAddress": "$.node.ipAddress",
    "hostName": "$.node.hostName",
    "name": "$.application.name",
    "pid": "$.application.pid",
    "language": "$.application.language",
}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _string(v: Column, path: str) -> Column:
    return F.when(_kind(v, path) == F.lit("STRING"), F.variant_get(v, path, "string"))


def _timestamp(v: Column) -> tuple[Column, Column]:
    """(value of an integer timestamp, text of a string timestamp)."""
    kind = _kind(v, "$.timestamp")
    from_int = F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.timestamp", "bigint"))
    as_text = F.when(kind == F.lit("STRING"), F.variant_get(v, "$.timestamp", "string"))
    return from_int, as_text


def parse_record_samples(samples: DataFrame) -> DataFrame:
    """Every sample row with its parsed record columns and a ``reason`` (null when valid)."""
    v = F.col("__v")
    # The parser ignores what follows the first value.  Text that is one value and nothing
    # else also parses inside an array and inside an object.
    text = F.col("record_json")
    alone = (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull()
    )
    parsed = samples.select("sample_id", "source", F.when(alone, F.try_parse_json(text)).alias("__v"))
    from_int, as_text = _timestamp(v)
    staged = parsed.select(
        "sample_id",
        "source",
        "__v",
        F.when(F.schema_of_variant(v).startswith("OBJECT"), F.lit(True)).alias("__object"),
        *[_string(v, path).alias(f"__s_{name}") for name, path in _STRING_FIELDS.items()],
        from_int.alias("__ts_int"),
        as_text.alias("__sample_ts_text"),
    )
    ts_text = F.col("__sample_ts_text")
    ts = F.coalesce(
        F.col("__ts_int"),
        F.when(ts_text.rlike(r"^-?[0-9]+\z"), ts_text.try_cast("bigint")),
    )
    strings_ok = F.lit(True)
    for name in _STRING_FIELDS:
        strings_ok = strings_ok & F.col(f"__s_{name}").isNotNull()
    reason = (
        F.when(F.col("__v").isNull(), F.lit(INVALID_JSON))
        .when(F.col("__object").isNull(), F.lit(NOT_AN_OBJECT))
        .when(~strings_ok, F.lit(BAD_FIELD))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
    )
    def s(name: str) -> Column:
        return F.col(f"__s_{name}")

    return staged.select(
        "sample_id",
        "source",
        s("landscapeToken").alias("landscapeToken"),
        ts.alias("timestamp"),
        F.struct(s("ipAddress").alias("ipAddress"), s("hostName").alias("hostName")).alias("node"),
        F.struct(s("name").alias("name"), s("pid").alias("pid"), s("language").alias("language")).alias("application"),
        s("package").alias("package"),
        s("class").alias("class"),
        s("method").alias("method"),
        s("hashCode").alias("hashCode"),
        reason.alias("reason"),
    )


def load_record_samples(samples: DataFrame) -> DataFrame:
    """Typed records of the samples that parse, with sample_id and source; repeats kept."""
    return parse_record_samples(samples).where(F.col("reason").isNull()).drop("reason")


def sample_rejects(samples: DataFrame) -> DataFrame:
    """The quarantine: sample_id, source and reason of every row that does not parse."""
    return parse_record_samples(samples).where(F.col("reason").isNotNull()).select("sample_id", "source", "reason")


# Reference SQL (DuckDB, view ``record_samples``) for the accepted samples.
LOAD_RECORD_SAMPLES_SQL = """
WITH j AS (
  SELECT sample_id, source, record_json::JSON AS v
  FROM record_samples
  WHERE json_valid(record_json) AND json_type(record_json) = 'OBJECT'
), t AS (
  SELECT *,
    CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(v, '$.timestamp')::VARCHAR AS BIGINT)
         WHEN json_type(v, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(v, '$.timestamp'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END AS ts
  FROM j
)
SELECT sample_id, source,
       json_extract_string(v, '$.landscapeToken') AS landscapeToken, ts AS "timestamp",
       struct_pack(ipAddress := json_extract_string(v, '$.node.ipAddress'),
                   hostName := json_extract_string(v, '$.node.hostName')) AS node,
       struct_pack(name := json_extract_string(v, '$.application.name'),
                   pid := json_extract_string(v, '$.application.pid'),
                   language := json_extract_string(v, '$.application.language')) AS application,
       json_extract_string(v, '$."package$"') AS "package",
       json_extract_string(v, '$."class$"') AS "class",
       json_extract_string(v, '$.method') AS "method",
       json_extract_string(v, '$.hashCode') AS hashCode
FROM t
WHERE ts IS NOT NULL
  AND json_type(v, '$.landscapeToken') = 'VARCHAR' AND json_type(v, '$.hashCode') = 'VARCHAR'
  AND json_type(v, '$.method') = 'VARCHAR' AND json_type(v, '$."package$"') = 'VARCHAR'
  AND json_type(v, '$."class$"') = 'VARCHAR'
  AND json_type(v, '$.node.ipAddress') = 'VARCHAR' AND json_type(v, '$.node.hostName') = 'VARCHAR'
  AND json_type(v, '$.application.name') = 'VARCHAR' AND json_type(v, '$.application.pid') = 'VARCHAR'
  AND json_type(v, '$.application.language') = 'VARCHAR'
"""
