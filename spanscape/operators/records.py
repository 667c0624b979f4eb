"""Span validation and span-to-record conversion.

Every valid span becomes exactly one landscape record; nothing is deduplicated,
trimmed or normalised.  A span is invalid when a field is null, when its start time
does not fit a long in milliseconds, or when its operation name has fewer than two
parts.  Invalid spans are either split off with a reason (quarantine) or stop the job
(strict mode).  All expressions are native, so conversion is one fused projection with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscape.functions.names import (
    class_name_sql,
    has_two_parts_sql,
    method_name_sql,
    operation_parts_sql,
    package_name_sql,
)
from spanscape.functions.time import span_millis_sql
from spanscape.schemas import SPAN_COLUMNS

NULL_FIELD = "null_field"
TIME_OVERFLOW = "time_overflow"
SHORT_NAME = "short_name"

# Reasons a typed span is rejected, in the order they are checked.
SPAN_REASONS = (NULL_FIELD, TIME_OVERFLOW, SHORT_NAME)

_NAME = "fullyQualifiedOperationName"


def span_reject_reason_sql() -> str:
    """SQL text: the first reason a span cannot be converted, or null when it is valid."""
    nulls = ["`timestamp` IS NULL", "`timestamp`.seconds IS NULL", "`timestamp`.nanoAdjust IS NULL"]
    nulls += [f"`{c}` IS NULL" for c in SPAN_COLUMNS if c != "timestamp"]
    return (
        f"CASE WHEN {' OR '.join(nulls)} THEN '{NULL_FIELD}' "
        f"WHEN ({span_millis_sql()}) IS NULL THEN '{TIME_OVERFLOW}' "
        f"WHEN NOT {has_two_parts_sql(_NAME)} THEN '{SHORT_NAME}' END"
    )


def span_reject_reason() -> Column:
    """The first reason a span cannot be converted, or null when it is valid."""
    return F.expr(span_reject_reason_sql())


def record_columns(parts_col: str = "__parts") -> list[Column]:
    """The record columns, in wire order, of a span frame that already holds ``parts_col``."""
    p = f"`{parts_col}`"
    return [
        F.col("landscapeToken"),
        F.expr(span_millis_sql()).alias("timestamp"),
        F.expr("named_struct('ipAddress', hostIpAddress, 'hostName', hostname)").alias("node"),
        F.expr("named_struct('name', appName, 'pid', appPid, 'language', appLanguage)").alias("application"),
        F.expr(package_name_sql(p)).alias("package"),
        F.expr(class_name_sql(p)).alias("class"),
        F.expr(method_name_sql(p)).alias("method"),
        F.col("hashCode"),
    ]


def to_records(spans: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Convert spans that are already known to be valid into landscape records.

    ``keep`` names extra columns (for example the source partition and offset) to carry
    in front of the record columns.
    """
    keep = keep or []
    with_parts = spans.withColumn("__parts", F.expr(operation_parts_sql(_NAME)))
    return with_parts.select(*[F.col(c) for c in keep], *record_columns())


def with_reject_reason(spans: DataFrame) -> DataFrame:
    """``spans`` plus a ``reason`` column, null for convertible spans."""
    return spans.withColumn("reason", span_reject_reason())


def spans_to_records(spans: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One landscape record per valid span, repeats kept; invalid spans are left out."""
    valid = spans.where(span_reject_reason().isNull())
    return to_records(valid, keep)


def validate_spans(spans: DataFrame) -> DataFrame:
    """The quarantine: every span that cannot be converted, unchanged, plus ``reason``."""
    return with_reject_reason(spans).where(F.col("reason").isNotNull())


def require_valid_spans(spans: DataFrame) -> DataFrame:
    """Strict mode: ``spans`` unchanged, but the job fails on the first invalid span.

    The check is a filter, not a projected column, so Catalyst cannot prune it when a
    caller only counts rows or selects a few columns.
    """
    reason = span_reject_reason()
    check = F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid span: "), reason))
    )
    return spans.where(check)


def key_by_token(records: DataFrame) -> DataFrame:
    """Key each record by its landscape token (UTF-8 bytes), dropping any input key.

    No repartition: the key only selects the output-topic partition at the sink.
    """
    cols = [c for c in records.columns if c != "key"]
    return records.select(F.col("landscapeToken").cast("binary").alias("key"), *cols)


# Reference SQL (DuckDB, over a view ``span_files``) stating what the conversion and
# the quarantine return; tests compare the DataFrame operators with it.
_SPAN_CHECKS_SQL = """
WITH s AS (
  SELECT *,
    "timestamp".seconds::HUGEINT * 1000 + floor("timestamp".nanoAdjust / 1000000.0)::HUGEINT AS ms,
    CASE WHEN rtrim(fullyQualifiedOperationName, '.') = '' AND fullyQualifiedOperationName <> ''
         THEN []::VARCHAR[]
         ELSE string_split(rtrim(fullyQualifiedOperationName, '.'), '.') END AS p
  FROM span_files
), r AS (
  SELECT *,
    CASE WHEN spanId IS NULL OR landscapeToken IS NULL OR "timestamp" IS NULL
              OR "timestamp".seconds IS NULL OR "timestamp".nanoAdjust IS NULL
              OR hashCode IS NULL OR fullyQualifiedOperationName IS NULL OR hostname IS NULL
              OR hostIpAddress IS NULL OR appName IS NULL OR appPid IS NULL OR appLanguage IS NULL
         THEN 'null_field'
         WHEN ms NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'time_overflow'
         WHEN len(p) < 2 THEN 'short_name' END AS reason
  FROM s
)
"""

SPANS_TO_RECORDS_SQL = (
    _SPAN_CHECKS_SQL
    + """
SELECT landscapeToken, ms::BIGINT AS "timestamp",
       struct_pack(ipAddress := hostIpAddress, hostName := hostname) AS node,
       struct_pack(name := appName, pid := appPid, language := appLanguage) AS application,
       array_to_string(p[1:len(p) - 2], '.') AS "package", p[len(p) - 1] AS "class", p[len(p)] AS "method",
       hashCode
FROM r WHERE reason IS NULL
"""
)

VALIDATE_SPANS_SQL = (
    _SPAN_CHECKS_SQL
    + """
SELECT spanId, landscapeToken, "timestamp", hashCode, fullyQualifiedOperationName, hostname,
       hostIpAddress, appName, appPid, appLanguage, reason
FROM r WHERE reason IS NOT NULL
"""
)

KEY_BY_TOKEN_SQL = (
    _SPAN_CHECKS_SQL
    + """
SELECT encode(landscapeToken) AS "key", landscapeToken, ms::BIGINT AS "timestamp",
       struct_pack(ipAddress := hostIpAddress, hostName := hostname) AS node,
       struct_pack(name := appName, pid := appPid, language := appLanguage) AS application,
       array_to_string(p[1:len(p) - 2], '.') AS "package", p[len(p) - 1] AS "class", p[len(p)] AS "method",
       hashCode
FROM r WHERE reason IS NULL
"""
)
