"""Span start time as epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_millis_sql(seconds: str, nano_adjust: str) -> str:
    """SQL text of :func:`epoch_millis` over two SQL expressions."""
    q = f"CAST(floor(CAST({nano_adjust} AS DOUBLE) / 1000000D) AS BIGINT)"
    direct = f"try_add(try_multiply({seconds}, 1000L), {q})"
    shifted = (
        f"CASE WHEN {seconds} > 0 THEN try_add(try_multiply({seconds} - 3L, 1000L), {q} + 3000L) "
        f"ELSE try_add(try_multiply({seconds} + 3L, 1000L), {q} - 3000L) END"
    )
    return (
        f"CASE WHEN {seconds} IS NULL OR {nano_adjust} IS NULL THEN CAST(NULL AS BIGINT) "
        f"ELSE coalesce({direct}, {shifted}) END"
    )


def epoch_millis(seconds: str, nano_adjust: str) -> Column:
    """``seconds * 1000 + floor(nano_adjust / 1e6)``, exact, or null on 64-bit overflow.

    Arguments are column names or SQL expressions.  ``nano_adjust`` is a signed
    nanosecond offset that may be negative or exceed one second, so (1 s, -1 ns) is
    999 ms.  The result is null when an input is null or when the exact result does
    not fit a signed long.  Plain long arithmetic throughout: the first attempt
    overflows only when ``seconds * 1000`` alone does, and the second moves three
    seconds into the small millisecond term so that any exact result near the boundary
    is still reached without an intermediate overflow.
    """
    return F.expr(epoch_millis_sql(seconds, nano_adjust))


def span_millis_sql(timestamp: str = "`timestamp`") -> str:
    return epoch_millis_sql(f"{timestamp}.seconds", f"{timestamp}.nanoAdjust")


def span_millis(timestamp: str = "`timestamp`") -> Column:
    """Epoch milliseconds of a span ``timestamp`` struct (seconds, nanoAdjust)."""
    return F.expr(span_millis_sql(timestamp))


# Reference SQL (DuckDB, view ``span_files``): exact milliseconds, null on overflow.
EPOCH_MILLIS_SQL = """
SELECT spanId, "timestamp".seconds AS seconds, "timestamp".nanoAdjust AS nanoAdjust,
       CASE WHEN m BETWEEN -9223372036854775808 AND 9223372036854775807 THEN m::BIGINT END AS millis
FROM (SELECT *, "timestamp".seconds::HUGEINT * 1000
                + floor("timestamp".nanoAdjust / 1000000.0)::HUGEINT AS m
      FROM span_files)
"""
