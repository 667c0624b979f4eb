"""Operation names: ``package.Class.method`` split on dots.

The rule keeps every quirk of splitting on a literal dot: trailing dots vanish, leading
and inner empty parts stay, and dots inside a parameter list split as well, so
``a.C.m(java.lang.String)`` has package ``a.C.m(java``, class ``lang`` and method
``String)``.  Nothing is trimmed, case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def operation_parts_sql(name: str) -> str:
    """SQL text of :func:`operation_parts` over a SQL expression."""
    trimmed = f"TRIM(TRAILING '.' FROM {name})"
    return (
        f"CASE WHEN {name} IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
        f"WHEN {trimmed} = '' AND {name} != '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({trimmed}, '\\\\.', -1) END"
    )


def has_two_parts_sql(name: str) -> str:
    """SQL text: whether ``name`` splits into at least two parts.

    Equivalent to ``size(parts) >= 2`` without building the parts: after the trailing
    dots are removed, at least one dot must remain.
    """
    return f"instr(TRIM(TRAILING '.' FROM {name}), '.') > 0"


def operation_parts(name: str) -> Column:
    """The dot-separated parts of ``name`` (a column name or SQL expression).

    Trailing empty parts are dropped; a name made only of dots gives an empty array and
    the empty name gives ``[""]``.  Only dots at the very end are dropped, so
    ``"a.C.m.\\n"`` keeps four parts.
    """
    return F.expr(operation_parts_sql(name))


def package_name_sql(parts: str) -> str:
    return f"CASE WHEN size({parts}) >= 2 THEN array_join(slice({parts}, 1, size({parts}) - 2), '.') END"


def class_name_sql(parts: str) -> str:
    return f"CASE WHEN size({parts}) >= 2 THEN element_at({parts}, -2) END"


def method_name_sql(parts: str) -> str:
    return f"CASE WHEN size({parts}) >= 2 THEN element_at({parts}, -1) END"


def package_name(parts: str) -> Column:
    """All parts but the last two, joined with dots; ``""`` when there are exactly two."""
    return F.expr(package_name_sql(parts))


def class_name(parts: str) -> Column:
    """The next-to-last part."""
    return F.expr(class_name_sql(parts))


def method_name(parts: str) -> Column:
    """The last part, parentheses and parameter lists kept."""
    return F.expr(method_name_sql(parts))


# Reference SQL (DuckDB, view ``span_files``) for the parts and the last-two-parts rule.
OPERATION_PARTS_SQL = """
SELECT name,
       CASE WHEN rtrim(name, '.') = '' AND name <> '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(name, '.'), '.') END AS parts
FROM (SELECT DISTINCT fullyQualifiedOperationName AS name FROM span_files
      WHERE fullyQualifiedOperationName IS NOT NULL)
"""

SPLIT_OPERATION_NAME_SQL = """
SELECT name,
       CASE WHEN len(p) >= 2 THEN array_to_string(p[1:len(p) - 2], '.') END AS "package",
       CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS "class",
       CASE WHEN len(p) >= 2 THEN p[len(p)] END AS "method"
FROM (SELECT name,
             CASE WHEN rtrim(name, '.') = '' AND name <> '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(name, '.'), '.') END AS p
      FROM (SELECT DISTINCT fullyQualifiedOperationName AS name FROM span_files
            WHERE fullyQualifiedOperationName IS NOT NULL))
"""
