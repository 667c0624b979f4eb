"""Landscape structure: which hosts, applications, packages, classes and methods exist.

The structure of a landscape is the set of distinct (host, application, package,
class, method) seen in its records, with span counts and first and last times.  All
aggregations are plain ``groupBy``s, so Spark combines map-side before the shuffle and
a landscape that holds a large share of all spans does not overload one task: the
shuffle carries one partial row per structure key and input partition, not per span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that identify one piece of structure, as flat strings.
STRUCTURE_KEY = [
    "landscapeToken",
    "ipAddress",
    "hostName",
    "appName",
    "appPid",
    "appLanguage",
    "package",
    "class",
    "method",
]


def structure_rows(records: DataFrame) -> DataFrame:
    """Flatten records to the structure key plus the record timestamp."""
    return records.select(
        "landscapeToken",
        F.col("node.ipAddress").alias("ipAddress"),
        F.col("node.hostName").alias("hostName"),
        F.col("application.name").alias("appName"),
        F.col("application.pid").alias("appPid"),
        F.col("application.language").alias("appLanguage"),
        "package",
        "class",
        "method",
        "timestamp",
    )


def landscape_structure(records: DataFrame) -> DataFrame:
    """One row per structure key: spans, first_ms and last_ms."""
    return (
        structure_rows(records)
        .groupBy(*STRUCTURE_KEY)
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
    )


def landscape_summary(structure: DataFrame) -> DataFrame:
    """Per landscape: distinct hosts, applications, packages, classes, methods; spans and time range.

    An application is (ipAddress, hostName, appName, appPid, appLanguage).  The input
    is the structure table, one row per method, which is far smaller than the spans; a
    single aggregation with distinct counts lets Catalyst expand it once and combine
    partial results before grouping by token.
    """
    app = ["ipAddress", "hostName", "appName", "appPid", "appLanguage"]
    return structure.groupBy("landscapeToken").agg(
        F.count_distinct(F.col("ipAddress"), F.col("hostName")).alias("hosts"),
        F.count_distinct(*[F.col(c) for c in app]).alias("applications"),
        F.count_distinct(*[F.col(c) for c in app + ["package"]]).alias("packages"),
        F.count_distinct(*[F.col(c) for c in app + ["package", "class"]]).alias("classes"),
        F.count(F.lit(1)).alias("methods"),
        F.sum("spans").cast("long").alias("spans"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


# Base-2 logarithm of the sketch's size: a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_landscape_size(records: DataFrame) -> DataFrame:
    """Estimated distinct structure keys per landscape, from a HyperLogLog sketch.

    Small counts are exact but for rounding; larger ones stay well within 10%.  Sketches
    merge map-side, so the cost is one small partial sketch per token and input partition,
    whatever the skew; the result does not depend on row order, and repeated rows do not
    change it.
    """
    key = F.xxhash64(*STRUCTURE_KEY[1:])
    sketch = F.hll_sketch_agg(key, SKETCH_BITS)
    return structure_rows(records).groupBy("landscapeToken").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("methods_estimate")
    )


def package_tree(structure: DataFrame) -> DataFrame:
    """Per application and package path: the classes, methods and spans at or beneath it.

    A package lies beneath itself, each of its prefixes that end before a dot, and the root
    path ''.  ``parent`` is the next shorter path, null for the root.  Methods are summed up
    by class first, so each class is repeated for its ancestors, not each method.
    """
    app = STRUCTURE_KEY[:6]
    classes = structure.groupBy(*app, "package", "class").agg(
        F.count("*").alias("methods"), F.sum("spans").alias("spans")
    )
    parts = F.split("package", r"\.")
    paths = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.struct(
            F.array_join(F.slice(parts, 1, n), ".").alias("path"),
            F.array_join(F.slice(parts, 1, n - 1), ".").alias("parent"),
        ),
    )
    root = F.struct(F.lit("").alias("path"), F.lit(None).cast("string").alias("parent"))
    nodes = F.concat(F.array(root), F.filter(paths, lambda node: node["path"] != ""))
    spread = classes.select(*app, F.explode(nodes).alias("node"), "methods", "spans")
    return spread.groupBy(*app, "node.path", "node.parent").agg(
        F.count("*").alias("classes"), F.sum("methods").alias("methods"), F.sum("spans").alias("spans")
    )


def compare_releases(records: DataFrame, release_ms: int) -> DataFrame:
    """Per method of an application: its spans before and after a release, and what changed.

    Hosts, process ids and languages play no part, as a new deployment changes them.
    ``change`` is added, removed or kept.
    """
    before = F.col("timestamp") < F.lit(release_ms)
    counted = records.groupBy(
        "landscapeToken", F.col("application.name").alias("appName"), "package", "class", "method"
    ).agg(F.count_if(before).alias("spans_before"), F.count_if(~before).alias("spans_after"))
    change = (
        F.when(F.col("spans_before") == 0, F.lit("added"))
        .when(F.col("spans_after") == 0, F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return counted.select(
        "landscapeToken", "appName", "package", "class", "method", change.alias("change"), "spans_before", "spans_after"
    )


def load_bursts(activity: DataFrame, window: int = 360, factor: int = 5, min_spans: int = 3) -> DataFrame:
    """Minutes in which a landscape sent over ``factor`` times its usual load, with the spans before.

    ``activity`` has one row per landscape and minute with spans.  The usual load is the mean of
    the ``window`` minutes before; the landscape's first ones give no row, as it isn't known yet.
    """
    in_order = Window.partitionBy("landscapeToken").orderBy("minute")
    before = F.coalesce(F.sum("spans").over(in_order.rangeBetween(-window, -1)), F.lit(0))
    known = F.col("minute") - F.min("minute").over(in_order) >= window
    rated = activity.select("landscapeToken", "minute", "spans", before.alias("spans_before"), known.alias("known"))
    burst = F.col("spans") * window > F.col("spans_before") * factor
    return rated.where(F.col("known") & burst & (F.col("spans") >= min_spans)).drop("known")
