"""Small daily summaries of each landscape that answer for any range of days without the spans.

A summary holds a sketch of bounded size per landscape and day.  Sketches are built map-side
and merge, so a busy landscape costs one sketch per task, and a report over a month reads 30
small rows of each landscape, however many spans it sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
METHOD = ["appName", "package", "class", "method"]
METHOD_ARRAY = "array<string>"
# Base-2 logarithm of the entries of a sketch of distinct methods: a standard error of 0.8%.
THETA_BITS = 14
# Methods that a sketch of frequent ones tells apart; counts are off by 0.03% of all spans at most.
TRACKED = 10_000
# Size of a quantile sketch; ranks are off by about 0.13%.
KLL_SIZE = 4096


def _methods(records: DataFrame) -> DataFrame:
    """(landscapeToken, day, method columns) of each record; ``day`` counts from 1970 by start time."""
    whole_days = F.expr(f"timestamp div {DAY_MS}L") - F.when(F.col("timestamp") % DAY_MS < 0, 1).otherwise(0)
    name = F.col("application.name").alias("appName")
    return records.select("landscapeToken", whole_days.alias("day"), name, *METHOD[1:])


def _between(daily: DataFrame, first: object, last: object) -> DataFrame:
    """The summaries from day ``first`` to day ``last``; None leaves an end open."""
    if first is not None:
        daily = daily.where(F.col("day") >= F.lit(first))
    return daily if last is None else daily.where(F.col("day") <= F.lit(last))


# --- methods shared by consecutive days ------------------------------------------------


def landscape_churn(records: DataFrame) -> DataFrame:
    """Per landscape and day: about how many methods ran, and how many of them the day before too.

    Repeated records change nothing.  Small counts are exact.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*METHOD), THETA_BITS)
    daily = _methods(records).groupBy("landscapeToken", "day").agg(sketch.alias("methods"))
    in_order = Window.partitionBy("landscapeToken").orderBy("day")
    follows = F.lag("day").over(in_order) == F.col("day") - 1
    before = daily.withColumn("before", F.when(follows, F.lag("methods").over(in_order)))
    shared = F.theta_sketch_estimate(F.theta_intersection("methods", "before")).cast("double")
    return before.select(
        "landscapeToken",
        "day",
        F.theta_sketch_estimate("methods").cast("double").alias("methods"),
        F.coalesce(shared, F.lit(0.0)).alias("shared"),
    )


# --- the methods that run most ---------------------------------------------------------


def daily_methods(records: DataFrame) -> DataFrame:
    """(landscapeToken, day, frequent): a sketch of the methods that ran most on each day."""
    named = _methods(records).select("landscapeToken", "day", F.to_json(F.array(*METHOD)).alias("name"))
    frequent = F.expr(f"approx_top_k_accumulate(name, {TRACKED})")
    return named.groupBy("landscapeToken", "day").agg(frequent.alias("frequent"))


def busiest_methods(daily: DataFrame, k: int = 10, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """The ``k`` methods of each landscape with the most spans in a range of days, from ``daily_methods``."""
    merged = _between(daily, first_day, last_day).groupBy("landscapeToken")
    merged = merged.agg(F.expr(f"approx_top_k_combine(frequent, {TRACKED})").alias("frequent"))
    top = merged.select("landscapeToken", F.explode(F.expr(f"approx_top_k_estimate(frequent, {int(k)})")).alias("top"))
    name = F.from_json("top.item", METHOD_ARRAY)
    return top.select(
        "landscapeToken", *(name[i].alias(c) for i, c in enumerate(METHOD)), F.col("top.count").alias("spans")
    )


# --- delays from span start to message -------------------------------------------------


def daily_delays(records: DataFrame) -> DataFrame:
    """(landscapeToken, day, spans, delays): a quantile sketch of each day's delays.

    ``records`` holds the record timestamp and ``message_time``, whose UTC date is the day.  A
    delay too long for a number of milliseconds counts as the longest there is.
    """
    sent = F.unix_millis("message_time")
    delay = F.coalesce(F.try_subtract(sent, F.col("timestamp")), F.lit(2**63 - 1))
    day = F.date_from_unix_date(F.floor(sent / DAY_MS).cast("int"))
    rows = records.select("landscapeToken", day.alias("day"), delay.alias("delay"))
    return rows.groupBy("landscapeToken", "day").agg(
        F.count("*").alias("spans"), F.kll_sketch_agg_bigint("delay", KLL_SIZE).alias("delays")
    )


def _quantiles() -> list[Column]:
    found = {"median_ms": 0.5, "p99_ms": 0.99}
    return [F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("double").alias(c) for c, q in found.items()]


def delays_by_day(daily: DataFrame) -> DataFrame:
    """Median and 99% delay of each landscape and day, from ``daily_delays``."""
    return daily.select("landscapeToken", "day", "spans", *_quantiles())


def delays_between(daily: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Median and 99% delay of each landscape over a range of days, from ``daily_delays``."""
    merged = _between(daily, first_day, last_day).groupBy("landscapeToken").agg(
        F.sum("spans").alias("spans"), F.kll_merge_agg_bigint("delays", KLL_SIZE).alias("delays")
    )
    return merged.select("landscapeToken", "spans", *_quantiles())
