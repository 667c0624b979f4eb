"""Methods that a release probably renamed: removed ones paired with similar new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPLICATION = ["landscapeToken", "appName"]


def trigrams(name: str) -> Column:
    """The distinct three-character substrings of a name; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    cut = F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(3))))
    return F.when(F.length(name) >= 3, cut).otherwise(F.array().cast("array<string>"))


def renamed_methods(changes: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(landscapeToken, appName, old_name, new_name, similarity) of probable renames.

    ``changes`` is what ``compare_releases`` returns.  A removed and an added method of one
    application are paired if each is the other's most similar one and they share at least
    ``threshold`` of their trigrams.  The first name wins a tie.

    Names are not compared all with all.  With the trigrams of an application in a fixed order,
    two names this similar must share one in a first part of each, whose length follows from
    the threshold.  The rarest come first, so few names meet.

    The joins are merge joins: Spark takes the trigrams for as small as the file of names, and
    would send them to the driver and every task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and is 1 at most")
    moved = changes.where(F.col("change").isin("removed", "added"))
    named = moved.select(*APPLICATION, "change", F.concat_ws(".", "package", "class", "method").alias("name")).distinct()
    grams = named.select("*", F.explode(trigrams("name")).alias("gram"))
    rarity = grams.groupBy(*APPLICATION, "gram").agg(F.count("*").alias("names"))
    ordered = (
        grams.join(rarity.hint("merge"), [*APPLICATION, "gram"])
        .groupBy(*APPLICATION, "change", "name")
        .agg(F.sort_array(F.collect_list(F.struct("names", "gram"))).alias("grams"))
    )
    # The margin keeps rounding from making the part too short.
    shared = F.ceil(F.size("grams") * F.lit(threshold) - 1e-9).cast("int")
    first = F.slice("grams", F.lit(1), F.size("grams") - shared + 1)
    keyed = ordered.select(*APPLICATION, "change", "name", F.explode(first["gram"]).alias("gram"))
    old = keyed.where("change = 'removed'").select(*APPLICATION, "gram", F.col("name").alias("old_name"))
    new = keyed.where("change = 'added'").select(*APPLICATION, "gram", F.col("name").alias("new_name"))
    pairs = old.join(new.hint("merge"), [*APPLICATION, "gram"]).drop("gram").distinct()

    both = F.size(F.array_intersect(trigrams("old_name"), trigrams("new_name")))
    either = F.size(F.array_union(trigrams("old_name"), trigrams("new_name")))
    similar = pairs.withColumn("similarity", both / either).where(F.col("similarity") >= threshold)
    for name, other in (("old_name", "new_name"), ("new_name", "old_name")):
        choice = F.min(F.struct(-F.col("similarity"), other)).over(Window.partitionBy(*APPLICATION, name))
        similar = similar.withColumn(f"best_{other}", choice[other])
    best = similar.where("old_name = best_old_name AND new_name = best_new_name")
    return best.select(*APPLICATION, "old_name", "new_name", "similarity")
