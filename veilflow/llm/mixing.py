"""Mixing sources to target weights through a tree of domains, languages and sources.

The token budget is passed down the tree by weight.  A part that can't fill
its share, even by repeating its documents for the epochs allowed, leaves the
shortage to its siblings; only what all siblings together can't take goes to
the siblings of their parent.  Each leaf then takes its documents in a seeded
random order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.sources.tables import read_table

# Documents of a leaf are dealt to this many groups by their place in the random order.
GROUPS = 4096
DOMAIN_WEIGHTS = {"crawl": 0.4, "curated": 0.6}
LANGUAGE_WEIGHTS = {"en": 0.6}


def weight(column: str, weights: dict[str, float], default: float) -> Column:
    """The weight of a value among its siblings."""
    return reduce(lambda rest, item: F.when(F.col(column).eqNullSafe(item[0]), item[1]).otherwise(rest),
                  weights.items(), F.lit(default).cast("double"))


def leaf_budgets(sizes: DataFrame, levels: list[str], weights: dict[str, Column], budget: Column,
                 epochs: int) -> DataFrame:
    """``budget`` in tokens for every leaf of ``sizes`` (the level columns and ``tokens``).

    Siblings whose capacity is small for their weight are filled first; the
    others share what is left by weight.  A level without an entry in
    ``weights`` has equal weights.
    """
    capacity = F.sum("tokens") * epochs
    budgets = sizes.agg(F.least(budget, capacity).cast("double").alias("_budget"))
    for depth in range(1, len(levels) + 1):
        above, here = levels[:depth - 1], levels[:depth]
        parts = sizes.groupBy(here).agg(capacity.cast("double").alias("_room")).withColumn(
            "_weight", weights.get(levels[depth - 1], F.lit(1.0)))
        if above:
            same = reduce(lambda a, b: a & b, (parts[c].eqNullSafe(budgets[c]) for c in above))
            parts = parts.join(budgets, same).select(parts["*"], "_budget")
        else:
            parts = parts.crossJoin(budgets)  # one row
        # In order of room per weight, a part is full if an equal level for it and all later ones exceeds its room.
        order = Window.partitionBy(*above).orderBy(F.col("_room") / F.col("_weight"), *here)
        before = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        later = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        parts = parts.withColumn("_place", F.row_number().over(order)).withColumn(
            "_level", (F.col("_budget") - before) / later)
        full = F.col("_level") * F.col("_weight") >= F.col("_room")
        parts = parts.withColumn("_level", F.min(F.when(~full, F.struct(
            F.col("_place").alias("place"), F.col("_level").alias("level")))).over(
                Window.partitionBy(*above))["level"])
        budgets = parts.select(*here, F.least("_room", F.coalesce(F.col("_level") * F.col("_weight"), "_room"))
                               .alias("_budget"))
    return budgets.withColumnRenamed("_budget", "budget")


def mix(documents: DataFrame, levels: list[str], weights: dict[str, Column], share: float = 1.0, epochs: int = 1,
        seed: int = 3) -> DataFrame:
    """``documents`` chosen to fill a budget of ``share`` of all tokens, with ``epoch`` (0, 1, ...).

    A token is a word between spaces.  A document is taken while the tokens
    before it in its leaf's order are within the budget, so a leaf exceeds its
    budget by less than one document.  Null levels are values of their own,
    and documents without words are kept in every full epoch.  Repeated rows
    are taken one by one.
    """
    leaf = F.struct(*(F.col(c).cast("string").alias(c) for c in levels))
    words = F.when(F.length(F.trim("text")) > 0, F.size(F.split(F.trim("text"), r"\s+"))).otherwise(0)
    rows = documents.select(F.struct(*documents.columns).alias("_row"), leaf.alias("_leaf"),
                            F.coalesce(words, F.lit(0)).cast("long").alias("_tokens"),
                            F.xxhash64("doc_id", F.lit(seed)).alias("_order"))
    rows = rows.withColumn("_group", F.shiftrightunsigned("_order", 64 - 12))

    groups = rows.groupBy("_leaf", "_group").agg(F.sum("_tokens").alias("tokens"))
    sizes = groups.groupBy("_leaf").agg(F.sum("tokens").alias("tokens")).select("_leaf.*", "tokens")
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(sizes, levels, weights, F.lit(share * total), epochs).select(
        F.struct(*levels).alias("_leaf"), "budget")

    order = Window.partitionBy("_leaf").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).withColumn(
        "_size", F.sum("tokens").over(Window.partitionBy("_leaf")))
    groups = groups.join(budgets, "_leaf").select(
        "_leaf", "_group", "_before", F.least(F.lit(epochs), F.floor(F.coalesce(
            (F.col("budget") + 0.5) / F.nullif("_size", F.lit(0)), F.lit(1)))).cast("int").alias("_whole"),
        "_size", "budget")

    within = Window.partitionBy("_leaf", "_group").orderBy("_order", "_tokens").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_tokens").over(within), F.lit(0))).join(
        groups, ["_leaf", "_group"])
    left = F.col("budget") - F.col("_whole") * F.col("_size")
    taken = F.col("_whole") + F.when((F.col("_whole") < epochs) & (F.col("_before") + F.col("_inside") < left - 0.5), 1
                                     ).otherwise(0)
    return placed.withColumn("_taken", taken).filter("_taken > 0").select(
        "_row.*", F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)).alias("epoch"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` and their ``epoch``, mixed by domain, language and source.

    The largest feed, ``src0``, is the open crawl; all others are curated.
    """
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    weights = {"_domain": weight("_domain", DOMAIN_WEIGHTS, 0.0), "lang": weight("lang", LANGUAGE_WEIGHTS, 0.1)}
    return mix(documents.withColumn("_domain", domain), ["_domain", "lang", "source"], weights, **options).drop("_domain")


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as trained on: as many tokens as there are, mixed to weight, with up to three epochs."""
    return mix_documents(read_table(spark, tables_dir, "documents"), share=1.0, epochs=3)
