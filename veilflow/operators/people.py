"""Telling which lines of the customer export belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilflow.functions.tokens import row_token
from veilflow.operators.components import connected_components
from veilflow.operators.sizing import bounded_broadcast

LEAST_DIGITS = 7


def number_of(value: Column) -> Column:
    """The ASCII digits of a card or cell, in order; null if there are too few to tell people apart."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return F.when(F.char_length(digits) >= LEAST_DIGITS, digits)


def link_people(lines: DataFrame, work_dir: str, run_id: str, most: int = 10) -> DataFrame:
    """``line_id``, ``person_id`` (the person's lowest line_id) and a random ``token`` for each person.

    Lines (line_id, card, cell) with the same card or cell number belong to
    one person, also through chains.  A number seen with more than ``most``
    different numbers of the other kind is shared by many people, such as a
    company's, and links nothing.  A line that nothing links is a person of its
    own.

    Lines are first summed to distinct pairs of numbers, so a number that
    stands on very many lines weighs on no single task.  Each number goes by
    the lowest line it stands on, so the smallest node of a component is
    already the person's lowest line.
    """
    lines = lines.select("line_id", F.struct(number_of(F.col("card")).alias("card"),
                                             number_of(F.col("cell")).alias("cell")).alias("numbers"))
    pairs = lines.groupBy("numbers").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("lines"))
    pairs.write.parquet(f"{work_dir}/numbers")  # several steps read them, and lines are costly to parse and shuffle again
    pairs = lines.sparkSession.read.schema(pairs.schema).parquet(f"{work_dir}/numbers")

    def nodes(kind: str, other: str) -> DataFrame:
        found = pairs.where(F.col(f"numbers.{kind}").isNotNull()).groupBy(F.col(f"numbers.{kind}").alias(kind)).agg(
            F.min("first").alias(f"{kind}_node"), F.count(f"numbers.{other}").alias("others"))
        return bounded_broadcast(found.where(F.col("others") <= most).drop("others"))

    known = pairs.select("numbers", "lines", "numbers.*").join(nodes("card", "cell"), "card", "left").join(
        nodes("cell", "card"), "cell", "left").select(
        "numbers", "lines", F.coalesce("card_node", "cell_node").alias("a"),
        F.coalesce("cell_node", "card_node").alias("b"))
    known.where("a is not null").write.parquet(f"{work_dir}/pairs")
    known = lines.sparkSession.read.schema(known.schema).parquet(f"{work_dir}/pairs")

    components = connected_components(known.select("a", "b"), f"{work_dir}/links")
    people = known.join(components, F.col("a") == F.col("node"), "left").select(
        "numbers", "lines", F.coalesce("component", "a").alias("person_id"))
    several = people.groupBy("person_id").agg(F.sum("lines").alias("lines")).where("lines > 1")  # others draw theirs below
    tokens = several.select("person_id", row_token(run_id).alias("token"))
    tokens.write.parquet(f"{work_dir}/tokens")  # written, as a repeated task would draw other tokens
    tokens = lines.sparkSession.read.schema(tokens.schema).parquet(f"{work_dir}/tokens")
    return lines.join(bounded_broadcast(people.drop("lines").join(tokens, "person_id", "left")), "numbers", "left").select(
        "line_id", F.coalesce("person_id", "line_id").alias("person_id"), F.coalesce("token", row_token(run_id)).alias("token"))
