"""Customer anonymization: masks, random tokens, processing time, quarantine."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilflow.functions.masks import ASCII_DIGITS, MASKED_DIGITS, mask_digits
from veilflow.functions.text import csv_field_count
from veilflow.functions.timefmt import jdbc_timestamp_text
from veilflow.functions.tokens import row_token
from veilflow.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from veilflow.sources.customers import parsed_customer


def mask_column(df: DataFrame, column: str, out: str | None = None, on_short: str = "mask",
                null_as: str | None = None) -> DataFrame:
    """Mask ``column`` into ``out`` (default: in place); ``null_as`` replaces null."""
    masked = mask_digits(F.col(column), on_short=on_short)
    if null_as is not None:
        masked = F.coalesce(masked, F.lit(null_as))
    return df.withColumn(out or column, masked)


def mask_card(df: DataFrame, column: str = "card", out: str | None = None,
              on_short: str = "mask", null_as: str | None = None) -> DataFrame:
    """Card numbers with only the last four characters readable."""
    return mask_column(df, column, out, on_short, null_as)


def mask_phone(df: DataFrame, column: str = "cell", out: str | None = None,
               on_short: str = "mask", null_as: str | None = None) -> DataFrame:
    """Phone numbers with only the last four characters readable."""
    return mask_column(df, column, out, on_short, null_as)


def add_row_token(df: DataFrame, run_id: str | None = None, key: Column | None = None,
                  out: str = "checksum") -> DataFrame:
    """Add a random 32-hex-digit token per row (see ``row_token``)."""
    return df.withColumn(out, row_token(run_id or uuid.uuid4().hex, key))


def processing_instant(as_of: dt.datetime | None = None) -> dt.datetime:
    """The instant a run stamps on its rows: ``as_of`` or now, in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)


def stamp_processing_time(df: DataFrame, as_of: dt.datetime | None = None,
                          out: str = "processed_at") -> DataFrame:
    """Stamp every row with one processing instant as JDBC timestamp text (UTC)."""
    instant = F.lit(processing_instant(as_of)).cast("timestamp")
    return df.withColumn(out, jdbc_timestamp_text(instant))


def anonymize(customers: DataFrame, run_id: str | None = None, key: Column | None = None,
              on_short: str = "mask", null_as: str | None = None) -> DataFrame:
    """Token, masked card, masked cell and the input ts, in that order.

    A narrow projection: it runs in the scan's stage with no shuffle.
    """
    rest = [c for c in customers.columns if c not in ("card", "cell", "ts")]
    out = add_row_token(customers, run_id, key)
    out = mask_card(out, on_short=on_short, null_as=null_as)
    out = mask_phone(out, on_short=on_short, null_as=null_as)
    return out.select(*rest, "checksum", "card", "cell", "ts")


def masking_risk(customers: DataFrame) -> DataFrame:
    """How many customers share each masked card and cell pair, as a distribution.

    A customer is a distinct (card, cell), nulls being equal.  Returns, for
    each number ``hidden_among`` of customers behind one masked pair, how many
    such pairs there are and how many lines carry them; at 1 a customer is
    alone behind the mask.  Each step counts before it shuffles, so a number
    that stands on very many lines weighs on no single task.
    """
    people = customers.groupBy("card", "cell").agg(F.count(F.lit(1)).alias("lines"))
    pairs = mask_phone(mask_card(people)).groupBy("card", "cell").agg(
        F.count(F.lit(1)).alias("hidden_among"), F.sum("lines").alias("lines"))
    return pairs.groupBy("hidden_among").agg(F.count(F.lit(1)).alias("masked_pairs"), F.sum("lines").alias("lines"))


def masked_to(value: Column, keep: int) -> Column:
    """``value`` with at most its last ``keep`` characters readable, and none of one shorter than four."""
    return F.when(F.char_length(value) < 4, mask_digits(value, 4)).otherwise(mask_digits(value, keep))


def mask_further(masked: Column, keep: int) -> Column:
    """A value masked to its last four characters, with only the last ``keep`` of them readable."""
    hidden = F.translate(F.substring(masked, -4, 4 - keep), ASCII_DIGITS, MASKED_DIGITS)
    return F.concat(F.substring(masked, F.lit(1), F.char_length(masked) - 4), hidden, F.substring(masked, -keep, keep))


def mask_unkept(pairs: DataFrame, keep: int) -> DataFrame:
    """``pairs`` (card, cell, kept) masked to ``keep`` characters where ``kept`` is null, from 4 down one by one."""
    masked = masked_to if keep == 4 else mask_further
    return pairs.withColumns({c: F.when(F.col("kept").isNull(), masked(F.col(c), keep)).otherwise(F.col(c))
                              for c in ("card", "cell")})


def shared_masks(customers: DataFrame, least: int) -> DataFrame:
    """Masked card and cell pairs that at least ``least`` customers share, with ``kept``, the characters left readable.

    Each step masks and counts the pairs of the step before, not the customers again.
    """
    pairs = customers.select("card", "cell", F.lit(None).cast("int").alias("kept"), F.lit(1).alias("n"))
    for keep in (4, 3, 2, 1, 0):
        pairs = mask_unkept(pairs, keep).groupBy("card", "cell", "kept").agg(F.sum("n").alias("n"))
        pairs = pairs.withColumn("kept", F.coalesce("kept", F.when(F.col("n") >= least, keep)))
    return pairs.where(F.col("kept").isNotNull()).select("card", "cell", "kept")


def safe_release(lines: DataFrame, work_dir: str, least: int = 5) -> DataFrame:
    """Masked lines in which at least ``least`` customers share every card and cell pair.

    A customer is a distinct (card, cell), nulls being equal.  Those whose
    masked pair is shared by enough others go out with their last four
    characters; the rest are tried again with one character less, down to
    none, and withheld if that doesn't help.  Returns line_id, the masked card
    and cell, and ``kept``, the characters left readable.  The shared pairs are
    written to ``work_dir``, where each line's masks are then looked up.
    """
    shared = shared_masks(lines.select("card", "cell").distinct(), least)
    shared.write.partitionBy("kept").parquet(f"{work_dir}/shared")
    shared = lines.sparkSession.read.schema(shared.schema).parquet(f"{work_dir}/shared")
    rows = lines.select("line_id", "card", "cell", F.lit(None).cast("int").alias("kept"))
    for keep in (4, 3, 2, 1, 0):
        pairs = shared.where(F.col("kept") == keep).select(F.struct("card", "cell").alias("pair"))
        pairs = bounded_broadcast(pairs, DEFAULT_BROADCAST_ROWS // 5)  # all five may be held at once
        rows = mask_unkept(rows, keep).join(pairs, F.struct("card", "cell") == F.col("pair"), "left")
        rows = rows.select("line_id", "card", "cell",
                           F.coalesce("kept", F.when(F.col("pair").isNotNull(), keep)).alias("kept"))
    return rows.where(F.col("kept").isNotNull())


def customer_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be masked as the export expects, with the first reason.

    ``empty`` for an empty line, ``field_count`` for other than three fields,
    ``short_value`` when card or cell is null or shorter than four characters.
    One narrow pass: the line is parsed once, in a generator that the filter
    on the reason cannot be pushed through.
    """
    parsed = parsed_customer(F.col("value"))
    lines = lines.select("line_id", "value", F.inline(F.array(F.struct(parsed.alias("parsed")))))

    def short(field: str) -> Column:
        value = F.nullif(F.col("parsed").getField(field), F.lit(""))
        return value.isNull() | (F.char_length(value) < 4)

    reason = (F.when(F.col("value") == "", "empty")
              .when(csv_field_count(F.col("value")) != 3, "field_count")
              .when(short("card") | short("cell"), "short_value"))
    return (lines.select("line_id", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
