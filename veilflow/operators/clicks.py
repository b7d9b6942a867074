"""Click records: payload text, parsing and per-batch metrics.

A click payload is ``day,hour,user_id,country_code,ts``.  A record is a valid
click when its value, read as UTF-8 (bad bytes become U+FFFD) and without the
commas at its very end, splits at every comma into exactly five fields.  The
fields are raw text: nothing is trimmed, case-folded or range-checked.

Batch-scoped operators group by ``batch_id``, so the same function serves a
stored table of many batches and a single micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilflow.functions.text import split_fields, utf8_text

CLICK_FIELDS = ("day", "hour", "user_id", "country_code", "ts")
RECORD_ID = ("batch_id", "partition", "offset")


def message_text(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Drop the key and keep the payload as text in ``body``."""
    return records.select(*keep, utf8_text(F.col("value")).alias("body"))


def with_click_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` (the split payload, null for a null value) and ``is_click``."""
    fields = split_fields(utf8_text(F.col("value")))
    return (records.withColumn("fields", fields)
            .withColumn("is_click", F.coalesce(F.size("fields") == 5, F.lit(False))))


def click_rows(records: DataFrame, keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Every record with ``is_click`` and its five fields (null unless valid).

    One parse serves every per-batch metric: count the rows for raw record
    counts, filter ``is_click`` for clicks.
    """
    parsed = with_click_fields(records)
    fields = [F.when(F.col("is_click"), F.get(F.col("fields"), i)).alias(name)
              for i, name in enumerate(CLICK_FIELDS)]
    return parsed.select(*keep, "is_click", *fields)


def parse_clicks(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Valid clicks as day, hour, user_id, country_code, ts; others are dropped."""
    parsed = with_click_fields(records).where("is_click")
    return parsed.select(*keep, *[F.get(F.col("fields"), i).alias(name)
                                  for i, name in enumerate(CLICK_FIELDS)])


def click_quarantine(records: DataFrame) -> DataFrame:
    """Records that are not valid clicks, unchanged, with their field count."""
    parsed = with_click_fields(records).where(~F.col("is_click"))
    return parsed.select("batch_id", "partition", "offset", "value",
                         F.size("fields").cast("int").alias("field_count"))


def topic_delivery_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: the offset range, distinct records, repeated deliveries and missing offsets.

    Rows are first counted per offset, so a hot partition is spread over all
    tasks and only its partial results meet.  Rows without an offset count as
    repeats.
    """
    offsets = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    found = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("offset").alias("records"), F.sum("rows").alias("rows"))
    return found.select("topic", "partition", "first_offset", "last_offset", "records",
                        (F.col("rows") - F.col("records")).alias("repeats"),
                        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"))


def valid_user(records: DataFrame) -> DataFrame:
    """``batch_id`` and the user of each valid click (null for other records)."""
    parsed = with_click_fields(records)
    user = F.when(F.col("is_click"), F.get(F.col("fields"), 2))
    return parsed.select("batch_id", user.alias("user_id"))


def heatmap_cells(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (batch_id, day, hour); cells reset every batch."""
    return clicks.groupBy("batch_id", "day", "hour").agg(F.count(F.lit(1)).alias("value"))


def batch_record_count(records: DataFrame) -> DataFrame:
    """Raw records per batch, malformed and null ones included."""
    return records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))


def online_users(records: DataFrame) -> DataFrame:
    """Distinct users among the valid clicks of each batch; 0 when none."""
    return (valid_user(records).groupBy("batch_id")
            .agg(F.count_distinct("user_id").alias("online_users")))


def sketch_key(user: Column) -> Column:
    """The user id as sketch input.

    Sketches skip empty strings, but an empty user id is a user, so every id
    gets the same one-character prefix; distinct ids stay distinct.
    """
    return F.concat(F.lit("u"), user)


def user_sketches(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per batch, a HyperLogLog sketch of the users of its valid clicks.

    Sketches are small, stay exact while a batch has few users, and merge:
    ``hll_union_agg`` over stored sketches estimates users over any set of
    batches without keeping the users themselves.
    """
    return (valid_user(records).groupBy("batch_id")
            .agg(F.hll_sketch_agg(sketch_key(F.col("user_id")), lg_k).alias("users_sketch")))


def online_users_approx(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per batch; memory per batch is bounded by ``lg_k``.

    With ``lg_k=14`` the relative standard error is under 1%; a batch with
    no valid click gives exactly 0.
    """
    estimate = F.hll_sketch_estimate("users_sketch").cast("double")
    return user_sketches(records, lg_k).select(
        "batch_id", F.coalesce(estimate, F.lit(0.0)).alias("online_users_est"))


def distinct_users_total_approx(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users over all valid clicks (about 0.4% error at ``lg_k=16``).

    Each task builds a partial sketch and the sketches are merged, so no
    task ever holds the set of users.
    """
    users = valid_user(records).where(F.col("user_id").isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(F.col("user_id")), lg_k)).cast("double")
    return users.agg(F.coalesce(estimate, F.lit(0.0)).alias("users_est"))
