"""Shards in Hilbert-curve order, so that each file covers a small box of the metadata.

Every metadata column is quantised to a few bits by its own quantiles, the
grid cells are numbered along a Hilbert curve, and the documents in curve
order are cut into runs of equal length.  A filter on any of the columns can
then skip most files by their minimum and maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.llm.files import stored
from veilflow.sources.tables import read_table

# Rows of one grid cell are dealt to this many groups, so that no group grows with the hottest cell alone.
GROUPS = 4096


def text_bounds(texts: DataFrame, parts: int) -> list[str]:
    """The values of the column ``value`` that end each of ``parts`` equal shares of its rows in order.

    The distinct values are counted and ranked in ranges, so no task holds them all.
    """
    counts = texts.filter("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "text-counts")
    sizes = counts.groupBy("range").agg(F.sum("n").alias("size")).orderBy("range").collect()  # a row per range
    total, starts = 0, []
    for row in sizes:
        starts.append((row["range"], total))
        total += row["size"]
    if not total:
        return []
    starts = texts.sparkSession.createDataFrame(starts, "range int, start long")
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ranked = counts.join(F.broadcast(starts), "range").select("value", "n", upto.alias("upto"))
    share = lambda rows: F.floor(rows * parts / total)
    return [r.value for r in ranked.filter(share(F.col("upto")) > share(F.col("upto") - F.col("n"))).collect()]


def quantised(df: DataFrame, dimensions: dict[str, Column], bits: int) -> dict[str, Column]:
    """Each dimension as a number below 2**bits: how many of its quantile bounds a value exceeds (null: none)."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    kinds = dict(df.select(*(c.alias(k) for k, c in dimensions.items())).dtypes)
    numbers = [F.percentile_approx(c, steps, 10_000).alias(k) for k, c in dimensions.items() if kinds[k] != "string"]
    bounds = df.agg(*numbers).first().asDict() if numbers else {}
    for k, c in dimensions.items():
        if kinds[k] == "string":
            bounds[k] = text_bounds(df.select(c.alias("value")), 1 << bits)
    return {k: reduce(lambda a, b: a + b, (F.when(c > bound, 1).otherwise(0) for bound in sorted(set(bounds[k] or ()))),
                      F.lit(0)) for k, c in dimensions.items()}


def hilbert_cells(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """Every cell of the grid (coordinates packed into one number, first dimension highest) with its curve index.

    Goes through the bits from the highest: ``entry`` and ``turn`` describe
    where the curve enters the current sub-cube and along which axis it runs.
    """
    left = lambda v, k: F.call_function("shiftleft", v, k)
    right = lambda v, k: F.call_function("shiftright", v, k)
    any_of = lambda parts: reduce(lambda a, b: a.bitwiseOR(b), parts)
    rotate = lambda v, k: left(v, k).bitwiseOR(right(v, dimensions - k)).bitwiseAND(F.lit((1 << dimensions) - 1))
    trailing = lambda v: F.bit_count(v.bitwiseAND(F.bitwise_not(v + 1))) % dimensions
    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # computes a repeated value once

    def descend(at: Column, level: Column) -> Column:
        corner = any_of(F.shiftleft(right(F.col("cell"), level + bits * d).bitwiseAND(F.lit(1)), d)
                        for d in range(dimensions))
        gray = rotate(corner.bitwiseXOR(at["entry"]), dimensions - at["turn"])
        ranked = lambda g: reduce(lambda a, b: a.bitwiseXOR(b), (F.shiftright(g, k) for k in range(dimensions)))
        return bind(bind(gray, ranked), lambda rank: step(at, rank))

    def step(at: Column, rank: Column) -> Column:
        even = F.when(rank == 0, 0).otherwise(F.shiftleft(F.shiftright(rank - 1, 1), 1))
        entry = rotate(even.bitwiseXOR(F.shiftright(even, 1)), at["turn"])
        axis = F.when(rank == 0, 0).otherwise(trailing(rank - 1 + rank % 2))
        return F.struct(F.shiftleft(at["curve"], dimensions).bitwiseOR(rank).alias("curve"),
                        at["entry"].bitwiseXOR(entry).alias("entry"),
                        ((at["turn"] + axis + 1) % dimensions).cast("int").alias("turn"))

    start = F.struct(F.lit(0).alias("curve"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    levels = F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1))
    cells = spark.range(1 << dimensions * bits).select(F.col("id").cast("int").alias("cell"))
    return cells.select("cell", F.aggregate(levels, start, descend, lambda at: at["curve"]).alias("curve"))


def curve_shards(df: DataFrame, dimensions: dict[str, Column], key: str, shards: int, bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard), in curve order.

    Shard sizes differ by one row at most.  Rows of one cell are ordered by a
    hash of ``key``, then by the row itself; a null dimension counts as the
    lowest value.  Columns already called ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    codes = quantised(df, dimensions, bits)
    cell = reduce(lambda a, b: F.shiftleft(a, bits).bitwiseOR(b), codes.values())
    rows = df.select(F.struct(*columns).alias("_row"), cell.alias("cell"),
                     F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int").alias("group"))
    # The grid has 2**(dimensions * bits) cells, whatever the input, so it is safe to broadcast.
    rows = rows.join(F.broadcast(hilbert_cells(df.sparkSession, len(codes), bits)), "cell").drop("cell")

    groups = rows.groupBy("curve", "group").agg(F.count("*").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = groups.groupBy("curve").agg(F.sum("n").alias("n"))
    cells = cells.select("curve", before(Window.orderBy("curve")).alias("cell_start"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))
    groups = groups.select("curve", "group", before(Window.partitionBy("curve").orderBy("group")).alias("group_start"))

    place = F.row_number().over(Window.partitionBy("curve", "group").orderBy(F.col("_row").getField(key), "_row")) - 1
    rank = F.col("cell_start") + F.col("group_start") + F.col("place")
    shard = F.floor(F.col("rank") * shards / F.col("total")).cast("int")
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return (rows.withColumn("place", place).join(groups, ["curve", "group"]).join(F.broadcast(cells), "curve")
            .withColumn("rank", rank).withColumn("shard", shard)
            .select("_row.*", "shard", (F.col("rank") - first).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 24 shards along a curve through language, source and length."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "n_chars": F.col("n_chars").cast("double")}
    return curve_shards(documents, dimensions, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "n_chars")
