"""Merkle-tree fingerprints of documents, which test equality and locate edits.

A text is cut into paragraphs at line breaks and each paragraph into pieces of
``PIECE`` characters from its start, the first ones shorter so that short
paragraphs have several.  Pieces are the leaves, runs of
paragraphs are the sections, and the root is the digest of the sections'
digests.  A fingerprint is written as ``root|section|section...``, and each
section as the short digests of its pieces, paragraphs separated by ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.sources.tables import read_table

PIECE = 32
PARAGRAPHS_PER_SECTION = 8
# Hex digits kept of a piece's digest; the root covers the full digests.
SHORT = 6
# Neighbouring documents meet in this many groups of consecutive ids.
GROUPS = 512


def paragraph_digests(text: Column) -> Column:
    """The digests of each paragraph's pieces, strung together; null counts as an empty text."""
    pieces = F.lit(f"(?s)(?<!.{{{PIECE}}}).{{1,{PIECE // 4}}}|.{{1,{PIECE}}}")
    return F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1), lambda p: F.array_join(
        F.transform(F.regexp_extract_all(p, pieces, F.lit(0)), lambda piece: F.md5(piece.cast("binary"))), ""))


def fingerprint(text: Column, digests: Column | None = None) -> Column:
    """The fingerprint of a text; null counts as empty.

    Texts are equal exactly if their roots are, but for SHA-256 and MD5
    collisions.  An edit changes the root, its section and its piece.
    ``digests`` is a column that holds the text's ``paragraph_digests``; without
    it, Spark works them out again for every section.
    """
    digests = paragraph_digests(text) if digests is None else digests
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(PARAGRAPHS_PER_SECTION))
    sections = F.transform(starts, lambda at: F.array_join(F.slice(digests, at, PARAGRAPHS_PER_SECTION), "."))
    roots = F.array_join(F.transform(sections, lambda s: F.md5(s.cast("binary"))), "")
    short = F.regexp_replace(F.array_join(sections, "|"), f"([0-9a-f]{{{SHORT}}})[0-9a-f]{{{32 - SHORT}}}", "$1")
    return F.concat_ws("|", F.sha2(roots.cast("binary"), 256), short)


def root(mark: Column) -> Column:
    """The part of a fingerprint that tells equal texts from different ones."""
    return F.substring_index(mark, "|", 1)


def leaves(mark: Column) -> Column:
    """The short digests of a fingerprint's pieces."""
    return F.regexp_extract_all(F.substring(mark, 65, 1 << 30), F.lit(f"[0-9a-f]{{{SHORT}}}"), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The share of pieces two fingerprints have in common, 0 to 1; 1 exactly if the roots are equal."""
    a, b = F.array_distinct(leaves(one)), F.array_distinct(leaves(other))
    share = F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b))
    # Worked out whether or not the roots are equal, as Spark shares repeated parts only outside of conditions.
    return F.greatest(F.when(root(one) == root(other), 1.0), F.least(F.lit(0.999999), F.coalesce(share, F.lit(0.0))))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """The 0-based numbers of the paragraphs in which two fingerprints differ, found by descending from the root."""
    sections = lambda mark: F.slice(F.split(mark, r"\|"), 2, 1 << 30)
    paragraphs = lambda section: F.split(F.coalesce(section, F.lit("")), r"\.")

    def within(a: Column, b: Column, number: Column) -> Column:
        differs = F.zip_with(paragraphs(a), paragraphs(b), lambda p, q: ~p.eqNullSafe(q))
        at = F.transform(differs, lambda d, i: F.when(d, number * PARAGRAPHS_PER_SECTION + i))
        return F.when(~a.eqNullSafe(b), F.array_compact(at)).otherwise(F.array().cast("array<int>"))

    pairs = F.arrays_zip(sections(one).alias("a"), sections(other).alias("b"))
    found = F.flatten(F.transform(pairs, lambda pair, i: within(pair["a"], pair["b"], i)))
    return F.when(root(one) == root(other), F.array().cast("array<int>")).otherwise(found)


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>`` from the row that follows in ascending ``key`` order, after the last the first.

    Rows meet in groups of consecutive keys of about equal size, so no task
    orders the whole table.  A copy of each group's first row also goes to the
    end of the group before it.  Null keys come first, and rows that repeat a
    key are ordered by ``columns``.
    """
    steps = [i / GROUPS for i in range(1, GROUPS)]
    bounds = sorted(set(df.agg(F.percentile_approx(key, steps, 100_000)).first()[0] or ()))
    below = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    grouped = df.withColumn("_group", F.size(F.filter(below, lambda b: b <= F.col(key))))
    every = Window.orderBy("_group")  # of at most GROUPS rows, which are also safe to broadcast
    firsts = grouped.groupBy("_group").agg(F.min(F.struct(key)).alias("_first")).withColumn(
        "_before", F.coalesce(F.lag("_group").over(every), F.max("_group").over(Window.partitionBy())))

    place = lambda group, copy: F.struct(F.col(group).alias("group"), F.lit(copy).alias("copy"))
    places = F.when(F.col("_first")[key].eqNullSafe(F.col(key)), F.array(place("_group", False), place("_before", True))
                    ).otherwise(F.array(place("_group", False)))
    order = Window.partitionBy("_at.group").orderBy("_at.copy", F.col(key).asc_nulls_first(), *columns)
    rows = grouped.join(F.broadcast(firsts), "_group").withColumn("_at", F.explode(places))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return rows.withColumns(following).filter("not _at.copy").drop("_group", "_first", "_before", "_at")


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, the same text with its second half replaced, and the document after it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", text.alias("text"))
    documents = documents.withColumn("digests", paragraph_digests(F.col("text"))).select(
        "doc_id", "text", fingerprint(F.col("text"), F.col("digests")).alias("mark"))
    rows = with_next(documents, "doc_id", ["text", "mark"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    rows = rows.withColumn("digests", paragraph_digests(F.col("edited")))
    rows = rows.withColumn("edited_mark", fingerprint(F.col("edited"), F.col("digests")))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       F.col("mark").alias("fingerprint"), F.col("edited_mark").alias("edited_fingerprint"),
                       likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
                       likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
