"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; near copies differ in few of them.  Fingerprints
are dealt to shards so that any two within the radius meet in at least one: if
two numbers differ in ``r`` bits or fewer, then of ``r + 1`` blocks of bits one
is equal, and the same holds again for the remaining bits.  Each shard is a
BK-tree, whose children are keyed by their Hamming distance to the parent, and
a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from veilflow.llm.files import stored
from veilflow.operators.components import connected_components
from veilflow.session import new_run_dir
from veilflow.sources.tables import read_table

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are lower-cased (A-Z) and split at ASCII white space; a text with
    fewer words than a shingle is one shingle.  A bit is set if it is set in
    more than half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, keep: str = "doc_id") -> DataFrame:
    """The column ``keep`` and ``fingerprint`` (64 bits as a signed number) of every document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(marks.view(np.int64))],
                                             [keep, "fingerprint"])

    rows = documents.select(keep, F.col("text").cast("string"))
    return rows.mapInArrow(add, StructType([rows.schema[keep], StructField("fingerprint", LongType())]))


class BKTree:
    """A set of fingerprints as a tree; the children of a node are keyed by their distance to it."""

    def __init__(self, marks: np.ndarray):
        self.marks, self.children = marks, [{} for _ in marks]
        waiting = [np.arange(len(marks))] if len(marks) else []
        while waiting:
            node, *rest = waiting.pop()
            rest = np.array(rest, np.int64)
            distances = np.bitwise_count(marks[rest] ^ marks[node])
            for distance in np.unique(distances):
                below = rest[distances == distance]
                self.children[node][int(distance)] = int(below[0])
                waiting.append(below)

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, positions of the queries within the radius of it) for every node that has any."""
        waiting = [(0, np.arange(len(queries)))] if len(self.marks) else []
        while waiting:
            node, asked = waiting.pop()
            distances = np.bitwise_count(queries[asked] ^ self.marks[node]).astype(np.int64)
            close = asked[distances <= radius]
            if len(close):
                yield node, close
            for edge, child in self.children[node].items():
                further = asked[abs(distances - edge) <= radius]
                if len(further):
                    waiting.append((child, further))


def shard_links(tree_marks: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints connected by pairs within the radius, at most one per fingerprint."""
    marks = np.concatenate([tree_marks, queries])
    group = np.arange(len(marks))
    for node, close in BKTree(tree_marks).near(queries, radius):
        groups = np.unique(group[np.append(close + len(tree_marks), node)])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    joined = np.flatnonzero(marks != marks[group])
    return zip(marks[joined], marks[group[joined]])


def shard_keys(radius: int) -> list[F.Column]:
    """Keys of a fingerprint such that two within the radius have one in common."""
    def blocks(bits: list[int]) -> list[list[int]]:
        return [[int(b) for b in part] for part in np.array_split(bits, radius + 1)]

    masks = []
    for block in blocks(list(range(BITS))):
        rest = [b for b in range(BITS) if b not in block]
        masks += [sum(1 << b for b in block + more) for more in blocks(rest)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
            for i, m in enumerate(masks)]


def fingerprint_links(marks: DataFrame, radius: int = 3, shard_size: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``radius`` bits.

    A key that more than ``shard_size`` fingerprints share is cut into shards
    of about that size, and every shard's tree meets every other shard of the
    key in a task of its own, so no task holds more than two shards.
    """
    keyed = marks.select("fingerprint", F.explode(F.array(*shard_keys(radius))).alias("key"))
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > shard_size)
                   .select("key", F.ceil(F.col("count") / shard_size).cast("int").alias("shards")), "large-keys")
    if large.isEmpty():
        rows = keyed.withColumn("tree", F.lit(0)).withColumn("asked", F.lit(0)).withColumn("own", F.lit(0))
    else:
        own = F.coalesce(F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int"), F.lit(0))
        other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("shards"), F.lit(1)) - 1))
        rows = (keyed.join(large, "key", "left").select("fingerprint", "key", own.alias("own"), other.alias("other"))
                .withColumn("tree", F.least("own", "other")).withColumn("asked", F.greatest("own", "other")))
    group = ["key", "tree", "asked"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(marks: np.ndarray, in_tree: np.ndarray) -> list[tuple[int, int]]:
            marks = marks.view(np.uint64)  # of a signed number, numpy would count the bits of its absolute value
            return [*shard_links(marks[in_tree], marks if in_tree.all() else marks[~in_tree], radius)]

        held = None
        for batch in batches:
            columns = [np.asarray(batch.column(c)) for c in ("mask", "bits", "tree", "asked", "fingerprint", "own")]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            *keys, marks, own = columns
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], 0)) + 1
            edges, links = np.concatenate([[0], new]), []
            for k in np.flatnonzero(np.diff(edges) > 1):
                run = slice(edges[k], edges[k + 1])
                links += found(marks[run], own[run] == keys[2][run])
            held = [c[edges[-1]:] for c in columns]
            yield as_batch(links)
        if held is not None and len(held[0]) > 1:
            yield as_batch(found(held[4], held[5] == held[2]))

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).view(np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = rows.repartition(*group).sortWithinPartitions(*group)
    return dealt.select("key.mask", "key.bits", "tree", "asked", "fingerprint", "own").mapInArrow(link, "a long, b long")


def fingerprint_groups(marked: DataFrame, radius: int) -> DataFrame:
    """fingerprint, ``component`` (the same for all linked fingerprints) and ``component_id``, its smallest doc_id.

    ``component_id`` is null if no document of the component has an id.
    """
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(fingerprint_links(firsts, radius), new_run_dir(firsts.sparkSession, "links"))
    classes = firsts.join(joined, firsts.fingerprint == joined.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return classes.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest doc_id reachable over links.  Null
    and empty texts have fingerprint 0 and are linked like any other.
    """
    marked = stored(fingerprints(with_long_id(documents), shingle_words), "fingerprints")
    return marked.join(fingerprint_groups(marked, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def with_long_id(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Rows without an id come last.  Different texts may share an id: each is
    judged by its own group, and a checksum of the text tells them apart.
    """
    checksum = F.xxhash64(F.col("text").cast("string"))
    rows = documents.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), checksum.alias("text")).alias("row"), "text")
    marked = stored(fingerprints(rows, shingle_words, "row"), "fingerprints")
    groups = fingerprint_groups(marked.select("row.doc_id", "fingerprint"), radius)
    order = F.struct(F.col("row.doc_id").isNull(), "row")
    kept = marked.join(groups, "fingerprint").groupBy("component").agg(F.min_by("row", order).alias("row")).select(
        F.col("row.doc_id").alias("_id"), F.col("row.text").alias("_text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (checksum == F.col("_text"))
    copies = Window.partitionBy("doc_id", checksum).orderBy(F.lit(0))
    chosen = documents.join(kept, same, "left_semi").withColumn("_copy", F.row_number().over(copies))
    return chosen.filter("_copy = 1").drop("_copy")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
