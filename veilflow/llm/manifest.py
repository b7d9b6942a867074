"""A Merkle manifest of a dataset, with proofs that a row belongs to it unchanged.

Every row is a leaf.  The leaves of a source, by ascending id, form a tree in
which each run of three nodes has a parent; the tops of these trees form one
more such tree, whose top is the dataset's root.  A leaf's proof lists the
other nodes of its run on every level, from which anyone can compute the root.

Leaves are kept in blocks of ``BLOCK``, each a whole subtree.  A block finds
the smallest set of outside nodes that the proofs of all its leaves need
together, receives them once, works out the inner nodes they share, and then
writes each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.llm.files import stored
from veilflow.operators.sizing import bounded_broadcast
from veilflow.sources.tables import read_table

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the sources; those of the sources are numbered from 0.
TOP = -1
NODE = "tree long, level int, size long, at long, digest string"
COORDINATE = pa.struct([("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64())])
# Rows of small tables that may go to every executor; a node takes some 100 bytes.
BROADCAST_ROWS = 200_000


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def joined(digests: Iterable[str]) -> str:
    """The digest of digests, as hex text one after another."""
    return sha256("".join(digests).encode()).hexdigest()


def parents(digests: list[str]) -> list[str]:
    """The next level above a level that starts at the first node of a run."""
    return [joined(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]


def missing_nodes(leaves: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with these leaves of a tree of ``size`` leaves, give all their proofs."""
    known, level = set(leaves), 0
    while size > 1:
        above = {at // FANOUT for at in known}
        for parent in sorted(above):
            run = range(parent * FANOUT, min(parent * FANOUT + FANOUT, size))
            yield from ((level, at) for at in run if at not in known)
        known, size, level = above, -(-size // FANOUT), level + 1


def path_up(at: int, size: int, level: int, node) -> list[tuple[int, list[str]]]:
    """A node's place in its run and the run's other digests, level by level to the top of its tree."""
    steps = []
    while size > 1:
        first = at // FANOUT * FANOUT
        steps.append((at - first, [node(level, i) for i in range(first, min(first + FANOUT, size)) if i != at]))
        at, size, level = at // FANOUT, -(-size // FANOUT), level + 1
    return steps


def fold(digest: str, steps: Iterable[tuple[int, list[str]]]) -> str:
    """The top that a digest and its proof lead to."""
    for slot, others in steps:
        digest = joined([*others[:slot], digest, *others[slot:]])
    return digest


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place from 0 in ``order`` as ``_at``.

    Ranges of the order are sorted by different tasks; prefix sums over the
    tasks' counts then give the places.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), name)
    part, before = F.shiftright("_row", 33), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(  # a row per task
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    return ranges.join(F.broadcast(bases), part == F.col("_part")).withColumn(
        "_at", F.col("_base") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_row", "_part", "_base")


def few_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most 16 blocks, so that a task turns few leaves at a time into Python objects."""
    for batch in batches:
        yield from (batch.slice(at, 16) for at in range(0, batch.num_rows, 16))


def climb(blocks: DataFrame, level: int, keep: int) -> DataFrame:
    """Nodes above ``blocks`` (tree, size, block, digests) of ``level``, at most ``LEVELS`` levels up.

    Returns the nodes from level ``keep`` on and the tops; ``size`` is the
    number of nodes on a node's level of its tree.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_blocks(batches):
            rows = []
            for tree, size, block, digests in zip(*(column.to_pylist() for column in batch.columns)):
                first, here = block * BLOCK, level
                if not level and (size == 1 or not keep):
                    rows += [(tree, 0, size, first + i, digest) for i, digest in enumerate(digests)]
                while size > 1 and here < level + LEVELS:
                    digests, size, first, here = parents(digests), -(-size // FANOUT), first // FANOUT, here + 1
                    if here >= keep or size == 1:
                        rows += [(tree, here, size, first + i, digest) for i, digest in enumerate(digests)]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)],
                                                 ["tree", "level", "size", "at", "digest"])

    return blocks.select("tree", "size", "block", "digests").mapInArrow(nodes, NODE)


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes of one level as blocks: tree, size, block and their digests in order."""
    return nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("digests"))


def tree_nodes(blocks: DataFrame, largest: int, keep: int) -> DataFrame:
    """All nodes from level ``keep`` on of trees with at most ``largest`` leaves, which ``blocks`` hold."""
    level, found = 0, []
    while True:
        found.append(stored(climb(blocks, level, keep), "manifest-nodes"))
        level, largest = level + LEVELS, -(-largest // BLOCK)
        if largest <= 1:
            return reduce(DataFrame.union, found)
        blocks = in_blocks(found[-1].filter((F.col("level") == level) & (F.col("size") > 1)))


def needed_nodes(blocks: DataFrame, sources: int) -> DataFrame:
    """The outside nodes each block needs: tree and block of the asker, and ``need`` (tree, level, at)."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_blocks(batches):
            needs = []
            for tree, block, size, rows in zip(*(column.to_pylist() for column in batch.columns)):
                leaves = range(block * BLOCK, block * BLOCK + rows)
                needs.append([{"tree": of, "level": level, "at": at}
                              for of, wanted in ((tree, missing_nodes(leaves, size)), (TOP, missing_nodes([tree], sources)))
                              for level, at in wanted])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(needs, pa.list_(COORDINATE))],
                                             ["tree", "block", "needs"])

    return blocks.select("tree", "block", "size", F.size("leaves").alias("rows")).mapInArrow(
        ask, "tree long, block long, needs array<struct<tree: long, level: int, at: long>>").select(
        "tree", "block", F.explode("needs").alias("need"))


def prove(blocks: DataFrame, sources: int, root: str) -> DataFrame:
    """Each leaf of ``blocks`` with its proof's digest and the root that its present content leads to."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_blocks(batches):
            for row in batch.to_pylist():
                leaves, size, first = row["leaves"], row["size"], row["block"] * BLOCK
                given = {(n["tree"], n["level"], n["at"]): n["digest"] for n in row["given"] or ()}
                inner, digests = [], [leaf["leaf"] for leaf in leaves]
                while len(digests) > 1:
                    inner.append(digests)
                    digests = parents(digests)
                # What all leaves of the block share: the way from its top to the root.
                top, width = len(inner), size
                for _ in range(top):
                    width = -(-width // FANOUT)
                shared = path_up(first // FANOUT ** top, width, top, lambda level, at: given[row["tree"], level, at])
                shared += path_up(row["tree"], sources, 0, lambda level, at: given[TOP, level, at])
                rest, found = "".join(digest for _, others in shared for digest in others), []
                for i, leaf in enumerate(leaves):
                    own = []
                    for level, nodes in enumerate(inner):
                        at = i // FANOUT ** level
                        run = nodes[at // FANOUT * FANOUT:][:FANOUT]
                        own.append((at % FANOUT, run[:at % FANOUT] + run[at % FANOUT + 1:]))
                    proof = "".join(digest for _, others in own for digest in others) + rest
                    folded = fold(leaf["now"] or leaf["leaf"], [*own, *shared])
                    found.append((leaf["doc_id"], leaf["leaf"], row["subroot"], root, joined([proof]), folded,
                                  folded == root))
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found), types)], names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    return blocks.mapInArrow(expand, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                     "folded_root string, verified boolean")


def verify_rows(documents: DataFrame, now: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``documents`` and check every row, as it is ``now``, against the root.

    ``now`` gives columns whose content may have changed since.  Returns
    doc_id, leaf, subroot (of its source), root, proof_sha256 (of the proof's
    digests, from the leaf up and left to right), folded_root and verified.

    Rows without a source are a source of their own, which comes first; rows
    without an id come first in their source, and rows that repeat an id are
    ordered by their digest.  Columns beyond ``FIELDS`` don't count.  An empty
    table gives no row.
    """
    fields = {name: F.col(name) for name in FIELDS}
    then, present = leaf_digest(*fields.values()), leaf_digest(*(fields | (now or {})).values())
    leaves = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), then.alias("leaf"),
                              F.nullif(present, then).alias("now"))
    leaves = numbered(stored(leaves, "manifest-leaves"), ["source", "doc_id", "leaf", "now"], "manifest-order")

    sources = leaves.groupBy("source").agg(F.min("_at").alias("first"), F.count("*").alias("size"))
    sources = numbered(sources, ["source"], "manifest-sources").withColumnRenamed("_at", "tree")
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    small = bounded_broadcast(sources.withColumnRenamed("source", "_source"), BROADCAST_ROWS)
    at = F.col("_at") - F.col("first")
    blocks = leaves.join(small, F.col("source").eqNullSafe(F.col("_source"))).groupBy(
        "tree", "size", F.floor(at / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(at.alias("at"), "doc_id", "leaf", "now"))).alias("leaves"))
    blocks = stored(blocks, "manifest-blocks")

    nodes = tree_nodes(blocks.withColumn("digests", F.col("leaves.leaf")), largest, keep=LEVELS)
    subroots = nodes.filter("size = 1").select("tree", F.col("digest").alias("subroot"))
    over = tree_nodes(in_blocks(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_sources).alias("size"),
                                                F.col("tree").alias("at"), F.col("subroot").alias("digest"))),
                      n_sources, keep=0)
    root = over.filter("size = 1").select("digest").first()

    lookup = bounded_broadcast(nodes.union(over).select(
        F.struct("tree", "level", "at").alias("need"), "digest"), BROADCAST_ROWS)
    given = needed_nodes(blocks, n_sources).join(lookup, "need").groupBy("tree", "block").agg(
        F.collect_list(F.struct("need.*", "digest")).alias("given"))
    whole = blocks.join(bounded_broadcast(given, BROADCAST_ROWS // 10), ["tree", "block"], "left").join(
        bounded_broadcast(subroots, BROADCAST_ROWS), "tree")
    return prove(whole, n_sources, root[0] if root else "")


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest after half of them, by the checksum of their id, lost their line breaks."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify_rows(read_table(spark, tables_dir, "documents"), {"text": text})
