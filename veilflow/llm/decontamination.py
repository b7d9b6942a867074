"""Finding and removing benchmark passages in training documents.

Every run of ``width`` consecutive words of a benchmark item is a window (an
item of fewer words is one window).  The windows are broadcast as a hash set,
in blocks of bounded size, and every document is scanned once per block.  Tasks
hold one block at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm.files import stored
from veilflow.sources.tables import read_table

# Words are runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z.
NORMALISE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))
WORD = re.compile(rb"[^ ]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HITS_SCHEMA = "n_words long, items array<string>, hit_words array<int>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, in order; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(NORMALISE).split()


def rolling_hash(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` consecutive ids from each start."""
    value = np.zeros(len(starts), np.uint64)
    for k in range(width):
        value = value * MULTIPLIER + ids[starts + k].astype(np.uint64)
    return value


class WindowSet:
    """The windows of some benchmark items, as a set of hashes and the exact words behind them."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str | None]]] = {}
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int32)
            size = min(width, len(ids))
            for at in range(len(ids) - size + 1) if size else ():
                self.windows.setdefault(size, {}).setdefault(ids[at:at + size].tobytes(), set()).add(item_id)
        self.hashes = {
            size: np.sort(np.concatenate([rolling_hash(np.frombuffer(w, np.int32), np.zeros(1, np.int64), size)
                                          for w in found]))
            for size, found in self.windows.items()}

    def hits(self, words: list[bytes]) -> tuple[set[str | None], np.ndarray]:
        """The items with a window among ``words``, and which words lie in any such window."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        items, edges = set(), np.zeros(len(words) + 1, np.int32)
        for size, found in self.windows.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else ()
            if not len(starts):
                continue
            values, table = rolling_hash(ids, starts, size), self.hashes[size]
            near = np.minimum(np.searchsorted(table, values), len(table) - 1)
            for at in starts[table[near] == values]:
                named = found.get(ids[at:at + size].tobytes())
                if named:
                    items |= named
                    edges[at] += 1
                    edges[at + size] -= 1
        return items, np.flatnonzero(np.cumsum(edges[:-1]))


def window_blocks(items: DataFrame, width: int, block_chars: int) -> Iterator[WindowSet]:
    """The items' windows in sets built from about ``block_chars`` characters each."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append((item_id, text))
        size += len(text or "")
        if size >= block_chars:
            yield WindowSet(block, width)
            block, size = [], 0
    if block:
        yield WindowSet(block, width)


def find_passages(documents: DataFrame, items: DataFrame, width: int = 13, block_chars: int = 2_000_000,
                  into: str = "overlap") -> DataFrame:
    """``documents`` with a struct column of what their texts share with the items.

    The struct holds ``n_words``, ``items`` (ids of the items with a window in
    the text, as sorted strings; items without an id count as hits but are not
    named) and ``hit_words`` (positions of the words inside such windows).  A
    null text has no words, and an item without words has no window.  A column
    already called ``into`` is replaced; all others pass through.
    """
    spark = documents.sparkSession
    found = documents.withColumn(into, F.lit(None).cast(f"struct<{HITS_SCHEMA.replace(' ', ':').replace(',:', ',')}>"))
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("hit_words", pa.list_(pa.int32()))])

    def scan(block):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = block.value
            for batch in batches:
                rows = []
                for text, earlier in zip(batch.column("text"), batch.column(into)):
                    words = words_of(text.as_py())
                    named, hit = windows.hits(words)
                    named.discard(None)
                    if earlier.is_valid:
                        earlier = earlier.as_py()
                        named.update(earlier["items"])
                        hit = np.union1d(hit, np.array(earlier["hit_words"], np.int64))
                    rows.append({"n_words": len(words), "items": sorted(named), "hit_words": hit.tolist()})
                at = batch.schema.get_field_index(into)
                yield batch.set_column(at, pa.field(into, kind), pa.array(rows, kind))
        return add

    held = None
    for windows in window_blocks(items, width, block_chars):
        if held is not None:  # what the last block found is written, so that its windows can go
            found = stored(found, "passages")
            held.destroy()
        held = spark.sparkContext.broadcast(windows)
        found = found.mapInArrow(scan(held), found.schema)
    if held is None:
        found = found.mapInArrow(scan(spark.sparkContext.broadcast(WindowSet([], width))), found.schema)
    return found


def contaminated(overlap: str = "overlap", share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` of a text lies in a benchmark window."""
    hits = F.size(f"{overlap}.hit_words")
    return (hits > 0) & (share * hits >= F.col(f"{overlap}.n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without those that consist of benchmark passages to a twentieth or more."""
    return find_passages(documents, items, into="_overlap", **options).filter(~contaminated("_overlap")).drop("_overlap")


def without_words(text: str, positions: list[int]) -> str:
    """``text`` without the words at some positions; other text stays as it is."""
    data, hit = text.encode("utf-8", "replace"), set(positions)
    spans = [m.span() for i, m in enumerate(WORD.finditer(data.translate(NORMALISE))) if i in hit]
    kept = [data[a:b] for (_, a), (b, _) in zip([(0, 0), *spans], [*spans, (len(data), 0)])]
    return b"".join(kept).decode()


def cut_found(found: DataFrame, overlap: str) -> DataFrame:
    """``found`` without the words that ``overlap`` lists as hit; most batches have none and pass as they are."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [x or () for x in pc.struct_field(batch.column(overlap), "hit_words").to_pylist()]
            if any(hits):
                texts = [without_words(text.as_py(), hit) if hit else text.as_py()
                         for text, hit in zip(batch.column("text"), hits)]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield batch

    return found.mapInArrow(cut, found.schema)


def cut_passages(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` with every word inside a benchmark window cut from its text."""
    return cut_found(find_passages(documents, items, into="_overlap", **options), "_overlap").drop("_overlap")


def decontaminate(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` free of benchmark passages, after one search.

    A document that consists of them to a twentieth or more goes; from the
    others they are cut.
    """
    found = find_passages(documents, items, into="_overlap", **options).filter(~contaminated("_overlap"))
    return cut_found(found, "_overlap").drop("_overlap")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "overlap.n_words", F.size("overlap.hit_words").cast("long").alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
