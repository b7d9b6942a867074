"""Packing documents into training sequences without padding and without mixing documents.

A document's ids are cut into pieces whose lengths are powers of two, as in
the binary form of their number: 2,600 ids with sequences of at most 2,048
give 2048 + 512 + 32 + 8.  Each piece is a sequence of its own.  Sequences of
equal length lie in one bucket, from which a trainer draws batches that need
no padding.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.llm.token_files import END_ID, word_encoder
from veilflow.operators.sizing import bounded_broadcast
from veilflow.session import new_run_dir
from veilflow.sources.tables import read_table

LONGEST = 2048
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("tokens", pa.binary()),
                    ("doc_tokens", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
PIECES_DDL = "doc_id long, start long, length int, tokens binary, doc_tokens long, part int, place long"
# Pieces handed to Spark at a time.
BATCH = 5000


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """The powers of two, falling and at most ``longest``, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def write_buckets(documents: DataFrame, folder: str, tokenizer_file: str, longest: int = LONGEST,
                  end_id: int = END_ID) -> None:
    """Write the pieces of every text as Parquet, a folder ``length=N`` for each bucket.

    Each text is followed by ``end_id``, so a null or empty text is one piece
    of one id.  ``part`` and ``place`` number the pieces of a bucket by task.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, placed = word_encoder(tokenizer_file), TaskContext.get().partitionId(), Counter()
        end, rows = np.array([end_id], "<u4").tobytes(), []
        for batch in batches:
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                tokens, start = np.frombuffer(ids, encoder.dtype).astype("<u4").tobytes() + end, 0
                for length in binary_lengths(len(tokens) // 4, longest):
                    rows.append((doc_id, start, length, tokens[4 * start:4 * (start + length)], len(tokens) // 4, part,
                                 placed[length]))
                    placed[length] += 1
                    start += length
                    if len(rows) == BATCH:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), PIECES.types)], schema=PIECES)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), PIECES.types)], schema=PIECES)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(cut, PIECES_DDL).write.partitionBy("length").parquet(folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All sequences of the buckets in ``folder``, numbered from 0 bucket by bucket.

    Returns doc_id, start (the document's ids before the piece), length,
    tokens (32-bit little-endian ids), doc_tokens, sequence_id and offset
    (always 0, as a sequence holds one piece).  A filter on ``length`` reads
    only that bucket.  Prefix sums over the tasks' counts give the numbers, so
    no piece is moved for them.
    """
    pieces = spark.read.schema(PIECES_DDL).parquet(folder)
    before = Window.orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)  # a row per task and bucket
    bases = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")).select(
        "length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    return pieces.join(bounded_broadcast(bases), ["length", "part"]).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "tokens", "doc_tokens",
        (F.col("base") + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, longest: int = LONGEST) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into new buckets in the shared folder and read them back.

    Repeated rows and rows without an id are packed one by one; other columns
    are not kept.  An empty table gives no sequence.
    """
    folder = new_run_dir(documents.sparkSession, "sequences")
    write_buckets(documents, folder, tokenizer_file, longest)
    return read_sequences(documents.sparkSession, folder)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents with the vocabulary in ``TOKENIZER_DIR``; list the pieces with a checksum of their ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
