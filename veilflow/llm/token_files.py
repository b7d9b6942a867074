"""Token-id files: flat unsigned integers with 64-bit document offsets, read memory-mapped.

A part consists of three files: ``.tokens`` (ids, 16 or 32 bits each),
``.offsets`` (64-bit, one more than there are documents: document i holds the
ids from offset i to offset i + 1) and ``.docs`` (64-bit document ids).  Parts
hold ascending document ids, so prefix sums over the parts' token counts give
each part's place in the whole sequence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilflow.llm.files import attempt_file, open_storage, stored
from veilflow.session import new_run_dir
from veilflow.sources.tables import read_table

END_ID = 1
NO_ID = np.iinfo(np.int64).min
PARTS_SCHEMA = "part int, path string, dtype string, docs long, tokens long"


# Words of Latin letters, perhaps with ASCII punctuation behind them (but for apostrophes, which begin contractions).
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# How byte-level vocabularies spell bytes: printable Latin-1 as itself, the others in order from U+0100.
SPELT = {b: 256 + n for n, b in enumerate(b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173)}


class WordEncoder:
    """Encodes texts word by word with a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer never joins what white space separates, so the ids of a
    text are those of its words in a row, and each word is encoded once while
    it stays among the ``keep`` words remembered.  Most unseen words are plain
    Latin letters and punctuation; these go to the vocabulary's merge rules
    directly.  A tokenizer of another kind raises ValueError.
    """

    def __init__(self, tokenizer_file: str, keep: int = 400_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.keep, self.known = keep, Remembered(self.word)
        probe = ["Aside", "then,", "ÉTÉ...", "straße*&", "a", "it's", "x2", "", "(yes)"]
        if b"".join(self.encode([" ".join(probe)])) != self.as_bytes(
                self.tokenizer.encode("\n".join(probe), add_special_tokens=False).ids):
            raise ValueError(f"{tokenizer_file} doesn't encode words one by one in lower case")

    def as_bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: none) as little-endian unsigned integers."""
        for text in texts:
            if len(self.known) > self.keep:
                self.known.clear()
            words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            yield b"".join(map(self.known.__getitem__, words))

    def word(self, word: str) -> bytes:
        """The ids of a word not yet known."""
        letters, marks = word.lower(), ""
        if not (word.isascii() and word.isalpha()):
            if not (plain := PLAIN.fullmatch(word)):
                return self.as_bytes(self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
            letters, marks = plain[1].lower(), plain[2]
        if marks:
            return self.known[letters] + self.known[marks]
        if letters != word:
            return self.known[letters]
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(SPELT)
        return self.as_bytes([token.id for token in self.model.tokenize(spelt)])


class Remembered(dict):
    """What a function gives for each key, called once while the key is held."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        self[key] = value = self.function(key)
        return value


@lru_cache(1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text has only the end id; documents without an id come first, and
    rows that repeat an id are ordered by their text.  Returns the stored list
    of parts: part number, path without suffix, integer type, documents and
    tokens.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, out, path, offsets, ids = None, None, "", [0], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                encoder = word_encoder(tokenizer_file)
                end = np.array([end_id], encoder.dtype).tobytes()
                path = attempt_file(folder, "")
                storage, local = open_storage(path)
                storage.create_dir(local.rpartition("/")[0], recursive=True)
                out = storage.open_output_stream(local + ".tokens")
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            for tokens in encoder.encode(batch.column("text").to_pylist()):
                out.write(tokens + end)
                offsets.append(offsets[-1] + len(tokens) // encoder.dtype.itemsize + 1)
        if out is not None:
            out.close()
            for suffix, values in ((".offsets", np.array(offsets, "<u8")), (".docs", np.concatenate(ids))):
                with storage.open_output_stream(local + suffix) as side:
                    side.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "dtype": [encoder.dtype.str], "docs": [len(offsets) - 1], "tokens": [offsets[-1]]})

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, PARTS_SCHEMA), "token-parts")


def part_bases(parts: DataFrame) -> DataFrame:
    """``parts`` with ``base``, the number of tokens in all parts before each."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def map_array(url: str, dtype: str) -> np.ndarray:
    """The numbers of a file: memory-mapped on a mounted file system, else read."""
    storage, local = open_storage(url)
    if storage.type_name == "local":
        return np.memmap(local, dtype, "r")
    with storage.open_input_file(local) as source:
        return np.frombuffer(source.read(), dtype)


def read_tokens(parts: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ``tokens`` (32-bit little-endian ids) of every document in ``parts``."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = map_array(part["path"] + ".tokens", part["dtype"])
                offsets = map_array(part["path"] + ".offsets", "<u8").astype("i8")
                ids = np.asarray(map_array(part["path"] + ".docs", "<i8"))
                for at in range(0, len(ids), 1000):
                    cut = offsets[at:at + 1001]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[at:at + 1000], mask=ids[at:at + 1000] == NO_ID),
                        pa.array(part["base"] + cut[:-1]), pa.array(np.diff(cut)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(cut[:-1], cut[1:])],
                                 pa.binary())], schema=schema)

    files = part_bases(parts)
    return files.repartition(max(1, parts.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, tokens binary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list each document as read back from them."""
    return index_tokens(write_corpus(spark, read_table(spark, tables_dir, "documents")))


def write_corpus(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Token files of ``documents`` in a new shared folder, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_tokens(documents, new_run_dir(spark, "tokens"), vocabulary)


def index_tokens(parts: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and checksum of each document's ids, read from the files."""
    return read_tokens(parts).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
