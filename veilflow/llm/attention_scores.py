"""Scoring documents with a language model that learns from the corpus itself.

The chance of a subword id is that of its class, given by an attention model
over the ids before it, times its share within the class, counted over the
whole training part.  Ids are classed by the company they keep.  Where the
corpus often shows which id follows another, these counts weigh against that
chance.  A plain word frequency model is scored beside it for comparison.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat
from math import log10
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm.attention import CLASSES, CONTEXT, AttentionModel, windows
from veilflow.llm.files import stored
from veilflow.llm.token_files import word_encoder
from veilflow.sources.tables import read_table

END = b""  # the token after a text's last word; no word is empty
SKETCH = 8
# Words frequent enough to broadcast, at most; all others are looked up by a join.
FREQUENT_WORDS = 200_000
# Pairs of neighbouring ids whose counts are broadcast, at most; all others are looked up by a join.
FREQUENT_PAIRS = 1_000_000
# How many sightings the attention model's opinion is worth for each different successor an id has been seen with: the
# more varied they are, the less their counts say about the next one.
SIGHTINGS = 2.0
TRAINING_ROUNDS = 3


def words_of(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                found.update(words_of(text.as_py()))
                if len(found) > 300_000:
                    yield flush()
                    found.clear()
        yield flush()

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, at most ``most``; equal counts stay or go together."""
    above = 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():  # a row per different count
        above += row["count"]
        if above > most:
            return counts.filter(F.col("n") > row["n"])
    return counts


def frequency_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens and base_score: the word frequency model's log10 chance of each text."""
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = frequent(counts, FREQUENT_WORDS).toLocalIterator()
    shared = documents.sparkSession.sparkContext.broadcast({bytes(w): log10(n + 0.5) for w, n in common})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                logs = [*map(known.get, words, repeat(0.0))]  # no known word has a log of zero
                rare = Counter(compress(words, map(not_, logs)))
                rows.append((doc_id, len(words), len(words) - rare.total(), sum(logs), [*rare], [*rare.values()]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (
                pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())))],
                ["doc_id", "n_tokens", "n_known", "logs", "rare", "times"])

    looked_up = stored(documents.mapInArrow(look_up, "doc_id long, n_tokens long, n_known long, logs double, "
                                                     "rare array<binary>, times array<long>"), "frequent-words")
    rare = looked_up.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "doc_id", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    rare = rare.join(counts, "word", "left").select(
        "doc_id", F.lit(0).alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")).alias("logs"))
    summed = looked_up.select("doc_id", "n_tokens", "n_known", "logs").union(rare).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs")))
    each = float(np.log10(total + 0.5 * (distinct + 1)))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("logs") - F.col("n_tokens") * each).alias("base_score"))


def subwords(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ``trains`` and the subword ids of each text, 16 bits each, the last being the end."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer_file)
        end = encoder.as_bytes([encoder.tokenizer.get_vocab_size() - 1])
        for batch in batches:
            ids = pa.array([x + end for x in encoder.encode(x.as_py() for x in batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("trains"), ids],
                                             ["doc_id", "trains", "ids"])

    return documents.select("doc_id", "trains", "text").mapInArrow(encode, "doc_id long, trains boolean, ids binary")


def streams(batches: Iterator[pa.RecordBatch], texts: int = 500) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, lengths and joined subword ids of some texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, texts):
            ids = batch.column("ids")[at:at + texts].to_pylist()
            yield (batch.column("doc_id")[at:at + texts].to_pylist(), np.array([len(x) // 2 for x in ids]),
                   np.frombuffer(b"".join(ids), "<u2"))


def id_classes(tokens: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each of ``size`` subword ids' rank by frequency, its class, and its log share within the class.

    Half of the classes hold one of the most frequent ids each; the others
    are groups of ids whose neighbours are alike.
    """
    signs = np.random.default_rng(1).normal(size=(size, SKETCH))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 + SKETCH, size))
        for _, _, ids in streams(batches):
            found[0] += np.bincount(ids, minlength=size)
            for k in range(SKETCH):
                near = signs[ids, k]
                found[k + 1] += np.bincount(ids[1:], near[:-1], size) + np.bincount(ids[:-1], near[1:], size)
        seen = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in found)],
                                         ["id", *(f"x{k}" for k in range(1 + SKETCH))])

    columns = [f"x{k}" for k in range(1 + SKETCH)]
    summed = tokens.filter("trains").mapInArrow(count, "id long, " + ", ".join(f"{c} double" for c in columns))
    summed = summed.groupBy("id").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()  # at most ``size`` rows
    counts, company = np.zeros(size), np.zeros((size, SKETCH))
    counts[summed.id], company[summed.id] = summed.x0, summed[columns[1:]]
    company /= np.maximum(counts, 1)[:, None]
    classes = np.full(size, CLASSES - 1)
    order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(order)
    single, rest = order[:CLASSES // 2], order[CLASSES // 2:]
    classes[single] = np.arange(len(single))
    rest = rest[counts[rest] > 0]
    if len(rest):
        centres = company[rest[:CLASSES // 2]]
        for _ in range(10):
            near = ((company[rest, None] - centres) ** 2).sum(2).argmin(1)
            weight = np.bincount(near, counts[rest], len(centres))
            centres = np.stack([np.bincount(near, counts[rest] * company[rest, k], len(centres))
                                for k in range(SKETCH)], 1) / np.maximum(weight, 1)[:, None]
        classes[rest] = CLASSES // 2 + near
    smooth = counts + 0.5
    return ranks, classes, np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def pair_counts(tokens: DataFrame, size: int) -> DataFrame:
    """``pair``, two neighbouring ids as first * size + second, and ``n``, its occurrences in all training texts."""
    counted = tokens.filter("trains").mapInArrow(lambda batches: count_pairs(batches, size), "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def count_pairs(batches: Iterator[pa.RecordBatch], size: int, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of pairs, given out whenever more than ``most`` places have been read, which bounds the memory."""
    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    held, waiting = [], 0
    for _, lengths, ids in streams(batches):
        held.append(pairs_of(ids, lengths, size))
        waiting += len(ids)
        if waiting > most:
            yield flush(held)
            held, waiting = [], 0
    yield flush(held)


def previous(ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """What stands before each position; a text begins after an end."""
    before = np.roll(ids, 1)
    before[np.cumsum(lengths) - lengths] = end
    return before


def pairs_of(ids: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Each of the 16-bit ids with the one before it, as first * size + second."""
    return previous(ids, lengths, size - 1).astype(np.uint32) * np.uint32(size) + ids


def examples(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, classes: np.ndarray,
             number: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What the model learns from in one round: ranks of ids, the classes that follow, and which places count.

    The sum of its ids deals each window to one of the rounds, so that all
    rounds together go through every window once, however the texts are split
    among tasks.
    """
    for _, lengths, ids in streams(batches):
        before = previous(ranks[ids], lengths, int(ranks[-1]))
        _, at, scored = windows(lengths)
        chosen = np.flatnonzero(ids[at].sum(1) % TRAINING_ROUNDS == number)
        for k in range(0, len(chosen), 64):
            some = at[chosen[k:k + 64]]
            yield before[some], classes[ids[some[:, CONTEXT:]]], scored[chosen[k:k + 64]]


def train_model(tokens: DataFrame, ranks: np.ndarray, classes: np.ndarray) -> AttentionModel:
    """Train on every window of every training text; each round averages what the tasks have learnt."""
    model = AttentionModel()
    for number in range(TRAINING_ROUNDS):
        shared = tokens.sparkSession.sparkContext.broadcast((ranks, classes, model.vector()))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks, classes, start = shared.value
            local = AttentionModel().load(start)
            steps = local.train(examples(batches, ranks, classes, number), rate=0.01 / (1 + number))
            vector = local.vector().astype(float) * steps
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector))), pa.array(vector),
                                              pa.array(np.full(len(vector), steps))], ["at", "sum", "steps"])

        learnt = tokens.filter("trains").mapInArrow(learn, "at long, sum double, steps long").groupBy("at").agg(
            F.sum("sum").alias("sum"), F.sum("steps").alias("steps")).orderBy("at").toPandas()  # a row per weight
        if len(learnt) and learnt.steps[0]:
            model.load((learnt["sum"] / learnt.steps).to_numpy())
    return model


def attention_scores(tokens: DataFrame, ranks: np.ndarray, classes: np.ndarray, shares: np.ndarray,
                     model: AttentionModel, counts: DataFrame) -> DataFrame:
    """doc_id and ``score``, the log10 chance of each whole text; ``counts`` are those of all pairs."""
    size = len(classes)
    common = frequent(counts, FREQUENT_PAIRS).orderBy("pair").toArrow()
    firsts = counts.groupBy(F.expr(f"pair div {size}").alias("id")).agg(
        F.sum("n").alias("n"), F.count("*").alias("successors")).toArrow()  # a row per id
    seen, prior = np.zeros(size), np.ones(size)
    seen[firsts["id"].to_numpy()] = firsts["n"].to_numpy()
    prior[firsts["id"].to_numpy()] += SIGHTINGS * firsts["successors"].to_numpy()
    shared = tokens.sparkSession.sparkContext.broadcast(
        (ranks, classes, shares, model.vector(), common["pair"].to_numpy().astype(np.uint32), common["n"].to_numpy(),
         seen, prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes, shares, vector, pairs, times, seen, prior = shared.value
        model = AttentionModel().load(vector)
        for doc_ids, lengths, ids in streams(batches):
            before = previous(ranks[ids], lengths, int(ranks[-1]))
            _, at, scored = windows(lengths)
            logs = shares[ids]
            for k in range(0, len(at), 32):  # few windows at a time, so that the work stays in the CPU's cache
                some, mask = at[k:k + 32], scored[k:k + 32]
                places = some[:, CONTEXT:]
                logs[places[mask]] += model.log_chances(before[some], classes[ids[places]])[mask]
            first, wanted = previous(ids, lengths, size - 1), pairs_of(ids, lengths, size)
            chance = prior[first] * np.exp(logs)
            rare = np.ones(len(ids), bool)
            if len(pairs):
                near = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                rare = pairs[near] != wanted
                chance += times[near] * ~rare
            logs = np.log10(np.where(rare, 1, chance)) - np.log10(prior[first] + seen[first])
            begins = np.cumsum(lengths) - lengths
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, begins, dtype=np.int32))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(np.add.reduceat(logs, begins)),
                pa.ListArray.from_arrays(ends, wanted[rare].astype(np.int64)),
                pa.ListArray.from_arrays(ends, chance[rare])],
                ["doc_id", "score", "rare", "chances"])

    looked_up = stored(tokens.select("doc_id", "ids").mapInArrow(
        score, "doc_id long, score double, rare array<long>, chances array<double>"), "frequent-pairs")
    rare = looked_up.select("doc_id", F.explode(F.arrays_zip("rare", "chances")).alias("x")).select(
        "doc_id", F.col("x.rare").alias("pair"), F.col("x.chances").alias("chance"))
    rare = rare.join(counts, "pair", "left").select(
        "doc_id", F.log10(F.col("chance") + F.coalesce("n", F.lit(0))).alias("score"))
    return looked_up.select("doc_id", "score").union(rare).groupBy("doc_id").agg(F.sum("score").alias("score"))


def score_documents(documents: DataFrame, trains: Column, tokenizer_file: str) -> DataFrame:
    """Both models' log10 chances of every whole text of ``documents``, learnt where ``trains`` holds.

    A null or empty text consists of the end alone.  Rows that share a doc_id
    are scored as one document of several texts.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                                 F.coalesce(trains, F.lit(True)).alias("trains"))
    tokens = stored(subwords(documents, tokenizer_file), "subwords")
    size = word_encoder(tokenizer_file).tokenizer.get_vocab_size()
    ranks, classes, shares = id_classes(tokens, size)
    counts = stored(pair_counts(tokens, size), "pair-counts")
    scores = attention_scores(tokens, ranks, classes, shares, train_model(tokens, ranks, classes), counts)
    base = frequency_scores(documents.select("doc_id", "text"), documents.filter("trains"))
    same = base.doc_id.eqNullSafe(scores.doc_id)
    return base.join(scores, same).select(base["*"], "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; every fifth by the checksum of its id is kept from the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scored = score_documents(read_table(spark, tables_dir, "documents"), ~held_out, vocabulary)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
