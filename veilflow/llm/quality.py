"""A quality classifier over document statistics, fitted by distributed ridge regression.

Random Fourier features turn a text's statistics into a vector whose inner
products approximate a Gaussian kernel, so a linear fit draws curved borders.
Every partition sums its share of the normal equations; a monotone step
function fitted on rows the regression has not seen turns its output into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.sources.tables import read_table

FEATURES = 512
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
# Rows the fit may use at most; the hash order in which they are taken doesn't depend on their content.
MAX_ROWS = 100_000
FIT_PARTS = 16
BYTE_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, 9, 13), "line": (10,),
    "stop": b".,;:?", "quote": b"'\"()-", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "other": range(128, 256), "control": [*range(0, 9), 11, 12, *range(14, 32), 127]}


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's form, whatever its language; an empty or null text gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [float(counts[list(members)].sum()) / len(data) for members in BYTE_CLASSES.values()]
    used = counts[counts > 0] / len(data)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    distinct = set(words)
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    twins = sum(map(bytes.__eq__, words, words[1:])) / n_words
    loud = sum(line.isupper() for line in lines) / n_lines
    barred = sum(b" | " in line for line in lines) / n_lines
    return [*(share ** 0.5 for share in shares), -float(used @ np.log(used)), np.log(len(data)),
            np.log(n_words), np.log(n_lines), len(b"".join(words)) / n_words / 10, len(distinct) / n_words,
            len(distinct) / n_words ** 0.5 / 10, len(set(lines)) / n_lines, twins ** 0.5, loud, barred]


N_STATISTICS = len(BYTE_CLASSES) + 11


@dataclass
class QualityModel:
    """A fitted classifier: scaling, random features, weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((rows - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of statistics."""
        return np.interp(self.features(rows) @ self.weights, *self.levels)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function of ``values`` closest to ``labels``, by pooling adjacent violators."""
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of values
    for value, label in zip(values[order], labels[order]):
        blocks.append([label, 1, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return (np.array([v / n for _, n, v in blocks]), np.array([(y + 0.5) / (n + 1) for y, n, _ in blocks]))


def measured(rows: DataFrame) -> DataFrame:
    """``label`` and ``calibrates`` of each row, with the statistics of its ``text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("calibrates"), found],
                                             ["label", "calibrates", "statistics"])

    return rows.select("label", "calibrates", F.col("text").cast("string")).mapInArrow(
        measure, "label double, calibrates boolean, statistics array<double>")


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, seed: int = 7) -> QualityModel:
    """Fit the classifier to the texts of ``documents`` and their ``label`` (0 or 1) in ``labels``, by ``doc_id``.

    About ``max_rows`` labels are used at most, chosen by a hash of their id;
    null labels are left out.  One row in five calibrates, the others fit the
    regression.  Without any row, every text scores one half.
    """
    labels = labels.filter("label is not null and doc_id is not null")
    share = min(1.0, max_rows / max(1, labels.count()))
    mixed = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    chosen = labels.filter(mixed < int(share * 1_000_000)).select(
        "doc_id", F.col("label").cast("double").alias("label"), (mixed % 5 == 0).alias("calibrates"))
    # The labels are few enough to broadcast, so no text is shuffled, and each scan task measures its own texts.  The
    # numbers are then dealt to few parts, which bounds what the driver gathers.
    rows = measured(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).repartition(FIT_PARTS)
    rows = rows.persist()  # read three times

    def gathered(df: DataFrame, work, width: int) -> np.ndarray:
        """The sum over partitions of what ``work`` makes of each batch of statistics and labels."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in batches:
                if batch.num_rows:
                    total += work(np.array(batch.column("statistics").to_pylist()), np.asarray(batch.column("label")))
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})
        return sum((np.frombuffer(r.total) for r in df.mapInArrow(add, "total binary").collect()), np.zeros(width))

    fitting = rows.filter("not calibrates")
    sums = gathered(fitting, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), 1 + 2 * N_STATISTICS)
    n, centre = max(1.0, sums[0]), sums[1:1 + N_STATISTICS] / max(1.0, sums[0])
    scale = np.sqrt(np.maximum(sums[1 + N_STATISTICS:] / n - centre ** 2, 0)) + 1e-3
    random = np.random.default_rng(seed)
    model = QualityModel(centre, scale, random.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         (np.zeros(1), np.full(1, 0.5)))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    side = FEATURES + 1
    sums = gathered(fitting, equations, side * side + side)
    model.weights = np.linalg.solve(sums[:-side].reshape(side, side) + RIDGE * np.eye(side), sums[-side:])
    held = rows.filter("calibrates").toPandas()
    if len(held):
        values = model.features(np.array(held.statistics.tolist())) @ model.weights
        model.levels = isotonic(values, held.label.to_numpy())
    rows.unpersist()
    return model


def score_quality(documents: DataFrame, model: QualityModel, into: str = "quality") -> DataFrame:
    """``documents`` with the model's score of each whole text; a column already called ``into`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(-1, N_STATISTICS)
            yield batch.set_column(batch.schema.get_field_index(into), into, pa.array(shared.value.score(rows)))

    blank = documents.withColumn(into, F.lit(None).cast("double"))
    return blank.mapInArrow(add, blank.schema)


def held_out() -> F.Column:
    """Every fourth document by the checksum of its id is kept from the fit, to measure it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_to_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier of ``labels.quality``, fitted without the held-out documents."""
    known = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(documents, known)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with the decision at 0.7."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_to_labels(documents, read_table(spark, tables_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def drop_low_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``documents`` that score at least ``threshold``."""
    return score_quality(documents, model, "_quality").filter(F.col("_quality") >= threshold).drop("_quality")
