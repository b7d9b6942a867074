"""The corpus pipeline: from raw documents to token files, one stage after another.

Each stage is a function of (spark, docs, tables folder) whose result is
written as Parquet and read as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm import decontamination, mixing, quality, simhash, token_files
from veilflow.llm.files import stored
from veilflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, quality.fit_to_labels(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a twentieth or more; cut these from the others."""
    clean = decontamination.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill nine tenths of the tokens by weight, each document at most once."""
    return mixing.mix_documents(docs, share=0.9, epochs=1).drop("epoch")


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; list where each document lies in them."""
    return token_files.index_tokens(token_files.write_corpus(spark, docs))


STAGES = [("quality", keep_good), ("near duplicates", drop_copies), ("decontamination", drop_benchmark),
          ("mixing", mix_sources), ("token files", write_token_files)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
