"""Clean a corpus of documents for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the same columns; the last one returns token ids. ``run``
applies all stages, writing each result to the shared folder so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_pairs, decontamination, near_duplicates, repeated_text, toxicity
from caseflow.llm.tables import read_text_table, tokenizer_file, written


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    labels = read_text_table(spark, base_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within two bits of each other."""
    return near_duplicates.keep_one_per_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or their own text, already has."""
    cut = repeated_text.without_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                          .otherwise(F.length("text").cast("long")))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not give away half or more of a benchmark item."""
    return decontamination.drop_leaking(docs, read_text_table(spark, base_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return byte_pairs.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_text_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
