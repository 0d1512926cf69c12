"""Token counts with a cache that outlives the job.

Counts are stored under the digest of a text's normalised content and the
digest of the tokenizer's file. A run looks its documents up, encodes each
distinct text that is missing once, appends those counts and reads the answer
from the cache. Copies and texts of earlier runs cost a lookup only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.tables import (fresh_path, in_small_batches, read_text_table,
                                 tokenizer_file, written)

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
CACHE_DIR_CONF = "spark.caseflow.tokens.dir"
ENCODED_TOGETHER = 64
CACHED_WORDS = 300_000


def single_spaced(text: Column) -> Column:
    """White space as blanks, none of them at the ends."""
    return F.trim(F.translate(text, "\t\n\r", "   "))


def _count(definition: str, by_word: bool) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def sizes(texts: list[str]) -> Iterator[int]:
            for i in range(0, len(texts), ENCODED_TOGETHER):
                yield from map(len, tokenizer.encode_batch_fast(
                    texts[i:i + ENCODED_TOGETHER], add_special_tokens=False))

        known: dict[str, int] = {}
        for batch in batches:
            if not by_word:
                yield pd.Series(sizes(batch.tolist()), dtype="int64")
                continue
            counts = []
            for text in batch:
                words = text.split(" ")
                new = list(set(words).difference(known))
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = list(set(words))
                known.update(zip(new, sizes(new)))
                counts.append(sum(map(known.__getitem__, words)))
            yield pd.Series(counts, dtype="int64")
    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 by_word: bool = False, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``cache_dir`` is a folder that all executors share; it is created if
    missing. ``by_word`` is for tokenizers that drop white space and never join
    words across it: texts that differ only in its kind then share a count, and
    a task encodes each distinct word once. A null text counts as an empty one. Repeated rows and ids
    each get their own result. Should two runs add the same text at once, its
    equal counts are stored twice and read once.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    normal = single_spaced(text) if by_word else text
    content = F.sha2(normal, 256).alias("content")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        return rows.where(F.col("tokenizer") == version).groupBy("content") \
            .agg(F.max("n_tokens").alias("n_tokens"))

    asked = written(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                content), "text-digests")
    missing = in_small_batches(docs).select(content, normal.alias("text")).dropDuplicates(["content"]) \
        .join(stored(), "content", "left_anti")
    missing.select("content", F.lit(version).alias("tokenizer"),
                   F.pandas_udf(_count(definition, by_word), "long")("text").alias("n_tokens")) \
        .write.mode("append").parquet(cache_dir)
    return asked.join(stored(), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document in the lower-case word vocabulary.

    ``spark.caseflow.tokens.dir`` names the cache to keep between runs; unset,
    each run starts an empty one.
    """
    cache_dir = spark.conf.get(CACHE_DIR_CONF, None) or fresh_path(spark, "token-counts")
    return count_tokens(read_text_table(spark, base_dir, "documents"),
                        tokenizer_file("word_bpe_49k.json"), cache_dir, by_word=True)
