"""Draw the documents that look most like a target collection.

Every run of up to ``max_words`` consecutive words is a feature, hashed into a
fixed number of buckets. A bucket's gain is the logarithm of how much more
often it occurs in the target than in the corpus; a document's weight is the
sum of its features' gains. Adding Gumbel noise to the weights and taking the
highest sums draws without replacement, in proportion to the weights.

Newlines cut texts into lines, and many lines occur again and again. Each
distinct line's features are counted once and multiplied by its occurrences.
A newline ends no run, so runs over several lines are counted apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table, written

N_BUCKETS = 10_000
REMEMBERED_WORDS = 300_000
#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Buckets(dict):
    """Bucket of each feature in UTF-8; remembers a bounded number of them."""

    def __init__(self, n_buckets: int):
        super().__init__()
        self.n_buckets = n_buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.n_buckets
        if len(self) < REMEMBERED_WORDS:
            self[feature] = bucket
        return bucket


def words_of(text: str) -> list[bytes]:
    """Words of a text: letters, digits and all characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split()


def line_buckets(words: list[bytes], max_words: int, buckets: Buckets) -> list[int]:
    """Buckets of all runs of 1 to ``max_words`` words inside one line."""
    found = list(map(buckets.__getitem__, words))
    for n in range(2, max_words + 1):
        found += [buckets[b" ".join(run)] for run in zip(*(words[i:] for i in range(n)))]
    return found


def crossing_buckets(lines: list[list[bytes]], max_words: int, buckets: Buckets) -> list[int]:
    """Buckets of the runs of up to ``max_words`` words that lie in more than one line."""
    words = [w for line in lines for w in line]
    ends = np.cumsum([len(line) for line in lines if line])[:-1].tolist()
    found = []
    for n in range(2, max_words + 1):
        starts = {i for end in ends for i in range(max(0, end - n + 1), min(end, len(words) - n + 1))}
        found += [buckets[b" ".join(words[i:i + n])] for i in starts]
    return found


def bucket_counts(texts: DataFrame, max_words: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` (``text``) fall into each bucket.

    Equal lines are brought together with their number of occurrences, so each
    is taken apart once. Only ``n_buckets`` sums reach the driver.
    """
    def counted(found: list[list[int]], times: list[int]) -> np.ndarray:
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        weights = np.repeat(times, [len(x) for x in found])
        return np.bincount(flat, weights, n_buckets).astype(np.int64)

    def summed(totals: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        total = sum(totals, np.zeros(n_buckets, np.int64))
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    def count_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(n_buckets)
        yield from summed(counted([line_buckets(words_of(line), max_words, buckets)
                                   for line in batch["line"]], batch["times"]) for batch in batches)

    def count_crossings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(n_buckets)
        yield from summed(counted([crossing_buckets(list(map(words_of, text.split("\n"))), max_words, buckets)
                                   for text in batch["text"]], [1] * len(batch)) for batch in batches)

    present = in_small_batches(texts).select("text").where("text is not null")
    counts = present.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''") \
        .groupBy("line").agg(F.count(F.lit(1)).alias("times")) \
        .mapInPandas(count_lines, "bucket int, n long")
    if max_words > 1:
        counts = counts.unionByName(present.mapInPandas(count_crossings, "bucket int, n long"))
    sums = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(n_buckets, np.int64)
    total[sums["bucket"].to_numpy(int)] = sums["n"].to_numpy(np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    n = len(corpus)
    s_all, t_all = float(corpus.sum()) + n, float(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; equal lines of a batch are weighed once."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(len(gains))
        for batch in batches:
            known: dict[str, tuple[int, int, int]] = {"": (0, 0, 0)}
            rows = []
            for text in batch:
                lines = (text or "").split("\n")
                for line in set(lines).difference(known):
                    words = words_of(line)
                    found = line_buckets(words, max_words, buckets)
                    known[line] = len(words), len(found), int(gains[found].sum())
                parts = [known[line] for line in lines]
                if max_words > 1 and len(lines) > 1:
                    found = crossing_buckets(list(map(words_of, lines)), max_words, buckets)
                    parts.append((0, len(found), int(gains[found].sum())))
                rows.append(tuple(map(sum, zip(*parts))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return in_small_batches(docs).select("doc_id", weights("text").alias("_w")).select("doc_id", "_w.*")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place 1, 2, 3 … in ``order`` as ``rank``.

    The sorted rows are written, each with its place inside its partition; the
    partitions' sizes then turn these into places overall. No task holds more
    than its own range of the order.
    """
    place = written(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked") \
        .withColumn("_part", F.shiftright("_place", 33))
    sizes = place.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return place.join(offsets, "_part") \
        .select(*rows.columns, (F.col("_before") + inside + 1).cast("long").alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1,
                     n_buckets: int = N_BUCKETS, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weight, noisy score and rank of every row of ``docs`` (``doc_id``, ``text``).

    Of the rows with at least ``least_words`` words, the ``percent`` in a
    hundred with the highest scores are drawn and ranked from 1, ties going to
    the smaller ``doc_id``; the others have a null ``rank``. The noise depends
    on ``seed`` and ``doc_id`` only. Null and empty texts have no features and
    weight 0. Repeated rows count and are drawn one by one. Null ids share
    their noise and come last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, n_buckets),
                         bucket_counts(target, max_words, n_buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(unit)))
    scored = written(weigh(docs, gains, max_words).withColumn(
        "score", (F.col("weight") + noise).cast("long")), "target-scores")
    long_enough = F.col("n_words") >= least_words
    n_drawn = scored.where(long_enough).count() * percent // 100
    placed = ranked(scored.where(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank"))) \
        .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of all documents whose words are most like the benchmark's (see ``draw_like_target``)."""
    return draw_like_target(read_text_table(spark, base_dir, "documents"),
                            read_text_table(spark, base_dir, "benchmark"))
