"""All documents whose word shingles overlap enough, as an exact similarity join.

Documents are the rows and shingles the columns of a sparse matrix of zeros
and ones; its product with its own transpose holds the overlap of every two
documents. Only entries that can reach the wanted similarity are worked out.

- With the columns sorted from rare to frequent, two similar documents of
  known sizes must share a column among the first few of both. So the product
  starts with this block of columns, and a pair is discarded as soon as what
  is left of either row cannot make up the overlap that their sizes ask for.
- Connected documents need no further entries. In each column, one row is
  multiplied with all others first, the one with the fewest columns of its
  own; a large group of near copies is joined by that alone. Columns that still
  hold unconnected rows take many more rows in the next round, until none is
  left.

For the pairs that remain, a bitmap of each row's columns, folded modulo its
length, bounds the overlap over all columns from above: every bit in which two
bitmaps differ stands for a column that only one row has. Few pairs beyond the
similar ones pass this bound, and their whole texts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table, written
from caseflow.operators.components import connected_components

REMEMBERED_WORDS = 300_000
#: Column frequencies come from one document in so many, and are kept for so many columns at most.
SAMPLED_ONE_IN = 16
MOST_FREQUENT = 500_000
#: Each round takes so many times as many rows of a column as the one before.
ROWS_GROW = 32
#: Texts to compare are picked out of the corpus by a broadcast list if there are at most so many.
LISTED_TEXTS = 2_000_000
MULTIPLIERS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(64)], np.uint64)


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, n_words: int):
        self.n_words = n_words
        self.hashes: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """One hash for every distinct run of ``n_words`` words, or for all words if there are fewer."""
        words = (text or "").encode().lower().split()
        new = set(words).difference(self.hashes)
        if len(self.hashes) + len(new) > REMEMBERED_WORDS:
            self.hashes.clear()
            new = set(words)
        self.hashes.update((w, xxhash.xxh64_intdigest(w)) for w in new)
        values = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.n_words, len(words))
        runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
        for i in range(size):
            runs += values[i:i + len(runs)] * MULTIPLIERS[i]
        return np.unique(runs ^ runs >> np.uint64(29))


def frequent_columns(docs: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their frequencies in a share of the documents.

    They only put the columns in order. Which pairs are found does not depend on them.
    """
    def columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(n_words)
        for batch in batches:
            yield pd.DataFrame({"gram": np.concatenate([shingles.of(t) for t in batch["text"]]).view(np.int64)})

    sampled = in_small_batches(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED_ONE_IN)) == 0)
    counts = written(sampled.select("text").mapInPandas(columns, "gram long")
                     .groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 2"), "frequent-shingles")
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).collect()
    fits = np.cumsum([row["count"] for row in sizes]) <= MOST_FREQUENT
    least = min((row["n"] for row, fit in zip(sizes, fits) if fit), default=1 << 62)
    table = counts.where(F.col("n") >= least).toPandas()
    grams, n = table["gram"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], n[order]


def bitmap(grams: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles at each place modulo the length, a power of two."""
    length = max(64, 1 << (2 * len(grams) - 1).bit_length())
    places = (grams & np.uint64(length - 1)).view(np.int64)
    return np.packbits(np.bincount(places, minlength=length) & 1, bitorder="little")


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these bitmaps."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum(dtype=int))


def marked(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``doc_id, node, n, rare, bits``: the text's hash, number of shingles, rarest ones and bitmap.

    ``rare`` holds as many as a document may lack in a similar one, and one more.
    """
    frequent, frequency = frequent_columns(docs, n_words)

    @F.pandas_udf("n long, rare array<long>, bits binary")
    def rows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(n_words)
        for batch in batches:
            sizes, rare, bits = [], [], []
            for text in batch:
                grams = shingles.of(text)
                order = np.zeros(len(grams), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    order = np.where(frequent[at] == grams, frequency[at], 0)
                n = len(grams)
                sizes.append(n)
                first = np.argsort(order, kind="stable")[:n - -(-percent * n // 100) + 1]
                rare.append(grams[first].view(np.int64))
                bits.append(bitmap(grams).tobytes())
            yield pd.DataFrame({"n": sizes, "rare": rare, "bits": bits})

    return in_small_batches(docs).select(
        "doc_id", F.xxhash64("text").alias("node"), rows("text").alias("_r")).select("doc_id", "node", "_r.*")


def least_overlap(n: Column, other: Column, percent: int) -> Column:
    """Shingles that two documents of these sizes must share at least."""
    return F.ceil(percent * (n + other) / (100 + percent))


def within_bound(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The ``pairs`` whose bitmaps differ in no more than ``spare`` places."""
    @F.pandas_udf("boolean")
    def near(ours: pd.Series, theirs: pd.Series, spare: pd.Series) -> pd.Series:
        return pd.Series([least_difference(a, b) <= n for a, b, n in zip(ours, theirs, spare)], dtype=bool)

    return pairs.join(bitmaps.toDF("b", "_b"), "b").join(bitmaps.toDF("a", "_a"), "a") \
        .where(near("_a", "_b", "spare")).select("a", "b")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, text`` of the wanted texts, each once."""
    if nodes.count() <= LISTED_TEXTS:
        nodes = F.broadcast(nodes)
    return in_small_batches(docs).select(F.xxhash64("text").alias("node"), "text") \
        .join(nodes, "node", "left_semi").dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole texts are similar enough."""
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        row = lru_cache(64)(Shingles(n_words).of)
        for ours, theirs in batches:
            found = []
            for a, b in zip(map(row, ours), map(row, theirs)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pd.Series(found, dtype=bool)

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = written(texts_of(docs, nodes), "compared-texts")
    return pairs.join(texts.toDF("b", "_b"), "b").join(texts.toDF("a", "_a"), "a") \
        .where(similar("_a", "_b")).select("a", "b")


def joined_nodes(docs: DataFrame, marks: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``node, component`` of every text that is similar to another one."""
    spark = docs.sparkSession
    columns = marks.select("node", "n", F.posexplode("rare").alias("pos", "gram"))
    repeated = columns.groupBy("gram").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("gram")
    live = written(columns.join(repeated, "gram").distinct(), "shared-shingles")
    bitmaps = written(marks.select("node", "bits").dropDuplicates(["node"]), "bitmaps")
    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    # A row can be the smaller one of a pair only in a shorter block of columns.
    smaller = F.col("pos") <= F.col("n") - least_overlap(F.col("n"), F.col("n"), percent)
    n_rows = 1
    while True:
        named = live.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")) \
            .drop("component")
        open_columns = named.groupBy("gram").agg(
            F.min("group").alias("_low"), F.max("group").alias("_high"), F.max(smaller).alias("_any")) \
            .where("_low < _high and _any").select("gram", "_low")
        state = written(named.join(open_columns, "gram"), "open-shingles")
        if state.isEmpty():
            return groups
        slot = F.pmod(F.xxhash64("node"), F.lit(n_rows)).alias("_slot")
        first = written(state.where(smaller).groupBy("gram", slot).agg(
            F.min(F.struct(F.expr("group = _low").alias("last"), "pos", "n", "node", "group")).alias("row"))
            .select("gram", "row"), "multiplied-rows")
        asked = least_overlap(F.col("n"), F.col("row.n"), percent)
        left = F.least(F.col("n") - F.col("pos"), F.col("row.n") - F.col("row.pos"))
        pairs = state.join(first, "gram").where((F.col("group") != F.col("row.group")) & (left >= asked)) \
            .select(F.col("row.node").alias("a"), F.col("node").alias("b"),
                    (F.col("n") + F.col("row.n") - 2 * asked).alias("spare")).distinct()
        close = written(within_bound(pairs, bitmaps), "close-pairs")
        if not close.isEmpty():
            links = written(links.unionByName(similar_pairs(close, docs, n_words, percent)), "similar-pairs")
            groups = written(connected_components(links), "similar-groups")
        live = state.drop("group", "_low").join(
            first.select("gram", F.col("row.node").alias("node")), ["gram", "node"], "left_anti")
        n_rows *= ROWS_GROW


def similar_groups(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Number of distinct shingles and group of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if they share at least ``percent`` in a hundred of the
    shingles that either has. Returns ``doc_id, n_shingles, component_id``, the
    last being the smallest ``doc_id`` reachable over links. Null and empty
    texts have no shingles and are linked with nothing. Copies, repeated ids and
    null ids keep their rows; a group of nothing but null ids has a null
    ``component_id``. Shingles are compared by 64-bit hashes.
    """
    marks = written(marked(docs, n_words, percent), "shingles")
    present = marks.where("n > 0")
    groups = joined_nodes(docs, present, n_words, percent)
    first = present.groupBy("node").agg(F.min("doc_id").alias("_first")).join(groups, "node", "left") \
        .withColumn("_group", F.coalesce("component", "node"))
    smallest = first.groupBy("_group").agg(F.min("_first").alias("component_id"))
    found = first.join(smallest, "_group").select("node", "component_id")
    return present.join(found, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id") \
        .unionByName(marks.where("n = 0").select(
            "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_groups(read_text_table(spark, base_dir, "documents"))
