"""Stable assignment of records to weighted shards by rendezvous hashing.

Every (record key, shard) pair gets a pseudo-random score and a record goes to
the shard with its highest score. A new shard therefore takes records only
into itself and all others stay where they are. With weights, the score is
``-weight / ln(u)`` for a hash ``u`` in (0, 1), which gives every shard a share
of the records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import read_text_table

SLOT_BUCKETS = 256


def _score(key: Column, shard: Column | int, weight: Column | float) -> Column:
    shard = shard if isinstance(shard, Column) else F.lit(shard)
    unit = (F.shiftrightunsigned(F.xxhash64(key, shard.cast("int")), 11) + 0.5) / float(1 << 53)
    return -weight / F.log(unit)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number 0 .. len(weights) - 1 of a record key; a null key hashes as a value."""
    table = F.array(*[F.lit(float(w)) for w in weights])
    scored = F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), lambda i: F.struct(
        _score(key, i, F.element_at(table, i + 1)).alias("score"), i.alias("shard")))
    return F.array_max(scored)["shard"]


def place_documents(docs: DataFrame, weights: Sequence[float],
                    added_weight: float = 1.0) -> DataFrame:
    """Shard and gapless slot of every document, and its shard once one more is added.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the text's UTF-8 bytes plus 16; a null text counts as none and a null
    ``doc_id`` is placed by its text. Rows that share an id share a shard and
    get slots of their own. Slots come from counts per (shard, bucket), so no
    task sorts a whole shard; the order of rows within a shard has no meaning.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.crc32(data)))
    n = len(weights)
    sized = docs.select("doc_id", key.alias("_key"), (F.octet_length(data) + 16).cast("long")
                        .alias("size"), F.crc32(data).cast("long").alias("text_crc32"))
    placed = sized.withColumn("shard", rendezvous_shard(F.col("_key"), weights))
    own = _score(F.col("_key"), F.col("shard"),
                 F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("shard") + 1))
    placed = placed.withColumn("grown_shard", F.when(
        _score(F.col("_key"), n, F.lit(float(added_weight))) > own, n)
        .otherwise(F.col("shard")).cast("int")) \
        .withColumn("_bucket", F.pmod(F.xxhash64("_key", "text_crc32"), F.lit(SLOT_BUCKETS)))
    counts = placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_bucket").orderBy("_key", "text_crc32", "size")
    return placed.withColumn("_rank", F.row_number().over(within)) \
        .join(offsets, ["shard", "_bucket"]) \
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                (F.col("_offset") + F.col("_rank") - 1).cast("long").alias("slot"), "grown_shard")


def shard_documents(spark: SparkSession, base_dir: str, n_shards: int = 40) -> DataFrame:
    """All documents over ``n_shards`` shards of equal weight (see ``place_documents``)."""
    return place_documents(read_text_table(spark, base_dir, "documents"), [1.0] * n_shards)
