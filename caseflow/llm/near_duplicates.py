"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A text becomes a 64-bit fingerprint of its word shingles, and texts that differ
little have fingerprints that differ in few bits. To find all pairs within a
few bits, distinct fingerprints are cut into shards by a vantage-point tree:
each node splits them by their Hamming distance to one fingerprint. By the
triangle inequality, two fingerprints within ``r`` bits have distances to the
vantage point that differ by ``r`` at most. So the near side also receives
what lies up to ``r`` beyond the boundary, every pair meets in some shard, and
all other branches are pruned. The same splitting goes on inside a shard.

Fingerprints that all lie within a few bits of each other cannot be split by
distance. A shard that stays large for this reason is linked by a join over
the values that lie between two of them (see ``link_by_flips``), which spreads
it over all tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table, written
from caseflow.operators.components import connected_components

SHARD_ROWS = 20_000
MAX_SHARDS = 8_192
SAMPLE_PER_SHARD = 16
LEAF_ROWS = 256
# A shard of over this many times SHARD_ROWS is linked by a join instead of in one task.
DENSE_SHARD = 4
# A split that leaves more than this share on one side does not divide its points.
UNDIVIDED = 0.9


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number; zero if it has no words.

    A bit is set when it is set in over half of the shingles' XXH64 values.
    Shingles keep their repeats; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype=np.uint64)
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def build_tree(sample: np.ndarray, depth: int, max_bits: int) -> tuple | None:
    """Nested ``(vantage, radius, near, far)`` nodes; ``None`` is a shard.

    Points too close together to be divided stay in one shard; splitting them
    further would only copy them to both sides.
    """
    if depth == 0 or len(sample) < 4:
        return None
    vantage = sample[0]
    away = _distance(sample[1:], vantage)
    radius = int(np.median(away))
    near, far = sample[1:][away <= radius], sample[1:][away > radius]
    undivided = np.mean(away <= radius + max_bits) > UNDIVIDED
    if not len(near) or not len(far) or undivided:
        return None
    return (vantage, radius, build_tree(near, depth - 1, max_bits),
            build_tree(far, depth - 1, max_bits))


def route(points: np.ndarray, tree: tuple | None, max_bits: int) -> list[np.ndarray]:
    """Indices of the points in each shard; any two within ``max_bits`` share one."""
    shards = []

    def walk(node: tuple | None, index: np.ndarray) -> None:
        if node is None:
            shards.append(index)
            return
        vantage, radius, near, far = node
        away = _distance(points[index], vantage)
        walk(near, index[away <= radius + max_bits])
        walk(far, index[away > radius])

    walk(tree, np.arange(len(points)))
    return shards


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; each group is named by its smallest index."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _join_by_flips(points: np.ndarray, index: np.ndarray, root: np.ndarray, max_bits: int) -> None:
    """Link points by looking up each one with every choice of up to ``max_bits`` bits changed.

    Linear in the points, for dense clouds that no vantage point divides.
    """
    order = index[np.argsort(points[index])]
    ranked = points[order]
    for n in range(1, max_bits + 1):
        for bits in combinations(range(64), n):
            changed = ranked ^ np.uint64(sum(1 << b for b in bits))
            at = np.minimum(np.searchsorted(ranked, changed), len(ranked) - 1)
            hit = ranked[at] == changed
            if hit.any():
                _join(root, order[hit], order[at[hit]])


def group_points(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, the index of the first one in each one's linked group."""
    root = np.arange(len(points))
    stack = [root.copy()]
    while stack:
        index = stack.pop()
        if len(index) <= LEAF_ROWS:
            own = points[index]
            a, b = np.nonzero(np.triu(np.bitwise_count(own[:, None] ^ own) <= max_bits, 1))
            _join(root, index[a], index[b])
            continue
        away = _distance(points[index], points[index[len(index) // 2]])
        radius = int(np.median(away))
        near, far = index[away <= radius + max_bits], index[away > radius]
        if max(len(near), len(far)) > UNDIVIDED * len(index):
            _join_by_flips(points, index, root, max_bits)
        else:
            stack += [near, far]
    return root


def link_by_flips(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all longs in ``fp`` at most ``max_bits`` apart.

    Two fingerprints at most ``max_bits`` apart have a value half way between
    them. Each one is sent to every value that few bits away, and all that meet
    at a value are linked to the smallest of them. At most 65 can meet for two
    bits, however dense the cloud is.
    """
    half = max_bits // 2
    masks = [sum(1 << b for b in bits) for n in range(max_bits - half + 1)
             for bits in combinations(range(64), n)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    # With an odd number of bits, one of the two is a bit closer to the value between them.
    hub = F.min(F.when(F.bit_count("mask") <= half, F.col("fp")))
    return distinct.select("fp", F.explode(F.lit(signed)).alias("mask")) \
        .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("between")) \
        .agg(F.collect_list("fp").alias("met"), hub.alias("b")) \
        .where("b is not null and size(met) > 1") \
        .select(F.explode("met").alias("a"), "b").where("a != b").distinct()


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(node, component)`` of the distinct longs in ``fp`` that have another within ``max_bits``.

    The tree is built from a sample of at most ``MAX_SHARDS * SAMPLE_PER_SHARD``
    fingerprints. The sample decides only how even the shards are, never which
    pairs are found.
    """
    n_shards = min(MAX_SHARDS, max(1, distinct.count() // SHARD_ROWS))
    sample = distinct.orderBy(F.xxhash64("fp")).limit(n_shards * SAMPLE_PER_SHARD).toPandas() \
        if n_shards > 1 else pd.DataFrame({"fp": []})
    points = sample["fp"].to_numpy(np.int64).view(np.uint64)
    tree = build_tree(points, int(np.ceil(np.log2(n_shards))), max_bits)

    def deal(batches):
        for batch in batches:
            own = batch["fp"].to_numpy(np.int64)
            for shard, index in enumerate(route(own.view(np.uint64), tree, max_bits)):
                if len(index):
                    yield pd.DataFrame({"shard": shard, "fp": own[index]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fp"].to_numpy(np.int64))
        root = group_points(own.view(np.uint64), max_bits)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": own[moved], "b": own[root[moved]]})

    dealt = distinct.mapInPandas(deal, "shard int, fp long")
    dense = [] if n_shards == 1 else [row["shard"] for row in dealt.groupBy("shard").agg(
        F.count("fp").alias("n")).where(F.col("n") > DENSE_SHARD * SHARD_ROWS).collect()]
    edges = dealt.where(~F.col("shard").isin(dense)) \
        .groupBy("shard").applyInPandas(link, "a long, b long")
    if dense:
        cloud = dealt.where(F.col("shard").isin(dense)).select("fp").distinct()
        edges = edges.unionByName(link_by_flips(cloud, max_bits))
    return connected_components(edges)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16 hex
    digits and the smallest ``doc_id`` that can be reached over fingerprints at
    most ``max_bits`` apart. Null and empty texts share the fingerprint zero.
    Null ids are kept; a group of nothing but null ids has a null component.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *extra: Column) -> DataFrame:
    """``doc_id``, ``fp``, ``component_id`` and the ``extra`` columns of every row of ``docs``."""
    def marks(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    prints = written(in_small_batches(docs).select(
        "doc_id", F.pandas_udf(marks, "long")("text").alias("fp"), *extra), "fingerprints")
    first = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    linked = link_fingerprints(first.select("fp"), max_bits)
    named = first.join(linked, first.fp == linked.node, "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(groups, "fp")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays.

    That is the row with the group's smallest ``doc_id``; if several have it,
    all of them stay. Rows without an id cannot be told apart and all stay.
    Other texts with the id of a removed row are not affected.
    """
    text_hash = F.xxhash64("text").alias("_text_hash")
    later = _grouped(docs, shingle_words, max_bits, text_hash) \
        .where(F.col("doc_id") != F.col("component_id")).select("doc_id", "_text_hash")
    return docs.withColumn("_text_hash", text_hash) \
        .join(later, ["doc_id", "_text_hash"], "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and two bits."""
    return near_duplicate_groups(read_text_table(spark, base_dir, "documents"))
