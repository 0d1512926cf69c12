"""Benchmark passages in training documents, found by greedy string tiling.

A benchmark item may turn up in a document in pieces and in another order. The
pieces are tiles: runs of words that both share, each word used once. Runs of
``TILE_WORDS`` shared words are the seeds that join documents to items. For
each pair found, the longest shared run that is still free is marked, again and
again, until only shorter ones are left. An item counts as leaked if its tiles
cover enough of it.

Documents are compared with the benchmark in blocks of bounded size, so a
benchmark of any size needs no join of the documents' words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table
from caseflow.llm.toxicity import split_words

TILE_WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 8 << 20
LEAK = "array<struct<item_id:long,coverage:double,n_tiles:int>>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of each run of ``size`` codes."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.full(size, FACTOR))[::-1]
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    out = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for i in range(size):
        out += mixed[i:i + len(out)] * powers[i]
    return out


def _shared_run(text: np.ndarray, item: np.ndarray, size: int) -> tuple[int, int] | None:
    """Places of the first run of ``size`` free words that both have; used words are negative."""
    if len(text) < size or len(item) < size:
        return None
    ours, theirs = run_hashes(text, size), run_hashes(item, size)
    for i in np.flatnonzero(np.isin(ours, theirs)):
        run = text[i:i + size]
        if (run >= 0).all():
            for j in np.flatnonzero(theirs == ours[i]):
                if (item[j:j + size] == run).all():
                    return int(i), int(j)
    return None


def tile(text: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[int]:
    """Lengths of the tiles that cover ``item`` with runs of ``text``, longest first.

    Codes are numbers from 0 on; negative ones match nothing.
    """
    text, item = text.astype(np.int64), item.astype(np.int64)
    item = np.where(item < 0, -2, item)
    tiles, most = [], len(item)
    while most >= least:
        low, high, found = least, most, None
        while low <= high:
            middle = (low + high) // 2
            place = _shared_run(text, item, middle)
            if place:
                found, low = (middle, *place), middle + 1
            else:
                high = middle - 1
        if not found:
            break
        most, i, j = found
        text[i:i + most], item[j:j + most] = -1, -2
        tiles.append(most)
    return tiles


class Benchmark:
    """The seeds and words of one block of benchmark items."""

    def __init__(self, item_ids: Sequence[int | None], texts: Sequence[str | None]) -> None:
        self.codes: dict[str, int] = {}
        self.item_ids = list(item_ids)
        self.items = [np.array([self.codes.setdefault(w, len(self.codes)) for w in split_words(t)],
                               dtype=np.int64) for t in texts]
        seeds = [run_hashes(item, TILE_WORDS) for item in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        flat = np.concatenate([np.zeros(0, dtype=np.uint64), *seeds])
        order = np.argsort(flat, kind="stable")
        self.seeds, self.owner = flat[order], owner[order]

    def leaks(self, text: str | None, coverage: float) -> list[tuple[int | None, float, int]]:
        """``(item_id, covered share, number of tiles)`` of each item the text gives away."""
        words = split_words(text)
        get = self.codes.get
        codes = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        hashes = run_hashes(codes, TILE_WORDS)
        first = np.searchsorted(self.seeds, hashes)
        hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == hashes) \
            if len(self.seeds) else []
        if not len(hits):
            return []
        # Only words in a seed can be part of a tile; all others keep the runs apart.
        near = np.zeros(len(codes) + 1, dtype=bool)
        for i in range(TILE_WORDS):
            near[hits + i] = True
        edge = near | np.append(False, near[:-1])
        kept = np.where(near, np.append(codes, -1), -1)[edge]
        last = np.searchsorted(self.seeds, hashes[hits], side="right")
        shared = {int(i) for a, b in set(zip(first[hits].tolist(), last.tolist()))
                  for i in self.owner[a:b]}
        found = []
        for i in sorted(shared):
            tiles = tile(kept, self.items[i])
            share = sum(tiles) / len(self.items[i])
            if share >= coverage:
                found.append((self.item_ids[i], share, len(tiles)))
        return found


def benchmark_blocks(benchmark: DataFrame) -> list[Benchmark]:
    """The items in blocks of about ``BLOCK_BYTES`` of text each."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    blocks = []
    for i in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i) \
            .select("item_id", "text").collect()
        blocks.append(Benchmark([r.item_id for r in rows], [r.text for r in rows]))
    return blocks


def _leaks(block: Benchmark, coverage: float):
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "coverage": share, "n_tiles": n}
                           for i, share, n in block.leaks(t, coverage)] for t in texts],
                         dtype=object)
    return F.pandas_udf(find, LEAK)


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles``: each document with each item it gives away.

    ``coverage`` is the least share of an item's words that tiles must cover.
    Words are compared in lower case without punctuation. Items of fewer than
    ``TILE_WORDS`` words, null ones too, are never found. Repeated documents
    and items are reported each on their own.
    """
    docs = in_small_batches(docs)
    parts = [docs.select("doc_id", F.explode(_leaks(block, coverage)("text")).alias("leak"))
             .select("doc_id", "leak.*") for block in benchmark_blocks(benchmark)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that give no benchmark item away."""
    docs = in_small_batches(docs)
    for block in benchmark_blocks(benchmark):
        docs = docs.where(F.size(_leaks(block, coverage)(docs["text"])) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that contain half or more of a benchmark item."""
    return leaked_items(read_text_table(spark, base_dir, "documents"),
                        read_text_table(spark, base_dir, "benchmark"))
