"""Where two tokenizers cut the same text, and which of their tokens go together.

Both tokenizers cut a text into tokens of whole bytes. Two tokens that end at
the same byte are linked, and how often a pair of ids is linked in the whole
corpus tells how well one vocabulary's token stands for the other's.

There are far more links than documents, so they are counted from sorted runs.
Each batch of documents becomes one block: its (pair, document) records are
dealt out by their second id into a few parts, and each part is sorted, second
id first, and packed with zstd. A merge over the runs' pair lists counts every
pair. The counts then pass over the same runs again and leave each document
its share.

Tokens that end together are suffixes of each other. So there are never more
pairs than the tokens of both vocabularies have bytes, whatever the corpus,
and the table of counts fits in every task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.tables import in_small_batches, read_text_table, tokenizer_file, written

#: No token of either kind reaches over a single blank between two other characters.
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PARTS = 8
ID_BITS, SLOT_BITS = 20, 24
REMEMBERED_CHARS = 4_000_000

BLOCK_SCHEMA = ("block string, docs array<struct<slot: int, doc_id: long, n_a: long, n_b: long, n_groups: long,"
                " groups_sha256: string>>, runs array<struct<part: int, pairs: binary, counts: binary,"
                " n_docs: binary, slots: binary, times: binary>>")
ARROW_SCHEMA = pa.schema([
    ("block", pa.string()),
    ("docs", pa.list_(pa.struct([
        ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string())]))),
    ("runs", pa.list_(pa.struct([
        ("part", pa.int32()), *((name, pa.binary()) for name in ("pairs", "counts", "n_docs", "slots", "times"))])))])


def packed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, which writes every byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class Aligner:
    """Aligns the two tokenizers over stretches of text, each of which is encoded once and remembered."""

    def __init__(self, byte_level: str, piece_model: bytes):
        vocabulary = Tokenizer.from_str(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_tokens, self.b_tokens = byte_level_tokens(vocabulary), piece_tokens(self.b)
        special = vocabulary.get_added_tokens_decoder()
        # Ids follow the order of the merges, so they serve as ranks; this encoder is several times as fast.
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_tokens) if i not in special})
        self.known: dict[str, tuple | None] = {}
        self.n_chars = 0

    def learn(self, stretches: set[str]) -> None:
        """Remember the alignment of all ``stretches``; what was known before may be forgotten."""
        if self.n_chars > REMEMBERED_CHARS:
            self.known, self.n_chars = {}, 0
        new = list(stretches.difference(self.known))
        self.n_chars += sum(map(len, new))
        for i in range(0, len(new), 1024):
            some = new[i:i + 1024]
            for s, b in zip(some, self.b.encode(some, num_threads=1)):
                self.known[s] = self.align(" " + s, self.a.encode_ordinary(" " + s), b)

    def align(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        """``(n_a, n_b, groups as text, linked pairs)``, or ``None`` if the tokens spell another text."""
        a_bytes, b_bytes = [self.a_tokens[i] for i in a], [self.b_tokens[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            return None
        b_at = {end: j for j, end in enumerate(accumulate(map(len, b_bytes)), 1)}
        groups, links, i0, j0 = [], [], 0, 0
        for i, end in enumerate(accumulate(map(len, a_bytes)), 1):
            j = b_at.get(end)
            if j is not None:
                groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
                links.append((b[j - 1] << ID_BITS | a[i - 1]) << SLOT_BITS)
                i0, j0 = i, j
        return len(a), len(b), ";".join(groups), links


def runs_of(links: np.ndarray) -> list[dict]:
    """One packed run for each part of the ``links``, which hold second id, first id and slot."""
    records, times = np.unique(links, return_counts=True)
    pairs, slots = records >> np.uint64(SLOT_BITS), records & np.uint64((1 << SLOT_BITS) - 1)
    part_of, runs = (pairs >> np.uint64(ID_BITS)) % np.uint64(PARTS), []
    for part in np.unique(part_of).tolist():
        own = part_of == part
        distinct, starts, n_docs = np.unique(pairs[own], return_index=True, return_counts=True)
        runs.append({"part": part, "pairs": packed(distinct, np.uint64),
                     "counts": packed(np.add.reduceat(times[own], starts), np.int64),
                     "n_docs": packed(n_docs, np.uint32), "slots": packed(slots[own], np.uint32),
                     "times": packed(times[own], np.uint32)})
    return runs


def aligned_blocks(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Documents and runs of each block of ``docs``."""
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_path, "rb") as file:
        piece_model = file.read()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, piece_model)
        for batch in batches:
            texts = [SINGLE_BLANK.split(t) if t else [] for t in batch.column("text").to_pylist()]
            aligner.learn({s for text in texts for s in text})
            rows, links, n_links = [], [], []
            for slot, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts)):
                found = [aligner.known[s] for s in text]
                if None in found:
                    found = []
                before = len(links)
                for one in found:
                    links += one[3]
                n_links.append(len(links) - before)
                groups = ";".join([one[2] for one in found])
                rows.append({"slot": slot, "doc_id": doc_id, "n_a": sum(one[0] for one in found),
                             "n_b": sum(one[1] for one in found), "n_groups": n_links[-1],
                             "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if found else ""})
            slots = np.repeat(np.arange(len(rows), dtype=np.uint64), n_links)
            yield pa.RecordBatch.from_pylist([{
                "block": os.urandom(12).hex(), "docs": rows,
                "runs": runs_of(np.array(links, np.uint64) | slots)}], schema=ARROW_SCHEMA)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA)


def pair_counts(runs: DataFrame) -> pd.DataFrame:
    """``pair, n`` of every linked pair, second id first, by merging the pair lists of all runs."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby("part"):
                heads = [zip(memoryview(unpacked(p, np.uint64)), memoryview(unpacked(c, np.int64)))
                         for p, c in zip(own["pairs"], own["counts"])]
                rows = [(pair, sum(n for _, n in same))
                        for pair, same in groupby(heapq.merge(*heads), itemgetter(0))]
                yield pd.DataFrame(rows, columns=["pair", "n"])

    spread = F.pmod(F.xxhash64("block"), F.lit(16))
    return runs.select("block", "part", "pairs", "counts").repartition("part", spread) \
        .mapInPandas(merge, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. Groups are the stretches between bytes at which both have
    a token end, so each group ends in one link. ``n_best`` counts the links
    whose pair is the most frequent of its second id, ties included;
    ``count_sum`` adds up the pairs' counts over the links. The byte-level
    tokenizer reads the text behind one blank, as the other does by itself.
    Texts that are null, empty or not spelled by both tokenizers have zeros and
    an empty digest. Repeated rows and null ids each get their own result.
    """
    blocks = written(aligned_blocks(docs, byte_level_path, piece_path), "aligned-blocks")
    runs = blocks.select("block", F.explode("runs").alias("run")).select("block", "run.*")
    counts = pair_counts(runs).sort_values("pair")
    pairs, n = counts["pair"].to_numpy(np.uint64), counts["n"].to_numpy(np.int64)
    second = pairs >> np.uint64(ID_BITS)
    starts = np.flatnonzero(np.diff(second, prepend=np.uint64(1 << 63)))
    highest = np.repeat(np.maximum.reduceat(n, starts), np.diff(starts, append=len(n))) if len(n) else n
    is_best = n == highest

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                at = np.repeat(np.searchsorted(pairs, unpacked(run.pairs, np.uint64)),
                               unpacked(run.n_docs, np.uint32))
                slots, times = unpacked(run.slots, np.uint32), unpacked(run.times, np.uint32).astype(np.int64)
                sums = np.zeros((2, int(slots.max()) + 1), np.int64)
                np.add.at(sums[0], slots, times * is_best[at])
                np.add.at(sums[1], slots, times * n[at])
                present = np.unique(slots)
                yield pd.DataFrame({"block": run.block, "slot": present.astype(np.int32),
                                    "n_best": sums[0][present], "count_sum": sums[1][present]})

    summed = runs.select("block", "pairs", "n_docs", "slots", "times") \
        .mapInPandas(shares, "block string, slot int, n_best long, count_sum long") \
        .groupBy("block", "slot").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return blocks.select("block", F.inline("docs")).join(summed, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over all documents."""
    return align_tokenizers(read_text_table(spark, base_dir, "documents"),
                            tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
