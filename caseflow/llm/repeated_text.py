"""Remove text that repeats an earlier passage, keeping the first copy.

Every byte that lies in a passage of ``PASSAGE_BYTES`` bytes that also starts
earlier, in a document with a smaller number or further up in the same one, is
removed. The passages are put in suffix order. There, the previous and the next
smaller position hold the longest earlier match of each passage, its longest
previous factor; one of at least a passage's length is a repeat.

Suffix order needs all text that may match in one place. Passages are therefore
dealt out by their anchor, the smallest hash among the ``ANCHOR_BYTES``-byte
strings in them: equal passages have equal anchors. Neighbouring passages
mostly share an anchor and travel as one excerpt. An anchor that only one place
in the corpus has cannot be part of a repeat, so its excerpts never travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table

PASSAGE_BYTES = 100
ANCHOR_BYTES = 32
COMMON_ANCHOR = 20_000
TOGETHER_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
EXCERPT = "deal long, common boolean, place long, tie long, start long, n long, bytes binary"
REPEAT = "place long, tie long, start long, end long"


class Hashes:
    """Karp-Rabin hashes of all strings of one length in a buffer, by prefix sums."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def of(self, buffer: np.ndarray, size: int) -> np.ndarray:
        if len(self.powers) < len(buffer):
            ones = np.ones(len(buffer) + (len(buffer) >> 2), dtype=np.uint64)
            self.powers, self.inverses = ones * np.uint64(FACTOR), ones * np.uint64(INVERSE)
            self.powers[0] = self.inverses[0] = 1
            np.cumprod(self.powers, out=self.powers)
            np.cumprod(self.inverses, out=self.inverses)
        sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[buffer] * self.powers[:len(buffer)], out=sums[1:])
        value = (sums[size:] - sums[:-size]) * self.inverses[:len(buffer) - size + 1]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    reach = 1
    out = values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def recurring(anchor: np.ndarray, value: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Mixed keys (see ``_key``) of anchors that stand at several places of one text."""
    width = PASSAGE_BYTES - ANCHOR_BYTES + 1
    around = np.pad(~anchor, width - 1, constant_values=~np.uint64(0))
    chosen = np.flatnonzero(~sliding_minimum(around, width) == value)
    keys, n = np.unique(_key(owner[chosen], value[chosen]), return_counts=True)
    return keys[n > 1]


def _key(text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return anchor ^ (text.astype(np.uint64) * np.uint64(FACTOR))


def anchored_runs(texts: list[bytes], hashes: Hashes,
                  inner: bool = False) -> tuple[np.ndarray, ...]:
    """``(text, start, n, anchor, recurs)``: runs of ``n`` passages of a text with one anchor.

    With ``inner``, ``recurs`` tells whether the anchor stands in the text again.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(buffer) < PASSAGE_BYTES:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    value = hashes.of(buffer, ANCHOR_BYTES)
    anchor = sliding_minimum(value, PASSAGE_BYTES - ANCHOR_BYTES + 1)
    ends = np.cumsum(lengths)
    owners = np.repeat(np.arange(len(texts)), lengths)
    owner = owners[:len(anchor)]
    whole = np.arange(len(anchor)) + PASSAGE_BYTES <= ends[owner]
    new = np.ones(len(anchor) + 1, dtype=bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    first, n = edges[:-1], np.diff(edges)
    first, n = first[whole[first]], n[whole[first]]
    text = owner[first]
    recurs = np.isin(_key(text, anchor[first]), recurring(anchor, value, owners)) if inner \
        else np.zeros(len(text), dtype=bool)
    return text, first - (ends - lengths)[text], n, anchor[first].view(np.int64), recurs


def blocks_of(texts: list[bytes]) -> Iterator[slice]:
    """Slices of about ``TOGETHER_BYTES`` bytes; a longer text has one of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _match_before(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Length of the match with the nearest smaller position before each entry.

    ``position`` lists text positions in suffix order, ``common`` the match of
    each entry with the one before it. An entry whose neighbour lies later in
    the text hops on to the neighbour's own candidate.
    """
    candidate, length = np.arange(-1, len(position) - 1), common.copy()
    bounded = np.append(position, -1)
    open_ = np.flatnonzero(bounded[candidate] > position)
    while len(open_):
        hop = candidate[open_]
        length[open_] = np.minimum(length[open_], length[hop])
        candidate[open_] = candidate[hop]
        open_ = open_[bounded[candidate[open_]] > position[open_]]
    return length


def _common_prefix(a: np.ndarray, b: np.ndarray, words: np.ndarray,
                   ranks: dict[int, np.ndarray]) -> np.ndarray:
    """How many bytes two different passages share at the start, for each pair of positions."""
    n = np.zeros(len(a), dtype=np.int64)
    for size in sorted(ranks, reverse=True):
        n += size * (ranks[size][a + n] == ranks[size][b + n])
    differing = words[a + n] ^ words[b + n]
    for equal in range(1, 8):
        n += differing < np.uint64(1 << (64 - 8 * equal))
    return n


def factor_lengths(buffer: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Longest previous factors: how far the text at each position matches text at an earlier one.

    ``positions`` ascend and have a whole passage each; matches count up to
    ``PASSAGE_BYTES``. In suffix order, the longest earlier match is with the
    nearest smaller position on either side.
    """
    padded = np.append(buffer, np.zeros(8, dtype=np.uint8))
    words = np.zeros(len(buffer), dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(buffer)]
    size = 8
    ranks = {size: np.unique(words, return_inverse=True)[1].astype(np.uint64)}
    while size * 2 <= PASSAGE_BYTES:
        rank = ranks[size]
        later = np.append(rank[size:], np.zeros(min(size, len(rank)), dtype=np.uint64))
        size *= 2
        ranks[size] = np.unique(rank << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64)
    passage = ranks[size][positions] << np.uint64(32) | ranks[size][positions + PASSAGE_BYTES - size]
    order = np.argsort(passage, kind="stable")
    # Equal passages follow each other in text order: all but the first match in full.
    new = np.ones(len(order), dtype=bool)
    new[1:] = passage[order[1:]] != passage[order[:-1]]
    first = order[new]
    at = positions[first]
    common = np.concatenate([[0], _common_prefix(at[:-1], at[1:], words, ranks), [0]])
    lengths = np.full(len(positions), PASSAGE_BYTES)
    lengths[first] = np.maximum(_match_before(first, common[:-1]),
                                _match_before(first[::-1], common[:0:-1])[::-1])
    return lengths


def _distinct_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = Hashes()
    for batch in batches:
        batch = batch.drop_duplicates(["_place", "_tie"])
        texts = [(t or "").encode() for t in batch["text"]]
        place, tie = batch["_place"].to_numpy(), batch["_tie"].to_numpy()
        for part in blocks_of(texts):
            text, _, _, anchor, _ = anchored_runs(texts[part], hashes)
            rows = pd.DataFrame({"text": text + part.start, "anchor": anchor}).drop_duplicates()
            at = rows["text"].to_numpy()
            yield pd.DataFrame({"anchor": rows["anchor"], "_place": place[at], "_tie": tie[at]})


def _excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The excerpts around repeated anchors.

    Of equal excerpts in a block, the first goes on. The others repeat it all
    over and are settled here: they carry no bytes. Passages of an anchor that
    very many documents have are dealt out one by one, by a hash of their own.
    """
    hashes = Hashes()
    for batch in batches:
        batch = batch.drop_duplicates(["_place", "_tie"])
        texts = [(t or "").encode() for t in batch["text"]]
        place, tie = batch["_place"].to_numpy(), batch["_tie"].to_numpy()
        for part in blocks_of(texts):
            text, start, n, anchor, recurs = anchored_runs(texts[part], hashes, inner=True)
            text = text + part.start
            shared = [np.asarray(a, dtype=np.int64) if a is not None else np.zeros(0, np.int64)
                      for a in batch["_anchors"].iloc[part]]
            common = [np.asarray(a, dtype=np.int64) if a is not None else np.zeros(0, np.int64)
                      for a in batch["_common_anchors"].iloc[part]]
            runs = pd.DataFrame({"text": text, "start": start, "n": n, "deal": anchor,
                                 "recurs": recurs})
            keys = [pd.DataFrame({"text": np.repeat(np.arange(part.start, part.stop),
                                                    [len(a) for a in lists]),
                                  "deal": np.concatenate(lists)}).assign(**{name: True})
                    for name, lists in (("shared", shared), ("common", common))]
            for key in keys:
                runs = runs.merge(key, on=["text", "deal"], how="left")
            runs["common"] = runs["common"].notna()
            runs = runs[runs["recurs"] | runs["shared"].notna()]
            single = runs[runs["common"]]
            if len(single):
                n = single["n"].to_numpy()
                each = single.loc[single.index.repeat(n)].assign(n=1)
                each["start"] += np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                runs = pd.concat([runs[~runs["common"]], each])
            runs["bytes"] = [texts[t][s:s + m + PASSAGE_BYTES - 1]
                             for t, s, m in zip(runs["text"], runs["start"], runs["n"])]
            runs["place"], runs["tie"] = place[runs["text"]], tie[runs["text"]]
            runs = runs.sort_values(["place", "tie", "start"])
            passages = runs["common"].to_numpy()
            if passages.any():
                runs.loc[passages, "deal"] = [hash_passage(b) for b in runs["bytes"][passages]]
            settled = runs.duplicated("bytes")
            runs["bytes"] = runs["bytes"].mask(settled, None)
            # What is settled needs no company, so it does not crowd a common passage's task.
            runs["deal"] = runs["deal"].mask(settled, runs["place"] ^ runs["tie"])
            yield runs[["deal", "common", "place", "tie", "start", "n", "bytes"]]


def hash_passage(passage: bytes) -> int:
    """A stable 64-bit number for a passage."""
    value = np.frombuffer(passage, dtype=np.uint8)
    return int(Hashes().of(value, len(value))[0].view(np.int64))


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte ranges that repeat earlier text, from excerpts sorted by ``deal``.

    Of equal excerpts only the earliest waits for the rest of its deal. So a
    passage takes the same memory however many documents have it.
    """
    waiting, most = None, 2 * TOGETHER_BYTES
    for batch in batches:
        settled = batch["bytes"].isna()
        yield _whole(batch[settled])
        rows = pd.concat([waiting, batch[~settled]])
        if rows["bytes"].str.len().sum() > most:
            last = rows["deal"] == rows["deal"].iloc[-1]
            yield _ranges(rows[~last])
            rows, repeats = _first_copies(rows[last])
            yield _whole(repeats)
            most = 2 * max(TOGETHER_BYTES, int(rows["bytes"].str.len().sum()))
        waiting = rows
    if waiting is not None:
        yield _ranges(waiting)


def _whole(rows: pd.DataFrame) -> pd.DataFrame:
    """The ranges of excerpts that are repeats from end to end."""
    return pd.DataFrame({"place": rows["place"], "tie": rows["tie"], "start": rows["start"],
                         "end": rows["start"] + rows["n"] + PASSAGE_BYTES - 1})


def _first_copies(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The earliest of equal excerpts, in text order, and the others."""
    # Equal rows of different batches send the same excerpts.
    rows = rows.sort_values(["place", "tie", "start"]).drop_duplicates(["place", "tie", "start"])
    repeats = rows.duplicated("bytes")
    return rows[~repeats], rows[repeats]


def _ranges(rows: pd.DataFrame) -> pd.DataFrame:
    rows, repeats = _first_copies(rows)
    result = [_whole(repeats)]
    if len(rows):
        n = rows["n"].to_numpy()
        sizes = n + PASSAGE_BYTES - 1
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        positions = np.repeat(np.cumsum(sizes) - sizes, n) + offset
        buffer = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        earlier = factor_lengths(buffer, positions) >= PASSAGE_BYTES
        row = np.repeat(np.arange(len(rows)), n)
        edge = np.ones(len(row) + 1, dtype=bool)
        edge[1:-1] = (earlier[1:] != earlier[:-1]) | (row[1:] != row[:-1])
        edges = np.flatnonzero(edge)
        first, length = edges[:-1], np.diff(edges)
        first, length = first[earlier[first]], length[earlier[first]]
        own = rows.iloc[row[first]]
        start = own["start"].to_numpy() + offset[first]
        result.append(pd.DataFrame({"place": own["place"].to_numpy(), "tie": own["tie"].to_numpy(),
                                    "start": start, "end": start + length + PASSAGE_BYTES - 1}))
    return pd.concat(result)


def cut_ranges(text: str | None, ranges) -> tuple[int, int, bytes]:
    """``(removed bytes, removed runs, kept bytes)`` of a text without the given byte ranges."""
    data = (text or "").encode()
    kept, at, n_removed, n_spans = [], 0, 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in (ranges if ranges is not None else ())):
        if start > at or not n_spans:
            n_spans += 1
            kept.append(data[at:start])
            at = start
        if end > at:
            n_removed += end - at
            at = end
    kept.append(data[at:])
    return n_removed, n_spans, b"".join(kept)


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_ranges(t, r) for t, r in zip(texts, ranges)],
                        columns=["n_removed", "n_spans", "kept"])


def _cut_text(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    return pd.Series([t if r is None else cut_ranges(t, r)[2].decode("utf-8", "ignore")
                      for t, r in zip(texts, ranges)], dtype=object)


def with_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_ranges``, the byte ranges of ``text`` that repeat earlier text.

    Ranges may overlap and are null where nothing repeats. ``docs`` has
    ``doc_id`` and ``text``; other columns stay as they are. Rows without an id
    come after all others. Rows that share an id are ordered by a hash of their
    texts, and if the texts are equal too, they count as one document and get
    the same result. A null text counts as empty.
    """
    keyed = in_small_batches(docs).withColumn("_place", F.coalesce("doc_id", F.lit((1 << 63) - 1))) \
        .withColumn("_tie", F.xxhash64("text"))
    # Both joins below take all columns, so Spark shuffles the texts once for both.
    spread = keyed.repartition("_place", "_tie")
    anchors = keyed.select("_place", "_tie", "text") \
        .mapInPandas(_distinct_anchors, "anchor long, _place long, _tie long")
    same = Window.partitionBy("anchor")
    # Equal rows are one holder, so an anchor is shared only if places or ties differ.
    several = (F.min("_place").over(same) != F.max("_place").over(same)) \
        | (F.min("_tie").over(same) != F.max("_tie").over(same))
    repeated = anchors.withColumn("holders", F.count(F.lit(1)).over(same)) \
        .withColumn("several", several).where("several") \
        .groupBy("_place", "_tie").agg(
            F.collect_set("anchor").alias("_anchors"),
            F.collect_set(F.when(F.col("holders") > COMMON_ANCHOR, F.col("anchor")))
            .alias("_common_anchors"))
    excerpts = spread.join(repeated, ["_place", "_tie"], "left").mapInPandas(_excerpts, EXCERPT)
    ranges = excerpts.repartition("deal").sortWithinPartitions("deal") \
        .mapInPandas(_removed, REPEAT).groupBy(F.col("place").alias("_place"), F.col("tie").alias("_tie")) \
        .agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
    return spread.join(ranges, ["_place", "_tie"], "left").drop("_place", "_tie")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; rows left without any text go.

    Where a cut splits a character, the rest of it goes too. Rows without a
    repeat stay as they are, null and empty texts included.
    """
    text = F.pandas_udf(_cut_text, "string")("text", "_ranges")
    cut = with_ranges(docs).withColumn("text", text)
    return cut.where(F.col("_ranges").isNull() | (F.col("text") != "")).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed from every document as a repeat of earlier text."""
    docs = read_text_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = F.pandas_udf(_cut, "n_removed long, n_spans long, kept binary")("text", "_ranges")
    return with_ranges(docs).withColumn("cut", cut).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
