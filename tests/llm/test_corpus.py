"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from caseflow.llm import decontamination, near_duplicates, repeated_text
from caseflow.llm.tables import read_text_table

SCHEMA = "doc_id long, text string, component string, n int"


def frame(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "c", 1) for i, t in texts], SCHEMA)


@pytest.fixture
def close_points():
    """Fingerprints with chains of neighbours, a dense cloud, and unrelated ones."""
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(600)}
    cloud = rng.getrandbits(64)
    points |= {cloud ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(700)}
    at = rng.getrandbits(64)
    for _ in range(60):
        at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
        points.add(at)
    return np.array(sorted(points), dtype=np.uint64)


def expected_groups(points: np.ndarray) -> list[int]:
    root = list(range(len(points)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    for i, j in zip(*np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= 2, 1))):
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(points))]


def test_grouping_and_routing_lose_no_pair(close_points):
    want = expected_groups(close_points)
    assert near_duplicates.group_points(close_points, 2).tolist() == want
    tree = near_duplicates.build_tree(close_points[::7], 5, 2)
    shards = [set(s.tolist()) for s in near_duplicates.route(close_points, tree, 2)]
    assert len(shards) > 8
    for i, j in zip(*np.nonzero(np.triu(np.bitwise_count(close_points[:, None] ^ close_points) <= 2, 1))):
        assert any(i in s and j in s for s in shards)
    root = np.arange(len(close_points))
    near_duplicates._join_by_flips(close_points, root.copy(), root, 2)
    assert root.tolist() == want


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_a_dense_cloud_is_linked_by_a_join(spark, monkeypatch, max_bits):
    """Made-up fingerprints: half scattered in pairs, half within a few bits of one value."""
    rng = np.random.default_rng(8)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 400)).astype(np.uint64)
    cloud = np.uint64(0x1234567890ABCDEF) ^ flips[0] ^ flips[1] ^ flips[2]
    far = rng.integers(0, 2**63, 200, dtype=np.uint64)
    points = np.unique(np.concatenate([cloud, far, far ^ flips[0][:200]]))
    monkeypatch.setattr(near_duplicates, "SHARD_ROWS", 60)
    joined = []
    by_flips = near_duplicates.link_by_flips
    monkeypatch.setattr(near_duplicates, "link_by_flips",
                        lambda df, bits: joined.append(df.count()) or by_flips(df, bits))
    df = spark.createDataFrame(pd.DataFrame({"fp": points.view(np.int64)}))
    got = {r.node: r.component for r in near_duplicates.link_fingerprints(df, max_bits).collect()}
    near = np.bitwise_count(points[:, None] ^ points) <= max_bits
    group = np.arange(len(points))
    while True:
        lowest = np.where(near, group, len(points)).min(axis=1)
        if (lowest == group).all():
            break
        group = lowest
    want = {}
    for g in np.unique(group):
        members = points[group == g].view(np.int64).tolist()
        want |= {m: min(members) for m in members if len(members) > 1}
    assert got == want and sum(joined) > 240


def test_near_duplicate_groups(spark):
    long_text = " ".join(f"w{i}" for i in range(400))
    docs = frame(spark, [(5, long_text), (2, long_text.upper()), (9, "other words here now"), (3, None),
                         (4, ""), (None, long_text), (9, "other words here now")])
    groups = [(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(groups, key=str) == sorted(
        [(5, 2), (2, 2), (9, 9), (9, 9), (3, 3), (4, 3), (None, 2)], key=str)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 9, None}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_shared_id_does_not_remove_another_text(spark):
    long_text = " ".join(f"w{i}" for i in range(400))
    docs = frame(spark, [(2, long_text), (7, long_text.upper()), (7, "a text of its own"), (7, None)])
    kept = {(r.doc_id, r.text) for r in near_duplicates.keep_one_per_group(docs).collect()}
    assert kept == {(2, long_text), (7, "a text of its own"), (7, None)}


def brute_repeats(texts: list[tuple[int, str]]) -> dict[int, set[int]]:
    """Positions of the repeated bytes of each text."""
    seen, repeats = set(), {}
    for i, text in sorted(texts):
        data = text.encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        repeats[i] = gone
    return repeats


def brute_cut(texts: list[tuple[int, str]]) -> dict[int, bytes]:
    repeats = brute_repeats(texts)
    return {i: bytes(c for p, c in enumerate(text.encode()) if p not in repeats[i]) for i, text in texts}


@pytest.mark.parametrize("common", [repeated_text.COMMON_ANCHOR, 2])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON_ANCHOR", common)
    rng = random.Random(2)

    def words(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [words(n) for n in (95, 130, 400)]
    texts = [(i, words(rng.randint(0, 300)) + rng.choice(shared) + words(50) + rng.choice(shared))
             for i in range(40)]
    texts += [(40, "ab" * 300), (41, "x" * 99), (42, "x" * 101), (43, texts[3][1])]
    docs = frame(spark, texts)
    cut = repeated_text.F.pandas_udf(repeated_text._cut, "n_removed long, n_spans long, kept binary")
    rows = repeated_text.with_ranges(docs).withColumn("cut", cut("text", "_ranges")).collect()
    assert {r.doc_id: bytes(r.cut.kept) for r in rows} == brute_cut(texts)
    assert {r.doc_id: (r.cut.n_removed, r.cut.n_spans) for r in rows} == {
        i: (len(gone), sum(p - 1 not in gone for p in gone)) for i, gone in brute_repeats(texts).items()}


def test_factor_lengths_match_brute_force():
    rng = random.Random(3)
    size = repeated_text.PASSAGE_BYTES
    for letters in ("ab", "a", "abcdefgh"):
        parts = ["".join(rng.choice(letters) for _ in range(n)) for n in (60, 99, 130)]
        text = "".join(rng.choice(parts) for _ in range(9)).encode()
        positions = [i for i in range(len(text) - size + 1) if rng.random() < 0.8]
        expected = [max((len(os.path.commonprefix([text[i:i + size], text[j:j + size]]))
                         for j in positions if j < i), default=0) for i in positions]
        got = repeated_text.factor_lengths(np.frombuffer(text, np.uint8), np.array(positions))
        assert got.tolist() == expected


def test_a_very_common_passage_keeps_one_copy_waiting(monkeypatch):
    monkeypatch.setattr(repeated_text, "TOGETHER_BYTES", 1000)
    rng = random.Random(5)
    passage = bytes(range(100))
    places = rng.sample(range(5000), 5000)
    waiting = []
    first_copies = repeated_text._first_copies

    def watched(rows):
        waiting.append(len(rows))
        return first_copies(rows)
    monkeypatch.setattr(repeated_text, "_first_copies", watched)
    batches = (pd.DataFrame({"deal": 1, "common": True, "place": places[i:i + 50], "tie": 0, "start": 0,
                             "n": 1, "bytes": [passage] * 50}) for i in range(0, 5000, 50))
    removed = pd.concat(repeated_text._removed(batches))
    assert sorted(removed["place"]) == list(range(1, 5000))
    assert max(waiting) <= 51


def test_repeats_with_odd_rows(spark):
    text = " ".join(f"é{i}" for i in range(60))
    docs = frame(spark, [(1, text), (None, text), (3, None), (4, ""), (6, text + " more"), (6, "short")])
    kept = repeated_text.without_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [
        (1, text), (6, " more"), (6, "short")]
    assert kept.count() == 5
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batch_rows", [10_000, 1])
@pytest.mark.parametrize("common", [repeated_text.COMMON_ANCHOR, 1])
def test_equal_rows_keep_their_text(spark, monkeypatch, common, batch_rows):
    monkeypatch.setattr(repeated_text, "COMMON_ANCHOR", common)
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "vw")
    docs = frame(spark, [(7, one), (7, one), (None, other), (None, other), (8, one + " more"),
                         (9, "x" * 300), (9, "x" * 300)])
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, batch_rows)
    try:
        kept = sorted((r.doc_id or 0, r.text) for r in repeated_text.without_repeats(docs).collect())
    finally:
        spark.conf.set(limit, before)
    own = brute_cut([(9, "x" * 300)])[9].decode()
    assert kept == [(0, other)] * 2 + [(7, one)] * 2 + [(8, " more")] + [(9, own)] * 2


def brute_tiles(text: list[int], item: list[int], least: int) -> int:
    """Words covered when the longest free common run is marked again and again."""
    text, item, covered = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] >= 0:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < least:
            return covered
        text[-i:-i + n], item[-j:-j + n] = [-1] * n, [-2] * n
        covered += n


def test_tiles_match_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        item = [rng.randrange(6) for _ in range(rng.randint(0, 20))]
        text = [rng.randrange(6) for _ in range(rng.randint(0, 20))] + item[8:] + [-1] + item[:8]
        assert sum(decontamination.tile(np.array(text), np.array(item), 3)) == \
            brute_tiles(text, item, 3), (text, item)


def test_leaks_are_found_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    item = [f"q{i}" for i in range(20)]
    benchmark = spark.createDataFrame(
        [(7, " ".join(item)), (8, None), (9, "too short"), (None, " ".join(f"z{i}" for i in range(9)))],
        "item_id long, text string")
    docs = frame(spark, [
        (1, "Intro " + " ".join(item[12:]) + " and then, " + " ".join(item[:12]).upper()),
        (2, " ".join(item[:9])), (3, " ".join(item[::-1])), (4, None), (5, ""), (None, " ".join(item)),
        (6, "too short " + " ".join(f"z{i}" for i in range(9)))])
    rows = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in rows} == {(1, 7, 2), (None, 7, 1), (6, None, 1)}
    kept = decontamination.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(docs.limit(0), benchmark).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = read_text_table(spark, small_dir, "documents")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "input_ids"]
    assert 0.7 * docs.count() < result.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
