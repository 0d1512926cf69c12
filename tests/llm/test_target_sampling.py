"""Drawing documents like a target, against a plain loop."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from caseflow.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, max_words: int) -> list[int]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50
            for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, max_words, least_words=3, percent=40):
    own, wanted = Counter(), Counter()
    for texts, counts in ((docs, own), (target, wanted)):
        for _, text in texts:
            counts.update(features(text, max_words))
    s_all, t_all = sum(own.values()) + 50, sum(wanted.values()) + 50
    rows = []
    for i, text in docs:
        found = features(text, max_words)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((own[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None, len(features(text, 1))])
    long_enough = sorted((r for r in rows if r[5] >= least_words),
                         key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long_enough[:len(long_enough) * percent // 100], 1):
        row[4] = rank
    return sorted([tuple(r[:5]) for r in rows], key=str)


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_matches_a_plain_loop(spark, max_words):
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["Ab", "ñu", "c1", "DÉ", "e_f", "g"]) for _ in range(rng.randint(0, 6)))
             for _ in range(12)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "\n\n a"), (None, lines[0] + "\n" + lines[1]), (3, docs[3][1])]
    target = [(1, lines[2] + "\n" + lines[3]), (2, None)]
    schema = "doc_id long, text string, weight int, rank string"
    got = target_sampling.draw_like_target(
        spark.createDataFrame([(i, t, 0, "") for i, t in docs], schema),
        spark.createDataFrame(target, "item_id long, text string"),
        percent=40, max_words=max_words, n_buckets=50, least_words=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, max_words)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert target_sampling.draw_like_target(none, none).count() == 0
    assert target_sampling.draw_like_target(one, none, least_words=1, percent=100).first()["rank"] == 1
