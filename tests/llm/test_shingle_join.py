"""The similarity join, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from caseflow.llm import shingle_join
from caseflow.llm.tables import read_text_table


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    sets = [shingle_set(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 5 * min(len(sets[i]), len(sets[j])) >= 4 * max(len(sets[i]), len(sets[j])) \
                    and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    members = {}
    for i, (doc_id, _) in enumerate(docs):
        members.setdefault(find(i), []).append(doc_id)
    smallest = {k: min((x for x in ids if x is not None), default=None) for k, ids in members.items()}
    return sorted([(doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(docs)], key=str)


def edited(rng: random.Random, words: list[str], n: int) -> str:
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"own{rng.random()}"
    return " ".join(words[rng.randint(0, 3):len(words) - rng.randint(0, 3)])


@pytest.mark.parametrize("frequent", [True, False])
def test_groups_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(shingle_join, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(shingle_join, "MOST_FREQUENT", 500_000 if frequent else 0)
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (30, 60, 90, 120, 200)]
    passage = [f"p{i}" for i in range(80)]
    texts = [edited(rng, rng.choice(bases), rng.randint(0, 4)) for _ in range(150)]
    texts += [" ".join(passage) + " " + edited(rng, bases[1], rng.randint(20, 40)) for _ in range(20)]
    texts += [edited(rng, passage + [f"q{i}"] * rng.randint(1, 20), 1) for i in range(30)]
    docs = list(enumerate(texts)) + [(500, None), (501, ""), (502, " \n"), (503, "a b"), (504, "A  b"), (505, "b a"),
                                     (None, texts[0].upper()), (None, "only null ids here now"), (3, texts[9])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, node int")
    got = shingle_join.similar_groups(frame)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_documents_match_all_pairs(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in read_text_table(spark, odd_dir, "documents").collect()]
    assert sorted(map(tuple, shingle_join.similar_documents(spark, odd_dir).collect()), key=str) == expected(docs)


def test_empty_table(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
