"""Alignment of two tokenizers, against whole texts encoded by the libraries themselves."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from caseflow.llm import tokenizer_alignment as alignment
from caseflow.llm.tables import read_text_table, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def expected(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    first = Tokenizer.from_file(tokenizer_file(A))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    a_bytes, b_bytes = alignment.byte_level_tokens(first), alignment.piece_tokens(second)
    rows, counts = [], Counter()
    for doc_id, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            a, b = [], []
        ends = defaultdict(lambda: ([], []))
        for side, (ids, lengths) in enumerate(((a, a_bytes), (b, b_bytes))):
            end = 0
            for i in ids:
                end += len(lengths[i])
                ends[end][side].append(i)
        groups, links, left = [], [], ([], [])
        for end in sorted(ends):
            left[0].extend(ends[end][0])
            left[1].extend(ends[end][1])
            if all(ends[end]):
                groups.append("|".join(",".join(map(str, ids)) for ids in left))
                links += [(i, j) for i in ends[end][0] for j in ends[end][1]]
                left = ([], [])
        counts.update(links)
        rows.append((doc_id, len(a), len(b), ";".join(groups), len(groups), links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted([(i, n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), groups and hashlib.sha256(groups.encode()).hexdigest())
                   for i, n_a, n_b, groups, n, links in rows], key=str)


def test_odd_texts_match_whole_encodings(spark):
    texts = ["Hello world, it's here", "  two  blanks \n\n a\tb ", "<|endoftext|> and <s> </s> <0x41>", "naïve ñandú 東京 ▁ x",
             "東京 タワー 🗼 ok", "a b  c \u0085 d", "x" * 3000, "\x00 \x1c a \x1d", " ", "\n", "", None, "don 't 'll  've",
             "ﬁ é ́ x", "1234 5678 .. !! a.b"]
    docs = list(enumerate(texts)) + [(None, texts[0]), (0, texts[0])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_a int")
    got = alignment.align_tokenizers(frame, tokenizer_file(A), tokenizer_file(B)).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs)


def test_documents_match_whole_encodings(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in read_text_table(spark, odd_dir, "documents").collect()]
    got = alignment.document_alignment(spark, odd_dir)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(none, tokenizer_file(A), tokenizer_file(B)).count() == 0
