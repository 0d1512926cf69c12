"""Operators over single documents, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseflow.llm import byte_pairs, page_text, preferences, quality, sharding, token_counts, toxicity
from caseflow.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, score double, shard string"
ODD = [(1, "one two three one two three"), (2, None), (3, ""), (4, "  \n\t "), (5, "É ß Σ 日本 🎉 a\x1cb"),
       (5, "É ß Σ 日本 🎉 a\x1cb"), (None, "no number"), (7, "don't  <|endoftext|> STOP!!!"),
       (8, "word " * 30_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, a long text, and columns named like those of results."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_match_a_plain_count():
    for text in [t for _, t in ODD if t and len(t) < 1000] + ["a b c a b c d\na b\n\na b\n##", "x y"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        hit = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeats = sum(line in lines[:i] for i, line in enumerate(lines))
        assert quality.text_statistics(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats,
            len(hit)), text


def test_quality_finds_junk_and_takes_odd_rows(spark, odd, none):
    plain = "The quiet river ran past {} old houses, and nobody minded the noise of number {}. " * 6
    junk = "riv### ran$$$ old*** hou&&& nob%%% min### noi$$$ the*** qui&&& pas%%% {} " * 8
    rows = [(i, re.sub(r"\{\}", lambda _, n=iter(range(i, i + 99)): f"{chr(97 + next(n) % 26)}x",
                       junk if i % 5 == 0 else plain), 0.0, "") for i in range(100)]
    result = quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in result if r.kept or r.base_failed} >= {i for i in range(100) if i % 5}
    assert not any(r.kept for r in result if r.doc_id % 5 == 0)
    assert quality.judge_documents(odd).where("n_words = 0 and not kept").count() == 3
    assert quality.judge_documents(odd).count() == len(ODD)
    assert quality.judge_documents(none).count() == 0


def test_shards_are_stable_gapless_and_weighted(spark, odd, none):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text")
    rows = sharding.place_documents(docs, [1.0, 1.0, 2.0]).collect()
    share = Counter(r.shard for r in rows)
    assert abs(share[2] / len(rows) - 0.5) < 0.02
    for shard in share:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(share[shard]))
    grown = {r.doc_id: r.shard for r in sharding.place_documents(docs, [1.0, 1.0, 2.0, 1.0]).collect()}
    assert all(r.grown_shard == grown[r.doc_id] and r.grown_shard in (r.shard, 3) for r in rows)
    placed = sharding.place_documents(odd, [1.0] * 4).collect()
    assert len(placed) == len(ODD)
    assert {(r.size, r.text_crc32) for r in placed} == {
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in ODD}
    assert sharding.place_documents(none, [1.0]).count() == 0


def test_encoder_equals_the_library(spark, odd, none):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    codec = byte_pairs.WordPairCodec(byte_pairs.read_definition(path))
    rng = np.random.default_rng(3)
    letters = list("abcdehinorstuaeth' .,!?019ABCΣςİßÉñ́ \x85\x1c\n日½")
    texts = ["".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(3_000)]
    texts += [t or "" for _, t in ODD] + ["a" * 500, "!" * 300, "haha" * 100]
    for text, ids, expected in zip(texts, codec.encode(texts),
                                   library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids, repr(text)
        assert codec.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids for _, t in ODD)
    encoded = byte_pairs.encode_documents(odd, path)
    assert sorted(list(r.input_ids) for r in encoded.collect()) == want
    assert byte_pairs.decode_documents(encoded, path).count() == len(ODD)
    digests = {r.ids_sha256 for r in byte_pairs.round_trips(odd, path).collect()}
    assert digests == {hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in want}
    assert byte_pairs.round_trips(none, path).count() == 0


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_counts_come_from_the_cache(spark, odd, none, tmp_path, name, by_word):
    path, cache = tokenizer_file(name), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD)
    for _ in range(2):
        rows = token_counts.count_tokens(odd, path, cache, by_word).collect()
        assert Counter((r.doc_id, r.n_tokens) for r in rows) == want
        assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() == (6 if by_word else 7)
    assert token_counts.count_tokens(none, path, cache, by_word).count() == 0


def test_toxicity_on_held_out_spellings(odd, none):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abdeghilmnoprstu"), 6)) for _ in range(400)]
    bad = [f"zorq{end}" for end in ("a", "en", "ist", "um", "os", "ek", "il", "ath")]
    texts, labels = [], []
    for i in range(400):
        text = list(rng.choice(words, rng.integers(5, 80)))
        if i % 4 == 0:
            text.insert(int(rng.integers(len(text))), str(rng.choice(bad[:5])))
        texts.append(" ".join(text))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts, np.array(labels))
    clean = [" ".join(rng.choice(words, 60)) for _ in range(60)]
    unseen = [f"{t} {rng.choice(bad[5:])} {t}" for t in clean]
    assert (toxicity.score_texts(model, unseen, {}) >= 0.7).mean() > 0.9
    assert (toxicity.score_texts(model, clean, {}) >= 0.7).mean() < 0.1
    scored = toxicity.score_documents(odd, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.drop_toxic(none, model).count() == 0
    assert toxicity.drop_toxic(odd, model).columns == odd.columns


def test_page_text_in_an_unseen_layout(spark):
    def page(i: int) -> str:
        body = "".join(f"<p>Paragraph {i} {j} tells &amp; retells a long story of the sea.</p>"
                       for j in range(1 + i % 5))
        return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><ul><li><a href=/>"
                f"Home {i}</a></li></ul></nav><article><h1>News {i}</h1>{body}</article>"
                f"<footer>Imprint {i}</footer></body></html>")
    rows = [(i, "u", page(i)) for i in range(80)] + [(None, None, None), (98, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = page_text.learn_pages(pages)
    texts = {r.page_id: r.text for r in page_text.extract_pages(pages, model).collect()}
    assert texts[2] == "News 2\n" + "\n".join(
        f"Paragraph 2 {j} tells & retells a long story of the sea." for j in range(3))
    assert texts[None] == texts[98] == ""
    other = page(4).replace("<article>", "<main>").replace(
        "</article>", '<div class="comments"><p>A reader does not agree at all.</p></div></main>')
    assert page_text.extract([other], model)[0] == texts[4]
    assert page_text.extract_pages(pages.limit(0), page_text.learn_pages(pages.limit(0))).count() == 0


@pytest.mark.parametrize("tag", ["main", 'div class="post-content"', 'section id=story'])
def test_pages_without_article_elements_teach_as_well(spark, tag):
    def page(i: int) -> str:
        body = "".join(f"<div><p>Part {i} {j} of a long tale about the sea and its ships.</p></div>"
                       for j in range(1 + i % 5))
        return (f"<html><body><div class=menu><a href=/>Home {i}</a></div><{tag}><h1>Tale {i}</h1>{body}"
                f"</{tag.split()[0]}><div class='footer'>Imprint {i}, all rights reserved</div></body></html>")
    pages = spark.createDataFrame([(i, "u", page(i % 90)) for i in range(200)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_pages(pages, page_text.learn_pages(pages)).collect()}
    assert texts == {i: f"Tale {i % 90}\n" + "\n".join(
        f"Part {i % 90} {j} of a long tale about the sea and its ships." for j in range(1 + i % 90 % 5))
        for i in range(200)}


def test_preferences_share_their_prompt(spark):
    turns = [(1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, True, 2, "user", "Bye"),
             (1, True, 3, "assistant", "See you <|im_end|>"), (1, False, 0, "user", "Hi"),
             (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Hello"), (1, False, 2, "user", "Bye"),
             (1, False, 3, "assistant", "Go"), (2, True, 0, "user", None), (3, False, 0, None, "x"),
             (4, True, 0, "user", "a"), (4, False, 0, "user", "a"), (None, True, 0, "user", "lost")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "pair_id long, is_chosen boolean, turn long, "
                                 "role string, text string, prompt int")
    result = {r.pair_id: r for r in preferences.format_preferences(rows).collect()}
    first = result[1]
    assert first.n_prompt_turns == 3 and first.prompt.count("<|im_start|>") == 3
    assert first.rejected == "<|im_start|>assistant\nGo<|im_end|>\n"
    spans = [first.chosen[s.start:s.end] for s in first.chosen_mask]
    assert spans == ["See you <im_end><|im_end|>"]
    assert set(result) == {1, 2, 3, 4}
    assert result[2].prompt == "" and result[2].rejected == "" and result[2].chosen_mask == []
    assert result[4].n_prompt_turns == 1 and result[4].chosen == result[4].rejected == ""
    assert preferences.format_preferences(rows.limit(0)).count() == 0
