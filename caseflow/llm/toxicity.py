"""Toxicity scores from subword embeddings, learned from labelled documents.

A word is the average of the embeddings of its character n-grams, a passage the
average of its words, and a linear softmax turns that into the probability of
being toxic. Embeddings and softmax are trained jointly in numpy. A misspelling
or an inflection that was never seen shares most n-grams with words that were.

A few bad words vanish in the average of a long text, so a document is scored
by its worst passage, in training too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table

WORD = re.compile(r"\w+")
PASSAGE_WORDS = 4
SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 4
CACHED_WORDS = 200_000
SCORED_TOGETHER = 200
TRAINING_ROWS = 2_000


def split_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return WORD.findall((text or "").lower())


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, buckets)``: hashed n-grams of all words, word i's from ``starts[i]`` on."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"),
                          dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.cumsum(lengths)[owner] - np.arange(len(codes))
    owners, buckets = [], []
    for size in SIZES:
        at = np.flatnonzero(left >= size)
        value = np.full(len(at), size, dtype=np.uint64)
        for i in range(size):
            value = (value ^ codes[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        owners.append(owner[at])
        buckets.append((value % np.uint64(BUCKETS)).astype(np.int64))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.searchsorted(owners[order], np.arange(len(words))), np.concatenate(buckets)[order]


def passage_starts(n_words: int) -> np.ndarray:
    """First words of a text's passages; a rest under half a passage joins the one before."""
    return np.arange(0, max(n_words - PASSAGE_WORDS // 2, 0) + 1, PASSAGE_WORDS)


def probability(odds: np.ndarray) -> np.ndarray:
    """Softmax over two classes, from the difference of their values."""
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@dataclass
class Descent:
    """Gradient steps with momentum, scaled so that the largest change is ``rate``.

    One scale for all values lets n-grams that many texts share learn faster
    than those that a single text brings along.
    """

    values: np.ndarray
    rate: float
    moving: np.ndarray | float = 0.0

    def step(self, gradient: np.ndarray, pace: float) -> None:
        self.moving = 0.9 * self.moving + 0.1 * gradient
        self.values -= pace * self.rate * self.moving / (np.abs(self.moving).max() + 1e-12)


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram's share of the log odds (embedding times softmax weights) and the bias."""

    weights: np.ndarray
    bias: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        starts, buckets = subwords(words)
        sums = np.add.reduceat(self.weights[buckets], starts)
        return sums / np.diff(np.append(starts, len(buckets)))


def train(texts: list[str | None], toxic: np.ndarray, warm_up: int = 5, rounds: int = 120,
          rate: float = 1.0, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax on whole texts labelled 0 or 1.

    The first ``warm_up`` rounds learn from every passage of a text, the others
    from the passage that scores worst. With no text or only one class, the
    model gives every text the share of toxic ones.
    """
    toxic = np.asarray(toxic, dtype=float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    known: dict[str, int] = {}
    words, passages, first = [], [], []
    n_words = n_passages = 0
    for text in texts:
        own = [known.setdefault(w, len(known)) for w in split_words(text) or [""]]
        words.append(np.array(own, dtype=np.int64))
        starts = passage_starts(len(own))
        passages.append(starts + n_words)
        first.append(n_passages)
        n_words, n_passages = n_words + len(own), n_passages + len(starts)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), prior)
    words, passages, first = np.concatenate(words), np.concatenate(passages), np.array(first)
    sizes = np.diff(np.append(passages, n_words))
    per_text = np.diff(np.append(first, n_passages))
    text_of = np.repeat(np.arange(len(texts)), per_text)
    starts, buckets = subwords(list(known))
    n_grams = np.diff(np.append(starts, len(buckets)))
    gram_word = np.repeat(np.arange(len(known)), n_grams)
    rng = np.random.default_rng(seed)
    embedding = Descent(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rate)
    output = Descent(np.append(rng.normal(0, 0.5, DIMENSIONS), prior), 0.05)
    for turn in range(warm_up + rounds):
        slope, bias = output.values[:-1], output.values[-1]
        odds = np.add.reduceat((embedding.values @ slope)[buckets], starts) / n_grams
        passage = np.add.reduceat(odds[words], passages) / sizes + bias
        if turn < warm_up:
            weight = 1 / per_text[text_of]
        else:
            worst = np.maximum.reduceat(passage, first)
            weight = (passage == worst[text_of]).astype(float)
        error = weight * (probability(passage) - toxic[text_of]) / len(texts)
        by_word = np.bincount(words, np.repeat(error / sizes, sizes), len(known)) / n_grams
        by_gram = np.bincount(buckets, by_word[gram_word], BUCKETS)
        step = np.append(by_gram @ embedding.values, error.sum())
        pace = 1 - turn / (warm_up + rounds)
        embedding.step(by_gram[:, None] * slope, pace)
        output.step(step, pace)
    slope, bias = output.values[:-1], output.values[-1]
    return ToxicityModel((embedding.values @ slope).astype(np.float32), float(bias))


def score_texts(model: ToxicityModel, texts: Sequence[str | None],
                cache: dict[str, float]) -> np.ndarray:
    """Probability of being toxic of each text's worst passage; ``cache`` keeps words' odds."""
    odds = np.full(len(texts), model.bias)
    for start in range(0, len(texts), SCORED_TOGETHER):
        block = [split_words(t) for t in texts[start:start + SCORED_TOGETHER]]
        new = list(set().union(*block).difference(cache))
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = list(set().union(*block))
        if new:
            cache.update(zip(new, model.word_odds(new).tolist()))
        for i, words in enumerate(block, start):
            if words:
                own = np.fromiter(map(cache.__getitem__, words), float, len(words))
                starts = passage_starts(len(words))
                sizes = np.diff(np.append(starts, len(words)))
                odds[i] += (np.add.reduceat(own, starts) / sizes).max()
    return probability(odds)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of every whole text; null and empty texts get the bias alone."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(score_texts(model, texts.tolist(), cache))
    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third, by a checksum of its number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   rows_per_class: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the whole texts of a sample: at most ``rows_per_class`` toxic and as many others.

    Held-out documents and rows without a label take no part.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))) \
        .select("doc_id", "toxic")
    picked = known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(rows_per_class) \
        .unionByName(known.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(rows_per_class))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .orderBy("doc_id", "text").select("text", "toxic").toPandas()
    return train(list(rows["text"]), rows["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    return in_small_batches(docs).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False))
                       .alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score stays under ``threshold``."""
    return in_small_batches(docs).where(toxicity(docs["text"], model) < threshold)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    docs = read_text_table(spark, base_dir, "documents")
    return score_documents(docs, learn_toxicity(docs, read_text_table(spark, base_dir, "labels")))
