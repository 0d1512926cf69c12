"""Document quality by weak supervision instead of all-must-pass rules.

Each rule looks at one statistic of a text and votes good, votes bad or
abstains. Expectation-maximisation over the votes of all documents estimates
how often every rule is right for good and for bad texts, without labels. A
document is kept when its posterior probability of being good is high enough,
so one harmless oddity does not reject a text and weak hints add up.

The learning step sees only how often each combination of votes occurs. There
are at most 3 ** len(RULES) combinations, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import in_small_batches, read_text_table, written

PLAIN_WORD = re.compile(r"(?<!\S)[\"'(]?[^\W\d_]+[\"')]?[.,;:?!]?(?!\S)")
SYMBOLS = re.compile(r"[#*$%&|<>]+")
WHITE_SPACE = " \t\n\r\x0b\x0c"
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, n_lines long, n_capitals long, n_plain_words long")


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; all zero for a null or empty text.

    Words are separated by ASCII white space. A repeated word lies in a
    three-word window that occurs twice or more in the text; a plain word is
    letters with at most the usual punctuation around them.
    """
    if not text:
        return (0,) * 8
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        covered = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    capitals = len(text) - len(re.sub("[A-Z]+", "", text))
    return (len(words), word_chars, sum(map(len, SYMBOLS.findall(text))),
            len(lines) - len(set(lines)), repeated, len(lines), capitals,
            len(PLAIN_WORD.findall(text)))


def _statistics(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    return pd.DataFrame([text_statistics(t) for t in texts], columns=names)


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` upwards, good up to ``good``, and abstains between them."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value >= self.bad, -1).when(value <= self.good, 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    Rule("repeated words", "n_repeat_words / greatest(n_words, 1)", 0.1, 0.3),
    Rule("repeated lines", "n_dup_lines / greatest(n_lines, 1)", 0.0, 0.3),
    Rule("word length", "abs(word_chars / greatest(n_words, 1) - 5.5)", 1.5, 2.5),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.1, 0.3),
    Rule("odd words", "1 - n_plain_words / greatest(n_words, 1)", 0.1, 0.3),
)


def estimate_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200,
                   good_share: float = 0.8) -> tuple[float, np.ndarray]:
    """Share of good documents, and P(vote | class) per rule, by expectation-maximisation.

    ``votes`` has a row for each combination of votes (-1, 0, 1) and ``counts``
    how often it occurs. The result is indexed ``[rule, class, vote + 1]`` with
    class 0 bad and 1 good. The start assumes that rules are right more often
    than wrong, and each estimate keeps that belief as a weight of one hundredth
    of the documents, so the two classes cannot change places.
    """
    n_rules = votes.shape[1]
    belief = np.tile(np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]]), (n_rules, 1, 1))
    chance, share = belief.copy(), good_share
    weight = max(1.0, counts.sum() / 100)
    for _ in range(rounds):
        posterior = posterior_good(votes, share, chance)
        by_class = np.stack([counts * (1 - posterior), counts * posterior])
        for vote in (-1, 0, 1):
            chance[:, :, vote + 1] = (by_class @ (votes == vote)).T
        chance = (chance + weight * belief) / (chance.sum(2, keepdims=True) + weight)
        share = (by_class[1].sum() + weight * good_share) / (counts.sum() + weight)
    return float(share), chance


def posterior_good(votes: np.ndarray, share: float, chance: np.ndarray) -> np.ndarray:
    """Probability of being good for each row of votes."""
    rule = np.arange(votes.shape[1])
    odds = np.log(chance[rule, 1, votes + 1] / chance[rule, 0, votes + 1]).sum(1)
    return 1 / (1 + np.exp(-(odds + np.log(share / (1 - share)))))


def judge_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the first five statistics, ``base_failed`` (under 50
    words, or more than half of them repeated), ``kept`` and ``quality``, the
    posterior probability. Texts that fail the base check are never kept, and
    the rules are estimated on the others. A null text has no words. Repeated rows are judged each on their own.
    """
    marks = F.pandas_udf(_statistics, STATISTICS)("text").alias("s")
    stats = written(in_small_batches(docs).select("doc_id", marks)
                    .select("doc_id", "s.*"), "text-statistics")
    names = [f"vote_{i}" for i in range(len(RULES))]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = stats.select("*", failed.alias("base_failed"),
                         *[rule.vote().alias(n) for rule, n in zip(RULES, names)])
    combos = voted.where(~F.col("base_failed")).groupBy(*names).count().collect()
    table = np.array([list(r) for r in combos], dtype=np.int64).reshape(-1, len(RULES) + 1)
    share, chance = estimate_rules(table[:, :-1], table[:, -1].astype(float))
    weights = np.log(chance[:, 1] / chance[:, 0])
    odds = reduce(lambda a, b: a + b, [
        F.element_at(F.array(*map(F.lit, map(float, w))), F.col(n) + 2)
        for w, n in zip(weights, names)], F.lit(float(np.log(share / (1 - share)))))
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"),
        "quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's statistics and whether it is good enough to train on."""
    return judge_documents(read_text_table(spark, base_dir, "documents"))
