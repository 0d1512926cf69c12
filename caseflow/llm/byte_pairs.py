"""Byte-pair encoding by speculation: guess the tokens, then prove the guess.

Byte-pair encoding merges the most frequent pairs first, which is slow to
replay for every word. Taking the longest known token at each place is fast and
mostly gives the same result. It does so exactly if no two neighbours in the
guess would have merged across their border, which can be looked up for many
neighbours at once. Only words that fail this test are merged step by step.

A token is made by one merge, whose halves are made by earlier merges. While
two neighbours grow, the symbols at their border are the right halves of the
left token and the left halves of the right one. The border breaks if some such
pair has a merge that comes before both symbols are used up by their own
token's merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.tables import in_small_batches, read_text_table, tokenizer_file

WORD_END = "</w>"
NEVER = 1 << 40
CACHED_WORDS = 200_000
ENCODED_TOGETHER = 200
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_letters() -> str:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return "".join(letters[b] for b in range(256))


class WordPairCodec:
    """Encoder and decoder for a lower-case byte-pair vocabulary with word ends.

    ``definition`` is the JSON of a tokenizer that normalises to composed lower
    case, drops white space and has no decoder, so that decoding joins tokens
    with blanks.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        if parts["decoder"] is not None or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("expected a vocabulary with word ends and no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = {i: c for i, c in enumerate(byte_letters())}
        #: By its first two letters, the length of the longest token.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            letters = token.removesuffix(WORD_END)
            self.reach[letters[:2]] = max(self.reach.get(letters[:2], 1), len(letters))
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        size = max(self.ids.values()) + 1
        left, right = np.full(size, -1), np.full(size, -1)
        made = np.full(size, NEVER)
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, token = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks[a, b] = rank, token
            if made[token] == NEVER:
                left[token], right[token], made[token] = a, b, rank
        self.pairs = np.array(sorted((a << 32 | b, r[0]) for (a, b), r in self.ranks.items()))
        self.right_edge = self._edge(right, made)
        self.left_edge = self._edge(left, made)
        self.sound: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _edge(half: np.ndarray, made: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth, the symbol at each token's border and the merge that uses it up."""
        symbol, used = np.arange(len(half)), np.full(len(half), NEVER)
        levels = []
        while (symbol >= 0).any():
            levels.append((symbol, used))
            used = np.where(symbol >= 0, made[symbol], NEVER)
            symbol = np.where(symbol >= 0, half[symbol], -1)
        return levels

    def borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a[i]`` and ``b[i]`` stay apart when merged as one word."""
        holds = np.ones(len(a), dtype=bool)
        for x, x_used in self.right_edge:
            rows = np.flatnonzero(x[a] >= 0)
            for y, y_used in self.left_edge:
                rows = rows[y[b[rows]] >= 0]
                if not len(rows):
                    break
                key = x[a[rows]] << 32 | y[b[rows]]
                at = np.minimum(np.searchsorted(self.pairs[:, 0], key), len(self.pairs) - 1)
                rank = np.where(self.pairs[at, 0] == key, self.pairs[at, 1], NEVER)
                holds[rows[(rank < x_used[a[rows]]) & (rank <= y_used[b[rows]])
                           & (rank < NEVER)]] = False
        return holds

    def guess(self, word: str) -> list[int]:
        """The longest token at each place; ``word`` is in byte letters, without its end mark."""
        tokens, at, size = [], 0, len(word)
        get, reach = self.ids.get, self.reach.get
        while at < size:
            end = at + reach(word[at:at + 2], 1)
            token = get(word[at:] + WORD_END) if end >= size else None
            end = min(end, size - 1) if token is None else size
            while token is None:
                token = get(word[at:end])
                end -= token is None
            tokens.append(token)
            at = end
        return tokens

    def merge(self, word: str) -> list[int]:
        """The exact encoding of a word: apply the earliest merge, leftmost first, to the end."""
        tokens = [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + WORD_END]]
        return self._merge_few(tokens) if len(tokens) <= 40 else self._merge_many(tokens)

    def _merge_few(self, tokens: list[int]) -> list[int]:
        get, none = self.ranks.get, repeat((NEVER, -1))
        while len(tokens) > 1:
            found = list(map(get, zip(tokens, tokens[1:]), none))
            first = min(found)
            if first[0] == NEVER:
                break
            i = found.index(first)
            tokens[i:i + 2] = first[1:]
        return tokens

    def _merge_many(self, tokens: list[int | None]) -> list[int]:
        """The same with a queue, for words so long that looking at all pairs again is slow."""
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        ranks = self.ranks
        heap = [(ranks[p][0], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = ranks[a, b][1], None
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens):
                    pair = tokens[k], tokens[after[k]]
                    if pair in ranks:
                        heapq.heappush(heap, (ranks[pair][0], k, *pair))
        return [t for t in tokens if t is not None]

    def _is_sound(self, token: int) -> bool:
        """Whether merging a token's own letters gives the token back."""
        if token not in self.sound:
            text = self.tokens[token]
            letters = text.removesuffix(WORD_END)
            start = [self.ids[c] for c in letters]
            if text != letters:
                start[-1] = self.ids[letters[-1] + WORD_END]
            self.sound[token] = self._merge_few(start) == [token]
        return self.sound[token]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        guesses = [self.guess(w) for w in spelled]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        holds = self.borders_hold(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = set(owner[inner[~holds[which]]].tolist())
        unsound = [t for t in np.unique(flat).tolist() if not self._is_sound(t)]
        failed.update(owner[np.isin(flat, unsound)].tolist())
        for i, (word, tokens) in enumerate(zip(words, guesses)):
            tokens = self.merge(spelled[i]) if i in failed else tokens
            self.known[word] = np.array(tokens, dtype=np.int32).tobytes()

    def pieces(self, text: str | None) -> list[str]:
        """Words and special tokens of a text in order, normalised."""
        if not text:
            return []
        if self.special_pattern and "<|" in text:
            return [p for part in self.special_pattern.split(text)
                    for p in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    @staticmethod
    def _words(text: str) -> list[str]:
        # A sigma at the end of a word gets no special form.
        return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.pieces(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = set().union(*split)
        for token in new & self.special.keys():
            self.known[token] = np.array([self.special[token]], dtype=np.int32).tobytes()
        new -= self.special.keys()
        if new:
            self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)
                for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined with blanks, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def read_definition(path: str) -> str:
    """The JSON of a tokenizer."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in small groups, so that a task never holds the tokens of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), ENCODED_TOGETHER):
            yield batch.iloc[start:start + ENCODED_TOGETHER]


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``input_ids`` of every row; null and empty texts have no tokens."""
    definition = read_definition(tokenizer_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = WordPairCodec(definition)
        for part in _parts(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"].array,
                                "input_ids": codec.encode(part["text"])})
    return in_small_batches(docs).select("doc_id", "text") \
        .mapInPandas(encode, "doc_id long, input_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``input_ids``; no ids give an empty text."""
    definition = read_definition(tokenizer_path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = WordPairCodec(definition)
        for part in _parts(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "text": [
                "" if ids is None else codec.decode(ids) for ids in part["input_ids"]]})
    return in_small_batches(encoded).select("doc_id", "input_ids") \
        .mapInPandas(decode, "doc_id long, text string")


def round_trips(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each text, encoded and decoded again.

    Digests of the ids, written out with blanks between them, and of the
    decoded text are enough to compare two encoders over a large corpus.
    """
    definition = read_definition(tokenizer_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = WordPairCodec(definition)
        numerals = {i: str(i) for i in codec.tokens}
        for part in _parts(batches):
            encoded = codec.encode(part["text"])
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array, "n_tokens": [len(ids) for ids in encoded],
                "ids_sha256": [sha256(" ".join(map(numerals.__getitem__, ids.tolist())).encode())
                               .hexdigest() for ids in encoded],
                "decoded_sha256": [sha256(codec.decode(ids).encode()).hexdigest()
                                   for ids in encoded]})
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document in the lower-case word vocabulary."""
    return round_trips(read_text_table(spark, base_dir, "documents"),
                       tokenizer_file("word_bpe_49k.json"))
