"""Exact token counts of a text and of every prefix of it.

The tokens of a byte-pair encoding have a property that makes prefixes cheap: the encoding of
a prefix is that of a shorter prefix plus one token, and two tokens may stand side by side
exactly when encoding their joined text gives them back.  So the last token of every prefix
follows from those of shorter ones, and one pass over a word counts all its prefixes.  Words
repeat, so each different one is counted once.

Counts are stored as steps, one small number a character: how many tokens more or fewer a
prefix takes than the one before.  Their sums answer how many tokens a prefix has and where to
cut a text that must fit a budget; nothing is encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import BYTE_LETTERS, RecentlyUsed, kept_by_worker

# What Unicode calls white space; no token of a byte-level vocabulary joins a word to the space after it.
_WHITE = "\t-\r \x85\xa0  -     　"
# Letters that need no look at Unicode's tables.  A run of them up to white space or a full stop or
# comma is a piece of its own, so "word" and "word," need one entry.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORDS = re.compile(f"[{_WHITE}]*[{_LETTERS}]+(?=[.,{_WHITE}]|$)|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")
_SPACE = re.compile(f"[{_WHITE}]*")
_SLICE_CHARS = 1 << 21
_WORDS_KEPT = 300_000


class PrefixCounter:
    """Token counts of all prefixes under a byte-level BPE tokenizer without normaliser."""

    def __init__(self, tokenizer_path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.cut, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        self.letters = {i: token for token, i in vocabulary.items()}
        self.tokens = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in special:
                self.tokens.add_word(token, (len(token), i))
        self.tokens.make_automaton()
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.neighbours: dict[int, bool] = {}
        self.steps = RecentlyUsed(self._steps, _WORDS_KEPT)

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` may come after ``before``, or first where that is -1."""
        if before < 0:
            return len(self.merge(self.letters[token])) == 1
        found = self.merge(self.letters[before] + self.letters[token])
        return len(found) == 2 and found[0].id == before

    def _counts(self, letters: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... bytes of a piece that is encoded on its own."""
        last, counts, neighbours = [-1] + [None] * len(letters), [0] * (len(letters) + 1), self.neighbours
        for end, (size, token) in self.tokens.iter(letters):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                pair = before << 24 | token
                if pair not in neighbours:
                    neighbours[pair] = self._may_follow(before, token)
                if neighbours[pair]:
                    last[end + 1], counts[end + 1] = token, counts[end + 1 - size] + 1
        return counts

    def _steps(self, word: str) -> bytes:
        """Steps of a word with the white space before it."""
        if _PLAIN.fullmatch(word):
            letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            counts = self._by_character(word, self._counts(letters))
        else:
            counts = self._piecewise(word)
        return array("h", map(int.__sub__, counts, [0, *counts])).tobytes()

    def _piecewise(self, word: str) -> list[int]:
        """Counts at the end of every character of a word that may fall into several pieces."""
        white, counts, done = _SPACE.match(word).end(), [], 0
        if white:  # at the end of a text, white space is one piece
            counts = self._by_character(word[:white], self._counts(self.cut(word[:white])[0][0]))
        for letters, (start, end) in self.cut(word):
            own = self._by_character(word[start:end], self._counts(letters))
            if end - start == 3 and letters[0] == "'":  # 're, 've, 'll: without the end, two pieces
                own[1] = max(own[1], len(self.cut(word[start:end - 1])))
            counts += [done + count for at, count in enumerate(own, start) if at >= white]
            done += own[-1]
        return counts

    @staticmethod
    def _by_character(text: str, counts: list[int]) -> list[int]:
        """Counts at the end of every character, from those at every byte."""
        if text.isascii():
            return counts[1:]
        sizes = [1 if c < "\x80" else 2 if c < "\u0800" else 3 if c < "\U00010000" else 4 for c in text]
        return [counts[i] for i in accumulate(sizes)]

    def prefixes(self, text: str) -> bytes:
        """The steps of a text; a special token counts as one where it is complete."""
        steps = self.steps
        if self.special is None or not self.special.search(text):
            return b"".join([steps[word] for word in _WORDS.findall(text)])
        *parts, rest = self.special.split(text)
        out = []
        for before, special in zip(parts[::2], parts[1::2], strict=True):
            words = _WORDS.findall(before) or [""]
            # Until its last character, the special token is text like any other.
            partly = np.frombuffer(self._steps(words[-1] + special[:-1]), np.int16)
            whole = sum(np.frombuffer(steps[word], np.int16).sum() for word in words[-1:] if word) + 1
            out += [*(steps[word] for word in words[:-1]), partly.tobytes(), np.array([whole - partly.sum()], np.int16).tobytes()]
        return b"".join([*out, *(steps[word] for word in _WORDS.findall(rest))])


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens, steps`` of every row, in a single pass without a shuffle.

    ``n_tokens`` is what the tokenizer gives for the whole text, without added tokens at its
    start or end.  ``steps`` holds two bytes a character for :func:`tokens_before` and
    :func:`fitting_length`.  NULL counts as an empty text: no bytes, no tokens, no steps.
    Rows with repeated or missing ids each get a row of their own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_by_worker(("prefixes", tokenizer_path), lambda: PrefixCounter(tokenizer_path))
        for batch in batches:
            ids, texts, n_bytes = batch.columns
            steps, chars, start = [], 0, 0
            for at, text in enumerate(texts.to_pylist(), 1):
                steps.append(counter.prefixes(text or ""))
                chars += len(steps[-1])
                if chars > _SLICE_CHARS or at == batch.num_rows:
                    ends = np.concatenate([[0], np.cumsum([len(s) // 2 for s in steps])])
                    sums = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(steps), np.int16), dtype=np.int64)])
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(start, at - start), n_bytes.slice(start, at - start), pa.array(np.diff(sums[ends])),
                         pa.array(steps, pa.binary())], ["id", "n_bytes", "n_tokens", "steps"])
                    steps, chars, start = [], 0, at

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, steps binary").withColumnRenamed("id", id_col)


def _asked(answer: Callable[[np.ndarray, int], int]) -> Callable[[Column, Column], Column]:
    @F.pandas_udf("long")
    def ask(steps: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series([None if s is None or pd.isna(n) else int(answer(np.frombuffer(s, np.int16), int(n)))
                          for s, n in zip(steps, number, strict=True)], dtype="Int64")
    return ask


def tokens_before(steps: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters of a text."""
    return _asked(lambda s, n: s[:max(n, 0)].sum(dtype=np.int64))(steps, characters)


def fitting_length(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix that takes no more than ``budget`` tokens; 0 where none does."""
    def longest(s: np.ndarray, n: int) -> int:
        fits = np.flatnonzero(np.cumsum(s, dtype=np.int64) <= n)
        return fits[-1] + 1 if len(fits) else 0
    return _asked(longest)(steps, budget)
