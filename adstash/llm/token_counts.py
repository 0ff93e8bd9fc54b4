"""Token counts by heap-and-linked-list byte-pair merging.

A word's symbols form a linked list and its adjacent pairs a heap; the pair of lowest
rank is popped and merged until none is left.  A word has as many tokens as symbols at
the start minus merges, so no token ids are made.

The vocabulary is a ``tokenizers`` JSON file of the kind that marks word ends: texts are
composed (NFC), lower-cased, and split into words without white space.  Counts equal the
library's without added special tokens, truncation or padding; the string of a special
token in a text counts as one token.

A null text counts like an empty one: no tokens.  Other columns and repeated rows do not
matter, an input column named like the added one is replaced, and an empty table gives an
empty table.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.llm.text import WHITE, Remembered, blocks, byte_letters

WORDS = re.compile(f"[^{WHITE}]+")
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")

FIRST_MERGED = 512
GONE = (1 << 32) - 1


def count_merged(symbols: list[int], ranks: dict[int, int], first_merged: int) -> int:
    """Tokens that are left of ``symbols`` once every ranked pair is merged, lowest rank first.

    ``ranks`` has two adjacent symbols in one number; the merge of rank r makes the
    symbol ``first_merged + r``.
    """
    n = left_over = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = ranks.get
    heap = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        lowest = heapq.heappop(heap)
        rank, left = lowest >> 32, lowest & 0xFFFFFFFF
        right = after[left]
        if right >= n or rank_of(symbols[left] << 32 | symbols[right]) != rank:
            continue  # one of the two was merged with another neighbour before
        left_over -= 1
        symbols[left], symbols[right] = first_merged + rank, GONE
        after[left] = end = after[right]
        if end < n:
            before[end] = left
            if (rank := rank_of(symbols[left] << 32 | symbols[end])) is not None:
                heapq.heappush(heap, rank << 32 | left)
        if (start := before[left]) >= 0 and (rank := rank_of(symbols[start] << 32 | symbols[left])) is not None:
            heapq.heappush(heap, rank << 32 | start)
    return left_over


class Counter:
    """Counts the tokens of texts by the vocabulary of a JSON file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        word_end = spec["model"]["end_of_word_suffix"] or ""
        # A byte's symbol is its number; the same byte at a word's end is 256 more.
        symbols = {letter + end: b + more for end, more in (("", 0), (word_end, 256)) for b, letter in byte_letters().items()}
        self.ranks = {}
        for rank, (a, b) in enumerate(pairs):
            self.ranks[symbols[a] << 32 | symbols[b]] = rank
            symbols[a + b] = FIRST_MERGED + rank
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.words, self.pieces = Remembered(self._word), Remembered(self._piece)

    def _word(self, word: str) -> int:
        # Letter by letter, a capital sigma becomes the same small letter everywhere.
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return sum(map(self.pieces.__getitem__, PIECES.findall(plain)))

    def _piece(self, piece: str) -> int:
        symbols = list(piece.encode())
        symbols[-1] += 256
        return count_merged(symbols, self.ranks, FIRST_MERGED)

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "") if self.special else [text or ""]
        words = (map(self.words.__getitem__, WORDS.findall(block)) for part in parts for block in blocks(part))
        return len(parts) - 1 + sum(map(sum, words))


@lru_cache(maxsize=2)
def counter(content: str) -> Counter:
    """One counter per worker process and vocabulary."""
    return Counter(content)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in the column ``n_tokens``."""
    content = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(counter(content.value).count)

    return docs.withColumn(n_tokens, apply(docs[text]))
