"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads bytes and writes a token once no further input can change it.  How
far it must look ahead follows from the merge list (:func:`sufficient_lookahead`), so
its memory is bounded by that distance, also inside a run of letters of any length.
The decoder turns token ids into text through an incremental UTF-8 state machine that
holds at most one unfinished character.

The vocabulary is a ``tokenizers`` JSON file of the byte-level kind.  Token ids are
stored as little-endian unsigned 32-bit numbers, the layout that training loaders map
into memory.  Results equal the library's, without added special tokens, truncation or
padding; the strings of special tokens in a text become those tokens.

A null text is encoded like an empty one, to no tokens; null tokens are decoded to an
empty text.  Bytes that are no valid UTF-8 become replacement characters, and ids that
the vocabulary lacks are skipped.  Other columns and repeated rows do not matter, input
columns named like an added column are replaced, and an empty table gives an empty table.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.llm.columns import unused_name
from adstash.llm.text import WHITE, Remembered, blocks, byte_letters

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: A word with the white space before it: pieces never reach beyond.
UNITS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
IDS_AT_ONCE = 1 << 16
#: Words whose tokens an encoder remembers.
WORDS = 500_000
#: Above every rank.
NEVER = 1 << 64


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that settle it, whatever comes later.

    More input can undo a merge only through a chain of merges, each of later rank than
    the one before, that carries a moved boundary to the left over the right part of
    every merge in the chain.  ``reach`` holds the longest way such a chain can have come
    when it arrives at a merge; merges are taken by rank, so what they build on is known.
    """
    made = {a + b: rank for rank, (a, b) in enumerate(merges)}
    if len(made) < len(merges):
        raise ValueError("two merges make the same token")
    reach: list[int] = []
    starting: dict[bytes, tuple[list[int], list[int]]] = {}  # by left part: ranks, and the longest reach up to each

    def inner(token: bytes, offset: int) -> int:
        """From a split inside ``token`` to its start, with the way up to that split."""
        best = 0
        while token in made:
            a, b = merges[made[token]]
            best = max(best, reach[made[token]] + offset + len(a), inner(a, offset))
            token, offset = b, offset + len(a)
        return best

    def beside(token: bytes, rank: int) -> int:
        """The longest way to the end of ``token``: a merge of one of its ends with what follows."""
        best = 0
        while True:
            ranks, longest = starting.get(token, ((), ()))
            if at := bisect_left(ranks, rank):
                best = max(best, longest[at - 1])
            if token not in made:
                return best
            rank = made[token]
            token = merges[rank][1]

    for rank, (a, b) in enumerate(merges):
        reach.append(max(len(b) + beside(b, rank), inner(b, 0)))
        ranks, longest = starting.setdefault(a, ([], []))
        ranks.append(rank)
        longest.append(max(reach[-1], longest[-1] if longest else 0))
    return max(reach, default=0) + max(map(len, made), default=1)


def _raw_bytes():
    """A function from a token as vocabulary files write it to its bytes."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    return lambda token: bytes(byte_of[c] for c in token)


class Encoder:
    """Texts to token ids by the vocabulary of a JSON file's content."""

    def __init__(self, content: str):
        spec, raw = json.loads(content), _raw_bytes()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = [(raw(a), raw(b)) for a, b in pairs]
        ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.first = [ids[bytes([b])] for b in range(256)]
        #: For two adjacent tokens, in one number each: the merge's rank above the new token.
        self.merged = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        #: The same for each two bytes, with ``NEVER`` for those that no merge joins.
        self.joined = [self.merged.get(a << 32 | b, NEVER) for a in self.first for b in self.first]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.length = {i: len(token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.splits = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = Remembered(self._word, WORDS)

    def merge(self, data: bytes) -> list[int]:
        """Tokens of ``data`` taken as a whole: the pair of lowest rank is merged until none is left."""
        tokens = [self.first[b] for b in data]
        merged, joined = self.merged.get, self.joined
        found = [joined[a << 8 | b] for a, b in zip(data, data[1:])]
        while found and (best := min(found)) != NEVER:
            at = found.index(best)
            tokens[at] = token = best & 0xFFFFFFFF
            del tokens[at + 1], found[at]
            if at:
                found[at - 1] = merged(tokens[at - 1] << 32 | token, NEVER)
            if at < len(found):
                found[at] = merged(token << 32 | tokens[at + 1], NEVER)
        return tokens

    def stream(self, parts: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in parts, each written as soon as it is settled."""
        held = b""
        for part in parts:
            held += part
            if len(held) >= 4 * self.lookahead:
                settled, end = 0, len(held) - self.lookahead
                for token in self.merge(held):
                    if settled + self.length[token] > end:
                        break
                    settled += self.length[token]
                    yield token
                held = held[settled:]
        yield from self.merge(held)

    def _word(self, word: str) -> bytes:
        """Packed tokens of a word; a piece is split no further, so words and pieces are remembered together."""
        pieces = PIECES.findall(word)
        if len(pieces) > 1:
            return b"".join(map(self.words.__getitem__, pieces))
        data = word.encode()
        step = 2 * self.lookahead
        parts = (data[i : i + step] for i in range(0, len(data), step))
        return array("I", self.stream(parts)).tobytes()

    def encode(self, text: str | None) -> bytes:
        out = []
        for part in self.splits.split(text or "") if self.splits else [text or ""]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += (b"".join(map(self.words.__getitem__, UNITS.findall(block))) for block in blocks(part))
        return b"".join(out)


class Decoder:
    """Token ids to text; holds the tokens' bytes only."""

    def __init__(self, content: str):
        spec, raw = json.loads(content), _raw_bytes()
        self.bytes_of = {i: raw(token) for token, i in spec["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, tokens: bytes | None) -> str:
        ids = np.frombuffer(tokens or b"", "<u4")
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out = [machine.decode(b"".join(map(self.bytes_of.get, ids[i : i + IDS_AT_ONCE].tolist(), repeat(b""))))
               for i in range(0, len(ids), IDS_AT_ONCE)]
        return "".join([*out, machine.decode(b"", final=True)])


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(content)


@lru_cache(maxsize=2)
def decoder(content: str) -> Decoder:
    """One decoder per worker process and vocabulary."""
    return Decoder(content)


def _shared(spark: SparkSession, vocabulary: str):
    """The file's content, read once here and sent to each executor once; it has the size of a vocabulary."""
    return spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each text as packed 32-bit numbers in the column ``tokens``."""
    content = _shared(docs.sparkSession, vocabulary)

    @F.pandas_udf("binary")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(content.value).encode)

    # Spark repeats a deterministic function for each column that uses it; this one is to run once a row.
    return docs.withColumn(tokens, apply.asNondeterministic()(docs[text]))


def decode(docs: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``docs`` with the text of each row of packed token ids in the column ``text``."""
    content = _shared(docs.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def apply(packed: pd.Series) -> pd.Series:
        return packed.map(decoder(content.value).decode)

    return docs.withColumn(text, apply(docs[tokens]))


def encode_and_decode(
    docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens", decoded: str = "decoded"
) -> DataFrame:
    """``docs`` with the packed token ids of each text and the text read back from them.

    Both come from one pass, so a task needs one Python worker instead of one for each step.
    """
    content = _shared(docs.sparkSession, vocabulary)

    @F.pandas_udf("tokens binary, decoded string")
    def apply(texts: pd.Series) -> pd.DataFrame:
        packed = texts.map(encoder(content.value).encode)
        return pd.DataFrame({"tokens": packed, "decoded": packed.map(decoder(content.value).decode)})

    both = unused_name(docs, "both")
    return (
        docs.withColumn(both, apply.asNondeterministic()(docs[text]))
        .withColumns({tokens: F.col(both)["tokens"], decoded: F.col(both)["decoded"]})
        .drop(both)
    )
