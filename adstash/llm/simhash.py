"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set.  Documents whose fingerprints differ in few bits are linked, and
every group of linked documents gets its smallest id.

The self-join walks a binary trie of the distinct fingerprints as pairs of nodes:
each pair carries the bits by which its two prefixes differ, and is dropped once they
exceed the error budget.  The trie is dealt out by its upper levels.  Two fingerprints
within ``d`` bits agree in at least one of ``d + 1`` equal blocks, so each fingerprint
enters ``d + 1`` tries, each rotated to start with another block, and only nodes that
agree in that block are paired.  Subtries over ``SUBTRIE`` fingerprints are split into
parts that meet in pairs, so a task's memory does not grow with a crowded prefix.

From each subtrie come only links that hold its groups together, at most one per
fingerprint, never all close pairs.  Copies share one fingerprint and enter once.

Null and empty texts have the fingerprint zero and are linked like others.  Rows with a
null id have a fingerprint and join groups, but never name one.  Repeated rows fall in the
same group; a group's id is null if all its ids are.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstash.llm.components import component_roots, join_roots
from adstash.sources.workspace import checkpoint_root

BITS = 64
#: Most fingerprints of one part of a subtrie.
SUBTRIE = 1 << 14
#: Node pairs that are expanded at once, and shingles that are counted at once.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, n = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, n, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function from text to its fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return apply


def trie_join(values: np.ndarray, groups: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each of ``values`` the first position of those linked to it, directly or by others.

    ``groups`` are the bounds of runs that agree in their upper ``depth`` bits, each in
    ascending order.  Values of different groups are not compared.
    """
    roots = np.arange(len(values))
    levels = range(BITS - 1 - depth, -1, -1)
    ones = {bit: np.append(0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)) for bit in levels}
    lo, hi = groups[:-1], groups[1:]
    todo = [(BITS - 1 - depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > BLOCK:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, errors = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        close = np.bitwise_count(values[x] ^ values[y]) <= budget
        join_roots(roots, x[close], y[close])
        if bit < 0 or leaves.all():
            continue
        a, a_end, b, b_end, errors = pairs[:, ~leaves]
        a_mid, b_mid = (end - (ones[bit][end] - ones[bit][start]) for start, end in ((a, a_end), (b, b_end)))
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, a != b],
        ], axis=1)
        alive = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= budget)
        todo.append((bit - 1, below[:, alive]))
    return roots


def _linked(budget: int, depth: int):
    """Links within each subtrie of a partition, from rows sorted by subtrie and rotated value."""
    def links(table: pa.Table) -> pa.RecordBatch:
        value, original = (table[c].to_numpy() for c in ("rotated", "fingerprint"))
        new = np.zeros(len(value), bool)
        for name in ("trie", "prefix", "part", "other_part"):
            column = table[name].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(new), [len(value)]])
        roots = trie_join(value.view(np.uint64), bounds, depth, budget)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(original[linked]), pa.array(original[roots[linked]])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = lambda batch, row: [batch[c][row].as_py() for c in ("trie", "prefix", "part", "other_part")]
        for batch in batches:
            if not batch.num_rows:
                continue
            if sum(b.num_rows for b in held) >= SUBTRIE:
                last, start = key(held[-1], held[-1].num_rows - 1), 0
                end = batch.num_rows
                while start < end:  # rows of the subtrie that the held rows end with come first
                    middle = (start + end) // 2
                    start, end = (middle + 1, end) if key(batch, middle) == last else (start, middle)
                held.append(batch.slice(0, start))
                if start == batch.num_rows:
                    continue
                yield links(pa.Table.from_batches(held))
                held, batch = [], batch.slice(start)
            held.append(batch)
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def close_fingerprints(distinct: DataFrame, budget: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of the one column at most ``budget`` bits apart."""
    blocks = budget + 1
    depth = BITS // blocks
    value = F.col("fingerprint")

    def rotated(k: int) -> Column:
        by = k * depth
        return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value

    tries = distinct.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(k).alias("trie"), rotated(k).alias("rotated")) for k in range(blocks)))).alias("t"),
    ).select("fingerprint", "t.*").withColumn("prefix", F.shiftrightunsigned("rotated", BITS - depth))
    crowded = (
        tries.groupBy("trie", "prefix")
        .agg(F.ceil(F.count(F.lit(1)) / SUBTRIE).alias("parts"))
        .where("parts > 1")
        .checkpoint()
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    meets = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: p != F.col("own"))
    pairs = F.transform(
        meets, lambda p: F.struct(F.least(p, "own").alias("part"), F.greatest(p, "own").alias("other_part"))
    )
    alone = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("other_part")))
    dealt = (
        tries.join(crowded, ["trie", "prefix"], "left")
        .withColumn("own", own)
        .withColumn("task", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(alone)))
        .select("trie", "prefix", "task.*", "rotated", "fingerprint")
    )
    subtrie = ["trie", "prefix", "part", "other_part"]
    # Within a subtrie the upper bits agree, so signed order is the order of the trie.
    return dealt.repartition(*subtrie).sortWithinPartitions(*subtrie, "rotated").mapInArrow(
        _linked(budget, depth), "a long, b long"
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Per row of ``docs``: its id, its ``fingerprint`` in hexadecimal and its group's ``component_id``."""
    checkpoint_root(docs.sparkSession)
    marked = docs.select(
        docs[id_col].alias("id"), fingerprints(shingle)(docs[text]).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = component_roots(close_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id")).checkpoint()
    groups = rooted.join(named, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
