"""Ranked search for the documents that best match each item of a query set.

A term weighs more the fewer documents hold it, and its impact on a document grows with its
occurrences and shrinks with the document's length.  A document's score for an item sums weight
times impact over the item's terms.

Not every document is scored for every item.  Each task folds the impacts of a block of
documents into sketches: a term falls on one of ``SKETCH`` places by its hash, and each place
keeps the largest impact that fell there.  One matrix product looks up all items in all sketches
and gives an upper bound for each score.  Then, item by item, documents are scored exactly in
falling order of their bounds, until no bound reaches the worst of the best documents found so
far.  So the result is that of scoring everything.  Terms that no item holds are left out of the
sketches, as they cannot add to a score.

Items are looked up in blocks of bounded size, each by two passes over the documents: one
counts documents and terms, one ranks.  A task reports at most ``most`` documents an item.

Null texts have no terms.  Documents without a common term are not listed, so an empty table,
or one without terms, gives no rows.  Equal scores are ordered by id, with null ids last.
Repeated documents are ranked one by one, and every row of ``items`` counts as an item.
"""

from __future__ import annotations

import re
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from adstash.sources.workspace import Scratch

#: Letters and digits of ASCII, and every other character beyond it.
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SKETCH = 8192
#: Documents whose sketches are held at a time.
BLOCK_DOCUMENTS = 512
#: About so many items are looked up together.
BLOCK_ITEMS = 1000


def terms_of(text: str | None) -> list[str]:
    """The terms in their order, with A to Z in lower case."""
    return TERM.findall(text.encode().lower().decode()) if text else []


def impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count in a document of a relative length (100 is the mean)."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


class Corpus(NamedTuple):
    """Documents with terms, their terms, and the documents that hold each term of the items."""

    documents: int
    terms: int
    holding: dict[str, int]

    def weight(self, term: str) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length(self, n_terms: int) -> int:
        return 25 + 75 * n_terms * self.documents // self.terms


class Item(NamedTuple):
    """A row of the query set: its number and the total weight of each of its terms."""

    number: int
    weights: dict[str, int]

    def score(self, impacts: dict[str, int]) -> int:
        return sum(self.weights[t] * impacts[t] for t in self.weights.keys() & impacts.keys())


def count_terms(docs: DataFrame, wanted: set[str]) -> Corpus:
    """Counts over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms_of(text.as_py())
                documents, terms = documents + bool(found), terms + len(found)
                holding.update(shared.value.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *holding], pa.string()),
            "documents": pa.array([documents, *holding.values()], pa.int64()),
            "terms": pa.array([terms, *(0 for _ in holding)], pa.int64()),
        })

    counted = docs.select("text").mapInArrow(count, "term string, documents long, terms long")
    rows = counted.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()
    sums = {term: (documents, terms) for term, documents, terms in rows}
    documents, terms = sums.pop(None, (0, 0))
    return Corpus(documents, terms, {term: n for term, (n, _) in sums.items()})


class Ranking:
    """The best documents seen so far for each item."""

    def __init__(self, items: list[Item], corpus: Corpus, most: int):
        self.items, self.corpus, self.most = items, corpus, most
        self.places = {t: xxhash.xxh64_intdigest(t) % SKETCH for item in items for t in item.weights}
        self.lookup = np.zeros((SKETCH, len(items)))
        for column, item in enumerate(items):
            for term, weight in item.weights.items():
                self.lookup[self.places[term], column] += weight
        #: Per item ``(-score, whether the id is null, id)`` in rising order.
        self.best: list[list[tuple]] = [[] for _ in items]

    def impacts(self, text: str | None) -> dict[str, int]:
        """The impact of each term that some item holds."""
        found = terms_of(text)
        tf = Counter(t for t in found if t in self.places)
        length = self.corpus.length(len(found)) if tf else 0
        return {t: impact(n, length) for t, n in tf.items()}

    def add(self, ids: list, texts: list[str | None]) -> None:
        """Take a block of documents into account."""
        impacts = [self.impacts(text) for text in texts]
        sketches = np.zeros((len(texts), SKETCH))
        at = [row * SKETCH + self.places[t] for row, found in enumerate(impacts) for t in found]
        np.maximum.at(sketches.ravel(), np.array(at, np.int64), np.array([i for found in impacts for i in found.values()], float))
        bounds = np.ceil(sketches @ self.lookup * (1 + 2.0**-40))  # rounding must not lower a bound
        for item, best, bound in zip(self.items, self.best, bounds.T):
            least = -best[-1][0] if len(best) == self.most else 1
            hopeful = np.flatnonzero(bound >= least)
            for row in hopeful[np.argsort(-bound[hopeful])]:
                if len(best) == self.most and bound[row] < -best[-1][0]:
                    break
                score = item.score(impacts[row])
                if score > 0:
                    insort(best, (-score, ids[row] is None, ids[row]))
                    del best[self.most :]


def _best_of_each_task(docs: DataFrame, items: list[Item], corpus: Corpus, most: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, corpus))
    id_type = docs.schema["id"].dataType.simpleString()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, kind = Ranking(*shared.value, most), None
        for batch in batches:
            kind = batch.schema.field("id").type
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                block = batch.slice(start, BLOCK_DOCUMENTS)
                ranking.add(block["id"].to_pylist(), block["text"].to_pylist())
        found = [(item.number, id_, -score) for item, best in zip(ranking.items, ranking.best) for score, _, id_ in best]
        if found:
            numbers, ids, scores = zip(*found)
            yield pa.RecordBatch.from_pydict({"item": pa.array(numbers, pa.int64()), "id": pa.array(ids, kind), "score": pa.array(scores, pa.int64())})

    return docs.mapInArrow(rank, f"item long, id {id_type}, score long")


def _search(docs: DataFrame, rows: list[Row], most: int) -> DataFrame:
    counts = {row["number"]: Counter(terms_of(row["text"])) for row in rows}
    corpus = count_terms(docs, {t for terms in counts.values() for t in terms})
    items = [Item(number, {t: n * corpus.weight(t) for t, n in terms.items()}) for number, terms in counts.items()]
    return _best_of_each_task(docs, items, corpus, most)


def rank_documents(
    docs: DataFrame, items: DataFrame, most: int = 10,
    id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``most`` documents with the highest scores for each item: their rank from 1, id and score."""
    spark = docs.sparkSession
    numbered = Scratch(spark).table(
        items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).withColumn("number", F.monotonically_increasing_id()),
        "search-items",
    )
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    blocks = max(1, -(-numbered.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("number"), F.lit(blocks))
    found = reduce(DataFrame.union, (_search(docs, numbered.where(block == b).collect(), most) for b in range(blocks)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(numbered.select("number", "item_id"), best["item"] == F.col("number")).select(
        F.col("item_id").alias(item_id), "rank", F.col("id").alias(id_col), "score"
    )
