"""Near-duplicate vectors by product quantisation.

Vectors of one label whose cosine reaches a threshold are linked.  The search goes through
an inverted index:

* A coarse quantiser assigns every vector to the list of its nearest centre, and a product
  quantiser stores what is left of it as one code per subspace.  Both are fitted on a
  bounded sample; every vector is indexed.
* A vector searches its own list and all lists whose centres are hardly farther away
  (``PROBE_DEVIATIONS`` says how far: a neighbour at the threshold lies in a random direction
  and rarely crosses more of the border between two lists).
* In a list, distances to all codes come from lookup tables.  A stored vector is dropped only
  if its distance exceeds the threshold by more than its own quantisation error, so this step
  loses nothing.  Those that remain are compared by exact cosine in double precision.

Equal vectors of a label are one entry with a number of copies, so a very common vector
costs one.  Lists are cut into parts that meet in pairs, so a task holds a bounded number of
vectors.  It reports a count and one link per vector, never all pairs.

Vectors that are null, zero or hold null or non-finite components link with nothing, and
neither do those with a null label.  A shorter vector is read as if zeros followed.  Rows
with a null id count as neighbours but name no group.  Repeated rows are linked to each
other.  An empty table gives an empty table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.llm.components import component_roots, join_roots
from adstash.sources.workspace import checkpoint_root

SUBSPACES = 8
CODES = 256
#: The quantisers are fitted on about so many vectors for each list, of which there is one per LIST_SIZE vectors.
SAMPLE_PER_LIST = 256
LIST_SIZE = 2048
LISTS = (4, 1024)
PROBE_DEVIATIONS = 4.0
#: Sampled vectors compared with all centres at a time while fitting.
FIT_ROWS = 8192
#: Most vectors of a task that are searched, and that search.
STORED_PART, SEARCHING_PART = 2048, 2048


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The position of each row's nearest centre, found for a bounded number of rows at a time."""
    half = (centres**2).sum(1) / 2
    blocks = (x[i : i + FIT_ROWS] @ centres.T for i in range(0, len(x), FIT_ROWS))
    return np.concatenate([np.argmax(near - half, axis=1) for near in blocks])


def k_means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` centres of the rows of ``x``."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = nearest_centres(x, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of length one, with zeros up to ``width``."""
    x = np.zeros((len(vectors), width))
    for row, vector in zip(x, vectors):
        row[: len(vector)] = vector
    x /= np.abs(x).max(1, keepdims=True)  # so that no square is out of range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Index(NamedTuple):
    """Fitted quantisers: centres of lists, and codewords by subspace."""

    width: int
    centres: np.ndarray
    words: np.ndarray
    margin: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, least_cosine: float) -> Index:
        centres = k_means(sample, lists)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        rest = sample - centres[nearest_centres(sample, centres)]
        words = np.stack([k_means(part, CODES) for part in np.split(rest, SUBSPACES, axis=1)])
        way = np.sqrt(max(0.0, 2 - 2 * least_cosine))
        return cls(sample.shape[1], centres, words, way * min(1.0, PROBE_DEVIATIONS / np.sqrt(sample.shape[1])))

    def homes_and_probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's list, and as a table of booleans the lists that it searches."""
        near = x @ self.centres.T
        home = np.argmax(near, axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.centres @ self.centres.T))
        return home, near.max(1, keepdims=True) - near <= self.margin * apart[home]

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One code per subspace for what each row differs from its centre, and the error that remains."""
        parts = np.split(x - self.centres[home], SUBSPACES, axis=1)
        codes = [np.argmax(p @ w.T - (w**2).sum(1) / 2, axis=1) for p, w in zip(parts, self.words)]
        error = sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(parts, self.words, codes))
        return np.stack(codes, axis=1), np.sqrt(error)

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """From each row of ``x`` to each coded vector of the list ``at``, by table lookup."""
        total = np.zeros((len(x), len(codes)))
        for part, words, code in zip(np.split(x - self.centres[at], SUBSPACES, axis=1), self.words, codes.T):
            table = (part**2).sum(1)[:, None] - 2 * part @ words.T + (words**2).sum(1)
            total += table[:, code]
        return np.sqrt(np.maximum(total, 0))


def _search(index: Index, least_cosine: float, at: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the stored and the searching vectors of one part of a list."""
    stored, searching = rows[rows["stored"]], rows[~rows["stored"]]
    if stored.empty or searching.empty:
        return pd.DataFrame({"node": [], "n": [], "root": []})
    y, x = (unit_rows(r["vector"], index.width) for r in (stored, searching))
    node_y, node_x = stored["node"].to_numpy(), searching["node"].to_numpy()
    home = np.full(len(y), at)
    codes, error = index.encode(y, home)
    way = np.sqrt(max(0.0, 2 - 2 * least_cosine))
    maybe = index.distances(x, at, codes) <= way + error + 1e-6
    maybe &= node_x[:, None] != node_y
    linked, some_x, some_y = np.zeros_like(maybe), maybe.any(1), maybe.any(0)
    linked[np.ix_(some_x, some_y)] = x[some_x] @ y[some_y].T >= least_cosine
    linked &= maybe
    # A pair is found from both ends, in two lists, unless one end does not search the other's list.
    home_x, _ = index.homes_and_probes(x)
    _, probes_y = index.homes_and_probes(y)
    one_sided = linked & ~(probes_y.T[home_x] | (home_x == at)[:, None])
    found_x = linked @ stored["copies"].to_numpy()
    found_y = searching["copies"].to_numpy() @ one_sided
    nodes, places = np.unique(np.concatenate([node_x, node_y]), return_inverse=True)
    roots = np.arange(len(nodes))
    a, b = np.nonzero(linked)
    join_roots(roots, places[a], places[len(node_x) + b])
    n = np.bincount(places, np.concatenate([found_x, found_y]), len(nodes)).astype(np.int64)
    hit = (n > 0) | (roots != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[hit], "n": n[hit], "root": nodes[roots[hit]]})


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Comparable vectors of each label once, with their number and smallest id."""
    usable = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    nonzero = F.exists("vector", lambda v: v != 0)
    return (
        rows.where(F.col("label").isNotNull() & usable & nonzero)
        .groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )


def _fitted(distinct: DataFrame, least_cosine: float) -> Index | None:
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return None
    lists = min(max(n // LIST_SIZE, LISTS[0]), LISTS[1])
    share = min(1.0, SAMPLE_PER_LIST * lists / n)
    chosen = F.pmod(F.xxhash64("label", "vector"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = distinct.where(chosen).select("vector").toPandas()["vector"]
    if sample.empty:
        sample = distinct.select("vector").limit(1).toPandas()["vector"]
    return Index.fit(unit_rows(sample, -(-width // SUBSPACES) * SUBSPACES), lists, least_cosine)


def _found_links(distinct: DataFrame, index: Index, least_cosine: float) -> DataFrame:
    """``(node, n, root)``: copies linked to a vector in a part of a list, and one vector it is joined to there."""
    shared = distinct.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("struct<home:int,probes:array<int>>")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        home, probes = shared.value.homes_and_probes(unit_rows(vectors, shared.value.width))
        return pd.DataFrame({"home": home.astype(np.int32), "probes": [np.flatnonzero(p).astype(np.int32) for p in probes]})

    entries = distinct.withColumn("place", placed("vector")).select("label", "vector", "copies", "node", "place.*").checkpoint()
    stored = entries.withColumn("list", F.col("home")).drop("home", "probes")
    searching = entries.withColumn("list", F.explode("probes")).drop("home", "probes")
    parts = lambda column, most: F.ceil(F.sum(F.when(column, 1).otherwise(0)) / most)
    both = stored.withColumn("stored", F.lit(True)).unionByName(searching.withColumn("stored", F.lit(False)))
    sizes = (
        both.groupBy("label", "list")
        .agg(parts(F.col("stored"), STORED_PART).alias("a"), parts(~F.col("stored"), SEARCHING_PART).alias("b"))
        .where("a > 0 and b > 0")
        .checkpoint()
    )
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = (
        both.join(sizes, ["label", "list"])
        .withColumn("part_a", F.explode(F.when(F.col("stored"), own(F.col("a"))).otherwise(every("a"))))
        .withColumn("part_b", F.explode(F.when(F.col("stored"), every("b")).otherwise(own(F.col("b")))))
    )

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _search(shared.value, least_cosine, int(key[0]), rows)

    return dealt.groupBy("list", "label", "part_a", "part_b").applyInPandas(search, "node long, n long, root long")


def link_vectors(
    rows: DataFrame, least_cosine: float, id_col: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per row its id, the number of rows linked to it, its group's smallest id and whether that is its own."""
    checkpoint_root(rows.sparkSession)
    rows = rows.select(rows[id_col].alias("id"), rows[vector].alias("vector"), rows[label].alias("label"))
    distinct = _distinct_vectors(rows)
    index = _fitted(distinct, least_cosine)
    if index is None:
        linked = rows.withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col("id"))
    else:
        found = _found_links(distinct, index, least_cosine).checkpoint()
        counts = found.groupBy("node").agg(F.sum("n").alias("n"))
        roots = component_roots(found.select("node", "root"))
        entries = (
            distinct.join(counts, "node", "left")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("n_links", F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
            .checkpoint()
        )
        groups = entries.groupBy("root").agg(F.min("least_id").alias("component_id")).checkpoint()
        entries = entries.join(groups, "root").select("label", "vector", "n_links", "component_id").checkpoint()
        linked = rows.join(entries, ["label", "vector"], "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    return linked.select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
