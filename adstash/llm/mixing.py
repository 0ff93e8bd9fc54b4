"""Mixing sources to target weights by Poisson replication.

Each source gets a mean number of repetitions that brings its share of the output
to its target weight.  A document is then repeated as often as a Poisson
distribution with that mean says, inverted at a number hashed from the seed, the
document's id and its text.  The draw depends on nothing else, so a rerun after a
lost executor repeats the same documents, on any number of partitions.  Large means are
drawn as sums of smaller ones, so no distribution takes more than a few dozen numbers.

Counts are independent from document to document: no step needs a source's rows
together, however large the source is.  The copies are dealt out and ordered by a
hash that includes a row's place in the input, which shuffles the whole corpus and
spreads repeated rows and rows without an id like all others.

Null sources form one source of their own.  Rows equal in id and text get the same
count.  An empty table gives an empty table.  A source with a weight but no rows
cannot be filled and is left out when weights are scaled.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, exp, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adstash.llm.columns import unused_name

#: A table of repetition rates of at most this many sources is broadcast.  A row holds at most about a kilobyte.
BROADCAST_SOURCES = 100_000
#: A Poisson number of a larger mean is drawn as a sum of numbers with this mean and one with the rest.
PART = 32.0


def poisson_cdf(mean: float) -> list[float]:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to far in the upper tail."""
    p = [exp(-mean)]
    for k in range(1, ceil(mean + 12 * sqrt(mean) + 20)):
        p.append(p[-1] * mean / k)
    return list(accumulate(p))


def _cdf(mean: Column) -> Column:
    """``poisson_cdf`` of a column of means up to ``PART``."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20) - 1
    state = lambda p, cdf: F.struct(p.alias("p"), cdf.alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return state(p, F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), last), state(F.exp(-mean), F.array(F.exp(-mean))), step)["cdf"]


def _draw(cdf: Column, *key: Column) -> Column:
    """The number whose cumulative probability a hash of ``key`` falls on."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)
    return F.size(F.filter(cdf, lambda p: p <= uniform)).cast("long")


def repetition_rates(
    docs: DataFrame, source: str, weights: dict[str, float] | None, exponent: float, epochs: float
) -> DataFrame:
    """Per source: its mean number of repetitions as whole ``parts`` and the distribution of the rest."""
    sizes = docs.groupBy(docs[source].alias("source")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(exponent))
    else:
        named = [x for pair in weights.items() for x in map(F.lit, pair)]
        weight = F.coalesce(F.create_map(*named)[F.col("source")] if named else F.lit(0.0), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight.cast(DoubleType()))
    sums = sizes.agg(F.sum("n").alias("all_rows"), F.sum("weight").alias("all_weights"))
    rate = F.lit(float(epochs)) * F.col("all_rows") * F.col("weight") / F.col("all_weights") / F.col("n")
    return (
        sizes.crossJoin(F.broadcast(sums))
        .select("source", rate.alias("rate"))
        .where("rate > 0")
        .withColumn("parts", F.floor(F.col("rate") / PART))
        .select("source", "parts", _cdf(F.col("rate") - F.col("parts") * PART).alias("cdf"))
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    copy: str = "copy",
) -> DataFrame:
    """``docs`` repeated to the target weights of their sources, in random order.

    ``weights`` maps sources to relative weights; sources it does not name are left
    out.  Without it a source weighs its row count to the power ``exponent``: 1 keeps
    the shares, 0 makes all sources equal.  The output has about ``epochs`` times
    the rows of the input.  The column ``copy`` numbers a document's copies from 1.
    """
    rates = repetition_rates(docs, source, weights, exponent, epochs).persist()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    cdf, parts, key = (unused_name(docs, name) for name in ("cdf", "parts", "source_key"))
    times, place = unused_name(docs, "times"), unused_name(docs, "place")
    rates = rates.select(F.col("source").alias(key), F.col("parts").alias(parts), F.col("cdf").alias(cdf))
    others = [c for c in docs.columns if c.lower() != copy.lower()]
    # Rows with equal or no ids must not meet in one task, so a row's place takes part in the order.
    numbered = docs.withColumn(place, F.monotonically_increasing_id())
    drawn = numbered.join(rates, numbered[source].eqNullSafe(rates[key]))
    own = (drawn[id_col], drawn[text])
    part = F.array(*map(F.lit, poisson_cdf(PART)))
    whole = F.when(F.col(parts) > 0, F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(parts, F.lit(1))), F.lit(0).cast("long"),
        lambda acc, i: acc + _draw(part, F.lit(seed), *own, i))).otherwise(0)
    copies = (
        drawn.withColumn(times, _draw(F.col(cdf), F.lit(seed), *own) + whole)
        .where(F.col(times) > 0)
        .select(*others, place, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))).alias(copy))
    )
    order = F.xxhash64(F.lit(seed + 1), id_col, copy, place)
    return (
        copies.withColumn(place, order)
        .repartition(place)
        .sortWithinPartitions(place)
        .drop(place)
    )
