"""Whitening of embeddings with distributed block matrices.

Vectors are read as whole numbers, each entry being ``floor(256 * entry)``, and every distinct
vector counts once.  Centred distinct vectors are stacked to blocks of a ``BlockMatrix``:

* The matrix, transposed, times itself gives the scatter of the dimensions.  Only this square
  of the vectors' width reaches the driver, which takes its eigenvectors.
* The matrix times the whitening matrix gives every vector's components.  For this product the
  blocks are laid out as a square grid, beside a whitening matrix repeated along the diagonal,
  since a grid is dealt evenly to the tasks and one tall column of blocks is not.

Blocks have a fixed number of rows, so no task holds more than a few of them at any size.

Rows whose vector is null or holds null or non-finite entries are left out.  A shorter vector
is read as if zeros followed.  Equal vectors and repeated rows get equal results, also rows
with a null id.  Directions in which the vectors do not vary have no component, so a table of
one distinct vector, like an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstash.sources.workspace import Scratch

STEPS = 256
BLOCK_ROWS = 1024
#: Blocks that one task multiplies with each other when it adds up the scatter.
BLOCKS_PER_TASK = 32


class Fit(NamedTuple):
    """What the distinct vectors add up to."""

    n: int
    sums: list[int]

    def centred(self, packed: bytes) -> DenseMatrix:
        """A whole block of vectors less their mean; rows that it lacks are zero."""
        x = np.frombuffer(packed, np.int64).reshape(-1, len(self.sums))
        block = np.zeros((BLOCK_ROWS, x.shape[1]))
        block[: len(x)] = x - np.array(self.sums, float) / self.n
        return DenseMatrix(*block.shape, block.ravel(order="F"))

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Per row the exact sum of ``(n * entry - sum)**2``, in whole numbers."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if x.shape[1] * largest**2 < 2**63 else object
        apart = self.n * x.astype(kind) - np.array(self.sums, kind)
        return [Decimal(int(d)) for d in (apart**2).sum(axis=1)]


def whole_numbers(vector: Column) -> Column:
    """Each entry in steps of 1/256, rounded down."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS))


def _stacked(vectors: DataFrame, width: int) -> DataFrame:
    """``(number, vectors)``: the vectors packed to numbered blocks."""

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, held = TaskContext.get().partitionId(), 0, np.empty((0, width), np.int64)

        def block(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "place": pa.array([place], pa.int64()), "vectors": [rows.tobytes()]})

        for batch in batches:
            held = np.concatenate([held, batch.column(0).flatten().to_numpy().reshape(-1, width)])
            while len(held) >= BLOCK_ROWS:
                yield block(held[:BLOCK_ROWS])
                held, place = held[BLOCK_ROWS:], place + 1
        if len(held):
            yield block(held)

    blocks = Scratch(vectors.sparkSession).table(vectors.mapInArrow(stack, "part int, place long, vectors binary"), "vector-blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return blocks.join(F.broadcast(first), "part").select((F.col("first") + F.col("place")).alias("number"), "vectors")


def _scatter(blocks: DataFrame, fit: Fit, n_blocks: int) -> np.ndarray:
    """Sums of the products of each two centred dimensions."""
    width = len(fit.sums)
    tall = BlockMatrix(
        blocks.rdd.map(lambda b: ((b["number"], 0), fit.centred(b["vectors"]))), BLOCK_ROWS, width, n_blocks * BLOCK_ROWS, width
    )
    # Python's ``multiply`` has no argument for the number of parts that the long side is split into; the JVM's has.
    splits = -(-n_blocks // BLOCKS_PER_TASK)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return np.array(product.toLocalMatrix().toArray()).reshape(width, width)


def _projected(blocks: DataFrame, fit: Fit, n_blocks: int, whitening: np.ndarray) -> DataFrame:
    """``(number, components)``: each block times the whitening matrix, row after row."""
    spark, (width, k) = blocks.sparkSession, whitening.shape
    side = int(np.ceil(np.sqrt(n_blocks)))
    grid = blocks.rdd.map(lambda b: (divmod(b["number"], side), fit.centred(b["vectors"])))
    matrix = DenseMatrix(width, k, whitening.ravel(order="F"))
    diagonal = spark.sparkContext.parallelize(range(side)).map(lambda i: ((i, i), matrix))
    product = BlockMatrix(grid, BLOCK_ROWS, width, side * BLOCK_ROWS, side * width).multiply(
        BlockMatrix(diagonal, width, k, side * width, side * k)
    )
    packed = product.blocks.map(lambda b: (b[0][0] * side + b[0][1], bytearray(b[1].toArray().tobytes())))
    return spark.createDataFrame(packed, "number long, components binary")


def _unpacked(blocks: DataFrame, fit: Fit, k: int) -> DataFrame:
    """``(x, deviation, whitened)`` of every distinct vector."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, components in zip(batch["vectors"].to_pylist(), batch["components"].to_pylist()):
                x = np.frombuffer(packed, np.int64).reshape(-1, len(fit.sums))
                z = np.frombuffer(components).reshape(-1, k)[: len(x)]
                yield pa.RecordBatch.from_pydict({
                    "x": pa.array(list(x), pa.list_(pa.int64())),
                    "deviation": pa.array(fit.deviations(x), pa.decimal128(38, 0)),
                    "whitened": pa.array(list(z), pa.list_(pa.float64())),
                })

    return blocks.mapInArrow(unpack, "x array<long>, deviation decimal(38,0), whitened array<double>")


def whiten(rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: the whitened value, and how good the whitening is.

    ``n`` counts the distinct vectors.  ``deviation`` is a vector's exact squared distance from
    their mean, times ``n**2``.  ``explained`` is the component's share of the variance.
    ``identity_error`` is the largest entry by which the covariance of the whitened distinct
    vectors differs from the identity.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark)
    usable = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    kept = rows.where(usable).select(F.col(id_col).alias("id"), whole_numbers(F.col(vector)).alias("x"))
    width = kept.agg(F.max(F.size("x"))).first()[0] or 0
    kept = kept.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    distinct = scratch.table(kept.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(19,0)")).alias("total")
    ).orderBy("at").collect()
    result = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    result = result.replace("id long", f"id {rows.schema[id_col].dataType.simpleString()}", 1)
    if not sums:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    fit = Fit(sums[0]["n"], [int(s["total"]) for s in sums])
    blocks = scratch.table(_stacked(distinct, width), "numbered-blocks")
    n_blocks = blocks.count()

    covariance = _scatter(blocks, fit, n_blocks) / fit.n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [i for i in np.argsort(-values)[:components] if values[i] > values.max() * width * np.finfo(float).eps]
    if not order:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    k, explained = len(order), [float(values[i] / np.trace(covariance)) for i in order]

    products = _projected(blocks, fit, n_blocks, vectors[:, order] / np.sqrt(values[order]))
    fitted = scratch.table(_unpacked(blocks.join(products, "number"), fit, k), "whitened-vectors")
    z = [F.col("whitened")[i] for i in range(k)]
    errors = [F.abs(F.covar_pop(z[i], z[j]) - float(i == j)) for i in range(k) for j in range(i, k)]
    error = fitted.agg(F.array_max(F.array(*errors))).first()[0]
    return (
        kept.join(fitted, "x")
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("at") + 1).alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.array(*map(F.lit, explained))[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
