"""Whitening of embeddings: uncorrelated components of equal variance, largest first.

The scatter matrix of the centred rows is the product of a distributed block matrix with its transpose. Its
eigenvectors, found on the driver from one small square matrix, make the whitening matrix, and a second block
multiplication projects the rows.

Vectors hold whole numbers, so that equal vectors are exactly equal and sums are exact. Rows are centred at the
mean rounded to whole numbers, which keeps their entries small and the products exact; what the rounding leaves
is taken out of the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.tables import stage

COMPONENTS = 16
BLOCK_ROWS = 1024
# Blocks of both factors that meet in one task of a multiplication.
BLOCKS_A_TASK = 16
# monotonically_increasing_id() holds the partition above bit 33 and the row number below it.
_ROW_BITS = 33
RESULT_DDL = (
    "row_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
)


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``n`` distinct vectors with ``sums`` per dimension, and the components.

    ``axes`` has one column per component: the unit eigenvector over the root of its variance. ``explained``
    is each component's share of the whole variance.
    """

    n: int
    sums: list[int]
    centre: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` stored, with ``index`` from 0 without gaps."""
    stored = stage(df.withColumn("_row", F.monotonically_increasing_id()), "distinct-vectors")
    stored = stored.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    sizes = sorted((r["_part"], r["count"]) for r in stored.groupBy("_part").count().collect())
    before = np.concatenate([[0], np.cumsum([count for _, count in sizes])]).tolist()
    starts = stored.sparkSession.createDataFrame([(part, at) for (part, _), at in zip(sizes, before)], "_part BIGINT, _start BIGINT")
    # One row per partition of the stored table.
    placed = stored.join(F.broadcast(starts), "_part")
    row = F.col("_row") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return placed.select(*df.columns, (F.col("_start") + row).alias("index"))


def _multiply(a: BlockMatrix, b: BlockMatrix, parts: int) -> BlockMatrix:
    """``a`` times ``b``, with the sum over their common dimension dealt out to ``parts`` tasks.

    The Python method has no such parameter, and without it all blocks of a tall matrix would meet in one task.
    """
    product = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock)


def _blocks(vectors: DataFrame, centre: np.ndarray, n: int) -> BlockMatrix:
    """``vectors(index, x)`` less ``centre`` as a block matrix."""
    centred = F.zip_with("x", F.lit([float(m) for m in centre]), lambda x, m: x - m)
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(rows, n, len(centre)).toBlockMatrix(BLOCK_ROWS, len(centre))


def _fit(blocks: BlockMatrix, n: int, sums: list[int], centre: np.ndarray, components: int) -> Whitening:
    tasks = -(-n // (BLOCK_ROWS * BLOCKS_A_TASK))
    scatter = _multiply(blocks.transpose(), blocks, tasks).toLocalMatrix().toArray()
    rest = np.array([(s - n * int(m)) / n for s, m in zip(sums, centre)])
    covariance = scatter / n - np.outer(rest, rest)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, vectors, total = variances[order], vectors[:, order], float(np.trace(covariance))
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    # What rounding leaves where nothing varies is no variance.
    varies = variances > max(total, 0.0) * 1e-12
    axes = np.where(varies, vectors / np.sqrt(np.where(varies, variances, 1.0)), np.nan)
    return Whitening(n, sums, centre, axes, np.where(varies, variances, 0.0) / total if total > 0 else np.full(len(order), np.nan))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``vectors(row_id, x)``, where ``x`` is an array of whole numbers.

    Mean and covariance are those of the distinct vectors, each counted once. One row per input row and
    component, the first ``components`` or as many as ``x`` has entries: ``row_id``, ``component`` from 1 by
    falling variance, ``n`` (distinct vectors), ``deviation`` (squared distance of n * x from the sums, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of all ``whitened`` values is from the identity matrix at most). Components without variance
    have a null ``whitened``, and all ``explained`` are null if nothing varies. Repeated rows give repeated
    results; rows without ``x`` are left out; other columns are ignored. An empty table gives no rows. Vectors
    must have equal lengths, and ``deviation`` must fit into 64 bits, or the job fails.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("x").isNotNull()).select(
        "row_id", F.col("x").cast("array<bigint>").alias("x"), F.sha2(F.array_join("x", ","), 256).alias("digest")
    )
    distinct = _numbered(rows.select("digest", "x").distinct())
    first = distinct.select(F.size("x").alias("size")).first()
    if first is None or not first["size"]:
        return spark.createDataFrame([], RESULT_DDL)
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(first["size"])]).first()
    centre = np.array([round(s / n) for s in sums])
    # Both products read the blocks several times; a lost executor's are built again from the stored vectors.
    blocks = _blocks(distinct, centre, n).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = _fit(blocks, n, sums, centre, components)

    used = np.nan_to_num(fitted.axes)
    one_block = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*used.shape, used.ravel(order="F").tolist()))], 1)
    projected = _multiply(blocks, BlockMatrix(one_block, *used.shape), 1).toIndexedRowMatrix()
    rest = np.array([(s - n * int(m)) / n for s, m in zip(sums, centre)]) @ used
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    whitened = F.zip_with(vector_to_array("vector"), F.lit(rest.tolist()), lambda v, r: v - r)
    found = stage(found.select("index", whitened.alias("whitened")), "whitened-vectors")
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)

    deviation = F.aggregate(
        F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: x * F.lit(n) - s), F.lit(0).cast("bigint"), lambda total, d: total + d * d
    )
    of_vector = distinct.select("digest", "index", deviation.alias("deviation")).join(found, "index").drop("index")
    varies = ~np.isnan(fitted.axes[0])
    per_component = F.arrays_zip(
        F.transform(F.sequence(F.lit(1), F.lit(len(varies))), lambda i: i.cast("int")).alias("component"),
        F.zip_with("whitened", F.lit(varies.tolist()), lambda v, is_known: F.when(is_known, v)).alias("whitened"),
        F.transform(F.lit(fitted.explained.tolist()), lambda v: F.nanvl(v, F.lit(None))).alias("explained"),
    )
    return rows.select("row_id", "digest").join(of_vector, "digest").select(
        "row_id", "deviation", F.inline(per_component).alias("component", "whitened", "explained")
    ).select(
        "row_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(_identity_error(found, varies)).alias("identity_error"),
    )


def _identity_error(found: DataFrame, varies: np.ndarray) -> float:
    """The largest entry of the covariance of ``found.whitened`` less the identity, among components that vary."""
    if not varies.any():
        return 0.0
    rows = MLUtils.convertVectorColumnsFromML(found.select("index", array_to_vector("whitened").alias("vector")), "vector")
    matrix = IndexedRowMatrix(rows)
    covariance = matrix.computeGramianMatrix().toArray()[np.ix_(varies, varies)] / found.count()
    return float(np.abs(covariance - np.eye(int(varies.sum()))).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus' embeddings in steps of 1/64, whitened to 16 components.

    Rows whose vector is null or holds null or non-finite entries are left out.
    """
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    usable = vectors.where(F.forall("embedding", finite)).select(F.col("vec_id").alias("row_id"), steps.alias("x"))
    return whiten(usable).withColumnRenamed("row_id", "vec_id")
