"""Choosing documents that read like good ones, by importance resampling.

Two generative models, of target texts and of all texts, are counts of hashed words and word pairs. A
document's weight is the ratio of its likelihoods under both. With Gumbel noise added to the log weights,
the top k documents are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.hashing import hashed_words, mix, text_chunks
from solargrid.llm.ordering import with_position
from solargrid.llm.tables import read_documents, stage

BUCKETS = 1 << 16
# The target model is fitted on at most this many labelled documents.
TARGET_DOCUMENTS = 20_000


def _grams(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's hashed words and pairs of neighbouring words."""
    for _, data, bounds in text_chunks(column):
        words, of_row = hashed_words(data, bounds)
        single = (words % np.uint64(BUCKETS)).astype(np.int64)
        pairs = (mix(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BUCKETS)).astype(np.int64)
        for a, b in zip(of_row[:-1], of_row[1:]):
            yield np.concatenate([single[a:b], pairs[a : max(a, b - 1)]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the counts of this task's documents."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        targets = batch.column("target").to_pylist()
        for is_target, grams in zip(targets, _grams(batch.column("text"))):
            found = np.bincount(grams, minlength=BUCKETS) if len(grams) > BUCKETS else None
            for model in (0, 1) if is_target else (0,):
                if found is None:
                    np.add.at(counts[model], grams, 1)
                else:
                    counts[model] += found
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "raw", "target"]
    )


def log_ratios(documents: DataFrame, targets: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in ``targets(doc_id)`` over its share in all documents."""
    chosen = targets.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("_is", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", F.coalesce("_is", F.lit(False)).alias("target")).mapInArrow(
        _count, "bucket BIGINT, raw BIGINT, target BIGINT"
    )
    totals = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    shares = np.ones((2, BUCKETS))
    if totals.num_rows:
        at = totals["bucket"].to_numpy()
        shares[0, at] += totals["raw"].to_numpy()
        shares[1, at] += totals["target"].to_numpy()
    shares /= shares.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def resample(documents: DataFrame, targets: DataFrame, share: float) -> DataFrame:
    """Marks the ``share`` of ``documents(doc_id, text)`` drawn in proportion to their likeness to ``targets``.

    One row per document: ``doc_id``, ``log_weight``, ``sample_key`` (the weight with its noise, which
    depends on ``doc_id`` alone), ``rank`` by falling key, and ``kept``. Text without words, null
    included, has no weight and ranks last. Equal keys rank by ``doc_id``. Without targets the weights hardly differ and
    the sample is nearly uniform. Other columns are ignored.
    """
    ratios = log_ratios(documents, targets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios[grams].sum()) if len(grams) else None for grams in _grams(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    weighed = documents.select("doc_id", "text").mapInArrow(weigh, "doc_id BIGINT, log_weight DOUBLE")
    uniform = (F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keyed = stage(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "document-weights")
    wanted = round(keyed.count() * share)
    return with_position(keyed, [F.col("sample_key").desc(), "doc_id"], "rank").withColumn("kept", F.col("rank") < wanted)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus resampled towards its well-rated documents; as large a share stays as is rated well."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0]
    return resample(read_documents(spark, tables_dir), labels.where(good), 1.0 if share is None else share)
