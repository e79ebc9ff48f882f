"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents is reduced to one row
per digest, matched with the index by a sort-merge anti-join that leaves the index where it lies, and
what is new is appended to the index's buckets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.tables import WHITE_SPACE, read_documents, stage
from solargrid.session import new_run_dir


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of the text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


@dataclass(frozen=True)
class DigestIndex:
    """The digests kept so far, stored below ``path`` in ``buckets`` buckets."""

    spark: SparkSession
    path: str
    buckets: int
    table: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int = 64) -> DigestIndex:
        """The index at ``path``, made empty if there is none; ``buckets`` must stay the same."""
        table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} (digest STRING, keep_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, path, buckets, table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def files(self) -> DataFrame:
        """The same rows without their buckets."""
        return self.spark.read.schema("digest STRING, keep_id BIGINT, copies BIGINT").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Adds rows of new digests, bucketed and sorted like the table."""
        # One task per bucket: each append adds one file to a bucket.
        (
            rows.select("digest", "keep_id", "copies").repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.path).saveAsTable(self.table)
        )


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Matches ``documents(doc_id, text)`` with the index, appends new texts, and tells what stays.

    Texts are equal when they are the same without white space. A text the index holds already stays
    with the document that brought it; else, of equal texts, the document with the most code points
    stays, then the smallest ``doc_id``. Result, one row per document: ``doc_id``, ``keep_id``,
    ``group_size`` (documents of the batch that held the text when it was first seen), ``kept`` and
    ``text_sha256``. Null text counts as empty, and all empty texts are equal. Of rows that repeat a
    kept ``doc_id`` with its text, all count as kept. Other columns are ignored.
    """
    batch = stage(
        documents.select(
            "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), text_digest(F.col("text")).alias("digest")
        ),
        "text-digests",
    )
    # Numbers only: the aggregate needs no sort and combines hot texts before the shuffle.
    longest = batch.groupBy("digest").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("copies"))
    chosen = (
        batch.groupBy("digest", "n_chars").agg(F.min("doc_id").alias("keep_id"))
        .join(longest, ["digest", "n_chars"])
    )
    index.append(stage(chosen.join(index.rows().select("digest"), "digest", "left_anti"), "new-digests"))
    # Read as plain files: both sides are then dealt out anew, and a text that very many documents
    # share can be split over several tasks, which a bucketed side would prevent.
    known = index.files().withColumnsRenamed({"copies": "group_size"})
    return batch.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with the document that stays for its text, from a new index."""
    index = DigestIndex.open(spark, new_run_dir(spark, "digest-index"))
    return deduplicate(read_documents(spark, tables_dir), index)
