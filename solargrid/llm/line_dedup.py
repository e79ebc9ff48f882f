"""Removal of lines that many documents share: menus, licence texts, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.tables import WHITE_SPACE, read_documents, stage

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(text: Column) -> Column:
    """Each line without white space at its ends and with A-Z lower-cased."""
    return F.transform(_lines(F.translate(text, _UPPER, _LOWER)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _long_lines(documents: DataFrame, *columns: str) -> DataFrame:
    """One row per line that is long enough to count: its place and a 128-bit hash of its key."""
    exploded = documents.select(*columns, F.posexplode(_keys(F.col("text"))).alias("line", "key"))
    return exploded.where(F.length("key") >= MIN_LINE_CHARS).select(
        *columns, "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def drop_shared_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with lines found in many documents removed, ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without white space at its ends and with A-Z lower-cased. A key of at
    least 40 code points that at least 5 documents hold loses all its lines, except in the largest
    ``doc_id`` that holds it. The other lines stay in their order, joined by line breaks. Null or empty
    text is one empty line and comes out empty. Rows that repeat a ``doc_id`` count as one document.
    Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = stage(_long_lines(documents, "doc_id"), "long-lines")
    # A document that repeats a line counts once; pairs are combined before the shuffle.
    shared = (
        lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id"))
        .where(F.col("n") >= MIN_DOCUMENTS)
    )
    dropped = (
        lines.join(shared, ["h1", "h2"]).where("doc_id <> last_id")
        .groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    )
    numbered = F.transform(_lines(F.col("text")), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    kept = F.filter(numbered, lambda x: ~F.array_contains("_dropped", x["i"]))
    own = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    joined = documents.select(*own).join(dropped, "doc_id", "left")
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda x: x["line"]), "\n")
    )
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in own],
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of what is left."""
    cleaned = drop_shared_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
