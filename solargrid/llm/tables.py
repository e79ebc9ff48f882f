"""Input tables and intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solargrid.session import new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# The six characters [\x20\x09-\x0D] that separate words and surround lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus below ``tables_dir``: one row per document."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Several later steps then read one stored copy: nothing is computed twice, values that depend on
    the partitioning stay the same, and a lost executor costs a re-read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
