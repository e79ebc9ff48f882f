"""Stages of the corpus pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_in_a_language_without_labels_are_dropped(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{data}/documents.parquet").where("n_chars >= 60 AND lang IS NOT NULL")
    unlabelled = documents.withColumn("lang", F.when(F.col("lang") != "en", F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, data).select("doc_id").distinct()
    share = documents.join(kept.withColumn("kept", F.lit(1)), "doc_id", "left").groupBy((F.col("lang") == "en").alias("left_out"))
    shares = {r.left_out: r.share for r in share.agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[True] < 0.05 and shares[False] > 0.97
