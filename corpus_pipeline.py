"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the columns of the
``documents`` table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.language_id import UNDETERMINED, fit, identify
from solargrid.llm.line_dedup import drop_shared_lines
from solargrid.llm.ngram_join import near_duplicate_groups
from solargrid.llm.segment_sampling import encode_samples
from solargrid.llm.source_mix import mix_documents
from solargrid.llm.tables import DOCUMENT_COLUMNS, read_documents, stage

# A text that shares nothing with the labelled documents scores 0.5, as nothing speaks for or against any
# language; one in another language shares a little with them and scores up to about 0.6.
MIN_LANGUAGE_SCORE = 0.6
MIX_BLOCK_WORDS = 1024


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in no known language; fills ``lang`` with what was found."""
    found = identify(docs.select(*DOCUMENT_COLUMNS), fit(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    cleaned = drop_shared_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    groups = near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.select(*DOCUMENT_COLUMNS).join(first, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes text from each source up to its target share; long documents come in several spans."""
    return mix_documents(docs, MIX_BLOCK_WORDS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts every text into pieces in two different ways."""
    return encode_samples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored for the next."""
    docs = read_documents(spark, sf_dir)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
