"""Language identification with string kernels.

Two texts are alike by the byte n-grams of several lengths that both contain: the blended-spectrum
presence kernel, scaled to 1 for equal sets. The kernel against a few landmark texts stands for the whole
kernel matrix (Nyström), and a ridge regression per language, one against the rest, is fitted on it. As the
kernel is a product of presence vectors, landmarks and regression fold into one weight matrix, and whole
batches of documents are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solargrid.llm.hashing import text_chunks
from solargrid.llm.tables import read_documents

GRAM_LENGTHS = (2, 3, 4)
GRAM_BITS = 14
FEATURES = len(GRAM_LENGTHS) << GRAM_BITS
# The model is fitted on at most this many documents of each language.
DOCUMENTS_PER_LANGUAGE = 200
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 1e-2
UNDETERMINED = "und"
_BATCH = 128
_LETTER = r"\pL"


def _fold_table() -> np.ndarray:
    """A-Z to a-z, everything else of ASCII to a space; bytes of other letters stay."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


_FOLD = _fold_table()


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """0/1 matrices, a row per text, of the hashed n-grams it holds; whole texts, ``_BATCH`` rows at most."""
    for _, data, bounds in text_chunks(column):
        folded = _FOLD[data]
        grams, code = [], folded
        for n in range(2, max(GRAM_LENGTHS) + 1):
            code = code[:-1] * np.uint32(0x01000193) + folded[n - 1 :] if len(code) else code
            if n in GRAM_LENGTHS:
                slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
                grams.append((n, slot + np.uint32(len(grams) << GRAM_BITS)))
        for first in range(0, len(bounds) - 1, _BATCH):
            rows = min(_BATCH, len(bounds) - 1 - first)
            found = np.zeros((rows, FEATURES), np.uint8)
            for row in range(rows):
                start, end = bounds[first + row], bounds[first + row + 1]
                for n, slots in grams:
                    found[row, slots[start : max(start, end - n + 1)]] = 1
            yield found


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and the folded weights, one column per language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The best language of each text and its score, from 0 to 1."""
        best, scores = [], []
        for found in presence(column):
            size = np.maximum(found.sum(1, dtype=np.int64), 1)
            values = found.astype(np.float32) @ self.weights / np.sqrt(size)[:, None]
            best.append(values.argmax(1))
            scores.append(np.clip((values.max(1) + 1) / 2, 0, 1))
        if not best:
            return pa.array([], pa.string()), pa.array([], pa.float64())
        letters = pc.match_substring_regex(column.fill_null(""), _LETTER)
        names = pa.array(self.languages).take(pa.array(np.concatenate(best)))
        return (
            pc.if_else(letters, names, pa.scalar(UNDETERMINED)),
            pc.if_else(letters, pa.array(np.concatenate(scores).astype(float)), pa.scalar(0.0)),
        )


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [row.tobytes() for found in presence(batch.column("text")) for row in np.packbits(found, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.binary())], ["lang", "bits"])


def fit(labelled: DataFrame) -> LanguageModel:
    """Learns from ``labelled(doc_id, text, lang)``; null ``lang`` or text is left out.

    At most ``DOCUMENTS_PER_LANGUAGE`` documents of a language are used, chosen by a hash of ``doc_id``;
    only their n-gram bits, 6 KB each, reach the driver. Without labelled rows there is no language to
    predict, and every text is undetermined.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang").withColumn("_at", F.row_number().over(order))
        .where(F.col("_at") <= DOCUMENTS_PER_LANGUAGE).select("doc_id").distinct()
    )
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "lang").mapInArrow(_features_of, "lang STRING, bits BINARY").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["bits"]))
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((FEATURES, 1), np.float32))
    languages = sorted({r["lang"] for r in rows})
    found = np.stack([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in rows]).astype(np.float32)
    found /= np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
    names = np.array([r["lang"] for r in rows])
    picked = np.concatenate([np.flatnonzero(names == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    landmarks = found[picked]
    kernel = (found @ landmarks.T).astype(float)
    wanted = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Languages count alike, however many documents each brought.
    share = 1 / np.array([(names == x).sum() for x in names])[:, None]
    normal = kernel.T @ (share * kernel) + RIDGE * kernel[picked] + 1e-6 * np.eye(len(picked))
    weights = np.linalg.solve(normal, kernel.T @ (share * wanted))
    return LanguageModel(languages, (landmarks.T @ weights).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added, replacing columns of these names.

    Only ``text`` decides. Null text, or text without a letter, is ``und`` with score 0; equal texts get
    equal answers, and ties go to the language first by name.
    """
    own = documents.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], [*batch.schema.names, "lang_pred", "score"])

    fields = [*own.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return own.mapInArrow(label, T.StructType(fields))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_documents(spark, tables_dir)
    model = fit(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
