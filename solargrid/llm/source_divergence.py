"""How the vocabulary of each source differs from that of the other sources in its language.

Terms are counted in packed form. A term of up to 8 bytes is one 64-bit number and one of up to 16 bytes two, so
a radix sort brings equal terms together and their runs are counted. Longer terms are sorted as bytes, in buckets
of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solargrid.functions.joins import BROADCAST_ROW_LIMIT
from solargrid.llm.hashing import text_chunks
from solargrid.llm.ragged import bounds_of, take_lists
from solargrid.llm.tables import read_documents, stage

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
_WORD_BYTES = 8


def _letters() -> np.ndarray:
    """Per byte the one that stands for it in a term, A-Z as a-z, and 0 for bytes outside of terms."""
    table = np.zeros(256, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def radix_order(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted by ``words[order]``, rows of equal words left as they are.

    Goes through the numbers 16 bits at a time, lowest first; NumPy sorts those by counting.
    """
    for shift in range(0, 8 * words.dtype.itemsize, 16):
        digits = (words >> words.dtype.type(shift)).astype(np.uint16)[order]
        if len(digits) and (digits != digits[0]).any():
            order = order[np.argsort(digits, kind="stable")]
    return order


def _packed(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, word: int) -> np.ndarray:
    """Bytes ``8 * word`` to ``8 * word + 7`` of each term as one number; missing ones are 0."""
    packed = np.zeros(len(starts), np.uint64)
    for k in range(word * _WORD_BYTES, (word + 1) * _WORD_BYTES):
        has = lengths > k
        packed[has] |= letters[starts[has] + k].astype(np.uint64) << np.uint64(8 * (_WORD_BYTES - 1 - k % _WORD_BYTES))
    return packed


def _runs(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, groups: np.ndarray, width: int) -> tuple:
    """Of terms of up to ``width`` bytes: one place of each term and group, how often it occurs, in how many rows."""
    order = radix_order(groups[rows].astype(np.uint32), np.arange(len(starts)))
    if width <= 2 * _WORD_BYTES:
        keys = [_packed(letters, starts, lengths, word) for word in range(-(-width // _WORD_BYTES))]
        for key in reversed(keys):
            order = radix_order(key, order)
    else:
        table = np.zeros((len(starts), width), np.uint8)
        inside = np.repeat(np.arange(len(starts)) * width - bounds_of(lengths)[:-1], lengths) + np.arange(int(lengths.sum()))
        table.ravel()[inside] = take_lists(letters, starts, lengths)
        keys = [table.view(f"S{width}").ravel()]
        order = order[np.argsort(keys[0][order], kind="stable")]
    rows = rows[order]
    changed = groups[rows[1:]] != groups[rows[:-1]]
    for key in keys:
        changed |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(np.concatenate([[True], changed]))
    new_row = np.concatenate([[True], changed | (rows[1:] != rows[:-1])])
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new_row.astype(np.int64), first)


def count_runs(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of the texts with these bytes: the terms, their group, and in it their occurrences and texts."""
    letters = _LETTERS[data]
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A term ends where the next byte is outside of terms or begins another text.
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    lengths = np.flatnonzero(last) + 1 - starts
    rows = np.searchsorted(bounds, starts, "right") - 1
    low, width = 0, _WORD_BYTES
    while low < lengths.max(initial=0):
        here = np.flatnonzero((lengths > low) & (lengths <= width))
        if len(here):
            first, counts, texts = _runs(letters, starts[here], lengths[here], rows[here], groups, width)
            chosen = here[first]
            spelled = take_lists(letters, starts[chosen], lengths[chosen])
            offsets = bounds_of(lengths[chosen]).astype(np.int32)
            terms = pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(spelled)])
            yield terms, groups[rows[chosen]], counts, texts
        low, width = width, 2 * width


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each term per ``lang`` and ``source``, and the texts that hold it, partly summed up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column("text")):
                part = batch.slice(first, len(bounds) - 1)
                langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                n_sources = max(len(sources.dictionary), 1)
                groups = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
                for terms, of_group, counts, texts in count_runs(data, bounds, groups):
                    columns = {
                        "lang": langs.dictionary.take(pa.array(of_group // n_sources)),
                        "source": sources.dictionary.take(pa.array(of_group % n_sources)),
                        "term": terms, "count": pa.array(counts), "texts": pa.array(texts),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(count, "lang STRING, source STRING, term STRING, count BIGINT, texts BIGINT")


def _chance(count, total, n_terms):
    """The smoothed share of a term in a group, in billionths, above 0. Decimals keep huge counts exact."""
    whole = (count + F.lit(2)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("bigint") + F.call_function("div", whole, (total + n_terms * F.lit(2)).cast("decimal(20,0)"))


def _pair_sums(chances: DataFrame) -> DataFrame:
    """For ``chances(lang, p)`` with a row per term and an entry per source: the divergence of every two entries.

    Result: ``lang``, ``place`` of the first entry, ``sums`` with one value per second entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            codes = coded.indices.to_numpy()
            for code, lang in enumerate(coded.dictionary.to_pylist()):
                lists = batch.column("p").filter(pa.array(codes == code))
                p = lists.flatten().to_numpy().reshape(len(lists), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for k in range(p.shape[1]):
                    apart = p - p[:, k : k + 1]
                    total[k] += (apart * apart // (p + p[:, k : k + 1])).sum(0)
        rows = [{"lang": lang, "place": k, "sums": row.tolist()} for lang, total in sums.items() for k, row in enumerate(total)]
        if rows:
            schema = pa.schema([("lang", pa.string()), ("place", pa.int32()), ("sums", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return chances.mapInArrow(add, "lang STRING, place INT, sums ARRAY<BIGINT>")


def divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one apart.

    Reads ``documents(lang, source, text)``; null counts as an empty string in all three. Terms are runs of
    ASCII letters, lower-cased, and other characters above ASCII. A language keeps the terms that at least
    ``min_documents`` of its texts hold. Each source's share of a term, p, is smoothed and in billionths; the
    divergence of two shares is (p - q)^2 / (p + q), rounded down. Result: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` from 1 by falling value, then item. Part ``pair`` has a row for each other
    source, with the divergence over all terms; part ``term`` has the ``top`` terms that the source uses more
    than its language does. Repeated rows count each; other columns are ignored; an empty table gives no rows.
    A language's sources are held together in one row per term, so they must be few enough for that.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(texts).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
    by_source = F.map_from_entries(F.collect_list(F.struct("source", "count")))
    kept = stage(
        counts.groupBy("lang", "term")
        .agg(F.sum("texts").alias("texts"), F.sum("count").alias("count"), by_source.alias("by_source"))
        .where(F.col("texts") >= min_documents),
        "kept-terms",
    )

    terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("count").alias("lang_total"))
    totals = kept.select("lang", F.explode("by_source").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    group = F.struct("source", F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    languages = groups.groupBy("lang").agg(F.sort_array(F.collect_list(group)).alias("groups")).join(terms, "lang", "left")
    languages = stage(languages, "sources-by-language")
    n_groups = languages.agg(F.sum(F.size("groups"))).first()[0] or 0
    # Nearly all terms may be of one language, so they are dealt out by language only if there is no other way.
    by_language = F.broadcast(languages) if n_groups <= BROADCAST_ROW_LIMIT else languages

    of_group = lambda g: _chance(F.coalesce(F.try_element_at("by_source", g["source"]), F.lit(0).cast("bigint")), g["total"], F.col("n_terms"))
    chances = kept.join(by_language, "lang").select(
        "lang", "term", "by_source", "groups", F.transform("groups", of_group).alias("p"),
        _chance(F.col("count"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )

    sums = _pair_sums(chances.select("lang", "p")).select("lang", "place", F.posexplode("sums").alias("other", "sum"))
    sums = sums.groupBy("lang", "place", "other").agg(F.sum("sum").alias("value"))
    sources = languages.select("lang", "groups", F.posexplode("groups").alias("place", "g"))
    pairs = sources.select("lang", "place", F.col("g.source").alias("source"), F.posexplode("groups").alias("other", "h"))
    pairs = pairs.where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("h.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )

    shares = chances.select("lang", "term", "by_source", "q", F.inline(F.arrays_zip(F.col("groups.source").alias("source"), F.col("p").alias("p"))))
    apart = F.col("p") - F.col("q")
    typical = shares.where((apart > 0) & (F.try_element_at("by_source", F.col("source")) > 0)).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", apart * apart, F.col("p") + F.col("q")).alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus' sources compared within each language."""
    return divergence(read_documents(spark, tables_dir))
