"""A training mix in which each source has its target share of words.

Every source's words, document after document, are packed into blocks of fixed length. The mix takes
as many blocks of a source as its target asks for: whole passes over the source, then part of one more.
In that part a pseudorandom permutation of the block indexes decides which blocks come first. Each taken
block lands in a random output shard, so a shard's counts by source are a multinomial draw, given the
sources' totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.ordering import with_position, with_running_totals
from solargrid.llm.tables import DOCUMENT_COLUMNS, read_documents, stage

WEIGHTS = (5.0, 2.0, 1.0)
SHARE_OF_WORDS = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 64
OUTPUT_SHARDS = 16
# A word with the white space before it, so that joined words give the text back.
_SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
# Enough for an even shuffle of up to some hundred million blocks.
_SHUFFLE_ROUNDS = 48


def source_targets(sizes: DataFrame, share: float = SHARE_OF_WORDS) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``: the words each source gives to the mix.

    Sources in code point order, null last, weigh 5, 2, 1, repeating, and share ``share`` times all words.
    No target exceeds twice its source's size; the excess goes to the others by weight.
    """
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("_rank") % len(WEIGHTS)).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("_weight")).withColumn(
        "_most", F.col("source_size") * MOST_REPEATS
    )
    # Sources are full in the order of most / weight. The level is the words per weight that those
    # not yet full get: that of the first source which stays below its most.
    filling = stage(
        with_running_totals(ranked, [F.col("_most") / F.col("_weight"), "source"], {"_full": "_most", "_gone": "_weight"}, "_at"),
        "source-targets",
    )
    total = filling.agg(F.sum("source_size").alias("words"), F.sum("_weight").alias("weight")).first()
    level = (F.lit((total.words or 0) * share) - F.col("_full")) / (F.lit(total.weight or 0.0) - F.col("_gone"))
    found = filling.where(level * F.col("_weight") <= F.col("_most")).agg(F.min_by(level, "_at").alias("level")).first()
    target = F.col("_most") if found.level is None else F.least(F.col("_most"), F.col("_weight") * F.lit(found.level))
    return filling.select("source", "source_size", target.cast("double").alias("target"))


def shuffled_place(index: Column, count: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count`` - 1, one for each ``key``, puts ``index``.

    Each round pairs the places up, as x and c - x modulo ``count``, and swaps a pair or not by a hash of it
    (a swap-or-not shuffle). So it permutes any count, and each row finds its place without the others.
    """

    def swap_or_not(x: Column, number: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, number), count) - x, count)
        return F.when(F.xxhash64(key, number, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def draw_blocks(sizes: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, share: float = SHARE_OF_WORDS) -> DataFrame:
    """The spans of words that the mix takes from ``sizes(doc_id, source, size)``, and where they go.

    One row per span and time taken: the input columns, ``source_size``, ``target``, ``first_word`` and
    ``n_words`` of the span within its document, ``shard``, ``slot`` (the block's place in its source's
    draw) and ``pass``. A document none of whose blocks are taken, or without words, has one row with ``n_words`` 0.
    Repeated rows count as documents of their own; ``size`` may not be null.
    """
    packed = stage(with_running_totals(sizes, [F.col("source").asc_nulls_last(), "doc_id"], {"_begin": "size"}, "_row"), "packed-documents")
    by_source = packed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_begin").alias("_origin"))
    by_source = stage(by_source, "source-sizes")
    targets = source_targets(by_source.select("source", "source_size"), share).withColumnRenamed("source", "_s")
    joined = by_source.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    # Short sources have shorter blocks, so that a part of a pass comes near its target as well.
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 100))).cast("long")
    plan = (
        joined.withColumn("_block", block)
        .withColumn("_blocks", F.ceil(F.col("source_size") / F.col("_block")))
        .withColumn("_passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("_part", F.round((F.col("target") - F.col("_passes") * F.col("source_size")) / F.col("_block")).cast("long"))
        .withColumnRenamed("source", "_s")
    )
    begin = F.col("_begin") - F.col("_origin")
    rows = packed.join(plan, packed["source"].eqNullSafe(F.col("_s"))).withColumn("_begin", begin)
    last = F.floor((F.col("_begin") + F.col("size") - 1) / F.col("_block"))
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_begin") / F.col("_block")), last))
    place = shuffled_place(F.col("_index"), F.greatest("_blocks", F.lit(1).cast("long")), F.col("source"))
    spans = rows.withColumn("_index", F.explode_outer(blocks)).withColumn("_place", place)
    # The places below _part are drawn once more.
    times = F.coalesce(F.col("_passes") + (F.col("_place") < F.col("_part")).cast("long"), F.lit(0))
    start = F.greatest(F.col("_begin"), F.col("_index") * F.col("_block"))
    end = F.least(F.col("_begin") + F.col("size"), (F.col("_index") + 1) * F.col("_block"))
    spans = spans.withColumns({"_times": times, "first_word": start - F.col("_begin"), "_n": end - start})
    taken = spans.withColumn("_pass", F.explode_outer(F.when(F.col("_times") > 0, F.sequence(F.lit(1), F.col("_times")))))
    slot = (F.col("_pass") - 1) * F.col("_blocks") + F.col("_place")
    return taken.select(
        *sizes.columns, F.col("_row").alias("row"), "source_size", "target", "first_word",
        F.when(F.col("_pass").isNull(), 0).otherwise(F.col("_n")).cast("long").alias("n_words"),
        F.pmod(F.xxhash64("source", slot), F.lit(shards)).cast("int").alias("shard"), slot.alias("slot"), F.col("_pass").alias("pass"),
    )


def word_counts(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words between white space; null text has none."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return documents.select("doc_id", "source", size.alias("size"))


def _joined_spans(spans: Column) -> Column:
    """Spans of a document, sorted by pass and first word, with those joined that follow one another in a pass."""
    end = lambda s: s["first_word"] + s["n_words"]
    follows = lambda a, b: F.coalesce((a["pass"] == b["pass"]) & (end(a) == b["first_word"]), F.lit(False))
    first = F.filter(spans, lambda s, i: ~follows(F.get(spans, i - 1), s))
    last = F.filter(spans, lambda s, i: ~follows(s, F.get(spans, i + 1)))
    return F.zip_with(first, last, lambda a, b: F.struct(a["first_word"].alias("first_word"), (end(b) - a["first_word"]).alias("n_words")))


def mix_documents(documents: DataFrame, block_words: int, share: float = SHARE_OF_WORDS) -> DataFrame:
    """The mix as documents: one row per unbroken passage taken, with it as ``text`` and its ``n_chars``.

    A pass over a whole source leaves its documents whole; only the part of a pass cuts them at blocks. A
    passage taken twice is there twice. White space after a document's last word is dropped. ``doc_id``
    must be unique.
    """
    spans = draw_blocks(stage(word_counts(documents), "word-counts"), block_words, share=share).where("n_words > 0")
    per_document = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("pass", "first_word", "n_words"))).alias("_taken")
    ).select("doc_id", _joined_spans(F.col("_taken")).alias("_spans"))
    words = documents.select(*DOCUMENT_COLUMNS).join(per_document, "doc_id").withColumn(
        "_words", F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0))
    )
    texts = F.transform(
        "_spans", lambda s: F.array_join(F.slice("_words", (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), "")
    )
    return words.withColumn("text", F.explode(texts)).withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    sizes = stage(word_counts(read_documents(spark, tables_dir)), "word-counts")
    return (
        draw_blocks(sizes).groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum("n_words").alias("taken")).drop("row")
    )
