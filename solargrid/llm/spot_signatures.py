"""Document fingerprints from spots: short chains of content words that follow very common words.

Common words (anchors) are spread evenly over running text, so the chains after them sample what a document
says. Lists, tables and texts in other languages have few anchors or none; where a stretch is out of reach of
the last anchor's chain, chains also start at words picked by their hash, so that signatures cover the whole
text. A fingerprint is the sorted set of its hashed chains. Two
fingerprints are compared by Jaccard similarity; sets whose lengths differ too much need no comparison, so a
search for near duplicates only looks at neighbouring length classes.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solargrid.llm.tables import read_documents

# Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have in is it not of on or that the this to was were which with "
    "aber als am auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sie sind und von war zu "
    "au aux avec ce ces dans de du elle en est et il la le les ne par pas pour que qui sont sur un une "
    "al como con del el esta la las lo los más no para pero por se son su una y"
).split()
CHAIN_WORDS = 3


def with_spot_signatures(documents: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the sorted set of hashed chains of column ``text``; null or text without words has none.

    A chain is a content word that follows an anchor, with up to two content words after it. The start of
    the text counts as an anchor, so any text with a content word has a signature. Chains also start at
    content words that no anchor's chain reaches, if their hash is not above those of the words beside them:
    about every third word, whatever stands elsewhere in the text.
    """
    anchor = lambda word: word.isin(ANCHORS)
    # Each step is a column of its own: inside the lambdas it is then looked up, not computed again.
    words = documents.withColumn("_words", F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    before = F.concat(F.array(F.lit(ANCHORS[0])), F.col("_words"))
    spots = F.zip_with("_words", before, lambda word, last: F.struct(word.alias("word"), anchor(last).alias("spot")))
    # The list of words before is one longer, which leaves a last entry without a word.
    content = words.withColumn("_content", F.filter(spots, lambda x: (x["word"] != "") & ~anchor(x["word"])))
    chain = lambda x, i: F.concat_ws(" ", x["word"], *[F.get("_content", i + k)["word"] for k in range(1, CHAIN_WORDS)])
    # Negative places are before the text, where get() finds nothing.
    reached = lambda i: reduce(or_, [F.coalesce(F.get("_content", i - k)["spot"], F.lit(False)) for k in range(1, CHAIN_WORDS)])
    # A word at either end of the text has one beside it only, and is compared with itself instead of the other.
    beside = lambda x, i, k: F.xxhash64(F.coalesce(F.get("_content", i + k)["word"], x["word"]))
    lowest = lambda x, i: F.xxhash64(x["word"]) <= F.least(beside(x, i, -1), beside(x, i, 1))
    starts = lambda x, i: x["spot"] | (~reached(i) & lowest(x, i))
    hashed = F.transform("_content", lambda x, i: F.when(starts(x, i), F.crc32(chain(x, i))))
    found = F.array_sort(F.array_distinct(F.array_compact(hashed)))
    return content.withColumn(name, F.coalesce(found, F.array().cast("array<bigint>"))).drop("_words", "_content")


def fingerprint(signatures: Column) -> Column:
    """Signatures as one string, eight hex digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def with_jaccard(rows: DataFrame, compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds, per ``{name: (a, b)}``, the share of the union that sets ``a`` and ``b`` both hold; 1 for two empty sets."""
    rows = rows.withColumns({f"_{name}": F.size(F.array_intersect(a, b)) for name, (a, b) in compared.items()})
    union = {name: F.size(a) + F.size(b) - F.col(f"_{name}") for name, (a, b) in compared.items()}
    shares = {name: F.when(union[name] == 0, 1.0).otherwise(F.col(f"_{name}") / union[name]) for name in compared}
    return rows.withColumns(shares).drop(*[f"_{name}" for name in compared])


def similar_pairs(signed: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, similarity)``: pairs of different sets in ``signed(doc_id, signatures)`` at least ``threshold`` alike.

    Documents with equal sets are represented by the smallest ``doc_id``; empty sets take no part. Sets are
    dealt into length classes a factor ``1 / threshold`` apart, so partners are in the same or the next
    class. Two such sets share one of their first signatures by hash, which finds the pairs to compare.
    """
    sets = signed.where(F.size("signatures") > 0).groupBy(F.col("signatures").alias("s")).agg(F.min("doc_id").alias("id"))
    length = F.size("s")
    prefix = (length - F.ceil(length * threshold - 1e-9) + 1).cast("int")
    in_hash_order = F.transform(F.array_sort(F.transform("s", lambda x: F.struct(F.xxhash64(x).alias("h"), x.alias("x")))), lambda p: p["x"])
    # Lengths are compared exactly below; the classes only keep far lengths apart.
    klass = F.floor(F.log(length.cast("double")) / -math.log(threshold)) if threshold < 1 else length
    keyed = sets.select("id", "s", klass.cast("long").alias("k"), F.explode(F.slice(in_hash_order, F.lit(1), prefix)).alias("x"))
    left = keyed.select(F.col("id").alias("a"), F.size("s").alias("na"), "x", F.explode(F.array(F.col("k"), F.col("k") + 1)).alias("k"))
    right = keyed.select(F.col("id").alias("b"), F.size("s").alias("nb"), "x", "k")
    near = (F.least("na", "nb") >= F.greatest("na", "nb") * threshold - 1e-9) & (F.col("a") != F.col("b"))
    pairs = left.join(right, ["x", "k"]).where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one = sets.select(F.col("id").alias("a"), F.col("s").alias("sa"))
    other = sets.select(F.col("id").alias("b"), F.col("s").alias("sb"))
    compared = with_jaccard(pairs.join(one, "a").join(other, "b"), {"similarity": ("sa", "sb")})
    return compared.where(F.col("similarity") >= threshold).select("a", "b", "similarity")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the row that follows by ``key``; the last row is followed by the first.

    Rows are dealt into ranges of ``key``. The first row of each range is also put at the end of the range
    before, so that every row finds its follower within its own range.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(key, shares, 10_000)).first()[0] or []
    in_range = lambda edges: F.size(F.filter(F.lit(sorted(set(edges))), lambda edge: edge <= F.col(key))) if edges else F.lit(0)
    # At most one row per range: its first key.
    first = sorted(r[1] for r in rows.groupBy(in_range(cuts).alias("r")).agg(F.min(key)).collect())
    own = in_range(first)
    before = F.when(own == 1, F.lit(len(first))).otherwise(own - 1)
    places = F.when(
        F.col(key).isin(first) if first else F.lit(False),
        F.array(F.struct(F.lit(0).alias("copy"), own.alias("r")), F.struct(F.lit(1).alias("copy"), before.alias("r"))),
    ).otherwise(F.array(F.struct(F.lit(0).alias("copy"), own.alias("r"))))
    dealt = rows.withColumn("_place", F.explode(places)).withColumns({"_copy": F.col("_place.copy"), "_range": F.col("_place.r")})
    order = Window.partitionBy("_range").orderBy("_copy", key, *[F.hash(c) for c in columns])
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where("_copy = 0").drop("_place", "_copy", "_range")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited copy and with the next document.

    The edited copy has the last quarter of its characters replaced by as many from the start of the next
    document. Null text counts as empty.
    """
    documents = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = with_spot_signatures(documents, "text", "signatures")
    paired = with_next(signed, "doc_id", ["text", "signatures"])
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - replaced), F.substring(F.col("next_text"), F.lit(1), replaced))
    compared = with_spot_signatures(paired.withColumn("edited_text", edited), "edited_text", "edited")
    compared = with_jaccard(
        compared, {"near_edited": ("signatures", "edited"), "near_next": ("signatures", "next_signatures")}
    )
    return compared.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )
