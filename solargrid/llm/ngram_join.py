"""Groups of near-duplicate documents by a Jaccard join on word shingles.

Shingles are put in one global order, rare ones first. Two documents that link must share shingles at the
very start of that order, so only prefixes are compared. The prefixes adapt: where a document's prefix would
meet many others, it is lengthened, and as many more shared shingles are asked for before texts are compared.

Documents that share a prefix shingle are gathered around one of them, the shingle's leader, instead of being
paired with each other. The exact comparison then takes place within each leader's group, which yields a
spanning forest of links, not all pairs. Large groups are cut into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solargrid.llm.components import connected_components
from solargrid.llm.hashing import document_shingles, mix
from solargrid.llm.membership import likely_members
from solargrid.llm.ragged import bounds_of, take_lists
from solargrid.llm.tables import read_documents, stage

# Shingle counts are kept for this many hash buckets, whatever the size of the corpus.
COUNT_BUCKETS = 1 << 18
BLOCK_DOCUMENTS = 2_000


def compare_cost(n: int) -> float:
    """How many shingle look-ups cost as much as sending and comparing a text of ``n`` shingles."""
    return 10 + n / 30


def _frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """Per bucket, how many more documents than usual hold its shingles: about 0 for all but frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            waiting, held = [], 0
            for found in document_shingles(batch.column("text"), words):
                waiting.append(found)
                held += len(found)
                if held > 1_000_000:
                    counts += np.bincount(_bucket(np.concatenate(waiting)), minlength=COUNT_BUCKETS)
                    waiting, held = [], 0
            if waiting:
                counts += np.bincount(_bucket(np.concatenate(waiting)), minlength=COUNT_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = documents.select("text").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    usual = np.median(counts)
    return np.maximum(counts - usual - 4 * np.sqrt(usual), 0).astype(np.float32)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BUCKETS.bit_length() + 1)).astype(np.int64)


def least_shared(n: int, percent: int) -> int:
    """How many prefix shingles a set of ``n`` asks linked documents to share, at the least; grows with ``n``."""
    least = -(-percent * n // 100)
    return max(1, min(least, int((compare_cost(n) * (n - least)) ** 0.5)))


def adaptive_prefix(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in global order: linked documents share at least ``least_shared`` of them.

    Each further shingle in the prefix makes linked documents share one more. The length taken is the one at
    which looking up the prefix and comparing the texts it leads to should cost least.
    """
    held = frequencies[_bucket(shingles)]
    order = np.lexsort((mix(shingles), np.ceil(np.log2(1 + held))))
    n = len(shingles)
    least = -(-percent * n // 100)  # shingles that any linked document has in common with this one
    shared = np.arange(least_shared(n, percent), least + 1)
    met = np.cumsum(1 + held[order])[n - least + shared - 1]
    return shingles[order[: n - least + shared[np.argmin(met * (1 + compare_cost(n) / shared))]]]


def _profiles(documents: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per document: the size and digest of its shingle set, and its prefix."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, prefixes, asked, rare = [], [], [], [], [], []
            for found in document_shingles(batch.column("text"), words):
                n = len(found)
                sizes.append(n)
                first.append(found.sum(dtype=np.uint64))
                second.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                prefixes.append(adaptive_prefix(found, frequencies, percent) if n else found)
                # A partner has at least this share of the shingles, and asks for no fewer than its size does.
                asked.append(least_shared(-(-percent * n // 100), percent))
                rare.append(int((frequencies[_bucket(found)] == 0).sum()))
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
            as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), as_long(first), as_long(second),
                    pa.ListArray.from_arrays(pa.array(bounds_of(np.array([len(p) for p in prefixes], np.int64)), pa.int32()), pa.array(flat.view(np.int64))),
                    pa.array(asked, pa.int32()), pa.array(rare, pa.int64()),
                ],
                ["doc_id", "n", "k1", "k2", "prefix", "asked", "rare"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id BIGINT, n BIGINT, k1 BIGINT, k2 BIGINT, prefix ARRAY<BIGINT>, asked INT, rare BIGINT"
    )


def _candidate_groups(profiles: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, leader)``: any two documents that link are together under at least one leader."""
    entries = profiles.select("doc_id", "n", "asked", "rare", F.explode("prefix").alias("shingle"))
    by_size = Window.partitionBy("shingle").orderBy("n", "doc_id")
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    # The leader has the fewest uncommon shingles: of a family of copies, the one most like the rest.
    leader = F.min(F.struct("rare", "doc_id")).over(Window.partitionBy("shingle"))["doc_id"]
    met = entries.select("doc_id", "asked", near.alias("near"), leader.alias("leader")).where("near")
    counted = met.groupBy("doc_id", "asked", "leader").agg(F.count("*").alias("met"))
    # Linked documents meet at no fewer shingles than both ask for. If each leaves out less than half as
    # many, they still meet at one, so the leaders met least often are left out up to there.
    rising = Window.partitionBy("doc_id").orderBy("met", "leader")
    summed = counted.withColumn("up_to", F.sum("met").over(rising)).withColumn("all", F.sum("met").over(Window.partitionBy("doc_id")))
    return summed.where((F.col("all") >= F.col("asked")) & (F.col("up_to") * 2 >= F.col("asked"))).select("doc_id", "leader")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: pairs ``(set, root)`` of their numbers."""
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders = owner[np.argsort(token, kind="stable")]
    held = np.bincount(token)
    starts, own = bounds_of(held)[:-1], bounds_of(sizes)
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        mine = token[own[i] : own[i + 1]]
        mine = mine[held[mine] > 1]
        common = np.bincount(take_lists(holders, starts[mine], held[mine]), minlength=len(sets))[:i]
        near = np.flatnonzero(common * 100 >= (sizes[:i] + sizes[i] - common) * percent)
        if len(near):
            joined = np.append(np.unique(root[near]), i)
            root[np.isin(root, joined)] = joined.min()
    return [(i, int(r)) for i, r in enumerate(root) if i != r]


def _links(documents: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``(u, v)``: enough of the links within the groups to connect what they connect."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = list(document_shingles(group["text"].combine_chunks(), words))
        pairs = np.array(linked_sets(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"u": ids[pairs[:, 0]], "v": ids[pairs[:, 1]]})

    groups = stage(groups, "near-groups")
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    placed = groups.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # Block i meets block j in task (i, j); a group of one block has the single task (0, 0).
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = placed.select("doc_id", "leader", "own", others).select(
        "doc_id", "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    paired = stage(paired, "near-blocks")
    texts = likely_members(documents.select("doc_id", "text"), paired, "doc_id").join(paired, "doc_id")
    return texts.groupBy("leader", "low", "high").applyInArrow(compare, "u BIGINT, v BIGINT")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs without white space, with A-Z lower-cased. A document's set holds its distinct shingles
    of ``words`` words, or its whole sequence if that is shorter. Two documents link when their sets have
    at least ``percent`` percent of their union in common; ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included. Null text and text without words have an empty set and link
    with nothing. ``doc_id`` must not be null. Other columns are ignored.
    """
    profiles = stage(_profiles(documents, words, percent, _frequencies(documents, words)), "shingle-profiles")
    # Documents with equal sets are one from here on.
    same = stage(profiles.where("n > 0").groupBy("k1", "k2", "n").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    distinct = profiles.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n > 0")
    links = _links(documents, _candidate_groups(distinct, percent), words, percent)
    found = connected_components(links)
    classes = same.join(found, F.col("first_id") == F.col("node"), "left").select(
        "k1", "k2", "n", F.coalesce("component", "first_id").alias("component_id")
    )
    return profiles.select("doc_id", "k1", "k2", "n").join(classes, ["k1", "k2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus grouped by links of 90 percent on shingles of three words."""
    return near_duplicate_groups(read_documents(spark, tables_dir), words=3, percent=90)
