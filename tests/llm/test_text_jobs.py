"""Each text operator against a plain Python statement of its result, and on an empty table."""

import collections
import hashlib
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from solargrid.llm import exact_dedup, hilbert_shards, importance_sampling, language_id, line_dedup, ngram_join
from solargrid.llm import segment_sampling, source_mix, spot_signatures, token_planes
from solargrid.llm.components import connected_components
from solargrid.session import new_run_dir

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates_within_and_across_batches(spark, documents, corpus, no_documents):
    index = exact_dedup.DigestIndex.open(spark, new_run_dir(spark, "test-index"), buckets=4)
    assert exact_dedup.deduplicate(no_documents, index).count() == 0
    got = by_id(exact_dedup.deduplicate(documents, index))
    groups = collections.defaultdict(list)
    for i, text in corpus.items():
        groups["".join(c for c in text or "" if c not in SPACE)].append((-len(text or ""), i))
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (keep, len(members), i == keep, sha(plain))
    later = spark.createDataFrame([(900, "o n e", "x"), (901, "new here", "x")], "doc_id long, text string, copies string")
    again = by_id(exact_dedup.deduplicate(later, index))
    assert (again[900].kept, again[900].keep_id, again[901].kept) == (False, next(i for i, t in corpus.items() if t == "one"), True)


def test_shared_lines_are_dropped_but_for_the_last_document(documents, corpus, no_documents):
    assert line_dedup.drop_shared_lines(no_documents).count() == 0
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in corpus.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    got = by_id(line_dedup.drop_shared_lines(documents))
    assert sum(r.n_dropped for r in got.values()) == 6
    for i, text in corpus.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_near_duplicate_groups_equal_all_pairs(documents, corpus, words, percent):
    sets = {}
    for i, text in corpus.items():
        found = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(ngram_join.near_duplicate_groups(documents, words, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_near_duplicates_of_an_empty_table(no_documents):
    assert ngram_join.near_duplicate_groups(no_documents).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (52, 52)], "u long, v long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_curve_visits_neighbouring_cells():
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda c: hilbert_shards.curve_index(c, 3))
    assert [hilbert_shards.curve_index(c, 3) for c in cells] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_even_runs_of_the_curve(documents, corpus, no_documents):
    place = lambda df: hilbert_shards.cut_runs(hilbert_shards.place_on_curve(df.select("doc_id", "lang", "source"), ["lang", "source"], ["doc_id"]), 16)
    assert place(no_documents).count() == 0
    rows = sorted(place(documents).collect(), key=lambda r: (r.shard, r.slot))
    counts = collections.Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert [r.slot for r in rows] == [k for s in range(16) for k in range(counts[s])]
    assert [(r.cell, r.doc_id) for r in rows] == sorted((r.cell, r.doc_id) for r in rows) and len(rows) == len(corpus)


def test_mix_meets_targets_and_slices_texts(documents, corpus, no_documents):
    assert source_mix.draw_blocks(source_mix.word_counts(no_documents)).count() == 0
    spans = source_mix.draw_blocks(source_mix.word_counts(documents)).collect()
    assert {s.doc_id for s in spans} == set(corpus)
    taken, targets, sizes = collections.Counter(), {}, {}
    for s in spans:
        taken[s.source] += s.n_words
        targets[s.source], sizes[s.source] = s.target, s.source_size
    total = sum(sizes.values())
    assert math.isclose(sum(targets.values()), 1.5 * total, rel_tol=1e-9)
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= max(0.02 * target, 2)
    # Sources not at their most share by weight: s0 5, s1 2, s2 1, s3 5, null 2.
    level = {s: targets[s] / w for s, w in {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}.items() if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(level.values()) - min(level.values()) < 1e-6 * max(level.values())
    mixed = source_mix.mix_documents(documents, 64).collect()
    assert mixed and all(r.text in corpus[r.doc_id] and r.n_chars == len(r.text) for r in mixed)
    # A source taken at least once gives its documents whole, up to white space at their ends.
    whole = {s.doc_id for s in spans if s.size and targets[s.source] >= sizes[s.source]}
    passages = {(r.doc_id, r.text) for r in mixed}
    assert whole and all((i, corpus[i].rstrip("\t\n\v\f\r ")) in passages for i in whole)


def test_part_of_a_pass_is_spread_over_a_short_source(spark):
    places = spark.range(1, 102).select("id", F.explode(F.expr("sequence(0L, id - 1)")).alias("i")).select(
        "id", source_mix.shuffled_place(F.col("i"), F.col("id"), F.lit("a")).alias("place")
    )
    assert places.groupBy("id").agg(F.count_distinct("place").alias("n"), F.max("place").alias("m")).where("n <> id OR m <> id - 1").count() == 0
    # 100 documents of one block each, half of which are taken a second time.
    sizes = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(64).cast("long").alias("size"))
    taken = {r.doc_id: r["count"] for r in source_mix.draw_blocks(sizes).groupBy("doc_id").count().collect()}
    assert sum(taken.values()) == 150
    assert sum(taken[i] != taken[i + 1] for i in range(99)) > 30


def test_signatures_and_pairs(spark, documents, no_documents):
    signed = spot_signatures.with_spot_signatures(documents, "text", "signatures").select("doc_id", "signatures")
    rows = {r.doc_id: set(r.signatures) for r in signed.collect()}
    assert rows[1] == rows[4] == set() and rows[19] == rows[22] == rows[25] != set()
    first = {}
    for i in sorted(rows):
        first.setdefault(frozenset(rows[i]), i)
    kept = sorted(i for s, i in first.items() if s)
    likeness = lambda a, b: len(rows[a] & rows[b]) / len(rows[a] | rows[b])
    wanted = {(a, b): likeness(a, b) for a, b in itertools.combinations(kept, 2) if likeness(a, b) >= 0.3}
    got = {(r.a, r.b): r.similarity for r in spot_signatures.similar_pairs(signed, 0.3).collect()}
    assert got == pytest.approx(wanted) and wanted
    assert spot_signatures.with_next(no_documents.select("doc_id", "text"), "doc_id", ["text"]).count() == 0


def test_signatures_cover_texts_without_common_words(spark):
    # Made-up lists: the same first three words, then nothing in common; and one list with its last quarter replaced.
    names = [f"item{i}" for i in range(400)]
    texts = [names[:103], names[:3] + names[200:300], names[:75] + names[300:328]]
    documents = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    whole, other, edited = (set(r.signatures) for r in spot_signatures.with_spot_signatures(documents, "text", "signatures").orderBy("doc_id").collect())
    likeness = lambda a, b: len(a & b) / len(a | b)
    assert min(len(whole), len(other)) > 20
    assert likeness(whole, other) < 0.1 and 0.4 < likeness(whole, edited) < 0.8


def test_next_row_wraps_around(documents, corpus):
    got = {r.doc_id: r.next_text for r in spot_signatures.with_next(documents.select("doc_id", "text"), "doc_id", ["text"]).collect()}
    ids = sorted(corpus)
    assert got == {i: corpus[j] for i, j in zip(ids, ids[1:] + ids[:1])}


@pytest.mark.parametrize("planes", ["bytes", "bits"])
def test_token_planes_give_the_tokenizers_ids_back(spark, documents, corpus, planes):
    from tokenizers import Tokenizer

    path = new_run_dir(spark, "test-planes")
    token_planes.write_token_planes(documents, path, vocabulary("word_bpe_49k.json"), planes)
    got = by_id(token_planes.read_token_planes(spark, path))
    tokenizer, start = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    for i in sorted(corpus):
        ids = [*tokenizer.encode(corpus[i] or "", add_special_tokens=False).ids, token_planes.END_ID]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_segmentations_restore_the_text(documents, corpus, no_documents):
    model = vocabulary("piece_bpe_32k.model")
    assert segment_sampling.encode_samples(no_documents, model).count() == 0
    rows = segment_sampling.encode_samples(documents, model, samples=3).collect()
    drawn = collections.defaultdict(set)
    for r in rows:
        drawn[r.doc_id].add(tuple(r.ids))
        assert r.restored == ("▁" not in (corpus[r.doc_id] or "")) and 0 <= r.inclusion <= 1
    assert set(drawn) == set(corpus) and len(rows) == sum(map(len, drawn.values()))
    assert len(drawn[1]) == 1 and len(drawn[19]) == 3


def test_repeated_spaces_can_be_one_piece():
    model = vocabulary("piece_bpe_32k.model")
    words, library = segment_sampling.Vocabulary.load(model), sentencepiece.SentencePieceProcessor(model_file=model)
    for text in ("a    b", "  a", "a  ", "   ", "a b"):
        (drawn,) = segment_sampling.sample_texts(pa.array([text]), np.array([7]), words, 60)
        found = {tuple(ids.tolist()) for ids, _, _ in drawn}
        assert tuple(library.encode(text)) in found and len(found) == len(drawn)
        assert {words.decode(np.array(ids)) for ids in found} == {text}
    # "a b" has few segmentations, so all were drawn; their weights are single-precision numbers.
    assert math.isclose(sum(math.exp(log) for _, log, _ in drawn), 1, rel_tol=1e-6)


def test_samples_follow_the_lattice_without_replacement():
    words, n = segment_sampling.Vocabulary.load(vocabulary("piece_bpe_32k.model")), 4000
    pairs, chance = collections.Counter(), {}
    for drawn in segment_sampling.sample_texts(pa.array(["abc d"] * n), np.arange(n), words, 2):
        pairs[tuple(tuple(ids.tolist()) for ids, _, _ in drawn)] += 1
        chance |= {tuple(ids.tolist()): math.exp(log) for ids, log, _ in drawn}
    for (a, b), count in pairs.most_common(2):
        expected = n * chance[a] * chance[b] / (1 - chance[a])
        assert abs(count - expected) < 5 * math.sqrt(expected)


def test_languages_of_held_out_documents(spark, no_documents):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_id.document_languages(spark, data).where("held_out").select("doc_id", "lang_pred", "score")
    right = found.join(spark.read.parquet(f"{data}/documents.parquet"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert language_id.identify(no_documents, language_id.fit(no_documents)).count() == 0


def test_languages_of_odd_texts(documents):
    got = by_id(language_id.identify(documents, language_id.fit(documents)))
    assert [(got[i].lang_pred, got[i].score) for i in (1, 4, 7, 10)] == [("und", 0.0)] * 4
    assert got[19].lang_pred == "xx" and 0 <= got[19].score <= 1


def test_resampling_prefers_texts_like_the_targets(spark, documents, no_documents, corpus):
    assert importance_sampling.resample(no_documents, no_documents, 0.5).count() == 0
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    kept = importance_sampling.quality_sample(spark, data).join(labels, "doc_id")
    shares = {r.quality: r.share for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.85 and shares[0] < 0.3
    sampled = importance_sampling.resample(documents, documents.where("doc_id < 60"), 0.5).collect()
    assert sum(r.kept for r in sampled) == round(len(corpus) * 0.5)
    by_rank = [(r.doc_id, r.log_weight) for r in sorted(sampled, key=lambda r: r.rank)]
    assert by_rank[-3:] == [(1, None), (4, None), (7, None)] and all(weight is not None for _, weight in by_rank[:-3])
