"""Source comparisons against a plain Python count with whole numbers. All texts are made up."""

import collections
import re

import numpy as np
import pyarrow as pa

from solargrid.llm.source_divergence import count_runs, divergence, radix_order

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def expected(rows, least, top):
    counts, holders, sources = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for lang, source, text in ((a or "", b or "", c) for a, b, c in rows):
        sources[lang].add(source)
        counts[lang, source].update(terms_of(text))
        holders[lang].update(set(terms_of(text)))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang, found in sources.items():
        kept = [term for term, n in holders[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in found), collections.Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, all_shares = {s: share(counts[lang, s]) for s in found}, share(whole)
        for s in found:
            pairs = [(-sum(apart(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in found if o != s]
            typical = [(-apart(shares[s][t], all_shares[t]), t.encode()) for t in kept if counts[lang, s][t] and shares[s][t] > all_shares[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


def test_result_equals_a_plain_count(spark, documents, no_documents):
    rows = [tuple(r) for r in documents.select("lang", "source", "text").collect()]
    for least, top in ((2, 3), (10, 10), (10**6, 10)):
        assert {tuple(r) for r in divergence(documents, least, top).collect()} == expected(rows, least, top)
    assert divergence(no_documents).count() == 0


def test_terms_of_every_length_are_counted_per_group_and_text():
    texts = ["a" * n + " B" * 3 for n in range(1, 40)] * 2 + ["é漢字x A\x00a", "", "b", "b" * 5000]
    groups = np.arange(len(texts)) % 3
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    found = {}
    for terms, of_group, counts, held in count_runs(data, bounds, groups):
        for row in zip(pa.array(terms).to_pylist(), of_group.tolist(), counts.tolist(), held.tolist()):
            assert row[:2] not in found
            found[row[:2]] = row[2:]
    wanted = {}
    for text, group in zip(texts, groups.tolist()):
        for term, n in collections.Counter(terms_of(text)).items():
            count, held = wanted.get((term, group), (0, 0))
            wanted[term, group] = (count + n, held + 1)
    assert found == wanted


def test_radix_order_is_stable():
    words = np.random.default_rng(1).integers(0, 50, 500).astype(np.uint64) << np.uint64(40)
    assert radix_order(words, np.arange(500)).tolist() == np.argsort(words, kind="stable").tolist()
