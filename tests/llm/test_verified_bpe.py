"""Encoding by verified guesses gives the tokenizers library's ids and texts. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from solargrid.llm import verified_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def bpe():
    return verified_bpe.VerifiedBpe(VOCABULARY)


def test_a_guess_passes_exactly_when_merging_gives_the_same(bpe, library):
    rng = random.Random(3)
    words = ["".join(rng.choice("aabnrsteioh") for _ in range(rng.randint(1, 12))) for _ in range(5000)]
    words += [part * k for part in ("a", "na", "!", "aba", "lol") for k in range(1, 60)]
    passed = 0
    for word in words:
        merged = [token.id for token in library.model.tokenize(word)]
        guess = np.array(bpe.longest_matches(word))
        fits = bool(bpe.table.compatible(guess[:-1], guess[1:]).all())
        assert fits == (guess.tolist() == merged), word
        passed += fits
    assert 0 < passed < len(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode_words(words)] == [
        [token.id for token in library.model.tokenize(word)] for word in words
    ]


def test_tokens_that_never_occur_are_not_proposed():
    # "ab" and "bc" come first, so "abc" from "a" and "bc" never forms where "ab" is taken before.
    table = verified_bpe.MergeTable({"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}, [("a", "b"), ("b", "c"), ("a", "bc")])
    assert table.occurs.tolist() == [True, True, True, True, True, False]
    assert table.compatible(np.array([3, 0]), np.array([2, 4])).tolist() == [True, False]


def test_texts_come_out_as_in_the_library(spark, documents, corpus, no_documents, library):
    odd = {9001: "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", 9002: "é ́x a b c\x85d\x1ce", 9003: "İstanbul ΣΑΣ don't WE'VE", 9004: "  "}
    rows = spark.createDataFrame(list(odd.items()), "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    encoded = verified_bpe.encode_texts(rows, VOCABULARY, decoded=True)
    again = {r.doc_id: r.decoded for r in verified_bpe.decode_ids(encoded, VOCABULARY).collect()}
    found = {r.doc_id: r for r in encoded.collect()}
    assert set(found) == set(corpus) | set(odd)
    for i, text in {**corpus, **odd}.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (len(ids), ids), i
        assert found[i].decoded == again[i] == library.decode(ids, skip_special_tokens=False), i
    assert verified_bpe.encode_texts(no_documents, VOCABULARY).count() == 0


def test_vocabularies_with_spaces_in_tokens_are_refused():
    with pytest.raises(ValueError):
        verified_bpe.VerifiedBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
