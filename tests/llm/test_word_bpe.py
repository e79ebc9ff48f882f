"""Word-wise encoding gives the tokenizers library's ids and merges each word once. All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from solargrid.llm.word_bpe import WordBpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_a_word_is_merged_once_whatever_its_case_and_marks():
    bpe, merged = WordBpe(VOCABULARY), []
    merge = bpe.encode_words
    bpe.encode_words = lambda words: merged.extend(words) or merge(words)
    bpe.encode(pa.array(["Stone stone, STONE.", "(stone) stone7 7stone"]))
    assert sum("stone" in word.lower() for word in merged) == 1


def test_any_mix_of_characters_is_encoded_as_by_the_library():
    library, bpe, rng = Tokenizer.from_file(VOCABULARY), WordBpe(VOCABULARY), random.Random(11)
    parts = [chr(c) for c in range(128)] + [" ", "\n", "'s", "'LL", "don't", "x's7", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "é", "é", "́"]
    parts += ["Σ", "İ", "漢字", "😀", "\x85", " ", "٣", "½", "K", "River", "stone", "12", "...", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)] + ["", None, "a", "b", "1", " "]
    for column in (pa.array(texts), pa.array(["left out", *texts])[1:], pa.array([], pa.string()), pa.array(["", None])):
        ids, bounds = bpe.encode(column)
        assert len(bounds) == len(column) + 1 and bounds[-1] == len(ids)
        for text, first, last in zip(column.to_pylist(), bounds, bounds[1:]):
            assert np.array_equal(ids[first:last], library.encode(text or "", add_special_tokens=False).ids), repr(text)
