"""Byte-pair encoding of whole texts word by word, each distinct word once.

Works for vocabularies that drop white space and never join characters across it: a text's ids are then those of
its words in a row.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa

from solargrid.llm.hashing import text_bytes
from solargrid.llm.ragged import bounds_of, take_lists

# Runs of text whose ids are kept from one call to the next.
_CACHED = 150_000
_CHUNKS_AT_ONCE = 20_000
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _byte_kinds(cuts_words: bool) -> np.ndarray:
    """The kind of each byte; all but white space are ``_OTHER`` unless ``cuts_words``."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[list(b" \t\n\x0b\x0c\r")] = _SPACE
    # An apostrophe may begin a contraction, and "<" one of the vocabulary's own marks.
    for code in set(range(33, 127)) - set(b"'<") if cuts_words else ():
        kinds[code] = _LETTER if chr(code).isalpha() else _DIGIT if chr(code).isdigit() else _MARK
    return kinds


def split_chunks(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into chunks, and the bounds of each text in them.

    A chunk is a run without ASCII white space. Where it has no byte of the kind ``_OTHER``, it is lower-cased and
    cut into runs of letters, runs of marks and single digits, so that far fewer distinct chunks remain.
    """
    data, bounds = text_bytes(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    kind = kinds[data]
    begins_text = np.zeros(len(data) + 1, bool)
    begins_text[bounds] = True
    new = begins_text[:-1] | (kind == _DIGIT)
    new[1:] |= kind[1:] != kind[:-1]
    starts = np.flatnonzero(new)
    sizes, kind_of = np.diff(starts, append=len(data)), kind[starts]
    begins = begins_text[starts]
    begins[1:] |= kind_of[:-1] == _SPACE
    filled = kind_of != _SPACE
    starts, sizes, kind_of, begins = starts[filled], sizes[filled], kind_of[filled], begins[filled]

    run = np.cumsum(begins) - 1
    whole = np.zeros(int(begins.sum()), bool)
    whole[run[kind_of == _OTHER]] = True
    stays = whole[run]
    cut = np.flatnonzero(begins | ~stays)
    kept = data[kind != _SPACE]
    letters = np.where(np.repeat(stays, sizes), kept, _LOWER[kept])
    offsets = bounds_of(sizes)[np.append(cut, len(sizes))]
    chunks = pa.Array.from_buffers(pa.large_string(), len(cut), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return chunks, np.searchsorted(starts[cut], bounds)



def read_settings(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as file:
        return json.load(file)


class WordBpe:
    """Encodes and decodes texts with a vocabulary file; words are merged by the tokenizers library."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = read_settings(tokenizer_file)
        model = settings["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or model.get("dropout") or settings["decoder"]:
            raise ValueError("needs plain BPE with a word-end mark and without a decoder")
        if self._words(["AbC"])[0] != ["abc"] or self._words(["a \t\n\x0b\x0c\r", "b"])[0] != self._words(["a"])[0] + self._words(["b"])[0]:
            raise ValueError("needs a vocabulary of lower-case words without white space")
        added = (re.escape(token["content"]) for token in settings["added_tokens"])
        # Texts are cut into finer chunks only if the vocabulary's words end in the same places.
        self._kinds = _byte_kinds(self._words(["ab12,.c-d_#e"])[0] == ["ab", "1", "2", ",.", "c", "-", "d", "_#", "e"])
        self._special = re.compile("|".join([r"\s", *added]))
        self._known: dict[str, bytes] = {"": b""}
        spelled = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        # Without a decoder, tokens are joined by a space.
        self._spelled = np.frombuffer(" ".join([*spelled, ""]).encode(), np.uint8)
        self._spelled_bounds = bounds_of(np.array([len(s.encode()) + 1 for s in spelled]))

    def _words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words that are merged on their own, spelled in the vocabulary's letters for bytes, and how
        many of them each chunk has. No chunk holds white space of any kind.
        """
        text = self._tokenizer.normalizer.normalize_str(" ".join(chunks))
        found = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        of_word = np.searchsorted(gaps, np.fromiter((place[0] for _, place in found), np.int64, len(found)))
        return [word for word, _ in found], np.bincount(of_word, minlength=len(chunks))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        merge = self._tokenizer.model.tokenize
        return [array("I", [token.id for token in merge(word)]).tobytes() for word in words]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of runs of text without ASCII white space."""
        learned, plain = {}, []
        # Plain letters are one word; only their case changes.
        letters = [chunk for chunk in chunks if chunk.isascii() and chunk.isalpha()]
        learned.update(zip(letters, self.encode_words([chunk.lower() for chunk in letters])))
        for chunk in chunks:
            if chunk in learned:
                continue
            # The vocabulary's own marks are cut out before anything else, and other white space splits a
            # chunk: both are rare and left to the library.
            if self._special.search(chunk):
                learned[chunk] = array("I", self._tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
            else:
                plain.append(chunk)
        for first in range(0, len(plain), _CHUNKS_AT_ONCE):
            lot = plain[first : first + _CHUNKS_AT_ONCE]
            words, counts = self._words(lot)
            distinct = list(dict.fromkeys(words))
            ids = dict(zip(distinct, self.encode_words(distinct)))
            found = iter(words)
            for chunk, count in zip(lot, counts.tolist()):
                learned[chunk] = ids[next(found)] if count == 1 else b"".join([ids[next(found)] for _ in range(count)])
        return learned

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the bounds of each text in them."""
        chunks, bounds = split_chunks(texts, self._kinds)
        coded = chunks.dictionary_encode()
        order, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        if len(self._known) > _CACHED:
            self._known = {"": b""}
        known = self._known
        found = list(map(known.get, distinct))
        missing = [k for k, ids in enumerate(found) if ids is None]
        learned = self._learn([distinct[k] for k in missing])
        for k in missing:
            found[k] = learned[distinct[k]]
        # Most chunks that occur once never come again; keeping them would only cost memory.
        often = np.bincount(order, minlength=len(distinct)) > 1
        known.update((distinct[k], found[k]) for k in missing if often[k])
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = take_lists(np.frombuffer(b"".join(found), "<u4"), bounds_of(lengths)[:-1][order], lengths[order])
        return ids, bounds_of(lengths[order])[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of several runs of ids: their tokens joined by spaces."""
        sizes = np.diff(self._spelled_bounds)[ids]
        data = take_lists(self._spelled, self._spelled_bounds[ids], sizes)
        ends = bounds_of(sizes)[bounds]
        # Every token brings a space along; the one after a text's last token goes.
        keep = np.ones(len(data), bool)
        filled = np.diff(bounds) > 0
        keep[ends[1:][filled] - 1] = False
        offsets = ends - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])]
        )
