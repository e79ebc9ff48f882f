"""Byte-pair encoding by guess and proof, and decoding.

Merging a word pair by pair is slow. Most words come out as their longest matches in the vocabulary, read from
the left, so those are proposed first. A proposal is right exactly when every two neighbouring tokens are
compatible: no merge across their border would have come before one of the merges that made them. That is
tested for all neighbours of many words at once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solargrid.llm.hashing import row_runs, text_bytes
from solargrid.llm.ragged import bounds_of
from solargrid.llm.tables import read_documents
from solargrid.llm.word_bpe import WordBpe, read_settings

_RUN_BYTES = 1_000_000
_HEAD = 4
# Stands for the end of a word; byte-level words hold no space.
_END = " "
_NEVER = np.iinfo(np.int64).max


class MergeTable:
    """Which tokens a merge joins and when, and whether two tokens can stand side by side.

    A token's rank is the place of its merge in the list; single characters have rank -1. A merge joins only
    tokens of lower rank, so ranks tell in which order the parts of a word were joined.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        n = max(vocabulary.values()) + 1
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64).reshape(-1, 2)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._left, self._right = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self._rank = np.full(n, -1, np.int64)
        self._left[made], self._right[made] = pairs.T
        self._rank[made] = np.arange(len(made))
        if len(np.unique(made)) < len(made) or (self._rank[pairs].max(1, initial=-1) >= np.arange(len(made))).any():
            raise ValueError("each token must come from one merge of tokens that earlier merges made")
        keys = pairs[:, 0] * n + pairs[:, 1]
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # A token that another merge always forestalls never occurs in an encoded text.
        self.occurs = np.ones(n, bool)
        clean = self.compatible(*pairs.T, np.arange(len(made)))
        for token, whole, (a, b) in zip(made.tolist(), clean.tolist(), pairs.tolist()):
            self.occurs[token] = whole and self.occurs[a] and self.occurs[b]

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(a), _NEVER)
        key = a * len(self._rank) + b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._order[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """For each pair of tokens, whether no merge before ``until`` joins parts of both.

        Goes back in time: the pieces at the border are split in the reverse order of their merges, and each
        two pieces that ever met are looked up.
        """
        fits = np.ones(len(a), bool)
        open_, x, y = np.arange(len(a)), np.asarray(a, np.int64), np.asarray(b, np.int64)
        x_ends = np.broadcast_to(np.asarray(until, np.int64), len(a)).copy()
        y_ends = x_ends.copy()
        if np.ndim(until):
            y_ends -= 1  # the merge that joins the two tokens themselves is no clash
        while len(open_):
            met = self._merge_rank(x, y)
            # Of equal merges the leftmost comes first: one across the border loses to one in the left
            # token and beats one in the right token.
            clash = (met < x_ends) & (met <= y_ends) & (met != _NEVER)
            fits[open_[clash]] = False
            x_rank, y_rank = self._rank[x], self._rank[y]
            more = ~clash & (np.maximum(x_rank, y_rank) >= 0)
            open_, x, y, x_ends, y_ends, x_rank, y_rank = (v[more] for v in (open_, x, y, x_ends, y_ends, x_rank, y_rank))
            split_x = x_rank > y_rank
            x_ends, y_ends = np.where(split_x, x_rank, x_ends), np.where(split_x, y_ends, y_rank)
            x, y = np.where(split_x, self._right[x], x), np.where(split_x, y, self._left[y])
        return fits


class VerifiedBpe(WordBpe):
    """Encodes words by their longest matches where those prove right, and merges only the others."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__(tokenizer_file)
        model = read_settings(tokenizer_file)["model"]
        suffix = model["end_of_word_suffix"]
        marked = lambda token: token.removesuffix(suffix) + _END if token.endswith(suffix) else token
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        vocabulary = {marked(token): i for token, i in model["vocab"].items()}
        self.table = MergeTable(vocabulary, [(a, marked(b)) for a, b in merges])
        self._ids = {token: i for token, i in vocabulary.items() if self.table.occurs[i]}
        # The longest token by its first letters; without an entry, tokens are shorter than those.
        self._reach: dict[str, int] = {}
        for token in self._ids:
            if len(token) >= _HEAD:
                self._reach[token[:_HEAD]] = max(len(token), self._reach.get(token[:_HEAD], 0))

    def longest_matches(self, word: str) -> list[int]:
        """The longest tokens from the left on; none if a place has no token."""
        ids, reach, found, at, end = self._ids, self._reach, [], 0, len(word)
        word += _END
        while at < end:
            # The mark alone is no token, so the last letter takes it along.
            for stop in range(min(end + 1, at + reach.get(word[at : at + _HEAD], _HEAD - 1)), at, -1):
                if stop != end and (token := ids.get(word[at:stop])) is not None:
                    found.append(token)
                    at = stop
                    break
            else:
                return []
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        flat, lengths = array("I"), []
        for word in words:
            proposed = self.longest_matches(word)
            flat.extend(proposed)
            lengths.append(len(proposed))
        ids, bounds = np.frombuffer(flat, np.uint32).astype(np.int64), bounds_of(np.array(lengths, np.int64))
        inner = np.ones(max(len(ids) - 1, 0), bool)
        ends = bounds[1:-1]
        inner[ends[(ends > 0) & (ends < len(ids))] - 1] = False  # two words' tokens are no neighbours
        at = np.flatnonzero(inner)
        wrong = np.diff(bounds) == 0
        if len(at):
            pairs, of_pair = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True)
            fits = self.table.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[of_pair]
            wrong[np.searchsorted(bounds, at[~fits], "right") - 1] = True
        data, ends = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
        merge = self._tokenizer.model.tokenize
        return [
            array("I", [token.id for token in merge(word)]).tobytes() if bad else data[a:b]
            for word, bad, a, b in zip(words, wrong.tolist(), ends, ends[1:])
        ]


_loaded: dict[str, VerifiedBpe] = {}


def _bpe(tokenizer_file: str) -> VerifiedBpe:
    """One encoder per worker, so that its words serve later tasks."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = VerifiedBpe(tokenizer_file)
    return _loaded[tokenizer_file]


def _as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = pa.py_buffer(ids.astype("<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds.astype(np.int64)), data])


def encode_texts(documents: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """The token ids of every whole text of ``documents(doc_id, text)``, one row per row.

    Result: ``doc_id``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit numbers; with ``decoded`` also
    the text that the ids stand for. The ids are those of the tokenizers library without added special tokens.
    Null counts as empty text, which has no tokens. Rows that repeat a ``doc_id`` are encoded each; other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last in row_runs(text_bytes(texts)[1], _RUN_BYTES):
                ids, bounds = bpe.encode(texts.slice(first, last - first))
                columns = {
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": _as_binary(ids, bounds).cast(pa.binary()),
                }
                if decoded:
                    columns["decoded"] = bpe.decode(ids, bounds).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    ddl = "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + (", decoded STRING" if decoded else "")
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, ddl)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts of ``encoded(doc_id, ids)`` as ``doc_id`` and ``decoded``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(tokenizer_file)
        for batch in batches:
            held = batch.column("ids").cast(pa.large_binary()).fill_null(b"")
            for first, last in row_runs(bounds_of(pc.binary_length(held).to_numpy()), _RUN_BYTES):
                runs = held.slice(first, last - first).to_pylist()
                ids = np.frombuffer(b"".join(runs), "<u4")
                decoded = bpe.decode(ids, bounds_of(np.fromiter(map(len, runs), np.int64, len(runs)) // 4))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(first, last - first), "decoded": decoded.cast(pa.string())}
                )

    return encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids").mapInArrow(decode, "doc_id BIGINT, decoded STRING")


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus encoded and decoded again: number of tokens, digests of ids and text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_texts(read_documents(spark, tables_dir), vocabulary, decoded=True)
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
