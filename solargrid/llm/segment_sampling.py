"""Sampled segmentations of texts into SentencePiece pieces, and back.

A text's lattice holds every way to cut it into pieces. A segmentation's probability is proportional to
the product of its pieces' weights. The best k segmentations after adding Gumbel noise to the log
probabilities are k distinct draws without replacement. They are found from the top: a part of the search
tree is opened only when its largest noisy value, drawn as a whole, is the next in line (perturbed A-star).

A piece has spaces only at its beginning, so the lattice of a text is a chain of lattices, one for each word with
all the spaces before it. Those are built once per distinct word of a batch and walked for all its words at a time.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from solargrid.llm.hashing import mix, row_runs, text_bytes
from solargrid.llm.ragged import bounds_of
from solargrid.llm.tables import read_documents

SAMPLES = 2
_RUN_BYTES = 1_000_000
_SLOTS = 1 << 22
_BUCKET_BITS = 18
_SPACE = "▁"
# A space that begins no word of its own: the text or another space comes before it.
_FURTHER_SPACE = re.compile(r"^ |(?<= ) ")
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as sorted hashes with their ids and log weights; bytes cover characters without a piece.

    ``begun`` tells by hash which strings may begin a piece. ``buckets`` holds where the hashes with each
    value of their first bits begin, and ``fullest`` is the most hashes that share those bits.
    """

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_id: int
    byte_weight: float
    begun: np.ndarray
    buckets: np.ndarray
    fullest: int
    spelled: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a model whose piece scores are merge ranks; a piece weighs as much as its rank is low."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        hashes = np.array([_hash_text(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        ranks = np.minimum([-model.get_score(i) for i in plain], len(every))
        begun = np.zeros(_SLOTS, bool)
        begun[_slot(np.array([_hash_text(x) for x in {p[:k] for p in pieces for k in range(1, len(p) + 1)}], np.uint64))] = True
        in_bucket = np.bincount((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=1 << _BUCKET_BITS)
        return cls(
            hashes[order], np.array(plain, np.int64)[order], -np.log(2 + ranks)[order], max(map(len, pieces)),
            next(i for i in every if model.is_byte(i)), -float(np.log(2 + len(every))), begun,
            bounds_of(in_bucket)[:-1], int(in_bucket.max()), np.array([_spelling(model, i) for i in every], object),
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and where each of those stands among the pieces."""
        last = len(self.hashes) - 1
        at = np.minimum(self.buckets[(hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)], last)
        for _ in range(self.fullest - 1):
            at = np.minimum(at + (self.hashes[at] < hashes), last)
        known = np.flatnonzero(self.hashes[at] == hashes)
        return known, at[known]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose pieces these are."""
        return b"".join(self.spelled[ids].tolist())[1:].decode("utf-8", "replace")


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOTS.bit_length() + 1)).astype(np.int64)


def _spelling(model, piece: int) -> bytes:
    """What a piece stands for in a text; control pieces stand for nothing."""
    if model.is_control(piece) or model.is_unknown(piece):
        return b""
    name = model.id_to_piece(piece)
    return bytes([int(name[3:-1], 16)]) if model.is_byte(piece) else name.replace(_SPACE, " ").encode()


def _hash_text(text: str) -> np.uint64:
    with np.errstate(over="ignore"):
        h = np.uint64(0)
        for c in text:
            h = h * _BASE + np.uint64(ord(c) + 1)
        return mix(np.array([h]))[0]


@dataclass(frozen=True)
class Lattice:
    """The lattices of many words, flat: per character the log probability and token of each piece from there.

    Tokens below 0 are characters written as bytes. ``begins`` marks the words' first characters, ``single`` those
    from which only one piece leads on.
    """

    steps: np.ndarray
    reach: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray
    single: np.ndarray

    @classmethod
    def build(cls, words: list[str], vocabulary: Vocabulary) -> Lattice:
        """The lattices of ``words``, which come longest first."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        bounds = bounds_of(np.fromiter(map(len, words), np.int64, len(words)))
        n = len(chars)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)  # characters to the word's end
        found = []
        inside, rolled = np.arange(n), np.zeros(n, np.uint64)
        for k in range(vocabulary.longest):
            rolled = rolled * _BASE + chars[inside + k] + np.uint64(1)
            hashed = mix(rolled)
            begun = vocabulary.begun[_slot(hashed)]
            inside, rolled, hashed = inside[begun], rolled[begun], hashed[begun]
            known, at = vocabulary.find(hashed)
            found.append((inside[known], at))
            more = left[inside] > k + 1
            inside, rolled = inside[more], rolled[more]
            if not len(inside):
                break
        # From the words' ends backwards: the log mass of all ways to finish from a character. Sorted by
        # their distance to the end, the characters of each distance lie together, in the order of the words.
        # Only the first words are long enough for the next distance, so plain slices line up. Until the end
        # the tables have a row for each length of piece, which keeps every step of the sums contiguous.
        most = len(found)
        order = np.argsort(left.astype(np.uint16) if n and left.max() < 1 << 16 else left, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        weights = np.full((most, n), -np.inf, np.float32)
        tokens = np.zeros((n, most), np.int32)
        for k, (here, at) in enumerate(found):
            weights[k, rank[here]] = vocabulary.weights[at]
            tokens[here, k] = vocabulary.ids[at]
        alone = np.flatnonzero(np.isneginf(weights[0])[rank])
        n_bytes = 1 + (chars[alone] > 0x7F) + (chars[alone] > 0x7FF) + (chars[alone] > 0xFFFF)
        weights[0, rank[alone]] = vocabulary.byte_weight * n_bytes
        tokens[alone, 0] = -chars[alone].astype(np.int64) - 1
        single = np.isfinite(weights).sum(0)[rank] == 1
        of_distance = bounds_of(np.bincount(left)[1:] if n else np.zeros(0, np.int64)).tolist()
        mass, reach = np.zeros(n, np.float32), np.ones((most, n), np.float32)
        for distance, (a, b) in enumerate(zip(of_distance[:-1], of_distance[1:]), 1):
            wide = min(most, distance)
            total = weights[:wide, a:b]
            for k in range(1, wide + (wide < distance)):  # at the word's end nothing is left to cut
                after = of_distance[distance - k - 1]
                total[k - 1] += mass[after : after + b - a]
            top = total.max(0)
            chances = np.exp(total - top)
            whole = chances.sum(0)
            mass[a:b] = top + np.log(whole)
            total -= mass[a:b]
            np.cumsum(chances / whole, 0, out=reach[:wide, a:b])
        weights, reach = (np.ascontiguousarray(table.T)[rank] for table in (weights, reach))
        begins = np.zeros(n, bool)
        begins[bounds[:-1]] = True
        return cls(weights, reach, tokens, bounds[:-1], bounds[1:], begins, single)


def picked(table: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """``table[at, piece]`` of a lattice's table; one flat look-up takes half the time."""
    return table.ravel().take(at * table.shape[1] + piece)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Reproducible numbers between 0 and 1, one per key."""
    return ((mix(keys * _BASE) >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


@dataclass(frozen=True)
class Walk:
    """One random segmentation of every word: its steps in order, and each word's bounds in them."""

    at: np.ndarray
    piece: np.ndarray
    bounds: np.ndarray


def walk(lattice: Lattice, words: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> Walk:
    """Draws a segmentation of each of ``words``, from character ``at`` to its end."""
    active, rounds = np.arange(len(words)), []
    ends, at = lattice.ends[words], at.copy()
    while len(active):
        here = at[active]
        reach = lattice.reach[here]
        drawn = _uniform(seeds[active] + (here - lattice.starts[words[active]]).astype(np.uint64)).astype(np.float32) * reach[:, -1]
        piece = np.minimum((reach <= drawn[:, None]).sum(1), reach.shape[1] - 1)
        rounds.append((active, here, piece))
        at[active] = here + piece + 1
        active = active[at[active] < ends[active]]
    if not rounds:
        return Walk(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64))
    count = np.bincount(np.concatenate([r[0] for r in rounds]), minlength=len(words))
    bounds = bounds_of(count)
    places = np.concatenate([bounds[r[0]] + k for k, r in enumerate(rounds)])
    out_at, out_piece = np.empty(len(places), np.int64), np.empty(len(places), np.int64)
    out_at[places], out_piece[places] = np.concatenate([r[1] for r in rounds]), np.concatenate([r[2] for r in rounds])
    return Walk(out_at, out_piece, bounds)


def _below(bound: float, mass: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The largest noisy value in parts of the tree with log ``mass``, given that none exceeds ``bound``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(drawn)) - mass)


def distinct_samples(lattice: Lattice, words: np.ndarray, walks: list[Walk], first: int, seed: int) -> Iterator[tuple]:
    """Up to ``len(walks)`` distinct segmentations of the text made of ``words``, likeliest draws first.

    Yields ``(characters, pieces, log probability, inclusion probability)`` of each. ``walks`` hold free draws
    for a batch in which the text's first word is number ``first``; there is one for every sample.
    """
    span = lambda w, a=0: slice(w.bounds[first + a], w.bounds[first + len(words)])
    step_logs = lambda at, piece: picked(lattice.steps, at, piece).astype(float)
    # Open parts of the tree: (-largest noisy value, number, sample they leave, step, pieces ruled out there).
    queue: list[tuple] = []
    found: list[tuple] = []
    draw = np.random.Generator(np.random.SFC64(int(seed)))
    noisy = -float(np.log(-np.log(draw.random())))
    at, piece, begin, out = walks[0].at[span(walks[0])], walks[0].piece[span(walks[0])], 0, ()
    logs = step_logs(at, piece)
    for number in range(len(walks)):
        before = np.concatenate([[0.0], np.cumsum(logs)])
        found.append((at, piece, logs, before[-1]))
        # Where another sample can leave this one: any step from the one where it was itself new.
        rest = -np.expm1(np.minimum(logs[begin:], 0.0))
        small = np.flatnonzero(rest < 1e-5)  # too small for a difference to 1: added up piece by piece
        small = small[~lattice.single[at[begin + small]]]
        others = np.exp(lattice.steps[at[begin + small]])
        others[np.arange(len(small)), piece[begin + small]] = 0
        rest[small] = others.sum(1)
        if len(rest) and out:
            left = np.exp(lattice.steps[at[begin]])
            left[[*out, piece[begin]]] = 0  # added up anew, so that nothing is left once all pieces are ruled out
            rest[0] = left.sum()
        with np.errstate(divide="ignore"):
            mass = before[begin:-1] + np.log(np.maximum(rest, 0.0))
        values = _below(noisy, mass, draw.random(len(mass)))
        # No more parts than samples are still wanted can be reached, and one more sets the threshold.
        wanted = len(walks) - number
        best = np.argpartition(-values, wanted)[: wanted + 1] if len(values) > wanted + 1 else np.arange(len(values))
        for k in best[np.isfinite(values[best])]:
            ruled_out = (*out, int(piece[begin])) if k == 0 else (int(piece[begin + k]),)
            heapq.heappush(queue, (-float(values[k]), number, begin + int(k), ruled_out))
        if number + 1 == len(walks) or not queue:
            break
        value, source, begin, out = heapq.heappop(queue)
        noisy = -value
        old_at, old_piece, old_logs, _ = found[source]
        here = old_at[begin]
        chances = np.exp(lattice.steps[here].astype(float))
        chances[list(out)] = 0
        reach = np.cumsum(chances)
        new = int((reach <= draw.random() * reach[-1]).sum())
        # The word in which the samples part is finished on its own; the words after it are a free draw.
        word = int(np.count_nonzero(lattice.begins[old_at[: begin + 1]])) - 1
        inner_at, inner_piece = [here], [new]
        place = here + new + 1
        while place < lattice.ends[words[word]]:
            drawn = draw.random() * lattice.reach[place, -1]
            step = int((lattice.reach[place] <= drawn).sum())
            inner_at.append(place)
            inner_piece.append(step)
            place += step + 1
        later = span(walks[number + 1], word + 1)
        at = np.concatenate([old_at[:begin], inner_at, walks[number + 1].at[later]])
        piece = np.concatenate([old_piece[:begin], inner_piece, walks[number + 1].piece[later]])
        logs = np.concatenate([old_logs[:begin], step_logs(at[begin:], piece[begin:])])
    threshold = -queue[0][0] if queue else -np.inf
    for at, piece, _, log in found:
        yield at, piece, log, float(-np.expm1(-np.exp(min(log - threshold, 700.0))))


def token_ids(tokens: np.ndarray, byte_id: int) -> np.ndarray:
    """Tokens as piece ids, with the characters that have no piece as their UTF-8 bytes."""
    alone = tokens < 0
    if not alone.any():
        return tokens
    chars = (-tokens[alone] - 1).astype(np.uint32)
    count = np.ones(len(tokens), np.int64)
    count[alone] += (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
    ids = np.repeat(tokens, count)
    ids[ids < 0] = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int64) + byte_id
    return ids


def spaced_words(texts: pa.Array) -> pa.Array:
    """The words of each text; every space after the first of several stays with the word that follows."""
    several = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " "))
    if pc.any(several).as_py():
        changed = [_FURTHER_SPACE.sub(_SPACE, text) for text in texts.filter(several).to_pylist()]
        texts = pc.replace_with_mask(texts, several, pa.array(changed, texts.type))
    return pc.split_pattern(texts, " ")


def sample_texts(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> Iterator[list[tuple]]:
    """For each text its distinct segmentations: ``(ids, log probability, inclusion probability)``."""
    for first, last in row_runs(text_bytes(texts)[1], _RUN_BYTES):
        lists = spaced_words(texts.slice(first, last - first).fill_null(""))
        coded = lists.flatten().dictionary_encode()
        distinct = [_SPACE + w for w in coded.dictionary.to_pylist()]
        longest_first = np.argsort(-np.fromiter(map(len, distinct), np.int64, len(distinct)), kind="stable")
        lattice = Lattice.build([distinct[k] for k in longest_first.tolist()], vocabulary)
        words = np.argsort(longest_first)[coded.indices.to_numpy()]
        bounds = bounds_of(pc.list_value_length(lists).to_numpy())
        rows = mix(keys[first:last].astype(np.uint64))
        place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        seeds = [mix(np.repeat(rows, np.diff(bounds)) + place.astype(np.uint64) * _BASE + np.uint64(k)) for k in range(samples)]
        walks = [walk(lattice, words, lattice.starts[words], seed) for seed in seeds]
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            drawn = distinct_samples(lattice, words[a:b], walks, int(a), rows[row])
            yield [(token_ids(picked(lattice.tokens, at, piece), vocabulary.byte_id), log, p) for at, piece, log, p in drawn]


_vocabularies: dict[str, Vocabulary] = {}


def _vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary per worker."""
    if model_file not in _vocabularies:
        _vocabularies[model_file] = Vocabulary.load(model_file)
    return _vocabularies[model_file]


def encode_samples(documents: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """``samples`` distinct segmentations of every whole text of ``documents(doc_id, text)``.

    One row per segmentation: ``doc_id``, ``sample`` from 0 in the order drawn, ``n_tokens``, ``ids``,
    ``log_probability``, ``inclusion`` (the chance to be among the samples, given the best one left out),
    and ``restored``: whether the ids decode to the text. Texts that can be cut in fewer ways have fewer
    rows; null counts as empty text, which has one segmentation, a lone space. ``doc_id`` seeds the noise,
    so equal rows get equal samples. The character U+2581 stands for a space in pieces and decodes to one.
    Other columns are ignored.
    """
    names = ["doc_id", "sample", "n_tokens", "ids", "log_probability", "inclusion", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        for batch in batches:
            keys = batch.column("doc_id").fill_null(0).to_numpy()
            rows: list[tuple] = []
            held = 0
            texts = batch.column("text").fill_null("")
            for row, drawn in enumerate(sample_texts(texts, keys, vocabulary, samples)):
                text = texts[row].as_py()
                for number, (ids, log, inclusion) in enumerate(drawn):
                    rows.append((batch.column("doc_id")[row].as_py(), number, len(ids), ids, log, inclusion, vocabulary.decode(ids) == text))
                    held += len(ids)
                if held > 1_000_000:
                    yield _as_batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _as_batch(rows, names)

    return documents.select("doc_id", "text").mapInArrow(
        encode,
        "doc_id BIGINT, sample INT, n_tokens BIGINT, ids ARRAY<INT>, log_probability DOUBLE, inclusion DOUBLE, restored BOOLEAN",
    )


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    doc_id, sample, n_tokens, ids, log, inclusion, restored = zip(*rows)
    flat = pa.array(np.concatenate(ids).astype(np.int32))
    lists = pa.ListArray.from_arrays(pa.array(bounds_of(np.array(n_tokens)), pa.int32()), flat)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id, pa.int64()), pa.array(sample, pa.int32()), pa.array(n_tokens, pa.int64()), lists,
            pa.array(log, pa.float64()), pa.array(inclusion, pa.float64()), pa.array(restored),
        ],
        names,
    )


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct segmentations of every document of the corpus."""
    return encode_samples(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
