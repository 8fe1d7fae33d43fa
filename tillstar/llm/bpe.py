"""Byte-pair encoding of whole texts with a public vocabulary, and decoding back.

Two tiers: a minimal perfect hash finds pre-tokens that are vocabulary entries themselves; the
others are merged pair by pair, lowest rank first, over linked symbols. Short ones take their
steps side by side, one merge each; long ones use a heap, so a text that is one giant
pre-token costs n log n.

Texts are cut at white space into chunks that encode alike wherever they stand, and each
distinct chunk of a slice is encoded once. Memory follows the slice, not the table.

Defined cases: NULL and empty texts have no ids; text that looks like a special token is
ordinary text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import MIX, RollingHash, byte_view, mixed, slices, utf8, words

NONE = np.int64(2**31 - 1)
SLICE_BYTES = 8 << 20
LONG = 48
#: How the byte-level vocabularies split a text into pre-tokens.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1 without a gap.

    Keys fall into small buckets. Each bucket holds the seed of a hash that takes its keys to
    free places, or, for a single key, that place itself (as -1 - place).
    """

    def __init__(self, keys: np.ndarray):
        self.n, self.buckets = max(len(keys), 1), len(keys) // 3 + 1
        bucket = self._bucket(keys)
        self.move, self.keys, self.at = np.zeros(self.buckets, np.int64), np.zeros(self.n, np.uint64), np.full(self.n, -1)
        free, rng = np.ones(self.n, bool), np.random.default_rng(1)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(cuts)
        for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own = order[cuts[b] : cuts[b + 1]]
            while True:
                moves = rng.integers(0, self.n, 64)
                to = np.sort(self._place(keys[own][:, None], moves), axis=0)
                fits = np.flatnonzero(free[to].all(axis=0) & (np.diff(to, axis=0) > 0).all(axis=0))
                if len(fits):
                    break
            self.move[b] = moves[fits[0]]
            to = self._place(keys[own], moves[fits[:1]])
            free[to], self.keys[to], self.at[to] = False, keys[own], own
        single = np.flatnonzero(sizes == 1)
        own, to = order[cuts[single]], np.flatnonzero(free)[: len(single)]
        self.move[single], self.keys[to], self.at[to] = -1 - to, keys[own], own

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) % np.uint64(self.buckets)).astype(np.int64)

    def _place(self, keys: np.ndarray, move: np.ndarray) -> np.ndarray:
        return (mixed(keys + (move.astype(np.uint64) + np.uint64(1)) * MIX) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions in the keys given at first; -1 for others."""
        move = self.move[self._bucket(keys)]
        slot = np.where(move < 0, -1 - move, self._place(keys, move))
        return np.where(self.keys[slot] == keys, self.at[slot], -1)


class Vocabulary:
    """Merges and entries of a byte-pair vocabulary.

    ``first`` and ``last`` are the symbols of the 256 bytes inside and at the end of a
    pre-token, ``merges`` lists (left, right, merged) by rank, ``whole`` the entries that are
    pre-tokens themselves: their bytes and ids.
    """

    def __init__(self, first: np.ndarray, last: np.ndarray, merges: np.ndarray, rank: np.ndarray, whole: dict[bytes, int]):
        self.first, self.last, self.merged, self.rank = first, last, merges[:, 2], rank
        self.pairs = PerfectHash(self._pair(merges[:, 0], merges[:, 1]))
        words = list(whole)
        ends = np.cumsum([0, *map(len, words)])
        self.entries = PerfectHash(RollingHash(np.frombuffer(b"".join(words), np.uint8)).of(ends[:-1], ends[1:]))
        self.entry_ids = np.array(list(whole.values()), np.int64)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair over its place in the list; NONE for pairs that don't merge."""
        found = self.pairs.find(self._pair(left, right))
        return np.where(found >= 0, self.rank[found] << 32 | found, NONE << 32)

    @cached_property
    def merge_of(self) -> dict[int, int]:
        """What :meth:`_merge` gives for every pair that merges, for single look-ups."""
        found = self.pairs.at[self.pairs.at >= 0]
        return dict(zip(self.pairs.keys[self.pairs.at >= 0].tolist(), (self.rank[found] << 32 | found).tolist(), strict=True))

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pre-tokens that lie end to end in ``data``, and how many each has."""
        starts = np.r_[0, ends[:-1]]
        entry = self.entries.find(RollingHash(data).of(starts, ends))
        counts, parts = np.ones(len(ends), np.int64), [(np.flatnonzero(entry >= 0), self.entry_ids[entry[entry >= 0]])]
        missing = np.flatnonzero(entry < 0)
        size = (ends - starts)[missing]
        symbols = self.first[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        for word in missing[size > LONG]:
            ids = self._by_heap(symbols[starts[word] : ends[word]].tolist())
            counts[word] = len(ids)
            parts.append((np.full(len(ids), word), np.array(ids)))
        for words, ids, each in self._side_by_side(symbols, starts, ends, missing[size <= LONG]):
            counts[words] = each
            parts.append((np.repeat(words, each), ids))
        word, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        return ids[np.argsort(word, kind="stable")], counts

    def _side_by_side(self, symbols, starts, ends, words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yields words as they are done: their numbers, ids and counts. Each step merges one pair in each word."""
        if not len(words):
            return
        size = (ends - starts)[words]
        at = np.cumsum(size) - size
        own = symbols[np.arange(size.sum()) + np.repeat(starts[words] - at, size)]
        best = np.full(len(own), NONE << 32)
        best[:-1] = self._merge(own[:-1], own[1:])
        best[at + size - 1] = NONE << 32
        while len(words):
            least = np.minimum.reduceat(best, at)
            done = least >= NONE << 32
            if done.any():
                of = np.repeat(done, size)
                yield words[done], own[of], size[done]
                own, best = own[~of], best[~of]
                words, size, least = words[~done], size[~done], least[~done]
                at = np.cumsum(size) - size
                if not len(words):
                    return
            hit = np.flatnonzero(best == np.repeat(least, size))
            word = np.searchsorted(at, hit, side="right") - 1
            p = hit[np.r_[True, word[1:] != word[:-1]]]  # the leftmost of equal pairs
            own[p] = self.merged[least & 0xFFFFFFFF]
            keep = np.ones(len(own), bool)
            keep[p + 1] = False
            own, best = own[keep], best[keep]
            step = np.arange(len(p))
            p, at, size = p - step, at - step, size - 1
            inner = p < at + size - 1
            best[p] = NONE << 32
            best[p[inner]] = self._merge(own[p[inner]], own[p[inner] + 1])
            inner = p > at
            best[p[inner] - 1] = self._merge(own[p[inner] - 1], own[p[inner]])

    def _by_heap(self, own: list[int]) -> list[int]:
        n, merge_of, merged = len(own), self.merge_of, self.merged
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        best = self._merge(np.array(own[:-1]), np.array(own[1:])).tolist()
        heap = [(b, i, own[i], own[i + 1]) for i, b in enumerate(best) if b < NONE << 32]
        heapq.heapify(heap)
        while heap:
            b, i, left, right = heapq.heappop(heap)
            j = after[i]
            if own[i] != left or j >= n or own[j] != right:
                continue
            own[i], own[j], after[i] = int(merged[b & 0xFFFFFFFF]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x in (before[i], i):
                y = after[x] if x >= 0 else n
                if y < n and (b := merge_of.get(own[x] << 32 | own[y])) is not None:
                    heapq.heappush(heap, (b, x, own[x], own[y]))
        return [x for x in own if x >= 0]


def chunks(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text cut before its runs of white space; and the number of chunks of each text.

    No pre-token crosses such a cut, nor does what follows a cut change what precedes it.
    """
    data, offsets = byte_view(column)
    space = ASCII_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    wide = at[data[at - 1] >= 0x80] if len(at) else at
    if len(wide):  # other white space before the run belongs to it
        last3 = [data[np.maximum(wide - k, 0)].astype(np.int64) for k in (3, 2, 1)]
        point = (last3[0] & 15) << 12 | (last3[1] & 63) << 6 | last3[2] & 63
        white = (last3[1] == 0xC2) & np.isin(last3[2], [0x85, 0xA0])
        white |= (last3[0] >= 0xE0) & ((point >= 0x2000) & (point <= 0x200A) | np.isin(point, [0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
        cut[wide[white]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut[:-1])
    per_text = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
    ends = np.r_[starts, len(data)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())]), per_text


def pretoken_ids(vocabulary: Vocabulary, pattern: regex.Pattern, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of short texts one after the other, and how many each has."""
    found = [pattern.findall(t) for t in texts]
    each = np.array([len(f) for f in found], np.int64)
    flat = pa.array([t for f in found for t in f], pa.large_string())
    if not len(flat):
        return np.zeros(0, np.int64), each
    data, offsets = byte_view(flat)
    ids, counts = vocabulary.encode(data, offsets[1:])
    sums = np.r_[0, np.cumsum(counts)]
    stops = np.cumsum(each)
    return ids, sums[stops] - sums[stops - each]


def spread(ids: np.ndarray, counts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of entries given by number, and how many each has."""
    each = counts[index]
    first = (np.cumsum(counts) - counts)[index]
    return ids[np.arange(each.sum()) + np.repeat(first - (np.cumsum(each) - each), each)], each


def sums_of(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Sum of each text's values, which lie one after the other."""
    total = np.r_[0, np.cumsum(values)]
    stops = np.cumsum(per_text)
    return total[stops] - total[stops - per_text]


class ByteEncoder:
    """Encodes and decodes texts by a file of ranks (base64 token and rank on each line)."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        merges = [(tokens[t[:k]], tokens[t[k:]], i) for t, i in tokens.items() for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens]
        symbols = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        table = np.array(merges, np.int64)
        self.vocabulary = Vocabulary(symbols, symbols, table, table[:, 2], tokens)
        self.pattern = regex.compile(BYTE_PATTERN)
        known = {i: t for t, i in tokens.items()}
        self.tokens = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        parts, per_text = chunks(texts)
        coded = parts.dictionary_encode()
        ids, counts = pretoken_ids(self.vocabulary, self.pattern, coded.dictionary.to_pylist())
        ids, each = spread(ids, counts, coded.indices.to_numpy().astype(np.int64))
        return ids, sums_of(each, per_text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        parts, per_text = chunks(texts)
        coded = parts.dictionary_encode()
        counts = pretoken_ids(self.vocabulary, self.pattern, coded.dictionary.to_pylist())[1]
        return sums_of(counts[coded.indices.to_numpy()], per_text)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of texts whose ids lie one after the other."""
        return joined(self.tokens, ids, counts)


def joined(entries: pa.Array, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """For each text the entries of its ids in one; ids of all texts lie one after the other."""
    data, offsets = byte_view(entries.take(pa.array(ids)))
    raw, stops = data.tobytes(), offsets[np.r_[0, np.cumsum(counts)]].tolist()
    return [raw[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]


class WordEncoder:
    """Encodes texts by a tokenizer file with lower-cased words and end-of-word symbols, as its library does."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        ids = model["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        table = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        # The file names each byte by a character: itself where printable, else one from 256 upwards.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        first, last = (np.array([ids[names[b] + end] for b in range(256)], np.int64) for end in ("", "</w>"))
        self.vocabulary = Vocabulary(first, last, table, np.arange(len(table)), {})
        bytes_of = {c: b for b, c in names.items()}
        words = [bytes(bytes_of[c] for c in t[:-4]) for t in ids if t.endswith("</w>") and len(t) > 4 and set(t[:-4]) <= set(bytes_of)]
        ends = np.cumsum([len(w) for w in words])
        found, counts = self.vocabulary.encode(np.frombuffer(b"".join(words), np.uint8), ends)
        whole = {w: int(i) for w, i, n in zip(words, found[np.cumsum(counts) - 1], counts, strict=True) if n == 1}
        self.vocabulary = Vocabulary(first, last, table, np.arange(len(table)), whole)
        self.pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    @staticmethod
    def normal(texts: list[str]) -> list[str]:
        """Composed and lower-cased character by character."""
        joined = unicodedata.normalize("NFC", "\n".join(texts))
        return ("".join(map(str.lower, joined)) if "\u03a3" in joined else joined.lower()).split("\n")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        found, per_text = words(texts, lower=True)
        coded = found.dictionary_encode()
        ids, counts = pretoken_ids(self.vocabulary, self.pattern, self.normal(coded.dictionary.to_pylist()) if len(coded.dictionary) else [])
        ids, each = spread(ids, counts, coded.indices.to_numpy().astype(np.int64))
        return ids, sums_of(each, per_text)


@functools.lru_cache(maxsize=4)
def encoder(kind, content: bytes):
    """The encoder of a vocabulary file; a session builds it once and broadcasts it (a few MB)."""
    return kind(content)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def round_trips(documents: DataFrame, ranks: bytes) -> DataFrame:
    """For each document the number and digest of its ids, and the digest of the bytes they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space), decoded_sha256.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder(ByteEncoder, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        decimal = pa.array([b" %d" % i for i in range(len(coder.tokens))], pa.large_binary())
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                ids, counts = coder.encode(part)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)), pa.array(counts),
                    pa.array([hashlib.sha256(x[1:]).hexdigest() for x in joined(decimal, ids, counts)], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in coder.decode(ids, counts)], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ids (array) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(encoder(ByteEncoder, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                ids, counts = shared.value.encode(part)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), lists], ["doc_id", "ids"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")
