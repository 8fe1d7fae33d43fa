"""Scores documents by a word-pair language model held in a log-frequency Bloom filter.

Counts of words and of neighbouring pairs are summed over all training documents. Each count
is rounded down to one of a few growing levels, and the n-gram enters the filter once for
every level up to its own. Probing level after level until a miss gives the count back, never
too low, and too high only by a false hit. The filter gets ``BITS_PER_KEY`` bits for every entry
counted, so false hits stay as rare in a large corpus as in a small one.

The filter is cut into chunks by ranges of the n-grams' hashes. A small one is broadcast whole. Of a
larger one no task holds more than a chunk: the n-grams of the documents are sent to their
chunks, and the counts back to the documents.

A word's probability mixes the pair estimate count(before, word) / count(before) with the
smoothed word estimate. Beside it stands a base score from exact word counts: the most frequent
words (a fixed number) are broadcast, all others are joined by shuffle.

Defined cases: NULL and blank texts hold the end token alone. Rows without id train. Documents
that share an id share their scores' sums, so ids should be unique.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import MIX, RollingHash, byte_view, mixed, slices, utf8, words
from tillstar.session import new_run_folder

SLICE_BYTES = 16 << 20
#: Text hashed at once; hashing takes some 40 times its size in memory.
HASHED_BYTES = 1 << 20
#: The largest filter that is broadcast whole.
SHARED_BITS = 1 << 31
CHUNK_BITS = 1 << 22
PROBES = 4
BITS_PER_KEY = 12
#: N-grams that a task gathers before it deals them out to their chunks.
DEALT = 1 << 20
#: N-grams that are looked up, or sent on to Spark, at once.
AT_ONCE = 1 << 16
FREQUENT = 1 << 17
#: Share of the pair estimate. Held-out documents of 0.3 and 3 million training tokens are likeliest at 0.4, of 22 million at 0.5.
PAIR_WEIGHT = 0.4
END = np.uint64(0x45D9F3B3335B369)
#: Counts that the filter tells apart: every integer at first, then steps of a fifth.
LEVELS = np.unique(np.floor(1.2 ** np.arange(220)).astype(np.int64))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and then its end, and how many each text has."""
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, part in slices(texts, HASHED_BYTES):
        flat, per_text = words(part, lower=True)
        data, offsets = byte_view(flat.cast(pa.large_string()))
        tokens.append(np.insert(RollingHash(data).of(offsets[:-1], offsets[1:]), np.cumsum(per_text), END))
        sizes.append(per_text + 1)
    return np.concatenate(tokens), np.concatenate(sizes)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; texts start behind an end."""
    before = np.r_[END, tokens[:-1]] if len(tokens) else tokens
    return mixed(before * MIX + tokens)


def level_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVELS, counts, side="right")


def chunk_of(grams: np.ndarray, chunks: int) -> np.ndarray:
    """The chunk of each n-gram, by the range of its hash."""
    return ((mixed(grams) >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)).astype(np.int64)


def entry(grams: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """The hash of each n-gram's entry for a level."""
    return mixed(grams + np.asarray(level, np.uint64) * MIX)


def first_place(entries: np.ndarray) -> np.ndarray:
    """The first bit of each entry, to be cut to its chunk."""
    return mixed(entries + MIX)


def next_step(entries: np.ndarray) -> np.ndarray:
    """How far each entry's bits lie apart."""
    return mixed(entries ^ MIX) | np.uint64(1)


def in_chunk(places: np.ndarray) -> np.ndarray:
    return (places & np.uint64(CHUNK_BITS - 1)).astype(np.int64)


def fill(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bytes of a chunk with these n-grams."""
    bits = np.zeros(CHUNK_BITS, bool)
    step = np.arange(levels.sum(dtype=np.int64)) - np.repeat(np.cumsum(levels, dtype=np.int64) - levels, levels) + 1
    entries = entry(np.repeat(grams, levels), step)
    place, apart = first_place(entries), next_step(entries)
    for _ in range(PROBES):
        bits[in_chunk(place)] = True
        place = place + apart
    return np.packbits(bits, bitorder="little")


class CountFilter:
    """Reads counts from the bytes of all chunks, or from one chunk for the n-grams that belong there.

    Frequent n-grams take many probes and stand in most texts, so the levels of those in ``often`` are read once.
    """

    def __init__(self, data: np.ndarray, often: np.ndarray | None = None):
        self.data, self.often = data, None
        if often is not None and len(often):
            often = np.sort(often)
            self.kept = self.levels(often)
            self.often = often

    def levels(self, grams: np.ndarray) -> np.ndarray:
        return np.concatenate([self._levels(grams[i : i + AT_ONCE]) for i in range(0, max(len(grams), 1), AT_ONCE)])

    def _levels(self, grams: np.ndarray) -> np.ndarray:
        if self.often is None:
            return self._probe(grams)
        place = np.minimum(np.searchsorted(self.often, grams), len(self.often) - 1)
        found, others = self.kept[place], np.flatnonzero(self.often[place] != grams)
        found[others] = self._probe(grams[others])
        return found

    def _probe(self, grams: np.ndarray) -> np.ndarray:
        found, alive = np.zeros(len(grams), np.uint8), np.arange(len(grams))
        start = chunk_of(grams, len(self.data) * 8 // CHUNK_BITS) * CHUNK_BITS
        for level in range(1, len(LEVELS) + 1):
            entries = entry(grams, level)
            place = first_place(entries)
            # Most misses show at the first bit, so only its hits are probed further.
            hit = np.flatnonzero(self._set(start + in_chunk(place)))
            place, apart, held = place[hit], next_step(entries[hit]), np.ones(len(hit), bool)
            for _ in range(PROBES - 1):
                place = place + apart
                held &= self._set(start[hit] + in_chunk(place))
            hit = hit[held]
            if not len(hit):
                break
            alive, grams, start = alive[hit], grams[hit], start[hit]
            found[alive] = level
        return found

    def _set(self, at: np.ndarray) -> np.ndarray:
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def counts_at(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share each level."""
    return ((np.r_[0, LEVELS] + np.r_[0, LEVELS[1:] - 1, LEVELS[-1]]) / 2)[levels]


def by_chunk(grams: np.ndarray, chunks: int, *others: np.ndarray) -> list[pa.Array]:
    """A row for each chunk: its number, then its n-grams and their values in ``others`` as bytes."""
    chunk = chunk_of(grams, chunks)
    order = np.argsort(chunk, kind="stable")
    number, first = np.unique(chunk[order], return_index=True)
    ends = np.r_[first, len(grams)]
    return [pa.array(number), *(pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x[order])])
                                for x in (grams, *others))]


def joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values in all rows of a column of bytes."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, pair, n): how often each word and each pair occurs in the texts, from the shared folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(utf8(batch.column(0)), SLICE_BYTES):
                tokens, _ = token_hashes(part)
                for pair, grams in ((False, tokens), (True, pair_hashes(tokens))):
                    gram, n = np.unique(grams, return_counts=True)
                    counted = pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(np.full(len(gram), pair)), pa.array(n)], ["gram", "pair", "n"])
                    yield from (counted.slice(i, AT_ONCE) for i in range(0, len(gram), AT_ONCE))

    folder = new_run_folder(texts.sparkSession, "language-model")
    texts.mapInArrow(run, "gram long, pair boolean, n long").groupBy("gram", "pair").agg(F.sum("n").alias("n")).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def deal_counts(counts: DataFrame, chunks: int) -> DataFrame:
    """(chunk, grams, levels): what each chunk of the filter has to hold, in a few rows a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> pa.RecordBatch:
            grams, levels = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_arrays(by_chunk(grams, chunks, levels), ["chunk", "grams", "levels"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column(0).to_numpy().view(np.uint64), level_of(batch.column(1).to_numpy()).astype(np.uint8)))
            if sum(len(g) for g, _ in held) >= DEALT:
                yield dealt()
                held = []
        if held:
            yield dealt()

    return counts.select("gram", "n").mapInArrow(run, "chunk long, grams binary, levels binary")


def collect_filter(dealt: DataFrame, chunks: int) -> np.ndarray:
    """The bytes of all chunks, on the driver."""

    def run(table: pa.Table) -> pa.Table:
        bits = fill(joined(table["grams"], np.uint64), joined(table["levels"], np.uint8))
        return pa.table({"chunk": table["chunk"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    data = np.zeros((chunks, CHUNK_BITS // 8), np.uint8)
    for r in dealt.groupBy("chunk").applyInArrow(run, "chunk long, bits binary").toLocalIterator():
        data[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    return data.reshape(-1)


def score_by_chunk(rows: DataFrame, dealt: DataFrame, chunks: int, score: Callable, schema: str) -> DataFrame:
    """``score`` over all rows, with counts from a filter of which each task holds one chunk.

    Documents that ask together form a slice. Each keeps a row of its own: Parquet and Arrow hold many
    rows at once, so a slice in one row would fill an executor's memory.
    """
    spark, kind = rows.sparkSession, rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES // 4):
                tokens, per_text = token_hashes(part)
                ends = pa.py_buffer((np.r_[0, np.cumsum(per_text)] * tokens.itemsize).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex] * len(part)), batch.column(0).slice(at, len(part)), batch.column(2).slice(at, len(part)),
                    pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(tokens)])], ["slice", "id", "held", "tokens"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else []
            for start, end in zip(starts, [*starts[1:], len(names)], strict=True):
                tokens = joined(batch.column(1).slice(start, end - start), np.uint64)
                chunk, grams = by_chunk(np.unique(np.r_[tokens, pair_hashes(tokens)]), chunks)
                yield pa.RecordBatch.from_arrays([chunk, pa.array([names[start]] * len(chunk)), grams], ["chunk", "slice", "asked"])

    def answer(table: pa.Table) -> pa.Table:
        model = CountFilter(fill(joined(table["grams"], np.uint64), joined(table["levels"], np.uint8)))
        asked = table.select(["slice", "asked"]).filter(table["slice"].is_valid())
        found = model.levels(joined(asked["asked"], np.uint64))
        ends = np.r_[0, np.cumsum(pc.binary_length(asked["asked"]).to_numpy(), dtype=np.int64) // 8].astype(np.int32)
        levels = pa.Array.from_buffers(pa.binary(), len(asked), [None, pa.py_buffer(ends), pa.py_buffer(found)])
        return pa.table({"slice": asked["slice"], "grams": asked["asked"], "levels": levels})

    def finish(table: pa.Table) -> pa.Table:
        grams, levels = joined(table["grams"], np.uint64), joined(table["levels"], np.uint8)
        order = np.argsort(grams)
        grams, levels = grams[order], levels[order]
        own = table.filter(table["tokens"].is_valid())
        sizes = pc.binary_length(own["tokens"]).to_numpy().astype(np.int64) // grams.itemsize
        ids, held = (own[c].combine_chunks() for c in ("id", "held"))
        return pa.Table.from_batches([score(ids, held, joined(own["tokens"], np.uint64), sizes, lambda x: levels[np.searchsorted(grams, x)])])

    folder = new_run_folder(spark, "token-slices")  # stored, so that a slice keeps its name when a task runs again
    rows.mapInArrow(cut, f"slice string, id {kind}, held boolean, tokens binary").write.parquet(folder)
    cuts = spark.read.parquet(folder)
    asked = cuts.select("slice", "tokens").mapInArrow(ask, "chunk long, slice string, asked binary")
    answers = (dealt.unionByName(asked, allowMissingColumns=True).groupBy("chunk")
               .applyInArrow(answer, "slice string, grams binary, levels binary"))
    return cuts.unionByName(answers, allowMissingColumns=True).groupBy("slice").applyInArrow(finish, schema)


def score_documents(documents: DataFrame, held_out, bits: int = SHARED_BITS) -> DataFrame:
    """Scores all documents by a model of those for which the condition ``held_out`` isn't true.

    A filter of up to ``bits`` bits is broadcast, a larger one stays dealt out by chunk.
    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (exact word counts) and score (the model), both log10 probabilities.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = count_grams(rows.filter(~F.col("held_out")).select("text"))
    single = counts.filter(~F.col("pair")).select("gram", "n")
    sizes = (counts.groupBy("pair", F.least("n", F.lit(10_000)).alias("least"))
             .agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).collect())  # at most 20,000 rows
    total, kinds = (sum(r[c] for r in sizes if not r["pair"]) for c in ("total", "kinds"))
    keys = sum(r["kinds"] * (int(level_of(r["least"])) if r["least"] < 10_000 else len(LEVELS)) for r in sizes)
    chunks = max(1, -(-keys * BITS_PER_KEY // CHUNK_BITS))
    spread = total + 0.5 * (kinds + 1)
    top = sorted((r["gram"], r["n"]) for r in single.orderBy(F.desc("n"), "gram").limit(FREQUENT).collect())
    common = spark.sparkContext.broadcast(np.array(top, np.int64).reshape(-1, 2))

    def score(ids: pa.Array, held: pa.Array, tokens: np.ndarray, per_text: np.ndarray, levels: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        frequent, times = common.value.T
        word, of = np.unique(tokens, return_inverse=True)
        pair, of_pair = np.unique(pair_hashes(tokens), return_inverse=True)
        seen = counts_at(levels(word))
        before = np.r_[seen[np.searchsorted(word, END)], seen[of[:-1]]]
        single = (seen[of] + 0.5) / spread
        both = np.minimum(counts_at(levels(pair))[of_pair], before) / np.maximum(before, 1)
        value = np.log10(np.where(before > 0, (1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * both, single))
        place = np.minimum(np.searchsorted(frequent, word.view(np.int64)), max(len(frequent) - 1, 0))
        known = frequent[place] == word.view(np.int64) if len(frequent) else np.zeros(len(word), bool)
        base = np.where(known, np.log10((times[place] + 0.5) / spread), 0.0) if len(frequent) else np.zeros(len(word))
        starts = np.cumsum(per_text) - per_text
        rare = ~known[of]
        lists = np.r_[0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))]
        return pa.RecordBatch.from_arrays([
            ids, held, pa.array(per_text), pa.array(np.add.reduceat(known[of].astype(np.int64), starts)),
            pa.array(np.add.reduceat(base[of], starts)), pa.array(np.add.reduceat(value, starts)),
            pa.ListArray.from_arrays(lists.astype(np.int32), pa.array(tokens[rare].view(np.int64)))],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "base_score double, score double, rare array<long>")
    dealt = deal_counts(counts, chunks)
    if chunks * CHUNK_BITS <= bits:
        shared = spark.sparkContext.broadcast(CountFilter(collect_filter(dealt, chunks), np.array([gram for gram, _ in top], np.int64).view(np.uint64)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, part in slices(utf8(batch.column(1)), SLICE_BYTES // 4):
                    yield score(batch.column(0).slice(at, len(part)), batch.column(2).slice(at, len(part)), *token_hashes(part), shared.value.levels)

        scores = rows.mapInArrow(run, schema)
    else:
        scores = score_by_chunk(rows, dealt, chunks, score, schema)
    folder = new_run_folder(spark, "scores")
    scores.write.parquet(folder)
    scored = spark.read.parquet(folder)
    value = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(spread)))
    rare = (scored.select("doc_id", F.explode("rare").alias("gram")).join(single, "gram", "left")
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.sum(value).alias("_score"), F.count("n").alias("_known")))
    return (scored.join(rare, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("_score", F.lit(0.0))).alias("base_score"), "score"))
