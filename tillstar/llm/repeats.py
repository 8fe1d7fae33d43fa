"""Finds and removes passages that repeat across or within documents, by prefix-free parsing.

A passage is any string of ``length`` bytes. The first place where it occurs (smallest id,
then smallest offset) stays; every later place is repeated text.

1. *Parse.* A rolling hash over short grams picks triggers: in each window of ``length``
   bytes the gram with the smallest hash. Windows in a row with the same trigger make up a
   phrase, which overlaps its neighbour by ``length - 1`` bytes. Equal windows have equal
   triggers wherever they stand (the leftmost of equal grams), so all copies of a window lie in phrases of one trigger.
2. *Dictionary.* Only triggers that occur more than once go on. Of equal phrases the first
   occurrence joins the dictionary; all windows of the others are repeats.
3. *Suffix arrays.* Phrases that share a trigger but differ may still share windows. Their
   texts are put in suffix order (compared over ``length`` bytes), where equal windows are
   neighbours and the first of each run is the first in the corpus.

Nothing is gathered in one place: a task sends each trigger at most once, however many of
its documents hold it, and a trigger with very many different phrases is dealt over many
suffix arrays whose first windows then meet by hash.

Defined cases: NULL text is empty and texts shorter than ``length`` hold no passage. Rows of
one id count as one document seen several times and get the same result. A row without id
counts as the earliest and stays whole. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.text import RollingHash, byte_view, sliding_minimum, slices, utf8
from tillstar.session import new_run_folder

GRAM = 32
SLICE_BYTES = 1 << 20
#: Most phrases of one trigger in one suffix array; more are dealt over several.
ARRAY_PHRASES = 4096

PHRASES = "trigger long, phrase long, doc_id long, start int, n int, known boolean"


def _phrases(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of many texts: trigger, phrase hash, row, start, number of windows."""
    data, offsets = byte_view(column)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = RollingHash(data)
    grams = hashes.of_all(GRAM)
    place = np.uint64(0xFFFFFFFF)  # of equal grams the leftmost counts
    least = sliding_minimum((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    within = np.zeros(len(least) + 1, np.int32)  # windows that lie inside one text
    whole = np.diff(offsets) >= length
    np.add.at(within, offsets[:-1][whole], 1)
    np.add.at(within, offsets[1:][whole] - length + 1, -1)
    within = np.cumsum(within[:-1]) > 0
    change = least[1:] != least[:-1]
    first, last = within.copy(), within.copy()
    first[1:] &= change | ~within[:-1]
    last[:-1] &= change | ~within[1:]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    row = np.searchsorted(offsets, first, side="right") - 1
    return grams[least[first] & place], hashes.of(first, last + length), row, first - offsets[row], last - first + 1


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def parse_phrases(length: int):
    """A task's phrases. Of the phrases of one trigger in a slice only the first still has to meet
    those of other slices; that the others' trigger occurs elsewhere is known already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                trigger, phrase, row, start, n = _phrases(part, length)
                if not len(trigger):
                    continue
                _, first, times = np.unique(trigger, return_index=True, return_counts=True)
                known = np.ones(len(trigger), bool)
                known[first[times == 1]] = False
                sent = np.zeros(len(trigger), bool)
                sent[first] = True
                where = np.where(sent, trigger, phrase ^ (row * 64 + start).astype(np.uint64)).view(np.int64)
                yield _table("meet trigger phrase doc_id start n known", where, trigger.view(np.int64), phrase.view(np.int64),
                             ids.take(pa.array(row + at)), start.astype(np.int32), n.astype(np.int32), known)

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by meeting key: those whose trigger occurs more than once."""
    held: pa.RecordBatch | None = None
    met = False  # whether the held last row equals the one before it

    def keep(rows: pa.RecordBatch, more: np.ndarray) -> pa.RecordBatch:
        known = rows.column(6).to_numpy(zero_copy_only=False)
        return rows.filter(pa.array(known | more)).select([1, 2, 3, 4, 5])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        key = rows.column(0).to_numpy()
        same = key[1:] == key[:-1]
        more = np.zeros(len(key), bool)
        more[1:] |= same
        more[:-1] |= same
        more[0] |= met
        yield keep(rows.slice(0, len(key) - 1), more[:-1])
        held, met = rows.slice(len(key) - 1), bool(more[-1])
    if held:
        yield keep(held, np.array([met]))


def _cut_phrases(length: int, id_at: int, text_at: int):
    """The text of each listed phrase of each document; the list is the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column(batch.num_columns - 1), batch.column(id_at).cast(pa.int64())
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy().astype(np.int64))
            if not len(rows):
                continue
            trigger, deal, start, n = lists.flatten().flatten()
            data, offsets = byte_view(utf8(batch.column(text_at)))
            begin = offsets[rows] + start.to_numpy()
            size = n.to_numpy().astype(np.int64) + length - 1
            for k in range(0, len(rows), 20_000):
                part = slice(k, k + 20_000)
                ends = np.cumsum(size[part])
                take = np.arange(ends[-1]) + np.repeat(begin[part] - (ends - size[part]), size[part])
                text = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes()),
                                                                      pa.py_buffer(data[take].tobytes())])
                yield _table("trigger deal doc_id start text", trigger[part], deal[part],
                             ids.take(pa.array(rows[part])), start[part], text)

    return run


def _first_windows(length: int):
    """From phrases grouped by trigger and deal: the windows that occur there for the first time.

    Rows: doc_id, start, n and window. For dealt triggers each window has a row and its hash there,
    by which it meets its equals; else ``window`` is the place itself.
    """

    def place(ids: pa.Array, start: np.ndarray) -> pa.Array:
        both = np.stack([ids.fill_null(-1).to_numpy(), start.astype(np.int64)], axis=1)
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both.tobytes())]).cast(pa.binary())

    def order(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("start", "ascending")], null_placement="at_start"))
        text = rows.column(4)
        ends = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, text.offset * 4).astype(np.int64)
        data = np.frombuffer(text.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        n = np.diff(ends) - length + 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = ends[row] + offset
        suffixes = np.ndarray((len(data) - length + 1,), f"S{length}", data.tobytes(), strides=(1,))[at]
        array = np.argsort(suffixes, kind="stable")
        ordered = suffixes[array]
        first = np.ones(len(array), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        new = np.zeros(len(array), bool)
        new[array[first]] = True
        dealt = rows.column(1).to_numpy()[row] > 0
        ids, starts = rows.column(2), rows.column(3).to_numpy()
        begins = new & ~dealt
        begins[1:] &= ~(new[:-1] & (row[1:] == row[:-1]))
        ends_run = new & ~dealt
        ends_run[:-1] &= ~(new[1:] & (row[1:] == row[:-1]))
        a, b = np.flatnonzero(begins), np.flatnonzero(ends_run)
        yield _table("doc_id start n window", ids.take(pa.array(row[a])), (starts[row[a]] + offset[a]).astype(np.int32),
                     (b - a + 1).astype(np.int32), place(ids.take(pa.array(row[a])), starts[row[a]] + offset[a]))
        one = np.flatnonzero(new & dealt)
        if len(one):
            digests = [hashlib.blake2b(suffixes[i].ljust(length, b"\0"), digest_size=20).digest() for i in one]
            yield _table("doc_id start n window", ids.take(pa.array(row[one])), (starts[row[one]] + offset[one]).astype(np.int32),
                         np.ones(len(one), np.int32), pa.array(digests, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in (batch.slice(k, 4000) for k in range(0, batch.num_rows, 4000)):
                rows = pa.Table.from_batches([*held, part]).combine_chunks().to_batches()[0]
                trigger, deal = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                other = np.flatnonzero((trigger != trigger[-1]) | (deal != deal[-1]))  # the last group may go on
                cut = int(other[-1]) + 1 if len(other) else 0
                if cut:
                    yield from order(rows.slice(0, cut))
                held = [rows.slice(cut)]
        if held:
            yield from order(held[0])

    return run


def _spans(start: np.ndarray, n: np.ndarray, first: np.ndarray, size: int, length: int) -> np.ndarray:
    """The repeated spans of a text of ``size`` bytes: windows listed, unless listed as first too."""
    marks = np.zeros((2, size + 2), np.int32)
    for kind in (0, 1):
        of = first == kind
        np.add.at(marks[kind], start[of], 1)
        np.add.at(marks[kind], start[of] + n[of], -1)
    inside = np.cumsum(marks, axis=1) > 0
    edge = np.diff(np.r_[False, inside[0] & ~inside[1], False].astype(np.int8))
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + length - 1
    apart = a[1:] > b[:-1]  # runs of windows that overlap or touch cover one span
    return np.stack([a[np.r_[True, apart]], b[np.r_[apart, True]]], axis=1) if len(a) else np.zeros((0, 2), np.int64)


def _cut(text_at: int, length: int):
    """For each row of a batch whose last column lists windows: its text's bytes, spans and remaining bytes."""

    def run(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, bytes]]:
        data, offsets = byte_view(utf8(batch.column(text_at)))
        lists = batch.column(batch.num_columns - 1)
        first, start, n = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
        raw, done = data.tobytes(), 0
        for k, count in enumerate(lists.value_lengths().fill_null(0).to_pylist()):
            text = raw[offsets[k] : offsets[k + 1]]
            own, done = slice(done, done + count), done + count
            spans = _spans(start[own], n[own], first[own], len(text), length) if count else np.zeros((0, 2), np.int64)
            edges = [0, *spans.ravel().tolist(), len(text)]
            yield text, spans, b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True))

    return run


def _beside(documents: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """``documents`` with the list of each id in column ``name``, their last.

    All columns come along each time, so that every such join reads one shuffle of the texts.
    """
    lists = lists.select(F.col("doc_id").alias(f"{name}_id"), F.col("list").alias(name))
    return documents.join(lists.hint("shuffle_hash"), documents["doc_id"].cast("long") == lists[f"{name}_id"], "left").drop(f"{name}_id")


def _free(documents: DataFrame, name: str) -> str:
    """A column name that ``documents`` doesn't have."""
    taken = {c.lower() for c in documents.columns}
    while name in taken or f"{name}_id" in taken:
        name = "_" + name
    return name


def _windows(documents: DataFrame, length: int) -> DataFrame:
    """For each id the ``list`` of windows whose triggers repeat (first = 0) and of those that occur first (first = 1)."""
    spark: SparkSession = documents.sparkSession
    folder = new_run_folder(spark, "repeats")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    met = (texts.mapInArrow(parse_phrases(length), "meet long, " + PHRASES)
           .repartition("meet").sortWithinPartitions("meet"))
    met.mapInArrow(_shared, "trigger long, phrase long, doc_id long, start int, n int").write.parquet(folder)
    shared = spark.read.parquet(folder)

    dictionary = (shared.groupBy("trigger", "phrase").agg(F.min(F.struct("doc_id", "start", "n")).alias("at"))
                  .select("trigger", "at.*"))
    entries = dictionary.join(dictionary.groupBy("trigger").agg(F.count("*").alias("variants")), "trigger")
    alone = entries.filter("variants = 1").select("doc_id", "start", "n")
    arrays = F.ceil(F.col("variants") / ARRAY_PHRASES)
    deal = F.when(arrays > 1, 1 + F.pmod(F.xxhash64("doc_id", "start"), arrays)).otherwise(0)
    varied = (entries.filter("variants > 1").withColumn("deal", deal.cast("int"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "deal", "start", "n")).alias("list")))
    at = [documents.columns.index(c) for c in ("doc_id", "text")]
    cut = (_beside(documents, varied, _free(documents, "found"))
           .mapInArrow(_cut_phrases(length, *at), "trigger long, deal int, doc_id long, start int, text binary"))
    firsts = (cut.repartition("trigger", "deal").sortWithinPartitions("trigger", "deal")
              .mapInArrow(_first_windows(length), "doc_id long, start int, n int, window binary")
              .groupBy("window").agg(F.min(F.struct("doc_id", "start", "n")).alias("at")).select("at.*"))
    return (shared.select("doc_id", F.lit(0).alias("first"), "start", "n")
            .unionByName(alone.unionByName(firsts).withColumn("first", F.lit(1)))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "start", "n")).alias("list")))


def find_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every document's repeated spans and what is left of it.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the
    remaining bytes) and spans ([start, end) pairs of byte offsets).
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} bytes")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = _cut(1, length)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
        for batch in batches:
            rows = [(len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), spans.tolist())
                    for text, spans, kept in cut(batch)]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield _table("doc_id n_bytes n_removed n_spans kept_sha256 spans", batch.column(0),
                         *(pa.array(c, t) for c, t in zip(columns, types, strict=True)))

    return (_beside(texts, _windows(texts, length), "found")
            .mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents without their repeated passages; all columns as given.

    A character cut in two goes whole. Documents of which a cut leaves only white space go;
    those that nothing is cut from stay as they are, blank ones too.
    """
    rows = _beside(documents, _windows(documents, length), _free(documents, "found"))
    at = documents.columns.index("text")
    names, cut = documents.columns, _cut(at, length)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stays = [], []
            for there, (text, spans, kept) in zip(batch.column(at).is_valid().to_pylist(), cut(batch), strict=True):
                left = kept.decode("utf-8", "ignore" if len(spans) else "replace")
                texts.append(left if there else None)
                stays.append(not len(spans) or bool(left.strip()))
            columns = [pa.array(texts, batch.column(at).type) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stays, pa.bool_()))

    return rows.mapInArrow(rewrite, documents.schema)
