"""Passages of at least ``LENGTH`` bytes that occur more than once in a corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another.  The result is that of a suffix
array of the whole corpus, in which neighbours with a common prefix of ``LENGTH``
bytes are repeats.  Sorting every suffix would move many times the corpus, so only
suffixes at sampled places are named and grouped:

1. Every string of ``LENGTH`` bytes holds half-length grams.  The one with the
   smallest hash is its sample.  The choice depends on the string alone, so equal
   strings have equal samples at equal places, and neighbouring strings mostly
   share theirs: about one place in a hundred is sampled.
2. Strings with the same sample form a run.  Runs whose sample occurs once hold no
   repeats.  Runs whose whole text occurs again are repeats throughout.
3. Only runs that share a sample but differ in text, as at the edges of a copied
   passage, are looked into.  Their strings go in blocks by distance from the
   sample.  All strings of a block hold the same core, so a block whose core
   occurs once has no repeats; in the others, strings are compared one by one.

Strings are compared by 64-bit hashes.  Texts are UTF-8 bytes; a null text is
empty.  Texts shorter than ``LENGTH`` are kept whole.  Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.storage import stored
from eventscope.llm.text_arrays import mix, range_hashes, slices, utf8
from eventscope.operators.skew import join_spread

LENGTH = 400

_PLACE_BITS = np.uint64(30)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, from minima that run forward
    and backward in blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def sampled_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same sample: the text each is in, its
    first and last string, how far the sample is from the first, the hash of the
    sample, and that of the run's text."""
    data, offsets = utf8(texts)
    half = length // 2
    if len(data) < length:
        return tuple(np.empty(0, t) for t in [np.int64] * 4 + [np.uint64] * 2)
    place = np.arange(len(data) - half + 1)
    grams = range_hashes(data, place, place + half)
    keyed = (grams >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    smallest = _window_minimum(keyed, length - half + 1)
    sample = (smallest & np.uint64((1 << 30) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(sample)]
    valid = np.arange(len(sample)) + length <= offsets[1:][owner]
    change = np.ones(len(sample), bool)
    change[1:] = (sample[1:] != sample[:-1]) | (owner[1:] != owner[:-1]) | ~valid[:-1]
    first = np.flatnonzero(change & valid)
    ends = np.append(np.flatnonzero(change | ~valid), len(sample))
    last = ends[np.searchsorted(ends, first, side="right")] - 1
    shift = sample[first] - first
    run = mix(range_hashes(data, first, last + length) ^ mix(shift.astype(np.uint64)))
    begin = offsets[:-1][owner[first]]
    return owner[first], first - begin, last - begin, shift, grams[sample[first]], run


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            owner, first, last, shift, sample, run = sampled_runs(part.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    pa.array(first.astype(np.int32)),
                    pa.array(last.astype(np.int32)),
                    pa.array(shift.astype(np.int32)),
                    pa.array(sample.view(np.int64)),
                    pa.array(run.view(np.int64)),
                ],
                ["doc_id", "first", "last", "shift", "sample", "run"],
            )

    return documents.mapInArrow(
        sampled, "doc_id long, first int, last int, shift int, sample long, run long"
    )


def _blocks(runs: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """The strings of the runs in blocks: ``doc_id``, ``first`` (where the block's
    first string starts), ``core`` (a hash of what all strings of such a block
    share) and ``strings`` (their hashes)."""
    size = max(1, length // 8)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            data, offsets = utf8(part.column("text"))
            spans = part.column("runs")
            first, last, shift = (spans.flatten().field(c).to_numpy().astype(np.int64) for c in range(3))
            owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(spans).to_numpy())
            count = last - first + 1
            before = np.cumsum(count) - count
            start = np.arange(count.sum()) + np.repeat(first + offsets[:-1][owner] - before, count)
            run = np.repeat(np.arange(len(count)), count)
            sample = (first + shift + offsets[:-1][owner])[run]
            block = (sample - start) // size
            new = np.ones(len(start), bool)
            new[1:] = (run[1:] != run[:-1]) | (block[1:] != block[:-1])
            new = np.flatnonzero(new)
            # from the last start that the block may have to the end of the first one's string
            begin = sample[new] - block[new] * size
            core = range_hashes(data, begin, begin - size + 1 + length)
            owner = owner[run[new]]
            strings = pa.array(range_hashes(data, start, start + length).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    pa.array((start[new] - offsets[:-1][owner]).astype(np.int32)),
                    pa.array(mix(core ^ mix(block[new].astype(np.uint64))).view(np.int64)),
                    pa.ListArray.from_arrays(np.append(new, len(start)).astype(np.int32), strings),
                ],
                ["doc_id", "first", "core", "strings"],
            )

    grouped = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "shift")).alias("runs"))
    return documents.join(grouped, "doc_id").mapInArrow(
        hashed, "doc_id long, first int, core long, strings array<long>"
    )


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``first``, ``last``: all strings of ``length`` bytes that start
    from ``first`` to ``last`` also start elsewhere."""
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sampled = stored(_runs(documents, length), "repeated-passages")
    # most samples occur once, and counting them moves their hashes only
    twice = sampled.groupBy("sample").count().where("count > 1").select("sample")
    runs = stored(join_spread(sampled, twice, "sample", "doc_id"), "repeated-passages")
    texts = runs.groupBy("sample", "run").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last", "shift")).alias("one")
    )
    samples = texts.groupBy("sample").agg(F.count("*").alias("kinds"))
    repeated = stored(join_spread(texts, samples, "sample", "run"), "repeated-passages")
    whole = runs.join(repeated.where("times > 1").select("sample", "run"), ["sample", "run"])
    blocks = stored(
        _blocks(repeated.where("kinds > 1").select("one.*"), documents, length), "repeated-passages"
    )
    cores = blocks.groupBy("core").count().where("count > 1").select("core")
    strings = stored(
        join_spread(blocks, cores, "core", "doc_id")
        .select("doc_id", "first", F.posexplode("strings").alias("i", "string"))
        .select("doc_id", (F.col("first") + F.col("i")).alias("first"), "string"),
        "repeated-passages",
    )
    again = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(again, "string").select("doc_id", "first", F.col("first").alias("last"))
    return whole.select("doc_id", "first", "last").unionByName(single)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed stretches) for every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            data, offsets = utf8(part.column("text"))
            spans = part.column("ranges")
            first, last = (spans.flatten().field(c).to_numpy().astype(np.int64) for c in (0, 1))
            sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
            begin = np.repeat(offsets[:-1], sizes)
            change = np.bincount(begin + first, minlength=len(data) + 1).astype(np.int64)
            change -= np.bincount(begin + last + length, minlength=len(data) + 1)
            gone = np.cumsum(change)[: len(data)] > 0
            removed = np.concatenate(([0], np.cumsum(gone)))
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            starts[edges] = gone[edges]
            started = np.concatenate(([0], np.cumsum(starts)))
            left = offsets - removed[offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    kept.cast(pa.binary()),
                    *(pa.array(np.diff(x)) for x in (offsets, removed[offsets], started[offsets])),
                ],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    ranges = repeated_ranges(documents, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    )
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(ranges, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    )
