"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles.  A shingle weighs its
number of occurrences times the mean inverse document frequency of its words;
document frequencies cover the whole corpus and are counted in ``BUCKETS``
hashed word buckets, so their table has a fixed size.

1. Documents with the same words form a class at once and go on as one.
2. Each document gets ``SAMPLES`` improved consistent weighted samples (Ioffe,
   2010).  Two documents share a sample with a probability equal to their
   weighted Jaccard similarity.
3. Samples are grouped into bands of ``ROWS``.  Documents that agree in a band
   are candidates: each is compared with the band's smallest document.
4. Candidates whose exact weighted Jaccard similarity reaches the threshold are
   linked, and linked documents form a class.
5. Where the documents of a band are still in several classes, documents of
   different classes are compared too, so no candidate link is missed, and
   groups of copies never expand to all their pairs.  In a band of more than
   ``SMALL_BAND`` documents these may be very many that are just not alike enough,
   so its documents get more samples first, in longer bands, and of each sample one
   bit is kept.  Pairs that differ in too many bits are not compared.

Defined results: a null text counts as empty; texts without words are in one
class only if they are equal; a document of fewer than five words has one
shingle of all of them.  Documents with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.storage import stored
from eventscope.llm.text_arrays import mix, range_hashes, shingles, slices, utf8, words
from eventscope.operators.graph import connected_components
from eventscope.operators.skew import join_spread

BUCKETS = 1 << 18
SAMPLES = 48
ROWS = 6
SHUFFLES = 3
#: the same for documents of large bands; two documents at the threshold meet in one of
#: these bands with a probability of about 0.98
LONG_SAMPLES = 360
LONG_ROWS = 10
LONG_SHUFFLES = 1
#: Two documents at the threshold differ in 36 of the 360 bits on average, and in more
#: than these with a probability below 0.001
MOST_BITS_APART = 56
SMALL_BAND = 64
THRESHOLD = 0.8

_U64 = np.uint64
_rng = np.random.default_rng(2010)
#: draws from Gamma(2, 1), from which a shingle's hash picks its own
_GAMMA = _rng.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_rng.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)


class Sampling(NamedTuple):
    """Seeds of the samples, and the samples of each band."""

    seeds: np.ndarray
    bands: np.ndarray


def _sampling(samples: int, rows: int, shuffles: int) -> Sampling:
    """Every sample serves in ``shuffles`` bands."""
    seeds = _rng.integers(1, 1 << 63, samples, dtype=np.int64).astype(_U64) | _U64(1)
    return Sampling(seeds, np.concatenate([_rng.permutation(samples).reshape(-1, rows) for _ in range(shuffles)]))


SHORT_BANDS = _sampling(SAMPLES, ROWS, SHUFFLES)
LONG_BANDS = _sampling(LONG_SAMPLES, LONG_ROWS, LONG_SHUFFLES)


def word_frequencies(documents: DataFrame) -> np.ndarray:
    """For each word bucket, the logarithm of documents over documents with the
    word, plus one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch, "text"):
                hashes, offsets = words(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                pairs = np.unique(owner * BUCKETS + (hashes % _U64(BUCKETS)).astype(np.int64))
                total += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], rows))],
            ["bucket", "documents"],
        )

    counts = (
        documents.select("text")
        .mapInArrow(counted, "bucket long, documents long")
        .groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    bucket, count = (counts.column(c).to_numpy() for c in ("bucket", "documents"))
    found = np.zeros(BUCKETS, np.int64)
    found[bucket[bucket >= 0]] = count[bucket >= 0]
    return (1 + np.log((1 + count[bucket < 0].sum()) / (1 + found))).astype(np.float32)


def weighted_shingles(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order of hash, their weights, and
    the offset of each text's first one."""
    hashes, offsets = words(texts)
    runs, run_offsets, first = shingles(hashes, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    sums = np.concatenate(([0.0], np.cumsum(idf[hashes % _U64(BUCKETS)], dtype=np.float64)))
    last = np.minimum(first + 5, offsets[1:][owner])
    mean = (sums[last] - sums[first]) / (last - first)
    key = (owner.astype(_U64) << _U64(48)) | (runs >> _U64(16))
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else order
    count = np.diff(np.append(start, len(key)))
    # rounded, so that equal shingles weigh the same wherever the sums began
    weight = (count * np.round(mean[order[start]], 3)).astype(np.float32)
    bounds = np.searchsorted(key[start], np.arange(len(texts) + 1, dtype=_U64) << _U64(48))
    return key[start] & _U64((1 << 48) - 1), weight, bounds


def sample(shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A consistent weighted sample for each seed of each run of shingles that begins
    at ``starts``, as 32-bit names."""
    out = np.empty((len(starts), len(seeds)), np.uint32)
    log_weight = np.log(weight)
    spread = mix(shingle)
    for k, seed in enumerate(seeds):
        h = spread * seed
        h ^= h >> _U64(32)
        h *= seeds[k - 1]
        r = _GAMMA[(h >> _U64(48)).astype(np.int64)]
        beta = ((h >> _U64(8)) & _U64(0xFFFF)).astype(np.float32) * np.float32(2**-16)
        level = np.floor(log_weight / r + beta)
        rank = _LOG_GAMMA[((h >> _U64(32)) & _U64(0xFFFF)).astype(np.int64)] - r * (level - beta + 1)
        bits = rank.view(np.int32).astype(np.int64)
        ordered = np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000).astype(_U64)
        name = (h ^ (level.astype(np.int64).astype(_U64) * _U64(0x9E3779B1))) & _U64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat((ordered << _U64(32)) | name, starts).astype(np.uint32)
    return out


def _sketches(documents: DataFrame, idf: np.ndarray, sampling: Sampling = SHORT_BANDS) -> DataFrame:
    """``doc_id``, ``digest`` (equal for equal words), ``bands``, and ``bits``, one of each sample."""
    shared = documents.sparkSession.sparkContext.broadcast(idf)
    n_bands = len(sampling.bands)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            texts, n = part.column("text"), part.num_rows
            hashes, offsets = words(texts)
            digest = sequence_hashes(hashes, offsets)
            wordless = np.diff(offsets) == 0
            if wordless.any():
                data, ends = utf8(texts)
                digest[wordless] = mix(range_hashes(data, ends[:-1], ends[1:]))[wordless]
            shingle, weight, bounds = weighted_shingles(texts, shared.value)
            filled = np.flatnonzero(np.diff(bounds))
            bands = np.zeros((n, n_bands), _U64)
            bits = np.zeros((n, -(-len(sampling.seeds) // 64) * 64), np.uint8)
            if len(filled):
                names = sample(shingle, weight, bounds[:-1][filled], sampling.seeds).astype(_U64)
                bits[filled, : names.shape[1]] = mix(names) >> _U64(63)
                for j, members in enumerate(sampling.bands):
                    h = np.full(len(filled), j + 1, _U64)
                    for k in members:
                        h = mix(h ^ names[:, k]) + _U64(0x9E3779B97F4A7C15)
                    bands[filled, j] = h
            sizes = np.zeros(n + 1, np.int32)
            sizes[1:][filled] = n_bands
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(digest.view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.cumsum(sizes, dtype=np.int32), pa.array(bands[filled].ravel().view(np.int64))
                    ),
                    pa.ListArray.from_arrays(
                        np.arange(n + 1, dtype=np.int32) * (bits.shape[1] // 64),
                        pa.array(np.packbits(bits, axis=1).ravel().view(np.int64)),
                    ),
                ],
                ["doc_id", "digest", "bands", "bits"],
            )

    return (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(sketched, "doc_id long, digest long, bands array<long>, bits array<long>")
    )


def sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    position = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate((np.zeros(1, _U64), np.cumsum(mix(hashes + mix(position.astype(_U64))))))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def similarities(a: pa.Array, b: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    (sa, wa, oa), (sb, wb, ob) = weighted_shingles(a, idf), weighted_shingles(b, idf)
    tag = lambda s, o: (np.repeat(np.arange(len(a)), np.diff(o)).astype(_U64) << _U64(48)) | s
    _, ia, ib = np.intersect1d(tag(sa, oa), tag(sb, ob), assume_unique=True, return_indices=True)
    owner = np.repeat(np.arange(len(a)), np.diff(oa))[ia]
    both = np.bincount(owner, np.minimum(wa[ia], wb[ib]), minlength=len(a))
    total = lambda w, o: np.diff(np.concatenate(([0.0], np.cumsum(w, dtype=np.float64)))[o])
    return both / np.maximum(total(wa, oa) + total(wb, ob) - both, 1e-9)


def _linked(pairs: DataFrame, documents: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts reach the threshold."""
    shared = documents.sparkSession.sparkContext.broadcast(idf)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                alike = similarities(part.column("text_a"), part.column("text_b"), shared.value)
                yield part.select(["a", "b"]).filter(pa.array(alike >= threshold))

    text = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    side = lambda c: text.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    return (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(verified, "a long, b long")
    )


def _split_bands(members: DataFrame, in_class: DataFrame) -> DataFrame:
    """Of ``members`` (``band``, ``first_id``) those whose band has several classes, with
    their ``class_id``, the band's ``largest`` class and its number of ``members``.
    Other columns stay."""
    placed = members.join(in_class, "first_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "first_id")
    )
    bands = (
        placed.groupBy("band", "class_id").count()
        .groupBy("band")
        .agg(
            F.max(F.struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("members"),
            F.count(F.lit(1)).alias("classes"),
        )
        .where("classes > 1")
        .select("band", F.col("largest.class_id").alias("largest"), "members")
    )
    return join_spread(placed, bands, "band", "first_id")


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents with these ids.  The ids are stored first, so that Spark knows how
    many they are, and does not shuffle all texts for a few of them."""
    few = stored(ids.toDF("doc_id").distinct(), "near-duplicates")
    return documents.join(few, "doc_id", "left_semi")


def _between_classes(split: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of documents of different classes in a band.  One of them is
    always outside the band's largest class, so that class is never joined with itself.

    Documents with ``bits`` and all their ``bands`` are paired only if their bits are not too
    far apart, and only in the first band that they share."""
    rows = split.drop("largest", "members")
    others = rows.withColumnsRenamed({c: f"other_{c}" for c in rows.columns if c != "band"})
    outside = split.where("class_id != largest").drop("members")
    # two documents outside the largest class are paired once
    different = (F.col("class_id") != F.col("other_class_id")) & (
        (F.col("other_class_id") == F.col("largest")) | (F.col("first_id") < F.col("other_first_id"))
    )
    if "bits" in rows.columns:
        apart = sum(
            F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(-(-LONG_SAMPLES // 64))
        )
        different &= apart <= MOST_BITS_APART
        different &= F.array_intersect("bands", "other_bands")[0] == F.col("band")
    return (
        outside.join(others, "band")
        .where(different)
        .select(F.least("first_id", "other_first_id").alias("a"), F.greatest("first_id", "other_first_id").alias("b"))
    )


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and
    ``exact_of`` (the smallest ``doc_id`` with the same words)."""
    documents = documents.select("doc_id", "text")
    idf = word_frequencies(documents)
    sketches = stored(_sketches(documents, idf).drop("bits"), "near-duplicates")
    distinct = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    members = stored(
        distinct.select("first_id", F.explode("bands").alias("band")), "near-duplicates"
    )
    smallest = (
        members.groupBy("band")
        .agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"))
        .where("a < b")
        .select("band", "a")
    )
    shared_bands = stored(members.join(smallest, "band"), "near-duplicates")
    pairs = shared_bands.where("a < first_id").select("a", F.col("first_id").alias("b")).distinct()
    links = stored(_linked(pairs, documents, idf, threshold), "near-duplicates")
    classes = connected_components(links, "a", "b").withColumnRenamed("component", "class_id")
    in_class = classes.withColumnRenamed("node", "first_id")
    split = stored(_split_bands(shared_bands.select("band", "first_id"), in_class), "near-duplicates")
    crowded = _texts_of(split.where(F.col("members") > SMALL_BAND).select("first_id"), documents)
    long_bands = stored(
        _sketches(crowded, idf, LONG_BANDS).select(
            F.explode("bands").alias("band"), F.col("doc_id").alias("first_id"), "bands", "bits"
        ),
        "near-duplicates",
    )
    rest = stored(
        _between_classes(split.where(F.col("members") <= SMALL_BAND))
        .unionByName(_between_classes(_split_bands(long_bands, in_class)))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti"),
        "near-duplicates",
    )
    open_texts = _texts_of(rest.select("a").union(rest.select("b")), documents)
    more = stored(_linked(rest, open_texts, idf, threshold), "near-duplicates")
    if not more.isEmpty():
        links = links.unionByName(more)
        classes = connected_components(links, "a", "b").withColumnRenamed(
            "component", "class_id"
        )
    firsts = distinct.select("digest", "first_id").join(
        classes.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    return join_spread(sketches.select("doc_id", "digest"), firsts, "digest", "doc_id").select(
        "doc_id", F.coalesce("class_id", "first_id").alias("class_id"), F.col("first_id").alias("exact_of")
    )
