"""Nearest neighbours by inner product, with cross-polytope hashing.

A vector is turned by a pseudo-random rotation (signs and fast Hadamard transforms) and
falls into the bucket of the signed axis that it then lies nearest to.  Near vectors
often share a bucket.  There are several tables with rotations of their own, and a query
looks into the buckets of several axes in each, the nearest first.  All vectors found
are compared with the query exactly.

Inner products become cosines when each vector is scaled by the longest one and given
one more entry that makes it a unit vector; a query is scaled to a unit vector with 0 there.

How many buckets to look into is measured: for a bounded sample of queries, the true
neighbours among all rows are found, and the least number is taken that reaches
``RECALL``.  For data without any structure that is a large share of all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.storage import stored
from eventscope.llm.whitening import common_length

TABLES = 4
#: Rotations are products of so many sign changes and Hadamard transforms.
ROUNDS = 3
#: Rows, and queries, that one task compares at a time; buckets with more are cut up.
BLOCK_ROWS = 4096
#: Blocks of each table at least, so that few rows are dealt over many tasks as well.
LEAST_BLOCKS = 16
#: Rows that a bucket should hold at most on average; more rows get longer bucket names.
BUCKET_ROWS = 65536
#: Queries whose true neighbours are looked up to choose the number of buckets.
SAMPLE = 256
RECALL = 0.95
#: Buckets that a query looks into at most, in each table, where names have several axes.
MOST_PROBES = 1024
#: Numbers in an intermediate matrix.
CELLS = 1 << 21


def _rotated(points: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``points`` (rows) padded to the length of ``signs`` and turned by them."""
    size = signs.shape[-1]
    turned = np.zeros((len(points), size))
    turned[:, : points.shape[1]] = points
    for flips in signs:
        turned *= flips
        half = 1
        while half < size:
            pairs = turned.reshape(len(points), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(points), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


@dataclass(frozen=True)
class CrossPolytopes:
    """Tables of buckets: ``signs`` has the axes (table, function, round, entry).  A
    bucket's name holds one signed axis for each function."""

    signs: np.ndarray
    longest: float
    probes: int

    @property
    def axes(self) -> int:
        return 2 * self.signs.shape[-1]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        unit = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - np.square(unit).sum(axis=1, keepdims=True), 0))
        names = np.zeros(len(vectors), np.int64)
        for signs in self.signs[table]:
            turned = _rotated(np.hstack([unit, rest]), signs)
            names = names * self.axes + np.hstack([turned, -turned]).argmax(axis=1)
        return names

    def probed(self, queries: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each query looks into, the likeliest first.  A name's
        penalty is the sum of its axes' penalties, so the best names of the first
        functions are all that longer names need."""
        found = []
        step = max(CELLS // (self.axes * min(self.probes, self.axes)), 1)
        for start in range(0, len(queries), step):
            part = queries[start : start + step]
            unit = part / np.sqrt(np.square(part).sum(axis=1, keepdims=True))
            names, penalty = np.zeros((len(part), 1), np.int64), np.zeros((len(part), 1))
            for signs in self.signs[table]:
                turned = _rotated(unit, signs)
                near = np.hstack([turned, -turned])
                more = np.square(near.max(axis=1, keepdims=True) - near)
                penalty = (penalty[:, :, None] + more[:, None]).reshape(len(part), -1)
                names = (names[:, :, None] * self.axes + np.arange(self.axes)).reshape(len(part), -1)
                best = np.argsort(penalty, axis=1, kind="stable")[:, : self.probes]
                names, penalty = (np.take_along_axis(a, best, axis=1) for a in (names, penalty))
            found.append(names)
        return np.concatenate(found) if found else np.zeros((0, 1), np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _first(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each group: larger scores, then smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    groups, place = groups[order], np.arange(len(order))
    new = np.concatenate(([True], groups[1:] != groups[:-1]))[: len(order)]
    return order[place - np.maximum.accumulate(np.where(new, place, 0)) < k]


def _nearest(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and inner product of each query's ``k`` nearest rows other than itself.

    A matrix product finds all that may be among them.  Their products are then summed
    anew, in one order for all, so that equal rows have equal scores."""
    found = []
    for start in range(0, len(queries), step := max(CELLS // max(len(rows), 1), 1)):
        part = queries[start : start + step]
        scores = part @ rows.T
        scores[query_ids[start : start + step, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
            slack = 1e-12 * np.abs(part).sum(axis=1, keepdims=True) * np.abs(rows).max()
            maybe = (scores >= least - slack) & (scores > -np.inf)
        else:
            maybe = scores > -np.inf
        q, r = np.nonzero(maybe)
        exact = np.empty(len(q))
        for at in range(0, len(q), size := max(CELLS // rows.shape[1], 1)):
            piece = slice(at, at + size)
            exact[piece] = (part[q[piece]] * rows[r[piece]]).sum(axis=1)
        best = _first(q, exact, ids[r], k)
        found.append((q[best] + start, r[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _block_of(names: np.ndarray, blocks: int) -> np.ndarray:
    mixed = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)


def _search(vectors: DataFrame, index: CrossPolytopes, n: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: for each query the nearest rows in the buckets it looks into.

    Buckets are dealt over blocks.  A row goes to its block in each table, a query to
    all blocks with buckets it looks into.  Blocks with too many rows or queries are
    cut into parts, and all parts of rows meet all parts of queries."""
    blocks = max(-(-n // BLOCK_ROWS), LEAST_BLOCKS)
    tables = range(len(index.signs))

    def visits(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]]:
        """For each table: the batch's rows, then its queries, with blocks and buckets."""
        points = _matrix(batch.column("vector"))
        asking = np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False))
        for table in tables:
            names = index.buckets(points, table)
            yield table, False, np.arange(len(points)), _block_of(names, blocks), names
            met = _block_of(index.probed(points[asking], table), blocks)
            pairs = np.unique(np.repeat(np.arange(len(asking)), met.shape[1]) * blocks + met.ravel())
            yield table, True, asking[pairs // blocks], pairs % blocks, np.full(len(pairs), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, query, _, block, _ in visits(batch):
                block, times = np.unique(block, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "table": np.full(len(block), table), "block": block,
                    "rows": times * (not query), "queries": times * query,
                })

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, query, place, block, names in visits(batch):
                taken = batch.select(["vec_id", "vector"]).take(pa.array(place))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), table)), pa.array(block), pa.array(np.full(len(place), query)),
                     pa.array(names), *taken.columns],
                    ["table", "block", "asks", "bucket", "vec_id", "vector"],
                )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = lambda name: group.column(name).to_numpy()
        asks, table = column("asks"), int(group.column("table")[0].as_py())
        chosen = lambda mask: (
            _matrix(group.column("vector").filter(pa.array(mask)).combine_chunks()), column("vec_id")[mask]
        )
        (queries, query_ids), (rows, ids), names = chosen(asks), chosen(~asks), column("bucket")[~asks]
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(ids) and len(query_ids):
            order = np.argsort(names, kind="stable")
            names, cuts = np.unique(names[order], return_index=True)
            probed = index.probed(queries, table)
            by_name = np.argsort(probed, axis=None, kind="stable")
            sorted_names = probed.ravel()[by_name]
            spans = zip(np.searchsorted(sorted_names, names), np.searchsorted(sorted_names, names, "right"))
            for (lo, hi), members in zip(spans, np.split(order, cuts[1:])):
                asking = by_name[lo:hi] // probed.shape[1]
                q, r, score = _nearest(queries[asking], query_ids[asking], rows[members], ids[members], k)
                found.append((asking[q], members[r], score))
        q, r, score = (np.concatenate(x) for x in zip(*found))
        best = _first(q, score, ids[r], k)
        return pa.table({"query_id": query_ids[q[best]], "vec_id": ids[r[best]], "score": score[best]})

    crowded = stored(
        vectors.mapInArrow(count, "table long, block long, rows long, queries long")
        .groupBy("table", "block")
        .agg(*(F.ceil(F.sum(c) / (2 * BLOCK_ROWS)).alias(c) for c in ("rows", "queries")))
        .where("rows > 1 or queries > 1"),
        "crowded-blocks",
    )
    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.mapInArrow(
        deal, f"table long, block long, asks boolean, bucket long, vec_id long, vector {kind}"
    ).join(crowded, ["table", "block"], "left")
    parts = {c: F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("rows", "queries")}
    own = lambda c: F.array(F.pmod(F.xxhash64("vec_id"), parts[c]))
    every = lambda c: F.sequence(F.lit(0).cast("long"), parts[c] - 1)
    cut = dealt.withColumn("row_part", F.explode(F.when(F.col("asks"), every("rows")).otherwise(own("rows"))))
    cut = cut.withColumn(
        "query_part", F.explode(F.when(F.col("asks"), own("queries")).otherwise(every("queries")))
    ).drop("rows", "queries")
    return cut.groupBy("table", "block", "row_part", "query_part").applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )


def _true_neighbours(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``queries`` and vectors of the ``k`` nearest among all rows, found by
    comparing a few queries with every row."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            q, r, score = _nearest(queries, query_ids, _matrix(batch.column("vector")), ids, k)
            columns = [pa.array(q), pa.array(score), *batch.select(["vec_id", "vector"]).take(pa.array(r)).columns]
            yield pa.RecordBatch.from_arrays(columns, ["place", "score", "vec_id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    compared = vectors.mapInArrow(compare, f"place long, score double, vec_id long, vector {kind}")
    best = compared.withColumn("rank", rank).where(F.col("rank") <= k).select("place", "vector").collect()
    return np.array([row.place for row in best], int), np.array([row.vector for row in best], float)


def fit_index(vectors: DataFrame, n: int, longest: float, length: int, k: int, seed: int = 1) -> CrossPolytopes:
    """Rotations for ``n`` rows, and the number of buckets that reaches ``RECALL`` for
    ``SAMPLE`` of the queries."""
    size = 1 << length.bit_length()  # the least power of two above the length
    functions = 1
    while n > BUCKET_ROWS * (2 * size) ** functions:
        functions += 1
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, functions, ROUNDS, size))
    sample = vectors.where("query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    queries = np.array([row.vector for row in sample], float).reshape(-1, length)
    of, neighbours = _true_neighbours(vectors, queries, np.array([row.vec_id for row in sample], int), k)
    while True:
        most = min(MOST_PROBES, (2 * size) ** functions) if functions > 1 else 2 * size
        index = CrossPolytopes(signs[:, :functions], longest, most)
        ranks = np.full(len(of), most)
        for table in range(TABLES) if len(of) else ():
            names = index.buckets(neighbours, table)
            hit = index.probed(queries, table)[of] == names[:, None]
            ranks = np.minimum(ranks, np.where(hit.any(axis=1), hit.argmax(axis=1), most))
        needed = int(np.sort(ranks)[int(np.ceil(RECALL * len(ranks))) - 1]) + 1 if len(ranks) else 1
        if needed <= most:
            return replace(index, probes=needed)
        functions -= 1


def nearest_vectors(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    ``vectors`` has ``vec_id`` (unique), ``vector`` (array of float or double) and
    ``query`` (boolean: search for this row's neighbours).  Candidates are all other rows.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; of equal scores the smaller
    id comes first.  Scores are exact; about one true neighbour in twenty may be missing,
    with the next nearest in its place.  Every query has ``k`` rows, or all others if fewer.

    Vectors that are null, zero, of another length than most, or hold entries that are
    null or not finite take no part.  Rows with equal vectors are different neighbours."""
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    sound = vectors.select("vec_id", "vector", F.coalesce("query", F.lit(False)).alias("query")).where(
        F.forall("vector", finite) & F.exists("vector", lambda c: c != 0)
    )
    length = common_length(sound) or 1
    sound = sound.where(F.size("vector") == length)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")))
    n, longest = sound.agg(F.count(F.lit(1)), F.max(norm)).first()
    index = fit_index(sound, max(n, 1), longest or 1.0, length, k)
    found = stored(_best(_search(sound, index, max(n, 1), k), k), "nearest-vectors")

    # Queries that found too few look into every bucket of one table.
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
    short = sound.where("query").join(full, "vec_id", "left_anti").select("vec_id", F.lit(True).alias("short"))
    if n < 2 or short.isEmpty():
        return found
    again = sound.join(short, "vec_id", "left").withColumn("query", F.coalesce("short", F.lit(False))).drop("short")
    everywhere = replace(index, signs=index.signs[:1, :1], probes=index.axes)
    enough = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return enough.unionByName(_best(_search(again, everywhere, n, k), k))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all that the blocks found; several tables may find the same."""
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("score"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select(
        "query_id", F.posexplode("best").alias("place", "near")
    ).select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.score")).alias("score"))
