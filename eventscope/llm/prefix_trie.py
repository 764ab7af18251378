"""The trie of all conversations' beginnings: which turns many conversations share.

A node is a distinct sequence of first turns (role and text); the root is the empty
sequence.  Conversations that begin with a node's turns are its members.  A training
or serving job can compute a shared beginning once instead of once for each member.

How it is built:

1. Each conversation becomes a list of digests, one for each of its beginnings.
2. A count-min sketch counts those digests.  It never counts too few, so a beginning
   that it counts once belongs to one conversation, and so do all longer ones.  That
   conversation emits the rest of its nodes by itself.
3. Only beginnings that may be shared are grouped exactly.

A conversation *owns* the nodes whose smallest member it is; these are always its last
ones.  A sum over a node's subtree is therefore the sum, over the node's members, of
what each of them owns at that depth or deeper: one more grouping, and no walk through
the levels of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.storage import stored
from eventscope.operators.skew import join_spread

#: Independent rows of the sketch.
SKETCH_ROWS = 4
#: Cells of a sketch row: the least and the most, as powers of two.
SKETCH_BITS = (16, 24)
#: Cells that are merged and sent together.
PIECE = 1 << 16
#: Ids of conversations that agree but for so many last bits are put in order together.
ID_SPAN_BITS = 16

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_digests(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``turns``, in order of ``turn`` (null first), each
    with the digest of its role and text and its number of words.

    A null role or text is empty.  Turns of equal number are ordered by their digest.
    The texts themselves are not shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.unhex(F.md5(told)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``prefixes``: the digests of the first 0, 1, 2, ... turns."""
    for batch in batches:
        prefixes = []
        for digests in batch.column("digests").to_pylist():
            told = hashlib.md5()
            found = [told.digest()]
            for digest in digests:
                told.update(digest)
                found.append(told.copy().digest())
            prefixes.append(found)
        columns = [batch.column("conv_id"), batch.column("words"), pa.array(prefixes, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "words", "prefixes"])


def _cells(digests: pa.Array, bits: int) -> np.ndarray:
    """The cells of each digest, one column for each row of the sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)
    mixed = halves[:, :1] + rows * (halves[:, 1:] | np.uint64(1))
    return (mixed >> np.uint64(64 - bits)).astype(np.int64) + (rows.astype(np.int64) << bits)


def _merged(pieces: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sums of counts for each piece of the sketch; all that matters is 0, 1 or more."""
    total: dict[int, np.ndarray] = {}
    for at, counts in pieces:
        total[at] = np.minimum(total.get(at, 0) + counts, 2).astype(np.uint8)
    for at, counts in total.items():
        yield pa.RecordBatch.from_pydict({"piece": [at], "counts": [counts.tobytes()]})


def prefix_sketch(paths: DataFrame, bits: int) -> np.ndarray:
    """Count-min sketch of all ``prefixes``, with counts of 0, 1 and 2 (two or more).
    It has ``SKETCH_ROWS * 2**bits`` bytes, however many conversations there are."""
    size = SKETCH_ROWS << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            cells, times = np.unique(_cells(batch.column("prefixes").flatten(), bits), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(times, 2), 2)
        pieces = counts.reshape(-1, min(PIECE, size))
        yield from _merged((int(i), pieces[i]) for i in np.flatnonzero(pieces.any(axis=1)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(
            (row["piece"], np.frombuffer(row["counts"], np.uint8)) for batch in batches for row in batch.to_pylist()
        )

    kind = "piece long, counts binary"
    merged = paths.select("prefixes").mapInArrow(count, kind).repartition("piece").mapInArrow(merge, kind)
    sketch = np.zeros((size // min(PIECE, size), min(PIECE, size)), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["piece"]] = np.frombuffer(row["counts"], np.uint8)
    return sketch.ravel()


def _with_alone_from(paths: DataFrame, sketch: np.ndarray, bits: int) -> DataFrame:
    """Adds ``alone_from``, the least depth whose beginning the sketch counts once (one
    more than the number of turns if there is none), and keeps only the prefixes before it."""
    shared = paths.sparkSession.sparkContext.broadcast(sketch)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column("prefixes")
            alone = shared.value[_cells(prefixes.flatten(), bits)].min(axis=1) < 2
            ends = np.cumsum(prefixes.value_lengths().to_numpy())
            found, kept = [], []
            for start, end, path in zip([0, *ends[:-1]], ends, prefixes.to_pylist()):
                hits = np.flatnonzero(alone[start + 1 : end])  # the root is always grouped
                found.append(int(hits[0]) + 1 if len(hits) else len(path))
                kept.append(path[: found[-1]])
            columns = [
                batch.column("conv_id"), batch.column("words"), pa.array(kept, pa.list_(pa.binary())),
                pa.array(found, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "words", "prefixes", "alone_from"])

    return paths.mapInArrow(screen, "conv_id long, words array<long>, prefixes array<binary>, alone_from long")


def _ends_digests(shared: DataFrame) -> DataFrame:
    """For each prefix at which conversations end: the SHA-256 of their ids in order.

    Ids are first joined to texts in spans of ``2**ID_SPAN_BITS``; the spans of a prefix are
    then read in order, one at a time, so a prefix at which very many end fits."""
    spans = (
        shared.where("depth = length")
        .groupBy("prefix", F.shiftright("conv_id", ID_SPAN_BITS).alias("span"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, told = None, None
        row = lambda: pa.RecordBatch.from_pydict({"prefix": [current], "ends_sha256": [told.hexdigest()]})
        for batch in batches:
            for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if prefix == current:
                    told.update(b",")
                else:
                    if told:
                        yield row()
                    current, told = prefix, hashlib.sha256()
                told.update(ids.encode())
        if told:
            yield row()

    ordered = spans.repartition("prefix").sortWithinPartitions("prefix", "span").select("prefix", "ids")
    return ordered.mapInArrow(digest, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns`` (columns of :func:`turn_digests`).

    Returns for each node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, the smallest member of its parent (null for the root);
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the nodes without children
    in its subtree; ``saved_tokens``, the words that its subtree's members need not
    repeat; ``ends_sha256``, over the ids of the members that end there.

    A conversation without turns belongs to the root alone.  Without conversations
    there are no nodes.  Rows with a null ``conv_id`` are left out."""
    listed = turns.where("conv_id is not null").select("conv_id", "turns.digest", "turns.words")
    paths = stored(
        listed.toDF("conv_id", "digests", "words").mapInArrow(
            _beginnings, "conv_id long, words array<long>, prefixes array<binary>"
        ),
        "conversation-prefixes",
    )
    nodes = paths.agg(F.sum(F.size("prefixes"))).first()[0] or 1
    bits = min(max(int(4 * nodes).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    screened = stored(_with_alone_from(paths, prefix_sketch(paths, bits), bits), "screened-prefixes")
    length = F.size("words").cast("long").alias("length")

    # Beginnings that may be shared, grouped exactly.
    shared = screened.select(
        "conv_id", length, "alone_from", "words", F.posexplode("prefixes").alias("depth", "prefix")
    ).select(
        "conv_id", "length", "alone_from", "prefix", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.try_element_at("words", F.col("depth"))).otherwise(0).alias("words"),
    )
    grouped = stored(
        shared.groupBy("prefix", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            (F.count_if(F.col("depth") == F.col("length")) == F.count(F.lit(1))).cast("long").alias("leaf"),
            ((F.count(F.lit(1)) - 1) * F.max("words")).alias("saved"),
        ),
        "shared-prefixes",
    )

    # What each conversation owns at each depth or deeper, summed over a node's members.
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    goes_on = (F.col("length") >= F.col("alone_from")).cast("long")
    along = shared.join(grouped.select("conv_id", "depth", "leaf", "saved"), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "prefix",
        F.col("leaf").isNotNull().alias("owned"),
        (F.coalesce(F.sum("leaf").over(deeper), F.lit(0)) + goes_on).alias("leaves"),
        F.coalesce(F.sum("saved").over(deeper), F.lit(0)).alias("saved"),
        F.coalesce(F.lag(F.col("leaf").isNotNull()).over(deeper).cast("long"), goes_on).alias("children"),
    )
    sums = along.groupBy("prefix").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    none = F.lit(NO_ENDS)
    tops = _parents(shared, grouped)
    own = F.col("conv_id")
    of_shared = (
        grouped.join(sums, "prefix")
        .join(_ends_digests(shared), "prefix", "left")
        .join(tops, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", own)).alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
        )
    )

    # Nodes of one conversation each.
    last = F.col("depth") == F.col("length")
    alone = (
        screened.select("conv_id", length, "alone_from")
        .where("length >= alone_from")
        .select("conv_id", "length", F.explode(F.sequence("alone_from", "length")).alias("depth"))
        .join(tops, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", own).alias("parent_conv_id"),
            F.lit(1).cast("long").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
            F.when(last, F.sha2(own.cast("string"), 256)).otherwise(none).alias("ends_sha256"),
        )
    )
    return of_shared.unionByName(alone)


def _parents(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """``parent_conv_id`` of each conversation's first own node, where another
    conversation owns the parent.  All deeper nodes have their own conversation's."""
    owned = grouped.groupBy("conv_id").agg(F.min("depth").alias("first_own"))
    tops = (
        shared.join(owned, "conv_id", "left")
        .withColumn("top", F.coalesce("first_own", "alone_from"))
        .where("depth = top - 1 and top <= length")
        .select(F.col("conv_id").alias("child"), "top", "prefix")
    )
    found = join_spread(tops, grouped.select("prefix", "conv_id"), "prefix", "child")
    return found.select(
        F.col("child").alias("conv_id"), F.col("top").alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
