"""Benchmark items found in documents by SimHash.

A benchmark item leaks where a document has a passage of the item's length whose
weighted five-word shingles are at least 0.8 alike.  Passages are compared by
64-bit SimHash fingerprints, in which alike shingle sets differ in few bits:

1. A passage that is alike has at least one shingle of an item, at the place that
   aligns the two.  Each such place gives one window, as long as the item.
2. Shingles that make up a fifth of an item's weight can't all be missing from a
   window that is 0.8 alike.  A join on each item's rarest shingles up to that weight
   finds every such window.
3. Windows and items get fingerprints.  Pairs whose fingerprints differ in more bits
   than alike ones do (by five standard deviations) are left out.
4. Each other pair is verified by its exact weighted Jaccard similarity.

A shingle weighs the less, the more item texts share it, but at least half of one
that is in a single text.  What a window has besides an item's shingles weighs as
much as that item's average shingle, so an edit counts the same in every item.

Words are runs of letters and digits in lower case.  Everything runs on built-in
functions.

Defined results: null and empty texts, and items of fewer than five words, match
nothing.  An item that occurs several times in a document is reported once, at its
best and first place.  Repeated items are reported each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.storage import stored

WORDS = 5
THRESHOLD = 0.8
#: Up to this many item shingles (16 bytes each) are sent to every executor.
BROADCAST_SHINGLES = 1_000_000


def _with_shingles(df: DataFrame) -> DataFrame:
    """``df`` with ``shingles``, the hashes of each five words of ``text`` in order,
    in its place.

    Expand the column with the outer forms of explode only.  For the others, Spark
    filters out empty arrays first and moves that filter to where ``words`` is
    made, which would split the text anew for every word."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]++")
    run = lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, WORDS)))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WORDS - 1), F.lit(0)))
    return df.withColumn("words", words).withColumn("shingles", F.transform(starts, run)).drop("text", "words")


def _fingerprints(shingles: DataFrame, *key: str) -> DataFrame:
    """The SimHash of each key's rows of ``shingle`` and ``weight``, their
    number and their total weight."""
    votes = [
        F.sum(F.when(F.col("shingle").bitwiseAND(F.lit(1 << b if b < 63 else -(1 << 63))) != 0, F.col("weight")).otherwise(-F.col("weight"))).alias(f"b{b}")
        for b in range(64)
    ]
    bits: Column = F.lit(0).cast("long")
    for b in range(64):
        bits = bits.bitwiseOR(F.when(F.col(f"b{b}") > 0, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long")))
    return shingles.groupBy(*key).agg(F.count("*").alias("size"), F.sum("weight").alias("total"), *votes).select(
        *key, "size", "total", bits.alias("fingerprint")
    )


def _radius(threshold: float) -> int:
    """Bits in which the fingerprints of sets that are ``threshold`` alike differ, five
    standard deviations above the mean."""
    share = math.acos(2 * threshold / (1 + threshold)) / math.pi
    return math.ceil(64 * share + 5 * math.sqrt(64 * share * (1 - share)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of every
    item of ``benchmark`` (``item_id``, ``text``) in ``documents``."""
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    # words at the ends of an item are never empty, so that its places are exact
    trimmed = F.regexp_replace("text", r"^[^\p{L}\p{N}]++|[^\p{L}\p{N}]++$", "")
    wanted = stored(
        _with_shingles(benchmark.select("item_id", trimmed.alias("text"))).where(F.size("shingles") > 0),
        "decontamination",
    )
    distinct = stored(
        wanted.groupBy("shingles")
        .agg(F.collect_list(F.struct("item_id")).alias("ids"))
        .withColumn("item", F.monotonically_increasing_id()),
        "decontamination",
    )
    items = distinct.select("item", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle"))
    weights = items.groupBy("shingle").agg((0.5 + 0.5 / F.count_distinct("item")).alias("weight"))
    places = items.select("shingle", "at", "n").distinct()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    windows = stored(
        _with_shingles(texts)
        .select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
        .join(places, "shingle")
        .select("doc_id", (F.col("place") - F.col("at")).alias("start"), "n")
        .distinct(),
        "decontamination",
    )
    window = ["doc_id", "start", "n"]
    first = F.greatest("start", F.lit(0))
    inside = F.slice("shingles", first + 1, F.col("n") + F.col("start") - first)
    in_windows = stored(
        _with_shingles(texts.join(windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("w")), "doc_id"))
        .select("doc_id", "shingles", F.explode("w").alias("w"))
        .select("doc_id", "w.start", "w.n", "shingles")
        .select(*window, F.explode_outer(F.array_distinct(inside)).alias("shingle"))
        .join(weights, "shingle", "left")
        .withColumn("weight", F.coalesce("weight", F.lit(1.0))),
        "decontamination",
    )
    in_items = stored(items.select("item", "shingle").distinct().join(weights, "shingle"), "decontamination")
    a = _fingerprints(in_windows, *window)
    b = _fingerprints(in_items, "item").withColumnsRenamed(
        {"size": "item_size", "total": "item_total", "fingerprint": "item_fingerprint"}
    )
    rarest = Window.partitionBy("item").orderBy(F.desc("weight"), "shingle")
    before = F.sum("weight").over(rarest) - F.col("weight")
    needed = (
        in_items.withColumn("before", before)
        .withColumn("all", F.sum("weight").over(Window.partitionBy("item")))
        .where(F.col("before") <= (1 - threshold + 1e-6) * F.col("all"))
        .select("item", "shingle")
    )
    near = (
        in_windows.join(needed, "shingle")
        .select(*window, "item")
        .distinct()
        .join(a, window)
        .join(b, "item")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= _radius(threshold))
        .select(*window, "size", "item", "item_size", "item_total")
    )
    shared = (
        near.join(in_windows.select(*window, "shingle"), window)
        .join(in_items, ["item", "shingle"])
        .groupBy(*window, "size", "item", "item_size", "item_total")
        .agg(F.sum("weight").alias("both"), F.count("*").alias("n_both"))
    )
    besides = (F.col("size") - F.col("n_both")) * F.col("item_total") / F.col("item_size")
    alike = F.col("both") / (F.col("item_total") + besides)
    return (
        shared.withColumn("similarity", F.round(alike, 6))
        .where(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n")).alias("best"))
        .join(distinct.select("item", F.explode("ids").alias("id")), "item")
        .select(
            "doc_id",
            "id.item_id",
            "best.similarity",
            F.greatest(-F.col("best.before"), F.lit(0)).alias("first_word"),
            (F.col("best.n") + WORDS - 1).alias("n_words"),
        )
    )
