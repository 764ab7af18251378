"""Links between near duplicates against a comparison of all pairs, in ordinary texts and in
a large group of copies of one text that are edited more and more."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from eventscope.llm import near_duplicates as near

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]


def edited(words: list[str], changes: int) -> str:
    out = list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = "".join(rng.choices("qrstuvwxyz", k=7))
    return " ".join(out)


def classes_by_all_pairs(texts: list[str], idf) -> dict[int, int]:
    """Classes linked by a weighted similarity of 0.8 or more, with every pair compared."""
    column, label = pa.array(texts), np.arange(len(texts))
    links = []
    for i in range(1, len(texts)):
        alike = near.similarities(pa.array([texts[i]] * i), column.slice(0, i), idf) >= near.THRESHOLD
        links += [(i, j) for j in np.flatnonzero(alike)]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return dict(enumerate(label.tolist()))


@pytest.mark.parametrize("small_band", [near.SMALL_BAND, 4], ids=["usual", "all bands are large"])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, small_band):
    monkeypatch.setattr(near, "SMALL_BAND", small_band)
    base = rng.choices(WORDS, k=150)
    texts = [edited(base, n % 9) for n in range(250)]  # 0 to 8 of 150 words, most pairs just below 0.8
    for _ in range(75):  # pairs of others, from nearly equal to half changed
        other = rng.choices(WORDS, k=120)
        texts += [" ".join(other), edited(other, rng.choice([1, 2, 12]))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(rows).collect()}
    want = classes_by_all_pairs(texts, near.word_frequencies(rows))
    assert len(set(want.values())) > 100 and sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_links_at_the_threshold_meet_in_long_bands(spark):
    """At least nine of ten pairs of 0.8 and little more are brought together."""
    texts = []
    for _ in range(300):
        words = rng.choices(WORDS, k=200)
        texts += [" ".join(words), edited(words, 4)]  # 4 of 200 words: similarity about 0.81
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near.word_frequencies(rows)
    bands = {r.doc_id: set(r.bands) for r in near._sketches(rows, idf, near.LONG_BANDS).collect()}
    met = sum(bool(bands[i] & bands[i + 1]) for i in range(0, len(texts), 2))
    assert met >= 0.9 * len(texts) / 2


def test_pairs_far_below_the_threshold_are_not_compared(spark):
    """Of one large band, all links are compared, and no copies that differ in most shingles."""
    base = rng.choices(WORDS, k=200)
    copies = [edited(base, n) for n in [1] * 30 + [20] * 100]
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    sketches = near._sketches(rows, near.word_frequencies(rows), near.LONG_BANDS)
    band = sketches.selectExpr(
        "1L as band", "doc_id as first_id", "doc_id as class_id", "0L as largest", "130L as members", "array(1L) as bands", "bits"
    )
    met = [(r.a, r.b) for r in near._between_classes(band).collect()]
    assert len(met) == len(set(met))
    assert {(a, b) for b in range(30) for a in range(b)} <= set(met)
    assert not any(a >= 30 for a, _ in met)
