"""Toxicity scores from a linear classifier over subword embeddings.

A text is the bag of its character n-grams (4 and 5 UTF-8 bytes in lower case,
where a space marks the start or end of a word).  Each n-gram has a small
embedding; a text's embeddings are averaged, together with ``PRIOR_GRAMS`` zero vectors that keep
a few n-grams from deciding alone, and a softmax over two classes reads the
average.  Its intercept is fixed, so that a text without evidence is clean.  Embeddings and softmax are trained together.  Misspelt and
inflected words that training never saw still share most of their n-grams with
words it saw.

Training uses at most ``max_rows`` toxic and ``CLEAN_TO_TOXIC`` times as many
clean labelled texts, chosen by a hash of their id and read whole.  Since the classifier is linear, its score
folds into one weight for each n-gram, so scoring is one pass over the texts
with a table of one megabyte.

Defined results: null and empty texts score as a text without n-grams, that
is by the classifier's intercept; without labelled texts of both classes every
score is the share of toxic labels (0 if there are none).  Repeated rows are
scored each.  Other columns are kept; a column called like an output column is
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.storage import schema_with
from eventscope.llm.text_arrays import slices, utf8

BUCKETS = 1 << 18
SIZES = (4, 5)
MIN_SHARE = 0.01
MAX_TRAINING_ROWS = 900
CLEAN_TO_TOXIC = 3
RATES = (3000.0, 0.3)
DECAY = 0.003
PRIOR_GRAMS = 60
PRIOR_LOG_ODDS = -2.0

_FACTORS = np.array([pow(0x01000193, k, 1 << 32) | 1 for k in range(3, 9)], dtype=np.uint32)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and the index of the text it stands in."""
    data, offsets = utf8(pc.utf8_lower(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    # one space before and after each text, so that words at its ends have marks
    at = np.arange(len(data)) + 2 * owner + 1
    padded = np.full(len(data) + 2 * len(texts), 32, dtype=np.uint8)
    padded[at] = data
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 2)
    letters = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])[padded]
    padded = np.where(letters, padded, 32).astype(np.uint32)
    buckets, owners = [], []
    for size in SIZES:
        n = len(padded) - size + 1
        if n <= 0:
            continue
        h = np.full(n, size, dtype=np.uint32)
        inside = np.ones(n, dtype=bool)
        for j in range(size):
            h += padded[j : j + n] * _FACTORS[j]
            if 0 < j < size - 1:
                inside &= letters[j : j + n]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        h ^= h >> np.uint32(12)
        buckets.append(h[inside] % np.uint32(BUCKETS))
        owners.append(owner[:n][inside])
    if not buckets:
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights[b]``: what n-gram bucket ``b`` adds to the log-odds of toxic."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        buckets, owner = _grams(texts)
        total = np.bincount(owner, self.weights[buckets], minlength=len(texts))
        size = np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / (size + PRIOR_GRAMS) + self.intercept, -30, 30)))


def train(
    texts: pa.Array, toxic: np.ndarray, dimensions: int = 2, epochs: int = 60, seed: int = 7
) -> ToxicityModel:
    """Fit embeddings and softmax jointly on whole texts by gradient descent with
    momentum.  N-grams found in under ``MIN_SHARE`` of the texts get no embedding,
    since they would only memorise single texts, and embeddings decay, so that
    only n-grams with steady evidence keep a weight."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        share = np.clip(toxic.mean() if len(toxic) else 0, 1e-13, 1 - 1e-13)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    columns, values, rows = [], [], []
    start = 0
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        buckets, owner = _grams(part.column(0))
        keys, count = np.unique(owner.astype(np.int64) * BUCKETS + buckets, return_counts=True)
        size = np.bincount(owner, minlength=part.num_rows)
        rows.append((keys // BUCKETS + start).astype(np.int32))
        columns.append((keys % BUCKETS).astype(np.int32))
        values.append((count / (size[keys // BUCKETS] + PRIOR_GRAMS)).astype(np.float32))
        start += part.num_rows
    row, column, value = map(np.concatenate, (rows, columns, values))
    del rows, columns, values
    frequent = np.bincount(column, minlength=BUCKETS) >= max(3, MIN_SHARE * len(toxic))
    row, column, value = (x[frequent[column]] for x in (row, column, value))
    seen = np.flatnonzero(frequent)
    column = np.searchsorted(seen, column).astype(np.int32)
    by_column = np.argsort(column, kind="stable")
    row_c, value_c = row[by_column], value[by_column]
    column_starts = np.searchsorted(column[by_column], np.arange(len(seen)))
    del by_column
    has_grams, row_starts = np.unique(row, return_index=True)

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (len(seen), dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.array([0, PRIOR_LOG_ODDS], np.float32)
    target = np.eye(2, dtype=np.float32)[toxic]
    params = [embedding, softmax]
    velocity = [np.zeros_like(p) for p in params]
    for _ in range(epochs):
        mean = np.zeros((len(toxic), dimensions), np.float32)
        for d in range(dimensions):
            mean[has_grams, d] = np.add.reduceat(value * embedding[column, d], row_starts)
        logits = mean @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(toxic)
        back = error @ softmax.T
        gradient = np.stack(
            [np.add.reduceat(value_c * back[row_c, d], column_starts) for d in range(dimensions)], 1
        )
        for p, v, g, rate in zip(
            params, velocity, (gradient, mean.T @ error), RATES
        ):
            v *= 0.9
            v -= rate * g
            p += v
        embedding *= 1 - DECAY
    weights = np.zeros(BUCKETS, np.float32)
    weights[seen] = embedding @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, PRIOR_LOG_ODDS)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) with ``labels`` (``doc_id``,
    ``toxic`` 0 or 1; rows with nulls are no labels)."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = None
    for label, most in ((0, CLEAN_TO_TOXIC * max_rows), (1, max_rows)):
        part = known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    ).sort_by("doc_id").combine_chunks()
    texts = rows.column("text").cast(pa.large_string())
    return train(
        pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string()),
        rows.column("toxic").to_numpy(),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` with ``score`` (0 to 1, higher is more
    likely toxic) and ``predicted`` (1 from a score of 0.5)."""
    kept = documents.drop("score", "predicted")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = shared.value.score(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    [*part.schema.names, "score", "predicted"],
                )

    return kept.mapInArrow(scored, schema_with(kept, "score double, predicted int"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` that the model does not predict to be toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(shared.value.score(part.column("text")) < 0.5))

    return documents.mapInArrow(clean, documents.schema)
