"""Documents packed into training sequences of a fixed number of tokens.

A document is its token ids and a closing id 0.  Longer documents than a sequence
are cut into full pieces and a rest; all others stay whole.

How pieces share sequences depends on their lengths only, so it is planned on the
histogram of lengths, whose size does not grow with the corpus:

1. patterns of up to three lengths that fill a sequence exactly are listed;
2. how often each is used is fitted to the histogram by non-negative least
   squares, and rounded;
3. the lengths left over are packed best fit, longest first.

The plan gives runs of equal pieces consecutive sequences, so it stays short too,
and every piece finds its place by its number among the pieces of its length.

Defined results: a null or empty text is the closing id alone.  Repeated documents
are packed each.  An empty table gives no pieces.
"""

from __future__ import annotations

import bisect
import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventscope.llm.storage import schema_with, stored
from eventscope.llm.text_arrays import range_hashes, slices

SEQUENCE = 2048
VOCABULARY = "word_bpe_49k.json"
PARTNERS = 16
ROUNDS = 200
ROWS_PER_GROUP = 100_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _kinds() -> np.ndarray:
    """The kind of each code point: 0 white space, 1 letter, 2 number, 3 other."""
    points = "".join(map(chr, range(0xD800))) + "." * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.full(0x110000, 3, np.uint8)
    for kind, pattern in ((0, r"\s+"), (1, r"\p{L}+"), (2, r"\p{N}+")):
        for m in regex.finditer(pattern, points):
            kinds[m.start() : m.end()] = kind
    return kinds


def _unstable(text: str) -> bool:
    """Whether normalising the text twice changes it again: the small form of İ has a
    mark of its own, which another mark can follow in the wrong order."""
    return "İ" in text and not unicodedata.is_normalized("NFC", text.lower())


class WordTokenizer:
    """The tokenizer's ids of whole texts, faster by remembering each word's ids.

    The vocabulary's merges never cross the words its own pattern finds (runs of
    letters, single digits, runs of other characters, and the English endings
    's 't 're 've 'm 'll 'd), so a text's ids are those of its words in order.
    Words are found for many texts at once and known by a 64-bit hash."""

    REMEMBERED = 700_000

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.kinds = _kinds()
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(self.REMEMBERED * 2, np.int64)

    def _codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's end.  The words are encoded
        as one text, in which the last id of each word is of a kind that ends words."""
        code = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(code[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            return ids, ends
        codes = [c.ids for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array(sum(codes, []), np.uint32), np.cumsum([len(c) for c in codes])

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        n = len(self.index)
        ids, ends = self._codes(words)
        self.index.update(zip(hashes, range(n, n + len(words))))
        while len(self.index) >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        first = self.ends[n]
        self.ends[n + 1 : n + 1 + len(ends)] = first + ends
        while first + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.empty_like(self.ids))
        self.ids[first : first + len(ids)] = ids

    def _normal(self, text: str) -> str:
        if not text.isascii() and ("Σ" in text or not unicodedata.is_normalized("NFC", text)):
            return self.tokenizer.normalizer.normalize_str(text)
        return text.lower()

    def _words(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends; ``points`` begins and ends with spaces."""
        kind = self.kinds[points]
        start = (kind != 0) & (kind == 2)
        start[1:] |= (kind[1:] != 0) & (kind[1:] != kind[:-1])
        marks = np.flatnonzero(points == 39)
        if len(marks):
            marks = marks[start[marks]]
            one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
            length = np.where(np.isin(one, [*map(ord, "stmd")]), 2, 0)
            for a, b in ("re", "ve", "ll"):
                length[(one == ord(a)) & (two == ord(b))] = 3
            marks, length = marks[length > 0], length[length > 0]
            start[marks + 1] = False
            after = marks + length
            start[after[kind[after] == 1]] = True
        first = np.flatnonzero(start)
        space = np.flatnonzero(kind == 0)
        last = np.minimum(np.append(first[1:], len(points)), space[np.searchsorted(space, first)])
        return first, last

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        special = {i for i, text in enumerate(texts) if any(s in text for s in self.special) or _unstable(text)}
        normal = ["" if i in special else self._normal(text) for i, text in enumerate(texts)]
        joined = " " + " ".join(normal) + " "
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        first, last = self._words(points)
        hashes, example, word = np.unique(
            range_hashes(points, first, last), return_index=True, return_inverse=True
        )
        if len(self.index) > self.REMEMBERED:
            self._forget()
        keys = hashes.tolist()
        known = [self.index.get(k, -1) for k in keys]
        if unseen := [i for i, k in enumerate(known) if k < 0]:
            spans = zip(first[example[unseen]].tolist(), last[example[unseen]].tolist())
            self._learn([keys[i] for i in unseen], [joined[a:b] for a, b in spans])
            known = [self.index[k] for k in keys]
        at = np.array(known, np.int64)[word]
        begin, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        until = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.arange(until[-1]) + np.repeat(begin - until[:-1], size)]
        edges = 1 + np.concatenate(([0], np.cumsum([len(text) + 1 for text in normal])))
        cuts = until[np.searchsorted(first, edges)]
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in special:
            code = self.tokenizer.encode(texts[i], add_special_tokens=False)
            out[i] = np.array(code.ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, with the words it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """The pieces of every document, with the CRC-32 of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in (part for batch in batches for part in slices(batch, "text")):
            rows = []
            codes = tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, code in zip(batch.column("doc_id").to_pylist(), codes):
                ids = np.append(code, np.uint32(0)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            if rows:
                doc, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32())]
                    + [pa.array(x, pa.int64()) for x in (start, length, crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def _patterns(count: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths (0: none) in falling order that add up to a
    full sequence; of each longest length, up to ``PARTNERS`` triples."""
    size = len(count) - 1
    found = [(size, 0, 0)]
    for a in range(size - 1, 0, -1):
        if not count[a]:
            continue
        rest = size - a
        if rest <= a and count[rest]:
            found.append((a, rest, 0))
        b = np.arange((rest + 1) // 2, min(a, rest - 1) + 1)
        b = b[(count[b] > 0) & (count[rest - b] > 0)]
        for x in b[np.unique(np.linspace(0, len(b) - 1, PARTNERS).astype(int))] if len(b) else ():
            found.append((a, int(x), int(rest - x)))
    return np.array(found)


def _fit(patterns: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares between the
    lengths used and the histogram, by multiplicative updates."""
    target = count.astype(float)
    target[0] = 0
    used = lambda x: np.bincount(
        patterns.ravel(), np.repeat(x, patterns.shape[1]), minlength=len(count)
    ) * (np.arange(len(count)) > 0)
    wanted = target[patterns].sum(axis=1)
    x = np.full(len(patterns), target.sum() / (3.0 * len(patterns)))
    for _ in range(ROUNDS):
        x *= wanted / np.maximum(used(x)[patterns].sum(axis=1), 1e-12)
    return x


def plan_sequences(count: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go.  ``count[n]`` is the number of pieces
    of length ``n``.  Each row of the result is (length, first number, first
    sequence, offset): from that number on, pieces of that length go to
    consecutive sequences at that offset, until the next row of their length."""
    left, size = count.astype(np.int64).copy(), len(count) - 1
    placed, plan, sequences = np.zeros_like(left), [], 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, int(placed[length]), sequence, offset))
        placed[length] += n
        left[length] -= n

    patterns = _patterns(count)
    times = np.rint(_fit(patterns, count)).astype(np.int64)
    for i in np.argsort(-times, kind="stable"):
        lengths = [int(n) for n in patterns[i] if n]
        n = min([int(times[i]), *(int(left[x]) // lengths.count(x) for x in lengths)])
        if n <= 0:
            continue
        offset = 0
        for length in lengths:
            put(length, n, sequences, offset)
            offset += length
        sequences += n

    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space: (first sequence, number)
    spaces: list[int] = []

    def leave(space: int, first: int, n: int) -> None:
        if n and space:
            if not room[space]:
                bisect.insort(spaces, space)
            room[space].append((first, n))

    for length in range(size, 0, -1):
        while left[length]:
            i = bisect.bisect_left(spaces, length)
            if i < len(spaces):
                space = spaces[i]
                first, n = room[space].pop()
                if not room[space]:
                    spaces.pop(i)
                taken = min(n, int(left[length]))
                put(length, taken, first, size - space)
                leave(space - length, first, taken)
                leave(space, first + taken, n - taken)
            else:
                each = min(size // length, int(left[length]))
                n = int(left[length]) // each
                for k in range(each):
                    put(length, n, sequences, k * length)
                leave(size - each * length, sequences, n)
                sequences += n
    return np.array(plan, dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and others) with their
    ``sequence_id`` and ``offset`` in it."""
    histogram = pieces.groupBy("length").count().toArrow()
    count = np.zeros(size + 1, np.int64)
    count[histogram.column("length").to_numpy()] = histogram.column("count").to_numpy()
    plan = plan_sequences(count)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 48) | plan[:, 1]

    # number the pieces of each length, in groups that one task can sort
    groups = int(count.max()) // ROWS_PER_GROUP + 1
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "dealt").count().select(
        "length", "dealt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece")
    numbered = (
        dealt.withColumn("number", F.row_number().over(within) - 1)
        .join(first, ["length", "dealt"])
        .withColumn("number", F.col("number") + F.col("first"))
        .select(*pieces.columns, "number")
    )
    shared = pieces.sparkSession.sparkContext.broadcast((plan, keys))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, starts = shared.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = rows[np.searchsorted(starts, (length << 48) | number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, schema_with(pieces, "sequence_id long, offset long"))


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE
) -> DataFrame:
    """One row for each piece of each document: ``doc_id``, ``piece``, ``start``
    and ``length`` in tokens, ``ids_crc32``, ``sequence_id`` and ``offset``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stored(tokenized_pieces(documents, path, size), "packing"), size)
