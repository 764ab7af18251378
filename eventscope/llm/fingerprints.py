"""Document fingerprints that compare texts of very unequal length.

A fingerprint holds every hash below ``FRACTION`` of the hash range among a
text's five-word shingles, so its size follows the text's and the fingerprint of
several texts together is the union of theirs.  So that short texts are not left
without any, the ``LEAST`` smallest hashes are always held; unions keep that
property too.

A fingerprint is text: its hashes in ascending order, 16 hex digits each.

Defined results: null and empty texts, and texts without words, have the empty
fingerprint.  Two empty fingerprints are alike (1.0), an empty and a filled one
are not (0.0).  Texts that differ in case, punctuation and white space only have
equal fingerprints.  Other columns are kept; those called like an added column
are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventscope.llm.storage import schema_with
from eventscope.llm.text_arrays import shingles, slices, words

FRACTION = 1 / 8
LEAST = 16

_BELOW = np.uint64(int(FRACTION * 2**64))
_HEX = 16


def fingerprints(texts: pa.Array) -> list[str]:
    hashes, offsets, _ = shingles(*words(texts))
    low = hashes < _BELOW
    kept = np.concatenate(([0], np.cumsum(low)))[offsets]
    sketch = hashes[low]
    out = []
    for i in range(len(texts)):
        own = np.unique(sketch[kept[i] : kept[i + 1]])
        if len(own) < LEAST:
            own = np.unique(hashes[offsets[i] : offsets[i + 1]])
            own = own[: max(LEAST, int(np.searchsorted(own, _BELOW)))]
        out.append(own.astype(">u8").tobytes().hex())
    return out


def _hashes(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8")


def _complete_below(hashes: np.ndarray) -> int:
    """Up to which hash a fingerprint surely holds all of its text's hashes."""
    return 2**64 - 1 if len(hashes) < LEAST else max(int(hashes[-1]), int(_BELOW))


def _shared(a: str, b: str) -> tuple[int, int, int]:
    """The hashes of each fingerprint, and of both, that can be compared."""
    ha, hb = _hashes(a), _hashes(b)
    limit = np.uint64(min(_complete_below(ha), _complete_below(hb)))
    ha, hb = ha[ha <= limit], hb[hb <= limit]
    return len(ha), len(hb), len(np.intersect1d(ha, hb, assume_unique=True))


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the texts of two fingerprints."""
    if a == b:
        return 1.0
    n, m, both = _shared(a, b)
    return both / max(n + m - both, 1)


def containment(a: str, b: str) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if a == b:
        return 1.0
    n, _, both = _shared(a, b)
    return both / max(n, 1)


def with_fingerprints(
    df: DataFrame,
    texts: Mapping[str, str],
    measures: Mapping[str, tuple[Callable[[str, str], float], str, str]] | None = None,
    keep_texts: bool = True,
) -> DataFrame:
    """``df`` with fingerprints of its texts, and measures of them.

    ``texts`` names the text column of each fingerprint column to add, ``measures`` for
    each further column a function, :func:`likeness` or :func:`containment`, and its two
    fingerprint columns.  All of it is computed in one pass over the texts, a few
    megabytes at a time.  Without ``keep_texts`` the texts are left out of the result."""
    measures = dict(measures or {})
    gone = {*texts, *measures} | (set() if keep_texts else {*texts.values()})
    kept = [c for c in df.columns if c not in gone]
    columns = dict.fromkeys(texts.values())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, *columns):
                found = {name: fingerprints(part.column(text)) for name, text in texts.items()}
                values = {
                    name: [measure(x, y) for x, y in zip(found[a], found[b])] for name, (measure, a, b) in measures.items()
                }
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(x, pa.string()) for x in found.values()),
                     *(pa.array(x, pa.float64()) for x in values.values())],
                    [*kept, *found, *values],
                )

    added = [*(f"`{c}` string" for c in texts), *(f"`{c}` double" for c in measures)]
    return df.select(*dict.fromkeys([*kept, *columns])).mapInArrow(add, schema_with(df.select(*kept), ", ".join(added)))
