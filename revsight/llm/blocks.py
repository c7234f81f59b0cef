"""Compare strings of a whole corpus through blocks of texts and buckets of hashes.

Documents are grouped into blocks of a few megabytes.  A block sorts out by
itself what repeats inside it, then sends each distinct string once, as a
hash, to the bucket that the hash belongs to.  A bucket sees which strings
several blocks hold and answers each of them.  However often a string repeats,
a bucket gets it at most once from each block.

Hashes travel as packed arrays, one row per block and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
MOST_BUCKETS = 4096
NO_ID = -(1 << 63)  # stands for a null id, before all others
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


def text_blocks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """Rows (block, doc_id, text as UTF-8 bytes) and the number of blocks."""
    content = F.coalesce(F.col(text), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(content))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    doc_id = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    rows = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int").alias("block"),
        doc_id.alias("doc_id"),
        content.cast("binary").alias("text"),
    )
    return rows, blocks


def id_or_null(doc_id: str) -> F.Column:
    return F.nullif(F.col(doc_id), F.lit(NO_ID)).alias(doc_id)


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE_BYTES together, so that arrays over them stay small."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SubstringHashes:
    """64-bit hashes of any substrings of some bytes, from one pass over them."""

    _powers = _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        cls = type(self)
        if len(cls._powers) <= len(data):
            steps = np.full(max(len(data), SLICE_BYTES) + 1, _MULTIPLIER, dtype=np.uint64)
            steps[0] = 1
            cls._powers = np.cumprod(steps)
            steps[1:] = _INVERSE
            cls._inverses = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._inverses[start])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of the substring at each position."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self.sums[length:] - self.sums[:count]) * self._inverses[:count])


def codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket (upper half) and the 32 bits that tell hashes apart inside it (lower half)."""
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    return (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def packed(key: str, group: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per value of ``group``, with the columns' values of that group as bytes."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    frame = {key: group[np.concatenate([[0], cuts])] if len(group) else group}
    for name, values in columns.items():
        values = values[order]
        frame[name] = [part.tobytes() for part in np.split(values, cuts)] if len(group) else []
    return pd.DataFrame(frame)


def unpacked(column: pd.Series, dtype: str) -> np.ndarray:
    """The values of a packed column, all rows together."""
    return np.frombuffer(b"".join(v for v in column if v is not None), dtype=dtype)


def repeated_for(column: pd.Series, values: pd.Series, dtype: str) -> np.ndarray:
    """``values`` of each row, once for every packed value of the row."""
    size = np.dtype(dtype).itemsize
    return np.repeat(values.to_numpy(), [len(v) // size for v in column])
