"""Word hashes and corpus-wide document frequencies shared by the text models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every ASCII byte that is neither a letter nor a digit becomes a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
# Texts are hashed in pieces of about so many bytes, to bound memory.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15


def plain(text: str | None) -> bytes:
    """The lower-cased text in UTF-8, with spaces for ASCII punctuation."""
    return (text or "").lower().encode().translate(PLAIN)


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``data`` as numbers, and where the words between white space start and end."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    np.logical_not(SPACES[codes], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return codes, edges[::2], edges[1::2]


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE``, and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        both.append(np.multiply.accumulate(table))
    return both[0], both[1]


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each of the given parts of ``codes``, in order of their starts.

    A part's polynomial hash is the difference of two running sums, shifted back to
    where the part starts, so it doesn't depend on its place.
    """
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(starts, origin + PIECE))
        piece = codes[origin:ends[first:last].max()]
        up, down = powers(1 << max(len(piece), 4095).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(hashes)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of every word of the text, without case and punctuation."""
    return hash_spans(*words(plain(text)))


def mix(*parts: np.ndarray, salt: int = 0) -> np.ndarray:
    """One well-spread 64-bit hash for each row of the given integer arrays."""
    h = np.full(len(parts[0]), 0x9E3779B97F4A7C15 * (salt + 1) & 0xFFFFFFFFFFFFFFFF, np.uint64)
    for part in parts:
        h = (h ^ part.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def document_frequency(docs: DataFrame, features: Callable[[str], np.ndarray], buckets: int) -> tuple[int, np.ndarray]:
    """Count, over every row of ``docs``, the texts in which each feature bucket occurs.

    ``features`` maps a text to bucket numbers below ``buckets``.  Tasks add up
    their own texts first, so at most ``buckets`` rows per task are shuffled and
    at most ``buckets`` + 1 rows reach the driver.  Returns the number of rows and
    the count per bucket.  Null texts have no features.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            seen[buckets] += len(batch)
            for text in batch["text"]:
                if text:
                    seen[np.unique(features(text))] += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found, "texts": seen[found]})

    rows = (docs.select("text").mapInPandas(count, "bucket bigint, texts bigint")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    total = np.zeros(buckets + 1, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["texts"]
    return int(total[buckets]), total[:buckets]


def examples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The (text, label) rows of the batches, one at a time, so that no text is held for long."""
    for batch in batches:
        yield from zip(batch["text"], batch["label"])
