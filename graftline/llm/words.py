"""Words of whole texts as numbers.

A word is a run of bytes other than the six ASCII white-space bytes (``[^\\x20\\x09-\\x0D]+``),
which is what ``bytes.split()`` yields on UTF-8 text. Corpora repeat their words, so operators
number the distinct words of a batch once, work on those, and gather per document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


BLOCK_CHARS = 2_000_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Words:
    """``ids[starts[i]:starts[i + 1]]`` are the words of text ``i``, as indexes into ``distinct``."""

    distinct: list[bytes]
    ids: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``per_word`` (one value for each distinct word) over its words."""
        sums = np.concatenate([[0.0], np.cumsum(per_word[self.ids], dtype=np.float64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def number_words(texts: list[str | None], lower: bool = True) -> Words:
    """Split whole texts into words; null counts as empty. ``lower`` folds A-Z only.

    Words are told apart by a 64-bit hash of their bytes.
    """
    hashes, spelled, starts, total = [], [], [np.zeros(1, np.int64)], 0
    scale = np.where(SPACES, np.uint64(0), mix(np.arange(256)) | np.uint64(1))
    texts = list(texts)
    for block in pieces(texts, BLOCK_CHARS):
        data = [encode(text, lower) for text in texts[block]]
        joined = b" ".join([b"", *data, b""])
        codes = np.frombuffer(joined, np.uint8)
        space = SPACES[codes]
        begin = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        end = np.flatnonzero(~space[:-1] & space[1:]) + 1
        hashes.append(hash_runs(scale[codes], begin))
        spelled.append((joined, begin, end))
        edges = np.cumsum([len(d) + 1 for d in data])
        starts.append(total + np.searchsorted(begin, edges))
        total += len(begin)
    ids, first = number(hashes)
    return Words(cut(spelled, first), ids, np.concatenate(starts), np.concatenate(hashes)[first] if hashes else np.zeros(0, np.uint64))


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each run of ``values``, from its start to that of the next run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values), dtype=np.int32) - np.repeat(starts.astype(np.int32), size)
    powers = mix(np.arange(size.max())) | np.uint64(1)
    return mix(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0]))


def number(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number equal hashes by first use; also the place of each first use."""
    ids, _ = pd.factorize(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64))
    new = np.flatnonzero(np.diff(np.maximum.accumulate(np.concatenate([[-1], ids]))))
    return ids.astype(np.int32), new


def cut(spelled: list[tuple], places: np.ndarray) -> list:
    """The words at the given places, in order, from blocks of (joined text, starts, ends)."""
    found, before = [], 0
    for joined, begin, end in spelled:
        here = places[np.searchsorted(places, before) : np.searchsorted(places, before + len(begin))] - before
        found += [joined[a:b] for a, b in zip(begin[here].tolist(), end[here].tolist())]
        before += len(begin)
    return found


def encode(text: str | None, lower: bool = True) -> bytes:
    """UTF-8 bytes of a text (null: none), with A-Z folded to a-z on request."""
    if not isinstance(text, str):
        return b""
    data = text.encode("utf-8", "replace")
    return data.lower() if lower else data


def pieces(texts: list[str | None], chars: int = 16_000_000) -> Iterable[slice]:
    """Cut a batch into runs of at most ``chars`` characters, or of one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text) if isinstance(text, str) else 0
        if i > start and total + size > chars:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def letter_runs(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all words in one array, 0 for anything else, and each one's word.

    Every word ends with a 0 of its own.
    """
    joined = b" ".join([*distinct, b""]).decode("utf-8", "replace").lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    gap = codes == 32
    owner = np.cumsum(gap) - gap
    return np.where(_letters()[codes], codes, 0).astype(np.uint64), owner


def mix(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of ``parts``."""
    value = np.uint64(0x9E3779B97F4A7C15)
    for part in parts:
        value = (value ^ part.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        value = value ^ (value >> np.uint64(29))
    return value


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def fold(key: str, count: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``count``. Null keys: that of no text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(count))
