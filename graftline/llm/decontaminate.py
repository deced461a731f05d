"""Benchmark passages in documents, by an embedding of edit distance into Hamming distance.

A random walk reads a window of words: at each step it writes the current word and then moves on or
stays, as a hash of the step and the word tells. Windows a few edits apart mostly fall into step
again, so their walks differ in few places, and samples of the written places collide in one of
several tables. Some walks stay apart, so several are taken, each by another hash. The candidates
found so are checked by their exact edit distance.

Not every window needs a walk. An item of n words that matches with at most k edits keeps one of
k + 1 equal pieces whole, so only windows placed by such a shared piece are embedded. That loses no
match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.llm.words import find, mix, number_words, pieces

MAX_EDITS = 0.2
WALKS, TABLES, SAMPLED = 8, 8, 2
PIECE_WORDS = 4
ITEMS_AT_ONCE = 20_000
PLAIN = re.compile(r"[\W_]+")


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, without case and signs, and where each text starts."""
    words = number_words(texts)
    plain = [PLAIN.sub("", w.decode("utf-8", "replace").lower()) for w in words.distinct]
    spelled = number_words(plain)
    hashes = np.zeros(len(plain), np.uint64)
    hashes[np.diff(spelled.starts) > 0] = spelled.hashes[spelled.ids]
    every = hashes[words.ids]
    kept = np.concatenate([[0], np.cumsum(every != 0)])
    return every[every != 0], kept[words.starts]


def walk(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: int, seed: int = 0) -> np.ndarray:
    """What the walk writes in each of ``steps`` steps, for all windows; 0 past a window's end."""
    at, written = np.zeros(len(starts), np.int64), np.zeros((steps, len(starts)), np.uint64)
    for step in range(steps):
        inside = at < sizes
        now = np.where(inside, words[np.minimum(starts + at, len(words) - 1)], 0).astype(np.uint64)
        written[step] = now
        at += (mix(now, np.full(len(now), step + (seed << 32))) >> np.uint64(40) & np.uint64(1)).astype(np.int64)
    return written


def edits(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least edit distance of each item (a row, padded) to any part of its text (a row)."""
    places = np.arange(texts.shape[1] + 1)
    row, result = np.zeros((len(items), len(places)), np.int64), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        changed = np.minimum(row[:, 1:] + 1, row[:, :-1] + (items[:, i : i + 1] != texts))
        changed = np.concatenate([row[:, :1] + 1, changed], axis=1)
        row = np.minimum.accumulate(changed - places, axis=1) + places
        done = sizes == i + 1
        result[done] = row[done].min(axis=1)
    return result


@dataclass
class Benchmark:
    """Items of similar length, with their shared-piece index and sampled-walk tables."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    limits: np.ndarray
    piece: int

    def __post_init__(self) -> None:
        count = self.sizes - self.piece + 1
        item = np.repeat(np.arange(len(self.ids)), count)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        keys = run_hashes(self.words, self.piece)[self.starts[item] + offset]
        order = np.lexsort((offset, keys))
        self.keys, self.offsets = keys[order], offset[order]
        self.steps = int(max(2 * self.sizes.min(), 1))
        self.samples = np.random.default_rng(5).integers(0, self.steps, (WALKS, TABLES, SAMPLED))
        self.tables = []
        for signature in self.signatures(self.words, self.starts, self.sizes):
            order = np.argsort(signature, kind="stable")
            self.tables.append((signature[order], order))

    def signatures(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        for seed, samples in enumerate(self.samples):
            written = walk(words, starts, sizes, self.steps, seed)
            yield from (mix(*written[places]) for places in samples)

    def search(self, words: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        """Matches in texts: ``text``, ``item``, ``place`` and ``edits``, the best one of each pair."""
        nothing = pd.DataFrame({"text": [], "item": [], "place": [], "edits": []}, dtype="int64")
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        runs = run_hashes(words, self.piece)
        hit = np.flatnonzero(find(self.keys, runs) >= 0)
        hit = hit[owner[hit] == owner[hit + self.piece - 1]]
        if not len(hit):
            return nothing
        a, b = np.searchsorted(self.keys, runs[hit]), np.searchsorted(self.keys, runs[hit], side="right")
        offset = self.offsets[np.repeat(b - np.cumsum(b - a), b - a) + np.arange((b - a).sum())]
        hit = np.repeat(hit, b - a)
        text = owner[hit]
        windows = np.unique(np.maximum(hit - offset, starts[text]) * len(starts) + text)
        begin, text = np.divmod(windows, len(starts))
        pairs = [np.zeros(0, np.int64)]
        room = np.minimum(starts[text + 1] - begin, self.sizes.max())
        for signature, (known, item) in zip(self.signatures(words, begin, room), self.tables):
            a, b = np.searchsorted(known, signature), np.searchsorted(known, signature, side="right")
            window = np.repeat(np.arange(len(begin)), b - a)
            pairs.append(window * len(self.ids) + item[np.repeat(b - np.cumsum(b - a), b - a) + np.arange((b - a).sum())])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        found = [nothing]
        for part in range(0, len(window), 5_000):
            w, i = window[part : part + 5_000], item[part : part + 5_000]
            least = self._distance(words, starts[text[w]], starts[text[w] + 1], begin[w], i)
            good = least <= self.limits[i]
            found.append(pd.DataFrame({"text": text[w], "item": i, "place": begin[w] - starts[text[w]], "edits": least})[good])
        best = pd.concat(found).sort_values(["text", "item", "edits", "place"])
        return best.drop_duplicates(["text", "item"])

    def _distance(self, words: np.ndarray, first: np.ndarray, last: np.ndarray, begin: np.ndarray, item: np.ndarray) -> np.ndarray:
        size, spare = self.sizes[item], self.limits[item]
        across = np.arange(self.sizes.max())
        rows = np.where(across < size[:, None], self.words[np.minimum(self.starts[item][:, None] + across, len(self.words) - 1)], 1)
        at = begin[:, None] - spare[:, None] + np.arange(self.sizes.max() + 2 * self.limits.max())
        real = (at >= first[:, None]) & (at < np.minimum(last, begin + size + spare)[:, None])
        return edits(rows, size, np.where(real, words[np.clip(at, 0, len(words) - 1)], 0))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words from each word on; runs past the end are 0."""
    if len(words) < size:
        return np.zeros(len(words), np.uint64)
    parts = [words[i : len(words) - size + 1 + i] for i in range(size)]
    return np.concatenate([mix(*parts), np.zeros(size - 1, np.uint64)])


def prepare(ids: list, texts: list[str | None], max_edits: float = MAX_EDITS) -> list[Benchmark]:
    """Group items by length, up to half as long again. Items without words match nothing."""
    words, starts = word_hashes(texts)
    sizes = np.diff(starts)
    limits = (sizes * max_edits + 1e-9).astype(np.int64)
    piece = np.minimum(sizes // (limits + 1), PIECE_WORDS)
    group = np.where(sizes > 0, np.floor(np.log(np.maximum(sizes, 1)) / np.log(1.5)), -1)
    found = []
    for g, p in sorted({(g, p) for g, p in zip(group, piece) if g >= 0}):
        own = np.flatnonzero((group == g) & (piece == p))
        found.append(Benchmark(np.array(ids, dtype=object)[own], words, starts[own], sizes[own], limits[own], int(p)))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return one row for each document and benchmark item found in it, up to a fifth of it edited.

    Columns: ``key``, ``item``, ``place`` (the word where it starts), ``edits`` and ``similarity``.
    Words are compared without case and signs. Null and empty texts hold nothing. Large benchmarks
    are searched for in blocks of items, each broadcast to all documents.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block).select(item, item_text).distinct().collect()
        part = _search(docs, sorted(rows, key=str), key, text, item, benchmark.schema[item].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, rows: list, key: str, text: str, item: str, item_kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(prepare([r[0] for r in rows], [r[1] for r in rows]))
    columns = ["__key", "__item", "place", "edits", "similarity"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["__key"].to_numpy()
            for piece in pieces(batch["__text"].tolist()):
                words, starts = word_hashes(batch["__text"].iloc[piece])
                for group in shared.value:
                    match = group.search(words, starts)
                    yield match.assign(
                        __key=keys[piece][match["text"].to_numpy(int)],
                        __item=group.ids[match["item"].to_numpy(int)],
                        similarity=1 - match["edits"] / group.sizes[match["item"].to_numpy(int)],
                    )[columns]

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")).mapInPandas(
        search, f"__key {kind}, __item {item_kind}, place long, edits long, similarity double"
    )
    return found.withColumnsRenamed({"__key": key, "__item": item})
