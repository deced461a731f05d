"""Collocations: phrases whose words occur together far more often than apart.

Counting every phrase would shuffle several times the text. Instead, phrases are counted by length
as fingerprints: a prefix polynomial over the word hashes of a text gives the fingerprint of any
run of words with one subtraction. A phrase can only be frequent if both phrases one word shorter
inside it are, so each length keeps the bits of its frequent fingerprints in a filter of fixed size,
and the next length counts only what passes. A last pass goes back to the places that passed every
filter, reads the words there and counts by text. Fingerprints that collide therefore never mix
phrases, and only frequent phrases become text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftline.llm.words import BLOCK_CHARS, encode, hash_runs, mix, pieces
from graftline.operators.joins import broadcast_if_small
from graftline.session import materialize

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
SPACED = bytes(32 if gap else code for code, gap in enumerate(GAPS))
LETTERS = np.where(GAPS, np.uint64(0), mix(np.arange(256)) | np.uint64(1))
BASE = 0x9E3779B97F4A7C15
# A filter has so many bits, 8 MB. A fuller one lets more rare phrases through to be counted, no fewer frequent ones.
FILTER_BITS = 1 << 26
# Fingerprints are shuffled with so many bits. Two that fall together can only let a rare phrase through.
PRINT_BITS = 40
# Phrases of a group are ranked in so many parts first.
RANK_PARTS = 64


class Runs:
    """The words of some texts, and fingerprints of any run of them inside a piece."""

    def __init__(self, groups: list[str], texts: list[str | None]):
        data = [encode(text) for text in texts]
        self.joined = b"\n".join([b"", *data, b""])
        codes = np.frombuffer(self.joined, np.uint8)
        gap = GAPS[codes]
        self.begin = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        self.piece = np.cumsum(BREAKS[codes], dtype=np.int32)[self.begin]
        self.owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), self.begin)
        self.names, group = np.unique(np.array(groups, object), return_inverse=True)
        self.group = group[self.owner]
        salts = np.array([int(pd.util.hash_array(np.array([name], object))[0]) for name in self.names], np.uint64)
        self.salt = salts[self.group]
        powers, inverse = (np.full(len(self.begin) + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        powers, self.inverse = np.cumprod(powers), np.cumprod(inverse)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_runs(LETTERS[codes], self.begin) * powers[:-1])])

    def fingerprints(self, words: int, places: np.ndarray) -> np.ndarray:
        """Fingerprints of the runs of so many words that start at ``places``."""
        return mix((self.prefix[places + words] - self.prefix[places]) * self.inverse[places], self.salt[places])

    def levels(self, filters: dict[int, np.ndarray], longest: int) -> Iterator[np.ndarray]:
        """For each length up to ``longest``, where the runs start that pass its filter and whose shorter runs pass theirs.

        ``filters`` has them by length. A length without one lets all pass.
        """
        good = np.ones(len(self.begin), bool)
        for words in range(1, longest + 1):
            if words > 1:
                good = good[:-1] & good[1:]
            if words == 2:
                good &= self.piece[:-1] == self.piece[1:]
            places = np.flatnonzero(good)
            if words in filters:
                passed = _passes(filters[words], self.fingerprints(words, places))
                good[places[~passed]] = False
                places = places[passed]
            yield places


def _passes(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints % np.uint64(FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Runs]:
    for batch in batches:
        groups, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for block in pieces(texts, BLOCK_CHARS):
            yield Runs(groups[block], texts[block])


def _frequent(texts: DataFrame, words: int, filters: dict[int, np.ndarray], at_least: int) -> np.ndarray:
    """The filter of all phrases of so many words that occur ``at_least`` times, given the one for a word less."""
    filters = {size: bits for size, bits in filters.items() if size == words - 1}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            *_, places = runs.levels(filters, words)
            prints = runs.fingerprints(words, places) % np.uint64(1 << PRINT_BITS)
            found, n = np.unique(prints.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["print", "n"])

    bit = F.pmod("print", F.lit(FILTER_BITS)) + 1
    counted = texts.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    blocks = counted.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.collect():
        size = len(row.bits)
        bits[(row.block - 1) * size : row.block * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 5, at_least: int = 100) -> DataFrame:
    """Count every phrase of 1 to ``longest`` words that occurs ``at_least`` times in its group.

    Returns ``grp``, ``phrase`` (words joined by a space), ``words`` and ``n``. A phrase of no words
    stands for each group and counts all its words. Letters A-Z are folded; phrases don't cross
    ``.,;:!?`` or line ends. Null texts count as empty, null groups as ``und``.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), F.col(text).alias("txt"))
    filters: dict[int, np.ndarray] = {}
    for words in range(1, longest + 1):
        filters[words] = _frequent(texts, words, filters, at_least)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            yield from _spelled(runs, filters)

    found = texts.mapInArrow(read, "grp string, phrase string, words int, n long")
    return found.groupBy("grp", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= at_least) | (F.col("words") == 0))


def _spelled(runs: Runs, filters: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Phrases that pass all filters with their counts, told apart by their words.

    Each distinct word is spelled once. A phrase is the one without its last word, and that word.
    """
    groups = pa.array(runs.names.tolist(), pa.string())
    totals = np.bincount(runs.group, minlength=len(groups))
    yield _batch(groups, pa.array([""] * len(groups), pa.string()), 0, totals)
    spelled = pa.array(runs.joined.translate(SPACED).split(), pa.string()).dictionary_encode()
    word, phrase, texts = spelled.indices.to_numpy(), runs.group.astype(np.int64), None
    for words, places in enumerate(runs.levels(filters, len(filters)), 1):
        last = word[places + words - 1]
        _, first, number, n = np.unique(phrase[places] << 32 | last, return_index=True, return_inverse=True, return_counts=True)
        ends = spelled.dictionary.take(pa.array(last[first]))
        texts = ends if words == 1 else pc.binary_join_element_wise(texts.take(pa.array(phrase[places[first]])), ends, " ")
        phrase[places] = number
        yield _batch(groups.take(pa.array(runs.group[places[first]])), texts, words, n)


def _batch(groups: pa.Array, phrases: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [groups, phrases, pa.array(np.full(len(n), words, np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["grp", "phrase", "words", "n"])


def collocations(
    docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 5, at_least: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of every group: ``grp``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 or more words that occurs ``a`` times is cut in two where that scores lowest. Its
    parts occur ``l`` and ``r`` times among ``n`` words, and its score is 1000 times the ratio of
    ``a`` to what chance would give. A phrase that only occurs inside a longer one is left out. Ties
    go to the more frequent phrase, then to the first in byte order. Groups without frequent phrases
    have no row.
    """
    counts = materialize(phrase_counts(docs, text, group, longest, at_least))
    phrases = counts.where("words >= 2").select("grp", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    known = broadcast_if_small(counts.where("words >= 1").select("grp", "phrase", "n"))
    part = lambda name, n: known.select("grp", F.col("phrase").alias(name), F.col("n").alias(n))
    totals = broadcast_if_small(counts.where("words = 0").select("grp", "n"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "grp", "phrase", "a", "k", _joined("w", F.lit(1), F.col("k")).alias("head"), _joined("w", F.col("k") + 1, F.col("words") - F.col("k")).alias("tail")
    )
    scored = cuts.join(part("head", "l"), ["grp", "head"]).join(part("tail", "r"), ["grp", "tail"]).join(totals, "grp")
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    scored = scored.withColumn("over", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n")).withColumn("under", wide("l") * wide("r"))
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    best = scored.groupBy("grp", "phrase", "a", "n").agg(lowest.alias("cut")).select("grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # If a phrase is always inside a longer one, it is so in one that has a single word more.
    inner = phrases.where("words > 2").select(
        "grp", "a", F.explode(F.array(_joined("w", F.lit(1), F.col("words") - 1), _joined("w", F.lit(2), F.col("words") - 1))).alias("phrase")
    )
    kept = best.join(inner, ["grp", "phrase", "a"], "left_anti")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    first = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).withColumn("rank", place("grp", "part")).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", place("grp").cast("long")).where(F.col("rank") <= top)
    return ranked.select("grp", "rank", "phrase", "a", "l", "r", "n", "score")


def _joined(words: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")
