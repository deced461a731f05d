"""Byte-level BPE encoding and decoding, with an index of where each pair occurs.

A vocabulary file lists merges by rank. The distinct words of a batch are laid out as one row of
byte symbols. An index maps every mergeable pair, by rank, to all its positions in that row. The
lowest active rank is applied to all its positions at once, then the pairs that this made are added
to the index. A merge only makes pairs of higher rank, so ranks are applied in ascending order and
every word ends as if encoded alone.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from graftline.llm.words import BLOCK_CHARS, cut, find, hash_runs, mix, number, pieces

BATCH_CHARS = 4_000_000
OTHER, LETTER, DIGIT, SPACE = range(4)
GONE, EDGE = -2, -1


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in such files: themselves, or 256 onwards."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, digit, white space or other, for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for first in range(0, len(kinds), 0x10000):
        # Surrogates are no characters of their own.
        plane = "".join("\0" if 0xD800 <= i < 0xE000 else chr(i) for i in range(first, first + 0x10000))
        for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, plane):
                kinds[first + run.start() : first + run.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the parts that are encoded apart begin; ``texts`` are the starts of the texts.

    A part is a run of letters, digits or other signs with one blank before it, an English ending
    such as ``'s`` right after such a run, or white space up to the last one before a part.
    """
    kinds = _kinds()[codes]
    fresh = np.zeros(len(codes) + 1, bool)
    fresh[texts] = fresh[-1] = True
    changed = fresh[:-1].copy()
    changed[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    blank_before = np.zeros(len(codes), bool)
    blank_before[1:] = (codes[:-1] == 32) & ~fresh[1:-1]
    start = changed & (space | ~blank_before)
    start[:-1] |= space[:-1] & ~space[1:] & ~fresh[1:-1]
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    for i in np.flatnonzero(start & changed & (codes == 39)).tolist():
        size = 1 + _ending(padded[i + 1], padded[i + 2])
        if size > 1 and not fresh[i + 1 : i + size].any():
            start[i + 1 : i + size] = False
            start[i + size : i + size + 1] = True
    return np.flatnonzero(start)


def _ending(first: int, second: int) -> int:
    """Length of the English ending that follows an apostrophe, or 0."""
    if chr(first) in "stmd":
        return 1
    return 2 if chr(first) + chr(second) in ("re", "ve", "ll") else 0


class Vocabulary:
    """Tokens, merges and special tokens of one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = _byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens])
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.left, self.right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = self.left << 32 | self.right
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def parts(self, text: str | None) -> list[str]:
        """The text cut around special tokens, which are parts of their own."""
        if not isinstance(text, str):
            return [""]
        return self.apart.split(text) if any(s in text for s in self.special) else [text]

    def ranks(self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the pair at each two places, or -1."""
        a, b = symbols[left].astype(np.int64), symbols[right]
        at = find(self.pairs, np.where((a < 0) | (b < 0), -1, a << 32 | b))
        return np.where(at < 0, -1, self.rank_of[at])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of tokens of each word."""
        data = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(d) + 1 for d in data], np.int64)
        ends = np.cumsum(sizes)
        symbols = np.full(int(ends[-1]) + 1 if len(ends) else 1, EDGE, np.int32)
        inside = np.ones(len(symbols), bool)
        inside[0] = False
        inside[ends] = False
        symbols[inside] = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        for i in [i for i, w in enumerate(words) if w in self.special]:
            symbols[ends[i] - sizes[i] + 1 : ends[i]] = GONE
            symbols[ends[i] - sizes[i] + 1] = self.special[words[i]]
        self._merge(symbols)
        kept = symbols >= 0
        before = np.concatenate([[0], np.cumsum(kept)])
        return symbols[kept], before[ends] - before[ends - sizes]

    def _merge(self, symbols: np.ndarray) -> None:
        after, before = (np.arange(k, len(symbols) + k, dtype=np.int32) for k in (1, -1))
        after[-1], before[0] = len(symbols) - 1, 0
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray, ranks: np.ndarray) -> None:
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            begins = [0, *cuts.tolist(), len(ranks)]
            for i, rank in enumerate(ranks[begins[:-1]].tolist()):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[begins[i] : begins[i + 1]])

        everywhere = np.arange(len(symbols) - 1, dtype=np.int32)
        add(everywhere, self.ranks(symbols, everywhere, everywhere + 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.left[rank], self.right[rank]
            places = places[(symbols[places] == a) & (symbols[after[places]] == b)]
            if a == b:
                places = _leftmost(places, after)
            if not len(places):
                continue
            second = after[places]
            symbols[places], symbols[second] = self.merged[rank], GONE
            following = after[second]
            after[places] = following
            before[following] = places
            both = np.concatenate([before[places], places])
            add(both, self.ranks(symbols, both, after[both]))

    def _number(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct words of all texts; the words of all texts, by number; where each text starts."""
        hashes, words, ids, starts = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        total = seen = 0
        for block in pieces(texts, BLOCK_CHARS):
            joined, begin, last = self._words(texts[block])
            ends = np.append(begin[1:], len(joined))
            here = hash_runs(mix(np.frombuffer(joined.encode("utf-32-le"), np.uint32)), begin)
            number_here, first = number([here])
            words += cut([(joined, begin, ends)], first)
            hashes.append(here[first])
            ids.append(number_here + np.int32(seen))
            starts.append(total + last)
            total, seen = total + len(begin), seen + len(first)
        same, first = number(hashes)
        return [words[i] for i in first.tolist()], same[np.concatenate(ids)], np.concatenate(starts)

    def _words(self, texts: list[str | None]) -> tuple[str, np.ndarray, np.ndarray]:
        """Some texts in a row, where their words begin, and how many words there are up to each text's end."""
        cuts = [self.parts(text) for text in texts]
        parts = [part for cut_text in cuts for part in cut_text]
        joined = "".join(parts).encode("utf-32-le", "replace").decode("utf-32-le")
        edges = np.cumsum([0, *map(len, parts)])
        begin = word_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), edges[:-1][edges[:-1] < len(joined)])
        whole = [i for i, part in enumerate(parts) if part in self.special]
        if whole:
            inside = np.searchsorted(edges[whole], begin, side="left") - 1
            begin = begin[(inside < 0) | (begin >= edges[np.array(whole) + 1][inside])]
        return joined, begin, np.searchsorted(begin, edges[np.cumsum([len(c) for c in cuts])])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text starts, with the end last."""
        found, counts = [], [np.zeros(1, np.int64)]
        for piece in pieces(texts, BATCH_CHARS):
            distinct, words, starts = self._number(texts[piece])
            ids, sizes = self.encode_words(distinct)
            ids, begin, size = ids.astype(np.int32), np.cumsum(sizes) - sizes, sizes[words]
            total = np.concatenate([[0], np.cumsum(size)])
            for a, b in zip(starts[:-1], starts[1:]):
                shift = begin[words[a:b]] - total[a:b] + total[a]
                found.append(ids[np.repeat(shift, size[a:b]) + np.arange(total[b] - total[a])])
            counts.append(np.diff(total[starts]))
        return np.concatenate(found) if found else np.zeros(0, np.int32), np.cumsum(np.concatenate(counts))

    def decode(self, ids: list[int]) -> str:
        """The text of a row of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places of a pair of equal symbols, every other one from the left."""
    kept, taken = [], -1
    for place, following in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = following
    return np.array(kept, np.int64)


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per process."""
    return Vocabulary(path)


def encode(text: Column | str, path: str | None = None) -> Column:
    """Token ids of whole texts. Null and empty texts give an empty array.

    Strings of special tokens inside a text become those tokens.
    """
    path = path or default_vocabulary()

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids, starts = vocabulary(path).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))

    return token_ids(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """The texts of arrays of token ids, special tokens included. Null arrays give empty texts."""
    path = path or default_vocabulary()

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([vocabulary(path).decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.string())

    return texts(ids)


def round_trip(text: Column | str, path: str | None = None) -> Column:
    """Encode whole texts once: a struct of their token ``ids`` and the ``text`` that these decode to."""
    path = path or default_vocabulary()

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        known = vocabulary(path)
        ids, starts = known.encode(texts.to_pylist())
        decoded = pa.array((known.decode(ids[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])), pa.string(), size=len(texts))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())), decoded], ["ids", "text"])

    return both.asNondeterministic()(text)
