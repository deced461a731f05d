"""Near-duplicate groups by SimHash, found through the points of a covering code.

Every fingerprint of 64 bits is cut into two halves. Two fingerprints at most ``2`` bits apart
agree in one half up to a single bit. In each half, the codewords of the Hamming code over 31 bits
are the anchors: every point lies within 1 of exactly one anchor (the covering radius). Each
fingerprint goes to its own anchor and to all others within covering radius plus that one bit,
15 more at most. So any two linked fingerprints meet at an anchor that is the own one of either,
and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.llm.components import connected_components
from graftline.llm.words import encode
from graftline.session import materialize

SEED = 42
MAX_BITS = 2
CODE_BITS = 31
PAIRWISE_ROWS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of a whole text, A-Z folded, as a signed 64-bit number.

    Fewer words than a shingle: the whole sequence is the only one. No words: 0.
    """
    found = encode(text).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    hashed = np.array(hashes, "<u8")
    for part in np.split(hashed, range(65_536, len(hashed), 65_536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fp", words: int = 3) -> DataFrame:
    """Add the fingerprint of every whole text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(text))


def _syndrome(half: Column) -> Column:
    """Position (1 to 31) of the bit that turns a point into its anchor, or 0 at an anchor."""
    bits = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(5)]
    parity = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)), k) for k, m in enumerate(bits)]
    return sum(parity[1:], parity[0])


def _flips() -> list[list[int]]:
    """By syndrome: what to flip to reach the own anchor, then each further one within reach."""
    reach = [[0]]
    for s in range(1, CODE_BITS + 1):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, CODE_BITS + 1) if i < i ^ s]
        reach.append([1 << (s - 1), *pairs])
    return reach


def at_anchors(fingerprints: DataFrame, fp: str = "fp") -> DataFrame:
    """Copy each distinct fingerprint to its anchors: ``(anchor, own, fp)``."""
    halves = F.array(
        *[F.shiftrightunsigned(F.col(fp), 32 * i).bitwiseAND(F.lit((1 << CODE_BITS) - 1)) for i in (0, 1)]
    )
    flips = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _flips()])
    return (
        fingerprints.select(fp, F.posexplode(halves).alias("side", "half"))
        .select(fp, "side", "half", F.posexplode(F.element_at(flips, _syndrome(F.col("half")) + 1)).alias("nth", "flip"))
        .select(
            F.col("half").bitwiseXOR(F.col("flip")).bitwiseOR(F.shiftleft(F.col("side").cast("long"), 40)).alias("anchor"),
            (F.col("nth") == 0).alias("own"),
            fp,
        )
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within runs of equal anchors; the rows come sorted by anchor."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["anchor"].searchsorted(rows["anchor"].iloc[-1]) if len(rows) else 0
        rest = rows.iloc[last:]
        yield _links(rows.iloc[:last])
    if rest is not None:
        yield _links(rest)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """All links of small runs by pairwise comparison, those of large runs by shared neighbours."""
    anchor, own = rows["anchor"].to_numpy(), rows["own"].to_numpy()
    fp = rows["fp"].to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(rows) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(rows)))
    useful = np.add.reduceat(own, starts, dtype=np.int64) > 0 if len(rows) else np.zeros(0, bool)
    a, b = [], []
    small = np.repeat((lengths <= PAIRWISE_ROWS) & useful & (lengths > 1), lengths)
    fps, at = fp[small], anchor[small]
    for gap in range(1, min(PAIRWISE_ROWS, len(fps))):
        same = np.flatnonzero(at[gap:] == at[:-gap])
        if not len(same):
            break
        near = same[np.bitwise_count((fps[same] ^ fps[same + gap]).view(np.uint64)) <= MAX_BITS]
        a.append(fps[near])
        b.append(fps[near + gap])
    for i in np.flatnonzero((lengths > PAIRWISE_ROWS) & useful):
        x, y = neighbour_links(fp[starts[i] : starts[i] + lengths[i]])
        a.append(x)
        b.append(y)
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()


def neighbour_links(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints up to 2 bits apart, in time linear in their number.

    Points up to 2 bits apart share a neighbour within 1 bit. So each point is linked to the
    smallest one seen at each of its 65 neighbours.
    """
    fps = np.unique(fps)
    masks = np.concatenate([[0], np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))]).astype(np.uint64)
    near = (fps.view(np.uint64)[:, None] ^ masks).ravel()
    who = np.repeat(fps, 65)
    order = np.argsort(near, kind="stable")
    near, who = near[order], who[order]
    first = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
    low = np.repeat(who[first], np.diff(np.append(first, len(who))))
    linked = np.unique(np.stack([who, low], axis=1)[who != low], axis=0)
    return linked[:, 0], linked[:, 1]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Return ``key``, ``fp`` and ``component_id``, the smallest key reachable over links.

    Fingerprints at most 2 bits apart are linked, equal ones included. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows give repeated results.
    """
    marked = materialize(with_fingerprints(docs.select(key, text), text, "fp", words).select(key, "fp"))
    classes = marked.groupBy("fp").agg(F.min(key).alias("least"))
    spread = at_anchors(classes.select("fp")).repartition("anchor").sortWithinPartitions("anchor")
    roots = connected_components(spread.mapInPandas(_compare, "a long, b long"), "a", "b")
    grouped = classes.join(roots, classes["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(grouped.join(lowest, "root").select("fp", "component_id"))
    return marked.join(named, "fp").select(key, "fp", "component_id")
