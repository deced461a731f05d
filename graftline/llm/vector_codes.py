"""Vector codes: each vector as a few small codebook indexes, by product quantisation.

A vector is cut into parts, and every part position has a codebook of its own, improved by rounds of
Lloyd's algorithm. Between rounds each part keeps its entry and its exact distance. If that entry
did not move in the last round, only entries that did can beat it, so only those are compared;
other parts are compared with the whole codebook. Equal distances go to the lower entry either way,
so the codes are those of a full comparison. All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.session import materialize

SCALE = 256
# Scaled components are held within these bounds, so that a task's sums fit 64 bits.
LARGEST = 1 << 40


def assign(values: np.ndarray, codebook: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and squared distance, given those before the entries in ``moved`` changed."""
    largest = max(np.abs(values).max(initial=0), np.abs(codebook).max(initial=0))
    exact = np.float64 if 4 * values.shape[1] * int(largest) ** 2 < 1 << 53 else object
    values, codebook = values.astype(exact), codebook.astype(exact)
    codes, distances = codes.copy(), distances.astype(exact)

    def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some, centres = values[rows], codebook[entries]
        apart = (some * some).sum(axis=1)[:, None] - 2 * (some @ centres.T) + (centres * centres).sum(axis=1)
        best = apart.argmin(axis=1)
        return entries[best], apart[np.arange(len(rows)), best]

    lost = moved[codes]
    active, rows = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(rows):
        code, distance = nearest(rows, active)
        better = (distance < distances[rows]) | ((distance == distances[rows]) & (code < codes[rows]))
        codes[rows[better]], distances[rows[better]] = code[better], distance[better]
    rows = np.flatnonzero(lost)
    if len(rows):
        codes[rows], distances[rows] = nearest(rows, np.arange(len(codebook)))
    return codes, distances


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scaled(vector: str, length: int) -> Column:
    """The vector as ``length`` scaled integers, filled up with zeros."""
    held = lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    return F.concat(F.transform(vector, lambda x: F.floor(held(x)).cast("long")), F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(vector)))


def _reassign(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Bring every vector's codes and distances up to date, and write them for the next round."""
    parts, _, width = codebooks.shape

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["parts"], parts * width).reshape(-1, parts, width)
            codes, distances = _matrix(batch["codes"], parts).copy(), _matrix(batch["distances"], parts).astype(object)
            for p in range(parts):
                codes[:, p], distances[:, p] = assign(vectors[:, p], codebooks[p], moved[p], codes[:, p], distances[:, p])
            fresh = {"codes": _lists(codes), "distances": _lists(np.minimum(distances, 2**63 - 1).astype(np.int64))}
            yield pa.RecordBatch.from_arrays([fresh.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)

    return materialize(state.mapInArrow(update, state.schema))


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the floor of its parts' mean."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            entry = (_matrix(batch["codes"], parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, entry, _matrix(batch["parts"], width))
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used])], ["entry", "n", "sums"])

    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]
    means = codebooks.copy().reshape(-1, width)
    added = state.select("codes", "parts").mapInArrow(add, "entry long, n long, sums array<long>")
    for entry, n, *sums in added.groupBy("entry").agg(F.sum("n"), *totals).collect():
        means[entry] = [int(s) // n for s in sums]
    return means.reshape(codebooks.shape)


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector: ``key``, the columns in ``keep``, ``codes`` and ``error``; and the codebooks.

    The codebooks have the shape (parts, entries, components) and start as the vectors of smallest
    key. ``error`` is the squared distance between the scaled vector and what its codes stand for.
    Vectors that are null or hold null or non-finite components are left out. Shorter vectors count
    as filled up with zeros, to a length that ``parts`` divides. Repeated keys are coded row by row.
    An empty table gives no rows and empty codebooks.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = vectors.where(finite)
    longest = good.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts))
    none = F.array_repeat(F.lit(0).cast("long"), parts)
    state = good.select(
        F.col(key).alias("key"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)],
        _scaled(vector, parts * width).alias("parts"), none.cast("array<int>").alias("codes"), none.alias("distances"),
    )
    first = state.select("key", "parts").orderBy(F.col("key").asc_nulls_last(), "parts").limit(entries).collect()
    codebooks = np.array([row.parts for row in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds):
        state = _reassign(state, codebooks, moved)
        before, codebooks = codebooks, _means(state, codebooks)
        moved = (codebooks != before).any(axis=2)
    state = _reassign(state, codebooks, moved)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    named = [F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)]
    return state.select(F.col("key").alias(key), *named, "codes", error.alias("error")), codebooks
