"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections apart gives other tokens than encoding the document, so the document is encoded
once. The tokens' spans are then joined with the sections' spans, both in bytes. A token that
crosses a boundary counts for the section that holds most of its bytes, the earlier one on a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.llm import bpe


def attribute(token_sizes: np.ndarray, section_sizes: np.ndarray) -> np.ndarray:
    """Tokens per section; both lists of sizes cover the same bytes, without empty tokens."""
    ends, edges = np.cumsum(token_sizes), np.cumsum(section_sizes)
    starts = ends - token_sizes
    first = np.searchsorted(edges, starts, side="right")
    last = np.searchsorted(edges, ends - 1, side="right")
    place = first.copy()
    for i in np.flatnonzero(first != last):
        within = np.arange(first[i], last[i] + 1)
        held = np.minimum(edges[within], ends[i]) - np.maximum(edges[within] - section_sizes[within], starts[i])
        place[i] = within[held.argmax()]
    return np.bincount(place, minlength=len(section_sizes))


def section_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Return ``key``, ``section``, ``n_bytes`` and ``n_tokens`` for each line of each whole text.

    Sections count from 0 and include their line feed. Texts without a byte have one empty section
    with no tokens, so every row of ``docs`` appears.
    """
    path = path or bpe.default_vocabulary()
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = bpe.vocabulary(path)
        for batch in batches:
            texts = batch[text].tolist()
            ids, starts = words.encode(texts)
            rows = []
            for i, content in enumerate(texts):
                data = content.encode("utf-8", "replace") if isinstance(content, str) else b""
                sizes = np.array([len(line) for line in data.splitlines(keepends=True)] if b"\r" not in data else [len(x) + 1 for x in data.split(b"\n")], np.int64)
                if b"\r" in data:
                    sizes[-1] -= 1
                    sizes = sizes[sizes > 0]
                rows.append((sizes, attribute(words.lengths[ids[starts[i] : starts[i + 1]]], sizes)) if len(sizes) else (np.zeros(1, np.int64),) * 2)
            lengths = [len(r[0]) for r in rows]
            yield pd.DataFrame(
                {
                    key: np.repeat(batch[key].to_numpy(), lengths),
                    "section": np.concatenate([np.arange(n) for n in lengths]),
                    "n_bytes": np.concatenate([r[0] for r in rows]),
                    "n_tokens": np.concatenate([r[1] for r in rows]),
                }
            ) if rows else pd.DataFrame({key: [], "section": [], "n_bytes": [], "n_tokens": []})

    return docs.select(key, F.col(text)).mapInPandas(count, f"{key} {kind}, section int, n_bytes long, n_tokens long")
