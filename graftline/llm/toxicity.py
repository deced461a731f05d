"""Toxicity scores from a small recurrent network over overlapping windows of words.

A word's input joins three parts. Its own: how far the word speaks for toxic texts in training, and
how often it was seen. The same of its stem, the beginning that speaks most, so that insults are
known in forms not seen before. And the mean vector of its letter triples. A gated recurrent unit reads each window forwards, another one
backwards, attention pools their states, and a logistic unit scores the window. The text's score is
that of its worst window. The network is trained here, in numpy, on a bounded sample of labelled
texts. As labels mark texts and not windows, training alternates with choosing the windows that
speak most for their text's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.llm.words import BLOCK_CHARS, Words, find, letter_runs, mix, number_words, pieces
from graftline.session import materialize

WINDOW, STRIDE = 40, 32
HIDDEN, VECTOR, INPUTS = 8, 2, 6
STEM_LETTERS = 3
TRIPLES = 1 << 14
SAMPLE_TOXIC, SAMPLE_CLEAN = 1_000, 2_000
BATCH = 256
WINDOWS_AT_ONCE = 1_024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name, with the forward pass and its gradient."""

    def __init__(self, known: np.ndarray, evidence: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.known = known
        self.offset = 0.0
        self.evidence = np.vstack([np.zeros((1, VECTOR), np.float32), evidence])
        self.p = {"triple": draw(TRIPLES, VECTOR) * 0.1}
        for side in "fb":
            self.p |= {f"w{side}": draw(INPUTS, 3 * HIDDEN), f"u{side}": draw(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"att": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def parts(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence rows of each word and its stem; letter triples and the words they belong to."""
        codes, owner = letter_runs(distinct)
        before = np.concatenate([[0], codes[:-1]]).astype(np.uint64) if len(codes) else codes
        after = np.concatenate([codes[1:], [0]]).astype(np.uint64) if len(codes) else codes
        spelled = codes != 0
        triples = (mix(before, codes, after) % np.uint64(TRIPLES)).astype(np.int32)
        words, stems, stem_owner = spellings(codes, owner, len(distinct))
        found = find(self.known, stems) + 1
        seen = found > 0
        found, stem_owner = found[seen], stem_owner[seen]
        order = np.lexsort((self.evidence[found, 0], stem_owner))
        rows = np.zeros((len(distinct), 2), np.int64)
        rows[:, 0] = find(self.known, words) + 1
        rows[stem_owner[order], 1] = found[order]
        return rows, triples[spelled], owner[spelled]

    def vectors(self, parts: tuple, count: int) -> np.ndarray:
        rows, triples, owner = parts
        letters = np.bincount(owner, minlength=count).clip(1)
        mean = [np.bincount(owner, self.p["triple"][triples, k], minlength=count) / letters for k in range(VECTOR)]
        return np.concatenate([self.evidence[rows].reshape(count, -1), np.stack(mean, axis=1)], axis=1).astype(np.float32)

    def _read(self, side: str, gates: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction; ``gates`` are the inputs' shares, [time, window, 3 * HIDDEN]."""
        u, h = self.p[f"u{side}"], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)) if side == "f" else range(len(gates) - 1, -1, -1):
            own = h @ u
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * HIDDEN :]))
            h = h + real[t] * (1 - z) * (new - h)
            states[t] = h
        return states

    def logits(self, forward: np.ndarray, backward: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {"f": None, "b": None} if keep is None else keep.setdefault("steps", {"f": [], "b": []})
        h = np.concatenate([self._read("f", forward, real, steps["f"]), self._read("b", backward, real, steps["b"])], axis=2)
        attention = np.exp(np.clip(h @ self.p["att"], -30, 30)) * real[:, :, 0]
        attention /= attention.sum(axis=0) + 1e-9
        pooled = np.einsum("tb,tbh->bh", attention, h)
        if keep is not None:
            keep |= {"h": h, "attention": attention, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradient(self, x: np.ndarray, real: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weighted log loss, and those of the inputs ``x`` [time, window, vector]."""
        keep: dict = {}
        gates = {s: x @ self.p[f"w{s}"] + self.p[f"c{s}"] for s in "fb"}
        d = (weight * (_sigmoid(self.logits(gates["f"], gates["b"], real, keep)) - target) / len(target)).astype(np.float32)
        h, attention, pooled = keep["h"], keep["attention"], keep["pooled"]
        grads = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        towards = d[:, None] * self.p["out"]
        pull = attention * (np.einsum("tbh,bh->tb", h, towards) - (pooled * towards).sum(axis=1))
        grads["att"] = np.einsum("tb,tbh->h", pull, h)
        dh = attention[:, :, None] * towards + pull[:, :, None] * self.p["att"]
        dx = np.zeros_like(x)
        for i, side in enumerate("fb"):
            u, back = self.p[f"u{side}"], np.zeros((x.shape[1], HIDDEN), np.float32)
            dgates, du = np.zeros_like(gates[side]), np.zeros_like(u)
            for t, before, z, r, new, own in reversed(keep["steps"][side]):
                total = back + dh[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                moved = total * real[t]
                dnew = moved * (1 - z) * (1 - new * new)
                dz = moved * (before - new) * z * (1 - z)
                dr = dnew * own * r * (1 - r)
                dgates[t] = np.concatenate([dz, dr, dnew], axis=1)
                through = np.concatenate([dz, dr, dnew * r], axis=1)
                du += before.T @ through
                back = total - moved * (1 - z) + through @ u.T
            grads |= {f"u{side}": du, f"w{side}": np.einsum("tbv,tbg->vg", x, dgates), f"c{side}": dgates.sum(axis=(0, 1))}
            dx += dgates @ self.p[f"w{side}"].T
        return grads, dx

    def score_windows(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logit of each window of ``words.ids``, from its start up to its text's end."""
        x = np.vstack([self.vectors(self.parts(words.distinct), len(words.distinct)), np.zeros((1, INPUTS), np.float32)])
        gates = [x @ self.p[f"w{s}"] + self.p[f"c{s}"] for s in "fb"]
        scores = np.empty(len(starts))
        for i in range(0, len(starts), WINDOWS_AT_ONCE):
            ids, real = _layout(words.ids, starts[i : i + WINDOWS_AT_ONCE], ends[i : i + WINDOWS_AT_ONCE], len(x) - 1)
            scores[i : i + WINDOWS_AT_ONCE] = self.logits(gates[0][ids], gates[1][ids], real)
        return scores


def spellings(codes: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the letters of each word; of each longer one's beginnings, with the word of each."""
    spelled = codes != 0
    codes, owner = codes[spelled], owner[spelled]
    first = np.searchsorted(owner, np.arange(count))
    last = np.searchsorted(owner, np.arange(count), side="right")
    place = np.arange(len(codes)) - first[owner]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes, place), dtype=np.uint64)])
    begins = (place + 1 >= STEM_LETTERS) & (np.arange(len(codes)) + 1 < last[owner])
    stems = (sums[1:] - sums[first[owner]])[begins] if len(codes) else sums[:0]
    return sums[last] - sums[first], mix(stems), owner[begins]


def _layout(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    at = starts + np.arange(WINDOW)[:, None]
    real = at < ends
    return np.where(real, ids[np.minimum(at, max(len(ids) - 1, 0))], blank), real[:, :, None].astype(np.float32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end of text, and text of every window; neighbours overlap and all words are covered."""
    lengths = np.diff(words.starts)
    count = np.where(lengths > 0, np.maximum(-(-(lengths - (WINDOW - STRIDE)) // STRIDE), 1), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return words.starts[text] + nth * STRIDE, words.starts[text + 1], text


def train(texts: list[str], toxic: np.ndarray, rounds: int = 2, epochs: int = 4) -> Network | None:
    """Fit a network to whole texts and their labels; None when only one label occurs.

    While a text trains the network or helps to set the threshold, its own label does not count in
    the evidence of its words.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return None
    words = number_words(texts)
    known, tables = _evidence(words, toxic)
    network = Network(known, tables[0])
    blind = [np.vstack([np.zeros((1, VECTOR), np.float32), t]) for t in tables[1:]]
    starts, ends, text = windows(words)
    parts = network.parts(words.distinct)
    ids, real = _layout(words.ids, starts, ends, 0)
    strength = (np.maximum(blind[1][parts[0], 0].max(axis=1), 0)[ids] * real[:, :, 0]).sum(axis=0)
    random, memory = np.random.default_rng(11), {}
    for turn in range(rounds):
        order = np.lexsort((-strength, text))
        first = np.concatenate([[True], text[order][1:] != text[order][:-1]])
        best = order[first]
        others = random.permutation(np.flatnonzero(~toxic[text]))[: len(best)]
        chosen = np.concatenate([best, others])
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(chosen), -(-len(chosen) // BATCH)):
                _step(network, memory, words, parts, blind, starts[batch], ends[batch], toxic[text[batch]])
        strength = network.score_windows(words, starts, ends)
    whole, unseen = network.evidence, []
    for network.evidence in blind:
        unseen.append(network.score_windows(words, starts, ends))
    network.evidence = whole
    worst = np.full(len(texts), -30.0)
    np.maximum.at(worst, text, np.where(toxic[text], unseen[1], unseen[0]))
    network.offset = _threshold(worst, toxic)
    return network


def _evidence(words: Words, toxic: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words and stems found in 3 or more texts, with their log odds of toxic texts and certainty.

    Three tables: from all texts, and as a clean and as a toxic text sees it that leaves itself out.
    """
    spelled, stems, owner = spellings(*letter_runs(words.distinct), len(words.distinct))
    word, text = np.divmod(np.unique(words.ids.astype(np.int64) * len(toxic) + words.owner), len(toxic))
    start = np.searchsorted(owner, word)
    size = np.searchsorted(owner, word, side="right") - start
    begun = stems[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
    keys = np.concatenate([spelled[word], begun])
    texts = np.concatenate([text, np.repeat(text, size)])
    _, one = np.unique(mix(keys, texts), return_index=True)
    known, which = np.unique(keys[one], return_inverse=True)
    bad = np.bincount(which, toxic[texts[one]], minlength=len(known))
    good = np.bincount(which, minlength=len(known)) - bad
    common = bad + good >= 3

    def table(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        bad, good = np.maximum(bad[common], 0), np.maximum(good[common], 0)
        odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
        sure = (bad + good) / (bad + good + 20)
        return np.stack([odds * sure, sure], axis=1).astype(np.float32)

    return known[common], [table(bad, good), table(bad, good - 1), table(bad - 1, good)]


def _step(
    network: Network, memory: dict, words: Words, parts: tuple, blind: list[np.ndarray],
    starts: np.ndarray, ends: np.ndarray, target: np.ndarray, rate: float = 0.01,
) -> None:
    """One Adam step on a batch of windows."""
    ids, real = _layout(words.ids, starts, ends, 0)
    used, place = np.unique(ids, return_inverse=True)
    place = place.reshape(ids.shape)
    rows, triples, owner = parts
    a, b = np.searchsorted(owner, used), np.searchsorted(owner, used, side="right")
    size = b - a
    take = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
    mine = (rows[used], triples[take], np.repeat(np.arange(len(used)), size))
    x = network.vectors(mine, len(used))[place]
    sides = [table[rows[ids]].reshape(*ids.shape, -1) for table in blind]
    x[:, :, :-VECTOR] = np.where(target[None, :, None], sides[1], sides[0])
    x *= real
    weight = np.where(target, 0.5 / max(target.mean(), 0.05), 0.5 / max(1 - target.mean(), 0.05))
    grads, dx = network.gradient(x, real, target, weight)
    spread = np.stack([np.bincount(place.ravel(), (dx * real)[:, :, k].ravel(), len(used)) for k in range(INPUTS - VECTOR, INPUTS)], axis=1)
    spread = (spread / size.clip(1)[:, None])[mine[2]]
    grads["triple"] = np.stack([np.bincount(mine[1], spread[:, k], TRIPLES) for k in range(VECTOR)], axis=1) + 1e-4 * network.p["triple"]
    memory["t"] = t = memory.get("t", 0) + 1
    for name, grad in grads.items():
        m, v = memory.get(name, (0.0, 0.0))
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        memory[name] = m, v
        pace = rate * (0.1 if name == "triple" else 1.0)
        network.p[name] -= (pace * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)).astype(np.float32)


def _threshold(worst: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the cut that errs least on the training texts."""
    order = np.argsort(worst)
    value, bad = worst[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(bad)]) + np.concatenate([np.cumsum((~bad)[::-1])[::-1], [0]])
    cut = np.flatnonzero(errors == errors.min())
    edge = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
    return float(edge[cut[len(cut) // 2]])


def training_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[list[str], np.ndarray]:
    """Up to about 1,000 toxic and 2,000 clean whole texts, chosen by a hash of ``key``."""
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("__label"))
    marked = marked.join(docs.where(F.col(text).isNotNull()).select(key).distinct(), key, "left_semi")
    marked = materialize(marked)
    size = {r["__label"]: r["count"] for r in marked.groupBy("__label").count().collect()}
    share = F.when(F.col("__label") == 1, SAMPLE_TOXIC / max(size.get(1, 0), 1)).otherwise(SAMPLE_CLEAN / max(size.get(0, 0), 1))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    chosen = materialize(marked.where(draw < share))
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(chosen, key)
    found = sorted(tuple(r) for r in rows.select(key, text, "__label").collect())
    return [r[1] for r in found], np.array([r[2] == 1 for r in found], bool)


def score_texts(network: Network | None, texts: list[str | None]) -> np.ndarray:
    """Score of each whole text, 0 to 1; 0 for texts without words or without a network."""
    worst = np.full(len(texts), -np.inf)
    if network is not None:
        for piece in pieces(texts, BLOCK_CHARS):
            words = number_words(texts[piece])
            starts, ends, text = windows(words)
            np.maximum.at(worst[piece], text, network.score_windows(words, starts, ends))
        worst -= network.offset
    return _sigmoid(worst)


def score(docs: DataFrame, network: Network | None, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the toxicity of every whole text as column ``name``: 0 to 1, and 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(shared.value, texts.tolist()))

    return docs.withColumn(name, toxicity(F.col(text)))
