"""Language identification with interpolated Kneser-Ney models of letters.

One model per language predicts each letter of a word, and the word's end, from up to three letters
before it. The n-grams of all languages share sorted arrays of 64-bit hashes, one per order, with a
column of probabilities for each language. A text gets the language of lowest cross-entropy per
letter. Texts that fit even their best language worse than nearly all texts held out of its
training are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.llm.words import Words, find, letter_runs, mix, number_words, pieces

ORDER = 4
DISCOUNT = 0.75
TRAINING_DOCS = 800
BLOCK_WORDS = 50_000
REJECTED_SHARE = 0.005
EVIDENCE_LETTERS = 20


def _grams(distinct: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """``[s, s1, s2, s3]``: every predicted symbol with those before it in its word; their words."""
    codes, owner = letter_runs(distinct)
    back = [codes]
    for n in range(1, ORDER):
        shifted = np.concatenate([np.zeros(n, np.uint64), codes[:-n] if n < len(codes) else codes[:0]])[: len(codes)]
        back.append(shifted if n == 1 else np.where(back[-1] == 0, 0, shifted))
    predicted = (back[0] != 0) | (back[1] != 0)
    return [b[predicted] for b in back], owner[predicted]


@dataclass
class LetterModel:
    """Probabilities of all languages by n-gram, and the weight each context leaves to shorter ones."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    floor: float = 1e-6
    cutoffs: np.ndarray | None = None

    def chance(self, back: list[np.ndarray], order: int = ORDER) -> np.ndarray:
        """P(symbol | up to ``order - 1`` symbols before it), one column per language."""
        if not order:
            return np.full((len(back[0]), len(self.languages)), self.floor)
        at = find(self.grams[order - 1], mix(*back[:order]))
        result = self.chances[order - 1][at]
        new = np.flatnonzero(at < 0)
        if len(new):
            rest = [b[new] for b in back]
            context = find(self.contexts[order - 1], mix(*rest[1:order])) if order > 1 else np.zeros(len(new), np.int64)
            weight = np.where((context < 0)[:, None], 1.0, self.backoff[order - 1][context])
            result[new] = weight * self.chance(rest, order - 1)
        return result

    def costs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Per text: cross-entropy per predicted symbol under each language, and the symbol count."""
        bits, symbols = np.zeros((len(words.distinct), len(self.languages))), np.zeros(len(words.distinct))
        for start in range(0, len(words.distinct), BLOCK_WORDS):
            block = words.distinct[start : start + BLOCK_WORDS]
            back, owner = _grams(block)
            cost = -np.log2(self.chance(back))
            symbols[start : start + len(block)] = np.bincount(owner, minlength=len(block))
            for k in range(len(self.languages)):
                bits[start : start + len(block), k] = np.bincount(owner, cost[:, k], minlength=len(block))
        total = words.totals(symbols)
        sums = np.stack([words.totals(bits[:, k]) for k in range(len(self.languages))], axis=1)
        return sums / np.maximum(total, 1)[:, None], total


def train(texts: Iterable[tuple[str, str]]) -> LetterModel:
    """Fit a model on (language, text) rows; every fifth text of a language sets its cutoff."""
    by_language: dict[str, list[str]] = {}
    for language, text in texts:
        by_language.setdefault(language, []).append(text)
    model = LetterModel(sorted(by_language))
    counted = []
    for language in model.languages:
        own = by_language[language]
        words = number_words([t for i, t in enumerate(own) if i % 5 or len(own) < 10])
        back, owner = _grams(words.distinct)
        counted.append((back, np.bincount(words.ids, minlength=len(words.distinct))[owner].astype(float)))
    model.floor = 1 / (1 + len(np.unique(np.concatenate([back[0] for back, _ in counted])))) if counted else 1.0
    for order in range(1, ORDER + 1):
        _add_order(model, counted, order)
    model.cutoffs = np.full(len(model.languages), np.inf)
    for k, language in enumerate(model.languages):
        if len(own := by_language[language]) >= 10:
            costs, symbols = model.costs(number_words(own[::5]))
            if (symbols > 0).any():
                model.cutoffs[k] = np.quantile(costs[symbols > 0, k], 1 - REJECTED_SHARE)
    return model


def _add_order(model: LetterModel, counted: list, order: int) -> None:
    """Highest order: counts of occurrence. Lower ones: the number of distinct symbols before."""
    tables = []
    for back, weight in counted:
        if order < ORDER:
            _, one = np.unique(mix(*back[: order + 1]), return_index=True)
            back, weight = [b[one] for b in back], np.ones(len(one))
        keys, one, which = np.unique(mix(*back[:order]), return_index=True, return_inverse=True)
        tables.append((keys, [b[one] for b in back], np.bincount(which, weight)))
    grams = np.unique(np.concatenate([t[0] for t in tables])) if tables else np.zeros(0, np.uint64)
    example: list[np.ndarray] = [np.zeros(len(grams), np.uint64) for _ in range(ORDER)]
    for keys, back, _ in tables:
        for mine, b in zip(example, back):
            mine[np.searchsorted(grams, keys)] = b
    context = mix(*example[1:order]) if order > 1 else np.zeros(len(grams), np.uint64)
    contexts, inside = np.unique(context, return_inverse=True)
    chances, backoff = np.zeros((len(grams), len(tables))), np.ones((len(contexts), len(tables)))
    shorter = model.chance(example, order - 1)
    for k, (keys, _, count) in enumerate(tables):
        full = np.zeros(len(grams))
        full[np.searchsorted(grams, keys)] = count
        total = np.bincount(inside, full, minlength=len(contexts))
        kinds = np.bincount(inside, full > 0, minlength=len(contexts))
        backoff[:, k] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen = np.maximum(full - DISCOUNT, 0) / np.maximum(total, 1)[inside]
        chances[:, k] = seen + backoff[inside, k] * shorter[:, k]
    model.grams.append(grams)
    model.chances.append(chances)
    model.contexts.append(contexts)
    model.backoff.append(backoff)


def training_sample(docs: DataFrame, text: str, lang: str, key: str, per_language: int = TRAINING_DOCS) -> list[tuple[str, str]]:
    """About ``per_language`` whole texts of each language, chosen by a hash of ``key``."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    shares = labelled.groupBy(F.col(lang).alias("__lang")).agg((F.lit(per_language) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(F.broadcast(shares), F.col(lang) == F.col("__lang")).where(draw < F.col("share"))
    return [(r[0], r[1]) for r in sorted(chosen.select(lang, text, key).collect(), key=lambda r: (r[0], r[2], r[1]))]


def identify(docs: DataFrame, model: LetterModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``lang_pred``, ``score`` and ``accepted`` for every row.

    ``score`` is the share of the chosen language in the likelihood of 20 typical letters of the
    text. Null texts, texts without a letter, and all texts under a model without languages give
    ``und``, 0 and false. Equal likelihoods go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in pieces(batch[text].tolist()):
                yield _predict(shared.value, batch.iloc[piece], key, text)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(predict, f"{key} {kind}, lang_pred string, score double, accepted boolean")


def _predict(model: LetterModel, rows: pd.DataFrame, key: str, text: str) -> pd.DataFrame:
    found = pd.DataFrame({key: rows[key], "lang_pred": "und", "score": 0.0, "accepted": False}).reset_index(drop=True)
    if not model.languages:
        return found
    costs, symbols = model.costs(number_words(rows[text]))
    best = costs.argmin(axis=1)
    lowest = costs[np.arange(len(costs)), best]
    share = 1 / np.exp2(-(costs - lowest[:, None]) * np.minimum(symbols, EVIDENCE_LETTERS)[:, None]).sum(axis=1)
    known = symbols > 0
    found["lang_pred"] = np.where(known, np.array(model.languages, dtype=object)[best], "und")
    found["score"] = np.where(known, share, 0.0)
    found["accepted"] = known & (lowest <= model.cutoffs[best])
    return found
