"""Text probabilities by context-tree weighting.

Bytes are coded bit by bit. For each bit, a Krichevsky-Trofimov estimate is kept at every depth of
a tree of contexts, which are the bytes before it in its word. The tree weighting mixes the
estimates of all depths by how well each has coded the training corpus. As these contexts end at
words, the corpus is reduced to a table of distinct words, which trains the tree and is scored once.

Context bytes are told apart down to 62, 30 and 14 most frequent bytes at depth 1, 2 and 3. That
bounds this part of the tree at 32,768 leaves whatever the size of the corpus.

Below it lie two deeper contexts. The first is the whole beginning of the word. Its estimates along a
word multiply to the word's own share of the corpus, so they are kept in the table of words. The
second adds the last very frequent word before it in the text. Such words (articles, prepositions)
tell the language and what may follow. Its estimates are kept in a table of words in context, where
documents look their words up. Both tables grow with the corpus. Each entry leaves part of one count
to the shallower contexts. These therefore count every distinct word once, which is also what tells
most about words not seen before.

Estimates go on learning while a text is read: each word's probability is joined with its share of
the text so far, as if ``PRIOR_WORDS`` words of the corpus stood before the text.

The end of a text counts as a word of its own, spelled as a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.llm.words import Words, find, mix, number_words, pieces
from graftline.session import materialize

KINDS = (64, 32, 16)
CELLS = int(np.prod(KINDS)) * 256
TEXT_END = b"\n"
END_HASH = mix(np.frombuffer(TEXT_END, np.uint8))
FREQUENT_WORDS = 15
PRIOR_WORDS = 1000
HEAD_WORDS = 1_000_000


def count_words(docs: DataFrame, text: str, learn: Column) -> DataFrame:
    """Distinct words of all texts: ``hash``, ``word`` and ``n``, its count where ``learn`` holds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in pieces(batch["text"].tolist()):
                rows = batch.iloc[piece]
                words = number_words(rows["text"])
                n = np.bincount(words.ids, rows["learn"].to_numpy(float)[words.owner], len(words.distinct))
                hashes = np.append(words.hashes, END_HASH).view(np.int64)
                n = np.append(n, rows["learn"].sum()).astype(np.int64)
                yield pd.DataFrame({"hash": hashes, "word": [*words.distinct, TEXT_END], "n": n})

    found = _texts(docs, text, learn).mapInPandas(count, "hash long, word binary, n long")
    return found.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def _texts(docs: DataFrame, text: str, learn: Column) -> DataFrame:
    return docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))


def in_context(words: Words, frequent: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words told apart by the last of the ``frequent`` (sorted hashes) before them, with text ends.

    Also returns the hash and the context of each distinct one; context 0 is that of no such word.
    """
    ids = np.insert(words.ids, words.starts[1:], len(words.hashes)).astype(np.int64)
    starts = words.starts + np.arange(len(words.starts))
    hashes = np.append(words.hashes, END_HASH)
    kind = find(frequent, hashes) + 1
    place = np.where(kind[ids] > 0, np.arange(len(ids)), -1)
    before = np.maximum.accumulate(np.concatenate([[-1], place]))[:-1]
    same_text = before >= np.repeat(starts[:-1], np.diff(starts))
    context = np.where(same_text, kind[ids[before]], 0) if len(ids) else ids
    numbers, pairs = pd.factorize(ids * (FREQUENT_WORDS + 1) + context)
    word, context = np.divmod(pairs, FREQUENT_WORDS + 1)
    keys = hashes[word] ^ (context.astype(np.uint64) << np.uint64(56))
    return Words([], numbers, starts, keys), hashes[word].view(np.int64), context


def count_in_context(docs: DataFrame, text: str, learn: Column, frequent: np.ndarray) -> DataFrame:
    """Distinct words in context of all texts: ``hash``, ``context`` and ``seen``, the count where ``learn`` holds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in pieces(batch["text"].tolist()):
                rows = batch.iloc[piece]
                words, hashes, context = in_context(number_words(rows["text"]), frequent)
                n = np.bincount(words.ids, rows["learn"].to_numpy(float)[words.owner], len(hashes))
                yield pd.DataFrame({"hash": hashes, "context": context, "seen": n.astype(np.int64)})

    found = _texts(docs, text, learn).mapInPandas(count, "hash long, context byte, seen long")
    return found.groupBy("hash", "context").agg(F.sum("seen").alias("seen"))


def _symbols(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words with their ends; place in the word; the word."""
    codes = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    size = np.array([len(w) + 1 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), size)
    return codes, np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size), owner


def _cells(codes: np.ndarray, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Index of (context, byte) for each byte; kind 0 stands for before the word."""
    context = np.zeros(len(codes), np.int64)
    for back, kinds in enumerate(KINDS, 1):
        kind = np.zeros(len(codes), np.int64)
        kind[back:] = np.minimum(rank[codes[:-back]] + 1, kinds - 1)
        context = context * kinds + np.where(place >= back, kind, 0)
    return context * 256 + codes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps further up."""
    y = x + 7
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    result = np.zeros(zeros.shape)
    seen = (zeros + ones) > 0
    a, b = zeros[seen].astype(np.float64), ones[seen].astype(np.float64)
    result[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return result


def weigh(counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte after each leaf context, from counts shaped alike.

    ``counts`` has an axis for each depth, nearest byte first, and one for the next byte.
    """
    depths = counts.ndim - 1
    result = np.zeros(counts.shape, np.float32)
    for level in range(8):
        halves = counts.reshape(*counts.shape[:-1], 2**level, 2, -1).sum(axis=-1)
        at_depth = [halves.sum(axis=tuple(range(d, depths)), keepdims=True) if d < depths else halves for d in range(depths + 1)]
        weighted = _log_estimate(at_depth[-1][..., 0], at_depth[-1][..., 1])
        own = []
        for d in range(depths - 1, -1, -1):
            estimate = _log_estimate(at_depth[d][..., 0], at_depth[d][..., 1])
            total = np.logaddexp(estimate, weighted.sum(axis=d, keepdims=True)) - np.log(2)
            own.append(np.exp(estimate - np.log(2) - total).astype(np.float32))
            weighted = total
        del weighted, estimate, total
        one = [(n[..., 1] + 0.5) / (n.sum(axis=-1) + 1) for n in at_depth]
        chance = one[-1]
        for weight, estimate in zip(own, one[-2::-1]):
            chance = weight * estimate + (1 - weight) * chance
        steps = np.log10(np.stack([1 - chance, chance], axis=-1)).astype(np.float32)
        result += np.repeat(steps.reshape(*counts.shape[:-1], -1), 256 >> (level + 1), axis=-1)
    return result


class ContextTree:
    """A trained tree: byte ranks and the weighted log10 probabilities."""

    def __init__(self, rank: np.ndarray, cells: np.ndarray, counts: np.ndarray):
        table = np.zeros(CELLS, np.float32 if counts.max(initial=0) < 1 << 24 else np.float64)
        table[cells] = counts
        self.rank = rank
        self.chances = weigh(table.reshape(*KINDS, 256)).ravel()

    def score(self, words: list[bytes], block: int = 100_000) -> np.ndarray:
        """Log10 probability of each word and its end."""
        scores = [np.zeros(0)]
        for start in range(0, len(words), block):
            codes, place, owner = _symbols(words[start : start + block])
            scores.append(np.bincount(owner, self.chances[_cells(codes, place, self.rank)]))
        return np.concatenate(scores)


def train(words: DataFrame) -> ContextTree:
    """Fit a tree to the distinct words. What reaches the driver is bounded."""

    def count(rank: np.ndarray | None):
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                codes, place, _ = _symbols(batch["word"].tolist())
                cells = codes if rank is None else _cells(codes, place, rank)
                found, which = np.unique(cells, return_inverse=True)
                yield pd.DataFrame({"cell": found.astype(np.int64), "n": np.bincount(which, minlength=len(found))})

        return words.where("n > 0").mapInPandas(rows, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()

    frequency = np.zeros(256)
    common = count(None)
    frequency[common["cell"].to_numpy(int)] = common["n"]
    rank = np.argsort(np.argsort(-frequency, kind="stable"), kind="stable")
    cells = count(rank)
    return ContextTree(rank, cells["cell"].to_numpy(int), cells["n"].to_numpy(float))


def _head(words: DataFrame) -> pd.DataFrame:
    """The most frequent words in context, at most a million: those seen at least some power of two times."""
    sizes = words.where("seen > 0").groupBy(F.floor(F.log2("seen")).alias("power")).count().collect()
    total, least = 0, None
    for power, count in sorted(((r["power"], r["count"]) for r in sizes), reverse=True):
        total += count
        if total > HEAD_WORDS:
            break
        least = 2**power
    chosen = words.where(F.col("seen") >= least) if least else words.limit(0)
    return chosen.select("key", "n", "score").toArrow().to_pandas().sort_values("key", ignore_index=True)


def _sizes(counts: DataFrame, n: str) -> DataFrame:
    """Sum of the counts ``n``, and how many there are above 0, of 1 and of 2."""
    at = F.col(n)
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total"), F.count_if(at > 0).alias("kinds"), F.count_if(at == 1).alias("once"), F.count_if(at == 2).alias("twice")
    )


def _left(once: int, twice: int) -> float:
    """The part of one count that each entry leaves to shallower contexts."""
    return once / (once + 2 * twice) if once and twice else 0.5


def _with_own_share(n: Column, score: Column, left: float, total: Column, kinds: Column) -> Column:
    """Join an entry's own share of ``total`` tokens with its log10 probability in shallower contexts."""
    passed_on = left * kinds / total
    joined = F.log10((n - left) / total + passed_on * F.pow(F.lit(10.0), score))
    return F.when(total == 0, score).when(n > 0, joined).otherwise(score + F.log10(passed_on))


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, after learning from the rows where ``learn`` holds.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score``
    (log10 probability under smoothed word frequencies), ``score`` (log10 probability under the
    context tree) and ``bits_per_byte``. Null texts count as empty. Case of A-Z and the kind of white
    space do not matter. Without training rows all bytes are equally likely.

    Frequent words are looked up in a bounded broadcast table, the others by a join.
    """
    spark = docs.sparkSession
    counted = materialize(count_words(docs, text, learn))
    tree = spark.sparkContext.broadcast(train(counted))

    @F.pandas_udf("double")
    def word_score(words: pd.Series) -> pd.Series:
        return pd.Series(tree.value.score(words.tolist()))

    size = _sizes(counted, "n").first()
    total, kinds = size["total"], size["kinds"]
    own = _with_own_share(F.col("n"), word_score("word"), _left(size["once"], size["twice"]), F.lit(total), F.lit(kinds))
    most = counted.where((F.col("n") > 0) & (F.col("word") != F.lit(TEXT_END))).orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS)
    frequent = np.sort(np.array([r["hash"] for r in most.select("hash").collect()], np.int64).view(np.uint64))
    words = _score_in_context(materialize(count_in_context(docs, text, learn, frequent)), counted.select("hash", "n", own.alias("score")))
    head = spark.sparkContext.broadcast(_head(words))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = head.value
        for batch in batches:
            for piece in pieces(batch["text"].tolist()):
                rows = batch.iloc[piece]
                yield _look_up(known, *in_context(number_words(rows["text"]), frequent)[:2], rows)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    shape = f"row long, key {kind}, size long, n_tokens long, n_known long, base double, score double, rare array<long>, earlier array<long>"
    found = materialize(rows.mapInPandas(look_up, shape))
    rare = found.select("row", F.explode(F.arrays_zip("rare", "earlier")).alias("r")).select("row", F.col("r.rare").alias("key"), "r.earlier")
    again = F.log10(F.col("earlier") + PRIOR_WORDS * F.pow(F.lit(10.0), "score"))
    rest = rare.join(words, "key").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
        F.sum(F.when(F.col("earlier") > 0, again).otherwise(F.col("score") + float(np.log10(PRIOR_WORDS)))).alias("more_score"),
    )
    or_none = lambda name: F.coalesce(F.col(name), F.lit(0))
    score = F.col("found.score") + or_none("more_score")
    return found.alias("found").join(rest, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + or_none("more")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + or_none("more_base") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        score.alias("score"),
        (-score / F.log10(F.lit(2.0)) / F.greatest("size", F.lit(1))).alias("bits_per_byte"),
    )


def _score_in_context(counts: DataFrame, words: DataFrame) -> DataFrame:
    """``key``, ``seen``, ``n`` (the word's count anywhere) and ``score`` of each word in context."""
    sizes = _sizes(counts.groupBy("context"), "seen").collect()
    left = _left(sum(r["once"] for r in sizes), sum(r["twice"] for r in sizes))
    of = {r["context"]: r for r in sizes}
    per_context = lambda name: F.array(*[F.lit(of[c][name] if c in of else 0) for c in range(FREQUENT_WORDS + 1)])[F.col("context")]
    score = _with_own_share(F.col("seen"), F.col("score"), left, per_context("total"), per_context("kinds"))
    key = F.col("hash").bitwiseXOR(F.shiftleft(F.col("context").cast("long"), 56))
    return materialize(counts.join(words, "hash").select(key.alias("key"), "seen", "n", score.alias("score")))


def _look_up(head: pd.DataFrame, words: Words, hashes: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the frequent words of each text, and its other words with their earlier uses in it."""
    at = find(head["key"].to_numpy(), words.hashes.view(np.int64))
    known = at >= 0
    value = lambda column: np.where(known, head[column].to_numpy()[at], 0.0) if len(head) else np.zeros(len(at))
    spelled = pd.factorize(hashes)[0][words.ids]
    uses = pd.Series(words.owner * len(hashes) + spelled)
    earlier = uses.groupby(uses, sort=False).cumcount().to_numpy()
    place = np.arange(len(uses)) - np.repeat(words.starts[:-1], np.diff(words.starts))
    frequent = known[words.ids]
    share = np.where(frequent, np.log10(earlier + PRIOR_WORDS * 10 ** value("score")[words.ids]), 0)
    cuts = np.cumsum(np.add.reduceat(~frequent, words.starts[:-1], dtype=np.int64))[:-1]
    return pd.DataFrame(
        {
            "row": rows["row"].to_numpy(),
            "key": rows["key"].to_numpy(),
            "size": [len(t.encode("utf-8", "replace")) if isinstance(t, str) else 0 for t in rows["text"]],
            "n_tokens": np.diff(words.starts),
            "n_known": words.totals(known.astype(float)).round().astype(np.int64),
            "base": words.totals(np.log10(value("n") + 1)),
            "score": np.add.reduceat(share - np.log10(place + PRIOR_WORDS), words.starts[:-1]),
            "rare": np.split(words.hashes.view(np.int64)[words.ids[~frequent]], cuts),
            "earlier": np.split(earlier[~frequent], cuts),
        }
    )
