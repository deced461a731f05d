"""Secrets in texts: known forms, and strings that are too random to be written language.

Known forms are found by pattern. Any other long run of key characters goes through a battery of
tests in the encoding that its characters suggest: how evenly it uses the alphabet (chi-squared),
how often the kind of character changes (runs), and whether neighbours resemble each other (serial
correlation). A string that fails as random in any test is no key. For the others, the three
results together give the chance that ordinary writing of that length looks as random. Each length
has its own threshold on that chance, set over the whole corpus (Benjamini and Hochberg), so that
only a small share of what is reported is expected to be ordinary.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabets of the usual encodings, narrowest first. Plain numbers are left out: they are mostly ids.
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/", DIGITS + UPPER + LOWER + "-_"]
# Ordinary writing, names in program code included: how often two of its characters are equal, how
# often the next one is of another kind, and how much neighbours correlate. Then how much each of
# these varies from string to string. Last, the share of written letters that are hexadecimal
# digits too, and of written digits that base 32 has.
EQUAL, CHANGES, SERIAL = 0.07, 0.3, 0.5
VARIES = 0.015, 0.1, 0.15
HEX_LETTERS, BASE32_DIGITS = 0.31, 0.5
# A random string fails one of the tests this rarely.
FAILS = 1e-4
FALSE_SHARE = 0.01
# Chances are counted in steps of a tenth of a power of ten, down to the last step.
STEPS = 300


def _above(z: float) -> float:
    """Chance that a standard normal value is above ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def _kind(letter: str) -> int:
    return 0 if letter in DIGITS else 1 if letter in UPPER else 2 if letter in LOWER else 3


def ordinary_chance(string: str) -> float:
    """The chance that ordinary writing looks as random as ``string``; 1 if that isn't random.

    Padding at the end doesn't count. Numbers and strings in no known encoding give 1.
    """
    string = string.rstrip("=")
    alphabet = next((a for a in ENCODINGS if set(string) <= set(a)), None)
    n = len(string)
    if alphabet is None or n < 16 or string.isdigit():
        return 1.0
    size, codes = len(alphabet), np.array([alphabet.index(c) for c in string])
    kinds, shares = np.array([_kind(c) for c in string]), np.bincount([_kind(c) for c in alphabet]) / size
    # Equal pairs are the chi-squared statistic for an even alphabet, up to scale.
    pairs, equal = n * (n - 1) / 2, float((np.bincount(codes) * (np.bincount(codes) - 1)).sum()) / 2
    changes, spread = float((kinds[1:] != kinds[:-1]).sum()), codes.std()
    serial = float(np.corrcoef(codes[:-1], codes[1:])[0, 1]) if spread and codes[1:].std() and codes[:-1].std() else 1.0
    change = 1 - float((shares**2).sum())
    deviation = lambda p, trials: math.sqrt(trials * p * (1 - p))
    random = [
        (equal - pairs / size) / deviation(1 / size, pairs),
        (changes - (n - 1) * change) / deviation(change, n - 1),
        serial * math.sqrt(n),
    ]
    if any(2 * _above(abs(z)) < FAILS for z in random):
        return 1.0
    ordinary = [
        (pairs * EQUAL - equal) / math.hypot(deviation(EQUAL, pairs), pairs * VARIES[0]),
        (changes - (n - 1) * CHANGES) / math.hypot(deviation(CHANGES, n - 1), (n - 1) * VARIES[1]),
        (SERIAL - serial) / math.hypot((1 - SERIAL**2) / math.sqrt(n), VARIES[2]),
    ]
    digits = int((kinds == 0).sum())
    spelled = {16: HEX_LETTERS ** (n - digits), 32: BASE32_DIGITS**digits}.get(size, 1.0)
    return _above(sum(ordinary) / math.sqrt(3)) * spelled


def spans(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """Start, kind, end, length class and step of every find; steps are 0 for known forms."""
    if not isinstance(text, str):
        return []
    found = [(m.start(), 0, m.end(), 0, 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), 0, 0) for m in pattern.finditer(text)]
    known = sorted((start, end) for start, _, end, _, _ in found)
    at = 0
    for run in RUN.finditer(text):
        while at < len(known) and known[at][1] <= run.start():
            at += 1
        if at < len(known) and known[at][0] < run.end():
            continue
        step = min(STEPS, int(-10 * math.log10(max(ordinary_chance(run[0]), 1e-300))))
        found.append((run.start(), 3, run.end(), int(2 * math.log2(run.end() - run.start())), step))
    return sorted(found)


def thresholds(counts: dict[tuple[int, int], int], share: float = FALSE_SHARE) -> dict[int, int]:
    """The lowest step to report for each length class, from the number of strings per class and step."""
    lowest = {}
    for size in {size for size, _ in counts}:
        steps = {step: n for (of, step), n in counts.items() if of == size}
        total, above = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if step and 10 ** (-step / 10) * total <= share * above:
                lowest[size] = step
    return lowest


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", share: float = FALSE_SHARE) -> DataFrame:
    """Return ``key`` and ``found``: the secrets of each text by start, as (start, kind, end).

    Places count code points, ends are exclusive, and ``kind`` is an index into ``KINDS``. Known
    forms may overlap; a random string is only reported where none of them is. At most ``share`` of
    the random strings reported are expected to be ordinary. Null and empty texts give an empty array.
    """

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,size:int,step:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "kind", "end", "size", "step"), s)) for s in spans(t)])

    every = materialize(docs.select(F.col(key).alias("key"), find(text).alias("found")))
    tested = every.select(F.explode("found").alias("s")).where("s.kind = 3").groupBy("s.size", "s.step").count()
    lowest = thresholds({(size, step): n for size, step, n in tested.collect()}, share)
    reported = lambda s: (s["kind"] < 3) | _any([(s["size"] == size) & (s["step"] >= step) for size, step in lowest.items()])
    kept = F.transform(F.filter("found", reported), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return every.select(F.col("key").alias(key), kept.alias("found"))


def _any(conditions: list[Column]) -> Column:
    result = F.lit(False)
    for condition in conditions:
        result = result | condition
    return result


def spelled(found: Column | str) -> Column:
    """Finds as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
