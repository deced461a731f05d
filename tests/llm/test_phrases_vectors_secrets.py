"""Collocations, vector codes and secrets, each against a plain version of the same rule."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from graftline.llm import collocations, queries, secret_scan, vector_codes


def _plain_collocations(rows, at_least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, every in counts.items():
        f = {phrase: n for phrase, n in every.items() if n >= at_least}
        inner = {p[i:j] for p, n in f.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and n >= f[p[i:j]]}
        scored = []
        for p, a in f.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def phrases():
    """Made-up texts: few words that repeat, odd blanks and signs, null and empty ones."""
    draw = random.Random(5)
    words = ["New", "york", "CITY", "über", "a", "b", "c\x1cd", "\U0001f600", "x-y", "İ"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
    rows = [(draw.choice(["en", "de", None]), text()) for _ in range(300)] + [(None, None), ("fr", ""), ("fr", "only once"), ("und", "a b c")]
    return rows + [("en", "one two three four five six " * 40)] * 3


@pytest.mark.parametrize("at_least, top", [(5, 2000), (12, 7)])
def test_collocations_equal_a_plain_count(spark, phrases, at_least, top):
    docs = spark.createDataFrame(phrases, "lang string, text string").repartition(5)
    found = collocations.collocations(docs, at_least=at_least, top=top)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(phrases, at_least, top)


def test_colliding_fingerprints_never_mix_phrases(spark, phrases, monkeypatch):
    """With only 64 different fingerprints, every filter lets nearly all through and the result stays."""
    monkeypatch.setattr(collocations, "_passes", lambda bits, fingerprints: fingerprints % np.uint64(64) < 64)
    docs = spark.createDataFrame(phrases, "lang string, text string").coalesce(1)
    runs = collocations.Runs([r[0] or "und" for r in phrases], [r[1] for r in phrases])
    everything = dict.fromkeys(range(1, 6), np.zeros(1, np.uint8))
    counts = Counter()
    for batch in collocations._spelled(runs, everything):
        for row in batch.to_pylist():
            counts[row["grp"], row["phrase"]] += row["n"]
    real = {(r.grp, r.phrase): r.n for r in collocations.phrase_counts(docs, at_least=1).collect()}
    assert counts == real


def test_phrases_of_a_block_are_spelled_with_single_spaces():
    """Made-up texts: each word is spelled once, however often and in however many phrases it stands."""
    texts = ["Ab \t cd  ab\tCD", None, "", " \t.\n", "über\x1c cd, ab cd", "ab"]
    everything = dict.fromkeys(range(1, 4), np.full(collocations.FILTER_BITS // 8, 255, np.uint8))
    batches = list(collocations._spelled(collocations.Runs(["x", "x", "y", "y", "y", "y"], texts), everything))
    counts = {(row["grp"], row["phrase"]): row["n"] for batch in batches for row in batch.to_pylist()}
    assert counts == {
        ("x", ""): 4, ("x", "ab"): 2, ("x", "cd"): 2, ("x", "ab cd"): 2, ("x", "cd ab"): 1, ("x", "ab cd ab"): 1, ("x", "cd ab cd"): 1,
        ("y", ""): 5, ("y", "über\x1c"): 1, ("y", "cd"): 2, ("y", "ab"): 2, ("y", "über\x1c cd"): 1, ("y", "ab cd"): 1,
    }
    assert [batch.num_rows for batch in collocations._spelled(collocations.Runs(["x"], [None]), everything)] == [1, 0, 0, 0]


def _plain_codes(rows, parts, entries, rounds):
    kept = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = -(-max(len(v) for _, v in kept) // parts)
    vectors = np.array([[math.floor(256 * x) for x in v] + [0] * (parts * width - len(v)) for _, v in kept], object).reshape(len(kept), parts, width)
    books = vectors[:entries].copy()

    def nearest(vector, p):
        return min((int(((vector - entry) ** 2).sum()), i) for i, entry in enumerate(books[:, p]))

    for _ in range(rounds):
        codes = [[nearest(v[p], p)[1] for p in range(parts)] for v in vectors]
        fresh = books.copy()
        for p in range(parts):
            for e in range(len(books)):
                mine = [v[p] for v, c in zip(vectors, codes) if c[p] == e]
                if mine:
                    fresh[e, p] = sum(mine) // len(mine)
        books = fresh
    best = [[nearest(v[p], p) for p in range(parts)] for v in vectors]
    return [(key, tuple(c for _, c in b), sum(d for d, _ in b)) for (key, _), b in zip(kept, best)], books.transpose(1, 0, 2).tolist()


@pytest.mark.parametrize("scale, rounds", [(1, 2), (1, 5), (1e7, 2)], ids=["plain", "more rounds", "beyond 53 bits"])
def test_vector_codes_equal_a_full_comparison(spark, scale, rounds):
    draw = random.Random(7)
    rows = [(i, [round(draw.gauss(i % 3, 1) * 4) / 64 * scale for _ in range(8)]) for i in range(200)]
    rows += [(200, None), (201, [None] * 8), (202, [math.nan] * 8), (203, [1.0] * 7 + [-math.inf]), (204, [0.5] * 3), (205, rows[0][1])]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), parts=4, entries=6, rounds=rounds)
    want, plain_books = _plain_codes(rows, 4, 6, rounds)
    assert sorted((r.vec_id, tuple(r.codes), r.error) for r in coded.collect()) == want
    assert books.tolist() == plain_books


def _plain_secrets(text):
    """Known forms by their full patterns, too short ones dropped after matching."""
    key = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(key, text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def _keys(draw, count):
    """Made-up random keys for the test, in several encodings."""
    alphabets = secret_scan.ENCODINGS[1:]
    return ["".join(draw.choice(alphabets[i % len(alphabets)]) for _ in range(draw.choice([32, 40, 64]))) for i in range(count)]


def test_secrets_of_known_form_equal_plain_patterns(spark, tmp_path):
    """All credentials here are made up for the test."""
    texts = [
        None, "", "token=abc", "secret=token:abcdefg", "ToKen : 'abcdef' api_key=\"x.y=z/+-\" APIKEY=123456", "PAſſWORD=abcdefgh toKen=abcdefgh",
        "\U0001f600 passwd: hunter22 AKIA" + "A1" * 8 + " AKIA" + "A1" * 7 + "A", "0123456789abcdef01234567 0123456789abcdef0123456", "token = " + "0a" * 20, "AKIAKIA" + "B" * 14,
        "passwordpassword==secret=secret", "token\n=abcdefgh",
    ]
    folder = str(tmp_path / "corpus")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for row in queries.secrets_in_documents(spark, folder).collect():
        want = _plain_secrets(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [want.count(k) for k in ("assign", "access", "hex")]
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


def test_random_keys_are_found_and_ordinary_strings_left_alone(spark):
    draw = random.Random(11)
    keys = _keys(draw, 100)
    word = lambda: "".join(draw.choice(["tion", "heit", "ing", "over", "qu", "ment", "data", "x"]) for _ in range(draw.randint(1, 4)))
    name = lambda sign: sign.join(word().title() if not sign else word() for _ in range(draw.randint(2, 5)))
    ordinary = [name(draw.choice(["", "_", "-", "/"])) for _ in range(3000)] + ["4111111111111111", "0123456789ABCDEF" * 2, "2024-05-06T12-33-11", "550e8400-e29b-41d4-a716-446655440000", "=" * 40]
    rows = list(enumerate([f"see {k} there" for k in keys] + ordinary))
    found = {r.doc_id: r.found for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    caught = [i for i in range(100) if [(s.start, s.kind, s.end) for s in found[i]] == [(4, 3, 4 + len(keys[i]))]]
    assert len(caught) >= 95
    assert sum(len(found[i]) > 0 for i in range(100, len(rows))) <= 3


def test_thresholds_report_few_ordinary_strings():
    counts = {(8, 0): 990, (8, 20): 5, (8, 60): 5, (9, 0): 10, (9, 5): 1}
    assert secret_scan.thresholds(counts, 0.01) == {8: 60}
