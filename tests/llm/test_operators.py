"""Each operator against a plain version of the same rule, an exact round trip or held-out rows."""

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from graftline.llm import bpe, context_tree, decontaminate, html_extract, language, quality, sharding, simhash, token_counts, toxicity
from graftline.llm.words import number_words
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat sat on the mat and looked at a bird that sang in the tall green tree by the old stone house near our lake"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    return [t or "" for t in table["text"].to_pylist()]


def test_differencing_balances_and_places_every_group():
    draw = random.Random(1)
    sizes = [draw.randint(1, 10_000) for _ in range(500)]
    placed, sums = sharding.difference([[s, 0, 0, 0] for s in sizes])
    found = [sum(s for s, p in zip(sizes, placed[:, 0]) if p == k) for k in range(4)]
    assert found == sums and max(sums) - min(sums) <= 20


def test_many_buckets_of_groups_take_several_levels(spark):
    groups = spark.range(500).select(F.col("id").alias("grp"), (F.col("id") % 97 + 1).alias("size"))
    placed = sharding.assign_groups(groups, 4, bucket_items=8).toPandas()
    sums = placed.assign(size=placed["grp"] % 97 + 1).groupby("shard")["size"].sum()
    assert sorted(placed["grp"]) == list(range(500)) and sums.max() - sums.min() <= 30


def test_simhash_groups_equal_those_of_all_pairs(spark, texts):
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bits = []
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
        assert found[key].fp % (1 << 64) == bits[-1]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(len(rows))] == group


def test_crowded_anchors_lose_no_link():
    draw = np.random.default_rng(2)
    points = np.unique((np.int64(1) << draw.integers(0, 60, (300, 3))).sum(axis=1))
    a, b = simhash.neighbour_links(points)
    group = {p: p for p in points.tolist()}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 2
        group[top(x)] = top(y)
    assert all(top(x) == top(y) for x in group for y in group if (x ^ y).bit_count() <= 2)


def test_quality_counts_equal_a_plain_count(spark, texts):
    odd = ["a b c d e f g h " * 2, "a " * 30, "x\n\nx\nx \n", " lead  and trail \n", "a b c d e f g h i j a b c d e f g h"]
    rows = list(enumerate([*texts, *odd]))
    measured = quality.with_measures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for (_, text), got in zip(rows, measured):
        words, covered = WORD.findall(text), set()
        windows = [" ".join(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 3000 else None
        if counts is None:
            continue
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered |= set(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want


def test_hosts_that_mostly_fail_are_rejected(spark):
    rows = [("bad", i < 180) for i in range(200)] + [(f"good{i % 9}", i % 20 == 0) for i in range(900)] + [("new", True), ("new", False), (None, False)]
    kept = quality.judge(spark.createDataFrame(rows, "source string, base_failed boolean")).where("kept").groupBy("source").count()
    found = {r["source"]: r["count"] for r in kept.collect()}
    assert "bad" not in found and found["new"] == 1 and found[None] == 1 and sum(found.values()) == 857


def _documents(size: str):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas().set_index("doc_id")["toxic"]
    docs = pq.read_table(f"{folder}/documents.parquet").to_pandas().dropna(subset=["text", "lang"])
    return docs.assign(toxic=docs["doc_id"].map(labels), draw=docs["doc_id"].map(lambda i: zlib.crc32(str(i).encode())))


def test_languages_of_held_out_texts():
    docs = _documents("sf0.01")
    held = docs["draw"] % 3 == 1
    model = language.train(zip(docs[~held]["lang"], docs[~held]["text"]))
    found = language._predict(model, docs[held], "doc_id", "text")
    assert (found["lang_pred"].to_numpy() == docs[held]["lang"].to_numpy()).mean() > 0.98


def test_letter_chances_sum_to_one():
    model = language.train([("x", PROSE), ("y", PROSE[::-1])])
    symbols = np.array([0, *sorted({ord(c) for c in PROSE if c != " "})], np.uint64)
    back = [symbols, *(np.full(len(symbols), ord(c), np.uint64) for c in "eht")]
    assert np.allclose(model.chance(back).sum(axis=0), 1, atol=0.06)


def test_toxicity_of_held_out_texts():
    docs = _documents("sf0.1").dropna(subset=["toxic"])
    held, toxic = docs["draw"] % 5 == 0, docs["toxic"] == 1
    network = toxicity.train(docs[~held]["text"].tolist(), toxic[~held].to_numpy())
    called = toxicity.score_texts(network, docs[held]["text"].tolist()) >= 0.5
    assert called[toxic[held]].mean() > 0.8 and called[~toxic[held]].mean() < 0.02


def test_gradient_equals_finite_differences():
    draw = np.random.default_rng(0)
    network = toxicity.Network(np.zeros(0, np.uint64), np.zeros((0, 2), np.float32))
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, real = draw.standard_normal((5, 3, toxicity.INPUTS)), np.ones((5, 3, 1))
    target, weight = np.array([1.0, 0, 1]), np.ones(3)

    def loss():
        gates = [x @ network.p[f"w{s}"] + network.p[f"c{s}"] for s in "fb"]
        p = toxicity._sigmoid(network.logits(*gates, real))
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    grads, _ = network.gradient(x, real, target, weight)
    for name in ("uf", "wb", "att", "out", "cf"):
        place = (0,) * network.p[name].ndim
        before = loss()
        network.p[name][place] += 1e-2
        assert abs((loss() - before) / 1e-2 - grads[name][place]) < 5e-3


def test_passages_are_found_with_edits():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    items = [" ".join(draw.sample(words, n)) for n in (8, 15, 30, 60) for _ in range(10)]
    held = []
    for item in items:
        kept = item.upper().split()
        for _ in range(len(kept) // 8):
            kept[draw.randrange(len(kept))] = "changed"
        held.append(" ".join([*draw.sample(words, 20), *kept, *draw.sample(words, 20)]))
    found = set()
    clean = [" ".join(draw.sample(words, 200)) for _ in range(50)]
    spelled, starts = decontaminate.word_hashes([*held, *clean])
    for group in decontaminate.prepare(list(range(len(items))), items):
        found |= {(int(m.text), int(group.ids[m.item])) for m in group.search(spelled, starts).itertuples()}
    assert found <= {(i, i) for i in range(len(items))} and len(found) >= 0.95 * len(items)


def test_token_ids_equal_the_tokenizers_library(texts):
    path, draw = bpe.default_vocabulary(), random.Random(3)
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "a", "é", "1", "²", "!", "\t", "　", "<|endoftext|>", "\U0001f600", "\x85"]
    rows = [*texts, "", "a" * 3000, *("".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(5000))]
    ids, starts = bpe.vocabulary(path).encode(rows)
    for i, want in enumerate(Tokenizer.from_file(path).encode_batch(rows, add_special_tokens=False)):
        got = ids[starts[i] : starts[i + 1]].tolist()
        assert got == want.ids and bpe.vocabulary(path).decode(got) == rows[i]


def test_tokens_across_a_boundary_go_to_the_larger_share():
    assert token_counts.attribute(np.array([2, 3, 2]), np.array([3, 4])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([2, 2]), np.array([1, 3])).tolist() == [1, 1]


def test_byte_chances_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 3, (4, 3, 2, 256)).astype(np.float32)
    assert np.allclose((10.0 ** context_tree.weigh(counts)).sum(axis=-1), 1, atol=1e-4)


def test_base_score_equals_a_plain_count(spark, texts):
    rows = [(i, t, i % 3 > 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in context_tree.score_documents(docs, F.col("learn")).collect()}
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for t in texts]
    counts: dict = {}
    for (_, _, learn), words in zip(rows, tokens):
        for word in words if learn else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        want = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert abs(found[i].base_score - want) < 1e-6 * max(1, -want) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in counts for w in words)) and found[i].score < 0


def test_context_is_the_last_frequent_word_of_the_same_text():
    texts = ["the cat sat of the mat", "", "cat of of cat", None]
    numbered = number_words(texts)
    spelled = dict(zip(numbered.hashes.tolist(), numbered.distinct))
    frequent = np.sort(numbered.hashes[[numbered.distinct.index(w) for w in (b"the", b"of")]])
    words, hashes, context = context_tree.in_context(numbered, frequent)
    name = ["", *(spelled[h].decode() for h in frequent.tolist())]
    found = [(spelled.get(int(h), b"").decode(), name[c]) for h, c in zip(hashes.view(np.uint64)[words.ids], context[words.ids])]
    want = []
    for text in texts:
        last = ""
        for word in [*(text or "").split(), ""]:
            want.append((word, last))
            last = word if word in ("the", "of") else last
    assert found == want and np.diff(words.starts).tolist() == [7, 1, 5, 1]


def test_unseen_words_cost_by_length_and_repeats_less(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choices("abcdefghij", k=n))
    prose = [" ".join(draw.choices(["the", "of", "cat", "dog", "tree", "house"], k=60)) for _ in range(40)]
    long, short = word(2000), word(20)
    rows = [*((i, t, True) for i, t in enumerate(prose)), (100, long, False), (101, short, False), (102, f"{short} {short}", False), (103, prose[0], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("learn")).collect()}
    assert found[100] < -1000 and found[100] < 50 * found[101]
    assert found[101] - 4 < found[102] < found[101]
    assert abs(found[103] - found[0]) < 1e-6


def test_only_the_article_is_left_of_a_page():
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies on this site and that is all there is to say of it.</div>
    <article><h1>A &amp; B</h1><p>{PROSE}.<br>Short <b>end</b>.<script>var a = "<p>no</p>";</script><div class="ad">Buy</div>
    <p>Last&nbsp;words</p><section id="comments"><p>First! {PROSE}</p></section></article>
    <aside>{PROSE}</aside><footer>&copy; me</footer>"""
    assert html_extract.main_text(page) == f"A & B {PROSE}. Short end. Last words"
    assert html_extract.main_text(f"<div><a href=x>Menu</a></div><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p>") == f"{PROSE} Yes. {PROSE}"
    assert html_extract.main_text(None) == html_extract.main_text("") == html_extract.main_text("<p") == ""


@pytest.mark.parametrize(
    "inner, want",
    [
        ("<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>Short one</p>", "Short one"),
        ("<div class='article-header'><h2>Heading</h2></div><p>Text</p>", "Heading Text"),
        ("<p class='share-price'>It rose by two.</p>", "It rose by two."),
        ("<h1><a href=/self>Linked title</a></h1><div class='socialShare share-bar'>Tell all</div>", "Linked title"),
        ("<div id=cookie-notice>We use some</div><div class='related posts'>More</div>", ""),
    ],
)
def test_blocks_inside_an_article_are_judged_too(inner, want):
    page = f"<body><nav>Menu</nav><article><p>{PROSE}</p>{inner}<p>{PROSE}</p></article>"
    assert html_extract.main_text(page) == " ".join(filter(None, [PROSE, want, PROSE]))


def test_undecided_blocks_take_the_label_of_the_nearest():
    draw = random.Random(4)
    for _ in range(300):
        found = [html_extract.Block("x", draw.choice([0, 0.3]), draw.choice([0, 1]), draw.random() < 0.2, False) for _ in range(draw.randint(0, 12))]
        labels = [False if b.outside else draw.choice([True, False, None, None]) for b in found]
        for i, kept in enumerate(html_extract._inherit(found, labels)):
            own = found[i]
            near = [
                (abs(i - j), labels[j]) for j, b in enumerate(found)
                if labels[j] is not None and b.article == own.article and not (b.article and (b.outside or not labels[j] and not own.linked))
            ]
            best = {label for distance, label in near if distance == min(near)[0]}
            assert kept == (labels[i] if labels[i] is not None else best.pop() if len(best) == 1 else bool(own.article))


def test_pages_of_very_many_cells_take_seconds():
    page = "<article><table>" + "<tr><td>cell" * 100_000 + "</table>" + "<div>" * 50_000 + "</section>" * 50_000
    start = time.monotonic()
    assert html_extract.main_text(page) == " ".join(["cell"] * 100_000)
    assert time.monotonic() - start < 30
