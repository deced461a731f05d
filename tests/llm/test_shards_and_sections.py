"""Shards and tokens by section against plain passes over the same rows."""

import zlib
from collections import Counter, defaultdict

from graftline.llm import bpe, sharding, token_counts
from tokenizers import Tokenizer

# Texts made up for the test: odd line ends, repeats, several scripts, none at all.
TEXTS = [
    None, "", "", "\n", "\n\n", "one line", "one line", "first\nsecond\n", "first\r\nsecond", "  \n  indented\n\n\nend",
    "naïve café\nпривет мир\n漢字かな\n", "😀\n😀😀", "word " * 3_000 + "\nlast", "a\rb\n\nc", "\n".join("tokens differ" for _ in range(500)),
]


def test_shards_hold_every_row_once_and_equal_texts_together(spark):
    texts = TEXTS + [f"document {i} " + "x" * (i * 37 % 211) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    # No shard exceeds a fair share by more than 1%, unless one text alone does.
    longest = max(len((t or "").encode()) + 1 for t in texts)
    assert max(sizes.values()) <= max(longest, 1.01 * sum(sizes.values()) / 4)


def _plain_sections(text: str | None, library: Tokenizer, spelled: list[bytes]) -> list[tuple[int, int]]:
    """Bytes and tokens of each line, token by token and byte by byte."""
    data = (text or "").encode()
    line_of = [data[:i].count(b"\n") for i in range(len(data))]
    tokens, at = Counter(), 0
    for token in library.encode(text or "", add_special_tokens=False).ids:
        held = Counter(line_of[at : at + len(spelled[token])])
        tokens[min(held, key=lambda line: (-held[line], line))] += 1
        at += len(spelled[token])
    assert at == len(data)
    held = Counter(line_of)
    return [(held[line], tokens[line]) for line in sorted(held)] or [(0, 0)]


def test_tokens_of_lines_equal_a_plain_count(spark):
    path = bpe.default_vocabulary()
    library, spelled = Tokenizer.from_file(path), bpe.vocabulary(path).tokens
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = defaultdict(list)
    for r in sorted(token_counts.section_tokens(docs).collect()):
        assert r.section == len(found[r.doc_id])
        found[r.doc_id].append((r.n_bytes, r.n_tokens))
    for i, text in enumerate(TEXTS):
        assert found[i] == _plain_sections(text, library, spelled), repr(text)[:60]
