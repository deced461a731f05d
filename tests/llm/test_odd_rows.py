"""Nulls, empty and very long texts, repeated rows, empty tables and clashing column names."""

import pytest

import corpus_pipeline
from graftline.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, first long, n long, host_kept string"
VECTORS = "vec_id long, embedding array<float>, label int, key string, codes string, error string"
EMBEDDED = [(None, [1.0], None), (1, None, 2), (2, [], 2), (2, [0.5] * 64, 2), (2, [0.5] * 64, 2), (3, [None], 1)]
GOOD = " ".join(f"plain word{i} of some{i % 7} kind" for i in range(12))
ROWS = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t", None, "a"), (4, GOOD, "en", "a"), (4, GOOD, "en", "a"),
    (5, GOOD, "en", None), (6, "x" * 300_000, "en", "b"), (7, "\U0001f600 123 ### 　", None, "b"), (8, f"{GOOD} and more of it here today", "de", "b"),
]


def _folder(spark, path, rows):
    documents = [(*row, None, "s", 1, 2, "h") for row in rows]
    tables = {
        "documents": (documents, DOCS),
        "labels": ([(4, 1, 0), (6, 0, 1), (8, None, None)] if rows else [], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, None), (2, ""), (3, "nothing like this stands in any of the texts at all")] if rows else [], "item_id long, text string"),
        "pages": ([(1, None, None), (2, "u", ""), (2, "u", "<p>a")] if rows else [], "page_id long, url string, html string"),
        "embeddings": ([(*row, "k", "c", "e") for row in EMBEDDED] if rows else [], VECTORS),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_rows(spark, tmp_path, rows):
    folder = _folder(spark, tmp_path / "corpus", rows)
    each = ("shard_documents", "near_duplicate_documents", "judge_documents", "identify_languages", "toxicity_scores", "token_round_trip", "document_probabilities", "secrets_in_documents")
    for name in each:
        found = getattr(queries, name)(spark, folder).collect()
        assert sorted(r.doc_id for r in found) == [r[0] for r in rows], name
    assert queries.benchmark_passages(spark, folder).count() == 0
    assert {r.doc_id for r in queries.section_token_counts(spark, folder).collect()} == {r[0] for r in rows}
    assert queries.page_texts(spark, folder).count() == (3 if rows else 0)
    assert queries.top_collocations(spark, folder).count() == 0
    assert queries.vector_code_report(spark, folder).count() == (4 if rows else 0)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_stage_takes_odd_rows(spark, tmp_path, rows):
    folder = _folder(spark, tmp_path / "corpus", rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    kept = corpus_pipeline.run(spark, folder).collect()
    assert all(r.round_trip for r in kept) and len({r.doc_id for r in kept}) == len(kept)
    assert {4} <= {r.doc_id for r in kept} if rows else not kept
