"""The operators applied to a corpus folder: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Every function takes ``(spark, folder)`` and returns one row per document, page or finding, over
whole tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftline.llm import (
    bpe,
    collocations,
    context_tree,
    decontaminate,
    html_extract,
    language,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from graftline.llm.words import fold
from graftline.operators.joins import broadcast_if_small


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 8 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep or reject it, hosts considered."""
    return quality.quality_report(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from two folds of three."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.train(language.training_sample(docs.where(~held_out), "text", "lang", "doc_id"))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find every benchmark item in every document, edited by up to a fifth of its words."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from four folds of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    network = toxicity.train(*toxicity.training_sample(docs.where(~held_out), labels))
    scored = toxicity.score(docs.select("doc_id", "text"), network, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every line of every document, from one encoding of the document."""
    return token_counts.section_tokens(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.round_trip("text").alias("both")).select("doc_id", "both.ids", "both.text")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's probability, learning from six folds of seven."""
    held_out = fold("doc_id", 7) == 2
    found = context_tree.score_documents(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_extract.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"), top=2000)


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding with 16 indexes, with its error, that of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, keys and other secrets in every document."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    known = F.filter("found", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.spelled(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spelled("found").alias("spans"),
    )
