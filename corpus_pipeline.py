"""From raw documents to token ids, in five stages.

``run`` applies ``STAGES`` to the table ``documents`` of a corpus folder. Each stage takes all that
the one before kept, and its result is written to the shared work folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftline.llm import bpe, decontaminate, quality, simhash, toxicity
from graftline.session import batches_of, materialize, scratch_tables

# Long texts reach Python in small batches, so that a task's memory does not grow with them.
BATCH_BYTES = 4_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a network trained on the folder's ``labels`` calls toxic.

    Null and empty texts score 0 and stay.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    network = toxicity.train(*toxicity.training_sample(docs, labels))
    return toxicity.score(docs, network, name="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly fails them.

    Null and empty texts are too short, so they go.
    """
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates, and one row of it.

    Null and empty texts are duplicates of each other.
    Only ids are grouped. The few to drop are written first, so that texts are shuffled only when
    that table is too large to broadcast.
    """
    rows = simhash.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    other = materialize(rows.where("doc_id != first or n > 1"))
    kept = docs.join(other, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(other.where("doc_id = first").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's ``benchmark``. Null and empty texts stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = materialize(decontaminate.find_passages(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    The last tells whether the ids decode to the text. Null texts count as empty ones.
    """
    encoded = docs.select("doc_id", "source", "text", bpe.round_trip("text").alias("encoded"))
    same = F.col("encoded.text") == F.coalesce("text", F.lit(""))
    ids = F.col("encoded.ids")
    return encoded.select("doc_id", "source", ids.alias("token_ids"), F.size(ids).alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    return _apply(STAGES, spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)


def _apply(stages: list, spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Apply stages in order. Once one is written, what was written before it is deleted."""
    if not stages:
        return docs
    with scratch_tables(keep_last=True), batches_of(spark, BATCH_BYTES):
        docs = _apply(stages[:-1], spark, docs, folder)
        return materialize(stages[-1][1](spark, docs, folder))
