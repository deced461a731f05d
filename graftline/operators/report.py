"""Result rendering: the nine-column results table, the JSON result document and the export of large results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graftline.operators.positions import run_positions
from graftline.plans.matching import LIVE_COLUMNS
from graftline.session import materialize

LIVE_SCHEMA = (
    "recipient_id long, recipient_name string, recipient_blood_group string, organ_needed string, city string, urgency_level int, "
    "donor_id long, donor_name string, donor_blood_group string, match_score int, is_best_match int"
)


def person_label(name: Column, pid: Column) -> Column:
    """'<name> (#<id>)', keeping the name's own characters."""
    return F.concat(name, F.lit(" (#"), pid.cast("string"), F.lit(")"))


def match_report(matches: DataFrame) -> DataFrame:
    """The live result as a human-readable table; row order is kept (a projection only)."""
    return matches.select(
        person_label(F.col("recipient_name"), F.col("recipient_id")).alias("recipient"),
        F.col("recipient_blood_group").alias("recipient_blood"),
        F.col("urgency_level").alias("urgency"),
        F.col("organ_needed").alias("organ"),
        "city",
        person_label(F.col("donor_name"), F.col("donor_id")).alias("donor"),
        F.col("donor_blood_group").alias("donor_blood"),
        F.col("match_score").alias("score"),
        F.when(F.col("is_best_match") == 1, "Best match").otherwise("Candidate").alias("status"),
    )


def matches_to_json(
    matches: DataFrame, city: str = "", organ: str = "", recipient_blood: str = "", sort_by: str = "urgency"
) -> DataFrame:
    """One row, one JSON document: status, count, the echoed filters and the rows in result order.

    The filters are echoed without surrounding white space, ``sort_by`` as given.

    Meant for the bounded live view (at most limit x k rows). The rows are
    gathered by a global aggregate whose sort key restores the result order, so
    ``count`` 0 gives ``matches: []``.
    """
    keyed = matches.select(
        F.struct(
            (-F.col("match_score") if sort_by == "score" else -F.col("urgency_level")).alias("k1"),
            (-F.col("urgency_level") if sort_by == "score" else -F.col("match_score")).alias("k2"),
            F.col("recipient_id").alias("k3"),
            F.col("donor_id").alias("k4"),
            F.struct(*LIVE_COLUMNS).alias("row"),
        ).alias("e")
    )
    doc = keyed.agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sort_array(F.collect_list("e")), F.array()).alias("es"),
    ).select(
        F.lit("success").alias("status"),
        "count",
        F.struct(
            F.lit(city.strip()).alias("city"),
            F.lit(organ.strip()).alias("organ"),
            F.lit(recipient_blood.strip()).alias("recipient_blood"),
            F.lit(sort_by).alias("sort_by"),
        ).alias("filters"),
        F.transform("es", lambda e: e["row"]).alias("matches"),
    )
    return doc.select(F.to_json(F.struct("status", "count", "filters", "matches")).alias("json"))


def export_matches(matches: DataFrame, path: str, filters: dict[str, str]) -> None:
    """Write results of any size as JSON lines in ``<path>/matches``, and a document in ``<path>/summary``.

    ``matches`` is in result order. Lines keep it within a file and across files taken by name, as
    each task writes one stretch of the order. The document holds status, count and filters. Rows
    are counted while they are written.
    """
    spark, counted = matches.sparkSession, Observation()
    matches.observe(counted, F.count(F.lit(1)).alias("count")).write.option("ignoreNullFields", "false").json(f"{path}/matches")
    document = F.struct(
        F.lit("success").alias("status"),
        F.lit(counted.get["count"]).alias("count"),
        F.struct(*[F.lit(value).alias(name) for name, value in filters.items()]).alias("filters"),
    )
    spark.range(1).select(F.to_json(document).alias("value")).write.text(f"{path}/summary")


def exported_matches(spark: SparkSession, path: str) -> DataFrame:
    """An export read back: the rows with their ``position``, the line's place over all files."""
    lines = spark.read.text(f"{path}/matches").select(
        F.from_json("value", LIVE_SCHEMA).alias("row"),
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__line"),
    )
    return run_positions(materialize(lines), ["__file", "__block"], "__line").select("position", "row.*")
