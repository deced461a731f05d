"""Registration: clean, validate and register raw donor and recipient forms.

One job over a table of raw forms gives an accepted and a rejected DataFrame;
one bad form never blocks the others. Each form is one ``arrival_seq``;
redelivered copies (same ``arrival_seq``, identical rows) count once, while a
resubmission under a new ``arrival_seq`` is a new registration.

Rejected forms carry every reason code that applies, sorted:

* ``required``     name, blood group, organ or city empty after cleaning
* ``range``        age (or urgency) outside the profile's inclusive bounds
* ``length``       name over 80 or contact over 20 code points
* ``foreign_key``  a non-empty blood group, organ or city that is no lookup value
                   ignoring case, accents and surrounding white space
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.functions.text import clean_text, fold_key, parse_form_int
from graftline.operators.lookups import Lookups
from graftline.operators.upsert import Reserve, append_with_ids
from graftline.schemas import MAX_CONTACT, MAX_NAME, PROFILES
from graftline.session import materialize


@dataclass(frozen=True)
class FormKind:
    kind: str  # 'donor' or 'recipient'
    id_col: str
    organ_field: str  # raw organ field, also the registry's organ column
    registry_organ: str
    extra_field: str  # contact (donor) or urgency_level (recipient)


DONOR = FormKind("donor", "donor_id", "organ", "organ", "contact")
RECIPIENT = FormKind("recipient", "recipient_id", "organ_needed", "organ_needed", "urgency_level")

KINDS = {"donor": DONOR, "recipient": RECIPIENT}


def _canonical(df: DataFrame, col: str, kind: str, lookups: Lookups, out: str) -> DataFrame:
    m = lookups.key_map(kind).select(F.col("k").alias("__k"), F.col("v").alias(out))
    return df.withColumn("__k", fold_key(col)).join(m, "__k", "left").drop("__k")


def validate_forms(raw: DataFrame, form: FormKind, lookups: Lookups, profile: str = "schema", distinct: bool = False) -> DataFrame:
    """Every distinct submission, cleaned, parsed, resolved, with its ``reasons`` (empty when accepted).

    ``distinct`` says that ``raw`` has no copies left, which saves looking for them.
    """
    bounds = PROFILES[profile]
    lo, hi = bounds[f"{form.kind}_age"]
    df = (raw if distinct else raw.dropDuplicates(["arrival_seq"])).select(
        "arrival_seq",
        "submitted_at",
        clean_text("name").alias("name"),
        parse_form_int("age", 0).alias("age_value"),
        clean_text("blood").alias("blood"),
        clean_text(form.organ_field).alias("organ_text"),
        clean_text("city").alias("city_text"),
        (
            clean_text("contact").alias("contact")
            if form.kind == "donor"
            else parse_form_int("urgency_level", 1).alias("urgency_value")
        ),
    )
    df = _canonical(df, "blood", "blood", lookups, "blood_group")
    df = _canonical(df, "organ_text", "organ", lookups, form.registry_organ)
    df = _canonical(df, "city_text", "city", lookups, "city")

    required = (F.col("name") == "") | (F.col("blood") == "") | (F.col("organ_text") == "") | (F.col("city_text") == "")
    out_of_range = ~F.col("age_value").between(lo, hi)
    too_long = F.char_length("name") > MAX_NAME
    if form.kind == "donor":
        too_long = too_long | (F.char_length("contact") > MAX_CONTACT)
    else:
        ulo, uhi = bounds["urgency"]
        out_of_range = out_of_range | ~F.col("urgency_value").between(ulo, uhi)
    unknown = (
        ((F.col("blood") != "") & F.col("blood_group").isNull())
        | ((F.col("organ_text") != "") & F.col(form.registry_organ).isNull())
        | ((F.col("city_text") != "") & F.col("city").isNull())
    )
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(required, F.lit("required")),
                F.when(out_of_range, F.lit("range")),
                F.when(too_long, F.lit("length")),
                F.when(unknown, F.lit("foreign_key")),
            )
        )
    )
    return df.withColumn("reasons", reasons)


def accepted_rows(validated: DataFrame, form: FormKind) -> DataFrame:
    """Accepted submissions in registry shape (without ids), keyed by ``arrival_seq``."""
    extra = (
        F.col("contact")
        if form.kind == "donor"
        else F.col("urgency_value").cast("int").alias("urgency_level")
    )
    return validated.where(F.size("reasons") == 0).select(
        "arrival_seq",
        "submitted_at",
        "name",
        F.col("age_value").cast("int").alias("age"),
        "blood_group",
        form.registry_organ,
        "city",
        extra,
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") > 0).select("arrival_seq", "reasons")


def register(
    raw: DataFrame, registry: DataFrame, form: FormKind, lookups: Lookups, profile: str = "schema", reserve: Reserve | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted with new ids, rejected with reasons).

    New ids follow the registry's largest id, or come from ``reserve``, in ``arrival_seq``
    order among the accepted submissions.
    """
    # Accepted and rejected rows both come from one validation: materialize it once.
    validated = materialize(validate_forms(raw, form, lookups, profile))
    accepted = append_with_ids(accepted_rows(validated, form), registry, form.id_col, [F.col("arrival_seq")], reserve)
    cols = ["arrival_seq", form.id_col, "name", "age", "blood_group", form.registry_organ, "city", form.extra_field]
    return accepted.select(*cols), rejected_rows(validated)


def rejection_summary(validated_by_kind: dict[str, DataFrame]) -> DataFrame:
    """(kind, reason, submissions): rejected submissions per reason; several reasons count under each."""
    parts = [
        v.select(F.lit(kind).alias("kind"), F.explode("reasons").alias("reason"))
        for kind, v in validated_by_kind.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("submissions"))


# Farthest spelling that is still taken for a lookup value, in edits.
MAX_EDITS = 2


def recovered_forms(rejected: DataFrame, form: FormKind, lookups: Lookups) -> DataFrame:
    """(arrival_seq, organ, city) of forms rejected only for a misspelt organ or city, with the values that were meant.

    ``rejected`` is the output of ``validate_forms``. A spelling is corrected to the one value that is
    fewest edits away, at most two, ignoring case, accents and white space around it. Blood groups
    are never guessed. Each distinct spelling is compared with the lookup once.
    """
    rows = rejected.where((F.size("reasons") == 1) & (F.col("reasons")[0] == "foreign_key") & F.col("blood_group").isNotNull())
    rows = rows.select("arrival_seq", "organ_text", "city_text", F.col(form.registry_organ).alias("organ"), "city")
    for column, kind in (("organ", "organ"), ("city", "city")):
        typed = F.col(f"{column}_text")
        meant = _nearest_values(rows.where(F.col(column).isNull()).select(fold_key(typed).alias("typed")).distinct(), kind, lookups)
        rows = rows.join(meant, fold_key(typed) == F.col("typed"), "left").withColumn(column, F.coalesce(column, "meant")).drop("typed", "meant")
    return rows.where(F.col("organ").isNotNull() & F.col("city").isNotNull()).select("arrival_seq", "organ", "city")


def _nearest_values(spellings: DataFrame, kind: str, lookups: Lookups) -> DataFrame:
    """(typed, meant): the lookup value nearest to each spelling, if no other is as near."""
    values = lookups.key_map(kind).agg(F.collect_list(F.struct("k", "v")).alias("values"))
    distance = lambda value: F.struct(F.levenshtein(F.col("typed"), value["k"]).alias("edits"), value["v"].alias("v"))
    near = spellings.crossJoin(F.broadcast(values)).select("typed", F.array_sort(F.transform("values", distance)).alias("near"))
    first, second = (F.get("near", F.lit(i)) for i in range(2))
    clear = second.isNull() | (second["edits"] > first["edits"])
    return near.where((first["edits"] <= MAX_EDITS) & clear).select("typed", first["v"].alias("meant"))
