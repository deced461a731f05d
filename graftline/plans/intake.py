"""Intake monitoring: late and repeated submissions, waits for a donor, and a profile of every form field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.functions.text import fold_key, strip_ws
from graftline.operators.lookups import Lookups, keyed_donors, keyed_recipients
from graftline.operators.pairs import CLASS, donor_side
from graftline.operators.positions import running
from graftline.session import materialize

# Raw text fields of each form, and the lookup a field must resolve against.
FORM_FIELDS = {
    "donor": ["name", "age", "blood", "organ", "city", "contact"],
    "recipient": ["name", "age", "blood", "organ_needed", "city", "urgency_level"],
}
LOOKUP_FIELDS = {"blood": "blood", "organ": "organ", "organ_needed": "organ", "city": "city"}

# Forms are looked at in blocks of so many arrivals, or of an hour of submission.
BLOCK_ARRIVALS = 65_536
HOUR = 3_600_000_000


def _whole_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def late_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Submissions submitted before a submission that landed earlier, with the lateness in seconds."""
    subs = raw.dropDuplicates(["arrival_seq"]).select("arrival_seq", "submitted_at")
    block = F.floor(F.col("arrival_seq") / BLOCK_ARRIVALS)
    withmax = running(subs, [F.col("arrival_seq")], block, {"latest_before": ("max", F.col("submitted_at"))})
    late = withmax.where(F.col("submitted_at") < F.col("latest_before"))
    return late.select(
        F.lit(kind).alias("kind"),
        "arrival_seq",
        "submitted_at",
        _whole_seconds(F.col("latest_before"), F.col("submitted_at")).alias("lateness_seconds"),
    )


def _alike(forms: DataFrame, fields: list[str]) -> DataFrame:
    """The forms whose ``fields`` may equal those of another form, and few others.

    Forms are told apart by a hash. Equal forms share it, so none is lost. ``forms`` is read twice.
    """
    look = F.xxhash64(*fields)
    # Written first, so that the join's inputs are plain shuffles, which Spark can split at a crowded hash.
    several = materialize(forms.groupBy(look.alias("look")).count().where("count > 1").select("look"))
    return forms.join(several, look == F.col("look"), "left_semi")


def resubmissions(accepted: DataFrame, kind: str) -> DataFrame:
    """Accepted forms that repeat an earlier one in every cleaned field.

    Returns ``kind``, ``arrival_seq``, the last and the first equal form before it, how many
    there are, and the seconds since the last. A form that was submitted earlier but landed
    later has negative seconds.
    """
    fields = [c for c in accepted.columns if c not in ("arrival_seq", "submitted_at")]
    seq = F.col("arrival_seq")
    values = {
        "previous": ("max", F.struct("arrival_seq", "submitted_at")),
        "first_arrival_seq": ("min", seq),
        "repeat_number": ("count", seq),
    }
    # Most forms repeat no other. They are dropped before the running values, which move their rows several times.
    alike = materialize(_alike(accepted, fields))
    return running(alike, [seq], F.floor(seq / BLOCK_ARRIVALS), values, fields).where("repeat_number > 0").select(
        F.lit(kind).alias("kind"),
        "arrival_seq",
        F.col("previous.arrival_seq").alias("previous_arrival_seq"),
        "first_arrival_seq",
        "repeat_number",
        _whole_seconds(F.col("submitted_at"), F.col("previous.submitted_at")).alias("seconds_since_previous"),
    )


def next_donors(recipients: DataFrame, donors: DataFrame, lookups: Lookups) -> DataFrame:
    """For each accepted recipient form, the next compatible donor form by time of submission.

    Donor forms are copied to every blood group they may give to. Going back in time, the
    least (time, ``arrival_seq``) seen so far is then the next donor. Without one,
    ``donor_arrival_seq`` and ``wait_seconds`` are null.
    """
    asking = keyed_recipients(recipients, lookups)
    offers = donor_side(keyed_donors(donors, lookups).select("arrival_seq", "submitted_at", "bg_k", *CLASS), lookups.bridge())
    offer = F.struct("submitted_at", "arrival_seq")
    shown = ["arrival_seq", "blood_group", "organ_needed", "city"]
    forms = asking.select(*shown, "submitted_at", *CLASS, "bg_k", F.lit(None).cast("struct<submitted_at:timestamp,arrival_seq:bigint>").alias("offer"))
    forms = forms.unionByName(offers.select("submitted_at", *CLASS, "bg_k", offer.alias("offer")), allowMissingColumns=True)
    back = [F.col("submitted_at").desc(), F.col("offer").isNull()]
    hour = -F.floor(F.unix_micros("submitted_at") / HOUR)
    found = running(forms, back, hour, {"next": ("min", F.col("offer"))}, [*CLASS, "bg_k"]).where(F.col("offer").isNull())
    return found.select(
        *shown,
        F.col("next.arrival_seq").alias("donor_arrival_seq"),
        _whole_seconds(F.col("next.submitted_at"), F.col("submitted_at")).alias("wait_seconds"),
    )


def field_profile(raw: DataFrame, kind: str, lookups: Lookups) -> DataFrame:
    """(kind, field, submissions, null_values, blank_values, padded_values, unknown_values)."""
    fields = FORM_FIELDS[kind]
    df = raw.dropDuplicates(["arrival_seq"])
    for f in fields:
        if f in LOOKUP_FIELDS:
            m = lookups.key_map(LOOKUP_FIELDS[f]).select(F.col("k").alias("__k"), F.lit(True).alias(f"__known_{f}"))
            df = df.withColumn("__k", fold_key(f)).join(m, "__k", "left").drop("__k")
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f).alias("value"),
                        (F.col(f"__known_{f}").isNotNull() if f in LOOKUP_FIELDS else F.lit(True)).alias("known"),
                    )
                    for f in fields
                ]
            )
        ).alias("c")
    ).select("c.*")
    stripped = strip_ws(F.col("value"))
    blank = F.col("value").isNotNull() & (stripped == "")
    present = F.col("value").isNotNull() & (stripped != "")
    return cells.groupBy("field").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(blank, 1)).alias("blank_values"),
        F.count(F.when(present & (stripped != F.col("value")), 1)).alias("padded_values"),
        F.count(F.when(present & ~F.col("known"), 1)).alias("unknown_values"),
    ).select(F.lit(kind).alias("kind"), "*")
