"""Table schemas, default lookups and declared constraints."""

from __future__ import annotations

from pyspark.sql import types as T

BLOOD_GROUPS = T.StructType([T.StructField("blood_group", T.StringType())])
ORGAN_TYPES = T.StructType([T.StructField("organ", T.StringType())])
CITIES = T.StructType([T.StructField("city", T.StringType())])
BLOOD_COMPATIBILITY = T.StructType(
    [
        T.StructField("donor_blood_group", T.StringType()),
        T.StructField("recipient_blood_group", T.StringType()),
    ]
)

DONORS = T.StructType(
    [
        T.StructField("donor_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("blood_group", T.StringType()),
        T.StructField("organ", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("contact", T.StringType()),
    ]
)

RECIPIENTS = T.StructType(
    [
        T.StructField("recipient_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("blood_group", T.StringType()),
        T.StructField("organ_needed", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("urgency_level", T.IntegerType()),
    ]
)

SAVED_MATCHES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("donor_id", T.LongType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("matched_at", T.TimestampType()),
    ]
)

DONOR_INTAKE = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("blood", T.StringType()),
        T.StructField("organ", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("contact", T.StringType()),
    ]
)

RECIPIENT_INTAKE = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("blood", T.StringType()),
        T.StructField("organ_needed", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("urgency_level", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "blood_groups": BLOOD_GROUPS,
    "organ_types": ORGAN_TYPES,
    "cities": CITIES,
    "blood_compatibility": BLOOD_COMPATIBILITY,
    "donors": DONORS,
    "recipients": RECIPIENTS,
    "saved_matches": SAVED_MATCHES,
    "donor_intake": DONOR_INTAKE,
    "recipient_intake": RECIPIENT_INTAKE,
}

# Default lookup values of the demonstration rules (not clinical guidance).
# The eight ABO/Rh blood groups.
DEFAULT_BLOOD_GROUPS = ["O-", "O+", "A-", "A+", "B-", "B+", "AB-", "AB+"]
# The five organs a donor may offer.
DEFAULT_ORGANS = ["Kidney", "Liver", "Heart", "Lung", "Pancreas"]
# Which ABO group gives to which; applied once per Rh sign, never across signs.
DEFAULT_ABO_GIVES_TO = {
    "O": ["O", "A", "B", "AB"],
    "A": ["A", "AB"],
    "B": ["B", "AB"],
    "AB": ["AB"],
}


def default_compatibility_pairs() -> list[tuple[str, str]]:
    """The 18 directed (donor group, recipient group) pairs of the default rule."""
    pairs = []
    for sign in ("-", "+"):
        for donor, receivers in DEFAULT_ABO_GIVES_TO.items():
            pairs.extend((donor + sign, receiver + sign) for receiver in receivers)
    return pairs


# Inclusive value bounds of the stored schema and of the stricter registration form.
PROFILES = {
    "schema": {"donor_age": (0, 120), "recipient_age": (0, 120), "urgency": (1, 5)},
    "form": {"donor_age": (18, 100), "recipient_age": (1, 100), "urgency": (1, 5)},
}

# Declared maximum text lengths, in code points.
MAX_NAME = 80
MAX_CONTACT = 20
