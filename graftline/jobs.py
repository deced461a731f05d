"""Named jobs over a registry folder.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame. Jobs that must leave a table
behind (a quarantine, a new saved-matches version, a canonical registry) also
take ``dest``, the folder they write to; it defaults to a fresh folder inside
the session's shared work folder, so the input registry is never overwritten.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights
from graftline.operators.lookups import Lookups, keyed_donors, keyed_recipients
from graftline.plans import audit, insights, matching
from graftline.session import materialize
from graftline.sources.ids import record_largest_id, reserve_ids
from graftline.sources.tables import append_rows, appended_rows, load_both, load_table, output_root, rewrite_table, write_version

UTC = dt.timezone.utc
# The fixed time a batch upsert stamps on the matches it writes.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)


class Registry:
    """The tables of one registry folder, with lookups and keyed registries built once.

    ``tables`` holds DataFrames to use instead of the folder's tables of those names,
    such as registries read from a database.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.tables = tables or {}
        names = ("blood_groups", "organ_types", "cities", "blood_compatibility")
        self.lookups = Lookups(*map(self.table, names))

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else load_table(self.spark, self.root, name)

    def donors_k(self) -> DataFrame:
        return keyed_donors(self.table("donors"), self.lookups)

    def recipients_k(self) -> DataFrame:
        return keyed_recipients(self.table("recipients"), self.lookups)

    def bridge(self) -> DataFrame:
        return self.lookups.bridge()


def _live(spark: SparkSession, root: str, weights: Weights = DEFAULT_WEIGHTS, **kwargs) -> DataFrame:
    reg = Registry(spark, root)
    return matching.live_matches(reg.recipients_k(), reg.donors_k(), reg.bridge(), weights, **kwargs)


def live_matches(
    spark: SparkSession, root: str, city: str = "", organ: str = "", recipient_blood: str = "", sort_by: str = "urgency"
) -> DataFrame:
    """The three best donors for each of the 80 most urgent recipients, filtered and sorted as asked."""
    return _live(spark, root, city=city, organ=organ, recipient_blood=recipient_blood, sort_by=sort_by)


def live_matches_by_city(spark: SparkSession, root: str, city: str = "  VARNHOLT\t") -> DataFrame:
    """The live view restricted to one city, the argument typed loosely (stripped, case and accents ignored)."""
    return _live(spark, root, city=city)


def live_matches_organ_and_group(
    spark: SparkSession, root: str, organ: str = " liver ", recipient_blood: str = "a+"
) -> DataFrame:
    """The live view filtered on the organ needed and the recipient's blood group together."""
    return _live(spark, root, organ=organ, recipient_blood=recipient_blood)


def live_matches_score_sort_bonus(spark: SparkSession, root: str, exact_bonus: int = 25) -> DataFrame:
    """The live view with a larger exact-group bonus and score-first ordering."""
    return _live(spark, root, Weights(exact_group=exact_bonus), sort_by="score")


def live_top3_all_recipients(spark: SparkSession, root: str) -> DataFrame:
    """The three best donors for every recipient: the live view with no shortlist (and no global sort)."""
    return _live(spark, root, recipient_limit=None, ordered=False)


def live_best_donor_all_recipients(spark: SparkSession, root: str) -> DataFrame:
    """The live rule's single best donor for every recipient that has one."""
    reg = Registry(spark, root)
    return matching.live_best_donor(reg.recipients_k(), reg.donors_k(), reg.bridge())


def live_matches_report(spark: SparkSession, root: str) -> DataFrame:
    """The default live view rendered as the nine-column results table."""
    from graftline.operators.report import match_report

    return match_report(live_matches(spark, root))


def live_matches_per_city_all(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The city view precomputed for every lookup city, written as one folder per city."""
    from graftline.plans.citywide import live_matches_per_city

    reg = Registry(spark, root)
    out = live_matches_per_city(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups)
    path = f"{output_root(spark, dest)}/live_matches_by_city"
    out.write.mode("overwrite").partitionBy("city").parquet(path)
    cols = out.columns
    return spark.read.schema(out.schema).parquet(path).select(*cols).orderBy(
        "city", F.col("urgency_level").desc(), F.col("match_score").desc(), "recipient_id", "donor_id"
    )


def export_all_live_matches(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Every recipient's three best donors as JSON lines in result order, with a summary document; read back."""
    from graftline.operators.report import export_matches, exported_matches

    path = f"{output_root(spark, dest)}/live_matches_export"
    filters = {"city": "", "organ": "", "recipient_blood": "", "sort_by": "urgency"}
    export_matches(_live(spark, root, recipient_limit=None), path, filters)
    return exported_matches(spark, path)


def publish_filtered_views(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The live view for every choice of city, organ and blood group, stored for ``plans.views.published_view``."""
    from graftline.plans.views import filtered_views, publish_views

    reg = Registry(spark, root)
    views = filtered_views(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups)
    return publish_views(views, f"{output_root(spark, dest)}/filtered_views")


def best_donors_by_age_gap(spark: SparkSession, root: str) -> DataFrame:
    """Every recipient's three best donors when the score falls by a point for each year between their ages."""
    from graftline.plans.agegap import best_donors_by_age_gap as best

    reg = Registry(spark, root)
    return best(reg.recipients_k(), reg.donors_k(), reg.bridge())


def best_donor_changes(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Register the donor forms, then list the recipients who now have a first or a better donor."""
    from graftline.plans.views import best_donor_changes as changes

    reg = Registry(spark, root)
    out = output_root(spark, dest)
    # Who was registered before: parts appended from now on are not read.
    before = materialize(load_both(spark, root, out, "donors"))
    accepted = _register(spark, root, "donor", dest=out)[0]
    return changes(reg.recipients_k(), keyed_donors(before, reg.lookups), keyed_donors(accepted, reg.lookups), reg.bridge())


def basic_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every compatible donor-recipient pair, ordered by recipient then donor."""
    reg = Registry(spark, root)
    return matching.basic_matches(reg.recipients_k(), reg.donors_k(), reg.bridge())


def scored_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every compatible pair with the batch score."""
    reg = Registry(spark, root)
    return matching.scored_matches(reg.recipients_k(), reg.donors_k(), reg.bridge())


def first_compatible_donor(spark: SparkSession, root: str) -> DataFrame:
    """Each recipient's lowest-id compatible donor with the batch score (the saved-match rule)."""
    reg = Registry(spark, root)
    return matching.first_compatible_donor(reg.recipients_k(), reg.donors_k(), reg.bridge())


def save_best_matches(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, dest: str | None = None
) -> DataFrame:
    """Upsert every recipient's first compatible donor into saved matches, written as a new version."""
    reg = Registry(spark, root)
    return _save_matches(spark, root, output_root(spark, dest), reg, as_of)


def _save_matches(spark: SparkSession, root: str, out: str, reg: Registry, as_of: dt.datetime) -> DataFrame:
    """Upsert the first compatible donor of every recipient of ``reg`` into the saved matches."""
    from graftline.operators.upsert import upsert_matches

    incoming = matching.first_compatible_donor(reg.recipients_k(), reg.donors_k(), reg.bridge())

    def upserted(saved: DataFrame) -> DataFrame:
        return upsert_matches(saved, incoming, as_of, lambda count: reserve_ids(saved, out, "saved_matches", "match_id", count))

    return rewrite_table(spark, root, out, "saved_matches", upserted)


def nightly_matching_run(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, dest: str | None = None
) -> DataFrame:
    """Register all donor and recipient forms, then save every recipient's first compatible donor.

    Leaves the grown registries, both quarantines, the new saved matches and ``registry_counts``.
    """
    out = output_root(spark, dest)
    for kind in ("donor", "recipient"):
        _register(spark, root, kind, dest=out)
    reg = Registry(spark, root, {name: load_both(spark, root, out, name) for name in ("donors", "recipients")})
    write_version(insights.registry_counts(reg.table("donors"), reg.table("recipients")), out, "registry_counts")
    return _save_matches(spark, root, out, reg, as_of)


def merge_duplicate_registrations(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Keep one registration per person, under the smallest id, and repoint saved matches to it.

    Writes both registries, the replaced ids as ``merged_donors`` and ``merged_recipients``, and
    the saved matches, which are returned.
    """
    from graftline.plans.merging import repoint_matches, replaced_ids

    reg = Registry(spark, root)
    out = output_root(spark, dest)
    ids = {}
    for name, id_col, keyed in (("donors", "donor_id", reg.donors_k()), ("recipients", "recipient_id", reg.recipients_k())):
        ids[name] = write_version(replaced_ids(keyed, id_col), out, f"merged_{name}")
        rewrite_table(spark, root, out, name, lambda people: people.join(ids[name], id_col, "left_anti"))
    return rewrite_table(spark, root, out, "saved_matches", lambda saved: repoint_matches(saved, ids["donors"], ids["recipients"]))


def candidate_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (organ, city): donors, recipients, same-block pairs and compatible pairs, without listing pairs."""
    reg = Registry(spark, root)
    return insights.candidate_pair_counts(reg.recipients_k(), reg.donors_k(), reg.bridge())


def compatible_donor_count_per_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient: compatible donors and those of the identical blood group."""
    reg = Registry(spark, root)
    return insights.compatible_donor_count_per_recipient(reg.recipients_k(), reg.donors_k(), reg.bridge())


def recipients_without_donor(spark: SparkSession, root: str) -> DataFrame:
    """Recipients with no compatible donor and why, most urgent first."""
    reg = Registry(spark, root)
    return insights.recipients_without_donor(reg.recipients_k(), reg.donors_k(), reg.bridge())


def donor_reuse_saved(spark: SparkSession, root: str) -> DataFrame:
    """How many saved matches name each donor, and when it was last saved."""
    return insights.donor_reuse_saved(Registry(spark, root).table("saved_matches"))


def donor_first_choice_load(spark: SparkSession, root: str) -> DataFrame:
    """Per donor: recipients picking it under the saved-match rule and under the live rule."""
    reg = Registry(spark, root)
    return insights.donor_first_choice_load(reg.recipients_k(), reg.donors_k(), reg.bridge())


def live_vs_saved_best_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Recipients whose live best donor differs from the saved-match rule's pick."""
    reg = Registry(spark, root)
    return insights.live_vs_saved_best_disagreement(reg.recipients_k(), reg.donors_k(), reg.bridge())


def stale_saved_matches(spark: SparkSession, root: str) -> DataFrame:
    """Saved matches today's rule would not choose: missing, incompatible or superseded."""
    reg = Registry(spark, root)
    return insights.stale_saved_matches(reg.table("saved_matches"), reg.recipients_k(), reg.donors_k(), reg.bridge())


def saved_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Current saved matches whose stored score is out of date."""
    reg = Registry(spark, root)
    return insights.saved_score_drift(reg.table("saved_matches"), reg.recipients_k(), reg.donors_k(), reg.bridge())


def saved_matches_detail(spark: SparkSession, root: str) -> DataFrame:
    """Saved matches with both people's details and whether the pair is still compatible."""
    reg = Registry(spark, root)
    return insights.saved_matches_detail(
        reg.table("saved_matches"), reg.recipients_k(), reg.donors_k(), reg.bridge()
    )


def saved_matches_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Saved matches per calendar month of their last save, with the mean score."""
    return insights.saved_matches_by_month(Registry(spark, root).table("saved_matches"))


def city_organ_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup (city, organ): donors, recipients and recipients with a compatible donor."""
    reg = Registry(spark, root)
    return insights.city_organ_supply_demand(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups)


def blood_group_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per blood group: donors, recipients and donors who could give to it anywhere."""
    reg = Registry(spark, root)
    return insights.blood_group_supply_demand(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups)


def organ_waitlist_by_urgency(spark: SparkSession, root: str) -> DataFrame:
    """Per organ: recipients waiting, critical ones and the mean urgency."""
    reg = Registry(spark, root)
    return insights.organ_waitlist_by_urgency(reg.recipients_k(), reg.lookups)


def city_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per city: the share of recipients with at least one compatible donor."""
    reg = Registry(spark, root)
    return insights.city_match_rate(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups)


def waitlist_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every recipient's waiting-list position, overall and within its organ and city."""
    return insights.waitlist_positions(Registry(spark, root).recipients_k())


def most_urgent_recipients(spark: SparkSession, root: str, limit: int = 80) -> DataFrame:
    """The live view's shortlist: the most urgent recipients, newest first among equals."""
    return insights.most_urgent_recipients(Registry(spark, root).recipients_k(), limit)


def registry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Donor and recipient row counts in one row."""
    reg = Registry(spark, root)
    return insights.registry_counts(reg.table("donors"), reg.table("recipients"))


def approx_compatible_donor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per organ: approximate median, 90th and 99th percentile of compatible donors per recipient."""
    reg = Registry(spark, root)
    return insights.approx_compatible_donor_quantiles(reg.recipients_k(), reg.donors_k(), reg.bridge())


def approx_distinct_names_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city: rows and an estimate of distinct person names across both registries."""
    reg = Registry(spark, root)
    return insights.approx_distinct_names_by_city(reg.recipients_k(), reg.donors_k())


def duplicate_donor_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Donors registered more than once with the same personal and matching details."""
    dups = insights.duplicate_registrations(Registry(spark, root).donors_k(), "donor_id", "organ")
    return dups.select(
        F.col("first_id").alias("first_donor_id"), F.col("ids").alias("donor_ids"), "copies"
    )


def duplicate_recipient_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Recipients registered more than once with the same personal and matching details."""
    dups = insights.duplicate_registrations(
        Registry(spark, root).recipients_k(),
        "recipient_id",
        "organ_needed",
        {"max_urgency": F.max("urgency_level")},
    )
    return dups.select(
        F.col("first_id").alias("first_recipient_id"),
        F.col("ids").alias("recipient_ids"),
        "copies",
        "max_urgency",
    )


def audit_donors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Every declared-constraint violation in the donor registry, written to a quality report."""
    reg = Registry(spark, root)
    report = audit.audit_donors(reg.table("donors"), reg.lookups)
    return write_version(report, output_root(spark, dest), "quality_donors")


def audit_recipients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Every declared-constraint violation in the recipient registry, written to a quality report."""
    reg = Registry(spark, root)
    report = audit.audit_recipients(reg.table("recipients"), reg.lookups)
    return write_version(report, output_root(spark, dest), "quality_recipients")


def audit_saved_matches(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate ids and pairs, nulls and dangling references in saved matches."""
    reg = Registry(spark, root)
    return audit.audit_saved_matches(reg.table("saved_matches"), reg.table("donors"), reg.table("recipients"))


def audit_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate lookup values and compatibility pairs naming unknown groups."""
    return audit.audit_lookups(Registry(spark, root).lookups)


def non_canonical_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Stored key spellings that differ from the lookups', with their canonical value."""
    reg = Registry(spark, root)
    return audit.non_canonical_spellings(reg.table("donors"), reg.table("recipients"), reg.lookups)


def _canonicalize(spark: SparkSession, root: str, kind: str, dest: str, lookups: Lookups | None = None) -> DataFrame:
    lookups = lookups or Registry(spark, root).lookups
    keyed = {"donor": keyed_donors, "recipient": keyed_recipients}[kind]
    return rewrite_table(spark, root, dest, f"{kind}s", lambda people: keyed(people, lookups).select(*people.columns))


def canonicalize_donors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The donor registry with keys in the lookups' spelling, written as a new table version."""
    return _canonicalize(spark, root, "donor", output_root(spark, dest))


def canonicalize_recipients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The recipient registry with keys in the lookups' spelling, written as a new table version."""
    return _canonicalize(spark, root, "recipient", output_root(spark, dest))


def _register(
    spark: SparkSession, root: str, kind: str, profile: str = "schema", dest: str | None = None, write: bool = True, only: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Register the forms of one kind, or those that ``only`` picks; return the accepted and the rejected ones."""
    from graftline.plans.registration import KINDS, register

    form = KINDS[kind]
    reg = Registry(spark, root)
    out = output_root(spark, dest)
    existing = load_both(spark, root, out, f"{kind}s")
    forms = reg.table(f"{kind}_intake")
    forms = forms if only is None else forms.where(only)
    if not write:
        return register(forms, existing, form, reg.lookups, profile)
    reserve = lambda count: reserve_ids(existing, out, f"{kind}s", form.id_col, count)
    accepted, rejected = register(forms, existing, form, reg.lookups, profile, reserve)
    # Appending is the last step, so a failure leaves nobody registered.
    append_rows(rejected, out, f"{kind}_quarantine")
    return append_rows(accepted, out, f"{kind}s"), rejected


def register_donors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Clean, validate and register raw donor forms; accepted rows are appended, the rest quarantined."""
    return _register(spark, root, "donor", dest=dest)[0]


def register_recipients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Clean, validate and register raw recipient forms; accepted rows are appended, the rest quarantined."""
    return _register(spark, root, "recipient", dest=dest)[0]


def register_donors_form_profile(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Donor registration under the registration form's stricter age bounds (18 to 100)."""
    return _register(spark, root, "donor", "form", dest=dest)[0]


def register_recipients_form_profile(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Recipient registration under the registration form's bounds (age 1 to 100, urgency 1 to 5)."""
    return _register(spark, root, "recipient", "form", dest=dest)[0]


def _validated(spark: SparkSession, root: str, kind: str) -> DataFrame:
    from graftline.plans.registration import KINDS, validate_forms

    reg = Registry(spark, root)
    return validate_forms(reg.table(f"{kind}_intake"), KINDS[kind], reg.lookups)


def register_backlog_while_streaming(
    spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC), dest: str | None = None
) -> DataFrame:
    """Register older forms in bulk while newer ones stream in and both registries are rewritten.

    All of it works on the registries of ``dest`` at the same time. Forms submitted from ``since`` on
    are streamed, in two runs that share a checkpoint. Returns every newly registered person.
    """
    from graftline.plans.registration import KINDS
    from graftline.streaming.intake import registration_stream

    out = output_root(spark, dest)
    newer = F.col("submitted_at") >= F.lit(since)
    for kind, form in KINDS.items():
        record_largest_id(load_both(spark, root, out, f"{kind}s"), out, f"{kind}s", form.id_col)

    def bulk(kind: str) -> None:
        _register(spark, root, kind, dest=out, only=~newer)

    def stream(kind: str) -> None:
        for _ in range(2):
            _run_stream(lambda: registration_stream(spark, f"{root}/{kind}_intake.parquet", root, out, kind, only=newer))

    def rewrite(kind: str) -> None:
        _canonicalize(spark, root, kind, out)
        if root != out:
            # Once more, with the people registered since.
            _canonicalize(spark, out, kind, out, Registry(spark, root).lookups)

    with ThreadPoolExecutor(6) as pool:
        for done in [pool.submit(job, kind) for kind in ("donor", "recipient") for job in (rewrite, bulk, stream)]:
            done.result()
    return _newly_registered(spark, root, out, F.when(newer, "stream").otherwise("backlog"))


def _newly_registered(spark: SparkSession, root: str, out: str, source: Column) -> DataFrame:
    """People of both registries of ``out`` that came from a form, as stored now."""
    from graftline.plans.registration import KINDS

    found = []
    for kind, form in KINDS.items():
        forms = load_table(spark, root, f"{kind}_intake").select("arrival_seq", source.alias("source")).distinct()
        ids = appended_rows(spark, out, f"{kind}s").select("arrival_seq", form.id_col).join(forms, "arrival_seq")
        only = lambda column, of, type: F.col(column) if kind == of else F.lit(None).cast(type).alias(column)
        found.append(load_table(spark, out, f"{kind}s").join(ids, form.id_col).select(
            F.lit(kind).alias("kind"), "arrival_seq", "source", F.col(form.id_col).alias("person_id"), "name", "age", "blood_group",
            F.col(form.registry_organ).alias("organ"), "city", only("contact", "donor", "string"), only("urgency_level", "recipient", "int"),
        ))
    return found[0].unionByName(found[1])


def donor_registration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The donor quarantine: every rejected submission with all its reason codes."""
    from graftline.plans.registration import rejected_rows

    return rejected_rows(_validated(spark, root, "donor"))


def recipient_registration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The recipient quarantine: every rejected submission with all its reason codes."""
    from graftline.plans.registration import rejected_rows

    return rejected_rows(_validated(spark, root, "recipient"))


def registration_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected submissions per form kind and reason code."""
    from graftline.plans.registration import rejection_summary

    return rejection_summary({k: _validated(spark, root, k) for k in ("donor", "recipient")})


def recover_rejected_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Forms rejected only for a misspelt organ or city, with the values that were meant."""
    from graftline.plans.registration import KINDS, recovered_forms

    lookups = Registry(spark, root).lookups
    donors, recipients = (
        recovered_forms(_validated(spark, root, kind), form, lookups).select(F.lit(kind).alias("kind"), "arrival_seq", "organ", "city")
        for kind, form in KINDS.items()
    )
    return donors.unionByName(recipients)


def late_intake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that landed after later-submitted ones, with the lateness in seconds."""
    from graftline.plans.intake import late_rows

    reg = Registry(spark, root)
    return late_rows(reg.table("donor_intake"), "donor").unionByName(
        late_rows(reg.table("recipient_intake"), "recipient")
    )


def _accepted(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Accepted forms of one kind, validated once and written, as they are read several times."""
    from graftline.plans.registration import KINDS, accepted_rows

    return materialize(accepted_rows(_validated(spark, root, kind), KINDS[kind]))


def registration_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted forms that repeat an earlier accepted form in every field."""
    from graftline.plans.intake import resubmissions

    donors, recipients = (resubmissions(_accepted(spark, root, kind), kind) for kind in ("donor", "recipient"))
    return donors.unionByName(recipients)


def wait_for_next_donor(spark: SparkSession, root: str) -> DataFrame:
    """How long each accepted recipient form waits until a compatible donor form is submitted."""
    from graftline.plans.intake import next_donors

    return next_donors(_accepted(spark, root, "recipient"), _accepted(spark, root, "donor"), Registry(spark, root).lookups)


def intake_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per form field: missing, blank, padded and unknown values."""
    from graftline.plans.intake import field_profile

    reg = Registry(spark, root)
    return field_profile(reg.table("donor_intake"), "donor", reg.lookups).unionByName(
        field_profile(reg.table("recipient_intake"), "recipient", reg.lookups)
    )


def seed_donor_registry(spark: SparkSession, root: str, n: int = 3000) -> DataFrame:
    """A deterministic synthetic donor registry of ``n`` rows over the registry's city lookup."""
    from graftline.sources.seed import generate_donors

    return generate_donors(spark, n, Registry(spark, root).table("cities"))


def seed_recipient_registry(spark: SparkSession, root: str, n: int = 3000) -> DataFrame:
    """A deterministic synthetic recipient registry of ``n`` rows over the registry's city lookup."""
    from graftline.sources.seed import generate_recipients

    return generate_recipients(spark, n, Registry(spark, root).table("cities"))


def load_reference_lookups(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Add the default groups, organs and compatibility pairs that are missing; write each lookup."""
    from graftline.plans.setup import load_reference_lookups as load_defaults

    reg = Registry(spark, root)
    tables = load_defaults(spark, reg.table("blood_groups"), reg.table("organ_types"), reg.table("blood_compatibility"))
    out = output_root(spark, dest)
    written = {name: write_version(df, out, name) for name, df in tables.items()}
    return written["blood_compatibility"]


def seed_database_run(
    spark: SparkSession, root: str, n: int = 3000, as_of: dt.datetime = DEFAULT_AS_OF, dest: str | None = None
) -> DataFrame:
    """The whole batch script on empty tables: lookups, seed registries, listings, saved matches, counts.

    Only the city lookup is read from ``root``; everything else starts empty and
    is written under ``dest``. Returns the saved matches table.
    """
    from graftline.operators.upsert import upsert_matches
    from graftline.plans.setup import load_reference_lookups as load_defaults
    from graftline.schemas import SCHEMAS
    from graftline.sources.seed import generate_donors, generate_recipients

    out = output_root(spark, dest)
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    cities = write_version(Registry(spark, root).table("cities"), out, "cities")
    tables = load_defaults(spark, empty["blood_groups"], empty["organ_types"], empty["blood_compatibility"])
    tables = {name: write_version(df, out, name) for name, df in tables.items()}
    donors = write_version(generate_donors(spark, n, cities), out, "donors")
    recipients = write_version(generate_recipients(spark, n, cities), out, "recipients")
    lookups = Lookups(tables["blood_groups"], tables["organ_types"], cities, tables["blood_compatibility"])
    d_k, r_k, bridge = keyed_donors(donors, lookups), keyed_recipients(recipients, lookups), lookups.bridge()
    write_version(matching.basic_matches(r_k, d_k, bridge), out, "basic_matches")
    write_version(matching.scored_matches(r_k, d_k, bridge), out, "scored_matches")
    incoming = matching.first_compatible_donor(r_k, d_k, bridge)
    saved = write_version(upsert_matches(empty["saved_matches"], incoming, as_of), out, "saved_matches")
    write_version(insights.registry_counts(donors, recipients), out, "registry_counts")
    return saved


def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_register_donors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Donor registration run as a stream over the whole intake; returns every accepted row written."""
    from graftline.streaming.intake import registration_stream

    out = output_root(spark, dest)
    _run_stream(lambda: registration_stream(spark, f"{root}/donor_intake.parquet", root, out, "donor"))
    return appended_rows(spark, out, "donors")


def stream_register_recipients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Recipient registration run as a stream over the whole intake; returns every accepted row written."""
    from graftline.streaming.intake import registration_stream

    out = output_root(spark, dest)
    _run_stream(lambda: registration_stream(spark, f"{root}/recipient_intake.parquet", root, out, "recipient"))
    return appended_rows(spark, out, "recipients")


def stream_live_matches_new_recipients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """As recipient forms stream in, each accepted one's three best current donors."""
    from graftline.streaming.intake import all_batches, live_matches_stream

    out = output_root(spark, dest)
    _run_stream(lambda: live_matches_stream(spark, f"{root}/recipient_intake.parquet", root, out))
    return all_batches(spark, f"{out}/new_recipient_matches")


def stream_recipients_for_new_donors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """As donor forms stream in, the three recipients to offer each accepted one's organ to first."""
    from graftline.streaming.intake import all_batches, new_donor_offers_stream

    out = output_root(spark, dest)
    _run_stream(lambda: new_donor_offers_stream(spark, f"{root}/donor_intake.parquet", root, out))
    return all_batches(spark, f"{out}/new_donor_recipients")


def stream_best_donors_both_sides(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """As donor and recipient forms stream in, every accepted recipient's three best donors so far."""
    from graftline.streaming.intake import best_donors_stream, current_best_donors

    out = output_root(spark, dest)
    _run_stream(lambda: best_donors_stream(spark, f"{root}/recipient_intake.parquet", f"{root}/donor_intake.parquet", root, out))
    return current_best_donors(spark, root, out)


def stream_save_best_matches(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """As recipient forms stream in, register them and save each one's first compatible donor."""
    from graftline.streaming.intake import all_batches, save_best_matches_stream

    out = output_root(spark, dest)
    _run_stream(lambda: save_best_matches_stream(spark, f"{root}/recipient_intake.parquet", root, out))
    return all_batches(spark, f"{out}/new_recipient_first_donor")


def stream_intake_hourly_counts(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Submissions and acceptances per hour of submission, counted continuously over both intakes."""
    from graftline.streaming.intake import hourly_intake_counts, latest_batch

    out = output_root(spark, dest)
    _run_stream(
        lambda: hourly_intake_counts(
            spark, f"{root}/donor_intake.parquet", f"{root}/recipient_intake.parquet", root, out
        )
    )
    return latest_batch(spark, f"{out}/hourly_intake_counts").select(
        "kind", "window_start", "submissions", "accepted"
    )


def exclusive_greedy_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each donor to at most one recipient, recipients served in priority order taking their best free donor."""
    from graftline.plans.allocation import greedy_allocation

    reg = Registry(spark, root)
    return greedy_allocation(reg.recipients_k(), reg.donors_k(), reg.bridge()).select(
        "recipient_id", "donor_id", "match_score"
    )


def max_served_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Per (organ, city): the most recipients that can each get a different compatible donor, and the greedy count."""
    from graftline.plans.allocation import max_served_recipients as solve

    reg = Registry(spark, root)
    return solve(reg.recipients_k(), reg.donors_k(), reg.bridge())


def priority_maximum_allocation(spark: SparkSession, root: str) -> DataFrame:
    """A donor of their own for as many recipients as possible, the most urgent first."""
    from graftline.plans.allocation import priority_allocation

    reg = Registry(spark, root)
    return priority_allocation(reg.recipients_k(), reg.donors_k(), reg.bridge())


def greedy_vs_max_gap_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per blood group: recipients that the greedy allocation leaves out but a maximum matching serves."""
    from graftline.plans.allocation import served_by_group

    reg = Registry(spark, root)
    return served_by_group(reg.recipients_k(), reg.donors_k(), reg.bridge(), reg.lookups).select(
        "blood_group", "recipients", "greedy_served", "max_served", "lost", "gained"
    )


def live_matches_json(
    spark: SparkSession, root: str, city: str = "", organ: str = "", recipient_blood: str = "", sort_by: str = "urgency"
) -> DataFrame:
    """The live view as one JSON result document: status, count, echoed filters and rows in order."""
    from graftline.operators.report import matches_to_json

    asked = {"city": city, "organ": organ, "recipient_blood": recipient_blood, "sort_by": sort_by}
    return matches_to_json(live_matches(spark, root, **asked), **asked)


def registry_matching_workload(spark: SparkSession, root: str) -> DataFrame:
    """One row sizing the matching work: donors, recipients, compatible pairs, recipients with a donor."""
    reg = Registry(spark, root)
    return insights.matching_workload(reg.recipients_k(), reg.donors_k(), reg.bridge())
