"""Structured Streaming intake: registration, live matches and saved matches per micro-batch.

Raw forms are read as a file stream with their declared all-text schema. Each
micro-batch is handled by ``foreachBatch`` with the batch code of
``graftline.plans``. New people and matches are appended to the registry's own
tables under a label made of the stream's id and the batch's number, which is
appended only once, so a replay after a failure or a restart from the checkpoint
neither loses nor repeats rows. Ids are taken from the table's record of them, so no
batch looks through the registry for the largest one. Redelivered copies are dropped by the stream's own deduplication state.
Reports go to ``<dest>/<table>/batch_id=<n>``, replaced if the batch is replayed.

``hourly_intake_counts`` is a stateful streaming aggregation instead: counts per
(kind, hour) kept in the state store with no watermark, so a submission counts
in its own hour however late it lands.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, base_score, live_score
from graftline.functions.timeutil import utc_hour
from graftline.operators.joins import broadcast_if_small
from graftline.operators.lookups import Lookups, keyed_donors, keyed_recipients
from graftline.operators.pairs import CLASS
from graftline.operators.ranking import class_first_donor, class_top_donors, class_top_recipients
from graftline.operators.upsert import append_with_ids
from graftline.plans.matching import attach_to_recipients
from graftline.plans.registration import KINDS, FormKind, accepted_rows, rejected_rows, validate_forms
from graftline.schemas import SCHEMAS
from graftline.session import materialize, scratch_tables
from graftline.sources.ids import reserve_ids
from graftline.sources.tables import _fs, append_rows, appended, appended_rows, load_both, load_table


def read_intake_stream(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw forms at ``path`` (a folder of Parquet files, or one file) as a stream."""
    schema = SCHEMAS[f"{kind}_intake"]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _label(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a batch that no other stream has; it survives restarts from the checkpoint."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}-{batch_id}"


def _deduplicated(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies across micro-batches with the stream's own state.

    No watermark: a copy may land any time later, and the seen keys live in the
    checkpointed state store, so a restart still recognises them.
    """
    return stream.dropDuplicates(["arrival_seq"])


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def registration_stream(
    spark: SparkSession,
    intake: str,
    root: str,
    dest: str,
    kind: str,
    profile: str = "schema",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    only: Column | None = None,
) -> StreamingQuery:
    """Register forms continuously: accepted rows join the table ``<kind>s`` of ``dest``, rejects ``<kind>_quarantine``.

    ``only`` picks the forms to read, by default all.
    """
    form: FormKind = KINDS[kind]
    lookups = Lookups.load(spark, root)
    checkpoint = f"{dest}/_checkpoints/register_{kind}s"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _register(spark, batch, form, lookups, root, dest, _label(spark, checkpoint, batch_id), profile)

    forms = read_intake_stream(spark, intake, kind, max_files_per_trigger)
    stream = _deduplicated(forms if only is None else forms.where(only))
    return _start(stream, handle, checkpoint, available_now)


def _register(
    spark: SparkSession, batch: DataFrame, form: FormKind, lookups: Lookups, root: str, dest: str,
    label: str, profile: str = "schema",
) -> DataFrame:
    """Quarantine a batch's rejects, then register its accepted forms and return them with their ids.

    The batch comes from a stream that has dropped redelivered copies.
    """
    validated = materialize(validate_forms(batch, form, lookups, profile, distinct=True))
    append_rows(rejected_rows(validated), dest, f"{form.kind}_quarantine", label)
    name = f"{form.kind}s"
    registry = load_both(spark, root, dest, name)
    # A replayed batch finds its people registered and takes no new ids.
    reserve = lambda count: 0 if appended(spark, dest, name, label) else reserve_ids(registry, dest, name, form.id_col, count)
    accepted = append_with_ids(accepted_rows(validated, form), registry, form.id_col, [F.col("arrival_seq")], reserve)
    cols = ["arrival_seq", form.id_col, "name", "age", "blood_group", form.registry_organ, "city", form.extra_field]
    return append_rows(accepted.select(*cols), dest, name, label)


def live_matches_stream(
    spark: SparkSession,
    intake: str,
    root: str,
    dest: str,
    weights: Weights = DEFAULT_WEIGHTS,
    top_k: int = 3,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """For each newly accepted recipient form, its ``top_k`` best donors, to ``<dest>/new_recipient_matches``.

    Every batch ranks the donors registered by then, once per class, and joins its
    new recipients to that small table.
    """
    form = KINDS["recipient"]
    lookups = Lookups.load(spark, root)
    out_folder = f"{dest}/new_recipient_matches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        donors_k = keyed_donors(load_both(spark, root, dest, "donors"), lookups)
        top = class_top_donors(donors_k, lookups.bridge(), top_k, weights.exact_group)
        accepted = accepted_rows(validate_forms(batch, form, lookups), form).withColumnRenamed("arrival_seq", "recipient_id")
        rows = attach_to_recipients(keyed_recipients(accepted, lookups), top).select(
            F.col("recipient_id").alias("arrival_seq"),
            "donor_id",
            live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
            (F.col("rank") == 1).cast("int").alias("is_best_match"),
        )
        _write_batch(rows, out_folder, batch_id)

    stream = _deduplicated(read_intake_stream(spark, intake, "recipient", max_files_per_trigger))
    return _start(stream, handle, f"{dest}/_checkpoints/new_recipient_matches", available_now)


def new_donor_offers_stream(
    spark: SparkSession,
    intake: str,
    root: str,
    dest: str,
    weights: Weights = DEFAULT_WEIGHTS,
    top_k: int = 3,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """For each newly accepted donor form, the ``top_k`` recipients to offer the organ to first.

    Rows go to ``<dest>/new_donor_recipients``. Recipients are never used up, so one may be
    offered several organs.
    """
    form = KINDS["donor"]
    lookups = Lookups.load(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        recipients_k = keyed_recipients(load_both(spark, root, dest, "recipients"), lookups)
        top = broadcast_if_small(class_top_recipients(recipients_k, lookups.bridge(), top_k, weights))
        accepted = keyed_donors(accepted_rows(validate_forms(batch, form, lookups), form), lookups)
        rows = accepted.join(top, [*CLASS, "bg_k"]).select("arrival_seq", "recipient_id", "match_score", F.col("rank").alias("offer_rank"))
        _write_batch(rows, f"{dest}/new_donor_recipients", batch_id)

    stream = _deduplicated(read_intake_stream(spark, intake, "donor", max_files_per_trigger))
    return _start(stream, handle, f"{dest}/_checkpoints/new_donor_recipients", available_now)


# Added to the arrival_seq of a new donor to make an id after all stored ones.
NEW_DONOR = 1 << 62


def best_donors_stream(
    spark: SparkSession,
    recipient_intake: str,
    donor_intake: str,
    root: str,
    dest: str,
    top_k: int = 3,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the best donors of newly accepted recipients current while both kinds of forms stream in.

    Recipients of one organ, city and blood group share their donors. So each batch only brings
    ``<dest>/lowest_donors`` up to date: the first ``top_k`` donors of each donor group, stored ones
    before new ones. Its size depends on the lookups, not on the registry. A donor that arrives late
    thereby reaches every recipient who came before; ``current_best_donors`` puts both together.
    """
    lookups = Lookups.load(spark, root)
    checkpoint = f"{dest}/_checkpoints/best_donors"
    state = f"{dest}/lowest_donors"
    fields = ["donor_id", "name", "blood_group", *CLASS, "bg_k"]
    intakes = {"recipient": recipient_intake, "donor": donor_intake}
    forms = [read_intake_stream(spark, path, kind, max_files_per_trigger).withColumn("kind", F.lit(kind)) for kind, path in intakes.items()]
    stream = forms[0].unionByName(forms[1], allowMissingColumns=True).dropDuplicates(["kind", "arrival_seq"])

    def accepted(batch: DataFrame, kind: str) -> DataFrame:
        return accepted_rows(validate_forms(batch.where(F.col("kind") == kind), KINDS[kind], lookups), KINDS[kind])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        append_rows(accepted(batch, "recipient"), dest, "streamed_recipients", _label(spark, checkpoint, batch_id))
        earlier = [n for n in batch_numbers(spark, state) if n < batch_id]
        if earlier:
            known = spark.read.parquet(f"{state}/batch_id={max(earlier)}")
        else:
            known = keyed_donors(load_table(spark, root, "donors"), lookups).select(*fields)
        new = accepted(batch, "donor").withColumn("donor_id", F.col("arrival_seq") + F.lit(NEW_DONOR))
        first = F.row_number().over(Window.partitionBy(*CLASS, "bg_k").orderBy("donor_id"))
        donors = known.unionByName(keyed_donors(new, lookups).select(*fields))
        _write_batch(donors.withColumn("place", first).where(F.col("place") <= top_k).drop("place"), state, batch_id)

    return _start(stream, handle, checkpoint, available_now)


def current_best_donors(spark: SparkSession, root: str, dest: str, weights: Weights = DEFAULT_WEIGHTS, top_k: int = 3) -> DataFrame:
    """What ``best_donors_stream`` has found so far: the best donors of every recipient form, by ``place``."""
    lookups = Lookups.load(spark, root)
    donors = spark.read.parquet(f"{dest}/lowest_donors/batch_id={max(batch_numbers(spark, f'{dest}/lowest_donors'))}")
    top = class_top_donors(donors, lookups.bridge(), top_k, weights.exact_group)
    recipients = keyed_recipients(appended_rows(spark, dest, "streamed_recipients"), lookups)
    new = F.col("donor_id") >= NEW_DONOR
    return attach_to_recipients(recipients, top).select(
        "arrival_seq",
        F.col("rank").alias("place"),
        F.when(~new, F.col("donor_id")).alias("donor_id"),
        F.when(new, F.col("donor_id") - F.lit(NEW_DONOR)).alias("donor_arrival_seq"),
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
    )


def save_best_matches_stream(
    spark: SparkSession,
    intake: str,
    root: str,
    dest: str,
    weights: Weights = DEFAULT_WEIGHTS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Register recipients, then save each new recipient's first compatible donor.

    New recipients get new ids, so their pairs are always new keys of the saved
    matches: the upsert appends them to ``saved_matches`` of ``dest`` with the next
    match ids and the batch's processing time, and never touches existing rows. The
    pick per form goes to ``<dest>/new_recipient_first_donor``.
    """
    form = KINDS["recipient"]
    lookups = Lookups.load(spark, root)
    checkpoint = f"{dest}/_checkpoints/save_best_matches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = _label(spark, checkpoint, batch_id)
        registered = _register(spark, batch, form, lookups, root, dest, label)
        donors_k = keyed_donors(load_both(spark, root, dest, "donors"), lookups)
        first = class_first_donor(donors_k, lookups.bridge())
        picks = attach_to_recipients(keyed_recipients(registered, lookups), first).select(
            "arrival_seq", "recipient_id", "donor_id", base_score(F.col("urgency_level"), weights).alias("score")
        )
        now = F.date_trunc("second", F.current_timestamp()).alias("matched_at")
        saved = load_both(spark, root, dest, "saved_matches")
        inserted = append_with_ids(
            picks.select("donor_id", "recipient_id", "score", now),
            saved,
            "match_id",
            [F.col("recipient_id"), F.col("donor_id")],
            lambda count: 0 if appended(spark, dest, "saved_matches", label) else reserve_ids(saved, dest, "saved_matches", "match_id", count),
        )
        _write_batch(picks.select("arrival_seq", "donor_id", "score"), f"{dest}/new_recipient_first_donor", batch_id)
        append_rows(inserted.select("match_id", "donor_id", "recipient_id", "score", "matched_at"), dest, "saved_matches", label)

    stream = _deduplicated(read_intake_stream(spark, intake, "recipient", max_files_per_trigger))
    return _start(stream, handle, checkpoint, available_now)


def hourly_intake_counts(
    spark: SparkSession,
    donor_intake: str,
    recipient_intake: str,
    root: str,
    dest: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Submissions and acceptances per (kind, submission hour), kept current as late forms arrive.

    A stateful aggregation in complete mode: the state holds one row per
    (kind, hour) and the seen ``arrival_seq`` keys, with no watermark so late
    rows are never dropped. Each trigger writes the whole (small) count table to
    ``<dest>/hourly_intake_counts/batch_id=<n>``.
    """
    lookups = Lookups.load(spark, root)
    parts = []
    for kind, path in (("donor", donor_intake), ("recipient", recipient_intake)):
        stream = read_intake_stream(spark, path, kind, max_files_per_trigger)
        v = validate_forms(stream, KINDS[kind], lookups)
        parts.append(
            v.select(
                F.lit(kind).alias("kind"),
                "arrival_seq",
                utc_hour(F.col("submitted_at")).alias("window_start"),
                (F.size("reasons") == 0).cast("int").alias("accepted"),
            )
        )
    counts = (
        parts[0]
        .unionByName(parts[1])
        .groupBy("kind", "window_start")
        .agg(F.count(F.lit(1)).alias("submissions"), F.sum("accepted").cast("bigint").alias("accepted"))
    )
    folder = f"{dest}/hourly_intake_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, folder, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{dest}/_checkpoints/hourly_intake_counts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches written to ``folder``."""
    fs, p = _fs(spark, f"{folder}/batch_id=*/_SUCCESS")
    return [int(status.getPath().getParent().getName().split("=")[1]) for status in fs.globStatus(p) or []]


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest batch folder under ``folder``."""
    df = spark.read.parquet(folder)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(F.broadcast(last), "batch_id").drop("batch_id")


def all_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch_id")
