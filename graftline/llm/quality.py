"""Quality rules for documents, with verdicts on the hosts they come from.

A document fails on its own when it is too short or repeats itself. Failures are then counted per
host. A host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
them, so a handful of documents cannot condemn a host, and documents of hosts that mostly fail are
rejected as well. Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.session import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_HOST_RATE = 0.5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def _repeated_windows(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``hashes``."""

    def covered(ordered: Column) -> Column:
        def twin(row: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["h"] == row["h"], F.lit(False))
            return same(i - 1) | same(i + 1)

        places = F.array_sort(F.transform(F.filter(ordered, twin), lambda row: row["i"]))
        return _bind(
            places,
            lambda at: F.aggregate(
                F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_bind(ordered, covered))


def _word_counts(text: Column) -> Column:
    def counts(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
            F.array().cast("array<int>")
        )
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), _bind(hashes, _repeated_windows).alias("n_repeat_words")
        )

    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    return _bind(words, counts)


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over each whole text (null: as empty) and ``base_failed``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words inside windows of 8 words that occur
    twice or more. Columns of ``docs`` with these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("__words", _word_counts(content)).withColumns(
        {
            "word_chars": F.length(_without(content, SPACE)).cast("long"),
            "n_symbols": (F.length(content) - F.length(_without(content, SYMBOLS))).cast("long"),
            "n_dup_lines": _duplicate_lines(content),
        }
    )
    counted = counted.withColumns({"n_words": F.col("__words.n_words"), "n_repeat_words": F.col("__words.n_repeat_words")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.drop("__words").withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Return one row per host: documents, failures, shrunk failure rate and ``host_kept``.

    The prior's mean and strength are fitted by the moments of the hosts' rates. Hosts that differ
    no more than chance explains get a strong prior; with under two hosts, it is uniform.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("docs"), F.count_if("base_failed").alias("failed")
    )
    rate = F.col("failed") / F.col("docs")
    moments = hosts.agg(
        (F.sum("failed") / F.sum("docs")).alias("mean"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("docs")).alias("noise"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - chance * F.col("noise"), chance / 1000)
    strength = F.greatest(chance / between - 1, F.lit(1.0))
    fitted = F.col("spread").isNotNull() & (chance > 0)
    prior = moments.select(
        F.when(fitted, F.col("mean") * strength).otherwise(1.0).alias("a"),
        F.when(fitted, (1 - F.col("mean")) * strength).otherwise(1.0).alias("b"),
    )
    shrunk = (F.col("failed") + F.col("a")) / (F.col("docs") + F.col("a") + F.col("b"))
    return (
        hosts.crossJoin(F.broadcast(prior))
        .withColumn("failure_rate", shrunk)
        .select(host, "docs", "failed", "failure_rate", (F.col("failure_rate") <= max_rate).alias("host_kept"))
    )


def judge(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add ``kept``: false for failed documents and for those of hosts that mostly fail.

    ``measured`` is computed twice, unless it is a written table. Documents without a host stand
    alone. The verdicts are written first, so the join is planned by their true size.
    """
    hosts = materialize(host_verdicts(measured, host, max_rate).select(F.col(host).alias("__host"), "host_kept"))
    joined = measured.join(hosts, F.col(host) == F.col("__host"), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).drop("__host", "host_kept")


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of every document, without its text."""
    narrow = with_measures(docs.select(key, host, text), text).drop(text)
    return judge(materialize(narrow), host)


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns.

    Texts are measured once for the hosts and again for the verdicts, which costs less than to
    write or shuffle them.
    """
    rows = docs.select(F.struct(*docs.columns).alias("__doc"), F.col(text).alias("__text"), F.col(host).alias("__from"))
    return judge(with_measures(rows, "__text"), "__from").where("kept").select("__doc.*")
