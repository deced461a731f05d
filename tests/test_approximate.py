"""The approximate reports stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from graftline import jobs
from graftline.functions.text import name_key


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reg = jobs.Registry(spark, root)
    counts = jobs.compatible_donor_count_per_recipient(spark, root).join(
        reg.recipients_k().select("recipient_id", "organ_needed"), "recipient_id"
    )
    exact = {}
    for r in counts.groupBy("organ_needed").agg(F.sort_array(F.collect_list("compatible_donors")).alias("xs")).collect():
        exact[r.organ_needed] = list(r.xs)
    for row in jobs.approx_compatible_donor_quantiles(spark, root).collect():
        xs = exact[row.organ]
        n = len(xs)
        assert row.recipients == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in xs
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row.organ, q, v)


def test_distinct_names_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reg = jobs.Registry(spark, root)
    people = reg.donors_k().select("name", "city").unionByName(reg.recipients_k().select("name", "city"))
    exact = {
        r.city: (r.rows, r.names)
        for r in people.groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(name_key("name")).alias("names"))
        .collect()
    }
    rows = jobs.approx_distinct_names_by_city(spark, root).collect()
    assert {r.city for r in rows} == set(exact)
    for r in rows:
        n_rows, n_names = exact[r.city]
        assert r.rows == n_rows
        assert abs(r.estimated_distinct_names - n_names) <= 0.05 * n_names
