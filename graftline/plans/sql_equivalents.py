"""Plain-SQL statements of what the matching, insight and audit jobs return.

Each constant is one complete DuckDB statement over the registry tables, which
are registered as views under their table names. They are written the obvious
way (every pair listed, then windows), independently of the per-class rewrites
the Spark jobs use, and the tests compare every job with its statement.

A key "ignoring case and accents" is ``lower(strip_accents(trim(value)))``.
"""

from __future__ import annotations

# Keyed registries: canonical spelling plus fold keys, and every compatible pair.
KEYED_REGISTRIES = """
WITH
bg AS (SELECT lower(strip_accents(trim(blood_group))) AS k, min(blood_group) AS v
       FROM blood_groups WHERE blood_group IS NOT NULL GROUP BY 1),
org AS (SELECT lower(strip_accents(trim(organ))) AS k, min(organ) AS v
        FROM organ_types WHERE organ IS NOT NULL GROUP BY 1),
cty AS (SELECT lower(strip_accents(trim(city))) AS k, min(city) AS v
        FROM cities WHERE city IS NOT NULL GROUP BY 1),
br AS (SELECT DISTINCT lower(strip_accents(trim(donor_blood_group))) AS gk,
              lower(strip_accents(trim(recipient_blood_group))) AS tk
       FROM blood_compatibility
       WHERE donor_blood_group IS NOT NULL AND recipient_blood_group IS NOT NULL),
dk AS (SELECT d.donor_id, d.name, d.age, d.contact,
              coalesce(bg.v, d.blood_group) AS blood_group,
              coalesce(org.v, d.organ) AS organ,
              coalesce(cty.v, d.city) AS city,
              lower(strip_accents(trim(d.blood_group))) AS bg_k,
              lower(strip_accents(trim(d.organ))) AS organ_k,
              lower(strip_accents(trim(d.city))) AS city_k
       FROM donors d
       LEFT JOIN bg ON bg.k = lower(strip_accents(trim(d.blood_group)))
       LEFT JOIN org ON org.k = lower(strip_accents(trim(d.organ)))
       LEFT JOIN cty ON cty.k = lower(strip_accents(trim(d.city)))),
rk AS (SELECT r.recipient_id, r.name, r.age, r.urgency_level,
              coalesce(bg.v, r.blood_group) AS blood_group,
              coalesce(org.v, r.organ_needed) AS organ_needed,
              coalesce(cty.v, r.city) AS city,
              lower(strip_accents(trim(r.blood_group))) AS bg_k,
              lower(strip_accents(trim(r.organ_needed))) AS organ_k,
              lower(strip_accents(trim(r.city))) AS city_k
       FROM recipients r
       LEFT JOIN bg ON bg.k = lower(strip_accents(trim(r.blood_group)))
       LEFT JOIN org ON org.k = lower(strip_accents(trim(r.organ_needed)))
       LEFT JOIN cty ON cty.k = lower(strip_accents(trim(r.city)))),
pairs AS (SELECT r.recipient_id, r.name AS recipient_name, r.blood_group AS recipient_blood,
                 r.organ_needed, r.city, r.urgency_level, r.bg_k, r.organ_k, r.city_k,
                 d.donor_id, d.name AS donor_name, d.blood_group AS donor_blood,
                 CASE WHEN d.bg_k = r.bg_k THEN 1 ELSE 0 END AS exact
          FROM rk r
          JOIN dk d ON d.organ_k = r.organ_k AND d.city_k = r.city_k
          JOIN br ON br.gk = d.bg_k AND br.tk = r.bg_k),
firsts AS (SELECT recipient_id, min(donor_id) AS donor_id FROM pairs GROUP BY 1),
live_ranked AS (SELECT *, 100 + 10 * urgency_level + 10 * exact AS live_score,
                       row_number() OVER (PARTITION BY recipient_id
                                          ORDER BY 100 + 10 * urgency_level + 10 * exact DESC, donor_id) AS rn
                FROM pairs)
"""


def _live_view(where: str = "", bonus: int = 10, order: str = "urgency_level DESC, match_score DESC", limit: str = "LIMIT 80") -> str:
    return (
        KEYED_REGISTRIES
        + f"""
, short AS (SELECT recipient_id FROM rk {where}
            ORDER BY urgency_level DESC, recipient_id DESC {limit}),
ranked AS (SELECT p.*, 100 + 10 * p.urgency_level + {bonus} * p.exact AS match_score,
                  row_number() OVER (PARTITION BY p.recipient_id
                                     ORDER BY 100 + 10 * p.urgency_level + {bonus} * p.exact DESC, p.donor_id) AS rn
           FROM pairs p WHERE p.recipient_id IN (SELECT recipient_id FROM short))
SELECT recipient_id, recipient_name, recipient_blood AS recipient_blood_group, organ_needed, city,
       urgency_level, donor_id, donor_name, donor_blood AS donor_blood_group,
       CAST(match_score AS INTEGER) AS match_score,
       CAST(CASE WHEN rn = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_best_match
FROM ranked WHERE rn <= 3
ORDER BY {order}, recipient_id, donor_id
"""
    )


LIVE_MATCHES = _live_view()

LIVE_MATCHES_VARNHOLT = _live_view(
    "WHERE city_k = lower(strip_accents(regexp_replace('  VARNHOLT' || chr(9), '^\\s+|\\s+$', '', 'g')))"
)

LIVE_MATCHES_LIVER_A_POS = _live_view(
    "WHERE organ_k = lower(strip_accents(trim(' liver '))) AND bg_k = lower(strip_accents(trim('a+')))"
)

LIVE_MATCHES_BONUS_25_BY_SCORE = _live_view(bonus=25, order="match_score DESC, urgency_level DESC")

LIVE_TOP3_ALL_RECIPIENTS = _live_view(limit="")

LIVE_BEST_DONOR_ALL_RECIPIENTS = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, donor_id, CAST(live_score AS INTEGER) AS match_score, CAST(exact AS INTEGER) AS exact_group
FROM live_ranked WHERE rn = 1
"""
)

FIRST_COMPATIBLE_DONOR = (
    KEYED_REGISTRIES
    + """
SELECT f.recipient_id, f.donor_id, CAST(100 + 10 * r.urgency_level AS INTEGER) AS score
FROM firsts f JOIN rk r USING (recipient_id)
"""
)

BASIC_MATCHES = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, recipient_name, recipient_blood, organ_needed, city, donor_id, donor_name, donor_blood
FROM pairs ORDER BY recipient_id, donor_id
"""
)

SCORED_MATCHES = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, recipient_name, urgency_level, donor_id, donor_name,
       CAST(50 + 30 + 20 + 10 * urgency_level AS INTEGER) AS match_score
FROM pairs ORDER BY urgency_level DESC, match_score DESC, recipient_id, donor_id
"""
)

CANDIDATE_PAIR_COUNTS = (
    KEYED_REGISTRIES
    + """
, db AS (SELECT organ_k, city_k, count(*) AS donors, min(organ) AS organ, min(city) AS city FROM dk GROUP BY 1, 2),
rb AS (SELECT organ_k, city_k, count(*) AS recipients FROM rk GROUP BY 1, 2),
cb AS (SELECT organ_k, city_k, count(*) AS compatible_pairs FROM pairs GROUP BY 1, 2)
SELECT db.organ, db.city, db.donors, rb.recipients, db.donors * rb.recipients AS candidate_pairs,
       coalesce(cb.compatible_pairs, 0) AS compatible_pairs
FROM db JOIN rb USING (organ_k, city_k) LEFT JOIN cb USING (organ_k, city_k)
"""
)

COMPATIBLE_DONOR_COUNT_PER_RECIPIENT = (
    KEYED_REGISTRIES
    + """
, c AS (SELECT recipient_id, count(*) AS n, sum(exact) AS e FROM pairs GROUP BY 1)
SELECT r.recipient_id, coalesce(c.n, 0) AS compatible_donors, CAST(coalesce(c.e, 0) AS BIGINT) AS exact_group_donors
FROM rk r LEFT JOIN c USING (recipient_id)
"""
)

RECIPIENTS_WITHOUT_DONOR = (
    KEYED_REGISTRIES
    + """
SELECT r.recipient_id, r.name, r.blood_group, r.organ_needed, r.city, r.urgency_level,
       CASE WHEN EXISTS (SELECT 1 FROM dk d WHERE d.organ_k = r.organ_k AND d.city_k = r.city_k)
            THEN 'no_compatible_group' ELSE 'no_donor' END AS reason
FROM rk r
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.recipient_id = r.recipient_id)
ORDER BY r.urgency_level DESC, r.recipient_id
"""
)

DONOR_REUSE_SAVED = """
SELECT donor_id, count(*) AS saved_recipients, max(matched_at) AS latest_matched_at
FROM saved_matches GROUP BY donor_id
"""

DONOR_FIRST_CHOICE_LOAD = (
    KEYED_REGISTRIES
    + """
, a AS (SELECT donor_id, count(*) AS n FROM firsts GROUP BY 1),
b AS (SELECT donor_id, count(*) AS n FROM live_ranked WHERE rn = 1 GROUP BY 1)
SELECT coalesce(a.donor_id, b.donor_id) AS donor_id,
       coalesce(a.n, 0) AS first_choice_recipients, coalesce(b.n, 0) AS live_best_recipients
FROM a FULL OUTER JOIN b ON a.donor_id = b.donor_id
"""
)

LIVE_VS_SAVED_BEST_DISAGREEMENT = (
    KEYED_REGISTRIES
    + """
SELECT l.recipient_id, l.donor_id AS live_donor_id, f.donor_id AS saved_rule_donor_id
FROM live_ranked l JOIN firsts f USING (recipient_id)
WHERE l.rn = 1 AND l.donor_id <> f.donor_id
"""
)

STALE_SAVED_MATCHES = (
    KEYED_REGISTRIES
    + """
SELECT s.match_id, s.donor_id, s.recipient_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dk WHERE dk.donor_id = s.donor_id)
              OR NOT EXISTS (SELECT 1 FROM rk WHERE rk.recipient_id = s.recipient_id) THEN 'missing'
            WHEN NOT EXISTS (SELECT 1 FROM pairs p
                             WHERE p.donor_id = s.donor_id AND p.recipient_id = s.recipient_id) THEN 'incompatible'
            ELSE 'superseded' END AS reason
FROM saved_matches s
LEFT JOIN firsts f ON f.recipient_id = s.recipient_id
WHERE f.donor_id IS NULL OR f.donor_id <> s.donor_id
"""
)

SAVED_SCORE_DRIFT = (
    KEYED_REGISTRIES
    + """
SELECT s.match_id, s.recipient_id, s.donor_id, s.score AS saved_score,
       CAST(100 + 10 * r.urgency_level AS INTEGER) AS current_score,
       CAST(s.score - (100 + 10 * r.urgency_level) AS INTEGER) AS difference
FROM saved_matches s
JOIN firsts f ON f.recipient_id = s.recipient_id AND f.donor_id = s.donor_id
JOIN rk r ON r.recipient_id = s.recipient_id
WHERE s.score <> 100 + 10 * r.urgency_level
"""
)

SAVED_MATCHES_DETAIL = (
    KEYED_REGISTRIES
    + """
SELECT s.match_id, s.recipient_id, r.name AS recipient_name, r.organ_needed, r.city AS recipient_city,
       r.blood_group AS recipient_blood_group, s.donor_id, d.name AS donor_name, d.organ AS donor_organ,
       d.city AS donor_city, d.blood_group AS donor_blood_group, s.score, s.matched_at,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.donor_id = s.donor_id AND p.recipient_id = s.recipient_id)
            THEN 1 ELSE 0 END AS INTEGER) AS still_compatible
FROM saved_matches s JOIN dk d USING (donor_id) JOIN rk r USING (recipient_id)
"""
)

SAVED_MATCHES_BY_MONTH = """
SELECT CAST(date_trunc('month', timezone('UTC', matched_at)) AS DATE) AS month,
       count(*) AS matches, avg(score) AS mean_score
FROM saved_matches GROUP BY 1
"""

CITY_ORGAN_SUPPLY_DEMAND = (
    KEYED_REGISTRIES
    + """
, recip AS (SELECT r.*, EXISTS (SELECT 1 FROM pairs p WHERE p.recipient_id = r.recipient_id) AS matchable FROM rk r)
SELECT c.v AS city, o.v AS organ,
       (SELECT count(*) FROM dk d WHERE d.city_k = c.k AND d.organ_k = o.k) AS donors,
       (SELECT count(*) FROM recip r WHERE r.city_k = c.k AND r.organ_k = o.k) AS recipients,
       (SELECT count(*) FROM recip r WHERE r.city_k = c.k AND r.organ_k = o.k AND r.matchable) AS matchable_recipients
FROM cty c, org o
"""
)

CITY_MATCH_RATE = (
    KEYED_REGISTRIES
    + """
, per AS (SELECT r.city_k, count(*) AS recipients,
                 count(*) FILTER (WHERE r.recipient_id IN (SELECT recipient_id FROM pairs)) AS matched
          FROM rk r GROUP BY 1)
SELECT c.v AS city, coalesce(per.recipients, 0) AS recipients, coalesce(per.matched, 0) AS matched,
       CASE WHEN coalesce(per.recipients, 0) > 0 THEN per.matched / per.recipients END AS match_rate
FROM cty c LEFT JOIN per ON per.city_k = c.k
"""
)

BLOOD_GROUP_SUPPLY_DEMAND = (
    KEYED_REGISTRIES
    + """
SELECT g.v AS blood_group,
       (SELECT count(*) FROM dk d WHERE d.bg_k = g.k) AS donors,
       (SELECT count(*) FROM rk r WHERE r.bg_k = g.k) AS recipients,
       (SELECT count(*) FROM dk d JOIN br ON br.gk = d.bg_k WHERE br.tk = g.k) AS possible_givers
FROM bg g
"""
)

ORGAN_WAITLIST_BY_URGENCY = (
    KEYED_REGISTRIES
    + """
SELECT o.v AS organ, count(r.recipient_id) AS recipients,
       count(r.recipient_id) FILTER (WHERE r.urgency_level = 5) AS critical,
       avg(r.urgency_level) AS mean_urgency
FROM org o LEFT JOIN rk r ON r.organ_k = o.k
GROUP BY o.v
"""
)

WAITLIST_POSITIONS = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, organ_needed, city, urgency_level,
       row_number() OVER (ORDER BY urgency_level DESC, recipient_id DESC) AS overall_position,
       row_number() OVER (PARTITION BY organ_k, city_k ORDER BY urgency_level DESC, recipient_id DESC) AS local_position
FROM rk
"""
)

MOST_URGENT_RECIPIENTS = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, name, blood_group, organ_needed, city, urgency_level
FROM rk ORDER BY urgency_level DESC, recipient_id DESC LIMIT 80
"""
)

REGISTRY_COUNTS = """
SELECT (SELECT count(*) FROM donors) AS donor_count, (SELECT count(*) FROM recipients) AS recipient_count
"""

DUPLICATE_DONOR_REGISTRATIONS = (
    KEYED_REGISTRIES
    + """
SELECT min(donor_id) AS first_donor_id, list(donor_id ORDER BY donor_id) AS donor_ids, count(*) AS copies
FROM dk GROUP BY lower(trim(name)), age, bg_k, organ_k, city_k HAVING count(*) > 1
"""
)

DUPLICATE_RECIPIENT_REGISTRATIONS = (
    KEYED_REGISTRIES
    + """
SELECT min(recipient_id) AS first_recipient_id, list(recipient_id ORDER BY recipient_id) AS recipient_ids,
       count(*) AS copies, max(urgency_level) AS max_urgency
FROM rk GROUP BY lower(trim(name)), age, bg_k, organ_k, city_k HAVING count(*) > 1
"""
)

CANONICAL_DONORS = (
    KEYED_REGISTRIES
    + """
SELECT donor_id, name, age, blood_group, organ, city, contact FROM dk
"""
)

CANONICAL_RECIPIENTS = (
    KEYED_REGISTRIES
    + """
SELECT recipient_id, name, age, blood_group, organ_needed, city, urgency_level FROM rk
"""
)

NON_CANONICAL_SPELLINGS = (
    KEYED_REGISTRIES
    + """
, stored AS (
    SELECT 'donors' AS table_name, 'blood_group' AS column_name, blood_group AS v, 'bg' AS kind FROM donors
    UNION ALL SELECT 'donors', 'organ', organ, 'org' FROM donors
    UNION ALL SELECT 'donors', 'city', city, 'cty' FROM donors
    UNION ALL SELECT 'recipients', 'blood_group', blood_group, 'bg' FROM recipients
    UNION ALL SELECT 'recipients', 'organ_needed', organ_needed, 'org' FROM recipients
    UNION ALL SELECT 'recipients', 'city', city, 'cty' FROM recipients),
lk AS (SELECT 'bg' AS kind, k, v FROM bg UNION ALL SELECT 'org', k, v FROM org UNION ALL SELECT 'cty', k, v FROM cty),
exact AS (SELECT 'bg' AS kind, blood_group AS v FROM blood_groups
          UNION ALL SELECT 'org', organ FROM organ_types UNION ALL SELECT 'cty', city FROM cities)
SELECT s.table_name, s.column_name, s.v AS stored_value, lk.v AS canonical_value, count(*) AS rows
FROM stored s
LEFT JOIN lk ON lk.kind = s.kind AND lk.k = lower(strip_accents(trim(s.v)))
WHERE s.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exact e WHERE e.kind = s.kind AND e.v = s.v)
GROUP BY 1, 2, 3, 4
"""
)

AUDIT_SAVED_MATCHES = """
SELECT DISTINCT * FROM (
  SELECT match_id, 'donor_id' AS column_name, 'not_null' AS violation FROM saved_matches WHERE donor_id IS NULL
  UNION ALL SELECT match_id, 'recipient_id', 'not_null' FROM saved_matches WHERE recipient_id IS NULL
  UNION ALL SELECT match_id, 'score', 'not_null' FROM saved_matches WHERE score IS NULL
  UNION ALL SELECT match_id, 'match_id', 'duplicate_key' FROM saved_matches
            WHERE match_id IN (SELECT match_id FROM saved_matches GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT s.match_id, 'donor_id,recipient_id', 'duplicate_pair' FROM saved_matches s
            JOIN (SELECT donor_id, recipient_id FROM saved_matches GROUP BY 1, 2 HAVING count(*) > 1) d
            USING (donor_id, recipient_id)
  UNION ALL SELECT match_id, 'donor_id', 'foreign_key' FROM saved_matches
            WHERE donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = saved_matches.donor_id)
  UNION ALL SELECT match_id, 'recipient_id', 'foreign_key' FROM saved_matches
            WHERE recipient_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM recipients r WHERE r.recipient_id = saved_matches.recipient_id)
)
"""

LATE_INTAKE_ROWS = """
WITH subs AS (
  SELECT 'donor' AS kind, arrival_seq, any_value(submitted_at) AS submitted_at FROM donor_intake GROUP BY 2
  UNION ALL
  SELECT 'recipient', arrival_seq, any_value(submitted_at) FROM recipient_intake GROUP BY 2),
w AS (SELECT *, max(submitted_at) OVER (PARTITION BY kind ORDER BY arrival_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM subs)
SELECT kind, arrival_seq, submitted_at, (epoch_us(before) - epoch_us(submitted_at)) // 1000000 AS lateness_seconds
FROM w WHERE submitted_at < before
"""

REGISTRY_MATCHING_WORKLOAD = (
    KEYED_REGISTRIES
    + """
SELECT (SELECT count(*) FROM dk) AS donors, (SELECT count(*) FROM rk) AS recipients,
       (SELECT count(*) FROM pairs) AS compatible_pairs,
       (SELECT count(DISTINCT recipient_id) FROM pairs) AS matched_recipients
"""
)

# The seed generators: every column from the row number; cities sorted by code point.
_SEED_CITIES = """
WITH c AS (SELECT city, row_number() OVER (ORDER BY city) - 1 AS i, count(*) OVER () AS m
           FROM (SELECT DISTINCT city FROM cities WHERE city IS NOT NULL)),
n AS (SELECT range AS k FROM range(1, 3001))
"""

SEED_DONOR_REGISTRY = (
    _SEED_CITIES
    + """
SELECT k AS donor_id, 'Donor_' || k AS name, CAST(18 + k % 43 AS INTEGER) AS age,
       ['O-', 'O+', 'A-', 'A+', 'B-', 'B+', 'AB-', 'AB+'][k % 8 + 1] AS blood_group,
       ['Kidney', 'Liver', 'Heart', 'Lung', 'Pancreas'][k % 5 + 1] AS organ,
       c.city,
       '+91' || lpad(CAST((k * 2654435761) % 1000000000 AS VARCHAR), 10, '0') AS contact
FROM n JOIN c ON c.i = n.k % c.m
"""
)

SEED_RECIPIENT_REGISTRY = (
    _SEED_CITIES
    + """
SELECT k AS recipient_id, 'Recipient_' || k AS name, CAST(1 + k % 80 AS INTEGER) AS age,
       ['O-', 'O+', 'A-', 'A+', 'B-', 'B+', 'AB-', 'AB+'][k % 8 + 1] AS blood_group,
       ['Kidney', 'Liver', 'Heart', 'Lung', 'Pancreas'][k % 5 + 1] AS organ_needed,
       c.city, CAST(1 + k % 5 AS INTEGER) AS urgency_level
FROM n JOIN c ON c.i = n.k % c.m
"""
)

# Every named job with a statement, by job name.
STATEMENTS = {
    "live_matches": LIVE_MATCHES,
    "live_matches_by_city": LIVE_MATCHES_VARNHOLT,
    "live_matches_organ_and_group": LIVE_MATCHES_LIVER_A_POS,
    "live_matches_score_sort_bonus": LIVE_MATCHES_BONUS_25_BY_SCORE,
    "live_top3_all_recipients": LIVE_TOP3_ALL_RECIPIENTS,
    "live_best_donor_all_recipients": LIVE_BEST_DONOR_ALL_RECIPIENTS,
    "first_compatible_donor": FIRST_COMPATIBLE_DONOR,
    "basic_matches": BASIC_MATCHES,
    "scored_matches": SCORED_MATCHES,
    "candidate_pair_counts": CANDIDATE_PAIR_COUNTS,
    "compatible_donor_count_per_recipient": COMPATIBLE_DONOR_COUNT_PER_RECIPIENT,
    "recipients_without_donor": RECIPIENTS_WITHOUT_DONOR,
    "donor_reuse_saved": DONOR_REUSE_SAVED,
    "donor_first_choice_load": DONOR_FIRST_CHOICE_LOAD,
    "live_vs_saved_best_disagreement": LIVE_VS_SAVED_BEST_DISAGREEMENT,
    "stale_saved_matches": STALE_SAVED_MATCHES,
    "saved_score_drift": SAVED_SCORE_DRIFT,
    "saved_matches_detail": SAVED_MATCHES_DETAIL,
    "saved_matches_by_month": SAVED_MATCHES_BY_MONTH,
    "city_organ_supply_demand": CITY_ORGAN_SUPPLY_DEMAND,
    "city_match_rate": CITY_MATCH_RATE,
    "blood_group_supply_demand": BLOOD_GROUP_SUPPLY_DEMAND,
    "organ_waitlist_by_urgency": ORGAN_WAITLIST_BY_URGENCY,
    "waitlist_positions": WAITLIST_POSITIONS,
    "most_urgent_recipients": MOST_URGENT_RECIPIENTS,
    "registry_counts": REGISTRY_COUNTS,
    "duplicate_donor_registrations": DUPLICATE_DONOR_REGISTRATIONS,
    "duplicate_recipient_registrations": DUPLICATE_RECIPIENT_REGISTRATIONS,
    "canonicalize_donors": CANONICAL_DONORS,
    "canonicalize_recipients": CANONICAL_RECIPIENTS,
    "non_canonical_spellings": NON_CANONICAL_SPELLINGS,
    "audit_saved_matches": AUDIT_SAVED_MATCHES,
    "late_intake_rows": LATE_INTAKE_ROWS,
    "registry_matching_workload": REGISTRY_MATCHING_WORKLOAD,
    "seed_donor_registry": SEED_DONOR_REGISTRY,
    "seed_recipient_registry": SEED_RECIPIENT_REGISTRY,
}


SAVE_BEST_MATCHES = (
    KEYED_REGISTRIES
    + """
, inc AS (SELECT f.recipient_id, f.donor_id, 100 + 10 * r.urgency_level AS score
          FROM firsts f JOIN rk r USING (recipient_id)),
kept AS (SELECT s.match_id, s.donor_id, s.recipient_id,
                CASE WHEN i.recipient_id IS NOT NULL THEN i.score ELSE s.score END AS score,
                CASE WHEN i.recipient_id IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE s.matched_at END
                    AS matched_at
         FROM saved_matches s LEFT JOIN inc i USING (donor_id, recipient_id)),
fresh AS (SELECT (SELECT coalesce(max(match_id), 0) FROM saved_matches)
                 + row_number() OVER (ORDER BY i.recipient_id, i.donor_id) AS match_id,
                 i.donor_id, i.recipient_id, i.score, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS matched_at
          FROM inc i
          WHERE NOT EXISTS (SELECT 1 FROM saved_matches s WHERE s.donor_id = i.donor_id AND s.recipient_id = i.recipient_id))
SELECT match_id, donor_id, recipient_id, CAST(score AS INTEGER) AS score, matched_at FROM kept
UNION ALL
SELECT match_id, donor_id, recipient_id, CAST(score AS INTEGER), matched_at FROM fresh
"""
)

# The default compatibility pairs (same Rh sign only), as loaded into an existing table.
_DEFAULT_PAIRS = """
defaults(d, r) AS (VALUES ('O-', 'O-'), ('O-', 'A-'), ('O-', 'B-'), ('O-', 'AB-'), ('A-', 'A-'), ('A-', 'AB-'),
                          ('B-', 'B-'), ('B-', 'AB-'), ('AB-', 'AB-'), ('O+', 'O+'), ('O+', 'A+'), ('O+', 'B+'),
                          ('O+', 'AB+'), ('A+', 'A+'), ('A+', 'AB+'), ('B+', 'B+'), ('B+', 'AB+'), ('AB+', 'AB+'))
"""

LOAD_REFERENCE_LOOKUPS = (
    "WITH"
    + _DEFAULT_PAIRS
    + """
SELECT donor_blood_group, recipient_blood_group FROM blood_compatibility
UNION ALL
SELECT d, r FROM defaults
WHERE NOT EXISTS (SELECT 1 FROM blood_compatibility c
                  WHERE lower(strip_accents(trim(c.donor_blood_group))) = lower(d)
                    AND lower(strip_accents(trim(c.recipient_blood_group))) = lower(r))
"""
)

SEED_DATABASE_RUN = (
    _SEED_CITIES
    + ","
    + _DEFAULT_PAIRS
    + """
, d AS (SELECT k AS donor_id, ['O-', 'O+', 'A-', 'A+', 'B-', 'B+', 'AB-', 'AB+'][k % 8 + 1] AS g,
               ['Kidney', 'Liver', 'Heart', 'Lung', 'Pancreas'][k % 5 + 1] AS organ, c.city
        FROM n JOIN c ON c.i = n.k % c.m),
r AS (SELECT k AS recipient_id, ['O-', 'O+', 'A-', 'A+', 'B-', 'B+', 'AB-', 'AB+'][k % 8 + 1] AS g,
             ['Kidney', 'Liver', 'Heart', 'Lung', 'Pancreas'][k % 5 + 1] AS organ, c.city, 1 + k % 5 AS urgency
      FROM n JOIN c ON c.i = n.k % c.m),
picks AS (SELECT r.recipient_id, min(d.donor_id) AS donor_id, any_value(100 + 10 * r.urgency) AS score
          FROM r JOIN d ON d.organ = r.organ AND d.city = r.city
          JOIN defaults b ON b.d = d.g AND b.r = r.g
          GROUP BY r.recipient_id)
SELECT row_number() OVER (ORDER BY recipient_id, donor_id) AS match_id, donor_id, recipient_id,
       CAST(score AS INTEGER) AS score, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS matched_at
FROM picks
"""
)

LIVE_MATCHES_REPORT = (
    "SELECT recipient, recipient_blood, urgency, organ, city, donor, donor_blood, score, status FROM ("
    + "SELECT recipient_name || ' (#' || recipient_id || ')' AS recipient, recipient_blood_group AS recipient_blood,"
    + " urgency_level AS urgency, organ_needed AS organ, city, donor_name || ' (#' || donor_id || ')' AS donor,"
    + " donor_blood_group AS donor_blood, match_score AS score,"
    + " CASE WHEN is_best_match = 1 THEN 'Best match' ELSE 'Candidate' END AS status,"
    + " urgency_level AS u, match_score AS s, recipient_id AS ri, donor_id AS di FROM ("
    + LIVE_MATCHES
    + ")) ORDER BY u DESC, s DESC, ri, di"
)

LIVE_MATCHES_PER_CITY_ALL = (
    KEYED_REGISTRIES
    + """
, short AS (SELECT recipient_id FROM (
              SELECT recipient_id, row_number() OVER (PARTITION BY city_k
                                                      ORDER BY urgency_level DESC, recipient_id DESC) AS slot
              FROM rk WHERE city_k IN (SELECT k FROM cty))
            WHERE slot <= 80)
SELECT city, recipient_id, recipient_name, recipient_blood AS recipient_blood_group, organ_needed, urgency_level,
       donor_id, donor_name, donor_blood AS donor_blood_group, CAST(live_score AS INTEGER) AS match_score,
       CAST(CASE WHEN rn = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_best_match
FROM live_ranked WHERE rn <= 3 AND recipient_id IN (SELECT recipient_id FROM short)
ORDER BY city, urgency_level DESC, match_score DESC, recipient_id, donor_id
"""
)

_KNOWN = """
bgk AS (SELECT DISTINCT lower(strip_accents(trim(blood_group))) AS k FROM blood_groups),
orgk AS (SELECT DISTINCT lower(strip_accents(trim(organ))) AS k FROM organ_types),
ctyk AS (SELECT DISTINCT lower(strip_accents(trim(city))) AS k FROM cities)
"""

AUDIT_DONORS = (
    "WITH"
    + _KNOWN
    + """
SELECT DISTINCT * FROM (
  SELECT donor_id, 'name' AS column_name, 'not_null' AS violation FROM donors WHERE name IS NULL
  UNION ALL SELECT donor_id, 'age', 'not_null' FROM donors WHERE age IS NULL
  UNION ALL SELECT donor_id, 'blood_group', 'not_null' FROM donors WHERE blood_group IS NULL
  UNION ALL SELECT donor_id, 'organ', 'not_null' FROM donors WHERE organ IS NULL
  UNION ALL SELECT donor_id, 'city', 'not_null' FROM donors WHERE city IS NULL
  UNION ALL SELECT donor_id, 'age', 'range' FROM donors WHERE age < 0 OR age > 120
  UNION ALL SELECT donor_id, 'name', 'length' FROM donors WHERE length(name) > 80
  UNION ALL SELECT donor_id, 'contact', 'length' FROM donors WHERE length(contact) > 20
  UNION ALL SELECT donor_id, 'blood_group', 'foreign_key' FROM donors
            WHERE blood_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bgk WHERE bgk.k = lower(strip_accents(trim(blood_group))))
  UNION ALL SELECT donor_id, 'organ', 'foreign_key' FROM donors
            WHERE organ IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orgk WHERE orgk.k = lower(strip_accents(trim(organ))))
  UNION ALL SELECT donor_id, 'city', 'foreign_key' FROM donors
            WHERE city IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ctyk WHERE ctyk.k = lower(strip_accents(trim(city))))
  UNION ALL SELECT donor_id, 'donor_id', 'duplicate_key' FROM donors
            WHERE donor_id IN (SELECT donor_id FROM donors GROUP BY 1 HAVING count(*) > 1)
)
"""
)

AUDIT_RECIPIENTS = (
    "WITH"
    + _KNOWN
    + """
SELECT DISTINCT * FROM (
  SELECT recipient_id, 'recipient_id' AS column_name, 'not_null' AS violation FROM recipients WHERE recipient_id IS NULL
  UNION ALL SELECT recipient_id, 'name', 'not_null' FROM recipients WHERE name IS NULL
  UNION ALL SELECT recipient_id, 'age', 'not_null' FROM recipients WHERE age IS NULL
  UNION ALL SELECT recipient_id, 'blood_group', 'not_null' FROM recipients WHERE blood_group IS NULL
  UNION ALL SELECT recipient_id, 'organ_needed', 'not_null' FROM recipients WHERE organ_needed IS NULL
  UNION ALL SELECT recipient_id, 'city', 'not_null' FROM recipients WHERE city IS NULL
  UNION ALL SELECT recipient_id, 'urgency_level', 'not_null' FROM recipients WHERE urgency_level IS NULL
  UNION ALL SELECT recipient_id, 'age', 'range' FROM recipients WHERE age < 0 OR age > 120
  UNION ALL SELECT recipient_id, 'urgency_level', 'range' FROM recipients WHERE urgency_level < 1 OR urgency_level > 5
  UNION ALL SELECT recipient_id, 'name', 'length' FROM recipients WHERE length(name) > 80
  UNION ALL SELECT recipient_id, 'blood_group', 'foreign_key' FROM recipients
            WHERE blood_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bgk WHERE bgk.k = lower(strip_accents(trim(blood_group))))
  UNION ALL SELECT recipient_id, 'organ_needed', 'foreign_key' FROM recipients
            WHERE organ_needed IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orgk WHERE orgk.k = lower(strip_accents(trim(organ_needed))))
  UNION ALL SELECT recipient_id, 'city', 'foreign_key' FROM recipients
            WHERE city IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ctyk WHERE ctyk.k = lower(strip_accents(trim(city))))
  UNION ALL SELECT recipient_id, 'recipient_id', 'duplicate_key' FROM recipients
            WHERE recipient_id IN (SELECT recipient_id FROM recipients GROUP BY 1 HAVING count(*) > 1)
)
"""
)

AUDIT_LOOKUPS = (
    "WITH"
    + _KNOWN
    + """
, vals AS (SELECT 'blood_groups' AS t, blood_group AS v FROM blood_groups
           UNION ALL SELECT 'organ_types', organ FROM organ_types
           UNION ALL SELECT 'cities', city FROM cities)
SELECT DISTINCT * FROM (
  SELECT t AS table_name, v AS value, 'duplicate_key' AS violation FROM vals
  WHERE v IS NOT NULL AND (t, lower(strip_accents(v))) IN (
      SELECT (t, lower(strip_accents(v))) FROM vals WHERE v IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT t, v, 'not_null' FROM vals WHERE v IS NULL
  UNION ALL SELECT 'blood_compatibility', donor_blood_group || '>' || recipient_blood_group, 'duplicate_key'
            FROM blood_compatibility
            WHERE (lower(strip_accents(donor_blood_group)), lower(strip_accents(recipient_blood_group))) IN (
                SELECT (lower(strip_accents(donor_blood_group)), lower(strip_accents(recipient_blood_group)))
                FROM blood_compatibility GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'blood_compatibility', donor_blood_group, 'foreign_key' FROM blood_compatibility
            WHERE donor_blood_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bgk WHERE bgk.k = lower(strip_accents(trim(donor_blood_group))))
  UNION ALL SELECT 'blood_compatibility', recipient_blood_group, 'foreign_key' FROM blood_compatibility
            WHERE recipient_blood_group IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM bgk WHERE bgk.k = lower(strip_accents(trim(recipient_blood_group))))
  UNION ALL SELECT 'blood_compatibility', donor_blood_group, 'not_null' FROM blood_compatibility
            WHERE donor_blood_group IS NULL
  UNION ALL SELECT 'blood_compatibility', recipient_blood_group, 'not_null' FROM blood_compatibility
            WHERE recipient_blood_group IS NULL
)
"""
)

# Surrounding white space as Python's str.strip sees it, as an RE2 character class.
_WS = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f} \\x{85}\\p{Z}]"


def _stripped(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _profile(kind: str, table: str, fields: list[str], lookup: dict[str, str]) -> str:
    parts = []
    for f in fields:
        known = (
            f"lower(strip_accents({_stripped(f)})) IN (SELECT k FROM {lookup[f]})" if f in lookup else "TRUE"
        )
        parts.append(
            f"""SELECT '{kind}' AS kind, '{f}' AS field, count(*) AS submissions,
       count(*) FILTER (WHERE {f} IS NULL) AS null_values,
       count(*) FILTER (WHERE {f} IS NOT NULL AND {_stripped(f)} = '') AS blank_values,
       count(*) FILTER (WHERE {f} IS NOT NULL AND {_stripped(f)} <> '' AND {_stripped(f)} <> {f}) AS padded_values,
       count(*) FILTER (WHERE {f} IS NOT NULL AND {_stripped(f)} <> '' AND NOT ({known})) AS unknown_values
FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY arrival_seq) = 1)"""
        )
    return "\nUNION ALL\n".join(parts)


INTAKE_FIELD_PROFILE = (
    "WITH"
    + _KNOWN
    + _profile(
        "donor",
        "donor_intake",
        ["name", "age", "blood", "organ", "city", "contact"],
        {"blood": "bgk", "organ": "orgk", "city": "ctyk"},
    )
    + "\nUNION ALL\n"
    + _profile(
        "recipient",
        "recipient_intake",
        ["name", "age", "blood", "organ_needed", "city", "urgency_level"],
        {"blood": "bgk", "organ_needed": "orgk", "city": "ctyk"},
    )
)

STATEMENTS.update(
    {
        "save_best_matches": SAVE_BEST_MATCHES,
        "load_reference_lookups": LOAD_REFERENCE_LOOKUPS,
        "seed_database_run": SEED_DATABASE_RUN,
        "live_matches_report": LIVE_MATCHES_REPORT,
        "live_matches_per_city_all": LIVE_MATCHES_PER_CITY_ALL,
        "audit_donors": AUDIT_DONORS,
        "audit_recipients": AUDIT_RECIPIENTS,
        "audit_lookups": AUDIT_LOOKUPS,
        "intake_field_profile": INTAKE_FIELD_PROFILE,
    }
)


# Registration. Text is stripped of Python's white space (_WS above); digits of any
# script become ASCII through the same rule-built table the Spark parser uses.
def _registration(kind: str, profile: str = "schema", with_lookups: bool = True) -> str:
    from graftline.functions.text import _DIGITS_ANY, _DIGITS_ASCII
    from graftline.schemas import PROFILES

    lo, hi = PROFILES[profile][f"{kind}_age"]
    ulo, uhi = PROFILES[profile]["urgency"]
    table = f"{kind}_intake"
    organ = "organ" if kind == "donor" else "organ_needed"

    def clean(col: str) -> str:
        return _stripped(f"coalesce({col}, '')")

    def parsed(col: str, default: int) -> str:
        t = f"translate({clean(col)}, '{_DIGITS_ANY}', '{_DIGITS_ASCII}')"
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(_[0-9]+)*') THEN coalesce("
            f"TRY_CAST(replace({t}, '_', '') AS BIGINT), CASE WHEN starts_with({t}, '-') "
            f"THEN -9223372036854775808 ELSE 9223372036854775807 END) ELSE {default} END"
        )

    extra = f"{clean('contact')} AS contact" if kind == "donor" else f"{parsed('urgency_level', 1)} AS urgency_v"
    too_long = "length(name) > 80 OR length(contact) > 20" if kind == "donor" else "length(name) > 80"
    out_of_range = f"age_v NOT BETWEEN {lo} AND {hi}"
    if kind == "recipient":
        out_of_range += f" OR urgency_v NOT BETWEEN {ulo} AND {uhi}"
    lookups = """
WITH
bg AS (SELECT lower(strip_accents(trim(blood_group))) AS k, min(blood_group) AS v
       FROM blood_groups WHERE blood_group IS NOT NULL GROUP BY 1),
org AS (SELECT lower(strip_accents(trim(organ))) AS k, min(organ) AS v
        FROM organ_types WHERE organ IS NOT NULL GROUP BY 1),
cty AS (SELECT lower(strip_accents(trim(city))) AS k, min(city) AS v
        FROM cities WHERE city IS NOT NULL GROUP BY 1)"""
    return (lookups if with_lookups else "") + f"""
, raw AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY arrival_seq) = 1),
c AS (SELECT arrival_seq, submitted_at, {clean('name')} AS name, {parsed('age', 0)} AS age_v, {clean('blood')} AS blood,
             {clean(organ)} AS organ_text, {clean('city')} AS city_text, {extra}
      FROM raw),
v AS (SELECT c.*, bg.v AS blood_group, org.v AS organ_c, cty.v AS city_c,
             list_sort(list_filter([
                 CASE WHEN name = '' OR blood = '' OR organ_text = '' OR city_text = '' THEN 'required' END,
                 CASE WHEN {out_of_range} THEN 'range' END,
                 CASE WHEN {too_long} THEN 'length' END,
                 CASE WHEN (blood <> '' AND bg.v IS NULL) OR (organ_text <> '' AND org.v IS NULL)
                        OR (city_text <> '' AND cty.v IS NULL) THEN 'foreign_key' END
             ], lambda x: x IS NOT NULL)) AS reasons
      FROM c
      LEFT JOIN bg ON bg.k = lower(strip_accents(blood))
      LEFT JOIN org ON org.k = lower(strip_accents(organ_text))
      LEFT JOIN cty ON cty.k = lower(strip_accents(city_text)))
"""


def _accepted(kind: str, profile: str = "schema") -> str:
    id_col, registry = f"{kind}_id", f"{kind}s"
    organ = "organ" if kind == "donor" else "organ_needed"
    extra = "contact" if kind == "donor" else "CAST(urgency_v AS INTEGER) AS urgency_level"
    return (
        _registration(kind, profile)
        + f"""
SELECT arrival_seq,
       (SELECT coalesce(max({id_col}), 0) FROM {registry}) + row_number() OVER (ORDER BY arrival_seq) AS {id_col},
       name, CAST(age_v AS INTEGER) AS age, blood_group, organ_c AS {organ}, city_c AS city, {extra}
FROM v WHERE len(reasons) = 0
"""
    )


def _rejected(kind: str) -> str:
    return _registration(kind) + "SELECT arrival_seq, reasons FROM v WHERE len(reasons) > 0"


REGISTER_DONORS = _accepted("donor")
REGISTER_RECIPIENTS = _accepted("recipient")
REGISTER_DONORS_FORM_PROFILE = _accepted("donor", "form")
REGISTER_RECIPIENTS_FORM_PROFILE = _accepted("recipient", "form")
DONOR_REGISTRATION_REJECTS = _rejected("donor")
RECIPIENT_REGISTRATION_REJECTS = _rejected("recipient")
REGISTRATION_REJECTION_SUMMARY = (
    "SELECT kind, reason, count(*) AS submissions FROM ("
    + "SELECT 'donor' AS kind, unnest(reasons) AS reason FROM ("
    + DONOR_REGISTRATION_REJECTS
    + ") UNION ALL SELECT 'recipient', unnest(reasons) FROM ("
    + RECIPIENT_REGISTRATION_REJECTS
    + ")) GROUP BY 1, 2"
)

STATEMENTS.update(
    {
        "register_donors": REGISTER_DONORS,
        "register_recipients": REGISTER_RECIPIENTS,
        "register_donors_form_profile": REGISTER_DONORS_FORM_PROFILE,
        "register_recipients_form_profile": REGISTER_RECIPIENTS_FORM_PROFILE,
        "donor_registration_rejects": DONOR_REGISTRATION_REJECTS,
        "recipient_registration_rejects": RECIPIENT_REGISTRATION_REJECTS,
        "registration_rejection_summary": REGISTRATION_REJECTION_SUMMARY,
    }
)


# New recipient forms of a stream, as the batch registration accepts them, with keys.
_NEW_RECIPIENTS = (
    KEYED_REGISTRIES
    + _registration("recipient", with_lookups=False)
    + """
, nr AS (SELECT arrival_seq, CAST(urgency_v AS INTEGER) AS urgency_level,
                lower(strip_accents(blood)) AS bg_k, lower(strip_accents(organ_text)) AS organ_k,
                lower(strip_accents(city_text)) AS city_k
         FROM v WHERE len(reasons) = 0),
npairs AS (SELECT nr.arrival_seq, nr.urgency_level, d.donor_id,
                  CASE WHEN d.bg_k = nr.bg_k THEN 1 ELSE 0 END AS exact
           FROM nr JOIN dk d ON d.organ_k = nr.organ_k AND d.city_k = nr.city_k
           JOIN br ON br.gk = d.bg_k AND br.tk = nr.bg_k)
"""
)

STREAM_LIVE_MATCHES_NEW_RECIPIENTS = (
    _NEW_RECIPIENTS
    + """
SELECT arrival_seq, donor_id, CAST(score AS INTEGER) AS match_score,
       CAST(CASE WHEN rn = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_best_match
FROM (SELECT *, 100 + 10 * urgency_level + 10 * exact AS score,
             row_number() OVER (PARTITION BY arrival_seq ORDER BY 100 + 10 * urgency_level + 10 * exact DESC, donor_id) AS rn
      FROM npairs)
WHERE rn <= 3
"""
)

STREAM_SAVE_BEST_MATCHES = (
    _NEW_RECIPIENTS
    + """
SELECT arrival_seq, min(donor_id) AS donor_id, CAST(any_value(100 + 10 * urgency_level) AS INTEGER) AS score
FROM npairs GROUP BY arrival_seq
"""
)

STREAM_INTAKE_HOURLY_COUNTS = (
    "SELECT kind, window_start, count(*) AS submissions, CAST(sum(accepted) AS BIGINT) AS accepted FROM ("
    + "SELECT 'donor' AS kind, to_timestamp(floor(epoch(submitted_at) / 3600) * 3600) AS window_start,"
    + " CASE WHEN len(reasons) = 0 THEN 1 ELSE 0 END AS accepted FROM ("
    + _registration("donor")
    + " SELECT * FROM v) UNION ALL SELECT 'recipient', to_timestamp(floor(epoch(submitted_at) / 3600) * 3600),"
    + " CASE WHEN len(reasons) = 0 THEN 1 ELSE 0 END FROM ("
    + _registration("recipient")
    + " SELECT * FROM v)) GROUP BY 1, 2"
)

STATEMENTS_OF_STREAMS = {
    "stream_register_donors": REGISTER_DONORS,
    "stream_register_recipients": REGISTER_RECIPIENTS,
    "stream_live_matches_new_recipients": STREAM_LIVE_MATCHES_NEW_RECIPIENTS,
    "stream_save_best_matches": STREAM_SAVE_BEST_MATCHES,
    "stream_intake_hourly_counts": STREAM_INTAKE_HOURLY_COUNTS,
}
