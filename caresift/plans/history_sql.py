"""Reference SQL (DuckDB dialect) for the jobs that follow rosters over time, used by the tests."""

from __future__ import annotations

from caresift.columns import ROSTER_FIELDS
from caresift.plans.reports_sql import REJECTION_REASONS_SQL

EXCLUSIONS_IN_FORCE_SQL = """
WITH listed AS (
  SELECT r.row_id, r.clinic_id, r.mrn, e.listed_on, e.reason, e.listed_on <= CAST(r.extracted_at AS DATE) AS early
  FROM roster_rows r JOIN exclusion_list e ON e.clinic_id = r.clinic_id AND e.mrn = r.mrn
),
told AS (
  SELECT row_id, clinic_id, mrn, bool_or(early) AS in_force,
    coalesce(max(listed_on) FILTER (WHERE early), min(listed_on)) AS listed_on
  FROM listed GROUP BY row_id, clinic_id, mrn
)
SELECT t.*, (SELECT min(e.reason) FROM exclusion_list e
             WHERE e.clinic_id = t.clinic_id AND e.mrn = t.mrn AND e.listed_on = t.listed_on) AS reason
FROM told t
"""

# NULL and '' are values of their own, so each value is marked before it joins a set.
_SETS = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}, '-'))) AS {c}" for c in ROSTER_FIELDS if c != "mrn")
_CHANGED = ", ".join(f"CASE WHEN {c} <> lag({c}) OVER w THEN '{c}' END" for c in ROSTER_FIELDS if c != "mrn")

EXTRACT_DIFFERENCES_SQL = f"""
WITH files AS (SELECT source_file, min(extracted_at) AS first_at FROM roster_rows GROUP BY source_file),
sets AS (SELECT clinic_id, mrn, source_file, {_SETS} FROM roster_rows WHERE mrn IS NOT NULL GROUP BY clinic_id, mrn, source_file),
compared AS (
  SELECT clinic_id, mrn, s.source_file, lag(s.source_file) OVER w AS previous_file,
    list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed_columns
  FROM sets s JOIN files f ON f.source_file = s.source_file
  WINDOW w AS (PARTITION BY clinic_id, mrn ORDER BY first_at, s.source_file)
)
SELECT * FROM compared WHERE previous_file IS NOT NULL AND len(changed_columns) > 0
"""

REJECTION_SHIFTS_SQL = f"""
WITH reasons AS ({REJECTION_REASONS_SQL}),
dated AS (SELECT r.*, CAST(date_trunc('week', o.extracted_at) AS DATE) AS week_start
          FROM reasons r JOIN roster_rows o ON o.row_id = r.row_id),
names AS (SELECT unnest(['excluded', 'duplicate', 'blank_mrn', 'primary_payer', 'secondary_payer', 'site', 'unqualified']) AS reason),
starts AS (SELECT DISTINCT clinic_id, reason, week_start FROM dated, names),
sides AS (
  SELECT s.clinic_id, s.reason, s.week_start,
    count(*) FILTER (WHERE d.week_start < s.week_start) AS nb, count(*) FILTER (WHERE d.week_start >= s.week_start) AS na,
    count(*) FILTER (WHERE d.week_start < s.week_start AND list_contains(d.reasons, s.reason)) AS hb,
    count(*) FILTER (WHERE d.week_start >= s.week_start AND list_contains(d.reasons, s.reason)) AS ha
  FROM starts s JOIN dated d ON d.clinic_id = s.clinic_id AND d.week_start >= s.week_start - 28 AND d.week_start < s.week_start + 28
  GROUP BY s.clinic_id, s.reason, s.week_start
),
judged AS (
  SELECT *, hb / nb AS share_before, ha / na AS share_after,
    (ha / na - hb / nb) / sqrt((hb + ha) / (nb + na) * (1 - (hb + ha) / (nb + na)) * (1 / nb + 1 / na)) AS z
  FROM sides WHERE nb >= 30 AND na >= 30 AND hb + ha > 0 AND hb + ha < nb + na
)
SELECT clinic_id, reason, week_start, share_before, share_after, z FROM judged j
WHERE abs(z) >= 3 AND NOT EXISTS (
  SELECT 1 FROM judged o WHERE o.clinic_id = j.clinic_id AND o.reason = j.reason AND o.week_start <> j.week_start
    AND abs(date_diff('day', o.week_start, j.week_start)) < 28
    AND (abs(o.z) > abs(j.z) OR (abs(o.z) = abs(j.z) AND o.week_start < j.week_start)))
"""
