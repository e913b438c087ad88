"""Reference SQL (DuckDB dialect) for the enrollment-table jobs, used by the tests."""

from __future__ import annotations

from caresift.plans.screening_sql import SCREENED_BY_FILE_SQL, SCREENED_OUTPUT

_FILES = "files AS (SELECT source_file, min(extracted_at) AS first_at FROM roster_rows GROUP BY source_file)"

SCREEN_EACH_EXTRACT_SQL = f"{SCREENED_BY_FILE_SQL} SELECT {SCREENED_OUTPUT}, source_file FROM flagged WHERE NOT \"delete\""

UPSERT_ENROLLMENTS_SQL = f"""{SCREENED_BY_FILE_SQL}, {_FILES},
kept AS (SELECT f.*, fo.first_at FROM flagged f JOIN files fo ON fo.source_file = f.source_file WHERE NOT f."delete"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY clinic_id, mrn ORDER BY first_at DESC, source_file DESC) AS rn
           FROM kept)
SELECT {SCREENED_OUTPUT}, source_file FROM ranked WHERE rn = 1
"""

ENROLLMENT_CHANGES_SQL = f"""{SCREENED_BY_FILE_SQL}, {_FILES},
appear AS (SELECT DISTINCT clinic_id, mrn, source_file FROM roster_rows WHERE mrn IS NOT NULL),
kept_keys AS (SELECT DISTINCT clinic_id, mrn, source_file FROM flagged WHERE NOT "delete"),
st AS (
  SELECT a.clinic_id, a.mrn, a.source_file, fo.first_at,
    CASE WHEN k.mrn IS NOT NULL THEN 'kept' ELSE 'rejected' END AS status
  FROM appear a JOIN files fo ON fo.source_file = a.source_file
  LEFT JOIN kept_keys k ON k.clinic_id = a.clinic_id AND k.mrn = a.mrn AND k.source_file = a.source_file
),
lagged AS (
  SELECT *, lag(status) OVER (PARTITION BY clinic_id, mrn ORDER BY first_at, source_file) AS previous_status FROM st
)
SELECT clinic_id, mrn, source_file, status, previous_status FROM lagged
WHERE previous_status IS DISTINCT FROM status
"""

ELIGIBLE_BY_WEEK_SQL = f"""{SCREENED_BY_FILE_SQL}
SELECT r.clinic_id, CAST(date_trunc('week', r.extracted_at) AS DATE) AS week_start, count(*) AS row_count,
  count(*) FILTER (WHERE f.row_id IS NOT NULL AND NOT f."delete") AS kept_rows
FROM roster_rows r LEFT JOIN flagged f ON f.row_id = r.row_id
GROUP BY r.clinic_id, CAST(date_trunc('week', r.extracted_at) AS DATE)
"""
