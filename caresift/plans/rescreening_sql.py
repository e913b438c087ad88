"""Reference SQL (DuckDB dialect) for the jobs that screen twice, used by the tests.

A WITH clause around the screening query puts other tables in place of those it reads.
"""

from __future__ import annotations

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.plans.screening_sql import SCREEN_ALL_CLINICS_SQL, SCREENED_ROWS_SQL

_OUTCOMES = ("ccm_qualified", "rpm_qualified", "rpm_device", "rpm_data_point")

RESCREEN_CHANGED_LOOKUPS_SQL = f"""
WITH new AS ({SCREEN_ALL_CLINICS_SQL}),
old AS (
  WITH exclusion_list AS (SELECT * FROM exclusion_list_before),
    code_lists AS (SELECT * FROM code_lists_before),
    device_map AS (SELECT * FROM device_map_before)
  SELECT * FROM ({SCREEN_ALL_CLINICS_SQL})
)
SELECT coalesce(new.row_id, old.row_id) AS row_id, coalesce(new.clinic_id, old.clinic_id) AS clinic_id,
  coalesce(new.mrn, old.mrn) AS mrn,
  CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  {', '.join(f'old.{c} AS previous_{c}, new.{c} AS {c}' for c in _OUTCOMES)}
FROM new FULL JOIN old ON new.row_id = old.row_id
WHERE new.row_id IS NULL OR old.row_id IS NULL OR {' OR '.join(f'new.{c} IS DISTINCT FROM old.{c}' for c in _OUTCOMES)}
"""

_PLAIN = "upper(replace(replace({c}, '.', ''), ' ', '')) AS {c}"
_ELIGIBLE = "NOT (is_excluded OR is_blank OR bad_primary OR bad_secondary OR bad_site OR is_unqualified)"

AUDIT_SCREENING_SQL = f"""
WITH as_written AS ({SCREENED_ROWS_SQL} SELECT clinic_id, mrn, row_id, "delete" FROM flagged WHERE {_ELIGIBLE}),
recoded AS (
  WITH diagnosis_rows AS (SELECT * REPLACE ({_PLAIN.format(c='code')}) FROM main.diagnosis_rows),
    code_lists AS (SELECT * REPLACE ({_PLAIN.format(c='code')}) FROM main.code_lists),
    roster_rows AS (SELECT * REPLACE ({', '.join(_PLAIN.format(c=c) for c in WIDE_CODE_COLUMNS)}) FROM main.roster_rows)
  SELECT * FROM ({SCREENED_ROWS_SQL} SELECT clinic_id, mrn, row_id FROM flagged WHERE {_ELIGIBLE})
),
kept AS (SELECT clinic_id, mrn, min(row_id) AS row_id FROM as_written WHERE NOT "delete" GROUP BY ALL),
later AS (SELECT clinic_id, mrn, min(row_id) AS row_id FROM as_written GROUP BY ALL),
plain AS (SELECT clinic_id, mrn, min(row_id) AS row_id FROM recoded GROUP BY ALL),
listed AS (SELECT DISTINCT clinic_id, trim(mrn, ' ') AS mrn FROM exclusion_list WHERE mrn IS NOT NULL)
SELECT clinic_id, mrn, 'exclusion_format' AS cause, row_id FROM kept
WHERE (clinic_id, trim(mrn, ' ')) IN (SELECT (clinic_id, mrn) FROM listed)
UNION ALL
SELECT clinic_id, mrn, 'later_row', row_id FROM later
WHERE (clinic_id, mrn) NOT IN (SELECT (clinic_id, mrn) FROM kept)
  AND (clinic_id, trim(mrn, ' ')) NOT IN (SELECT (clinic_id, mrn) FROM listed)
UNION ALL
SELECT clinic_id, mrn, 'code_format', row_id FROM plain
WHERE (clinic_id, mrn) NOT IN (SELECT (clinic_id, mrn) FROM later)
  AND (clinic_id, trim(mrn, ' ')) NOT IN (SELECT (clinic_id, mrn) FROM listed)
"""
