"""Reference SQL (DuckDB dialect) for the jobs that suggest additions to lookup tables, used by the tests."""

from __future__ import annotations

from caresift.plans.reports_sql import CODE_HOLDERS_CTE

MATCH_CODE_FAMILIES_SQL = f"""WITH h AS (
{CODE_HOLDERS_CTE} SELECT * FROM holders),
lists AS (
  SELECT h.clinic_id, h.code, h.holders, l.program, l.code AS entry
  FROM h JOIN code_lists l ON l.program = 'CCM' OR (l.program = 'RPM' AND l.clinic_id = h.clinic_id)
)
SELECT clinic_id, program, code, arg_max(entry, length(entry)) FILTER (
    WHERE length(entry) >= 3 AND length(code) > length(entry) AND starts_with(code, entry)) AS family, holders
FROM lists GROUP BY clinic_id, program, code, holders
HAVING family IS NOT NULL AND NOT bool_or(entry = code)
"""
