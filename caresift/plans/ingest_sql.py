"""Reference SQL (DuckDB dialect) for the extract-file jobs, used by the tests."""

from __future__ import annotations

from caresift.columns import ROSTER_FIELDS

_DECODE = ("CASE WHEN {f} = '' THEN NULL "
           "WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
           "THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")

_LINES = f"""
WITH no_cr AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t1
  FROM extract_lines
),
cleaned AS (
  SELECT line_id, clinic_id, file_name, line_no, line,
    CASE WHEN line_no = 0 AND starts_with(t1, chr(65279)) THEN substr(t1, 2) ELSE t1 END AS text
  FROM no_cr
),
split AS (
  SELECT *, regexp_extract_all(text || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1) AS fields FROM cleaned
),
heads AS (
  SELECT file_name, clinic_id AS head_clinic, len(fields) AS n,
    list_transform(fields, lambda f: coalesce({_DECODE.format(f='f')}, '')) AS header
  FROM split WHERE line_no = 0
),
body AS (
  SELECT s.*, len(s.fields) AS found FROM split s WHERE s.line_no > 0 AND s.text <> ''
)
"""

QUARANTINE_MALFORMED_LINES_SQL = _LINES + """
SELECT b.line_id, b.clinic_id, b.file_name, b.line_no, CAST(h.n AS INTEGER) AS expected_fields,
  CAST(b.found AS INTEGER) AS found_fields, b.line
FROM body b JOIN heads h ON h.file_name = b.file_name WHERE b.found <> h.n
"""

VALIDATE_EXTRACT_HEADERS_SQL = _LINES + """,
expected AS (SELECT clinic_id, list(DISTINCT source_header) AS names FROM header_aliases GROUP BY clinic_id),
counts AS (
  SELECT s.file_name,
    count(*) FILTER (WHERE s.text <> '') AS data_lines,
    count(*) FILTER (WHERE s.text <> '' AND len(s.fields) <> h.n) AS bad_lines,
    count(*) FILTER (WHERE s.text = '') AS blank_lines
  FROM split s LEFT JOIN heads h ON h.file_name = s.file_name WHERE s.line_no > 0 GROUP BY s.file_name
),
files AS (SELECT DISTINCT file_name, clinic_id FROM extract_lines)
SELECT f.file_name, f.clinic_id, CAST(h.n AS INTEGER) AS header_fields,
  list_sort(list_distinct(list_filter(coalesce(e.names, []::VARCHAR[]), lambda x: NOT list_contains(h.header, x))))
    AS missing_headers,
  list_sort(list_distinct(list_filter(h.header, lambda x: NOT list_contains(coalesce(e.names, []::VARCHAR[]), x))))
    AS unknown_headers,
  coalesce(c.data_lines, 0) AS data_lines, coalesce(c.bad_lines, 0) AS bad_lines,
  coalesce(c.blank_lines, 0) AS blank_lines
FROM files f LEFT JOIN heads h ON h.file_name = f.file_name
LEFT JOIN expected e ON e.clinic_id = h.head_clinic
LEFT JOIN counts c ON c.file_name = f.file_name
"""

_POSITIONS = """,
mapped AS (
  SELECT h.file_name, a.canonical_name, min(p.pos) AS pos
  FROM heads h, unnest(h.header) WITH ORDINALITY AS p(name, pos)
  JOIN (SELECT DISTINCT clinic_id, source_header, canonical_name FROM header_aliases
        WHERE canonical_name IS NOT NULL) a
    ON a.clinic_id = h.head_clinic AND a.source_header = p.name
  GROUP BY h.file_name, a.canonical_name
)
"""

INGEST_EXTRACT_FILES_SQL = _LINES + _POSITIONS + """
SELECT b.line_id, b.clinic_id, b.file_name, b.line_no, """ + ",\n  ".join(
    f"(SELECT {_DECODE.format(f='b.fields[m.pos]')} FROM mapped m "
    f"WHERE m.file_name = b.file_name AND m.canonical_name = '{c}') AS {c}" for c in ROSTER_FIELDS) + """
FROM body b JOIN heads h ON h.file_name = b.file_name WHERE b.found = h.n
"""
