"""Reference SQL (DuckDB dialect) for the reports, used by the tests."""

from __future__ import annotations

from caresift.plans.screening_sql import SCREENED_ROWS_SQL

_KEPT = f"{SCREENED_ROWS_SQL}, kept AS (SELECT * FROM flagged WHERE NOT \"delete\")"

RPM_WITHOUT_DEVICE_SQL = f"""{_KEPT}
SELECT row_id, clinic_id, mrn, rpm_filtered_diagnoses FROM kept
WHERE rpm_qualified = 'RPM' AND rpm_device IS NULL
"""

PROGRAM_COUNTS_BY_CLINIC_SQL = f"""{_KEPT}
SELECT c.clinic_id, c.profile,
  count(k.row_id) AS kept_rows,
  count(k.row_id) FILTER (WHERE k.ccm_qualified = 'CCM') AS ccm_rows,
  count(k.row_id) FILTER (WHERE k.rpm_qualified = 'RPM') AS rpm_rows,
  count(k.row_id) FILTER (WHERE k.ccm_qualified = 'CCM' AND k.rpm_qualified = 'RPM') AS both_rows
FROM clinics c LEFT JOIN kept k ON k.clinic_id = c.clinic_id
GROUP BY c.clinic_id, c.profile
"""

DEVICE_SHIPMENTS_SQL = f"""{_KEPT}
SELECT row_id, clinic_id, mrn, first_name, last_name, rpm_device, rpm_data_point, address_line1, address_line2,
  city, state, zip, full_address,
  coalesce(rtrim(full_address, ' ') <> '', false)
    OR (coalesce(rtrim(address_line1, ' ') <> '', false) AND coalesce(rtrim(city, ' ') <> '', false)
        AND coalesce(rtrim(state, ' ') <> '', false) AND coalesce(rtrim(zip, ' ') <> '', false)) AS address_complete
FROM kept WHERE rpm_qualified = 'RPM' AND rpm_device IS NOT NULL
"""

DEVICE_DEMAND_BY_CLINIC_SQL = f"""{_KEPT}
SELECT clinic_id, rpm_device, count(*) AS patients FROM kept WHERE rpm_qualified = 'RPM'
GROUP BY clinic_id, rpm_device
"""

PROVIDER_WORKLIST_SQL = f"""{_KEPT}
SELECT clinic_id, coalesce(provider_full_name, provider_name) AS provider, count(*) AS patients,
  count(*) FILTER (WHERE ccm_qualified = 'CCM') AS ccm, count(*) FILTER (WHERE rpm_qualified = 'RPM') AS rpm
FROM kept GROUP BY clinic_id, coalesce(provider_full_name, provider_name)
"""

CONTACT_GAPS_BY_CLINIC_SQL = f"""{_KEPT}
SELECT clinic_id, count(*) AS kept_rows,
  count(*) FILTER (WHERE roster_email IS NULL OR roster_email = '') AS placeholder_email,
  count(*) FILTER (WHERE home_phone IS NULL OR home_phone = '') AS no_phone,
  count(*) FILTER (WHERE (address_line1 IS NULL OR address_line1 = '')
                     AND (full_address IS NULL OR full_address = '')) AS no_address
FROM kept GROUP BY clinic_id
"""

REJECTION_REASONS_SQL = f"""{SCREENED_ROWS_SQL}
SELECT row_id, clinic_id,
  list_filter([CASE WHEN is_excluded THEN 'excluded' END, CASE WHEN is_duplicate THEN 'duplicate' END,
               CASE WHEN is_blank THEN 'blank_mrn' END, CASE WHEN bad_primary THEN 'primary_payer' END,
               CASE WHEN bad_secondary THEN 'secondary_payer' END, CASE WHEN bad_site THEN 'site' END,
               CASE WHEN is_unqualified THEN 'unqualified' END], lambda x: x IS NOT NULL) AS reasons,
  NOT "delete" AS kept
FROM flagged
"""

REJECTION_COUNTS_BY_CLINIC_SQL = f"""{SCREENED_ROWS_SQL},
reasons AS (
  SELECT clinic_id, 'excluded' AS reason FROM flagged WHERE is_excluded
  UNION ALL SELECT clinic_id, 'duplicate' FROM flagged WHERE is_duplicate
  UNION ALL SELECT clinic_id, 'blank_mrn' FROM flagged WHERE is_blank
  UNION ALL SELECT clinic_id, 'primary_payer' FROM flagged WHERE bad_primary
  UNION ALL SELECT clinic_id, 'secondary_payer' FROM flagged WHERE bad_secondary
  UNION ALL SELECT clinic_id, 'site' FROM flagged WHERE bad_site
  UNION ALL SELECT clinic_id, 'unqualified' FROM flagged WHERE is_unqualified
  UNION ALL SELECT clinic_id, 'kept' FROM flagged WHERE NOT "delete"
)
SELECT clinic_id, reason, count(*) AS row_count FROM reasons GROUP BY clinic_id, reason
"""

DUPLICATE_MRN_REPORT_SQL = """
SELECT clinic_id, mrn, count(*) AS row_count, min(row_id) AS first_row_id,
  count(DISTINCT source_file) AS files, count(DISTINCT primary_insurance) AS primary_payers
FROM roster_rows GROUP BY clinic_id, mrn HAVING count(*) >= 2
"""

PATIENT_HISTORY_SQL = """
SELECT clinic_id, mrn, count(*) AS row_count, count(DISTINCT source_file) AS files,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at, min(row_id) AS first_row_id
FROM roster_rows WHERE mrn IS NOT NULL GROUP BY clinic_id, mrn
"""

LATE_ROWS_REPORT_SQL = """
SELECT clinic_id, source_file, count(*) AS row_count,
  count(*) FILTER (WHERE loaded_at - extracted_at > INTERVAL 72 HOUR) AS late_rows,
  max(floor(epoch_us(loaded_at - extracted_at) / 1000000))::BIGINT AS max_delay_seconds,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM roster_rows GROUP BY clinic_id, source_file
"""

EXACT_REPEAT_ROWS_SQL = """
WITH firsts AS (
  SELECT r.row_id,
    (SELECT min(o.row_id) FROM roster_rows o WHERE o.clinic_id = r.clinic_id
       AND o.mrn IS NOT DISTINCT FROM r.mrn AND o.first_name IS NOT DISTINCT FROM r.first_name
       AND o.last_name IS NOT DISTINCT FROM r.last_name AND o.patient_name IS NOT DISTINCT FROM r.patient_name
       AND o.primary_insurance IS NOT DISTINCT FROM r.primary_insurance
       AND o.secondary_insurance IS NOT DISTINCT FROM r.secondary_insurance
       AND o.home_phone IS NOT DISTINCT FROM r.home_phone AND o.cell_phone IS NOT DISTINCT FROM r.cell_phone
       AND o.email IS NOT DISTINCT FROM r.email AND o.address_line1 IS NOT DISTINCT FROM r.address_line1
       AND o.address_line2 IS NOT DISTINCT FROM r.address_line2 AND o.city IS NOT DISTINCT FROM r.city
       AND o.state IS NOT DISTINCT FROM r.state AND o.zip IS NOT DISTINCT FROM r.zip
       AND o.full_address IS NOT DISTINCT FROM r.full_address AND o.provider_name IS NOT DISTINCT FROM r.provider_name
       AND o.provider_first_name IS NOT DISTINCT FROM r.provider_first_name
       AND o.provider_last_name IS NOT DISTINCT FROM r.provider_last_name
       AND o.place_of_service IS NOT DISTINCT FROM r.place_of_service
       AND o.facility_name IS NOT DISTINCT FROM r.facility_name AND o.diag_1 IS NOT DISTINCT FROM r.diag_1
       AND o.diag_2 IS NOT DISTINCT FROM r.diag_2 AND o.diag_3 IS NOT DISTINCT FROM r.diag_3
       AND o.diag_4 IS NOT DISTINCT FROM r.diag_4 AND o.last_visit_codes IS NOT DISTINCT FROM r.last_visit_codes
    ) AS first_row_id, r.clinic_id
  FROM roster_rows r
)
SELECT row_id, clinic_id, first_row_id FROM firsts WHERE first_row_id < row_id
"""

PAYER_MIX_BY_CLINIC_SQL = """
SELECT r.clinic_id, r.primary_insurance, count(*) AS row_count,
  count(*) FILTER (WHERE CASE c.profile
    WHEN 'payer_only' THEN coalesce(r.primary_insurance <> 'MEDICARE A AND B', false)
    WHEN 'office_visits' THEN coalesce(NOT starts_with(r.primary_insurance, 'Medicare'), false)
    WHEN 'solo_provider' THEN coalesce(NOT starts_with(r.primary_insurance, 'MCR MEDICARE'), false)
    WHEN 'single_facility' THEN coalesce(r.primary_insurance NOT IN ('MEDICARE', 'Medicare Railroad'), false)
    WHEN 'wide_codes' THEN coalesce(NOT starts_with(r.primary_insurance, 'MEDICARE'), false)
    ELSE false END) AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
GROUP BY r.clinic_id, r.primary_insurance
"""

EXCLUSION_LIST_CLEAN_SQL = """
SELECT clinic_id, mrn, count(*) AS entries, min(listed_on) AS first_listed_on, max(listed_on) AS last_listed_on,
  coalesce(list_sort(list(DISTINCT reason) FILTER (WHERE reason IS NOT NULL)), []::VARCHAR[]) AS reasons
FROM exclusion_list WHERE mrn IS NOT NULL GROUP BY clinic_id, mrn
"""

EXCLUSION_HITS_BY_CLINIC_SQL = """
WITH listed AS (SELECT DISTINCT clinic_id, mrn FROM exclusion_list WHERE mrn IS NOT NULL),
per_clinic AS (
  SELECT c.clinic_id,
    (SELECT count(*) FROM listed l WHERE l.clinic_id = c.clinic_id) AS list_mrns,
    (SELECT count(*) FROM roster_rows r WHERE r.clinic_id = c.clinic_id
       AND r.mrn IN (SELECT l.mrn FROM listed l WHERE l.clinic_id = c.clinic_id)) AS excluded_rows,
    (SELECT count(*) FROM listed l WHERE l.clinic_id = c.clinic_id
       AND EXISTS (SELECT 1 FROM roster_rows r WHERE r.clinic_id = l.clinic_id AND r.mrn = l.mrn)) AS matched_mrns
  FROM clinics c
)
SELECT clinic_id, list_mrns, excluded_rows, matched_mrns, list_mrns - matched_mrns AS unused_mrns FROM per_clinic
"""

DIAGNOSIS_ORPHANS_SQL = """
SELECT d.clinic_id, d.mrn, count(*) AS row_count,
  EXISTS (SELECT 1 FROM roster_rows r WHERE r.clinic_id = d.clinic_id AND trim(r.mrn, ' ') = trim(d.mrn, ' '))
    AS trimmed_match
FROM diagnosis_rows d
WHERE d.mrn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster_rows r WHERE r.clinic_id = d.clinic_id AND r.mrn = d.mrn)
GROUP BY d.clinic_id, d.mrn
"""

CODE_HOLDERS_CTE = """
WITH long_pairs AS (
  SELECT DISTINCT d.clinic_id, d.mrn, t.piece AS code
  FROM diagnosis_rows d, unnest(string_split(replace(d.code, ' ', ''), ',')) AS t(piece)
  WHERE d.mrn IS NOT NULL AND d.code IS NOT NULL AND t.piece <> ''
),
wide_pairs AS (
  SELECT r.row_id, r.clinic_id, unnest(list_distinct(list_filter(string_split(replace(
    coalesce(concat_ws(',', r.diag_1, r.diag_2, r.diag_3, r.diag_4, r.last_visit_codes), ''), ' ', ''), ','),
    lambda x: x <> ''))) AS code
  FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.code_layout = 'wide'
),
holders AS (
  SELECT clinic_id, code, count(*) AS holders FROM (
    SELECT clinic_id, code FROM long_pairs UNION ALL SELECT clinic_id, code FROM wide_pairs) AS x
  GROUP BY clinic_id, code
)
"""

CODES_OFF_LIST_SQL = f"""WITH h AS (
{CODE_HOLDERS_CTE} SELECT * FROM holders)
SELECT clinic_id, code, holders FROM h
WHERE code NOT IN (SELECT code FROM code_lists WHERE program = 'CCM')
  AND NOT EXISTS (SELECT 1 FROM code_lists l WHERE l.program = 'RPM' AND l.clinic_id = h.clinic_id AND l.code = h.code)
"""

TOP_CODES_BY_CLINIC_SQL = f"""WITH h AS (
{CODE_HOLDERS_CTE} SELECT * FROM holders),
ranked AS (SELECT clinic_id, code, holders,
  row_number() OVER (PARTITION BY clinic_id ORDER BY holders DESC, code) AS code_rank FROM h)
SELECT clinic_id, CAST(code_rank AS INTEGER) AS code_rank, code, holders FROM ranked WHERE code_rank <= 10
"""

CODE_LIST_COVERAGE_SQL = """
WITH rpm AS (SELECT DISTINCT clinic_id, code FROM code_lists WHERE program = 'RPM' AND clinic_id IS NOT NULL)
SELECT c.clinic_id, count(*) AS rpm_codes,
  coalesce(list_sort(list(c.code) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM device_map d WHERE d.clinic_id = c.clinic_id AND d.code = c.code))), []::VARCHAR[])
    AS codes_without_device,
  coalesce((SELECT list_sort(list(d.entry_no)) FROM device_map d WHERE d.clinic_id = c.clinic_id
     AND NOT EXISTS (SELECT 1 FROM rpm r WHERE r.clinic_id = d.clinic_id AND r.code = d.code)), []::BIGINT[])
    AS unusable_entries
FROM rpm c GROUP BY c.clinic_id
"""

PROVIDER_DIRECTORY_GAPS_SQL = """
WITH names AS (
  SELECT r.clinic_id, r.provider_first_name || ' ' || r.provider_last_name AS provider_full_name
  FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.profile IN ('payer_only', 'wide_codes')
)
SELECT clinic_id, provider_full_name, count(*) AS row_count FROM names n
WHERE provider_full_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM provider_directory p WHERE p.clinic_id = n.clinic_id AND p.name = n.provider_full_name)
GROUP BY clinic_id, provider_full_name
"""

_ROSTER_FIELDS = ("mrn", "first_name", "last_name", "patient_name", "primary_insurance", "secondary_insurance",
                  "home_phone", "cell_phone", "email", "address_line1", "address_line2", "city", "state", "zip",
                  "full_address", "provider_name", "provider_first_name", "provider_last_name", "place_of_service",
                  "facility_name", "diag_1", "diag_2", "diag_3", "diag_4", "last_visit_codes")

VALIDATE_ROSTER_COLUMNS_SQL = """
WITH cells AS (
""" + "\n  UNION ALL ".join(
    f"SELECT clinic_id, '{c}' AS column_name, {c} AS value FROM roster_rows" for c in _ROSTER_FIELDS) + """
),
stats AS (
  SELECT clinic_id, column_name, count(value) AS filled,
    count(*) FILTER (WHERE value IS NOT NULL AND rtrim(value, ' ') = '') AS blank
  FROM cells GROUP BY clinic_id, column_name
),
used AS (SELECT DISTINCT clinic_id, canonical_name FROM header_aliases WHERE canonical_name IS NOT NULL)
SELECT s.clinic_id, s.column_name, u.canonical_name IS NOT NULL AS used, s.filled, s.blank,
  (u.canonical_name IS NULL AND s.filled > 0) AS violation
FROM stats s LEFT JOIN used u ON u.clinic_id = s.clinic_id AND u.canonical_name = s.column_name
"""
