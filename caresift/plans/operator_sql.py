"""Reference SQL (DuckDB dialect) for the single-rule jobs, used by the tests."""

from __future__ import annotations

from caresift.plans.screening_sql import SCREENED_ROWS_SQL, _recased

FLAG_EXCLUDED_SQL = """
SELECT r.row_id, r.clinic_id,
  EXISTS (SELECT 1 FROM exclusion_list e WHERE e.clinic_id = r.clinic_id AND e.mrn = r.mrn) AS excluded
FROM roster_rows r
"""

FLAG_DUPLICATES_SQL = """
SELECT r.row_id, r.clinic_id, r.mrn,
  EXISTS (SELECT 1 FROM roster_rows o WHERE o.clinic_id = r.clinic_id
          AND o.mrn IS NOT DISTINCT FROM r.mrn AND o.row_id < r.row_id) AS duplicate
FROM roster_rows r
"""

FLAG_BLANK_KEY_SQL = "SELECT row_id, mrn, (mrn IS NULL OR ltrim(mrn, ' ') = '') AS blank FROM roster_rows"

IDENTITY_SCREEN_SQL = """
SELECT r.row_id, r.clinic_id, r.mrn FROM roster_rows r
WHERE NOT EXISTS (SELECT 1 FROM exclusion_list e WHERE e.clinic_id = r.clinic_id AND e.mrn = r.mrn)
  AND NOT EXISTS (SELECT 1 FROM roster_rows o WHERE o.clinic_id = r.clinic_id
                  AND o.mrn IS NOT DISTINCT FROM r.mrn AND o.row_id < r.row_id)
  AND NOT (r.mrn IS NULL OR ltrim(r.mrn, ' ') = '')
"""

FLAG_PRIMARY_PAYER_SQL = """
SELECT r.row_id, r.clinic_id,
  CASE c.profile
    WHEN 'payer_only' THEN coalesce(r.primary_insurance <> 'MEDICARE A AND B', false)
    WHEN 'office_visits' THEN coalesce(NOT starts_with(r.primary_insurance, 'Medicare'), false)
    WHEN 'solo_provider' THEN coalesce(NOT starts_with(r.primary_insurance, 'MCR MEDICARE'), false)
    WHEN 'wide_codes' THEN coalesce(NOT starts_with(r.primary_insurance, 'MEDICARE'), false)
  END AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
WHERE c.profile IN ('payer_only', 'office_visits', 'solo_provider', 'wide_codes')
"""

FLAG_PAYER_VALUES_SQL = """
SELECT r.row_id, r.clinic_id, coalesce(r.primary_insurance NOT IN ('MEDICARE', 'Medicare Railroad'), false) AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.profile = 'single_facility'
"""

FLAG_DENIED_PAYER_SQL = """
SELECT r.row_id, r.clinic_id,
  r.secondary_insurance IS NULL OR r.secondary_insurance = '' OR
  CASE WHEN c.profile = 'office_visits' THEN
         contains(r.secondary_insurance, 'Tricare') OR starts_with(r.secondary_insurance, 'ChampVA')
         OR starts_with(r.secondary_insurance, 'Medicaid') OR starts_with(r.secondary_insurance, 'MEDICAID')
         OR contains(r.secondary_insurance, 'BLUE CROSS BLUE SHIELD SC')
       ELSE contains(r.secondary_insurance, 'TRICARE') OR contains(r.secondary_insurance, 'ChampVA')
         OR contains(r.secondary_insurance, 'MEDICAID') OR contains(r.secondary_insurance, 'BLUE CROSS BLUE SHIELD SC')
  END AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
WHERE c.profile IN ('payer_only', 'wide_codes', 'office_visits')
"""

FLAG_MISSING_SECONDARY_SQL = """
SELECT r.row_id, r.clinic_id, (r.secondary_insurance IS NULL OR r.secondary_insurance = '') AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.profile = 'solo_provider'
"""

FLAG_PLACE_OF_SERVICE_SQL = """
SELECT r.row_id, r.clinic_id, coalesce(r.place_of_service <> '11', false) AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.profile = 'office_visits'
"""

FLAG_OTHER_FACILITY_SQL = """
SELECT r.row_id, r.clinic_id, coalesce(r.facility_name <> c.facility_name, false) AS rejected
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.profile = 'single_facility'
"""

PATIENT_CODE_SETS_SQL = """
WITH pieces AS (
  SELECT d.clinic_id, d.mrn, unnest(string_split(replace(coalesce(d.code, ''), ' ', ''), ',')) AS piece
  FROM diagnosis_rows d WHERE d.mrn IS NOT NULL
)
SELECT clinic_id, mrn,
  nullif(array_to_string(list_sort(list_distinct(list(piece) FILTER (WHERE piece <> ''))), ', '), '')
    AS combined_diagnoses
FROM pieces GROUP BY clinic_id, mrn
"""

ATTACH_CODES_SQL = f"""
WITH sets AS ({PATIENT_CODE_SETS_SQL})
SELECT r.row_id, r.clinic_id, r.mrn, s.combined_diagnoses
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
LEFT JOIN sets s ON s.clinic_id = r.clinic_id AND s.mrn = r.mrn
WHERE c.code_layout = 'long'
"""

WIDE_CODE_SETS_SQL = """
SELECT r.row_id, r.clinic_id,
  nullif(array_to_string(list_sort(list_distinct(list_filter(string_split(replace(
    coalesce(concat_ws(',', r.diag_1, r.diag_2, r.diag_3, r.diag_4, r.last_visit_codes), ''), ' ', ''), ','),
    lambda x: x <> ''))), ', '), '') AS combined_diagnoses
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id WHERE c.code_layout = 'wide'
"""


def _from_flagged(columns: str, where: str) -> str:
    return f"{SCREENED_ROWS_SQL} SELECT {columns} FROM flagged WHERE {where}"


MATCH_CCM_CODES_SQL = _from_flagged("row_id, clinic_id, ccm_filtered_diagnoses", "code_layout IN ('long', 'wide')")
MATCH_RPM_CODES_SQL = _from_flagged("row_id, clinic_id, rpm_filtered_diagnoses", "code_layout IN ('long', 'wide')")
QUALIFY_PROGRAMS_SQL = _from_flagged("row_id, clinic_id, ccm_qualified, rpm_qualified, rpm_monitoring_reason",
                                     "code_layout IN ('long', 'wide')")
FLAG_UNQUALIFIED_SQL = _from_flagged(
    "row_id, clinic_id, ccm_qualified, rpm_qualified, (ccm_qualified IS NULL AND rpm_qualified IS NULL) AS rejected",
    "code_layout IN ('long', 'wide')")
ASSIGN_DEVICE_SQL = _from_flagged("row_id, clinic_id, rpm_device, rpm_data_point", "code_layout = 'long'")
ASSIGN_DATA_POINT_SQL = _from_flagged("row_id, clinic_id, rpm_data_point, rpm_device", "code_layout = 'wide'")

CAPITALIZE_NAMES_SQL = f"""
SELECT r.row_id, {_recased('r.first_name')} AS first_name, {_recased('r.last_name')} AS last_name
FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
WHERE c.profile IN ('payer_only', 'office_visits', 'single_facility', 'wide_codes')
"""

CLEAN_PHONES_SQL = """
WITH p AS (
  SELECT r.row_id,
    CASE WHEN c.profile = 'single_facility' THEN replace(r.home_phone, '-', '')
         ELSE replace(replace(replace(replace(r.home_phone, '(', ''), ')', ''), '-', ''), ' ', '') END AS home,
    CASE WHEN c.profile = 'single_facility' THEN replace(r.cell_phone, '-', '') ELSE r.cell_phone END AS cell
  FROM roster_rows r LEFT JOIN clinics c ON c.clinic_id = r.clinic_id
)
SELECT row_id, CASE WHEN cell IS NOT NULL AND cell <> '' THEN cell ELSE home END AS home_phone, cell AS cell_phone
FROM p
"""

FILL_EMAIL_SQL = """
SELECT r.row_id,
  CASE WHEN r.email IS NULL OR r.email = ''
       THEN c.email_prefix || '+' || coalesce(r.mrn, '') || '@' || c.email_domain ELSE r.email END AS email
FROM roster_rows r LEFT JOIN clinics c ON c.clinic_id = r.clinic_id
"""

ATTACH_PROVIDER_SQL = """
WITH r AS (
  SELECT r.row_id, r.clinic_id, c.profile, r.provider_first_name || ' ' || r.provider_last_name AS full_name
  FROM roster_rows r JOIN clinics c ON c.clinic_id = r.clinic_id
  WHERE c.profile IN ('payer_only', 'wide_codes')
),
firsts AS (
  SELECT clinic_id, name, min(entry_no) AS entry_no FROM provider_directory GROUP BY clinic_id, name
)
SELECT r.row_id, r.full_name AS provider_full_name, pd.email AS provider_email,
  CASE WHEN r.profile = 'wide_codes' THEN pd.signature END AS provider_signature
FROM r LEFT JOIN firsts f ON f.clinic_id = r.clinic_id AND f.name = r.full_name
LEFT JOIN provider_directory pd ON pd.entry_no = f.entry_no
"""
