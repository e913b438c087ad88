"""Reference SQL (DuckDB dialect) for the screening jobs, used by the tests.

It restates the screening rules row by row, with correlated lookups, so it
shares no code with the Spark plan. ``SCREENED_ROWS_SQL`` is a WITH clause whose
``flagged`` relation holds every roster row of a known clinic with its rule
flags and screened values; the queries below select from it.
"""

from __future__ import annotations

# DuckDB maps case by simple rules; the screening output uses Unicode's full
# mapping. The two letters of the tables that differ are spelled out:
# upper('ß') is 'SS' and lower('İ') is 'i' followed by U+0307.
_FIRST_UPPER = "CASE WHEN left({c}, 1) = 'ß' THEN 'SS' ELSE upper(left({c}, 1)) END"
_REST_LOWER = "lower(replace(substr({c}, 2), 'İ', 'i' || chr(775)))"


def _recased(c: str) -> str:
    return f"({_FIRST_UPPER.format(c=c)} || {_REST_LOWER.format(c=c)})"


def screened_rows_sql(by_file: bool = False, as_of: str = "2026-12-31") -> str:
    """The WITH clause; ``by_file`` decides duplicates within each extract file, ``as_of`` is the enrollment date."""
    batch = ", source_file" if by_file else ""
    batch_match = " AND fr.source_file = b.source_file" if by_file else ""
    return f"""
WITH params AS (
  SELECT clinic_id, profile, code_layout, facility_name AS clinic_facility, email_prefix, email_domain,
         solo_provider_name, solo_provider_email
  FROM clinics
  WHERE profile IN ('payer_only', 'office_visits', 'solo_provider', 'single_facility', 'wide_codes')
),
base AS (
  SELECT r.*, p.profile, p.code_layout, p.clinic_facility, p.email_prefix, p.email_domain,
         p.solo_provider_name, p.solo_provider_email
  FROM roster_rows r JOIN params p ON r.clinic_id = p.clinic_id
),
first_rows AS (
  SELECT clinic_id{batch}, mrn, min(row_id) AS first_row_id FROM base GROUP BY clinic_id{batch}, mrn
),
excluded AS (
  SELECT DISTINCT clinic_id, mrn FROM exclusion_list WHERE mrn IS NOT NULL
),
diag_pieces AS (
  SELECT d.clinic_id, d.mrn, t.piece
  FROM diagnosis_rows d, unnest(string_split(replace(d.code, ' ', ''), ',')) AS t(piece)
  WHERE d.mrn IS NOT NULL AND d.code IS NOT NULL AND t.piece <> ''
),
patient_codes AS (
  SELECT clinic_id, mrn, list_sort(list_distinct(list(piece))) AS codes
  FROM diag_pieces GROUP BY clinic_id, mrn
),
row_codes AS (
  SELECT b.row_id, b.clinic_id,
    CASE WHEN b.profile = 'payer_only' THEN NULL
         WHEN b.code_layout = 'long' THEN pc.codes
         WHEN b.code_layout = 'wide' THEN list_sort(list_distinct(list_filter(
           string_split(replace(coalesce(concat_ws(',', b.diag_1, b.diag_2, b.diag_3, b.diag_4,
                                                   b.last_visit_codes), ''), ' ', ''), ','),
           lambda x: x <> '')))
    END AS codes
  FROM base b LEFT JOIN patient_codes pc ON b.clinic_id = pc.clinic_id AND b.mrn = pc.mrn
),
code_hits AS (
  SELECT rc.row_id, rc.clinic_id, u.code,
    u.code IN (SELECT code FROM code_lists WHERE program = 'CCM') AS is_ccm,
    EXISTS (SELECT 1 FROM code_lists l
            WHERE l.program = 'RPM' AND l.clinic_id = rc.clinic_id AND l.code = u.code) AS is_rpm
  FROM row_codes rc, unnest(rc.codes) AS u(code)
),
row_programs AS (
  SELECT row_id,
    list_sort(list(code) FILTER (WHERE is_ccm)) AS ccm,
    list_sort(list(code) FILTER (WHERE is_rpm)) AS rpm
  FROM code_hits GROUP BY row_id
),
device_pick AS (
  SELECT h.row_id, min(dm.entry_no) AS entry_no
  FROM code_hits h JOIN device_map dm ON dm.clinic_id = h.clinic_id AND dm.code = h.code
  WHERE h.is_rpm GROUP BY h.row_id
),
matched AS (
  SELECT b.*,
    nullif(array_to_string(rc.codes, ', '), '') AS combined_codes,
    nullif(array_to_string(rp.ccm, ', '), '') AS ccm_codes,
    CASE WHEN coalesce(len(rp.ccm), 0) >= 2 THEN 'CCM' END AS ccm_label,
    nullif(array_to_string(rp.rpm, ', '), '') AS rpm_codes,
    CASE WHEN coalesce(len(rp.rpm), 0) >= 1 THEN 'RPM' END AS rpm_label,
    dm.device AS picked_device, dm.data_point AS picked_data_point,
    ex.mrn IS NOT NULL AS is_excluded,
    b.row_id <> fr.first_row_id AS is_duplicate
  FROM base b
  JOIN row_codes rc ON rc.row_id = b.row_id
  LEFT JOIN row_programs rp ON rp.row_id = b.row_id
  LEFT JOIN device_pick dp ON dp.row_id = b.row_id
  LEFT JOIN device_map dm ON dm.entry_no = dp.entry_no
  LEFT JOIN excluded ex ON ex.clinic_id = b.clinic_id AND ex.mrn = b.mrn
  JOIN first_rows fr ON fr.clinic_id = b.clinic_id AND fr.mrn IS NOT DISTINCT FROM b.mrn{batch_match}
),
judged AS (
  SELECT m.*,
    (m.mrn IS NULL OR trim(m.mrn, ' ') = '') AS is_blank,
    CASE m.profile
      WHEN 'payer_only' THEN coalesce(m.primary_insurance <> 'MEDICARE A AND B', false)
      WHEN 'office_visits' THEN coalesce(NOT starts_with(m.primary_insurance, 'Medicare'), false)
      WHEN 'solo_provider' THEN coalesce(NOT starts_with(m.primary_insurance, 'MCR MEDICARE'), false)
      WHEN 'single_facility' THEN coalesce(m.primary_insurance NOT IN ('MEDICARE', 'Medicare Railroad'), false)
      WHEN 'wide_codes' THEN coalesce(NOT starts_with(m.primary_insurance, 'MEDICARE'), false)
    END AS bad_primary,
    CASE
      WHEN m.profile IN ('payer_only', 'wide_codes') THEN
        m.secondary_insurance IS NULL OR m.secondary_insurance = ''
        OR contains(m.secondary_insurance, 'TRICARE') OR contains(m.secondary_insurance, 'ChampVA')
        OR contains(m.secondary_insurance, 'MEDICAID') OR contains(m.secondary_insurance, 'BLUE CROSS BLUE SHIELD SC')
      WHEN m.profile = 'office_visits' THEN
        m.secondary_insurance IS NULL OR m.secondary_insurance = ''
        OR contains(m.secondary_insurance, 'Tricare') OR starts_with(m.secondary_insurance, 'ChampVA')
        OR starts_with(m.secondary_insurance, 'Medicaid') OR starts_with(m.secondary_insurance, 'MEDICAID')
        OR contains(m.secondary_insurance, 'BLUE CROSS BLUE SHIELD SC')
      WHEN m.profile = 'solo_provider' THEN m.secondary_insurance IS NULL OR m.secondary_insurance = ''
      ELSE false
    END AS bad_secondary,
    CASE
      WHEN m.profile = 'office_visits' THEN coalesce(m.place_of_service <> '11', false)
      WHEN m.profile = 'single_facility' THEN coalesce(m.facility_name <> m.clinic_facility, false)
      ELSE false
    END AS bad_site,
    (m.profile <> 'payer_only' AND m.ccm_label IS NULL AND m.rpm_label IS NULL) AS is_unqualified,
    CASE WHEN m.profile = 'single_facility' THEN replace(m.home_phone, '-', '')
         ELSE replace(replace(replace(replace(m.home_phone, '(', ''), ')', ''), '-', ''), ' ', '') END AS home_stripped,
    CASE WHEN m.profile = 'single_facility' THEN replace(m.cell_phone, '-', '') ELSE m.cell_phone END AS cell_out,
    CASE WHEN m.profile IN ('payer_only', 'wide_codes')
         THEN m.provider_first_name || ' ' || m.provider_last_name
         WHEN m.profile = 'solo_provider' THEN m.solo_provider_name END AS full_name
  FROM matched m
),
flagged AS (
  SELECT j.row_id, j.clinic_id, j.mrn,
    CASE WHEN j.profile = 'solo_provider' THEN j.first_name ELSE {_recased('j.first_name')} END AS first_name,
    CASE WHEN j.profile = 'solo_provider' THEN j.last_name ELSE {_recased('j.last_name')} END AS last_name,
    j.patient_name, j.primary_insurance, j.secondary_insurance,
    CASE WHEN j.cell_out IS NOT NULL AND j.cell_out <> '' THEN j.cell_out ELSE j.home_stripped END AS home_phone,
    j.cell_out AS cell_phone,
    CASE WHEN j.email IS NULL OR j.email = ''
         THEN j.email_prefix || '+' || coalesce(j.mrn, '') || '@' || j.email_domain ELSE j.email END AS email,
    j.full_name AS provider_full_name,
    CASE WHEN j.profile = 'solo_provider' THEN j.solo_provider_email
         WHEN j.profile IN ('payer_only', 'wide_codes') THEN
           (SELECT pd.email FROM provider_directory pd
            WHERE pd.clinic_id = j.clinic_id AND pd.name = j.full_name ORDER BY pd.entry_no LIMIT 1)
    END AS provider_email,
    CASE WHEN j.profile = 'wide_codes' THEN
           (SELECT pd.signature FROM provider_directory pd
            WHERE pd.clinic_id = j.clinic_id AND pd.name = j.full_name ORDER BY pd.entry_no LIMIT 1)
    END AS provider_signature,
    '{as_of}' AS enrollment_date,
    j.combined_codes AS combined_diagnoses,
    j.ccm_codes AS ccm_filtered_diagnoses,
    j.ccm_label AS ccm_qualified,
    j.rpm_codes AS rpm_filtered_diagnoses,
    j.rpm_label AS rpm_qualified,
    CASE WHEN j.rpm_label = 'RPM' THEN 'Monitoring Physiological Data' END AS rpm_monitoring_reason,
    CASE WHEN j.rpm_label IS NULL THEN NULL
         WHEN j.code_layout = 'long' THEN j.picked_device
         WHEN j.picked_data_point = 'Blood Pressure' THEN 'Blood Pressure Monitor'
         WHEN j.picked_data_point = 'Blood Glucose' THEN 'Glucose Meter'
         WHEN j.picked_data_point IN ('Oxygen Saturation', 'Oxygen Satuation') THEN 'Pulse Oximeter'
    END AS rpm_device,
    CASE WHEN j.rpm_label IS NULL THEN NULL
         WHEN j.code_layout = 'wide' THEN j.picked_data_point
         WHEN j.picked_device = 'Blood Pressure Monitor' THEN 'Blood Pressure'
         WHEN j.picked_device = 'Glucose Meter' THEN 'Blood Glucose'
         WHEN j.picked_device = 'Pulse Oximeter' THEN 'Oxygen Saturation'
    END AS rpm_data_point,
    j.is_excluded, j.is_duplicate, j.is_blank, j.bad_primary, j.bad_secondary, j.bad_site, j.is_unqualified,
    (j.is_excluded OR j.is_duplicate OR j.is_blank OR j.bad_primary OR j.bad_secondary OR j.bad_site
     OR j.is_unqualified) AS "delete",
    j.profile, j.code_layout, j.source_file, j.email AS roster_email, j.address_line1, j.address_line2, j.city,
    j.state, j.zip, j.full_address,
    j.provider_name, j.extracted_at
  FROM judged j
)
"""


SCREENED_ROWS_SQL = screened_rows_sql()
SCREENED_BY_FILE_SQL = screened_rows_sql(by_file=True)

SCREENED_OUTPUT = """row_id, clinic_id, mrn, first_name, last_name, patient_name, primary_insurance,
  secondary_insurance, home_phone, cell_phone, email, provider_full_name, provider_email, provider_signature,
  enrollment_date, combined_diagnoses, ccm_filtered_diagnoses, ccm_qualified, rpm_filtered_diagnoses,
  rpm_qualified, rpm_monitoring_reason, rpm_device, rpm_data_point"""


def _kept_of(profile: str) -> str:
    return f"{SCREENED_ROWS_SQL} SELECT {SCREENED_OUTPUT} FROM flagged WHERE profile = '{profile}' AND NOT \"delete\""


SCREEN_PAYER_ONLY_SQL = _kept_of("payer_only")
SCREEN_OFFICE_VISITS_SQL = _kept_of("office_visits")
SCREEN_SOLO_PROVIDER_SQL = _kept_of("solo_provider")
SCREEN_SINGLE_FACILITY_SQL = _kept_of("single_facility")
SCREEN_WIDE_CODES_SQL = f"{SCREENED_ROWS_SQL} SELECT {SCREENED_OUTPUT}, \"delete\" FROM flagged WHERE profile = 'wide_codes'"
SCREEN_ALL_CLINICS_SQL = f"{SCREENED_ROWS_SQL} SELECT {SCREENED_OUTPUT} FROM flagged WHERE NOT \"delete\""
PAYER_SCREEN_SQL = (f"{SCREENED_ROWS_SQL} SELECT row_id, clinic_id, mrn, primary_insurance, secondary_insurance "
                    "FROM flagged WHERE profile = 'payer_only' AND NOT \"delete\"")
