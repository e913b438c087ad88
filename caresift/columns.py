"""Column names shared by the staged roster, the screening output and the jobs."""

# The canonical roster columns, in staging order, from the patient key to the
# last-visit code list. Clinic extracts map their own headers onto these.
ROSTER_FIELDS = [
    "mrn", "first_name", "last_name", "patient_name",
    "primary_insurance", "secondary_insurance",
    "home_phone", "cell_phone", "email",
    "address_line1", "address_line2", "city", "state", "zip", "full_address",
    "provider_name", "provider_first_name", "provider_last_name",
    "place_of_service", "facility_name",
    "diag_1", "diag_2", "diag_3", "diag_4", "last_visit_codes",
]

# The working columns a screening run fills, in output order.
WORKING_COLUMNS = [
    "provider_full_name", "provider_email", "provider_signature",
    "enrollment_date",
    "combined_diagnoses",
    "ccm_filtered_diagnoses", "ccm_qualified",
    "rpm_filtered_diagnoses", "rpm_qualified",
    "rpm_monitoring_reason", "rpm_device", "rpm_data_point",
]

# One screened roster row.
SCREENED_COLUMNS = [
    "row_id", "clinic_id", "mrn", "first_name", "last_name", "patient_name",
    "primary_insurance", "secondary_insurance", "home_phone", "cell_phone", "email",
] + WORKING_COLUMNS

WIDE_CODE_COLUMNS = ["diag_1", "diag_2", "diag_3", "diag_4", "last_visit_codes"]
