"""Declarative screening profiles.

A clinic's row in ``clinics`` names one of these profiles and supplies its own
values (facility, email prefix and domain, solo provider). Adding a clinic means
adding data; adding a kind of clinic means adding a ``Profile`` value here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Home-phone punctuation removed by most profiles, and the dash-only rule.
HOME_PUNCTUATION = "()- "
DASH = "-"

# Secondary payers denied by payer_only and wide_codes clinics (SQL LIKE patterns).
DENIED_SECONDARY_BROAD = ("%TRICARE%", "%ChampVA%", "%MEDICAID%", "%BLUE CROSS BLUE SHIELD SC%")
# Secondary payers denied by office_visits clinics (SQL LIKE patterns).
DENIED_SECONDARY_OFFICE = ("%Tricare%", "ChampVA%", "Medicaid%", "MEDICAID%", "%BLUE CROSS BLUE SHIELD SC%")

# The place-of-service code of an office visit.
OFFICE_PLACE_OF_SERVICE = "11"

# Device to the data point it measures, and data point to device; the second
# accepts the misspelling 'Oxygen Satuation' found in device maps.
DEVICE_DATA_POINTS = {
    "Blood Pressure Monitor": "Blood Pressure",
    "Glucose Meter": "Blood Glucose",
    "Pulse Oximeter": "Oxygen Saturation",
}
DATA_POINT_DEVICES = {
    "Blood Pressure": "Blood Pressure Monitor",
    "Blood Glucose": "Glucose Meter",
    "Oxygen Saturation": "Pulse Oximeter",
    "Oxygen Satuation": "Pulse Oximeter",
}

MONITORING_REASON = "Monitoring Physiological Data"
CCM_LABEL = "CCM"
RPM_LABEL = "RPM"
CCM_MIN_CODES = 2
RPM_MIN_CODES = 1


@dataclass(frozen=True)
class Profile:
    """The rules one kind of clinic applies.

    primary_pattern / primary_values: the primary payer must match the LIKE
    pattern, or be one of the exact names; a NULL payer always passes.
    secondary: 'deny' rejects NULL, '' and any ``denied_secondary`` pattern;
    'missing' rejects only NULL and ''; None checks nothing.
    site: 'place_of_service' keeps code 11 (or NULL); 'facility' keeps the
    clinic's own facility (or NULL); None checks nothing.
    provider: 'directory' looks the provider up by full name, 'solo' gives
    every row the clinic's one provider, None leaves the provider empty.
    """

    name: str
    primary_pattern: str | None = None
    primary_values: tuple[str, ...] = ()
    secondary: str | None = None
    denied_secondary: tuple[str, ...] = ()
    site: str | None = None
    uses_codes: bool = True
    recase_names: bool = True
    phone_chars: str = HOME_PUNCTUATION
    strip_cell_phone: bool = False
    provider: str | None = None
    provider_signature: bool = False
    returns_all_rows: bool = False


PAYER_ONLY = Profile(
    name="payer_only",
    primary_values=("MEDICARE A AND B",),
    secondary="deny",
    denied_secondary=DENIED_SECONDARY_BROAD,
    uses_codes=False,
    provider="directory",
)

OFFICE_VISITS = Profile(
    name="office_visits",
    primary_pattern="Medicare%",
    secondary="deny",
    denied_secondary=DENIED_SECONDARY_OFFICE,
    site="place_of_service",
)

SOLO_PROVIDER = Profile(
    name="solo_provider",
    primary_pattern="MCR MEDICARE%",
    secondary="missing",
    recase_names=False,
    provider="solo",
)

SINGLE_FACILITY = Profile(
    name="single_facility",
    primary_values=("MEDICARE", "Medicare Railroad"),
    site="facility",
    phone_chars=DASH,
    strip_cell_phone=True,
)

WIDE_CODES = Profile(
    name="wide_codes",
    primary_pattern="MEDICARE%",
    secondary="deny",
    denied_secondary=DENIED_SECONDARY_BROAD,
    provider="directory",
    provider_signature=True,
    returns_all_rows=True,
)

PROFILES = {p.name: p for p in (PAYER_ONLY, OFFICE_VISITS, SOLO_PROVIDER, SINGLE_FACILITY, WIDE_CODES)}
