"""Per-row screening rules as boolean columns.

A rule never removes a row: it yields TRUE where the row is rejected and FALSE
otherwise, never NULL. A NULL primary payer, place of service or facility makes
the underlying comparison unknown, so the row passes; an empty string fails.
Rules that depend on a clinic's profile are a CASE over the row's ``profile``
column, so one plan screens every clinic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.functions.text import is_blank, is_missing
from caresift.plans.profiles import OFFICE_PLACE_OF_SERVICE, Profile


def definitely(condition: Column) -> Column:
    """TRUE only where the condition is TRUE; FALSE for FALSE and NULL."""
    return F.coalesce(condition, F.lit(False))


def flag_rows(df: DataFrame, condition: Column, flag: str = "delete") -> DataFrame:
    """Soft delete: set ``flag`` where the condition is TRUE, keep it elsewhere."""
    if flag not in df.columns:
        df = df.withColumn(flag, F.lit(False))
    return df.withColumn(flag, F.when(definitely(condition), F.lit(True)).otherwise(F.col(flag)))


def reset_flags(df: DataFrame, flag: str = "delete") -> DataFrame:
    """Clear the flag on every row."""
    return df.withColumn(flag, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def blank_key(mrn: Column) -> Column:
    """A NULL, empty or spaces-only MRN."""
    return is_blank(mrn)


def primary_payer_rejected(profile: Profile, payer: Column) -> Column:
    """The primary payer misses the profile's Medicare rule (NULL passes)."""
    if profile.primary_pattern is not None:
        return definitely(~payer.like(profile.primary_pattern))
    if profile.primary_values:
        return definitely(~payer.isin(list(profile.primary_values)))
    return F.lit(False)


def secondary_payer_rejected(profile: Profile, payer: Column) -> Column:
    """The secondary payer is missing, or named on the profile's deny list."""
    if profile.secondary == "deny":
        return definitely(is_missing(payer) | any_of(payer.like(p) for p in profile.denied_secondary))
    if profile.secondary == "missing":
        return definitely(is_missing(payer))
    return F.lit(False)


def site_rejected(profile: Profile, place_of_service: Column, facility: Column, clinic_facility: Column) -> Column:
    """The appointment was not an office visit, or not at the clinic's own facility."""
    if profile.site == "place_of_service":
        return definitely(place_of_service != F.lit(OFFICE_PLACE_OF_SERVICE))
    if profile.site == "facility":
        return definitely(facility != clinic_facility)
    return F.lit(False)


def by_profile(profiles: Iterable[Profile], build: Callable[[Profile], Column], otherwise=None,
               key: Callable[[Profile], object] | None = None, profile_col: str = "profile") -> Column:
    """CASE over the row's profile: ``build(p)`` for rows of profile ``p``.

    Profiles with equal ``key(p)`` share one branch, so a rule that several
    profiles apply alike is built and evaluated once.
    """
    groups: dict[object, list[Profile]] = {}
    for p in profiles:
        groups.setdefault(key(p) if key is not None else p.name, []).append(p)
    expr = None
    for members in groups.values():
        value = build(members[0])
        names = [p.name for p in members]
        cond = F.col(profile_col) == F.lit(names[0]) if len(names) == 1 else F.col(profile_col).isin(names)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr
