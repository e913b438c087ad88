"""Contact clean-up and provider details, as column expressions and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.functions.text import capitalize_first, is_missing, strip_chars


def capitalized(name: Column) -> Column:
    """First character upper case, the rest lower case; NULL and '' unchanged."""
    return capitalize_first(name)


def cleaned_phones(home: Column, cell: Column, chars: str, strip_cell: bool) -> tuple[Column, Column]:
    """Strip ``chars`` from the home phone (and the cell phone when ``strip_cell``),
    then prefer the cell phone whenever it is neither NULL nor ''."""
    home_clean = strip_chars(home, chars)
    cell_clean = strip_chars(cell, chars) if strip_cell else cell
    contact = F.when(~is_missing(cell_clean), cell_clean).otherwise(home_clean)
    return contact, cell_clean


def filled_email(email: Column, mrn: Column, prefix: Column, domain: Column) -> Column:
    """Replace a NULL or '' email with ``<prefix>+<mrn>@<domain>``; a NULL MRN counts as ''."""
    placeholder = F.concat(prefix, F.lit("+"), F.coalesce(mrn, F.lit("")), F.lit("@"), domain)
    return F.when(is_missing(email), placeholder).otherwise(email)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def directory_by_name(providers: DataFrame) -> DataFrame:
    """One directory row per (clinic_id, name): the one listed first (lowest entry_no)."""
    return (providers.groupBy("clinic_id", F.col("name").alias("_provider_key"))
            .agg(F.min(F.struct("entry_no", "email", "signature")).alias("_provider_entry")))


def attach_directory(df: DataFrame, providers: DataFrame, name_col: str = "provider_full_name") -> DataFrame:
    """Left-join each row's provider name to the clinic's directory; adds _provider_entry.

    The directory side holds one row per name, so the row count never changes.
    """
    directory = directory_by_name(providers).withColumnRenamed("clinic_id", "_provider_clinic")
    cond = (F.col("clinic_id") == F.col("_provider_clinic")) & (F.col(name_col) == F.col("_provider_key"))
    return df.join(directory, cond, "left").drop("_provider_clinic", "_provider_key")
