"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(value: Column) -> Column:
    """Trim any white space (not only blanks) from both ends."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def normalise_key_part(value: Column) -> Column:
    """Trim, upper-case and collapse inner white space to one blank; null is empty."""
    return F.upper(F.regexp_replace(strip_space(F.coalesce(value, F.lit(""))), r"\s+", " "))


def source_key(address: Column, postcode: Column) -> Column:
    """Station key of the session feed: ``ADDRESS|POSTCODE``, both normalised."""
    return F.concat_ws("|", normalise_key_part(address), normalise_key_part(postcode))


def escape_like(keyword: str) -> str:
    """Escape LIKE wildcards so a keyword matches literally."""
    return keyword.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def mask_phone(phone: Column) -> Column:
    """Keep the first 3 and last 4 characters of an 11-character phone."""
    return F.when(
        F.char_length(phone) == 11,
        F.concat(F.substring(phone, 1, 3), F.lit("****"), F.substring(phone, 8, 4)),
    ).otherwise(phone)
