"""Normalisation of labels and contact details for storage and comparison."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

PHONE_LENGTH = 15
MIN_PHONE_DIGITS = 7


def truncate_phone(phone: Column | str) -> Column:
    """Truncate a phone number to the stored field width."""
    return substring(phone, 1, PHONE_LENGTH)


def flatten_address(address: Column | str) -> Column:
    """Replace each newline in an address with a comma and a space."""
    return replace(address, lit("\n"), lit(", "))


def normalise_label(label: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return translate(trim(label), string.ascii_uppercase, string.ascii_lowercase)


def normalise_email(email: str) -> Column:
    """Normalise an email address for comparison, returning null if it has no '@'."""
    return when(col(email).contains("@"), normalise_label(email))


def normalise_phone(phone: str) -> Column:
    """Return the digits of a phone number, or null if there are too few to identify a person."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
