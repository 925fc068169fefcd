"""Parse and normalize user-entered phone numbers, languages, notice channels and address lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    lit,
    regexp_replace,
    rlike,
    split,
    substring,
    when,
)

NATIONAL_NUMBER_DIGITS = 10


def normalize_phone(number: Column | str) -> Column:
    """Normalize a phone number for export: keep only digits and drop the country code 1 from 11-digit numbers."""
    return regexp_replace(regexp_replace(number, "[^0-9]+", ""), "^1(?=[0-9]{10}$)", "")


def strip_phone(number: Column | str) -> Column:
    """Strip hyphens, parentheses and whitespace from a phone number for use in a message subject."""
    return regexp_replace(number, r"[-\s()]", "")


def language_code(locale: Column | str) -> Column:
    """Extract the language code (the first two characters) from a locale."""
    return substring(locale, 1, 2)


def mentions_channel(channels: Column | str, channel: str = "sms") -> Column:
    """Return whether a channel list contains ``channel`` as a substring, ignoring ASCII case."""
    return rlike(channels, lit(f"(?i){re.escape(channel)}"))


def recipient_list(addresses: Column | str) -> Column:
    """Split a comma-separated list, dropping trailing empty entries and deduplicating in first-seen order."""
    normalized = regexp_replace(regexp_replace(addresses, r"\s*,\s*", ","), r",+\z", "")
    return when(normalized != "", array_distinct(split(normalized, ","))).otherwise(
        array()
    )
