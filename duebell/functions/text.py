"""Case folding, plus field formatting for the vendor's pipe-delimited files."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

DELIMITER = "|"

# Matches a leading date followed by T or whitespace.
TIMESTAMP_PREFIX_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T\s]"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case(text: Column | str) -> Column:
    """Lowercase a string. An ASCII fast path bypasses the Unicode tables, which take seconds to load."""
    return when(length(text) == octet_length(text), ascii_lower(text)).otherwise(
        lower(text)
    )


def normalize_title(title: Column | str) -> Column:
    """Normalize a title by lowercasing ASCII letters and removing non-alphanumeric ASCII characters."""
    return ascii_lower(regexp_replace(title, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def cut_to_date(text: Column | str) -> Column:
    """Truncate a string with a timestamp-like prefix to its date; leave other strings unchanged."""
    return regexp_replace(text, f"(?s){TIMESTAMP_PREFIX_PATTERN}.*", "$1")


def sanitize_field(text: Column | str, cut_dates: bool = True) -> Column:
    """Sanitize a string for a single-line field in a vendor file.

    Nulls become empty strings, line breaks become a space, and pipes are backslash-escaped. With ``cut_dates``, any
    value with a timestamp-like prefix is truncated to its date, including titles such as ``1999-12-31 party``.
    """
    single_line = regexp_replace(coalesce(text, lit("")), r"[\r\n]+", " ")
    return replace(
        cut_to_date(single_line) if cut_dates else single_line, lit("|"), lit("\\|")
    )


def quote_field(text: Column | str) -> Column:
    """Wrap a field in double quotes if it contains a pipe or double quote, doubling any embedded quotes."""
    return regexp_replace(
        replace(text, lit('"'), lit('""')), r'(?s)^[^|"]*+[|"].*', '"$0"'
    )


def delimited_field(text: Column, cut_dates: bool = True) -> Column:
    """Sanitize and quote a vendor file field. Most values need no change, so a byte search lets them skip the regexes."""
    needs_formatting = substring(text, 5, 1) == "-"
    for character in '\r\n|"':
        needs_formatting |= text.contains(character)
    return when(~needs_formatting, text).otherwise(
        quote_field(sanitize_field(text, cut_dates))
    )


def escape_html(text: Column | str) -> Column:
    """Escape a string for use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text
