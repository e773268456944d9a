"""Strict string parsers. Invalid input yields null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, replace, when

# Spark's cast also accepts '1d', 'NaN' and padded strings, so values are validated against this pattern first.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_number(text: Column) -> Column:
    """Parse a table cell as a double. '.500', '+12' and '1,234' are valid; '38:12' is not."""
    without_commas = replace(text, lit(","))
    return when(
        is_full_match(without_commas, DECIMAL_PATTERN),
        without_commas.try_cast("double"),
    )


def to_count(text: Column) -> Column:
    """Parse a string of one to nine digits as an integer."""
    return when(is_full_match(text, "[0-9]{1,9}"), text.try_cast("int"))


def to_year(text: Column) -> Column:
    """Parse a string of exactly four digits as an integer."""
    return when(is_full_match(text, "[0-9]{4}"), text.try_cast("int"))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def leading_date(text: Column) -> Column:
    """Parse the first eight characters as a valid calendar date in yyyyMMdd format."""
    return to_iso_date(
        concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    )


def normalize_percent_header(header: Column) -> Column:
    """Replace '%' with '_pct' so the header can be used as a column name, e.g. 'ft%' becomes 'ft_pct'."""
    return replace(header, lit("%"), lit("_pct"))


def mask_digits(text: Column) -> Column:
    """Replace each run of digits with a single '9', so that '38:12' and '7:05' map to the same pattern."""
    return regexp_replace(text, "[0-9]+", "9")
