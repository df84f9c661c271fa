"""Parsing and validation of delimited text fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, get, lit, nullif, split, when

# Casts are too lenient for validation: they accept "NaN", "4d" and hexadecimal floats.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_INTEGER_PATTERN = rf"^{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}\z"
_NUMBER_PATTERN = rf"^{_PADDING_PATTERN}[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"
_PADDING_CHARACTERS = "".join(map(chr, range(0x21)))


def split_fields(line: str, separator: str, num_fields: int) -> list[Column]:
    """Return the first `num_fields` fields of a line, with null for missing ones. Quotes are treated as plain text."""
    if not separator:
        raise ValueError("the separator must not be empty")
    escaped_separator = re.sub(r"[\\.^$|?*+()\[\]{}]", r"\\\g<0>", separator)
    fields = split(line, escaped_separator, num_fields + 1)
    return [get(fields, index) for index in range(num_fields)]


def parse_text(field: Column) -> Column:
    """Trim leading and trailing spaces and control characters; return null if the result is empty."""
    return nullif(btrim(field, lit(_PADDING_CHARACTERS)), lit(""))


def parse_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null if invalid or out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null if invalid."""
    value = field.try_cast("double")
    return when(field.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)
