"""Strict CSV field parsing: values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.numeric import as_column

# Expected format of each type in the raw files. A plain cast would also accept "NaN", "1e3", " 7" or a bare date.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z",
    "bigint": r"\A-?\d+\z",
    "double": r"\A-?\d+(?:\.\d+)?\z",
}

# Matches a whole double-quoted field and captures its content, unless it contains a comma.
_QUOTED_FIELD = r'(?<![^,])"(?:([^",]*)|[^"]*)"(?![^,])'


def strip_carriage_return(line: Column | str) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, removing enclosing quotes.

    A quoted field containing commas keeps its position but becomes empty, since it cannot be a valid number,
    timestamp or required column name.
    """
    line = as_column(line)
    return F.split(
        F.when(
            line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "$1")
        ).otherwise(line),
        ",",
    )


def parse_field(raw_value: Column, data_type: str) -> Column:
    """Cast a field to the SQL type ``data_type``, returning null if it is missing, malformed or out of range."""
    return F.when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )
