"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign a zero-based fold that other systems can reproduce: CRC-32 of the key as a string, modulo ``n_folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n_folds


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` excluding ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]
