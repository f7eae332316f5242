"""Null checks and text normalization.

Only U+0020 counts as a space, and Unicode normalization is never applied.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def is_blank(value: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces. Null input returns null."""
    return F.trim(value) == ""


def normalize_text(value: Column | str) -> Column:
    """Trim and lowercase a string for case-insensitive matching."""
    return F.lower(F.trim(value))
