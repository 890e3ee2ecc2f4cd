"""Validation of numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import ColumnOrName, col

# Plain decimal or exponent notation with an optional sign, or NaN / Infinity
# in any case, with surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*$"


def is_numeric_text(c: ColumnOrName) -> Column:
    """True when the text reads as a number; null for null."""
    return col(c).rlike(NUMERIC_TEXT)


def read_number(c: ColumnOrName) -> Column:
    """The text as a double, null for null; any other text that is no number fails the job.

    A plain cast would read ``12d`` as 12.
    """
    value = col(c)
    failure = F.raise_error(F.concat(F.lit("not a number: "), value)).cast("double")
    return F.when(value.isNull() | is_numeric_text(value), value.cast("double")).otherwise(failure)
