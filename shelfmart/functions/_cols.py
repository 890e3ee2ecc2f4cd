"""Small shared helpers for Column arguments."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def col(c: ColumnOrName) -> Column:
    """A Column from a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)
