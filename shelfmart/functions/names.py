"""Name handling: canonical account names and inactive flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import ColumnOrName, col


def canonical_name(c: ColumnOrName, prefixes: Sequence[str] = ("C&S",)) -> Column:
    """Canonical account name: a name starting with a prefix becomes the prefix, others upper case.

    The prefix test is case-sensitive; upper-casing covers accented letters.
    A null name stays null.
    """
    name = col(c)
    out = None
    for prefix in prefixes:
        cond = name.startswith(prefix)
        out = F.when(cond, F.lit(prefix)) if out is None else out.when(cond, F.lit(prefix))
    return F.upper(name) if out is None else out.otherwise(F.upper(name))


def not_flagged(c: ColumnOrName, marker: str = "INACTIVE") -> Column:
    """True when the upper-cased name does not contain ``marker``; null for a null name.

    Used as a filter, a null name therefore drops the row.
    """
    return ~F.upper(col(c)).contains(marker)


def not_flagged_or_null(c: ColumnOrName, marker: str = "INACTIVE") -> Column:
    """Like :func:`not_flagged`, but a null name passes."""
    name = col(c)
    return name.isNull() | not_flagged(name, marker)
