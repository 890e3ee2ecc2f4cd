"""Key normalisation: account ids, fiscal keys and fiscal week labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions._cols import ColumnOrName, col


def pad_key(c: ColumnOrName, width: int = 10) -> Column:
    """Left-pad an id with '0' to ``width`` characters; longer ids keep their first ``width``.

    Finance account ids arrive unpadded ('104001') or over-padded; the store
    master holds them padded to ten, and the finance job joins on that form.
    Nothing is trimmed: every character, spaces included, counts.
    """
    return F.lpad(col(c), width, "0")


def fiscal_key(year: ColumnOrName, part: ColumnOrName) -> Column:
    """Sortable seven-digit key from a fiscal year and a quarter or period.

    The year's digits followed by the part padded to three digits, read as an
    integer: 2025 and 2 give 2025002.
    """
    return F.concat(col(year).cast("string"), F.lpad(col(part).cast("string"), 3, "0")).cast("int")


def year_of_fiscal_key(key: int) -> int:
    """The fiscal year encoded in a key built by :func:`fiscal_key`.

    The key is the year's digits followed by three more, so dropping the last
    three digits (rounding toward zero) gives the year back.
    """
    return key // 1000 if key >= 0 else -((-key) // 1000)


def fiscal_year_text(label: ColumnOrName) -> Column:
    """Year part of a ``YYYYWWW`` label: its first four characters, as text."""
    return F.substring(col(label), 1, 4)


def fiscal_week_text(label: ColumnOrName) -> Column:
    """Week part of a ``YYYYWWW`` label: its last three characters, as text."""
    return F.right(col(label), F.lit(3))


def split_fiscal_week(df: DataFrame, label: str = "fisc_yr_wk") -> DataFrame:
    """Add text columns ``fisc_yr`` and ``fisc_wk`` split from a week label."""
    return df.withColumns({"fisc_yr": fiscal_year_text(label), "fisc_wk": fiscal_week_text(label)})


def presence_flag(current_week: ColumnOrName, prior_week: ColumnOrName) -> Column:
    """Which sides of a year-over-year row exist: 'LY' if the current week is null, 'CUR' if the prior is, else 'BOTH'."""
    return (F.when(col(current_week).isNull(), F.lit("LY"))
            .when(col(prior_week).isNull(), F.lit("CUR"))
            .otherwise(F.lit("BOTH")))
