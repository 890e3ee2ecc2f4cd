"""Row filters of the mart. Each keeps repeated rows and leaves columns unchanged."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import fiscal_key, not_flagged
from shelfmart.rules import DEFAULT_RULES, Rules


def filter_business_units(df: DataFrame, units: Sequence[str] = DEFAULT_RULES.business_units) -> DataFrame:
    """Keep rows whose ``dp_bu_cd`` is exactly one of ``units`` (a null unit fails)."""
    return df.where(F.col("dp_bu_cd").isin(*units))


def eligible_customers(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store records with an external store code and a reported sales channel.

    The code must be non-blank once spaces are trimmed (only the space
    character is trimmed, so a tab passes); the upper-cased channel must not be
    an excluded one. A null in either column fails.
    """
    return customers.where(
        (F.trim(F.col("tdlinx_nbr")) != "")
        & ~F.upper(F.col("hier_d_sales_mgmt_a_nm")).isin(*rules.excluded_channels))


def exclude_inactive(df: DataFrame, columns: Sequence[str] = ("sold_to_nm", "plan_to_nm"),
                     marker: str = DEFAULT_RULES.inactive_marker) -> DataFrame:
    """Drop rows where any of ``columns`` contains ``marker`` in any case, or is null."""
    cond = None
    for c in columns:
        cond = not_flagged(c, marker) if cond is None else cond & not_flagged(c, marker)
    return df.where(cond)


def require_key(df: DataFrame, column: str = "plan_to_nbr") -> DataFrame:
    """Drop rows whose ``column`` is null; an empty string passes."""
    return df.where(F.col(column).isNotNull())


def date_window(run_date: datetime.date | None, days: tuple[int, int]):
    """Inclusive (from, to) dates ``days`` = (from_days, to_days) before ``run_date``."""
    if run_date is None:
        return None
    far, near = days
    return run_date - datetime.timedelta(days=far), run_date - datetime.timedelta(days=near)


def in_window(run_date: datetime.date | None, days: tuple[int, int], column: str = "fisc_dt"):
    """Condition: ``column`` lies in the inclusive window; always false without a run date.

    The bounds are literals, so Spark pushes the condition into the Parquet scan.
    """
    bounds = date_window(run_date, days)
    if bounds is None:
        return F.lit(False)
    return F.col(column).between(F.lit(bounds[0]), F.lit(bounds[1]))


def trailing_window(pos: DataFrame, run_date: datetime.date | None,
                    days: tuple[int, int] = DEFAULT_RULES.current_window_days) -> DataFrame:
    """POS rows whose sale date lies ``days`` before ``run_date``, both ends included.

    Every source counts. Null dates never qualify; without a run date the
    result is empty.
    """
    return pos.where(in_window(run_date, days))


def closed_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finance rows flagged exactly as closed (``YTD``)."""
    return df.where(F.col("ytd_ytg_cd") == rules.closed_period_flag)


def latest_period(tracker: DataFrame, latest_qtr_key: int | None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed finance rows of the reported units in the quarter ``latest_qtr_key``.

    ``latest_qtr_key`` is the global maximum of the quarter key over closed
    rows (see :func:`shelfmart.plans.anchors.compute_anchors`); its year and
    quarter are plain filters, which Spark pushes into the scan. Adds ``fisc_yr_qtr``.
    """
    rows = closed_rows(filter_business_units(tracker, rules.business_units), rules)
    rows = rows.withColumn("fisc_yr_qtr", fiscal_key("fisc_yr", "fisc_qtr"))
    if latest_qtr_key is None:
        return rows.where(F.lit(False))
    year, quarter = divmod(latest_qtr_key, 1000)
    return rows.where((F.col("fisc_yr") == year) & (F.col("fisc_qtr") == quarter))
