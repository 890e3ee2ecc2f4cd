"""Run anchors: the dates and fiscal keys one refresh is built around.

They are small global maxima. Each is computed with one narrow aggregation
(two or three columns of one table), brought to the driver as a scalar and
passed on as a literal, so Spark can push the date and year bounds that depend
on them into the Parquet scans of the fact tables.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.functions import fiscal_key, is_numeric_text, year_of_fiscal_key
from shelfmart.operators import (
    common_data_date,
    date_window,
    filter_business_units,
    period_end_date,
)
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.sources import Inputs


@dataclass(frozen=True)
class RunAnchors:
    """Dates and keys of one refresh; any of them can be None when its input is empty."""

    run_date: datetime.date | None
    latest_yr: int | None
    latest_qtr_key: int | None
    latest_pd_key: int | None
    period_end: datetime.date | None
    invalid_values: int = 0

    @property
    def year_of_latest_qtr(self) -> int | None:
        return None if self.latest_qtr_key is None else year_of_fiscal_key(self.latest_qtr_key)


def finance_maxima(tracker: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row over the reported units: latest fiscal year, quarter key and period key of closed rows,
    and the rows of any year or flag whose value under a reported measure is no number."""
    rows = filter_business_units(tracker, rules.business_units)
    closed = lambda key: F.max(F.when(F.col("ytd_ytg_cd") == rules.closed_period_flag, key))
    readable = F.coalesce(is_numeric_text("actl_meas_val"), F.lit(True)) & F.coalesce(is_numeric_text("actl_yr_ago_meas_val"), F.lit(True))
    reported = F.col("meas_nm").isin(*[measure for measure, _, _ in rules.measures])
    return rows.agg(
        closed(F.col("fisc_yr")).alias("latest_yr"),
        closed(fiscal_key("fisc_yr", "fisc_qtr")).alias("latest_qtr_key"),
        closed(fiscal_key("fisc_yr", "fisc_pd")).alias("latest_pd_key"),
        F.count_if(reported & ~readable).alias("invalid_values"))


def require_numbers(invalid_values: int) -> None:
    """Fail a run whose tracker has rows with unreadable values (``finance_maxima`` counts them)."""
    if invalid_values:
        raise ValueError(f"sales_tracker: {invalid_values} rows hold values that are not numbers")


def compute_run_date(pos: DataFrame, rules: Rules = DEFAULT_RULES) -> datetime.date | None:
    """The reporting date as a Python value (one scalar reaches the driver)."""
    return common_data_date(pos, rules).first()["run_date"]


def compute_anchors(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> RunAnchors:
    """Compute every anchor of a refresh with three small aggregations."""
    run_date = compute_run_date(inputs.pos_sales, rules)
    fin = finance_maxima(inputs.sales_tracker, rules).first()
    period_end = period_end_date(inputs.fiscal_calendar, fin["latest_pd_key"]).first()["fisc_wk_end_dt"]
    return RunAnchors(run_date=run_date, latest_yr=fin["latest_yr"], latest_qtr_key=fin["latest_qtr_key"],
                      latest_pd_key=fin["latest_pd_key"], period_end=period_end,
                      invalid_values=fin["invalid_values"])


RUN_ANCHORS_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("cur_from", T.DateType()),
    T.StructField("prior_from", T.DateType()),
    T.StructField("prior_to", T.DateType()),
    T.StructField("latest_yr", T.IntegerType()),
    T.StructField("latest_qtr_key", T.IntegerType()),
    T.StructField("latest_pd_key", T.IntegerType()),
    T.StructField("period_end", T.DateType()),
])


def run_anchors_frame(spark: SparkSession, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The anchors as a one-row DataFrame, with the window dates, for checking a run before it starts."""
    cur = date_window(anchors.run_date, rules.current_window_days)
    prior = date_window(anchors.run_date, rules.prior_window_days)
    row = (anchors.run_date, cur[0] if cur else None, prior[0] if prior else None,
           prior[1] if prior else None, anchors.latest_yr, anchors.latest_qtr_key,
           anchors.latest_pd_key, anchors.period_end)
    return spark.createDataFrame([row], RUN_ANCHORS_SCHEMA)
