"""Aggregations of the mart.

All sums are built-in, JVM-side aggregates, so Spark combines rows map-side
before every shuffle. Long-format finance measures are turned into wide
columns with conditional sums rather than ``pivot``: an absent measure then
adds 0, and the text value of a row is cast only when its measure is reported.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import fiscal_key, fiscal_week_text, fiscal_year_text, pad_key, read_number
from shelfmart.operators.filters import eligible_customers, filter_business_units, in_window
from shelfmart.rules import DEFAULT_RULES, Rules

PIVOT_KEYS = ("plan_to_nbr", "fisc_yr", "fisc_qtr", "fisc_pd", "fisc_yr_qtr", "fisc_yr_pd", "catg_nm",
              "dp_bu_cd", "val_curr_cd", "ytd_ytg_cd", "meas_nm", "src_nm")

WEEKLY_KEYS = ("src_nm", "retlr_nm", "fisc_yr", "fisc_wk", "sold_to_nbr", "gtin", "gtin_type_cd")
# The columns a weekly sum shares with the same week a year earlier.
STORE_WEEK_KEYS = ("src_nm", "retlr_nm", "sold_to_nbr", "gtin", "fisc_wk")
POS_MEASURES = ("sale_val", "sale_qty", "sale_vol_lb_val")


def measure_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """The ten wide finance columns, current and year-ago per measure."""
    return [name for _, cur, ago in rules.measures for name in (cur, ago)]


def pivot_measures(tracker: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide current and year-ago sums per account, period, category, flag, measure and source.

    Rows of the reported business units are grouped by the padded account id,
    fiscal year, quarter, period, quarter and period keys, category, business
    unit, currency, flag, measure name and source (nulls group together). For
    each reported measure, the current column sums ``actl_meas_val`` and the
    year-ago column ``actl_yr_ago_meas_val``, read as double, over rows of that
    measure; rows of other measures add 0. A non-numeric value under a reported
    measure fails the job.
    """
    rows = filter_business_units(tracker, rules.business_units)
    keys = [
        pad_key("plan_to_nbr").alias("plan_to_nbr"), "fisc_yr", "fisc_qtr", "fisc_pd",
        fiscal_key("fisc_yr", "fisc_qtr").alias("fisc_yr_qtr"),
        fiscal_key("fisc_yr", "fisc_pd").alias("fisc_yr_pd"),
        "catg_nm", "dp_bu_cd", "val_curr_cd", "ytd_ytg_cd", "meas_nm", "src_nm",
    ]
    sums = []
    for measure, cur, ago in rules.measures:
        is_measure = F.col("meas_nm") == measure
        sums.append(F.sum(F.when(is_measure, read_number("actl_meas_val"))
                          .otherwise(F.lit(0.0))).alias(cur))
        sums.append(F.sum(F.when(is_measure, read_number("actl_yr_ago_meas_val"))
                          .otherwise(F.lit(0.0))).alias(ago))
    return rows.groupBy(*keys).agg(*sums)


def distinct_accounts(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (account id, raw account name) pairs among eligible stores, nulls as values."""
    return eligible_customers(customers, rules).select("plan_to_nbr", "plan_to_nm").distinct()


def feed_maxima(pos: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row with the latest sale date of each main feed, ``<feed>_max``.

    The latest date is taken per source name first (a pass over two columns
    that a source-partitioned table can answer from metadata), then the feed
    patterns are applied to those few rows. A feed with no rows gives null.
    """
    per_source = pos.groupBy("src_nm").agg(F.max("fisc_dt").alias("_latest"))
    return per_source.agg(*[
        F.max(F.when(F.col("src_nm").contains(feed), F.col("_latest"))).alias(f"{feed}_max")
        for feed in rules.main_feeds])


def common_data_date(pos: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: ``run_date``, the earliest of the main feeds' latest sale dates.

    A feed without rows is ignored; with no rows in any feed the date is null.
    """
    maxima = feed_maxima(pos, rules)
    cols = [F.col(f"{feed}_max") for feed in rules.main_feeds]
    run_date = F.least(*cols) if len(cols) > 1 else cols[0]
    return maxima.select(run_date.alias("run_date"))


def feed_latest_dates(pos: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct latest sale dates of the main feeds, a null counting as a value."""
    maxima = feed_maxima(pos, rules)
    dates = F.array(*[F.col(f"{feed}_max") for feed in rules.main_feeds])
    return maxima.select(F.explode(dates).alias("fisc_dt")).distinct()


def _weekly_rows(pos: DataFrame) -> DataFrame:
    return pos.withColumns({"fisc_yr": fiscal_year_text("fisc_yr_wk"),
                            "fisc_wk": fiscal_week_text("fisc_yr_wk")})


def weekly_sums(pos: DataFrame, run_date: datetime.date | None, days: tuple[int, int],
                prefix: str = "") -> DataFrame:
    """Value, units and pounds per source, retailer, fiscal year and week, store, GTIN and type.

    Sums POS rows dated ``days`` before ``run_date`` (inclusive). Year and week
    are the text parts of the stored label. Sum columns are named
    ``<prefix>sale_val`` and so on.

    Few rows share all keys, so sums before the shuffle would only hold a whole
    file split in memory. Rows are shuffled first; a task then holds one partition's sums.
    """
    rows = _weekly_rows(pos.where(in_window(run_date, days))).repartition(*WEEKLY_KEYS)
    return rows.groupBy(*WEEKLY_KEYS).agg(
        *[F.sum(m).alias(f"{prefix}{m}") for m in POS_MEASURES])


def weekly_sales(pos: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly sums over the current window."""
    return weekly_sums(pos, run_date, rules.current_window_days)


def weekly_sales_prior(pos: DataFrame, run_date: datetime.date | None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly sums over the prior window, named ``yr_ago_*``; years are not shifted."""
    return weekly_sums(pos, run_date, rules.prior_window_days, prefix="yr_ago_")


def weekly_sales_both(pos: DataFrame, run_date: datetime.date | None,
                      rules: Rules = DEFAULT_RULES, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Current and prior weekly sums from one scan and one shuffle.

    The two windows overlap, and both group by the same seven keys, so one
    aggregation computes both with conditional sums: ``sale_*`` over current
    rows, ``yr_ago_sale_*`` over prior rows, and the flags ``in_current`` /
    ``in_prior`` telling whether the key has rows in each window. The scan reads
    the union of the windows once, with the date bounds pushed down.

    With ``partition_by`` (a subset of the seven keys) the rows are shuffled on
    those columns instead of all seven, so that a later join on exactly those
    columns finds both of its sides already partitioned and needs no shuffle.
    """
    cur = in_window(run_date, rules.current_window_days)
    prior = in_window(run_date, rules.prior_window_days)
    rows = _weekly_rows(pos.where(cur | prior))
    if partition_by:
        rows = rows.repartition(*partition_by)
    # Flags are added after the shuffle: every consumer then shares one
    # identical exchange, which Spark runs once and reuses.
    rows = rows.withColumns({"_cur": cur, "_prior": prior})
    sums: list[Column] = []
    for m in POS_MEASURES:
        sums.append(F.sum(F.when(F.col("_cur"), F.col(m))).alias(m))
    for m in POS_MEASURES:
        sums.append(F.sum(F.when(F.col("_prior"), F.col(m))).alias(f"yr_ago_{m}"))
    return rows.groupBy(*WEEKLY_KEYS).agg(
        *sums, F.bool_or("_cur").alias("in_current"), F.bool_or("_prior").alias("in_prior"))


def shared_weekly_sums(pos: DataFrame, run_date: datetime.date | None, days: tuple[int, int], run_dates: Sequence[datetime.date | None],
                       counted: Column, partition_by: Sequence[str], prefix: str = "") -> DataFrame:
    """:func:`weekly_sums` for one of several builds of the mart, which all share one scan and one shuffle.

    Each build shuffles the rows in the window of any of ``run_dates``, so that Spark runs the
    exchange once. Only then ``counted`` tells which rows this build has.
    """
    read = reduce(Column.__or__, [in_window(date, days) for date in run_dates])
    rows = _weekly_rows(pos.where(read)).repartition(*partition_by).withColumn("_counts", counted & in_window(run_date, days))
    sums = rows.groupBy(*WEEKLY_KEYS).agg(
        *[F.sum(F.when(F.col("_counts"), F.col(m))).alias(f"{prefix}{m}") for m in POS_MEASURES], F.bool_or("_counts").alias("_counts"))
    return sums.where("_counts").drop("_counts")


def split_weekly_sales(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current and prior sides of :func:`weekly_sales_both`."""
    current = both.where(F.col("in_current")).select(*WEEKLY_KEYS, *POS_MEASURES)
    prior = both.where(F.col("in_prior")).select(*WEEKLY_KEYS, *[f"yr_ago_{m}" for m in POS_MEASURES])
    return current, prior


def period_end_date(calendar: DataFrame, latest_pd_key: int | None) -> DataFrame:
    """One row: the last week-end date of fiscal period ``latest_pd_key``, null if absent."""
    if latest_pd_key is None:
        return calendar.where(F.lit(False)).agg(F.max("fisc_wk_end_dt").alias("fisc_wk_end_dt"))
    return (calendar.where(F.col("fisc_yr_pd") == F.lit(latest_pd_key))
            .agg(F.max("fisc_wk_end_dt").alias("fisc_wk_end_dt")))


TIMEFRAME_KEYS = ("plan_to_nm", "plan_to_nbr", "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "src_nm")


def to_date_totals(base: DataFrame, latest_yr: int | None, latest_qtr_key: int | None,
                   year_of_qtr_key: int | None, rules: Rules = DEFAULT_RULES,
                   timeframes: Sequence[str] = ("QTD", "YTD")) -> DataFrame:
    """Quarter-to-date and year-to-date sums of closed finance rows, stacked.

    QTD sums closed rows whose quarter key equals ``latest_qtr_key``; YTD sums
    closed rows of fiscal year ``latest_yr``. Both are global maxima over closed
    rows, passed as literals. Groups are (account name, account, category,
    business unit, commercial category, source); currencies add up unconverted.

    Both timeframes come from one aggregation: a group's QTD sums are
    conditional sums over its rows of the latest quarter. The scan is limited
    to the fiscal years involved (``year_of_qtr_key`` is the latest quarter's
    year), and Spark pushes that filter through the pivot into the Parquet scan.
    """
    measures = measure_columns(rules)
    out_cols = [*TIMEFRAME_KEYS[:2], "tmfrm_cd", *TIMEFRAME_KEYS[2:], *measures]
    if latest_yr is None or latest_qtr_key is None:
        return base.where(F.lit(False)).select(
            *TIMEFRAME_KEYS[:2], F.lit("QTD").alias("tmfrm_cd"), *TIMEFRAME_KEYS[2:], *measures)
    years = sorted({latest_yr, year_of_qtr_key})
    is_qtd = F.col("fisc_yr_qtr") == F.lit(latest_qtr_key)
    is_ytd = F.col("fisc_yr") == F.lit(latest_yr)
    rows = (base.where((F.col("ytd_ytg_cd") == rules.closed_period_flag) & F.col("fisc_yr").isin(*years))
            .where(is_qtd | is_ytd)
            .withColumns({"_qtd": is_qtd, "_ytd": is_ytd}))
    aggs = [F.bool_or("_qtd").alias("_has_qtd"), F.bool_or("_ytd").alias("_has_ytd")]
    aggs += [F.sum(F.when(F.col("_qtd"), F.col(m))).alias(f"_qtd_{m}") for m in measures]
    aggs += [F.sum(F.when(F.col("_ytd"), F.col(m))).alias(f"_ytd_{m}") for m in measures]
    totals = rows.groupBy(*TIMEFRAME_KEYS).agg(*aggs)
    # One output row per timeframe a group has, from a single pass over the
    # aggregate (a union of two filtered copies would plan the aggregation twice).
    per_timeframe = F.array(*[
        F.struct(F.lit(tf).alias("tmfrm_cd"), F.col(f"_has_{tf.lower()}").alias("_keep"),
                 *[F.col(f"_{tf.lower()}_{m}").alias(m) for m in measures])
        for tf in timeframes])
    out = totals.select(*TIMEFRAME_KEYS, F.inline(per_timeframe)).where(F.col("_keep"))
    return out.select(*out_cols)
