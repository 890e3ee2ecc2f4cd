"""Data checks around the mart: what would fail a refresh, and where rows are lost or repeated.

Each check is an ordinary Spark job over the same inputs as the mart. They
aggregate before they join, so every join meets a small, already reduced side.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import canonical_name, is_numeric_text, not_flagged, pad_key
from shelfmart.operators import (
    distinct_accounts,
    filter_business_units,
    trailing_window,
    weekly_sales_both,
)
from shelfmart.operators.aggregates import TIMEFRAME_KEYS
from shelfmart.plans.anchors import RunAnchors
from shelfmart.rules import DEFAULT_RULES, Rules


def invalid_finance_values(tracker: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tracker rows whose value text would fail the finance job, with the offending column.

    Only rows of reported business units and measures are checked, as only
    their values are ever cast.
    """
    rows = filter_business_units(tracker, rules.business_units).where(
        F.col("meas_nm").isin(*[m for m, _, _ in rules.measures]))
    bad_cur = F.col("actl_meas_val").isNotNull() & ~is_numeric_text("actl_meas_val")
    bad_ago = F.col("actl_yr_ago_meas_val").isNotNull() & ~is_numeric_text("actl_yr_ago_meas_val")
    return rows.where(bad_cur | bad_ago).select(
        *tracker.columns,
        F.when(bad_cur, F.lit("actl_meas_val")).otherwise(F.lit("actl_yr_ago_meas_val")).alias("bad_column"))


def _duplicate_keys(rows: DataFrame, key: str, table: str) -> DataFrame:
    # Count each distinct full row first, then roll up per key: rows = sum of
    # counts, distinct_rows = number of distinct full rows (nulls compare equal).
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table).alias("dim_table"), F.col(key).alias("key_value"), "rows", "distinct_rows"))


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store and live-product keys held by two or more records, which multiply POS rows.

    Pass the full stored tables: every column counts when telling exact
    repeats from conflicting records.
    """
    stores = customers.where(F.col("sold_to_nbr").isNotNull())
    live = products.where(F.col("gtin").isNotNull() & F.col("comrcl_catg_cd").isNotNull()
                          & (F.upper(F.col("comrcl_catg_cd")) != rules.excluded_product_category))
    return (_duplicate_keys(stores, "sold_to_nbr", "customers")
            .unionByName(_duplicate_keys(live, "gtin", "products")))


def unmatched_finance_accounts(tracker: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Padded finance account ids (null included) with no eligible account, with row counts."""
    per_id = (filter_business_units(tracker, rules.business_units)
              .groupBy(pad_key("plan_to_nbr").alias("plan_to_nbr"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count(F.when(F.col("ytd_ytg_cd") == rules.closed_period_flag, 1)).alias("ytd_rows")))
    known = distinct_accounts(customers, rules).select("plan_to_nbr").distinct()
    return per_id.join(known, "plan_to_nbr", "left_anti")


def yoy_presence_summary(yoy: DataFrame) -> DataFrame:
    """Year-over-year rows per source and presence (CUR, LY, BOTH), with their sales."""
    return yoy.groupBy("src_nm", "avail").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sale_val").alias("sale_val"),
        F.sum("yr_ago_sale_val").alias("yr_ago_sale_val"))


_STORE_WEEK_KEY = ("src_nm", "sold_to_nbr", "gtin", "fisc_wk")


def _complete(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _numeric_year() -> Column:
    # Keys are matched across years as numbers. Stating this once, before the
    # sides split, keeps both sides' inputs identical so their shuffle is reused.
    return F.col("fisc_yr").cast("int").isNotNull()


def window_key_counts(pos: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: store-product-week keys per window and current keys that find last year's week.

    A key is (source, store, GTIN, year, week), all non-null. The rows are
    shuffled once on (source, store, GTIN, week); the key aggregation and the
    year match then run where the rows lie.
    """
    both = weekly_sales_both(pos, run_date, rules, partition_by=_STORE_WEEK_KEY)
    keys = (both.where(_complete((*_STORE_WEEK_KEY, "fisc_yr")) & _numeric_year())
            .groupBy(*_STORE_WEEK_KEY, "fisc_yr")
            .agg(F.bool_or("in_current").alias("cur"), F.bool_or("in_prior").alias("prior")))
    prior_years = (keys.where("prior")
                   .groupBy(*[F.col(k).alias(f"_p_{k}") for k in _STORE_WEEK_KEY],
                            F.col("fisc_yr").cast("int").alias("_p_yr"))
                   .agg(F.lit(True).alias("_has_prior")))
    cond = [keys[k] == prior_years[f"_p_{k}"] for k in _STORE_WEEK_KEY]
    # The year is a condition, not a key, so the join keeps the partitioning above.
    cond.append((keys["fisc_yr"].cast("int") - prior_years["_p_yr"]) == 1)
    # Prior keys are distinct per (store-week, year), so the left join never multiplies keys.
    flagged = keys.join(prior_years, cond, "left")
    return flagged.agg(
        F.count(F.when(F.col("cur"), 1)).alias("cur_keys"),
        F.count(F.when(F.col("prior"), 1)).alias("prior_keys"),
        F.count(F.when(F.col("cur") & F.col("_has_prior"), 1)).alias("cur_keys_with_prior"))


_MATCH_KEY = ("src_nm", "retlr_nm", "sold_to_nbr", "gtin", "fisc_wk")


def gtin_type_fanout(pos: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year matches where several GTIN types multiply rows (joined_rows above 1).

    Shares the mart's partitioning: one shuffle on the five store-product-week
    columns serves the weekly sums, the per-key counts and the year match.
    """
    both = weekly_sales_both(pos, run_date, rules, partition_by=_MATCH_KEY)
    rows = both.where(_complete((*_MATCH_KEY, "fisc_yr")) & _numeric_year())
    cur = rows.where("in_current").groupBy(*_MATCH_KEY, "fisc_yr").agg(F.count(F.lit(1)).alias("cur_rows"))
    prior = (rows.where("in_prior")
             .groupBy(*[F.col(k).alias(f"_p_{k}") for k in _MATCH_KEY],
                      F.col("fisc_yr").cast("int").alias("_p_yr"))
             .agg(F.count(F.lit(1)).alias("prior_rows")))
    cond = [cur[k] == prior[f"_p_{k}"] for k in _MATCH_KEY]
    cond.append((cur["fisc_yr"].cast("int") - prior["_p_yr"]) == 1)
    joined = cur.join(prior, cond, "inner")
    return (joined.withColumn("joined_rows", F.col("cur_rows") * F.col("prior_rows"))
            .where(F.col("joined_rows") > 1)
            .select("src_nm", "retlr_nm", "sold_to_nbr", "gtin", "fisc_yr", "fisc_wk",
                    "cur_rows", "prior_rows", "joined_rows"))


def account_name_conflicts(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account ids with two or more raw names among eligible stores, and their canonical names."""
    pairs = distinct_accounts(customers, rules).where(
        F.col("plan_to_nbr").isNotNull() & F.col("plan_to_nm").isNotNull())
    return (pairs.groupBy("plan_to_nbr")
            .agg(F.count_distinct("plan_to_nm").alias("raw_names"),
                 F.count_distinct(canonical_name("plan_to_nm", rules.collapsed_name_prefixes))
                 .alias("canonical_names"))
            .where(F.col("raw_names") >= 2))


def lost_pos_sales(pos: DataFrame, customers: DataFrame, run_date: datetime.date | None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current-window POS rows and sales per reason the mart keeps them out, or 'kept'.

    Store records are first reduced to one row per store with two flags, so the
    broadcast side is bounded by the number of stores and nothing multiplies.
    """
    eligible = F.coalesce(
        (F.trim(F.col("tdlinx_nbr")) != "")
        & ~F.upper(F.col("hier_d_sales_mgmt_a_nm")).isin(*rules.excluded_channels), F.lit(False))
    active = F.coalesce(not_flagged("sold_to_nm", rules.inactive_marker)
                        & not_flagged("plan_to_nm", rules.inactive_marker), F.lit(False))
    stores = (customers.where(F.col("sold_to_nbr").isNotNull())
              .groupBy("sold_to_nbr")
              .agg(F.bool_or(eligible).alias("_eligible"), F.bool_or(eligible & active).alias("_active")))
    rows = trailing_window(pos, run_date, rules.current_window_days).select(
        "sold_to_nbr", "retlr_nm", "sale_val", "sale_qty")
    joined = rows.join(stores, "sold_to_nbr", "left")
    account_level = F.col("retlr_nm").isNull() | F.col("retlr_nm").isin(*rules.account_level_retailers)
    reason = (F.when(F.col("_eligible").isNull(), F.lit("no_store"))
              .when(~F.col("_eligible"), F.lit("ineligible_store"))
              .when(account_level, F.lit("account_level_retailer"))
              .when(~F.col("_active"), F.lit("inactive"))
              .otherwise(F.lit("kept")))
    return joined.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sale_val").alias("sale_val"), F.sum("sale_qty").alias("sale_qty"))


def missing_week_end(yoy: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year (year, week) labels with no calendar week, and how many rows carry them."""
    weeks = yoy.groupBy("fisc_yr", "fisc_wk").agg(F.count(F.lit(1)).alias("rows"))
    labels = calendar.select(F.col("fisc_yr_wk").alias("_label"))
    return weeks.join(labels, F.concat(weeks["fisc_yr"], weeks["fisc_wk"]) == labels["_label"], "left_anti")


def mixed_currency_groups(base: DataFrame, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """To-date total groups that add up two or more currencies without conversion."""
    if anchors.latest_yr is None or anchors.latest_qtr_key is None:
        years, is_qtd, is_ytd = [], F.lit(False), F.lit(False)
    else:
        years = sorted({anchors.latest_yr, anchors.year_of_latest_qtr})
        is_qtd = F.col("fisc_yr_qtr") == F.lit(anchors.latest_qtr_key)
        is_ytd = F.col("fisc_yr") == F.lit(anchors.latest_yr)
    rows = (base.where((F.col("ytd_ytg_cd") == rules.closed_period_flag) & F.col("fisc_yr").isin(*years))
            .withColumn("tmfrm_cd", F.explode(F.array(F.when(is_qtd, F.lit("QTD")), F.when(is_ytd, F.lit("YTD")))))
            .where(F.col("tmfrm_cd").isNotNull()))
    return (rows.groupBy("tmfrm_cd", *TIMEFRAME_KEYS)
            .agg(F.count_distinct("val_curr_cd").alias("currencies"),
                 F.bool_or(F.col("val_curr_cd").isNull()).alias("has_null_currency"))
            .where(F.col("currencies") >= 2))


def duplicate_pos_rows(feed: DataFrame) -> DataFrame:
    """Exactly repeated POS rows (re-sent files) per source and week, and the sales counted again.

    Rows are compared on every stored column, load time included, nulls equal.
    One row per (source, week label) having repeats: ``repeated_rows`` distinct
    repeated contents, ``extra_copies`` copies beyond the first, and
    ``extra_sale_val`` / ``extra_sale_qty`` the sales those extra copies add to
    any sum. An exact check must compare whole rows, so this is one shuffle of
    the fact; the second aggregation only sees the repeated contents. Most rows
    have no copy, so they are shuffled before they are counted: a task then holds
    one partition's rows instead of a whole file split's.
    """
    copies = feed.repartition(*feed.columns).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    extra = F.col("_n") - 1
    return copies.groupBy("src_nm", "fisc_yr_wk").agg(
        F.count(F.lit(1)).alias("repeated_rows"),
        F.sum(extra).alias("extra_copies"),
        F.sum(F.col("sale_val") * extra.cast("decimal(20,0)")).cast("decimal(38,2)").alias("extra_sale_val"),
        F.sum(F.col("sale_qty") * extra).alias("extra_sale_qty"))


# Lateness classes of a POS row: days from the sale date to the load date.
LATENESS_CLASSES = (("before_sale", None, -1), ("0-7", 0, 7), ("8-28", 8, 28), ("29-91", 29, 91), ("92+", 92, None))


def late_pos_rows(feed: DataFrame) -> DataFrame:
    """POS rows per source and lateness class, with their sales and the longest delay.

    Lateness is the number of days from the sale date ``fisc_dt`` to the load
    date of ``upld_ts``. Rows loaded weeks or months late change weeks a
    previous refresh already published.
    """
    days = F.datediff(F.to_date("upld_ts"), F.col("fisc_dt"))
    lateness = None
    for name, low, high in LATENESS_CLASSES:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        lateness = F.when(cond, F.lit(name)) if lateness is None else lateness.when(cond, F.lit(name))
    return feed.groupBy("src_nm", lateness.alias("lateness")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sale_val").alias("sale_val"),
        F.max(days).alias("max_days_late"))
