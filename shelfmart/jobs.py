"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``sales_tracker``, ``pos_sales``, ``customers``, ``products``
and ``fiscal_calendar`` as ``<name>.parquet``. Every job returns a lazy
DataFrame; anchors (the reporting date, the latest closed periods) are
computed first with small aggregations and passed on as literals.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import functions as fn
from shelfmart import operators as ops
from shelfmart.plans import account_reports as reports
from shelfmart.plans import anchors as anc
from shelfmart.plans import checks
from shelfmart.plans import finance as fin
from shelfmart.plans import elasticity, forecast, load_history, mart
from shelfmart.plans import pos as possec
from shelfmart.plans import store_reports as stores
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.sources import (
    read_inputs,
    scan_customers as _scan_customers,
    scan_fiscal_calendar as _scan_fiscal_calendar,
    scan_pos_sales as _scan_pos_sales,
    scan_pos_feed as _scan_pos_feed,
    scan_products as _scan_products,
    scan_sales_tracker as _scan_sales_tracker,
    scan_sales_tracker_feed as _scan_sales_tracker_feed,
    table_path,
)
from shelfmart.sources.refresh import full_refresh
from shelfmart.streaming import catch_up_pos_weekly_totals, catch_up_run_date, catch_up_store_activity, read_pos_table, resumable_run

WEEKLY_SUMMARY_TABLE = "weekly_summary"


def _tracker(spark, folder):
    return _scan_sales_tracker(spark, table_path(folder, "sales_tracker"))


def _pos(spark, folder):
    return _scan_pos_sales(spark, table_path(folder, "pos_sales"))


def _customers(spark, folder):
    return _scan_customers(spark, table_path(folder, "customers"))


def _products(spark, folder):
    return _scan_products(spark, table_path(folder, "products"))


def _calendar(spark, folder):
    return _scan_fiscal_calendar(spark, table_path(folder, "fiscal_calendar"))


def _run_date(spark, folder, rules=DEFAULT_RULES):
    return anc.compute_run_date(_pos(spark, folder), rules)


def _finance_anchors(spark, folder, rules=DEFAULT_RULES) -> anc.RunAnchors:
    row = anc.finance_maxima(_tracker(spark, folder), rules).first()
    return anc.RunAnchors(run_date=None, latest_yr=row["latest_yr"], latest_qtr_key=row["latest_qtr_key"],
                          latest_pd_key=row["latest_pd_key"], period_end=None)


# Sources -------------------------------------------------------------------

def scan_sales_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """The finance fact with its declared schema."""
    return _tracker(spark, folder)


def scan_pos_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The POS fact with its declared schema."""
    return _pos(spark, folder)


def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The store master with its declared schema."""
    return _customers(spark, folder)


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product master with its declared schema."""
    return _products(spark, folder)


def scan_fiscal_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The fiscal week calendar with its declared schema."""
    return _calendar(spark, folder)


# Column functions over the distinct values they normalise ------------------

def pad_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct finance account id beside its ten-character padded form."""
    ids = _tracker(spark, folder).where(F.col("plan_to_nbr").isNotNull()).select(
        F.col("plan_to_nbr").alias("raw_id")).distinct()
    return ids.select("raw_id", fn.pad_key("raw_id").alias("plan_to_nbr"))


def fiscal_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fiscal year, quarter and period with its quarter and period keys."""
    parts = _tracker(spark, folder).select("fisc_yr", "fisc_qtr", "fisc_pd").dropna().distinct()
    return parts.select("fisc_yr", "fisc_qtr", "fisc_pd",
                        fn.fiscal_key("fisc_yr", "fisc_qtr").alias("fisc_yr_qtr"),
                        fn.fiscal_key("fisc_yr", "fisc_pd").alias("fisc_yr_pd"))


def classify_category(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct finance category and business unit with its commercial category."""
    pairs = _tracker(spark, folder).select("catg_nm", "dp_bu_cd").distinct()
    return pairs.select("catg_nm", "dp_bu_cd",
                        fn.classify_category("catg_nm", "dp_bu_cd", rules.category_rules).alias("comrcl_catg_cd"))


def canonical_name(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct raw account name beside its canonical form."""
    names = _customers(spark, folder).where(F.col("plan_to_nm").isNotNull()).select(
        F.col("plan_to_nm").alias("raw_name")).distinct()
    return names.select("raw_name", fn.canonical_name("raw_name", rules.collapsed_name_prefixes).alias("plan_to_nm"))


def split_fiscal_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct POS week label split into text year and week."""
    labels = _pos(spark, folder).select("fisc_yr_wk").distinct()
    return fn.split_fiscal_week(labels)


# Filters -----------------------------------------------------------------------

def filter_business_units(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finance rows of the four reported business units."""
    return ops.filter_business_units(_tracker(spark, folder), rules.business_units)


def eligible_customers(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store records with an external store code in a reported channel."""
    return ops.eligible_customers(_customers(spark, folder), rules)


def latest_period(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed finance rows of the latest closed quarter."""
    anchors = _finance_anchors(spark, folder, rules)
    return ops.latest_period(_tracker(spark, folder), anchors.latest_qtr_key, rules)


def exclude_inactive(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store records whose store and account names are not flagged inactive."""
    return ops.exclude_inactive(_customers(spark, folder), ("sold_to_nm", "plan_to_nm"), rules.inactive_marker)


def trailing_window(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS rows of the current reporting window."""
    return ops.trailing_window(_pos(spark, folder), _run_date(spark, folder, rules), rules.current_window_days)


# Joins -------------------------------------------------------------------------

def attach_store(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS rows paired with their eligible store records."""
    return ops.attach_store(_pos(spark, folder), _customers(spark, folder), rules)


def attach_retailer_account(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS rows with the account id of their account-level retailer."""
    return ops.attach_retailer_account(_pos(spark, folder), _customers(spark, folder), rules)


def override_account(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store-matched POS rows attributed to an account."""
    stored = ops.attach_store(_pos(spark, folder), _customers(spark, folder), rules).drop(
        "tdlinx_nbr", "hier_d_sales_mgmt_a_nm")
    return ops.override_account(stored, _customers(spark, folder), rules)


def attach_product(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS rows with their live product attributes."""
    return ops.attach_product(_pos(spark, folder), _products(spark, folder), rules)


def attach_week_end(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS rows with the week-end date of their week label."""
    return ops.attach_week_end(_pos(spark, folder), _calendar(spark, folder), rules=rules)


# Aggregations -------------------------------------------------------------------

def pivot_measures(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide current and year-ago finance sums per account, period, category and flag."""
    return ops.pivot_measures(_tracker(spark, folder), rules)


def distinct_accounts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct account id and raw name pairs among eligible stores."""
    return ops.distinct_accounts(_customers(spark, folder), rules)


def common_data_date(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The reporting date both main POS feeds have reached."""
    return ops.common_data_date(_pos(spark, folder), rules)


def feed_latest_dates(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct latest sale dates of the main POS feeds."""
    return ops.feed_latest_dates(_pos(spark, folder), rules)


def weekly_sales(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly POS sums over the current window."""
    return ops.weekly_sales(_pos(spark, folder), _run_date(spark, folder, rules), rules)


def weekly_sales_prior(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly POS sums over the prior window."""
    return ops.weekly_sales_prior(_pos(spark, folder), _run_date(spark, folder, rules), rules)


def period_end_date(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Last week-end date of the latest closed fiscal period."""
    anchors = _finance_anchors(spark, folder, rules)
    return ops.period_end_date(_calendar(spark, folder), anchors.latest_pd_key)


def run_anchors(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every date and fiscal key a refresh will use, in one row."""
    return anc.run_anchors_frame(spark, anc.compute_anchors(read_inputs(spark, folder), rules), rules)


# Pipelines ---------------------------------------------------------------------

def finance_base(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide, classified finance rows with account names."""
    return fin.finance_base(_tracker(spark, folder), _customers(spark, folder), rules)


def _timeframes(spark, folder, rules, which):
    anchors = _finance_anchors(spark, folder, rules)
    base = fin.finance_base(_tracker(spark, folder), _customers(spark, folder), rules)
    return which(base, anchors, rules)


def quarter_to_date(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarter-to-date finance totals of the latest closed quarter."""
    return _timeframes(spark, folder, rules, fin.quarter_to_date)


def year_to_date(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-to-date finance totals of the latest year with closed periods."""
    return _timeframes(spark, folder, rules, fin.year_to_date)


def finance_timeframes(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarter-to-date and year-to-date finance totals, stacked."""
    return _timeframes(spark, folder, rules, fin.finance_timeframes)


def sales_performance(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The finance section of the mart."""
    inputs = read_inputs(spark, folder)
    anchors = _finance_anchors(spark, folder, rules)
    period_end = ops.period_end_date(inputs.fiscal_calendar, anchors.latest_pd_key).first()["fisc_wk_end_dt"]
    base = fin.finance_base(inputs.sales_tracker, inputs.customers, rules)
    return fin.sales_performance(fin.finance_timeframes(base, anchors, rules), period_end, rules)


def pos_year_over_year(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly POS sums beside the same fiscal week a year earlier."""
    return possec.pos_year_over_year(_pos(spark, folder), _run_date(spark, folder, rules), rules)


def pos_year_over_year_by_gtin_type(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year POS sums that also match the GTIN type."""
    return possec.pos_year_over_year(_pos(spark, folder), _run_date(spark, folder, rules), rules,
                                     match_gtin_type=True)


def pos_enriched(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year POS rows with store, account, product and week-end attributes."""
    inputs = read_inputs(spark, folder)
    yoy = possec.pos_year_over_year(inputs.pos_sales, anc.compute_run_date(inputs.pos_sales, rules), rules)
    return possec.pos_enriched(yoy, inputs.customers, inputs.products, inputs.fiscal_calendar, rules)


def sales_value(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The POS section of the mart."""
    inputs = read_inputs(spark, folder)
    run_date = anc.compute_run_date(inputs.pos_sales, rules)
    yoy = possec.pos_year_over_year(inputs.pos_sales, run_date, rules)
    enriched = possec.pos_enriched(yoy, inputs.customers, inputs.products, inputs.fiscal_calendar, rules)
    return possec.sales_value(enriched, run_date, rules)


def weekly_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All rows of the weekly summary mart, not yet published."""
    return mart.weekly_summary(read_inputs(spark, folder), rules)


def weekly_summary_refresh(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                           table: str = WEEKLY_SUMMARY_TABLE, root: str | None = None) -> DataFrame:
    """Rebuild the mart, publish it as ``table`` and return the published rows."""
    full_refresh(mart.weekly_summary(read_inputs(spark, folder), rules), table, root)
    return spark.table(table)


def weekly_summary_keep_account_retailers(spark: SparkSession, folder: str,
                                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The mart keeping POS rows of account-level retailers."""
    return mart.weekly_summary(read_inputs(spark, folder), rules.with_options(keep_account_level_retailers=True))


def weekly_summary_null_safe_hash(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The mart with a row hash that is never null."""
    return mart.weekly_summary(read_inputs(spark, folder), rules.with_options(null_safe_hash=True))


# Account reports -----------------------------------------------------------------

def yoy_sales_change(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS sales per account, category and week, and their change against last year."""
    inputs = read_inputs(spark, folder)
    return reports.yoy_sales_change(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar,
                                    anc.compute_run_date(inputs.pos_sales, rules), rules)


def price_volume_change(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The yearly change in POS sales per account and category, by price, volume and range."""
    inputs = read_inputs(spark, folder)
    return reports.price_volume_change(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar,
                                       anc.compute_run_date(inputs.pos_sales, rules), rules)


def distribution_change(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stores gained and lost per account and product against last year."""
    inputs = read_inputs(spark, folder)
    return reports.distribution_change(inputs.pos_sales, inputs.customers, inputs.fiscal_calendar,
                                       anc.compute_run_date(inputs.pos_sales, rules), rules)


def sales_rollup(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """POS sales with all subtotals by account, category, business unit and period."""
    inputs = read_inputs(spark, folder)
    return reports.sales_rollup(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar, rules)


def account_scorecard(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-to-date finance results beside shoppers' purchases, per account and commercial category."""
    inputs = read_inputs(spark, folder)
    return reports.account_scorecard(inputs.sales_tracker, inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar, rules)


def full_year_outlook(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed periods plus the forecast to go, per account and commercial category."""
    return reports.full_year_outlook(_tracker(spark, folder), _customers(spark, folder), rules)


def sales_forecast(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly sales forecasts per account and category, and a test of the method on past weeks."""
    inputs = read_inputs(spark, folder)
    return forecast.sales_forecast(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar,
                                   anc.compute_run_date(inputs.pos_sales, rules), rules)


def price_elasticity(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How strongly purchases react to price, per category."""
    return elasticity.price_elasticity(_pos(spark, folder), _products(spark, folder), _calendar(spark, folder), rules)


# Store reports -------------------------------------------------------------------

def sales_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a store sold none of a product that it carries."""
    return stores.sales_gaps(_pos(spark, folder), _calendar(spark, folder))


def product_reach(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """About how many stores sold each product in the latest 4, 13 and 52 weeks."""
    return stores.product_reach(stores.weekly_reach(_pos(spark, folder)), _calendar(spark, folder), _run_date(spark, folder, rules))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that two feeds both report, per retailer."""
    return stores.feed_overlap(_pos(spark, folder))


def retailer_name_matches(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retailer names close to an account's name but not equal to one."""
    return stores.retailer_name_matches(_pos(spark, folder), _customers(spark, folder), rules)


def unknown_store_accounts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A likely account for each selling store that the store master lacks."""
    return stores.unknown_store_accounts(_pos(spark, folder), _customers(spark, folder), rules)


# Load history --------------------------------------------------------------------

def refresh_changes(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Published sums that moved since the refresh a week before the latest load."""
    inputs = replace(read_inputs(spark, folder), pos_sales=_scan_pos_feed(spark, table_path(folder, "pos_sales")),
                     sales_tracker=_scan_sales_tracker_feed(spark, table_path(folder, "sales_tracker")))
    return load_history.refresh_changes(inputs, rules=rules)


def late_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """The final sales to expect of each past week once late rows are in."""
    return load_history.late_sales_estimate(_scan_pos_feed(spark, table_path(folder, "pos_sales")), _calendar(spark, folder))


# Data checks ---------------------------------------------------------------------

def invalid_finance_values(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finance rows whose value text would fail a refresh."""
    return checks.invalid_finance_values(_tracker(spark, folder), rules)


def duplicate_dimension_keys(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store and product keys held by more than one record (full stored rows compared)."""
    customers = spark.read.parquet(table_path(folder, "customers"))
    products = spark.read.parquet(table_path(folder, "products"))
    return checks.duplicate_dimension_keys(customers, products, rules)


def unmatched_finance_accounts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finance account ids with no eligible account."""
    return checks.unmatched_finance_accounts(_tracker(spark, folder), _customers(spark, folder), rules)


def yoy_presence_summary(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year rows per source and presence."""
    return checks.yoy_presence_summary(pos_year_over_year(spark, folder, rules))


def window_key_counts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store-product-week keys per window and matched across years."""
    return checks.window_key_counts(_pos(spark, folder), _run_date(spark, folder, rules), rules)


def gtin_type_fanout(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year matches multiplied by several GTIN types."""
    return checks.gtin_type_fanout(_pos(spark, folder), _run_date(spark, folder, rules), rules)


def account_name_conflicts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account ids with more than one raw name among eligible stores."""
    return checks.account_name_conflicts(_customers(spark, folder), rules)


def lost_pos_sales(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current-window POS sales the mart keeps out, by reason."""
    return checks.lost_pos_sales(_pos(spark, folder), _customers(spark, folder),
                                 _run_date(spark, folder, rules), rules)


def missing_week_end(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year weeks with no fiscal calendar week."""
    return checks.missing_week_end(pos_year_over_year(spark, folder, rules), _calendar(spark, folder), rules)


def mixed_currency_groups(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """To-date total groups that add up different currencies."""
    anchors = _finance_anchors(spark, folder, rules)
    base = fin.finance_base(_tracker(spark, folder), _customers(spark, folder), rules)
    return checks.mixed_currency_groups(base, anchors, rules)


def duplicate_pos_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated POS rows per source and week, with the sales counted again."""
    return checks.duplicate_pos_rows(_scan_pos_feed(spark, table_path(folder, "pos_sales")))


def late_pos_rows(spark: SparkSession, folder: str) -> DataFrame:
    """POS rows per source and lateness class."""
    return checks.late_pos_rows(_scan_pos_feed(spark, table_path(folder, "pos_sales")))


# Streams ---------------------------------------------------------------------------

def pos_weekly_totals_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                             run: str = "current") -> DataFrame:
    """Stream the POS table into weekly totals; return them once caught up.

    A later call goes on after the last committed batch, unless files read before have changed or
    gone. Another name for ``run`` starts over.
    """
    path = table_path(folder, "pos_sales")
    own = resumable_run(spark, "pos_weekly_totals", path, run)
    return catch_up_pos_weekly_totals(read_pos_table(spark, path, files_per_batch), f"{own}/totals", f"{own}/checkpoint")


def run_date_stream(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                    files_per_batch: int | None = None, run: str = "current") -> DataFrame:
    """Stream the POS table into the feed maxima and reporting date; resumes like the weekly totals."""
    path = table_path(folder, "pos_sales")
    own = resumable_run(spark, "run_date", path, run)
    return catch_up_run_date(read_pos_table(spark, path, files_per_batch), f"{own}/snapshots", f"{own}/checkpoint", rules)


def store_activity_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, run: str = "current") -> DataFrame:
    """Stream the POS table into each store's reporting periods; resumes like the weekly totals."""
    path = table_path(folder, "pos_sales")
    own = resumable_run(spark, "store_activity", path, run)
    return catch_up_store_activity(read_pos_table(spark, path, files_per_batch), f"{own}/periods", f"{own}/checkpoint")
