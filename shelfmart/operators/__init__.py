"""DataFrame operators of the mart: filters, joins and aggregations."""

from shelfmart.operators.aggregates import (
    common_data_date,
    distinct_accounts,
    feed_latest_dates,
    feed_maxima,
    measure_columns,
    period_end_date,
    pivot_measures,
    split_weekly_sales,
    to_date_totals,
    weekly_sales,
    shared_weekly_sums,
    weekly_sales_both,
    weekly_sales_prior,
    weekly_sums,
)
from shelfmart.operators.filters import (
    closed_rows,
    date_window,
    eligible_customers,
    exclude_inactive,
    filter_business_units,
    in_window,
    latest_period,
    require_key,
    trailing_window,
)
from shelfmart.operators.joins import (
    align_year_over_year,
    merge_aligned_keys,
    year_over_year_keys,
    attach_account,
    attach_product,
    attach_retailer_account,
    attach_store,
    attach_week_end,
    live_products,
    override_account,
)
from shelfmart.operators.projections import convert_units, fill_defaults, project_output, stamp_audit

__all__ = [
    "align_year_over_year", "attach_account", "convert_units", "fill_defaults", "merge_aligned_keys",
    "project_output", "stamp_audit", "year_over_year_keys", "attach_product", "attach_retailer_account",
    "attach_store", "attach_week_end", "closed_rows", "common_data_date", "date_window",
    "distinct_accounts", "eligible_customers", "exclude_inactive", "feed_latest_dates",
    "feed_maxima", "filter_business_units", "in_window", "latest_period",
    "live_products", "measure_columns", "override_account", "period_end_date", "pivot_measures",
    "require_key", "shared_weekly_sums", "split_weekly_sales", "to_date_totals", "trailing_window",
    "weekly_sales", "weekly_sales_both", "weekly_sales_prior", "weekly_sums",
]
