"""POS section: weekly store and product sales next to the same fiscal week last year.

Plan: the reporting date is one narrow aggregate brought back as a literal;
one scan of the union of both windows (date bounds pushed into Parquet) feeds a
single aggregation that yields current and prior weekly sums together; the
year-over-year full outer join is a shuffled sort-merge join on the aggregated
keys; store, account, product and calendar attributes are then attached from
small dimensions, which Spark broadcasts while they lie below its threshold.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import not_flagged, not_flagged_or_null
from shelfmart.operators import (
    align_year_over_year,
    attach_product,
    attach_store,
    attach_week_end,
    override_account,
    shared_weekly_sums,
    split_weekly_sales,
    weekly_sales_both,
)
from shelfmart.operators.joins import year_over_year_keys
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.schemas import FINANCE_SECTION_COLUMNS, POS_SECTION_COLUMNS

YOY_COLUMNS = ("src_nm", "fisc_yr", "fisc_wk", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd",
               "sale_val", "sale_qty", "sale_vol_lb_val", "yr_ago_sale_val", "yr_ago_sale_qty",
               "yr_ago_sale_vol_lb_val", "avail")
ENRICHED_COLUMNS = (*YOY_COLUMNS, "sold_to_nm", "plan_to_nbr", "plan_to_nm", "catg_nm", "dp_bu_cd",
                    "comrcl_catg_cd", "fisc_wk_end_dt")


def pos_year_over_year(pos: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES,
                       match_gtin_type: bool | None = None) -> DataFrame:
    """Weekly sums of the current window beside the same fiscal week a year earlier.

    ``match_gtin_type`` (default ``rules.match_gtin_type``) also requires equal
    GTIN types, so no sum is repeated.
    """
    match = rules.match_gtin_type if match_gtin_type is None else match_gtin_type
    both = weekly_sales_both(pos, run_date, rules, partition_by=year_over_year_keys(match))
    current, prior = split_weekly_sales(both)
    return align_year_over_year(current, prior, match_gtin_type=match)


def pos_year_over_year_by_build(pos: DataFrame, run_dates: Sequence[datetime.date | None], rules: Rules = DEFAULT_RULES) -> list[DataFrame]:
    """The rows of :func:`pos_year_over_year` for several builds, each of which has the rows of those before it and more.

    ``pos`` has a column ``first_build``, the place in ``run_dates`` of the first build that has the
    row. Each window's rows are read and shuffled once for all builds.
    """
    keys = year_over_year_keys(rules.match_gtin_type)
    builds = []
    for build, run_date in enumerate(run_dates):
        current, prior = (shared_weekly_sums(pos, run_date, days, run_dates, F.col("first_build") <= build, keys, prefix)
                          for days, prefix in ((rules.current_window_days, ""), (rules.prior_window_days, "yr_ago_")))
        builds.append(align_year_over_year(current, prior, match_gtin_type=rules.match_gtin_type))
    return builds


def pos_enriched(yoy: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year rows with store, account, product and week-end attributes.

    Rows of unknown or ineligible stores are dropped; account-level retailers
    are attributed to the account named like them; products and week ends are
    left-joined, so they never drop a row.
    """
    stored = attach_store(yoy, customers, rules).drop("tdlinx_nbr", "hier_d_sales_mgmt_a_nm")
    accounted = override_account(stored, customers, rules)
    with_product = attach_product(accounted, products, rules)
    label = F.concat(F.col("fisc_yr"), F.col("fisc_wk"))
    return attach_week_end(with_product, calendar, label=label, rules=rules).select(*ENRICHED_COLUMNS)


def sales_value(enriched: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES,
                keep_account_level_retailers: bool | None = None) -> DataFrame:
    """The POS section: active stores' weekly sales in the mart's shape.

    Rows whose account or store name contains the inactive marker, or is null,
    are dropped; account-level retailers carry a null store name and so vanish
    unless ``keep_account_level_retailers`` lets a null store name pass. Null
    sums become 0. Retailer, GTIN and week columns are dropped without
    re-summing, so identical rows may legitimately repeat.
    """
    keep = (rules.keep_account_level_retailers if keep_account_level_retailers is None
            else keep_account_level_retailers)
    store_ok = (not_flagged_or_null if keep else not_flagged)("sold_to_nm", rules.inactive_marker)
    kept = enriched.where(not_flagged("plan_to_nm", rules.inactive_marker) & store_ok)
    return kept.select(
        F.lit("SALES_VALUE").alias("sectn_nm"),
        "sold_to_nbr", "sold_to_nm", "fisc_wk_end_dt",
        F.lit(run_date).cast("date").alias("latst_data_avail_dt"),
        "plan_to_nm", "plan_to_nbr",
        F.lit("NA").alias("tmfrm_cd"),
        "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "src_nm",
        *[F.lit(0.0).alias(c) for c in FINANCE_SECTION_COLUMNS],
        *[F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)
          for name, dtype in POS_SECTION_COLUMNS])
