"""Finance section: to-date totals per account and category, next to last year's.

Plan: the tracker scan is narrowed to the reported business units (and, for
the totals, to closed rows of the latest fiscal year, pushed into the scan);
long-format measures are summed into wide columns with a map-side combine;
the small eligible-account dimension is joined (broadcast by Spark); one more
aggregation produces both the quarter-to-date and the year-to-date totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import classify_category, not_flagged
from shelfmart.operators import attach_account, measure_columns, pivot_measures, to_date_totals
from shelfmart.operators.projections import convert_units
from shelfmart.plans.anchors import RunAnchors
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.schemas import POS_SECTION_COLUMNS


def finance_base_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    return ["plan_to_nbr", "fisc_yr", "fisc_qtr", "fisc_pd", "fisc_yr_qtr", "fisc_yr_pd", "catg_nm",
            "dp_bu_cd", "val_curr_cd", "comrcl_catg_cd", "ytd_ytg_cd", "meas_nm", "src_nm",
            *measure_columns(rules), "plan_to_nm"]


def finance_base(tracker: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide finance rows, classified to a commercial category and named after their account.

    The rows of :func:`pivot_measures` plus ``comrcl_catg_cd`` and the
    canonical ``plan_to_nm``; each row repeats once per raw name its account id
    carries among eligible stores, or appears once with a null name.
    """
    wide = pivot_measures(tracker, rules).withColumn(
        "comrcl_catg_cd", classify_category("catg_nm", "dp_bu_cd", rules.category_rules))
    return attach_account(wide, customers, rules).select(*finance_base_columns(rules))


def finance_timeframes(base: DataFrame, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarter-to-date rows followed by year-to-date rows of the latest closed periods."""
    return to_date_totals(base, anchors.latest_yr, anchors.latest_qtr_key, anchors.year_of_latest_qtr, rules)


def quarter_to_date(base: DataFrame, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals of the latest closed quarter, tagged ``QTD``."""
    return to_date_totals(base, anchors.latest_yr, anchors.latest_qtr_key, anchors.year_of_latest_qtr,
                          rules, timeframes=("QTD",))


def year_to_date(base: DataFrame, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals of the latest fiscal year with closed periods, tagged ``YTD``."""
    return to_date_totals(base, anchors.latest_yr, anchors.latest_qtr_key, anchors.year_of_latest_qtr,
                          rules, timeframes=("YTD",))


def pos_zero_columns() -> list:
    """The six POS measure columns as typed zeros."""
    return [F.lit(0).cast(dtype).alias(name) for name, dtype in POS_SECTION_COLUMNS]


def sales_performance(timeframes: DataFrame, period_end, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The finance section: active accounts' to-date totals in the mart's shape.

    Rows whose account name contains the inactive marker (or is null) are
    dropped. Pounds are the kilo sums times ``rules.kg_to_lb``; the week-end and
    latest-data dates are the latest closed period's last week end.
    """
    period_end_col = F.lit(period_end).cast("date")
    kept = convert_units(timeframes.where(not_flagged("plan_to_nm", rules.inactive_marker)),
                         {"actl_net_kg_val": "actl_net_lb_val",
                          "yr_ago_actl_net_kg_val": "yr_ago_actl_net_lb_val"}, rules.kg_to_lb)
    return kept.select(
        F.lit("SALES_PERFORMANCE").alias("sectn_nm"),
        F.lit("NA").alias("sold_to_nbr"),
        F.lit("NA").alias("sold_to_nm"),
        period_end_col.alias("fisc_wk_end_dt"),
        period_end_col.alias("latst_data_avail_dt"),
        "plan_to_nm", "plan_to_nbr", "tmfrm_cd", "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "src_nm",
        "actl_nsv", "yr_ago_actl_nsv", "actl_gsv", "yr_ago_actl_gsv",
        "actl_net_kg_val", "yr_ago_actl_net_kg_val",
        "actl_net_lb_val", "yr_ago_actl_net_lb_val",
        "actl_gross_prft_val", "yr_ago_actl_gross_prft_val", "actl_trade_val", "yr_ago_trade_val",
        *pos_zero_columns())
