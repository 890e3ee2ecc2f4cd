"""Declared schemas of the five inputs and of the mart.

Inputs are read with these schemas rather than inferred ones, so a changed
upstream type fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_TRACKER = T.StructType([
    T.StructField("plan_to_nbr", T.StringType()),
    T.StructField("fisc_yr", T.IntegerType()),
    T.StructField("fisc_qtr", T.IntegerType()),
    T.StructField("fisc_pd", T.IntegerType()),
    T.StructField("catg_nm", T.StringType()),
    T.StructField("dp_bu_cd", T.StringType()),
    T.StructField("val_curr_cd", T.StringType()),
    T.StructField("ytd_ytg_cd", T.StringType()),
    T.StructField("meas_nm", T.StringType()),
    T.StructField("src_nm", T.StringType()),
    T.StructField("actl_meas_val", T.StringType()),
    T.StructField("actl_yr_ago_meas_val", T.StringType()),
])

POS_SALES = T.StructType([
    T.StructField("src_nm", T.StringType()),
    T.StructField("fisc_dt", T.DateType()),
    T.StructField("fisc_yr_wk", T.StringType()),
    T.StructField("retlr_nm", T.StringType()),
    T.StructField("sold_to_nbr", T.StringType()),
    T.StructField("gtin", T.StringType()),
    T.StructField("gtin_type_cd", T.StringType()),
    T.StructField("sale_val", T.DecimalType(18, 2)),
    T.StructField("sale_qty", T.LongType()),
    T.StructField("sale_vol_lb_val", T.DecimalType(18, 2)),
])

# The POS feed as it lands, with its load time; streaming jobs read this.
POS_SALES_FEED = T.StructType(POS_SALES.fields + [T.StructField("upld_ts", T.TimestampType())])

# The finance fact with its load time, to build from rows as they stood earlier.
SALES_TRACKER_FEED = T.StructType(SALES_TRACKER.fields + [T.StructField("upld_ts", T.TimestampType())])

CUSTOMERS = T.StructType([
    T.StructField("sold_to_nbr", T.StringType()),
    T.StructField("sold_to_nm", T.StringType()),
    T.StructField("plan_to_nbr", T.StringType()),
    T.StructField("plan_to_nm", T.StringType()),
    T.StructField("tdlinx_nbr", T.StringType()),
    T.StructField("hier_d_sales_mgmt_a_nm", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("gtin", T.StringType()),
    T.StructField("catg_nm", T.StringType()),
    T.StructField("dp_bu_cd", T.StringType()),
    T.StructField("comrcl_catg_cd", T.StringType()),
])

FISCAL_CALENDAR = T.StructType([
    T.StructField("fisc_yr_wk", T.StringType()),
    T.StructField("fisc_yr_pd", T.IntegerType()),
    T.StructField("fisc_wk_end_dt", T.DateType()),
])

INPUT_SCHEMAS = {
    "sales_tracker": SALES_TRACKER,
    "pos_sales": POS_SALES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "fiscal_calendar": FISCAL_CALENDAR,
}

# POS sums widen decimal(18,2) to decimal(28,2), as Spark's SUM does.
POS_MONEY = T.DecimalType(28, 2)

FINANCE_SECTION_COLUMNS = (
    "actl_nsv", "yr_ago_actl_nsv", "actl_gsv", "yr_ago_actl_gsv",
    "actl_net_kg_val", "yr_ago_actl_net_kg_val", "actl_net_lb_val", "yr_ago_actl_net_lb_val",
    "actl_gross_prft_val", "yr_ago_actl_gross_prft_val", "actl_trade_val", "yr_ago_trade_val",
)
POS_SECTION_COLUMNS = (
    ("sale_val", POS_MONEY), ("yr_ago_sale_val", POS_MONEY),
    ("sale_qty", T.LongType()), ("yr_ago_sale_qty", T.LongType()),
    ("sale_vol_lb_val", POS_MONEY), ("yr_ago_sale_vol_lb_val", POS_MONEY),
)

# Shape shared by both sections before they are stacked.
SECTION_COLUMNS = (
    "sectn_nm", "sold_to_nbr", "sold_to_nm", "fisc_wk_end_dt", "latst_data_avail_dt",
    "plan_to_nm", "plan_to_nbr", "tmfrm_cd", "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "src_nm",
    *FINANCE_SECTION_COLUMNS, *(name for name, _ in POS_SECTION_COLUMNS),
)

# Published column order of the weekly summary table.
WEEKLY_SUMMARY_COLUMNS = (
    "sectn_nm", "tmfrm_cd", "fisc_wk_end_dt", "latst_data_avail_dt", "sold_to_nm", "sold_to_nbr",
    "plan_to_nm", "plan_to_nbr", "catg_nm", "dp_bu_cd", "comrcl_catg_cd",
    *FINANCE_SECTION_COLUMNS, *(name for name, _ in POS_SECTION_COLUMNS),
    "src_nm", "hash_key", "dprct_ts", "upld_ts", "cre_ts", "updt_ts",
)
