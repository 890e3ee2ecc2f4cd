"""Joins of the mart.

Facts are joined to small dimensions, which are filtered and narrowed first. Spark
broadcasts a dimension if its estimated bytes lie below
``spark.sql.autoBroadcastJoinThreshold``. Beyond that it shuffles both sides, and
adaptive execution splits skewed partitions. Raise the setting for larger
dimensions that still fit an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import canonical_name, presence_flag
from shelfmart.operators.aggregates import distinct_accounts
from shelfmart.operators.filters import eligible_customers
from shelfmart.rules import DEFAULT_RULES, Rules

POS_COLUMNS = ("src_nm", "fisc_dt", "fisc_yr_wk", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd",
               "sale_val", "sale_qty", "sale_vol_lb_val")


def attach_account(fact: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left-join finance rows to the eligible accounts on the padded account id.

    Adds ``plan_to_nm``, the canonical form of each raw account name. A row
    repeats once per distinct raw name of its id (two spellings double it) and
    appears once with a null name when the id has no eligible account.
    """
    accounts = distinct_accounts(customers, rules).select(
        "plan_to_nbr", F.col("plan_to_nm").alias("_raw_plan_to_nm"))
    joined = fact.join(accounts, "plan_to_nbr", "left")
    return joined.withColumn(
        "plan_to_nm", canonical_name("_raw_plan_to_nm", rules.collapsed_name_prefixes)
    ).drop("_raw_plan_to_nm")


def attach_store(pos: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pair each POS row with every eligible record of its store; drop unmatched rows.

    Adds the store record's ``sold_to_nm, plan_to_nbr, plan_to_nm, tdlinx_nbr,
    hier_d_sales_mgmt_a_nm``. A store with two eligible records doubles its rows.
    """
    stores = eligible_customers(customers, rules)
    joined = pos.join(stores, "sold_to_nbr", "inner")
    return joined.select(*pos.columns, "sold_to_nm", "plan_to_nbr", "plan_to_nm", "tdlinx_nbr",
                         "hier_d_sales_mgmt_a_nm")


def _retailer_accounts(customers: DataFrame, rules: Rules) -> DataFrame:
    """Eligible accounts whose raw name is one of the account-level retailers."""
    return (distinct_accounts(customers, rules)
            .where(F.col("plan_to_nm").isin(*rules.account_level_retailers))
            .select(F.col("plan_to_nm").alias("_acct_nm"), F.col("plan_to_nbr").alias("_acct_nbr")))


def _join_retailer_accounts(pos: DataFrame, customers: DataFrame, rules: Rules) -> DataFrame:
    accounts = _retailer_accounts(customers, rules)
    # The dimension holds only account-level retailer names, so equality alone
    # restricts matches to those retailers.
    return pos.join(accounts, pos["retlr_nm"] == accounts["_acct_nm"], "left")


def attach_retailer_account(pos: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Give rows of account-level retailers the id of the account named like the retailer.

    One output row per matching account; ``''`` when none matches. Rows of any
    other or a null retailer keep a null ``plan_to_nbr``.
    """
    joined = _join_retailer_accounts(pos, customers, rules)
    return joined.select(
        *pos.columns,
        F.when(F.col("retlr_nm").isin(*rules.account_level_retailers),
               F.coalesce(F.col("_acct_nbr"), F.lit(""))).alias("plan_to_nbr"))


def override_account(stored: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribute store-matched POS rows to an account.

    ``stored`` carries the store record's ``sold_to_nm, plan_to_nbr,
    plan_to_nm``. For a null or account-level retailer the retailer is the
    account: the store name becomes null, the account name the retailer name and
    the id that of each eligible account named like it ('' if none). Other rows
    keep the store record's values.
    """
    joined = _join_retailer_accounts(stored, customers, rules)
    # NOT IN is null for a null retailer, which then takes the account branch.
    store_level = ~F.col("retlr_nm").isin(*rules.account_level_retailers)
    return joined.withColumns({
        "sold_to_nm": F.when(store_level, F.col("sold_to_nm")),
        "plan_to_nbr": F.when(store_level, F.col("plan_to_nbr")).otherwise(
            F.coalesce(F.col("_acct_nbr"), F.lit(""))),
        "plan_to_nm": F.when(store_level, F.col("plan_to_nm")).otherwise(F.col("retlr_nm")),
    }).drop("_acct_nm", "_acct_nbr")


def live_products(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product records with a non-null, non-WIP commercial category, attributes upper-cased."""
    return (products
            .where(F.col("comrcl_catg_cd").isNotNull()
                   & (F.upper(F.col("comrcl_catg_cd")) != rules.excluded_product_category))
            .select("gtin",
                    F.upper("catg_nm").alias("catg_nm"),
                    F.upper("dp_bu_cd").alias("dp_bu_cd"),
                    F.upper("comrcl_catg_cd").alias("comrcl_catg_cd")))


def attach_product(pos: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left-join POS rows to live product records on GTIN.

    Adds upper-cased ``catg_nm, dp_bu_cd, comrcl_catg_cd``. A sale is never
    dropped: without a live record the three are null; a GTIN with two live
    records doubles its rows. Broadcasting also makes a hot GTIN harmless.
    """
    live = live_products(products, rules)
    return pos.join(live, "gtin", "left").select(*pos.columns, "catg_nm", "dp_bu_cd", "comrcl_catg_cd")


def attach_week_end(pos: DataFrame, calendar: DataFrame, label=None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``fisc_wk_end_dt`` of the calendar week whose label equals ``label``.

    ``label`` defaults to the row's ``fisc_yr_wk``. Null or unknown labels give
    a null date; the calendar label is unique, so rows are not multiplied.
    """
    label = F.col("fisc_yr_wk") if label is None else label
    weeks = calendar.select(F.col("fisc_yr_wk").alias("_wk_label"), "fisc_wk_end_dt")
    return pos.join(weeks, label == weeks["_wk_label"], "left").drop("_wk_label")


YOY_KEYS = ("src_nm", "fisc_yr", "fisc_wk", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd")
STORE_WEEK_KEYS = ("src_nm", "retlr_nm", "sold_to_nbr", "gtin", "fisc_wk")


def year_over_year_keys(match_gtin_type: bool = False) -> tuple[str, ...]:
    """Equality keys of the year-over-year join (the year is compared separately)."""
    return STORE_WEEK_KEYS + (("gtin_type_cd",) if match_gtin_type else ())


def align_year_over_year(current: DataFrame, prior: DataFrame, match_gtin_type: bool = False) -> DataFrame:
    """Full outer join of weekly sums with the same fiscal week one year earlier.

    A current and a prior row match when source, retailer, store, GTIN and
    week are equal (nulls never match) and the current year as a number minus
    one equals the prior year. GTIN type is compared only with
    ``match_gtin_type``; otherwise m current and n prior types of one key give
    m x n rows. Key columns come from the current side, else from the prior side
    with its year moved forward one. ``avail`` says which sides are present.

    The join is keyed on :func:`year_over_year_keys` only; the year relation is
    a join condition. A side already hash-partitioned on those keys (see
    ``weekly_sales_both(partition_by=...)``) is therefore joined where it lies,
    without another shuffle. Each key holds a few fiscal years, so comparing
    years inside a key is cheap.
    """
    keys = year_over_year_keys(match_gtin_type)
    p = prior.select(
        *[F.col(k).alias(f"_p_{k}") for k in YOY_KEYS],
        F.col("fisc_yr").cast("int").alias("_p_yr"),
        "yr_ago_sale_val", "yr_ago_sale_qty", "yr_ago_sale_vol_lb_val")
    c = current.withColumn("_c_yr", F.col("fisc_yr").cast("int"))
    cond = [c[k] == p[f"_p_{k}"] for k in keys]
    # Written as a difference so the planner keeps it a condition, not a key.
    cond.append((c["_c_yr"] - p["_p_yr"]) == 1)
    return merge_aligned_keys(c.join(p, cond, "full"))


def merge_aligned_keys(joined: DataFrame) -> DataFrame:
    """Year-over-year rows from the joined sides: keys from the current side, else the prior one.

    The prior side's columns carry a ``_p_`` prefix and its numeric year
    ``_p_yr``; a prior-only row takes that year plus one, as text.
    """
    merged = {k: F.coalesce(F.col(k), F.col(f"_p_{k}")) for k in YOY_KEYS}
    merged["fisc_yr"] = F.coalesce(F.col("fisc_yr"), (F.col("_p_yr") + 1).cast("string"))
    return joined.select(
        *[merged[k].alias(k) for k in YOY_KEYS],
        "sale_val", "sale_qty", "sale_vol_lb_val",
        "yr_ago_sale_val", "yr_ago_sale_qty", "yr_ago_sale_vol_lb_val",
        presence_flag("fisc_wk", "_p_fisc_wk").alias("avail"))
