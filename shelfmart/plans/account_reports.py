"""Reports on accounts: POS sales against last year, beside finance results, and the year's outlook; no sale counts twice.

The mart repeats sales where a store, account or product has several records. These reports give each
store one account, each account one name and each product one category first. Weeks are compared by
their fiscal label. The reported weeks are at most 59 labels; they are passed on as literals, so the
filter on ``fisc_yr_wk`` reaches the POS scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmart.functions import canonical_name, classify_category
from shelfmart.operators import closed_rows, eligible_customers, exclude_inactive, filter_business_units, measure_columns, pivot_measures
from shelfmart.operators.filters import in_window
from shelfmart.operators.joins import live_products
from shelfmart.operators.projections import convert_units
from shelfmart.plans.anchors import finance_maxima, require_numbers
from shelfmart.rules import DEFAULT_RULES, Rules

MONEY = "decimal(28,2)"
NO_CATEGORY = "NA"
#: Fiscal periods that share one number, one bit each.
PERIOD_BITS = 63


def reported_weeks(calendar: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calendar weeks that lie wholly in the current window, each beside last year's label.

    ``comparable`` tells whether the calendar has last year's week: a week 53 often has none.
    """
    weeks = calendar.withColumn("first_day", F.date_sub("fisc_wk_end_dt", 6)).where(
        in_window(run_date, rules.current_window_days, "first_day")
        & in_window(run_date, rules.current_window_days, "fisc_wk_end_dt"))
    last_year = F.concat((F.substring("fisc_yr_wk", 1, 4).cast("int") - 1).cast("string"), F.substring("fisc_yr_wk", 5, 3))
    known = calendar.select(F.col("fisc_yr_wk").alias("yr_ago_wk"), F.lit(True).alias("known"))
    return weeks.select("fisc_yr_wk", "fisc_wk_end_dt", last_year.alias("yr_ago_wk")).join(known, "yr_ago_wk", "left").select(
        "fisc_yr_wk", "fisc_wk_end_dt", "yr_ago_wk", F.coalesce("known", F.lit(False)).alias("comparable"))


def store_accounts(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """The one account of each store (sold_to_nbr, plan_to_nbr), and the one name of each account (plan_to_nbr, plan_to_nm).

    Only active stores of reported channels count. The first id and name in code point order win.
    """
    good = exclude_inactive(eligible_customers(customers, rules), marker=rules.inactive_marker).where("plan_to_nbr is not null")
    return (good.groupBy("sold_to_nbr").agg(F.min("plan_to_nbr").alias("plan_to_nbr")),
            good.groupBy("plan_to_nbr").agg(F.min(canonical_name("plan_to_nm", rules.collapsed_name_prefixes)).alias("plan_to_nm")))


def attach_account_name(pos: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``plan_to_nm``, the one account name of each POS row; drop rows whose store has no account.

    Account-level retailers go by their own name.
    """
    stores, names = store_accounts(customers, rules)
    names = names.withColumnRenamed("plan_to_nm", "_account")
    own = F.when(F.col("retlr_nm").isin(*rules.account_level_retailers), F.col("retlr_nm")).otherwise(F.col("_account"))
    return (pos.join(stores.join(names, "plan_to_nbr").select("sold_to_nbr", "_account"), "sold_to_nbr")
            .withColumn("plan_to_nm", own).drop("_account"))


def attach_category(pos: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = ("catg_nm",)) -> DataFrame:
    """Add the one category of each POS row's product, or ``NA``.

    ``columns`` may name other attributes of live products, each found by itself.
    """
    one = live_products(products, rules).groupBy("gtin").agg(*[F.min(c).alias(c) for c in columns])
    return pos.join(one, "gtin", "left").fillna(NO_CATEGORY, list(columns))


def _in_weeks(labels: list[str]) -> Column:
    return F.col("fisc_yr_wk").isin(*labels)


def _sum_where(condition: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _compared_weeks(calendar: DataFrame, run_date: datetime.date | None, count: int, rules: Rules) -> tuple[list[str], list[str]]:
    """The latest ``count`` comparable weeks and the same weeks of last year."""
    weeks: list[Row] = (reported_weeks(calendar, run_date, rules).where("comparable")
                        .orderBy(F.desc("fisc_wk_end_dt")).limit(count).collect())
    return [week["fisc_yr_wk"] for week in weeks], [week["yr_ago_wk"] for week in weeks]


def yoy_sales_change(pos: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                     run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales per account, category and reported week beside the same week last year, and their change."""
    weeks = reported_weeks(calendar, run_date, rules)
    labels = sorted({label for week in weeks.collect() for label in (week["fisc_yr_wk"], week["yr_ago_wk"])})
    rows = attach_category(attach_account_name(pos.where(_in_weeks(labels)), customers, rules), products, rules)
    sums = rows.groupBy("plan_to_nm", "catg_nm", F.col("fisc_yr_wk").alias("sold_wk")).agg(F.sum("sale_val").alias("val"))
    # A week's sum counts for that week and as last year's value of the next year's week.
    uses = weeks.select("fisc_yr_wk", "fisc_wk_end_dt", F.explode(F.array(
        F.struct(F.col("fisc_yr_wk").alias("sold_wk"), F.lit(True).alias("current")),
        F.struct(F.col("yr_ago_wk").alias("sold_wk"), F.lit(False).alias("current")))).alias("use")).select("*", "use.*").drop("use")
    both = sums.join(F.broadcast(uses), "sold_wk").groupBy("plan_to_nm", "catg_nm", "fisc_yr_wk", "fisc_wk_end_dt").agg(
        _sum_where(F.col("current"), "val").cast(MONEY).alias("sale_val"),
        _sum_where(~F.col("current"), "val").cast(MONEY).alias("yr_ago_sale_val"))
    change = (F.col("sale_val") - F.col("yr_ago_sale_val")).cast(MONEY)
    return both.withColumn("sale_val_chg", change).withColumn("sale_val_chg_pct", F.when(
        F.col("yr_ago_sale_val") > 0, 100 * F.col("sale_val_chg").cast("double") / F.col("yr_ago_sale_val").cast("double")))


def price_volume_change(pos: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                        run_date: datetime.date | None, rules: Rules = DEFAULT_RULES, weeks: int = 52) -> DataFrame:
    """Split each account's and category's yearly change in sales into price, volume and range effects.

    A product sold in both years changes by price and volume; one that is new or gone, by range. The
    effects add up to the change.
    """
    now, before = _compared_weeks(calendar, run_date, weeks, rules)
    rows = attach_category(attach_account_name(pos.where(_in_weeks(now + before)), customers, rules), products, rules)
    each = rows.groupBy("plan_to_nm", "catg_nm", "gtin").agg(
        _sum_where(_in_weeks(now), "sale_val").cast(MONEY).alias("sale_val"),
        _sum_where(_in_weeks(before), "sale_val").cast(MONEY).alias("yr_ago_sale_val"),
        _sum_where(_in_weeks(now), "sale_qty").alias("qty"), _sum_where(_in_weeks(before), "sale_qty").alias("yr_ago_qty"))
    value, old_value = F.col("sale_val").cast("double"), F.col("yr_ago_sale_val").cast("double")
    in_both = (F.col("qty") > 0) & (F.col("yr_ago_qty") > 0)
    effect = lambda condition, amount: F.round(F.sum(F.when(condition, amount).otherwise(0.0)), 6)
    return each.groupBy("plan_to_nm", "catg_nm").agg(
        F.sum("sale_val").cast(MONEY).alias("sale_val"), F.sum("yr_ago_sale_val").cast(MONEY).alias("yr_ago_sale_val"),
        effect(in_both, value - F.col("qty") * old_value / F.col("yr_ago_qty")).alias("price_effect"),
        effect(in_both, (F.col("qty") - F.col("yr_ago_qty")) * old_value / F.col("yr_ago_qty")).alias("volume_effect"),
        effect(~in_both, value - old_value).alias("range_effect"))


def distribution_change(pos: DataFrame, customers: DataFrame, calendar: DataFrame, run_date: datetime.date | None,
                        rules: Rules = DEFAULT_RULES, weeks: int = 13) -> DataFrame:
    """Stores that gained or lost each product against last year, per account, and the sales involved.

    A store carries a product if it sold more units than came back.
    """
    now, before = _compared_weeks(calendar, run_date, weeks, rules)
    rows = attach_account_name(pos.where(_in_weeks(now + before) & F.col("gtin").isNotNull()), customers, rules)
    each = rows.groupBy("plan_to_nm", "gtin", "sold_to_nbr").agg(
        (_sum_where(_in_weeks(now), "sale_qty") > 0).alias("carried"), (_sum_where(_in_weeks(before), "sale_qty") > 0).alias("yr_ago_carried"),
        _sum_where(_in_weeks(now), "sale_val").alias("val"), _sum_where(_in_weeks(before), "sale_val").alias("yr_ago_val"))
    gained, lost = F.col("carried") & ~F.col("yr_ago_carried"), ~F.col("carried") & F.col("yr_ago_carried")
    return each.where("carried or yr_ago_carried").groupBy("plan_to_nm", "gtin").agg(
        F.count_if("carried").alias("stores"), F.count_if("yr_ago_carried").alias("yr_ago_stores"),
        F.count_if(gained).alias("stores_gained"), F.count_if(lost).alias("stores_lost"),
        _sum_where(gained, "val").cast(MONEY).alias("gained_sale_val"), _sum_where(lost, "yr_ago_val").cast(MONEY).alias("lost_sale_val"))


def sales_rollup(pos: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales by account, category, business unit and fiscal period, with the subtotals of every combination of these.

    A null in one of the four columns means all of its values together. Store and product counts are
    exact at every level.

    Rows are reduced to sums per period, and to the periods of each store and of each product, one bit per
    period. Only these few rows are then combined at several levels, so the levels don't multiply the sales.
    """
    # The fiscal periods of the calendar, few enough for a literal. Missing ones come first.
    periods = [None, *sorted(row[0] for row in calendar.where("fisc_yr_pd is not null").select("fisc_yr_pd").distinct().collect())]
    words = [f"_periods_{i}" for i in range(-(-len(periods) // PERIOD_BITS))]
    listed = F.array(*[F.lit(period).cast("int") for period in periods])
    numbered = calendar.select("fisc_yr_wk", F.coalesce(F.array_position(listed, F.col("fisc_yr_pd")) - 1, F.lit(0)).alias("_period"))
    bits = {word: F.when(F.floor(F.col("_period") / PERIOD_BITS) == i, F.expr(f"shiftleft(1L, int(_period % {PERIOD_BITS}))")).otherwise(F.lit(0)) for i, word in enumerate(words)}
    rows = attach_category(attach_account_name(pos.join(numbered, "fisc_yr_wk"), customers, rules), products, rules, ("catg_nm", "dp_bu_cd")).withColumns(bits)

    levels, parts = ["plan_to_nm", "catg_nm", "dp_bu_cd"], ["_period", "sold_to_nbr", "gtin"]
    part = F.when(F.grouping("_period") == 0, "sales").when(F.grouping("sold_to_nbr") == 0, "stores").otherwise("products")
    merged = [F.bit_or(word).alias(word) for word in words]
    each = rows.groupingSets([[*levels, column] for column in parts], *levels, *parts).agg(
        part.alias("part"), F.sum("sale_val").cast(MONEY).alias("val"), F.sum("sale_qty").alias("qty"), *merged)
    keys = [*levels, "part", *parts]
    combined = each.groupingSets([[*chosen, "part", *parts] for n in range(4) for chosen in combinations(levels, n)], *keys).agg(
        F.grouping_id(*keys).alias("level"), F.sum("val").cast(MONEY).alias("val"), F.sum("qty").alias("qty"), *merged)
    has = lambda at: F.getbit(F.get(F.array(*words), F.floor(at / PERIOD_BITS).cast("int")), at % PERIOD_BITS) == 1
    own = F.transform(F.filter(F.transform(listed, lambda period, at: F.struct(period.alias("fisc_yr_pd"), at.alias("at"))), lambda p: has(p["at"])),
                      lambda p: F.struct(p["fisc_yr_pd"].alias("fisc_yr_pd"), F.lit(False).alias("all_periods")))
    everything = F.array(F.struct(F.lit(None).cast("int").alias("fisc_yr_pd"), F.lit(True).alias("all_periods")))
    sales = F.col("part") == "sales"
    return combined.select("*", F.inline(F.concat(own, everything))).groupBy(*levels, "fisc_yr_pd", "level", "all_periods").agg(
        _sum_where(sales, "val").cast(MONEY).alias("sale_val"), _sum_where(sales, "qty").alias("sale_qty"),
        F.count_if(F.col("part") == "stores").alias("stores"), F.count_if((F.col("part") == "products") & F.col("gtin").isNotNull()).alias("products")).drop("level", "all_periods")


def _ratio_pct(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, 100 * F.col(part).cast("double") / F.col(whole).cast("double"))


def _classified(wide: DataFrame, rules: Rules) -> DataFrame:
    """Finance rows with their commercial category, or ``NA``."""
    return wide.withColumn("comrcl_catg_cd", F.coalesce(classify_category("catg_nm", "dp_bu_cd", rules.category_rules), F.lit(NO_CATEGORY)))


def account_scorecard(tracker: DataFrame, pos: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-to-date finance results beside what shoppers bought, per account and commercial category.

    Shows how much of gross sales went into trade spend, the margin on net sales, and the pounds that
    shoppers bought for every hundred shipped. POS counts the weeks of the closed periods of the latest
    fiscal year. Fails if the tracker holds a reported value that is no number.
    """
    latest = finance_maxima(tracker, rules).first()
    require_numbers(latest["invalid_values"])
    _, names = store_accounts(customers, rules)
    measures = measure_columns(rules)
    wide = closed_rows(pivot_measures(tracker, rules), rules).where(F.col("fisc_yr") == F.lit(latest["latest_yr"]))
    finance = _classified(wide, rules).join(names, "plan_to_nbr").groupBy("plan_to_nm", "comrcl_catg_cd").agg(*[F.sum(m).alias(m) for m in measures])

    closed = F.col("fisc_yr_pd").between(F.lit(latest["latest_yr"]) * 1000, F.lit(latest["latest_pd_key"]))
    weeks = [week["fisc_yr_wk"] for week in calendar.where(closed).collect()]
    before = [f"{int(week[:4]) - 1}{week[4:]}" for week in weeks]
    rows = attach_category(attach_account_name(pos.where(_in_weeks(weeks + before)), customers, rules), products, rules, ("comrcl_catg_cd",))
    shoppers = rows.groupBy("plan_to_nm", "comrcl_catg_cd").agg(*[
        _sum_where(_in_weeks(labels), amount).cast(MONEY).alias(prefix + amount) for amount in ("sale_val", "sale_vol_lb_val") for prefix, labels in (("", weeks), ("yr_ago_", before))])

    both = finance.join(shoppers, ["plan_to_nm", "comrcl_catg_cd"], "full").fillna(0)
    both = convert_units(both, {"actl_net_kg_val": "actl_net_lb_val", "yr_ago_actl_net_kg_val": "yr_ago_actl_net_lb_val"}, rules.kg_to_lb)
    return both.select(
        "plan_to_nm", "comrcl_catg_cd", "actl_nsv", "yr_ago_actl_nsv", "actl_gsv", "yr_ago_actl_gsv", "actl_net_lb_val", "yr_ago_actl_net_lb_val",
        "actl_gross_prft_val", "yr_ago_actl_gross_prft_val", "actl_trade_val", "yr_ago_trade_val", "sale_val", "yr_ago_sale_val", "sale_vol_lb_val", "yr_ago_sale_vol_lb_val",
        _ratio_pct("actl_trade_val", "actl_gsv").alias("trade_pct"), _ratio_pct("actl_gross_prft_val", "actl_nsv").alias("gross_prft_pct"),
        _ratio_pct("sale_vol_lb_val", "actl_net_lb_val").alias("sell_thru_pct"))


def full_year_outlook(tracker: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fiscal year's expected results per account, commercial category and currency, against last year.

    Closed periods and the forecast for those to go are added up for the latest year that has a
    forecast. Fails if the tracker holds a reported value that is no number.
    """
    require_numbers(finance_maxima(tracker, rules).first()["invalid_values"])
    year = filter_business_units(tracker, rules.business_units).where(F.col("ytd_ytg_cd") == rules.forecast_period_flag).agg(F.max("fisc_yr")).first()[0]
    flags = (rules.closed_period_flag, rules.forecast_period_flag)
    wide = pivot_measures(tracker, rules).where(F.col("ytd_ytg_cd").isin(*flags) & (F.col("fisc_yr") == F.lit(year)))
    net = lambda flag: _sum_where(F.col("ytd_ytg_cd") == flag, "actl_nsv")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    sums = _classified(wide, rules).groupBy("plan_to_nbr", "comrcl_catg_cd", "val_curr_cd").agg(
        net(flags[0]).alias("closed_nsv"), net(flags[1]).alias("to_go_nsv"), total("actl_nsv").alias("full_yr_nsv"), total("yr_ago_actl_nsv").alias("yr_ago_nsv"),
        total("actl_gross_prft_val").alias("full_yr_gross_prft_val"), total("yr_ago_actl_gross_prft_val").alias("yr_ago_gross_prft_val"),
        total("actl_trade_val").alias("full_yr_trade_val"), total("yr_ago_trade_val").alias("yr_ago_trade_val"))
    change = F.when(F.col("yr_ago_nsv") > 0, 100 * (F.col("full_yr_nsv") - F.col("yr_ago_nsv")) / F.col("yr_ago_nsv"))
    return sums.join(store_accounts(customers, rules)[1], "plan_to_nbr", "left").select(
        "plan_to_nbr", "plan_to_nm", "comrcl_catg_cd", "val_curr_cd", "closed_nsv", "to_go_nsv", "full_yr_nsv", "yr_ago_nsv", change.alias("nsv_chg_pct"),
        "full_yr_gross_prft_val", "yr_ago_gross_prft_val", "full_yr_trade_val", "yr_ago_trade_val")
