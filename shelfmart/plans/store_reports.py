"""Reports on stores: how many a product reaches, where it stopped selling, sales that two feeds both report, and stores nobody knows."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.plans.account_reports import store_accounts
from shelfmart.rules import DEFAULT_RULES, Rules

MONEY = "decimal(28,2)"
#: Bits that choose a sketch's register: counts are off by 1.6 % on average.
SKETCH_BITS = 12


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def sales_gaps(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of weeks in which a store sold none of a product that it carries, with their chance and the sales missed.

    Only weeks in which the store reports anything count, so a silent store has no gaps. A product is
    carried from the first week it sold. ``chance`` is that of so long a run if its weeks without sales
    fell at random.

    Rows are shuffled once, by store, and summed per week. Each week that sold then looks at the next one
    that did; of a store's history, only the list of its weeks is ever held in one place.
    """
    known = pos.where("sold_to_nbr is not null").join(calendar.select("fisc_yr_wk"), "fisc_yr_wk")
    stores = known.select("sold_to_nbr", "fisc_yr_wk").distinct().groupBy("sold_to_nbr").agg(F.sort_array(F.collect_list("fisc_yr_wk")).alias("wks"))
    sums = known.repartition("sold_to_nbr").groupBy("sold_to_nbr", "gtin", "fisc_yr_wk").agg(_total("sale_qty").alias("qty"), _total("sale_val").alias("val"))

    product = Window.partitionBy("sold_to_nbr", "gtin")
    following = lambda column: F.lead(column).over(product.orderBy("place"))
    week = lambda place: F.get("wks", place - 1)
    sold = sums.where("gtin is not null and qty > 0").join(stores, "sold_to_nbr").withColumn("place", F.array_position("wks", F.col("fisc_yr_wk"))).select(
        "sold_to_nbr", "gtin", "qty", "val", "place", week(F.col("place") - 1).alias("wk_before"), week(F.col("place") + 1).alias("wk_after"),
        F.size("wks").alias("last_place"), F.element_at("wks", -1).alias("store_last_wk"))
    sold = sold.select(
        "sold_to_nbr", "gtin", F.col("wk_after").alias("first_wk"), F.coalesce(following("wk_before"), "store_last_wk").alias("last_wk"),
        (F.coalesce(following("place"), F.col("last_place") + 1) - F.col("place") - 1).cast("long").alias("gap_wks"), following("place").isNull().alias("still_open"),
        (F.col("last_place") - F.min("place").over(product) + 1).alias("weeks"), F.count("*").over(product).alias("sold_weeks"),
        F.sum("qty").over(product).cast("double").alias("qty"), F.sum("val").over(product).cast("double").alias("val"))
    share = F.col("gap_wks") / F.col("weeks")
    return sold.where("gap_wks > 0").select(
        "sold_to_nbr", "gtin", "first_wk", "last_wk", "gap_wks", "still_open", F.pow(1 - F.col("sold_weeks") / F.col("weeks"), "gap_wks").alias("chance"),
        (share * F.col("qty")).alias("missed_qty"), (share * F.col("val")).alias("missed_sale_val"))


def weekly_reach(pos: DataFrame) -> DataFrame:
    """A mergeable sketch of the stores that sold each product in each fiscal week: gtin, fisc_yr_wk and ``stores``.

    Stored, these rows answer how many stores a product reached in any weeks, without the sales.
    """
    sold = pos.where("sale_qty > 0").dropna(subset=["gtin", "fisc_yr_wk", "sold_to_nbr"])
    return sold.groupBy("gtin", "fisc_yr_wk").agg(F.hll_sketch_agg("sold_to_nbr", SKETCH_BITS).alias("stores"))


def product_reach(weekly: DataFrame, calendar: DataFrame, run_date: datetime.date | None, spans: Sequence[int] = (4, 13, 52)) -> DataFrame:
    """About how many stores sold each product in the latest closed weeks, for several numbers of weeks.

    Takes rows of ``weekly_reach``. Returns gtin and a column ``stores_<n>_wks`` for each of ``spans``;
    products without sales in the longest are left out.
    """
    closed = calendar.where(F.col("fisc_wk_end_dt") <= F.lit(run_date)).orderBy(F.desc("fisc_wk_end_dt")).limit(max(spans))
    labels = [week["fisc_yr_wk"] for week in closed.select("fisc_yr_wk").collect()]
    reach = lambda weeks: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("fisc_yr_wk").isin(*labels[:weeks]), F.col("stores")))), F.lit(0))
    return weekly.where(F.col("fisc_yr_wk").isin(*labels)).groupBy("gtin").agg(*[reach(weeks).alias(f"stores_{weeks}_wks") for weeks in spans])


def feed_overlap(pos: DataFrame) -> DataFrame:
    """Sales that two feeds both report for a retailer's store, product and week, per pair of feeds.

    ``doubled_val`` is what totals over all feeds count twice: the smaller of both amounts, where that
    is positive. Feeds are compared in lower case; rows without one of the keys are left out.

    Rows are shuffled by cell once, before they are summed, so a task holds one partition's cells.
    """
    cell = ["retlr_nm", "sold_to_nbr", "gtin", "fisc_yr_wk"]
    amounts = pos.dropna(subset=cell).repartition(*cell).groupBy(*cell, F.lower("src_nm").alias("src")).agg(_total("sale_val").cast(MONEY).alias("val"))
    # A cell has one entry for each feed.
    shared = amounts.groupBy(*cell).agg(F.sort_array(F.collect_list(F.struct("src", "val"))).alias("feeds")).where(F.size("feeds") > 1)
    firsts = shared.select("retlr_nm", "feeds", F.posexplode("feeds").alias("place", "a"))
    pairs = firsts.select("retlr_nm", "a", F.explode(F.slice("feeds", F.col("place") + 2, F.size("feeds"))).alias("b"))
    both = F.least("a.val", "b.val")
    return pairs.groupBy("retlr_nm", F.col("a.src").alias("src_a"), F.col("b.src").alias("src_b")).agg(
        F.count("*").alias("cells"), F.sum("a.val").cast(MONEY).alias("sale_val_a"), F.sum("b.val").cast(MONEY).alias("sale_val_b"),
        F.sum(F.greatest(both, F.lit(0).cast(MONEY))).cast(MONEY).alias("doubled_val"), F.sum(F.abs(F.col("a.val") - F.col("b.val"))).cast(MONEY).alias("diff_val"))


def _commonest(counts: DataFrame, per: str, value: str) -> DataFrame:
    """The ``value`` with the largest ``n`` for each ``per``; the first in code point order among equals."""
    most = counts.where(F.col(value).isNotNull()).groupBy(per, "n").agg(F.min(value).alias(value))
    return most.groupBy(per).agg(F.max_by(value, "n").alias(value), F.max("n").alias("n"))


def unknown_store_accounts(pos: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """An account for each store that sells but isn't in the store master: that of most stores of its retailer.

    A store's retailer is the one that most of its rows name. Percentages tell how clear both choices
    are; where no retailer is named, or no known store has it, the columns that need it are null.
    """
    rows = pos.where("sold_to_nbr is not null").groupBy("sold_to_nbr", "retlr_nm").agg(F.count("*").alias("n"), _total("sale_val").alias("val"))
    main = _commonest(rows, "sold_to_nbr", "retlr_nm")
    accounts, names = store_accounts(customers, rules)
    known = main.join(accounts, "sold_to_nbr")
    chosen = _commonest(known.groupBy("retlr_nm", "plan_to_nbr").agg(F.count("*").alias("n")), "retlr_nm", "plan_to_nbr").join(
        known.groupBy("retlr_nm").agg(F.count("*").alias("stores")), "retlr_nm").join(names, "plan_to_nbr")
    unknown = rows.join(customers.select("sold_to_nbr"), "sold_to_nbr", "left_anti").groupBy("sold_to_nbr").agg(F.sum("n").alias("rows"), F.sum("val").cast(MONEY).alias("sale_val"))
    return unknown.join(main, "sold_to_nbr", "left").join(
        chosen.select("retlr_nm", "plan_to_nbr", "plan_to_nm", (100 * F.col("n") / F.col("stores")).alias("account_pct")), "retlr_nm", "left").select(
        "sold_to_nbr", "retlr_nm", (100 * F.col("n") / F.col("rows")).alias("retlr_pct"), "plan_to_nbr", "plan_to_nm", "account_pct", "sale_val")


def _trigrams(name: str) -> Column:
    """A name's distinct groups of three characters, with its ends marked; signs and repeated spaces don't count."""
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain) - 2, F.lit(1))), lambda at: F.substring(plain, at, 3)))


def retailer_name_matches(pos: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES, least: float = 0.6) -> DataFrame:
    """Retailer names that resemble an account's name but don't equal it, so that joins by name miss them.

    ``similarity`` is the share of three-character groups that both names have (Dice). Names are matched
    through these groups, so names without a common one are never compared. Shows the rows and sales at
    stake; a retailer that equals some account's name is left out.
    """
    accounts = store_accounts(customers, rules)[1].where("plan_to_nm is not null").groupBy("plan_to_nm").agg(F.count("*").alias("accounts"))
    retailers = pos.where("retlr_nm is not null").groupBy("retlr_nm").agg(F.count("*").alias("rows"), _total("sale_val").cast(MONEY).alias("sale_val"))
    retailers = retailers.join(accounts, F.col("retlr_nm") == F.col("plan_to_nm"), "left_anti")
    grams = lambda names, name: names.select("*", _trigrams(name).alias("grams")).select("*", F.size("grams").alias(f"{name}_grams"), F.explode("grams").alias("gram")).drop("grams")
    shared = grams(retailers, "retlr_nm").join(grams(accounts, "plan_to_nm"), "gram").groupBy(
        "retlr_nm", "plan_to_nm", "accounts", "rows", "sale_val", (F.col("retlr_nm_grams") + F.col("plan_to_nm_grams")).alias("grams")).agg(F.count("*").alias("common"))
    return shared.withColumn("similarity", 2 * F.col("common") / F.col("grams")).where(F.col("similarity") >= least).select(
        "retlr_nm", "plan_to_nm", "similarity", "accounts", "rows", "sale_val")
