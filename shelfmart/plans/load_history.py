"""What late loads do to published figures: changes since an earlier refresh, and sales still to come.

Both compare the inputs with what they held before, told by each row's load time ``upld_ts``.
"""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.plans.anchors import compute_anchors
from shelfmart.plans.mart import weekly_summary
from shelfmart.plans.pos import pos_year_over_year_by_build
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.sources import Inputs

MONEY = "decimal(28,2)"
DAY = 86_400 * 1_000_000
WEEK = 7 * DAY
PUBLISHED_KEYS = ("sectn_nm", "tmfrm_cd", "fisc_wk_end_dt", "plan_to_nbr")


def latest_load(feed: DataFrame) -> int | None:
    """The latest load time in ``feed``, in microseconds since 1970 (UTC)."""
    return feed.agg(F.unix_micros(F.max("upld_ts"))).first()[0]


def refresh_changes(inputs: Inputs, age: datetime.timedelta = datetime.timedelta(days=7), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Published sums that differ from those of a refresh ``age`` before the latest POS load.

    ``inputs`` hold both facts with their load times. The mart is built from all rows, and again from
    those loaded by then, each with its own reporting dates. Groups with the same rounded sums are left
    out. Amounts are added as decimals, so the order of rows can't make a group look changed.
    Both builds share one shuffle of each window's POS rows.
    """
    latest = latest_load(inputs.pos_sales)
    loaded = F.lit(False) if latest is None else F.col("upld_ts") <= F.timestamp_micros(F.lit(latest - age // datetime.timedelta(microseconds=1)))
    before = replace(inputs, pos_sales=inputs.pos_sales.where(loaded), sales_tracker=inputs.sales_tracker.where(loaded))
    amounts = [F.col("actl_nsv").try_cast("decimal(30,6)").alias("nsv"), F.col("sale_val").alias("val")]
    builds = [(build, compute_anchors(build, rules)) for build in (before, inputs)]
    feed = inputs.pos_sales.withColumn("first_build", F.when(loaded, 0).otherwise(1))
    yoy = pos_year_over_year_by_build(feed, [anchors.run_date for _, anchors in builds], rules)
    old, new = (weekly_summary(build, rules, anchors=anchors, yoy=sales) for (build, anchors), sales in zip(builds, yoy))
    rows = new.select(*PUBLISHED_KEYS, *amounts, F.lit(True).alias("now")).union(old.select(*PUBLISHED_KEYS, *amounts, F.lit(False)))
    total = lambda amount, build: F.coalesce(F.round(F.sum(F.when(build, F.col(amount))), 2), F.lit(0)).cast(MONEY)
    now, then = F.col("now"), ~F.col("now")
    sums = rows.groupBy(*PUBLISHED_KEYS).agg(
        F.when(~F.bool_or("now"), "REMOVED").when(F.bool_and("now"), "ADDED").otherwise("CHANGED").alias("change_cd"),
        total("nsv", now).alias("actl_nsv"), total("nsv", then).alias("prev_actl_nsv"),
        total("val", now).alias("sale_val"), total("val", then).alias("prev_sale_val"))
    return sums.where("change_cd != 'CHANGED' or actl_nsv != prev_actl_nsv or sale_val != prev_sale_val")


def late_sales_estimate(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """The sales each past fiscal week will have once late rows are in, per feed.

    A week's age is its number of full weeks from its end to the latest load. How much the sales of
    older weeks grew from one age to the next (the chain-ladder method) tells how much younger ones
    still have to grow. Feeds are compared in lower case.

    POS rows are summed by the age at which they first counted. What remains has at most as many rows
    as there are feeds times weeks squared, however many sales there are.
    """
    latest = latest_load(feed)
    if latest is None:
        latest = 0  # No rows, so no week either.
    # A week ends at midnight UTC after its last day.
    age = F.floor((F.lit(latest) - (F.unix_date("fisc_wk_end_dt") + 1) * F.lit(DAY)) / F.lit(WEEK)).cast("int")
    weeks = calendar.select("fisc_yr_wk", age.alias("age_wks")).where("age_wks >= 0")
    loaded = F.floor((F.lit(latest) - F.unix_micros("upld_ts")) / F.lit(WEEK)).cast("int")
    sums = feed.groupBy(F.lower("src_nm").alias("src_nm"), "fisc_yr_wk", loaded.alias("loaded_wks")).agg(F.coalesce(F.sum("sale_val"), F.lit(0)).cast(MONEY).alias("val"))
    parts = sums.join(weeks, "fisc_yr_wk").groupBy("src_nm", "fisc_yr_wk", "age_wks", F.greatest(F.col("age_wks") - F.col("loaded_wks"), F.lit(0)).alias("from_age")).agg(
        F.sum("val").cast(MONEY).alias("val"))

    # A part counts at every age from its own to the week's. Growth from an age compares only weeks that are older.
    ages = parts.select("src_nm", "val", "age_wks", "from_age", F.explode(F.sequence(F.greatest(F.col("from_age") - 1, F.lit(0)), F.col("age_wks"))).alias("age")).where("age < age_wks")
    growth = ages.groupBy("src_nm", "age").agg(
        F.sum("val").cast("double").alias("grown"), F.coalesce(F.sum(F.when(F.col("from_age") <= F.col("age"), F.col("val"))), F.lit(0)).cast("double").alias("base"))
    growth = growth.select("src_nm", "age", F.when(F.col("base") > 0, F.col("grown") / F.col("base")).otherwise(1.0).alias("growth"))
    now = parts.groupBy("src_nm", "fisc_yr_wk", "age_wks").agg(F.sum("val").cast(MONEY).alias("sale_val"))
    to_come = now.select("src_nm", "age_wks").distinct().join(growth, "src_nm").where("age >= age_wks").groupBy("src_nm", "age_wks").agg(F.product("growth").alias("to_come"))
    return now.join(to_come, ["src_nm", "age_wks"], "left").select(
        "src_nm", "fisc_yr_wk", "age_wks", "sale_val", (F.col("sale_val").cast("double") * F.coalesce("to_come", F.lit(1.0))).alias("expected_sale_val"))
