"""Weekly sales forecasts per account and category, beside a test of the same method on past weeks.

A forecast lies between the recent weekly average and last year's sales of the same week. How much each counts
is learned from how well both would have forecast the weeks just before: the weight with the least squared error
there. A forecast never uses sales of its own set of weeks or later ones.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.plans.account_reports import MONEY, attach_account_name, attach_category
from shelfmart.rules import DEFAULT_RULES, Rules

WEEKS = 13
SERIES = ("plan_to_nm", "catg_nm")


@dataclass(frozen=True)
class WeekSet:
    """Some weeks to forecast, and the weeks before them whose average counts."""

    name: str
    weeks: list[tuple[str, datetime.date]]
    recent: list[str]


def week_sets(calendar: DataFrame, run_date: datetime.date | None) -> list[WeekSet]:
    """The weeks to learn from (``LEARN``), the latest closed ones (``TEST``) and those to come (``FUTURE``)."""
    weeks = sorted(((row["fisc_yr_wk"], row["fisc_wk_end_dt"]) for row in calendar.collect()), key=lambda week: week[1])
    closed = sum(end <= run_date for _, end in weeks) if run_date else 0
    sets = []
    for name, first in (("LEARN", closed - 2 * WEEKS), ("TEST", closed - WEEKS), ("FUTURE", closed)):
        part = lambda begin: weeks[max(begin, 0):max(begin + WEEKS, 0)]
        sets.append(WeekSet(name, part(first) if closed else [], [label for label, _ in part(first - WEEKS)]))
    return sets


def _amount(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("val"))), F.lit(0)).cast("double")


def sales_forecast(pos: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame, run_date: datetime.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast the ``WEEKS`` weeks after the last closed one, and the latest closed ones from those before.

    Every account and category that sold anything before the tested weeks gets a row for each week:
    ``sale_val`` holds what was sold in tested weeks, and is null in weeks to come.

    Sales are summed per week first. The two learned weights are all that returns to the driver.
    """
    sets = week_sets(calendar, run_date)
    if not sets[1].weeks:
        return pos.sparkSession.createDataFrame([], f"plan_to_nm string, catg_nm string, fisc_yr_wk string, fisc_wk_end_dt date, set_cd string, sale_val {MONEY}, forecast_val double")
    rows = attach_category(attach_account_name(pos.join(calendar.select("fisc_yr_wk"), "fisc_yr_wk"), customers, rules), products, rules)
    sums = rows.groupBy(*SERIES, "fisc_yr_wk").agg(F.coalesce(F.sum("sale_val"), F.lit(0)).cast(MONEY).alias("val"))

    dated = sums.join(calendar.select("fisc_yr_wk", "fisc_wk_end_dt"), "fisc_yr_wk")
    levels = dated.groupBy(*SERIES).agg(F.min("fisc_wk_end_dt").alias("since"), *[
        (_amount(F.col("fisc_yr_wk").isin(*s.recent)) / max(len(s.recent), 1)).alias(s.name) for s in sets]).where(F.col("since") < F.lit(sets[1].weeks[0][1])).drop("since")
    wanted = F.array(*[F.struct(F.lit(s.name).alias("set_cd"), F.lit(label).alias("fisc_yr_wk"), F.lit(end).alias("fisc_wk_end_dt"), F.col(s.name).alias("level"),
                                F.lit(f"{int(label[:4]) - 1}{label[4:]}").alias("yr_ago_wk")) for s in sets for label, end in s.weeks])
    weeks = levels.select(*SERIES, F.inline(wanted))
    before = sums.select(*SERIES, F.col("fisc_yr_wk").alias("yr_ago_wk"), F.col("val").cast("double").alias("yr_ago"))
    both = weeks.join(before, [*SERIES, "yr_ago_wk"], "left").join(sums, [*SERIES, "fisc_yr_wk"], "left").fillna(0, ["yr_ago", "val"])

    # The least-squares weight of last year's week, from the set before each one that is forecast.
    season = F.col("yr_ago") - F.col("level")
    fits = {row["set_cd"]: row["weight"] for row in both.groupBy("set_cd").agg(
        (F.sum((F.col("val").cast("double") - F.col("level")) * season) / F.nullif(F.sum(season * season), F.lit(0.0))).alias("weight")).collect()}
    weight = {name: min(max(fits.get(earlier) or 0.0, 0.0), 1.0) for name, earlier in (("TEST", "LEARN"), ("FUTURE", "TEST"))}
    share = F.when(F.col("set_cd") == "TEST", weight["TEST"]).otherwise(weight["FUTURE"])
    return both.where("set_cd != 'LEARN'").select(
        *SERIES, "fisc_yr_wk", "fisc_wk_end_dt", "set_cd", F.when(F.col("set_cd") == "TEST", F.col("val")).cast(MONEY).alias("sale_val"), (F.col("level") + share * season).alias("forecast_val"))
