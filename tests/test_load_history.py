"""Changes between refreshes and late sales, on made-up rows with known load times."""

from __future__ import annotations

import datetime
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfmart import schemas
from shelfmart.plans.load_history import late_sales_estimate, refresh_changes
from tests.builders import calendar_rows, golden_inputs, make_inputs, pos_row, tracker_row

NOW = datetime.datetime(2024, 6, 10, 12, tzinfo=datetime.timezone.utc)


def _loaded(df, when, schema):
    return df.withColumn("upld_ts", F.timestamp_seconds(F.lit(int(when.timestamp())))).select(*schema.names)


def test_refresh_changes(spark):
    inputs = golden_inputs(spark)
    week_ago = NOW - datetime.timedelta(days=7)
    new = make_inputs(spark, tracker=[tracker_row("100", 2024, 2, 5, "CEREAL", "K1", "USD", "YTD", "NET SALES", 11, 0)],
                      # A new week, a late row of a published one, and a repeat that changes nothing in sum.
                      pos=[pos_row("nielsen", "2024-05-11", "2024019", "ACME", "S1", "G1", "UPC", 3, 1, 1), pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S1", "G1", "UPC", 2, 1, 1),
                           pos_row("nielsen", "2023-05-20", "2023020", "ACME", "S1", "G1", "UPC", 0, 1, 1)])
    facts = {name: _loaded(getattr(inputs, name), week_ago, schema).union(_loaded(getattr(new, name), NOW, schema))
             for name, schema in (("pos_sales", schemas.POS_SALES_FEED), ("sales_tracker", schemas.SALES_TRACKER_FEED))}
    found = refresh_changes(replace(inputs, **facts)).collect()
    assert sorted((r.sectn_nm, r.tmfrm_cd, str(r.fisc_wk_end_dt), r.change_cd, float(r.actl_nsv), float(r.prev_actl_nsv), float(r.sale_val), float(r.prev_sale_val)) for r in found) == [
        ("SALES_PERFORMANCE", "QTD", "2024-05-25", "CHANGED", 111.0, 100.0, 0.0, 0.0),
        ("SALES_PERFORMANCE", "YTD", "2024-05-25", "CHANGED", 161.0, 150.0, 0.0, 0.0),
        ("SALES_VALUE", "NA", "2024-05-11", "ADDED", 0.0, 0.0, 3.0, 0.0),
        # Both GTIN types find last year's one, and the late row adds to one of them.
        ("SALES_VALUE", "NA", "2024-05-18", "CHANGED", 0.0, 0.0, 43.0, 41.0),
    ]
    assert {r.plan_to_nbr for r in found} == {"0000000100"}


def test_weeks_that_leave_the_window_are_removed(spark):
    inputs = golden_inputs(spark)
    facts = {"sales_tracker": _loaded(inputs.sales_tracker, NOW - datetime.timedelta(days=30), schemas.SALES_TRACKER_FEED)}
    later = make_inputs(spark, pos=[pos_row(src, "2025-05-17", "2025020", "OTHER", "S9", "G1", "UPC", 1, 1, 1) for src in ("nielsen", "e2open")]).pos_sales
    facts["pos_sales"] = _loaded(inputs.pos_sales, NOW - datetime.timedelta(days=30), schemas.POS_SALES_FEED).union(_loaded(later, NOW, schemas.POS_SALES_FEED))
    changes = {(str(r.fisc_wk_end_dt), r.change_cd) for r in refresh_changes(replace(inputs, **facts)).where("sectn_nm = 'SALES_VALUE'").collect()}
    assert ("2023-05-20", "REMOVED") in changes and ("2024-05-18", "ADDED") not in changes


def test_both_builds_share_their_shuffles(spark):
    inputs = golden_inputs(spark)
    # Half of the made-up rows came a week later, so the builds have different reporting dates.
    loaded = F.when(F.col("fisc_dt") < "2024-05-01", F.lit(NOW - datetime.timedelta(days=30))).otherwise(F.lit(NOW))
    facts = {"pos_sales": inputs.pos_sales.withColumn("upld_ts", loaded), "sales_tracker": _loaded(inputs.sales_tracker, NOW - datetime.timedelta(days=30), schemas.SALES_TRACKER_FEED)}
    spark.conf.set("spark.sql.adaptive.enabled", False)  # so that the plan shows what is shared
    try:
        plan = refresh_changes(replace(inputs, **facts))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(src_nm" in line and "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" not in line for line in shuffles) == 2, plan


def test_late_sales_grow_as_those_of_older_weeks_did(spark):
    end = datetime.date(2024, 1, 6)
    calendar = calendar_rows(2024, [52], end)
    midnight = datetime.datetime(2024, 1, 7, tzinfo=datetime.timezone.utc)
    load = lambda weeks: midnight + datetime.timedelta(weeks=weeks)
    # Loaded right after each week's end, and one, two or more weeks later. Weeks 1 to 4; the latest load is week 4's end.
    rows = [("A", 1, 100, 0), ("a", 1, 20, 1), ("a", 1, 30, 2), ("a", 2, 200, 1), ("a", 2, 100, 2), ("a", 3, 50, 2), ("a", 4, 80, 3), ("a", 4, None, 3), ("b", 1, -5, 0), ("b", 1, 9, 3), ("b", 3, 4, 2)]
    feed = spark.createDataFrame([(*pos_row(src, end, f"2024{week:03d}", "R", "S", "G", "UPC", value, 1, 1), load(weeks)) for src, week, value, weeks in rows], schemas.POS_SALES_FEED)
    found = {(r.src_nm, r.fisc_yr_wk): (r.age_wks, float(r.sale_val), r.expected_sale_val) for r in late_sales_estimate(feed, make_inputs(spark, calendar=calendar).fiscal_calendar).collect()}
    # Weeks 1, 2 and 3 grew from 350 to 470 in their first week, 1 and 2 from 420 to 450 in the second, 1 not in the third.
    first, second = (120 + 300 + 50) / 350, (150 + 300) / 420
    assert found == {
        ("a", "2024001"): (3, 150.0, 150.0), ("a", "2024002"): (2, 300.0, 300.0), ("a", "2024003"): (1, 50.0, pytest.approx(50 * second)),
        ("a", "2024004"): (0, 80.0, pytest.approx(80 * first * second)),
        # Sales of -5 can't tell growth, so they give none.
        ("b", "2024001"): (3, 4.0, 4.0), ("b", "2024003"): (1, 4.0, 4.0)}
    assert late_sales_estimate(feed.limit(0), make_inputs(spark, calendar=calendar).fiscal_calendar).count() == 0
