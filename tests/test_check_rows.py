"""Data checks and the retailer accounts on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shelfmart import operators as ops
from shelfmart import schemas
from shelfmart.plans import RunAnchors, checks, finance_base, pos_year_over_year
from tests.builders import golden_inputs, make_inputs, pos_row, tracker_row

RUN_DATE = datetime.date(2024, 5, 18)


def _rows(df, *columns):
    rows = df.select(*columns) if columns else df
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") else v for v in row) for row in rows.collect()), key=repr)


def _sale(week, store, gtin, value, kind="UPC", src="nielsen", retailer="ACME", day="2024-05-18"):
    return pos_row(src, day, week, retailer, store, gtin, kind, value, 1, 1)


def test_retailer_accounts_with_none_one_and_two_matches(spark):
    customers = make_inputs(spark, customers=[
        ("S1", "One", "0000000001", "C&S", "T1", "Grocery"), ("S2", "Two", "0000000002", "C&S", "T2", "Grocery"), ("S3", "Same", "0000000002", "C&S", "T3", "Grocery"),
        # An account without an id, and one that isn't eligible.
        ("S4", "No id", None, "DOLLAR GENERAL", "T4", "Grocery"), ("S5", "Closed channel", "0000000005", "SAMS CLUB", "T5", "Specialty"), ("S6", "Plain", "0000000006", "ACME", "T6", "Grocery"),
    ]).customers
    pos = make_inputs(spark, pos=[_sale("2024020", "S1", "G1", k, retailer=name) for k, name in enumerate(["C&S", "DOLLAR GENERAL", "SAMS CLUB", "ACME", None])]).pos_sales
    assert _rows(ops.attach_retailer_account(pos, customers), "retlr_nm", "plan_to_nbr") == sorted(
        [("C&S", "0000000001"), ("C&S", "0000000002"), ("DOLLAR GENERAL", ""), ("SAMS CLUB", ""), ("ACME", None), (None, None)], key=repr)
    stored = ops.attach_store(pos, customers).drop("tdlinx_nbr", "hier_d_sales_mgmt_a_nm")
    assert _rows(ops.override_account(stored, customers), "retlr_nm", "sold_to_nm", "plan_to_nbr", "plan_to_nm") == sorted([
        ("C&S", None, "0000000001", "C&S"), ("C&S", None, "0000000002", "C&S"), ("DOLLAR GENERAL", None, "", "DOLLAR GENERAL"), ("SAMS CLUB", None, "", "SAMS CLUB"),
        ("ACME", "One", "0000000001", "C&S"), (None, None, "", None)], key=repr)


def test_unmatched_finance_accounts(spark):
    inputs = golden_inputs(spark)
    more = make_inputs(spark, tracker=[tracker_row("999", 2024, 1, 1, "CEREAL", "K1", "USD", "YTD", "NET SALES", 1, 1), tracker_row("999", 2024, 1, 2, "BARS", "K1", "USD", "YTD", "TRADE", 1, 1),
                                       tracker_row("998", 2024, 1, 1, "CEREAL", "OTHER", "USD", "YTD", "NET SALES", 1, 1)]).sales_tracker
    found = checks.unmatched_finance_accounts(inputs.sales_tracker.union(more), inputs.customers)
    # 400 is in a channel that isn't reported, 998 in no reported unit.
    assert _rows(found) == [("0000000400", 1, 1), ("0000000999", 2, 2)]


def test_year_over_year_summaries(spark):
    pos = make_inputs(spark, pos=[
        _sale("2024020", "S1", "G1", 10), _sale("2023020", "S1", "G1", 8, day="2023-05-20"), _sale("2024020", "S1", "G2", 5),
        # Two types this year and two last year: each pair matches, which repeats sales.
        _sale("2024019", "S1", "G3", 3, day="2024-05-11"), _sale("2024019", "S1", "G3", 4, "CASE", day="2024-05-11"),
        _sale("2023019", "S1", "G3", 1, day="2023-05-13"), _sale("2023019", "S1", "G3", 2, "CASE", day="2023-05-13"),
    ]).pos_sales
    # Rows of 2023 lie in both windows: as this year's they have no year before, as last year's they match.
    assert _rows(checks.yoy_presence_summary(pos_year_over_year(pos, RUN_DATE))) == [("nielsen", "BOTH", 5, 24.0, 14.0), ("nielsen", "CUR", 4, 16.0, None)]
    assert _rows(checks.gtin_type_fanout(pos, RUN_DATE)) == [("nielsen", "ACME", "S1", "G3", "2024", "019", 2, 2, 4)]
    assert _rows(checks.window_key_counts(pos, RUN_DATE)) == [(5, 2, 2)]


def test_lost_pos_sales(spark):
    inputs = golden_inputs(spark)
    assert _rows(checks.lost_pos_sales(inputs.pos_sales, inputs.customers, RUN_DATE)) == [
        ("account_level_retailer", 1, 999.0, 9), ("inactive", 1, 999.0, 9), ("ineligible_store", 1, 999.0, 9), ("kept", 5, 49.0, 8), ("no_store", 1, 999.0, 9)]


def test_mixed_currency_groups(spark):
    inputs = golden_inputs(spark)
    anchors = RunAnchors(run_date=RUN_DATE, latest_yr=2024, latest_qtr_key=2024002, latest_pd_key=2024005, period_end=None)
    found = checks.mixed_currency_groups(finance_base(inputs.sales_tracker, inputs.customers), anchors)
    # Account 100 has dollars of both kinds in the year, and one kind in the latest quarter.
    assert _rows(found) == [("YTD", "ACME", "0000000100", "CEREAL", "K1", "CEREAL", "fin", 2, False)]


def test_repeated_and_late_rows(spark):
    loaded = lambda rows, days: make_inputs(spark, pos=rows).pos_sales.withColumn("upld_ts", (F.col("fisc_dt").cast("timestamp") + F.make_dt_interval(F.lit(days)))).select(*schemas.POS_SALES_FEED.names)
    again = _sale("2024020", "S1", "G1", 10)
    feed = loaded([again, again, again, _sale("2024020", "S1", "G1", 11)], 1).union(loaded([again], 60))
    # Loaded again two months later, a row is late but no exact repeat.
    assert _rows(checks.duplicate_pos_rows(feed)) == [("nielsen", "2024020", 1, 2, 20.0, 2)]
    assert _rows(checks.late_pos_rows(feed)) == [("nielsen", "0-7", 4, 41.0, 1), ("nielsen", "29-91", 1, 10.0, 60)]
