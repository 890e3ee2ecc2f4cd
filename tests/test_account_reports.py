"""Account reports on small made-up rows, with expected rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from shelfmart.plans import account_reports as reports
from tests.builders import calendar_rows, golden_inputs, make_inputs, pos_row, tracker_row

RUN_DATE = datetime.date(2024, 5, 18)


def _rows(df):
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") else v for v in row) for row in df.collect()), key=repr)


def _pos(spark, inputs, *extra):
    return inputs.pos_sales.union(make_inputs(spark, pos=extra).pos_sales)


def test_yoy_sales_change_counts_each_sale_once(spark):
    inputs = golden_inputs(spark)
    # A second record of the store and a second spelling of its account must not repeat sales.
    again = make_inputs(spark, customers=[("S1", "Acme 1", "0000000100", "Acme West", "T1", "Grocery")]).customers
    found = reports.yoy_sales_change(inputs.pos_sales, inputs.customers.union(again), inputs.products, inputs.fiscal_calendar, RUN_DATE)
    assert _rows(found.drop("fisc_wk_end_dt")) == [
        ("ACME", "CEREAL", "2023020", 8.0, 0.0, 8.0, None),
        ("ACME", "CEREAL", "2024009", 0.0, 7.0, -7.0, -100.0),
        ("ACME", "CEREAL", "2024020", 35.0, 8.0, 27.0, 337.5),
        ("ACME", "NA", "2024020", 6.0, 0.0, 6.0, None),
        ("DOLLAR GENERAL", "CEREAL", "2024020", 999.0, 0.0, 999.0, None),
    ]


def test_price_volume_change(spark):
    inputs = golden_inputs(spark)
    pos = _pos(spark, inputs, pos_row("nielsen", "2024-05-11", "2024019", "ACME", "S1", "G1", "UPC", 10, 3, 1))
    found = reports.price_volume_change(pos, inputs.customers, inputs.products, inputs.fiscal_calendar, RUN_DATE)
    # 45 for 6 units against 15 for 3: 15 by volume at the old price of 5, and 15 by price.
    assert _rows(found) == [
        ("ACME", "CEREAL", 45.0, 15.0, 15.0, 15.0, 0.0),
        ("ACME", "NA", 6.0, 0.0, 0.0, 0.0, 6.0),
        ("DOLLAR GENERAL", "CEREAL", 999.0, 0.0, 0.0, 0.0, 999.0),
    ]


def test_distribution_change(spark):
    inputs = golden_inputs(spark)
    pos = _pos(spark, inputs,
               pos_row("nielsen", "2023-05-20", "2023020", "ACME", "S1", "G3", "UPC", 4, 1, 1),
               pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S1", "G3", "UPC", -4, -1, 1),
               pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S1", None, "UPC", 4, 1, 1))
    found = reports.distribution_change(pos, inputs.customers, inputs.fiscal_calendar, RUN_DATE)
    assert _rows(found) == [
        ("ACME", "G1", 1, 1, 0, 0, 0.0, 0.0),
        ("ACME", "G2", 1, 0, 1, 0, 6.0, 0.0),
        ("ACME", "G3", 0, 1, 0, 1, 0.0, 4.0),
        ("DOLLAR GENERAL", "G1", 1, 0, 1, 0, 999.0, 0.0),
    ]


def test_without_a_run_date_there_is_nothing_to_report(spark):
    inputs = golden_inputs(spark)
    assert reports.yoy_sales_change(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar, None).count() == 0
    assert reports.price_volume_change(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar, None).count() == 0
    assert reports.distribution_change(inputs.pos_sales, inputs.customers, inputs.fiscal_calendar, None).count() == 0


def test_sales_rollup_has_every_level(spark):
    inputs = golden_inputs(spark)
    found = {tuple(r)[:4]: (float(r.sale_val), r.sale_qty, r.stores, r.products) for r in reports.sales_rollup(
        inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar).collect()}
    # S1 sells G1 in six weeks and G2 in one; S5 is an account-level retailer's store. The other stores have no account.
    assert found[None, None, None, None] == (3057.0, 37, 2, 2)
    assert found["ACME", None, None, None] == (2058.0, 28, 1, 2) and found["DOLLAR GENERAL", None, None, None] == (999.0, 9, 1, 1)
    assert found["ACME", "NA", "NA", 2024005] == (6.0, 3, 1, 1) and found[None, "CEREAL", "K1", None][2:] == (2, 1)
    for level in range(16):
        same = [values for key, values in found.items() if all((key[k] is None) != bool(level >> k & 1) for k in range(4))]
        assert sum(value for value, *_ in same) == 3057.0


def test_sales_rollup_over_many_periods(spark):
    customers = [(f"S{i}", f"Acme {i}", "0000000100", "Acme", f"T{i}", "Grocery") for i in (1, 2)]
    # Seven years have 84 periods.
    calendar = calendar_rows(2018, [52] * 7, datetime.date(2018, 1, 6))
    pos = [pos_row("nielsen", "2024-01-06", week, "ACME", store, gtin, "UPC", 1, 1, 1)
           for week, store, gtin in (("2018001", "S1", "G1"), ("2024052", "S1", "G1"), ("2024052", "S2", "G2"), ("2024052", "S2", None), ("2023027", "S2", None))]
    inputs = make_inputs(spark, pos=pos, customers=customers, calendar=calendar)
    rows = reports.sales_rollup(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar).where("plan_to_nm is null and catg_nm is null and dp_bu_cd is null")
    assert {r.fisc_yr_pd: (r.sale_qty, r.stores, r.products) for r in rows.collect()} == {None: (5, 2, 2), 2018001: (1, 1, 1), 2023007: (1, 1, 0), 2024012: (3, 2, 2)}


def test_account_scorecard(spark):
    inputs = golden_inputs(spark)
    found = {(r.plan_to_nm, r.comrcl_catg_cd): r for r in reports.account_scorecard(
        inputs.sales_tracker, inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar).collect()}
    # Account 200 has two raw names, which count its rows once; 400 is in a channel that isn't reported.
    assert set(found) == {("ACME", "CEREAL"), ("ACME", "NA"), ("C&S", "NA"), ("DOLLAR GENERAL", "COOKIES & OTHER"), ("DOLLAR GENERAL", "CEREAL")}
    cereal = found["ACME", "CEREAL"]
    assert (cereal.actl_nsv, cereal.yr_ago_actl_nsv, float(cereal.sale_val), float(cereal.yr_ago_sale_val)) == (150.0, 130.0, 1034.0, 15.0)
    # 22 pounds sold of 10 kilos shipped.
    assert cereal.trade_pct is None and cereal.sell_thru_pct == pytest.approx(100 * 22 / 22.0462)
    assert (found["C&S", "NA"].actl_trade_val, found["C&S", "NA"].sale_val) == (7.0, 0)


def test_full_year_outlook(spark):
    rows = golden_inputs(spark)
    more = make_inputs(spark, tracker=[tracker_row("100", 2024, 3, 7, "CEREAL", "K1", "USD", "YTG", "NET SALES", 51, 200), tracker_row(None, 2024, 3, 7, "CEREAL", "K1", None, "YTG", "TRADE", 5, 6),
                                       tracker_row("100", 2024, 3, 7, "CEREAL", "K1", "USD", "ytg", "NET SALES", 1, 1)]).sales_tracker
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.full_year_outlook(rows.sales_tracker.union(more), rows.customers).collect()}
    # Closed 100 and 999 + 51 to go, against 90 + 999 + 200.
    assert found["0000000100", "ACME", "CEREAL", "USD"] == (100.0, 1050.0, 1150.0, 1289.0, 100 * (1150.0 - 1289.0) / 1289.0, 0.0, 0.0, 0.0, 0.0)
    assert found[None, None, "CEREAL", None] == (0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 5.0, 6.0)
    assert found["0000000100", "ACME", "CEREAL", "CAD"][:3] == (50.0, 0.0, 50.0) and found["0000000400", None, "CEREAL", "USD"][2] == 999.0


def test_finance_reports_fail_on_values_that_are_no_numbers(spark):
    inputs = golden_inputs(spark)
    bad = inputs.sales_tracker.union(make_inputs(spark, tracker=[tracker_row("100", 2021, 1, 1, "CEREAL", "K1", "USD", "YTD", "TRADE", "n/a", 1)]).sales_tracker)
    for report in (lambda: reports.full_year_outlook(bad, inputs.customers),
                   lambda: reports.account_scorecard(bad, inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar)):
        with pytest.raises(ValueError, match="1 rows hold values that are not numbers"):
            report()
