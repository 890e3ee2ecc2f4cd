"""Sales forecasts on made-up series with a known level and season."""

from __future__ import annotations

import datetime
import random

import pytest

from shelfmart.plans.forecast import WEEKS, sales_forecast
from tests.builders import calendar_rows, golden_inputs, make_inputs, pos_row

CALENDAR = calendar_rows(2023, [52, 52, 52], datetime.date(2023, 1, 7))
CLOSED = 90
RUN_DATE = CALENDAR[CLOSED - 1][2]


def forecasts(spark, series):
    """Forecasts from {(store, gtin): sales in each of the calendar's first weeks}."""
    dimensions = golden_inputs(spark)
    pos = [pos_row("nielsen", CALENDAR[k][2], CALENDAR[k][0], "ACME", store, gtin, "UPC", value, 1, 1) for (store, gtin), values in series.items() for k, value in enumerate(values) if value is not None]
    inputs = make_inputs(spark, pos=pos, calendar=CALENDAR)
    rows = sales_forecast(inputs.pos_sales, dimensions.customers, dimensions.products, inputs.fiscal_calendar, RUN_DATE).collect()
    return {(r.plan_to_nm, r.catg_nm, r.fisc_yr_wk): r for r in rows}


def test_weeks_and_a_steady_series(spark):
    # The other product starts within the tested weeks, so it has nothing to be forecast from.
    found = forecasts(spark, {("S1", "G1"): [50.0] * CLOSED, ("S1", "G2"): [None] * (CLOSED - 5) + [9.0] * 5})
    assert sorted(week for *_, week in found) == [label for label, *_ in CALENDAR[CLOSED - WEEKS:CLOSED + WEEKS]]
    assert {name for name, *_ in found} == {"ACME"} and all(r.forecast_val == pytest.approx(50) for r in found.values())
    assert [(r.set_cd, r.sale_val) for _, r in sorted(found.items())] == [("TEST", 50)] * WEEKS + [("FUTURE", None)] * WEEKS


def test_a_season_is_learned_and_tested_weeks_are_never_used(spark):
    pick = random.Random(6)
    sales = [100.0 + 80 * (k % 52 in range(20, 40)) + pick.randrange(10) for k in range(CLOSED)]
    found = forecasts(spark, {("S1", "G1"): sales})
    changed = forecasts(spark, {("S1", "G1"): sales[:-WEEKS] + [1.0] * WEEKS})
    for key, row in found.items():
        if row.set_cd == "TEST":
            assert changed[key].forecast_val == row.forecast_val and changed[key].sale_val == 1
            assert row.forecast_val == pytest.approx(float(row.sale_val), abs=30)


def test_no_closed_week_gives_no_forecast(spark):
    inputs = golden_inputs(spark)
    assert sales_forecast(inputs.pos_sales, inputs.customers, inputs.products, inputs.fiscal_calendar, None).count() == 0
