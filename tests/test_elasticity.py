"""Price elasticity against a regression with a column for every constant, on made-up sales."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from shelfmart.plans import elasticity
from tests.builders import calendar_rows, make_inputs, pos_row

CALENDAR = calendar_rows(2024, [52], datetime.date(2024, 1, 6))


def plain(rows):
    """The slope from one least-squares problem with dummy columns."""
    products, weeks = sorted({r[:2] for r in rows}), sorted({r[2] for r in rows})
    x = np.zeros((len(rows), 1 + len(products) + len(weeks)))
    for k, (store, gtin, week, value, units) in enumerate(rows):
        x[k, [0, 1 + products.index((store, gtin)), 1 + len(products) + weeks.index(week)]] = np.log(value / units), 1, 1
    return np.linalg.lstsq(x, np.log([r[4] for r in rows]), rcond=None)[0][0]


@pytest.mark.parametrize("task_rows, block", [(2_000_000, 10_000), (40, 3)])
def test_slopes_equal_a_regression_with_dummies(spark, monkeypatch, task_rows, block):
    monkeypatch.setattr(elasticity, "TASK_ROWS", task_rows)
    monkeypatch.setattr(elasticity, "BLOCK_PRODUCTS", block)
    pick = np.random.default_rng(2)
    rows = []
    for store in ("S1", "S2", "S3", "S4"):
        for gtin in ("G1", "G2", "G3", "G4", "G5"):
            for k in sorted(pick.choice(12, pick.integers(1, 12), replace=False)):
                price = round(float(pick.uniform(1, 4)), 2)
                units = int(np.ceil(60 * price ** -1.5 * pick.uniform(0.8, 1.2) + k))
                rows.append((store, gtin, CALENDAR[k][0], round(price * units, 2), units))
    sale = lambda store, gtin, week, value, units: pos_row("nielsen", "2024-01-06", week, "R", store, gtin, "UPC", value, units, 1)
    pos = [sale(*row) for row in rows]
    # A week in two rows, and rows that are no observation. The last category's price never changes.
    pos = [sale(*rows[0][:3], rows[0][3], rows[0][4] - 1), sale(*rows[0][:3], 0, 1)] + pos[1:]
    pos += [sale("S1", "G1", CALENDAR[20][0], 5, -1), sale("S1", "G1", CALENDAR[21][0], None, 1), sale("S1", None, CALENDAR[1][0], 5, 1), sale("S1", "G1", "2031001", 5, 1)]
    pos += [sale("S1", "G9", CALENDAR[k][0], 2 * (k + 1), k + 1) for k in range(4)]
    products = [(gtin, "Cereal" if gtin < "G3" else "Bars", "K1", "x") for gtin in ("G1", "G2", "G3", "G4")] + [("G9", "Flat", "K1", "x"), ("G5", "Other", "K1", "wip")]
    inputs = make_inputs(spark, pos=pos, products=products, calendar=CALENDAR)
    found = {r.catg_nm: r for r in elasticity.price_elasticity(inputs.pos_sales, inputs.products, inputs.fiscal_calendar).collect()}
    groups = {"CEREAL": ("G1", "G2"), "BARS": ("G3", "G4"), "NA": ("G5",)}
    for name, gtins in groups.items():
        own = [row for row in rows if row[1] in gtins]
        assert found[name].elasticity == pytest.approx(plain(own), abs=1e-8)
        assert (found[name].observations, found[name].store_products) == (len(own), len({row[:2] for row in own}))
    assert found["FLAT"].elasticity is None and set(found) == {*groups, "FLAT"}
