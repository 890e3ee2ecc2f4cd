"""Store reports on small made-up rows, worked out by hand, and gaps also against a plain version."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from shelfmart.plans import store_reports as stores
from tests.builders import calendar_rows, golden_inputs, make_inputs, pos_row


def _rows(df):
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") else v for v in row) for row in df.collect()), key=repr)


def _sale(week, store, gtin, value, units, src="nielsen", retailer="ACME"):
    return pos_row(src, "2024-01-06", week, retailer, store, gtin, "UPC", value, units, 1)


@pytest.fixture(scope="module")
def calendar():
    return calendar_rows(2024, [52, 52], datetime.date(2024, 1, 6))


def test_gaps_at_the_start_middle_and_end(spark, calendar):
    week = "2024{:03d}".format
    # S1 reports in weeks 1 to 6 and 8; G1 sells in weeks 2 and 5. A return isn't a sale.
    pos = [_sale(week(w), "S1", "G9", 1, 1) for w in (1, 2, 3, 4, 5, 6, 8)]
    pos += [_sale(week(2), "S1", "G1", 10, 4), _sale(week(5), "S1", "G1", 3, 1), _sale(week(5), "S1", "G1", 3, 1), _sale(week(6), "S1", "G1", -3, -1)]
    pos += [_sale(week(3), None, "G1", 1, 1), _sale("2031001", "S1", "G1", 1, 1), _sale(None, "S1", "G1", 1, 1), _sale(week(8), "S1", None, 1, 1), _sale(week(1), "S2", "G1", None, None)]
    inputs = make_inputs(spark, pos=pos, calendar=calendar)
    found = _rows(stores.sales_gaps(inputs.pos_sales, inputs.fiscal_calendar))
    # Six weeks from the first sale to the store's last week, two of them sold: 6 units for 16.
    chance = 1 - 2 / 6
    assert found == [("S1", "G1", "2024003", "2024004", 2, False, pytest.approx(chance ** 2), pytest.approx(2.0), pytest.approx(16 / 3)),
                     ("S1", "G1", "2024006", "2024008", 2, True, pytest.approx(chance ** 2), pytest.approx(2.0), pytest.approx(16 / 3))]


def test_gaps_equal_a_plain_version(spark, calendar):
    pick = random.Random(3)
    rows = [_sale(pick.choice(calendar)[0], pick.choice(["S1", "S2"]), pick.choice(["G1", "G2", None]), 2, pick.choice([1, 1, -1])) for _ in range(160)]
    weeks, sums = defaultdict(set), defaultdict(int)
    for row in rows:
        weeks[row[4]].add(row[2])
        sums[row[4], row[5], row[2]] += row[8]
    expected = []
    for store in weeks:
        for gtin in ("G1", "G2"):
            sold = [w for w in sorted(weeks[store]) if sums[store, gtin, w] > 0]
            own = [w for w in sorted(weeks[store]) if w >= sold[0]]
            gap = []
            for week in [*own, None]:
                if week and week not in sold:
                    gap.append(week)
                elif gap:
                    expected.append((store, gtin, gap[0], gap[-1], len(gap), gap[-1] == own[-1], pytest.approx((1 - len(sold) / len(own)) ** len(gap))))
                    gap = []
    inputs = make_inputs(spark, pos=rows, calendar=calendar)
    found = _rows(stores.sales_gaps(inputs.pos_sales, inputs.fiscal_calendar))
    assert [row[:7] for row in found] == sorted(expected, key=lambda row: repr(row[:4]))


def test_feed_overlap(spark):
    week = "2024001"
    pos = make_inputs(spark, pos=[
        _sale(week, "S1", "G1", 10, 1), _sale(week, "S1", "G1", 2, 1, "NIELSEN"), _sale(week, "S1", "G1", 9, 1, "edi"), _sale(week, "S1", "G1", None, 1, "e2open"),
        _sale(week, "S2", "G1", -5, 1), _sale(week, "S2", "G1", 4, 1, "edi"), _sale(week, "S2", "G2", 7, 1), _sale(week, None, "G1", 7, 1), _sale(week, None, "G1", 7, 1, "edi"),
    ]).pos_sales
    assert _rows(stores.feed_overlap(pos)) == [
        ("ACME", "e2open", "edi", 1, 0.0, 9.0, 0.0, 9.0),
        ("ACME", "e2open", "nielsen", 1, 0.0, 12.0, 0.0, 12.0),
        ("ACME", "edi", "nielsen", 2, 13.0, 7.0, 9.0, 12.0),
    ]


def test_unknown_store_accounts(spark):
    customers = golden_inputs(spark).customers
    week = "2024001"
    pos = make_inputs(spark, pos=[
        # S1 and S3 are known stores of accounts 100 and 200 with the same retailer: a tie, so the first account counts.
        _sale(week, "S1", "G1", 1, 1, retailer="MAIN"), _sale(week, "S3", "G1", 1, 1, retailer="MAIN"), _sale(week, "S4", "G1", 1, 1, retailer="OTHER"),
        # X1 names two retailers equally often, and none in a third row. S9 isn't known either. S7 is, without an account.
        _sale(week, "X1", "G1", 5, 1, retailer="MAIN"), _sale(week, "X1", "G1", 5, 1, retailer="OTHER"), _sale(week, "X1", "G1", None, 1, retailer=None),
        _sale(week, "X2", "G1", 3, 1, retailer=None), _sale(week, "X3", "G1", 3, 1, retailer="NOBODY"), _sale(week, "S7", "G1", 3, 1, retailer="NOBODY"), _sale(week, None, "G1", 3, 1),
    ]).pos_sales
    assert _rows(stores.unknown_store_accounts(pos, customers)) == [
        ("X1", "MAIN", pytest.approx(100 / 3), "0000000100", "ACME", 50.0, 10.0),
        ("X2", None, None, None, None, None, 3.0),
        ("X3", "NOBODY", 100.0, None, None, None, 3.0),
    ]


def test_product_reach_is_near_exact_counts_over_any_weeks(spark, calendar):
    pick = random.Random(7)
    rows = [_sale(calendar[week][0], f"S{pick.randrange(900)}", gtin, 1, pick.choice([1, 1, 1, 0])) for gtin in ("G1", "G2") for week in range(30) for _ in range(60 if gtin == "G1" else 2)]
    rows += [_sale(calendar[2][0], "S1", "OLD", 1, 1), _sale(calendar[29][0], None, "G1", 1, 1)]
    inputs = make_inputs(spark, pos=rows, calendar=calendar)
    found = {r.gtin: r for r in stores.product_reach(stores.weekly_reach(inputs.pos_sales), inputs.fiscal_calendar, calendar[27][2], spans=(4, 20)).collect()}
    assert set(found) == {"G1", "G2"}
    for gtin, row in found.items():
        for weeks in (4, 20):
            labels = {label for label, *_ in calendar[28 - weeks:28]}
            exact = len({r[4] for r in rows if r[5] == gtin and r[2] in labels and r[8] > 0 and r[4]})
            assert row[f"stores_{weeks}_wks"] == pytest.approx(exact, rel=0.05)
    assert stores.product_reach(stores.weekly_reach(inputs.pos_sales), inputs.fiscal_calendar, None).count() == 0


def test_retailer_names_equal_a_comparison_of_all_pairs(spark):
    accounts = ["Harvest Lane Foods", "Harvest Line", "Blue-Bird Market", "Acme", "É", "Crescent Valley"]
    retailers = ["HARVEST LANE", "BLUEBIRD MARKET", "ACME", "ACME CO.", "CRESCENT  VALLEY!", "OTHER", "É.", "", None]
    customers = make_inputs(spark, customers=[(f"S{k}", "Store", f"{k:010d}", name, "T", "Grocery") for k, name in enumerate([*accounts, accounts[0]])]).customers
    pos = make_inputs(spark, pos=[_sale("2024001", "S1", "G1", 2, 1, retailer=name) for name in retailers for _ in range(3)]).pos_sales

    def grams(name):
        plain = "".join(c if c.isalnum() else " " for c in name.upper())
        plain = f" {' '.join(plain.split())} "
        return {plain[k:k + 3] for k in range(max(len(plain) - 2, 1))}

    expected = set()
    for retailer in filter(None, retailers):
        for account in map(str.upper, accounts):
            a, b = grams(retailer), grams(account)
            if retailer not in map(str.upper, accounts) and 2 * len(a & b) >= 0.6 * (len(a) + len(b)):
                expected.add((retailer, account, round(2 * len(a & b) / (len(a) + len(b)), 9), 2 if account == "HARVEST LANE FOODS" else 1, 3, 6.0))
    found = {(r.retlr_nm, r.plan_to_nm, round(r.similarity, 9), r.accounts, r.rows, float(r.sale_val)) for r in stores.retailer_name_matches(pos, customers).collect()}
    assert found == expected and {pair[:2] for pair in found} >= {("HARVEST LANE", "HARVEST LANE FOODS"), ("CRESCENT  VALLEY!", "CRESCENT VALLEY")}
