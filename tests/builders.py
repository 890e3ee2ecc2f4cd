"""Builders of small, hand-made input tables for tests.

Every row these helpers produce is made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from shelfmart import schemas
from shelfmart.sources import Inputs


def calendar_rows(first_year: int, week_counts: list[int], first_end: datetime.date):
    """Fiscal weeks of consecutive years; quarters of 13 weeks with 4-4-5 periods."""
    rows, end = [], first_end
    for offset, weeks in enumerate(week_counts):
        year = first_year + offset
        for w in range(1, weeks + 1):
            q = min(4, (w - 1) // 13 + 1)
            r = w - 13 * (q - 1)
            pd = 3 * (q - 1) + (1 if r <= 4 else 2 if r <= 8 else 3)
            rows.append((f"{year}{w:03d}", year * 1000 + pd, end))
            end = end + datetime.timedelta(days=7)
    return rows


def tracker_row(account, yr, qtr, pd, catg, bu, cur, flag, measure, value, year_ago, src="fin"):
    text = (lambda v: None if v is None else str(v))
    return (account, yr, qtr, pd, catg, bu, cur, flag, measure, src, text(value), text(year_ago))


def pos_row(src, day, week, retailer, store, gtin, kind, value, units, pounds):
    dec = (lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01")))
    return (src, datetime.date.fromisoformat(day) if isinstance(day, str) else day, week, retailer, store, gtin,
            kind, dec(value), units, dec(pounds))


def make_inputs(spark, tracker=(), pos=(), customers=(), products=(), calendar=()) -> Inputs:
    return Inputs(
        sales_tracker=spark.createDataFrame(list(tracker), schemas.SALES_TRACKER),
        pos_sales=spark.createDataFrame(list(pos), schemas.POS_SALES),
        customers=spark.createDataFrame(list(customers), schemas.CUSTOMERS),
        products=spark.createDataFrame(list(products), schemas.PRODUCTS),
        fiscal_calendar=spark.createDataFrame(list(calendar), schemas.FISCAL_CALENDAR),
    )


def golden_inputs(spark) -> Inputs:
    """A worked example exercising the mart's rules; all rows are made up."""
    customers = [
        ("S1", "Acme 1", "0000000100", "Acme", "T1", "Grocery"),
        ("S2", "Acme 2 inactive", "0000000100", "Acme", "T2", "Grocery"),
        ("S3", "East 1", "0000000200", "C&S East", "T3", "Grocery"),
        ("S4", "West 1", "0000000200", "C&S West", "T4", "Grocery"),
        ("S5", "Value 1", "0000000300", "DOLLAR GENERAL", "T5", "Grocery"),
        ("S6", "Boutique 1", "0000000400", "Boutique", "T6", "Specialty"),
        ("S7", "Acme 7", "0000000100", "Acme", " ", "Grocery"),
    ]
    products = [("G1", "Cereal", "k1", "Cereal"), ("G2", "Bars", "k1", "wip")]
    tracker = [
        tracker_row("100", 2024, 2, 5, "CEREAL", "K1", "USD", "YTD", "NET SALES", 100, 90),
        tracker_row("100", 2024, 1, 2, "CEREAL", "K1", "CAD", "YTD", "NET SALES", 50, 40),
        tracker_row("100", 2024, 2, 5, "CEREAL", "K1", "USD", "YTD", "KILOS", 10, 20),
        tracker_row("100", 2024, 3, 7, "CEREAL", "K1", "USD", "YTG", "NET SALES", 999, 999),
        tracker_row("100", 2023, 4, 12, "CEREAL", "K1", "USD", "YTD", "NET SALES", 999, 999),
        tracker_row("100", 2025, 1, 1, "CEREAL", "OTHER", "USD", "YTD", "NET SALES", 999, 999),
        tracker_row("200", 2024, 2, 4, "BEVERAGES", "KASHI", "USD", "YTD", "TRADE", 7, 3),
        tracker_row("300", 2024, 1, 1, "COOKIES", "K1", "USD", "YTD", "GROSS SALES", None, 5),
        tracker_row("400", 2024, 2, 5, "CEREAL", "K1", "USD", "YTD", "NET SALES", 999, 999),
    ]
    pos = [
        pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S1", "G1", "UPC", 10, 1, 2),
        pos_row("nielsen", "2024-05-17", "2024020", "ACME", "S1", "G1", "UPC", 5, 1, 1),
        pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S1", "G1", "CASE", 20, 1, 10),
        pos_row("nielsen", "2023-05-20", "2023020", "ACME", "S1", "G1", "UPC", 8, 2, 4),
        pos_row("nielsen", "2023-03-04", "2023009", "ACME", "S1", "G1", "UPC", 7, 1, 2),
        pos_row("nielsen", "2022-03-05", "2022009", "ACME", "S1", "G1", "UPC", 4, 1, 1),
        pos_row("nielsen", "2022-02-26", "2022008", "ACME", "S1", "G1", "UPC", 999, 9, 9),
        pos_row("e2open", "2024-05-25", "2024021", "ACME", "S1", "G1", "UPC", 999, 9, 9),
        pos_row("e2open", "2024-05-18", "2024020", "ACME", "S1", "G2", "UPC", 6, 3, 1),
        pos_row("nielsen", "2024-05-18", "2024020", "DOLLAR GENERAL", "S5", "G1", "UPC", 999, 9, 9),
        pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S2", "G1", "UPC", 999, 9, 9),
        pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S7", "G1", "UPC", 999, 9, 9),
        pos_row("nielsen", "2024-05-18", "2024020", "ACME", "S9", "G1", "UPC", 999, 9, 9),
    ]
    calendar = calendar_rows(2022, [52, 52, 52], datetime.date(2022, 1, 8))
    return make_inputs(spark, tracker, pos, customers, products, calendar)
