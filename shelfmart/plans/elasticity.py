"""How strongly shoppers' purchases react to price, per category.

A regression explains the logarithm of units by that of price, with a constant for each store's product and one
for each week. The constants of products are taken out by subtracting each product's means. What is left depends on
the observations only through a few sums over pairs of weeks, so tasks add these up for their own products, and a
category's sums are solved at the end, however many observations it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.plans.account_reports import attach_category
from shelfmart.rules import DEFAULT_RULES, Rules

#: Observations in one task, and products whose weeks it handles at a time.
TASK_ROWS, BLOCK_PRODUCTS = 2_000_000, 10_000
#: Prices that differ by less than this sum of squares, apart from the constants, tell nothing.
LEAST_SPREAD = 1e-9


def _sums(rows: pa.Table, weeks: list[str]) -> pa.Table:
    """The sums of one group of products: over pairs of weeks, and of weeks, price and units with price and units."""
    week = np.searchsorted(weeks, np.array(rows.column("fisc_yr_wk").to_pylist()))
    values = np.stack([rows.column(c).to_numpy() for c in ("price", "units")], axis=1)
    _, product = np.unique(rows.column("product").to_numpy(), return_inverse=True)
    order = np.argsort(product, kind="stable")
    week, values, product = week[order], values[order], product[order]
    count = np.bincount(product)
    begins = np.cumsum(count) - count
    values = values - (np.add.reduceat(values, begins) / count[:, None])[product]
    size = len(weeks) + 2
    total = np.zeros((size, size))
    for first in range(0, len(count), BLOCK_PRODUCTS):
        rows_here = slice(begins[first], begins[first + BLOCK_PRODUCTS] if first + BLOCK_PRODUCTS < len(count) else len(week))
        sold = np.zeros((min(BLOCK_PRODUCTS, len(count) - first), len(weeks)))
        # A product has one observation a week.
        sold[product[rows_here] - first, week[rows_here]] = 1 / np.sqrt(count[product[rows_here]])
        total[:-2, :-2] -= sold.T @ sold
    total[:-2, :-2] += np.diag(np.bincount(week, minlength=len(weeks)))
    for k in range(2):
        total[:-2, len(weeks) + k] = np.bincount(week, values[:, k], len(weeks))
    total[-2:, -2:] = values.T @ values
    return pa.table({"catg_nm": rows.column("catg_nm")[:1], "observations": [len(week)], "store_products": [len(count)], "sums": [total.tobytes()]})


def _solve(parts: pa.Table) -> pa.Table:
    """The slope of units on price from a category's sums."""
    total = sum(np.frombuffer(part.as_py()) for part in parts.column("sums"))
    size = int(np.sqrt(len(total)))
    total = total.reshape(size, size)
    by_week = total[:-2, -2:]
    left = total[-2:, -2:] - by_week.T @ np.linalg.pinv(total[:-2, :-2], rcond=1e-10, hermitian=True) @ by_week
    return pa.table({"catg_nm": parts.column("catg_nm")[:1], "elasticity": pa.array([left[0, 1] / left[0, 0] if left[0, 0] >= LEAST_SPREAD else None], pa.float64()),
                     "observations": [sum(parts.column("observations").to_pylist())], "store_products": [sum(parts.column("store_products").to_pylist())]})


def price_elasticity(pos: DataFrame, products: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The percentage by which units change when the price rises by one percent, per category.

    An observation is a store's product in a fiscal week with positive sales and units. The result is
    null where prices hardly differ apart from what product and week explain.
    """
    weeks = sorted(row["fisc_yr_wk"] for row in calendar.select("fisc_yr_wk").collect())
    key = ["sold_to_nbr", "gtin", "fisc_yr_wk"]
    sums = pos.dropna(subset=[*key, "sale_val", "sale_qty"]).join(calendar.select("fisc_yr_wk"), "fisc_yr_wk").groupBy(*key).agg(
        F.sum("sale_val").cast("double").alias("val"), F.sum("sale_qty").alias("qty")).where("val > 0 and qty > 0")
    product = F.xxhash64("sold_to_nbr", "gtin")
    observed = attach_category(sums, products, rules).select("catg_nm", "fisc_yr_wk", product.alias("product"), F.ln(F.col("val") / F.col("qty")).alias("price"), F.ln("qty").alias("units"))
    # A large category is split by products, so no task holds it whole.
    sizes = observed.groupBy("catg_nm").agg(F.ceil(F.count("*") / TASK_ROWS).alias("tasks"))
    dealt = observed.join(F.broadcast(sizes), "catg_nm").withColumn("part", F.pmod("product", "tasks")).drop("tasks")
    parts = dealt.groupBy("catg_nm", "part").applyInArrow(lambda rows: _sums(rows, weeks), "catg_nm string, observations long, store_products long, sums binary")
    return parts.groupBy("catg_nm").applyInArrow(_solve, "catg_nm string, elasticity double, observations long, store_products long")
