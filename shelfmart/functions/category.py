"""Commercial category classification of finance rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import ColumnOrName, col
from shelfmart.rules import DEFAULT_CATEGORY_RULES


def classify_category(category: ColumnOrName, business_unit: ColumnOrName,
                      rules=DEFAULT_CATEGORY_RULES) -> Column:
    """Commercial category of a (category, business unit) pair, or null.

    ``rules`` is a sequence of (business units, categories, label). Matching is
    exact and case-sensitive; a pair matching no rule, or with a null part,
    gives null. The whole mapping stays one JVM-side CASE expression.
    """
    catg, bu = col(category), col(business_unit)
    out = None
    for units, categories, label in rules:
        cond = catg.isin(*categories) & bu.isin(*units)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
