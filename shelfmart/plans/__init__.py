"""Pipelines of the mart: anchors, finance and POS sections, the mart and its checks."""

from shelfmart.plans.anchors import RunAnchors, compute_anchors, compute_run_date, finance_maxima, run_anchors_frame
from shelfmart.plans.finance import (
    finance_base,
    finance_timeframes,
    quarter_to_date,
    sales_performance,
    year_to_date,
)
from shelfmart.plans.mart import publish_rows, refresh_weekly_summary, stack_sections, weekly_summary
from shelfmart.plans.pos import pos_enriched, pos_year_over_year, sales_value

__all__ = [
    "RunAnchors", "compute_anchors", "compute_run_date", "finance_base", "finance_maxima",
    "finance_timeframes", "pos_enriched", "pos_year_over_year", "publish_rows", "quarter_to_date",
    "refresh_weekly_summary", "run_anchors_frame", "sales_performance", "sales_value",
    "stack_sections", "weekly_summary", "year_to_date",
]
