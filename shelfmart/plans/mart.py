"""The weekly sales-performance mart: both sections stacked, hashed, stamped and published."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from shelfmart.functions import HASH_PARTS, null_safe_row_hash, row_hash
from shelfmart.operators import require_key
from shelfmart.operators.projections import fill_defaults, project_output, stamp_audit
from shelfmart.plans.anchors import RunAnchors, compute_anchors, require_numbers
from shelfmart.plans.finance import finance_base, finance_timeframes, sales_performance
from shelfmart.plans.pos import pos_enriched, pos_year_over_year, sales_value
from shelfmart.rules import DEFAULT_RULES, Rules
from shelfmart.schemas import SECTION_COLUMNS, WEEKLY_SUMMARY_COLUMNS
from shelfmart.sources import Inputs, full_refresh

# Defaults applied to the published attributes (after the row hash is taken).
PUBLISHED_DEFAULTS = {"plan_to_nm": "", "catg_nm": "NA", "dp_bu_cd": "NA", "comrcl_catg_cd": "NA"}


def finance_section(inputs: Inputs, anchors: RunAnchors, rules: Rules = DEFAULT_RULES) -> DataFrame:
    base = finance_base(inputs.sales_tracker, inputs.customers, rules)
    return sales_performance(finance_timeframes(base, anchors, rules), anchors.period_end, rules)


def pos_section(inputs: Inputs, anchors: RunAnchors, rules: Rules = DEFAULT_RULES, yoy: DataFrame | None = None) -> DataFrame:
    if yoy is None:
        yoy = pos_year_over_year(inputs.pos_sales, anchors.run_date, rules)
    enriched = pos_enriched(yoy, inputs.customers, inputs.products, inputs.fiscal_calendar, rules)
    return sales_value(enriched, anchors.run_date, rules)


def stack_sections(finance: DataFrame, pos: DataFrame) -> DataFrame:
    """Both sections as one multiset, matched by column name."""
    return finance.select(*SECTION_COLUMNS).unionByName(pos.select(*SECTION_COLUMNS))


def publish_rows(stacked: DataFrame, rules: Rules = DEFAULT_RULES,
                 at: datetime.datetime | None = None) -> DataFrame:
    """Final mart rows: keyed rows only, hashed, defaulted, stamped and in published order.

    The row hash reads the parts before the defaults are applied, so a null
    part makes it null (unless ``rules.null_safe_hash``). All four audit
    columns hold one load time: ``at`` when given, else the query's current
    timestamp, which Spark fixes once per query.
    """
    rows = require_key(stacked, "plan_to_nbr")
    if not rules.null_safe_hash:
        rows = rows.withColumn("hash_key", row_hash(*HASH_PARTS))
    rows = fill_defaults(rows, PUBLISHED_DEFAULTS)
    if rules.null_safe_hash:
        rows = rows.withColumn("hash_key", null_safe_row_hash(*HASH_PARTS))
    return project_output(stamp_audit(rows, at), WEEKLY_SUMMARY_COLUMNS)


def weekly_summary(inputs: Inputs, rules: Rules = DEFAULT_RULES, at: datetime.datetime | None = None,
                   anchors: RunAnchors | None = None, yoy: DataFrame | None = None) -> DataFrame:
    """All rows of the weekly summary mart, ready to publish.

    ``yoy`` may give the year-over-year POS rows, where several builds share the work on them.

    Raises ValueError if any finance value of a reported unit and measure is no number, also in years
    that the mart leaves out; ``invalid_finance_values`` lists such rows.
    """
    anchors = anchors or compute_anchors(inputs, rules)
    require_numbers(anchors.invalid_values)
    stacked = stack_sections(finance_section(inputs, anchors, rules), pos_section(inputs, anchors, rules, yoy))
    return publish_rows(stacked, rules, at)


def refresh_weekly_summary(inputs: Inputs, table: str, root: str | None = None,
                           rules: Rules = DEFAULT_RULES, at: datetime.datetime | None = None) -> str:
    """Rebuild the mart and publish it as a whole as catalog table ``table``.

    On any failure the previous version stays published and the error is
    raised. Returns the folder of the new version.
    """
    return full_refresh(weekly_summary(inputs, rules, at), table, root)
