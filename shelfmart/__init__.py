"""shelfmart: a PySpark library that builds a weekly retail sales-performance mart.

It turns a long-format finance fact, a point-of-sale fact, a store master, a
product master and a fiscal calendar into one published table with two
sections: quarter- and year-to-date finance totals per account and category,
and weekly store and product sales beside the same fiscal week last year.
"""

from shelfmart.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
