"""Business rules of the weekly sales-performance mart.

Every constant the mart depends on lives in one frozen dataclass, so the
operators work on anyone's tables and a team can change a rule in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


# Commercial category rules: (business units, finance categories, commercial
# category). Matching is exact and case-sensitive; the rules are disjoint.
DEFAULT_CATEGORY_RULES: tuple[tuple[tuple[str, ...], tuple[str, ...], str], ...] = (
    (("K1",),
     ("COLD CEREAL", "CEREAL", "CEREAL ALTERNATIVES", "HOT CEREAL", "OTHER CONVENIENCE", "RTEC"),
     "CEREAL"),
    (("K1",),
     ("COOKIES", "INGREDIENTS"),
     "COOKIES & OTHER"),
    (("K1",),
     ("HANDHELD", "SYRUP CARRIERS", "FROZEN BREAKFAST"),
     "FROZEN BREAKFAST"),
    (("N&I", "KASHI", "INSURGENT BRANDS"),
     ("BARS", "CEREAL ALTERNATIVES", "COLD CEREAL", "CEREAL", "COOKIES", "CRACKERS",
      "DRINKABLE BREAKFAST", "FROZEN MEALS", "FRUIT SNACKS", "H&W BEVERAGES", "HANDHELD",
      "HOT CEREAL", "INGREDIENTS", "MEAT SNACK ALTERNATIVES", "FROZEN BREAKFAST",
      "OTHER CONVENIENCE", "PLANT PROTEIN ADJACENCY", "SALTY SNACKS", "SYRUP CARRIERS",
      "TOASTER PASTRIES", "VEGGIE"),
     "NATURAL & INSURGENT"),
    (("K1",),
     ("BARS", "DRINKABLE BREAKFAST", "FRUIT SNACKS", "H&W BEVERAGES", "TOASTER PASTRIES",
      "BEVERAGES"),
     "PWS"),
    (("K1",),
     ("CRACKERS", "SALTY SNACKS"),
     "SALTY SNACKING"),
    (("K1",),
     ("FROZEN MEALS", "PLANT PROTEIN ADJACENCY", "VEGGIE"),
     "VEGGIE"),
)

# Finance measures reported by the mart: (measure name, current-value column,
# year-ago column). Note the year-ago trade column has no "actl_" infix.
DEFAULT_MEASURES: tuple[tuple[str, str, str], ...] = (
    ("NET SALES", "actl_nsv", "yr_ago_actl_nsv"),
    ("GROSS SALES", "actl_gsv", "yr_ago_actl_gsv"),
    ("KILOS", "actl_net_kg_val", "yr_ago_actl_net_kg_val"),
    ("GROSS PROFIT 2", "actl_gross_prft_val", "yr_ago_actl_gross_prft_val"),
    ("TRADE", "actl_trade_val", "yr_ago_trade_val"),
)


@dataclass(frozen=True)
class Rules:
    """Constants and switches of one mart build.

    The three ``keep_account_level_retailers``, ``match_gtin_type`` and
    ``null_safe_hash`` switches are opt-in corrections; by default the mart
    keeps the established behaviour (POS rows of account-level retailers are
    lost to a null store name, GTIN types are not matched year over year, and
    the row hash is null when any part is null).
    """

    # Business units whose finance rows the mart reports.
    business_units: tuple[str, ...] = ("K1", "KASHI", "N&I", "INSURGENT BRANDS")
    measures: tuple[tuple[str, str, str], ...] = DEFAULT_MEASURES
    category_rules: tuple[tuple[tuple[str, ...], tuple[str, ...], str], ...] = DEFAULT_CATEGORY_RULES
    # Sales channels (upper case) whose stores are not reported.
    excluded_channels: tuple[str, ...] = ("CANADA L3", "REMARKETING", "PUREPLAY E-COMMERCE", "SPECIALTY")
    # Case-sensitive substrings naming the two main POS feeds; the reporting
    # date is the earlier of their latest sale dates.
    main_feeds: tuple[str, ...] = ("e2open", "nielsen")
    # Inclusive windows, in days before the reporting date.
    current_window_days: tuple[int, int] = (413, 0)
    prior_window_days: tuple[int, int] = (805, 364)
    # Retailers reported at account level rather than per store.
    account_level_retailers: tuple[str, ...] = ("C&S", "DOLLAR GENERAL", "SAMS CLUB")
    # Account names starting with one of these collapse to the prefix.
    collapsed_name_prefixes: tuple[str, ...] = ("C&S",)
    # Commercial category (upper case) marking work-in-progress products.
    excluded_product_category: str = "WIP"
    inactive_marker: str = "INACTIVE"
    kg_to_lb: float = 2.20462
    closed_period_flag: str = "YTD"
    forecast_period_flag: str = "YTG"
    keep_account_level_retailers: bool = False
    match_gtin_type: bool = False
    null_safe_hash: bool = False

    def with_options(self, **changes) -> "Rules":
        """Return a copy with some fields changed."""
        return replace(self, **changes)


DEFAULT_RULES = Rules()
