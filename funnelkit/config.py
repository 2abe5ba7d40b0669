"""Business configuration and report parameters.

Everything that is a business choice rather than logic lives here: the three
products and how unattributed activity is split between them, the brand word
that CRM systems prefix to product names, the meeting-title phrases that mark
tours and intro calls, the market-text rules that place spend in a city, and
the dashboard controls a report honours.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

# The eight fact measures, in the business order used by reports.
MEASURES: tuple[str, ...] = (
    "marketing_spend",
    "web_traffic",
    "leads",
    "opptys",
    "tour_created",
    "tour_scheduled",
    "won",
    "deal_revenue",
)

# Funnel stages in order; a stage's ordinal is its 1-based position here.
STAGES: tuple[str, ...] = (
    "web_traffic",
    "leads",
    "opptys",
    "tour_created",
    "tour_scheduled",
    "won",
)

UNSPECIFIED = "Not Specified"

# Gauge bands of the conversion KPIs, in percent, ends inclusive:
# (danger, warning, success) as (low, high) pairs.
KPI_BANDS: dict[str, tuple[tuple[float, float], tuple[float, float], tuple[float, float]]] = {
    "visit_to_lead_pct": ((0, 2), (2, 4), (5, 15)),
    "lead_to_tour_pct": ((0, 15), (15, 30), (30, 100)),
    "lead_to_won_pct": ((0, 5), (5, 15), (15, 25)),
}

# The KPI tiles: name, numerator measure, denominator measure, and whether the
# value is a percentage rounded to one decimal.
KPIS: tuple[tuple[str, str, str, bool], ...] = (
    ("visit_to_lead_pct", "leads", "web_traffic", True),
    ("lead_to_tour_pct", "tour_scheduled", "leads", True),
    ("lead_to_won_pct", "won", "leads", True),
    ("cost_per_visitor", "marketing_spend", "web_traffic", False),
    ("cost_per_lead", "marketing_spend", "leads", False),
    ("cost_per_tour", "marketing_spend", "tour_scheduled", False),
    ("cost_per_customer", "marketing_spend", "won", False),
    ("return_on_ad_spend", "deal_revenue", "marketing_spend", False),
)

# Trend conversions: name, numerator, denominator (from truncated totals).
TREND_CONVERSIONS: tuple[tuple[str, str, str], ...] = (
    ("visit_conversion", "leads", "web_traffic"),
    ("lead_to_oppty_conversion", "opptys", "leads"),
    ("lead_to_won_conversion", "won", "leads"),
)


@dataclass(frozen=True)
class FunnelConfig:
    """Constants of the funnel model; the defaults describe the coworking operator."""

    # Credited products and the split of a line that names none of them.
    products: tuple[str, ...] = ("Team", "Share", "Meet")
    split: tuple[Decimal, ...] = (Decimal("0.4"), Decimal("0.4"), Decimal("0.2"))
    # Order in which product words are searched in free text (revenue policy).
    contains_order: tuple[str, ...] = ("Team", "Meet", "Share")
    unspecified: str = UNSPECIFIED
    # Brand word CRM systems put before product names; removed case-sensitively.
    brand_word: str = "Acme "
    # Lower-cased meeting-title phrases: tours, and intro calls.
    tour_phrase: str = "excited for your tour"
    call_phrase: str = "learn more about acme"
    # Market text -> city, first case-insensitive substring wins.
    city_rules: tuple[tuple[str, str], ...] = (
        ("dallas", "Dallas"),
        ("irvine", "Irvine"),
        ("london", "London"),
    )
    marketing_channel: str = "Marketing"
    paid_channel: str = "Paid"
    won_stage: str = "Closed Won"
    closed_stages: tuple[str, ...] = ("Closed Won", "Closed Lost")
    # Lease term in months assumed when a deal has none: first matching product word.
    default_terms: tuple[tuple[str, int], ...] = (("team", 12), ("share", 3))

    def __post_init__(self) -> None:
        if len(self.products) != len(self.split):
            raise ValueError("products and split must have the same length")
        if sum(self.split) != Decimal(1):
            raise ValueError("the product split must add up to 1")


DEFAULT_CONFIG = FunnelConfig()


@dataclass(frozen=True)
class ReportParams:
    """The dashboard controls a funnel report can honour.

    start, end: inclusive date range on the chosen axis.
    products, cities: multi-selections, matched as case-sensitive substrings;
        empty means everything with a non-null value.
    axis: 'event' dates rows by when they happened, 'cohort' by first visit or
        lead creation.
    grain: 'week', 'month' or 'quarter' for trend tables.
    to_date: keep, in every period, only days up to the ordinal of as_of.
    attribution: 'blended' filters the credited product, 'explicit' the
        product the source row named.
    tours: which tour measure the funnel shows, 'scheduled' or 'created'.
    strict_nulls: a sum that meets a null value is null (instead of
        skipping it), so totals built on unattributable rows show as missing.

    A to-date cut without ``as_of`` cuts at today's date in UTC.
    """

    start: dt.date
    end: dt.date
    products: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    axis: str = "event"
    grain: str = "month"
    to_date: bool = False
    as_of: dt.date | None = None
    attribution: str = "blended"
    tours: str = "scheduled"
    strict_nulls: bool = False

    def __post_init__(self) -> None:
        if self.axis not in ("event", "cohort"):
            raise ValueError(f"axis must be 'event' or 'cohort', not {self.axis!r}")
        if self.grain not in ("week", "month", "quarter"):
            raise ValueError(f"grain must be week, month or quarter, not {self.grain!r}")
        if self.attribution not in ("blended", "explicit"):
            raise ValueError("attribution must be 'blended' or 'explicit'")
        if self.tours not in ("scheduled", "created"):
            raise ValueError("tours must be 'scheduled' or 'created'")

    @classmethod
    def for_past_year(cls, as_of: dt.date | None = None, **choices) -> "ReportParams":
        """The dashboard's default range: the year that ended the day before ``as_of`` (today in UTC).

        ``choices`` set any other control, and may set start or end alone.
        """
        today = as_of or dt.datetime.now(dt.timezone.utc).date()
        day = 28 if (today.month, today.day) == (2, 29) else today.day
        dates = {"start": dt.date(today.year - 1, today.month, day), "end": today - dt.timedelta(days=1)}
        return cls(**{**dates, "as_of": as_of, **choices})

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)

    def cut_date(self) -> dt.date:
        """The date a to-date cut compares with: as_of, or today in UTC."""
        return self.as_of or dt.datetime.now(dt.timezone.utc).date()
