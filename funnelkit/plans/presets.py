"""Report presets used by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from funnelkit.config import ReportParams

# The dashboard's standard reporting window.
WINDOW_START = dt.date(2023, 1, 1)
WINDOW_END = dt.date(2024, 6, 30)

DASHBOARD = ReportParams(start=WINDOW_START, end=WINDOW_END)

# Week-to-date on the cohort axis, as of a Wednesday.
COHORT_WEEK_TO_DATE = ReportParams(
    start=dt.date(2024, 1, 1),
    end=dt.date(2024, 6, 30),
    axis="cohort",
    grain="week",
    to_date=True,
    as_of=dt.date(2024, 6, 19),
)

# Quarter-to-date for Share as stated by the source, in London and Irvine.
SHARE_QUARTER_TO_DATE = ReportParams(
    start=dt.date(2022, 1, 1),
    end=dt.date(2024, 12, 31),
    products=("Share",),
    cities=("London", "Irvine"),
    grain="quarter",
    to_date=True,
    as_of=dt.date(2024, 5, 15),
    attribution="explicit",
)

# Funnel on the cohort axis for Team in Dallas, tours counted when created.
TEAM_DALLAS_COHORT = ReportParams(
    start=WINDOW_START,
    end=WINDOW_END,
    products=("Team",),
    cities=("Dallas",),
    axis="cohort",
    attribution="explicit",
    tours="created",
)

# A year of Team and Share in two cities by lead cohort, tours counted when created.
COHORT_YEAR = ReportParams.for_past_year(
    as_of=dt.date(2024, 7, 1), products=("Team", "Share"), cities=("Dallas", "London"), axis="cohort", tours="created"
)

MONTH_TO_DATE_AS_OF = dt.date(2024, 6, 19)
LOOKBACK_AS_OF = dt.date(2024, 7, 1)
LOOKBACK_DAYS = 271


def lookback_window(as_of: dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """From the first Monday strictly after (yesterday - days) to yesterday, inclusive."""
    yesterday = as_of - dt.timedelta(days=1)
    anchor = yesterday - dt.timedelta(days=days)
    start = anchor + dt.timedelta(days=7 - anchor.weekday())  # next Monday, strictly after
    return start, yesterday

# Figures reported before this instant are compared with today's.
REPORTED_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# The last month whose wins count as known when cohorts are projected.
OUTLOOK_MONTH = dt.date(2024, 6, 1)

# The last day on which the raw inputs are checked for gaps.
GAPS_AS_OF = dt.date(2024, 12, 29)
