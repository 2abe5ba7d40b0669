"""Reporting calendar: Monday weeks, months, quarters and day ordinals.

All helpers take and return Columns, so they compile into the surrounding
stage instead of running as Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"week": "week", "month": "month", "quarter": "quarter"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the Monday week, month or quarter holding date ``c``."""
    if grain not in _UNITS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(_col(c), _UNITS[grain])


def day_of_week(c: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + F.lit(1)


def day_of_month(c: str | Column) -> Column:
    return F.dayofmonth(_col(c))


def day_of_quarter(c: str | Column) -> Column:
    """1 on the first day of the calendar quarter, up to 92."""
    d = _col(c)
    return F.datediff(d, F.trunc(d, "quarter")) + F.lit(1)


def day_of_period(c: str | Column, grain: str) -> Column:
    """The ordinal a period-to-date cut compares: weekday, day of month or of quarter."""
    return {"week": day_of_week, "month": day_of_month, "quarter": day_of_quarter}[grain](c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """The instant a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def event_calendar(date_col: str | Column) -> dict[str, Column]:
    """Event-axis columns of the fact derived from one date."""
    d = _col(date_col)
    return {
        "event_date": d,
        "event_week": period_start(d, "week"),
        "event_month": period_start(d, "month"),
        "event_quarter": period_start(d, "quarter"),
        "day_of_week": day_of_week(d).cast("int"),
        "day_of_month": day_of_month(d).cast("int"),
        "day_of_quarter": day_of_quarter(d).cast("int"),
    }


def cohort_calendar(date_col: str | Column) -> dict[str, Column]:
    """Cohort-axis columns of the fact derived from one date."""
    d = _col(date_col)
    return {
        "cohort_date": d,
        "cohort_week": period_start(d, "week"),
        "cohort_month": period_start(d, "month"),
        "cohort_quarter": period_start(d, "quarter"),
    }


def calendar_row(date_col: str | Column) -> dict[str, Column]:
    """Columns of one calendar row: period starts and the three day ordinals."""
    d = _col(date_col)
    return {
        "date": d,
        "week_start": period_start(d, "week"),
        "month_start": period_start(d, "month"),
        "quarter_start": period_start(d, "quarter"),
        "day_of_week": day_of_week(d).cast("int"),
        "day_of_month": day_of_month(d).cast("int"),
        "day_of_quarter": day_of_quarter(d).cast("int"),
    }


def event_calendar_sql(date_expr: str) -> dict[str, str]:
    """``event_calendar`` as SQL expressions over the SQL expression ``date_expr``."""
    d = date_expr
    return {
        "event_date": d,
        "event_week": f"trunc({d}, 'week')",
        "event_month": f"trunc({d}, 'month')",
        "event_quarter": f"trunc({d}, 'quarter')",
        "day_of_week": f"CAST(weekday({d}) + 1 AS INT)",
        "day_of_month": f"CAST(dayofmonth({d}) AS INT)",
        "day_of_quarter": f"CAST(datediff({d}, trunc({d}, 'quarter')) + 1 AS INT)",
    }


def cohort_calendar_sql(date_expr: str) -> dict[str, str]:
    """``cohort_calendar`` as SQL expressions."""
    d = date_expr
    return {
        "cohort_date": d,
        "cohort_week": f"trunc({d}, 'week')",
        "cohort_month": f"trunc({d}, 'month')",
        "cohort_quarter": f"trunc({d}, 'quarter')",
    }
